"""Transform course settings and API responses into pseudonymised activity rows. This package performs no I/O."""
