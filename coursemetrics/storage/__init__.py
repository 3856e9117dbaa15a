"""Output storage: scratch space, tables and user-facing files.

This package never deletes output from a previous run. Superseded output is retained until its owner expires it.
"""
