"""Reports across activities, students and courses, plus data quality checks on their inputs."""
