"""Data sources: the web service, its landed responses, and exported activity files."""
