"""Data quality checks to run on source tables before downstream jobs."""
