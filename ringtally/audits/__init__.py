"""Read-only data quality checks for the sources, queue hierarchy, client names and fact table."""
