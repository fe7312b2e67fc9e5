"""Contact-centre queue analytics on Spark: a daily call fact table, ETL jobs and reports."""

__version__ = "0.2.0"
