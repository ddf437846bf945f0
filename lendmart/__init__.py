"""A lending data warehouse on Spark: staging, a star schema, quality checks and reports."""

__version__ = "0.1.0"
