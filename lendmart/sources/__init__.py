"""Readers and writers for landed Parquet feeds, CSV files, databases and stored tables."""
