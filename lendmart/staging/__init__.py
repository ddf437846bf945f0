"""Ingestion: validate source data and load it into staging."""
