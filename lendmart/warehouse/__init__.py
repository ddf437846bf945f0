"""Star schema storage, batch loads, incremental updates and publishing."""
