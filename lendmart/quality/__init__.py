"""Data quality checks, audits and profiles for the feeds and the star schema."""
