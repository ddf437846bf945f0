"""Portfolio reports over a `StarSchema`, whether published, stored or derived from the feeds."""
