SELECT * EXCLUDE (cells) FROM ${checked_lines} WHERE reason IS NOT NULL
