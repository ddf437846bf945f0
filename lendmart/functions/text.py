"""Locale-independent, ASCII-only case folding for text comparisons."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_upper(text: Column) -> Column:
    """Uppercase ASCII letters and leave all other characters unchanged."""
    is_ascii = F.length(text) == F.octet_length(text)
    translated = F.translate(text, ascii_lowercase, ascii_uppercase)
    return F.when(is_ascii, F.upper(text)).otherwise(translated)


def normalize_text(text: Column) -> Column:
    """Trim trailing spaces and uppercase ASCII letters, like a case-insensitive collation."""
    return ascii_upper(F.rtrim(text))
