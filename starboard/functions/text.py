"""Length, weighting and tokenization expressions for free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, greatest, length, lit, octet_length, replace

# A term is a run of two or more Unicode letters, numbers or underscores.
TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"


def text_length(text: Column | str) -> Column:
    """Count code points, including whitespace; return null for null input."""
    return length(text).cast("long")


def review_weight(text: Column | str) -> Column:
    """Return a review's weight: its text length, or 1 for null or empty text."""
    return greatest(text_length(text), lit(1))


def entry_count(entries: Column | str) -> Column:
    """Count entries in a comma-separated list as commas plus one; return null for null input."""
    without_commas = replace(entries, lit(","), lit(""))
    return (octet_length(entries) - octet_length(without_commas) + 1).cast("long")


def terms_sql(column: str) -> str:
    """Build the SQL expression that extracts lower-cased terms, as stored in saved models."""
    return f"regexp_extract_all(lower(coalesce(`{column}`, '')), r'{TERM_PATTERN}', 0)"


def terms(column: str) -> Column:
    """Tokenize text into lower-cased terms, in order; null text yields an empty array."""
    return expr(terms_sql(column))
