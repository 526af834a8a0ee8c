"""Cleaning and validation for business, review, user, tip and check-in records.

Cleaners pass extra columns, such as the ingestion order, through unchanged.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    explode,
    isnan,
    lit,
    octet_length,
    posexplode,
    raise_error,
    regexp_extract_all,
    split,
    trim,
    when,
)

from starboard import schemas
from starboard.functions.categories import fill_unknown_category
from starboard.functions.dates import EXPORT_FORMATS, detect_format, parse_timestamp
from starboard.functions.numbers import nan_to_null
from starboard.functions.text import entry_count
from starboard.operators.ordering import latest_per_key


class MissingColumnsError(KeyError):
    """Raised when a table or file is missing the required columns listed in ``names``."""

    def __init__(self, names: Sequence[str]):
        super().__init__(names)
        self.names = list(names)

    def __str__(self) -> str:
        return f"Missing columns: {', '.join(self.names)}"


def require_names(available: Collection[str], names: Iterable[str]) -> None:
    """Raise ``MissingColumnsError`` listing any ``names`` not in ``available`` (case-sensitive)."""
    if missing := [name for name in names if name not in available]:
        raise MissingColumnsError(missing)


def require_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Validate that ``df`` has all the named columns and return it unchanged."""
    require_names(df.columns, names)
    return df


def select_columns(df: DataFrame, names: Sequence[str] | None) -> DataFrame:
    """Select the named columns in order, or all columns if ``names`` is empty or ``None``."""
    if not names:
        return df
    quoted = ["`" + name.replace("`", "``") + "`" for name in names]
    return require_columns(df, names).select(*quoted)


def has_review_field(name: str) -> Column:
    """Check that a review field is present. Empty text and unparseable dates count as present."""
    not_null = col(name).isNotNull()
    return not_null & ~isnan(name) if name == "stars" else not_null


def is_complete_review() -> Column:
    """Check that a review has all six fields."""
    return reduce(and_, map(has_review_field, schemas.REVIEW.names))


def missing_review_fields() -> Column:
    """Return the comma-separated names of a review's missing fields."""
    return concat_ws(
        ",", *(when(~has_review_field(c), c) for c in schemas.REVIEW.names)
    )


def clean_businesses(businesses: DataFrame) -> DataFrame:
    """Fill missing categories with ``Unknown`` and replace NaN stars with null. Keep all rows."""
    return businesses.withColumns(
        {
            "stars": nan_to_null("stars"),
            "categories": fill_unknown_category("categories"),
        }
    )


def clean_reviews(reviews: DataFrame) -> DataFrame:
    """Drop incomplete reviews without deduplicating or parsing ``date``."""
    return reviews.filter(is_complete_review())


def clean_users(users: DataFrame) -> DataFrame:
    """Replace NaN ``average_stars`` with null without dropping rows or imputing values."""
    return users.withColumn("average_stars", nan_to_null("average_stars"))


def _replace_date(
    df: DataFrame, timestamp: Column, strict: bool, field_label: str
) -> DataFrame:
    bad_date = col("date").isNotNull() & timestamp.isNull()
    if strict:
        parse_error = raise_error(concat(lit(f"Unreadable {field_label}: "), "date"))
        df = df.filter(when(bad_date, parse_error).otherwise(True))
    return df.withColumns({"date": timestamp, "bad_date": bad_date})


def clean_tips(
    tips: DataFrame,
    strict: bool = False,
    any_iso: bool = False,
    formats: Sequence[str] = EXPORT_FORMATS,
) -> DataFrame:
    """Parse ``date``. Unparseable values set ``bad_date``, or raise an error if ``strict``."""
    return _replace_date(
        tips, parse_timestamp(col("date"), any_iso, formats), strict, "tip date"
    )


def normalize_dates(
    df: DataFrame, formats: Sequence[str], strict: bool = False
) -> DataFrame:
    """Parse ``date`` with the first matching format and record that format in ``date_format``.

    The original string is kept in ``raw_date``. Unparseable values set ``bad_date``, or raise an
    error if ``strict``.
    """
    raw = col("date")
    annotated = df.withColumns(
        {"raw_date": raw, "date_format": detect_format(raw, formats)}
    )
    return _replace_date(
        annotated, parse_timestamp(raw, formats=formats), strict, "date"
    )


def count_checkins(checkins: DataFrame) -> DataFrame:
    """Replace each check-in list with its size, ``checkin_count``, without aggregating rows."""
    return checkins.withColumn("checkin_count", entry_count("date")).drop("date")


def deduplicate_by_id(
    df: DataFrame, id_col: str, order_by: str = "line_no"
) -> DataFrame:
    """Return the latest row for each ID, dropping rows with a null ID."""
    return latest_per_key(df.filter(col(id_col).isNotNull()), [id_col], [order_by])


def with_valid_date(
    df: DataFrame, formats: Sequence[str] = EXPORT_FORMATS
) -> DataFrame:
    """Parse ``date`` using ``formats`` and drop rows without a valid timestamp."""
    timestamp = parse_timestamp(col("date"), formats=formats)
    return df.filter(timestamp.isNotNull()).withColumn("date", timestamp)


def explode_checkins(checkins: DataFrame, chunk_size: int = 1 << 18) -> DataFrame:
    """Explode check-in lists into one ``business_id`` and ``date`` row per parseable entry.

    Lists over ``chunk_size`` bytes are first chunked at commas and repartitioned to avoid skew.
    """
    lists = checkins.select("business_id", "date")
    is_long = octet_length("date") > chunk_size
    chunks = regexp_extract_all("date", lit(f"(?s).{{1,{chunk_size}}}+[^,]*+"), 0)
    chunked = lists.filter(is_long).select(
        "business_id", posexplode(chunks).alias("place", "date")
    )
    lists = lists.filter(~is_long).union(
        chunked.repartition("business_id", "place").drop("place")
    )
    entries = lists.withColumn("date", explode(split("date", ",")))
    return with_valid_date(entries.withColumn("date", trim("date")))


CLEANERS = {
    "business": clean_businesses,
    "review": clean_reviews,
    "user": clean_users,
    "tip": clean_tips,
    "checkin": count_checkins,
}
