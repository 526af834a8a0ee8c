"""Schemas for the five export feeds and the warehouse tables."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

_TEXT = StringType()
_NUMBER = DoubleType()
_COUNT = LongType()


def _build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def _with_line_no(schema: StructType) -> StructType:
    return StructType([StructField("line_no", _COUNT), *schema.fields])


BUSINESS = _build_schema(
    business_id=_TEXT, name=_TEXT, stars=_NUMBER, categories=_TEXT, review_count=_COUNT
)
REVIEW = _build_schema(
    review_id=_TEXT,
    user_id=_TEXT,
    business_id=_TEXT,
    stars=_NUMBER,
    text=_TEXT,
    date=_TEXT,
)
USER = _build_schema(
    user_id=_TEXT, review_count=_COUNT, average_stars=_NUMBER, fans=_COUNT
)
TIP = _build_schema(business_id=_TEXT, text=_TEXT, date=_TEXT)
CHECKIN = _build_schema(business_id=_TEXT, date=_TEXT)

FEEDS = {
    "business": BUSINESS,
    "review": REVIEW,
    "user": USER,
    "tip": TIP,
    "checkin": CHECKIN,
}

TABLES = {
    "businesses": _with_line_no(BUSINESS),
    "reviews": _with_line_no(REVIEW),
    "reviewers": _with_line_no(USER),
    "tips": TIP,
    "checkins": CHECKIN,
    "dump_lines": _build_schema(line_no=_COUNT, feed=_TEXT, line=_TEXT),
    "review_csv": _build_schema(record_no=_COUNT, csv_text=_TEXT),
    "category_requests": _build_schema(request_id=_COUNT, category=_TEXT),
}


class CoreTables(NamedTuple):
    """The three cleaned tables used for training and ranking."""

    businesses: DataFrame
    reviews: DataFrame
    users: DataFrame


CORE_FEEDS = ("business", "review", "user")
