"""Date and timestamp helpers. Exports have no time zone, so the session time zone is ignored."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    regexp_replace,
    trunc,
    weekday,
    when,
)

SECONDS_PER_DAY = 86_400

_ISO_FORMAT = "yyyy-MM-dd HH:mm:ss"
EXPORT_FORMATS = (_ISO_FORMAT,)
COMMON_FORMATS = (_ISO_FORMAT, "yyyy-MM-dd", "dd/MM/yyyy")

# Supported format fields other than the year, with the default used when each is omitted.
_FIELD_DEFAULTS = {"MM": "01", "dd": "01", "HH": "00", "mm": "00", "ss": "00"}


def _parse_exact_format(text: Column, fmt: str) -> Column:
    """Parse text that matches ``fmt`` exactly. Spark's own parser is too lenient, or raises."""
    pattern, groups = "", {}
    for match in re.finditer(r"'([^']*)'|([A-Za-z])\2*|.", fmt):
        field = match[0]
        if not match[2]:
            pattern += re.escape(match[1] or field[0])
        elif field in ("yyyy", *_FIELD_DEFAULTS) and field not in groups:
            # The calendar has no year 0.
            pattern += "(?!0000)([0-9]{4})" if field == "yyyy" else "([0-9]{2})"
            groups[field] = f"${len(groups) + 1}"
        else:
            raise ValueError(
                f"The format {fmt!r} has an unknown or repeated field {field!r}"
            )
    if "yyyy" not in groups:
        raise ValueError(f"The format {fmt!r} has no year")
    replacement = "{yyyy}-{MM}-{dd} {HH}:{mm}:{ss}".format_map(_FIELD_DEFAULTS | groups)
    iso_text = (
        text if fmt == _ISO_FORMAT else regexp_replace(text, pattern, replacement)
    )
    return when(text.rlike(rf"\A{pattern}\z"), iso_text.try_cast("timestamp_ntz"))


def parse_timestamp(
    text: Column, any_iso: bool = False, formats: Sequence[str] = EXPORT_FORMATS
) -> Column:
    """Parse ``text`` using the first matching format, or return null if none matches.

    A format consists of ``yyyy``, ``MM``, ``dd``, ``HH``, ``mm``, ``ss``, punctuation and quoted
    literals. The entire string must match, use zero-padded ASCII digits, and be a valid timestamp.
    With ``any_iso``, all ISO 8601 forms are also accepted, such as date-only strings.
    """
    fallback = text if any_iso else lit(None)
    candidates = [_parse_exact_format(text, fmt) for fmt in formats]
    return coalesce(*candidates, fallback.try_cast("timestamp_ntz"))


def detect_format(text: Column, formats: Sequence[str]) -> Column:
    """Return the format ``parse_timestamp`` would use for ``text``, or null if none matches."""
    matches = [when(_parse_exact_format(text, fmt).isNotNull(), fmt) for fmt in formats]
    return coalesce(*matches, lit(None).cast("string"))


def epoch_seconds(timestamp: Column) -> Column:
    """Return wall-clock seconds since the Unix epoch, treating every day as 24 hours."""
    return (timestamp - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")).cast("long")


def month_start(timestamp: Column) -> Column:
    """Return the first day of the month."""
    return trunc(timestamp.cast("date"), "month")


def week_start(timestamp: Column) -> Column:
    """Return the Monday on or before the given date."""
    return trunc(timestamp.cast("date"), "week")


def iso_weekday(timestamp: Column) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return weekday(timestamp.cast("date")) + 1
