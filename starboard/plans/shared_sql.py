"""DuckDB common table expressions and helpers shared by the reference SQL."""

from __future__ import annotations


def parse_timestamp_sql(expr: str) -> str:
    """Build SQL that parses a timestamp in the export format, or returns null if invalid."""
    pattern = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    is_valid = (
        f"regexp_full_match({expr}, '{pattern}') AND NOT starts_with({expr}, '0000')"
    )
    return f"CASE WHEN {is_valid} THEN try_cast({expr} AS TIMESTAMP) END"


def number(expr: str) -> str:
    """Build SQL that parses a string as a finite double, or returns null if invalid."""
    return f"CASE WHEN isfinite(try_cast({expr} AS DOUBLE)) THEN try_cast({expr} AS DOUBLE) END"


def parse_integer_sql(expr: str) -> str:
    """Build SQL that parses a string as an integer, or returns null if invalid."""
    return (
        f"CASE WHEN {number(expr)} % 1 = 0 THEN try_cast({number(expr)} AS BIGINT) END"
    )


def json_field_sql(key: str) -> str:
    """Build SQL that extracts the last value of a JSON key from a ``records`` row as a string."""
    return f"texts_last_first[list_position(keys_last_first, '{key}')]"


def zero_if_tiny_sql(expr: str) -> str:
    """Build SQL that replaces near-zero floating-point error with 0."""
    return f"CASE WHEN abs({expr}) < 1e-10 THEN 0e0 ELSE {expr} END"


def histograms_sql(table: str, group_col: str, bins: int) -> str:
    """Build SQL for a histogram of column ``x`` in ``table`` per ``group_col`` value."""
    return f"""
SELECT r.{group_col}, bin::INT AS bin,
       lo + (hi - lo) * bin / {bins} AS bin_lo, lo + (hi - lo) * (bin + 1) / {bins} AS bin_hi,
       count(*) FILTER (x >= lo + (hi - lo) * bin / {bins} - 1e-9
           AND (x < lo + (hi - lo) * (bin + 1) / {bins} - 1e-9 OR bin = {bins - 1})) AS n
FROM (SELECT {group_col}, min(x) - if(min(x) = max(x), 0.5e0, 0) AS lo,
             max(x) + if(min(x) = max(x), 0.5e0, 0) AS hi, unnest(range({bins})) AS bin
      FROM {table} GROUP BY {group_col}) r
JOIN {table} USING ({group_col}) GROUP BY r.{group_col}, bin, lo, hi"""


WEIGHTED_RATING = "sum(stars * weight) / sum(weight)"

CLEAN_TABLES = f"""
complete AS (
    SELECT *, length(text) AS size, greatest(length(text), 1) AS weight FROM reviews
    WHERE review_id IS NOT NULL AND user_id IS NOT NULL AND business_id IS NOT NULL
      AND NOT isnan(stars) AND text IS NOT NULL AND date IS NOT NULL),
dated AS (
    SELECT *, year(written)::INT AS year
    FROM (SELECT *, {parse_timestamp_sql("date")} AS written FROM complete) WHERE written IS NOT NULL),
rated AS (
    SELECT business_id, count(*) AS reviews, avg(stars) AS avg_stars,
           {WEIGHTED_RATING} AS weighted_rating,
           coalesce(stddev_samp(stars), 0) AS std_dev_of_ratings,
           avg(size) AS review_text_avg_length
    FROM complete GROUP BY business_id),
business_rows AS (
    SELECT line_no, business_id, name, if(isnan(stars), NULL, stars) AS stars,
           coalesce(categories, 'Unknown') AS categories, review_count
    FROM businesses),
listings AS (
    SELECT * FROM business_rows WHERE business_id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY business_id)),
labels AS (
    SELECT DISTINCT business_id, lower(trim(piece, ' ')) AS category
    FROM (SELECT business_id, unnest(string_split(categories, ',')) AS piece FROM listings)
    WHERE trim(piece, ' ') <> ''),
user_rows AS (
    SELECT * REPLACE (if(isnan(average_stars), NULL, average_stars) AS average_stars)
    FROM reviewers),
profiles AS (
    SELECT * FROM user_rows WHERE user_id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY user_id)),
visits AS (
    SELECT business_id, {parse_timestamp_sql("trim(entry, ' ')")} AS visited
    FROM (SELECT business_id, unnest(string_split(date, ',')) AS entry FROM checkins)
    WHERE visited IS NOT NULL)"""

# DuckDB's JSON parser accepts trailing commas, so check for them outside string literals.
EXPORT_TABLES = rf"""
judged AS (
    SELECT *, json_valid(line) AND regexp_matches(line, '^\s*\{{') AND NOT regexp_matches(
        regexp_replace(line, '"([^"\\]|\\.)*"', '0', 'g'), ',\s*[\]}}]') AS is_record
    FROM dump_lines),
records AS (
    SELECT line_no, feed, document, list_reverse(json_keys(document)) AS keys_last_first,
           list_reverse(json_extract_string(document, '$.*')) AS texts_last_first
    FROM (SELECT *, if(is_record, line, '{{}}') AS document FROM judged) WHERE is_record),
exported_businesses AS (
    SELECT line_no, {json_field_sql("business_id")} AS business_id, {json_field_sql("name")} AS name,
           {number(json_field_sql("stars"))} AS stars,
           coalesce({json_field_sql("categories")}, 'Unknown') AS categories,
           {parse_integer_sql(json_field_sql("review_count"))} AS review_count
    FROM records WHERE feed = 'business'),
exported_listings AS (
    SELECT * FROM exported_businesses WHERE business_id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY business_id)),
exported_reviews AS (
    SELECT * FROM (
        SELECT line_no, {json_field_sql("review_id")} AS review_id, {json_field_sql("user_id")} AS user_id,
               {json_field_sql("business_id")} AS business_id, {number(json_field_sql("stars"))} AS stars,
               {json_field_sql("text")} AS text, {json_field_sql("date")} AS date
        FROM records WHERE feed = 'review')
    WHERE COLUMNS(*) IS NOT NULL)"""
