"""DuckDB reference SQL for the expected results of the ``quality`` queries."""

from starboard.plans.shared_sql import CLEAN_TABLES, parse_timestamp_sql

DROPPED_REVIEWS = """
SELECT coalesce(nullif(concat_ws(',',
           if(review_id IS NULL, 'review_id', NULL), if(user_id IS NULL, 'user_id', NULL),
           if(business_id IS NULL, 'business_id', NULL),
           if(stars IS NULL OR isnan(stars), 'stars', NULL),
           if(text IS NULL, 'text', NULL), if(date IS NULL, 'date', NULL)), ''), 'none'
       ) AS missing_fields,
       count(*) AS reviews, count(*) / (SELECT count(*) FROM reviews) AS share
FROM reviews GROUP BY 1"""


def _id_counts_sql(table: str, column: str, parent_table: str | None = None) -> str:
    parent_ids = f"SELECT {column} FROM {parent_table} WHERE {column} IS NOT NULL"
    orphan_rows = (
        f"count(id) FILTER (id NOT IN ({parent_ids}))"
        if parent_table
        else "NULL::BIGINT"
    )
    return f"""
SELECT '{table}.{column}' AS id_column, count(*) AS total_rows, count(*) - count(id) AS null_rows,
       count(DISTINCT id) AS distinct_ids, count(DISTINCT id) FILTER (copies > 1) AS repeated_ids,
       {orphan_rows} AS unlisted_rows
FROM (SELECT {column} AS id, count(*) OVER (PARTITION BY {column}) AS copies FROM {table})"""


KEY_INTEGRITY = " UNION ALL ".join(
    [
        _id_counts_sql("businesses", "business_id"),
        _id_counts_sql("reviewers", "user_id"),
        _id_counts_sql("reviews", "review_id"),
        _id_counts_sql("reviews", "business_id", "businesses"),
        _id_counts_sql("reviews", "user_id", "reviewers"),
        _id_counts_sql("tips", "business_id", "businesses"),
        _id_counts_sql("checkins", "business_id", "businesses"),
    ]
)

BUSINESS_STATS_RECONCILIATION = f"""
WITH {CLEAN_TABLES}
SELECT business_id, line_no IS NOT NULL AS listed, review_count AS stated_count,
       coalesce(reviews, 0) AS held_count, review_count - coalesce(reviews, 0) AS count_gap,
       stars AS stated_stars, avg_stars AS held_stars, stars - avg_stars AS stars_gap
FROM listings FULL JOIN rated USING (business_id)"""

LATENESS_BANDS = f"""
WITH lateness AS (
    SELECT date_diff('second', written, max(written) OVER (ORDER BY line_no)) AS late
    FROM (SELECT line_no, {parse_timestamp_sql("date")} AS written FROM reviews) WHERE written IS NOT NULL)
SELECT CASE WHEN late = 0 THEN 'on_time' WHEN late <= 3600 THEN 'hour'
            WHEN late <= 86400 THEN 'day' WHEN late <= 2592000 THEN 'month'
            ELSE 'longer' END AS band,
       count(*) AS reviews, max(late) AS max_late_seconds
FROM lateness GROUP BY band"""
