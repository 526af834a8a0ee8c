"""DuckDB reference SQL for the expected results of the ``merging`` queries."""

from starboard.plans.shared_sql import (
    CLEAN_TABLES,
    EXPORT_TABLES,
    WEIGHTED_RATING,
    parse_timestamp_sql,
)

EXPORTED_NAMES = f"""
WITH {EXPORT_TABLES}
SELECT b.line_no, business_id, e.line_no IS NOT NULL AS found, e.name
FROM businesses b LEFT JOIN exported_listings e USING (business_id)"""

MERGED_BUSINESSES = f"""
WITH {CLEAN_TABLES}, {EXPORT_TABLES}
SELECT e.* EXCLUDE (line_no),
       CASE WHEN l.line_no IS NULL THEN 'inserted'
            WHEN (e.name, e.stars, e.categories, e.review_count)
                 IS DISTINCT FROM (l.name, l.stars, l.categories, l.review_count) THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM exported_listings e LEFT JOIN listings l USING (business_id)
UNION ALL
SELECT * EXCLUDE (line_no), 'unchanged'
FROM listings ANTI JOIN exported_listings USING (business_id)"""

MERGED_REVIEWS = f"""
WITH {CLEAN_TABLES}, {EXPORT_TABLES},
versions AS (
    SELECT *, {parse_timestamp_sql("date")} AS written FROM (
        SELECT * EXCLUDE (size, weight), 'stored' AS origin FROM complete
        UNION ALL BY NAME SELECT *, 'export' AS origin FROM exported_reviews))
SELECT review_id, user_id, business_id, stars, text, written AS date, origin
FROM versions WHERE written IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY review_id ORDER BY written DESC, origin = 'export' DESC, line_no DESC) = 1"""

REFRESHED_RATINGS = f"""
WITH {CLEAN_TABLES}, {EXPORT_TABLES},
together AS (
    SELECT business_id, stars, size, weight, false AS is_new FROM complete
    UNION ALL
    SELECT business_id, stars, length(text), greatest(length(text), 1), true FROM exported_reviews)
SELECT business_id, count(*) AS reviews, count(*) FILTER (is_new) AS new_reviews,
       {WEIGHTED_RATING} AS weighted_rating,
       coalesce(stddev_samp(stars), 0) AS std_dev_of_ratings, avg(size) AS review_text_avg_length
FROM together GROUP BY business_id"""
