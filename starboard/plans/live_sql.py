"""DuckDB batch SQL for the expected final state of each streaming query in ``live``."""

from starboard.plans.shared_sql import (
    CLEAN_TABLES,
    EXPORT_TABLES,
    WEIGHTED_RATING,
    parse_timestamp_sql,
)

DISTINCT_EXPORTED_REVIEWS = f"""
WITH {EXPORT_TABLES} SELECT DISTINCT * EXCLUDE (line_no) FROM exported_reviews"""

BUSINESS_RATINGS = f"WITH {CLEAN_TABLES} SELECT * EXCLUDE (avg_stars) FROM rated"

RATINGS_OF_CURRENT_VERSIONS = f"""
WITH {CLEAN_TABLES}
SELECT business_id, count(*) AS reviews, {WEIGHTED_RATING} AS weighted_rating
FROM (SELECT * FROM dated
      QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY written DESC, line_no DESC) = 1)
GROUP BY business_id"""

MONTHLY_RATINGS = f"""
WITH {CLEAN_TABLES}
SELECT date_trunc('month', written)::DATE AS month_start, count(*) AS reviews,
       avg(stars) AS avg_stars, {WEIGHTED_RATING} AS weighted_rating
FROM dated GROUP BY month_start"""

BEST_RATED_RESTAURANTS = f"""
WITH {CLEAN_TABLES}
SELECT row_number() OVER (ORDER BY round(weighted_rating, 9) DESC, stars DESC NULLS LAST,
                          review_count DESC NULLS LAST, business_id)::INT AS rank,
       business_id, name, reviews, weighted_rating
FROM listings JOIN rated USING (business_id)
WHERE categories ILIKE '%restaurants%' QUALIFY rank <= 10"""

WEEKLY_ACTIVITY = f"""
WITH {CLEAN_TABLES},
happenings AS (
    SELECT business_id, written AS moment, 'review' AS kind FROM dated
    UNION ALL SELECT business_id, {parse_timestamp_sql("date")}, 'tip' FROM tips
    UNION ALL SELECT business_id, visited, 'visit' FROM visits)
SELECT business_id, date_trunc('week', moment)::DATE AS week_start,
       count(*) FILTER (kind = 'review') AS reviews, count(*) FILTER (kind = 'tip') AS tips,
       count(*) FILTER (kind = 'visit') AS checkins
FROM happenings WHERE business_id IS NOT NULL AND moment IS NOT NULL GROUP BY 1, 2"""

REVIEW_BURSTS = f"""
WITH {CLEAN_TABLES},
marked AS (
    SELECT *, written > lag(written) OVER (PARTITION BY business_id ORDER BY written)
                        + INTERVAL 24 HOUR AS starts_run
    FROM dated),
numbered AS (
    SELECT *, count(*) FILTER (starts_run) OVER (PARTITION BY business_id ORDER BY written) AS run
    FROM marked)
SELECT business_id, min(written) AS first_at, max(written) AS last_at, count(*) AS reviews,
       avg(stars) AS avg_stars
FROM numbered GROUP BY business_id, run HAVING count(*) >= 3"""
