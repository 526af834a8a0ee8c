"""DuckDB reference SQL for the ``history`` queries."""

from starboard.plans.shared_sql import CLEAN_TABLES, WEIGHTED_RATING, zero_if_tiny_sql

RATING_BY_YEAR = f"""
WITH {CLEAN_TABLES}
SELECT year, count(*) AS reviews, avg(stars) AS avg_stars FROM dated GROUP BY year"""

RATING_TRENDS = f"""
WITH {CLEAN_TABLES}
SELECT business_id, count(*) AS reviews, min(year) AS first_year, max(year) AS last_year,
       {zero_if_tiny_sql("regr_slope(stars, year)")} AS stars_per_year
FROM dated GROUP BY business_id HAVING count(DISTINCT year) > 1"""

YEAR_END_HISTORY = f"""
WITH {CLEAN_TABLES},
in_force AS (
    SELECT business_id, stars, size, weight,
           unnest(generate_series(year, (SELECT max(year) FROM dated)))::INT AS year_end
    FROM dated)
SELECT business_id, year_end AS year, count(*) AS reviews, {WEIGHTED_RATING} AS weighted_rating,
       coalesce(stddev_samp(stars), 0) AS std_dev_of_ratings, avg(size) AS review_text_avg_length
FROM in_force GROUP BY business_id, year_end"""

RATING_BEFORE_EACH_REVIEW = f"""
WITH {CLEAN_TABLES}
SELECT line_no, business_id, stars, count(*) OVER earlier AS prior_reviews,
       sum(stars * weight) OVER earlier / sum(weight) OVER earlier AS prior_rating
FROM dated
WINDOW earlier AS (PARTITION BY business_id ORDER BY written
                   RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING)"""
