"""DuckDB reference SQL for the expected results of the ``ratings`` queries."""

from starboard.plans.shared_sql import CLEAN_TABLES, histograms_sql

REVIEW_STATISTICS = """
SELECT business_id, count(*) AS reviews,
       coalesce(sum(given * weight), 0) / sum(weight) AS weighted_rating,
       stddev_samp(given) AS std_dev_of_ratings, avg(length(text)) AS avg_text_length,
       avg(coalesce(length(text), 0)) AS avg_text_length_filled
FROM (SELECT *, if(isnan(stars), NULL, stars) AS given,
             coalesce(nullif(length(text), 0), 1) AS weight FROM reviews)
WHERE business_id IS NOT NULL GROUP BY business_id"""

STARS_HISTOGRAMS = f"""
WITH {CLEAN_TABLES},
all_stars AS (
    SELECT 'reviews' AS source, stars AS x FROM complete
    UNION ALL SELECT 'businesses', stars FROM business_rows WHERE stars IS NOT NULL)
{histograms_sql("all_stars", "source", 5)}"""

ENGAGEMENT = f"""
WITH {CLEAN_TABLES}
SELECT business_id, name, coalesce(reviews, 0) AS reviews,
       (SELECT count(DISTINCT user_id) FROM complete r
        WHERE r.business_id = l.business_id) AS reviewers,
       (SELECT count(*) FROM tips t WHERE t.business_id = l.business_id) AS tips,
       (SELECT coalesce(sum(len(string_split(date, ','))), 0)::BIGINT FROM checkins c
        WHERE c.business_id = l.business_id) AS checkins,
       weighted_rating
FROM listings l LEFT JOIN rated USING (business_id)"""

_EFFECT_PASSES = ",".join(
    f"""
business_{n} AS MATERIALIZED (
    SELECT business_id, sum(centred - effect) / (count(*) + 5) AS effect
    FROM centred_reviews JOIN user_{n - 1} USING (user_id) GROUP BY business_id),
user_{n} AS MATERIALIZED (
    SELECT user_id, sum(centred - effect) / (count(*) + 5) AS effect
    FROM centred_reviews JOIN business_{n} USING (business_id) GROUP BY user_id)"""
    for n in range(1, 11)
)

BIAS_ADJUSTED_RATINGS = f"""
WITH {CLEAN_TABLES},
centred_reviews AS MATERIALIZED (
    SELECT user_id, business_id, stars - avg(stars) OVER () AS centred FROM complete),
user_0 AS (SELECT DISTINCT user_id, 0e0 AS effect FROM complete), {_EFFECT_PASSES}
SELECT business_id, reviews, avg_stars,
       (SELECT avg(stars) FROM complete) + effect AS adjusted_rating
FROM rated JOIN business_10 USING (business_id)"""
