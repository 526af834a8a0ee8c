"""DuckDB reference SQL for the ``features`` queries."""

from itertools import combinations

from starboard.operators.features import FEATURES
from starboard.plans.shared_sql import CLEAN_TABLES


def _features(rating: str) -> str:
    deviation = f"({rating} - (SELECT avg({rating}) FROM enriched))"
    normalized_count = "(review_count / nullif(max(review_count) OVER (), 0))"
    return f"""line_no, business_id,
    coalesce(review_count, 0)::DOUBLE AS business_review_count,
    coalesce({rating}, 0) AS average_business_rating,
    coalesce({normalized_count}, 0) AS normalized_review_count,
    coalesce({deviation}, 0) AS rating_deviation,
    coalesce({deviation} * {normalized_count}, 0) AS rating_review_interaction,
    std_dev_of_ratings, review_text_avg_length,
    (SELECT coalesce(avg(review_count), 0) FROM user_rows) AS user_review_count,
    (SELECT coalesce(avg(average_stars), 0) FROM user_rows) AS user_average_rating"""


_FEATURE_TABLES = f"""{CLEAN_TABLES},
enriched AS (
    SELECT b.*,
           coalesce(weighted_rating, (SELECT min(stars) - 1 FROM business_rows)) AS weighted_rating,
           coalesce(std_dev_of_ratings, 0) AS std_dev_of_ratings,
           coalesce(review_text_avg_length, 0) AS review_text_avg_length
    FROM business_rows b LEFT JOIN rated USING (business_id)),
training AS (SELECT {_features("weighted_rating")}, weighted_rating AS label FROM enriched),
scoring AS (SELECT {_features("stars")} FROM enriched WHERE categories ILIKE '%restaurants%')"""

ENRICHED_BUSINESSES = f"WITH {_FEATURE_TABLES} SELECT * FROM enriched"

FIRST_ENRICHED_BUSINESSES = f"""
WITH {_FEATURE_TABLES}
SELECT * EXCLUDE (line_no, name, categories) FROM enriched ORDER BY line_no LIMIT 5"""

GLOBAL_SCALARS = f"""
WITH {_FEATURE_TABLES}
SELECT min(stars) - 1 AS penalty_rating, avg(stars) AS mean_stars,
       max(review_count) AS max_review_count, avg(weighted_rating) AS mean_weighted_rating,
       (SELECT avg(review_count) FROM user_rows) AS user_review_count,
       (SELECT avg(average_stars) FROM user_rows) AS user_average_rating
FROM enriched"""

TRAINING_FEATURES = f"WITH {_FEATURE_TABLES} SELECT * FROM training"

SCORING_FEATURES = f"WITH {_FEATURE_TABLES} SELECT * FROM scoring"

_FEATURE_VALUES = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS feature, t.{name} AS trained, s.{name} AS scored,
           abs(t.{name} - s.{name}) AS gap FROM training t JOIN scoring s USING (line_no)"""
    for name in FEATURES
)

FEATURE_GAPS = f"""
WITH {_FEATURE_TABLES}
SELECT feature, count(*) AS businesses, avg(trained) AS mean_training, avg(scored) AS mean_scoring,
       avg(if(gap > 1e-9, gap, 0)) AS mean_abs_gap, count(*) FILTER (gap > 1e-9) AS differing
FROM ({_FEATURE_VALUES}) GROUP BY feature"""

FEATURE_CORRELATIONS = f"WITH {_FEATURE_TABLES}" + " UNION ALL ".join(
    f"""
SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS n,
       if(max({a}) - min({a}) > 1e-10 AND max({b}) - min({b}) > 1e-10, corr({a}, {b}), NULL)
           AS correlation
FROM training WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""
    for a, b in combinations(sorted([*FEATURES[:7], "label"]), 2)
)
