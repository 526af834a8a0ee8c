"""DuckDB reference SQL for the ``categories`` queries."""

from starboard.plans.shared_sql import (
    CLEAN_TABLES,
    WEIGHTED_RATING,
    histograms_sql,
    zero_if_tiny_sql,
)

RESTAURANTS = f"""
WITH {CLEAN_TABLES} SELECT * FROM business_rows WHERE categories ILIKE '%restaurants%'"""

REQUEST_MATCHES = rf"""
WITH {CLEAN_TABLES},
patterns AS (
    SELECT request_id, lower(regexp_replace(category, '^\s+|\s+$', '', 'g')) AS pattern
    FROM category_requests)
SELECT request_id, line_no, business_id
FROM patterns JOIN business_rows ON try(regexp_matches(categories, pattern, 'i'))"""

CATEGORY_SUMMARY = f"""
WITH {CLEAN_TABLES},
pooled AS (
    SELECT category, count(*) AS pooled_reviews, {WEIGHTED_RATING} AS pooled_rating
    FROM labels JOIN complete USING (business_id) GROUP BY category)
SELECT category, count(*) AS businesses, count(*) - count(reviews) AS unreviewed,
       coalesce(any_value(pooled_reviews), 0) AS reviews, avg(stars) AS avg_stars,
       max(review_count) AS max_review_count, any_value(pooled_rating) AS weighted_rating
FROM labels JOIN listings USING (business_id)
LEFT JOIN rated USING (business_id) LEFT JOIN pooled USING (category)
GROUP BY category"""

BEST_RATED = f"""
WITH {CLEAN_TABLES},
candidates AS (
    SELECT category, business_id, name, stars, review_count, round(
        coalesce(weighted_rating, (SELECT min(stars) - 1 FROM business_rows)), 9) AS rating
    FROM labels JOIN listings USING (business_id) LEFT JOIN rated USING (business_id))
SELECT category,
       row_number() OVER (PARTITION BY category ORDER BY rating DESC NULLS LAST,
           stars DESC NULLS LAST, review_count DESC NULLS LAST, business_id)::INT AS rank,
       business_id, name, stars, review_count, rating AS weighted_rating,
       0.5e0 + (rating - min(rating) OVER whole) * 4.5e0
           / nullif(max(rating) OVER whole - min(rating) OVER whole, 0) AS score
FROM candidates WINDOW whole AS (PARTITION BY category) QUALIFY rank <= 10"""

TRENDING = f"""
WITH {CLEAN_TABLES},
growth AS (
    SELECT business_id, count(*) FILTER (age = 0) AS recent_reviews,
           count(*) FILTER (age = 1) AS earlier_reviews,
           recent_reviews - earlier_reviews AS gain, avg(stars) FILTER (age = 0) AS recent_stars
    FROM (SELECT *, max(year) OVER () - year AS age FROM dated) GROUP BY business_id)
SELECT category,
       row_number() OVER (PARTITION BY category
                          ORDER BY gain DESC, recent_reviews DESC, business_id)::INT AS rank,
       growth.*
FROM growth JOIN labels USING (business_id) WHERE gain > 0 QUALIFY rank <= 10"""

RATING_HISTOGRAMS = f"""
WITH {CLEAN_TABLES},
labelled AS (SELECT category, weighted_rating AS x FROM labels JOIN rated USING (business_id))
{histograms_sql("labelled", "category", 30)}"""

RATING_BY_YEAR = f"""
WITH {CLEAN_TABLES},
years AS (
    SELECT category, year, count(*) AS reviews, avg(stars) AS avg_stars
    FROM labels JOIN dated USING (business_id) GROUP BY ALL)
SELECT this.*, this.avg_stars - earlier.avg_stars AS stars_change
FROM years this
LEFT JOIN years earlier ON earlier.category = this.category AND earlier.year = this.year - 1"""

STARS_FITS = f"""
WITH {CLEAN_TABLES},
points AS (
    SELECT category, review_count AS x, stars AS y FROM labels JOIN listings USING (business_id)
    WHERE review_count IS NOT NULL AND stars IS NOT NULL),
lines AS (
    SELECT category, if(min(x) = max(x), 0, regr_slope(y, x)) AS a, avg(y) - a * avg(x) AS b
    FROM points GROUP BY category)
SELECT category, count(*) AS n, {zero_if_tiny_sql("a")} AS slope, {zero_if_tiny_sql("b")} AS intercept,
       {zero_if_tiny_sql("avg(pow(y - a * x - b, 2))")} AS mse
FROM points JOIN lines USING (category) GROUP BY category, a, b"""

BUSY_HOURS = f"""
WITH {CLEAN_TABLES}
SELECT category, isodow(visited)::INT AS weekday, hour(visited)::INT AS hour, count(*) AS visits,
       count(*) / sum(count(*)) OVER (PARTITION BY category) AS share
FROM labels JOIN visits USING (business_id) GROUP BY 1, 2, 3"""

BACKTEST = f"""
WITH {CLEAN_TABLES},
listed AS (SELECT * FROM dated SEMI JOIN listings USING (business_id)),
standing AS (
    SELECT category, years.year, business_id, row_number() OVER (
        PARTITION BY category, years.year
        ORDER BY round({WEIGHTED_RATING}, 9) DESC, count(*) DESC, business_id) <= 10 AS is_top
    FROM (SELECT DISTINCT year FROM listed) years JOIN listed ON listed.year < years.year
    JOIN labels USING (business_id) GROUP BY category, years.year, business_id)
SELECT category, year, count(DISTINCT business_id) AS candidates,
       count(stars) FILTER (is_top) AS top_reviews,
       count(stars) FILTER (NOT is_top) AS rest_reviews,
       avg(stars) FILTER (is_top) AS top_stars, avg(stars) FILTER (NOT is_top) AS rest_stars
FROM standing LEFT JOIN listed USING (business_id, year) GROUP BY category, year"""
