"""DuckDB reference SQL for the ``lines`` queries."""

STARS_ON_REVIEW_COUNT = """
SELECT count(*) AS n,
       if(min(review_count) = max(review_count), 0, regr_slope(stars, review_count)) AS slope,
       avg(stars) - slope * avg(review_count) AS intercept
FROM businesses WHERE NOT isnan(stars) AND review_count IS NOT NULL"""

CHECKIN_COUNT_ON_ITSELF = """
SELECT count(*) AS n, avg(size) AS mean_count, (min(size) < max(size))::DOUBLE AS slope,
       avg(size) * (1 - slope) AS intercept
FROM (SELECT len(string_split(date, ',')) AS size FROM checkins WHERE date IS NOT NULL)"""
