"""DuckDB reference SQL for the ``cleaning`` queries."""

from starboard.plans.shared_sql import CLEAN_TABLES, parse_timestamp_sql

CLEAN_BUSINESSES = f"WITH {CLEAN_TABLES} SELECT * FROM business_rows"

CLEAN_REVIEWS = f"WITH {CLEAN_TABLES} SELECT * EXCLUDE (size, weight) FROM complete"

CLEAN_USERS = f"WITH {CLEAN_TABLES} SELECT * FROM user_rows"

CLEAN_TIPS = f"""
SELECT business_id, text, written AS date, tip.date IS NOT NULL AND written IS NULL AS bad_date
FROM (SELECT *, {parse_timestamp_sql("date")} AS written FROM tips) tip"""

CHECKIN_COUNTS = (
    "SELECT business_id, len(string_split(date, ',')) AS checkin_count FROM checkins"
)

_DAY_FIRST_AS_ISO = (
    r"regexp_replace(date, '^(\d\d)/(\d\d)/(\d{4})$', '\3-\2-\1 00:00:00')"
)

NORMALIZED_DATES = f"""
SELECT source, business_id, raw AS raw_date,
       CASE WHEN whole IS NOT NULL THEN 'yyyy-MM-dd HH:mm:ss' WHEN day IS NOT NULL THEN 'yyyy-MM-dd'
            WHEN day_first IS NOT NULL THEN 'dd/MM/yyyy' END AS date_format,
       coalesce(whole, day, day_first) AS date, raw IS NOT NULL AND date IS NULL AS bad_date
FROM (SELECT source, business_id, date AS raw, {parse_timestamp_sql("date")} AS whole,
             {parse_timestamp_sql("(date || ' 00:00:00')")} AS day,
             {parse_timestamp_sql(_DAY_FIRST_AS_ISO)} AS day_first
      FROM (SELECT 'reviews' AS source, business_id, date FROM reviews
            UNION ALL SELECT 'tips', business_id, date FROM tips))"""
