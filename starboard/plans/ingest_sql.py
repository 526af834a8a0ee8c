"""DuckDB reference SQL for the ``ingest`` queries."""

from starboard.plans.shared_sql import (
    CLEAN_TABLES,
    EXPORT_TABLES,
    json_field_sql,
    number,
    parse_timestamp_sql,
    parse_integer_sql,
)

EXPORTED_BUSINESSES = (
    f"WITH {EXPORT_TABLES} SELECT * EXCLUDE (line_no) FROM exported_businesses"
)

EXPORTED_REVIEWS = (
    f"WITH {EXPORT_TABLES} SELECT * EXCLUDE (line_no) FROM exported_reviews"
)

EXPORTED_USERS = f"""
WITH {EXPORT_TABLES}
SELECT {json_field_sql("user_id")} AS user_id,
       {parse_integer_sql(json_field_sql("review_count"))} AS review_count,
       {number(json_field_sql("average_stars"))} AS average_stars,
       {parse_integer_sql(json_field_sql("fans"))} AS fans
FROM records WHERE feed = 'user'"""

EXPORTED_TIPS = f"""
WITH {EXPORT_TABLES}
SELECT {json_field_sql("business_id")} AS business_id, {json_field_sql("text")} AS text,
       {parse_timestamp_sql("raw")} AS date, raw IS NOT NULL AND {parse_timestamp_sql("raw")} IS NULL AS bad_date
FROM (SELECT *, {json_field_sql("date")} AS raw FROM records WHERE feed = 'tip')"""

EXPORTED_CHECKIN_COUNTS = f"""
WITH {EXPORT_TABLES}
SELECT {json_field_sql("business_id")} AS business_id,
       len(string_split({json_field_sql("date")}, ',')) AS checkin_count
FROM records WHERE feed = 'checkin'"""

LINE_ACCOUNTS = f"""
WITH {EXPORT_TABLES},
fates AS (
    SELECT feed, line_no, is_record,
           feed <> 'review' OR line_no IN (SELECT line_no FROM exported_reviews) AS is_complete
    FROM judged)
SELECT feed, count(line_no) AS lines_read, count(*) FILTER (NOT is_record) AS lines_rejected,
       count(*) FILTER (is_record AND NOT is_complete) AS records_dropped,
       count(*) FILTER (is_record AND is_complete) AS records_stored
FROM (VALUES ('business'), ('review'), ('user')) feeds(feed) LEFT JOIN fates USING (feed)
GROUP BY feed"""

REJECTED_LINES = rf"""
WITH {EXPORT_TABLES}
SELECT line_no, feed, line,
       CASE WHEN regexp_full_match(line, '[ \t]*') THEN 'blank line'
            WHEN NOT regexp_matches(line, '^[ \t]*\{{') THEN 'does not start a JSON object'
            WHEN NOT regexp_matches(line, '\}}[ \t]*$') THEN 'cut short or followed by more text'
            ELSE 'invalid JSON or more than one object' END AS reason
FROM judged WHERE NOT is_record"""

STRICT_VALIDATION_RESULTS = rf"""
WITH {EXPORT_TABLES}
SELECT feed, bad IS NULL AS accepted, if(bad IS NULL, good, 0) AS records, bad AS first_bad_line_no
FROM (SELECT feed, count(*) FILTER (is_record) AS good,
             min(line_no) FILTER (NOT is_record AND NOT regexp_full_match(line, '[ \t]*')) AS bad
      FROM judged GROUP BY feed)"""

FIELD_PROFILE = f"""
WITH {EXPORT_TABLES},
typed AS (
    SELECT feed, field, types_last_first[list_position(keys_last_first, field)] AS found
    FROM (SELECT feed, keys_last_first, unnest(list_distinct(keys_last_first)) AS field,
                 list_reverse(json_type(document, '$.*')) AS types_last_first
          FROM records))
SELECT feed, field,
       CASE WHEN found = 'VARCHAR' THEN 'string'
            WHEN found IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(found) END AS json_type,
       count(*) AS records, any_value(total) AS feed_records
FROM typed JOIN (SELECT feed, count(*) AS total FROM records GROUP BY feed) USING (feed)
GROUP BY ALL"""

REVIEWS_AFTER_CSV = f"""
WITH {CLEAN_TABLES}
SELECT nullif(review_id, '') AS review_id, nullif(user_id, '') AS user_id,
       nullif(business_id, '') AS business_id, stars, nullif(text, '') AS text,
       nullif(date, '') AS date
FROM complete"""

# Matches one quoted or unquoted CSV field and its trailing comma.
_CSV_FIELD = '(("[^"]*")+|[^,"]*),'

PERMISSIVE_CSV_REVIEWS = rf"""
WITH split AS (
    SELECT list_transform(
        regexp_extract_all(csv_text || ',', '{_CSV_FIELD}', 1),
        lambda f: nullif(if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f), '')) AS fields
    FROM review_csv WHERE NOT regexp_full_match(csv_text, '\s*'))
SELECT fields[1] AS review_id, fields[2] AS user_id, fields[3] AS business_id,
       {number("fields[4]")} AS stars, fields[5] AS text, fields[6] AS date
FROM split WHERE len(fields) <= 6"""
