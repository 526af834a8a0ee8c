"""DuckDB reference SQL for the expected results of the ``text`` queries."""

from starboard.plans.shared_sql import CLEAN_TABLES

TERM_TABLES = rf"""{CLEAN_TABLES},
term_counts AS (
    SELECT line_no, business_id, stars, term, count(*) AS n
    FROM (SELECT line_no, business_id, stars,
                 unnest(regexp_extract_all(lower(text), '[\pL\pN_]{{2,}}')) AS term FROM complete)
    GROUP BY ALL),
vocabulary AS (
    SELECT term, sum(n)::BIGINT AS total_count, count(*) AS doc_count,
           1 + ln((1 + (SELECT count(*) FROM complete)) / (1 + count(*))) AS idf
    FROM term_counts GROUP BY term ORDER BY total_count DESC, term LIMIT 1000),
weights AS (
    SELECT line_no, business_id, stars, term,
           n * idf / sqrt(sum(pow(n * idf, 2)) OVER (PARTITION BY line_no)) AS weight
    FROM term_counts JOIN vocabulary USING (term))"""

VOCABULARY = f"""
WITH {TERM_TABLES}
SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS term_index, total_count, doc_count, idf
FROM vocabulary"""

TERM_WEIGHTS = f"WITH {TERM_TABLES} SELECT line_no, term, weight FROM weights"

TERMS_BY_STAR = f"""
WITH {TERM_TABLES},
lifts AS (
    SELECT stars, term, total / texts AS mean_weight,
           total / texts - sum(total) OVER (PARTITION BY term) / (SELECT count(*) FROM complete)
               AS lift
    FROM (SELECT stars, term, sum(weight) AS total FROM weights GROUP BY ALL)
    JOIN (SELECT stars, count(*) AS texts FROM complete GROUP BY stars) USING (stars))
SELECT stars,
       row_number() OVER (PARTITION BY stars ORDER BY round(lift, 9) DESC, term)::INT AS rank,
       term, mean_weight, lift
FROM lifts QUALIFY rank <= 20"""

BUSINESS_KEYWORDS = f"""
WITH {TERM_TABLES},
scored AS (
    SELECT *, occurrences * ln((1 + (SELECT count(*) FROM rated)) / (1 + businesses)) AS score
    FROM (SELECT business_id, term, sum(n)::BIGINT AS occurrences,
                 count(*) OVER (PARTITION BY term) AS businesses
          FROM term_counts GROUP BY business_id, term))
SELECT business_id,
       row_number() OVER (PARTITION BY business_id
                          ORDER BY round(score, 9) DESC, term)::INT AS rank,
       term, occurrences, businesses, score
FROM scored QUALIFY rank <= 5"""
