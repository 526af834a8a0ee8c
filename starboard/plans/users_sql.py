"""DuckDB reference SQL for the expected results of the ``users`` queries."""

from starboard.plans.shared_sql import CLEAN_TABLES

USER_PROFILES = f"""
WITH {CLEAN_TABLES},
held AS (
    SELECT user_id, count(*) AS n, count(DISTINCT business_id) AS places, avg(stars) AS held_stars,
           avg(peers) AS peer_stars
    FROM (SELECT *, avg(stars) OVER (PARTITION BY business_id ORDER BY user_id
              ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP) AS peers
          FROM complete)
    GROUP BY user_id)
SELECT user_id, review_count AS stated_count, average_stars AS stated_stars,
       coalesce(n, 0) AS held_count, coalesce(places, 0) AS businesses, held_stars, peer_stars
FROM profiles LEFT JOIN held USING (user_id)"""

_DISTANCE = "pow(p.x - c.x, 2) + pow(p.y - c.y, 2) + pow(p.z - c.z, 2)"


def _assign_clusters_sql(centroids_table: str) -> str:
    return f"""
        SELECT p.*, cluster, {_DISTANCE} AS distance FROM points p, {centroids_table} c
        QUALIFY row_number() OVER (PARTITION BY line_no ORDER BY {_DISTANCE}, cluster) = 1"""


_CLUSTER_TABLES = f"""RECURSIVE {CLEAN_TABLES},
points AS MATERIALIZED (
    SELECT line_no, review_count::DOUBLE AS x, average_stars AS y, fans::DOUBLE AS z
    FROM user_rows WHERE review_count + average_stars + fans IS NOT NULL),
placed AS (
    SELECT *, row_number() OVER (ORDER BY x, y, z) - 1 AS place, count(*) OVER () AS m
    FROM (SELECT DISTINCT x, y, z FROM points)),
steps AS (
    SELECT 0 AS step, (row_number() OVER (ORDER BY place) - 1)::INT AS cluster, x, y, z,
           true AS moved
    FROM placed WHERE m >= 3 AND place IN (0, m // 2, m - 1)
    UNION ALL
    SELECT step + 1, cluster, coalesce(mx, x), coalesce(my, y), coalesce(mz, z),
           coalesce(abs(mx - x) + abs(my - y) + abs(mz - z) > 1e-11, false)
    FROM steps LEFT JOIN (
        SELECT cluster, avg(x) AS mx, favg(y) AS my, avg(z) AS mz
        FROM ({_assign_clusters_sql("steps")}) GROUP BY cluster) USING (cluster)
    WHERE step < 300 AND (SELECT bool_or(moved) FROM steps)),
centres AS MATERIALIZED (SELECT * FROM steps QUALIFY step = max(step) OVER ()),
members AS ({_assign_clusters_sql("centres")})"""

FIXED_START_CLUSTERS = f"""
WITH {_CLUSTER_TABLES}
SELECT cluster, count(line_no) AS members, c.x AS centre_review_count,
       c.y AS centre_average_stars, c.z AS centre_fans, coalesce(sum(distance), 0) AS cost
FROM centres c LEFT JOIN members USING (cluster) GROUP BY ALL"""

RATINGS_BY_CLUSTER = f"""
WITH {_CLUSTER_TABLES}
SELECT coalesce(cluster, -1) AS cluster, stars, count(*) AS reviews,
       count(DISTINCT user_id) AS reviewers, avg(size) AS avg_text_length
FROM complete
LEFT JOIN (SELECT user_id, cluster FROM profiles JOIN members USING (line_no)) USING (user_id)
GROUP BY 1, 2"""
