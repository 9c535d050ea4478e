"""What some activity jobs return, as DuckDB statements over views named as the input tables."""

AS_OF_SQL = "DATE '2026-02-28'"
_WS = r"[\t\n\x0B\f\r\x{85}\p{Z}]"


def _norm(col: str) -> str:
    return f"lower(regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g'))"


ACTIVITY_IN_HOURS_SQL = "SELECT * FROM broker_activity WHERE hour(date) IN (7) AND dayofweek(date) IN (1)"
TOP_ACTIVE_BROKERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY rows DESC, broker_id) AS INTEGER) AS rank, broker_id, rows
FROM (SELECT broker_id, count(*) AS rows FROM broker_activity
      WHERE broker_id IS NOT NULL AND date_diff('month', CAST(date AS DATE), {AS_OF_SQL}) <= 2 GROUP BY 1)
ORDER BY rows DESC, broker_id LIMIT 10"""
ACTIVITY_DAILY_PARTITIONS_SQL = """
SELECT *, CAST(date AS DATE) AS activity_day FROM broker_activity WHERE date IS NOT NULL"""
# Identity clusters by reachability over shared normalised e-mails (a recursive closure, not label
# propagation): each id's cluster is the smallest id it reaches.
BROKER_IDENTITY_CLUSTERS_SQL = f"""
WITH RECURSIVE
pairs AS (SELECT DISTINCT broker_id, {_norm('b_mail')} AS mail FROM broker_activity WHERE broker_id IS NOT NULL),
links AS (SELECT DISTINCT a.broker_id AS x, b.broker_id AS y FROM pairs a JOIN pairs b ON a.mail = b.mail
          WHERE a.mail IS NOT NULL AND a.mail <> ''),
reach(x, y) AS (SELECT x, y FROM links UNION SELECT r.x, l.y FROM reach r JOIN links l ON l.x = r.y),
ids AS (SELECT DISTINCT broker_id FROM broker_activity WHERE broker_id IS NOT NULL),
cl AS (SELECT i.broker_id, least(i.broker_id, coalesce(min(r.y), i.broker_id)) AS cluster_id
       FROM ids i LEFT JOIN reach r ON r.x = i.broker_id GROUP BY i.broker_id)
SELECT c.broker_id, c.cluster_id,
       (SELECT count(*) FROM cl c2 WHERE c2.cluster_id = c.cluster_id) AS n_ids,
       (SELECT count(DISTINCT p.mail) FROM pairs p JOIN cl c3 ON c3.broker_id = p.broker_id
        WHERE c3.cluster_id = c.cluster_id AND p.mail IS NOT NULL AND p.mail <> '') AS n_mails
FROM cl c"""
