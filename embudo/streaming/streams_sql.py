"""DuckDB SQL stating what the streaming jobs' final tables hold once every file has arrived,
used to test them (tables as views named as the input tables)."""

from embudo.plans.history_sql import _q

STREAM_FILE_ARRIVAL_SQL = "SELECT broker_id, b_mail, b_commercial, date, type, loaded_at FROM broker_activity"
STREAM_BROKER_DAY_COUNTS_SQL = """
SELECT broker_id, CAST(date AS DATE) AS day, count(*) AS rows,
       count(*) FILTER (WHERE type = 'Logueo') AS logueos,
       count(*) FILTER (WHERE type = 'visita agendada') AS visitas,
       count(*) FILTER (WHERE type = 'oferta') AS ofertas
FROM broker_activity GROUP BY 1, 2"""
STREAM_LOG_INGEST_SQL = _q("SELECT dag_id, run_id, task_id, attempt, operator, start_ts, end_ts, state, exit_code "
                           "FROM facts")
STREAM_FAILED_ATTEMPTS_SQL = _q("""
SELECT f.dag_id, f.run_id, f.task_id, f.attempt, f.state,
       (SELECT CASE WHEN position(': ' IN l.last_line) > 0 THEN split_part(l.last_line, ': ', 1) ELSE l.last_line END
        FROM (SELECT arg_max(string_split(message, chr(10))[-1], seq) AS last_line FROM records r
              WHERE r.dag_id = f.dag_id AND r.run_id = f.run_id AND r.task_id = f.task_id AND r.attempt = f.attempt
                AND r.level = 'ERROR' AND starts_with(r.message, 'Task failed with exception')) l) AS exception
FROM facts f WHERE f.state IN ('FAILED', 'UP_FOR_RETRY')""")
