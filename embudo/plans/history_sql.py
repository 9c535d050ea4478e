"""DuckDB SQL stating what the log-tree and schedule jobs return, used to test them.

The log tree is read line by line here (continuations folded with a running count of
header lines), unlike the Spark jobs, which split each file's text at header lines; the
two agree only if both follow the same rules. Tables are views named as the input tables;
the run day is the jobs' default ``as_of``.
"""

AS_OF_SQL = "DATE '2026-02-28'"

_PATH = r"^dag_id=([^/]+)/run_id=([^/]+)/task_id=([^/]+)/attempt=([0-9]+)\.log$"
_HEADER = r"^\[(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3})\+0000\] \{([^:}]*):(\d+)\} (\w+) - (.*)$"
_KEYS = "dag_id, run_id, task_id, attempt"


def _first(pattern: str, group: int) -> str:
    return (f"arg_min(regexp_extract(first_line, '{pattern}', {group}), seq) "
            f"FILTER (WHERE regexp_matches(first_line, '{pattern}'))")


def _last(pattern: str, group: int) -> str:
    return (f"arg_max(regexp_extract(first_line, '{pattern}', {group}), seq) "
            f"FILTER (WHERE regexp_matches(first_line, '{pattern}'))")


LOG_CTES = f"""
files AS (
  SELECT regexp_extract(path, '{_PATH}', 1) AS dag_id, regexp_extract(path, '{_PATH}', 2) AS run_id,
         regexp_extract(path, '{_PATH}', 3) AS task_id, CAST(regexp_extract(path, '{_PATH}', 4) AS INTEGER) AS attempt,
         body, regexp_replace(replace(body, chr(13) || chr(10), chr(10)), '\\n$', '') AS text
  FROM task_logs WHERE regexp_matches(path, '{_PATH}')
),
split_lines AS (
  SELECT {_KEYS}, CASE WHEN body = '' THEN []::VARCHAR[] ELSE string_split(text, chr(10)) END AS arr FROM files
),
lines AS (
  SELECT {_KEYS}, CAST(generate_subscripts(arr, 1) AS BIGINT) AS line_no, unnest(arr) AS line FROM split_lines
),
flagged AS (
  SELECT *, regexp_matches(line, '{_HEADER}') AS is_header,
         sum(CASE WHEN regexp_matches(line, '{_HEADER}') THEN 1 ELSE 0 END)
           OVER (PARTITION BY {_KEYS} ORDER BY line_no) AS seq
  FROM lines
),
records AS (
  SELECT {_KEYS}, CAST(seq AS BIGINT) AS seq,
         max(CASE WHEN is_header THEN CAST(replace(regexp_extract(line, '{_HEADER}', 1), 'T', ' ') AS TIMESTAMP) END)
           AS ts,
         max(CASE WHEN is_header THEN regexp_extract(line, '{_HEADER}', 2) END) AS module,
         max(CASE WHEN is_header THEN CAST(regexp_extract(line, '{_HEADER}', 3) AS INTEGER) END) AS module_line,
         max(CASE WHEN is_header THEN regexp_extract(line, '{_HEADER}', 4) END) AS level,
         string_agg(CASE WHEN is_header THEN regexp_extract(line, '{_HEADER}', 5) ELSE line END, chr(10)
                    ORDER BY line_no) AS message,
         max(CASE WHEN is_header THEN regexp_extract(line, '{_HEADER}', 5) END) AS first_line
  FROM flagged WHERE seq > 0 GROUP BY {_KEYS}, seq
),
facts AS (
  SELECT {_KEYS},
    CAST({_first('^Starting attempt (\\d+) of (\\d+)', 2)} AS INTEGER) AS attempts_planned,
    CASE WHEN contains(run_id, '__') THEN split_part(run_id, '__', 1) END AS run_type,
    coalesce(CASE WHEN contains(run_id, '__') THEN
               CAST(TRY_CAST(regexp_extract(run_id, '.*__(.*)$', 1) AS TIMESTAMPTZ) AS TIMESTAMP) END,
             CAST(TRY_CAST({_first('^Executing <Task\\(([^)]*)\\): [^>]*> on (.*)', 2)} AS TIMESTAMPTZ)
                  AS TIMESTAMP)) AS logical_date,
    {_first('^Executing <Task\\(([^)]*)\\): [^>]*> on (.*)', 1)} AS operator,
    {_first('^.*?on host (\\S+)', 1)} AS host,
    arg_min(ts, seq) AS start_ts, arg_max(ts, seq) AS end_ts,
    {_last('^Marking task as ([A-Z_]+)\\.', 1)} AS state,
    CAST({_last('^Task exited with return code (-?\\d+)', 1)} AS INTEGER) AS exit_code
  FROM records GROUP BY {_KEYS}
),
durations AS (
  SELECT *, CAST(epoch_ms(end_ts) - epoch_ms(start_ts) AS BIGINT) AS duration_ms FROM facts
),
instances AS (
  SELECT dag_id, run_id, task_id, count(*) AS attempts, max(attempt) AS last_attempt,
         arg_max_null(state, attempt) AS final_state, min(start_ts) AS start_ts, max(end_ts) AS end_ts,
         min(logical_date) AS logical_date, min(run_type) AS run_type
  FROM facts GROUP BY 1, 2, 3
),
gaps AS (
  SELECT dag_id, run_id, task_id,
         epoch_ms(lead(start_ts) OVER (PARTITION BY dag_id, run_id, task_id ORDER BY attempt)) - epoch_ms(end_ts) AS gap
  FROM facts
),
upstreams AS (
  SELECT DISTINCT dag_id, task_id, unnest(list_distinct(upstream)) AS upstream FROM dag_tasks
)"""


def _q(select: str) -> str:
    return f"WITH {LOG_CTES}\n{select}"


LOG_SCAN_SQL = _q(f"SELECT {_KEYS}, line_no, line FROM lines")
LOG_RECORDS_SQL = _q(f"SELECT {_KEYS}, seq, ts, module, module_line, level, message FROM records")
ATTEMPT_FACTS_SQL = _q("SELECT * FROM facts")
RETRY_SUMMARY_SQL = _q("""
SELECT i.dag_id, i.run_id, i.task_id, i.attempts, i.last_attempt,
       CAST(coalesce((SELECT sum(g.gap) FROM gaps g WHERE g.dag_id = i.dag_id AND g.run_id = i.run_id
                      AND g.task_id = i.task_id), 0) AS BIGINT) AS wait_ms, i.final_state
FROM instances i""")
TASK_HEALTH_SQL = _q("""
SELECT dag_id, task_id, count(*) AS n, count(*) FILTER (WHERE state = 'SUCCESS') AS n_success,
       (count(*) FILTER (WHERE state = 'SUCCESS')) / count(*) AS success_rate,
       quantile_cont(duration_ms, 0.5) AS median_ms, max(duration_ms) AS max_ms
FROM durations GROUP BY 1, 2""")
FAILURE_SIGNATURES_SQL = _q(f"""
SELECT exception, msg AS message, count(*) AS n, count(DISTINCT ({_KEYS})) AS attempts,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT *, CASE WHEN position(': ' IN last_line) > 0 THEN split_part(last_line, ': ', 1) ELSE last_line END
                  AS exception,
             CASE WHEN position(': ' IN last_line) > 0 THEN substr(last_line, position(': ' IN last_line) + 2)
                  ELSE '' END AS msg
      FROM (SELECT *, string_split(message, chr(10))[-1] AS last_line FROM records
            WHERE level = 'ERROR' AND starts_with(message, 'Task failed with exception')))
GROUP BY 1, 2""")
LOG_LEVEL_DAILY_SQL = _q(f"""
SELECT dag_id, CAST(ts AS DATE) AS day, level, count(*) AS records,
       count(DISTINCT (run_id, task_id, attempt)) AS attempts
FROM records GROUP BY 1, 2, 3""")
SENSOR_WAITS_SQL = _q(f"""
SELECT {_KEYS}, count(*) FILTER (WHERE starts_with(first_line, 'Poking for')) AS pokes,
       CAST(epoch_ms(arg_max(ts, seq) FILTER (WHERE starts_with(first_line, 'Poking for')))
          - epoch_ms(arg_min(ts, seq) FILTER (WHERE starts_with(first_line, 'Poking for'))) AS BIGINT) AS wait_ms,
       bool_or(starts_with(first_line, 'Success criteria met')) AS satisfied
FROM records GROUP BY {_KEYS} HAVING count(*) FILTER (WHERE starts_with(first_line, 'Poking for')) > 0""")
RUN_OUTCOMES_SQL = _q("""
SELECT dag_id, run_id, count(*) AS tasks, count(*) FILTER (WHERE final_state = 'SUCCESS') AS succeeded,
       count(*) FILTER (WHERE final_state = 'FAILED') AS failed,
       count(*) - count(*) FILTER (WHERE final_state = 'SUCCESS') - count(*) FILTER (WHERE final_state = 'FAILED')
         AS unknown,
       CASE WHEN count(*) FILTER (WHERE final_state = 'SUCCESS') = count(*) THEN 'success'
            WHEN count(*) FILTER (WHERE final_state = 'FAILED') > 0 THEN 'failed' ELSE 'incomplete' END AS outcome,
       min(start_ts) AS start_ts, max(end_ts) AS end_ts
FROM instances GROUP BY 1, 2""")
RUNS_BY_BRANCH_SQL = _q("""
SELECT dag_id, run_id, CAST(min(logical_date) AS DATE) AS logical_date,
       CASE WHEN CAST(min(logical_date) AS DATE) < DATE '2025-12-01' THEN 'before' ELSE 'after' END AS branch
FROM facts GROUP BY 1, 2""")
ATTEMPT_DURATION_OUTLIERS_SQL = _q("""
SELECT d.dag_id, d.run_id, d.task_id, d.attempt, d.duration_ms, (d.duration_ms - m.med) / m.mad AS score
FROM durations d JOIN (
  SELECT t.dag_id, t.task_id, t.med, quantile_cont(abs(x.duration_ms - t.med), 0.5) AS mad
  FROM (SELECT dag_id, task_id, quantile_cont(duration_ms, 0.5) AS med FROM durations
        WHERE duration_ms IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 5) t
  JOIN durations x ON x.dag_id = t.dag_id AND x.task_id = t.task_id AND x.duration_ms IS NOT NULL
  GROUP BY 1, 2, 3) m ON m.dag_id = d.dag_id AND m.task_id = d.task_id
WHERE m.mad > 0 AND abs(d.duration_ms - m.med) > 5 * m.mad""")
XCOM_HANDOFF_SQL = _q(f"""
SELECT f.dag_id, f.run_id, f.task_id, f.attempt, u.upstream AS producer, x.value,
       CASE WHEN regexp_full_match(trim(x.value, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?[0-9]+')
            THEN TRY_CAST(trim(x.value, ' ' || chr(9) || chr(10) || chr(13)) AS BIGINT) END AS value_long
FROM facts f JOIN upstreams u ON u.dag_id = f.dag_id AND u.task_id = f.task_id
LEFT JOIN (SELECT dag_id, run_id, task_id, arg_max_null(value, (created_at, value)) AS value FROM xcom_values
           WHERE key = 'return_value' GROUP BY 1, 2, 3) x
  ON x.dag_id = f.dag_id AND x.run_id = f.run_id AND x.task_id = u.upstream""")
UPSTREAM_READY_RUNS_SQL = _q("""
SELECT s.dag_id, r.run_id, s.task_id, s.external_dag_id, s.external_task_id,
       EXISTS (SELECT 1 FROM facts o WHERE o.dag_id = s.external_dag_id AND o.task_id = s.external_task_id
               AND o.state = 'SUCCESS' AND o.logical_date = r.logical_date) AS ready
FROM (SELECT DISTINCT dag_id, task_id, external_dag_id, external_task_id FROM dag_tasks
      WHERE external_dag_id IS NOT NULL AND external_task_id IS NOT NULL) s
JOIN (SELECT dag_id, run_id, min(logical_date) AS logical_date FROM facts GROUP BY 1, 2) r ON r.dag_id = s.dag_id""")
SCHEDULE_LAG_SQL = _q("""
SELECT r.dag_id, r.run_id, r.ld + to_seconds(s.step) AS due_ts, r.first_start,
       (epoch_ms(r.first_start) - epoch_ms(r.ld + to_seconds(s.step))) / 1000.0 AS lag_s
FROM (SELECT dag_id, run_id, min(logical_date) AS ld, min(start_ts) AS first_start FROM facts
      WHERE run_type = 'scheduled' GROUP BY 1, 2) r
JOIN (SELECT dag_id, CASE WHEN schedule = '@daily' THEN 86400 WHEN schedule = '@hourly' THEN 3600
                          WHEN schedule = '@weekly' THEN 604800 WHEN schedule = '@once' THEN 0
                          WHEN NOT starts_with(schedule, '@')
                               AND len(regexp_split_to_array(trim(schedule), '\\s+')) = 5 THEN 86400 END AS step
      FROM dag_schedules) s ON s.dag_id = r.dag_id AND s.step IS NOT NULL""")
DEPENDS_ON_PAST_AUDIT_SQL = _q("""
SELECT dag_id, task_id, run_id, prev_run_id, prev_state FROM (
  SELECT i.*, lag(i.run_id) OVER w AS prev_run_id, lag(i.final_state) OVER w AS prev_state
  FROM instances i
  WHERE i.run_type = 'scheduled'
    AND (i.dag_id, i.task_id) IN (SELECT dag_id, task_id FROM dag_tasks WHERE depends_on_past)
  WINDOW w AS (PARTITION BY i.dag_id, i.task_id ORDER BY i.logical_date, i.run_id))
WHERE prev_run_id IS NOT NULL AND (prev_state IS NULL OR prev_state <> 'SUCCESS')""")
UPSTREAM_AUDIT_SQL = _q(f"""
SELECT a.dag_id, a.run_id, a.task_id, a.attempt,
       (SELECT min(trigger_rule) FROM dag_tasks t WHERE t.dag_id = a.dag_id AND t.task_id = a.task_id) AS trigger_rule,
       count(u.upstream) AS n_upstream, count(*) FILTER (WHERE u.st = 'SUCCESS') AS n_success,
       count(*) FILTER (WHERE u.st = 'FAILED') AS n_failed,
       CASE coalesce((SELECT min(trigger_rule) FROM dag_tasks t WHERE t.dag_id = a.dag_id AND t.task_id = a.task_id),
                     'all_success')
         WHEN 'all_success' THEN count(*) FILTER (WHERE u.st = 'SUCCESS') = count(u.upstream)
         WHEN 'one_failed' THEN count(*) FILTER (WHERE u.st = 'FAILED') >= 1
         WHEN 'all_done' THEN count(*) FILTER (WHERE u.upstream IS NOT NULL AND u.st IS NOT NULL) = count(u.upstream)
         WHEN 'always' THEN true END AS rule_met
FROM facts a
LEFT JOIN (SELECT a2.dag_id, a2.run_id, a2.task_id, a2.attempt, up.upstream,
                  (SELECT arg_max_null(o.state, o.attempt) FROM facts o
                   WHERE o.dag_id = a2.dag_id AND o.run_id = a2.run_id AND o.task_id = up.upstream
                     AND o.end_ts <= a2.start_ts) AS st
           FROM facts a2 JOIN upstreams up ON up.dag_id = a2.dag_id AND up.task_id = a2.task_id
           WHERE a2.start_ts IS NOT NULL) u
  ON u.dag_id = a.dag_id AND u.run_id = a.run_id AND u.task_id = a.task_id AND u.attempt = a.attempt
WHERE a.start_ts IS NOT NULL
GROUP BY a.dag_id, a.run_id, a.task_id, a.attempt""")

SPINE_CTE = f"""
spine AS (
  SELECT dag_id, CAST(d AS DATE) AS logical_date, CAST(d + INTERVAL 1 DAY AS DATE) AS interval_end
  FROM (SELECT dag_id, unnest(generate_series(CAST(start_date AS TIMESTAMP),
               CAST(coalesce(end_date, {AS_OF_SQL} - INTERVAL 1 DAY) AS TIMESTAMP), INTERVAL 1 DAY)) AS d
        FROM dag_schedules WHERE schedule = '@daily'
          AND start_date <= coalesce(end_date, CAST({AS_OF_SQL} - INTERVAL 1 DAY AS DATE)))
  UNION ALL
  SELECT dag_id, start_date, start_date FROM dag_schedules
  WHERE schedule = '@once' AND (end_date IS NULL OR end_date >= start_date)
)"""

CALENDAR_SPINE_SQL = f"WITH {SPINE_CTE}\nSELECT * FROM spine"
MISSING_RUNS_SQL = _q(f""", {SPINE_CTE.strip()}
SELECT s.dag_id, s.logical_date FROM spine s
WHERE NOT EXISTS (SELECT 1 FROM facts f WHERE f.dag_id = s.dag_id AND CAST(f.logical_date AS DATE) = s.logical_date)""")
DAG_COMPLETE_PREFIX_SQL = _q(f""", {SPINE_CTE.strip()},
ok_days AS (
  SELECT i.dag_id, CAST(r.ld AS DATE) AS logical_date, bool_and(coalesce(i.final_state = 'SUCCESS', false)) AS ok
  FROM instances i JOIN (SELECT dag_id, run_id, min(logical_date) AS ld FROM facts GROUP BY 1, 2) r
    ON r.dag_id = i.dag_id AND r.run_id = i.run_id
  WHERE i.run_type = 'scheduled' GROUP BY 1, 2
),
marked AS (
  SELECT s.dag_id, s.logical_date, coalesce(o.ok, false) AS ok FROM spine s
  LEFT JOIN ok_days o ON o.dag_id = s.dag_id AND o.logical_date = s.logical_date
)
SELECT m.dag_id, m.logical_date FROM marked m
WHERE m.logical_date < coalesce((SELECT min(b.logical_date) FROM marked b WHERE b.dag_id = m.dag_id AND NOT b.ok),
                                DATE '9999-12-31')""")
TEMPLATED_COMMANDS_SQL = f"""WITH {SPINE_CTE}
SELECT s.dag_id, s.logical_date, CAST(p.pos - 1 AS INTEGER) AS pos, p.item,
       replace(replace('echo {{ds}} {{file}}', '{{ds}}', strftime(s.logical_date, '%Y-%m-%d')), '{{file}}',
               coalesce(p.item, '')) AS text
FROM spine s JOIN (SELECT dag_id, generate_subscripts(param_files, 1) AS pos, unnest(param_files) AS item
                   FROM dag_schedules WHERE len(param_files) > 0) p ON p.dag_id = s.dag_id"""

# Peak overlap checked pairwise: the largest number of runs whose closed span contains the start of
# some run of the same job (an independent formulation of the sweep the job uses).
RUN_OVERLAP_SQL = _q("""
, spans AS (SELECT dag_id, run_id, min(start_ts) AS s, max(end_ts) AS e FROM facts
            WHERE start_ts IS NOT NULL AND end_ts IS NOT NULL GROUP BY 1, 2)
SELECT r.dag_id, (SELECT count(*) FROM spans x WHERE x.dag_id = r.dag_id) AS runs, max(r.n) AS peak_runs
FROM (SELECT a.dag_id, a.run_id, count(*) AS n FROM spans a JOIN spans b
        ON b.dag_id = a.dag_id AND b.s <= a.s AND b.e >= a.s GROUP BY 1, 2) r
GROUP BY r.dag_id""")
_EDGES = "edges AS (SELECT DISTINCT dag_id, unnest(upstream) AS src, task_id AS dst FROM dag_tasks)"
# All paths by recursion (bounded depth); shortest for the closure, longest for the levels.
_ALL_PATHS = f"""{_EDGES},
paths(dag_id, ancestor, descendant, depth) AS (
  SELECT dag_id, src, dst, 1 FROM edges
  UNION ALL
  SELECT p.dag_id, p.ancestor, e.dst, p.depth + 1 FROM paths p
  JOIN edges e ON e.dag_id = p.dag_id AND e.src = p.descendant WHERE p.depth < 64)"""
LINEAGE_CLOSURE_SQL = f"""WITH RECURSIVE {_ALL_PATHS}
SELECT dag_id, ancestor, descendant, CAST(min(depth) AS INTEGER) AS depth FROM paths GROUP BY 1, 2, 3"""
TASK_TOPO_LEVELS_SQL = f"""WITH RECURSIVE {_ALL_PATHS}
SELECT t.dag_id, t.task_id,
       CAST(coalesce((SELECT max(depth) FROM paths a WHERE a.dag_id = t.dag_id AND a.descendant = t.task_id), 0)
            AS INTEGER) AS level,
       (SELECT count(DISTINCT descendant) FROM paths a WHERE a.dag_id = t.dag_id AND a.ancestor = t.task_id)
         AS n_descendants
FROM (SELECT DISTINCT dag_id, task_id FROM dag_tasks) t"""

# Critical paths by enumerating every root-to-task path of each run (recursion), instead of the
# level-by-level dynamic programme the job uses.
DAG_CRITICAL_PATH_SQL = f"""WITH RECURSIVE {LOG_CTES},
{_EDGES},
nodes AS (SELECT DISTINCT dag_id, task_id AS node FROM dag_tasks
          UNION SELECT dag_id, src FROM edges
          UNION SELECT dag_id, task_id FROM facts),
roots AS (SELECT n.dag_id, n.node FROM nodes n
          WHERE NOT EXISTS (SELECT 1 FROM edges e WHERE e.dag_id = n.dag_id AND e.dst = n.node)),
runs AS (SELECT DISTINCT dag_id, run_id FROM facts),
dur AS (SELECT dag_id, run_id, task_id AS node, sum(coalesce(duration_ms, 0)) AS d FROM durations GROUP BY 1, 2, 3),
walks(dag_id, run_id, node, total, n) AS (
  SELECT r.dag_id, r.run_id, o.node, coalesce(d.d, 0), 1 FROM runs r JOIN roots o ON o.dag_id = r.dag_id
  LEFT JOIN dur d ON d.dag_id = r.dag_id AND d.run_id = r.run_id AND d.node = o.node
  UNION ALL
  SELECT w.dag_id, w.run_id, e.dst, w.total + coalesce(d.d, 0), w.n + 1 FROM walks w
  JOIN edges e ON e.dag_id = w.dag_id AND e.src = w.node
  LEFT JOIN dur d ON d.dag_id = w.dag_id AND d.run_id = w.run_id AND d.node = e.dst
  WHERE w.n < 64)
SELECT dag_id, run_id, CAST(max(total) AS BIGINT) AS critical_ms,
       CAST(arg_max(-n, (total, -n)) * -1 AS INTEGER) AS n_tasks_on_path
FROM walks GROUP BY 1, 2"""
