"""Run-history analytics over recorded scheduler logs.

Everything here reads facts parsed from the log tree (:mod:`embudo.sources.logs`) and the
job definitions; nothing runs or simulates a task. Aggregations group by task instance,
run or task, whose sizes are bounded by retries and schedules, and per-attempt facts are
parsed without any shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from embudo.operators.timeline import running_totals
from embudo.operators.runs import keyed_handoff, latest_value, readiness_gate, route_by_date
from embudo.session import ensure_checkpoints
from embudo.sources import logs as L

INSTANCE = ["dag_id", "run_id", "task_id"]


def _ms(later: Column, earlier: Column) -> Column:
    return F.unix_millis(later) - F.unix_millis(earlier)


def duration_ms() -> Column:
    return _ms(F.col("end_ts"), F.col("start_ts"))


# --- task instances and runs --------------------------------------------------------------

def retry_summary(attempts: DataFrame) -> DataFrame:
    """Per task instance: attempts, highest attempt number, milliseconds waited between
    consecutive attempts (next start minus this end; NULL terms skipped) and the state of the
    highest attempt (which may be NULL, or FAILED followed by a later re-run)."""
    order = Window.partitionBy(*INSTANCE).orderBy("attempt")
    gaps = attempts.withColumn("_gap", _ms(F.lead("start_ts").over(order), F.col("end_ts")))
    return gaps.groupBy(*INSTANCE).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max("attempt").alias("last_attempt"),
        F.coalesce(F.sum("_gap"), F.lit(0)).cast("long").alias("wait_ms"),
        F.max(F.struct("attempt", "state"))["state"].alias("final_state"))


def instance_spans(attempts: DataFrame) -> DataFrame:
    """Per task instance: final state plus earliest start and latest end of its attempts."""
    return attempts.groupBy(*INSTANCE).agg(
        F.max(F.struct("attempt", "state"))["state"].alias("final_state"),
        F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"),
        F.min("logical_date").alias("logical_date"), F.min("run_type").alias("run_type"))


def run_outcome() -> Column:
    """Outcome of a run from its numbers of ``tasks``, ``succeeded`` and ``failed``."""
    return (F.when(F.col("succeeded") == F.col("tasks"), "success")
            .when(F.col("failed") > 0, "failed").otherwise("incomplete"))


def run_outcomes(attempts: DataFrame) -> DataFrame:
    """Final state of every recorded run from its task instances."""
    inst = instance_spans(attempts)
    runs = inst.groupBy("dag_id", "run_id").agg(
        F.count(F.lit(1)).alias("tasks"),
        F.count_if(F.col("final_state") == "SUCCESS").alias("succeeded"),
        F.count_if(F.col("final_state") == "FAILED").alias("failed"),
        F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"))
    unknown = F.col("tasks") - F.col("succeeded") - F.col("failed")
    return runs.select("dag_id", "run_id", "tasks", "succeeded", "failed", unknown.alias("unknown"),
                       run_outcome().alias("outcome"), "start_ts", "end_ts")


def task_health(attempts: DataFrame) -> DataFrame:
    """Success rate and exact duration statistics per task across all recorded attempts."""
    return (attempts.withColumn("_d", duration_ms())
            .groupBy("dag_id", "task_id").agg(
                F.count(F.lit(1)).alias("n"),
                F.count_if(F.col("state") == "SUCCESS").alias("n_success"),
                F.median("_d").alias("median_ms"), F.max("_d").alias("max_ms"))
            .select("dag_id", "task_id", "n", "n_success",
                    (F.col("n_success") / F.col("n")).alias("success_rate"), "median_ms", "max_ms"))


def approx_task_duration_quantiles(attempts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of durations per task (mergeable sketches, so a
    task with a huge history never needs all its durations in one place)."""
    d = attempts.withColumn("_d", duration_ms()).where(F.col("_d").isNotNull())
    return d.groupBy("dag_id", "task_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("_d", 0.5, accuracy).alias("p50_ms"),
        F.percentile_approx("_d", 0.95, accuracy).alias("p95_ms"))


def attempt_duration_outliers(attempts: DataFrame, k: float = 5.0, min_n: int = 5) -> DataFrame:
    """Attempts whose duration is more than ``k`` median absolute deviations from their task's
    median (tasks with at least ``min_n`` durations and a positive deviation)."""
    d = attempts.withColumn("duration_ms", duration_ms()).where(F.col("duration_ms").isNotNull())
    med = d.groupBy("dag_id", "task_id").agg(F.median("duration_ms").alias("_med"),
                                             F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_n)
    dev = d.join(med, ["dag_id", "task_id"]).withColumn("_dev", F.abs(F.col("duration_ms") - F.col("_med")))
    mad = dev.groupBy("dag_id", "task_id").agg(F.median("_dev").alias("_mad"))
    return (dev.join(mad, ["dag_id", "task_id"])
            .where((F.col("_mad") > 0) & (F.col("_dev") > k * F.col("_mad")))
            .select("dag_id", "run_id", "task_id", "attempt", "duration_ms",
                    ((F.col("duration_ms") - F.col("_med")) / F.col("_mad")).alias("score")))


def run_overlap(attempts: DataFrame) -> DataFrame:
    """Peak number of simultaneously active runs per job; spans are closed, so a run ending
    when another starts overlaps it. Starts and ends are summed per instant and then along the job's
    time line, cut into slots so that a job's whole history is never in one task."""
    spans = (attempts.where(F.col("start_ts").isNotNull() & F.col("end_ts").isNotNull())
             .groupBy("dag_id", "run_id").agg(F.min("start_ts").alias("s"), F.max("end_ts").alias("e")))
    ends = F.array(F.struct(F.col("s").alias("ts"), F.lit(0).alias("kind"), F.lit(1).alias("delta")),
                   F.struct(F.col("e").alias("ts"), F.lit(1).alias("kind"), F.lit(-1).alias("delta")))
    points = spans.select("dag_id", F.inline(ends)).groupBy("dag_id", "ts", "kind").agg(
        F.sum("delta").alias("delta"), F.count_if(F.col("kind") == 0).alias("started"))
    return running_totals(points, ["dag_id"], "ts", {"active": F.col("delta")}, ["kind"]).groupBy("dag_id").agg(
        F.sum("started").alias("runs"), F.max("active").cast("long").alias("peak_runs"))


def runs_by_branch(attempts: DataFrame, cutoff: dt.date, before: str = "before",
                   after: str = "after") -> DataFrame:
    """Each recorded run sent to exactly one branch: ``before`` when its logical day is
    strictly before ``cutoff``, else ``after`` (a NULL day goes after)."""
    runs = attempts.groupBy("dag_id", "run_id").agg(F.to_date(F.min("logical_date")).alias("logical_date"))
    return route_by_date(runs, F.col("logical_date"), cutoff, before, after)


def schedule_lag(attempts: DataFrame, schedules: DataFrame) -> DataFrame:
    """Seconds between when a scheduled run became due (logical date plus one interval) and its
    first attempt's start; runs of jobs without a known interval are skipped."""
    s = F.col("schedule")
    five_fields = F.size(F.split(F.trim(s), r"\s+")) == 5
    interval_s = (F.when(s == "@daily", 86400).when(s == "@hourly", 3600).when(s == "@weekly", 7 * 86400)
                  .when(s == "@once", 0).when(~s.startswith("@") & five_fields, 86400))
    sched = schedules.select("dag_id", interval_s.alias("_step")).where(F.col("_step").isNotNull())
    runs = (attempts.where(F.col("run_type") == "scheduled")
            .groupBy("dag_id", "run_id").agg(F.min("logical_date").alias("_ld"),
                                             F.min("start_ts").alias("first_start")))
    due = F.timestamp_add("SECOND", F.col("_step"), F.col("_ld"))
    return (runs.join(sched, "dag_id")
            .select("dag_id", "run_id", due.alias("due_ts"), "first_start",
                    (_ms(F.col("first_start"), due) / 1000.0).alias("lag_s")))


def depends_on_past_audit(attempts: DataFrame, tasks: DataFrame) -> DataFrame:
    """Task instances of depends-on-past tasks whose previous scheduled instance (by logical
    date) had not succeeded."""
    dop = tasks.where(F.col("depends_on_past")).select("dag_id", "task_id").distinct()
    inst = instance_spans(attempts.where(F.col("run_type") == "scheduled")).join(dop, ["dag_id", "task_id"],
                                                                                   "left_semi")
    order = Window.partitionBy("dag_id", "task_id").orderBy("logical_date", "run_id")
    prev = (inst.withColumn("prev_run_id", F.lag("run_id").over(order))
            .withColumn("prev_state", F.lag("final_state").over(order)))
    return (prev.where(F.col("prev_run_id").isNotNull()
                       & (F.col("prev_state").isNull() | (F.col("prev_state") != "SUCCESS")))
            .select("dag_id", "task_id", "run_id", "prev_run_id", "prev_state"))


# --- dependencies between tasks -------------------------------------------------------------

def task_upstreams(tasks: DataFrame) -> DataFrame:
    """(dag_id, task_id, upstream) for each distinct upstream id of each task."""
    return (tasks.select("dag_id", "task_id", F.explode(F.array_distinct("upstream")).alias("upstream"))
            .distinct())


def upstream_states_at_start(attempts: DataFrame, tasks: DataFrame) -> DataFrame:
    """For each attempt start and each distinct upstream task of its job's task: the state of the
    upstream task's highest attempt (same run) that ended at or before that start, else NULL.

    An as-of join without pairs: upstream ends and downstream starts of one (run, upstream task)
    are merged into a single time line, ends ordered before starts at the same instant, and a
    running maximum of (attempt, state) over the ends is read at every start. Each time line
    holds only that run's attempts of the two tasks.
    """
    starts = (attempts.where(F.col("start_ts").isNotNull())
              .join(task_upstreams(tasks), ["dag_id", "task_id"])
              .select("dag_id", "run_id", "upstream", F.col("start_ts").alias("at"), F.lit(1).alias("kind"),
                      "task_id", "attempt", F.lit(None).cast("struct<attempt:int,state:string>").alias("done")))
    ends = attempts.where(F.col("end_ts").isNotNull()).select(
        "dag_id", "run_id", F.col("task_id").alias("upstream"), F.col("end_ts").alias("at"), F.lit(0).alias("kind"),
        F.lit(None).cast("string").alias("task_id"), F.lit(None).cast("int").alias("attempt"),
        F.struct("attempt", "state").alias("done"))
    line = (Window.partitionBy("dag_id", "run_id", "upstream").orderBy("at", "kind")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    merged = starts.unionByName(ends).withColumn("best", F.max("done").over(line))
    return merged.where(F.col("kind") == 1).select(
        "dag_id", "run_id", "task_id", "attempt", "upstream", F.col("best.state").alias("u_state"))


def upstream_audit(attempts: DataFrame, tasks: DataFrame) -> DataFrame:
    """For each attempt start, the upstream tasks' states at that moment (state of their highest
    attempt ended by then) and whether the task's trigger rule was met."""
    starts = attempts.where(F.col("start_ts").isNotNull()).select(*INSTANCE, "attempt")
    rules = tasks.select("dag_id", "task_id", "trigger_rule").distinct()
    states = upstream_states_at_start(attempts, tasks)
    per = (starts.join(states, [*INSTANCE, "attempt"], "left")
           .groupBy(*INSTANCE, "attempt").agg(
               F.count("upstream").alias("n_upstream"),
               F.count_if(F.col("u_state") == "SUCCESS").alias("n_success"),
               F.count_if(F.col("u_state") == "FAILED").alias("n_failed"),
               F.count_if(F.col("upstream").isNotNull() & F.col("u_state").isNotNull()).alias("_n_state")))
    rule = F.coalesce(F.col("trigger_rule"), F.lit("all_success"))
    met = (F.when(rule == "all_success", F.col("n_success") == F.col("n_upstream"))
           .when(rule == "one_failed", F.col("n_failed") >= 1)
           .when(rule == "all_done", F.col("_n_state") == F.col("n_upstream"))
           .when(rule == "always", F.lit(True)))
    return (per.join(rules, ["dag_id", "task_id"], "left")
            .select(*INSTANCE, "attempt", "trigger_rule", "n_upstream", "n_success", "n_failed",
                    met.alias("rule_met")))


def xcom_handoff(attempts: DataFrame, tasks: DataFrame, xcoms: DataFrame) -> DataFrame:
    """Each attempt with the last value each of its upstream tasks pushed in the same run
    (latest push; ties go to the larger text), and that value as a 64-bit integer."""
    pushed = xcoms.where(F.col("key") == "return_value").withColumnRenamed("task_id", "producer")
    latest = latest_value(pushed, ["dag_id", "run_id", "producer"], ["created_at"], "value")
    pairs = (attempts.select(*INSTANCE, "attempt")
             .join(task_upstreams(tasks).withColumnRenamed("upstream", "producer"), ["dag_id", "task_id"]))
    return keyed_handoff(pairs, latest, ["dag_id", "run_id", "producer"]).select(
        *INSTANCE, "attempt", "producer", "value", "value_long")


def upstream_ready_runs(attempts: DataFrame, tasks: DataFrame) -> DataFrame:
    """For each sensor task and each run of its job: whether the awaited task of the other job
    has a successful attempt for the same logical instant."""
    sensors = (tasks.where(F.col("external_dag_id").isNotNull() & F.col("external_task_id").isNotNull())
               .select("dag_id", "task_id", "external_dag_id", "external_task_id").distinct())
    runs = attempts.groupBy("dag_id", "run_id").agg(F.min("logical_date").alias("logical_date"))
    ok = attempts.where(F.col("state") == "SUCCESS").select(
        F.col("dag_id").alias("external_dag_id"), F.col("task_id").alias("external_task_id"), "logical_date")
    ready, waiting = readiness_gate(sensors.join(runs, "dag_id"),
                                    ok, ["external_dag_id", "external_task_id", "logical_date"])
    cols = ["dag_id", "run_id", "task_id", "external_dag_id", "external_task_id"]
    return (ready.select(*cols, F.lit(True).alias("ready"))
            .unionByName(waiting.select(*cols, F.lit(False).alias("ready"))))


# --- records ----------------------------------------------------------------------------------

def failure_signatures(records: DataFrame) -> DataFrame:
    """Failure records grouped by the exception class and message of their last line."""
    fails = records.where((F.col("level") == "ERROR") & F.col("message").rlike(L.FAILURE))
    exception, message = L.failure_signature(F.col("message"))
    return (fails.select(exception.alias("exception"), message.alias("message"), "ts", *L.KEYS)
            .groupBy("exception", "message").agg(
                F.count(F.lit(1)).alias("n"),
                F.count_distinct(*L.KEYS).alias("attempts"),
                F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))


def log_level_daily(records: DataFrame) -> DataFrame:
    """Record counts per job, UTC day and level, with the number of contributing attempts."""
    return records.groupBy("dag_id", F.to_date("ts").alias("day"), "level").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("run_id", "task_id", "attempt").alias("attempts"))


# Scheduler messages about definition files.
PROCESSED = r"^Processing (.+) took ([0-9.]+) seconds"
IMPORT_FAILED = r"^Failed to import: (.+)"


def file_processing_stats(task_logs: DataFrame) -> DataFrame:
    """Per definition file: processing passes, import failures and processing seconds."""
    files = task_logs.where(F.col("path").rlike(L.SCHEDULER_PATH))
    recs = files.select(F.inline(L.records_of(L.text_of(F.col("body")))))
    first_line = F.substring_index(F.col("message"), "\n", 1)
    passes = F.regexp_extract(first_line, PROCESSED, 1)
    fails = F.regexp_extract(first_line, IMPORT_FAILED, 1)
    typed = recs.select(
        F.when(first_line.rlike(PROCESSED), passes).when(first_line.rlike(IMPORT_FAILED), fails).alias("file"),
        first_line.rlike(PROCESSED).alias("_pass"),
        F.when(first_line.rlike(PROCESSED), F.regexp_extract(first_line, PROCESSED, 2).try_cast("double"))
        .alias("_s")).where(F.col("file").isNotNull())
    return typed.groupBy("file").agg(
        F.count_if("_pass").alias("passes"), F.count_if(~F.col("_pass")).alias("failures"),
        F.min("_s").alias("min_s"), F.max("_s").alias("max_s"), F.sum("_s").alias("total_s"))


# --- task graphs ----------------------------------------------------------------------------------

def task_edges(tasks: DataFrame) -> DataFrame:
    """(dag_id, src, dst): an edge from each distinct upstream id to its task; ids naming no task
    of the job still form edges."""
    return task_upstreams(tasks).select("dag_id", F.col("upstream").alias("src"), F.col("task_id").alias("dst"))


def lineage_closure(tasks: DataFrame) -> DataFrame:
    """Every ancestor-descendant task pair of each job's graph with the shortest path length."""
    from embudo.operators.graph import transitive_closure
    return transitive_closure(task_edges(tasks)).select(
        "dag_id", "ancestor", "descendant", F.col("depth").cast("int").alias("depth"))


def task_topo_levels(tasks: DataFrame) -> DataFrame:
    """Per task: length of the longest upstream chain leading to it, and the number of distinct
    tasks reachable from it."""
    from embudo.operators.graph import longest_levels
    nodes = tasks.select("dag_id", F.col("task_id").alias("node")).distinct()
    levels = longest_levels(nodes, task_edges(tasks))
    below = lineage_closure(tasks).groupBy("dag_id", F.col("ancestor").alias("node")).agg(
        F.count_distinct("descendant").alias("n_descendants"))
    return (levels.join(below, ["dag_id", "node"], "left")
            .select("dag_id", F.col("node").alias("task_id"), F.col("level").cast("int").alias("level"),
                    F.coalesce("n_descendants", F.lit(0)).cast("long").alias("n_descendants")))


def dag_critical_path(attempts: DataFrame, tasks: DataFrame) -> DataFrame:
    """Per run: the largest sum of task durations along any path from a root to a task, and the
    number of tasks on the longest such path with the fewest tasks.

    A task's duration in a run is the sum of its attempts' durations (NULL terms 0; tasks without
    attempts 0). Nodes are processed level by level (longest-path levels of the job's graph), so
    every node's best predecessor is final when it is reached; each level is one join over all runs.
    """
    from embudo.operators.graph import longest_levels
    edges = task_edges(tasks)
    nodes = (tasks.select("dag_id", F.col("task_id").alias("node"))
             .unionByName(edges.select("dag_id", F.col("src").alias("node")))
             .unionByName(attempts.select("dag_id", F.col("task_id").alias("node"))).distinct())
    levels = longest_levels(nodes, edges)
    dur = attempts.groupBy("dag_id", "run_id", F.col("task_id").alias("node")).agg(
        F.sum(F.coalesce(duration_ms(), F.lit(0))).alias("dur"))
    runs = attempts.select("dag_id", "run_id").distinct()
    run_nodes = (runs.join(levels, "dag_id").join(dur, ["dag_id", "run_id", "node"], "left")
                 .withColumn("dur", F.coalesce("dur", F.lit(0)).cast("long")))
    ensure_checkpoints(attempts.sparkSession)
    run_nodes = run_nodes.checkpoint(eager=True)
    top = levels.agg(F.max("level")).first()[0] or 0
    best = run_nodes.where(F.col("level") == 0).select(
        "dag_id", "run_id", "node", F.struct(F.col("dur").alias("d"), F.lit(-1).alias("m")).alias("b"))
    for level in range(1, top + 1):
        cur = run_nodes.where(F.col("level") == level)
        preds = cur.join(edges.select("dag_id", F.col("dst").alias("node"), "src"), ["dag_id", "node"])
        pb = (preds.join(best.select("dag_id", "run_id", F.col("node").alias("src"), "b"),
                         ["dag_id", "run_id", "src"])
              .groupBy("dag_id", "run_id", "node").agg(F.max("b").alias("pb")))
        new = (cur.join(pb, ["dag_id", "run_id", "node"], "left")
               .select("dag_id", "run_id", "node",
                       F.struct((F.col("dur") + F.coalesce(F.col("pb.d"), F.lit(0))).alias("d"),
                                (F.coalesce(F.col("pb.m"), F.lit(0)) - 1).alias("m")).alias("b")))
        best = best.unionByName(new.checkpoint(eager=True))
    return (best.groupBy("dag_id", "run_id").agg(F.max("b").alias("b"))
            .select("dag_id", "run_id", F.col("b.d").cast("long").alias("critical_ms"),
                    (-F.col("b.m")).cast("int").alias("n_tasks_on_path")))
