"""Reports for whoever looks after the scheduled jobs: the state of each day, what caused failures, and what to run again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from embudo.operators.graph import longest_levels
from embudo.plans.history import INSTANCE, duration_ms, lineage_closure, run_outcome, task_edges
from embudo.session import materialise


def final_state() -> Column:
    """State of a task instance's highest attempt; NULL when that attempt was killed."""
    return F.max(F.struct("attempt", "state"))["state"]


def job_day_report(spine: DataFrame, attempts: DataFrame) -> DataFrame:
    """One row per job and logical day that was expected or had a run: numbers of runs by outcome, retries, busy
    time, last error and overall status. Runs without a logical date are left out.

    ``spine`` holds the expected days, ``attempts`` the parsed logs with their failures. The attempts are summed up
    by task instance, run and day, so the logs are read once and every step is combined before its shuffle.
    """
    # smallest for the latest failure, then for the smallest text
    latest_first = F.transform("failures", lambda f: F.struct(f["ts"].isNull(), -F.unix_micros(f["ts"]), f["exception"].alias("exception")))
    instances = attempts.groupBy(*INSTANCE).agg(
        F.count("*").alias("attempts"), final_state().alias("state"), F.min("logical_date").alias("logical_date"),
        F.sum(duration_ms()).alias("busy_ms"), F.min(F.array_min(latest_first)).alias("error"))
    runs = instances.groupBy("dag_id", "run_id").agg(
        F.count("*").alias("tasks"), F.count_if(F.col("state") == "SUCCESS").alias("succeeded"),
        F.count_if(F.col("state") == "FAILED").alias("failed"), F.min("logical_date").alias("logical_date"),
        F.sum(F.col("attempts") - 1).alias("retries"), F.sum("busy_ms").alias("busy_ms"), F.min("error").alias("error"))
    outcome = F.col("outcome")
    days = (runs.where(F.col("logical_date").isNotNull())
            .select("dag_id", F.to_date("logical_date").alias("day"), run_outcome().alias("outcome"), "retries", "busy_ms", "error")
            .groupBy("dag_id", "day").agg(
                F.count("*").alias("runs"), F.count_if(outcome == "success").alias("succeeded"),
                F.count_if(outcome == "failed").alias("failed"), F.count_if(outcome == "incomplete").alias("incomplete"),
                F.sum("retries").alias("retries"), F.sum("busy_ms").alias("busy_ms"), F.min("error").alias("error")))
    expected = spine.select("dag_id", F.col("logical_date").alias("day")).distinct().withColumn("expected", F.lit(True))
    status = (F.when(F.col("runs").isNull(), "missing").when(F.col("failed") > 0, "failed")
              .when(F.col("incomplete") > 0, "incomplete").otherwise("ok"))
    numbers = ["runs", "succeeded", "failed", "incomplete", "retries", "busy_ms"]
    return expected.join(days, ["dag_id", "day"], "full").select(
        "dag_id", "day", F.coalesce("expected", F.lit(False)).alias("expected"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in numbers], F.col("error.exception").alias("last_error"),
        status.alias("status"))


def failure_root_causes(attempts: DataFrame, tasks: DataFrame) -> DataFrame:
    """Failed task instances without a failed ancestor in the same run, with the error of their highest attempt, how
    many tasks depend on them and how many of those failed too.

    An instance failed when its final state isn't SUCCESS, killed ones included. Tasks that ``tasks`` doesn't know
    neither have nor are ancestors.
    """
    error = F.try_element_at("failures", F.lit(-1))
    last = F.max_by(F.struct("state", error.alias("error")), "attempt")
    failed = materialise(attempts.groupBy(*INSTANCE).agg(last.alias("last"))
                         .where(F.coalesce(F.col("last.state") != "SUCCESS", F.lit(True)))
                         .select(*INSTANCE, F.col("last.state").alias("final_state"), "last.error.exception", "last.error.message"))
    known = tasks.select("dag_id", F.col("task_id").alias("ancestor")).distinct()
    closure = lineage_closure(tasks).select("dag_id", "ancestor", "descendant").join(known, ["dag_id", "ancestor"], "left_semi")
    keys = failed.select(*INSTANCE)
    both = (keys.withColumnRenamed("task_id", "ancestor").join(closure, ["dag_id", "ancestor"])
            .join(keys.withColumnRenamed("task_id", "descendant"), ["dag_id", "run_id", "descendant"]))
    # each pair of failures tells something about both of its instances
    ends = F.array(F.struct(F.col("ancestor").alias("task_id"), F.lit(1).alias("below"), F.lit(0).alias("above")),
                   F.struct(F.col("descendant").alias("task_id"), F.lit(0).alias("below"), F.lit(1).alias("above")))
    linked = (both.select("dag_id", "run_id", F.inline(ends)).groupBy(*INSTANCE)
              .agg(F.sum("below").alias("n_failed_downstream"), F.sum("above").alias("above")))
    downstream = closure.groupBy("dag_id", F.col("ancestor").alias("task_id")).agg(F.count("*").alias("n_downstream"))
    return (failed.join(linked, INSTANCE, "left").where(F.coalesce("above", F.lit(0)) == 0)
            .join(downstream, ["dag_id", "task_id"], "left")
            .select(*INSTANCE, "final_state", "exception", "message",
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_downstream", "n_failed_downstream")]))


def rerun_plan(attempts: DataFrame, tasks: DataFrame) -> DataFrame:
    """Task instances that must run again, because they failed or wait for one that must, and in which ``wave``.

    An instance waits for its task's ancestors in the same run. In scheduled runs, a task that depends on its past also
    waits for its own instance of the scheduled run before. The wave is one more than the highest wave waited for.

    The plan goes through the levels of the task graph, each over all runs at once. Within a level, the waves along a
    task's past follow from a running maximum: n instances after one in wave w, the wave is at least w + n. So the number of
    steps depends on the depth of the graph and not on the number of runs.
    """
    closure = materialise(lineage_closure(tasks).select("dag_id", "ancestor", "descendant"))
    known = tasks.groupBy("dag_id", "task_id").agg(F.max("depends_on_past").alias("depends_on_past"))
    levels = longest_levels(known.select("dag_id", F.col("task_id").alias("node")), task_edges(tasks))
    graph = known.join(levels.withColumnRenamed("node", "task_id"), ["dag_id", "task_id"])
    instances = attempts.groupBy(*INSTANCE).agg(
        final_state().alias("state"), F.min("logical_date").alias("logical_date"), F.min("run_type").alias("run_type"))
    instances = materialise(instances.join(graph, ["dag_id", "task_id"], "left").select(
        *INSTANCE, "logical_date", F.coalesce(F.col("state") != "SUCCESS", F.lit(True)).alias("failed"),
        F.coalesce(F.col("depends_on_past") & (F.col("run_type") == "scheduled"), F.lit(False)).alias("chained"),
        F.coalesce("level", F.lit(0)).alias("level")))

    past = Window.partitionBy("dag_id", "task_id").orderBy("logical_date", "run_id")
    so_far = past.rowsBetween(Window.unboundedPreceding, 0)
    plan = None
    for level in range((instances.agg(F.max("level")).first()[0] or 0) + 1):
        now = instances.where(F.col("level") == level)
        if plan is None:
            now = now.withColumn("above", F.lit(0))
        else:
            above = (plan.select("dag_id", "run_id", F.col("task_id").alias("ancestor"), "wave").join(closure, ["dag_id", "ancestor"])
                     .groupBy("dag_id", "run_id", F.col("descendant").alias("task_id")).agg(F.max("wave").alias("above")))
            now = now.join(above, INSTANCE, "left").withColumn("above", F.coalesce("above", F.lit(0)))
        must = F.col("failed") | (F.col("above") > 0)
        alone = now.where(~F.col("chained") & must).withColumn("wave", F.col("above") + 1)
        numbered = now.where("chained").withColumn("n", F.row_number().over(past))
        chained = numbered.withColumn("wave", F.col("n") + 1 + F.max(F.when(must, F.col("above") - F.col("n"))).over(so_far))
        found = materialise(alone.unionByName(chained.where(F.col("wave").isNotNull()).drop("n")).select(
            *INSTANCE, "failed", F.col("wave").cast("int").alias("wave")))
        plan = found if plan is None else plan.unionByName(found)
    return plan

