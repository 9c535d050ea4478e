"""Plan shape: filters reach the scans, no Python in the report, no cartesian product, shared
intermediates computed once, and log parsing without shuffles over a large tree."""

import datetime as dt

from pyspark.sql import functions as F

from embudo import jobs
from embudo.operators.timeline import changes
from embudo.sources import logs as L


def executed(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_scorecard_plan(spark, sf001):
    plan = executed(jobs.broker_scorecard(spark, sf001))
    assert "Python" not in plan and "Cartesian" not in plan and "BroadcastNestedLoop" not in plan
    # after materialising directory and funnel, only the four follow-up sources are scanned raw
    assert plan.count("FileScan parquet") <= 4
    # broker ratios are stored with the funnel, so its rows aren't shuffled by broker and day again
    assert "cvr_clientes_visitas_broker" in "".join(line for line in plan.split("\n") if "Scan ExistingRDD" in line)


def test_recency_filters_are_pushed_to_the_scan(spark, sf001):
    t = jobs.Tables(spark, sf001)
    from embudo.plans import scorecard as sc
    plan = sc.daily_activity(t.broker_activity, sc.broker_directory(t.broker_activity), jobs.DEFAULT_AS_OF) \
        ._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.split("\n") if "FileScan" in line and "GreaterThanOrEqual(date" in line]
    assert scans, plan


def test_log_parsing_does_not_shuffle_a_large_tree(spark, sf001):
    logs = jobs.Tables(spark, sf001).task_logs.repartition(16)
    plan = L.attempt_facts(logs)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1  # only the repartition made by this test


def shuffled_rows(df) -> list[int]:
    """Runs ``df`` and returns the number of rows that each of its shuffles wrote."""
    df.collect()
    found, left = [], [df._jdf.queryExecution().executedPlan()]
    while left:
        node = left.pop()
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            left.append(node.executedPlan())
        elif kind.endswith("QueryStageExec"):
            left.append(node.plan())
        elif kind != "ReusedExchangeExec":
            if kind == "ShuffleExchangeExec":
                found.append(node.metrics().apply("shuffleRecordsWritten").value())
            left += [node.children().apply(i) for i in range(node.children().size())]
    return found


def test_repeated_values_are_shuffled_once(spark):
    start = F.lit(dt.datetime(2024, 1, 1)).cast("timestamp_ntz")
    k = F.col("id").bitwiseAND(1)
    hours = spark.range(24 * 7 * 8).select(k.alias("k"), F.timestamp_add("HOUR", "id", start).alias("at"), k.cast("string").alias("v"))
    sizes = sorted(shuffled_rows(changes(hours, "k", "at", "v")))
    assert sizes[-1] == 24 * 7 * 8 and max(sizes[:-1]) == 2 * 8  # then one row per key and week


def test_assignment_periods_read_the_activity_once(spark, sf001):
    assert "FileScan" not in executed(jobs.rep_assignment_history(spark, sf001))


def test_closings_are_put_in_line_with_stored_rep_changes(spark, sf001):
    assert "b_commercial" not in executed(jobs.closing_attribution(spark, sf001))
