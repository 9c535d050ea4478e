"""Run-history analytics on hand-built attempt histories (job and task names made up)."""

import datetime as dt

from embudo.plans import history as H
from tests.conftest import rows

SCHEMA = ("dag_id string, run_id string, task_id string, attempt int, attempts_planned int, run_type string, "
          "logical_date timestamp, operator string, host string, start_ts timestamp, end_ts timestamp, "
          "state string, exit_code int")
TASKS = ("dag_id string, task_id string, operator string, trigger_rule string, retries int, retry_delay_s int, "
         "depends_on_past boolean, upstream array<string>, external_dag_id string, external_task_id string")
T0 = dt.datetime(2024, 1, 1)


def att(task, n, start_s, end_s, state, run="scheduled__2024-01-01", dag="d", logical=T0):
    s = T0 + dt.timedelta(seconds=start_s) if start_s is not None else None
    e = T0 + dt.timedelta(seconds=end_s) if end_s is not None else None
    return (dag, run, task, n, 3, run.split("__")[0], logical, "Op", "h", s, e, state, 0)


def test_retry_summary_keeps_counting_across_reruns(spark):
    a = spark.createDataFrame([att("t", 1, 0, 10, "UP_FOR_RETRY"), att("t", 2, 15, 20, "UP_FOR_RETRY"),
                               att("t", 3, 26, 30, "FAILED"), att("t", 4, 100, 110, "UP_FOR_RETRY"),
                               att("t", 5, 115, None, "UP_FOR_RETRY"), att("t", 6, 130, 140, "FAILED")], SCHEMA)
    got = rows(H.retry_summary(a))
    assert got == [("d", "scheduled__2024-01-01", "t", 6, 6, 5 * 1000 + 6 * 1000 + 70 * 1000 + 5 * 1000, "FAILED")]


def test_upstream_audit_always_rule_met_before_upstream(spark):
    a = spark.createDataFrame([att("up", 1, 10, 20, "SUCCESS"), att("down", 1, 5, 8, "SUCCESS"),
                               att("down", 2, 25, 30, "SUCCESS"), att("fail", 1, 40, 50, "FAILED"),
                               att("alarm", 1, 60, 61, "SUCCESS")], SCHEMA)
    t = spark.createDataFrame([("d", "up", "Op", None, 0, 0, False, [], None, None),
                               ("d", "down", "Op", "always", 0, 0, False, ["up", "up"], None, None),
                               ("d", "fail", "Op", None, 0, 0, False, ["down"], None, None),
                               ("d", "alarm", "Op", "one_failed", 0, 0, False, ["fail", "ghost"], None, None)], TASKS)
    got = {(r["task_id"], r["attempt"]): tuple(r)[5:] for r in H.upstream_audit(a, t).collect()}
    assert got[("down", 1)] == (1, 0, 0, True)
    assert got[("down", 2)] == (1, 1, 0, True)
    assert got[("up", 1)] == (0, 0, 0, True)
    assert got[("fail", 1)] == (1, 1, 0, True)
    assert got[("alarm", 1)] == (2, 0, 1, True)


def test_run_overlap_closed_spans(spark):
    a = spark.createDataFrame([att("t", 1, 0, 10, "SUCCESS", run="r1"), att("t", 1, 10, 20, "SUCCESS", run="r2"),
                               att("t", 1, 21, 30, "SUCCESS", run="r3"), att("t", 1, 25, None, "SUCCESS", run="r4")],
                              SCHEMA)
    assert rows(H.run_overlap(a)) == [("d", 3, 2)]


def test_critical_path_and_levels(spark):
    a = spark.createDataFrame([att("a", 1, 0, 10, "SUCCESS"), att("b", 1, 10, 40, "SUCCESS"),
                               att("c", 1, 10, 20, "SUCCESS"), att("c", 2, 20, 40, "SUCCESS"),
                               att("d", 1, 40, 41, "SUCCESS")], SCHEMA)
    t = spark.createDataFrame([("d", "a", "Op", None, 0, 0, False, [], None, None),
                               ("d", "b", "Op", None, 0, 0, False, ["a"], None, None),
                               ("d", "c", "Op", None, 0, 0, False, ["a"], None, None),
                               ("d", "d", "Op", None, 0, 0, False, ["b", "c"], None, None),
                               ("d", "e", "Op", None, 0, 0, False, ["d", "missing"], None, None)], TASKS)
    assert rows(H.dag_critical_path(a, t)) == [("d", "scheduled__2024-01-01", 10_000 + 30_000 + 1_000, 3)]
    levels = {r["task_id"]: (r["level"], r["n_descendants"]) for r in H.task_topo_levels(t).collect()}
    assert levels == {"a": (0, 4), "b": (1, 2), "c": (1, 2), "d": (2, 1), "e": (3, 0)}
    pairs = {(r["ancestor"], r["descendant"]): r["depth"] for r in H.lineage_closure(t).collect()}
    assert pairs[("a", "e")] == 3 and pairs[("missing", "e")] == 1 and len(pairs) == 10


def test_lineage_of_a_fan_out(spark):
    t = spark.createDataFrame([("g", "1", "Op", None, 0, 0, False, [], None, None),
                               ("g", "2", "Op", None, 0, 0, False, ["1"], None, None),
                               ("g", "3", "Op", None, 0, 0, False, ["2"], None, None),
                               ("g", "4", "Op", None, 0, 0, False, ["2"], None, None),
                               ("g", "5", "Op", None, 0, 0, False, ["3"], None, None)], TASKS)
    got = rows(H.lineage_closure(t))
    assert len(got) == 8 and max(r[3] for r in got) == 3


def test_xcom_handoff_takes_latest_push(spark):
    a = spark.createDataFrame([att("consumer", 1, 0, 1, "SUCCESS")], SCHEMA)
    t = spark.createDataFrame([("d", "consumer", "Op", None, 0, 0, False, ["producer", "silent"], None, None)], TASKS)
    x = spark.createDataFrame([("d", "scheduled__2024-01-01", "producer", "return_value", "0", T0),
                               ("d", "scheduled__2024-01-01", "producer", "return_value", " 24 ", T0 +
                                dt.timedelta(seconds=5)),
                               ("d", "scheduled__2024-01-01", "producer", "other", "99", T0 + dt.timedelta(seconds=9))],
                              "dag_id string, run_id string, task_id string, key string, value string, "
                              "created_at timestamp_ntz")
    got = {r["producer"]: (r["value"], r["value_long"]) for r in H.xcom_handoff(a, t, x).collect()}
    assert got == {"producer": (" 24 ", 24), "silent": (None, None)}
    assert got["producer"][1] - 22 == 2


def test_task_health_median_and_outliers(spark):
    durations = [10, 11, 12, 13, 100]
    a = spark.createDataFrame([att("t", 1, 0, d, "SUCCESS" if d < 50 else "FAILED", run=f"r{i}")
                               for i, d in enumerate(durations)], SCHEMA)
    health = rows(H.task_health(a))
    assert health == [("d", "t", 5, 4, 0.8, 12000.0, 100000)]
    out = rows(H.attempt_duration_outliers(a).select("duration_ms", "score"))
    assert out == [(100000, (100000 - 12000) / 1000)]


def test_levels_reject_a_cycle(spark):
    import pytest
    t = spark.createDataFrame([("c", "x", "Op", None, 0, 0, False, ["y"], None, None),
                               ("c", "y", "Op", None, 0, 0, False, ["x"], None, None)], TASKS)
    with pytest.raises(ValueError):
        H.task_topo_levels(t).collect()
    assert len(rows(H.lineage_closure(t))) == 4


def test_branch_and_readiness_splits_lose_no_rows(spark):
    import os
    from embudo import jobs
    from embudo.sources import logs as L
    root = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    t = jobs.Tables(spark, root)
    facts = L.attempt_facts(t.task_logs)
    runs = facts.select("dag_id", "run_id").distinct()
    branches = jobs.runs_by_branch(spark, root)
    assert branches.count() == runs.count() == branches.select("dag_id", "run_id").distinct().count()
    sensors = (t.dag_tasks.where("external_dag_id is not null and external_task_id is not null")
               .select("dag_id", "task_id").distinct())
    expected = sensors.join(runs, "dag_id").count()
    ready = jobs.upstream_ready_runs(spark, root)
    assert expected > 0 and ready.count() == expected
    assert ready.where("ready").count() + ready.where("not ready").count() == expected
