"""Reports on scheduled jobs against plain loops over the sample logs, and on histories made up for the tests."""

import datetime as dt
import os
from collections import defaultdict

import pytest

from embudo import jobs
from embudo.plans import operations as ops
from embudo.sources import SCHEMAS, Source
from embudo.sources.logs import attempts_with_failures
from tests.conftest import rows
from tests.tables import write_tables

DAY = "2024-03-0{}T00:00:00+00:00"


def log(run, task, attempt, state, error=None, second=0, dag="d"):
    """One made-up log file of a task attempt."""
    stamp = f"[2024-03-09T07:00:{second:02d}.000+0000] {{x.py:1}}"
    lines = [f"{stamp} INFO - Starting attempt {attempt} of 9"]
    if error:
        lines += [f"{stamp} ERROR - Task failed with exception", "Traceback (most recent call last):", error]
    if state:
        lines.append(f"[2024-03-09T07:00:{second + 2:02d}.000+0000] {{x.py:1}} INFO - Marking task as {state}.")
    return f"dag_id={dag}/run_id={run}/task_id={task}/attempt={attempt}.log", "\n".join(lines) + "\n"


def scheduled(day):
    return "scheduled__" + DAY.format(day)


def tasks(spark, *known, dag="d"):
    return spark.createDataFrame([(dag, t, "Op", None, 0, 0, past, up, None, None) for t, past, up in known], SCHEMAS["dag_tasks"])


def logs(spark, *files):
    return attempts_with_failures(spark.createDataFrame(list(files), SCHEMAS["task_logs"]))


def test_root_causes_leave_out_explained_failures(spark):
    graph = tasks(spark, ("a", False, []), ("b", False, ["a"]), ("c", False, ["b", "gone"]), ("e", False, []))
    r1, r2 = scheduled(1), scheduled(2)
    got = ops.failure_root_causes(logs(
        spark, log(r1, "a", 1, "UP_FOR_RETRY", "KeyError: first"), log(r1, "a", 2, "FAILED", "ValueError: no: rows", 5), log(r1, "b", 1, "SUCCESS"),
        log(r1, "c", 1, "FAILED", "KeyError: x"), log(r1, "e", 1, "UP_FOR_RETRY", "KeyError: x"), log(r1, "e", 2, None),
        log(r2, "a", 1, "SUCCESS"), log(r2, "c", 1, "FAILED", "Stopped"), log(r2, "gone", 1, "FAILED")), graph)
    assert sorted(rows(got), key=str) == sorted([
        ("d", r1, "a", "FAILED", "ValueError", "no: rows", 2, 1), ("d", r1, "e", None, None, None, 0, 0),
        ("d", r2, "c", "FAILED", "Stopped", "", 0, 0), ("d", r2, "gone", "FAILED", None, None, 0, 0)], key=str)
    assert ops.failure_root_causes(logs(spark, log(r1, "a", 1, "SUCCESS")), graph).count() == 0


def test_rerun_plan_follows_the_graph_and_the_past(spark):
    graph = tasks(spark, ("a", False, []), ("b", True, ["a"]), ("c", False, ["b"]))
    files = [log(scheduled(day), task, 1, "FAILED" if (day, task) in {(2, "a"), (4, "a"), (4, "c")} else "SUCCESS")
             for day in (1, 2, 3, 4) for task in "abc" if (day, task) != (3, "b")]
    files += [log("manual__" + DAY.format(5), "b", 1, "SUCCESS"), log(scheduled(1), "new", 1, None)]
    got = {(r.run_id[-25:-15], r.task_id): (r.failed, r.wave) for r in ops.rerun_plan(logs(spark, *files), graph).collect()}
    day = "2024-03-0{}".format
    assert got == {(day(2), "a"): (True, 1), (day(2), "b"): (False, 2), (day(2), "c"): (False, 3), (day(4), "a"): (True, 1),
                   (day(4), "b"): (False, 3), (day(4), "c"): (True, 4), (day(1), "new"): (True, 1)}
    assert ops.rerun_plan(logs(spark, log(scheduled(1), "a", 1, "SUCCESS")), graph).count() == 0


def test_rerun_plan_matches_a_plain_search(spark, sf001):
    t = jobs.Tables(spark, sf001)
    depends = {(r.dag_id, r.task_id) for r in t.dag_tasks.where("depends_on_past").collect()}
    above = defaultdict(set)
    for r in jobs.lineage_closure(spark, sf001).collect():
        above[r.dag_id, r.descendant].add(r.ancestor)
    days = {(r.dag_id, r.run_id): (r.run_type, r.logical_date) for r in jobs._attempts(t).collect()}
    states = {(r.dag_id, r.run_id, r.task_id): r.final_state for r in jobs.retry_summary(spark, sf001).collect()}
    waits, past = {}, defaultdict(list)
    for key in sorted(states, key=lambda k: (days[k[:2]][1] or dt.datetime.min, k[1])):
        dag, run, task = key
        waits[key] = [(dag, run, a) for a in above[dag, task] if (dag, run, a) in states]
        if (dag, task) in depends and days[dag, run][0] == "scheduled":
            waits[key] += past[dag, task][-1:]
            past[dag, task].append(key)
    wave = {}

    def wave_of(key):
        if key not in wave:
            highest = max(map(wave_of, waits[key]), default=0)
            wave[key] = highest + 1 if highest or states[key] != "SUCCESS" else 0
        return wave[key]

    expected = {(*key, states[key] != "SUCCESS", wave_of(key)) for key in states if wave_of(key)}
    got = rows(jobs.rerun_plan(spark, sf001))
    assert len(got) == len(expected) > 0 and set(got) == expected


def test_day_report_from_a_table_and_from_a_folder(spark, scratch):
    files = [log(scheduled(1), "a", 1, "UP_FOR_RETRY", "KeyError: x", 1), log(scheduled(1), "a", 2, "SUCCESS", None, 8),
             log(scheduled(2), "a", 1, "FAILED", "ZError: x", 4), log(scheduled(2), "b", 1, "FAILED", "AError: x", 4),
             log("manual__2024-03-02T10:00:00+00:00", "a", 1, "FAILED", "BError", 3), log(scheduled(3), "a", 1, None),
             log("odd", "a", 1, "FAILED", "KeyError: no day"), log(scheduled(9), "a", 1, "SUCCESS", dag="extra")]
    for path, body in files:
        os.makedirs(os.path.dirname(f"{scratch}/logs/{path}"), exist_ok=True)
        with open(f"{scratch}/logs/{path}", "w", encoding="utf-8") as out:
            out.write(body)
    start, end = dt.date(2024, 3, 1), dt.date(2024, 3, 4)
    root = write_tables(spark, f"{scratch}/tables", task_logs=files, dag_schedules=[("d", "@daily", start, end, True, None, None)])
    got = rows(jobs.job_day_report(spark, root))
    day = lambda n: dt.date(2024, 3, n)
    assert sorted(got) == [
        ("d", day(1), True, 1, 1, 0, 0, 1, 4000, "KeyError", "ok"), ("d", day(2), True, 2, 0, 2, 0, 0, 6000, "AError", "failed"),
        ("d", day(3), True, 1, 0, 0, 1, 0, 0, None, "incomplete"), ("d", day(4), True, 0, 0, 0, 0, 0, 0, None, "missing"),
        ("extra", day(9), False, 1, 1, 0, 0, 0, 2000, None, "ok")]
    assert sorted(rows(jobs.job_day_report(spark, Source(folder=root, logs=f"{scratch}/logs")))) == sorted(got)


def test_day_report_agrees_with_the_single_reports(spark, sf001):
    report = {(r.dag_id, r.day): r for r in jobs.job_day_report(spark, sf001).collect()}
    days = {(r.dag_id, r.run_id): r.logical_date for r in jobs._attempts(jobs.Tables(spark, sf001)).collect()}
    assert {k for k, r in report.items() if r.expected} == {(r.dag_id, r.logical_date) for r in jobs.calendar_spine(spark, sf001).collect()}
    counts = defaultdict(lambda: defaultdict(int))
    for r in jobs.run_outcomes(spark, sf001).collect():
        if days[r.dag_id, r.run_id]:
            counts[r.dag_id, days[r.dag_id, r.run_id].date()][r.outcome] += 1
    assert {k: (r.succeeded, r.failed, r.incomplete) for k, r in report.items() if r.runs} == {
        k: (c["success"], c["failed"], c["incomplete"]) for k, c in counts.items()}
    retries = sum(r.attempts - 1 for r in jobs.retry_summary(spark, sf001).collect() if days[r.dag_id, r.run_id])
    assert sum(r.retries for r in report.values()) == retries


@pytest.mark.parametrize("name", ["attempt_duration_outliers", "upstream_ready_runs", "dag_complete_prefix", "job_day_report"])
def test_logs_are_read_once(spark, sf001, name, monkeypatch):
    reads = []
    original = jobs.L.attempt_files
    monkeypatch.setattr(jobs.L, "attempt_files", lambda logs: reads.append(1) or original(logs))
    plan = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    # parsed and stored before, or scanned once by the plan itself
    assert len(reads) == 1 and plan.count("Relation [path") <= 1
