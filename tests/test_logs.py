"""Log-tree parsing: the Spark parser agrees with a plain line-by-line reading, and handles
the dirt of real trees. Log texts below are made up for the tests."""

import datetime as dt

from embudo import jobs
from embudo.sources import logs as L
from tests import logs_by_line as R
from tests.conftest import rows
from tests.oracle import diff
from tests.tables import write_tables

P = "dag_id=d1/run_id=scheduled__2024-01-01T00:00:00+00:00/task_id=t1/attempt={n}.log"


def h(ts: str, msg: str, level: str = "INFO", module: str = "taskinstance.py:1") -> str:
    return f"[2024-01-01T{ts}+0000] {{{module}}} {level} - {msg}"


def test_records_and_facts_match_line_reading(spark, sf001, odd):
    for root in (sf001, odd):
        t = jobs.Tables(spark, root)
        assert diff(R.records(root), rows(L.log_records(t.task_logs))) == ""
        assert diff(R.facts(root), rows(L.attempt_facts(t.task_logs))) == ""


def test_log_scan_lines_and_paths(spark, scratch):
    bodies = [
        (P.format(n=1), "pre line\r\n" + h("00:00:01.000", "Starting attempt 1 of 2") + "\r\n\r\n"),
        (P.format(n=2), ""),
        (P.format(n=3), h("00:00:01.000", "x") + "\n" + "[2024-01-01T00:0"),
        ("scheduler/2024-01-01/d1.py.log", h("00:00:01.000", "Processing /d/d1.py took 0.5 seconds")),
        ("dag_id=d1/run_id=r/task_id=t1/attempt=x.log", "ignored"),
    ]
    root = write_tables(spark, scratch, task_logs=bodies)
    got = sorted(rows(jobs.log_scan(spark, root).select("attempt", "line_no", "line")))
    assert got == [(1, 1, "pre line"), (1, 2, h("00:00:01.000", "Starting attempt 1 of 2")), (1, 3, ""),
                   (3, 1, h("00:00:01.000", "x")), (3, 2, "[2024-01-01T00:0")]
    run_ids = {r["run_id"] for r in jobs.log_scan(spark, root).collect()}
    assert run_ids == {"scheduled__2024-01-01T00:00:00+00:00"}


def test_records_fold_continuations_and_facts(spark, scratch):
    body = "\n".join([
        "before any header",
        h("00:00:01.000", "Starting attempt 2 of 3"),
        h("00:00:02.000", "Executing <Task(PythonOperator): t1> on 2024-01-01 00:00:00+00:00"),
        h("00:00:03.000", "Running <TaskInstance: d1.t1 scheduled [running]> on host abc123"),
        h("00:00:04.500", "Task failed with exception", "ERROR"),
        "Traceback (most recent call last):",
        "ValueError: bad input: column x",
        h("00:00:05.000", "Marking task as UP_FOR_RETRY. dag_id=d1"),
        h("00:00:06.000", "Task exited with return code 1"),
    ]) + "\n"
    killed = "\n".join([h("00:01:00.000", "Starting attempt 3 of 3"), h("00:01:10.000", "Poking for x ... "),
                        h("00:01:20.000", "Poking for x ... ")])
    root = write_tables(spark, scratch, task_logs=[(P.format(n=2), body), (P.format(n=3), killed),
                                                  (P.format(n=4), "no header here\n")])
    recs = {r["seq"]: r for r in jobs.log_records(spark, root).where("attempt = 2").collect()}
    assert len(recs) == 6 and recs[4]["message"].endswith("Traceback (most recent call last):\n"
                                                          "ValueError: bad input: column x")
    assert recs[4]["level"] == "ERROR" and recs[1]["module"] == "taskinstance.py" and recs[1]["module_line"] == 1
    facts = {r["attempt"]: r for r in L.attempt_facts(jobs.Tables(spark, root).task_logs).collect()}
    f2 = facts[2]
    assert (f2["attempts_planned"], f2["run_type"], f2["operator"], f2["host"], f2["state"], f2["exit_code"]) == \
        (3, "scheduled", "PythonOperator", "abc123", "UP_FOR_RETRY", 1)
    assert f2["start_ts"] == dt.datetime(2024, 1, 1, 0, 0, 1) and f2["end_ts"] == dt.datetime(2024, 1, 1, 0, 0, 6)
    assert facts[3]["state"] is None and facts[3]["exit_code"] is None
    assert set(facts) == {2, 3}
    rejected = rows(L.rejected_files(jobs.Tables(spark, root).task_logs).select("attempt", "reason"))
    assert rejected == [(4, "no header")]
    polls = rows(jobs.sensor_waits(spark, root).select("attempt", "pokes", "wait_ms", "satisfied"))
    assert polls == [(3, 2, 10000, False)]
    sig = rows(jobs.failure_signatures(spark, root).select("exception", "message", "n", "attempts"))
    assert sig == [("ValueError", "bad input: column x", 1, 1)]


def test_attempt_facts_job_writes_and_rewrites_the_table(spark, sf001, scratch):
    first = rows(jobs.attempt_facts(spark, sf001, out=scratch))
    second = rows(jobs.attempt_facts(spark, sf001, out=scratch))
    assert diff(first, second) == "" and len(first) == len(R.facts(sf001))
    rejected = spark.read.parquet(f"{scratch}/rejected").collect()
    assert [r["reason"] for r in rejected] == ["empty"]


def test_file_processing_stats(spark, scratch):
    body = "\n".join([h("00:00:01.000", "Processing /d/a.py took 0.5 seconds", module="processor.py:184"),
                      h("00:00:02.000", "Failed to import: /d/a.py", "ERROR", "processor.py:185"),
                      "Traceback (most recent call last):",
                      h("00:00:03.000", "Processing /d/a.py took 1.5 seconds", module="processor.py:184"),
                      h("00:00:04.000", "DAG(s) retrieved from /d/a.py "
                        + h("00:00:04.000", "Processing x took 9 seconds"))])
    root = write_tables(spark, scratch, task_logs=[("scheduler/2024-01-01/a.py.log", body)])
    assert rows(jobs.file_processing_stats(spark, root)) == [("/d/a.py", 2, 1, 0.5, 1.5, 2.0)]
