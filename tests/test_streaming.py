"""Streams: restarts neither lose nor double rows, late rows are dropped once their day has
closed, and stream results equal the batch computation over the same files."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from embudo import jobs
from embudo.sources import logs as L
from embudo.sources.tables import SCHEMAS
from embudo.streaming import jobs as stj
from tests.conftest import rows
from tests.oracle import diff
from tests.tables import write_tables

ACTIVITY = pa.schema([("broker_id", pa.int64()), ("b_mail", pa.string()), ("b_commercial", pa.string()),
                      ("date", pa.timestamp("us")), ("type", pa.string()), ("loaded_at", pa.timestamp("us"))])


def land(folder: str, name: str, rows_: list[tuple]) -> None:
    """Drops one more activity file into the arrival folder (made-up rows)."""
    table = pa.Table.from_pylist([dict(zip(ACTIVITY.names, r)) for r in rows_], schema=ACTIVITY)
    pq.write_table(table, os.path.join(folder, f"broker_activity-{name}.parquet"))


def a(bid, day, kind="Logueo", hour=9):
    t = dt.datetime(2024, 1, day, hour)
    return (bid, "m@x.co", "r@x.co", t, kind, t)


def test_landing_survives_restarts_without_loss_or_duplicates(spark, scratch):
    inbox, out = f"{scratch}/in", f"{scratch}/out"
    os.makedirs(inbox)
    land(inbox, "1", [a(1, 1), a(1, 1), a(2, 2)])
    assert len(rows(stj.file_arrival(spark, inbox, out))) == 3
    land(inbox, "2", [a(3, 3, "oferta")])
    assert len(rows(stj.file_arrival(spark, inbox, out))) == 4
    again = rows(stj.file_arrival(spark, inbox, out))
    assert sorted(again, key=str) == sorted([a(1, 1), a(1, 1), a(2, 2), a(3, 3, "oferta")], key=str)


def test_daily_window_emits_closed_days_and_drops_late_rows(spark, scratch):
    inbox, out = f"{scratch}/in", f"{scratch}/out"
    os.makedirs(inbox)
    land(inbox, "1", [a(1, 1), a(1, 1, "oferta"), a(1, 5)])
    first = {(r["broker_id"], r["day"].day): r["rows"] for r in stj.daily_window(spark, inbox, out).collect()}
    assert first == {(1, 1): 2}
    land(inbox, "2", [a(1, 1), a(1, 10)])
    second = {(r["broker_id"], r["day"].day): (r["rows"], r["ofertas"]) for r in
              stj.daily_window(spark, inbox, out).collect()}
    assert second == {(1, 1): (2, 1), (1, 5): (1, 0)}


def test_day_counts_keep_state_across_restarts(spark, scratch):
    inbox, out = f"{scratch}/in", f"{scratch}/out"
    os.makedirs(inbox)
    land(inbox, "1", [a(1, 1), a(None, 1, "visita agendada")])
    stj.broker_day_counts(spark, inbox, out)
    land(inbox, "2", [a(1, 1, "oferta"), a(1, 1)])
    got = sorted(rows(stj.broker_day_counts(spark, inbox, out)), key=str)
    assert got == sorted([(1, dt.date(2024, 1, 1), 3, 2, 0, 1), (None, dt.date(2024, 1, 1), 1, 0, 1, 0)], key=str)


def test_counts_stay_right_over_compactions_and_restarts(spark, scratch):
    inbox, out = f"{scratch}/in", f"{scratch}/out"
    os.makedirs(inbox)

    def take_in():
        stj.start_broker_day_counts(spark, inbox, out, max_files=1, compact_every=2).awaitTermination()
        return sorted(rows(stj.current_counts(spark, out)), key=str)

    for name in "123":
        land(inbox, name, [a(1, 1), a(None, int(name))])
    first, day = dt.date(2024, 1, 1), lambda n: (None, dt.date(2024, 1, n), 1, 1, 0, 0)
    assert take_in() == sorted([(1, first, 3, 3, 0, 0), day(1), day(2), day(3)], key=str)
    land(inbox, "4", [a(1, 1, "oferta")])
    assert take_in() == sorted([(1, first, 4, 3, 0, 1), day(1), day(2), day(3)], key=str)
    assert sorted(r.batch_id for r in spark.read.parquet(f"{out}/compacted").collect()) == [1, 3]


def test_stream_results_equal_batch(spark, sf001, scratch):
    t = jobs.Tables(spark, sf001)
    batch_counts = (t.broker_activity.groupBy("broker_id", jobs.F.to_date("date").alias("day"))
                    .agg(*stj._activity_counts(t.broker_activity)))
    assert diff(rows(batch_counts), rows(jobs.stream_broker_day_counts(spark, sf001, out=f"{scratch}/c"))) == ""
    facts = L.attempt_facts(t.task_logs)
    ingest = jobs.stream_log_ingest(spark, sf001, out=f"{scratch}/l")
    assert diff(rows(facts.select(*ingest.columns)), rows(ingest)) == ""
    alerts = rows(jobs.stream_failed_attempts(spark, sf001, out=f"{scratch}/f"))
    failing = facts.where("state in ('FAILED', 'UP_FOR_RETRY')").count()
    assert len(alerts) == failing and all(r[5] for r in alerts if r[4] == "FAILED")
    landed = jobs.stream_file_arrival(spark, sf001, out=f"{scratch}/a")
    assert diff(rows(t.broker_activity), rows(landed)) == ""


def test_readiness_join_releases_each_run_once(spark, scratch):
    day = dt.datetime(2024, 1, 1)

    def wait(run, started, attempt=1):
        return ("job", run, "wait", attempt, day, "up", "load", started)

    def done(ended, state="SUCCESS"):
        return ("up", "load", "u1", day, state, ended)

    inbox = f"{scratch}/in"
    # made-up runs: one waits an hour, one restarts, one begins after the success is too old
    write_tables(spark, inbox, sensor_starts=[
        wait("r1", day), wait("r2", day), wait("r2", day + dt.timedelta(minutes=30), 2),
        wait("late", day + dt.timedelta(days=5))])
    assert rows(stj.readiness_join(spark, inbox, f"{scratch}/out")) == []
    spark.createDataFrame([done(day + dt.timedelta(minutes=5), "FAILED"), done(day + dt.timedelta(hours=1)),
                           done(day + dt.timedelta(hours=2))], SCHEMAS["task_events"]).write.mode("append").parquet(
        f"{inbox}/task_events.parquet")
    # the stream restarts between the two sides
    got = stj.readiness_join(spark, inbox, f"{scratch}/out").collect()
    assert sorted((r["run_id"], r["attempt"], r["wait_s"]) for r in got) == [("r1", 1, 3600.0), ("r2", 2, 1800.0)]


def test_readiness_join_releases_runs_of_the_sample(spark, sf001, scratch):
    got = jobs.stream_readiness_join(spark, sf001, out=scratch)
    assert 0 < got.count() == got.select("dag_id", "run_id", "task_id").distinct().count()


@pytest.mark.parametrize("scheme", ["", "file:", "file://"])
def test_folder_tables_stream_from_their_folder(spark, sf001, scratch, scheme):
    source = jobs.Tables(spark, sf001).broker_activity
    source.repartition(3).write.parquet(f"{scratch}/tables/broker_activity.parquet")
    landed = stj.file_arrival(spark, f"{scheme}{scratch}/tables", f"{scratch}/out")
    assert diff(rows(source), rows(landed)) == ""


def test_log_ingest_across_restarts_equals_batch(spark, sf001, scratch):
    inbox, out = f"{scratch}/in", f"{scratch}/out"
    os.makedirs(inbox)
    logs = pq.read_table(f"{sf001}/task_logs.parquet")
    half = logs.num_rows // 2
    pq.write_table(logs.slice(0, half), f"{inbox}/task_logs-1.parquet")
    first = stj.log_ingest(spark, inbox, out).count()
    pq.write_table(logs.slice(half), f"{inbox}/task_logs-2.parquet")
    ingested = rows(stj.log_ingest(spark, inbox, out))
    again = rows(stj.log_ingest(spark, inbox, out))
    batch = rows(L.attempt_facts(jobs.Tables(spark, sf001).task_logs))
    assert 0 < first < len(batch)
    assert diff(batch, ingested) == "" and diff(batch, again) == ""
