"""Checks of the scorecard's inputs, kept follow-ups and retention, on rows made up for the tests and on the odd sample."""

import datetime as dt
import json
from collections import Counter

from pyspark.sql import functions as F

from embudo import jobs
from embudo.functions.columns import parse_long_strict
from embudo.plans import insights
from embudo.sources import SCHEMAS
from tests.conftest import rows
from tests.oracle import diff, duckdb_rows
from tests.tables import write_tables

AS_OF = dt.date(2024, 5, 20)


def at(day, hour=9):
    return dt.datetime(2024, 5, 1, hour) + dt.timedelta(days=day - 1)


def test_every_broken_rule_is_counted_and_set_aside(spark, scratch):
    root = write_tables(
        spark, f"{scratch}/tables",
        broker_activity=[(1, "A@x.co ", "r", at(1), "Logueo", at(1)), (2, " ", "r", at(1), "logueo ", at(1)), (None, "b@x.co", "r", at(1), "other", at(1))],
        team_roster=[("a@X.co", "t"), ("new@x.co", "t"), ("new@x.co", "t"), ("new@x.co", "t"), (None, "t")],
        broker_leads=[(1, 1, None, None, "   "), (9, 1, None, None, "pendiente aprobacion habicredit"), (1, 2, None, None, ""), (1, 3, None, None, None)],
        broker_visits=[(1, 1, None, "confirmada"), (2, 1, None, None), (3, 1, None, "Confirmada")],
        broker_contacts=[("1", None, None, None), ("1.0", None, None, None), (" ", None, None, None), ("7", None, None, None), (None, None, None, None)])
    got = {(r.source, r.rule): (r["rows"], r.bad) for r in jobs.scorecard_input_check(spark, root, f"{scratch}/bad").collect()}
    assert len(got) == 26
    assert {k: v for k, v in got.items() if v[1]} == {
        ("broker_activity", "no broker"): (3, 2), ("broker_activity", "near miss"): (3, 1), ("team_roster", "no broker"): (5, 1),
        ("team_roster", "unknown broker"): (5, 3), ("team_roster", "repeated"): (5, 2), ("broker_leads", "unknown broker"): (4, 1),
        ("broker_leads", "near miss"): (4, 2), ("broker_visits", "near miss"): (3, 1), ("broker_contacts", "no broker"): (5, 3),
        ("broker_contacts", "unknown broker"): (5, 1)}
    aside = spark.read.parquet(f"{scratch}/bad").where("source = 'team_roster' AND rule = 'unknown broker'").collect()
    assert [(r.copies, json.loads(r.row)) for r in aside] == [(3, {"broker": "new@x.co", "team": "t"})]
    empty = write_tables(spark, f"{scratch}/empty")
    assert {(r["rows"], r.bad) for r in jobs.scorecard_input_check(spark, empty, f"{scratch}/none").collect()} == {(0, 0)}


def test_closings_are_scored_once_missing_or_double(spark, scratch):
    root = write_tables(
        spark, scratch,
        broker_activity=[(1, "a@x.co", "r1", at(2), "x", at(2)), (2, "a@x.co", "r2", at(2), "x", at(2)), (3, "b@x.co", "r1", at(2), "x", at(2)),
                         (4, "pad@x.co ", "r1", at(2), "x", at(2))],
        buyer_closings=[("A@x.co", "r1", at(2), at(1), 0), ("b@x.co", "r1", at(2), at(1), 0), ("b@x.co", "r1", at(2), at(1), 1),
                        ("b@x.co", "r1", at(3), at(1), 0), ("b@x.co", "r1", dt.datetime(2023, 1, 1), at(1), 0), (" ", "r1", at(2), at(1), 0)],
        agency_closings=[(None, "r1", at(2), None), ("pad@x.co", "r1", at(2), None)])
    got = {(r.broker, r.day.day): tuple(r)[2:] for r in jobs.closing_reconciliation(spark, root, AS_OF).collect()}
    assert got == {("a@x.co", 2): (1, 1, True, 2, "double"), ("b@x.co", 2): (2, 1, True, 1, "ok"), ("b@x.co", 3): (1, 1, False, 0, "missing"),
                   (None, 2): (2, 1, False, 0, "missing"), ("pad@x.co", 2): (1, 1, True, 0, "missing")}


def test_followups_are_kept_pending_or_missed(spark, scratch):
    plans = [(1, at(1)), (1, at(1, 11)), (1, at(4)), (1, at(6)), (2, at(1)), (2, at(14)), (2, at(13)), (8, at(13)), (None, at(1)), (1, None)]
    contacts = [("1", at(1, 7)), ("+1", at(9)), ("1.0", at(4)), ("2", at(9)), ("2", at(21)), (None, at(1))]
    root = write_tables(spark, scratch, broker_activity=[(1, "a", " R1", at(1), "x", at(1)), (2, "b", "r2", at(1), "x", at(1))],
                        broker_followups=[(b, day, "llamada") for b, day in plans], broker_contacts=[(b, day, None, None) for b, day in contacts])
    may = dt.date(2024, 5, 1)
    assert sorted(rows(jobs.followups_kept(spark, root, AS_OF)), key=str) == sorted([
        ("r1", may, 3, 1, 2, 0, 0, (0 + 5 + 3) / 3), ("r2", may, 3, 0, 0, 1, 2, None), (None, may, 1, 0, 0, 0, 1, None)], key=str)


def test_followups_match_a_plain_search(spark, odd):
    t = jobs.Tables(spark, odd)
    met = {}
    for r in t.broker_contacts.select(parse_long_strict(F.col("broker_id")).alias("b"), "fecha").where("b IS NOT NULL AND fecha IS NOT NULL").collect():
        met.setdefault(r.b, set()).add(r.fecha.date())
    rep = {r.broker_id: r.correo_comercial for r in jobs.broker_directory(spark, odd).where("broker_id IS NOT NULL").collect()}
    expected = Counter()
    for b, day in {(r.broker_id, r.fecha_seguimiento.date()) for r in t.broker_followups.collect() if r.broker_id is not None and r.fecha_seguimiento}:
        waits = [(d - day).days for d in met.get(b, ()) if day <= d <= jobs.DEFAULT_AS_OF]
        wait, late = min(waits, default=99), day + dt.timedelta(days=7) > jobs.DEFAULT_AS_OF
        expected[rep.get(b), day.replace(day=1), "on_day" if wait == 0 else "in_week" if wait <= 7 else "pending" if late else "missed"] += 1
    got = jobs.followups_kept(spark, odd).collect()
    assert {(r.comercial, r.month, c): r[c] for r in got for c in ("on_day", "in_week", "pending", "missed") if r[c]} == dict(expected)
    assert all(r.planned == r.on_day + r.in_week + r.pending + r.missed for r in got)


def test_retention_counts_pauses_and_quiet_months(spark, odd):
    months = {1: (1, 3), 2: (1,), 3: (3, 5), 4: (5,), None: (6,)}
    activity = spark.createDataFrame([(b, "m", "r", dt.datetime(2024, m, 9), "x", at(1)) for b, active in months.items() for m in active] * 2,
                                     SCHEMAS["broker_activity"])
    got = {(r.cohort.month, r.months_since): (r.brokers, r.active, r.share) for r in insights.broker_retention(activity).collect()}
    assert got == {(1, 0): (2, 2, 1.0), (1, 1): (2, 0, 0.0), (1, 2): (2, 1, 0.5), (1, 3): (2, 0, 0.0), (1, 4): (2, 0, 0.0),
                   (3, 0): (1, 1, 1.0), (3, 1): (1, 0, 0.0), (3, 2): (1, 1, 1.0), (5, 0): (1, 1, 1.0)}
    assert insights.broker_retention(activity.limit(0)).count() == 0
    cols, expected = duckdb_rows(odd, insights.BROKER_RETENTION_SQL)
    df = jobs.broker_retention(spark, odd)
    assert df.columns == cols and diff(expected, rows(df)) == ""
