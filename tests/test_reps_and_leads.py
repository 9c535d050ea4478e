"""Reps and client leads over time, on rows made up for the tests and against SQL over the sample data."""

import datetime as dt
import random

import pytest

from embudo import jobs
from embudo.operators.medians import exact_medians
from embudo.operators.timeline import as_of, changes, last_before, periods
from embudo.plans import leads, reps
from embudo.plans import scorecard as sc
from embudo.sources import SCHEMAS
from tests.conftest import rows
from tests.oracle import diff, duckdb_rows

T0 = dt.datetime(2024, 5, 1)


def at(hours: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


def activity(spark, *noted):
    return spark.createDataFrame([(b, mail, rep, at(h), "Logueo", at(h)) for b, mail, rep, h in noted], SCHEMAS["broker_activity"])


def test_assignment_periods_of_a_returning_rep(spark):
    got = reps.assignment_history(activity(
        spark, (1, "x", " Ana@x.co", 0), (1, "x", "ana@x.co\t", 0), (1, "x", "ANA@x.co", 30), (1, "x", None, 31), (1, "x", " ", 32),
        (1, "x", "zoe@x.co", 40), (1, "x", "ben@x.co", 40), (1, "x", "ana@x.co", 40.5), (2, "x", "zoe@x.co", 5), (None, "x", "zoe@x.co", 5)))
    assert sorted(rows(got)) == [(1, 1, "ana@x.co", at(0), at(40)), (1, 2, "ben@x.co", at(40), at(40.5)),
                                 (1, 3, "ana@x.co", at(40.5), None), (2, 1, "zoe@x.co", at(5), None)]


def test_closings_take_the_rep_of_their_time(spark):
    known = activity(spark, (1, " B@x.co", "ana@x.co", 10), (2, "b@x.co", "zoe@x.co", 50), (2, "b@x.co", "ben@x.co", 50),
                     (2, "b@x.co", None, 60))
    buyer = spark.createDataFrame([("b@X.co ", rep, at(h) if h is not None else None, None, 0) for rep, h in
                                   [("ana@x.co", 9), ("Ana@x.co", 10), ("Ana@x.co", 10), ("ana@x.co", 50), ("ben@x.co", 70), (None, 70),
                                    ("ana@x.co", None)]], SCHEMAS["buyer_closings"])
    agency = spark.createDataFrame([(None, "ana@x.co", at(20), None), ("  ", "ana@x.co", at(20), None), ("new@x.co", "ana@x.co", at(20), None)],
                                   SCHEMAS["agency_closings"])
    got = sorted(rows(reps.closing_attribution(buyer, agency, known)), key=str)
    assert got == sorted([
        ("agency", None, at(20), "ana@x.co", None, "unknown"), ("agency", None, at(20), "ana@x.co", None, "unknown"),
        ("agency", "new@x.co", at(20), "ana@x.co", None, "unknown"),
        ("buyer", "b@x.co", at(9), "ana@x.co", None, "unknown"),
        ("buyer", "b@x.co", at(10), "ana@x.co", "ana@x.co", "match"), ("buyer", "b@x.co", at(10), "ana@x.co", "ana@x.co", "match"),
        ("buyer", "b@x.co", at(50), "ana@x.co", "ben@x.co", "other rep"),
        ("buyer", "b@x.co", at(70), "ben@x.co", "ben@x.co", "match"), ("buyer", "b@x.co", at(70), None, "ben@x.co", "unknown")], key=str)


def test_timeline_operators_match_a_plain_loop(spark):
    rng = random.Random(7)
    line = sorted({(rng.randrange(3), at(rng.randrange(400) / 7), rng.choice(["a", "b"])) for _ in range(500)})
    df = spark.createDataFrame(line, "k int, at timestamp_ntz, v string")
    held = {}
    for k, t, v in line:
        held.setdefault((k, t), v)
    expected, number = [], {}
    for (k, t), v in sorted(held.items()):
        if not expected or expected[-1][0] != k or expected[-1][2] != v:
            if expected and expected[-1][0] == k:
                expected[-1][4] = t
            number[k] = number.get(k, 0) + 1
            expected.append([k, number[k], v, t, None])
    assert sorted(rows(periods(df, "k", "at", "v"))) == [tuple(e) for e in expected]
    asked = spark.createDataFrame([(k, at(h)) for k in (0, 1, 9, None) for h in range(-1, 60)], "k int, t timestamp_ntz")
    got = as_of(asked, "k", "t", df.withColumnRenamed("at", "t"), "v").collect()
    assert len(got) == 4 * 61
    for row in got:
        past = [(t, v) for (k, t), v in held.items() if k == row.k and t <= row.t]
        assert row.v == (max(past)[1] if past else None)
    first = last_before(df.where("k = 0").dropDuplicates(["at"]), "k", "at", df["at"], "next", backwards=True).where("next IS NULL")
    assert [r["at"] for r in first.collect()] == [max(t for k, t, _ in line if k == 0)]


def test_changes_over_weeks_ties_and_repeats(spark):
    week = 24 * 7
    line = [(1, 0, "b"), (1, 0, "a"), (1, 0, "a"), (1, 1, "a"), (1, week, "a"), (1, 3 * week, "a"), (1, 3 * week + 1, "b"), (1, 4 * week, "b"),
            (1, 4 * week, "c"), (1, 5 * week, "a"), (2, 5 * week, "a"), (2, 5 * week, "a")]
    df = spark.createDataFrame([(k, at(h), v) for k, h, v in line], "k int, at timestamp_ntz, v string")
    assert sorted(rows(changes(df, "k", "at", "v"))) == [(1, at(0), "a"), (1, at(3 * week + 1), "b"), (1, at(5 * week), "a"), (2, at(5 * week), "a")]
    assert rows(changes(df.limit(0), "k", "at", "v")) == []


def test_median_of_large_and_small_groups(spark):
    df = spark.createDataFrame([("odd", v) for v in (5, 1, 9)] + [("even", v) for v in (-30, 4, 7, 100)] + [("ties", 3)] * 4 + [(None, 2)],
                               "g string, v long").selectExpr("struct(g) AS g", "v")
    assert {r.g.g: r.m for r in exact_medians(df, "g", "v", 5, "m").collect()} == {"odd": 5.0, "even": 5.5, "ties": 3.0, None: 2.0}


def lead_rows(spark, states):
    return spark.createDataFrame(states, SCHEMAS["broker_leads"])


def test_merged_batches_give_one_table_in_any_order(spark):
    states = [(1, 10, at(0), at(1), "buscando"), (1, 10, at(0), at(5), "cerrado"), (2, 10, at(0), at(5), "aplazado"), (1, 11, None, None, None),
              (1, 11, None, None, "buscando"), (1, 12, at(2), at(3), "x"), (3, 12, at(1), at(3), "y"), (4, None, at(1), at(3), "y")]
    expected = [(10, 2, at(0), at(5), "aplazado"), (11, 1, None, None, "buscando"), (12, 1, at(2), at(3), "x")]
    batches = [lead_rows(spark, states[i::3]) for i in range(3)]
    for n, order in enumerate([(0, 1, 2), (2, 1, 0), (1, 1, 2, 0, 1)]):
        for i in order:
            got = leads.merge_lead_states(batches[i], f"lead_case_{n}")
        assert sorted(rows(got)) == expected


def test_a_stopped_merge_leaves_the_table_and_can_be_repeated(spark, monkeypatch):
    old, new = lead_rows(spark, [(1, 1, at(0), at(0), "old")]), lead_rows(spark, [(1, 1, at(0), at(9), "new"), (1, 2, at(0), at(0), "new")])
    leads.merge_lead_states(old, "lead_stop_case")

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(type(spark), "sql", stop)  # after the rows are written, before the catalog points to them
        with pytest.raises(KeyboardInterrupt):
            leads.merge_lead_states(new, "lead_stop_case")
    assert [r.status for r in spark.table("lead_stop_case").collect()] == ["old"]
    assert sorted(r.nid for r in leads.merge_lead_states(new, "lead_stop_case").where("status = 'new'").collect()) == [1, 2]


def test_stage_transitions_count_steps_and_clients(spark):
    got = leads.stage_transitions(lead_rows(spark, [
        (1, 1, None, at(0), "a"), (1, 1, None, at(0), "a"), (1, 1, None, at(12), "b"), (1, 1, None, at(36), "a"), (1, 1, None, at(96), "b"),
        (1, 2, None, at(0), "a"), (1, 2, None, at(24), "b"), (1, 3, None, at(0), "b"), (1, 3, None, at(0), None), (1, 4, None, at(0), "a"),
        (1, None, None, at(0), "a"), (1, 4, None, None, "b")]))
    assert sorted(rows(got), key=str) == sorted([("a", "b", 3, 2, 1.0), ("b", "a", 1, 1, 1.0), (None, "b", 1, 1, 0.0)], key=str)


def test_a_day_without_date_enters_every_running_total(spark):
    got = jobs.wl.postponed_leads_running(lead_rows(spark, [
        (1, 1, None, None, "aplazado"), (1, 2, None, None, "aplazado"), (1, 3, None, at(0), "aplazado"), (1, 3, None, at(48), "aplazado"),
        (2, 3, None, at(48), "aplazado"), (2, 3, None, at(48), "Aplazado")]))
    assert sorted(rows(got), key=str) == sorted([(1, None, 2, 2), (1, at(0).date(), 1, 3), (1, at(48).date(), 1, 4), (2, at(48).date(), 1, 1)], key=str)


def test_scorecard_core_has_all_columns_but_the_flags(spark, sf001):
    columns = jobs.broker_scorecard(spark, sf001).columns
    assert jobs.scorecard_core(spark, sf001).columns == columns[:27] == sc.CORE_COLUMNS


CASES = [("rep_assignment_history", reps.REP_ASSIGNMENT_HISTORY_SQL), ("closing_attribution", reps.CLOSING_ATTRIBUTION_SQL),
         ("lead_current_state", leads.LEAD_CURRENT_STATE_SQL), ("lead_stage_transitions", leads.LEAD_STAGE_TRANSITIONS_SQL)]


@pytest.mark.parametrize("name,sql", CASES, ids=[n for n, _ in CASES])
def test_matches_sql(spark, odd, name, sql):
    cols, expected = duckdb_rows(odd, sql)
    df = getattr(jobs, name)(spark, odd)
    assert df.columns == cols and diff(expected, rows(df)) == ""
