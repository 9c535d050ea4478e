"""Restated counts, scores under other settings and the offer outlook, on rows made up for the tests."""

import datetime as dt

import pytest

from embudo import jobs
from embudo.__main__ import arguments
from embudo.plans import outlook, revisions
from embudo.plans import scorecard as sc
from embudo.plans.settings import DEFAULTS, ReportSettings
from embudo.sources import SCHEMAS
from tests.conftest import rows

DAY = dt.datetime(2024, 5, 10, 9)


def activity(spark, *facts):
    """Rows of (broker id, mail, rep, kind, days since DAY, days since DAY when loaded)."""
    return spark.createDataFrame([(b, mail, rep, DAY + dt.timedelta(days=d), kind, DAY + dt.timedelta(days=loaded))
                                  for b, mail, rep, kind, d, loaded in facts], SCHEMAS["broker_activity"])


def test_late_rows_and_changed_reps_are_restated(spark):
    on_time = [(1, "a", "r1", sc.LOGIN, 0, 0), (2, "b", "r1", sc.OFFER, 0, 0), (3, "c", "r2", "other", 0, 0), (None, "d", "r", sc.LOGIN, 0, 0)]
    assert revisions.restated_counts(activity(spark, *on_time), dt.date(2024, 5, 12)).count() == 0
    later = [(1, "a", "r1", sc.LOGIN, 0, 5),  # late
             (2, "b", "r9", sc.LOGIN, 6, 6),  # a new rep, after the run day
             (3, "c", "r2", "other", 1, 4),  # a late day without counted actions
             (None, "d", "r", sc.OFFER, 0, 3)]
    got = revisions.restated_counts(activity(spark, *on_time, *later), dt.date(2024, 5, 12))
    day, after = DAY.date(), DAY.date() + dt.timedelta(days=1)
    assert sorted(rows(got), key=str) == sorted([
        ("a", "r1", day, "changed", 1, 2, 0, 0, 0, 0), ("b", "r1", day, "removed", 0, None, 0, None, 1, None),
        ("b", "r9", day, "added", None, 0, None, 0, None, 1), ("c", "r2", after, "added", None, 0, None, 0, None, 0),
        ("d", None, day, "changed", 1, 1, 0, 0, 0, 1)], key=str)


def test_new_settings_judge_the_same_rows(spark, sf001):
    core = jobs.scorecard_core(spark, sf001).collect()
    new = ReportSettings(tier_limits=(0.5, 0.75, 1.0), weak_share=0.5, weight_leads=0.3, weight_offers=0.3, weight_closings=0.4)
    after = jobs.scorecard_core(spark, sf001, settings=new).collect()
    key = lambda r: (r.broker or "", r.comercial or "", r.date, r.broker_id or 0, r.cierres, r.clientes, r.logueos, r.visitas, r.ofertas)
    expected = {}
    for a, b in zip(sorted(core, key=key), sorted(after, key=key)):
        group = expected.setdefault((a.categoria, b.categoria, a.tipo_error, b.tipo_error), [0, 0.0, 0.0])
        group[0] += 1
        group[1] += a.puntaje_individual
        group[2] += b.puntaje_individual
    got = {tuple(r)[:4]: tuple(r)[4:] for r in jobs.scorecard_what_if(spark, sf001, new_settings=new).collect()}
    assert got == {k: (n, pytest.approx(x / n), pytest.approx(y / n)) for k, (n, x, y) in expected.items()}
    same = jobs.scorecard_what_if(spark, sf001, new_settings=DEFAULTS).collect()
    assert sum(r["rows"] for r in same) == len(core)
    assert all((r.categoria, r.tipo_error, r.mean_score) == (r.new_categoria, r.new_tipo_error, r.new_mean_score) for r in same)


def test_command_line_separates_current_and_new_settings():
    given = arguments(jobs.scorecard_what_if, {"weak_share": "0.3", "new_weak_share": "0.6"})
    assert given == {"settings": ReportSettings(weak_share=0.3), "new_settings": ReportSettings(
        tier_limits=(0.5, 0.75, 1.0), weak_share=0.6, weight_leads=0.3, weight_offers=0.3, weight_closings=0.4)}


def test_outlook_learns_from_the_past_only(spark):
    facts = [(b, "m", "r", sc.OFFER if b < 10 else sc.LOGIN, day, day) for b in range(20) for day in range(-110, 0, 7) if b < 10 or day % 2]
    facts += [(3, "m", "r", sc.OFFER, 0, 40), (12, "m", "r", sc.OFFER, 27, 27), (13, "m", "r", sc.OFFER, 29, 29), (14, "m", "r", "Oferta", 1, 1),
              (99, "m", "r", sc.OFFER, -1, 3), (None, "m", "r", sc.OFFER, 1, 1)]
    got = outlook.offer_outlook(activity(spark, *facts), DAY.date()).collect()
    assert {r.broker_id for r in got if not r.no_offer} == {3, 12} and {r.broker_id for r in got} == set(range(20))
    risk = {r.broker_id: r.risk for r in got}
    assert all(0 <= r <= 1 for r in risk.values()) and max(risk[b] for b in range(10)) < min(risk[b] for b in range(10, 20))
    # what happens after the cutoff doesn't change the forecast
    before = outlook.offer_outlook(activity(spark, *[f for f in facts if f[5] < 0]), DAY.date()).collect()
    assert {r.broker_id: r.risk for r in before} == {b: pytest.approx(r) for b, r in risk.items()}
    first = outlook.offer_outlook(activity(spark, (1, "m", "r", sc.LOGIN, -1, -1)), DAY.date())
    assert rows(first) == [(1, True, 0.5)]


def test_outlook_ranks_most_pairs_rightly(spark, sf001):
    got = jobs.broker_offer_outlook(spark, f"{sf001.rsplit('/', 1)[0]}/sf0.1").collect()
    without, others = [r.risk for r in got if r.no_offer], [r.risk for r in got if not r.no_offer]
    right = sum((a > b) + (a == b) / 2 for a in without for b in others)
    assert right >= 0.7 * len(without) * len(others)
