"""Hand-computed cases for the scorecard's easy-to-miss semantics, on tables built here.
All e-mails are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from embudo import jobs
from embudo.plans import scorecard as sc
from embudo.plans.settings import ReportSettings
from tests.conftest import rows
from tests.tables import write_tables

AS_OF = dt.date(2024, 3, 15)
D = dt.datetime


def act(bid, mail, rep, when, kind="Logueo"):
    return (bid, mail, rep, when, kind, when)


def test_recency_counts_month_boundaries(spark, scratch):
    root = write_tables(spark, scratch, broker_activity=[
        act(1, "a@x.co", "r@x.co", D(2023, 12, 31, 23, 59)), act(1, "a@x.co", "r@x.co", D(2024, 1, 1, 0, 0)),
        act(1, "a@x.co", "r@x.co", D(2024, 6, 1, 12, 0))])
    days = sorted(r["date"] for r in jobs.daily_activity(spark, root, AS_OF).collect())
    assert days == [dt.date(2024, 1, 1), dt.date(2024, 6, 1)]


def test_directory_newest_row_and_ties(spark, scratch):
    root = write_tables(spark, scratch, broker_activity=[
        act(1, "old@x.co", "r1@x.co", D(2024, 1, 1)),
        act(1, " Zed@X.co\t", "r2@x.co", D(2024, 2, 1)), act(1, "bee@x.co ", "r3@x.co", D(2024, 2, 1)),
        act(1, None, "r4@x.co", D(2024, 2, 1)),
        act(2, " Solo@X.co　", None, D(2024, 2, 2))],
        team_roster=[("BEE@X.CO", "hunters"), ("bee@x.co", "hunters")])
    got = {r["broker_id"]: (r["b_mail"], r["correo_comercial"]) for r in jobs.broker_directory(spark, root).collect()}
    assert got == {1: ("bee@x.co", "r3@x.co"), 2: ("solo@x.co", None)}


def test_padded_mail_gets_no_id_and_no_flags(spark, scratch):
    root = write_tables(spark, scratch, broker_activity=[
        act(7, " pad@x.co", "r@x.co", D(2024, 3, 1)), act(7, "pad@x.co", "r@x.co", D(2024, 3, 2))],
        broker_followups=[(7, D(2024, 3, 1), "call")])
    got = {(r["broker"], r["date"]): (r["broker_id"], r["broker_por_gestionar"])
           for r in jobs.broker_scorecard(spark, root, AS_OF).collect()}
    assert got[(" pad@x.co", dt.date(2024, 3, 1))] == (None, 0)
    assert got[("pad@x.co", dt.date(2024, 3, 2))] == (7, 0)


def test_closings_without_activity_vanish_and_reps_multiply_rows(spark, scratch):
    root = write_tables(spark, scratch, broker_activity=[act(1, "a@x.co", "r@x.co", D(2024, 3, 1))],
                        buyer_closings=[("A@X.CO", "r1@x.co", D(2024, 3, 1), D(2024, 2, 1), 0),
                                        ("A@X.CO", "r2@x.co", D(2024, 3, 1), D(2024, 2, 1), 0),
                                        ("A@X.CO", "r1@x.co", D(2024, 3, 5), D(2024, 2, 1), 0),
                                        ("A@X.CO", "r1@x.co", D(2024, 1, 10), D(2023, 12, 20), 0)])
    funnel = rows(jobs.daily_funnel(spark, root, AS_OF).select("date", "cierres_buyer"))
    assert sorted(funnel) == [(dt.date(2024, 3, 1), 1), (dt.date(2024, 3, 1), 1)]


def test_shared_mail_duplicates_report_rows(spark, scratch):
    root = write_tables(spark, scratch, broker_activity=[act(1, "s@x.co", "r@x.co", D(2024, 3, 1)),
                                                         act(2, "s@x.co", "r@x.co", D(2024, 3, 1))])
    assert jobs.daily_funnel(spark, root, AS_OF).count() == 1
    assert sorted(r["broker_id"] for r in jobs.broker_scorecard(spark, root, AS_OF).collect()) == [1, 2]


def test_worked_example_scores_tiers_and_diagnosis(spark, scratch):
    day = D(2024, 3, 1, 10)
    a = [act(1, "a@x.co", "r1@x.co", day)] * 4 + [act(1, "a@x.co", "r1@x.co", day, "visita agendada")] * 4 \
        + [act(1, "a@x.co", "r1@x.co", day, "oferta")] * 2
    b = [act(2, "b@x.co", "r1@x.co", day, "visita agendada")]
    c = [act(3, "c@x.co", None, day)]
    d = [act(4, "d@x.co", "r2@x.co", day)]
    root = write_tables(spark, scratch, broker_activity=a + b + c + d,
                        broker_leads=[(1, 1, day, day, "buscando"), (1, 2, day, day, "buscando")],
                        buyer_closings=[("A@X.CO", "r1@x.co", day, day, 0)])
    got = {r["broker"]: r for r in jobs.broker_scorecard(spark, root, AS_OF).collect()}
    assert got["a@x.co"]["puntaje_individual"] == pytest.approx(12.5 + 12.5 + 1 / 0.65)
    assert got["a@x.co"]["puntaje_grupal"] == pytest.approx(12.5 + 12.5 + 1 / 0.65)
    assert got["b@x.co"]["puntaje_individual"] == 0.0
    assert got["c@x.co"]["puntaje_grupal"] is None and got["c@x.co"]["puntaje_individual"] == 0.0
    assert [got[f"{k}@x.co"]["categoria"] for k in "abcd"] == ["Senior", "Amateur", None, "Avanzado"]
    assert got["a@x.co"]["tipo_error"] == ReportSettings.healthy
    assert got["b@x.co"]["tipo_error"] == ReportSettings.low_logins
    assert got["c@x.co"]["tipo_error"] == ReportSettings.healthy and got["d@x.co"]["tipo_error"] == ReportSettings.healthy
    assert got["a@x.co"]["P_cvr_cierres_ofertas_comercial"] == pytest.approx(0.325)
    assert got["c@x.co"]["P_promedio_logs"] is None


def test_team_score_is_best_over_all_days(spark, scratch):
    rows_ = []
    for day, visits in ((D(2024, 3, 1), 2), (D(2024, 3, 2), 1)):
        rows_ += [act(1, "a@x.co", "r@x.co", day, "visita agendada")] * visits
        rows_ += [act(1, "a@x.co", "r@x.co", day, "oferta")]
        rows_ += [act(2, "b@x.co", "r@x.co", day, "visita agendada")] * 2
    root = write_tables(spark, scratch, broker_activity=rows_)
    s = jobs.broker_scorecard(spark, root, AS_OF)
    best = s.agg(F.max("puntaje_individual")).first()[0]
    assert {r[0] for r in s.select("puntaje_grupal").collect()} == {best}


def test_tier_boundaries(spark):
    df = spark.createDataFrame([(c, 4.0) for c in range(5)] + [(0, 0.0), (1, None)], "c long, m double")
    got = [r[0] for r in df.select(sc.performance_tier(F.col("c"), F.col("m"))).collect()]
    assert got == ["Amateur", "Avanzado", "Avanzado", "Master", "Senior", "Avanzado", None]


def test_calendar_frames_match_exact_days(spark, scratch):
    f = [(5, D(2024, 1, 1), "call"), (5, D(2024, 1, 2), "call"), (5, D(2024, 1, 2), "call")] \
        + [(5, D(2024, 1, 4), "call")] * 4 + [(5, D(2024, 1, 5), None)]
    root = write_tables(spark, scratch, broker_followups=f)
    got = {r["fecha_seguimiento"].day: (r["count_s"], r["gestion_s"])
           for r in jobs.followups_due(spark, root).collect()}
    assert got == {1: (1, 3), 2: (2, 3), 4: (4, 4), 5: (0, 4)}


def test_postponed_running_total_and_open_status_spelling(spark, scratch):
    leads = [(5, 1, D(2024, 1, 1), D(2024, 1, 1), "aplazado"), (5, 2, D(2024, 1, 1), D(2024, 3, 1), "aplazado"),
             (6, 3, D(2024, 1, 1), D(2024, 1, 1), ""), (6, 4, D(2024, 1, 1), D(2024, 1, 2),
                                                       "    pendiente aprobacion habicredit"),
             (6, 5, D(2024, 1, 1), D(2024, 1, 3), "pendiente aprobacion habicredit"),
             (6, 6, D(2024, 1, 1), D(2024, 1, 4), None), (6, 7, D(2024, 1, 1), D(2024, 1, 5), "Buscando")]
    root = write_tables(spark, scratch, broker_leads=leads)
    assert sorted(rows(jobs.postponed_leads_running(spark, root).select("updated_at", "gestion_a"))) == [
        (dt.date(2024, 1, 1), 1), (dt.date(2024, 3, 1), 2)]
    assert sorted(r["updated_at"].day for r in jobs.open_leads_rolling(spark, root).collect()) == [1, 2]


def test_stale_leads_cutoff_and_broker_day_match(spark, scratch):
    leads = [(5, 1, D(2024, 1, 1), D(2024, 1, 15, 9), "buscando"), (5, 2, D(2024, 1, 1), D(2024, 1, 16), "buscando"),
             (6, 3, D(2024, 1, 1), D(2024, 1, 10), "buscando"), (6, 4, D(2024, 1, 1), D(2024, 1, 10), "cerrado"),
             (None, 5, D(2024, 1, 1), D(2024, 1, 10), "buscando")]
    root = write_tables(spark, scratch, broker_leads=leads,
                        broker_activity=[act(5, "e@x.co", "r@x.co", D(2024, 1, 15)),
                                         act(5, "e@x.co", "r@x.co", D(2024, 1, 16))])
    stale = rows(jobs.stale_leads(spark, root, AS_OF).select("broker_id", "updated_at", "status"))
    assert sorted(stale) == [(5, dt.date(2024, 1, 15), "buscando"), (6, dt.date(2024, 1, 10), "buscando"),
                             (6, dt.date(2024, 1, 10), "cerrado")]
    assert jobs.stale_lead_days(spark, root, AS_OF).count() == 2
    flags = {r["date"].day: r["broker_con_clientes_a_gestionar"] for r in jobs.broker_scorecard(spark, root, AS_OF)
             .collect()}
    assert flags == {15: 1, 16: 0}


def test_contact_ids_parse_strictly(spark, scratch):
    c = [("7", D(2024, 1, 1), D(2024, 1, 3), "call"), ("n/a", D(2024, 1, 1), D(2024, 1, 3), "call"),
         (None, D(2024, 1, 1), D(2024, 1, 3), "call"), (" 7", D(2024, 1, 1), D(2024, 1, 3), "call"),
         ("+7", D(2024, 1, 1), D(2024, 1, 3), "call"), ("0x7", D(2024, 1, 1), D(2024, 1, 3), None),
         ("7", D(2024, 1, 2), None, "call")]
    root = write_tables(spark, scratch, broker_contacts=c)
    got = sorted(rows(jobs.recent_contacts(spark, root).select("broker_id", "count_s")), key=str)
    assert got == sorted([(7, 2), (None, 2)], key=str)
