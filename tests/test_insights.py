"""Insights and extension points, each checked against a brute-force computation."""

import datetime as dt

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from embudo import jobs
from embudo.functions.columns import normalise_mail, parse_long_strict
from embudo.plans.insights import attempt_features
from tests.conftest import data_dir, rows


def test_top_active_brokers_brute_force(spark, sf001):
    since = dt.datetime(2025, 12, 1)
    counts: dict = {}
    for r in pq.read_table(f"{sf001}/broker_activity.parquet", columns=["broker_id", "date"]).to_pylist():
        if r["broker_id"] is not None and r["date"] >= since:
            counts[r["broker_id"]] = counts.get(r["broker_id"], 0) + 1
    top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    assert rows(jobs.top_active_brokers(spark, sf001)) == [(i + 1, b, n) for i, (b, n) in enumerate(top)]


def test_regression_matches_least_squares(spark, sf001):
    f = jobs.daily_funnel(spark, sf001).toPandas()
    x = np.column_stack([np.ones(len(f))] + [f[c].to_numpy(float) for c in ["logueos", "clientes", "visitas",
                                                                              "ofertas"]])
    y = f["cierres"].to_numpy(float)
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    r2 = 1 - ((y - x @ beta) ** 2).sum() / ((y - y.mean()) ** 2).sum()
    got = dict(rows(jobs.closings_regression(spark, sf001)))
    for term, b in zip(["intercept", "logueos", "clientes", "visitas", "ofertas"], beta):
        assert got[term] == pytest.approx(b, rel=1e-6, abs=1e-9)
    assert got["r2"] == pytest.approx(r2, rel=1e-6)


def test_approx_clients_within_five_percent(spark, sf001):
    exact = (jobs.Tables(spark, sf001).broker_leads.where("created_at is not null")
             .join(jobs.broker_directory(spark, sf001), "broker_id", "left")
             .groupBy("correo_comercial", jobs.F.trunc(jobs.F.to_date("created_at"), "month").alias("month"))
             .agg(jobs.F.count_distinct("nid").alias("n")))
    approx = jobs.approx_distinct_clients_per_rep(spark, sf001)
    cond = exact["correo_comercial"].eqNullSafe(approx["correo_comercial"]) & (exact["month"] == approx["month"])
    joined = exact.join(approx, cond, "full").collect()
    assert len(joined) == exact.count() == approx.count()
    assert all(r["approx_clients"] is not None and r["n"] is not None for r in joined)
    ok = [abs(r["approx_clients"] - r["n"]) <= 0.05 * r["n"] for r in joined]
    assert sum(ok) >= 0.95 * len(ok)


def test_identity_clusters_union_find(spark, sf001):
    parent: dict = {}

    def find(a):
        while parent.setdefault(a, a) != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    mails: dict = {}
    ids = set()
    for r in pq.read_table(f"{sf001}/broker_activity.parquet", columns=["broker_id", "b_mail"]).to_pylist():
        if r["broker_id"] is None:
            continue
        ids.add(r["broker_id"])
        find(r["broker_id"])
        m = r["b_mail"]
        if m is not None:
            import re
            m = re.sub(r"^\s+|\s+$", "", m).lower()
            if m:
                mails.setdefault(m, []).append(r["broker_id"])
    for owners in mails.values():
        for o in owners[1:]:
            ra, rb = find(owners[0]), find(o)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups: dict = {}
    for i in ids:
        groups.setdefault(find(i), []).append(i)
    expected = {i: min(g) for g in groups.values() for i in g}
    got = {r["broker_id"]: r["cluster_id"] for r in jobs.broker_identity_clusters(spark, sf001).collect()}
    assert got == expected


def test_failure_history_holds_only_what_was_known_at_the_start(spark):
    at = lambda hour: dt.datetime(2024, 1, 1, hour)
    # made-up attempts of one task: r2 starts while r1 runs, r3 starts as r2 ends, r5 never ended
    attempts = spark.createDataFrame(
        [("job", "r1", "load", 1, None, "FAILED", at(1), at(4)), ("job", "r2", "load", 1, None, "SUCCESS", at(2), at(5)),
         ("job", "r3", "load", 1, None, "SUCCESS", at(5), at(5)), ("job", "r4", "load", 1, None, "FAILED", at(6), at(7)),
         ("job", "r5", "load", 1, None, None, at(8), None), ("job", "r6", "other", 1, None, "SUCCESS", at(9), at(9)),
         ("job", "r7", "load", 1, None, "SUCCESS", None, None)],
        "dag_id string, run_id string, task_id string, attempt int, operator string, state string, start_ts timestamp, end_ts timestamp")
    tasks = spark.createDataFrame([("job", "load", 2)], "dag_id string, task_id string, retries int")
    got = {r.run_id: (r.past_attempts, r.past_fail_rate, r.label) for r in attempt_features(attempts, tasks).collect()}
    assert got == {"r1": (0, 0, 1), "r2": (0, 0, 0), "r3": (1, 1, 0), "r4": (3, pytest.approx(1 / 3), 1),
                   "r5": (4, 0.5, None), "r6": (0, 0, 0)}


def test_classifier_ranks_failures_on_held_out_runs(spark):
    p = jobs.attempt_failure_classifier(spark, f"{data_dir()}/sf0.1").where("split = 'test' and label is not null").toPandas()
    failed, fine = p[p.label == 1].p_fail.to_numpy(), p[p.label == 0].p_fail.to_numpy()
    above = (failed[:, None] > fine).mean() + (failed[:, None] == fine).mean() / 2
    assert above >= 0.6
    assert (p[p.label == 1].prediction == 1).mean() > 0


def test_apply_callable_error_column_and_failure(spark, sf001):
    out = jobs.apply_callable(spark, sf001, on_error="column")
    total = out.count()
    assert total == jobs.Tables(spark, sf001).broker_contacts.count()
    bad = out.where("error is not null")
    assert bad.where("parsed_id is not null").count() == 0
    good = out.where("error is null").collect()
    assert all(r["parsed_id"] == int(r["broker_id"].strip()) for r in good)
    assert bad.where("broker_id is null").count() == out.where("broker_id is null").count()
    with pytest.raises(PythonException):
        jobs.apply_callable(spark, sf001, on_error="fail").count()


def test_custom_transform_greeting(spark, sf001):
    got = jobs.custom_transform(spark, sf001, prefix="Hola ").collect()
    assert all((r["greeting"] is None) == (r["b_mail"] is None) for r in got)
    assert all(r["greeting"] == "Hola " + r["b_mail"] for r in got if r["b_mail"] is not None)


def test_normalised_mail_strips_unicode_space(spark):
    # made-up addresses padded with tab, no-break and ideographic spaces
    df = spark.createDataFrame([("\tA@B.co ",), ("　x@y.co ",), (None,)], "m string")
    assert [r[0] for r in df.select(normalise_mail(df.m)).collect()] == ["a@b.co", "x@y.co", None]


def test_flag_ranking_is_ordered_by_check(spark, sf001):
    checks = [r["check"] for r in jobs.scorecard_flag_ranking(spark, sf001).select("check").collect()]
    assert checks == sorted(checks, reverse=True) and set(checks) <= {0, 1, 2, 3}


def test_duration_quantile_ranks_within_tolerance(spark):
    import os
    from embudo.sources import logs as L
    root = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    facts = L.attempt_facts(jobs.Tables(spark, root).task_logs).where("start_ts is not null and end_ts is not null")
    durations: dict = {}
    for r in facts.select("dag_id", "task_id", (jobs.F.unix_millis("end_ts") - jobs.F.unix_millis("start_ts"))
                          .alias("d")).collect():
        durations.setdefault((r["dag_id"], r["task_id"]), []).append(r["d"])
    for r in jobs.approx_task_duration_quantiles(spark, root).collect():
        values = sorted(durations[(r["dag_id"], r["task_id"])])
        n = len(values)
        assert r["n"] == n
        tolerance = max(1.0, 0.01 * n)
        for q, got in ((0.5, r["p50_ms"]), (0.95, r["p95_ms"])):
            lo = sum(v < got for v in values) + 1
            hi = sum(v <= got for v in values)
            target = q * n
            assert lo - tolerance <= target <= hi + tolerance, (r["dag_id"], r["task_id"], q, got, lo, hi, n)


def test_flag_ranking_is_sorted_by_several_tasks(spark, sf001):
    ranked = jobs.scorecard_flag_ranking(spark, sf001)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        parts = ranked.select(jobs.F.spark_partition_id()).distinct().count()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert parts > 1


def test_ids_with_a_line_break_are_no_ids(spark):
    df = spark.createDataFrame([("7",), ("7\n",), ("-7",)], "i string")
    assert [r[0] for r in df.select(parse_long_strict(df.i)).collect()] == [7, None, -7]
