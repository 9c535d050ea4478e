"""Sources: the on-disk log tree reads back as the (path, body) table it was written from, and
the pushed-down recency range agrees with counting month boundaries."""

import datetime as dt
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from embudo import jobs
from embudo.functions import month_diff, recent_ts
from embudo.sources import logs as L
from tests.conftest import rows
from tests.oracle import diff


def test_log_tree_round_trip(spark, sf001, scratch):
    table = pq.read_table(f"{sf001}/task_logs.parquet").to_pylist()
    for r in table:
        target = os.path.join(scratch, r["path"])
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", encoding="utf-8", newline="") as fh:
            fh.write(r["body"])
    back = L.read_log_tree(spark, scratch)
    # zero-length files yield no rows from Spark's file sources
    assert diff([(r["path"], r["body"]) for r in table if r["body"]], rows(back)) == ""
    assert diff(rows(L.attempt_facts(jobs.Tables(spark, sf001).task_logs)), rows(L.attempt_facts(back))) == ""


def test_recency_range_agrees_with_month_boundaries(spark, sf001):
    a = jobs.Tables(spark, sf001).broker_activity
    for as_of in (dt.date(2026, 2, 28), dt.date(2025, 3, 31), dt.date(2025, 12, 1)):
        by_range = a.where(recent_ts(F.col("date"), as_of)).count()
        by_months = a.where(month_diff(F.lit(as_of), F.to_date("date")) <= 2).count()
        assert by_range == by_months
    probe = spark.createDataFrame([(dt.date(2024, 1, 31), dt.date(2024, 4, 1))], "a date, b date")
    assert probe.select(month_diff(F.col("b"), F.col("a"))).first()[0] == 3
