"""Jobs over catalog tables and log folders, and with changed report settings."""

import datetime as dt
import os

import pytest

from embudo import jobs
from embudo.__main__ import arguments
from embudo.plans.settings import ReportSettings
from embudo.sources import SCHEMAS, Source
from tests.conftest import rows
from tests.tables import write_tables

DAY = dt.datetime(2024, 3, 1)


def test_scorecard_from_catalog_tables_with_a_changed_weight(spark, scratch):
    mail, rep = "a@x.co", "r@x.co"  # made up for the test
    root = write_tables(
        spark, scratch, broker_activity=[(1, mail, rep, DAY, kind, DAY) for kind in ("visita agendada", "oferta")],
        broker_leads=[(1, 5, DAY, DAY, "buscando")], buyer_closings=[(mail, rep, DAY, DAY, 0)])
    spark.sql(f"CREATE DATABASE sales_case LOCATION '{scratch}/catalog'")
    for name in SCHEMAS:
        if os.path.exists(f"{root}/{name}.parquet"):
            spark.read.parquet(f"{root}/{name}.parquet").write.saveAsTable(f"sales_case.{name}")

    def score(source, **changed):
        card = jobs.broker_scorecard(spark, source, dt.date(2024, 3, 15), settings=ReportSettings(**changed))
        return [r["puntaje_individual"] for r in card.collect()]

    source = Source(schema="sales_case")
    assert score(source) == score(root) == [pytest.approx(1 / 0.10 + 1 / 0.10 + 1 / 0.65)]
    assert score(source, weight_closings=0.5) == [pytest.approx(1 / 0.10 + 1 / 0.10 + 1 / 0.5)]


def test_retries_from_a_log_folder(spark, scratch):
    head = "[2024-03-01T07:00:0{}.000+0000] {{taskinstance.py:1}} INFO - {}\n"  # made up for the test
    logs = {f"dag_id=load/run_id=scheduled__2024-03-01T00:00:00+00:00/task_id=copy/attempt={n}.log":
            head.format(n, f"Starting attempt {n} of 2") + head.format(n + 1, f"Marking task as {state}.")
            for n, state in ((1, "UP_FOR_RETRY"), (2, "SUCCESS"))}
    for path, body in logs.items():
        target = f"{scratch}/logs/{path}"
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", encoding="utf-8", newline="") as out:
            out.write(body)
    root = write_tables(spark, f"{scratch}/tables", task_logs=list(logs.items()))
    found = rows(jobs.retry_summary(spark, Source(logs=f"{scratch}/logs")))
    assert len(found) == 1 and found == rows(jobs.retry_summary(spark, root))


def test_command_line_gathers_report_settings():
    given = arguments(jobs.broker_scorecard, {"as_of": "2024-03-15", "weight_closings": "0.5", "tier_limits": "0.2,0.4,0.6"})
    assert given == {"as_of": "2024-03-15", "settings": ReportSettings(weight_closings=0.5, tier_limits=(0.2, 0.4, 0.6))}
