"""Partitioned publishing replaces only the recomputed days and is idempotent."""

import datetime as dt

from embudo import jobs
from embudo.operators.partitions import overwrite_partitions
from tests.conftest import rows
from tests.oracle import diff
from tests.tables import write_tables


def test_activity_partitions_replace_only_loaded_days(spark, sf001, scratch):
    jan = rows(jobs.activity_daily_partitions(spark, sf001, dt.date(2026, 1, 1), dt.date(2026, 1, 31), out=scratch))
    src = jobs.Tables(spark, sf001).broker_activity.where(
        "date >= TIMESTAMP_NTZ'2026-01-01 00:00:00' AND date < TIMESTAMP_NTZ'2026-02-01 00:00:00'")
    assert diff(rows(src.withColumn("activity_day", jobs.F.to_date("date"))), jan) == ""
    feb = rows(jobs.activity_daily_partitions(spark, sf001, dt.date(2026, 2, 1), dt.date(2026, 2, 28), out=scratch))
    again = rows(jobs.activity_daily_partitions(spark, sf001, dt.date(2026, 1, 1), dt.date(2026, 1, 31), out=scratch))
    assert diff(jan, again) == ""
    assert spark.read.parquet(scratch).count() == len(jan) + len(feb)


def test_scorecard_publish_is_idempotent(spark, sf001, scratch):
    first = rows(jobs.scorecard_daily_publish(spark, sf001, out=scratch))
    second = rows(jobs.scorecard_daily_publish(spark, sf001, out=scratch))
    assert diff(first, second) == ""
    expected = jobs.broker_scorecard(spark, sf001).withColumn("as_of", jobs.F.lit(jobs.DEFAULT_AS_OF)).select(
        "broker_id", "broker", "comercial", "date", "cierres", "puntaje_individual", "categoria", "tipo_error",
        "broker_por_gestionar", "broker_con_clientes_a_gestionar", "broker_con_visitas_a_gestionar",
        "broker_con_gestion", "as_of")
    assert diff(rows(expected), first) == ""
    assert spark.read.parquet(scratch).count() == len(first)


def test_days_emptied_at_the_source_are_emptied_in_the_table(spark, scratch):
    # made-up activity on three days; the second load lacks the middle one
    acts = [(1, "a@x.co", "r@x.co", dt.datetime(2024, 1, d), "oferta", dt.datetime(2024, 1, d)) for d in (1, 2, 3) for _ in range(9)]
    first = write_tables(spark, f"{scratch}/1", broker_activity=acts)
    second = write_tables(spark, f"{scratch}/2", broker_activity=[a for a in acts if a[3].day != 2])
    days = (dt.date(2024, 1, 1), dt.date(2024, 1, 3))
    assert jobs.activity_daily_partitions(spark, first, *days, out=f"{scratch}/t").count() == 27
    assert jobs.activity_daily_partitions(spark, second, *days, out=f"{scratch}/t").count() == 18


def test_without_range_all_dated_activity_is_loaded(spark, scratch):
    days = [dt.datetime(1, 1, 1), dt.datetime(2024, 1, 2), dt.datetime(9999, 12, 31), None]
    acts = [(1, "a@x.co", "r@x.co", day, "oferta", dt.datetime(2024, 1, 3)) for day in days]
    first = write_tables(spark, f"{scratch}/1", broker_activity=acts)
    second = write_tables(spark, f"{scratch}/2", broker_activity=acts[1:])
    assert jobs.activity_daily_partitions(spark, first, out=f"{scratch}/t").count() == 3
    assert jobs.activity_daily_partitions(spark, second, out=f"{scratch}/t").count() == 2
    assert jobs.activity_daily_partitions(spark, second, to_day=dt.date(2024, 1, 2), out=f"{scratch}/t").count() == 1


def test_files_per_day_do_not_grow_with_tasks(spark, sf001, scratch):
    rows_ = jobs.Tables(spark, sf001).broker_activity.where("date is not null").repartition(8)
    overwrite_partitions(rows_.withColumn("day", jobs.F.to_date("date")), scratch, "day")
    files = spark.read.parquet(scratch).select("day", jobs.F.input_file_name().alias("f")).distinct()
    assert files.groupBy("day").count().agg(jobs.F.max("count")).first()[0] == 1
