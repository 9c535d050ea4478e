"""Job-schedule plans: expected logical days, firing times, gaps and rendered commands."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embudo.functions import utc_instant
from embudo.operators.calendar import daily_spine, expand_schedules
from embudo.operators.runs import complete_prefix, expand_template, missing_partitions
from embudo.plans.history import retry_summary


def calendar_spine(schedules: DataFrame, as_of: dt.date) -> DataFrame:
    """Expected logical days: one per day of a ``@daily`` job's range (an open end stops at the
    day before ``as_of``) with the next day as interval end; one row at the start day for
    ``@once``. Other schedules give no rows; an end before the start gives none."""
    s = F.col("schedule")
    end = F.coalesce(F.col("end_date"), F.date_sub(F.lit(as_of), 1))
    daily = (schedules.where(s == "@daily")
             .select("dag_id", F.explode(daily_spine(F.col("start_date"), end)).alias("logical_date"))
             .withColumn("interval_end", F.date_add("logical_date", 1)))
    once = (schedules.where((s == "@once") & (F.col("end_date").isNull() | (F.col("end_date") >= F.col("start_date"))))
            .select("dag_id", F.col("start_date").alias("logical_date"), F.col("start_date").alias("interval_end")))
    return daily.unionByName(once)


def scheduled_run_times(schedules: DataFrame, as_of: dt.date) -> DataFrame:
    """Every instant each job's schedule fires within its window (see
    :func:`embudo.operators.calendar.expand_schedules`), as UTC timestamps."""
    fires = expand_schedules(schedules, as_of)
    return fires.select("dag_id", utc_instant(F.col("fire_ts")).alias("fire_ts"))


def missing_runs(spine: DataFrame, attempts: DataFrame) -> DataFrame:
    """Expected days for which no attempt of any run (scheduled or manual) has that logical day."""
    seen = attempts.select("dag_id", F.to_date("logical_date").alias("logical_date"))
    return missing_partitions(spine.select("dag_id", "logical_date"), seen, ["dag_id", "logical_date"])


def dag_complete_prefix(spine: DataFrame, attempts: DataFrame) -> DataFrame:
    """Per job, the spine days before its first day that is not ok. A day is ok when a scheduled
    run of that logical day exists and all its task instances finally succeeded."""
    inst = retry_summary(attempts.where(F.col("run_type") == "scheduled")).join(
        attempts.groupBy("dag_id", "run_id").agg(F.to_date(F.min("logical_date")).alias("logical_date")),
        ["dag_id", "run_id"])
    day_ok = inst.groupBy("dag_id", "logical_date").agg(
        F.bool_and(F.coalesce(F.col("final_state") == "SUCCESS", F.lit(False))).alias("ok"))
    marked = spine.select("dag_id", "logical_date").join(day_ok, ["dag_id", "logical_date"], "left") \
        .withColumn("ok", F.coalesce("ok", F.lit(False)))
    return complete_prefix(marked, "dag_id", "logical_date", "ok").select("dag_id", "logical_date")


def templated_commands(spine: DataFrame, schedules: DataFrame, pattern: str = "echo {ds} {file}") -> DataFrame:
    """A rendered command per spine day and template parameter file, in list order: ``{ds}`` is
    the day as yyyy-MM-dd and ``{file}`` the element (NULL renders as empty)."""
    files = schedules.where(F.size("param_files") > 0).select("dag_id", "param_files")
    days = spine.select("dag_id", "logical_date").join(files, "dag_id")
    return expand_template(days, "logical_date", "param_files", pattern).select(
        "dag_id", "logical_date", "pos", "item", "text")
