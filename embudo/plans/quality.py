"""Data-quality views over the funnel inputs: late-arriving activity and roster coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embudo.functions import normalise_mail


def activity_late_arrivals(activity: DataFrame, late_after_days: int = 2) -> DataFrame:
    """Per activity day: rows, rows loaded more than ``late_after_days`` days after they happened,
    the largest load delay in hours and the last load time. Days with late rows are the days a
    published scorecard changes on re-run, so they drive republishing."""
    delay_s = F.unix_micros(F.col("loaded_at").cast("timestamp")) - F.unix_micros(F.col("date").cast("timestamp"))
    d = activity.select(F.to_date("date").alias("day"), (delay_s / 1e6).alias("_delay_s"), "loaded_at")
    return d.groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_delay_s") > late_after_days * 86400).alias("late_rows"),
        (F.max("_delay_s") / 3600.0).alias("max_delay_hours"),
        F.max("loaded_at").alias("last_loaded_at"))


def roster_coverage(roster: DataFrame, directory: DataFrame) -> DataFrame:
    """One row per normalised e-mail found in the team roster or as a broker's current e-mail:
    roster rows and distinct lower-cased teams listing it, broker ids currently using it, and
    whether it is rostered and active."""
    r = (roster.select(normalise_mail(F.col("broker")).alias("mail"), F.lower(F.trim("team")).alias("team"))
         .where(F.col("mail").isNotNull() & (F.col("mail") != ""))
         .groupBy("mail").agg(F.count(F.lit(1)).alias("roster_rows"),
                              F.array_sort(F.collect_set("team")).alias("teams")))
    a = (directory.where(F.col("b_mail").isNotNull() & (F.col("b_mail") != "") & F.col("broker_id").isNotNull())
         .groupBy(F.col("b_mail").alias("mail")).agg(F.count(F.lit(1)).alias("broker_ids")))
    joined = r.join(a, "mail", "full")
    return joined.select(
        "mail", F.coalesce("roster_rows", F.lit(0)).alias("roster_rows"),
        F.coalesce("teams", F.array().cast("array<string>")).alias("teams"),
        F.coalesce("broker_ids", F.lit(0)).alias("broker_ids"),
        F.col("roster_rows").isNotNull().alias("in_roster"), F.col("broker_ids").isNotNull().alias("active"))


# DuckDB statements of the two views (tables as views named as the input tables).
ACTIVITY_LATE_ARRIVALS_SQL = """
SELECT CAST(date AS DATE) AS day, count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(date) > CAST(2 AS BIGINT) * 86400 * 1000000) AS late_rows,
       max((epoch_us(loaded_at) - epoch_us(date)) / 1e6) / 3600.0 AS max_delay_hours,
       max(loaded_at) AS last_loaded_at
FROM broker_activity GROUP BY 1"""

