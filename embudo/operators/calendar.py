"""Calendar operators: daily spines, cron-style time filters and cron firing times.

Cron fields are expanded with Spark's array functions into the sets of allowed values,
so firing times are generated day by day and only for matching hours and minutes: the
output is proportional to the number of firings, never to the minutes in the window.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Preset schedules and their five-field cron equivalents.
PRESETS = {"@hourly": "0 * * * *", "@daily": "0 0 * * *", "@weekly": "0 0 * * 0"}

# Value range of each cron field: minute, hour, day of month, month, day of week (0 = Sunday).
FIELD_RANGES = ((0, 59), (0, 23), (1, 31), (1, 12), (0, 7))


def daily_spine(start: Column, end: Column) -> Column:
    """Array of days from ``start`` to ``end`` inclusive; empty when ``end`` is before ``start``
    (Spark's ``sequence`` would count down) or either bound is NULL."""
    return F.when(start <= end, F.sequence(start, end)).otherwise(F.array().cast("array<date>"))


def cron_weekday(ts: Column) -> Column:
    """Day of week in cron numbering (0 = Sunday ... 6 = Saturday)."""
    return F.dayofweek(ts) - 1


def calendar_filter(df: DataFrame, ts: str, minutes: Sequence[int] | None = None,
                    hours: Sequence[int] | None = None, weekdays: Sequence[int] | None = None) -> DataFrame:
    """Keeps rows whose timestamp falls in the given minutes, hours and cron weekdays
    (``None`` means any). Rows are returned unchanged."""
    c = F.col(ts)
    cond = F.lit(True)
    if minutes is not None:
        cond = cond & F.minute(c).isin(list(minutes))
    if hours is not None:
        cond = cond & F.hour(c).isin(list(hours))
    if weekdays is not None:
        cond = cond & cron_weekday(c).isin([d % 7 for d in weekdays])
    return df.where(cond)


def cron_values(field: Column, low: int, high: int) -> Column:
    """Sorted distinct values allowed by one cron field: ``*``, ``a``, ``a-b``, with an optional
    ``/step``, in comma-separated lists. A malformed term yields NULL (no firing)."""

    def term_values(term: Column) -> Column:
        parts = F.split(term, "/", 2)
        base = F.try_element_at(parts, F.lit(1))
        step = F.when(F.size(parts) == 2, F.try_element_at(parts, F.lit(2)).try_cast("int")).otherwise(F.lit(1))
        bounds = F.split(base, "-", 2)
        lo = F.when(base == "*", F.lit(low)).otherwise(F.try_element_at(bounds, F.lit(1)).try_cast("int"))
        hi = (F.when(base == "*", F.lit(high))
              .when(F.size(bounds) == 2, F.try_element_at(bounds, F.lit(2)).try_cast("int"))
              .when(F.size(parts) == 2, F.lit(high))
              .otherwise(lo))
        valid = (lo.isNotNull() & hi.isNotNull() & step.isNotNull() & (step > 0) & (lo >= low) & (hi <= high)
                 & (lo <= hi))
        return F.when(valid, F.sequence(lo, hi, step))

    terms = F.transform(F.split(field, ","), term_values)
    has_bad = F.exists(terms, lambda t: t.isNull())
    return F.when(~has_bad, F.array_sort(F.array_distinct(F.flatten(terms))))


def expand_schedules(schedules: DataFrame, as_of: dt.date) -> DataFrame:
    """Every firing instant of each job's schedule within its window: from start_date 00:00 to
    the end of end_date, or to ``as_of`` 00:00 (inclusive) when the end is open. Presets map to
    cron; ``@once`` fires once at start_date 00:00; NULL never fires. When both day fields are
    restricted, a day matches if either does (the usual cron rule)."""
    s = F.col("schedule")
    cron = F.coalesce(*[F.when(s == k, F.lit(v)) for k, v in PRESETS.items()], s)
    win_start = F.col("start_date").cast("timestamp_ntz")
    win_end_excl = F.when(F.col("end_date").isNotNull(),
                          F.date_add(F.col("end_date"), 1).cast("timestamp_ntz"))
    win_end_incl = F.when(F.col("end_date").isNull(), F.lit(as_of).cast("timestamp_ntz"))

    fields = F.split(F.trim(cron), r"\s+")
    base = (schedules.where(s.isNotNull() & (s != "@once"))
            .select("dag_id", "start_date", "end_date", fields.alias("f"),
                    win_start.alias("w0"), win_end_excl.alias("w1x"), win_end_incl.alias("w1i"))
            .where(F.size("f") == 5))
    names = ["mins", "hours", "doms", "months", "dows"]
    sets = base.select("*", *[cron_values(F.try_element_at(F.col("f"), F.lit(i + 1)), lo, hi).alias(n)
                              for i, ((lo, hi), n) in enumerate(zip(FIELD_RANGES, names))])
    sets = sets.withColumn("dows", F.array_distinct(F.transform("dows", lambda d: d % 7)))
    last_day = F.coalesce(F.col("end_date"), F.lit(as_of))
    days = sets.select("*", F.explode(daily_spine(F.col("start_date"), last_day)).alias("day"))
    dom_star = F.try_element_at(F.col("f"), F.lit(3)).startswith("*")
    dow_star = F.try_element_at(F.col("f"), F.lit(5)).startswith("*")
    dom_ok = F.array_contains("doms", F.dayofmonth("day"))
    dow_ok = F.array_contains("dows", cron_weekday(F.col("day")))
    day_ok = F.when(~dom_star & ~dow_star, dom_ok | dow_ok).otherwise(dom_ok & dow_ok)
    matched = days.where(F.array_contains("months", F.month("day")) & day_ok)
    fires = (matched.select("dag_id", "day", "w0", "w1x", "w1i", "mins", F.explode("hours").alias("h"))
             .select("*", F.explode("mins").alias("m")))
    ts = F.make_timestamp_ntz(F.year("day"), F.month("day"), F.dayofmonth("day"), F.col("h"), F.col("m"), F.lit(0))
    fires = fires.select("dag_id", ts.alias("fire_ts"), "w0", "w1x", "w1i")
    in_window = (F.col("fire_ts") >= F.col("w0")) & F.coalesce(F.col("fire_ts") < F.col("w1x"),
                                                               F.col("fire_ts") <= F.col("w1i"))
    cron_fires = fires.where(in_window).select("dag_id", "fire_ts")
    once_end_ok = F.coalesce(F.col("end_date") >= F.col("start_date"), F.col("start_date") <= F.lit(as_of))
    once = (schedules.where((s == "@once") & once_end_ok)
            .select("dag_id", F.col("start_date").cast("timestamp_ntz").alias("fire_ts")))
    return cron_fires.unionByName(once)
