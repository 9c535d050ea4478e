"""Top-1 per key and calendar-range sums.

Both are designed for skewed keys: the top-1 never sorts or shuffles a key's rows in one
task (it is a map-side-combined aggregate), and the
calendar windows run on tables already aggregated to one row per key and day, so a
window partition holds at most one row per calendar day whatever the key's raw volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _newest_first(ts: Column) -> Column:
    """Sort key that is smallest for the newest instant (micro-second precision)."""
    return F.timestamp_diff("MICROSECOND", ts, F.expr(_EPOCH_NTZ))


def latest_per_key(df: DataFrame, key: str, newest: str, ties: Sequence[tuple[str, Column]],
                   raw: Sequence[str]) -> DataFrame:
    """One row per ``key`` (NULL is a key of its own): the row with the greatest ``newest``
    timestamp column. Ties go to the smaller value of each ``ties`` column in turn, NULLs last.
    Returns ``key`` plus the ``ties`` columns (name, expression) of the winner.

    ``raw`` names the columns that the ``ties`` expressions read. The newest instant of each
    distinct combination of ``key`` and ``raw`` is found first, combined before the shuffle, so a
    key with a large share of all rows is never gathered and the expressions (often costly string
    normalisation) run once for each combination.
    """
    distinct = df.groupBy(key, *raw).agg(F.max(newest).alias(newest))
    return _latest_by_aggregate(distinct, [key], F.col(newest), ties)


def _latest_by_aggregate(df: DataFrame, keys: list[str], newest: Column, ties: Sequence[tuple[str, Column]]) -> DataFrame:
    parts = [_newest_first(newest).alias("_k")]
    for i, (name, expr) in enumerate(ties):
        parts += [expr.isNull().alias(f"_n{i}"), expr.alias(name)]
    best = df.groupBy(*keys).agg(F.min(F.struct(*parts)).alias("_best"))
    names = [name for name, _ in ties]
    return best.select(*keys, *[F.col(f"_best.{name}").alias(name) for name in names])


def calendar_sum(df: DataFrame, key: str | Sequence[str], day: str, value: str, before: int, after: int,
                 out: str) -> DataFrame:
    """Adds ``out`` = sum of ``value`` over the same key's rows whose ``day`` lies within
    ``before`` days before and ``after`` days after the row's day (calendar days, inclusive;
    days missing from the data contribute nothing). NULL keys form a group of their own."""
    keys = [key] if isinstance(key, str) else list(key)
    frame = Window.partitionBy(*keys).orderBy(F.unix_date(F.col(day))).rangeBetween(-before, after)
    return df.withColumn(out, F.sum(value).over(frame))


def running_sum(df: DataFrame, key: str | Sequence[str], day: str, value: str, out: str) -> DataFrame:
    """Adds ``out`` = sum of ``value`` over the same key's rows on or before the row's day.
    A NULL day comes before all others, so it enters the sum of every day of its key."""
    keys = [key] if isinstance(key, str) else list(key)
    frame = (Window.partitionBy(*keys).orderBy(F.col(day).asc_nulls_first())
             .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return df.withColumn(out, F.sum(value).over(frame))


def next_row_sum(df: DataFrame, key: str | Sequence[str], day: str, value: str, out: str) -> DataFrame:
    """Adds ``out`` = ``value`` plus ``value`` of the same key's next later row (by rows, not
    calendar days); the last row keeps its own value."""
    keys = [key] if isinstance(key, str) else list(key)
    order = Window.partitionBy(*keys).orderBy(F.col(day))
    return df.withColumn(out, F.col(value) + F.coalesce(F.lead(value, 1).over(order), F.lit(0)))
