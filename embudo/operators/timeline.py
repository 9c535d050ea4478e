"""Order within a key's history: the value before a row, running totals, periods of validity and as-of joins.

A plain window over a key gathers the key's whole history in one task. Here every history is cut
into time slots: rows are ordered within their slot, each slot is summed up in one row, and only those
rows are ordered over the whole key. A task holds one slot of one key, or one row per slot, however
large a share of the table belongs to the key.

Keys and times must not be NULL; callers filter them first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from embudo.session import materialise

#: Length of a slot, as a unit of ``date_trunc``.
SLOT = "hour"


def _slotted(df: DataFrame, at: str) -> DataFrame:
    return df.withColumn("_slot", F.date_trunc(SLOT, at))


def last_before(df: DataFrame, key: str, at: str, value: Column | str, out: str, ties: tuple[Column, ...] = (),
                backwards: bool = False) -> DataFrame:
    """Adds ``out``: the last ``value`` that isn't NULL among the key's earlier rows, by ``at`` and then
    ``ties``. With ``backwards``, the first one among its later rows. A column of ``df`` is best given by
    name: it isn't shuffled twice then."""
    turn = (lambda c: c.desc()) if backwards else (lambda c: c.asc())
    order = [turn(F.col(at)), *[turn(t) for t in ties]]
    in_slot = Window.partitionBy(key, "_slot").orderBy(*order)
    earlier = in_slot.rowsBetween(Window.unboundedPreceding, -1)
    slotted = _slotted(df, at)
    if not isinstance(value, str):
        slotted, value = slotted.withColumn("_value", value), "_value"
    rows = (slotted.withColumn("_near", F.last(value, ignorenulls=True).over(earlier))
            .withColumn("_n", F.row_number().over(in_slot)))
    slots = rows.groupBy(key, "_slot").agg(F.max_by(F.coalesce(value, "_near"), "_n").alias("_last"))
    over_slots = Window.partitionBy(key).orderBy(turn(F.col("_slot"))).rowsBetween(Window.unboundedPreceding, -1)
    carried = slots.select(key, "_slot", F.last("_last", ignorenulls=True).over(over_slots).alias("_far"))
    return (rows.join(carried, [key, "_slot"], "left")
            .withColumn(out, F.coalesce("_near", "_far")).drop("_slot", "_value", "_near", "_far", "_n"))


def running_totals(df: DataFrame, keys: Sequence[str], at: str, totals: dict[str, Column], ties: Sequence[str] = ()) -> DataFrame:
    """Adds for each entry of ``totals`` the sum of its expression over the key's rows up to this one, by ``at`` and
    then ``ties``, which leave no two rows equal."""
    line = Window.partitionBy(*keys, "_slot").orderBy(at, *ties).rowsBetween(Window.unboundedPreceding, 0)
    rows = _slotted(df, at).withColumns({f"_of_{out}": value for out, value in totals.items()})
    slots = rows.groupBy(*keys, "_slot").agg(*[F.sum(f"_of_{out}").alias(f"_all_{out}") for out in totals])
    earlier = Window.partitionBy(*keys).orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    before = slots.select(*keys, "_slot", *[F.coalesce(F.sum(f"_all_{out}").over(earlier), F.lit(0)).alias(f"_before_{out}")
                                            for out in totals])
    within = rows.select(*df.columns, "_slot", *[F.coalesce(F.sum(f"_of_{out}").over(line), F.lit(0)).alias(f"_in_{out}") for out in totals])
    return within.join(before, [*keys, "_slot"]).select(
        *df.columns, *[(F.col(f"_before_{out}") + F.col(f"_in_{out}")).alias(out) for out in totals])


def changes(df: DataFrame, key: str, at: str, value: str) -> DataFrame:
    """(key, at, value) wherever a key's value differs from the one before, its first value included.
    Of several values at one instant the smallest holds.

    Most rows only repeat the value before them. Those are dropped within each week of a key, in one shuffle, so
    that few rows are left to put in order over the whole key. Sorted rows take less room in that shuffle.
    """
    in_week = Window.partitionBy(key, "_week").orderBy(F.col(at), F.col(value).asc_nulls_last())
    earlier = in_week.rowsBetween(Window.unboundedPreceding, -1)
    differs = F.col("_before").isNull() | (F.col("_before") != F.col(value))
    held = (df.select(key, at, value, F.date_trunc("week", at).alias("_week")).sortWithinPartitions(key, at)
            .withColumn("_same", F.lag(at).over(in_week) == F.col(at)).where("_same IS NOT TRUE"))
    steps = held.withColumn("_before", F.last(value, ignorenulls=True).over(earlier)).where(differs).select(key, at, value)
    return last_before(steps, key, at, value, "_before").where(differs).select(key, at, value)


def periods(df: DataFrame, key: str, at: str, value: str) -> DataFrame:
    """(key, period, value, valid_from, valid_to): how long each value of a key held. Periods are numbered
    from 1 and leave no gaps; the last one is open (NULL). A value that returns gets a new period."""
    starts = running_totals(materialise(changes(df, key, at, value)), [key], at, {"period": F.lit(1)})
    ended = last_before(starts, key, at, at, "valid_to", backwards=True)
    return ended.select(key, F.col("period").cast("int").alias("period"), value, F.col(at).alias("valid_from"), "valid_to")


def as_of(df: DataFrame, key: str, at: str, history: DataFrame, value: str) -> DataFrame:
    """Adds to each row the ``value`` that ``history`` (key, at, value) holds for its key at its time: the
    latest one at or before it, NULL without any. Of several at one instant the smallest holds. Rows with
    a NULL key get NULL.

    Both tables are merged into one line per key, so no pairs are formed.
    """
    known = materialise(changes(history, key, at, value)).select(key, at, value, F.lit(0).alias("_asked"))
    asked = df.where(F.col(key).isNotNull()).select(key, at, F.struct(*df.columns).alias("_row"), F.lit(1).alias("_asked"))
    line = known.unionByName(asked, allowMissingColumns=True)
    found = last_before(line, key, at, value, "_held", ties=(F.col("_asked"),)).where("_asked = 1")
    kind = history.schema[value].dataType
    return (found.select("_row.*", F.col("_held").alias(value))
            .unionByName(df.where(F.col(key).isNull()).withColumn(value, F.lit(None).cast(kind))))
