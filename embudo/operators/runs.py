"""Generic operators for date-partitioned work: gaps, unbroken prefixes, rendered templates,
date routing, keyed value hand-offs and readiness gates. Each works on any table with the
named columns and is a plain composition of joins, aggregates and array functions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from embudo.functions import parse_long_strict


def missing_partitions(expected: DataFrame, actual: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``expected`` whose ``keys`` never occur in ``actual`` (an anti join)."""
    return expected.join(actual.select(*keys).distinct(), list(keys), "left_anti")


def complete_prefix(days: DataFrame, key: str, day: str, ok: str) -> DataFrame:
    """Per ``key``, the rows whose ``day`` comes before the key's first row with ``ok`` false
    (all rows when none is false)."""
    first_bad = days.where(~F.col(ok)).groupBy(key).agg(F.min(day).alias("_first_bad"))
    return (days.join(first_bad, key, "left")
            .where(F.col("_first_bad").isNull() | (F.col(day) < F.col("_first_bad")))
            .drop("_first_bad"))


def expand_template(df: DataFrame, day: str, items: str, pattern: str) -> DataFrame:
    """One row per element of the array column ``items`` (in list order, repeats kept) with
    ``pos`` from 0, ``item``, and ``text`` = ``pattern`` with ``{ds}`` replaced by the day as
    yyyy-MM-dd and ``{file}`` by the element (NULL renders as empty)."""
    rows = df.select("*", F.posexplode(items).alias("pos", "item")).drop(items)
    text = F.replace(F.replace(F.lit(pattern), F.lit("{ds}"), F.date_format(day, "yyyy-MM-dd")),
                     F.lit("{file}"), F.coalesce(F.col("item"), F.lit("")))
    return rows.withColumn("pos", F.col("pos").cast("int")).withColumn("text", text)


def route_by_date(df: DataFrame, day: Column, cutoff, before: str = "before", after: str = "after") -> DataFrame:
    """Adds ``branch``: ``before`` when ``day`` is strictly before ``cutoff``, else ``after`` (a NULL
    day goes after). Every row gets exactly one branch."""
    return df.withColumn("branch", F.when(day < F.lit(cutoff), F.lit(before)).otherwise(F.lit(after)))


def latest_value(outputs: DataFrame, keys: Sequence[str], order: Sequence[str], value: str) -> DataFrame:
    """Per ``keys``, the ``value`` of the row greatest by ``order`` then by the value itself (a
    NULL value is kept when it is the latest)."""
    return outputs.groupBy(*keys).agg(F.max(F.struct(*order, value))[value].alias(value))


def keyed_handoff(consumers: DataFrame, outputs: DataFrame, keys: Sequence[str], value: str = "value") -> DataFrame:
    """Attaches to every consumer row the producer's value with equal ``keys`` (NULL when nothing
    was handed over), as text and as a 64-bit integer when it is an optional sign plus digits
    after trimming outer white space."""
    joined = consumers.join(outputs, list(keys), "left")
    return joined.withColumn(f"{value}_long", parse_long_strict(F.col(value), trim=True))


def readiness_gate(df: DataFrame, upstream_done: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Splits ``df`` into (ready, waiting): rows whose ``keys`` occur in ``upstream_done``, and the
    rest. Semi and anti joins, so no row is duplicated or lost."""
    done = upstream_done.select(*keys).distinct()
    return df.join(done, list(keys), "left_semi"), df.join(done, list(keys), "left_anti")
