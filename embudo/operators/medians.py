"""Exact medians of groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_medians(df: DataFrame, group: str, value: str, width: int, out: str) -> DataFrame:
    """(group, out): the median of the whole numbers ``value`` per ``group``, the mean of the two middle ones for
    an even count. ``group`` isn't NULL; a group of several columns is given as a struct.

    An exact median usually gathers all values of a group in one task. Here values are counted in
    bins of ``width`` first; the bins tell where the middle lies, and only the values of that bin are ordered.
    """
    counts = (df.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count("*").alias("_n"))
              .withColumn("_bin", F.floor(F.col(value) / width)))
    by_bin = Window.partitionBy(group).orderBy("_bin")
    bins = (counts.groupBy(group, "_bin").agg(F.sum("_n").alias("_in"))
            .withColumn("_upto", F.sum("_in").over(by_bin.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("_all", F.sum("_in").over(Window.partitionBy(group))))
    low, high = F.floor((F.col("_all") + 1) / 2), F.floor(F.col("_all") / 2) + 1
    middle = (bins.where((F.col("_upto") >= low) & (F.col("_upto") - F.col("_in") < high))
              .select(group, "_bin", (F.col("_upto") - F.col("_in")).alias("_below"), low.alias("_low"), high.alias("_high")))
    in_bin = Window.partitionBy(group, "_bin").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.join(middle, [group, "_bin"]).withColumn("_rank", F.col("_below") + F.sum("_n").over(in_bin))
    return ranked.groupBy(group).agg(
        ((F.min(F.when(F.col("_rank") >= F.col("_low"), F.col(value)))
          + F.min(F.when(F.col("_rank") >= F.col("_high"), F.col(value)))) / 2).alias(out))
