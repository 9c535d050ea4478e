"""Date-partitioned tables: idempotent replacement of the partitions a run recomputes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def overwrite_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Writes ``df`` as Parquet partitioned by ``partition_col``, replacing every partition present
    in ``df`` as a whole and leaving all others untouched.

    Spark's dynamic partition overwrite stages the new files and swaps them in, one partition after
    the other, when the job commits. A run that stops before leaves the table as it was; one that
    stops during the swap can leave a partition missing until it is run again, which gives the same
    table. The rows are dealt out by partition first, so a partition gets few files; adaptive
    execution splits the large ones.
    """
    (df.hint("rebalance", partition_col).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))


def empty_partitions(df: DataFrame, path: str, partition_col: str, lo, hi) -> None:
    """Empties the partitions from ``lo`` to ``hi`` for which ``df``, the load of that range, has no rows.
    None means no bound."""
    spark, schema = df.sparkSession, df.schema
    stored = (read_partitions(spark.read.schema(schema), path, partition_col, lo=lo, hi=hi)
              .where(F.col(partition_col).isNotNull()).select(partition_col).distinct())
    stale = stored.join(df.select(partition_col).distinct(), partition_col, "left_anti")
    nothing = spark.createDataFrame([], schema).drop(partition_col)
    for (value,) in stale.collect():  # at most one row per partition of the range
        nothing.write.mode("overwrite").parquet(f"{path}/{partition_col}={value}")


def read_partitions(df_reader, path: str, partition_col: str, values: DataFrame | None = None,
                    lo=None, hi=None) -> DataFrame:
    """Reads back a partitioned table restricted to a range of partition values or to the
    distinct values of ``values`` (a semi join that prunes partitions at run time)."""
    table = df_reader.parquet(path)
    if lo is not None:
        table = table.where(F.col(partition_col) >= F.lit(lo))
    if hi is not None:
        table = table.where(F.col(partition_col) <= F.lit(hi))
    if values is not None:
        table = table.join(values.select(partition_col).distinct(), partition_col, "left_semi")
    return table
