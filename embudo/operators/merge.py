"""Keyed merge of new rows into a catalog table that keeps the newest row per key."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embudo.session import work_path


def newest_per_key(rows: DataFrame, key: str, newest: Sequence[str]) -> DataFrame:
    """One row per ``key``: the one with the greatest ``newest`` columns, compared in that order. NULL is
    the smallest value; a NULL key is skipped. Combined before the shuffle, so no key is gathered."""
    best = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(F.struct(*newest)).alias("_best"))
    return best.select(key, "_best.*").select(*rows.columns)


def merge_newest(batch: DataFrame, table: str, key: str, newest: Sequence[str]) -> None:
    """Merges ``batch`` into the catalog table ``table``: known keys are updated if the batch has a newer row,
    new keys are added. ``newest`` lists all columns but the key, the most important first.

    The newest of a set of rows doesn't depend on their order or repetition, so batches can arrive in any order
    and more than once. A merge writes the whole table to a new folder and then points the catalog to it, in one
    step: a run that stops before leaves the table as it was, and is simply run again. Readers see
    either all of a batch or nothing. One merge may run at a time. Earlier versions stay in storage, since
    readers may still use them; remove them by the storage's own retention rules.
    """
    spark = batch.sparkSession
    known = spark.catalog.tableExists(table)
    rows = spark.table(table).unionByName(batch) if known else batch
    folder = f"{work_path(spark, 'merged', table)}/{uuid.uuid4().hex}"
    newest_per_key(rows, key, newest).write.parquet(folder)
    if known:
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
        spark.catalog.refreshTable(table)
    else:
        spark.catalog.createTable(table, path=folder, source="parquet", schema=batch.schema)
