"""Joins that find rows again by document id and text, also where ids repeat or are null."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = ["doc_id", "text_hash"]


def row_key(doc_id: str, text: str) -> list[Column]:
    """The columns of ``KEY`` for a table of documents."""
    return [F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash")]


def join_rows(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Joins two tables on ``KEY``, matching null ids too; the key comes from ``left``."""
    right = right.withColumnsRenamed({"doc_id": "_id", "text_hash": "_hash"})
    on = left["doc_id"].eqNullSafe(right["_id"]) & (left["text_hash"] == right["_hash"])
    return left.join(right, on, how).drop("_id", "_hash")


def drop_rows(docs: DataFrame, bad: DataFrame, doc_id: str, text: str) -> DataFrame:
    """The rows of ``docs`` that ``bad`` doesn't list by ``KEY``, with their own columns."""
    rows = docs.select(F.struct("*").alias("row"), *row_key(doc_id, text))
    return join_rows(rows, bad.select(*KEY), "left_anti").select("row.*")


def join_spread(large: DataFrame, small: DataFrame, on: str, spread_by: str, parts: int = 16) -> DataFrame:
    """Left join that deals the rows of each key out to ``parts`` tasks.

    For keys that can hold a large share of all rows. ``small`` has a row per key at most and is repeated.
    """
    dealt = large.withColumn("_part", F.pmod(F.xxhash64(spread_by), F.lit(parts)))
    copies = small.withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
    return dealt.join(copies, [on, "_part"], "left").drop("_part")
