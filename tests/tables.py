"""Writes small input tables for a test: every table exists, empty unless given rows."""

from __future__ import annotations

from embudo.sources.tables import SCHEMAS, table_path


def write_tables(spark, root: str, **tables) -> str:
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(table_path(root, name))
    return root
