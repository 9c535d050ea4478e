"""Readers for the funnel and scheduler tables, each with a declared schema."""

from embudo.sources.tables import SCHEMAS, Source, Tables, read_table

__all__ = ["SCHEMAS", "Source", "Tables", "read_table"]
