"""Columns of vectors: which can be used, and their components as whole numbers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_sound(vector: Column) -> Column:
    """The vector isn't null or empty and holds neither null nor non-finite components."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~bad, F.lit(False))


def whole_steps(vector: Column, per_unit: int, limit: int) -> Column:
    """Each component in steps of ``1 / per_unit``, rounded down, as an array of longs. Components beyond ``limit``
    steps count as ``limit``, so that sums of squares stay exact."""
    return F.transform(vector, lambda x: F.greatest(F.lit(-limit).cast("long"), F.least(
        F.lit(limit).cast("long"), F.floor(x.cast("double") * per_unit))))


def whole_numbers(values: Sequence[int]) -> Column:
    """A literal array of longs, parsed from one text, which is far quicker than a call for each element."""
    return F.expr(f"array({', '.join(f'{v}L' for v in values)})")
