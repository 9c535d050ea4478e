"""Extension points: user row functions run on the executors, and parameterised table steps.

``apply_callable`` is the slow path by design (arbitrary Python per row); it runs through an
Arrow-batched pandas UDF so rows cross the JVM boundary in columnar batches.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Functions of this module travel to the executors by value, so the package need not be
# installed on the workers for a row function defined here to run there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LONG_MAX = 2**63 - 1
_DIGITS = re.compile(r"[0-9]+")


def parse_broker_id(value) -> int:
    """Strict broker-id parser: decimal digits only after trimming outer white space; anything
    else, a missing value included, raises ``ValueError`` with a readable message."""
    if value is None:
        raise ValueError("broker id is missing")
    text = str(value).strip()
    if not _DIGITS.fullmatch(text):
        raise ValueError(f"not a decimal broker id: {value!r}")
    number = int(text)
    if number > _LONG_MAX:
        raise ValueError(f"broker id out of 64-bit range: {value!r}")
    return number


def apply_callable(df: DataFrame, fn: Callable, inputs: Sequence[str], output: str,
                   output_type: T.DataType, on_error: str = "fail", error_col: str = "error") -> DataFrame:
    """Adds ``output`` = ``fn(*row values of inputs)`` computed on the executors.

    ``on_error='fail'`` lets an exception fail the job; ``on_error='column'`` records the
    exception's message in ``error_col`` (NULL on success) and leaves ``output`` NULL.
    """
    if on_error not in ("fail", "column"):
        raise ValueError("on_error must be 'fail' or 'column'")
    if on_error == "fail":
        # a map over whole rows always runs, even if a later step needs no column of it
        def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for rows in batches:
                columns = [rows[c].astype(object).where(rows[c].notna(), None) for c in inputs]
                yield rows.assign(**{output: pd.Series([fn(*args) for args in zip(*columns)], rows.index, object)})

        return df.mapInPandas(each, T.StructType([*df.schema.fields, T.StructField(output, output_type)]))
    result = T.StructType([T.StructField("value", output_type), T.StructField("error", T.StringType())])

    @F.pandas_udf(result)
    def run(*cols: pd.Series) -> pd.DataFrame:
        values, errors = [], []
        for args in zip(*cols):
            args = tuple(None if (a is None or (isinstance(a, float) and pd.isna(a))) else a for a in args)
            try:
                values.append(fn(*args))
                errors.append(None)
            except Exception as exc:  # the user function's failure is data in this mode
                values.append(None)
                errors.append(str(exc) or type(exc).__name__)
        return pd.DataFrame({"value": pd.Series(values, dtype="object"), "error": errors})

    out = df.withColumn("_applied", run(*[F.col(c) for c in inputs]))
    return (out.withColumn(output, F.col("_applied.value")).withColumn(error_col, F.col("_applied.error"))
            .drop("_applied"))


def greeting_step(name_col: str = "b_mail", prefix: str = "Hello ") -> Callable[[DataFrame], DataFrame]:
    """A reusable table step: adds ``greeting`` = prefix followed by the name column's text
    (NULL name, NULL greeting). Use as ``df.transform(greeting_step(...))``."""
    def step(df: DataFrame) -> DataFrame:
        return df.withColumn("greeting", F.concat(F.lit(prefix), F.col(name_col)))
    return step
