"""Turns vectors into uncorrelated components of unit variance.

Covariances come from squares alone: with exact sums of squared centred values for every dimension and for the sum of
every two dimensions, var(a + b) - var(a) - var(b) is twice the covariance of a and b. Vectors are rounded to whole steps, so
these sums are whole numbers and exact in whatever order they are added. They are centred on the nearest whole
number to the mean, which keeps them small, and the rest of the mean is taken off exactly at the end. The driver gets one
number per pair of dimensions and solves for the eigenvectors.

Each distinct vector counts once in the fit, so copies don't bend the space. Odd input: vectors that are null, empty or hold
null or non-finite components get no rows, nor do those with another number of components than most; repeated rows
get equal results; components without variance are left out; an empty table gives an empty result. Values beyond a million
steps count as a million.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embudo.llm.vectors import is_sound, whole_numbers, whole_steps
from embudo.session import materialise

LIMIT = 1_000_000
#: Rows added up at once: at most LIMIT-sized values, so that their squares fit a 64-bit number.
ROWS = 4096


@dataclass(frozen=True)
class Whitening:
    """What :func:`fit` learned: size and sums of the fit list, and the leading components, the strongest first."""

    n: int
    sums: tuple[int, ...]
    directions: np.ndarray  # a column per component
    variances: np.ndarray
    trace: float


def matrix(column: pa.Array) -> np.ndarray:
    """Vectors of equal length as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def stepped(vectors: DataFrame, vec_id: str, vector: str, per_unit: int) -> tuple[DataFrame, int]:
    """(vec_id, steps) of the usable vectors, and their number of components."""
    sound = vectors.where(is_sound(F.col(vector)))
    sizes = sound.groupBy(F.size(vector).alias("size")).count().orderBy(F.col("count").desc(), "size").first()
    dims = sizes["size"] if sizes else 0
    return sound.where(F.size(vector) == dims).select(
        F.col(vec_id).alias("vec_id"), whole_steps(F.col(vector), per_unit, LIMIT).alias("steps")), dims


def fit(distinct: DataFrame, dims: int, components: int) -> Whitening | None:
    """Learns the whitening of the vectors in the column ``steps``; None without any vector."""
    totals = distinct.agg(F.count("*"), *[F.sum(F.get("steps", F.lit(i))) for i in range(dims)]).first()
    n, sums = totals[0], [int(s or 0) for s in totals[1:]]
    if not n:
        return None
    centre = np.array([round(s / n) for s in sums], np.int64)
    first, second = np.triu_indices(dims)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                x = matrix(batch.column(0).slice(start, ROWS)) - centre
                squares = [((x[:, i:i + 1] + x[:, i:]) ** 2).sum(axis=0) for i in range(dims)]
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(first)), pa.int32()), pa.array(np.concatenate(squares))],
                                                 names=["pair", "squares"])

    added = distinct.mapInArrow(add_up, "pair int, squares long").groupBy("pair").agg(F.sum(F.col("squares").cast("decimal(38,0)")))
    squares = np.zeros((dims, dims), object)
    for pair, total in added.collect():  # one row per pair of dimensions
        squares[first[pair], second[pair]] = squares[second[pair], first[pair]] = int(total)
    rest = [s - n * int(c) for s, c in zip(sums, centre)]  # what the whole-number centre left over
    # variances times n squared; a dimension added to itself has four times its variance
    spread = np.array([[n * squares[i, j] - (rest[i] + rest[j]) ** 2 for j in range(dims)] for i in range(dims)], object)
    alone = np.array([spread[i, i] // 4 for i in range(dims)], object)
    covariance = np.array([[(spread[i, j] - alone[i] - alone[j]) / (2 * n * n) for j in range(dims)] for i in range(dims)], float)
    values, vectors = np.linalg.eigh(covariance)
    kept = [k for k in range(dims - 1, max(-1, dims - 1 - components), -1) if values[k] > 1e-12 * max(values[-1], 1e-300)]
    return Whitening(n, tuple(sums), vectors[:, kept], values[kept], float(np.trace(covariance)))


def project(steps: DataFrame, model: Whitening, names: str) -> DataFrame:
    """The columns ``names`` (a schema) of ``steps`` with ``whitened``, the vector's value in each component."""
    centred_by = np.array(model.sums, float) / model.n
    scaled = model.directions / np.sqrt(model.variances)

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = (matrix(batch.column("steps")) - centred_by) @ scaled
                ends = np.arange(0, values.size + 1, values.shape[1], dtype=np.int32)
                yield batch.drop_columns(["steps"]).append_column("whitened", pa.ListArray.from_arrays(ends, pa.array(values.ravel())))

    return steps.mapInArrow(whiten, f"{names}whitened array<double>")


def whiten(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", components: int = 4,
           per_unit: int = 256) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error) per vector and component, from 1.

    ``deviation`` is the exact squared distance from the mean times n squared, ``explained`` the component's share of the
    whole variance, and ``identity_error`` how far the covariance of the results is from the identity at most.
    """
    kind = vectors.select(vec_id).schema[0].dataType.simpleString()
    steps, dims = stepped(vectors, vec_id, vector, per_unit)
    distinct = materialise(steps.select("steps").distinct())
    model = fit(distinct, dims, components)
    found = f"vec_id {kind}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if model is None or not len(model.variances):
        return vectors.sparkSession.createDataFrame([], found)

    count = len(model.variances)
    fitted = project(distinct, model, "")
    each = [F.get("whitened", F.lit(i)) for i in range(count)]
    errors = fitted.agg(*[F.abs(F.covar_pop(each[i], each[j]) - float(i == j)) for i in range(count) for j in range(i, count)]).first()

    # n * x - sum, squared and added up, from sums that fit a 64-bit number
    add = lambda a, b: a + b
    long = F.lit(0).cast("long")
    exact = lambda x: F.lit(x).cast("decimal(38,0)")
    sums = whole_numbers(model.sums)
    own = F.aggregate("steps", long, lambda t, x: t + x * x)
    mixed = F.aggregate(F.zip_with("steps", sums, lambda x, s: x * s), long, add)
    n = exact(str(model.n))
    deviation = (n * (n * own.cast("decimal(20,0)") - 2 * mixed.cast("decimal(20,0)"))).cast("decimal(38,0)") + exact(str(sum(s * s for s in model.sums)))
    rows = project(steps.select("vec_id", deviation.cast("decimal(38,0)").alias("deviation"), "steps"), model,
                   f"vec_id {kind}, deviation decimal(38,0), ")
    explained = F.lit([float(v / model.trace) for v in model.variances])
    return (rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
                    "whitened", F.get(explained, F.col("place")).alias("explained"), F.lit(float(max(errors))).alias("identity_error")))
