"""Groups vectors around centroids by k-means on whole numbers.

Everything that touches a vector is a Spark expression: ``zip_with`` and ``aggregate`` compute the squared distance to
each centroid, which is a literal array; ``array_min`` over structs of distance and number picks the nearest, and sums per
component move the centroids. Only the sums of the centroids, a bounded number of values, reach the driver. Whole numbers
make every result independent of the order in which rows are added up.

Odd input: vectors that are null, have another number of components, or hold null or non-finite ones get no row; repeated
rows count each time; rows without an id are clustered but never start a centroid unless there are too few others; an
empty table gives an empty result. Components beyond 100 million steps count as 100 million.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from embudo.llm.vectors import is_sound, whole_numbers, whole_steps
from embudo.session import materialise

LIMIT = 100_000_000


def nearest(steps: Column, centroids: Sequence[Sequence[int]]) -> Column:
    """(distance, cluster) of the nearest centroid; the smaller number wins a tie."""
    def away(centroid: Sequence[int]) -> Column:
        squares = F.zip_with(steps, whole_numbers(centroid), lambda a, b: (a - b) * (a - b))
        return F.aggregate(squares, F.lit(0).cast("long"), lambda total, x: total + x)

    return F.array_min(F.array(*[F.struct(away(c).alias("distance"), F.lit(k).alias("cluster")) for k, c in enumerate(centroids)]))


def cluster(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", dims: int = 64, k: int = 16,
            rounds: int = 3, per_unit: int = 64) -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid) per vector.

    The first centroids are the ``k`` vectors whose ids have the smallest hashes. Each round reads ``vectors`` once; pass a
    table that is cheap to read again. ``centroid`` is the final centroid in steps of ``1 / per_unit``.
    """
    sound = vectors.where((F.size(vector) == dims) & is_sound(F.col(vector)))
    rows = sound.select(F.col(vec_id).alias("vec_id"), whole_steps(F.col(vector), per_unit, LIMIT).alias("steps"))
    lot = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    centroids = [r.steps for r in rows.orderBy(lot.asc_nulls_last(), "steps").limit(k).collect()]
    if not centroids:
        return rows.select("vec_id", *[F.lit(0).cast(t).alias(c) for c, t in (
            ("cluster", "int"), ("distance", "long"), ("cluster_inertia", "long"), ("inertia", "long"))],
                           F.col("steps").alias("centroid"))
    for _ in range(rounds):
        sums = (rows.select(nearest(F.col("steps"), centroids)["cluster"].alias("cluster"), "steps").groupBy("cluster")
                .agg(F.count("*").alias("n"), *[F.sum(F.get("steps", F.lit(i))).alias(f"s{i}") for i in range(dims)]))
        for row in sums.collect():  # one row per centroid
            centroids[row.cluster] = [row[f"s{i}"] // row.n for i in range(dims)]
    found = materialise(rows.select("vec_id", nearest(F.col("steps"), centroids).alias("near")).select("vec_id", "near.cluster", "near.distance"))
    inertia = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    summary = vectors.sparkSession.createDataFrame(
        [(number, inertia.get(number, 0), sum(inertia.values()), centroid) for number, centroid in enumerate(centroids)],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return found.join(F.broadcast(summary), "cluster").select(  # k rows
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
