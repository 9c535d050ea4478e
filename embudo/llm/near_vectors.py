"""Links vectors with a cosine of at least 0.9 and groups them.

Candidates come from lattice hashing. A random projection takes a unit vector to two points in eight dimensions, and each is
decoded to the nearest point of the lattice E8, the densest packing there. A vector lies in the cell of that pair of points
and is also entered in the seven cells that lie next nearest, since a similar vector may have fallen just across a
border. With four such tables, two vectors with a cosine of exactly 0.9 miss each other once in 80 cases, at 0.95 once in
some thousands. Cells are compared by vectors rounded to a byte per component, with a margin for the rounding, so little is moved.

What hangs together by that is compared once more, in full and with double precision, which gives the links. Members of one
group are all compared, so pairs that no cell brought together are mostly found here.

Equal vectors are one class from the start. Large groups are compared in blocks, after one shortcut: vectors within half the
angle of a common centre are all linked to each other, so the copies of one vector, however many, are counted without being
compared. Only members outside that core meet the others. A large group of loosely similar vectors costs time with the square
of its size, results and memory don't.

Odd input: vectors that are null, empty, zero or hold null or non-finite components link with nothing; vectors of
different lengths never link; repeated rows link with each other; rows without an id are linked like others and come after all
ids when a group's vector is chosen; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embudo.llm.rows import join_spread
from embudo.llm.vectors import is_sound
from embudo.operators.graph import connected_components
from embudo.session import materialise

COSINE = 0.9
#: Rounding to bytes moves a cosine by a few thousandths; this leaves ample room.
MARGIN = 0.03
TABLES, CELLS = 4, 8
#: Size of the cells, as the spread of the projected points: the larger, the fewer vectors share a cell.
SPREAD = 0.5
#: Members of a group that are compared at once.
BLOCK = 2048


def nearest_even(points: np.ndarray) -> np.ndarray:
    """The nearest points with whole coordinates of an even sum."""
    whole = np.rint(points)
    off = points - whole
    rows, worst = np.arange(len(points)), np.abs(off).argmax(axis=1)
    whole[rows, worst] += np.where(whole.sum(axis=1) % 2 == 1, np.where(off[rows, worst] < 0, -1, 1), 0)
    return whole


def decode(points: np.ndarray) -> np.ndarray:
    """The nearest points of E8: those with an even sum, or the same moved by a half in every coordinate."""
    even, half = nearest_even(points), nearest_even(points - 0.5) + 0.5
    closer = ((points - even) ** 2).sum(axis=1) <= ((points - half) ** 2).sum(axis=1)
    return np.where(closer[:, None], even, half)


def shortest_steps() -> np.ndarray:
    """The 240 steps from a lattice point to its neighbours."""
    grid = np.array(np.meshgrid(*[[-1, 0, 1]] * 8)).reshape(8, -1).T
    signs = np.array(np.meshgrid(*[[-0.5, 0.5]] * 8)).reshape(8, -1).T
    return np.concatenate([grid[(grid ** 2).sum(axis=1) == 2], signs[signs.sum(axis=1) % 2 == 0]])


STEPS = shortest_steps()


def cells_of(units: np.ndarray) -> np.ndarray:
    """The keys of the cells in which each unit vector is entered, ``CELLS`` for each table."""
    dims, keys = units.shape[1], []
    rng = np.random.default_rng([dims, 8])  # the same projections in every task
    for _ in range(TABLES):
        near, cost = [], []
        for _ in range(2):
            points = units @ rng.normal(size=(dims, 8)) * SPREAD + rng.random(8) * 2
            # odd factors as a hash of the doubled coordinates, which are whole
            factors = rng.integers(1, 2**62, 8) * 2 + 1
            own = decode(points)
            further = 2 - 2 * (points - own) @ STEPS.T
            order = np.argpartition(further, CELLS - 2, axis=1)[:, :CELLS - 1] if len(units) else np.zeros((0, CELLS - 1), int)
            around = np.concatenate([own[:, None], own[:, None] + STEPS[order]], axis=1)
            near.append((np.rint(2 * around).astype(np.int64) * factors).sum(axis=2))
            cost.append(np.concatenate([np.zeros((len(units), 1)), np.take_along_axis(further, order, 1)], axis=1))
        both = (near[0][:, :, None] * 3 + near[1][:, None, :]).reshape(len(units), CELLS * CELLS)
        cheapest = np.argsort((cost[0][:, :, None] + cost[1][:, None, :]).reshape(both.shape), axis=1)[:, :CELLS]
        keys.append(np.take_along_axis(both, cheapest, 1))
    return np.concatenate(keys, axis=1)


def describe(vectors: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """(vec_id, class, unit, bytes, keys) per row; all but the id are null for vectors that link with nothing."""
    kind = vectors.select(vec_id).schema[0].dataType.simpleString()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [None if v is None else np.array(v, float) for v in batch.column(1).to_pylist()]
            found = {}
            for size in {len(v) for v in rows if v is not None}:
                at = [i for i, v in enumerate(rows) if v is not None and len(v) == size]
                many = np.array([rows[i] for i in at])
                largest = np.abs(many).max(axis=1, keepdims=True)
                at, many = np.array(at)[largest[:, 0] > 0], many[largest[:, 0] > 0] / largest[largest[:, 0] > 0]
                units = many / np.linalg.norm(many, axis=1, keepdims=True)
                small = np.rint(units / np.abs(units).max(axis=1, keepdims=True) * 127).astype(np.int8)
                found |= {i: (hashlib.blake2b(u.tobytes(), digest_size=16).hexdigest(), u.tobytes(), b.tobytes(), k.tolist())
                          for i, u, b, k in zip(at.tolist(), units, small, cells_of(units))}
            columns = list(zip(*[found.get(i, (None,) * 4) for i in range(len(rows))])) or [()] * 4
            kinds = (pa.string(), pa.binary(), pa.binary(), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(c, t) for c, t in zip(columns, kinds)]],
                                             names=["vec_id", "class", "unit", "bytes", "keys"])

    sound = F.when(is_sound(F.col(vector)), F.col(vector))
    return vectors.select(F.col(vec_id).alias("vec_id"), sound.alias("vector")).mapInArrow(
        sign, f"vec_id {kind}, class string, unit binary, bytes binary, keys array<long>")


def unit_rows(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """Vectors from their bytes, with a length of one."""
    rows = np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1).astype(float)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def linked_labels(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row and column of a table of links the smallest column that it hangs together with; the number
    of columns where there is none."""
    n = linked.shape[1]
    columns = np.arange(n)
    while True:
        rows = np.where(linked, columns, n).min(axis=1, initial=n)
        lower = np.minimum(columns, np.where(linked, rows[:, None], n).min(axis=0, initial=n))
        if (lower == columns).all():
            return rows, columns
        columns = lower


def compare(groups: DataFrame, vectors: DataFrame, kind: type, least: float) -> DataFrame:
    """(class, link, n_links) for the members of ``groups`` (group, class). ``vectors`` holds each class once, with its
    number of ``copies`` and its ``vector`` as bytes of ``kind``.

    Classes that share a link are connected by cosines of at least ``least``; ``n_links`` adds up to the vectors that a
    class is linked with in the group, without its own copies.
    """
    sizes = groups.groupBy("group").agg(F.count("*").alias("size"), F.min("class").alias("centre"))
    large = sizes.where(F.col("size") > BLOCK)
    members = join_spread(groups, large, "group", "class").join(vectors, "class")
    centres = large.join(vectors.select(F.col("class").alias("centre"), F.col("vector").alias("middle")), "centre").select("group", "middle")
    # half the angle of ``least``, a little less for rounding
    inner = float(np.cos(np.arccos(least) / 2)) + 1e-9

    def near_centre(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cosine = (unit_rows(batch.column("vector"), kind) * unit_rows(batch.column("middle"), kind)).sum(axis=1)
                yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in ("group", "class", "copies", "vector", "size")],
                                                  pa.array(cosine >= inner)], names=["group", "class", "copies", "vector", "size", "core"])

    group = groups.schema["group"].dataType.simpleString()
    placed = materialise(join_spread(members.where("size IS NOT NULL"), centres, "group", "class").mapInArrow(
        near_centre, f"group {group}, class string, copies long, vector binary, size long, core boolean"))
    cores = placed.groupBy("group").agg(F.sum(F.when(F.col("core"), F.col("copies"))).alias("within"),
                                        F.count_if(~F.col("core")).alias("outside"))
    inside = join_spread(placed.where("core").drop("vector"), cores, "group", "class").select(
        "class", F.concat_ws("/", F.col("group"), F.lit("core")).alias("link"), (F.col("within") - F.col("copies")).alias("n_links"))

    # in a small group everyone meets everyone; in a large one those outside the core meet everyone
    small = members.where("size IS NULL").select(
        "group", "class", "copies", "vector", F.lit(False).alias("core"), F.lit(True).alias("asks"), F.lit(-1).alias("a"), F.lit(-1).alias("b"))
    parts = lambda n: F.greatest(F.lit(1), F.ceil(n / BLOCK)).cast("int")
    part = lambda n: F.pmod(F.xxhash64("class"), parts(n)).cast("int")
    spread = join_spread(placed, cores.where("outside > 0"), "group", "class").where("outside IS NOT NULL")
    asking = spread.where(~F.col("core")).select(
        "group", "class", "copies", "vector", "core", F.lit(True).alias("asks"), part(F.col("outside")).alias("a"),
        F.explode(F.sequence(F.lit(0), parts(F.col("size")) - 1)).alias("b"))
    asked = spread.select(
        "group", "class", "copies", "vector", "core", F.lit(False).alias("asks"),
        F.explode(F.sequence(F.lit(0), parts(F.col("outside")) - 1)).alias("a"), part(F.col("size")).alias("b"))

    def meet(table: pa.Table) -> pa.Table:
        name = "/".join(str(table.column(c)[0].as_py()) for c in ("group", "a", "b"))
        units, asks = unit_rows(table.column("vector"), kind), table.column("asks").to_numpy()
        classes, core = np.array(table.column("class").to_pylist()), table.column("core").to_numpy()
        copies = table.column("copies").to_numpy()
        whole = table.column("a")[0].as_py() < 0  # a small group, where those who ask are also those asked
        other = np.ones(len(asks), bool) if whole else ~asks
        linked = units[asks] @ units[other].T >= least
        linked &= classes[asks][:, None] != classes[other]
        rows, columns = linked_labels(linked | np.eye(len(linked), dtype=bool) if whole else linked)
        # members of the core hear of their other links only here; those outside it ask for themselves
        counts = np.concatenate([linked @ copies[other], np.where(core[other], copies[asks] @ linked, 0)])
        labels, names = np.concatenate([rows, columns]), np.concatenate([classes[asks], classes[other]])
        found = np.concatenate([linked.any(axis=1), ~np.full(len(columns), whole) & linked.any(axis=0)])
        return pa.table({"class": pa.array(names[found].tolist(), pa.string()),
                         "link": pa.array([f"{name}/{k}" for k in labels[found]], pa.string()),
                         "n_links": pa.array(counts[found], pa.int64())})

    met = small.unionByName(asking).unionByName(asked).groupBy("group", "a", "b").applyInArrow(
        meet, "class string, link string, n_links long")
    return met.unionByName(inside)


def candidates(classes: DataFrame) -> DataFrame:
    """(group, class) for every cell with several classes; cells with the same members are kept once."""
    entered = classes.select("class", F.explode(F.array_distinct("keys")).alias("group"))
    cells = (entered.groupBy("group").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("class")).alias("x"),
                                          F.bit_xor(F.xxhash64("class", F.lit(1))).alias("y"))
             .where("n > 1").groupBy("n", "x", "y").agg(F.min("group").alias("group")))
    return entered.join(cells.select("group"), "group", "left_semi")


def group(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(vec_id, n_links, component_id, kept) per row.

    ``n_links`` counts the other rows with a cosine of at least 0.9, ``component_id`` is the smallest id of the group, and
    ``kept`` marks the row that has it.
    """
    rows = materialise(describe(vectors, vec_id, vector))
    least = F.min(F.struct(F.col("vec_id").isNull().alias("no_id"), "vec_id"))
    classes = materialise(rows.where(F.col("class").isNotNull()).groupBy("class").agg(
        F.count("*").alias("copies"), least.alias("least"), *[F.first(c).alias(c) for c in ("unit", "bytes", "keys")]))
    close = compare(materialise(candidates(classes)), classes.select("class", "copies", F.col("bytes").alias("vector")), np.int8, COSINE - MARGIN)
    together = materialise(connected_components(close.select("class", "link"), "class", "link").select(F.col("label").alias("group"), "class"))
    links = materialise(compare(together, classes.select("class", "copies", F.col("unit").alias("vector")), np.float64, COSINE))
    labels = connected_components(links.select("class", "link"), "class", "link")
    counts = links.groupBy("class").agg(F.sum("n_links").alias("n_links"))
    named = (classes.select("class", "copies", "least").join(counts, "class", "left").join(labels, "class", "left")
             .withColumn("component", F.coalesce("label", "class")))
    first = named.groupBy("component").agg(F.min("least").alias("first"))
    found = named.join(first, "component").select(
        "class", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "first")
    return join_spread(rows.select("vec_id", "class"), found, "class", "vec_id").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("first.vec_id", "vec_id").alias("component_id"),
        (F.col("first").isNull() | F.col("vec_id").eqNullSafe(F.col("first.vec_id"))).alias("kept"))
