"""Groups documents whose sets of four-word sequences overlap by at least 80 per cent.

Every set gets a signature of 28 MinHash symbols of 16 bits. A multi-index join finds the pairs of
signatures that differ in few symbols: the signature is cut into seven chunks of four, and by the
pigeonhole principle two signatures that differ in at most 13 symbols have a chunk in which at most
one differs. So each chunk is looked up four times, each time without one of its symbols. Two sets with
an overlap of exactly 80 per cent are missed with a probability below one in 100,000.

What the join brings together is compared on the full sets, in blocks of bounded size. A block returns
which documents hang together in it, not its pairs. Similar texts meet under many keys, so they are compared in
steps: each set in its largest bucket, then a few sets of each group found there, and at last, in every bucket, the sets
outside its largest group with all others. So the work on copies grows with their number, while sets that are alike but
stay below the threshold cost more. Equal sets count as one from the start.

A document under four words has its whole word sequence as its only element. Odd input: null texts and
texts without words have no set and stay alone; repeated rows are copies of each other; an id may stand
for several texts, which are told apart; rows without an id are grouped like others and come after all
ids when a group's document is chosen; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from embudo.llm.rows import KEY, drop_rows, join_rows, join_spread, row_key
from embudo.llm.words import small_batches, texts_of
from embudo.operators.graph import connected_components
from embudo.session import materialise

SHINGLE = 4
CHUNKS, SYMBOLS = 7, 4
#: Bounds of a block: sets, and elements in all its sets.
BLOCK_SETS, BLOCK_ELEMENTS = 512, 2_000_000
#: Rows of document keys, of some 20 bytes each, that are sent to all tasks.
SENT_ROWS = 1_000_000
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def shingles(text: str) -> np.ndarray:
    """The distinct hashes of all four-word sequences of a text, sorted."""
    words = text.encode().translate(LOWER).split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = pd.util.hash_array(np.array(words, object), categorize=False)
    width = min(SHINGLE, len(hashes))
    rolled = np.zeros(len(hashes) - width + 1, np.uint64)
    for k in range(width):
        rolled = mix(rolled * ODD + hashes[k:k + len(rolled)])
    return np.unique(rolled)


def digest(elements: bytes) -> str:
    return hashlib.blake2b(elements, digest_size=16).hexdigest()


def lookup_keys(elements: np.ndarray) -> np.ndarray:
    """The keys under which a set is looked up: for each chunk and each symbol left out of it."""
    factors = mix(np.arange(1, CHUNKS * SYMBOLS + 1, dtype=np.uint64) * ODD) | np.uint64(1)
    least = np.array([(elements * factor >> np.uint64(16)).min() for factor in factors])
    symbols = (mix(least) & np.uint64(0xFFFF)).reshape(CHUNKS, SYMBOLS)
    keys = []
    for left_out in range(SYMBOLS):
        key = np.arange(CHUNKS, dtype=np.uint64) * np.uint64(SYMBOLS) + np.uint64(left_out)
        for k in range(SYMBOLS):
            if k != left_out:
                key = mix(key * ODD + symbols[:, k])
        keys.append(key)
    return np.concatenate(keys).view(np.int64)


def signatures(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """(doc_id, text_hash, n_shingles, class, keys) per row. ``class`` is a digest of the set, null for an empty one."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets = [shingles(t) for t in texts_of(batch).to_pylist()]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(2), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([digest(s.tobytes()) if len(s) else None for s in sets], pa.string()),
                pa.array([lookup_keys(s) if len(s) else None for s in sets], pa.list_(pa.int64()))],
                names=["doc_id", "text_hash", "n_shingles", "class", "keys"])

    kind = docs.select(doc_id).schema[0].dataType.simpleString()
    return docs.select(doc_id, text, F.xxhash64(text).alias("text_hash")).mapInArrow(
        sign, f"doc_id {kind}, text_hash long, n_shingles long, class string, keys array<long>")


def first_row() -> Column:
    """The key of the row with the smallest id, and of its texts the one with the smallest hash; null ids come last."""
    return F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), *KEY))


def groups_in_block(sets: list[np.ndarray]) -> np.ndarray:
    """For each set the smallest position among the sets that it hangs together with."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    if n == 2:
        shared = np.array([[0, np.intersect1d(*sets, assume_unique=True).size]] * 2)
        shared = np.maximum(shared, shared[::-1, ::-1])
    else:
        values, place = np.unique(np.concatenate(sets), return_inverse=True)
        owner = np.repeat(np.arange(n), sizes)
        often = np.bincount(place) > 1
        column = np.cumsum(often) - 1
        owner, column = owner[often[place]], column[place[often[place]]]
        by_column = np.argsort(column, kind="stable")
        owner, column = owner[by_column], column[by_column]
        shared = np.zeros((n, n), np.int64)
        for start in range(0, int(often.sum()), 4096):
            a, b = np.searchsorted(column, [start, start + 4096])
            held = np.zeros((n, 4096), np.float32)
            held[owner[a:b], column[a:b] - start] = 1
            shared += (held @ held.T).astype(np.int64)
    union = sizes[:, None] + sizes - shared
    linked = 100 * shared >= 80 * union
    np.fill_diagonal(linked, True)
    label = np.arange(n)
    while True:
        lower = np.where(linked, label, n).min(axis=1)
        lower = np.minimum(lower, lower[lower])
        if (lower == label).all():
            return label
        label = lower


def connected(signed: DataFrame, docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """(class, name): classes with the same name are connected by documents with enough overlap.

    Classes that met no other are left out.
    """
    classes = materialise(signed.where(F.col("class").isNotNull()).groupBy("class").agg(
        F.max("n_shingles").alias("n_shingles"), F.first("keys").alias("keys")))
    looked = classes.select("class", "n_shingles", F.explode("keys").alias("key"))
    # similar texts meet under many keys; keys with the same members are kept once
    buckets = (looked.groupBy("key").agg(
        F.count("*").alias("n"), F.sum("n_shingles").alias("elements"), F.bit_xor(F.xxhash64("class")).alias("x"),
        F.bit_xor(F.xxhash64("class", F.lit(1))).alias("y"))
        .where("n > 1").groupBy("n", "elements", "x", "y").agg(F.min("key").alias("key")))
    parts = F.greatest(F.ceil(F.col("n") / BLOCK_SETS), F.ceil(F.col("elements") / BLOCK_ELEMENTS)).cast("int")
    met = (looked.join(buckets.select("key", "n", parts.alias("parts")), "key")
           .groupBy("class").agg(F.collect_list(F.struct("n", "key", "parts")).alias("met")))
    named = materialise(met.withColumn("name", F.col("class")))
    # one document stands for each class that met another; if its row is repeated, one of the equal sets is kept
    chosen = materialise(signed.join(named.select("class"), "class", "left_semi").groupBy("class")
                         .agg(first_row().alias("row")).select("row.doc_id", "row.text_hash"))
    rows = docs.select(*row_key(doc_id, text), F.col(text).alias("text"))
    # few rows are sent to the texts; beyond the limit both are shuffled
    texts = join_rows(rows, F.broadcast(chosen) if chosen.count() <= SENT_ROWS else chosen, "left_semi").select("text")
    sets = materialise(texts.mapInArrow(_elements, "class string, elements binary").dropDuplicates(["class"]))

    for blocks_of in (largest_buckets, samples, strangers):
        blocks = materialise(blocks_of(named))
        if blocks.isEmpty():
            continue
        links = blocks.join(sets, "class").groupBy("key", "a", "b").applyInArrow(_compare, "name string, link string")
        found = connected_components(links, "name", "link")
        named = materialise(join_spread(named, found, "name", "class").withColumn("name", F.coalesce("label", "name")).drop("label"))
    return named.select("class", "name")


def _part(parts: Column) -> Column:
    return F.pmod(F.xxhash64("class", "key"), parts).cast("int")


def largest_buckets(named: DataFrame) -> DataFrame:
    """Blocks (class, name, key, a, b) in which each set meets others of its largest bucket."""
    return (named.select("class", "name", F.array_max("met").alias("home")).select("class", "name", "home.key", "home.parts")
            .select("class", "name", "key", _part(F.col("parts")).alias("a"), F.lit(-1).alias("b")))


def _unsettled(named: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The members of all buckets, and the buckets whose members have several names and haven't all been compared.

    ``most`` members of a bucket have the name ``main``.
    """
    members = named.select("class", "name", F.array_max("met")["key"].alias("home"), F.inline("met"))
    buckets = (members.groupBy("key", "name").agg(
        F.count("*").alias("same"), F.first("n").alias("n"), F.first("parts").alias("parts"),
        F.bool_and((F.col("home") == F.col("key")) & (F.col("parts") == 1)).alias("compared"))
        .groupBy("key").agg(F.count("*").alias("names"), F.max("same").alias("most"), F.max_by("name", F.struct("same", "name")).alias("main"),
                            F.first("n").alias("n"), F.first("parts").alias("parts"), F.bool_and("compared").alias("compared"))
        .where("names > 1 AND NOT compared").drop("compared"))
    return members.select("class", "name", "key"), buckets


def samples(named: DataFrame) -> DataFrame:
    """Blocks in which up to three sets of each name in a bucket meet, where that spares comparing many more."""
    members, buckets = _unsettled(named)
    some = F.array_distinct(F.array(F.min("class"), F.max("class"), F.min_by("class", F.xxhash64("class"))))
    few = F.ceil(F.col("names") * 3 / BLOCK_SETS)
    return (members.groupBy("key", "name").agg(some.alias("some"))
            .join(buckets.where("3 * names < n").select("key", few.alias("few")), "key")
            .select("key", "name", "few", F.explode("some").alias("class"))
            .select("class", "name", "key", _part(F.col("few")).alias("a"), F.lit(-1).alias("b")))


def strangers(named: DataFrame) -> DataFrame:
    """Blocks in which the sets of a bucket that don't yet have the name of most of it meet all others.

    Copies of one text have the same name by now, so what is left to compare grows with the number of copies
    and not with its square.
    """
    members, buckets = _unsettled(named)
    few = F.ceil(F.col("parts") * (F.col("n") - F.col("most")) / F.col("n")).cast("int")
    left = join_spread(members, buckets.select("key", "main", "parts", few.alias("few")), "key", "class").where("main IS NOT NULL")
    asking = left.where("name != main").select(
        "class", "name", "key", _part(F.col("few")).alias("a"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("b"))
    asked = left.select("class", "name", "key", F.explode(F.sequence(F.lit(0), F.col("few") - 1)).alias("a"), _part(F.col("parts")).alias("b"))
    return asking.unionByName(asked).distinct()


def _elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, 0):
        sets = [shingles(t).tobytes() for t in texts_of(batch, 0).to_pylist()]
        yield pa.RecordBatch.from_arrays([pa.array(map(digest, sets)), pa.array(sets, pa.binary())], names=["class", "elements"])


def _compare(table: pa.Table) -> pa.Table:
    group = groups_in_block([np.frombuffer(x, np.uint64) for x in table.column("elements").to_pylist()])
    joined = np.bincount(group, minlength=len(group))[group] > 1
    block = "/".join(str(table.column(c)[0].as_py()) for c in ("key", "a", "b"))
    links = pa.array([f"{block}/{g}" for g in group[joined]], pa.string())
    return pa.table({"name": table.column("name").filter(pa.array(joined)), "link": links}).group_by(["name", "link"]).aggregate([])


def group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, text_hash, n_shingles, component_id, kept) per row.

    ``component_id`` is the smallest id of the group, and ``kept`` marks the document that has it.
    """
    signed = materialise(signatures(docs, doc_id, text))
    members = signed.where(F.col("class").isNotNull()).groupBy("class").agg(first_row().alias("least"), F.count("*").alias("n"))
    named = members.join(connected(signed, docs, doc_id, text), "class", "left").withColumn("component", F.coalesce("name", "class"))
    least = named.groupBy("component").agg(F.min("least").alias("first"), F.sum("n").alias("size")).where("size > 1")
    groups = named.join(least, "component").select("class", "first")
    return (join_spread(signed.drop("keys"), groups, "class", "doc_id")
            .select(*KEY, "n_shingles", F.coalesce("first.doc_id", "doc_id").alias("component_id"),
                    (F.col("first").isNull() | (F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_hash") == F.col("first.text_hash"))))
                    .alias("kept")))


def keep_one(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The document with the smallest id of each group, with its own columns; repeated rows of it stay.

    Of equal texts without an id, which nothing shows to be the same document, one stays.
    """
    left = drop_rows(docs, group(docs, doc_id, text).where(~F.col("kept")), doc_id, text)
    if docs.where(F.col(doc_id).isNull()).isEmpty():
        return left
    copies = F.col(doc_id).isNull() & F.coalesce(F.rlike(text, F.lit("[^\\x20\\x09-\\x0D]")), F.lit(False))
    return left.where(~copies).unionByName(left.where(copies).dropDuplicates([text]))
