"""Compact binary storage of token ids, with an index for reading them back.

Documents are sorted by id, encoded, and packed into chunks of whole documents. Inside a chunk the
ids are padded to fixed-size blocks and every block is transposed into byte planes: first the lowest
byte of each id, then the next one, and so on. Equal planes of all blocks lie side by side and are
compressed with zstandard, so the nearly constant high bytes cost next to nothing. The chunks are
rows of a Parquet table, so any storage that Spark writes to will do and lost tasks are redone
without leaving half a file. A small index table gives each shard's place in the whole sequence.

Odd input: a null text is an empty document (its end id only); a null id sorts first; repeated rows
are stored one by one; an empty table gives an empty store.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from embudo.llm.words import Memo, byte_kinds, map_words, small_batches, split_words

CHUNKS = ("shard int, chunk int, first long, doc_ids array<long>, lengths array<long>, "
          "n_ids long, planes array<binary>")
BLOCK = 4096
WIDTH = 4


class WordIds:
    """Maps texts to ids as unsigned 32-bit integers, asking the tokenizer once for each distinct word.

    For tokenizers that ignore case and blanks and split letters from other signs before they merge.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already uses every core
        from tokenizers import Tokenizer

        self.tokenizer, self.words = Tokenizer.from_file(path), Memo(self.word_ids)
        self.kinds = byte_kinds([token.content for token in self.tokenizer.get_added_tokens_decoder().values()])

    def word_ids(self, words: list[bytes]) -> list[bytes]:
        bare = [word.strip() for word in words]
        bare = [word.lower() if word.isalpha() else word for word in bare]  # bytes: ASCII letters only
        ask = list(set(bare))
        found = self.tokenizer.encode_batch_fast([word.decode() for word in ask], add_special_tokens=False)
        ids = {word: array("I", one.ids).tobytes() for word, one in zip(ask, found)}
        return list(map(ids.__getitem__, bare))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, and where each text begins and ends among them."""
        texts = pc.replace_substring(texts, "\n", " ")  # so that a word has one form after either
        return map_words(split_words(texts, self.kinds), self.words, "<u4")


@cache
def encoder(path: str) -> WordIds:
    """The process's encoder for a tokenizer file; workers keep it from task to task."""
    return WordIds(path)


def pack(ids: bytes) -> list[bytes]:
    """Compressed byte planes of a sequence of ids."""
    import zstandard

    values = np.frombuffer(ids, np.uint8).reshape(-1, WIDTH)
    blocks = np.zeros((-(-len(values) // BLOCK) * BLOCK, WIDTH), np.uint8)
    blocks[: len(values)] = values
    planes = blocks.reshape(-1, BLOCK, WIDTH).transpose(2, 0, 1)
    compress = zstandard.ZstdCompressor(level=3).compress
    return [compress(np.ascontiguousarray(plane).tobytes()) for plane in planes]


def unpack(planes: list[bytes], n_ids: int) -> bytes:
    """The ids that :func:`pack` packed."""
    import zstandard

    expand = zstandard.ZstdDecompressor().decompress
    rows = np.stack([np.frombuffer(expand(plane), np.uint8) for plane in planes], axis=1)
    return rows[:n_ids].tobytes()


def write(docs: DataFrame, path: str, tokenizer: str, end_id: int, doc_id: str = "doc_id", text: str = "text",
          chunk_ids: int = 1 << 18) -> None:
    """Encodes every text, appends ``end_id`` to each and stores all ids in ascending order of ``doc_id``.

    ``tokenizer`` is the path of a tokenizers file, there on every machine. A chunk is closed by the
    document that brings it to ``chunk_ids`` ids.
    """
    end = np.array([end_id], "<u4").tobytes()

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, shard = encoder(tokenizer), TaskContext.get().partitionId()
        number = first = size = 0
        names: list = []
        parts: list[bytes] = []

        def row() -> pa.RecordBatch:
            lengths = [len(x) // WIDTH for x in parts]
            return pa.RecordBatch.from_pylist([{
                "shard": shard, "chunk": number, "first": first, "doc_ids": names, "lengths": lengths,
                "n_ids": size, "planes": pack(b"".join(parts))}], schema=CHUNK_SCHEMA)

        for batch in small_batches(batches):
            ids, places = words.encode(batch.column(1))
            for name, a, b in zip(batch.column(0).to_pylist(), places, places[1:]):
                parts.append(ids[a:b].tobytes() + end)
                names.append(name)
                size += len(parts[-1]) // WIDTH
                if size >= chunk_ids:
                    yield row()
                    number, first, size, names, parts = number + 1, first + size, 0, [], []
        if names:
            yield row()

    ordered = (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    ordered.mapInArrow(chunks, CHUNKS).write.option("compression", "none").parquet(f"{path}/chunks")
    spark = docs.sparkSession
    totals = spark.read.parquet(f"{path}/chunks").groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))
    # one row per write task, so a single ordered window is small at any size of the corpus
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    (totals.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))
     .coalesce(1).write.parquet(f"{path}/index"))


CHUNK_SCHEMA = pa.schema([
    ("shard", pa.int32()), ("chunk", pa.int32()), ("first", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("lengths", pa.list_(pa.int64())), ("n_ids", pa.int64()), ("planes", pa.list_(pa.binary()))])


def read(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) per stored document: ``start`` counts the ids of all documents
    before it, ``ids`` holds its own as little-endian unsigned 32-bit integers."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, lengths = unpack(row["planes"], row["n_ids"]), np.array(row["lengths"], np.int64)
                ends = np.cumsum(lengths)
                starts = ends - lengths
                own = [ids[a * WIDTH:b * WIDTH] for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["start"]), pa.array(lengths),
                     pa.array(own, pa.binary())], names=["doc_id", "start", "n_tokens", "ids"])

    # the index has a row per write task; broadcasting it saves moving the planes
    index = F.broadcast(spark.read.parquet(f"{path}/index").select("shard", F.col("start").alias("shard_start")))
    chunks = (spark.read.parquet(f"{path}/chunks").join(index, "shard")
              .select("doc_ids", "lengths", "n_ids", "planes", (F.col("shard_start") + F.col("first")).alias("start")))
    return chunks.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")


def tokenizer_file(name: str) -> str:
    """The path of a file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
