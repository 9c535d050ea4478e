"""Formats conversations as token ids with a loss mask, and reads them back.

Role and text of every turn are encoded on their own, and reserved ids are put between them, so no text
can forge the end of a turn. The loss mask covers the assistant's texts; it is the running sum of +1
where such a text starts and -1 where it ends. In the written form the reserved ids stand for control
strings; where these occur in a text they are escaped with a backslash, as are backslashes.

Odd input: a null text or role counts as empty; turns are ordered by number (null first), then role and
text; repeated rows are repeated turns; an empty table gives an empty result.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embudo.llm.words import small_batches, texts_of

#: The control strings for the start of a turn, the end of its role and the end of the turn.
CONTROLS = ("### ", ": ", "</turn>\n")
ESCAPED = re.compile(r"\\|###|: |</turn>")


def escape(text: str) -> str:
    return ESCAPED.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    return re.sub(r"\\(\\|###|: |</turn>)", r"\1", text)


@cache
def codec(path: str):
    """The process's tokenizer for a file. Special strings in texts are ordinary text to it."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already uses every core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer


def reserved(path: str) -> tuple[int, int, int]:
    """The ids after the vocabulary, one for each control string."""
    size = codec(path).get_vocab_size()
    return size, size + 1, size + 2


def format_turns(turns: DataFrame, tokenizer: str, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text", learn: str = "assistant") -> DataFrame:
    """(conv_id, input_ids, loss_mask) per conversation. ``tokenizer`` is a lossless byte-level tokenizers file."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = codec(tokenizer).encode_batch_fast
        for batch in small_batches(batches, 3):
            coded = [[x.ids for x in ids_of([escape(t) for t in texts_of(batch, c).to_pylist()], add_special_tokens=False)]
                     for c in (2, 3)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *[pa.array(x, pa.list_(pa.int32())) for x in coded]],
                                             names=["conv_id", "turn", "role", "text", "role_ids", "text_ids"])

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, middle, end = reserved(tokenizer)
        for batch in batches:
            ids, masks = [], []
            for said in batch.column(1).to_pylist():
                parts: list[int] = []
                marks = []
                for one in said:
                    parts += [start, *one["role_ids"], middle]
                    if one["role"] == learn:
                        marks += [(len(parts), 1), (len(parts) + len(one["text_ids"]), -1)]
                    parts += [*one["text_ids"], end]
                steps = np.zeros(len(parts) + 1, np.int8)
                for at, step in marks:
                    steps[at] += step
                ids.append(parts)
                masks.append(np.cumsum(steps[:-1], dtype=np.int8))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.list_(pa.int32())),
                                              pa.array(masks, pa.list_(pa.int8()))], names=["conv_id", "input_ids", "loss_mask"])

    kind = turns.select(conv_id).schema[0].dataType.simpleString()
    rows = turns.select(F.col(conv_id).alias("conv_id"), F.col(turn).cast("long").alias("turn"), F.col(role).alias("role"), F.col(text).alias("text"))
    coded = rows.mapInArrow(encode, f"conv_id {kind}, turn long, role string, text string, role_ids array<int>, text_ids array<int>")
    said = coded.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text", "role_ids", "text_ids"))).alias("said"))
    return (said.select("conv_id", F.transform("said", lambda s: F.struct(s["role"].alias("role"), s["role_ids"].alias("role_ids"), s["text_ids"].alias("text_ids"))).alias("said"))
            .mapInArrow(assemble, f"conv_id {kind}, input_ids array<int>, loss_mask array<tinyint>"))


def read_turns(formatted: DataFrame, tokenizer: str) -> DataFrame:
    """(conv_id, turns, learned, written) per conversation, from ids and mask alone.

    ``turns`` lists role and text, ``learned`` joins the texts under the loss mask, ``written`` is the
    conversation with control strings and escapes.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_of, marks = codec(tokenizer).decode, reserved(tokenizer)
        for batch in batches:
            found = []
            for ids, mask in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                cuts = [i for i, x in enumerate(ids) if x >= marks[0]]
                parts = [text_of(ids[a + 1:b], skip_special_tokens=False) for a, b in zip(cuts, cuts[1:])]
                turns = [{"role": unescape(parts[i]), "text": unescape(parts[i + 1])} for i in range(0, len(parts), 3)]
                edges = np.flatnonzero(np.diff(np.array([0, *mask, 0]))).tolist()
                learned = "".join(unescape(text_of(ids[a:b], skip_special_tokens=False)) for a, b in zip(edges[::2], edges[1::2]))
                written = "".join(CONTROLS[ids[a] - marks[0]] + part for a, part in zip(cuts, [*parts, ""]))
                found.append((turns, learned, written))
            kinds = [pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array([f[i] for f in found], kinds[i]) for i in range(3)]],
                                             names=["conv_id", "turns", "learned", "written"])

    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.select("conv_id", "input_ids", "loss_mask").mapInArrow(
        parse, f"conv_id {kind}, turns array<struct<role:string,text:string>>, learned string, written string")
