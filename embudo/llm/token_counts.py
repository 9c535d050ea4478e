"""Exact token counts of every prefix of a text, for limits and budgets.

A text's token count is not a sum over its characters: one more character can merge several tokens
into one. A dynamic program over prefixes keeps the last token of each prefix. A token can follow a
prefix if the tokenizer leaves it and the prefix's own last token unmerged when they stand side by
side; the count is then that of the shorter prefix plus one. The counts are stored as the change from
one character to the next, one signed byte each, so later questions ("where must this text end to fit
in 4,096 tokens?") need a running sum instead of a tokenizer.

No token holds a space after another character or a line break beside one, so the program runs once
for each distinct word and its result is reused.

Odd input: a null or empty text has no tokens; repeated rows are counted one by one; an empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from embudo.llm.words import MARK, Memo, map_words, shared_length, small_batches, split_parts, texts_of


class PrefixSteps:
    """Maps texts to the changes of their token count from one character to the next."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = model = SentencePieceProcessor(model_file=path)
        self.parts, self.pairs = Memo(self.part_steps), {}
        size = model.get_piece_size()
        plain = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.ids = {model.id_to_piece(i): i for i in plain}
        if any(MARK in piece.lstrip(MARK) or len(piece) > 1 and "\n" in piece for piece in self.ids):
            raise ValueError("pieces of this model cross word boundaries")
        self.longest = max(map(len, self.ids))
        #: Neighbouring characters of some piece; no token crosses any other pair.
        self.joined = {piece[i:i + 2] for piece in self.ids for i in range(len(piece) - 1)}

    def apart(self, left: str, right: str) -> bool:
        """Whether the tokenizer keeps two neighbouring pieces as they are."""
        if left[-1] + right[0] not in self.joined:
            return True
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) >= self.parts.limit:
                self.pairs.clear()
            # the line break keeps the model's own leading space away from the pair
            known = self.model.encode("\n" + left + right)[2:] == [self.ids[left], self.ids[right]]
            self.pairs[left, right] = known
        return known

    def part_steps(self, parts: list[bytes]) -> list[bytes]:
        """The changes inside parts that no token crosses; each part reuses what it shares with the one before."""
        ids, longest, apart = self.ids, self.longest, self.apart
        counts, last, steps, before, found = [0], [""], bytearray(), "", []
        for part in parts:
            text = part.decode().replace(" ", MARK)
            known = shared_length(before, text)
            del counts[known + 1:], last[known + 1:], steps[known:]
            for end in range(known + 1, len(text) + 1):
                for start in range(max(0, end - longest), end):
                    piece = text[start:end]
                    if piece in ids and (not last[start] or apart(last[start], piece)):
                        counts.append(counts[start] + 1)
                        last.append(piece)
                        break
                else:  # a character outside the vocabulary becomes its bytes, which never merge
                    counts.append(counts[-1] + len(text[end - 1].encode()))
                    last.append("")
                steps.append((counts[-1] - counts[-2]) & 255)
            before = text
            found.append(bytes(steps))
        return found

    def measure(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The changes over all texts, and where each text's own begin and end."""
        return map_words(split_parts(texts, marks_are_spaces=True), self.parts, "i1")


@cache
def prefix_steps(path: str) -> PrefixSteps:
    """The process's table for a model file; workers keep it from task to task."""
    return PrefixSteps(path)


def count_prefixes(docs: DataFrame, model: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_tokens, steps) per row.

    ``steps`` holds one signed byte for the added leading space and one for each character; the sum
    of its first k + 1 bytes is the token count of the first k characters, for any k of 1 or more.
    ``model`` is the path of a SentencePiece BPE model, there on every machine.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = prefix_steps(model)
        for batch in small_batches(batches):
            texts = texts_of(batch)
            steps, places = table.measure(texts)
            totals = np.concatenate([[0], np.cumsum(steps, dtype=np.int64)])[places]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pc.binary_length(texts).cast(pa.int64()), pa.array(np.diff(totals)),
                 pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(places.astype(np.int32)),
                                                                 pa.py_buffer(steps)])],
                names=["doc_id", "n_bytes", "n_tokens", "steps"])

    kind = docs.select(doc_id).schema[0].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long, steps binary")


def longest_prefix(steps: bytes, budget: int) -> int:
    """How many leading characters fit in ``budget`` tokens, from the stored steps alone."""
    counts = np.cumsum(np.frombuffer(steps, np.int8), dtype=np.int64)[1:]
    fits = np.flatnonzero(counts <= budget)
    return int(fits[-1]) + 1 if len(fits) else 0
