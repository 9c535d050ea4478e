"""SentencePiece-style encoding and decoding with a unigram model.

Of all ways to cut a text into vocabulary pieces, the encoder picks the one with the largest sum of
log scores (Viterbi). Pieces are found by walking a double-array trie over their reversed UTF-8 bytes. A
character that no piece covers becomes its bytes, each with an id of its own. Spaces are written as
a marker character, one more is put before the text, and decoding turns markers back into spaces.

Pieces cross neither a word's leading space nor a line break, so each distinct word is cut once.

Odd input: a null or empty text has no ids and decodes to an empty text; a marker character inside a
text is kept through its bytes; repeated rows are encoded one by one; an empty table gives an empty
result.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from embudo.llm.words import MARK, Memo, map_words, shared_length, small_batches, split_parts, texts_of


class Vocabulary:
    """Pieces with log scores, the ids of the 256 bytes, and the trie of the reversed pieces.

    The trie is two integer arrays: from state ``s`` byte ``b`` leads to ``t = base[s] + b + 1`` if
    ``check[t] == s``. ``piece_at[t]`` is the id of the piece that ends in ``t``, or -1.
    """

    def __init__(self, pieces: dict[str, tuple[int, float]], byte_ids: list[int]):
        if any(MARK in p.lstrip(MARK) or len(p) > 1 and "\n" in p for p in pieces):
            raise ValueError("pieces must not cross word boundaries")
        self.byte_ids = byte_ids
        self.score = {i: score for i, score in pieces.values()}
        # a byte costs more than any piece, so bytes are used only where no piece fits
        self.byte_score = min(self.score.values(), default=0.0) - 10.0
        self.text = {i: p.encode() for p, (i, _) in pieces.items()} | {i: bytes([b]) for b, i in enumerate(byte_ids)}
        self.base, self.check, self.piece_at = self._trie({p.encode()[::-1]: i for p, (i, _) in pieces.items()})

    @staticmethod
    def _trie(keys: dict[bytes, int]) -> tuple[list[int], list[int], list[int]]:
        tree: dict = {}
        for key, i in keys.items():
            node = tree
            for b in key:
                node = node.setdefault(b, {})
            node[-1] = i
        # no step can lead to the first 257 places but from the root
        base, check, piece_at, free = [0] * 257, [0] + [-1] * 256, [-1] * 257, 257
        todo = [(0, tree)]
        while todo:
            state, node = todo.pop()
            piece_at[state] = node.get(-1, -1)
            steps = sorted(b + 1 for b in node if b >= 0)
            if not steps:
                continue
            while free < len(check) and check[free] >= 0:
                free += 1
            # a node with several steps goes to the end of the arrays; single steps fill the gaps it leaves
            at = max(0, (free if len(steps) == 1 else len(check)) - steps[0])
            while any(at + s < len(check) and check[at + s] >= 0 for s in steps):
                at += 1
            if (more := at + steps[-1] + 1 - len(check)) > 0:
                base += [0] * more
                check += [-1] * more
                piece_at += [-1] * more
            base[state] = at
            for s in steps:
                check[at + s] = state
                todo.append((at + s, node[s - 1]))
        check[0] = -1  # nothing leads back to the root
        return base, check, piece_at

    def cut(self, words: list[bytes]) -> list[bytes]:
        """The best cut of each word, as little-endian 32-bit ids.

        For each position the pieces that end there are found by walking the trie backwards. A word
        reuses what it shares with the one before, so sorted words cost little more than their ends.
        """
        base, check, piece_at, score, byte_score = self.base, self.check, self.piece_at, self.score, self.byte_score
        size, found, before = len(check), [], b""
        best, came = [0.0], [(0, -1)]
        for word in words:
            known = shared_length(before, word)
            del best[known + 1:], came[known + 1:]
            for end in range(known, len(word)):
                value, way = best[end] + byte_score, (end, -1)
                state, at = 0, end
                while at >= 0:
                    step = base[state] + word[at] + 1
                    if step >= size or check[step] != state:
                        break
                    state = step
                    if (piece := piece_at[state]) >= 0 and best[at] + score[piece] > value:
                        value, way = best[at] + score[piece], (at, piece)
                    at -= 1
                best.append(value)
                came.append(way)
            before, at, ids = word, len(word), array("i")
            while at:
                start, piece = came[at]
                ids.append(piece if piece >= 0 else self.byte_ids[word[start]])
                at = start
            ids.reverse()
            found.append(ids.tobytes())
        return found


def load_vocabulary(path: str) -> Vocabulary:
    """Reads the pieces of a SentencePiece model file.

    The scores of a merge-based model are only ranks. Word frequencies fall about as one over the rank
    (Zipf's law), so the log of that stands in for the score there.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    byte_ids = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
    plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
    ranks = all(float(model.get_score(i)).is_integer() for i in plain)
    return Vocabulary({model.id_to_piece(i): (i, -math.log(k + 2) if ranks else model.get_score(i))
                       for k, i in enumerate(plain)}, [byte_ids[b] for b in range(256)])


class WordPieces:
    """Encodes and decodes texts, cutting each distinct word once."""

    def __init__(self, path: str):
        self.vocabulary, self.parts = load_vocabulary(path), Memo(self.part_ids)
        self.bytes_of = {i: t.replace(MARK.encode(), b" ") for i, t in self.vocabulary.text.items()}
        self.bytes_of |= {i: bytes([b]) for b, i in enumerate(self.vocabulary.byte_ids)}

    def part_ids(self, parts: list[bytes]) -> list[bytes]:
        mark = MARK.encode()
        alone = array("i", [self.vocabulary.byte_ids[b] for b in mark]).tobytes()
        ids = self.vocabulary.cut([part.replace(b" ", mark) for part in parts])
        return [alone if part == mark else found for part, found in zip(parts, ids)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, and where each text begins and ends among them."""
        return map_words(split_parts(texts, marks_are_spaces=False), self.parts, "<i4")

    def decode(self, ids: list[int]) -> str:
        """The text of a sequence of ids."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")[1:]


@cache
def word_pieces(path: str) -> WordPieces:
    """The process's encoder for a model file; workers keep it from task to task."""
    return WordPieces(path)


def encode(docs: DataFrame, model: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_pieces, ids) per row; ``model`` is the path of a SentencePiece model on every machine."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = word_pieces(model)
        for batch in small_batches(batches):
            ids, places = pieces.encode(texts_of(batch))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(places)), pa.ListArray.from_arrays(places.astype(np.int32), ids)],
                names=["doc_id", "n_pieces", "ids"])

    kind = docs.select(doc_id).schema[0].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(rows, f"doc_id {kind}, n_pieces long, ids array<int>")


def decode(encoded: DataFrame, model: str, doc_id: str = "doc_id", ids: str = "ids") -> DataFrame:
    """(doc_id, text) per row, from ids that :func:`encode` made."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = word_pieces(model)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = [pieces.decode(x or []) for x in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(texts, pa.string())], names=["doc_id", "text"])

    kind = encoded.select(doc_id).schema[0].dataType.simpleString()
    return encoded.select(doc_id, ids).mapInArrow(rows, f"doc_id {kind}, text string")


def encode_checked(docs: DataFrame, model: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """:func:`encode` plus ``round_trip``: whether decoding the ids gives the text back."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = word_pieces(model)
        for batch in small_batches(batches):
            texts = texts_of(batch)
            ids, places = pieces.encode(texts)
            same = [pieces.decode(ids[a:b].tolist()) == t for t, a, b in zip(texts.to_pylist(), places, places[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(places)), pa.ListArray.from_arrays(places.astype(np.int32), ids),
                 pa.array(same)], names=["doc_id", "n_pieces", "ids", "round_trip"])

    kind = docs.select(doc_id).schema[0].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(rows, f"doc_id {kind}, n_pieces long, ids array<int>, round_trip boolean")
