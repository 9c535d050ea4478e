"""Work on texts word by word, with one table lookup for each distinct word of a batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class Memo(dict):
    """Remembers what ``compute`` made of each word, and starts afresh when it is full.

    ``compute`` gets the new words of a batch in sorted order, so that it can build on the previous
    word's beginning. Frequent words are back at once after a fresh start.
    """

    def __init__(self, compute: Callable[[list[bytes]], list[bytes]], limit: int = 600_000):
        self.compute, self.limit = compute, limit

    def values_of(self, words: list[bytes]) -> list[bytes]:
        values = list(map(self.get, words))
        new = [word for word, value in zip(words, values) if value is None]
        if not new:
            return values
        if len(self) + len(new) > self.limit:
            self.clear()
            new = words[:]
        new.sort()
        self.update(zip(new, self.compute(new)))
        return [self[word] if value is None else value for word, value in zip(words, values)]


def shared_length(a: bytes | str, b: bytes | str) -> int:
    """How many leading elements two words have in common."""
    n = min(len(a), len(b))
    return n if a[:n] == b[:n] else next(i for i in range(n) if a[i] != b[i])


def map_words(words: pa.ListArray, memo: Memo, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """Replaces each word by its values and strings them together.

    Returns all values and where each list begins and ends among them. ``memo`` maps a word to
    the bytes of its values, which have the numpy type ``kind``.
    """
    coded = words.flatten().dictionary_encode()
    known = memo.values_of(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
    values = np.frombuffer(b"".join(known), kind)
    sizes = np.fromiter(map(len, known), np.int64, len(known)) // values.itemsize
    starts = np.cumsum(sizes) - sizes
    codes = coded.indices.to_numpy()
    counts = sizes[codes]
    ends = np.concatenate([[0], np.cumsum(counts)])
    taken = np.repeat(starts[codes] - ends[:-1], counts) + np.arange(ends[-1])
    places = np.concatenate([[0], np.cumsum(pc.list_value_length(words).to_numpy(zero_copy_only=False))])
    return values[taken], ends[places]


def small_batches(batches: Iterator[pa.RecordBatch], column: int = 1, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cuts batches so that the texts of each hold about ``size`` bytes; a longer text comes alone."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(lengths, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def texts_of(batch: pa.RecordBatch, column: int = 1) -> pa.Array:
    """The texts of a batch, empty where they are null."""
    return pc.fill_null(batch.column(column), "")


#: A byte that no UTF-8 text holds, so it can separate parts of any text.
CUT = b"\xff"
#: SentencePiece writes a space as this character.
MARK = "▁"


BLANK, LETTER, SIGN = 1, 2, 3


def byte_kinds(inside: list[str]) -> np.ndarray:
    """What each byte is to :func:`split_words`; ``inside`` holds strings that must stay whole."""
    kinds = np.zeros(256, np.uint8)
    for b in range(128):
        kinds[b] = BLANK if chr(b) in " \t\n\v\f\r" else LETTER if chr(b).isalpha() else SIGN if 33 <= b < 127 and not chr(b).isdigit() else 0
    for text in inside:
        for before, sign in zip(text, text[1:]):
            if before.isalpha() and sign.isascii() and not sign.isalpha():
                kinds[ord(sign)] = 0
    return kinds


def split_words(texts: pa.Array, kinds: np.ndarray) -> pa.ListArray:
    """Cuts texts before each run of blanks and before each sign that follows an ASCII or accented Latin letter.

    The words are UTF-8 with the blanks before them, and lie in the memory of ``texts``.
    """
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int32)[texts.offset:texts.offset + len(texts) + 1] if ends else np.zeros(1, np.int32)
    raw = np.frombuffer(data or b"", np.uint8)[ends[0]:ends[-1]]
    kind = kinds[raw]
    # after this byte come the letters from U+00C0 to U+00FF, and the signs for times and divided by
    accented = np.flatnonzero(raw[:-1] == 0xC3) + 1
    kind[accented[(raw[accented] != 0x97) & (raw[accented] != 0xB7)]] = LETTER
    first = np.zeros(len(kind) + 1, bool)
    first[1:-1] = (kind[1:] == BLANK) & (kind[:-1] != BLANK) | (kind[1:] == SIGN) & (kind[:-1] == LETTER)
    first[ends - ends[0]] = True
    cuts = np.flatnonzero(first).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(cuts + ends[0]), data or pa.py_buffer(b"")])
    return pa.ListArray.from_arrays(np.searchsorted(cuts, ends - ends[0]).astype(np.int32), words)


def split_parts(texts: pa.Array, marks_are_spaces: bool) -> pa.ListArray:
    """Cuts texts, after one more space at their start, before each run of spaces and around line breaks.

    The parts are UTF-8; some may be empty. A marker character in a text counts as a space or stands alone.
    """
    cut = texts.cast(pa.binary())
    cut = pc.if_else(pc.equal(pc.binary_length(cut), 0), cut, pc.binary_join_element_wise(b" ", cut, b""))
    cut = pc.replace_substring(cut, MARK.encode(), b" " if marks_are_spaces else CUT + MARK.encode() + CUT)
    cut = pc.replace_substring(pc.replace_substring(cut, b"\n", CUT + b"\n" + CUT), b" ", CUT + b" ")
    for _ in range(2):  # the first pass joins the spaces of a run by twos, the second joins the rest
        cut = pc.replace_substring(cut, b" " + CUT + b" ", b"  ")
    return pc.split_pattern(cut, CUT)
