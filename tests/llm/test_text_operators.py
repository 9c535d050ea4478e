"""Word, token and quality operators against brute-force versions on small texts made up for the tests."""

import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from embudo.llm import pieces, quality, token_counts, token_store

FOLDER = os.environ["TOKENIZER_DIR"]
BPE, WORDS = f"{FOLDER}/piece_bpe_32k.model", f"{FOLDER}/word_bpe_49k.json"
ODD = [None, "", " ", "  a  b ", "\n\nx", "a\n b", "▁", "a▁b ▁", "日本語 テスト", "😀 x😀", "<s>a</s> <|endoftext|>", "É́ Σ ΑΣ.",
       "don't \tx\r\ny z,", "x" * 3000, "\x00a", "The the THE. the, ", "a" + " " * 40 + "b", "İ, x."]
TEXT = st.text(alphabet="ab eé.,\n▁T1'日<|>", max_size=40)


def docs(spark, texts):
    """Documents with an extra column whose name clashes with a result column."""
    return spark.createDataFrame([(i, t, None, 7) for i, t in enumerate(texts)], "doc_id long, text string, source string, n_tokens int")


def one(function, text):
    values, places = function(pa.array([text], pa.string()))
    return values[places[0]:places[1]]


@settings(max_examples=150, deadline=None)
@given(TEXT)
def test_every_prefix_has_the_tokenizers_count(text):
    steps = one(token_counts.prefix_steps(BPE).measure, text)
    counts = np.cumsum(steps, dtype=int)[1:]
    assert counts.tolist() == [len(token_counts.prefix_steps(BPE).model.encode(text[:n])) for n in range(1, len(text) + 1)]


def test_longest_prefix_fits_the_budget():
    text = "Counting tokens without asking the tokenizer again."
    steps = one(token_counts.prefix_steps(BPE).measure, text).tobytes()
    model = token_counts.prefix_steps(BPE).model
    best = max(n for n in range(len(text) + 1) if len(model.encode(text[:n])) <= 5)
    assert token_counts.longest_prefix(steps, 5) == best and token_counts.longest_prefix(steps, 0) == 0


def test_token_counts_of_odd_texts(spark):
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_prefixes(docs(spark, ODD), BPE).collect()}
    model = token_counts.prefix_steps(BPE).model
    assert got == {i: (len((t or "").encode()), len(model.encode(t or ""))) for i, t in enumerate(ODD)}


@settings(max_examples=150, deadline=None)
@given(TEXT)
def test_words_encode_as_the_whole_text(text):
    words = token_store.encoder(WORDS)
    assert one(words.encode, text).tolist() == words.tokenizer.encode(text, add_special_tokens=False).ids


def test_token_store_round_trip(spark, scratch):
    texts = ODD + ["several words. " * 50]
    token_store.write(docs(spark, texts).orderBy(F.desc("doc_id")), f"{scratch}/s", WORDS, end_id=2, chunk_ids=100)
    tokenizer, start, want = token_store.encoder(WORDS).tokenizer, 0, []
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        want.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    stored = token_store.read(spark, f"{scratch}/s").select("doc_id", "start", "n_tokens", F.crc32("ids"))
    assert sorted(map(tuple, stored.collect())) == want


def test_empty_tables(spark, scratch):
    none = docs(spark, ["x"]).limit(0)
    token_store.write(none, f"{scratch}/s", WORDS, end_id=2)
    assert token_store.read(spark, f"{scratch}/s").count() == 0
    assert token_counts.count_prefixes(none, BPE).count() == pieces.encode(none, BPE).count() == quality.judge(none).count() == 0


def test_planes_pack_and_unpack():
    for n in (0, 1, 4096, 5000):
        ids = np.random.default_rng(n).integers(0, 2**32, n).astype("<u4").tobytes()
        assert token_store.unpack(token_store.pack(ids), n) == ids


def test_pieces_round_trip(spark):
    encoded = pieces.encode(docs(spark, ODD), BPE)
    assert {r.doc_id: r.text for r in pieces.decode(encoded, BPE).collect()} == {i: t or "" for i, t in enumerate(ODD)}


def test_viterbi_finds_the_best_cut():
    vocabulary = pieces.Vocabulary({"a": (0, -1.0), "b": (1, -2.0), "ab": (2, -2.5), "aba": (3, -4.5), "é": (4, -3.0), "ba": (5, -1.2)},
                                   list(range(100, 356)))

    def best(word):
        if not word:
            return 0.0
        tries = [s + best(word[len(p):]) for p, (_, s) in PIECES.items() if word.startswith(p)]
        return max(tries, default=-1e9)

    PIECES = {"a": (0, -1.0), "b": (1, -2.0), "ab": (2, -2.5), "aba": (3, -4.5), "é": (4, -3.0), "ba": (5, -1.2)}
    words = sorted({"".join("abé"[(n // 3**k) % 3] for k in range(6)) for n in range(729)}, key=str.encode)
    for word, ids in zip(words, vocabulary.cut([w.encode() for w in words])):
        cut = np.frombuffer(ids, "<i4").tolist()
        assert b"".join(vocabulary.text[i] for i in cut) == word.encode()
        assert sum(vocabulary.score[i] for i in cut) == pytest.approx(best(word))
    assert np.frombuffer(vocabulary.cut(["a日".encode()])[0], "<i4").tolist() == [0, *(100 + b for b in "日".encode())]


def measured(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    times = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    inside = {j for i in range(len(words) - 4) if times[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)


def test_quality_measures(spark):
    texts = ODD + ["a b c d e f " * 3, "x y\nx y\n \n \nx y ", "a " * 30, "1 2 3 4 5 - 1 2 3 4 5 6", "# $|<"]
    got = quality.measure(docs(spark, texts)).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == {i: measured(t) for i, t in enumerate(texts)}


def test_bad_hosts_lose_their_good_documents(spark):
    good = " ".join(f"word{i}" for i in range(20))
    rows = ([(i, "short", "bad") for i in range(50)] + [(100, good, "bad"), (101, good, None), (102, "short", "small")]
            + [(200 + i, good, "fine") for i in range(50)] + [(300, good, "small"), (101, good, None)])
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = sorted(r.doc_id for r in quality.keep_good(table).collect())
    assert kept == [101, 101, *range(200, 250), 300]
