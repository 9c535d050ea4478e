"""Benchmark overlap against a brute-force version, on texts made up for the tests."""

import random
import re

from embudo.llm import contamination

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def brute_force(docs, items):
    """(words, words inside shared passages, items with shared passages) per document."""
    windows = {}
    for i, text in items:
        said = words_of(text)
        for k in range(max(1, len(said) - 12) if said else 0):
            windows.setdefault(tuple(said[k:k + 13]), set()).add(str(i))
    found = {}
    for i, text in docs:
        said, hit, named = words_of(text), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(said) - size + 1):
                if (window := tuple(said[k:k + size])) in windows:
                    hit |= set(range(k, k + size))
                    named |= windows[window]
        found[i] = (len(said), len(hit), sorted(named))
    return found


def overlap(spark, docs, items):
    found = contamination.find(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    return {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in found.collect()}


def test_overlap_matches_brute_force(spark):
    rng = random.Random(3)
    few = [f"w{k}" for k in range(6)]  # few words, so that windows repeat and overlap
    items = [(i, " ".join(rng.choice(few) for _ in range(rng.choice([2, 5, 12, 13, 14, 40])))) for i in range(12)] + [(90, None), (91, " .. ")]
    docs = [(i, rng.choice([" ", ", ", "\n"]).join(rng.choice(few).upper() for _ in range(rng.randrange(60)))) for i in range(60)]
    for i in range(60, 90):  # passages of items between other words
        said, (_, passage) = [f"x{rng.randrange(99)}" for _ in range(30)], rng.choice(items[:12])
        docs.append((i, " ".join(said[:rng.randrange(30)] + passage.split()[rng.randrange(3):] + said)))
    docs += [(99, None), (98, "")]
    assert overlap(spark, docs, items) == brute_force(docs, items)


def test_a_million_words_with_shared_passages(spark):
    item = [f"i{k}" for k in range(30)]
    text = " ".join([f"w{k % 1000}" for k in range(999_900)] + item + ["end"] + item[:13] + item[:12])
    assert overlap(spark, [(1, text), (2, "short")], [(7, " ".join(item))]) == {1: (999_956, 43, ["7"]), 2: (1, 0, [])}
