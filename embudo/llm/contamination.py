"""Finds passages of benchmark items in documents by winnowing.

A shared passage is at least 13 consecutive words of an item, or the whole of a shorter item. Of the
six-word sequences in each window of 13 words only the one with the smallest hash is kept as the
window's fingerprint. Equal windows have equal fingerprints, so every shared window is found although
only about a fifth of the positions is looked up. Documents that share a fingerprint with an item are
then compared window by window, which extends the hits to whole passages. Items under 13 words are
looked up by their whole word sequence instead.

Words are runs of letters, digits and characters beyond ASCII; A-Z count as a-z. Odd input: a null
text has no words; repeated rows get equal results; an item id may repeat; empty tables give no hits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from embudo.llm.rows import KEY, drop_rows, join_rows, row_key
from embudo.session import materialise

WINDOW = 13
GRAM = 6
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
GAPS = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"


def word_hashes(text: Column) -> Column:
    """One hash for each word of a text."""
    words = F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), GAPS)
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def sequences(hashes: str, length: int) -> Column:
    """One hash for each run of ``length`` consecutive elements of an array column."""
    n = F.greatest(F.size(hashes) - (length - 1), F.lit(0))
    return F.transform(F.arrays_zip(*[F.slice(hashes, k, n).alias(f"w{k}") for k in range(1, length + 1)]),
                       lambda w: F.xxhash64(w))


def with_fingerprints(words: DataFrame) -> DataFrame:
    """Adds ``prints``: the distinct fingerprints of all windows of the array column ``hashes``."""
    step = words.withColumn("least", sequences("hashes", GRAM))
    # the smallest of 8 neighbours, from pairs of pairs of pairs
    for shift in (1, 2, 4):
        left = F.greatest(F.size("least") - shift, F.lit(0))
        step = step.withColumn("least", F.zip_with(
            F.slice("least", 1, left), F.slice("least", shift + 1, left), lambda a, b: F.least(a, b)))
    return step.withColumn("prints", F.array_distinct("least")).drop("least")


def item_windows(items: DataFrame, item_id: str, text: str) -> tuple[DataFrame, DataFrame]:
    """(item_id, length, window) of every item, and the distinct (length, print) to look for."""
    words = (items.select(F.col(item_id).cast("string").alias("item_id"), word_hashes(F.col(text)).alias("hashes"))
             .where(F.size("hashes") > 0))
    long = with_fingerprints(words.where(F.size("hashes") >= WINDOW))
    whole = (words.where(F.size("hashes") < WINDOW)
             .select("item_id", F.size("hashes").alias("length"), F.xxhash64("hashes").alias("window")))
    windows = (long.select("item_id", F.lit(WINDOW).alias("length"), F.explode(sequences("hashes", WINDOW)).alias("window"))
               .unionByName(whole).distinct())
    prints = (long.select(F.lit(WINDOW).alias("length"), F.explode("prints").alias("print"))
              .unionByName(whole.select("length", F.col("window").alias("print"))).distinct())
    return windows, prints


def find(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
         item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """(doc_id, text_hash, n_words, n_hit, item_ids) per distinct row.

    ``n_hit`` counts the words inside shared passages, ``item_ids`` lists the items as sorted text.
    """
    windows, prints = item_windows(items, item_id, item_text)
    windows, prints = materialise(windows), materialise(prints)
    # lengths of short items: at most twelve values
    short = [r[0] for r in windows.where(F.col("length") < WINDOW).select("length").distinct().collect()]
    rows = docs.select(*row_key(doc_id, text), F.col(text).alias("text"))

    words = rows.withColumn("hashes", word_hashes(F.col("text"))).drop("text")
    looked = F.concat(_labelled(F.col("prints"), WINDOW), *[_labelled(_runs("hashes", n), n) for n in short])
    # no hint: the items' prints are broadcast if they are small and joined by shuffling if not
    # the words are counted before the fingerprints become rows, or each row would carry all words of its text
    found = (with_fingerprints(words).select(*KEY, F.size("hashes").alias("n_words"), looked.alias("looked"))
             .select(*KEY, "n_words", F.explode_outer("looked").alias("p")).select(*KEY, "n_words", "p.*")
             .join(prints.withColumn("hit", F.lit(1)), ["length", "print"], "left")
             .groupBy(*KEY).agg(F.max("n_words").cast("long").alias("n_words"), F.max("hit").alias("hit")))
    found = materialise(found)

    suspects = join_rows(rows, found.where("hit = 1").select(*KEY), "left_semi")
    places = suspects.select(*KEY, word_hashes(F.col("text")).alias("hashes"))
    placed = [places.select(*KEY, F.lit(n).alias("length"), F.posexplode(
        sequences("hashes", n) if n == WINDOW else _runs("hashes", n)).alias("place", "window")) for n in (WINDOW, *short)]
    at = placed[0]
    for more in placed[1:]:
        at = at.unionByName(more)
    hits = materialise(at.join(windows.select("length", "window").distinct(), ["length", "window"]).distinct())
    spans = F.sort_array(F.collect_set(F.struct("place", (F.col("place") + F.col("length")).alias("end"))))
    covered = F.aggregate(spans, F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")), lambda s, x: F.struct(
        F.greatest(s["end"], x["end"]).alias("end"),
        (s["n"] + F.greatest(F.lit(0), x["end"] - F.greatest(s["end"], x["place"]))).alias("n")), lambda s: s["n"])
    counts = hits.groupBy(*KEY).agg(covered.alias("n_hit"))
    named = (hits.select(*KEY, "length", "window").distinct().join(windows, ["length", "window"])
             .groupBy(*KEY).agg(F.sort_array(F.collect_set("item_id")).alias("item_ids")))
    results = join_rows(counts, named, "inner")
    return (join_rows(found.drop("hit"), results, "left")
            .withColumn("n_hit", F.coalesce("n_hit", F.lit(0).cast("long")))
            .withColumn("item_ids", F.coalesce("item_ids", F.array().cast("array<string>"))))


def _labelled(prints: Column, length: int) -> Column:
    return F.transform(prints, lambda p: F.struct(F.lit(length).alias("length"), p.alias("print")))


def _runs(hashes: str, length: int) -> Column:
    """Like :func:`sequences`, hashed as the whole of a short item is."""
    n = F.greatest(F.size(hashes) - (length - 1), F.lit(0))
    zipped = F.arrays_zip(*[F.slice(hashes, k, n).alias(f"w{k}") for k in range(1, length + 1)])
    return F.transform(zipped, lambda w: F.xxhash64(F.array(*[w[f"w{k}"] for k in range(1, length + 1)])))


def is_contaminated() -> Column:
    """At least a twentieth of the document's words lie in shared passages."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def remove_contaminated(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that are not contaminated, with their own columns."""
    return drop_rows(docs, find(docs, items, doc_id, text).where(is_contaminated()), doc_id, text)
