"""Quality rules for documents, with a verdict on whole hosts.

Every text is measured with Spark SQL functions inside its own row. The failures are then
counted by host, each host's failure rate is shrunk towards the rate of all hosts with a beta
prior fitted to the hosts themselves, and hosts whose shrunk rate is too high lose all their
documents. A host with few documents therefore needs more evidence than a large one.

Odd input: a null text counts as empty and fails; documents without a host are judged by their
own text only; repeated rows are judged one by one; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from embudo.llm.rows import KEY, drop_rows, join_spread, row_key
from embudo.session import materialise

#: Characters that separate words: space and the ASCII controls from tab to carriage return.
BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5


def words_of(text: Column) -> Column:
    """The runs of non-blank characters of a text, in order."""
    return F.filter(F.split(text, "[ \\x09-\\x0D]+"), lambda w: w != "")


def measure(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", host: str = "source") -> DataFrame:
    """(doc_id, text_hash, host, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed) per row.

    ``n_dup_lines`` counts lines with a word that equal an earlier line. ``base_failed`` marks texts
    under ten words and texts with more than a fifth of their words in repeated five-word windows.
    """
    t = docs.select(*row_key(doc_id, text), F.col(host).alias("host"), F.coalesce(F.col(text), F.lit("")).alias("t"))
    step = t.withColumn("words", words_of(F.col("t")))
    step = step.withColumn("n", F.greatest(F.size("words") - (WINDOW - 1), F.lit(0)))
    step = step.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    step = step.withColumn("windows", F.transform(
        F.arrays_zip(*[F.slice("hashes", k, F.col("n")).alias(f"w{k}") for k in range(1, WINDOW + 1)]),
        lambda w: F.xxhash64(w)))
    # equal windows become neighbours when (hash, position) pairs are sorted
    step = step.withColumn("placed", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    step = step.withColumn("starts", F.sort_array(F.array_distinct(F.flatten(F.zip_with(
        "placed", F.slice("placed", 2, F.greatest(F.size("placed"), F.lit(0))),
        lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(F.array().cast("array<int>")))))))
    repeats = F.aggregate(
        F.zip_with("starts", F.slice("starts", 2, F.greatest(F.size("starts"), F.lit(0))),
                   lambda a, b: F.least(F.lit(WINDOW), F.coalesce(b - a, F.lit(WINDOW)))),
        F.lit(0).cast("long"), lambda total, x: total + x)
    lines = F.filter(F.split("t", "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    step = step.withColumn("lines", lines)
    step = step.select(
        *KEY, "host", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("t", f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(repeats, F.lit(0)).cast("long").alias("n_repeat_words"))
    return step.withColumn("base_failed", (F.col("n_words") < 10)
                           | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))


def rejected_hosts(measured: DataFrame, host_limit: float = 0.8) -> DataFrame:
    """(host, n_docs, n_failed, failure_rate) of the hosts whose shrunk failure rate exceeds ``host_limit``.

    The beta prior comes from the hosts' own rates by the method of moments: its mean is the overall
    failure rate, its weight follows from how much the hosts differ. Without a usable spread (one
    host, or hosts that are all alike) the prior weighs as much as ten documents.
    """
    hosts = (measured.where(F.col("host").isNotNull()).groupBy("host")
             .agg(F.count("*").alias("n_docs"), F.sum(F.col("base_failed").cast("long")).alias("n_failed")))
    rate = F.col("n_failed") / F.col("n_docs")
    # one row for the whole corpus
    mean, spread = hosts.agg(F.sum("n_failed") / F.sum("n_docs"), F.var_pop(rate)).first()
    mean = mean or 0.0
    weight = mean * (1 - mean) / spread - 1 if spread else 10.0
    weight = weight if weight > 0 else 10.0
    shrunk = (F.col("n_failed") + mean * weight) / (F.col("n_docs") + weight)
    return hosts.withColumn("failure_rate", shrunk).where(F.col("failure_rate") > host_limit)


def judge(docs: DataFrame, host_limit: float = 0.8, **columns: str) -> DataFrame:
    """The measures of every row plus ``kept``: false if its own text or its host failed."""
    measured = materialise(measure(docs, **columns))
    bad = rejected_hosts(measured, host_limit).select("host", F.lit(True).alias("bad"))
    return (join_spread(measured, bad, "host", "text_hash")
            .withColumn("kept", ~F.col("base_failed") & F.col("bad").isNull()).drop("bad"))


def keep_good(docs: DataFrame, host_limit: float = 0.8, doc_id: str = "doc_id", text: str = "text",
              host: str = "source") -> DataFrame:
    """The rows of ``docs`` that pass, with their own columns."""
    judged = judge(docs, host_limit, doc_id=doc_id, text=text, host=host)
    return drop_rows(docs, judged.where(~F.col("kept")), doc_id, text)
