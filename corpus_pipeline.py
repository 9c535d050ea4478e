"""Prepares a corpus of documents for training: drops poor, repeated and contaminated documents, masks
credentials, and encodes what is left. Every stage reads what the stage before it wrote."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from embudo.llm import contamination, near_duplicates, pieces, quality, secret_scan
from embudo.llm.queries import new_folder, secret_ledger, table
from embudo.llm.token_store import tokenizer_file


def drop_poor(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules themselves and come from hosts that mostly pass."""
    return quality.keep_good(docs)


def drop_repeated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.keep_one(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that are not made of benchmark passages to a twentieth or more."""
    return contamination.remove_contaminated(docs, table(spark, root, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with credentials masked."""
    ledger = secret_ledger(spark, root)
    secret_scan.scan(docs, ledger)
    return secret_scan.redact(secret_scan.findings(docs, ledger))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The piece ids of every document."""
    return pieces.encode(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("quality rules", drop_poor),
    ("near-duplicates", drop_repeated),
    ("benchmark decontamination", drop_contaminated),
    ("secret scan", mask_secrets),
    ("piece encoding", encode),
]


def finished(spark: SparkSession, folder: str) -> set[str]:
    """The stages whose results lie complete in ``folder``."""
    try:
        return {row.stage for row in spark.read.parquet(f"{folder}/finished").collect()}
    except AnalysisException:  # no stage has finished there
        return set()


def run(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Applies all stages to the table ``documents`` in ``root``.

    Each stage's result is stored in ``folder``. A run that was stopped goes on after its last finished stage when it is given
    the same folder again; without one, every run takes a new folder. Use a folder for one state of the documents only.
    """
    folder = folder or new_folder(spark, "corpus-pipeline")
    docs, done = table(spark, root, "documents"), finished(spark, folder)
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '-')}"
        if name not in done:
            stage(spark, docs, root).write.mode("overwrite").parquet(path)
            spark.createDataFrame([(name,)], "stage string").coalesce(1).write.mode("append").parquet(f"{folder}/finished")
        docs = spark.read.parquet(path)
    return docs
