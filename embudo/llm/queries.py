"""The operators applied to whole tables: each query takes the session and the folder of the tables."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from embudo.llm import (
    chat,
    clusters,
    contamination,
    near_duplicates,
    near_vectors,
    pieces,
    quality,
    secret_scan,
    token_counts,
    token_store,
    web_archive,
    whitening,
)
from embudo.session import checkpoint_root, work_path


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder in the cluster's shared storage that no other run uses."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def secret_ledger(spark: SparkSession, root: str) -> str:
    """The ledger of the tables in ``root``, which later runs find again and add to."""
    return work_path(spark, "secret-ledger", root)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of credentials in every document."""
    docs, ledger = table(spark, root, "documents").select("doc_id", "text"), secret_ledger(spark, root)
    secret_scan.scan(docs, ledger)
    found = secret_scan.findings(docs, ledger, keep=["doc_id"])
    count = lambda kind: F.size(F.filter("findings", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return (found.select("row.doc_id", count("assign"), count("access"), count("hex"), spans_text(F.col("findings")).alias("spans"))
            .select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("spans", 256).alias("base_sha256"), "spans"))


def stored_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Encodes the documents into a token store and returns place, size and checksum of each from the store."""
    path = new_folder(spark, "token-store")
    token_store.write(table(spark, root, "documents"), path, token_store.tokenizer_file("word_bpe_49k.json"), end_id=2)
    return token_store.read(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def token_budget(spark: SparkSession, root: str, limit: int = 4096) -> DataFrame:
    """Exact token counts of the documents and which exceed ``limit``."""
    counts = token_counts.count_prefixes(table(spark, root, "documents"), token_store.tokenizer_file("piece_bpe_32k.model"))
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures of every document and whether it stays."""
    return quality.judge(table(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def encoded_pieces(spark: SparkSession, root: str) -> DataFrame:
    """The documents as unigram piece ids, and whether decoding gives the text back."""
    docs, model = table(spark, root, "documents"), token_store.tokenizer_file("piece_bpe_32k.model")
    return pieces.encode_checked(docs, model)


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicates of every document, and which document of each group stays."""
    return near_duplicates.group(table(spark, root, "documents")).drop("text_hash")


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document is made of passages of benchmark items."""
    found = contamination.find(table(spark, root, "documents"), table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        contamination.is_contaminated().alias("contaminated"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archives the pages and returns the archives' merged index."""
    path = new_folder(spark, "web-archive")
    web_archive.write(table(spark, root, "pages"), path, captured="2026-01-01T00:00:00Z")
    records = web_archive.read(spark, path).withColumn("url_key", web_archive.url_key(F.col("url")))
    broken = F.raise_error(F.concat(F.lit("damaged record of page "), F.col("page_id").cast("string")))
    sound = records.where(F.when(F.col("intact"), True).otherwise(broken.cast("boolean")))
    return web_archive.merge_indexes(sound).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key")


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Formats conversations as token ids and returns digests of what is read back from them."""
    tokenizer = token_store.tokenizer_file("byte_bpe_50k.json")
    back = chat.read_turns(chat.format_turns(turns, tokenizer), tokenizer)
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       F.length("written").cast("long").alias("formatted_chars"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The embeddings in their four strongest uncorrelated components."""
    found = whitening.whiten(table(spark, root, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))


def clustered_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of every embedding and how tight the clusters are."""
    found = clusters.cluster(table(spark, root, "embeddings"))
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"))


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The links and the group of near-duplicates of every embedding."""
    return near_vectors.group(table(spark, root, "embeddings"))
