"""Streaming jobs over tables that arrive as files.

Each job reads its table with the file source and a declared schema (``max_files`` bounds
the files per micro-batch when a large backlog has landed), keeps its progress
(and any aggregation state) in a checkpoint, and writes a sink table. A run with
``trigger='available'`` processes everything that has landed and stops, which is how a
scheduled job uses them; any processing-time interval keeps the query running. Restarting
with the same checkpoint resumes where the previous run stopped: each file is processed
once, and the Parquet file sink commits through its own log, so no row is lost or doubled.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from embudo.functions import utc_instant
from embudo.plans.scorecard import LOGIN, OFFER, VISIT_BOOKED
from embudo.sources import logs as L
from embudo.sources.tables import SCHEMAS, table_path

# Where the totals as of a batch lie.
COMPACTED = "batch_id int, folder string"


def _is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, asked of the storage that holds it."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    storage = where.getFileSystem(spark._jsc.hadoopConfiguration())
    return storage.exists(where) and storage.getFileStatus(where).isDirectory()


def read_stream(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """Table ``name`` under ``root`` as a stream of its files, with its declared schema and the
    arriving file's path and modification time.

    A table stored as a folder (``<root>/<name>.parquet/part-*.parquet``, the usual layout on a
    cluster) is streamed from that folder. Otherwise ``root`` itself is watched for files named
    after the table (``<name>.parquet``, ``<name>-<batch>.parquet``), since the stream source
    reads folders, not single files.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    table = table_path(root, name)
    if _is_folder(spark, table):
        stream = reader.parquet(table)
    else:
        stream = reader.option("pathGlobFilter", f"{name}*.parquet").parquet(str(root))
    return stream.select("*", F.col("_metadata.file_path").alias("source_file"),
                         F.col("_metadata.file_modification_time").alias("source_mtime"))


def _run(writer, trigger: str | None, path: str | None = None) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if trigger in (None, "available") else \
        writer.trigger(processingTime=trigger)
    return writer.start(path) if path else writer.start()


def _finish(query: StreamingQuery, trigger: str | None) -> None:
    if trigger in (None, "available"):
        query.awaitTermination()
        if query.exception():
            raise query.exception()


# --- ingestion ----------------------------------------------------------------------------------

def start_file_arrival(spark: SparkSession, root: str, out: str, trigger: str | None = None,
        max_files: int | None = None) -> StreamingQuery:
    """Lands broker activity as it arrives into ``out/landing`` (with source file and time)."""
    stream = read_stream(spark, root, "broker_activity", max_files)
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", f"{out}/_checkpoints/landing"))
    return _run(writer, trigger, f"{out}/landing")


def file_arrival(spark: SparkSession, root: str, out: str, trigger: str | None = None) -> DataFrame:
    """Runs the landing stream and returns the landing table (activity columns only)."""
    _finish(start_file_arrival(spark, root, out, trigger), trigger)
    cols = SCHEMAS["broker_activity"].fieldNames()
    return spark.read.parquet(f"{out}/landing").select(*cols)


def _activity_counts(df: DataFrame) -> list:
    return [F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("type") == LOGIN).alias("logueos"),
            F.count_if(F.col("type") == VISIT_BOOKED).alias("visitas"),
            F.count_if(F.col("type") == OFFER).alias("ofertas")]


def start_broker_day_counts(spark: SparkSession, root: str, out: str, trigger: str | None = None,
        max_files: int | None = None, compact_every: int = 100) -> StreamingQuery:
    """Maintains login, visit and offer counts per broker id and activity day; nothing is dropped
    for lateness. The running totals live in the checkpointed state; each micro-batch appends
    only the groups it changed (update mode), with their new totals, to ``out/changes`` under its
    batch id. A replayed batch overwrites its own partition, so the table stays exact. After every
    ``compact_every`` batches all totals are written together, and readers skip the changes before."""
    stream = read_stream(spark, root, "broker_activity", max_files)
    counts = stream.groupBy("broker_id", F.to_date("date").alias("day")).agg(*_activity_counts(stream))

    def publish(batch: DataFrame, epoch: int) -> None:
        (batch.withColumn("batch_id", F.lit(epoch)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(f"{out}/changes"))
        if (epoch + 1) % compact_every == 0:
            compact_counts(spark, out, epoch)

    writer = (counts.writeStream.outputMode("update").foreachBatch(publish)
              .option("checkpointLocation", f"{out}/_checkpoints/counts"))
    return _run(writer, trigger)


def compact_counts(spark: SparkSession, out: str, epoch: int) -> None:
    """Writes the totals as of batch ``epoch`` to a folder of their own, then lists that folder in
    ``out/compacted``. Totals half written by a stopped run are never listed, so nobody reads them."""
    folder = f"{out}/totals/{epoch}-{uuid.uuid4().hex}"
    current_counts(spark, out).withColumn("batch_id", F.lit(epoch)).write.parquet(folder)
    spark.createDataFrame([(epoch, folder)], COMPACTED).coalesce(1).write.mode("append").parquet(f"{out}/compacted")


def current_counts(spark: SparkSession, out: str) -> DataFrame:
    """The latest totals per (broker id, day): those last written together and the changes since."""
    changes = spark.read.parquet(f"{out}/changes")
    listed = f"{out}/compacted"
    last = None
    if _is_folder(spark, listed):
        last = spark.read.schema(COMPACTED).parquet(listed).agg(F.max(F.struct("batch_id", "folder"))).first()[0]
    if last:
        changes = changes.where(F.col("batch_id") > last.batch_id).unionByName(spark.read.parquet(last.folder))
    latest = changes.groupBy("broker_id", "day").agg(
        F.max(F.struct("batch_id", "rows", "logueos", "visitas", "ofertas")).alias("c"))
    return latest.select("broker_id", "day", "c.rows", "c.logueos", "c.visitas", "c.ofertas")


def broker_day_counts(spark: SparkSession, root: str, out: str, trigger: str | None = None) -> DataFrame:
    _finish(start_broker_day_counts(spark, root, out, trigger), trigger)
    return current_counts(spark, out)


def start_daily_window(spark: SparkSession, root: str, out: str, lateness: str = "2 days",
                       trigger: str | None = None,
        max_files: int | None = None) -> StreamingQuery:
    """Per broker and activity day counts, emitted once the day has closed: when the event-time
    watermark (latest activity seen minus ``lateness``) passes the day's end. Rows for a day
    arriving after it was emitted are dropped; the watermark also bounds the state kept."""
    stream = read_stream(spark, root, "broker_activity", max_files).withColumn("event_ts", utc_instant(F.col("date")))
    counts = (stream.withWatermark("event_ts", lateness)
              .groupBy(F.window("event_ts", "1 day"), "broker_id").agg(*_activity_counts(stream)))
    rows = counts.select("broker_id", F.to_date(F.col("window.start")).alias("day"), "rows", "logueos", "visitas",
                         "ofertas")
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", f"{out}/_checkpoints/daily"))
    return _run(writer, trigger, f"{out}/daily")


def daily_window(spark: SparkSession, root: str, out: str, lateness: str = "2 days",
                 trigger: str | None = None) -> DataFrame:
    _finish(start_daily_window(spark, root, out, lateness, trigger), trigger)
    return spark.read.parquet(f"{out}/daily")


# --- task logs ---------------------------------------------------------------------------------

def _log_files(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    return L.attempt_files(read_stream(spark, root, "task_logs", max_files).select("path", "body"))


def start_log_ingest(spark: SparkSession, root: str, out: str, trigger: str | None = None,
        max_files: int | None = None) -> StreamingQuery:
    """Parses task log files as they arrive into attempt facts appended to ``out/attempts``.
    Each file is parsed within its own row, so the stream keeps no state."""
    facts = L.attempt_facts_of(_log_files(spark, root, max_files))
    writer = (facts.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", f"{out}/_checkpoints/attempts"))
    return _run(writer, trigger, f"{out}/attempts")


def log_ingest(spark: SparkSession, root: str, out: str, trigger: str | None = None) -> DataFrame:
    _finish(start_log_ingest(spark, root, out, trigger), trigger)
    return spark.read.schema(L.ATTEMPTS_SCHEMA).parquet(f"{out}/attempts")


def start_failed_attempts(spark: SparkSession, root: str, out: str, trigger: str | None = None,
        max_files: int | None = None) -> StreamingQuery:
    """Alert feed: failed or retried attempts as their logs arrive, with the failure's exception."""
    files = _log_files(spark, root, max_files).withColumn("_records", L.records_of(F.col("text")))
    failures = F.filter(F.col("_records"), lambda r: (r["level"] == "ERROR") & r["message"].rlike(L.FAILURE))
    last = F.try_element_at(failures, F.lit(-1))["message"]
    exception, _ = L.failure_signature(last)
    alerts = (L.attempt_facts_of(files.withColumn("exception", F.when(last.isNotNull(), exception)),
                                 extra=["exception"])
              .where(F.col("state").isin("FAILED", "UP_FOR_RETRY"))
              .select(*L.KEYS, "state", "exception"))
    writer = (alerts.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", f"{out}/_checkpoints/alerts"))
    return _run(writer, trigger, f"{out}/alerts")


def failed_attempts(spark: SparkSession, root: str, out: str, trigger: str | None = None) -> DataFrame:
    _finish(start_failed_attempts(spark, root, out, trigger), trigger)
    return spark.read.parquet(f"{out}/alerts")


def start_readiness_join(spark: SparkSession, root: str, out: str, max_wait: str = "2 days",
                         lookback: str = "1 day", trigger: str | None = None,
                         max_files: int | None = None) -> StreamingQuery:
    """Releases each waiting run when the task it awaits succeeds for the same logical date, between
    ``lookback`` before and ``max_wait`` after the run began to wait.

    A stream-stream join of ``sensor_starts`` and ``task_events``. Both sides carry watermarks, so
    state is dropped once the time bound has passed. The sink keeps every match;
    :func:`readiness_join` gives one release per run."""
    waiting = (read_stream(spark, root, "sensor_starts", max_files)
               .select("dag_id", "run_id", "task_id", "attempt", "external_dag_id", "external_task_id", "logical_date",
                       utc_instant(F.col("started_at")).alias("start_ts"))
               .withWatermark("start_ts", lookback))
    done = (read_stream(spark, root, "task_events", max_files).where(F.col("state") == "SUCCESS")
            .select(F.col("dag_id").alias("up_dag_id"), F.col("task_id").alias("up_task_id"),
                    F.col("logical_date").alias("up_logical_date"), F.col("run_id").alias("up_run_id"),
                    utc_instant(F.col("event_at")).alias("up_end_ts"))
            .withWatermark("up_end_ts", lookback))
    cond = F.expr(f"""external_dag_id = up_dag_id AND external_task_id = up_task_id
                      AND logical_date = up_logical_date
                      AND up_end_ts >= start_ts - INTERVAL {lookback}
                      AND up_end_ts <= start_ts + INTERVAL {max_wait}""")
    released = waiting.join(done, cond).select(
        "dag_id", "run_id", "task_id", "attempt", "external_dag_id", "external_task_id", "logical_date",
        "start_ts", "up_run_id", "up_end_ts",
        ((F.unix_millis("up_end_ts") - F.unix_millis("start_ts")) / 1000.0).alias("wait_s"))
    writer = (released.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", f"{out}/_checkpoints/released"))
    return _run(writer, trigger, f"{out}/released")


def readiness_join(spark: SparkSession, root: str, out: str, max_wait: str = "2 days", lookback: str = "1 day",
                   trigger: str | None = None) -> DataFrame:
    _finish(start_readiness_join(spark, root, out, max_wait, lookback, trigger), trigger)
    found = spark.read.parquet(f"{out}/released")
    # the earliest success counts, and of several attempts the one that waited for it least
    first = F.min(F.struct("up_end_ts", "wait_s", "attempt", "up_run_id", "start_ts", "external_dag_id",
                           "external_task_id", "logical_date")).alias("r")
    return found.groupBy("dag_id", "run_id", "task_id").agg(first).select("dag_id", "run_id", "task_id", "r.*")
