"""Scheduler log tree: numbered lines, parsed records and one fact row per attempt file.

The tree arrives as a table of (path, body) rows, one per log file. Keys come from the
path (``dag_id=D/run_id=R/task_id=T/attempt=N.log``; run ids keep their colons). Each
file is parsed inside its own row with multi-line regular expressions over its text:
records are the pieces of the text split at header lines (continuation lines such as
tracebacks stay with their record), and attempt facts are the first or last matches of
anchored header patterns. No step shuffles, so parsing scales with the number of files
and a huge job or run never concentrates in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Path of one task attempt's log file: job, run, task and decimal attempt number.
ATTEMPT_PATH = r"^dag_id=([^/]+)/run_id=([^/]+)/task_id=([^/]+)/attempt=([0-9]+)\.log$"
# Path of a definition-file processing log.
SCHEDULER_PATH = r"^scheduler/[^/]+/[^/]+\.log$"
# Start of a record header: [yyyy-MM-ddTHH:mm:ss.SSS+0000] {module:line} LEVEL - (groups 1-4).
# Only LF ends a line ((?d) in the patterns below), matching how lines are split.
HEADER_START = r"\[(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3})\+0000\] \{([^:}\n]*):(\d+)\} (\w+) - "
# A whole header line, anchored at line start; group 5 is the message.
HEADER = r"(?d)^" + HEADER_START + r"(.*)$"

KEYS = ["dag_id", "run_id", "task_id", "attempt"]

RECORD_FIELDS = ["seq", "ts", "module", "module_line", "level", "message"]

# Schema of the attempts table written by the ingestion job.
ATTEMPTS_SCHEMA = T.StructType([
    T.StructField("dag_id", T.StringType()), T.StructField("run_id", T.StringType()),
    T.StructField("task_id", T.StringType()), T.StructField("attempt", T.IntegerType()),
    T.StructField("attempts_planned", T.IntegerType()), T.StructField("run_type", T.StringType()),
    T.StructField("logical_date", T.TimestampType()), T.StructField("operator", T.StringType()),
    T.StructField("host", T.StringType()), T.StructField("start_ts", T.TimestampType()),
    T.StructField("end_ts", T.TimestampType()), T.StructField("state", T.StringType()),
    T.StructField("exit_code", T.IntegerType())])


def read_log_tree(spark, root: str) -> DataFrame:
    """Reads a scheduler log tree from storage into (path, body) rows, one per ``.log`` file, with
    paths relative to ``root``.

    Files are listed recursively rather than through a glob, because run directories contain
    colons, and each file is read whole so that line order is kept within its row. Spark's
    file sources produce no rows for zero-length files, so empty files of an on-disk tree are
    not visible here (a table of the tree keeps them, and the ingestion job reports them).
    """
    root = str(root)
    base = root.rstrip("/").split("://", 1)[-1]
    if base.startswith("file:"):
        base = base[len("file:"):]
    files = (spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.log")
             .text(root, wholetext=True)
             .select(F.col("_metadata.file_path").alias("uri"), F.col("value").alias("body")))
    # file paths arrive percent-encoded; '+' is protected so that decoding keeps it
    decoded = F.url_decode(F.replace(F.col("uri"), F.lit("+"), F.lit("%2B")))
    relative = F.regexp_replace(decoded, r"^.*?\Q" + base + r"\E/", "")
    return files.select(relative.alias("path"), "body")


def text_of(body: Column) -> Column:
    """File text with CR-LF line ends turned into LF and one final LF removed."""
    return F.regexp_replace(F.regexp_replace(body, "\r\n", "\n"), "\n\\z", "")


def lines_of(body: Column) -> Column:
    """Lines of a file body split at LF; a CR before LF is removed, a final empty piece after a
    trailing LF is not a line, and an empty body has no lines."""
    return F.when(body == "", F.array().cast("array<string>")).otherwise(F.split(text_of(body), "\n", -1))


def attempt_files(task_logs: DataFrame) -> DataFrame:
    """Attempt log files with their keys taken from the path and their text; other paths are skipped."""
    path = F.col("path")
    return (task_logs.where(path.rlike(ATTEMPT_PATH))
            .select(F.regexp_extract(path, ATTEMPT_PATH, 1).alias("dag_id"),
                    F.regexp_extract(path, ATTEMPT_PATH, 2).alias("run_id"),
                    F.regexp_extract(path, ATTEMPT_PATH, 3).alias("task_id"),
                    F.regexp_extract(path, ATTEMPT_PATH, 4).cast("int").alias("attempt"),
                    "path", "body", text_of(F.col("body")).alias("text")))


def log_scan(task_logs: DataFrame) -> DataFrame:
    """One row per line of each attempt file, numbered from 1 in file order."""
    files = attempt_files(task_logs)
    return (files.select(*KEYS, F.posexplode(lines_of(F.col("body"))).alias("pos", "line"))
            .select(*KEYS, (F.col("pos") + 1).cast("long").alias("line_no"), "line"))


def records_of(text: Column) -> Column:
    """Array of records (seq, ts, module, module_line, level, message) of one file's text.

    The text is split before every header line; each piece is one record whose message is the
    header's message followed by its continuation lines, joined by LF. A leading piece without
    a header (lines before the first header) forms no record.
    """
    pieces = F.split(text, r"(?d)\n(?=" + HEADER_START + ")", -1)
    heads = F.filter(pieces, lambda p: p.rlike(r"(?d)\A" + HEADER_START))

    def record(piece: Column, k: Column) -> Column:
        head = F.substring_index(piece, "\n", 1)
        cut = F.locate("\n", piece)
        tail = F.when(cut > 0, F.substr(piece, cut + 1))
        stamp = F.concat(F.regexp_extract(head, HEADER, 1), F.lit("+0000"))
        return F.struct(
            (k + 1).cast("long").alias("seq"),
            F.try_to_timestamp(stamp, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSZ")).alias("ts"),
            F.regexp_extract(head, HEADER, 2).alias("module"),
            F.regexp_extract(head, HEADER, 3).cast("int").alias("module_line"),
            F.regexp_extract(head, HEADER, 4).alias("level"),
            F.concat_ws("\n", F.regexp_extract(head, HEADER, 5), tail).alias("message"))

    return F.transform(heads, record)


def log_records(task_logs: DataFrame) -> DataFrame:
    """One row per record of each attempt file."""
    files = attempt_files(task_logs)
    return files.select(*KEYS, F.inline(records_of(F.col("text")))).select(*KEYS, *RECORD_FIELDS)


# Messages read by the attempt facts; each is matched at the start of a record's message.
START = r"Starting attempt (\d+) of (\d+)"
EXECUTING = r"Executing <Task\(([^)\n]*)\): [^>\n]*> on (.*)"
HOST = r".*?on host (\S+)"
MARKING = r"Marking task as ([A-Z_]+)\."
EXITED = r"Task exited with return code (-?\d+)"
POKING = r"Poking for"
SATISFIED = r"Success criteria met"
FAILURE = r"^Task failed with exception"


def _header_matches(text: Column, message: str, group: int) -> Column:
    """All captures of ``group`` of ``message`` (its own groups numbered from 1) in header lines,
    in file order; group 0 is the record's time stamp."""
    pattern = r"(?dm)^" + HEADER_START + message
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(1 if group == 0 else group + 4))


def _first(text: Column, message: str, group: int) -> Column:
    return F.try_element_at(_header_matches(text, message, group), F.lit(1))


def _last(text: Column, message: str, group: int) -> Column:
    return F.try_element_at(_header_matches(text, message, group), F.lit(-1))


def _instant(stamp: Column) -> Column:
    return F.try_to_timestamp(F.concat(stamp, F.lit("+0000")), F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSZ"))


def attempt_facts_of(files: DataFrame, extra: Sequence[str | Column] = (), rejected: bool = False) -> DataFrame:
    """One fact row per attempt file with at least one record (see :func:`attempt_facts`), plus
    the ``extra`` columns of ``files``. With ``rejected``, files without a record get a row too."""
    text = F.col("text")
    stamps = _header_matches(text, "", 0)
    run_rest = F.substring_index(F.col("run_id"), "__", -1)
    from_run = F.when(F.col("run_id").contains("__"), F.try_to_timestamp(run_rest))
    from_exec = F.try_to_timestamp(_first(text, EXECUTING, 2))
    return ((files if rejected else files.where(F.size(stamps) > 0)).select(
        *KEYS,
        _first(text, START, 2).try_cast("int").alias("attempts_planned"),
        F.when(F.col("run_id").contains("__"), F.substring_index(F.col("run_id"), "__", 1)).alias("run_type"),
        F.coalesce(from_run, from_exec).alias("logical_date"),
        _first(text, EXECUTING, 1).alias("operator"),
        _first(text, HOST, 1).alias("host"),
        _instant(F.try_element_at(stamps, F.lit(1))).alias("start_ts"),
        _instant(F.try_element_at(stamps, F.lit(-1))).alias("end_ts"),
        _last(text, MARKING, 1).alias("state"),
        _last(text, EXITED, 1).try_cast("int").alias("exit_code"), *extra))


def attempt_facts(task_logs: DataFrame) -> DataFrame:
    """One row per attempt file with at least one record.

    run_type is the run id's text before ``__`` and the logical date its parsed rest (else the
    instant of the ``Executing`` line); attempts_planned, operator, host, final state and exit
    code come from their records; start and end are the first and last record times. Fields
    whose line is missing are NULL (a killed attempt has no state or exit code).
    """
    return attempt_facts_of(attempt_files(task_logs))


def parsed_files(task_logs: DataFrame) -> DataFrame:
    """The facts of every attempt file with its path and the ``reason`` why it has none: ``empty``, or ``no header``
    where no line starts a record. The reason is NULL for all other files."""
    reason = F.when(F.col("body") == "", "empty").when(F.size(_header_matches(F.col("text"), "", 0)) == 0, "no header")
    return attempt_facts_of(attempt_files(task_logs), ["path", reason.alias("reason")], rejected=True)


def rejected_files(task_logs: DataFrame) -> DataFrame:
    """Attempt files that yield no record, and why."""
    return parsed_files(task_logs).where(F.col("reason").isNotNull()).select("path", *KEYS, "reason")


def attempts_with_failures(task_logs: DataFrame) -> DataFrame:
    """The facts of every attempt with ``failures``: time, exception and message of its failure records in file order."""
    text = F.col("text")

    def signed(record: Column) -> Column:
        exception, message = failure_signature(record["message"])
        return F.struct(record["ts"].alias("ts"), exception.alias("exception"), message.alias("message"))

    failed = F.filter(records_of(text), lambda r: (r["level"] == "ERROR") & r["message"].rlike(FAILURE))
    # most files hold no failure and needn't be cut into records
    failures = F.when(text.contains(FAILURE.lstrip("^")), F.transform(failed, signed))
    return attempt_facts_of(attempt_files(task_logs), [failures.alias("failures")])


def sensor_polls_of(files: DataFrame) -> DataFrame:
    """Per attempt with at least one poll: number of polls, time between first and last poll,
    and whether the success criteria were met."""
    polls = _header_matches(F.col("text"), POKING, 0)
    first_ts = _instant(F.try_element_at(polls, F.lit(1)))
    last_ts = _instant(F.try_element_at(polls, F.lit(-1)))
    return (files.where(F.size(polls) > 0).select(
        *KEYS, F.size(polls).cast("long").alias("pokes"),
        (F.unix_millis(last_ts) - F.unix_millis(first_ts)).alias("wait_ms"),
        (F.size(_header_matches(F.col("text"), SATISFIED, 0)) > 0).alias("satisfied")))


def failure_signature(message: Column) -> tuple[Column, Column]:
    """(exception, message) from a failure record's last line: text before the first ': ', and
    the text after it ('' when absent)."""
    last_line = F.substring_index(message, "\n", -1)
    has_sep = F.locate(": ", last_line) > 0
    exception = F.when(has_sep, F.substring_index(last_line, ": ", 1)).otherwise(last_line)
    text = F.when(has_sep, F.substr(last_line, F.locate(": ", last_line) + 2)).otherwise(F.lit(""))
    return exception, text
