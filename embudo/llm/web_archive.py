"""Writes web pages as WARC archives and merges the archives' indexes into capture histories.

Archives are text files that Spark writes itself, so they appear whole or not at all on any storage. A
page whose payload equals that of another page becomes a short revisit record of the page with the
largest id. Every record starts with a boundary line that is drawn anew for each archive, so no
payload can be mistaken for a record. The files of an archive are read in parallel, each by one task.

Each archive file gives a run of index entries. The entries are dealt out by ranges of URL key and time;
in each range the sorted runs are merged by a loser tree, which compares an entry with one rival per
level. The ranges follow each other, so the whole index is ordered.

Odd input: a null page counts as an empty payload, a null URL as an empty one; repeated ids stay separate
records; an empty table gives an archive without records.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from embudo.session import materialise

VERSION = "WARC/1.1"
#: What a revisit record says about its relation to the record that it refers to.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
END = "\r\n\r\n"
INDEX = ("url_key string, captured string, page_id long, payload_bytes long, payload_digest string, "
         "record_type string, refers_to long")


def base32_sha1(payload: Column) -> Column:
    """SHA-1 of a text in base 32. Twenty bits, five hexadecimal digits, make four of its letters."""

    def letters(digits: Column) -> Column:
        parts = [F.lpad(F.conv(F.substring(digits, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
        return F.translate(F.upper(F.concat(*parts)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")

    # as the element of an array the digest is computed once and not for each of its parts
    return F.element_at(F.transform(F.array(F.sha1(payload)), letters), 1)


def write(pages: DataFrame, path: str, captured: str, page_id: str = "page_id", url: str = "url", html: str = "html",
          least_bytes: int = 0) -> None:
    """Writes one record per page; payloads under ``least_bytes`` are never replaced by revisits.

    ``captured`` is the time of the capture in ISO format.
    """
    rows = pages.select(F.col(page_id).cast("long").alias("page_id"), F.coalesce(F.col(url), F.lit("")).alias("url"),
                        F.coalesce(F.col(html), F.lit("")).alias("html"))
    rows = rows.withColumns({"digest": base32_sha1(F.col("html")), "bytes": F.octet_length("html").cast("long")})
    copies = (rows.where(F.col("bytes") >= least_bytes).groupBy("digest", "bytes")
              .agg(F.max("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    revisit = F.col("first").isNotNull() & (F.col("first") != F.col("page_id"))
    block = F.when(revisit, "").otherwise(F.concat(F.lit(HTTP), "html"))
    line = lambda name, value: F.concat(F.lit(f"\r\n{name}: "), value)
    record = F.concat(
        F.lit(f"{VERSION}\r\nWARC-Boundary: {uuid.uuid4().hex}"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))),
        line("WARC-Date", F.lit(captured)), line("WARC-Target-URI", F.regexp_replace("url", "[\\x00-\\x20\\x7F]+", "%20")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")), line("WARC-Payload-Length", F.col("bytes").cast("string")),
        F.when(revisit, F.concat(line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("first").cast("string"), F.lit(">"))),
                                 line("WARC-Profile", F.lit(SAME_PAYLOAD)))).otherwise(""),
        line("Content-Length", F.octet_length("block").cast("string")), F.lit(END), "block")
    (rows.join(copies, ["digest", "bytes"], "left").withColumn("block", block).select(record.alias("value"))
     .write.option("lineSep", END).option("compression", "gzip").text(path))


def read(spark: SparkSession, path: str) -> DataFrame:
    """(url, captured, page_id, payload_bytes, payload_digest, record_type, refers_to, payload, intact, run) per record.

    ``payload`` is null for revisits. ``intact`` tells whether length and digest fit the payload.
    ``run`` is the file that holds the record.
    """
    opening = spark.read.text(path).take(2)
    boundary = opening[1][0].strip() if len(opening) > 1 else "none"
    lines = (spark.read.option("lineSep", f"{VERSION}\r\n{boundary}\r\n").text(path)
             .select("value", F.input_file_name().alias("run")).where("value != ''"))
    parts = lines.withColumn("head", F.substring_index("value", END, 1))
    field = lambda name: F.regexp_extract(F.concat(F.lit("\r\n"), "head", F.lit("\r\n")), f"\r\n{name}: ([^\r]*)\r\n", 1)
    page = lambda name: F.regexp_extract(field(name), "page:(-?[0-9]+)", 1).try_cast("long")
    start = F.length("head") + len(END) + len(HTTP) + 1
    payload = F.when(F.col("record_type") == "response",
                     F.substring(F.col("value"), start, F.length("value") - start - len(END) + 1))
    return (parts.select(
        "run", "value", "head", field("WARC-Target-URI").alias("url"), field("WARC-Date").alias("captured"),
        page("WARC-Record-ID").alias("page_id"), field("WARC-Payload-Length").cast("long").alias("payload_bytes"),
        F.substring_index(field("WARC-Payload-Digest"), ":", -1).alias("payload_digest"), field("WARC-Type").alias("record_type"),
        page("WARC-Refers-To").alias("refers_to"))
        .withColumn("payload", payload).drop("value", "head")
        .withColumn("intact", F.col("payload").isNull() | (F.octet_length("payload") == F.col("payload_bytes"))
                    & (base32_sha1(F.col("payload")) == F.col("payload_digest"))))


def url_key(url: Column) -> Column:
    """A key that sorts the pages of a domain together: host parts from the top down, then the path."""
    address = F.regexp_replace(F.lower(url), "^[a-z][a-z0-9+.-]*://(www\\.)?|#.*$", "")
    host = F.regexp_extract(address, "^[^/:?]*", 0)
    return F.concat(F.array_join(F.reverse(F.split(host, "\\.")), ","), F.lit(")"), F.substring(address, F.length(host) + 1, F.length(address)))


class LoserTree:
    """Merges sorted iterators. Each inner node keeps the loser of its match, the winner moves up."""

    def __init__(self, runs: list[Iterator]):
        self.runs, self.k = runs, len(runs)
        self.heads = [next(run, None) for run in runs]
        self.losers = [-1] * self.k
        for run in range(self.k):
            self.winner = self._play(run)

    def _beats(self, a: int, b: int) -> bool:
        x, y = self.heads[a], self.heads[b]
        return x is not None and (y is None or (x, a) < (y, b))

    def _play(self, run: int) -> int:
        node = (run + self.k) // 2
        while node:
            rival = self.losers[node]
            if rival < 0:  # the first to arrive waits for its rival
                self.losers[node] = run
                return -1
            if self._beats(rival, run):
                self.losers[node], run = run, rival
            node //= 2
        return run

    def __iter__(self) -> Iterator:
        while self.k and (head := self.heads[self.winner]) is not None:
            yield head
            self.heads[self.winner] = next(self.runs[self.winner], None)
            self.winner = self._play(self.winner)


def merge_indexes(entries: DataFrame) -> DataFrame:
    """The columns of ``INDEX`` of all runs, ordered by URL key, time and page id.

    ``entries`` has these columns and ``run``. A range holds index entries only, never payloads.
    """
    order = ["url_key", "captured", "page_id"]

    def entries_of(table: pa.Table, start: int, end: int) -> Iterator[tuple]:
        """(key, place) of a run's entries, a thousand at a time; nulls come first."""
        for at in range(start, end, 1000):
            part = table.slice(at, min(1000, end - at))
            keys = zip(*[[(value is not None, value) for value in part.column(c).to_pylist()] for c in order])
            yield from zip(([(known, value) if known else (False, 0) for known, value in key] for key in keys), range(at, end))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (held := [batch for batch in batches if batch.num_rows]):
            return
        table = pa.Table.from_batches(held).combine_chunks()
        ends = pc.run_end_encode(table.column("run").chunk(0)).run_ends.to_pylist()
        places = (place for _, place in LoserTree([entries_of(table, a, b) for a, b in zip([0, *ends], ends)]))
        while part := list(islice(places, 10_000)):
            yield from table.take(pa.array(part)).drop_columns("run").to_batches()

    # the ranges come from a sample of the entries, so these are stored first
    dealt = materialise(entries.select("run", *(column.split()[0] for column in INDEX.split(", ")))).repartitionByRange(*order).sortWithinPartitions("run", *order)
    return dealt.mapInArrow(merge, INDEX)
