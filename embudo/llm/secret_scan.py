"""Scans texts for credentials once per content, with a ledger of what was scanned.

Texts are addressed by the SHA-256 of their content. The ledger is a Parquet folder with a row for each
scanned content: the rule versions applied to it and the spans found. A later scan of a grown or
changed corpus looks only at pairs of content and rule version that the ledger lacks, and findings are
joined back to every row that holds the content, whatever its name. A scan appends to the ledger
in one commit; a failed scan leaves it as it was.

Odd input: a null text counts as empty; repeated rows and copies share one ledger row; an empty table
adds nothing.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

FINDING = "struct<kind:string,start:long,end:long>"
LEDGER = f"blob binary, rules array<string>, findings array<{FINDING}>"


@dataclass(frozen=True)
class Rule:
    """A pattern for one kind of secret; a match counts if ``group`` of it has ``least`` characters."""

    kind: str
    version: int
    pattern: str
    group: int
    least: int

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    Rule("assign", 1, "(?i:(password|passwd|secret|token|api_?key))[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 6),
    Rule("access", 1, "AKIA[A-Z0-9]{16,}", 0, 20),
    Rule("hex", 1, "[0-9a-f]{24,}", 0, 24),
)


def content_address(text: str) -> Column:
    return F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256))


def _matches(rule: Rule) -> Column:
    """Lengths of each match of ``rule`` in column ``t``: (gap before it, match, secret part)."""
    pattern = F.lit(rule.pattern)
    hits = F.regexp_extract_all("t", pattern, F.lit(0))
    secrets = F.regexp_extract_all("t", pattern, F.lit(rule.group)) if rule.group else hits
    gaps = F.slice(F.split("t", rule.pattern, -1), 1, F.size(hits))
    lengths = F.transform(F.arrays_zip(gaps.alias("gap"), hits.alias("hit"), secrets.alias("secret")), lambda m: F.struct(
        F.length(m["gap"]).alias("gap"), F.length(m["hit"]).alias("hit"), F.length(m["secret"]).alias("secret")))
    return F.when(F.rlike("t", pattern), lengths)


def scan_contents(texts: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Ledger rows for the contents in (blob, t, todo); ``todo`` lists the rules to apply."""
    tried = F.array(*[F.when(F.array_contains("todo", rule.key), F.struct(
        F.lit(rule.key).alias("rule"), F.lit(rule.kind).alias("kind"), F.lit(rule.least).alias("least"),
        _matches(rule).alias("matches"))) for rule in rules])
    found = (texts.select("blob", F.explode(F.array_compact(tried)).alias("r"))
             .select("blob", "r.rule", "r.kind", "r.least", F.posexplode_outer("r.matches").alias("n", "m"))
             .select("blob", "rule", "kind", "least", F.coalesce("n", F.lit(0)).alias("n"), "m.gap", "m.hit", "m.secret"))
    # copies of a content give equal rows, which are combined before they are shuffled
    once = found.groupBy("blob", "rule", "n").agg(*[F.max(c).alias(c) for c in ("kind", "least", "gap", "hit", "secret")])
    end = F.sum(F.col("gap") + F.col("hit")).over(Window.partitionBy("blob", "rule").orderBy("n"))
    finding = F.when(F.col("secret") >= F.col("least"), F.struct("kind", (F.col("end") - F.col("hit")).alias("start"), "end"))
    return (once.withColumn("end", end).groupBy("blob")
            .agg(F.collect_set("rule").alias("rules"), F.collect_list(finding).cast(f"array<{FINDING}>").alias("findings")))


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame | None:
    """The ledger's rows, or None before the first scan."""
    try:
        return spark.read.schema(LEDGER).parquet(ledger)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" in (error.getCondition() or ""):
            return None
        raise


def scan(docs: DataFrame, ledger: str, text: str = "text", rules: tuple[Rule, ...] = RULES) -> None:
    """Adds to ``ledger`` what is missing for the texts of ``docs`` under ``rules``.

    New texts are scanned where they lie: moving them to find copies within one scan would cost more
    than scanning the copies.
    """
    keys = F.array(*[F.lit(rule.key) for rule in rules])
    texts = docs.select(content_address(text).alias("blob"), F.coalesce(F.col(text), F.lit("")).alias("t"))
    known = read_ledger(docs.sparkSession, ledger)
    if known is None:
        todo = texts.withColumn("todo", keys)
    else:
        seen = known.groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("seen"))
        todo = (texts.join(seen, "blob", "left")
                .select("blob", "t", F.when(F.col("seen").isNull(), keys).otherwise(F.array_except(keys, "seen")).alias("todo"))
                .where(F.size("todo") > 0))
    scan_contents(todo, rules).write.mode("append").parquet(ledger)


def findings(docs: DataFrame, ledger: str, text: str = "text", rules: tuple[Rule, ...] = RULES, keep: Sequence[str] = ("*",)) -> DataFrame:
    """The columns ``keep`` of ``docs`` as a struct ``row``, with ``findings`` of the given rules by start and rule order.

    Rows are moved to their findings, so leave out the text where only the places are wanted.
    What the ledger holds from other versions of a rule doesn't count.
    """
    order = {rule.kind: i for i, rule in enumerate(rules)}
    rank = F.create_map(*[F.lit(x) for pair in order.items() for x in pair])
    current = reduce(or_, [(F.col("f.kind") == rule.kind) & F.array_contains("rules", rule.key) for rule in rules])
    found = (read_ledger(docs.sparkSession, ledger).where(F.size("findings") > 0)
             .select("blob", "rules", F.explode("findings").alias("f")).where(current)
             .groupBy("blob").agg(F.sort_array(F.collect_set(F.struct(
                 F.col("f.start").alias("start"), rank[F.col("f.kind")].alias("rank"), F.col("f.end").alias("end"),
                 F.col("f.kind").alias("kind")))).alias("findings")))
    rows = docs.select(F.struct(*keep).alias("row"), content_address(text).alias("blob"))
    empty = F.array().cast("array<struct<start:long,rank:int,end:long,kind:string>>")
    return rows.join(found, "blob", "left").select("row", F.coalesce("findings", empty).alias("findings"))


def redact(found: DataFrame, text: str = "text", mask: str = "[SECRET]") -> DataFrame:
    """The rows behind :func:`findings` with every finding in ``text`` replaced by ``mask``."""
    t = F.col("row")[text]
    # overlapping findings become one gap: keep the text between the furthest end so far and the next start
    pieces = F.aggregate("findings", F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out")), lambda s, f: F.struct(
        F.greatest(s["at"], f["end"]).alias("at"),
        F.when((f["start"] >= s["at"]), F.concat(s["out"], F.substring(t, s["at"].cast("int") + 1, (f["start"] - s["at"]).cast("int")),
                                               F.lit(mask))).otherwise(s["out"]).alias("out")),
        lambda s: F.concat(s["out"], F.substring(t, s["at"].cast("int") + 1, F.length(t))))
    clean = F.when(F.size("findings") > 0, pieces).otherwise(t)
    return found.select(F.col("row").withField(text, clean).alias("row")).select("row.*")
