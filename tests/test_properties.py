"""Properties: input order and partitioning change nothing, and the column helpers agree with
plain-Python definitions on generated strings."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from embudo import jobs
from embudo.functions import normalise_mail, parse_long_strict
from embudo.operators.calendar import cron_values
from embudo.sources.tables import SCHEMAS, table_path
from tests.conftest import rows
from tests.oracle import diff

# Unicode white space (the White_Space property), which the e-mail normaliser strips.
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0 " + "".join(chr(c) for c in range(0x2000, 0x200B)) + \
    "    　"
SLOW = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def test_order_and_partitioning_change_nothing(spark, sf001, scratch):
    for name in SCHEMAS:
        df = spark.read.parquet(table_path(sf001, name))
        df.orderBy(F.rand(7)).repartition(5).write.parquet(table_path(scratch, name))
    for query in ["broker_scorecard", "broker_followup_worklist", "attempt_facts", "retry_summary", "lineage_closure"]:
        fn = getattr(jobs, query)
        kwargs = {"out": f"{scratch}/out-{query}"} if query == "attempt_facts" else {}
        assert diff(rows(fn(spark, sf001, **kwargs)), rows(fn(spark, scratch, **kwargs))) == "", query


@SLOW
@given(st.lists(st.text(alphabet=WHITE_SPACE + "abcXYZ.@-Ñé1", max_size=12), min_size=1, max_size=60))
def test_normalise_mail_matches_python(spark, values):
    strip = re.compile(f"^[{re.escape(WHITE_SPACE)}]+|[{re.escape(WHITE_SPACE)}]+$")
    df = spark.createDataFrame([(v,) for v in values], "m string")
    got = [r[0] for r in df.select(normalise_mail(F.col("m"))).collect()]
    assert got == [strip.sub("", v).lower() for v in values]


@SLOW
@given(st.lists(st.one_of(st.text(alphabet="+-0123456789 .x", max_size=22), st.integers().map(str)),
                min_size=1, max_size=60))
def test_strict_id_parsing_matches_python(spark, values):
    def ref(v):
        if not re.fullmatch(r"[+-]?[0-9]+", v):
            return None
        n = int(v)
        return n if -2**63 <= n < 2**63 else None
    df = spark.createDataFrame([(v,) for v in values], "s string")
    assert [r[0] for r in df.select(parse_long_strict(F.col("s"))).collect()] == [ref(v) for v in values]


TERM = st.one_of(
    st.just("*"), st.integers(0, 59).map(str),
    st.tuples(st.integers(0, 59), st.integers(0, 59)).map(lambda t: f"{min(t)}-{max(t)}"),
    st.tuples(st.integers(0, 59), st.integers(1, 20)).map(lambda t: f"{t[0]}/{t[1]}"),
    st.integers(1, 30).map(lambda s: f"*/{s}"))


@SLOW
@given(st.lists(st.lists(TERM, min_size=1, max_size=3).map(",".join), min_size=1, max_size=30))
def test_cron_minutes_match_python(spark, fields):
    def ref(spec):
        out = set()
        for term in spec.split(","):
            base, _, step = term.partition("/")
            step = int(step) if step else 1
            lo, hi = (0, 59) if base == "*" else (tuple(map(int, base.split("-"))) if "-" in base else
                                                  (int(base), 59 if "/" in term else int(base)))
            out |= set(range(lo, hi + 1, step))
        return sorted(out)
    df = spark.createDataFrame([(f,) for f in fields], "f string")
    assert [r[0] for r in df.select(cron_values(F.col("f"), 0, 59)).collect()] == [ref(f) for f in fields]
