"""Generic date-partition operators on small tables built here (job names made up)."""

import datetime as dt

from embudo.operators import runs as R
from tests.conftest import rows

D = dt.date


def test_missing_partitions_and_complete_prefix(spark):
    expected = spark.createDataFrame([("a", D(2024, 1, d)) for d in range(1, 6)], "k string, d date")
    actual = spark.createDataFrame([("a", D(2024, 1, 1)), ("a", D(2024, 1, 3)), ("a", D(2024, 1, 3))], "k string, d date")
    assert sorted(r[1].day for r in rows(R.missing_partitions(expected, actual, ["k", "d"]))) == [2, 4, 5]
    days = spark.createDataFrame([("a", D(2024, 1, 1), True), ("a", D(2024, 1, 2), True), ("a", D(2024, 1, 3), False),
                                  ("a", D(2024, 1, 4), True), ("b", D(2024, 1, 1), False), ("c", D(2024, 1, 1), True)],
                                 "k string, d date, ok boolean")
    got = sorted((r[0], r[1].day) for r in rows(R.complete_prefix(days, "k", "d", "ok")))
    assert got == [("a", 1), ("a", 2), ("c", 1)]


def test_expand_template_and_route(spark):
    df = spark.createDataFrame([("j", D(2023, 6, 17), ["x.csv", None, "x.csv"])], "k string, d date, files array<string>")
    got = rows(R.expand_template(df, "d", "files", "run {file} for {ds}").select("pos", "item", "text").orderBy("pos"))
    assert got == [(0, "x.csv", "run x.csv for 2023-06-17"), (1, None, "run  for 2023-06-17"),
                   (2, "x.csv", "run x.csv for 2023-06-17")]
    days = spark.createDataFrame([(D(2023, 6, d),) for d in range(20, 26)] + [(None,)], "d date")
    routed = rows(R.route_by_date(days, days.d, D(2023, 6, 22), "early", "late").groupBy("branch").count())
    assert sorted(routed) == [("early", 2), ("late", 5)]


def test_handoff_and_readiness_keep_every_row(spark):
    outputs = spark.createDataFrame([("r", "p", 1, "7"), ("r", "p", 2, None), ("r", "q", 1, " -3 ")],
                                    "run string, producer string, seq int, value string")
    latest = R.latest_value(outputs, ["run", "producer"], ["seq"], "value")
    consumers = spark.createDataFrame([("r", "p"), ("r", "q"), ("r", "z")], "run string, producer string")
    got = {r["producer"]: (r["value"], r["value_long"]) for r in R.keyed_handoff(consumers, latest,
                                                                                   ["run", "producer"]).collect()}
    assert got == {"p": (None, None), "q": (" -3 ", -3), "z": (None, None)}
    df = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2), ("c", 3)], "k string, n int")
    done = spark.createDataFrame([("a",), ("a",), ("c",)], "k string")
    ready, waiting = R.readiness_gate(df, done, ["k"])
    assert sorted(rows(ready)) == [("a", 1), ("a", 1), ("c", 3)] and rows(waiting) == [("b", 2)]
