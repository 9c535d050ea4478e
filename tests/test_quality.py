"""Data-quality views on the sample data and on rows built here."""

import datetime as dt

import pytest

from embudo import jobs
from embudo.plans import quality
from tests.conftest import rows
from tests.oracle import diff, duckdb_rows
from tests.tables import write_tables


@pytest.mark.parametrize("sample", ["sf001", "odd"])
def test_late_arrivals_match_sql(spark, sample, request):
    root = request.getfixturevalue(sample)
    cols, expected = duckdb_rows(root, quality.ACTIVITY_LATE_ARRIVALS_SQL)
    df = jobs.activity_late_arrivals(spark, root)
    assert df.columns == cols and diff(expected, rows(df)) == ""


def test_roster_coverage(spark, scratch):
    # made-up addresses: one rostered and active, one only rostered twice, one only active
    day = dt.datetime(2024, 1, 1)
    root = write_tables(spark, scratch, team_roster=[(" A@x.co", "Hunters"), ("b@x.co", "farmers"), ("B@x.co", "hunters"), (None, "x")],
                        broker_activity=[(i, mail, None, day, "oferta", day) for i, mail in ((1, "a@x.co"), (2, "a@x.co"), (3, "c@x.co"))])
    got = {r[0]: tuple(r)[1:] for r in jobs.roster_coverage(spark, root).collect()}
    assert got == {"a@x.co": (1, ["hunters"], 2, True, True), "b@x.co": (2, ["farmers", "hunters"], 0, True, False),
                   "c@x.co": (0, [], 1, False, True)}
