"""The log-tree, run-history and schedule jobs agree with their DuckDB statements, which read
the logs line by line instead of splitting each file's text."""

import pytest

from embudo import jobs
from embudo.plans import history_sql as S
from tests.conftest import rows
from tests.oracle import diff, duckdb_rows

NAMES = sorted(n[:-4].lower() for n in dir(S) if n.endswith("_SQL") and n != "AS_OF_SQL")


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, sf001, name):
    cols, expected = duckdb_rows(sf001, getattr(S, name.upper() + "_SQL"))
    df = getattr(jobs, name)(spark, sf001)
    assert df.columns == cols
    assert diff(expected, rows(df)) == ""


@pytest.mark.parametrize("name", ["attempt_facts", "retry_summary", "xcom_handoff", "upstream_audit"])
def test_matches_sql_on_odd_rows(spark, odd, name):
    _, expected = duckdb_rows(odd, getattr(S, name.upper() + "_SQL"))
    assert diff(expected, rows(getattr(jobs, name)(spark, odd))) == ""
