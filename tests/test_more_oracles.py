"""Further jobs agree with DuckDB statements, several of them written with a different algorithm
(pairwise interval containment, recursive path enumeration, reachability closure)."""

import pytest

from embudo import jobs
from embudo.plans import activity_sql, history_sql
from embudo.streaming import streams_sql
from tests.conftest import rows
from tests.oracle import diff, duckdb_rows

CASES = [(activity_sql, n) for n in ["activity_in_hours", "top_active_brokers",
                                      "activity_daily_partitions",
                                      "broker_identity_clusters"]] + \
        [(history_sql, n) for n in ["run_overlap", "lineage_closure", "task_topo_levels", "dag_critical_path"]] + \
        [(streams_sql, n) for n in ["stream_file_arrival", "stream_broker_day_counts", "stream_log_ingest",
                                    "stream_failed_attempts"]]


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_matches_sql(spark, sf001, scratch, module, name):
    cols, expected = duckdb_rows(sf001, getattr(module, name.upper() + "_SQL"))
    kwargs = {"out": scratch} if "out" in jobs.__dict__[name].__code__.co_varnames else {}
    df = getattr(jobs, name)(spark, sf001, **kwargs)
    assert df.columns == cols
    assert diff(expected, rows(df)) == ""
