"""Schedules: spines, cron firing times (against a minute-by-minute check), branches and
templated commands. Job names are made up for the tests."""

import datetime as dt

import pyarrow.parquet as pq

from embudo import jobs
from embudo.operators.calendar import calendar_filter
from tests.conftest import rows
from tests.tables import write_tables

SCHED = ("dag_id string, schedule string, start_date date, end_date date, catchup boolean, max_active_runs int, "
         "param_files array<string>")


def sched(dag, schedule, start, end, files=None):
    return (dag, schedule, start, end, False, None, files)


def test_daily_spine_and_once(spark):
    s = spark.createDataFrame([sched("a", "@daily", dt.date(2023, 6, 10), dt.date(2023, 7, 10)),
                               sched("b", "@once", dt.date(2023, 6, 1), None),
                               sched("c", "@daily", dt.date(2023, 6, 5), None),
                               sched("d", "@daily", dt.date(2023, 6, 5), dt.date(2023, 6, 1)),
                               sched("e", "0 7 * * 1", dt.date(2023, 6, 5), None)], SCHED)
    from embudo.plans.schedules import calendar_spine
    got = rows(calendar_spine(s, dt.date(2023, 6, 8)))
    assert len([r for r in got if r[0] == "a"]) == 31
    assert ("b", dt.date(2023, 6, 1), dt.date(2023, 6, 1)) in got
    assert sorted(r[1].day for r in got if r[0] == "c") == [5, 6, 7]
    assert not [r for r in got if r[0] in ("d", "e")]


def test_cron_filter_on_every_minute(spark):
    minutes = spark.sql("SELECT explode(sequence(TIMESTAMP_NTZ'2023-06-10 00:00:00', "
                        "TIMESTAMP_NTZ'2023-07-10 00:00:00', INTERVAL 1 MINUTE)) AS ts")
    assert calendar_filter(minutes, "ts", hours=[7], weekdays=[1]).count() == 240


def _field(spec: str, lo: int, hi: int) -> set[int]:
    out = set()
    for term in spec.split(","):
        base, _, step = term.partition("/")
        step = int(step) if step else 1
        if base == "*":
            a, b = lo, hi
        elif "-" in base:
            a, b = map(int, base.split("-"))
        else:
            a = int(base)
            b = hi if step != 1 or "/" in term else a
        out |= set(range(a, b + 1, step))
    return out


def _fires(schedule: str, start: dt.date, end: dt.date | None, as_of: dt.date) -> set[dt.datetime]:
    presets = {"@hourly": "0 * * * *", "@daily": "0 0 * * *", "@weekly": "0 0 * * 0"}
    if schedule is None:
        return set()
    w0 = dt.datetime.combine(start, dt.time())
    if schedule == "@once":
        return {w0}
    mi, ho, dom, mon, dow = presets.get(schedule, schedule).split()
    m, h, dm, mo = _field(mi, 0, 59), _field(ho, 0, 23), _field(dom, 1, 31), _field(mon, 1, 12)
    dw = {d % 7 for d in _field(dow, 0, 7)}
    last = dt.datetime.combine(end + dt.timedelta(days=1), dt.time()) - dt.timedelta(minutes=1) if end else \
        dt.datetime.combine(as_of, dt.time())
    out, t = set(), w0
    while t <= last:
        wd = (t.weekday() + 1) % 7
        day_ok = (t.day in dm or wd in dw) if (not dom.startswith("*") and not dow.startswith("*")) else \
            (t.day in dm and wd in dw)
        if t.minute in m and t.hour in h and t.month in mo and day_ok:
            out.add(t)
        t += dt.timedelta(minutes=1)
    return out


def test_scheduled_run_times_match_minute_by_minute(spark, sf001):
    as_of = dt.date(2026, 2, 28)
    expected = set()
    for r in pq.read_table(f"{sf001}/dag_schedules.parquet").to_pylist():
        expected |= {(r["dag_id"], t) for t in _fires(r["schedule"], r["start_date"], r["end_date"], as_of)}
    got = {(r[0], r[1].replace(tzinfo=None)) for r in rows(jobs.scheduled_run_times(spark, sf001, as_of))}
    assert got == expected


def test_cron_lists_ranges_steps_and_either_day_rule(spark):
    s = spark.createDataFrame([sched("x", "0,30 */12 1 * 1-5", dt.date(2024, 1, 1), dt.date(2024, 1, 7)),
                               sched("y", "15 8 * * 7", dt.date(2024, 1, 1), dt.date(2024, 1, 14)),
                               sched("z", "bad cron", dt.date(2024, 1, 1), dt.date(2024, 1, 2))], SCHED)
    from embudo.plans.schedules import scheduled_run_times
    got = sorted((r[0], r[1].replace(tzinfo=None)) for r in rows(scheduled_run_times(s, dt.date(2024, 2, 1))))
    x = [t for d, t in got if d == "x"]
    assert len(x) == 5 * 2 * 2  # Jan 1 (day 1, a Monday) through Fri Jan 5: 2 hours x 2 minutes per day
    assert [t for d, t in got if d == "y"] == [dt.datetime(2024, 1, 7, 8, 15), dt.datetime(2024, 1, 14, 8, 15)]
    assert not [t for d, t in got if d == "z"]


def test_templated_commands_keep_list_order(spark, scratch):
    root = write_tables(spark, scratch, dag_schedules=[
        sched("t", "@daily", dt.date(2023, 6, 17), dt.date(2023, 6, 17), ["b.csv", None, "a.csv", "b.csv"]),
        sched("u", "@daily", dt.date(2023, 6, 17), dt.date(2023, 6, 17), [])])
    got = rows(jobs.templated_commands(spark, root, dt.date(2023, 7, 1)).orderBy("pos"))
    assert [(r[2], r[3], r[4]) for r in got] == [(0, "b.csv", "echo 2023-06-17 b.csv"), (1, None, "echo 2023-06-17 "),
                                                 (2, "a.csv", "echo 2023-06-17 a.csv"),
                                                 (3, "b.csv", "echo 2023-06-17 b.csv")]


def test_branch_cutoff_is_strict(spark):
    from tests.test_history import SCHEMA, att
    from embudo.plans.history import runs_by_branch
    a = spark.createDataFrame([att("t", 1, 0, 1, "SUCCESS", run=f"r{d}", logical=dt.datetime(2023, 6, d))
                               for d in range(20, 26)], SCHEMA)
    got = rows(runs_by_branch(a, dt.date(2023, 6, 22)).groupBy("branch").count())
    assert sorted(got) == [("after", 4), ("before", 2)]


def test_missing_runs_and_complete_prefix(spark):
    from tests.test_history import SCHEMA, att
    from embudo.plans.schedules import calendar_spine, dag_complete_prefix, missing_runs
    s = spark.createDataFrame([sched("d", "@daily", dt.date(2024, 1, 1), dt.date(2024, 1, 5))], SCHED)
    def day(n):
        return dt.datetime(2024, 1, n)

    a = spark.createDataFrame([att("t", 1, 0, 1, "SUCCESS", run="scheduled__1", logical=day(1)),
                               att("t", 1, 0, 1, "SUCCESS", run="scheduled__2", logical=day(2)),
                               att("t", 1, 0, 1, "FAILED", run="scheduled__4", logical=day(4)),
                               att("t", 1, 0, 1, "SUCCESS", run="manual__5", logical=day(5))], SCHEMA)
    spine = calendar_spine(s, dt.date(2024, 2, 1))
    assert [r[1].day for r in rows(missing_runs(spine, a))] == [3]
    assert sorted(r[1].day for r in rows(dag_complete_prefix(spine, a))) == [1, 2]
