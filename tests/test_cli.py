"""The command-line runner lists every job and writes a job's result."""

import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq

from embudo.__main__ import available_jobs, typed


def test_catalogue_has_every_job():
    names = set(available_jobs())
    assert {"broker_scorecard", "attempt_facts", "stream_file_arrival", "scheduled_run_times"} <= names
    assert not any(n.startswith("_") for n in names)


def test_parameters_take_the_type_of_their_default():
    assert typed("3", 2) == 3 and typed("7,8", (7,)) == (7, 8) and typed("2026-02-28", None) == "2026-02-28"


def test_runs_a_job_into_parquet(sf001, scratch):
    out = f"{scratch}/spine"
    subprocess.run([sys.executable, "-m", "embudo", "calendar_spine", "--root", sf001, "--param",
                    "as_of=2026-02-28", "--out", out], check=True, cwd=Path(__file__).resolve().parents[1],
                   capture_output=True, timeout=600)
    assert pq.read_table(out).num_rows > 0
