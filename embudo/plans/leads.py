"""Client leads over time: their current state and how they move from one status to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embudo.operators.medians import exact_medians
from embudo.operators.merge import merge_newest
from embudo.operators.timeline import last_before
from embudo.session import materialise

STATE_COLUMNS = ["nid", "broker_id", "created_at", "updated_at", "status"]
HOUR_US = 3_600_000_000


def merge_lead_states(leads: DataFrame, table: str) -> DataFrame:
    """Merges lead states into ``table``, which keeps the newest one per client, and returns that table.
    Ties on the update time go to the later creation, the larger broker id and the larger status."""
    merge_newest(leads.select(*STATE_COLUMNS), table, "nid", ["updated_at", "created_at", "broker_id", "status"])
    return leads.sparkSession.table(table)


def stage_transitions(leads: DataFrame) -> DataFrame:
    """Per pair of statuses: how often a client moved from one to the other, how many clients did, and the
    median days between the two states. A client's states are ordered by update time, ties by status;
    a repeated state counts once. Statuses are compared as stored, and NULL is one of them."""
    states = (leads.where(F.col("nid").isNotNull() & F.col("updated_at").isNotNull())
              .select("nid", "updated_at", "status").distinct())
    state = F.struct("updated_at", "status")
    steps = last_before(states, "nid", "updated_at", state, "earlier", ties=(F.col("status"),)).where("earlier IS NOT NULL")
    took = F.timestamp_diff("MICROSECOND", F.col("earlier.updated_at"), F.col("updated_at"))
    steps = materialise(steps.select(
        F.struct(F.col("earlier.status").alias("from_status"), F.col("status").alias("to_status")).alias("step"),
        "nid", took.alias("took")))
    # counted per client first, so that a frequent step is spread over many tasks
    counts = (steps.groupBy("step", "nid").agg(F.count("*").alias("n"))
              .groupBy("step").agg(F.sum("n").alias("steps"), F.count("*").alias("clients")))
    return counts.join(exact_medians(steps, "step", "took", HOUR_US, "median_us"), "step").select(
        "step.*", "steps", "clients", (F.col("median_us") / (24 * HOUR_US)).alias("median_days"))


# The same result stated in SQL.
LEAD_STAGE_TRANSITIONS_SQL = """
WITH states AS (SELECT DISTINCT nid, updated_at, status FROM broker_leads WHERE nid IS NOT NULL AND updated_at IS NOT NULL),
steps AS (
  SELECT nid, lag(status) OVER client AS from_status, status AS to_status, lag(updated_at) OVER client AS since, updated_at
  FROM states WINDOW client AS (PARTITION BY nid ORDER BY updated_at, status NULLS FIRST))
SELECT from_status, to_status, count(*) AS steps, count(DISTINCT nid) AS clients,
       median((epoch_us(updated_at) - epoch_us(since)) / 86400e6) AS median_days
FROM steps WHERE since IS NOT NULL GROUP BY ALL"""

LEAD_CURRENT_STATE_SQL = """
SELECT nid, broker_id, created_at, updated_at, status FROM broker_leads WHERE nid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY nid ORDER BY updated_at DESC NULLS LAST, created_at DESC NULLS LAST,
                           broker_id DESC NULLS LAST, status DESC NULLS LAST) = 1"""
