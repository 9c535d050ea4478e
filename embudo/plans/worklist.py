"""Follow-up work list: which brokers need attention on which day.

Four independent sources, each aggregated to one row per (broker id, day) before any
window, so a window partition holds at most one row per calendar day:

* planned follow-ups, summed over the previous, same and next day;
* open leads, summed over that day and the five before; postponed leads, running total;
  old leads on a broker-day holding open or postponed leads are stale;
* pending (unconfirmed or rescheduled) visits, summed over that day and the day before;
* logged contacts per parsed broker id, summed over that day and the seven before.

The flags match on the exact (broker id, day): neighbouring days only matter through the
sums of a day that has its own source row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from embudo.functions import day_of, parse_long_strict
from embudo.operators.windows import calendar_sum, next_row_sum, running_sum
from embudo.plans.settings import DEFAULTS, ReportSettings

FLAG_COLUMNS = ["broker_por_gestionar", "broker_con_clientes_a_gestionar", "broker_con_visitas_a_gestionar",
                "broker_con_gestion"]


def followups_due(followups: DataFrame) -> DataFrame:
    """Follow-ups per broker and follow-up day (count of typed follow-ups), plus the sum over
    the previous, same and next calendar day."""
    daily = (followups.where(F.col("fecha_seguimiento").isNotNull())
             .groupBy("broker_id", day_of(F.col("fecha_seguimiento")).alias("fecha_seguimiento"))
             .agg(F.count("tipo_gestion").alias("count_s")))
    return calendar_sum(daily, "broker_id", "fecha_seguimiento", "count_s", 1, 1, "gestion_s")


def followups_trailing_rows(followups: DataFrame) -> DataFrame:
    """Follow-up days summed with the same broker's next later recorded day (by rows)."""
    daily = followups_due(followups).drop("gestion_s")
    return next_row_sum(daily, "broker_id", "fecha_seguimiento", "count_s", "gestion_r")


def _lead_days(leads: DataFrame, status_test) -> DataFrame:
    return (leads.where(status_test)
            .groupBy("broker_id", day_of(F.col("updated_at")).alias("updated_at"))
            .agg(F.count(F.lit(1)).alias("count_s")))


def open_leads_rolling(leads: DataFrame, settings: ReportSettings = DEFAULTS) -> DataFrame:
    """Open leads per broker and update day, summed over that day and the five days before."""
    daily = _lead_days(leads, F.col("status").isin(*settings.open_statuses))
    return calendar_sum(daily, "broker_id", "updated_at", "count_s", 5, 0, "gestion_s")


def postponed_leads_running(leads: DataFrame, settings: ReportSettings = DEFAULTS) -> DataFrame:
    """Postponed leads per broker and update day with a running total over earlier days."""
    daily = _lead_days(leads, F.col("status") == settings.postponed_status)
    return running_sum(daily, "broker_id", "updated_at", "count_s", "gestion_a")


def _attention_days(leads: DataFrame, as_of: dt.date, settings: ReportSettings) -> DataFrame:
    """Distinct (broker id, update day) holding open or postponed leads, at least two calendar
    months old (month-end clamped). These are exactly the keys of the two rolling tables."""
    flagged = F.col("status").isin(*settings.open_statuses, settings.postponed_status)
    old = day_of(F.col("updated_at")) <= F.add_months(F.lit(as_of), -2)
    return (leads.where(flagged & old & F.col("broker_id").isNotNull())
            .select("broker_id", day_of(F.col("updated_at")).alias("updated_at")).distinct())


def stale_leads(leads: DataFrame, as_of: dt.date, settings: ReportSettings = DEFAULTS) -> DataFrame:
    """Lead rows (any status, repeats kept) at least two months old whose broker-day holds open
    or postponed leads. A closed lead passes when an open one was updated that day."""
    old = leads.where(day_of(F.col("updated_at")) <= F.add_months(F.lit(as_of), -2))
    rows = old.select("broker_id", day_of(F.col("updated_at")).alias("updated_at"), "status")
    return (rows.join(_attention_days(leads, as_of, settings), ["broker_id", "updated_at"], "left_semi")
            .withColumn("client_gestion", F.lit(1).cast("long")))


def stale_lead_days(leads: DataFrame, as_of: dt.date, settings: ReportSettings = DEFAULTS) -> DataFrame:
    """Broker-days holding stale leads (one row each, ``client_gestion`` = 1)."""
    return _attention_days(leads, as_of, settings).withColumn("client_gestion", F.lit(1).cast("long"))


def pending_visits(visits: DataFrame, settings: ReportSettings = DEFAULTS) -> DataFrame:
    """Distinct pending visits per broker and day, summed over that day and the day before;
    only broker-days with a positive sum."""
    pending = visits.where(F.col("status").isNull() | F.col("status").isin(*settings.pending_visit_statuses))
    daily = pending.groupBy("broker_id", "date").agg(F.count_distinct("id").alias("count_s"))
    return calendar_sum(daily, "broker_id", "date", "count_s", 1, 0, "gestion_s").where(F.col("gestion_s") > 0)


def recent_contacts(contacts: DataFrame) -> DataFrame:
    """Typed contacts per parsed broker id and contact day, summed over that day and the seven
    before. Unparsable ids form one NULL group."""
    kept = contacts.where(F.col("fecha_seguimiento").isNotNull() & F.col("broker_id").isNotNull())
    daily = (kept.groupBy(parse_long_strict(F.col("broker_id")).alias("broker_id"),
                          day_of(F.col("fecha")).alias("fecha"))
             .agg(F.count("tipo_gestion").alias("count_s")))
    return calendar_sum(daily, "broker_id", "fecha", "count_s", 7, 0, "gestion_s")


def worklist(tables, as_of: dt.date, settings: ReportSettings = DEFAULTS) -> DataFrame:
    """Per distinct non-NULL (broker id, day) found in any source: the four 0/1 flags."""
    def tagged(df: DataFrame, day: str, flag: F.Column, slot: int) -> DataFrame:
        flags = [F.lit(0).cast("long")] * 4
        flags[slot] = flag.cast("long")
        return df.select("broker_id", F.col(day).alias("date"),
                         *[f.alias(name) for f, name in zip(flags, FLAG_COLUMNS)])

    one = F.lit(1)
    parts = [
        tagged(followups_due(tables.broker_followups), "fecha_seguimiento", F.col("gestion_s") > 0, 0),
        tagged(stale_lead_days(tables.broker_leads, as_of, settings), "updated_at", one == 1, 1),
        tagged(pending_visits(tables.broker_visits, settings), "date", one == 1, 2),
        tagged(recent_contacts(tables.broker_contacts), "fecha", F.col("gestion_s") > 0, 3),
    ]
    union = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
    return (union.where(F.col("broker_id").isNotNull() & F.col("date").isNotNull())
            .groupBy("broker_id", "date").agg(*[F.max(c).alias(c) for c in FLAG_COLUMNS]))


def broker_followup_worklist(tables, as_of: dt.date, settings: ReportSettings = DEFAULTS) -> DataFrame:
    """The daily work list with short flag names and their sum."""
    w = worklist(tables, as_of, settings)
    short = ["por_gestionar", "clientes_a_gestionar", "visitas_a_gestionar", "con_gestion"]
    return w.select("broker_id", "date", *[F.col(c).alias(s) for c, s in zip(FLAG_COLUMNS, short)],
                    sum((F.col(c) for c in FLAG_COLUMNS), F.lit(0).cast("long")).alias("n_flags"))


def with_flags(core: DataFrame, flags: DataFrame) -> DataFrame:
    """Attaches the four flags on the exact (broker id, day); unmatched rows get 0."""
    joined = core.join(flags, ["broker_id", "date"], "left")
    return joined.select(*core.columns, *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                          for c in FLAG_COLUMNS])


def followups_kept(followups: DataFrame, contacts: DataFrame, directory: DataFrame, as_of: dt.date) -> DataFrame:
    """Per rep and month of the plan: planned follow-ups, and how many were followed by a contact on that day, within a
    week, not yet (the week isn't over) or not at all, with the mean days waited.

    A plan is a broker and a day; its contact is the broker's first on that day or later. Both sides are reduced to one row
    per broker and day before they are put in order.
    """
    plans = followups.select("broker_id", day_of(F.col("fecha_seguimiento")).alias("day"), F.lit(1).alias("planned"), F.lit(0).alias("met"))
    met = contacts.where(day_of(F.col("fecha")) <= F.lit(as_of)).select(
        parse_long_strict(F.col("broker_id")).alias("broker_id"), day_of(F.col("fecha")).alias("day"), F.lit(0).alias("planned"), F.lit(1).alias("met"))
    days = (plans.unionByName(met).where(F.col("broker_id").isNotNull() & F.col("day").isNotNull())
            .groupBy("broker_id", "day").agg(F.max("planned").alias("planned"), F.max("met").alias("met")))
    onwards = Window.partitionBy("broker_id").orderBy(F.col("day").desc()).rowsBetween(Window.unboundedPreceding, 0)
    wait = F.date_diff(F.min(F.when(F.col("met") == 1, F.col("day"))).over(onwards), F.col("day"))
    waits = days.withColumn("wait", wait).where("planned = 1")
    kept = F.coalesce(F.col("wait") <= 7, F.lit(False))
    open_week = F.date_add("day", 7) > F.lit(as_of)
    return (waits.join(directory.select("broker_id", F.col("correo_comercial").alias("comercial")), "broker_id", "left")
            .groupBy("comercial", F.trunc("day", "month").alias("month")).agg(
                F.count("*").alias("planned"), F.count_if(F.col("wait") == 0).alias("on_day"),
                F.count_if(kept & (F.col("wait") > 0)).alias("in_week"), F.count_if(~kept & open_week).alias("pending"),
                F.count_if(~kept & ~open_week).alias("missed"), F.avg(F.when(kept, F.col("wait"))).alias("mean_wait")))
