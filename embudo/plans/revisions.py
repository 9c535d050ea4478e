"""Comparisons of the scorecard with itself: as published against today's data, and under other settings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embudo.functions import day_of, recent_ts
from embudo.plans import scorecard as sc
from embudo.plans.settings import ReportSettings

COUNTS = {"logueos": sc.LOGIN, "visitas": sc.VISIT_BOOKED, "ofertas": sc.OFFER}


def restated_counts(activity: DataFrame, as_of: dt.date) -> DataFrame:
    """Broker-day counts that the run of ``as_of`` published and that come out differently today.

    The old side knows only rows loaded by the end of ``as_of``, for the counts and for the brokers' current
    reps; the new side knows all rows. Both are counted in one pass over the recent activity. Rows found on one
    side only are ``added`` or ``removed``, those with other counts ``changed``.
    """
    end = F.lit(as_of + dt.timedelta(days=1)).cast("timestamp_ntz")
    loaded = F.col("loaded_at") < end
    reps = sc.broker_directory(activity).select("broker_id", F.col("correo_comercial").alias("new_rep")).join(
        sc.broker_directory(activity.where(loaded)).select("broker_id", F.col("correo_comercial").alias("old_rep")),
        "broker_id", "left")
    days = (activity.where(F.col("b_mail").isNotNull() & recent_ts(F.col("date"), as_of) & (F.col("date") < end))
            .groupBy("broker_id", F.lower("b_mail").alias("broker"), day_of(F.col("date")).alias("date"))
            .agg(F.count("*").alias("new_rows"), F.count_if(loaded).alias("old_rows"),
                 *[F.count_if(F.col("type") == kind).alias(f"new_{c}") for c, kind in COUNTS.items()],
                 *[F.count_if((F.col("type") == kind) & loaded).alias(f"old_{c}") for c, kind in COUNTS.items()]))
    sides = F.array(*[F.struct(F.col(f"{side}_rep").alias("correo_comercial"), F.col(f"{side}_rows").alias("rows"),
                               *[(F.col(f"{s}_{c}") if s == side else F.lit(None).cast("long")).alias(f"{s}_{c}")
                                 for c in COUNTS for s in ("old", "new")]) for side in ("old", "new")])
    # a broker-day changes sides with its rep, so the sides meet again only after grouping by rep
    both = (days.join(reps, "broker_id", "left").select("broker", "date", F.inline(sides)).where("rows > 0")
            .groupBy("broker", "correo_comercial", "date")
            .agg(*[F.sum(f"{s}_{c}").alias(f"{s}_{c}") for c in COUNTS for s in ("old", "new")]))
    differs = [~F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}")) for c in COUNTS]
    change = (F.when(F.col("old_logueos").isNull(), "added").when(F.col("new_logueos").isNull(), "removed")
              .otherwise("changed"))
    return both.where(differs[0] | differs[1] | differs[2]).select(
        "broker", "correo_comercial", "date", change.alias("change"), *[f"{s}_{c}" for c in COUNTS for s in ("old", "new")])


def judged_twice(directory: DataFrame, funnel_rows: DataFrame, settings: ReportSettings, new: ReportSettings) -> DataFrame:
    """Scorecard rows per tier and diagnosis under the current and the ``new`` settings, with mean scores.

    The team figures don't depend on the settings, so each row is judged twice from the same columns. Brokers
    sharing an e-mail repeat a row in the scorecard; here they are counted instead.
    """
    weighted = [F.col(ratio) * weight for ratio, weight in
                zip(sc.TEAM_RATIOS, (new.weight_leads, new.weight_offers, new.weight_closings))]
    copies = (directory.where(F.col("b_mail").isNotNull()).groupBy(F.col("b_mail").alias("broker"))
              .agg(F.count("*").alias("copies")))
    rows = sc.scored_rows(funnel_rows, settings).join(copies, "broker", "left").select(
        "categoria", sc.performance_tier(F.col("cierres"), F.col("promedio_cierres_comercial"), new).alias("new_categoria"),
        "tipo_error", sc.funnel_diagnosis(new).alias("new_tipo_error"), F.coalesce("copies", F.lit(1)).alias("copies"),
        F.col("puntaje_individual").alias("score"), sc.individual_score(weighted).alias("new_score"))
    n = F.sum("copies")
    return rows.groupBy("categoria", "new_categoria", "tipo_error", "new_tipo_error").agg(
        n.alias("rows"), (F.sum(F.col("score") * F.col("copies")) / n).alias("mean_score"),
        (F.sum(F.col("new_score") * F.col("copies")) / n).alias("new_mean_score"))
