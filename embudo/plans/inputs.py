"""Checks of the scorecard's inputs before it runs, and of its closings afterwards."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from embudo.functions import day_of, normalise_mail, parse_long_strict, recent_ts, strip_unicode
from embudo.plans import scorecard as sc
from embudo.plans.reps import mail_or_null
from embudo.plans.settings import ReportSettings
from embudo.session import materialise

#: The columns that name a broker, by table; the last one is looked up in the activity.
BROKER_COLUMNS = {
    "broker_activity": ["broker_id", "b_mail"], "team_roster": ["broker"], "broker_leads": ["broker_id"],
    "buyer_closings": ["c_broker"], "agency_closings": ["correo_broker"], "broker_followups": ["broker_id"],
    "broker_visits": ["broker_id"], "broker_contacts": ["broker_id"]}


def counted_values(settings: ReportSettings) -> dict[str, tuple[str, list[str]]]:
    """The column of each table whose exact values decide what is counted, and those values."""
    return {"broker_activity": ("type", [sc.LOGIN, sc.VISIT_BOOKED, sc.OFFER]),
            "broker_leads": ("status", [*settings.open_statuses, settings.postponed_status]),
            "broker_visits": ("status", list(settings.pending_visit_statuses))}


def rules_of(table: str, settings: ReportSettings) -> list[str]:
    """The rules that apply to a table."""
    return (["no broker", "repeated"] + ["unknown broker"] * (table != "broker_activity")
            + ["near miss"] * (table in counted_values(settings)))


def near_miss(column: Column, values: list[str]) -> Column:
    """Text that isn't one of ``values`` but equals one apart from case and outer white space."""
    alike = normalise_mail(column).isin(*{value.strip().lower() for value in values})
    return F.coalesce(~column.isin(*values) & alike, F.lit(False))


def broken_rules(tables, settings: ReportSettings) -> DataFrame:
    """(source, rule, copies, row): every distinct row, as JSON, that breaks a rule, with how many of its copies do.

    Equal rows are counted first, so each is checked once however often it is repeated.
    """
    activity = tables.broker_activity
    ids = materialise(activity.where(F.col("broker_id").isNotNull()).select(F.col("broker_id").alias("_key")).distinct())
    mails = materialise(activity.select("b_mail").distinct().select(mail_or_null(F.col("b_mail")).alias("_key"))
                        .where(F.col("_key").isNotNull()).distinct())
    found = []
    for source, columns in BROKER_COLUMNS.items():
        table = getattr(tables, source)
        rows = table.groupBy(*table.columns).agg(F.count("*").alias("_copies"))
        typed_id = source == "broker_contacts"
        blank = [F.col(c).isNull() | (strip_unicode(F.col(c).cast("string")) == "") for c in columns]
        key = parse_long_strict(F.col("broker_id")) if typed_id else F.col(columns[-1])
        nobody = reduce(lambda a, b: a | b, blank + [key.isNull()] * typed_id)
        broken = {"no broker": F.when(nobody, F.col("_copies")), "repeated": F.when(F.col("_copies") > 1, F.col("_copies") - 1)}
        if source != "broker_activity":
            by_id = columns[-1] == "broker_id"
            rows = (rows.withColumn("_key", key if by_id else mail_or_null(key))
                    .join((ids if by_id else mails).withColumn("_known", F.lit(True)), "_key", "left"))
            broken["unknown broker"] = F.when(~nobody & F.col("_known").isNull(), F.col("_copies"))
        if source in counted_values(settings):
            column, values = counted_values(settings)[source]
            broken["near miss"] = F.when(near_miss(F.col(column), values), F.col("_copies"))
        each = F.array(*[F.struct(F.lit(rule).alias("rule"), copies.alias("copies")) for rule, copies in broken.items()])
        found.append(rows.select(F.lit(source).alias("source"), F.inline(F.filter(each, lambda r: r["copies"].isNotNull())),
                                 F.to_json(F.struct(*table.columns), {"ignoreNullFields": "false"}).alias("row")))
    return reduce(DataFrame.unionByName, found)


def input_check(tables, quarantine: str, settings: ReportSettings) -> DataFrame:
    """Rows per table, and how many of them break each rule that applies; zeros included. The rows that do are
    written to the table in the folder ``quarantine``, which a new check replaces. Sources aren't changed."""
    spark = tables.spark
    broken_rules(tables, settings).write.mode("overwrite").partitionBy("source", "rule").parquet(quarantine)
    bad = (spark.read.schema("copies long, row string, source string, rule string").parquet(quarantine)
           .groupBy("source", "rule").agg(F.sum("copies").alias("bad")))
    sizes = reduce(DataFrame.unionByName, [getattr(tables, source).agg(F.count("*").alias("rows")).select(
        F.lit(source).alias("source"), F.explode(F.array(*map(F.lit, rules_of(source, settings)))).alias("rule"), "rows")
        for source in BROKER_COLUMNS])
    return sizes.join(bad, ["source", "rule"], "left").select("source", "rule", "rows", F.coalesce("bad", F.lit(0)).alias("bad"))


def closing_reconciliation(buyer: DataFrame, agency: DataFrame, funnel_rows: DataFrame, as_of: dt.date) -> DataFrame:
    """Per broker and agreement day: closings on record, closings that should count, and closings the funnel counted.

    ``status`` is ``missing`` where it counted fewer than it should, ``double`` where it counted more, else ``ok``.
    E-mails are compared without case and outer white space; closings without one have a NULL broker.
    """
    def side(table: DataFrame, broker: str, agreed: str, counts: Column) -> DataFrame:
        return table.where(recent_ts(F.col(agreed), as_of)).select(
            mail_or_null(F.col(broker)).alias("broker"), day_of(F.col(agreed)).alias("day"), counts.alias("counts"))

    recorded = (side(buyer, "c_broker", "c_fecha_promesa", sc.counts_for_buyer(as_of))
                .unionByName(side(agency, "correo_broker", "fecha_promesa_compra_venta", sc.counts_for_agency(as_of)))
                .groupBy("broker", "day").agg(F.count("*").alias("recorded"), F.count_if("counts").alias("eligible")))
    scored = (funnel_rows.groupBy(mail_or_null(F.col("broker")).alias("broker"), F.col("date").alias("day"))
              .agg(F.sum("cierres").alias("scored")))
    total = F.coalesce("scored", F.lit(0))
    status = F.when(total < F.col("eligible"), "missing").when(total > F.col("eligible"), "double").otherwise("ok")
    return recorded.join(scored, ["broker", "day"], "left").select(
        "broker", "day", "recorded", "eligible", F.col("scored").isNotNull().alias("active"), total.alias("scored"), status.alias("status"))
