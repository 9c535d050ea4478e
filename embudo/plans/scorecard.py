"""Daily broker scorecard.

The scorecard turns broker activity, leads and closings into one row per broker,
rep and day with funnel counts, conversion ratios, team benchmarks, an individual
and a team score, a performance tier and a diagnosis of the weakest funnel stage.
:mod:`embudo.plans.worklist` adds four follow-up flags.

Every stage is a pure function of DataFrames. Semantics worth knowing:

* The directory (newest e-mail and rep per broker id, over all history) credits all
  history to the broker's current rep.
* Activity days drive the report: leads and closings on days without activity vanish,
  and inputs grouped by broker, rep and day are attached on broker and day only, so
  several reps on one day multiply funnel rows (the output has no unique key).
* Ratios are ratios of sums and 0 when undefined; a NULL rep never matches its team,
  so team figures are NULL, the individual score is 0 and the diagnosis is healthy.

Shuffle plan: facts are pre-aggregated to (broker id, e-mail, day) before the directory
join; broker ratios come from a window over the broker-day (a handful of rows each);
team figures are aggregated per rep and day and joined back (adaptive execution
broadcasts them when measured small and splits skewed partitions otherwise); the four
follow-up flags arrive through one pre-combined table and a single join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from embudo.functions import day_of, normalise_mail, recent_ts
from embudo.operators.windows import latest_per_key
from embudo.plans.settings import DEFAULTS, ReportSettings

# Activity types counted by the funnel (exact, case- and space-sensitive).
LOGIN, VISIT_BOOKED, OFFER = "Logueo", "visita agendada", "oferta"

FUNNEL_COLUMNS = ["broker", "comercial", "date", "logueos", "clientes", "visitas", "ofertas", "cierres",
                  "cierres_buyer", "cieres_inmo"]
BROKER_RATIOS = ["cvr_clientes_visitas_broker", "cvr_ofertas_visitas_broker", "cvr_cierres_ofertas_broker"]
TEAM_RATIOS = ["cvr_visitas_clientes_comercial", "cvr_ofertas_visitas_comercial", "cvr_cierres_ofertas_comercial"]
TEAM_MEANS = ["promedio_logs", "promedio_cierres_comercial"]
WEIGHTED = ["P_promedio_logs", "P_cvr_visitas_clientes_comercial", "P_cvr_ofertas_visitas_comercial",
            "P_cvr_cierres_ofertas_comercial"]
CORE_COLUMNS = (["broker_id"] + FUNNEL_COLUMNS + BROKER_RATIOS + TEAM_RATIOS + TEAM_MEANS + WEIGHTED
                + ["puntaje_individual", "puntaje_grupal", "categoria", "tipo_error"])


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double; 0 when the divisor is 0 or either side is NULL."""
    return F.coalesce(F.try_divide(numerator.cast("double"), denominator.cast("double")), F.lit(0.0))


# --- directory and daily facts ------------------------------------------------------------

def broker_directory(activity: DataFrame) -> DataFrame:
    """Current e-mail and rep per broker id from its newest activity row over all history.

    Ties on the newest instant go to the smaller normalised e-mail, then the smaller normalised
    rep, NULLs last. NULL broker ids form one group. A team roster joined on e-mail cannot change
    the result (the top-1 removes the rows it would add), so it is not read.
    """
    return latest_per_key(
        activity, "broker_id", "date",
        ties=[("b_mail", normalise_mail(F.col("b_mail"))),
              ("correo_comercial", normalise_mail(F.col("b_commercial")))],
        raw=["b_mail", "b_commercial"])


def daily_activity(activity: DataFrame, directory: DataFrame, as_of: dt.date) -> DataFrame:
    """Logins, booked visits and offers per broker e-mail (lower-cased, not trimmed), current rep
    and recent day. Other activity types still create the group, with zero counts."""
    recent = activity.where(F.col("b_mail").isNotNull() & recent_ts(F.col("date"), as_of))
    per_id = (recent.groupBy("broker_id", F.lower("b_mail").alias("broker"), day_of(F.col("date")).alias("date"))
              .agg(F.count_if(F.col("type") == LOGIN).alias("logueos"),
                   F.count_if(F.col("type") == VISIT_BOOKED).alias("visitas"),
                   F.count_if(F.col("type") == OFFER).alias("ofertas")))
    reps = directory.select("broker_id", "correo_comercial")
    return (per_id.join(reps, "broker_id", "left")
            .groupBy("broker", "correo_comercial", "date")
            .agg(*[F.sum(c).alias(c) for c in ("logueos", "visitas", "ofertas")]))


def daily_leads(leads: DataFrame, directory: DataFrame, as_of: dt.date) -> DataFrame:
    """Distinct clients per broker (directory e-mail), rep and recent lead-creation day."""
    recent = (leads.where(F.col("created_at").isNotNull() & recent_ts(F.col("created_at"), as_of))
              .select("broker_id", day_of(F.col("created_at")).alias("date"), "nid").distinct())
    return (recent.join(directory.select("broker_id", F.col("b_mail").alias("broker"), "correo_comercial"),
                        "broker_id", "left")
            .groupBy("broker", "correo_comercial", "date")
            .agg(F.count_distinct("nid").alias("clientes")))


def counts_for_buyer(as_of: dt.date) -> Column:
    """Buyer-side closings that count: those with a valid recent letter-of-intent date."""
    return (F.col("dummie_des_c_fecha_carta_intencion") == 0) & recent_ts(F.col("c_fecha_carta_intencion"), as_of)


def counts_for_agency(as_of: dt.date) -> Column:
    """Agency closings that count: those with a broker and an agreement date, recent by intent date (else agreement date)."""
    intent, agreement = F.col("fecha_carta_de_intencion"), F.col("fecha_promesa_compra_venta")
    return (F.col("correo_broker").isNotNull() & agreement.isNotNull()
            # implied by the next test, and simple enough to reach the Parquet scan
            & (recent_ts(intent, as_of) | recent_ts(agreement, as_of))
            & recent_ts(F.coalesce(intent, agreement), as_of))


def daily_buyer_closings(buyer: DataFrame, as_of: dt.date) -> DataFrame:
    """Buyer-side closings (see :func:`counts_for_buyer`) per agreement day."""
    return (buyer.where(counts_for_buyer(as_of)).groupBy(F.lower("c_broker").alias("broker"), F.col("c_comercial").alias("comercial"),
                         day_of(F.col("c_fecha_promesa")).alias("date"))
            .agg(F.count(F.lit(1)).alias("cierres_ibuyer")))


def daily_agency_closings(agency: DataFrame, as_of: dt.date) -> DataFrame:
    """Agency closings (see :func:`counts_for_agency`) per agreement day."""
    return (agency.where(counts_for_agency(as_of)).groupBy(
        F.lower("correo_broker").alias("broker"), F.col("comercial"), day_of(F.col("fecha_promesa_compra_venta")).alias("date"))
            .agg(F.count(F.lit(1)).alias("cierres_inmo")))


def daily_funnel(activity_days: DataFrame, leads_days: DataFrame, buyer_days: DataFrame,
                 agency_days: DataFrame) -> DataFrame:
    """Funnel row per activity broker-rep-day with leads and closings attached on broker and day.
    Several matches multiply rows; days without activity vanish."""
    f = (activity_days
         .join(leads_days.select("broker", "date", "clientes"), ["broker", "date"], "left")
         .join(buyer_days.select("broker", "date", "cierres_ibuyer"), ["broker", "date"], "left")
         .join(agency_days.select("broker", "date", "cierres_inmo"), ["broker", "date"], "left"))
    buyer_n = F.coalesce(F.col("cierres_ibuyer"), F.lit(0)).cast("long")
    agency_n = F.coalesce(F.col("cierres_inmo"), F.lit(0)).cast("long")
    return f.select(
        "broker", F.col("correo_comercial").alias("comercial"), "date",
        F.coalesce("logueos", F.lit(0)).cast("long").alias("logueos"),
        F.coalesce("clientes", F.lit(0)).cast("long").alias("clientes"),
        F.coalesce("visitas", F.lit(0)).cast("long").alias("visitas"),
        F.coalesce("ofertas", F.lit(0)).cast("long").alias("ofertas"),
        (buyer_n + agency_n).alias("cierres"), buyer_n.alias("cierres_buyer"), agency_n.alias("cieres_inmo"))


# --- benchmarks and scores -----------------------------------------------------------------

def team_averages(funnel_rows: DataFrame) -> DataFrame:
    """Mean logins and mean closings per rep and day; a NULL rep forms its own group."""
    return funnel_rows.groupBy("comercial", "date").agg(
        (F.sum("logueos").cast("double") / F.count(F.lit(1))).alias("promedio_logs"),
        (F.sum("cierres").cast("double") / F.count(F.lit(1))).alias("promedio_cierres_comercial"))


def _ratios(names: list[str]) -> list[Column]:
    leads_visits, offers_visits, closings_offers = names
    return [ratio(F.sum("clientes"), F.sum("visitas")).alias(leads_visits),
            ratio(F.sum("ofertas"), F.sum("visitas")).alias(offers_visits),
            ratio(F.sum("cierres"), F.sum("ofertas")).alias(closings_offers)]


def broker_conversion(funnel_rows: DataFrame) -> DataFrame:
    """Leads per visit, offers per visit and closings per offer per broker and day."""
    return funnel_rows.groupBy("broker", "date").agg(*_ratios(BROKER_RATIOS))


def team_conversion(funnel_rows: DataFrame) -> DataFrame:
    """The same three ratios per rep and day (the first is leads per visit despite its name)."""
    return funnel_rows.groupBy("comercial", "date").agg(*_ratios(TEAM_RATIOS))


def team_figures(funnel_rows: DataFrame) -> DataFrame:
    """Team means and ratios per rep and day in one aggregation (same keys, one shuffle)."""
    return funnel_rows.groupBy("comercial", "date").agg(
        *_ratios(TEAM_RATIOS),
        (F.sum("logueos").cast("double") / F.count(F.lit(1))).alias("promedio_logs"),
        (F.sum("cierres").cast("double") / F.count(F.lit(1))).alias("promedio_cierres_comercial"))


def with_broker_ratios(funnel_rows: DataFrame) -> DataFrame:
    """Adds the broker ratios to every funnel row with a window over (broker, day): the rows of
    one broker-day (one per rep, times any fan-out) are few, so the window needs no join back.
    Right after :func:`daily_funnel`, which joins on the same columns, it needs no shuffle either."""
    day = Window.partitionBy("broker", "date")
    sums = {c: F.sum(c).over(day) for c in ("clientes", "visitas", "ofertas", "cierres")}
    return funnel_rows.select(
        "*", ratio(sums["clientes"], sums["visitas"]).alias(BROKER_RATIOS[0]),
        ratio(sums["ofertas"], sums["visitas"]).alias(BROKER_RATIOS[1]),
        ratio(sums["cierres"], sums["ofertas"]).alias(BROKER_RATIOS[2]))


def weighted_benchmarks(funnel_rows: DataFrame, settings: ReportSettings = DEFAULTS) -> DataFrame:
    """Each funnel row with its broker ratios, team means and ratios, and weighted benchmarks.

    ``funnel_rows`` come with their broker ratios (:func:`with_broker_ratios`); team figures are aggregated
    per rep and day and joined back (small, so broadcast at run time when measured small). A NULL rep never
    matches its team (plain equality), so its team columns are NULL.
    """
    w = funnel_rows.join(team_figures(funnel_rows), ["comercial", "date"], "left")
    return w.select(
        *FUNNEL_COLUMNS, *BROKER_RATIOS, *TEAM_RATIOS, *TEAM_MEANS,
        (F.col("promedio_logs") * settings.weight_logins).alias("P_promedio_logs"),
        (F.col("cvr_visitas_clientes_comercial") * settings.weight_leads).alias("P_cvr_visitas_clientes_comercial"),
        (F.col("cvr_ofertas_visitas_comercial") * settings.weight_offers).alias("P_cvr_ofertas_visitas_comercial"),
        (F.col("cvr_cierres_ofertas_comercial") * settings.weight_closings).alias("P_cvr_cierres_ofertas_comercial"))


def individual_score(weighted: list[Column]) -> Column:
    """Broker ratios divided by the weighted team ratios, summed; a term is 0 when its divisor is 0 or
    NULL. Never NULL."""
    terms = [F.coalesce(F.try_divide(F.col(b), p), F.lit(0.0)) for b, p in zip(BROKER_RATIOS, weighted)]
    return terms[0] + terms[1] + terms[2]


def broker_score(benchmarks: DataFrame) -> DataFrame:
    """Adds ``puntaje_individual`` (see :func:`individual_score`)."""
    return benchmarks.withColumn("puntaje_individual", individual_score([F.col(p) for p in WEIGHTED[1:]]))


def team_best_score(scored: DataFrame) -> DataFrame:
    """Team score per rep: the best individual score of any of its rows on any day."""
    return scored.groupBy("comercial").agg(F.max("puntaje_individual").alias("puntaje_grupal"))


def performance_tier(closings: Column, team_mean: Column, settings: ReportSettings = DEFAULTS) -> Column:
    """Tier by closings against the team mean; overlapping ranges resolve to the first match
    and a NULL mean gives NULL."""
    (amateur, advanced, master, senior), (a, b, c) = settings.tiers, settings.tier_limits
    return (F.when(closings < team_mean * a, amateur)
            .when(closings.between(team_mean * a, team_mean * b), advanced)
            .when(closings.between(team_mean * b, team_mean * c), master)
            .when(closings > team_mean * c, senior))


def funnel_diagnosis(settings: ReportSettings = DEFAULTS) -> Column:
    """Names the first funnel stage strictly below ``weak_share`` of the unweighted team value."""
    s = F.lit(settings.weak_share)
    return (F.when(F.col("logueos") < F.col("promedio_logs") * s, settings.low_logins)
            .when(F.col("cvr_clientes_visitas_broker") < F.col("cvr_visitas_clientes_comercial") * s, settings.low_leads)
            .when(F.col("cvr_ofertas_visitas_broker") < F.col("cvr_ofertas_visitas_comercial") * s, settings.low_offers)
            .when(F.col("cvr_cierres_ofertas_broker") < F.col("cvr_cierres_ofertas_comercial") * s, settings.low_closings)
            .otherwise(settings.healthy))


def scored_rows(funnel_rows: DataFrame, settings: ReportSettings = DEFAULTS) -> DataFrame:
    """Weighted benchmarks plus individual score, tier and diagnosis (no team score yet)."""
    tier = performance_tier(F.col("cierres"), F.col("promedio_cierres_comercial"), settings)
    return (broker_score(weighted_benchmarks(funnel_rows, settings))
            .withColumn("categoria", tier).withColumn("tipo_error", funnel_diagnosis(settings)))


def scorecard_core(directory: DataFrame, funnel_rows: DataFrame, settings: ReportSettings = DEFAULTS) -> DataFrame:
    """Scored rows with the team score and the broker id recovered by e-mail (columns 1-27).

    Every directory row whose e-mail equals the row's broker is attached (shared e-mails
    multiply rows); none gives a NULL id, so a padded activity e-mail gets no id.
    """
    return attach_team_and_ids(scored_rows(funnel_rows, settings), directory)


def attach_team_and_ids(scored: DataFrame, directory: DataFrame) -> DataFrame:
    """Adds the team score (best individual score of the rep over all days, aggregated and joined
    back: reps are few) and the broker ids sharing the row's e-mail. ``scored`` is read twice, so
    callers with large inputs pass it materialised."""
    ids = directory.where(F.col("b_mail").isNotNull()).select("broker_id", F.col("b_mail").alias("broker"))
    return (scored.join(team_best_score(scored), "comercial", "left")
            .join(ids, "broker", "left")
            .select(*CORE_COLUMNS))
