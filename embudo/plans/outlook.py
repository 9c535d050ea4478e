"""Which brokers are likely to bring in no offer over the next weeks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from embudo.plans.scorecard import LOGIN, OFFER, VISIT_BOOKED
from embudo.session import materialise

#: Days that the outlook covers, and how many earlier stretches of that length the model learns from.
AHEAD, PAST = 28, 3
FEATURES = ["actions", "recent_actions", "offers", "visits", "logins"]


def _known_at(day: Column, horizon: Column, loaded: Column) -> Column:
    """What was known of a broker at the start of ``day``, and whether an offer came in by ``horizon``.
    ``loaded`` tells which rows may count for that answer."""
    known, kind, date = F.col("loaded_at") < day, F.col("type"), F.col("date")
    recent = known & (date >= F.date_sub(day, AHEAD).cast("timestamp_ntz"))
    count = lambda rows: F.count_if(rows).cast("double")
    return F.struct(
        day.cast("date").alias("day"), count(known).alias("actions"), count(recent).alias("recent_actions"),
        count(known & (kind == OFFER)).alias("offers"),
        count(known & (kind == VISIT_BOOKED)).alias("visits"), count(known & (kind == LOGIN)).alias("logins"),
        (F.count_if((kind == OFFER) & (date >= day) & (date < horizon) & loaded) == 0).alias("no_offer"))


def offer_outlook(activity: DataFrame, cutoff: dt.date) -> DataFrame:
    """(broker_id, no_offer, risk) per broker known before ``cutoff``, the highest risk first.

    ``no_offer`` tells what happened in the 28 days from ``cutoff`` on, ``risk`` what a logistic regression expected.
    The model looks back from ``cutoff`` only: it learns from what was known at three earlier days, 28 days apart, and
    from the offers that followed and were loaded before ``cutoff``. Everything is counted in one pass, combined before the
    shuffle. Without any earlier broker to learn from, every risk is one half.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    midnight = lambda day: F.lit(day).cast("timestamp_ntz")
    days = [cutoff - dt.timedelta(days=AHEAD * n) for n in range(PAST + 1)]
    views = [_known_at(midnight(day), midnight(day + dt.timedelta(days=AHEAD)),
                       F.lit(True) if day == cutoff else F.col("loaded_at") < midnight(cutoff)) for day in days]
    brokers = (activity.where(F.col("broker_id").isNotNull()).groupBy("broker_id").agg(F.array(*views).alias("views"))
               .select("broker_id", F.inline("views")).where("actions > 0"))
    brokers = materialise(brokers.select("broker_id", "day", "no_offer", F.col("no_offer").cast("double").alias("label"),
                                         *[F.log1p(c).alias(c) for c in FEATURES]))
    # history grows from day to day, so brokers are compared with the average one of their day
    average = brokers.groupBy("day").agg(*[F.avg(c).alias(f"average_{c}") for c in FEATURES])
    data = brokers.join(average, "day").select(
        "broker_id", "day", "no_offer", "label", *[(F.col(c) - F.col(f"average_{c}")).alias(c) for c in FEATURES])
    past, now = data.where(F.col("day") < F.lit(cutoff)), data.where(F.col("day") == F.lit(cutoff))
    if past.isEmpty():
        return now.select("broker_id", "no_offer", F.lit(0.5).alias("risk"))
    model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"),
                             LogisticRegression(labelCol="label", regParam=0.01, maxIter=50)]).fit(past)
    return (model.transform(now).select("broker_id", "no_offer", vector_to_array("probability")[1].alias("risk"))
            .orderBy(F.col("risk").desc(), "broker_id"))
