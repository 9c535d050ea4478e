"""Management and operations insights: top brokers, approximate counts, regression of the
funnel, a failure classifier for task attempts and broker identity clusters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from embudo.functions import month_diff, normalise_mail, recent_ts
from embudo.operators.graph import connected_components
from embudo.operators.timeline import running_totals
from embudo.session import materialise

FUNNEL_TERMS = ["logueos", "clientes", "visitas", "ofertas"]


def top_active_brokers(activity: DataFrame, as_of: dt.date, k: int = 10) -> DataFrame:
    """The ``k`` brokers with the most recent activity rows (ties: smaller id), ranked from 1.
    Counting aggregates partially on the map side and the top-k is a distributed
    take-ordered, so only ``k`` rows ever reach one task."""
    counts = (activity.where(F.col("broker_id").isNotNull() & recent_ts(F.col("date"), as_of))
              .groupBy("broker_id").agg(F.count(F.lit(1)).alias("rows")))
    top = counts.orderBy(F.col("rows").desc(), F.col("broker_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("rows").desc(), F.col("broker_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "broker_id", "rows")


def approx_distinct_clients_per_rep(leads: DataFrame, directory: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct clients per rep and month of lead creation.

    Each lead takes the rep of its broker and goes into one HyperLogLog++ sketch per (rep, month), built
    before the shuffle and merged after it. Repeated clients leave a sketch as it is, so the status history
    of a lead needs no removing first. ``rsd`` = 0.01 keeps the relative error near 1%.
    """
    clients = (leads.where(F.col("created_at").isNotNull())
               .select("broker_id", F.trunc(F.to_date("created_at"), "month").alias("month"), "nid"))
    reps = directory.select("broker_id", "correo_comercial")
    return (clients.join(reps, "broker_id", "left")
            .groupBy("correo_comercial", "month")
            .agg(F.approx_count_distinct("nid", rsd).alias("approx_clients")))


def broker_retention(activity: DataFrame) -> DataFrame:
    """Per cohort, the brokers who were first active in the same month, and month since: how many of them were active.
    Months up to the latest one of any broker are listed, also those without activity."""
    months = (activity.where(F.col("broker_id").isNotNull() & F.col("date").isNotNull())
              .select("broker_id", F.trunc("date", "month").alias("month")).distinct())
    cohort = F.min("month").over(Window.partitionBy("broker_id"))
    active = materialise(months.withColumn("cohort", cohort).groupBy("cohort", "month").agg(F.count("*").alias("active")))
    last = active.agg(F.max("month")).first()[0]
    # everyone is active in the first month of their cohort
    spine = active.where(F.col("month") == F.col("cohort")).select(
        "cohort", F.col("active").alias("brokers"),
        F.explode(F.sequence("cohort", F.coalesce(F.lit(last).cast("date"), F.col("cohort")), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    since = month_diff(F.col("month"), F.col("cohort")).cast("int")
    return spine.join(active, ["cohort", "month"], "left").select(
        "cohort", since.alias("months_since"), "brokers", F.coalesce("active", F.lit(0)).alias("active"),
        (F.coalesce("active", F.lit(0)) / F.col("brokers")).alias("share"))


def closings_regression(funnel_rows: DataFrame) -> DataFrame:
    """Least-squares fit of closings on logins, leads, visits and offers over all funnel rows.

    Uses Spark ML's normal-equation solver: the Gram matrix is aggregated on the executors and
    the 5x5 system solved on the driver, with no regularisation. Returns one row per term plus
    ``r2``, the coefficient of determination.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    data = VectorAssembler(inputCols=FUNNEL_TERMS, outputCol="features").transform(
        funnel_rows.select(*[F.col(c).cast("double") for c in FUNNEL_TERMS], F.col("cierres").cast("double")))
    model = LinearRegression(featuresCol="features", labelCol="cierres", solver="normal", regParam=0.0,
                             elasticNetParam=0.0, standardization=False, fitIntercept=True).fit(data)
    values = [("intercept", float(model.intercept))]
    values += [(term, float(c)) for term, c in zip(FUNNEL_TERMS, model.coefficients.toArray())]
    values += [("r2", float(model.summary.r2))]
    return funnel_rows.sparkSession.createDataFrame(values, "term string, value double")


def attempt_features(attempts: DataFrame, tasks: DataFrame) -> DataFrame:
    """Started attempts, their label (1 when not SUCCESS, NULL without a final state) and features: job, task,
    operator, hour of start, attempt number, and number and failure rate of the task's attempts that had ended
    before this one started. Attempts still running then don't count, since nobody knew their outcome."""
    failed = F.col("state") != "SUCCESS"
    columns = ["dag_id", "run_id", "task_id", "attempt", "operator", "state"]
    starts = attempts.where(F.col("start_ts").isNotNull()).select(*columns, F.col("start_ts").alias("at"), F.lit(0).alias("ended"))
    ends = (attempts.where((F.col("end_ts") >= F.col("start_ts")) & F.col("state").isNotNull())
            .select(*columns, F.col("end_ts").alias("at"), F.lit(1).alias("ended")))
    # starts come before ends of the same instant, so that no attempt counts itself
    known = running_totals(starts.unionByName(ends), ["dag_id", "task_id"], "at",
                           {"past_attempts": F.col("ended"), "past_failures": F.when(failed, F.col("ended")).otherwise(0)},
                           ties=["ended", "run_id", "attempt"]).where("ended = 0")
    retries = tasks.groupBy("dag_id", "task_id").agg(F.max("retries").alias("retries"))
    return known.join(retries, ["dag_id", "task_id"], "left").select(
        "dag_id", "run_id", "task_id", "attempt", F.coalesce("operator", F.lit("unknown")).alias("operator"),
        F.hour("at").cast("double").alias("hour"), F.col("attempt").cast("double").alias("attempt_no"),
        F.least(F.coalesce("retries", F.lit(0)), F.lit(1)).cast("double").alias("retries"),
        F.coalesce(F.try_divide("past_failures", "past_attempts"), F.lit(0.0)).alias("past_fail_rate"),
        F.col("past_attempts").cast("double").alias("past_attempts"),
        failed.cast("double").alias("label"))


def attempt_failure_classifier(attempts: DataFrame, tasks: DataFrame, test_share: int = 5) -> DataFrame:
    """Logistic regression predicting whether an attempt fails, trained on runs whose hashed run
    id falls outside the held-out fifth and scored on every attempt. Returns keys, split,
    label, predicted class and failure probability."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    data = materialise(attempt_features(attempts, tasks).withColumn(
        "split", F.when(F.pmod(F.xxhash64("dag_id", "run_id"), F.lit(test_share)) == 0, "test").otherwise("train")))
    cats = ["dag_id", "task_id", "operator"]
    stages = [StringIndexer(inputCols=cats, outputCols=[f"{c}_ix" for c in cats], handleInvalid="keep"),
              OneHotEncoder(inputCols=[f"{c}_ix" for c in cats], outputCols=[f"{c}_oh" for c in cats],
                            handleInvalid="keep"),
              VectorAssembler(inputCols=[f"{c}_oh" for c in cats] + ["hour", "attempt_no", "retries", "past_fail_rate",
                                                                       "past_attempts"], outputCol="features"),
              LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", regParam=0.01, maxIter=100)]
    train = data.where((F.col("split") == "train") & F.col("label").isNotNull())
    # failures are rare, so both classes get the same total weight
    share = train.agg(F.avg("label")).first()[0] or 0.5
    weight = F.when(F.col("label") == 1, 0.5 / share).otherwise(0.5 / (1 - share) if share < 1 else 0.5)
    model = Pipeline(stages=stages).fit(train.withColumn("weight", weight))
    scored = model.transform(data)
    return scored.select("dag_id", "run_id", "task_id", "attempt", "split", F.col("label").cast("int").alias("label"),
                         F.col("prediction").cast("int").alias("prediction"),
                         vector_to_array("probability")[1].alias("p_fail"))


def broker_identity_clusters(activity: DataFrame) -> DataFrame:
    """Broker ids linked, transitively, through any shared normalised e-mail in activity history.
    ``cluster_id`` is the smallest id of the component, with its number of ids and e-mails."""
    mail = normalise_mail(F.col("b_mail"))
    ids = activity.where(F.col("broker_id").isNotNull()).select("broker_id").distinct()
    pairs = (activity.where(F.col("broker_id").isNotNull())
             .select("broker_id", mail.alias("mail")).where(F.col("mail").isNotNull() & (F.col("mail") != ""))
             .distinct())
    labels = connected_components(pairs, "broker_id", "mail")
    clusters = (ids.join(labels, "broker_id", "left")
                .select("broker_id", F.coalesce("label", "broker_id").alias("cluster_id")))
    sizes = clusters.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("n_ids"))
    mails = pairs.join(clusters, "broker_id").groupBy("cluster_id").agg(F.count_distinct("mail").alias("n_mails"))
    return (clusters.join(sizes, "cluster_id").join(mails, "cluster_id", "left")
            .select("broker_id", "cluster_id", "n_ids", F.coalesce("n_mails", F.lit(0)).alias("n_mails")))


# The retention table stated in SQL.
BROKER_RETENTION_SQL = """
WITH months AS (SELECT DISTINCT broker_id, date_trunc('month', date) AS month FROM broker_activity WHERE broker_id IS NOT NULL),
cohorts AS (SELECT broker_id, min(month) AS cohort FROM months GROUP BY 1),
spine AS (SELECT cohort, count(*) AS brokers, unnest(generate_series(cohort, (SELECT max(month) FROM months), INTERVAL 1 MONTH)) AS month
          FROM cohorts GROUP BY cohort)
SELECT CAST(cohort AS DATE) AS cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since, brokers,
       count(broker_id) AS active, count(broker_id) / brokers AS share
FROM spine LEFT JOIN (months JOIN cohorts USING (broker_id)) AS m USING (cohort, month)
GROUP BY cohort, month, brokers"""
