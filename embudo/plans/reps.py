"""Which sales rep managed which broker when, and whether closings were credited to that rep."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from embudo.functions import normalise_mail
from embudo.operators.timeline import as_of, periods


def mail_or_null(col: Column) -> Column:
    """Normalised e-mail; an empty one counts as NULL."""
    return F.nullif(normalise_mail(col), F.lit(""))


def assignment_history(activity: DataFrame) -> DataFrame:
    """Per broker the periods in which one rep managed it, from the rep noted in its activity.

    Rows without a broker or rep say nothing and are skipped. A period begins where the rep differs
    from the one before and ends where the next begins.
    """
    noted = (activity.where(F.col("broker_id").isNotNull() & F.col("date").isNotNull())
             .select("broker_id", "date", mail_or_null(F.col("b_commercial")).alias("comercial"))
             .where(F.col("comercial").isNotNull()))
    return periods(noted, "broker_id", "date", "comercial")


def signed_closings(buyer: DataFrame, agency: DataFrame) -> DataFrame:
    """(source, broker, agreed_at, recorded_rep) of every closing with an agreement date, repeats kept."""
    def side(table: DataFrame, source: str, broker: str, agreed: str, rep: str) -> DataFrame:
        return table.where(F.col(agreed).isNotNull()).select(
            F.lit(source).alias("source"), mail_or_null(F.col(broker)).alias("broker"),
            F.col(agreed).alias("agreed_at"), mail_or_null(F.col(rep)).alias("recorded_rep"))

    return side(buyer, "buyer", "c_broker", "c_fecha_promesa", "c_comercial").unionByName(
        side(agency, "agency", "correo_broker", "fecha_promesa_compra_venta", "comercial"))


def closing_attribution(buyer: DataFrame, agency: DataFrame, activity: DataFrame) -> DataFrame:
    """Each closing with the rep who managed the broker when the agreement was signed.

    That rep is the one of the broker's latest activity at or before the agreement. The verdict is
    ``match``, ``other rep``, or ``unknown`` where either rep is missing.
    """
    managed = (activity.where(F.col("date").isNotNull())
               .select(mail_or_null(F.col("b_mail")).alias("broker"), F.col("date").alias("agreed_at"),
                       mail_or_null(F.col("b_commercial")).alias("managing_rep"))
               .where(F.col("broker").isNotNull() & F.col("managing_rep").isNotNull()))
    found = as_of(signed_closings(buyer, agency), "broker", "agreed_at", managed, "managing_rep")
    same = F.col("recorded_rep") == F.col("managing_rep")
    return found.withColumn("verdict", F.when(same, "match").when(~same, "other rep").otherwise("unknown"))


# The same results stated in SQL, with each row compared to all others of its broker.
REP_ASSIGNMENT_HISTORY_SQL = r"""
WITH noted AS (
  SELECT broker_id, date, min(lower(regexp_replace(b_commercial, '^[\s\x{A0}]+|[\s\x{A0}]+$', '', 'g'))) AS comercial
  FROM broker_activity
  WHERE broker_id IS NOT NULL AND regexp_replace(b_commercial, '^[\s\x{A0}]+|[\s\x{A0}]+$', '', 'g') <> ''
  GROUP BY ALL),
starts AS (
  SELECT * FROM (SELECT *, lag(comercial) OVER (PARTITION BY broker_id ORDER BY date) AS earlier FROM noted)
  WHERE earlier IS DISTINCT FROM comercial)
SELECT broker_id, CAST(row_number() OVER broker AS INTEGER) AS period, comercial, date AS valid_from,
       lead(date) OVER broker AS valid_to
FROM starts WINDOW broker AS (PARTITION BY broker_id ORDER BY date)"""

CLOSING_ATTRIBUTION_SQL = r"""
WITH closings AS (
  SELECT 'buyer' AS source, c_broker AS b, c_fecha_promesa AS agreed_at, c_comercial AS r FROM buyer_closings
  UNION ALL SELECT 'agency', correo_broker, fecha_promesa_compra_venta, comercial FROM agency_closings),
clean AS (
  SELECT row_number() OVER () AS n, source, agreed_at,
         nullif(lower(regexp_replace(b, '^[\s\x{A0}]+|[\s\x{A0}]+$', '', 'g')), '') AS broker,
         nullif(lower(regexp_replace(r, '^[\s\x{A0}]+|[\s\x{A0}]+$', '', 'g')), '') AS recorded_rep
  FROM closings WHERE agreed_at IS NOT NULL),
managed AS (
  SELECT lower(regexp_replace(b_mail, '^[\s\x{A0}]+|[\s\x{A0}]+$', '', 'g')) AS broker, date,
         nullif(lower(regexp_replace(b_commercial, '^[\s\x{A0}]+|[\s\x{A0}]+$', '', 'g')), '') AS rep
  FROM broker_activity),
latest AS (
  SELECT c.n, arg_min(m.rep, (-epoch_us(m.date), m.rep)) AS managing_rep
  FROM clean c JOIN managed m ON m.broker = c.broker AND m.date <= c.agreed_at AND m.rep IS NOT NULL GROUP BY c.n)
SELECT source, broker, agreed_at, recorded_rep, managing_rep,
       CASE WHEN recorded_rep = managing_rep THEN 'match' WHEN recorded_rep <> managing_rep THEN 'other rep'
            ELSE 'unknown' END AS verdict
FROM clean LEFT JOIN latest USING (n)"""
