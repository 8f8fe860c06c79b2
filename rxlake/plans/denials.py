"""What becomes of rejected claims: how many are paid later, how soon, and what stays open."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxlake.functions.numbers import ratio
from rxlake.plans.claims import stage
from rxlake.tables import Tables


def denial_recovery(staged: DataFrame) -> DataFrame:
    """Per hospital: claims that were ever rejected, and what came of them.

    A claim's versions follow one another by date, then load sequence.  It is recovered if its last
    version is paid; the days run from its first rejection to the payment after its last one.  Value
    and hospital are those of the last version.
    """
    order = F.struct("claim_date", "record_id")
    rejected, paid = F.col("payment_status") == "REJECTED", F.col("payment_status") == "PAID"
    last_rejection = F.max(F.when(rejected, order)).over(Window.partitionBy("claim_id"))
    claims = (staged.withColumn("last_rejection", last_rejection).where("last_rejection is not null").groupBy("claim_id").agg(
        F.max_by(F.struct("hospital_id", "payment_status", (F.col("quantity") * F.col("price")).alias("value")), order).alias("last"),
        F.min(F.when(rejected, F.col("claim_date"))).alias("denied_on"),
        F.min(F.when(paid & (order > F.col("last_rejection")), F.col("claim_date"))).alias("paid_on")))
    recovered = F.coalesce(F.col("last.payment_status") == "PAID", F.lit(False))
    return (claims.groupBy("last.hospital_id").agg(
        F.count("*").alias("denied_claims"), F.count_if(recovered).alias("recovered_claims"),
        F.sum(F.when(recovered, F.col("last.value"))).alias("recovered_value"),
        F.sum(F.when(~recovered, F.col("last.value"))).alias("open_value"),
        F.avg(F.when(recovered, F.datediff("paid_on", "denied_on"))).alias("avg_days_to_payment"))
        .select("hospital_id", "denied_claims", "recovered_claims",
                ratio("recovered_claims", "denied_claims").alias("recovery_rate"),
                "recovered_value", "open_value", "avg_days_to_payment"))


def claims_denial_recovery(spark: SparkSession, folder: str) -> DataFrame:
    return denial_recovery(stage(Tables(spark, folder).claims_bronze))


DENIAL_RECOVERY_SQL = """
WITH versions AS (
  SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY claim_date, record_id) AS nth,
         count(*) OVER (PARTITION BY claim_id) AS total
  FROM claims_bronze WHERE claim_date IS NOT NULL AND quantity IS NOT NULL),
denied AS (
  SELECT claim_id, max(nth) AS last_denied, min(claim_date) AS denied_on FROM versions
  WHERE payment_status = 'REJECTED' GROUP BY claim_id),
outcome AS (
  SELECT v.hospital_id, v.quantity * v.price AS value, coalesce(v.payment_status = 'PAID', false) AS recovered,
         (SELECT min(p.claim_date) FROM versions p
          WHERE p.claim_id = v.claim_id AND p.payment_status = 'PAID' AND p.nth > d.last_denied) - d.denied_on AS days
  FROM versions v JOIN denied d ON d.claim_id = v.claim_id WHERE v.nth = v.total)
SELECT hospital_id, count(*) AS denied_claims, count(*) FILTER (recovered) AS recovered_claims,
       count(*) FILTER (recovered) / count(*)::DOUBLE AS recovery_rate,
       sum(value) FILTER (recovered)::BIGINT AS recovered_value, sum(value) FILTER (NOT recovered)::BIGINT AS open_value,
       avg(days) FILTER (recovered) AS avg_days_to_payment
FROM outcome GROUP BY hospital_id"""
