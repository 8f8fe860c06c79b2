"""Opinion leaders: prescribers scored by their place in the network of shared patients.

A provider passes its influence on to those it shares patients with, by the number of shared
patients, and everyone starts with an equal part.  Linking all providers of every patient in pairs
would multiply the data, so sums take the way over the patients: each patient adds up its
providers, and each provider adds up its patients without its own part.

The scores solve one linear equation per provider.  Weighed by their links the equations are
symmetric, so conjugate gradients need about 20 rounds where passing influence on step by step
takes some 70.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxlake.plans.therapy import clean_claims
from rxlake.session import new_run_folder
from rxlake.tables import Tables

#: Part of its influence that a provider passes on.
PASSED_ON = 0.85
#: Largest error of a score, as a part of it.
PRECISION = 1e-6


def _saved(df: DataFrame, name: str) -> DataFrame:
    path = new_run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def provider_influence(claims: DataFrame, passed_on: float = PASSED_ON, precision: float = PRECISION) -> DataFrame:
    """``provider_id, patients, shared_patients, influence`` of all providers who share a patient.

    ``claims``: rows with ``patient_id`` and ``provider_id``; repeats change nothing.  Influences add
    up to 1.
    """
    met = claims.select("patient_id", "provider_id").distinct()
    others = F.count("*").over(Window.partitionBy("patient_id")) - 1  # of distinct rows, one per provider
    visits = _saved(met.withColumn("others", others), "provider-patients")
    providers = (visits.groupBy("provider_id").agg(
        F.count("*").alias("patients"), F.count_if(F.col("others") > 0).alias("shared_patients"),
        F.sum("others").cast("double").alias("weight")).where("weight > 0"))
    providers = _saved(providers, "linked-providers")
    number = providers.count()
    part = (1 - passed_on) / max(number, 1)
    shared = visits.where("others > 0").select("patient_id", "provider_id")
    # x: influence by weight so far, rest: what the equations still lack, way: direction of the next step
    state = providers.select("*", F.lit(0.0).alias("x"), F.lit(part).alias("rest"), (F.lit(part) / F.col("weight")).alias("way"))
    while number:
        totals = shared.join(state.select("provider_id", "way"), "provider_id").groupBy("patient_id").agg(F.sum("way").alias("total"))
        received = shared.join(totals, "patient_id").groupBy("provider_id").agg(F.sum("total").alias("total"))
        given = F.col("total") - F.col("shared_patients") * F.col("way")
        state = _saved(state.join(received, "provider_id").withColumn("change", F.col("weight") * F.col("way") - passed_on * given)
                       .drop("total"), "influence")
        now = state.agg(F.sum(F.col("rest") ** 2 / F.col("weight")).alias("lack"),
                        F.sum(F.col("way") * F.col("change")).alias("slope"),
                        F.max(F.abs("rest")).alias("largest")).first()
        if now.largest <= precision * part:
            break
        step = now.lack / now.slope
        rest = F.col("rest") - step * F.col("change")
        left = state.agg(F.sum(rest ** 2 / F.col("weight"))).first()[0]
        state = state.select("provider_id", "patients", "shared_patients", "weight", (F.col("x") + step * F.col("way")).alias("x"),
                             rest.alias("rest"), (rest / F.col("weight") + left / now.lack * F.col("way")).alias("way"))
    return state.select("provider_id", "patients", "shared_patients", (F.col("x") * F.col("weight")).alias("influence"))


def rx_provider_influence(spark: SparkSession, folder: str) -> DataFrame:
    return provider_influence(clean_claims(Tables(spark, folder).rx_claims_raw))
