"""The star schema behind the therapy dashboards: four dimensions and a claims fact table.

Every dimension has an unknown member, to which the fact table sends values that are missing or
in no master.  So joining all dimensions neither drops nor repeats a claim.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxlake.plans.therapy import clean_claims
from rxlake.sources.layers import LayerStore
from rxlake.tables import Tables

UNKNOWN = -1


class BrokenKeyError(ValueError):
    """A key of the fact table is missing from its dimension, or stands there more than once."""


def date_number(date: str) -> Column:
    """A date as the number yyyymmdd; null is the unknown member."""
    return F.coalesce(F.year(date) * 10000 + F.month(date) * 100 + F.day(date), F.lit(UNKNOWN))


def _with_unknown(dimension: DataFrame, key: str) -> DataFrame:
    member = dimension.sparkSession.range(1).select(*[
        F.lit(UNKNOWN if f.name == key else None).cast(f.dataType).alias(f.name) for f in dimension.schema])
    return dimension.unionByName(member)


def date_dimension(claims: DataFrame) -> DataFrame:
    """Every day from the first to the last fill."""
    days = claims.agg(F.min("fill_date").alias("low"), F.max("fill_date").alias("high")).where("low is not null")
    day = days.select(F.explode(F.sequence("low", "high")).alias("date"))
    return _with_unknown(day.select(
        date_number("date").alias("date_key"), "date", F.year("date").alias("year"), F.quarter("date").alias("quarter"),
        F.month("date").alias("month"), F.day("date").alias("day")), "date_key")


def drug_dimension(drug_master: DataFrame) -> DataFrame:
    return _with_unknown(drug_master.select(F.col("drug_id").alias("drug_key"), "drug_name", "brand_name", "ndc_code"), "drug_key")


def provider_dimension(providers: DataFrame, geography: DataFrame) -> DataFrame:
    """Providers with their specialty, and state and region as the geography master has them."""
    places = geography.select("provider_id", "state", "region")
    return _with_unknown(providers.select("provider_id", "provider_name", "specialty").join(places, "provider_id", "left")
                         .withColumnRenamed("provider_id", "provider_key"), "provider_key")


def payer_dimension(payers: DataFrame) -> DataFrame:
    return _with_unknown(payers.select(F.col("payer_id").alias("payer_key"), "payer_name", "payer_type"), "payer_key")


def claims_fact(claims: DataFrame, drug_master: DataFrame, providers: DataFrame, payers: DataFrame) -> DataFrame:
    """One row per claim with the keys of its dimensions.

    A package code listed under several drugs leads to the smallest drug_id.
    """
    codes = drug_master.where("ndc_code is not null").groupBy(F.col("ndc_code").alias("drug_ndc")).agg(
        F.min("drug_id").alias("drug_key"))
    known = [(codes, "drug_ndc"), (providers.select("provider_id", F.col("provider_id").alias("provider_key")), "provider_id"),
             (payers.select("payer_id", F.col("payer_id").alias("payer_key")), "payer_id")]
    for master, key in known:
        claims = claims.join(master, key, "left")
    return claims.select("claim_id", "patient_id", date_number("fill_date").alias("date_key"),
                         *[F.coalesce(key, F.lit(UNKNOWN).cast("long")).alias(key) for key in ("drug_key", "provider_key", "payer_key")],
                         "days_supply", "quantity", "cost")


def check_keys(fact: DataFrame, dimension: DataFrame, key: str) -> None:
    """Raise unless every ``key`` of the fact table stands exactly once in its dimension."""
    members = dimension.groupBy(key).agg(F.count("*").alias("members"))
    wrong = fact.select(key).distinct().join(members, key, "left").where("members is null or members > 1")
    some = [r[0] for r in wrong.limit(5).collect()]  # for the message only
    if some:
        raise BrokenKeyError(f"{key} not exactly once in its dimension, such as {some}")


def rx_star_schema_build(spark: SparkSession, folder: str) -> DataFrame:
    """Save the dimensions and the fact table, check the keys, and return the fact table."""
    t, store = Tables(spark, folder), LayerStore(spark, run_name="star-schema")
    claims = clean_claims(t.rx_claims_raw)
    dimensions = {
        "date_key": store.save(date_dimension(claims), "star", "dim_date"),
        "drug_key": store.save(drug_dimension(t.drug_master), "star", "dim_drug"),
        "provider_key": store.save(provider_dimension(t.provider_master, t.geography_master), "star", "dim_provider"),
        "payer_key": store.save(payer_dimension(t.payer_master), "star", "dim_payer")}
    fact = store.save(claims_fact(claims, t.drug_master, t.provider_master, t.payer_master), "star", "fact_claims")
    for key, dimension in dimensions.items():
        check_keys(fact, dimension, key)
    return fact


CLAIMS_STAR_SQL = """
SELECT claim_id, patient_id, coalesce(strftime(fill_date, '%Y%m%d')::INTEGER, -1) AS date_key,
       coalesce((SELECT min(drug_id) FROM drug_master WHERE ndc_code = drug_ndc), -1) AS drug_key,
       CASE WHEN provider_id IN (SELECT provider_id FROM provider_master) THEN provider_id ELSE -1 END AS provider_key,
       CASE WHEN payer_id IN (SELECT payer_id FROM payer_master) THEN payer_id ELSE -1 END AS payer_key,
       days_supply, quantity, cost
FROM rx_claims_raw WHERE patient_id IS NOT NULL AND provider_id IS NOT NULL AND drug_ndc IS NOT NULL AND quantity > 0"""
