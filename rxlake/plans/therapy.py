"""Patient therapy: clean claims, name drugs, mark new starts, and compute adherence,
persistence, switching and the monthly and weekly KPI tables.

The claim-level fact table marks new starts in one window per patient and drug.  Patient-level
values (first claim, supply over span, first competitor fill) come from one grouped aggregate
per patient and drug, partially aggregated before its shuffle.  The KPI tables never join
detail claims: claims are reduced to one row per group and patient first, and those rows meet
the per-pair values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxlake.functions.dates import month_start, sunday_week
from rxlake.functions.numbers import ratio
from rxlake.operators.joins import attach_null_safe
from rxlake.sources.landing import CLAIMS_LANDING, CLAIMS_RULES, land_with_log
from rxlake.sources.layers import LayerStore
from rxlake.tables import Tables

RAW_COLUMNS = ["claim_id", "patient_id", "provider_id", "payer_id", "drug_ndc", "fill_date",
               "days_supply", "quantity", "cost", "service_code", "created_at"]
FACT_COLUMNS = ["claim_id", "patient_id", "provider_id", "payer_id", "drug_name", "brand_name",
                "fill_date", "quantity", "days_supply", "cost", "claim_type"]
# The therapy whose switch-ins are tracked, and the drugs patients switch from.
DEFAULT_TARGET = "ORVANTIB"
DEFAULT_COMPETITORS = ("KELMARIB", "TRESOLIB")
PERSISTENCE_DAYS = 90


# ---------------------------------------------------------------- claim layers

def is_usable() -> Column:
    """Whether a raw claim has patient, provider and drug code, and a quantity above 0."""
    return (F.col("patient_id").isNotNull() & F.col("provider_id").isNotNull()
            & F.col("drug_ndc").isNotNull() & (F.col("quantity") > 0))


def clean_claims(raw: DataFrame) -> DataFrame:
    """The usable claims."""
    return raw.filter(is_usable())


def repeated_claims(cleaned: DataFrame) -> DataFrame:
    """Claim ids that stand on more than one row."""
    return (cleaned.groupBy("claim_id").agg(F.count(F.lit(1)).alias("duplicate_count"))
            .filter(F.col("duplicate_count") > 1))


def drug_names(drug_master: DataFrame) -> DataFrame:
    """Package code to (drug, brand); equal names listed twice for one code count once."""
    return (drug_master.select(F.col("ndc_code").alias("drug_ndc"), "drug_name", "brand_name")
            .distinct())


def map_drugs(cleaned: DataFrame, drug_master: DataFrame) -> DataFrame:
    """Attach drug and brand names by exact package code; unmapped claims keep nulls."""
    names = drug_names(drug_master)
    return cleaned.join(names, "drug_ndc", "left").select(*RAW_COLUMNS, "drug_name",
                                                          "brand_name")


# Order of the claims of a patient and drug, nulls first; the other columns settle ties.
_FIRST_KEYS = ["fill_date", "claim_id", "created_at"]
_TIE_KEYS = ["provider_id", "payer_id", "quantity", "days_supply", "cost", "drug_ndc",
             "service_code", "brand_name"]


def patient_drug_values(mapped: DataFrame, competitors: Sequence[str] = DEFAULT_COMPETITORS,
                        min_days: int = PERSISTENCE_DAYS) -> DataFrame:
    """One row per patient and drug (null drug is a group): the first claim, first and last
    fill, claims, supply, pdc, persistence, and the patient's first competitor fill.

    The claims are reduced map-side; the competitor step is a window over what is left, at
    most one row per drug of a patient.
    """
    per = mapped.groupBy("patient_id", "drug_name").agg(
        F.min(F.struct(*_FIRST_KEYS, "provider_id")).alias("__first"),
        F.min("fill_date").alias("first_fill_date"), F.max("fill_date").alias("last_fill_date"),
        F.count(F.lit(1)).alias("claims"), F.sum("days_supply").alias("total_days_supply"))
    competitor_fill = F.when(F.col("drug_name").isin(list(competitors)), F.col("first_fill_date"))
    span = F.datediff("last_fill_date", "first_fill_date")
    return per.withColumns({
        "first_competitor_fill": F.min(competitor_fill).over(Window.partitionBy("patient_id")),
        "pdc": F.try_divide(F.col("total_days_supply").cast("double"), span.cast("double")),
        "persistent_flag": F.when(span >= min_days, 1).otherwise(0)})


def mark_new_starts(mapped: DataFrame) -> DataFrame:
    """Add claim_type: New for the first claim of each patient and drug, else Refill."""
    first = Window.partitionBy("patient_id", "drug_name").orderBy(
        *[F.col(c).asc_nulls_first() for c in _FIRST_KEYS + _TIE_KEYS])
    return mapped.withColumn("claim_type", F.when(F.row_number().over(first) == 1, "New").otherwise("Refill"))


class TherapyFlow:
    """The lazy therapy layers over given raw claims and drug master."""

    def __init__(self, raw: DataFrame, drug_master: DataFrame):
        self.raw = raw
        self.cleaned = clean_claims(raw)
        self.mapped = map_drugs(self.cleaned, drug_master)

    @property
    def fact(self) -> DataFrame:
        """Fact claims: mapped claims with claim_type."""
        return mark_new_starts(self.mapped)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "TherapyFlow":
        t = Tables(spark, folder)
        return cls(t.rx_claims_raw, t.drug_master)


# ---------------------------------------------------------------- patient-level outputs

def patient_summary(fact: DataFrame) -> DataFrame:
    return fact.groupBy("patient_id").agg(
        F.min("fill_date").alias("first_claim_date"), F.max("fill_date").alias("last_claim_date"),
        F.count(F.lit(1)).alias("total_claims"), F.sum("quantity").alias("total_quantity"))


def patient_drug_stats(mapped: DataFrame, min_days: int = PERSISTENCE_DAYS) -> DataFrame:
    """patient_id, drug_name, first/last fill, claims, supply, pdc, persistent_flag."""
    return patient_drug_values(mapped, min_days=min_days).drop("__first", "first_competitor_fill")


def switch_flags(mapped: DataFrame, target: str = DEFAULT_TARGET,
                 competitors: Sequence[str] = DEFAULT_COMPETITORS) -> DataFrame:
    """One row per target claim: switched = 1 after an earlier competitor fill, else 0.

    Only the target claims meet a per-patient aggregate (the first competitor fill), so the
    join is small on one side and splittable on the other.
    """
    first = (mapped.filter(F.col("drug_name").isin(list(competitors)))
             .groupBy("patient_id").agg(F.min("fill_date").alias("__first_competitor")))
    return (mapped.filter(F.col("drug_name") == target).join(first, "patient_id", "left")
            .select("claim_id", "patient_id", "drug_name",
                    F.when(F.col("fill_date") > F.col("__first_competitor"), 1).otherwise(0)
                    .alias("switched")))


def patient_drug_summary(mapped: DataFrame, target: str = DEFAULT_TARGET,
                         competitors: Sequence[str] = DEFAULT_COMPETITORS,
                         min_days: int = PERSISTENCE_DAYS) -> DataFrame:
    """One row per patient and named drug with span, supply, pdc, persistence and switch."""
    values = patient_drug_values(mapped, competitors, min_days)
    return values.filter(F.col("drug_name").isNotNull()).select(
        "patient_id", "drug_name", "first_fill_date", "last_fill_date", "claims",
        "total_days_supply", "pdc", "persistent_flag",
        F.when(F.col("drug_name") == target,
               F.when(F.col("first_competitor_fill") < F.col("last_fill_date"), 1).otherwise(0))
        .alias("switched"))


def monthly_counts(fact: DataFrame) -> DataFrame:
    return fact.groupBy("drug_name", month_start("fill_date").alias("month_start")) \
        .agg(F.count(F.lit(1)).alias("claims"))


def rolling_monthly_counts(fact: DataFrame, months: int) -> DataFrame:
    """Monthly claim counts per drug with the mean over this and the preceding rows."""
    counts = monthly_counts(fact)
    w = (Window.partitionBy("drug_name").orderBy(F.col("month_start").asc_nulls_first())
         .rowsBetween(-(months - 1), 0))
    return counts.select(
        "drug_name", "month_start", F.col("claims").alias(f"claims_r{months}m"),
        (F.sum("claims").over(w) / F.count("claims").over(w)).alias(f"rolling_r{months}m_avg"))


# ---------------------------------------------------------------- KPI tables

def with_state(fact: DataFrame, geography: DataFrame) -> DataFrame:
    """Add the provider's geography state (null when the provider has no geography row)."""
    geo = geography.select("provider_id", "state")
    return fact.join(geo, "provider_id", "left")


_MONTH_GROUP = ["year", "month", "drug_name", "state"]
_WEEK_GROUP = ["year", "week", "drug_name"]


PAYER_TYPES = ("Commercial", "Medicare", "Medicaid")


def _patient_rollup(rows: DataFrame, group: Sequence[str], values: DataFrame,
                    target: str, payer_counts: bool = False) -> DataFrame:
    """Per-group claim and distinct-patient measures without joining detail claims.

    Claims are first reduced to one row per group and patient (map-side), which then meets
    the per-(patient, drug) values: pdc and persistence, the first competitor fill, and the
    group that holds the pair's first claim (columns ``__fg_<group column>``), which is where
    its New start counts.  A patient is switched in a group when its latest target fill
    there is after its first competitor fill.
    """
    payer = [F.count_if(F.col("payer_type") == k).alias(f"__payer_{k}") for k in PAYER_TYPES] \
        if payer_counts else []
    per_patient = rows.groupBy(*group, "patient_id").agg(
        *payer, F.count(F.lit(1)).alias("__claims"), F.max("fill_date").alias("__last_fill"))
    others = [g for g in group if g != "drug_name"]
    v = values.select(F.col("patient_id").alias("__p"), F.col("drug_name").alias("__d"),
                      "pdc", "persistent_flag", "first_competitor_fill",
                      *[f"__fg_{g}" for g in others])
    joined = per_patient.join(v, (per_patient["patient_id"] == v["__p"])
                              & per_patient["drug_name"].eqNullSafe(v["__d"]), "left")
    first_here = F.lit(True)
    for g in others:
        first_here = first_here & F.col(g).eqNullSafe(F.col(f"__fg_{g}"))
    has_pdc = F.col("pdc").isNotNull()
    switched = (F.col("drug_name") == target) & (F.col("__last_fill") > F.col("first_competitor_fill"))
    payer_sums = [F.sum(f"__payer_{k}").alias(f"__payer_{k}") for k in PAYER_TYPES] \
        if payer_counts else []
    return joined.groupBy(*group).agg(
        *payer_sums,
        F.sum("__claims").alias("total_claims"),
        F.count(F.lit(1)).alias("unique_patients"),
        F.count_if(first_here).alias("new_patient_starts"),
        (F.sum("__claims") - F.count_if(first_here)).alias("__refills"),
        (F.sum(F.when(has_pdc, F.col("pdc") * F.col("__claims")))
         / F.sum(F.when(has_pdc, F.col("__claims")))).alias("__adherence"),
        F.count_if(F.col("persistent_flag") == 1).alias("__persistent_patients"),
        F.count_if(F.coalesce(switched, F.lit(False))).alias("__switched_patients"))


def _outcome_columns(target: str) -> dict[str, Column]:
    named = F.col("drug_name").isNotNull()
    persistence = F.when(named, ratio("__persistent_patients", "unique_patients"))
    return {
        "refill_rate": ratio("__refills", "total_claims"),
        "adherence_pdc": F.when(named, F.col("__adherence")),
        "persistence_rate": persistence,
        "discontinuation_rate": F.lit(1.0) - persistence,
        "switch_rate": F.when(F.col("drug_name") == target,
                              ratio("__switched_patients", "unique_patients")),
    }


class TherapyKpis:
    """Monthly (drug and provider state) and weekly (drug) KPI tables."""

    def __init__(self, flow: TherapyFlow, geography: DataFrame | None = None,
                 payers: DataFrame | None = None, providers: DataFrame | None = None,
                 target: str = DEFAULT_TARGET,
                 competitors: Sequence[str] = DEFAULT_COMPETITORS):
        self.flow, self.target, self.competitors = flow, target, competitors
        self.geography, self.payers, self.providers = geography, payers, providers

    def _monthly_rows(self) -> DataFrame:
        return with_state(self.flow.mapped, self.geography).withColumns({
            "year": F.year("fill_date"), "month": F.month("fill_date")})

    def _values(self) -> DataFrame:
        return patient_drug_values(self.flow.mapped, self.competitors)

    def _monthly_values(self) -> DataFrame:
        """Pair values plus the month and provider state of the pair's first claim."""
        v = self._values().withColumn("provider_id", F.col("__first.provider_id"))
        return with_state(v, self.geography).withColumns({
            "__fg_year": F.year("__first.fill_date"), "__fg_month": F.month("__first.fill_date"),
            "__fg_state": F.col("state")})

    def _monthly_rollup(self, rows: DataFrame | None = None,
                        payer_counts: bool = False) -> DataFrame:
        rolled = _patient_rollup(self._monthly_rows() if rows is None else rows, _MONTH_GROUP,
                                 self._monthly_values(), self.target, payer_counts)
        return rolled.withColumns(_outcome_columns(self.target))

    def volume(self) -> DataFrame:
        return self._monthly_rollup().select(
            *_MONTH_GROUP, "total_claims", "unique_patients", "new_patient_starts",
            "refill_rate", ratio("total_claims", "unique_patients").alias("avg_claims_per_patient"),
            F.col("total_claims").alias("state_total_claims"))

    def outcomes(self) -> DataFrame:
        return self._monthly_rollup().select(
            *_MONTH_GROUP, "adherence_pdc", "persistence_rate", "discontinuation_rate",
            "switch_rate")

    def payer_mix(self) -> DataFrame:
        payers = self.payers.select("payer_id", "payer_type")
        rows = self._monthly_rows().join(payers, "payer_id", "left")

        def share(kind: str) -> Column:
            return (F.lit(100.0) * F.count_if(F.col("payer_type") == kind)
                    / F.count(F.lit(1)))

        return rows.groupBy(*_MONTH_GROUP).agg(
            share("Commercial").alias("payer_commercial_pct"),
            share("Medicare").alias("payer_medicare_pct"),
            share("Medicaid").alias("payer_medicaid_pct"))

    def _trend_columns(self, groups: DataFrame) -> DataFrame:
        """Add rolling claim means, patient growth and provider adoption to group rows.

        ``groups`` has one row per month group with ``total_claims``, ``unique_patients`` and
        ``__providers``.  All windows run on these aggregated rows.
        """
        dated = F.col("year").isNotNull()
        index = F.col("year") * 12 + F.col("month")
        drug = Window.partitionBy("drug_name", dated)
        groups = groups.withColumn("__nth", F.dense_rank().over(drug.orderBy(index)))

        def rolling(months: int) -> Column:
            """Mean claims of a month, all states together, over the drug's latest months with claims."""
            claims = F.sum("total_claims").over(drug.orderBy("__nth").rangeBetween(1 - months, 0))
            return F.when(dated & F.col("drug_name").isNotNull(), claims / F.least("__nth", F.lit(months)))

        cell = Window.partitionBy("drug_name", "state", dated).orderBy(index)
        year_ago = F.max("unique_patients").over(cell.rangeBetween(-12, -12))
        previous = F.lag("unique_patients").over(cell)

        def growth(before: Column) -> Column:
            return F.when(dated, F.try_divide((F.col("unique_patients") - before).cast("double"),
                                              before.cast("double")))

        n_providers = self.providers.select(F.count(F.lit(1))).scalar()
        return groups.withColumns({
            "r3m_claims_avg": rolling(3), "r6m_claims_avg": rolling(6),
            "yoy_patient_growth": growth(year_ago), "mom_patient_growth": growth(previous),
            "provider_adoption_rate": ratio(F.col("__providers"), n_providers)})

    def trends(self) -> DataFrame:
        groups = self._monthly_rows().groupBy(*_MONTH_GROUP).agg(
            F.count(F.lit(1)).alias("total_claims"), F.count_distinct("patient_id").alias("unique_patients"),
            F.count_distinct("provider_id").alias("__providers"))
        return self._trend_columns(groups).select(
            *_MONTH_GROUP, "unique_patients", "r3m_claims_avg", "r6m_claims_avg",
            "yoy_patient_growth", "mom_patient_growth", "provider_adoption_rate")

    def monthly(self) -> DataFrame:
        """All monthly measures per year, month, drug and provider state in one table.

        One two-stage rollup of the claim rows (payer-type counts included) gives the
        volume, payer and outcome measures; the trend measures are windows over its rows.
        """
        payers = self.payers.select("payer_id", "payer_type")
        located = self._monthly_rows()
        rolled = self._monthly_rollup(located.join(payers, "payer_id", "left"), payer_counts=True)
        providers = located.groupBy(*_MONTH_GROUP).agg(F.count_distinct("provider_id").alias("__providers"))
        out = self._trend_columns(attach_null_safe(rolled, providers, _MONTH_GROUP))

        def share(kind: str):
            return (F.lit(100.0) * F.col(f"__payer_{kind}") / F.col("total_claims"))

        return out.select(
            *_MONTH_GROUP, "total_claims", "unique_patients", "new_patient_starts", "refill_rate",
            "adherence_pdc", "persistence_rate", "discontinuation_rate",
            ratio("total_claims", "unique_patients").alias("avg_claims_per_patient"),
            share("Commercial").alias("payer_commercial_pct"),
            share("Medicare").alias("payer_medicare_pct"),
            share("Medicaid").alias("payer_medicaid_pct"),
            F.col("total_claims").alias("state_total_claims"), "r3m_claims_avg",
            "r6m_claims_avg", "yoy_patient_growth", "mom_patient_growth",
            "provider_adoption_rate", "switch_rate")

    def weekly(self) -> DataFrame:
        rows = self.flow.mapped.withColumns(
            {"year": F.year("fill_date"), "week": sunday_week("fill_date")})
        values = self._values().withColumns({
            "__fg_year": F.year("__first.fill_date"),
            "__fg_week": sunday_week(F.col("__first.fill_date"))})
        rolled = _patient_rollup(rows, _WEEK_GROUP, values, self.target).withColumns(
            _outcome_columns(self.target))
        return rolled.select(*_WEEK_GROUP, "total_claims", "unique_patients",
                             "new_patient_starts", "refill_rate", "adherence_pdc",
                             "persistence_rate", "switch_rate")


def _kpis(spark: SparkSession, folder: str) -> TherapyKpis:
    t = Tables(spark, folder)
    return TherapyKpis(TherapyFlow(t.rx_claims_raw, t.drug_master), t.geography_master,
                       t.payer_master, t.provider_master)


def quality_summary(flow: TherapyFlow, drug_master: DataFrame) -> DataFrame:
    """Cleaning loss, repeated claim ids, unmapped claims and zero-span therapies.

    The claims are read twice: once by claim id, raw and cleaned rows side by side, and once by
    patient and drug.
    """
    by_id = flow.raw.groupBy("claim_id").agg(
        F.count("*").alias("__raw"), F.count_if(is_usable()).alias("__n")).agg(
        F.coalesce(F.sum("__raw"), F.lit(0)).alias("raw_rows"), F.coalesce(F.sum("__n"), F.lit(0)).alias("clean_rows"),
        F.count_if(F.col("__n") > 1).alias("duplicate_claim_ids"),
        F.coalesce(F.sum(F.greatest(F.col("__n") - 1, F.lit(0))), F.lit(0)).alias("surplus_rows"))
    names = drug_names(drug_master).withColumn("__known", F.lit(True))
    by_drug = (flow.cleaned.join(names, "drug_ndc", "left").groupBy("patient_id", "drug_name").agg(
        F.min("fill_date").alias("__a"), F.max("fill_date").alias("__b"),
        F.count_if(F.col("__known").isNull()).alias("__unmapped")).agg(
        F.coalesce(F.sum("__unmapped"), F.lit(0)).alias("unmapped_claims"),
        F.count_if(F.col("drug_name").isNotNull() & (F.col("__a") == F.col("__b"))).alias("zero_span_pairs")))
    # one row each
    return by_id.join(by_drug).select(
        "raw_rows", "clean_rows", "duplicate_claim_ids", "surplus_rows", "unmapped_claims", "zero_span_pairs")


# ---------------------------------------------------------------- jobs over a folder

def rx_clean_claims(spark, folder):
    return clean_claims(Tables(spark, folder).rx_claims_raw)


def rx_qc_duplicate_claims(spark, folder):
    return repeated_claims(clean_claims(Tables(spark, folder).rx_claims_raw))


def rx_drug_mapping(spark, folder):
    return TherapyFlow.from_folder(spark, folder).mapped


def rx_claims_fact(spark, folder):
    return TherapyFlow.from_folder(spark, folder).fact.select(*FACT_COLUMNS)


def rx_patient_fact(spark, folder):
    return patient_summary(TherapyFlow.from_folder(spark, folder).mapped)


def rx_rolling_r3m(spark, folder):
    return rolling_monthly_counts(TherapyFlow.from_folder(spark, folder).mapped, 3)


def rx_rolling_r6m(spark, folder):
    return rolling_monthly_counts(TherapyFlow.from_folder(spark, folder).mapped, 6)


def rx_adherence(spark, folder):
    return patient_drug_stats(TherapyFlow.from_folder(spark, folder).mapped).select(
        "patient_id", "drug_name", "pdc")


def rx_persistence(spark, folder):
    return patient_drug_stats(TherapyFlow.from_folder(spark, folder).mapped).select(
        "patient_id", "drug_name", "persistent_flag")


def rx_switch_flag(spark, folder):
    return switch_flags(TherapyFlow.from_folder(spark, folder).mapped)


def rx_patient_drug_summary(spark, folder):
    return patient_drug_summary(TherapyFlow.from_folder(spark, folder).mapped)


def rx_kpi_monthly_volume(spark, folder):
    return _kpis(spark, folder).volume()


def rx_kpi_monthly_payer_mix(spark, folder):
    return _kpis(spark, folder).payer_mix()


def rx_kpi_monthly_outcomes(spark, folder):
    return _kpis(spark, folder).outcomes()


def rx_kpi_monthly_trends(spark, folder):
    return _kpis(spark, folder).trends()


def rx_kpi_monthly(spark, folder):
    return _kpis(spark, folder).monthly()


def rx_kpi_weekly(spark, folder):
    return _kpis(spark, folder).weekly()


def rx_therapy_run(spark: SparkSession, folder: str, root: str | None = None, load_id: int = 1) -> DataFrame:
    """Run the layered therapy flow, saving every layer, and return the weekly KPI table.

    Later layers read the saved mapping instead of cleaning and naming the claims again.  It is
    stored by patient, so the layers per patient need no shuffle.
    """
    t = Tables(spark, folder)
    store = LayerStore(spark, root, "therapy-run")
    landed = land_with_log(
        spark, t.rx_claims_raw, CLAIMS_LANDING, CLAIMS_RULES, "rx_claims_raw", store.path("landing", "claims"),
        store.path("quality", "landing_checks"), store.path("audit", "loads"), load_id, "rx_claims_raw.parquet")
    flow = TherapyFlow(landed, t.drug_master)
    cleaned = store.save(flow.cleaned, "staging", "rx_clean_claims")
    store.save(repeated_claims(cleaned), "quality", "rx_qc_duplicate_claims")
    flow.mapped = store.save_by(map_drugs(cleaned, t.drug_master), "staging", "rx_drug_mapping", "patient_id")
    try:
        return _save_facts_and_reports(flow, t, store)
    finally:
        store.forget_buckets()


def _save_facts_and_reports(flow: TherapyFlow, t: Tables, store: LayerStore) -> DataFrame:
    store.save(flow.fact.select(*FACT_COLUMNS), "fact", "rx_claims_fact")
    store.save(patient_summary(flow.mapped), "fact", "rx_patient_fact")
    store.save(rolling_monthly_counts(flow.mapped, 3), "intermediate", "rx_rolling_r3m")
    store.save(rolling_monthly_counts(flow.mapped, 6), "intermediate", "rx_rolling_r6m")
    stats = patient_drug_stats(flow.mapped)
    store.save(stats.select("patient_id", "drug_name", "pdc"), "intermediate", "rx_adherence")
    store.save(stats.select("patient_id", "drug_name", "persistent_flag"), "intermediate", "rx_persistence")
    store.save(switch_flags(flow.mapped), "intermediate", "rx_switch_flag")
    kpis = TherapyKpis(flow, t.geography_master, t.payer_master, t.provider_master)
    store.save(kpis.volume(), "reporting", "rx_kpi_monthly_volume")
    store.save(kpis.payer_mix(), "reporting", "rx_kpi_monthly_payer_mix")
    store.save(kpis.outcomes(), "reporting", "rx_kpi_monthly_outcomes")
    store.save(kpis.trends(), "reporting", "rx_kpi_monthly_trends")
    return store.save(kpis.weekly(), "reporting", "rx_kpi_weekly")


def rx_claims_quality_summary(spark, folder):
    return quality_summary(TherapyFlow.from_folder(spark, folder), Tables(spark, folder).drug_master)


def rx_unique_patients_approx(spark, folder, lg_config_k: int = 14):
    """Per year, month and drug: exact claims and a distinct-patient estimate.

    Uses mergeable HLL sketches: exact while a group is small (the sketch keeps a list of
    hashed keys), and about 0.8% relative error at ``lg_config_k=14`` once it is large, with
    a fixed few kilobytes per group.
    """
    mapped = TherapyFlow.from_folder(spark, folder).mapped
    return mapped.groupBy(F.year("fill_date").alias("year"), F.month("fill_date").alias("month"),
                          "drug_name").agg(
        F.count(F.lit(1)).alias("claims"),
        F.hll_sketch_estimate(F.hll_sketch_agg("patient_id", lg_config_k))
        .cast("double").alias("patients_est"))


# ---------------------------------------------------------------- DuckDB reference SQL

THERAPY_LAYERS_SQL = """
WITH cleaned AS (
  SELECT * FROM rx_claims_raw
  WHERE patient_id IS NOT NULL AND provider_id IS NOT NULL AND drug_ndc IS NOT NULL
    AND quantity > 0),
names AS (SELECT DISTINCT ndc_code, drug_name, brand_name FROM drug_master),
mapped AS (
  SELECT c.*, n.drug_name, n.brand_name
  FROM cleaned c LEFT JOIN names n ON c.drug_ndc = n.ndc_code),
fact AS (
  SELECT *, CASE WHEN row_number() OVER (
      PARTITION BY patient_id, drug_name
      ORDER BY fill_date ASC NULLS FIRST, claim_id ASC NULLS FIRST, created_at ASC NULLS FIRST) = 1
    THEN 'New' ELSE 'Refill' END AS claim_type
  FROM mapped),
pd AS (
  SELECT patient_id, drug_name, min(fill_date) AS first_fill_date, max(fill_date) AS last_fill_date,
         count(*) AS claims, sum(days_supply) AS total_days_supply,
         date_diff('day', min(fill_date), max(fill_date)) AS span
  FROM mapped GROUP BY ALL),
pdv AS (
  SELECT *, CASE WHEN span = 0 THEN NULL ELSE total_days_supply::DOUBLE / span END AS pdc,
         CASE WHEN span >= 90 THEN 1 ELSE 0 END AS persistent_flag
  FROM pd),
first_comp AS (
  SELECT patient_id, min(fill_date) AS first_comp FROM mapped
  WHERE drug_name IN ('KELMARIB', 'TRESOLIB') GROUP BY patient_id),
claimv AS (
  SELECT f.*, p.pdc, p.persistent_flag AS persistent,
         CASE WHEN f.drug_name = 'ORVANTIB'
              THEN CASE WHEN f.fill_date > c.first_comp THEN 1 ELSE 0 END END AS switched,
         g.state, year(f.fill_date) AS y, month(f.fill_date) AS m
  FROM fact f
  LEFT JOIN pdv p ON f.patient_id = p.patient_id AND f.drug_name IS NOT DISTINCT FROM p.drug_name
  LEFT JOIN first_comp c ON f.patient_id = c.patient_id
  LEFT JOIN geography_master g ON f.provider_id = g.provider_id)
"""

CLEAN_CLAIMS_SQL = THERAPY_LAYERS_SQL + "SELECT * FROM cleaned"
DUPLICATE_CLAIM_IDS_SQL = THERAPY_LAYERS_SQL + """
SELECT claim_id, count(*) AS duplicate_count FROM cleaned GROUP BY claim_id HAVING count(*) > 1"""
DRUG_MAPPING_SQL = THERAPY_LAYERS_SQL + "SELECT * FROM mapped"
CLAIMS_FACT_SQL = THERAPY_LAYERS_SQL + """
SELECT claim_id, patient_id, provider_id, payer_id, drug_name, brand_name, fill_date, quantity,
       days_supply, cost, claim_type FROM fact"""
PATIENT_FACT_SQL = THERAPY_LAYERS_SQL + """
SELECT patient_id, min(fill_date) AS first_claim_date, max(fill_date) AS last_claim_date,
       count(*) AS total_claims, sum(quantity) AS total_quantity FROM mapped GROUP BY patient_id"""
ROLLING_R3M_SQL = THERAPY_LAYERS_SQL + """
, counts AS (SELECT drug_name, CAST(date_trunc('month', fill_date) AS DATE) AS month_start,
                    count(*) AS claims_r3m FROM mapped GROUP BY ALL)
SELECT *, avg(claims_r3m) OVER (PARTITION BY drug_name ORDER BY month_start ASC NULLS FIRST
                                ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS rolling_r3m_avg
FROM counts"""
ROLLING_R6M_SQL = THERAPY_LAYERS_SQL + """
, counts AS (SELECT drug_name, CAST(date_trunc('month', fill_date) AS DATE) AS month_start,
                    count(*) AS claims_r6m FROM mapped GROUP BY ALL)
SELECT *, avg(claims_r6m) OVER (PARTITION BY drug_name ORDER BY month_start ASC NULLS FIRST
                                ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS rolling_r6m_avg
FROM counts"""
ADHERENCE_SQL = THERAPY_LAYERS_SQL + "SELECT patient_id, drug_name, pdc FROM pdv"
PERSISTENCE_SQL = THERAPY_LAYERS_SQL + "SELECT patient_id, drug_name, persistent_flag FROM pdv"
SWITCH_FLAG_SQL = THERAPY_LAYERS_SQL + """
SELECT claim_id, patient_id, drug_name, switched FROM claimv WHERE drug_name = 'ORVANTIB'"""
PATIENT_DRUG_SUMMARY_SQL = THERAPY_LAYERS_SQL + """
SELECT p.patient_id, p.drug_name, first_fill_date, last_fill_date, claims, total_days_supply,
       pdc, persistent_flag,
       CASE WHEN p.drug_name = 'ORVANTIB'
            THEN CASE WHEN c.first_comp < p.last_fill_date THEN 1 ELSE 0 END END AS switched
FROM pdv p LEFT JOIN first_comp c ON p.patient_id = c.patient_id
WHERE p.drug_name IS NOT NULL"""
KPI_VOLUME_SQL = THERAPY_LAYERS_SQL + """
SELECT y::INTEGER AS year, m::INTEGER AS month, drug_name, state, count(*) AS total_claims,
       count(DISTINCT patient_id) AS unique_patients,
       count(*) FILTER (WHERE claim_type = 'New') AS new_patient_starts,
       (count(*) FILTER (WHERE claim_type = 'Refill'))::DOUBLE / count(*) AS refill_rate,
       count(*)::DOUBLE / count(DISTINCT patient_id) AS avg_claims_per_patient,
       count(*) AS state_total_claims
FROM claimv GROUP BY y, m, drug_name, state"""
KPI_PAYER_MIX_SQL = THERAPY_LAYERS_SQL + """
SELECT y::INTEGER AS year, m::INTEGER AS month, drug_name, state,
       100.0 * count(*) FILTER (WHERE p.payer_type = 'Commercial') / count(*) AS payer_commercial_pct,
       100.0 * count(*) FILTER (WHERE p.payer_type = 'Medicare') / count(*) AS payer_medicare_pct,
       100.0 * count(*) FILTER (WHERE p.payer_type = 'Medicaid') / count(*) AS payer_medicaid_pct
FROM claimv LEFT JOIN payer_master p ON claimv.payer_id = p.payer_id
GROUP BY y, m, drug_name, state"""
KPI_OUTCOMES_SQL = THERAPY_LAYERS_SQL + """
, g AS (
  SELECT y, m, drug_name, state, avg(pdc) AS adherence_pdc,
         (count(DISTINCT patient_id) FILTER (WHERE persistent = 1))::DOUBLE
           / count(DISTINCT patient_id) AS persistence_rate,
         (count(DISTINCT patient_id) FILTER (WHERE switched = 1))::DOUBLE
           / count(DISTINCT patient_id) AS switch_rate
  FROM claimv GROUP BY y, m, drug_name, state)
SELECT y::INTEGER AS year, m::INTEGER AS month, drug_name, state,
       CASE WHEN drug_name IS NOT NULL THEN adherence_pdc END AS adherence_pdc,
       CASE WHEN drug_name IS NOT NULL THEN persistence_rate END AS persistence_rate,
       CASE WHEN drug_name IS NOT NULL THEN 1 - persistence_rate END AS discontinuation_rate,
       CASE WHEN drug_name = 'ORVANTIB' THEN switch_rate END AS switch_rate
FROM g"""
KPI_TRENDS_SQL = THERAPY_LAYERS_SQL + """
, g AS (
  SELECT y, m, drug_name, state, count(DISTINCT patient_id) AS up,
         count(DISTINCT provider_id) AS np
  FROM claimv GROUP BY y, m, drug_name, state),
dm AS (
  SELECT drug_name, y, m, count(*) AS n FROM claimv
  WHERE drug_name IS NOT NULL AND y IS NOT NULL GROUP BY drug_name, y, m),
dr AS (
  SELECT drug_name, y, m,
         avg(n) OVER (PARTITION BY drug_name ORDER BY y, m ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS r3,
         avg(n) OVER (PARTITION BY drug_name ORDER BY y, m ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS r6
  FROM dm),
gl AS (
  SELECT *, lag(up) OVER (PARTITION BY drug_name, state, y IS NULL ORDER BY y * 12 + m) AS prev_up
  FROM g)
SELECT g.y::INTEGER AS year, g.m::INTEGER AS month, g.drug_name, g.state, g.up AS unique_patients,
       dr.r3 AS r3m_claims_avg, dr.r6 AS r6m_claims_avg,
       CASE WHEN g.y IS NOT NULL THEN (g.up - a.up)::DOUBLE / NULLIF(a.up, 0) END AS yoy_patient_growth,
       CASE WHEN g.y IS NOT NULL THEN (g.up - g.prev_up)::DOUBLE / NULLIF(g.prev_up, 0) END
         AS mom_patient_growth,
       g.np::DOUBLE / NULLIF((SELECT count(*) FROM provider_master), 0) AS provider_adoption_rate
FROM gl g
LEFT JOIN dr ON dr.drug_name = g.drug_name AND dr.y = g.y AND dr.m = g.m
LEFT JOIN g a ON a.drug_name IS NOT DISTINCT FROM g.drug_name AND a.state IS NOT DISTINCT FROM g.state
             AND a.y * 12 + a.m = g.y * 12 + g.m - 12"""
KPI_WEEKLY_SQL = THERAPY_LAYERS_SQL + """
, w AS (
  SELECT *, floor((dayofyear(fill_date) + dayofweek(date_trunc('year', fill_date)) - 1) / 7) + 1
              AS wk
  FROM claimv),
g AS (
  SELECT y, wk, drug_name, count(*) AS total_claims, count(DISTINCT patient_id) AS unique_patients,
         count(*) FILTER (WHERE claim_type = 'New') AS new_patient_starts,
         (count(*) FILTER (WHERE claim_type = 'Refill'))::DOUBLE / count(*) AS refill_rate,
         avg(pdc) AS adherence_pdc,
         (count(DISTINCT patient_id) FILTER (WHERE persistent = 1))::DOUBLE
           / count(DISTINCT patient_id) AS persistence_rate,
         (count(DISTINCT patient_id) FILTER (WHERE switched = 1))::DOUBLE
           / count(DISTINCT patient_id) AS switch_rate
  FROM w GROUP BY y, wk, drug_name)
SELECT y::INTEGER AS year, wk::INTEGER AS week, drug_name, total_claims, unique_patients,
       new_patient_starts, refill_rate,
       CASE WHEN drug_name IS NOT NULL THEN adherence_pdc END AS adherence_pdc,
       CASE WHEN drug_name IS NOT NULL THEN persistence_rate END AS persistence_rate,
       CASE WHEN drug_name = 'ORVANTIB' THEN switch_rate END AS switch_rate
FROM g"""
QUALITY_SUMMARY_SQL = THERAPY_LAYERS_SQL + """
SELECT (SELECT count(*) FROM rx_claims_raw) AS raw_rows,
       (SELECT count(*) FROM cleaned) AS clean_rows,
       (SELECT count(*) FROM (SELECT claim_id FROM cleaned GROUP BY claim_id HAVING count(*) > 1))
         AS duplicate_claim_ids,
       (SELECT count(*) - count(DISTINCT claim_id) FROM cleaned) AS surplus_rows,
       (SELECT count(*) FROM cleaned c WHERE NOT EXISTS
          (SELECT 1 FROM drug_master d WHERE d.ndc_code = c.drug_ndc)) AS unmapped_claims,
       (SELECT count(*) FROM pd WHERE drug_name IS NOT NULL AND span = 0) AS zero_span_pairs"""
MONTHLY_CLAIM_COUNTS_SQL = THERAPY_LAYERS_SQL + """
SELECT drug_name, CAST(date_trunc('month', fill_date) AS DATE) AS month_start, count(*) AS claims
FROM mapped GROUP BY ALL"""
KPI_MONTHLY_SQL = """
SELECT v.year, v.month, v.drug_name, v.state, v.total_claims, v.unique_patients,
       v.new_patient_starts, v.refill_rate, o.adherence_pdc, o.persistence_rate,
       o.discontinuation_rate, v.avg_claims_per_patient, p.payer_commercial_pct,
       p.payer_medicare_pct, p.payer_medicaid_pct, v.state_total_claims, t.r3m_claims_avg,
       t.r6m_claims_avg, t.yoy_patient_growth, t.mom_patient_growth, t.provider_adoption_rate,
       o.switch_rate
FROM (""" + KPI_VOLUME_SQL + """) v
JOIN (""" + KPI_PAYER_MIX_SQL + """) p
  ON p.year IS NOT DISTINCT FROM v.year AND p.month IS NOT DISTINCT FROM v.month
 AND p.drug_name IS NOT DISTINCT FROM v.drug_name AND p.state IS NOT DISTINCT FROM v.state
JOIN (""" + KPI_OUTCOMES_SQL + """) o
  ON o.year IS NOT DISTINCT FROM v.year AND o.month IS NOT DISTINCT FROM v.month
 AND o.drug_name IS NOT DISTINCT FROM v.drug_name AND o.state IS NOT DISTINCT FROM v.state
JOIN (""" + KPI_TRENDS_SQL + """) t
  ON t.year IS NOT DISTINCT FROM v.year AND t.month IS NOT DISTINCT FROM v.month
 AND t.drug_name IS NOT DISTINCT FROM v.drug_name AND t.state IS NOT DISTINCT FROM v.state"""
