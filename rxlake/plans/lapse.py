"""Which patients are about to stop refilling a drug, for adherence outreach.

What patients did after an earlier date shows how days since the last fill and the number of fills
bear on stopping.  A logistic regression learned there scores the patients of a later date.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxlake.plans.journeys import dated_fills
from rxlake.plans.therapy import TherapyFlow
from rxlake.session import new_run_folder

# A patient without a fill in this many days after a date has lapsed.
AHEAD_DAYS = 90
# Only patients with a fill in this many days up to a date can still lapse.
RECENT_DAYS = 60
# Most fills supply a month; every day beyond it weighs more.
SUPPLY_DAYS = 30
SIGNS = ["days_since", "days_late", "fills", "recent_fills"]


def refill_history(fills: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Current patients of each drug on each date, the signs in their fills so far, and ``lapsed``.

    A patient's fills are reduced to distinct days first, so their number is bounded by the
    calendar.  ``lapsed`` looks ahead and means nothing where the data end sooner.
    """
    since = F.datediff("as_of", "last_fill")

    def days_between(first: int, last: int) -> Column:
        return F.filter("days", lambda day: F.datediff(day, F.col("as_of")).between(first, last))

    return (fills.groupBy("patient_id", "drug_name").agg(F.collect_set("fill_date").alias("days"))
            .withColumn("as_of", F.explode(F.array(*map(F.lit, dates))))
            .withColumn("so_far", F.filter("days", lambda day: day <= F.col("as_of")))
            .withColumn("last_fill", F.array_max("so_far"))
            .filter(since < RECENT_DAYS)
            .select("as_of", "patient_id", "drug_name", since.cast("double").alias("days_since"),
                    F.greatest(since - SUPPLY_DAYS, F.lit(0)).cast("double").alias("days_late"),
                    F.log1p(F.size("so_far")).alias("fills"),
                    F.log1p(F.size(days_between(1 - AHEAD_DAYS, 0))).alias("recent_fills"),
                    (F.size(days_between(1, AHEAD_DAYS)) == 0).cast("int").alias("lapsed")))


def _learned_risk(known: DataFrame) -> Column:
    """Probability of lapsing given the signs, as learned from patients whose outcome is known.

    Where all or none of them lapsed there is nothing to learn, and the risk grows evenly with
    the days since the last fill.
    """
    if known.select("lapsed").distinct().count() < 2:
        return (F.col("days_since") + 1) / (RECENT_DAYS + 1)
    rows = VectorAssembler(inputCols=SIGNS, outputCol="signs").transform(known)
    model = LogisticRegression(featuresCol="signs", labelCol="lapsed", regParam=0.001).fit(rows)
    evidence = sum((F.col(sign) * float(weight) for sign, weight in zip(SIGNS, model.coefficients)),
                   F.lit(float(model.intercept)))
    return 1 / (1 + F.exp(-evidence))


def lapse_risks(fills: DataFrame) -> DataFrame:
    """Risk that each current patient of a drug has no fill of it in the next ``AHEAD_DAYS``.

    One row per patient and drug on the last day with fills, and on the day ``AHEAD_DAYS`` before,
    where ``lapsed`` tells what happened.  Each date's model knows only fills up to that date.
    """
    last = fills.agg(F.max("fill_date")).first()[0] or date(1970, 1, 1)  # without fills any day gives no rows
    dates = [last - timedelta(AHEAD_DAYS * periods) for periods in range(3)]
    path = new_run_folder(fills.sparkSession, "refill-history")
    refill_history(fills, dates).write.parquet(path)
    history = fills.sparkSession.read.parquet(path)

    def scored(at: date, learned_at: date) -> DataFrame:
        return history.filter(F.col("as_of") == at).withColumn(
            "lapse_risk", _learned_risk(history.filter(F.col("as_of") == learned_at)))

    coming = scored(dates[0], dates[1]).withColumn("lapsed", F.lit(None).cast("int"))
    return coming.unionByName(scored(dates[1], dates[2])).select(
        "as_of", "patient_id", "drug_name", "lapse_risk", "lapsed")


def rx_lapse_risk(spark, folder):
    return lapse_risks(dated_fills(TherapyFlow.from_folder(spark, folder).mapped))
