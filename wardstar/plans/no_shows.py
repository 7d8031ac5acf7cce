"""How likely patients are to miss their visits, to plan overbooking."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstar.plans.reports import UNIDENTIFIED_PATIENT

#: Visits before this day teach the model; those from then on are scored.
SCORED_FROM = dt.date(2024, 1, 1)
#: A patient's share of missed visits starts out as if this many visits had gone like everybody's.
PRIOR_VISITS = 5
_CATEGORIES = ["visit_type", "department", "visit_day_name", "visit_month"]
_HISTORY = ["missed_share", "has_missed"]


def _missed(status: Column) -> Column:
    """True for a no-show, false for a completed visit, null while the outcome is unknown."""
    return F.when(status == "No-Show", True).when(status == "Completed", False)


def _with_history(visits: DataFrame, usual: float) -> DataFrame:
    """Add what each patient's earlier days say; visits of the same day or later do not count.

    Days of one patient are added up before they are put in order, so the placeholder record,
    which has no history of its own, never makes a large group.
    """
    known = visits.where(F.col("patient_id").isNotNull() & (F.col("patient_id") != UNIDENTIFIED_PATIENT))
    days = known.groupBy("patient_id", "visit_date").agg(F.count("no_show").alias("n"), F.count_if("no_show").alias("k"))
    earlier = Window.partitionBy("patient_id").orderBy("visit_date").rowsBetween(Window.unboundedPreceding, -1)
    missed, seen = (F.coalesce(F.sum(c).over(earlier), F.lit(0)) for c in ("k", "n"))
    days = days.select(
        "patient_id", "visit_date", ((missed + PRIOR_VISITS * usual) / (seen + PRIOR_VISITS)).alias("missed_share"), (missed > 0).cast("double").alias("has_missed")
    )
    return visits.join(days, ["patient_id", "visit_date"], "left").fillna({"missed_share": usual, "has_missed": 0.0})


def no_show_risk(stg_appointments: DataFrame, scored_from: dt.date = SCORED_FROM) -> DataFrame:
    """Probability that the patient does not show up, for every visit from ``scored_from`` on.

    A logistic regression learns from all earlier visits with a known outcome. It uses what is
    known before the visit day: type, department, weekday and month of the visit, and how often
    the patient missed visits on earlier days. Categories are hashed, so new ones need no
    care. ``risk`` is null if there is no visit to learn from, and the same for all visits if
    every one of those had the same outcome.
    """
    visits = stg_appointments.where("visit_date is not null").select("visit_id", "patient_id", "visit_date", *_CATEGORIES, _missed(F.col("status")).alias("no_show"))
    past, due = F.col("visit_date") < F.lit(scored_from), ["visit_id", "patient_id", "visit_date", "no_show"]
    usual = visits.where(past).agg(F.avg(F.col("no_show").cast("double"))).first()[0]
    if usual is None or usual in (0.0, 1.0):
        return visits.where(~past).select(*due, F.lit(usual).cast("double").alias("risk"))

    hasher = FeatureHasher(inputCols=_CATEGORIES + _HISTORY, categoricalCols=_CATEGORIES, outputCol="features", numFeatures=1 << 14)
    features = hasher.transform(_with_history(visits, usual))
    learning = features.where(past & F.col("no_show").isNotNull()).select("features", F.col("no_show").cast("double").alias("label"))
    model = LogisticRegression(maxIter=30, regParam=1e-4).fit(learning)
    return model.transform(features.where(~past)).select(*due, vector_to_array("probability")[1].alias("risk"))
