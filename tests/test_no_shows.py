"""No-show risk, on visits made up for the tests and on the staged table."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from tests.rows import raw
from wardstar import jobs
from wardstar.plans import staging
from wardstar.plans.no_shows import _with_history, no_show_risk


def visits(spark, rows):
    names = ("visit_id", "patient_id", "visit_date", "visit_type", "status")
    return staging.stage_appointments(raw(spark, "appointments", [dict(zip(names, r, strict=True)) for r in rows]))


def test_only_earlier_days_count_as_history(spark):
    rows = [("P1", 1, True), ("P1", 1, False), ("P1", 2, True), ("P1", 3, None), ("P1", 4, False), ("P2", 4, True), ("P000000000", 1, True), ("P000000000", 2, True), (None, 2, True)]
    table = spark.createDataFrame([(p, dt.date(2024, 1, d), m) for p, d, m in rows], "patient_id string, visit_date date, no_show boolean")
    found = sorted((r.patient_id or "", r.visit_date.day, round(r.missed_share, 6), r.has_missed) for r in _with_history(table, 0.2).collect())
    assert found == [
        ("", 2, 0.2, 0.0), ("P000000000", 1, 0.2, 0.0), ("P000000000", 2, 0.2, 0.0),
        ("P1", 1, 0.2, 0.0), ("P1", 1, 0.2, 0.0), ("P1", 2, round(2 / 7, 6), 1.0), ("P1", 3, 0.375, 1.0), ("P1", 4, 0.375, 1.0), ("P2", 4, 0.2, 0.0),
    ]


def test_patients_who_miss_visits_score_higher(spark):
    rng = random.Random(5)
    rows = []
    for k in range(6000):
        patient = rng.randrange(300)
        missed = rng.random() < (0.6 if patient % 5 == 0 else 0.05)
        day = dt.date(2023, 1, 1) + dt.timedelta(days=rng.randrange(730))
        rows.append((f"V{k}", f"P{patient}", str(day), "OPD", "No-Show" if missed else "Completed"))
    scored = no_show_risk(visits(spark, rows)).withColumn("unreliable", F.substring("patient_id", 2, 9).cast("int") % 5 == 0)
    risk = {r.unreliable: r.risk for r in scored.groupBy("unreliable").agg(F.avg("risk").alias("risk")).collect()}
    assert risk[True] > 0.4 and risk[False] < 0.12


def test_rows_without_anything_to_learn_from(spark):
    late = [("V1", "P1", "2024-01-01", "OPD", "No-Show"), ("V1", "P1", "2024-01-01", "OPD", "No-Show"), ("V2", None, "2024-05-01", None, "Pending"), ("V3", "P1", None, "OPD", "Completed")]
    expected = [("V1", "P1", dt.date(2024, 1, 1), True), ("V1", "P1", dt.date(2024, 1, 1), True), ("V2", None, dt.date(2024, 5, 1), None)]
    for early, risk in ([], None), ([("V0", "P1", "2023-12-31", "OPD", "Pending")], None), ([("V0", "P1", "2023-12-31", "OPD", "Completed")], 0.0):
        assert sorted(map(tuple, no_show_risk(visits(spark, late + early)).collect())) == [(*r, risk) for r in expected]
    assert no_show_risk(visits(spark, [])).collect() == []


def test_risk_is_calibrated_on_later_visits(spark, data_root):
    rows = jobs.no_show_risk(spark, f"{data_root}/sf0.1").where("no_show is not null").select("no_show", "risk").collect()
    staged = jobs.stg_appointments(spark, f"{data_root}/sf0.1").where("visit_date < '2024-01-01' and status in ('No-Show', 'Completed')")
    usual = staged.agg(F.avg((F.col("status") == "No-Show").cast("double"))).first()[0]

    def loss(chances):
        return -sum(math.log(p if r.no_show else 1 - p) for r, p in zip(rows, chances, strict=True)) / len(rows)

    assert len(rows) >= 10_000 and loss([r.risk for r in rows]) <= 1.02 * loss([usual] * len(rows))


def test_a_type_that_is_always_missed_scores_above_all_others(spark, data_root):
    staged = jobs.stg_appointments(spark, f"{data_root}/sf0.1")
    always = F.when(F.col("visit_type") == "Telehealth", "No-Show").otherwise("Completed")
    scored = no_show_risk(staged.withColumn("status", always)).groupBy("no_show").agg(F.min("risk").alias("low"), F.max("risk").alias("high")).collect()
    ends = {r.no_show: r for r in scored}
    assert ends[True].low > ends[False].high
