"""Reports without a reference statement, checked on hand-made rows."""

from __future__ import annotations

import datetime as dt

from tests.rows import raw
from wardstar.plans import reports, staging


def test_lab_turnaround_by_test(spark):
    visits = staging.stage_appointments(raw(spark, "appointments", [
        {"visit_id": "V1", "visit_date": "2024-01-01"},
        {"visit_id": "V2", "visit_date": "2024-01-10"},
        {"visit_id": "V3", "visit_date": None},
    ]))
    labs = staging.stage_labs(raw(spark, "lab_results", [
        {"lab_id": "L1", "visit_id": "V1", "department": "cardiology", "test_name": "ldl", "test_date": "2024-01-03"},
        {"lab_id": "L2", "visit_id": "V2", "department": "Cardiology", "test_name": "LDL", "test_date": "2024-01-10"},
        {"lab_id": "L3", "visit_id": "V3", "department": "Cardiology", "test_name": "LDL", "test_date": "2024-01-10"},
        {"lab_id": "L4", "visit_id": "V9", "department": "Cardiology", "test_name": "LDL", "test_date": "2024-01-10"},
        {"lab_id": "L5", "visit_id": "V1", "department": "Cardiology", "test_name": "LDL", "test_date": "2024-01-07"},
    ]))
    fact = labs.withColumn("patient_key", labs["patient_id"])
    r = reports.lab_turnaround_by_test(fact, visits).collect()
    assert len(r) == 1
    row = r[0]
    assert (row["department"], row["test_name"], row["tests"], row["timed_tests"]) == ("Cardiology", "Ldl", 5, 3)
    assert (row["min_days"], row["max_days"], row["median_days"]) == (0, 6, 2)
    assert abs(row["avg_days"] - 8 / 3) < 1e-9


def test_readmission_counts_later_completed_visits_only(spark):
    visits = staging.stage_appointments(raw(spark, "appointments", [
        {"visit_id": "V1", "patient_id": "P1", "department": "A", "visit_date": "2024-01-01", "status": "Completed"},
        {"visit_id": "V2", "patient_id": "P1", "department": "A", "visit_date": "2024-01-01", "status": "Completed"},
        {"visit_id": "V3", "patient_id": "P1", "department": "B", "visit_date": "2024-01-31", "status": "Cancelled"},
        {"visit_id": "V4", "patient_id": "P2", "department": "A", "visit_date": "2024-01-01", "status": "Completed"},
        {"visit_id": "V5", "patient_id": "P2", "department": "A", "visit_date": "2024-02-01", "status": "Completed"},
        {"visit_id": "V6", "patient_id": None, "department": "A", "visit_date": "2024-02-01", "status": "Completed"},
        {"visit_id": "V7", "patient_id": "P3", "department": "C", "visit_date": "2024-03-01", "status": "Completed"},
        {"visit_id": "V8", "patient_id": "P3", "department": "C", "visit_date": "2024-03-31", "status": "Completed"},
        {"visit_id": "V9", "patient_id": "P4", "department": "D", "visit_date": "2024-03-01", "status": "Completed"},
        {"visit_id": "V9", "patient_id": "P4", "department": "D", "visit_date": "2024-03-05", "status": "Completed"},
        {"visit_id": "V10", "patient_id": "P000000000", "department": "E", "visit_date": "2024-03-01", "status": "Completed"},
        {"visit_id": "V11", "patient_id": "P000000000", "department": "E", "visit_date": "2024-03-02", "status": "Completed"},
    ]))
    got = {r["department"]: (r["completed_visits"], r["readmissions"]) for r in reports.readmission_within_30_days(visits).collect()}
    assert got == {"A": (4, 0), "C": (2, 1), "D": (1, 0)}
    assert dt.date(2024, 1, 31) - dt.date(2024, 1, 1) == dt.timedelta(days=30)


def test_distinct_patient_estimate_on_a_large_month(spark):
    from pyspark.sql import functions as F

    # Made-up visits: one month with 20,000 patients (each seen twice), one small month.
    big = spark.range(40_000).select(
        F.lit(2024).alias("visit_year"), F.lit(3).alias("visit_month"),
        F.format_string("P%09d", F.col("id") % 20_000).alias("patient_id"),
    )
    small = spark.range(700).select(
        F.lit(2024).alias("visit_year"), F.lit(4).alias("visit_month"),
        F.format_string("P%09d", F.col("id")).alias("patient_id"),
    )
    nulls = spark.createDataFrame([(None, None, "P1"), (2024, 4, None)], "visit_year int, visit_month int, patient_id string")
    got = {(r[0], r[1]): r[2] for r in reports.approx_distinct_patients_by_month(big.unionByName(small).unionByName(nulls)).collect()}
    assert abs(got[(2024, 3)] - 20_000) <= 0.05 * 20_000
    assert got[(2024, 4)] == 700.0
    assert got[(None, None)] == 1.0


def test_lab_review_backlog_by_month(spark):
    given = raw(spark, "lab_results", [
        {"lab_id": "L1", "department": "A", "test_date": "2024-12-31", "is_abnormal": "Y"},
        {"lab_id": "L1", "department": "A", "test_date": "2024-12-31", "is_abnormal": "Y"},
        {"lab_id": "L2", "department": "A", "test_date": "2024-12-01", "is_abnormal": "N"},
        {"lab_id": "L3", "department": "A", "test_date": "2024-12-01", "reviewed_by": "D1"},
        {"lab_id": "L3", "department": "A", "test_date": "2024-12-01"},
        {"lab_id": "L4", "department": None, "test_date": None},
        {"lab_id": "L5", "department": "B", "test_date": "2025-02-01"},
    ])
    got = {tuple(r) for r in reports.lab_review_backlog(staging.stage_labs(given), given).collect()}
    assert got == {("A", 1, 2, 1, dt.date(2024, 12, 1)), (None, None, 1, 0, None), ("B", -1, 1, 0, dt.date(2025, 2, 1))}
    # The newest load counts even if it brought only a row without a lab_id.
    later = given.union(raw(spark, "lab_results", [{"test_date": "2025-01-01"}], loaded=dt.datetime(2025, 3, 1)))
    months = {r.age_months for r in reports.lab_review_backlog(staging.stage_labs(later), later).collect()}
    assert months == {3, None, 1}
