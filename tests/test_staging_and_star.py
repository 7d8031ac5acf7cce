"""Staging profiles, ingest quirks, keys and the calendar on hand-made rows."""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import functions as F

from tests.rows import raw
from wardstar.plans import marts, staging

AS_OF = dt.date(2024, 1, 1)


def test_duration_profiles(spark):
    rows = [{"visit_id": f"V{i}", "duration_minutes": d} for i, d in enumerate(["0", "480", "481", "45.0"])]
    df = raw(spark, "appointments", rows)
    model = [r["duration_minutes"] for r in staging.stage_appointments(df).orderBy("visit_id").collect()]
    strict = [r["duration_minutes"] for r in staging.stage_appointments(df, staging.STRICT).orderBy("visit_id").collect()]
    assert model == [0, 480, 481, 45]
    assert strict == [None, 480, None, 45]


def test_lab_result_types(spark):
    rows = [{"lab_id": f"L{i}", "result_value": v} for i, v in enumerate(["1.005", "Normal", "123456789.1", None])]
    got = [(r["result_value_num"], r["result_type"]) for r in staging.stage_labs(raw(spark, "lab_results", rows)).orderBy("lab_id").collect()]
    assert got == [(decimal.Decimal("1.01"), "NUMERIC"), (None, "TEXT"), (None, "TEXT"), (None, "TEXT")]


def test_fact_keeps_unknown_patient_and_department(spark):
    visits = staging.stage_appointments(raw(spark, "appointments", [{"visit_id": "V1", "patient_id": "P9", "doctor_id": "D1", "department": "Nowhere", "visit_date": "2021-01-03"}]))
    patients = staging.stage_patients(raw(spark, "patients", [{"patient_id": "P1", "effective_date": "2021-03-04", "is_current": "Y"}]), AS_OF)
    doctors = staging.stage_doctors(raw(spark, "doctors", [{"doctor_id": "D1"}]))
    depts = staging.stage_departments(raw(spark, "departments", [{"department_id": "DEPT001", "department_name": "Cardiology"}]))
    r = marts.fact_visits(visits, patients, doctors, depts).first()
    assert r["patient_key"] == spark.range(1).select(F.md5(F.lit("P9"))).first()[0]
    assert r["department_key"] is None and r["date_key"] == 20210103


def test_dim_date_first_sunday(spark):
    r = marts.dim_date(spark).where(F.col("date_key") == 20210103).first()
    assert (r["day_name"], r["day_of_week"], r["week_of_year"], r["is_weekend"]) == ("Sun", 0, 53, True)
    assert marts.dim_date(spark).count() == 1461


def test_dim_date_matches_reference_sql(spark, sf001):
    from tests.compare import assert_same
    from wardstar.plans.marts import DIM_DATE_SQL

    assert_same(marts.dim_date(spark), sf001, DIM_DATE_SQL)
