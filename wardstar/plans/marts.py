"""Star schema: patient, doctor, department and date dimensions; visit, bill and lab facts.

Facts keep the grain of their staged input. Lookups are left joins on few columns,
and Spark chooses how to run them from real sizes: it broadcasts a small lookup at
run time and splits the partition of a patient who dominates (the placeholder for
unknown patients).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.functions import date_key, day_name, month_name, quarter_label, surrogate_key, year_month

CALENDAR_START = dt.date(2021, 1, 1)
CALENDAR_DAYS = 1461


def dim_patient(stg_patients: DataFrame) -> DataFrame:
    """Every staged patient version, keyed by patient id and effective date."""
    return stg_patients.select(surrogate_key("patient_id", "effective_date").alias("patient_key"), "*")


def dim_doctor(stg_doctors: DataFrame) -> DataFrame:
    """Doctors keyed by a hash of the doctor id; repeated ids stay repeated."""
    return stg_doctors.select(surrogate_key("doctor_id").alias("doctor_key"), "*")


def dim_department(stg_departments: DataFrame) -> DataFrame:
    """Departments keyed by a hash of the id; the head doctor is not carried."""
    return stg_departments.select(
        surrogate_key("department_id").alias("department_key"),
        "department_id",
        "department_name",
        "floor",
        "building",
        "loaded_at",
    )


def date_spine(spark: SparkSession, start: dt.date = CALENDAR_START, days: int = CALENDAR_DAYS) -> DataFrame:
    """One row per day from ``start``: a generated range, no table input."""
    return spark.range(days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("full_date"))


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START, days: int = CALENDAR_DAYS) -> DataFrame:
    """Calendar dimension: key, parts, names, ISO week, weekend and month flags."""
    d = F.col("full_date")
    dow = (F.dayofweek(d) - 1).alias("day_of_week")  # Sunday 0 .. Saturday 6
    return date_spine(spark, start, days).select(
        date_key(d).alias("date_key"),
        d,
        F.year(d).alias("year"),
        F.month(d).alias("month_num"),
        month_name(d).alias("month_name"),
        F.dayofmonth(d).alias("day_of_month"),
        day_name(d).alias("day_name"),
        dow,
        F.weekofyear(d).alias("week_of_year"),
        F.quarter(d).alias("quarter_num"),
        quarter_label(d).alias("quarter_name"),
        (F.dayofweek(d).isin(1, 7)).alias("is_weekend"),
        (F.dayofmonth(d) == 1).alias("is_month_start"),
        (d == F.last_day(d)).alias("is_month_end"),
        year_month(d).alias("year_month"),
    ).orderBy("full_date")


def current_patients(stg_patients: DataFrame) -> DataFrame:
    """Current patient versions projected to the lookup columns."""
    return stg_patients.where(F.col("is_current")).select(
        F.col("patient_id").alias("_pid"), F.col("effective_date").alias("_eff")
    )


def _patient_key(fact_patient: Column) -> Column:
    """md5(patient id + matched effective date, or nothing when unmatched)."""
    return F.md5(F.concat(fact_patient, F.coalesce(F.col("_eff").cast("string"), F.lit(""))))


def with_patient(fact: DataFrame, stg_patients: DataFrame) -> DataFrame:
    """Left join a fact to the current version(s) of its patient."""
    cur = current_patients(stg_patients)
    return fact.join(cur, fact["patient_id"] == cur["_pid"], "left")


def fact_visits(
    stg_appointments: DataFrame,
    stg_patients: DataFrame,
    stg_doctors: DataFrame,
    stg_departments: DataFrame,
) -> DataFrame:
    """One row per staged visit and each combination of lookup matches."""
    v = with_patient(stg_appointments, stg_patients)
    docs = stg_doctors.select(F.col("doctor_id").alias("_did"))
    v = v.join(docs, v["doctor_id"] == docs["_did"], "left")
    depts = stg_departments.select(F.col("department_id").alias("_dept_id"), F.upper("department_name").alias("_dname"))
    v = v.join(depts, F.upper(v["department"]) == depts["_dname"], "left")
    return v.select(
        surrogate_key("visit_id").alias("visit_key"),
        _patient_key(F.col("patient_id")).alias("patient_key"),
        surrogate_key("doctor_id").alias("doctor_key"),
        surrogate_key("_dept_id").alias("department_key"),
        date_key("visit_date").alias("date_key"),
        "visit_id",
        "patient_id",
        "doctor_id",
        "diagnosis_code",
        "diagnosis_desc",
        "visit_type",
        "status",
        "duration_minutes",
        "is_completed",
        "follow_up_needed",
        F.col("is_completed").cast("int").alias("completed_flag"),
        F.col("follow_up_needed").cast("int").alias("followup_flag"),
        "visit_date",
        "visit_year",
        "visit_month",
        "visit_quarter",
        "visit_day_name",
        "loaded_at",
    )


def fact_billing(stg_billing: DataFrame, stg_patients: DataFrame) -> DataFrame:
    """One row per staged bill and matching current patient row."""
    b = with_patient(stg_billing, stg_patients)
    return b.select(
        surrogate_key("billing_id").alias("billing_key"),
        _patient_key(F.col("patient_id")).alias("patient_key"),
        surrogate_key("visit_id").alias("visit_key"),
        date_key("billing_date").alias("date_key"),
        "billing_id",
        "visit_id",
        "patient_id",
        "visit_type",
        "insurance_type",
        "total_amount",
        "insurance_covered",
        "patient_due",
        "coverage_pct",
        (F.col("total_amount") - F.col("insurance_covered")).alias("uncovered_amount"),
        "payment_status",
        "payment_method",
        "is_paid",
        "collection_risk",
        F.col("is_paid").cast("int").alias("paid_flag"),
        "billing_date",
        "loaded_at",
    )


def fact_lab_results(stg_labs: DataFrame, stg_patients: DataFrame) -> DataFrame:
    """One row per staged lab test and matching current patient row."""
    lab = with_patient(stg_labs, stg_patients)
    return lab.select(
        surrogate_key("lab_id").alias("lab_key"),
        _patient_key(F.col("patient_id")).alias("patient_key"),
        surrogate_key("visit_id").alias("visit_key"),
        date_key("test_date").alias("date_key"),
        "lab_id",
        "visit_id",
        "patient_id",
        "department",
        "test_name",
        "test_date",
        "result_value",
        "result_value_num",
        "result_type",
        "unit",
        "normal_range",
        "is_abnormal",
        "is_abnormal_flag",
        "reviewed_by",
        "loaded_at",
    )


# Reference SQL (DuckDB): each statement expects the staging relations as CTEs ----

DIM_PATIENT_SQL = "SELECT md5(patient_id || CAST(effective_date AS VARCHAR)) AS patient_key, * FROM stg_patients"
DIM_DOCTOR_SQL = "SELECT md5(doctor_id) AS doctor_key, * FROM stg_doctors"
DIM_DEPARTMENT_SQL = """
SELECT md5(department_id) AS department_key, department_id, department_name, floor, building, loaded_at
FROM stg_departments"""
FACT_VISITS_SQL = """
SELECT md5(v.visit_id) AS visit_key,
       md5(v.patient_id || coalesce(CAST(p.effective_date AS VARCHAR), '')) AS patient_key,
       md5(v.doctor_id) AS doctor_key, md5(dp.department_id) AS department_key,
       CAST(strftime(v.visit_date, '%Y%m%d') AS INTEGER) AS date_key,
       v.visit_id, v.patient_id, v.doctor_id, v.diagnosis_code, v.diagnosis_desc, v.visit_type, v.status,
       v.duration_minutes, v.is_completed, v.follow_up_needed,
       CAST(v.is_completed AS INTEGER) AS completed_flag, CAST(v.follow_up_needed AS INTEGER) AS followup_flag,
       v.visit_date, v.visit_year, v.visit_month, v.visit_quarter, v.visit_day_name, v.loaded_at
FROM stg_appointments v
LEFT JOIN (SELECT patient_id, effective_date FROM stg_patients WHERE is_current) p ON v.patient_id = p.patient_id
LEFT JOIN (SELECT doctor_id FROM stg_doctors) d ON v.doctor_id = d.doctor_id
LEFT JOIN stg_departments dp ON upper(v.department) = upper(dp.department_name)"""
FACT_BILLING_SQL = """
SELECT md5(b.billing_id) AS billing_key,
       md5(b.patient_id || coalesce(CAST(p.effective_date AS VARCHAR), '')) AS patient_key,
       md5(b.visit_id) AS visit_key, CAST(strftime(b.billing_date, '%Y%m%d') AS INTEGER) AS date_key,
       b.billing_id, b.visit_id, b.patient_id, b.visit_type, b.insurance_type, b.total_amount,
       b.insurance_covered, b.patient_due, b.coverage_pct,
       CAST(b.total_amount - b.insurance_covered AS DECIMAL(13,2)) AS uncovered_amount,
       b.payment_status, b.payment_method, b.is_paid, b.collection_risk,
       CAST(b.is_paid AS INTEGER) AS paid_flag, b.billing_date, b.loaded_at
FROM stg_billing b
LEFT JOIN (SELECT patient_id, effective_date FROM stg_patients WHERE is_current) p ON b.patient_id = p.patient_id"""
FACT_LAB_RESULTS_SQL = """
SELECT md5(l.lab_id) AS lab_key,
       md5(l.patient_id || coalesce(CAST(p.effective_date AS VARCHAR), '')) AS patient_key,
       md5(l.visit_id) AS visit_key, CAST(strftime(l.test_date, '%Y%m%d') AS INTEGER) AS date_key,
       l.lab_id, l.visit_id, l.patient_id, l.department, l.test_name, l.test_date, l.result_value,
       l.result_value_num, l.result_type, l.unit, l.normal_range, l.is_abnormal, l.is_abnormal_flag,
       l.reviewed_by, l.loaded_at
FROM stg_lab_results l
LEFT JOIN (SELECT patient_id, effective_date FROM stg_patients WHERE is_current) p ON l.patient_id = p.patient_id"""

DIM_DATE_SQL = """
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS full_date, year(d) AS year, month(d) AS month_num,
       strftime(d, '%b') AS month_name, day(d) AS day_of_month, strftime(d, '%a') AS day_name,
       dayofweek(d) AS day_of_week, weekofyear(d) AS week_of_year, quarter(d) AS quarter_num,
       'Q' || CAST(quarter(d) AS VARCHAR) AS quarter_name, dayofweek(d) IN (0, 6) AS is_weekend,
       day(d) = 1 AS is_month_start, d = last_day(d) AS is_month_end, strftime(d, '%Y-%m') AS year_month
FROM (SELECT CAST(DATE '2021-01-01' + CAST(i AS INTEGER) AS DATE) AS d FROM range(1461) r(i)) t
ORDER BY d"""
