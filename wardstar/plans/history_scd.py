"""Slowly changing patient history and point-in-time lookups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TRACKED = ("insurance_type", "city", "state", "zip_code")
OPEN_END = dt.date(9999, 12, 31)


def patient_history(stg_patients: DataFrame, tracked: tuple[str, ...] = TRACKED) -> DataFrame:
    """Versions of each patient: a new one whenever a tracked value changes.

    Rows without an effective date are ignored. One row per (patient,
    effective date) is kept: latest load, then latest creation time, then the
    smallest tracked values. Rows are then walked in date order; a row whose
    tracked values equal (null-safe) the previous row's extends the version.
    The windows partition by patient, whose row count is the number of
    recorded changes of one patient.
    """
    rows = stg_patients.where(F.col("effective_date").isNotNull()).select("patient_id", "effective_date", "loaded_at", "created_at", *tracked)
    pick = Window.partitionBy("patient_id", "effective_date").orderBy(
        F.desc_nulls_last("loaded_at"), F.desc_nulls_last("created_at"), *[F.asc(c) for c in tracked]
    )
    daily = rows.withColumn("_rn", F.row_number().over(pick)).where("_rn = 1").drop("_rn", "loaded_at", "created_at")
    by_date = Window.partitionBy("patient_id").orderBy("effective_date")
    same = None
    for c in tracked:
        eq = F.col(c).eqNullSafe(F.lag(c).over(by_date))
        same = eq if same is None else same & eq
    starts = daily.withColumn("_new", F.when(F.lag("effective_date").over(by_date).isNull(), 1).when(same, 0).otherwise(1))
    numbered = starts.withColumn("version", F.sum("_new").over(by_date.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    versions = numbered.where("_new = 1").select(
        "patient_id", "version", *tracked, F.col("effective_date").alias("effective_from")
    )
    by_version = Window.partitionBy("patient_id").orderBy("version")
    nxt = F.lead("effective_from").over(by_version)
    return versions.select(
        "patient_id",
        "version",
        *tracked,
        "effective_from",
        F.coalesce(F.date_sub(nxt, 1), F.lit(OPEN_END)).alias("effective_to"),
        nxt.isNull().alias("is_current"),
    )


def version_on_visit_date(stg_appointments: DataFrame, history: DataFrame) -> DataFrame:
    """Each visit with the patient version valid on its date (null when none).

    An equi-join on patient id with a date-range condition: Spark sorts both
    sides by patient and checks the range per match, and the history side has
    only a few rows per patient.
    """
    v = stg_appointments.select("visit_id", "patient_id", "visit_date")
    h = history.select(
        F.col("patient_id").alias("_pid"), "version", "insurance_type", "effective_from", "effective_to"
    )
    cond = (
        (v["patient_id"] == h["_pid"])
        & (h["effective_from"] <= v["visit_date"])
        & (v["visit_date"] <= h["effective_to"])
    )
    return v.join(h, cond, "left").select("visit_id", "patient_id", "visit_date", "version", "insurance_type")


# Reference SQL (DuckDB): expects stg_patients / stg_appointments as CTEs -------------

PATIENT_SCD2_HISTORY_SQL = """
WITH daily AS (
  SELECT * FROM (
    SELECT patient_id, effective_date, insurance_type, city, state, zip_code,
           row_number() OVER (PARTITION BY patient_id, effective_date ORDER BY loaded_at DESC NULLS LAST,
             created_at DESC NULLS LAST, insurance_type NULLS FIRST, city NULLS FIRST, state NULLS FIRST,
             zip_code NULLS FIRST) AS rn
    FROM stg_patients WHERE effective_date IS NOT NULL) WHERE rn = 1),
marked AS (
  SELECT *, CASE WHEN lag(effective_date) OVER w IS NULL THEN 1
                 WHEN insurance_type IS NOT DISTINCT FROM lag(insurance_type) OVER w
                  AND city IS NOT DISTINCT FROM lag(city) OVER w
                  AND state IS NOT DISTINCT FROM lag(state) OVER w
                  AND zip_code IS NOT DISTINCT FROM lag(zip_code) OVER w THEN 0 ELSE 1 END AS new_version
  FROM daily WINDOW w AS (PARTITION BY patient_id ORDER BY effective_date)),
versions AS (
  SELECT patient_id, CAST(sum(new_version) OVER (PARTITION BY patient_id ORDER BY effective_date
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS version,
         new_version, insurance_type, city, state, zip_code, effective_date
  FROM marked)
SELECT patient_id, version, insurance_type, city, state, zip_code, effective_date AS effective_from,
       coalesce(CAST(lead(effective_date) OVER v - INTERVAL 1 DAY AS DATE), DATE '9999-12-31') AS effective_to,
       lead(effective_date) OVER v IS NULL AS is_current
FROM versions WHERE new_version = 1 WINDOW v AS (PARTITION BY patient_id ORDER BY version)"""

POINT_IN_TIME_PATIENT_LOOKUP_SQL = f"""
WITH h AS ({PATIENT_SCD2_HISTORY_SQL})
SELECT a.visit_id, a.patient_id, a.visit_date, h.version, h.insurance_type
FROM stg_appointments a LEFT JOIN h
  ON a.patient_id = h.patient_id AND h.effective_from <= a.visit_date AND a.visit_date <= h.effective_to"""
