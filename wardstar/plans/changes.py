"""Appointment changes: typing, the batch merge, and daily snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.functions import clean_text
from wardstar.operators import versioned
from wardstar.operators.merge import upsert, without_bookkeeping
from wardstar.plans.staging import MODEL, appointment_columns

# Columns a change overwrites on a visit that already exists.
UPDATED = ("status", "is_completed", "loaded_at")
CHANGE_ID = "change_id"


def typed_changes(raw_changes: DataFrame) -> DataFrame:
    """Changes typed like staged appointments, plus ``change_id``.

    Replayed deliveries repeat a change id as an exact copy and count once.
    Changes whose visit id is null (after trimming) are kept; merges ignore them.
    """
    keyed = raw_changes.dropDuplicates([CHANGE_ID]).withColumn("visit_id", clean_text("visit_id"))
    return keyed.select(
        F.col(CHANGE_ID), *appointment_columns(MODEL), F.col("_load_timestamp").alias("loaded_at")
    )


def merge_appointments(target: DataFrame, raw_changes: DataFrame, keep_bookkeeping: bool = False) -> DataFrame:
    """Merge raw appointment changes into staged appointments by visit id."""
    merged = upsert(target, typed_changes(raw_changes), "visit_id", UPDATED, CHANGE_ID)
    return merged if keep_bookkeeping else without_bookkeeping(merged)


def quarterly_kpi(appointments: DataFrame) -> DataFrame:
    """Visits and mean duration by year and quarter over staged appointments."""
    return (
        appointments.groupBy("visit_year", "visit_quarter")
        .agg(F.count(F.lit(1)).alias("visits"), F.avg("duration_minutes").alias("avg_duration"))
        .orderBy(F.asc_nulls_first("visit_year"), F.asc_nulls_first("visit_quarter"))
    )


def publish_daily_snapshots(spark: SparkSession, initial: DataFrame, raw_changes: DataFrame, root: str) -> list[dt.date]:
    """Make the staged appointments readable as of the end of every day on which changes arrived.

    ``root`` holds a versioned table. The first call stores ``initial``, dated the day before
    the first arrival; every call writes only the changes that it does not hold yet, which may
    belong to earlier days. Returns the days that can be read.
    """
    if versioned.state(spark, root) is None:
        first = raw_changes.agg(F.min("_load_timestamp")).first()[0]
        day = first.date() - dt.timedelta(days=1) if first else dt.date.min
        versioned.create(initial, root, "visit_id", UPDATED, day.isoformat(), CHANGE_ID)
    versioned.add(spark, root, typed_changes(raw_changes), F.to_date("loaded_at"))
    return [r.snapshot_day for r in daily_snapshots(spark, root).orderBy("snapshot_day").collect()]


def daily_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Days whose snapshot can be read, with the number of its rows: ``snapshot_day`` and ``row_count``."""
    found = versioned.periods(spark, root).where("readable")
    return found.select(F.to_date("period").alias("snapshot_day"), F.col("table_rows").alias("row_count"))


def read_daily_snapshot(spark: SparkSession, root: str, day: dt.date) -> DataFrame:
    """The staged appointments at the end of ``day``."""
    return versioned.read(spark, root, day.isoformat())


def retain_daily_snapshots(spark: SparkSession, root: str, today: dt.date, days: int = 7) -> None:
    """Keep the snapshots of the last ``days`` days and the newest one before them; later calls bring no other back."""
    versioned.retain(spark, root, (today - dt.timedelta(days=days)).isoformat())
    versioned.remove_unused(spark, root, keep_states=1)


# Reference SQL (DuckDB): expects stg_appointments as a CTE and the raw changes view.

def merged_appointments_sql() -> str:
    from wardstar.plans.staging import STAGING_SQL

    typed = STAGING_SQL["stg_appointments"].replace(
        "_load_timestamp AS loaded_at\n  FROM appointments) a",
        "_load_timestamp AS loaded_at, change_id\n  FROM (SELECT DISTINCT * FROM appointment_changes) x) a",
    )
    cols = [
        "visit_id", "patient_id", "doctor_id", "department", "visit_date", "visit_year", "visit_month", "visit_quarter",
        "visit_day_name", "visit_type", "diagnosis_code", "diagnosis_desc", "status", "is_completed",
        "duration_minutes", "follow_up_needed", "created_at", "loaded_at",
    ]
    upd = set(UPDATED)
    matched = ", ".join(
        f"CASE WHEN l.visit_id IS NOT NULL THEN l.{c} ELSE t.{c} END AS {c}" if c in upd else f"t.{c}" for c in cols
    )
    inserted = ", ".join(f"l.{c}" if c in upd else f"f.{c}" for c in cols)
    return f"""
SELECT {matched} FROM stg_appointments t
LEFT JOIN (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY visit_id ORDER BY change_id DESC) AS rn
                          FROM ({typed}) c) WHERE rn = 1) l ON t.visit_id = l.visit_id
UNION ALL
SELECT {inserted}
FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY visit_id ORDER BY change_id) AS rn FROM ({typed}) c)
      WHERE rn = 1) f
JOIN (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY visit_id ORDER BY change_id DESC) AS rn FROM ({typed}) c)
      WHERE rn = 1) l ON f.visit_id = l.visit_id
WHERE f.visit_id NOT IN (SELECT visit_id FROM stg_appointments)"""


def merged_as_of_sql(day_expr: str) -> str:
    """Merge of the changes that arrived on or before ``day_expr`` (a SQL date)."""
    return merged_appointments_sql().replace(
        "FROM (SELECT DISTINCT * FROM appointment_changes) x",
        f"FROM (SELECT DISTINCT * FROM appointment_changes WHERE CAST(_load_timestamp AS DATE) <= {day_expr}) x",
    )


# Snapshot ids: the day before the first arrival day, then every arrival day.
SNAPSHOT_DAYS_SQL = """
SELECT d, row_number() OVER (ORDER BY d) - 1 AS i FROM (
  SELECT DISTINCT CAST(_load_timestamp AS DATE) AS d FROM appointment_changes WHERE _load_timestamp IS NOT NULL
  UNION ALL
  SELECT CAST(min(CAST(_load_timestamp AS DATE)) - INTERVAL 1 DAY AS DATE) FROM appointment_changes)"""

MIDDLE_SNAPSHOT_DAY_SQL = f"""
(SELECT d FROM ({SNAPSHOT_DAYS_SQL}) s WHERE i = (SELECT count(*) // 2 FROM ({SNAPSHOT_DAYS_SQL}) c))"""


def snapshot_retention_sql() -> str:
    """Kept snapshot days (seven days back from the last one) and their row counts."""
    days = f"""(SELECT d FROM ({SNAPSHOT_DAYS_SQL}) s)"""
    kept = f"""
SELECT d FROM {days} a WHERE d > (SELECT max(d) FROM {days} b) - INTERVAL 7 DAY
UNION
SELECT max(d) FROM {days} c WHERE d <= (SELECT max(d) FROM {days} e) - INTERVAL 7 DAY"""
    typed = merged_appointments_sql().split("LEFT JOIN (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY visit_id ORDER BY change_id DESC) AS rn\n                          FROM (")[1].split(") c) WHERE rn = 1) l ON t.visit_id = l.visit_id")[0]
    return f"""
WITH kept AS ({kept}),
     typed AS ({typed}),
     firsts AS (SELECT visit_id, min(CAST(loaded_at AS DATE)) AS first_day FROM typed
                WHERE visit_id NOT IN (SELECT visit_id FROM stg_appointments) GROUP BY visit_id)
SELECT k.d AS snapshot_day,
       (SELECT count(*) FROM stg_appointments) + (SELECT count(*) FROM firsts f WHERE f.first_day <= k.d) AS row_count
FROM kept k WHERE k.d IS NOT NULL"""


# What each clock hour of changes did, and which hours can still be read seven days after the last.
HOURLY_APPOINTMENT_SYNC_SQL = """
WITH given AS (
  SELECT DISTINCT change_id, NULLIF(trim(visit_id, ' '), '') AS visit_id, date_trunc('hour', _load_timestamp) AS hour FROM appointment_changes),
firsts AS (
  SELECT visit_id, min(hour) AS hour FROM given
  WHERE visit_id IS NOT NULL AND visit_id NOT IN (SELECT visit_id FROM stg_appointments WHERE visit_id IS NOT NULL) GROUP BY visit_id),
hours AS (
  SELECT g.hour, count(DISTINCT g.change_id) AS changes, count(DISTINCT g.visit_id) AS touched, count(DISTINCT f.visit_id) AS inserted
  FROM given g LEFT JOIN firsts f ON f.visit_id = g.visit_id AND f.hour = g.hour GROUP BY g.hour)
SELECT CAST(hour AS TIMESTAMP) AS sync_hour, changes, touched - inserted AS updated_visits, inserted AS inserted_visits,
       CAST((SELECT count(*) FROM stg_appointments) + sum(inserted) OVER (ORDER BY hour) AS BIGINT) AS target_rows,
       hour >= coalesce((SELECT max(hour) FROM hours WHERE hour <= (SELECT max(hour) FROM hours) - INTERVAL 7 DAY), hour) AS retained
FROM hours"""
