"""Reports over the star schema.

Every report is a declarative aggregate. Facts at different grains are
aggregated on their own (with map-side partial aggregation, so a hot key such
as the unknown-patient placeholder is combined before any shuffle) before they
meet another fact, so joins never multiply rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardstar.plans.marts import CALENDAR_DAYS, CALENDAR_START

MONEY_SUM = "decimal(22,2)"


def visits_by_quarter(fact_visits: DataFrame) -> DataFrame:
    """Headline KPI: visits and mean duration by year and quarter, nulls first."""
    return (
        fact_visits.groupBy("visit_year", "visit_quarter")
        .agg(F.count(F.lit(1)).alias("visits"), F.avg("duration_minutes").alias("avg_duration"))
        .orderBy(F.asc_nulls_first("visit_year"), F.asc_nulls_first("visit_quarter"))
    )


def billing_by_visit(fact_billing: DataFrame) -> DataFrame:
    """Bills rolled up to visit grain, so billing joins visits one-to-one."""
    return (
        fact_billing.where(F.col("visit_id").isNotNull())
        .groupBy("visit_id")
        .agg(
            F.count(F.lit(1)).alias("bills"),
            F.sum("total_amount").alias("billed"),
            F.sum("insurance_covered").alias("covered"),
            F.sum("patient_due").alias("due"),
            F.count_if(F.col("paid_flag") == 1).alias("paid_bills"),
        )
    )


def latest_visit_rows(stg_appointments: DataFrame) -> DataFrame:
    """One staged row per visit id: newest load, then newest creation time.

    Remaining ties go to the smallest department and then the earliest visit
    date. ``row_number() == 1`` lets Spark keep only the top row per key on
    each map task before the shuffle, so a repeated visit id stays cheap.
    """
    w = Window.partitionBy("visit_id").orderBy(
        F.desc_nulls_last("loaded_at"),
        F.desc_nulls_last("created_at"),
        F.asc_nulls_last("department"),
        F.asc_nulls_last("visit_date"),
    )
    return (
        stg_appointments.select("visit_id", "loaded_at", "created_at", "department", "visit_date", "visit_year", "visit_quarter")
        .withColumn("_rn", F.row_number().over(w))
        .where("_rn = 1")
        .drop("_rn")
    )


def revenue_by_department_quarter(fact_billing: DataFrame, stg_appointments: DataFrame) -> DataFrame:
    """Billed, covered and due amounts by the billed visit's department and quarter."""
    per_visit = fact_billing.groupBy("visit_id").agg(
        F.count(F.lit(1)).alias("bills"),
        F.sum("total_amount").alias("billed"),
        F.sum("insurance_covered").alias("covered"),
        F.sum("patient_due").alias("due"),
    )
    visits = latest_visit_rows(stg_appointments).select("visit_id", "department", "visit_year", "visit_quarter")
    joined = per_visit.join(visits, "visit_id", "left")
    return joined.groupBy("department", "visit_year", "visit_quarter").agg(
        F.sum("bills").cast("bigint").alias("bills"),
        F.sum("billed").cast(MONEY_SUM).alias("billed"),
        F.sum("covered").cast(MONEY_SUM).alias("covered"),
        F.sum("due").cast(MONEY_SUM).alias("due"),
    )


def abnormal_lab_rate_by_test(fact_labs: DataFrame) -> DataFrame:
    """Share of abnormal results by department and test."""
    return (
        fact_labs.groupBy("department", "test_name")
        .agg(F.count(F.lit(1)).alias("tests"), F.sum("is_abnormal_flag").cast("bigint").alias("abnormal"))
        .withColumn("abnormal_rate", F.col("abnormal") / F.col("tests"))
    )


def doctor_workload_monthly(fact_visits: DataFrame) -> DataFrame:
    """Per doctor and month: visits, completed, no-shows, mean duration, patients."""
    return fact_visits.groupBy("doctor_id", "visit_year", "visit_month").agg(
        F.count(F.lit(1)).alias("visits"),
        F.sum("completed_flag").cast("bigint").alias("completed"),
        F.count_if(F.col("status") == "No-Show").alias("no_shows"),
        F.avg("duration_minutes").alias("avg_duration"),
        F.count_distinct("patient_id").alias("patients"),
    )


def status_mix_by_visit_type(fact_visits: DataFrame) -> DataFrame:
    """Status distribution within each visit type and year; shares sum to one."""
    counts = fact_visits.groupBy("visit_year", "visit_type", "status").agg(F.count(F.lit(1)).alias("visits"))
    total = F.sum("visits").over(Window.partitionBy("visit_year", "visit_type"))
    return counts.withColumn("share", F.col("visits") / total)


def collection_risk_summary(fact_billing: DataFrame) -> DataFrame:
    """Receivables by payer, payment status and collection risk."""
    return fact_billing.groupBy("insurance_type", "payment_status", "collection_risk").agg(
        F.count(F.lit(1)).alias("bills"),
        F.sum("total_amount").alias("billed"),
        F.sum("insurance_covered").alias("covered"),
        F.sum("patient_due").alias("due"),
        F.sum("uncovered_amount").alias("uncovered"),
    )


def patient_activity_summary(fact_visits: DataFrame, fact_billing: DataFrame, fact_labs: DataFrame) -> DataFrame:
    """Per-patient activity across visits, bills and labs.

    The three facts are stacked with their own measure columns and grouped
    once, which aggregates each fact separately in a single shuffle.
    """
    n = F.lit(None)
    visits = fact_visits.select(
        "patient_id",
        F.lit(1).alias("_v"), F.col("completed_flag").alias("_c"), F.col("visit_date").alias("_d"),
        n.cast("int").alias("_b"), n.cast("decimal(12,2)").alias("_t"), n.cast("decimal(12,2)").alias("_due"),
        n.cast("int").alias("_l"), n.cast("int").alias("_a"),
    )
    bills = fact_billing.select(
        "patient_id",
        n.cast("int").alias("_v"), n.cast("int").alias("_c"), n.cast("date").alias("_d"),
        F.lit(1).alias("_b"), F.col("total_amount").alias("_t"), F.col("patient_due").alias("_due"),
        n.cast("int").alias("_l"), n.cast("int").alias("_a"),
    )
    labs = fact_labs.select(
        "patient_id",
        n.cast("int").alias("_v"), n.cast("int").alias("_c"), n.cast("date").alias("_d"),
        n.cast("int").alias("_b"), n.cast("decimal(12,2)").alias("_t"), n.cast("decimal(12,2)").alias("_due"),
        F.lit(1).alias("_l"), F.col("is_abnormal_flag").alias("_a"),
    )
    stacked = visits.unionByName(bills).unionByName(labs).where(F.col("patient_id").isNotNull())
    return stacked.groupBy("patient_id").agg(
        F.count("_v").alias("visits"),
        F.coalesce(F.sum("_c").cast("bigint"), F.lit(0).cast("bigint")).alias("completed"),
        F.min("_d").alias("first_visit"),
        F.max("_d").alias("last_visit"),
        F.count("_b").alias("bills"),
        F.sum("_t").alias("billed"),
        F.sum("_due").alias("due"),
        F.count("_l").alias("labs"),
        F.coalesce(F.sum("_a").cast("bigint"), F.lit(0).cast("bigint")).alias("abnormal_labs"),
    )


def follow_up_rate_by_diagnosis(fact_visits: DataFrame) -> DataFrame:
    """Share of completed visits needing follow-up, by diagnosis code."""
    return (
        fact_visits.where(F.col("is_completed"))
        .groupBy("diagnosis_code")
        .agg(F.count(F.lit(1)).alias("completed_visits"), F.sum("followup_flag").cast("bigint").alias("follow_ups"))
        .withColumn("follow_up_rate", F.col("follow_ups") / F.col("completed_visits"))
    )


def department_daily_visits(
    dim_department: DataFrame,
    fact_visits: DataFrame,
    start: dt.date = CALENDAR_START,
    days: int = CALENDAR_DAYS,
) -> DataFrame:
    """Visits per calendar day and department, zero-filled.

    The day-by-department grid is generated per department with ``sequence``
    (the calendar is a fixed range), then left-joined to the visit counts.
    """
    end = start + dt.timedelta(days=days - 1)
    grid = (
        dim_department.select("department_key").where(F.col("department_key").isNotNull()).distinct()
        .select("department_key", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("_day"))
        .select(F.date_format("_day", "yyyyMMdd").cast("int").alias("date_key"), "department_key")
    )
    counts = (
        fact_visits.where(F.col("date_key").isNotNull() & F.col("department_key").isNotNull())
        .groupBy("date_key", "department_key")
        .agg(F.count(F.lit(1)).alias("visits"))
    )
    return grid.join(counts, ["date_key", "department_key"], "left").select(
        "date_key", "department_key", F.coalesce("visits", F.lit(0).cast("bigint")).alias("visits")
    )


def approx_distinct_patients_by_month(fact_visits: DataFrame) -> DataFrame:
    """Distinct patients per month from one theta sketch each: exact for small months, within about 1% for large ones."""
    patients = F.expr("theta_sketch_estimate(theta_sketch_agg(patient_id, 14))")
    return fact_visits.groupBy("visit_year", "visit_month").agg(patients.cast("double").alias("patients"))


def billing_amount_quantiles(fact_billing: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile bill totals per visit type.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    n / accuracy), so a huge visit type never gathers its rows in one place.
    """
    q = F.percentile_approx(F.col("total_amount"), [0.5, 0.9, 0.99], accuracy)
    return (
        fact_billing.where(F.col("total_amount").isNotNull())
        .groupBy("visit_type")
        .agg(F.count(F.lit(1)).alias("bills"), q.alias("_q"))
        .select(
            "visit_type",
            "bills",
            F.col("_q")[0].cast("double").alias("p50"),
            F.col("_q")[1].cast("double").alias("p90"),
            F.col("_q")[2].cast("double").alias("p99"),
        )
    )


# Reference SQL (DuckDB): each statement expects the facts as CTEs -----------------

VISITS_BY_QUARTER_SQL = """
SELECT visit_year, visit_quarter, count(*) AS visits, avg(duration_minutes) AS avg_duration
FROM fact_visits GROUP BY visit_year, visit_quarter
ORDER BY visit_year NULLS FIRST, visit_quarter NULLS FIRST"""
BILLING_BY_VISIT_SQL = """
SELECT visit_id, count(*) AS bills, sum(total_amount) AS billed, sum(insurance_covered) AS covered,
       sum(patient_due) AS due, count(*) FILTER (WHERE paid_flag = 1) AS paid_bills
FROM fact_billing WHERE visit_id IS NOT NULL GROUP BY visit_id"""
ABNORMAL_LAB_RATE_BY_TEST_SQL = """
SELECT department, test_name, count(*) AS tests, sum(is_abnormal_flag) AS abnormal,
       sum(is_abnormal_flag) / count(*) AS abnormal_rate
FROM fact_lab_results GROUP BY department, test_name"""
DOCTOR_WORKLOAD_MONTHLY_SQL = """
SELECT doctor_id, visit_year, visit_month, count(*) AS visits, sum(completed_flag) AS completed,
       count(*) FILTER (WHERE status = 'No-Show') AS no_shows, avg(duration_minutes) AS avg_duration,
       count(DISTINCT patient_id) AS patients
FROM fact_visits GROUP BY doctor_id, visit_year, visit_month"""
STATUS_MIX_BY_VISIT_TYPE_SQL = """
SELECT visit_year, visit_type, status, count(*) AS visits,
       count(*) / sum(count(*)) OVER (PARTITION BY visit_year, visit_type) AS share
FROM fact_visits GROUP BY visit_year, visit_type, status"""
COLLECTION_RISK_SUMMARY_SQL = """
SELECT insurance_type, payment_status, collection_risk, count(*) AS bills, sum(total_amount) AS billed,
       sum(insurance_covered) AS covered, sum(patient_due) AS due, sum(uncovered_amount) AS uncovered
FROM fact_billing GROUP BY insurance_type, payment_status, collection_risk"""
FOLLOW_UP_RATE_BY_DIAGNOSIS_SQL = """
SELECT diagnosis_code, count(*) AS completed_visits, sum(followup_flag) AS follow_ups,
       sum(followup_flag) / count(*) AS follow_up_rate
FROM fact_visits WHERE is_completed GROUP BY diagnosis_code"""
PATIENT_ACTIVITY_SUMMARY_SQL = """
WITH v AS (SELECT patient_id, count(*) AS visits, sum(completed_flag) AS completed,
                  min(visit_date) AS first_visit, max(visit_date) AS last_visit
           FROM fact_visits WHERE patient_id IS NOT NULL GROUP BY patient_id),
     b AS (SELECT patient_id, count(*) AS bills, sum(total_amount) AS billed, sum(patient_due) AS due
           FROM fact_billing WHERE patient_id IS NOT NULL GROUP BY patient_id),
     l AS (SELECT patient_id, count(*) AS labs, sum(is_abnormal_flag) AS abnormal_labs
           FROM fact_lab_results WHERE patient_id IS NOT NULL GROUP BY patient_id),
     ids AS (SELECT patient_id FROM v UNION SELECT patient_id FROM b UNION SELECT patient_id FROM l)
SELECT ids.patient_id, coalesce(v.visits, 0) AS visits, coalesce(v.completed, 0) AS completed,
       v.first_visit, v.last_visit, coalesce(b.bills, 0) AS bills, b.billed, b.due,
       coalesce(l.labs, 0) AS labs, coalesce(l.abnormal_labs, 0) AS abnormal_labs
FROM ids LEFT JOIN v USING (patient_id) LEFT JOIN b USING (patient_id) LEFT JOIN l USING (patient_id)"""
DEPARTMENT_DAILY_VISITS_SQL = """
WITH days AS (SELECT CAST(strftime(DATE '2021-01-01' + CAST(i AS INTEGER), '%Y%m%d') AS INTEGER) AS date_key
              FROM range(1461) r(i)),
     depts AS (SELECT DISTINCT department_key FROM dim_department WHERE department_key IS NOT NULL),
     counts AS (SELECT date_key, department_key, count(*) AS visits FROM fact_visits
                WHERE date_key IS NOT NULL AND department_key IS NOT NULL GROUP BY ALL)
SELECT days.date_key, depts.department_key, coalesce(counts.visits, 0) AS visits
FROM days CROSS JOIN depts
LEFT JOIN counts ON counts.date_key = days.date_key AND counts.department_key = depts.department_key"""
REVENUE_BY_DEPARTMENT_QUARTER_SQL = """
WITH latest AS (
  SELECT * FROM (
    SELECT visit_id, department, visit_year, visit_quarter,
           row_number() OVER (PARTITION BY visit_id ORDER BY loaded_at DESC NULLS LAST,
             created_at DESC NULLS LAST, department ASC NULLS LAST, visit_date ASC NULLS LAST) AS rn
    FROM stg_appointments) WHERE rn = 1)
SELECT l.department, l.visit_year, l.visit_quarter, count(*) AS bills, sum(b.total_amount) AS billed,
       sum(b.insurance_covered) AS covered, sum(b.patient_due) AS due
FROM fact_billing b LEFT JOIN latest l ON b.visit_id = l.visit_id
GROUP BY l.department, l.visit_year, l.visit_quarter"""


READMISSION_DAYS = 30
UNIDENTIFIED_PATIENT = "P000000000"


def readmission_within_30_days(stg_appointments: DataFrame, days: int = READMISSION_DAYS) -> DataFrame:
    """Completed visits followed by another completed visit of the same patient within 30 days.

    Per department: completed visits, how many of them have a completed visit of the
    same patient on a later day within ``days`` days, and the rate. A visit id counts
    once, by its newest row. Visits without a patient or a date do not count, nor do those
    of the placeholder record, which stands for many unidentified people.
    """
    newest = F.max_by(
        F.struct("patient_id", "visit_date", "department", "is_completed"),
        F.struct("loaded_at", "created_at", "visit_date", "patient_id", "department", "is_completed"),
    )
    visits = stg_appointments.groupBy("visit_id").agg(newest.alias("v")).select("v.*")
    known = F.col("patient_id").isNotNull() & (F.col("patient_id") != UNIDENTIFIED_PATIENT) & F.col("visit_date").isNotNull()
    done = visits.where(known & F.col("is_completed"))
    dates = done.select("patient_id", "visit_date").distinct()
    nxt = dates.withColumn("_next", F.lead("visit_date").over(Window.partitionBy("patient_id").orderBy("visit_date")))
    back = F.coalesce(F.datediff("_next", "visit_date") <= days, F.lit(False))
    return (
        done.join(nxt, ["patient_id", "visit_date"])
        .groupBy("department")
        .agg(F.count(F.lit(1)).alias("completed_visits"), F.count_if(back).alias("readmissions"))
        .withColumn("readmission_rate", F.col("readmissions") / F.col("completed_visits"))
    )


def lab_review_backlog(stg_lab_results: DataFrame, raw_lab_results: DataFrame) -> DataFrame:
    """Lab tests that no doctor has reviewed, by department and age in calendar months.

    A test is a distinct lab_id; it is unreviewed when none of its rows names a
    reviewer. Its age runs from its earliest test date to the day of the newest load,
    taken from the raw table, as staging leaves out some rows.
    """
    tests = stg_lab_results.groupBy("lab_id").agg(
        F.max("reviewed_by").alias("reviewer"),
        F.min("department").alias("department"),
        F.min("test_date").alias("test_date"),
        F.max(F.coalesce("is_abnormal", F.lit(False))).alias("abnormal"),
    )
    as_of = raw_lab_results.agg(F.to_date(F.max("_load_timestamp")).alias("as_of"))
    months = 12 * (F.year("as_of") - F.year("test_date")) + F.month("as_of") - F.month("test_date")
    return (
        tests.where("lab_id is not null and reviewer is null")
        .crossJoin(as_of)
        .groupBy("department", months.alias("age_months"))
        .agg(F.count("*").alias("unreviewed"), F.count_if("abnormal").alias("abnormal"), F.min("test_date").alias("oldest_test"))
    )


def lab_turnaround_by_test(fact_labs: DataFrame, stg_appointments: DataFrame) -> DataFrame:
    """Days from the visit to its lab test, by department and test.

    Each lab meets one staged row of its visit (the newest, as in the revenue
    report); labs without a known, dated visit or without a test date are left
    out of the day statistics but counted in ``tests``.
    """
    visits = latest_visit_rows(stg_appointments).select(F.col("visit_id").alias("_vid"), F.col("visit_date").alias("_vdate"))
    joined = fact_labs.select("visit_id", "department", "test_name", "test_date").join(
        visits, F.col("visit_id") == F.col("_vid"), "left"
    )
    gap = F.datediff("test_date", "_vdate")
    return joined.groupBy("department", "test_name").agg(
        F.count(F.lit(1)).alias("tests"),
        F.count(gap).alias("timed_tests"),
        F.avg(gap).alias("avg_days"),
        F.min(gap).alias("min_days"),
        F.max(gap).alias("max_days"),
        F.percentile_approx(gap, 0.5, 10000).alias("median_days"),
    )


def doctor_revenue_monthly(fact_billing: DataFrame, stg_appointments: DataFrame) -> DataFrame:
    """Billed and paid amounts per doctor and visit month.

    Bills are first rolled up to visit grain, then attributed to the doctor
    and month of the visit's newest staged row; bills of unknown visits fall
    into the null group.
    """
    per_visit = fact_billing.groupBy("visit_id").agg(
        F.count(F.lit(1)).alias("_bills"),
        F.sum("total_amount").alias("_billed"),
        F.sum(F.when(F.col("paid_flag") == 1, F.col("total_amount"))).alias("_paid"),
    )
    w = Window.partitionBy("visit_id").orderBy(
        F.desc_nulls_last("loaded_at"), F.desc_nulls_last("created_at"), F.asc_nulls_last("department"), F.asc_nulls_last("visit_date")
    )
    visits = (
        stg_appointments.select("visit_id", "doctor_id", "visit_year", "visit_month", "loaded_at", "created_at", "department", "visit_date")
        .withColumn("_rn", F.row_number().over(w))
        .where("_rn = 1")
        .select("visit_id", "doctor_id", "visit_year", "visit_month")
    )
    return (
        per_visit.join(visits, "visit_id", "left")
        .groupBy("doctor_id", "visit_year", "visit_month")
        .agg(
            F.sum("_bills").cast("bigint").alias("bills"),
            F.sum("_billed").cast(MONEY_SUM).alias("billed"),
            F.sum("_paid").cast(MONEY_SUM).alias("paid"),
        )
    )


READMISSION_WITHIN_30_DAYS_SQL = """
WITH v AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY visit_id ORDER BY loaded_at DESC NULLS LAST, created_at DESC NULLS LAST,
             visit_date DESC NULLS LAST, patient_id DESC NULLS LAST, department DESC NULLS LAST, is_completed DESC NULLS LAST) AS rn
    FROM stg_appointments) WHERE rn = 1 AND is_completed AND patient_id <> 'P000000000' AND visit_date IS NOT NULL),
     d AS (SELECT DISTINCT patient_id, visit_date FROM v),
     n AS (SELECT patient_id, visit_date, lead(visit_date) OVER (PARTITION BY patient_id ORDER BY visit_date) AS nxt FROM d)
SELECT a.department, count(*) AS completed_visits,
       count(*) FILTER (WHERE date_diff('day', a.visit_date, n.nxt) <= 30) AS readmissions,
       count(*) FILTER (WHERE date_diff('day', a.visit_date, n.nxt) <= 30) / count(*) AS readmission_rate
FROM v a JOIN n ON a.patient_id = n.patient_id AND a.visit_date = n.visit_date
GROUP BY a.department"""

DOCTOR_REVENUE_MONTHLY_SQL = """
WITH latest AS (
  SELECT * FROM (
    SELECT visit_id, doctor_id, visit_year, visit_month,
           row_number() OVER (PARTITION BY visit_id ORDER BY loaded_at DESC NULLS LAST,
             created_at DESC NULLS LAST, department ASC NULLS LAST, visit_date ASC NULLS LAST) AS rn
    FROM stg_appointments) WHERE rn = 1)
SELECT l.doctor_id, l.visit_year, l.visit_month, count(*) AS bills, sum(b.total_amount) AS billed,
       sum(b.total_amount) FILTER (WHERE b.paid_flag = 1) AS paid
FROM fact_billing b LEFT JOIN latest l ON b.visit_id = l.visit_id
GROUP BY l.doctor_id, l.visit_year, l.visit_month"""


def no_show_rate_by_weekday(fact_visits: DataFrame) -> DataFrame:
    """No-show share by department and visit weekday, to plan overbooking.

    Visits without a date form their own weekday group (null).
    """
    return (
        fact_visits.groupBy("department_key", "visit_day_name")
        .agg(F.count(F.lit(1)).alias("visits"), F.count_if(F.col("status") == "No-Show").alias("no_shows"))
        .withColumn("no_show_rate", F.col("no_shows") / F.col("visits"))
    )


NO_SHOW_RATE_BY_WEEKDAY_SQL = """
SELECT department_key, visit_day_name, count(*) AS visits, count(*) FILTER (WHERE status = 'No-Show') AS no_shows,
       count(*) FILTER (WHERE status = 'No-Show') / count(*) AS no_show_rate
FROM fact_visits GROUP BY department_key, visit_day_name"""
