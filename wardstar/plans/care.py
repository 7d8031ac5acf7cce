"""Reports on care as a whole: episodes, revenue that was missed, and an extract without identities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstar.plans.reports import UNIDENTIFIED_PATIENT

EPISODE_GAP_DAYS = 30
SMALLEST_GROUP = 10
FELL_THROUGH = ("Cancelled", "No-Show")


def _first(value: Column) -> list[Column]:
    """Sort keys for the smallest value, null last."""
    return [value.isNull(), value]


def current_bills(stg_billing: DataFrame) -> DataFrame:
    """One row per billing_id: that of its newest load, then greatest amount, then smallest visit_id."""
    newest = F.struct(*(
        column.alias(f"k{k}")
        for k, column in enumerate([
            *_first(-F.unix_micros(F.col("loaded_at").cast("timestamp"))), *_first(-F.col("total_amount")), *_first(F.col("visit_id")),
        ])
    ))
    bill = F.struct("visit_id", "total_amount")
    return stg_billing.where("billing_id is not null").groupBy("billing_id").agg(F.min_by(bill, newest).alias("b")).select("billing_id", "b.*")


def care_episodes(stg_appointments: DataFrame, stg_billing: DataFrame, stg_lab_results: DataFrame, gap_days: int = EPISODE_GAP_DAYS) -> DataFrame:
    """Completed visits of each patient, grouped into episodes of care that end with a long gap.

    A visit more than ``gap_days`` after the patient's last one starts a new episode. Visits
    without a patient or date do not count, nor do those of the placeholder record. Lab tests
    and bills belong to the episodes that hold their visit. Bills are added up per visit first,
    and days of one patient are told apart before they are put in order, so neither a visit with
    many bills nor a patient with many visits a day makes a large group.
    """
    visits = stg_appointments.where(
        F.col("is_completed") & F.col("patient_id").isNotNull() & (F.col("patient_id") != UNIDENTIFIED_PATIENT) & F.col("visit_date").isNotNull()
    ).select("patient_id", "visit_date", "visit_id")
    in_order = Window.partitionBy("patient_id").orderBy("visit_date")
    since = F.datediff("visit_date", F.lag("visit_date").over(in_order))
    days = visits.select("patient_id", "visit_date").distinct().withColumn("starts", (F.coalesce(since, F.lit(gap_days + 1)) > gap_days).cast("int"))
    days = days.select("patient_id", "visit_date", F.sum("starts").over(in_order).cast("int").alias("episode"))
    spans = days.groupBy("patient_id", "episode").agg(F.min("visit_date").alias("start_date"), F.max("visit_date").alias("end_date"))

    key = ["patient_id", "episode"]
    members = visits.where("visit_id is not null").join(days, ["patient_id", "visit_date"]).select(*key, "visit_id").distinct()
    billed = current_bills(stg_billing).groupBy("visit_id").agg(F.sum("total_amount").alias("billed"))
    costs = members.join(billed, "visit_id", "left").groupBy(*key).agg(F.count("*").alias("visits"), F.sum("billed").cast("decimal(22,2)").alias("billed"))
    tests = members.join(stg_lab_results.select("visit_id", "lab_id").distinct(), "visit_id").groupBy(*key).agg(F.count_distinct("lab_id").alias("lab_tests"))
    none = F.lit(0).cast("long")
    return spans.join(costs, key, "left").join(tests, key, "left").select(
        *key, "start_date", "end_date", F.coalesce("visits", none).alias("visits"), F.coalesce("lab_tests", none).alias("lab_tests"), "billed"
    )


def charge_capture_audit(stg_appointments: DataFrame, stg_billing: DataFrame) -> DataFrame:
    """Visits that took place without a bill (``unbilled``) and bills for visits that did not (``billed_not_held``).

    A visit took place if any of its rows is completed, and fell through if all are cancelled
    or no-shows. Any other visit is still open.
    """
    visits = stg_appointments.where("visit_id is not null").groupBy("visit_id").agg(
        F.max(F.coalesce("is_completed", F.lit(False))).alias("held"),
        F.min(F.coalesce(F.col("status").isin(*FELL_THROUGH), F.lit(False))).alias("fell_through"),
        F.min("visit_date").alias("visit_date"),
    )
    bills = current_bills(stg_billing).groupBy("visit_id").agg(F.count("*").alias("bills"), F.sum("total_amount").cast("decimal(22,2)").alias("billed"))
    finding = F.when(F.col("held") & F.col("bills").isNull(), "unbilled").when(~F.col("held") & F.col("fell_through") & F.col("bills").isNotNull(), "billed_not_held")
    return visits.join(bills, "visit_id", "left").withColumn("finding", finding).where("finding is not null").select(
        "visit_id", "finding", "visit_date", F.coalesce("bills", F.lit(0)).cast("long").alias("bills"), "billed"
    )


def deidentified_visits(stg_appointments: DataFrame, stg_patients: DataFrame, secret: str, smallest: int = SMALLEST_GROUP) -> DataFrame:
    """Visits for research: no names, ids or dates, and no patient profile shared by fewer than ``smallest`` people.

    A profile is age group, gender and state. The state of a rare one is blanked; patients whose
    profile is rare even then are left out. ``person`` is a keyed hash of the patient_id: without
    the ``secret`` nobody can work it out, and extracts made with different secrets cannot be
    linked. Keep the secret out of reach of those who get the extract.
    """
    known = F.col("patient_id").isNotNull() & (F.col("patient_id") != UNIDENTIFIED_PATIENT)
    profile = ["age_group", "gender", "state"]
    current = [~F.coalesce("is_current", F.lit(False)), *_first(-F.unix_date("effective_date")), *(key for c in profile for key in _first(F.col(c)))]
    rank = F.struct(*(c.alias(f"k{k}") for k, c in enumerate(current)))
    people = stg_patients.where(known).groupBy("patient_id").agg(F.min_by(F.struct(*profile), rank).alias("p")).select("patient_id", "p.*")
    people = people.join(stg_appointments.select("patient_id").distinct(), "patient_id", "left_semi")

    groups = people.groupBy(*profile).agg(F.count("*").alias("n")).withColumn("shown", F.when(F.col("n") >= smallest, F.col("state")))
    rest = groups.where("shown is null").groupBy("age_group", "gender").agg((F.sum("n") >= smallest).alias("enough")).toDF("rest_age", "rest_gender", "enough")
    named = groups.select(*(F.col(c).alias(f"its_{c}") for c in profile), "shown")
    allowed = named.join(rest, F.col("its_age_group").eqNullSafe(F.col("rest_age")) & F.col("its_gender").eqNullSafe(F.col("rest_gender")), "left")
    matches = [F.col(c).eqNullSafe(F.col(f"its_{c}")) for c in profile]
    shown = people.join(allowed.where("shown is not null or enough"), matches[0] & matches[1] & matches[2])
    shown = shown.select("patient_id", "age_group", "gender", F.col("shown").alias("state"))

    inner = F.sha2(F.concat(F.lit(f"{secret}:"), F.col("patient_id")).cast("binary"), 256)
    person = F.sha2(F.concat(F.lit(f"{secret}|"), inner).cast("binary"), 256)
    return stg_appointments.join(shown, "patient_id").select(
        person.alias("person"), *profile, "visit_year", "department", "visit_type", "diagnosis_code", "status", "duration_minutes", "follow_up_needed"
    )


# Reference SQL (DuckDB): expects the staging relations as CTEs.
_BILLS_SQL = """bills AS (
  SELECT billing_id, visit_id, total_amount FROM (
    SELECT *, row_number() OVER (PARTITION BY billing_id ORDER BY loaded_at DESC NULLS LAST, total_amount DESC NULLS LAST, visit_id NULLS LAST) AS nth
    FROM stg_billing WHERE billing_id IS NOT NULL) WHERE nth = 1)"""

CHARGE_CAPTURE_AUDIT_SQL = f"""
WITH {_BILLS_SQL}, visits AS (
  SELECT visit_id, bool_or(coalesce(is_completed, false)) AS held, bool_and(coalesce(status IN ('Cancelled', 'No-Show'), false)) AS fell_through,
         min(visit_date) AS visit_date
  FROM stg_appointments WHERE visit_id IS NOT NULL GROUP BY visit_id)
SELECT v.visit_id, CASE WHEN held THEN 'unbilled' ELSE 'billed_not_held' END AS finding, visit_date, count(b.billing_id) AS bills, sum(total_amount) AS billed
FROM visits v LEFT JOIN bills b ON b.visit_id = v.visit_id
GROUP BY v.visit_id, held, fell_through, visit_date
HAVING (held AND count(b.billing_id) = 0) OR (NOT held AND fell_through AND count(b.billing_id) > 0)"""

CARE_EPISODES_SQL = f"""
WITH {_BILLS_SQL}, visits AS (
  SELECT patient_id, visit_date, visit_id FROM stg_appointments
  WHERE is_completed AND patient_id <> 'P000000000' AND visit_date IS NOT NULL),
numbered AS (
  SELECT *, CAST(sum(starts) OVER (PARTITION BY patient_id ORDER BY visit_date) AS INTEGER) AS episode FROM (
    SELECT *, CASE WHEN visit_date - lag(visit_date) OVER (PARTITION BY patient_id ORDER BY visit_date) <= 30 THEN 0 ELSE 1 END AS starts FROM visits)),
members AS (SELECT DISTINCT patient_id, episode, visit_id FROM numbered)
SELECT n.patient_id, n.episode, min(visit_date) AS start_date, max(visit_date) AS end_date, count(DISTINCT visit_id) AS visits,
       (SELECT count(DISTINCT l.lab_id) FROM stg_lab_results l JOIN members m ON m.visit_id = l.visit_id
        WHERE m.patient_id = n.patient_id AND m.episode = n.episode) AS lab_tests,
       (SELECT sum(b.total_amount) FROM bills b JOIN members m ON m.visit_id = b.visit_id
        WHERE m.patient_id = n.patient_id AND m.episode = n.episode) AS billed
FROM numbered n GROUP BY n.patient_id, n.episode"""
