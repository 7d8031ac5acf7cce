"""Referential integrity across feeds, the declared check suite, and payer rules."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.functions import decimal_number
from wardstar.operators.checks import Check, run_checks

# Status, flag and payment values each check accepts.
VISIT_STATUSES = ("Completed", "Cancelled", "No-Show", "Pending")
ABNORMAL_FLAGS = ("Y", "N")
PAYMENT_STATUSES = ("Paid", "Pending", "Overdue", "Waived")
GENDERS = ("M", "F", "O", "U")
VISIT_TYPES = ("Opd", "Ipd", "Emergency", "Telehealth")

# The declared checks: 26 not-null, 13 unique and 6 accepted-values.
CHECKS = (
    Check("not_null", "patients", "patient_id"),
    Check("unique", "patients", "patient_id"),
    Check("not_null", "doctors", "doctor_id"),
    Check("unique", "doctors", "doctor_id"),
    Check("not_null", "departments", "department_id"),
    Check("unique", "departments", "department_id"),
    Check("not_null", "appointments", "visit_id"),
    Check("unique", "appointments", "visit_id"),
    Check("not_null", "appointments", "patient_id"),
    Check("not_null", "appointments", "doctor_id"),
    Check("accepted_values", "appointments", "status", VISIT_STATUSES),
    Check("not_null", "lab_results", "lab_id"),
    Check("unique", "lab_results", "lab_id"),
    Check("accepted_values", "lab_results", "is_abnormal", ABNORMAL_FLAGS),
    Check("not_null", "billing", "billing_id"),
    Check("unique", "billing", "billing_id"),
    Check("accepted_values", "billing", "payment_status", PAYMENT_STATUSES),
    Check("not_null", "dim_patient", "patient_key"),
    Check("unique", "dim_patient", "patient_key"),
    Check("not_null", "dim_patient", "patient_id"),
    Check("not_null", "dim_patient", "age"),
    Check("accepted_values", "dim_patient", "gender", GENDERS),
    Check("not_null", "dim_doctor", "doctor_key"),
    Check("unique", "dim_doctor", "doctor_key"),
    Check("not_null", "dim_doctor", "doctor_id"),
    Check("not_null", "dim_department", "department_key"),
    Check("unique", "dim_department", "department_key"),
    Check("not_null", "dim_date", "date_key"),
    Check("unique", "dim_date", "date_key"),
    Check("not_null", "dim_date", "year"),
    Check("not_null", "fact_visits", "visit_key"),
    Check("unique", "fact_visits", "visit_key"),
    Check("not_null", "fact_visits", "visit_id"),
    Check("not_null", "fact_visits", "patient_key"),
    Check("not_null", "fact_visits", "doctor_key"),
    Check("not_null", "fact_visits", "date_key"),
    Check("accepted_values", "fact_visits", "visit_type", VISIT_TYPES),
    Check("not_null", "fact_billing", "billing_key"),
    Check("unique", "fact_billing", "billing_key"),
    Check("not_null", "fact_billing", "visit_key"),
    Check("not_null", "fact_billing", "total_amount"),
    Check("not_null", "fact_lab_results", "lab_key"),
    Check("unique", "fact_lab_results", "lab_key"),
    Check("not_null", "fact_lab_results", "visit_key"),
    Check("accepted_values", "fact_lab_results", "is_abnormal_flag", (0, 1)),
)


def check_suite(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Failures of every declared check over raw tables and star relations."""
    return run_checks(tables, CHECKS)


# (child table, child column, parent table, parent column, compare as name)
REFERENCES = (
    ("appointments", "patient_id", "patients", "patient_id", False),
    ("appointments", "doctor_id", "doctors", "doctor_id", False),
    ("appointments", "department", "departments", "department_name", True),
    ("lab_results", "visit_id", "appointments", "visit_id", False),
    ("lab_results", "patient_id", "patients", "patient_id", False),
    ("lab_results", "reviewed_by", "doctors", "doctor_id", False),
    ("billing", "visit_id", "appointments", "visit_id", False),
    ("billing", "patient_id", "patients", "patient_id", False),
    ("departments", "head_doctor_id", "doctors", "doctor_id", False),
)


def _norm(c: Column, as_name: bool) -> Column:
    t = F.trim(c)
    return F.upper(t) if as_name else t


def orphan_references(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Per reference: rows checked, rows pointing nowhere and distinct such values.

    Child values are first counted per distinct value (combined map-side, so a
    hot value costs one row per task); only the distinct values meet the
    parent keys in an anti join.
    """
    parts = []
    for child, ccol, parent, pcol, as_name in REFERENCES:
        vals = (
            raw[child]
            .select(_norm(F.col(ccol), as_name).alias("_v"))
            .where(F.col("_v").isNotNull() & (F.col("_v") != ""))
            .groupBy("_v")
            .agg(F.count(F.lit(1)).alias("_n"))
        )
        keys = raw[parent].select(_norm(F.col(pcol), as_name).alias("_k")).where(F.col("_k").isNotNull()).distinct()
        marked = vals.join(keys, vals["_v"] == keys["_k"], "left")
        lost = F.col("_k").isNull()
        parts.append(
            marked.agg(
                F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("checked"),
                F.coalesce(F.sum(F.when(lost, F.col("_n"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
                F.count_if(lost).alias("orphan_values"),
            ).select(F.lit(f"{child}.{ccol}").alias("reference"), "checked", "orphan_rows", "orphan_values")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def bill_visit_patient_mismatch(billing: DataFrame, appointments: DataFrame) -> DataFrame:
    """Bills whose patient is not among the patients recorded for the billed visit."""
    vp = (
        appointments.select(F.trim("visit_id").alias("visit_id"), F.trim("patient_id").alias("patient_id"))
        .where(F.col("visit_id").isNotNull() & F.col("patient_id").isNotNull())
        .distinct()
    )
    bills = (
        billing.select(
            F.trim("billing_id").alias("billing_id"), F.trim("visit_id").alias("visit_id"), F.trim("patient_id").alias("patient_id")
        )
        .where(F.col("billing_id").isNotNull() & F.col("visit_id").isNotNull() & F.col("patient_id").isNotNull())
        .distinct()
    )
    known = vp.select("visit_id").distinct()
    candidates = bills.join(known, "visit_id", "left_semi").join(vp, ["visit_id", "patient_id"], "left_anti")
    # Patient lists are built only for visits that have a mismatching bill.
    lists = (
        vp.join(candidates.select("visit_id").distinct(), "visit_id", "left_semi")
        .groupBy("visit_id")
        .agg(F.array_sort(F.collect_list("patient_id")).alias("visit_patients"))
    )
    return candidates.join(lists, "visit_id", "left").select("billing_id", "visit_id", "patient_id", "visit_patients")


# Share of a bill's total each payer covers.
PAYER_RATES = {"PRIVATE": "0.80", "MEDICARE": "0.75", "MEDICAID": "0.90", "GOVERNMENT": "0.85", "UNINSURED": "0"}


def coverage_split(billing: DataFrame) -> DataFrame:
    """Expected covered and due parts of each bill from fixed payer rates."""
    payer = F.upper(F.trim("insurance_type"))
    rate = None
    for name, r in PAYER_RATES.items():
        lit = F.lit(r).cast("decimal(3,2)")
        rate = F.when(payer == name, lit) if rate is None else rate.when(payer == name, lit)
    total = decimal_number(F.trim("total_amount"), 12, 2)
    covered = decimal_number(F.trim("insurance_covered"), 12, 2)
    due = decimal_number(F.trim("patient_due"), 12, 2)
    exp_cov = F.round(total * rate, 2).cast("decimal(12,2)")
    exp_due = (total - exp_cov).cast("decimal(12,2)")
    matches = F.when(
        exp_cov.isNotNull() & exp_due.isNotNull(),
        F.coalesce((exp_cov == covered) & (exp_due == due), F.lit(False)),
    )
    return billing.where(F.col("billing_id").isNotNull()).select(
        "billing_id",
        "insurance_type",
        total.alias("total_amount"),
        exp_cov.alias("expected_covered"),
        exp_due.alias("expected_due"),
        matches.alias("matches"),
    )


_PLAIN = r"[+-]?[0-9]+(?:\.[0-9]+)?"
_RANGE = rf"^({_PLAIN})-({_PLAIN})$"


def lab_range_check(labs: DataFrame) -> DataFrame:
    """Parse ``lo-hi`` normal ranges and flag numeric results outside them."""
    value = F.when(F.trim("result_value").rlike(rf"^{_PLAIN}$"), F.trim("result_value")).try_cast("double")
    rng = F.trim("normal_range")
    ok = rng.rlike(_RANGE)
    low = F.when(ok, F.regexp_extract(rng, _RANGE, 1)).try_cast("double")
    high = F.when(ok, F.regexp_extract(rng, _RANGE, 2)).try_cast("double")
    return labs.where(F.col("lab_id").isNotNull()).select(
        "lab_id",
        value.alias("value"),
        low.alias("range_low"),
        high.alias("range_high"),
        ((value < low) | (value > high)).alias("out_of_range"),
        F.coalesce(F.upper(F.trim("is_abnormal")) == "Y", F.lit(False)).alias("flagged"),
    )


# Reference SQL (DuckDB) over the raw tables as views --------------------------------

def _sql_list(values) -> str:
    return ", ".join(f"'{v}'" if isinstance(v, str) else str(v) for v in values)


CHECK_NOT_NULL_SQL = "SELECT * FROM appointments WHERE patient_id IS NULL"
CHECK_UNIQUE_SQL = """
SELECT visit_id, count(*) AS n FROM appointments WHERE visit_id IS NOT NULL GROUP BY visit_id HAVING count(*) > 1"""
CHECK_ACCEPTED_VALUES_SQL = f"""
SELECT status, count(*) AS n FROM appointments
WHERE status IS NOT NULL AND status NOT IN ({_sql_list(VISIT_STATUSES)}) GROUP BY status"""


def check_suite_sql() -> str:
    """One SELECT per declared check, stacked (relations as views or CTEs)."""
    parts = []
    for c in CHECKS:
        head = f"SELECT '{c.name}' AS \"check\", '{c.kind}' AS kind, '{c.relation}' AS relation, '{c.column}' AS column_name, "
        if c.kind == "not_null":
            body = f"count(*) FILTER (WHERE {c.column} IS NULL) AS failures FROM {c.relation}"
        elif c.kind == "unique":
            body = (
                f"count(*) AS failures FROM (SELECT {c.column} FROM {c.relation} WHERE {c.column} IS NOT NULL "
                f"GROUP BY {c.column} HAVING count(*) > 1)"
            )
        else:
            body = (
                f"count(DISTINCT {c.column}) AS failures FROM {c.relation} "
                f"WHERE {c.column} IS NOT NULL AND {c.column} NOT IN ({_sql_list(c.values)})"
            )
        parts.append(head + body)
    stacked = "\nUNION ALL ".join(parts)
    return f'SELECT "check", kind, relation, column_name, failures, failures = 0 AS passed FROM ({stacked})'


def orphan_references_sql() -> str:
    parts = []
    for child, ccol, parent, pcol, as_name in REFERENCES:
        norm = (lambda c: f"upper(trim({c}, ' '))") if as_name else (lambda c: f"trim({c}, ' ')")
        parts.append(
            f"""SELECT '{child}.{ccol}' AS reference, count(*) AS checked,
       count(*) FILTER (WHERE k.v IS NULL) AS orphan_rows,
       count(DISTINCT CASE WHEN k.v IS NULL THEN c.v END) AS orphan_values
FROM (SELECT {norm(ccol)} AS v FROM {child}) c
LEFT JOIN (SELECT DISTINCT {norm(pcol)} AS v FROM {parent} WHERE {pcol} IS NOT NULL) k ON c.v = k.v
WHERE c.v IS NOT NULL AND c.v <> ''"""
        )
    return "\nUNION ALL ".join(parts)


BILL_VISIT_PATIENT_MISMATCH_SQL = """
WITH vp AS (SELECT DISTINCT trim(visit_id, ' ') AS visit_id, trim(patient_id, ' ') AS patient_id FROM appointments
            WHERE visit_id IS NOT NULL AND patient_id IS NOT NULL),
     lists AS (SELECT visit_id, list_sort(list(patient_id)) AS visit_patients FROM vp GROUP BY visit_id),
     b AS (SELECT DISTINCT trim(billing_id, ' ') AS billing_id, trim(visit_id, ' ') AS visit_id,
                  trim(patient_id, ' ') AS patient_id FROM billing
           WHERE billing_id IS NOT NULL AND visit_id IS NOT NULL AND patient_id IS NOT NULL)
SELECT b.billing_id, b.visit_id, b.patient_id, l.visit_patients
FROM b JOIN lists l ON b.visit_id = l.visit_id
WHERE NOT list_contains(l.visit_patients, b.patient_id)"""


def coverage_split_sql() -> str:
    from wardstar.functions.sqltext import dec, t

    rates = " ".join(f"WHEN '{k}' THEN CAST('{v}' AS DECIMAL(3,2))" for k, v in PAYER_RATES.items())
    return f"""
SELECT billing_id, insurance_type, total_amount, expected_covered, expected_due,
       CASE WHEN expected_covered IS NULL OR expected_due IS NULL THEN NULL
            ELSE coalesce(expected_covered = covered AND expected_due = due, false) END AS matches
FROM (
  SELECT billing_id, insurance_type, total_amount, covered, due, expected_covered,
         CAST(total_amount - expected_covered AS DECIMAL(12,2)) AS expected_due
  FROM (
    SELECT billing_id, insurance_type, {dec(t('total_amount'), 12, 2)} AS total_amount,
           {dec(t('insurance_covered'), 12, 2)} AS covered, {dec(t('patient_due'), 12, 2)} AS due,
           CAST(round({dec(t('total_amount'), 12, 2)} * (CASE upper(trim(insurance_type, ' ')) {rates} END), 2) AS DECIMAL(12,2))
             AS expected_covered
    FROM billing WHERE billing_id IS NOT NULL) x) y"""


LAB_RANGE_CHECK_SQL = r"""
SELECT lab_id, value, lo AS range_low, hi AS range_high, value < lo OR value > hi AS out_of_range,
       coalesce(upper(trim(is_abnormal, ' ')) = 'Y', false) AS flagged
FROM (
  SELECT lab_id, is_abnormal,
         CASE WHEN regexp_full_match(trim(result_value, ' '), '[+-]?[0-9]+(\.[0-9]+)?')
              THEN CAST(trim(result_value, ' ') AS DOUBLE) END AS value,
         CASE WHEN regexp_full_match(trim(normal_range, ' '), '[+-]?[0-9]+(\.[0-9]+)?-[+-]?[0-9]+(\.[0-9]+)?')
              THEN CAST(regexp_extract(trim(normal_range, ' '), '^([+-]?[0-9]+(\.[0-9]+)?)-', 1) AS DOUBLE) END AS lo,
         CASE WHEN regexp_full_match(trim(normal_range, ' '), '[+-]?[0-9]+(\.[0-9]+)?-[+-]?[0-9]+(\.[0-9]+)?')
              THEN CAST(regexp_extract(trim(normal_range, ' '), '-([+-]?[0-9]+(\.[0-9]+)?)$', 1) AS DOUBLE) END AS hi
  FROM lab_results WHERE lab_id IS NOT NULL) r"""
