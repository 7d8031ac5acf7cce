"""Staging: type and standardise each raw feed, one output row per input row.

Two profiles exist. ``model`` feeds the star schema and renames the load time
to ``loaded_at``. ``strict`` is the warehouse-side staging table: the same
rules plus range guards, the raw load-time name, the source file and the
ingestion date. Neither joins; every function is a single ``select`` after
dropping rows with a null key, so each is a narrow, fully pipelined stage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.functions import (
    age_band,
    clean_text,
    day_name,
    decimal_number,
    flag,
    quarter_label,
    safe_date,
    safe_timestamp,
    title_case,
    whole_number,
)

MODEL = "model"
STRICT = "strict"


def _t(name: str) -> Column:
    """The trimmed text of a column, empty as null."""
    return clean_text(F.col(name))


def _keyed(raw: DataFrame, key: str) -> DataFrame:
    """Trim the key and drop rows where it is null or empty."""
    return raw.withColumn(key, _t(key)).where(F.col(key).isNotNull())


def _audit(profile: str) -> list[Column]:
    """Trailing load columns of each profile."""
    if profile == MODEL:
        return [F.col("_load_timestamp").alias("loaded_at")]
    return [
        _t("_source_file").alias("_source_file"),
        F.to_date(F.col("_load_timestamp")).alias("ingestion_date"),
        F.col("_load_timestamp"),
    ]


def _check(profile: str) -> None:
    if profile not in (MODEL, STRICT):
        raise ValueError(f"unknown staging profile {profile!r}")


def stage_patients(raw: DataFrame, as_of: dt.date | str, profile: str = MODEL) -> DataFrame:
    """Patients: title-cased names, validated gender, age by year boundary, SCD dates."""
    _check(profile)
    first = title_case(_t("first_name"))
    last = title_case(_t("last_name"))
    dob = safe_date(_t("dob"))
    gender = F.upper(_t("gender"))
    base = _keyed(raw, "patient_id").select(
        "patient_id",
        first.alias("first_name"),
        last.alias("last_name"),
        dob.alias("dob"),
        gender.alias("gender"),
        title_case(_t("city")).alias("city"),
        F.upper(_t("state")).alias("state"),
        _t("zip_code").alias("zip_code"),
        title_case(_t("insurance_type")).alias("insurance_type"),
        F.upper(_t("blood_group")).alias("blood_group"),
        F.lower(_t("email")).alias("email"),
        _t("phone").alias("phone"),
        safe_date(_t("effective_date")).alias("effective_date"),
        safe_date(_t("expiry_date")).alias("expiry_date"),
        flag(_t("is_current"), "Y").alias("is_current"),
        safe_timestamp(_t("created_at")).alias("created_at"),
        *_audit(profile),
    )
    age = (F.year(F.lit(as_of).cast("date")) - F.year("dob")).cast("int")
    tail = ["loaded_at"] if profile == MODEL else ["_source_file", "ingestion_date", "_load_timestamp"]
    return base.select(
        "patient_id",
        "first_name",
        "last_name",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("full_name"),
        "dob",
        age.alias("age"),
        age_band(age).alias("age_group"),
        F.when(F.col("gender").isin("M", "F", "O"), F.col("gender")).otherwise(F.lit("U")).alias("gender"),
        "city",
        "state",
        "zip_code",
        "insurance_type",
        "blood_group",
        "email",
        "phone",
        "effective_date",
        "expiry_date",
        "is_current",
        "created_at",
        *tail,
    )


def stage_doctors(raw: DataFrame, profile: str = MODEL) -> DataFrame:
    """Doctors: title-cased names and department, typed hire date, experience, fee."""
    _check(profile)
    exp = whole_number(_t("experience_years"))
    fee = decimal_number(_t("consultation_fee"), 10, 2)
    if profile == STRICT:
        exp = F.when(exp >= 0, exp)
        fee = F.when(fee > 0, fee)
    first = title_case(_t("first_name"))
    last = title_case(_t("last_name"))
    return _keyed(raw, "doctor_id").select(
        "doctor_id",
        first.alias("first_name"),
        last.alias("last_name"),
        F.concat(first, F.lit(" "), last).alias("full_name"),
        title_case(_t("specialization")).alias("specialization"),
        title_case(_t("department")).alias("department"),
        F.upper(_t("qualification")).alias("qualification"),
        safe_date(_t("hire_date")).alias("hire_date"),
        exp.alias("experience_years"),
        fee.alias("consultation_fee"),
        flag(_t("is_active"), "Y").alias("is_active"),
        safe_timestamp(_t("created_at")).alias("created_at"),
        *_audit(profile),
    )


def stage_departments(raw: DataFrame, profile: str = MODEL) -> DataFrame:
    """Departments: title-cased name and building, whole-number floor."""
    _check(profile)
    cols = [
        "department_id",
        title_case(_t("department_name")).alias("department_name"),
        whole_number(_t("floor")).alias("floor"),
        title_case(_t("building")).alias("building"),
        _t("head_doctor_id").alias("head_doctor_id"),
    ]
    if profile == MODEL:
        cols.append(F.col("_load_timestamp").alias("loaded_at"))
    else:
        cols += [safe_date(_t("created_at")).alias("created_at"), F.col("_load_timestamp")]
    return _keyed(raw, "department_id").select(*cols)


def appointment_columns(profile: str = MODEL) -> list[Column]:
    """Typed appointment columns over raw appointment text (key already clean)."""
    visit_date = safe_date(_t("visit_date"))
    duration = whole_number(_t("duration_minutes"))
    head = [
        F.col("visit_id"),
        _t("patient_id").alias("patient_id"),
        _t("doctor_id").alias("doctor_id"),
        title_case(_t("department")).alias("department"),
        visit_date.alias("visit_date"),
        F.year(visit_date).alias("visit_year"),
        F.month(visit_date).alias("visit_month"),
    ]
    text = [
        title_case(_t("visit_type")).alias("visit_type"),
        F.upper(_t("diagnosis_code")).alias("diagnosis_code"),
        title_case(_t("diagnosis_desc")).alias("diagnosis_desc"),
        title_case(_t("status")).alias("status"),
    ]
    completed = flag(_t("status"), "COMPLETED").alias("is_completed")
    follow = flag(_t("follow_up_needed"), "Y").alias("follow_up_needed")
    created = safe_timestamp(_t("created_at")).alias("created_at")
    if profile == MODEL:
        return head + [
            quarter_label(visit_date).alias("visit_quarter"),
            day_name(visit_date).alias("visit_day_name"),
            *text,
            completed,
            duration.alias("duration_minutes"),
            follow,
            created,
        ]
    return head + [
        F.dayofmonth(visit_date).alias("visit_day"),
        day_name(visit_date).alias("visit_day_name"),
        quarter_label(visit_date).alias("visit_quarter"),
        *text,
        F.when(duration.between(1, 480), duration).alias("duration_minutes"),
        follow,
        completed,
        created,
    ]


def stage_appointments(raw: DataFrame, profile: str = MODEL) -> DataFrame:
    """Appointments: visit date and calendar parts, title-cased text, flags."""
    _check(profile)
    return _keyed(raw, "visit_id").select(*appointment_columns(profile), *_audit(profile))


def stage_labs(raw: DataFrame, profile: str = MODEL) -> DataFrame:
    """Lab results: result text, its numeric value and type, abnormal flag."""
    _check(profile)
    num = decimal_number(_t("result_value"), 10, 2)
    abnormal = flag(_t("is_abnormal"), "Y")
    cols = [
        "lab_id",
        _t("visit_id").alias("visit_id"),
        _t("patient_id").alias("patient_id"),
        title_case(_t("department")).alias("department"),
        title_case(_t("test_name")).alias("test_name"),
        safe_date(_t("test_date")).alias("test_date"),
        _t("result_value").alias("result_value"),
        num.alias("result_value_num"),
        F.when(num.isNotNull(), F.lit("NUMERIC")).otherwise(F.lit("TEXT")).alias("result_type"),
        _t("unit").alias("unit"),
        _t("normal_range").alias("normal_range"),
        abnormal.alias("is_abnormal"),
        abnormal.cast("int").alias("is_abnormal_flag"),
        _t("reviewed_by").alias("reviewed_by"),
    ]
    if profile == STRICT:
        cols.append(safe_timestamp(_t("created_at")).alias("created_at"))
    return _keyed(raw, "lab_id").select(*cols, *_audit(profile))


def coverage_pct(covered: Column, total: Column) -> Column:
    """``round(covered / total * 100, 2)`` half up; null for a zero total.

    Computed exactly in whole cents: for a = covered and b = total in cents,
    the result in hundredths is sign(a*b) * floor((2|a|*10^4 + |b|) / 2|b|).
    """
    a = (covered * 100).cast("bigint")
    b = (total * 100).cast("bigint")
    num = F.abs(a) * F.lit(20000) + F.abs(b)
    den = F.abs(b) * F.lit(2)
    hundredths = F.signum(a).cast("bigint") * F.signum(b).cast("bigint") * F.call_function("div", num, den)
    return F.when(b != 0, (hundredths.cast("decimal(38,0)") / F.lit(100)).cast("decimal(38,2)"))


def stage_billing(raw: DataFrame, profile: str = MODEL) -> DataFrame:
    """Bills: decimal amounts, coverage percentage, paid flag, collection risk."""
    _check(profile)
    total = decimal_number(_t("total_amount"), 12, 2)
    covered = decimal_number(_t("insurance_covered"), 12, 2)
    due = decimal_number(_t("patient_due"), 12, 2)
    status = F.upper(_t("payment_status"))
    labels = ("High", "Medium", "Low") if profile == MODEL else ("HIGH", "MEDIUM", "LOW")
    risk = (
        F.when(status == "OVERDUE", F.lit(labels[0]))
        .when(status == "PENDING", F.lit(labels[1]))
        .otherwise(F.lit(labels[2]))
    )
    if profile == STRICT:
        g_total = F.when(total > 0, total)
        g_covered = F.when(covered >= 0, covered)
        g_due = F.when(due >= 0, due)
    else:
        g_total, g_covered, g_due = total, covered, due
    cols = [
        "billing_id",
        _t("visit_id").alias("visit_id"),
        _t("patient_id").alias("patient_id"),
        safe_date(_t("billing_date")).alias("billing_date"),
        title_case(_t("visit_type")).alias("visit_type"),
        title_case(_t("insurance_type")).alias("insurance_type"),
        g_total.alias("total_amount"),
        g_covered.alias("insurance_covered"),
        g_due.alias("patient_due"),
        coverage_pct(covered, total).alias("coverage_pct"),
        title_case(_t("payment_status")).alias("payment_status"),
        title_case(_t("payment_method")).alias("payment_method"),
        flag(_t("payment_status"), "PAID").alias("is_paid"),
        risk.alias("collection_risk"),
    ]
    if profile == STRICT:
        cols.append(safe_timestamp(_t("created_at")).alias("created_at"))
    return _keyed(raw, "billing_id").select(*cols, *_audit(profile))


def verify_staging(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count and non-null counts of two typed columns per strict staging table.

    ``tables`` maps feed name to its strict staging relation. Each table is one
    aggregate (one pass); the six one-row results are stacked.
    """
    probes = {
        "patients": ("age", "dob"),
        "doctors": ("hire_date", "consultation_fee"),
        "departments": ("floor", "floor"),
        "appointments": ("visit_date", "visit_quarter"),
        "lab_results": ("test_date", "is_abnormal_flag"),
        "billing": ("total_amount", "coverage_pct"),
    }
    parts = []
    for name, (a, b) in probes.items():
        parts.append(
            tables[name].agg(
                F.count(F.lit(1)).alias("rows"),
                F.count(a).alias("first_filled"),
                F.count(b).alias("second_filled"),
            ).select(F.lit(name.upper()).alias("table_name"), "rows", "first_filled", "second_filled")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB) for the model profile, over raw tables as views ------------

def _stg_sql() -> dict[str, str]:
    from wardstar.functions.sqltext import date, dec, flag, pct, t, title, ts, whole

    def age_group(a: str) -> str:
        return (
            f"CASE WHEN {a} < 18 THEN 'Pediatric' WHEN {a} < 40 THEN 'Young Adult' "
            f"WHEN {a} < 60 THEN 'Middle Aged' WHEN {a} < 80 THEN 'Senior' ELSE 'Elderly' END"
        )

    patients = f"""
SELECT patient_id, first_name, last_name, first_name || ' ' || last_name AS full_name, dob,
       age, {age_group('age')} AS age_group,
       CASE WHEN g IN ('M', 'F', 'O') THEN g ELSE 'U' END AS gender,
       city, state, zip_code, insurance_type, blood_group, email, phone,
       effective_date, expiry_date, is_current, created_at, loaded_at
FROM (
  SELECT {t('patient_id')} AS patient_id, {title(t('first_name'))} AS first_name,
         {title(t('last_name'))} AS last_name, {date(t('dob'))} AS dob,
         CAST(year(DATE '{{as_of}}') - year({date(t('dob'))}) AS INTEGER) AS age,
         upper({t('gender')}) AS g, {title(t('city'))} AS city, upper({t('state')}) AS state,
         {t('zip_code')} AS zip_code, {title(t('insurance_type'))} AS insurance_type,
         upper({t('blood_group')}) AS blood_group, lower({t('email')}) AS email, {t('phone')} AS phone,
         {date(t('effective_date'))} AS effective_date, {date(t('expiry_date'))} AS expiry_date,
         {flag(t('is_current'), 'Y')} AS is_current, {ts(t('created_at'))} AS created_at,
         _load_timestamp AS loaded_at
  FROM patients) p
WHERE patient_id IS NOT NULL"""
    doctors = f"""
SELECT * FROM (
  SELECT {t('doctor_id')} AS doctor_id, {title(t('first_name'))} AS first_name,
         {title(t('last_name'))} AS last_name,
         {title(t('first_name'))} || ' ' || {title(t('last_name'))} AS full_name,
         {title(t('specialization'))} AS specialization, {title(t('department'))} AS department,
         upper({t('qualification')}) AS qualification, {date(t('hire_date'))} AS hire_date,
         {whole(t('experience_years'))} AS experience_years,
         {dec(t('consultation_fee'), 10, 2)} AS consultation_fee,
         {flag(t('is_active'), 'Y')} AS is_active, {ts(t('created_at'))} AS created_at,
         _load_timestamp AS loaded_at
  FROM doctors) d
WHERE doctor_id IS NOT NULL"""
    departments = f"""
SELECT * FROM (
  SELECT {t('department_id')} AS department_id, {title(t('department_name'))} AS department_name,
         {whole(t('floor'))} AS floor, {title(t('building'))} AS building,
         {t('head_doctor_id')} AS head_doctor_id, _load_timestamp AS loaded_at
  FROM departments) d
WHERE department_id IS NOT NULL"""
    vd = date(t("visit_date"))
    appointments = f"""
SELECT * FROM (
  SELECT {t('visit_id')} AS visit_id, {t('patient_id')} AS patient_id, {t('doctor_id')} AS doctor_id,
         {title(t('department'))} AS department, {vd} AS visit_date,
         CAST(year({vd}) AS INTEGER) AS visit_year, CAST(month({vd}) AS INTEGER) AS visit_month,
         'Q' || CAST(quarter({vd}) AS VARCHAR) AS visit_quarter, strftime({vd}, '%a') AS visit_day_name,
         {title(t('visit_type'))} AS visit_type, upper({t('diagnosis_code')}) AS diagnosis_code,
         {title(t('diagnosis_desc'))} AS diagnosis_desc, {title(t('status'))} AS status,
         {flag(t('status'), 'COMPLETED')} AS is_completed,
         {whole(t('duration_minutes'))} AS duration_minutes,
         {flag(t('follow_up_needed'), 'Y')} AS follow_up_needed,
         {ts(t('created_at'))} AS created_at, _load_timestamp AS loaded_at
  FROM appointments) a
WHERE visit_id IS NOT NULL"""
    num = dec(t("result_value"), 10, 2)
    labs = f"""
SELECT * FROM (
  SELECT {t('lab_id')} AS lab_id, {t('visit_id')} AS visit_id, {t('patient_id')} AS patient_id,
         {title(t('department'))} AS department, {title(t('test_name'))} AS test_name,
         {date(t('test_date'))} AS test_date, {t('result_value')} AS result_value,
         {num} AS result_value_num,
         CASE WHEN {num} IS NOT NULL THEN 'NUMERIC' ELSE 'TEXT' END AS result_type,
         {t('unit')} AS unit, {t('normal_range')} AS normal_range,
         {flag(t('is_abnormal'), 'Y')} AS is_abnormal,
         CAST({flag(t('is_abnormal'), 'Y')} AS INTEGER) AS is_abnormal_flag,
         {t('reviewed_by')} AS reviewed_by, _load_timestamp AS loaded_at
  FROM lab_results) l
WHERE lab_id IS NOT NULL"""
    billing = f"""
SELECT billing_id, visit_id, patient_id, billing_date, visit_type, insurance_type, total_amount,
       insurance_covered, patient_due, {pct('insurance_covered', 'total_amount')} AS coverage_pct,
       payment_status, payment_method, is_paid,
       CASE WHEN ps = 'OVERDUE' THEN 'High' WHEN ps = 'PENDING' THEN 'Medium' ELSE 'Low' END AS collection_risk,
       loaded_at
FROM (
  SELECT {t('billing_id')} AS billing_id, {t('visit_id')} AS visit_id, {t('patient_id')} AS patient_id,
         {date(t('billing_date'))} AS billing_date, {title(t('visit_type'))} AS visit_type,
         {title(t('insurance_type'))} AS insurance_type,
         {dec(t('total_amount'), 12, 2)} AS total_amount,
         {dec(t('insurance_covered'), 12, 2)} AS insurance_covered,
         {dec(t('patient_due'), 12, 2)} AS patient_due,
         {title(t('payment_status'))} AS payment_status, {title(t('payment_method'))} AS payment_method,
         {flag(t('payment_status'), 'PAID')} AS is_paid, upper({t('payment_status')}) AS ps,
         _load_timestamp AS loaded_at
  FROM billing) b
WHERE billing_id IS NOT NULL"""
    return {
        "stg_patients": patients,
        "stg_doctors": doctors,
        "stg_departments": departments,
        "stg_appointments": appointments,
        "stg_lab_results": labs,
        "stg_billing": billing,
    }


# Statements use "{as_of}" as a placeholder for the age date.
STAGING_SQL = _stg_sql()


def _strict_sql() -> dict[str, str]:
    from wardstar.functions.sqltext import date, dec, pct, t, ts, whole

    audit = f"{t('_source_file')} AS _source_file, CAST(_load_timestamp AS DATE) AS ingestion_date, _load_timestamp"
    model = STAGING_SQL
    patients = model["stg_patients"].replace(
        "effective_date, expiry_date, is_current, created_at, loaded_at\nFROM (",
        "effective_date, expiry_date, is_current, created_at, _source_file, ingestion_date, _load_timestamp\nFROM (",
    ).replace("_load_timestamp AS loaded_at\n  FROM patients", audit + "\n  FROM patients")
    doctors = f"""
SELECT doctor_id, first_name, last_name, full_name, specialization, department, qualification, hire_date,
       CASE WHEN experience_years >= 0 THEN experience_years END AS experience_years,
       CASE WHEN consultation_fee > 0 THEN consultation_fee END AS consultation_fee,
       is_active, created_at, _source_file, ingestion_date, _load_timestamp
FROM ({model['stg_doctors'].replace('_load_timestamp AS loaded_at', audit)}) d"""
    departments = model["stg_departments"].replace(
        "_load_timestamp AS loaded_at", f"{date(t('created_at'))} AS created_at, _load_timestamp"
    )
    appointments = f"""
SELECT visit_id, patient_id, doctor_id, department, visit_date, visit_year, visit_month,
       CAST(day(visit_date) AS INTEGER) AS visit_day, visit_day_name, visit_quarter, visit_type, diagnosis_code,
       diagnosis_desc, status, CASE WHEN duration_minutes BETWEEN 1 AND 480 THEN duration_minutes END AS duration_minutes,
       follow_up_needed, is_completed, created_at, {audit}
FROM ({model['stg_appointments'].replace('_load_timestamp AS loaded_at', '_load_timestamp AS loaded_at, _source_file, _load_timestamp')}) a"""
    labs = model["stg_lab_results"].replace(
        "_load_timestamp AS loaded_at", f"{ts(t('created_at'))} AS created_at, {audit}"
    )
    billing = f"""
SELECT billing_id, visit_id, patient_id, billing_date, visit_type, insurance_type,
       CASE WHEN total_amount > 0 THEN total_amount END AS total_amount,
       CASE WHEN insurance_covered >= 0 THEN insurance_covered END AS insurance_covered,
       CASE WHEN patient_due >= 0 THEN patient_due END AS patient_due,
       coverage_pct, payment_status, payment_method, is_paid, upper(collection_risk) AS collection_risk,
       created_at, _source_file, ingestion_date, _load_timestamp
FROM ({model['stg_billing'].replace('loaded_at\nFROM (', 'created_at, _source_file, ingestion_date, _load_timestamp\nFROM (').replace('_load_timestamp AS loaded_at', f"{ts(t('created_at'))} AS created_at, {audit}")}) b"""
    return {
        "stg_patients_strict": patients,
        "stg_doctors_strict": doctors,
        "stg_departments_strict": departments,
        "stg_appointments_strict": appointments,
        "stg_lab_results_strict": labs,
        "stg_billing_strict": billing,
    }


STRICT_STAGING_SQL = _strict_sql()

STAGING_VERIFICATION_SQL = """
SELECT 'PATIENTS' AS table_name, count(*) AS rows, count(age) AS first_filled, count(dob) AS second_filled FROM stg_patients_strict
UNION ALL SELECT 'DOCTORS', count(*), count(hire_date), count(consultation_fee) FROM stg_doctors_strict
UNION ALL SELECT 'DEPARTMENTS', count(*), count(floor), count(floor) FROM stg_departments_strict
UNION ALL SELECT 'APPOINTMENTS', count(*), count(visit_date), count(visit_quarter) FROM stg_appointments_strict
UNION ALL SELECT 'LAB_RESULTS', count(*), count(test_date), count(is_abnormal_flag) FROM stg_lab_results_strict
UNION ALL SELECT 'BILLING', count(*), count(total_amount), count(coverage_pct) FROM stg_billing_strict"""
