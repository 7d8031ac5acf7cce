"""Runnable jobs: each takes a session and a data folder and returns a DataFrame.

A data folder holds one Parquet table per feed (``patients.parquet`` and so on).
The jobs fix the business dates the reports are stated for: ages are taken
on ``AS_OF`` and loads are stamped ``LOADED_AT``. Jobs that must write (exports,
snapshots, star builds) write under a fresh folder of the session's shared
checkpoint root and return what they wrote.
"""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession

from wardstar.plans import care, no_shows, reports, staging, star
from wardstar.sources.feeds import read_all_raw, read_raw

# Date the staged ages and ingest ages are taken on: the day before the first load.
AS_OF = dt.date(2025, 1, 1)
# Date the ages of the research extract are taken on: the last day of its visits.
EXTRACT_AGES_ON = dt.date(2024, 12, 31)
# Load time stamped on rows landed by the loaders and the full refresh.
LOADED_AT = dt.datetime(2025, 1, 2, 0, 0, 0)


def _star(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return star.relations(spark, read_all_raw(spark, data_dir), AS_OF)


# Staging, model profile -------------------------------------------------------------

def stg_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged patients (model profile): typed, title-cased, gender validated, age by year boundary."""
    return staging.stage_patients(read_raw(spark, data_dir, "patients"), AS_OF)


def stg_doctors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged doctors (model profile): typed hire date, experience, fee and active flag."""
    return staging.stage_doctors(read_raw(spark, data_dir, "doctors"))


def stg_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged departments (model profile): title-cased names, whole-number floor."""
    return staging.stage_departments(read_raw(spark, data_dir, "departments"))


def stg_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged appointments (model profile): visit date parts, title-cased text, flags, duration."""
    return staging.stage_appointments(read_raw(spark, data_dir, "appointments"))


def stg_lab_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged lab results (model profile): result text, numeric value and type, abnormal flag."""
    return staging.stage_labs(read_raw(spark, data_dir, "lab_results"))


def stg_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged bills (model profile): decimal amounts, coverage percentage, paid flag, risk."""
    return staging.stage_billing(read_raw(spark, data_dir, "billing"))


# Staging, strict profile ------------------------------------------------------------

def stg_patients_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse-side patient staging table: model rules plus source file and ingestion date."""
    return staging.stage_patients(read_raw(spark, data_dir, "patients"), AS_OF, staging.STRICT)


def stg_doctors_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse-side doctor staging table: negative experience and non-positive fees nulled."""
    return staging.stage_doctors(read_raw(spark, data_dir, "doctors"), staging.STRICT)


def stg_departments_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse-side department staging table: creation date kept as a date."""
    return staging.stage_departments(read_raw(spark, data_dir, "departments"), staging.STRICT)


def stg_appointments_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse-side appointment staging table: day of month, 1-480 minute duration guard."""
    return staging.stage_appointments(read_raw(spark, data_dir, "appointments"), staging.STRICT)


def stg_lab_results_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse-side lab staging table: creation time, source file and ingestion date kept."""
    return staging.stage_labs(read_raw(spark, data_dir, "lab_results"), staging.STRICT)


def stg_billing_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse-side billing staging table: amount guards and upper-case risk labels."""
    return staging.stage_billing(read_raw(spark, data_dir, "billing"), staging.STRICT)


def staging_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and two filled-column counts per strict staging table, stacked."""
    stg = star.stage_all(read_all_raw(spark, data_dir), AS_OF, staging.STRICT)
    return staging.verify_staging({name[4:]: df for name, df in stg.items()})


# Star schema ------------------------------------------------------------------------

def dim_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient dimension: every staged version keyed by patient id and effective date."""
    return _star(spark, data_dir)["dim_patient"]


def dim_doctor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Doctor dimension keyed by a hash of the doctor id."""
    return _star(spark, data_dir)["dim_doctor"]


def dim_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department dimension keyed by a hash of the department id."""
    return _star(spark, data_dir)["dim_department"]


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar dimension: one row per day of 2021-2024."""
    return _star(spark, data_dir)["dim_date"]


def fact_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visit fact with patient, doctor, department and date keys."""
    return _star(spark, data_dir)["fact_visits"]


def fact_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billing fact with patient, visit and date keys and the uncovered amount."""
    return _star(spark, data_dir)["fact_billing"]


def fact_lab_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lab fact with patient, visit and date keys."""
    return _star(spark, data_dir)["fact_lab_results"]


# Reports ----------------------------------------------------------------------------

def visits_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline KPI: visits and mean duration by year and quarter."""
    return reports.visits_by_quarter(_star(spark, data_dir)["fact_visits"])


def billing_by_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bills rolled up to one row per visit."""
    return reports.billing_by_visit(_star(spark, data_dir)["fact_billing"])


def revenue_by_department_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billed, covered and due amounts by the billed visit's department and quarter."""
    s = _star(spark, data_dir)
    return reports.revenue_by_department_quarter(s["fact_billing"], s["stg_appointments"])


def abnormal_lab_rate_by_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of abnormal lab results by department and test."""
    return reports.abnormal_lab_rate_by_test(_star(spark, data_dir)["fact_lab_results"])


def doctor_workload_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per doctor and month: visits, completed, no-shows, mean duration, patients."""
    return reports.doctor_workload_monthly(_star(spark, data_dir)["fact_visits"])


def status_mix_by_visit_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status shares within each visit type and year."""
    return reports.status_mix_by_visit_type(_star(spark, data_dir)["fact_visits"])


def collection_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receivables by payer, payment status and collection risk."""
    return reports.collection_risk_summary(_star(spark, data_dir)["fact_billing"])


def patient_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-patient visits, bills and lab tests, each fact aggregated on its own."""
    s = _star(spark, data_dir)
    return reports.patient_activity_summary(s["fact_visits"], s["fact_billing"], s["fact_lab_results"])


def follow_up_rate_by_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of completed visits needing follow-up, by diagnosis code."""
    return reports.follow_up_rate_by_diagnosis(_star(spark, data_dir)["fact_visits"])


def department_daily_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits per calendar day and department, zero-filled."""
    s = _star(spark, data_dir)
    return reports.department_daily_visits(s["dim_department"], s["fact_visits"])


def approx_distinct_patients_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct patients per month (exact for small months)."""
    return reports.approx_distinct_patients_by_month(_star(spark, data_dir)["fact_visits"])


def billing_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile bill totals per visit type."""
    return reports.billing_amount_quantiles(_star(spark, data_dir)["fact_billing"])


# Profiling and data tests -----------------------------------------------------------

def _feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    from wardstar.sources.feeds import FEEDS

    return {name: read_raw(spark, data_dir, name).select(*f.columns) for name, f in FEEDS.items()}


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw feed: total rows, null keys and duplicate keys."""
    from wardstar.operators.profile import quality_reports
    from wardstar.sources.feeds import FEEDS

    feeds = _feeds(spark, data_dir)
    return quality_reports({name: (feeds[name], f.key) for name, f in FEEDS.items()})


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count and percentage of every raw column that holds nulls."""
    from wardstar.operators.profile import null_profiles

    return null_profiles(read_all_raw(spark, data_dir))


def duplicate_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys with two or more distinct row versions in a raw feed."""
    from wardstar.operators.profile import duplicate_key_conflicts as conflicts
    from wardstar.sources.feeds import FEEDS

    parts = [conflicts(df, name, FEEDS[name].key, list(FEEDS[name].columns)) for name, df in _feeds(spark, data_dir).items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def row_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each raw table plus the total."""
    from wardstar.operators.profile import row_counts

    return row_counts(read_all_raw(spark, data_dir))


# Moment the freshness report is taken at.
FRESHNESS_AS_OF = dt.datetime(2025, 6, 1, 0, 0, 0)


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest load time per raw table and its age in hours."""
    from wardstar.operators.profile import freshness

    return freshness(read_all_raw(spark, data_dir), FRESHNESS_AS_OF)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw appointment rows whose patient id is null."""
    from wardstar.operators.checks import not_null

    return not_null(read_raw(spark, data_dir, "appointments"), "patient_id")


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw visit ids found on more than one row."""
    from wardstar.operators.checks import unique

    return unique(read_raw(spark, data_dir, "appointments").select("visit_id"), "visit_id")


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw appointment statuses outside the accepted list."""
    from wardstar.operators.checks import accepted_values
    from wardstar.plans.integrity import VISIT_STATUSES

    return accepted_values(read_raw(spark, data_dir, "appointments").select("status"), "status", VISIT_STATUSES)


def check_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure counts of the 45 declared checks on raw tables and the star."""
    from wardstar.plans.integrity import check_suite as suite

    raw = read_all_raw(spark, data_dir)
    return suite({**raw, **star.relations(spark, raw, AS_OF)})


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reference between feeds: rows and values pointing to missing keys."""
    from wardstar.plans.integrity import orphan_references as orphans

    return orphans(read_all_raw(spark, data_dir))


def bill_visit_patient_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bills whose patient is not a patient of the billed visit."""
    from wardstar.plans.integrity import bill_visit_patient_mismatch as mismatch

    return mismatch(read_raw(spark, data_dir, "billing"), read_raw(spark, data_dir, "appointments"))


def coverage_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected covered and due parts of each bill from fixed payer rates."""
    from wardstar.plans.integrity import coverage_split as split

    return split(read_raw(spark, data_dir, "billing"))


def lab_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed normal ranges and out-of-range flags of lab results."""
    from wardstar.plans.integrity import lab_range_check as ranges

    return ranges(read_raw(spark, data_dir, "lab_results"))


# Governance -------------------------------------------------------------------------

# Reader identity the governed jobs are shown for.
READER_ROLE = "developer"
READER_USER = "D0000001"
MASKED_ROLE = "analyst"
PREVIEW_ROWS = 5


def access_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (doctor, patient) pairs seen in visits."""
    from wardstar.operators.governance import access_map as amap

    return amap(_star(spark, data_dir)["fact_visits"])


def governed_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits as the configured reader role and user may see them."""
    from wardstar.operators.governance import access_map as amap, filter_rows

    visits = _star(spark, data_dir)["fact_visits"]
    return filter_rows(visits, amap(visits), READER_ROLE, READER_USER)


def governed_patient_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient dimension with email, phone and birth date masked."""
    from wardstar.operators.governance import apply_masks

    return apply_masks(_star(spark, data_dir)["dim_patient"], MASKED_ROLE)


def patient_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """First rows of the governed patient view in a repeatable order."""
    from wardstar.operators.governance import apply_masks, preview

    view = apply_masks(_star(spark, data_dir)["dim_patient"], MASKED_ROLE)
    return preview(view, PREVIEW_ROWS, "patient_key", ["patient_id", "first_name", "last_name", "email", "phone", "dob"])


# Ingest -----------------------------------------------------------------------------

def _ingest(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    from wardstar.plans.ingest import ingest_to_csv
    from wardstar.session import run_folder

    return ingest_to_csv(spark, read_raw(spark, data_dir, feed), feed, AS_OF, run_folder(spark, f"ingest-{feed}"))


def ingest_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned patient feed, landed as CSV and read back."""
    return _ingest(spark, data_dir, "patients")


def ingest_doctors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned doctor feed, landed as CSV and read back."""
    return _ingest(spark, data_dir, "doctors")


def ingest_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned department feed, landed as CSV and read back."""
    return _ingest(spark, data_dir, "departments")


def ingest_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned appointment feed, landed as CSV and read back."""
    return _ingest(spark, data_dir, "appointments")


def ingest_lab_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned lab feed, landed as CSV and read back."""
    return _ingest(spark, data_dir, "lab_results")


def ingest_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned billing feed, landed as CSV and read back."""
    return _ingest(spark, data_dir, "billing")


def ingest_all_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest of all six feeds: key profile and rows written per feed."""
    from wardstar.plans.ingest import ingest_all
    from wardstar.session import run_folder

    return ingest_all(spark, read_all_raw(spark, data_dir), AS_OF, run_folder(spark, "ingest-all"))


# Loading and export -----------------------------------------------------------------

def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    from wardstar.sources.feeds import read_table

    return read_table(spark, data_dir, "feed_files")


def csv_typed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered appointment records by position with declared types."""
    from wardstar.plans.loading import typed_scan

    return typed_scan(_lines(spark, data_dir))


def csv_raw_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered appointment records as text by header name."""
    from wardstar.plans.loading import raw_scan

    return raw_scan(_lines(spark, data_dir))


def raw_bulk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load of all delivered files into raw tables; returns the quarantined records."""
    from wardstar.plans.loading import bulk_load
    from wardstar.session import run_folder

    return bulk_load(spark, _lines(spark, data_dir), LOADED_AT, run_folder(spark, "bulk-load"))


def delivery_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take in all delivered files, rebuild the star and compare the 45 checks with before."""
    from wardstar.plans.delivery import take_delivery
    from wardstar.session import run_folder

    return take_delivery(spark, read_all_raw(spark, data_dir), _lines(spark, data_dir), AS_OF, LOADED_AT, run_folder(spark, "delivery"))


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: records loaded and rejected."""
    from wardstar.plans.loading import load_audit as audit

    return audit(_lines(spark, data_dir))


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appointments written as headered CSV and read back as text."""
    from wardstar.plans.export import export_round_trip
    from wardstar.session import run_folder

    return export_round_trip(spark, read_raw(spark, data_dir, "appointments"), run_folder(spark, "csv-export"))


def chunked_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw table exported as CSV chunks of at most 400,000 rows."""
    from wardstar.plans.export import export_tables
    from wardstar.session import run_folder

    return export_tables(spark, read_all_raw(spark, data_dir), run_folder(spark, "chunked-export"))


def build_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 13 staging and star relations written; row count of each."""
    from wardstar.session import run_folder

    return star.build_star(spark, read_all_raw(spark, data_dir), AS_OF, run_folder(spark, "star"))


# Changes, snapshots and streaming ---------------------------------------------------

def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    from wardstar.sources.feeds import read_table

    return read_table(spark, data_dir, "appointment_changes")


def merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged appointments with all appointment changes merged in."""
    from wardstar.plans.changes import merge_appointments

    return merge_appointments(stg_appointments(spark, data_dir), _changes(spark, data_dir))


def fact_visits_after_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visit fact rebuilt over the merged appointments."""
    from wardstar.plans import marts
    from wardstar.plans.changes import merge_appointments

    s = _star(spark, data_dir)
    merged = merge_appointments(s["stg_appointments"], _changes(spark, data_dir))
    return marts.fact_visits(merged, s["stg_patients"], s["stg_doctors"], s["stg_departments"])


def _daily_snapshots(spark: SparkSession, data_dir: str) -> tuple[str, list[dt.date]]:
    from wardstar.plans.changes import publish_daily_snapshots
    from wardstar.session import run_folder

    root = run_folder(spark, "appointment-snapshots")
    return root, publish_daily_snapshots(spark, stg_appointments(spark, data_dir), _changes(spark, data_dir), root)


def snapshot_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged appointments at the end of the middle arrival day of the changes."""
    from wardstar.plans.changes import read_daily_snapshot

    root, days = _daily_snapshots(spark, data_dir)
    return read_daily_snapshot(spark, root, days[len(days) // 2])


def snapshot_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day retention as of the last arrival day; kept snapshots and sizes."""
    from wardstar.plans.changes import daily_snapshots, retain_daily_snapshots

    root, days = _daily_snapshots(spark, data_dir)
    retain_daily_snapshots(spark, root, days[-1])
    return daily_snapshots(spark, root)


def _sync(spark: SparkSession, data_dir: str, with_kpi: bool) -> tuple[str, str]:
    from wardstar.session import run_folder
    from wardstar.sources.feeds import table_path
    from wardstar.streaming.appointments import sync_appointments

    base = run_folder(spark, "appointment-sync")
    src = table_path(data_dir, "appointment_changes")
    schema = spark.read.parquet(src).schema
    sync_appointments(
        spark,
        src,
        schema,
        stg_appointments(spark, data_dir),
        f"{base}/target",
        f"{base}/checkpoint",
        kpi_root=f"{base}/kpi" if with_kpi else None,
    )
    return base, f"{base}/target"


def incremental_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged appointments kept current by the change stream."""
    from wardstar.streaming.appointments import read_current

    _, target = _sync(spark, data_dir, with_kpi=False)
    return read_current(spark, target)


def hourly_appointment_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the sync of each clock hour did to the staged appointments, and which versions are kept."""
    from wardstar.streaming.appointments import sync_runs

    return sync_runs(spark, _sync(spark, data_dir, with_kpi=False)[1])


def live_visits_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly KPI republished by the change stream, final state."""
    from wardstar.operators.history import read_snapshot, snapshots

    base, _ = _sync(spark, data_dir, with_kpi=True)
    kpi_root = f"{base}/kpi"
    return read_snapshot(spark, kpi_root, snapshots(spark, kpi_root)[-1]).orderBy(
        "visit_year", "visit_quarter"
    )


# History, recovery and layout -------------------------------------------------------

def patient_scd2_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient versions whenever insurer or address changes."""
    from wardstar.plans.history_scd import patient_history

    return patient_history(stg_patients(spark, data_dir))


def point_in_time_patient_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each visit with the patient version valid on its date."""
    from wardstar.plans.history_scd import patient_history, version_on_visit_date

    return version_on_visit_date(stg_appointments(spark, data_dir), patient_history(stg_patients(spark, data_dir)))


def recovery_drill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of a snapshot, delete and restore drill on the visit fact."""
    from wardstar.plans.recovery import delete_and_restore
    from wardstar.session import run_folder

    return delete_and_restore(spark, _star(spark, data_dir)["fact_visits"], run_folder(spark, "recovery"))


def _clustered(spark: SparkSession, data_dir: str) -> tuple[str, DataFrame]:
    from wardstar.plans.recovery import write_fact_layout
    from wardstar.session import run_folder

    root = run_folder(spark, "clustered")
    return root, write_fact_layout(spark, _star(spark, data_dir), root)


def clustered_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three facts written range-clustered; rows and files per table."""
    return _clustered(spark, data_dir)[1]


def clustering_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per written fact file: key range and whether it overlaps another."""
    from wardstar.operators.layout import clustering_report as report
    from wardstar.operators.layout import read_clustered
    from wardstar.plans.recovery import FACT_CLUSTER_KEYS

    root, _ = _clustered(spark, data_dir)
    s = _star(spark, data_dir)
    return report(
        {name: (read_clustered(spark, f"{root}/{name}", s[name].schema), keys) for name, keys in FACT_CLUSTER_KEYS.items()}
    )


def end_to_end_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, land as raw text and rebuild the star; row count per relation."""
    from wardstar.plans.refresh import refresh
    from wardstar.session import run_folder

    return refresh(spark, read_all_raw(spark, data_dir), AS_OF, LOADED_AT, run_folder(spark, "refresh"))


# Reference SQL (DuckDB) of the jobs above, over the raw tables as views ------------

def _feed_union(template) -> str:
    from wardstar.sources.feeds import FEEDS

    return "\nUNION ALL ".join(template(name, f) for name, f in FEEDS.items())


def quality_report_sql() -> str:
    """Reference SQL of :func:`quality_report`."""
    return _feed_union(
        lambda n, f: f"SELECT '{n}' AS table_name, count(*) AS total, count(*) FILTER (WHERE {f.key} IS NULL) AS null_keys, "
        f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT {f.key} FROM {n})) AS duplicates FROM {n}"
    )


def null_profile_sql() -> str:
    """Reference SQL of :func:`null_profile`."""
    from wardstar.sources.feeds import FEEDS

    parts = []
    for n, f in FEEDS.items():
        for c in f.raw_columns:
            parts.append(
                f"SELECT '{n}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
                f"CAST(round(CAST(count(*) FILTER (WHERE {c} IS NULL) AS DECIMAL(38,6)) * 100 / count(*), 1) AS DOUBLE) AS null_pct FROM {n}"
            )
    return "SELECT * FROM (" + "\nUNION ALL ".join(parts) + ") WHERE null_count > 0"


def duplicate_key_conflicts_sql() -> str:
    """Reference SQL of :func:`duplicate_key_conflicts`."""
    def one(n, f):
        cols = ", ".join(f.columns)
        return (
            f"SELECT '{n}' AS table_name, trim({f.key}, ' ') AS key_value, count(*) AS rows, "
            f"count(DISTINCT ({cols})) AS versions FROM {n} WHERE {f.key} IS NOT NULL "
            f"GROUP BY trim({f.key}, ' ') HAVING count(DISTINCT ({cols})) >= 2"
        )

    return _feed_union(one)


def row_count_reconciliation_sql() -> str:
    """Reference SQL of :func:`row_count_reconciliation`."""
    per = _feed_union(lambda n, f: f"SELECT '{n}' AS table_name, count(*) AS row_count FROM {n}")
    return f"WITH c AS ({per}) SELECT * FROM c UNION ALL SELECT 'TOTAL', CAST(sum(row_count) AS BIGINT) FROM c"


def source_freshness_sql() -> str:
    """Reference SQL of :func:`source_freshness`."""
    at = FRESHNESS_AS_OF.isoformat(sep=" ")
    return _feed_union(
        lambda n, f: f"SELECT '{n}' AS table_name, max(_load_timestamp) AS last_loaded_at, "
        f"date_diff('microsecond', max(_load_timestamp), TIMESTAMP '{at}') / 3600e6 AS hours_since FROM {n}"
    )


ACCESS_MAP_SQL = "SELECT DISTINCT doctor_id, patient_id FROM fact_visits"
GOVERNED_VISITS_SQL = f"""
SELECT * FROM fact_visits WHERE patient_id IN (
  SELECT patient_id FROM fact_visits WHERE doctor_id = '{READER_USER}' AND patient_id IS NOT NULL)"""
GOVERNED_PATIENT_VIEW_SQL = """
SELECT * REPLACE (left(email, 1) || '***@***.***' AS email, '***-***-' || right(phone, 4) AS phone,
                  CAST(date_trunc('year', dob) AS DATE) AS dob)
FROM dim_patient"""


def patient_preview_sql() -> str:
    """Reference SQL of :func:`patient_preview`."""
    cols = [
        "patient_id", "first_name", "last_name", "full_name", "dob", "age", "age_group", "gender", "city", "state",
        "zip_code", "insurance_type", "blood_group", "email", "phone", "effective_date", "expiry_date", "is_current",
        "created_at", "loaded_at",
    ]
    order = ", ".join(["patient_key ASC NULLS LAST"] + [f"CAST({c} AS VARCHAR) ASC NULLS LAST" for c in cols])
    return (
        f"WITH g AS ({GOVERNED_PATIENT_VIEW_SQL}) SELECT patient_id, first_name, last_name, email, phone, dob "
        f"FROM g ORDER BY {order} LIMIT {PREVIEW_ROWS}"
    )


# Further reports --------------------------------------------------------------------

def readmission_within_30_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed visits followed by another visit within 30 days, by department."""
    return reports.readmission_within_30_days(stg_appointments(spark, data_dir))


def lab_review_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lab tests waiting for a doctor's review, by department and age."""
    return reports.lab_review_backlog(stg_lab_results(spark, data_dir), read_raw(spark, data_dir, "lab_results"))


def care_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Episodes of care of each patient, with their lab tests and billed cost."""
    return care.care_episodes(stg_appointments(spark, data_dir), stg_billing(spark, data_dir), stg_lab_results(spark, data_dir))


def charge_capture_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed visits without a bill, and bills for visits that fell through."""
    return care.charge_capture_audit(stg_appointments(spark, data_dir), stg_billing(spark, data_dir))


def deidentified_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Research extract of visits under pseudonyms that no other extract shares."""
    patients = staging.stage_patients(read_raw(spark, data_dir, "patients"), EXTRACT_AGES_ON)
    return care.deidentified_visits(stg_appointments(spark, data_dir), patients, secrets.token_hex(32))


def no_show_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely the patient of each visit since 2024 is not to show up."""
    return no_shows.no_show_risk(stg_appointments(spark, data_dir))


def lab_turnaround_by_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from the visit to its lab test, by department and test."""
    s = _star(spark, data_dir)
    return reports.lab_turnaround_by_test(s["fact_lab_results"], s["stg_appointments"])


def doctor_revenue_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billed and paid amounts per doctor and visit month."""
    s = _star(spark, data_dir)
    return reports.doctor_revenue_monthly(s["fact_billing"], s["stg_appointments"])


def no_show_rate_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """No-show share by department and visit weekday."""
    return reports.no_show_rate_by_weekday(_star(spark, data_dir)["fact_visits"])
