"""Physical plans: no Python UDFs, pushed-down filters, broadcast reference data."""

from __future__ import annotations

from wardstar import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_star_and_reports_run_without_python(spark, sf001):
    for name in ["fact_visits", "patient_activity_summary", "check_suite", "merge_upsert", "csv_raw_scan"]:
        text = plan(getattr(jobs, name)(spark, sf001))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text, name


def test_department_lookup_is_broadcast(spark, sf001):
    assert "BroadcastExchange" in plan(jobs.fact_visits(spark, sf001))


def test_scans_read_only_needed_columns(spark, sf001):
    text = plan(jobs.visits_by_quarter(spark, sf001))
    schemas = [line for line in text.split("\n") if "ReadSchema" in line]
    assert schemas and all("diagnosis_desc" not in line for line in schemas)


def test_null_check_filter_reaches_the_scan(spark, sf001):
    text = plan(jobs.check_not_null(spark, sf001))
    assert "PushedFilters: [IsNull(patient_id)]" in text


def test_reports_prune_unused_columns(spark, sf001):
    text = plan(jobs.abnormal_lab_rate_by_test(spark, sf001))
    scan = [line for line in text.split("\n") if "lab_results.parquet" in line or "ReadSchema" in line]
    assert scan and all("result_value" not in line for line in scan)
