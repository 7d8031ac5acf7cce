"""Taking in a delivery: checks before and after, on feed rows made up for the test."""

from __future__ import annotations

import datetime as dt

from tests.rows import raw
from wardstar.plans.delivery import take_delivery
from wardstar.plans.integrity import check_suite
from wardstar.plans.loading import read_loaded
from wardstar.plans.star import read_star, relations
from wardstar.sources.feeds import FEEDS

AS_OF, LOADED = dt.date(2025, 1, 1), dt.datetime(2025, 1, 3)
LINES = "file_name string, line_no bigint, line string"


def tables(spark):
    rows = {
        "patients": [{"patient_id": "P1", "gender": "M", "dob": "1980-01-01", "is_current": "Y"}, {"patient_id": None}],
        "doctors": [{"doctor_id": "D1", "department": "Cardiology"}],
        "departments": [{"department_id": "DEPT001", "department_name": "Cardiology"}],
        "appointments": [
            {"visit_id": "V1", "patient_id": "P1", "doctor_id": "D1", "status": "Completed", "visit_date": "2024-01-01", "visit_type": "OPD"},
            {"visit_id": "V2", "patient_id": "P2", "doctor_id": "D1", "status": "Lost", "visit_date": "2024-01-02", "visit_type": "OPD"},
        ],
        "lab_results": [{"lab_id": "L1", "visit_id": "V1", "is_abnormal": "Y"}],
        "billing": [{"billing_id": "B1", "visit_id": "V1", "total_amount": "10.00", "payment_status": "Paid"}],
    }
    return {feed: raw(spark, feed, rows[feed]) for feed in FEEDS}


def test_a_delivery_changes_only_the_counts_after(spark, tmp_path):
    before = tables(spark)
    suite = {r.check: r.failures for r in check_suite({**before, **relations(spark, before, AS_OF)}).collect()}
    header = "visit_id,patient_id,status,visit_date,visit_type"
    lines = [
        ("appointments_d1_1.csv", 1, header), ("appointments_d1_1.csv", 2, "V1,P1,Completed,2024-01-01,OPD"),
        ("appointments_d1_1.csv", 3, "V3,,Odd,2024-01-01,OPD"), ("appointments_d1_1.csv", 4, "V4,P4"),  # too few fields
        ("patients_d1_1.csv", 1, "patient_id,gender,dob,is_current"), ("patients_d1_1.csv", 2, "P2,F,1990-01-01,Y"),
        ("notes.csv", 1, "visit_id"), ("notes.csv", 2, "V9"),
    ]
    out = str(tmp_path / "out")
    found = {r.check: r for r in take_delivery(spark, before, spark.createDataFrame(lines, LINES), AS_OF, LOADED, out).collect()}
    assert len(found) == 45 and {c: r.failures_before for c, r in found.items()} == suite
    changed = {c: (r.failures_before, r.failures_after) for c, r in found.items() if r.failures_before != r.failures_after}
    assert changed == {
        "unique.appointments.visit_id": (0, 1), "unique.fact_visits.visit_key": (0, 1),  # V1 again
        "not_null.appointments.patient_id": (0, 1), "not_null.fact_visits.patient_key": (0, 1),  # V3
        "not_null.appointments.doctor_id": (0, 2), "not_null.fact_visits.doctor_key": (0, 2),  # the file has no such column
        "accepted_values.appointments.status": (1, 2),  # Lost, then Odd
        "not_null.dim_patient.patient_key": (1, 2),  # neither P1 nor P2 has an effective date
    }
    assert all(r.passed == (r.failures_after == 0) for r in found.values())
    assert read_loaded(spark, out, "appointments").count() == 2 and read_star(spark, out + "/star")["stg_appointments"].count() == 4


def test_without_files_nothing_changes(spark, tmp_path):
    found = take_delivery(spark, tables(spark), spark.createDataFrame([], LINES), AS_OF, LOADED, str(tmp_path / "out")).collect()
    assert len(found) == 45 and all(r.failures_before == r.failures_after for r in found)
