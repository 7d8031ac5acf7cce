"""Episodes, charge capture and the research extract, on feed rows made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tests.rows import raw
from wardstar.plans import staging
from wardstar.plans.care import care_episodes, charge_capture_audit, deidentified_visits


def visit(visit_id, patient, date, status="Completed", **more):
    return {"visit_id": visit_id, "patient_id": patient, "visit_date": date, "status": status, **more}


def bill(billing_id, visit_id, amount):
    return {"billing_id": billing_id, "visit_id": visit_id, "total_amount": amount}


def test_episodes_end_with_a_gap_of_over_30_days(spark):
    visits = staging.stage_appointments(raw(spark, "appointments", [
        visit("V1", "P1", "2024-01-01"), visit("V2", "P1", "2024-01-31"), visit("V2", "P1", "2024-01-31"), visit("V3", "P1", "2024-03-02"),
        visit("V1", "P1", "2024-05-01"),  # V1 again, in another episode
        visit("V4", "P1", "2024-02-15", "Cancelled"), visit("V5", "P000000000", "2024-01-01"), visit(None, "P2", "2024-01-01"),  # not staged
        visit("V6", None, "2024-01-01"),
        visit("V7", "P2", None),
    ]))
    labs = staging.stage_labs(raw(spark, "lab_results", [
        {"lab_id": "L1", "visit_id": "V1", "patient_id": "P9"}, {"lab_id": "L1", "visit_id": "V2"}, {"lab_id": "L2", "visit_id": "V2"}, {"lab_id": "L3", "visit_id": "V4"},
    ]))
    bills = raw(spark, "billing", [bill("B1", "V1", "10.00"), bill("B1", "V1", "10.00"), bill("B2", "V2", "5.50"), bill("B2", "V3", "4.00"), bill("B3", "V2", None)])
    newer = raw(spark, "billing", [bill("B1", "V1", "7.00")], loaded=dt.datetime(2025, 2, 1))
    day = dt.date
    expected = {
        ("P1", 1, day(2024, 1, 1), day(2024, 1, 31), 2, 2, Decimal("12.50")), ("P1", 2, day(2024, 3, 2), day(2024, 3, 2), 1, 0, None),
        ("P1", 3, day(2024, 5, 1), day(2024, 5, 1), 1, 1, Decimal("7.00")),
    }
    assert {tuple(r) for r in care_episodes(visits, staging.stage_billing(bills.union(newer)), labs).collect()} == expected


def test_charge_capture_finds_both_directions(spark):
    visits = raw(spark, "appointments", [
        visit("V1", "P1", "2024-01-02"), visit("V1", "P1", "2024-01-01", "Cancelled"),  # held once, no bill
        visit("V2", "P1", "2024-01-01"),  # held and billed
        visit("V3", "P1", None, "no-show"), visit("V4", "P1", "2024-01-01", "Cancelled"),  # fell through; only V3 has bills
        visit("V5", "P1", "2024-01-01", "Pending"), visit("V6", "P1", "2024-01-01", None), visit("V6", "P1", "2024-01-01", "Cancelled"),  # open
    ])
    bills = raw(spark, "billing", [bill("B1", "V2", "1.00"), bill("B2", "V3", "2.00"), bill("B3", "V3", None), bill("B4", "V5", "3.00"), bill("B5", "V6", "3.00"), bill(None, "V4", "9.00")])
    expected = [("V1", "unbilled", dt.date(2024, 1, 1), 0, None), ("V3", "billed_not_held", None, 2, Decimal("2.00"))]
    for copies in (1, 2):
        v, b = (staging.stage_appointments(visits), staging.stage_billing(bills)) if copies == 1 else (staging.stage_appointments(visits.union(visits)), staging.stage_billing(bills.union(bills)))
        assert sorted(map(tuple, charge_capture_audit(v, b).collect())) == expected


def test_no_profile_has_fewer_than_ten_people(spark):
    groups = {"TX": 12, "NY": 6, "CA": 5, "WA": 3}  # people by state; the last three only suffice together
    people = [(f"P{state}{k}", state, "M") for state, n in groups.items() for k in range(n)] + [(f"F{k}", "TX", "F") for k in range(9)]
    patients = [{"patient_id": p, "state": s, "gender": g, "dob": "1980-01-01", "is_current": "Y", "effective_date": "2024-01-01"} for p, s, g in people]
    patients += [{**p, "state": "NV", "is_current": "N"} for p in patients] + [{"patient_id": "P000000000", "state": "TX", "gender": "M"}]
    visits = [visit(f"V{p}{k}", p, "2024-01-01") for p, _, _ in people for k in range(2)] + [visit("V0", "P000000000", "2024-01-01"), visit("V1", "Unknown", "2024-01-01")]
    staged = staging.stage_appointments(raw(spark, "appointments", visits)), staging.stage_patients(raw(spark, "patients", patients), dt.date(2024, 12, 31))
    rows = deidentified_visits(*staged, "made-up secret").collect()
    profiles: dict = {}
    for r in rows:
        profiles.setdefault((r.age_group, r.gender, r.state), set()).add(r.person)
    assert {k: len(v) for k, v in profiles.items()} == {("Middle Aged", "M", "TX"): 12, ("Middle Aged", "M", None): 14}
    assert len(rows) == 2 * 26 and not any(p in str(r) for r in rows for p, _, _ in people)
    assert not {r.person for r in rows} & {r.person for r in deidentified_visits(*staged, "another").collect()}
