"""Upsert semantics, replay safety, streaming restarts, snapshots and recovery."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.rows import raw
from wardstar.operators import versioned
from wardstar.operators.history import delete_where, publish, read_snapshot, snapshots
from wardstar.plans import staging
from wardstar.plans.changes import daily_snapshots, merge_appointments, publish_daily_snapshots, read_daily_snapshot, retain_daily_snapshots
from wardstar.plans.history_scd import patient_history, version_on_visit_date
from wardstar.streaming.appointments import read_current, sync_appointments, sync_runs

CHANGE_COLS = ["change_id", "visit_id", "patient_id", "doctor_id", "department", "visit_date", "visit_type",
               "diagnosis_code", "diagnosis_desc", "status", "duration_minutes", "follow_up_needed", "created_at",
               "_load_timestamp"]
SCHEMA = ("change_id bigint, visit_id string, patient_id string, doctor_id string, department string, visit_date string, "
          "visit_type string, diagnosis_code string, diagnosis_desc string, status string, duration_minutes string, "
          "follow_up_needed string, created_at string, _load_timestamp timestamp_ntz")


def change(cid, visit, status, day, duration="10", patient="P1"):
    ts = dt.datetime(2025, 2, day, 1, 0, 0)
    return (cid, visit, patient, "D1", "cardiology", "2024-01-05", "OPD", "a01.1", "note", status, duration, "N", None, ts)


def target(spark):
    return staging.stage_appointments(
        raw(spark, "appointments", [
            {"visit_id": "V1", "status": "Pending", "duration_minutes": "30", "visit_date": "2024-01-01"},
            {"visit_id": "V1", "status": "Pending", "duration_minutes": "30", "visit_date": "2024-01-01"},
            {"visit_id": "V2", "status": "Completed", "duration_minutes": "40", "visit_date": "2024-02-01"},
        ])
    )


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


CHANGES = [
    change(1, "V1", "Completed", 1, duration="99"),
    change(2, "V9", "Pending", 1, duration="15"),
    change(3, "V9", "no-show", 2, duration="77", patient="P7"),
    change(3, "V9", "no-show", 2, duration="77", patient="P7"),  # replayed delivery
    change(4, "V1", "Cancelled", 3),
    change(5, None, "Completed", 3),
]


def test_merge_updates_only_status_and_inserts_new_visits(spark):
    ch = spark.createDataFrame(CHANGES, SCHEMA)
    out = {(r["visit_id"], i): r for i, r in enumerate(merge_appointments(target(spark), ch).orderBy("visit_id").collect())}
    v1 = [r for (v, _), r in out.items() if v == "V1"]
    assert len(v1) == 2 and all(r["status"] == "Cancelled" and not r["is_completed"] and r["duration_minutes"] == 30 for r in v1)
    v9 = [r for (v, _), r in out.items() if v == "V9"]
    assert len(v9) == 1
    assert (v9[0]["status"], v9[0]["duration_minutes"], v9[0]["patient_id"], v9[0]["department"]) == ("No-Show", 15, "P1", "Cardiology")
    assert len(out) == 4


def test_merge_is_batch_and_replay_independent(spark):
    ch = spark.createDataFrame(CHANGES, SCHEMA)
    once = merge_appointments(target(spark), ch)
    step = merge_appointments(target(spark), ch.where("change_id in (3, 4)"), keep_bookkeeping=True)
    step = merge_appointments(step, ch.where("change_id in (1, 2)"), keep_bookkeeping=True)
    step = merge_appointments(step, ch, keep_bookkeeping=True).drop("_first_change", "_last_change")
    assert rows(once) == rows(step)


def test_stream_batches_restart_and_idle_run_equal_one_merge(spark, tmp_path):
    ch = spark.createDataFrame(CHANGES, SCHEMA)
    src, tgt, ckpt = str(tmp_path / "src"), str(tmp_path / "tgt"), str(tmp_path / "ckpt")
    ch.where("change_id <= 2").coalesce(1).write.parquet(f"{src}/a")
    sync_appointments(spark, f"{src}/*", ch.schema, target(spark), tgt, ckpt)
    ch.where("change_id > 2").coalesce(1).write.parquet(f"{src}/b")
    ch.where("change_id = 1").coalesce(1).write.parquet(f"{src}/c")  # an old change delivered again
    sync_appointments(spark, f"{src}/*", ch.schema, target(spark), tgt, ckpt)
    versions = versioned.states(spark, tgt)
    sync_appointments(spark, f"{src}/*", ch.schema, target(spark), tgt, ckpt)
    assert versioned.states(spark, tgt) == versions
    assert rows(read_current(spark, tgt)) == rows(merge_appointments(target(spark), ch))


def test_daily_snapshots_equal_merges_up_to_each_day(spark, tmp_path):
    ch = spark.createDataFrame(CHANGES, SCHEMA)
    root = str(tmp_path / "snaps")
    days = publish_daily_snapshots(spark, target(spark), ch, root)
    assert days == [dt.date(2025, 1, 31), dt.date(2025, 2, 1), dt.date(2025, 2, 2), dt.date(2025, 2, 3)]
    sizes = {r.snapshot_day: r.row_count for r in daily_snapshots(spark, root).collect()}
    for day in days:
        want = rows(merge_appointments(target(spark), ch.where(F.to_date("_load_timestamp") <= F.lit(day))))
        assert rows(read_daily_snapshot(spark, root, day)) == want and sizes[day] == len(want), day
    retain_daily_snapshots(spark, root, dt.date(2025, 2, 10), days=7)
    assert [r.snapshot_day for r in daily_snapshots(spark, root).collect()] == [dt.date(2025, 2, 3)]
    assert rows(read_daily_snapshot(spark, root, dt.date(2025, 2, 3))) == want


def test_late_changes_enter_every_later_snapshot(spark, tmp_path):
    ch = spark.createDataFrame([*CHANGES, change(0, "V8", "Pending", 1), change(6, "V2", "No-Show", 2)], SCHEMA)
    root = str(tmp_path / "snaps")
    publish_daily_snapshots(spark, target(spark), ch.where("change_id between 1 and 5"), root)
    days = publish_daily_snapshots(spark, target(spark), ch, root)
    for day in days:
        want = merge_appointments(target(spark), ch.where(F.to_date("_load_timestamp") <= F.lit(day)))
        assert rows(read_daily_snapshot(spark, root, day)) == rows(want), day


def test_expired_days_do_not_return(spark, tmp_path):
    ch = spark.createDataFrame([*CHANGES, change(7, "V2", "No-Show", 4)], SCHEMA)
    root = str(tmp_path / "snaps")
    publish_daily_snapshots(spark, target(spark), ch.where("change_id < 7"), root)
    retain_daily_snapshots(spark, root, dt.date(2025, 2, 3), days=1)
    kept = rows(read_daily_snapshot(spark, root, dt.date(2025, 2, 2)))
    days = publish_daily_snapshots(spark, target(spark), ch, root)
    assert days == [dt.date(2025, 2, 2), dt.date(2025, 2, 3), dt.date(2025, 2, 4)]
    assert rows(read_daily_snapshot(spark, root, dt.date(2025, 2, 2))) == kept
    assert rows(read_daily_snapshot(spark, root, dt.date(2025, 2, 4))) == rows(merge_appointments(target(spark), ch))
    with pytest.raises(ValueError, match="expired"):
        read_daily_snapshot(spark, root, dt.date(2025, 2, 1))


def test_delete_keeps_null_dates_and_restore_returns_rows(spark, tmp_path):
    df = spark.createDataFrame([(2021, 1), (2021, 1), (None, None), (2022, 1)], "visit_year int, visit_month int")
    root = str(tmp_path / "h")
    publish(spark, df, root, "1")
    kept = delete_where(df, (F.col("visit_year") == 2021) & (F.col("visit_month") == 1))
    assert kept.count() == 2
    publish(spark, kept, root, "2")
    assert rows(read_snapshot(spark, root, "1")) == rows(df)


def test_scd_history_and_point_in_time(spark):
    p = staging.stage_patients(
        raw(spark, "patients", [
            {"patient_id": "P1", "effective_date": "2021-01-01", "insurance_type": "Private", "city": "A"},
            {"patient_id": "P1", "effective_date": "2021-06-01", "insurance_type": "private", "city": "a"},
            {"patient_id": "P1", "effective_date": "2022-01-01", "insurance_type": "Medicare", "city": "A"},
            {"patient_id": "P1", "effective_date": None, "insurance_type": "Medicaid"},
        ]),
        dt.date(2024, 1, 1),
    )
    h = patient_history(p).orderBy("version").collect()
    assert [(r["version"], r["insurance_type"], r["effective_from"], r["effective_to"], r["is_current"]) for r in h] == [
        (1, "Private", dt.date(2021, 1, 1), dt.date(2021, 12, 31), False),
        (2, "Medicare", dt.date(2022, 1, 1), dt.date(9999, 12, 31), True),
    ]
    v = staging.stage_appointments(raw(spark, "appointments", [
        {"visit_id": "V1", "patient_id": "P1", "visit_date": "2021-12-31"},
        {"visit_id": "V2", "patient_id": "P1", "visit_date": "2020-01-01"},
        {"visit_id": "V3", "patient_id": None, "visit_date": "2022-01-01"},
    ]))
    got = {r["visit_id"]: (r["version"], r["insurance_type"]) for r in version_on_visit_date(v, patient_history(p)).collect()}
    assert got == {"V1": (1, "Private"), "V2": (None, None), "V3": (None, None)}


def test_live_kpi_is_republished_after_every_batch(spark, tmp_path):
    from wardstar.plans.changes import quarterly_kpi

    ch = spark.createDataFrame(CHANGES, SCHEMA)
    src, tgt, ckpt, kpi = (str(tmp_path / n) for n in ("src", "tgt", "ckpt", "kpi"))
    for i, ids in enumerate([(1, 2), (3, 4), (5,)]):
        ch.where(F.col("change_id").isin(*ids)).coalesce(1).write.parquet(f"{src}/part{i}")
    sync_appointments(spark, f"{src}/*", ch.schema, target(spark), tgt, ckpt, kpi_root=kpi, max_files_per_batch=1)
    assert len(snapshots(spark, kpi)) == 4
    assert rows(read_current(spark, tgt)) == rows(merge_appointments(target(spark), ch))
    last = read_snapshot(spark, kpi, snapshots(spark, kpi)[-1])
    assert rows(last) == rows(quarterly_kpi(merge_appointments(target(spark), ch)))


def test_hourly_runs_do_not_depend_on_deliveries(spark, tmp_path):
    hours = {1: (1, 8), 2: (1, 8), 3: (1, 9), 4: (9, 0), 5: (9, 0), 6: (1, 8), 7: (2, 7), 8: (9, 3)}  # day and hour of each change
    visits = {1: "V1", 2: "V9", 3: "V9", 4: "V1", 5: None, 6: "V7", 7: "V7", 8: "V9"}
    made = [(*change(i, visits[i], "Completed" if i % 2 else "Pending", 1)[:-1], dt.datetime(2025, 2, *hours[i], 30)) for i in hours]
    ch = spark.createDataFrame(made, SCHEMA)
    expected = [
        (dt.datetime(2025, 2, 1, 8), 3, 1, 2, 5, False), (dt.datetime(2025, 2, 1, 9), 1, 1, 0, 5, True), (dt.datetime(2025, 2, 2, 7), 1, 1, 0, 5, True),
        (dt.datetime(2025, 2, 9, 0), 2, 1, 0, 5, True), (dt.datetime(2025, 2, 9, 3), 1, 1, 0, 5, True),
    ]
    for name, deliveries in {"once": [hours], "split": [(3, 4), (1, 2, 5), (3, 7, 8), (6,)]}.items():
        src, tgt = str(tmp_path / name / "src"), str(tmp_path / name / "tgt")
        for n, ids in enumerate(deliveries):
            ch.where(F.col("change_id").isin(*ids)).coalesce(1).write.parquet(f"{src}/{n}")
            sync_appointments(spark, f"{src}/*", ch.schema, target(spark), tgt, str(tmp_path / name / "ckpt"))
        assert [tuple(r) for r in sync_runs(spark, tgt).orderBy("sync_hour").collect()] == expected
        assert rows(read_current(spark, tgt)) == rows(merge_appointments(target(spark), ch))
