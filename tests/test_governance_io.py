"""Row access, CSV round trips, delivered-line parsing and the load audit."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from wardstar.operators.governance import access_map, apply_masks, filter_rows
from wardstar.plans.export import export_round_trip, write_chunks
from wardstar.plans.loading import bulk_load, load_audit, raw_scan, typed_scan


def visits(spark):
    return spark.createDataFrame(
        [("V1", "D1", "P1"), ("V2", "D2", "P1"), ("V3", "D2", "P2"), ("V4", "D3", None)],
        "visit_id string, doctor_id string, patient_id string",
    )


def test_roles(spark):
    v = visits(spark)
    amap = access_map(v)
    assert filter_rows(v, amap, "admin", None).count() == 4
    assert filter_rows(v, amap, "analyst", "x").count() == 4
    assert sorted(r["visit_id"] for r in filter_rows(v, amap, "developer", "D1").collect()) == ["V1", "V2"]
    assert filter_rows(v, amap, "developer", "D3").count() == 0
    assert filter_rows(v, amap, "developer", "nobody").count() == 0
    assert filter_rows(v, amap, "intern", "D1").count() == 0
    assert filter_rows(v, amap, None, "D1").count() == 0


def test_admin_sees_unmasked(spark):
    # Made-up contact details for the test.
    df = spark.createDataFrame([("jo@example.com", "555-1234", dt.date(1980, 7, 4))], "email string, phone string, dob date")
    assert tuple(apply_masks(df, "admin").first()) == ("jo@example.com", "555-1234", dt.date(1980, 7, 4))
    assert tuple(apply_masks(df, "developer").first()) == ("j***@***.***", "***-***-1234", dt.date(1980, 1, 1))


def test_csv_round_trip_keeps_awkward_text(spark, tmp_path):
    values = [("a,b", ' "q" ', "line1\nline2", "", None, "0042", "Ünïcode µmol/L")]
    df = spark.createDataFrame(values * 2, "a string, b string, c string, d string, e string, f string, g string")
    back = export_round_trip(spark, df, str(tmp_path / "csv"))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_chunks_have_headers_and_row_limit(spark, tmp_path):
    df = spark.range(25).select(F.col("id").cast("string").alias("id"))
    rows_, files = write_chunks(spark, df.repartition(2), str(tmp_path / "c"), max_rows=10)
    assert rows_ == 25 and files >= 3
    back = spark.read.option("header", "true").csv(str(tmp_path / "c"))
    assert sorted(int(r["id"]) for r in back.collect()) == list(range(25))
    rows_, files = write_chunks(spark, df.repartition(4), str(tmp_path / "one"), max_rows=100)
    assert files == 1


def lines(spark):
    header = "visit_id,patient_id,doctor_id,department,visit_date,visit_type,diagnosis_code,diagnosis_desc,status,duration_minutes,follow_up_needed,created_at"
    data = [
        ("appointments_d001_0001.csv", 1, header + ",source_system"),
        ("appointments_d001_0001.csv", 2, 'V1, "P1" ,D1,"Cardiology, North",2024-01-01,OPD,A01.1,"say ""hi""",Completed,45,Y,2024-01-01 10:00:00,EHR'),
        ("appointments_d001_0001.csv", 3, "V2,NULL,null,None,,OPD,A01.1,x,Completed,45.0,Y,2024-01-01 10:00:00,EHR"),
        ("appointments_d001_0001.csv", 4, "V3,P3,D3"),
        ("appointments_d001_0001.csv", 5, ",,,"),
        ("doctors_d001_0001.csv", 1, "doctor_id,first_name"),
        ("doctors_d001_0001.csv", 2, 'D9,"Ann'),
        ("notes_d001_0001.csv", 1, "a,b"),
        ("billing_d001_0002.csv", 1, "billing_id,visit_id"),
    ]
    return spark.createDataFrame(data, "file_name string, line_no bigint, line string")


def test_raw_scan_maps_by_header_and_nulls_tokens(spark):
    got = {r["line_no"]: r for r in raw_scan(lines(spark)).collect()}
    assert (got[2]["patient_id"], got[2]["department"], got[2]["diagnosis_desc"]) == ("P1", "Cardiology, North", 'say "hi"')
    assert (got[3]["patient_id"], got[3]["doctor_id"], got[3]["department"], got[3]["visit_date"]) == (None, None, None, None)
    assert got[4]["n_fields"] == 3 and got[4]["department"] is None


def test_typed_scan_is_positional(spark):
    got = {r["line_no"]: r for r in typed_scan(lines(spark)).collect()}
    assert got[2]["duration_minutes"] == 45 and got[3]["duration_minutes"] is None
    assert got[3]["patient_id"] == "NULL" and got[3]["visit_date"] is None
    assert got[5]["visit_id"] is None and len(got) == 4


def test_bulk_load_quarantines_and_audit_adds_up(spark, tmp_path):
    out = str(tmp_path / "load")
    rejected = bulk_load(spark, lines(spark), dt.datetime(2025, 1, 2), out)
    assert sorted((r["file_name"], r["line_no"]) for r in rejected.collect()) == [
        ("appointments_d001_0001.csv", 4), ("appointments_d001_0001.csv", 5), ("doctors_d001_0001.csv", 2)
    ]
    from wardstar.plans.loading import read_loaded

    loaded = read_loaded(spark, out, "appointments")
    assert loaded.count() == 2 and "_load_timestamp" in loaded.columns
    bulk_load(spark, lines(spark), dt.datetime(2025, 1, 2), out)
    assert read_loaded(spark, out, "appointments").count() == 2
    bulk_load(spark, lines(spark), dt.datetime(2025, 1, 3), out)
    assert read_loaded(spark, out, "appointments").count() == 4
    audit = {r["file_name"]: (r["rows_loaded"], r["rows_rejected"]) for r in load_audit(lines(spark)).collect()}
    assert audit == {
        "appointments_d001_0001.csv": (2, 2),
        "doctors_d001_0001.csv": (0, 1),
        "billing_d001_0002.csv": (0, 0),
    }


def test_stream_feed_files_replay_and_restart(spark, tmp_path):
    from wardstar.streaming.feeds import load_batch, read_audit, read_output, stream_feed_files

    landing = tmp_path / "landing"
    landing.mkdir()
    header = "visit_id,patient_id,doctor_id,department,visit_date,visit_type,diagnosis_code,diagnosis_desc,status,duration_minutes,follow_up_needed,created_at"
    (landing / "appointments_d001_0001.csv").write_text(header + "\nV1,P1,D1,A,2024-01-01,OPD,A01.1,x,Completed,45,Y,2024-01-01 10:00:00\nV2,P2\n")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    stream_feed_files(spark, str(landing), out, ckpt, dt.datetime(2025, 1, 2))
    (landing / "doctors_d001_0001.csv").write_text("doctor_id,first_name\nD9,Ann\n")
    stream_feed_files(spark, str(landing), out, ckpt, dt.datetime(2025, 1, 2))
    stream_feed_files(spark, str(landing), out, ckpt, dt.datetime(2025, 1, 2))
    audit = {r["file_name"]: (r["rows_loaded"], r["rows_rejected"]) for r in read_audit(spark, out).collect()}
    assert audit == {"appointments_d001_0001.csv": (1, 1), "doctors_d001_0001.csv": (1, 0)}
    # A batch run twice (already committed), then again after losing its commit
    # marker (a failure part-way through): nothing doubles.
    lines = spark.createDataFrame(
        [("appointments_d009_0001.csv", 1, header), ("appointments_d009_0001.csv", 2, "V7,P7,D1,A,2024-01-01,OPD,A01.1,x,Completed,45,Y,2024-01-01 10:00:00")],
        "file_name string, line_no bigint, line string",
    )
    load_batch(spark, lines, dt.datetime(2025, 1, 2), out, 99)
    load_batch(spark, lines, dt.datetime(2025, 1, 2), out, 99)
    assert read_output(spark, out, "raw/appointments").where("visit_id = 'V7'").count() == 1
    (tmp_path / "out" / "_batches" / "99").unlink()
    load_batch(spark, lines, dt.datetime(2025, 1, 2), out, 99)
    assert read_output(spark, out, "raw/appointments").where("visit_id = 'V7'").count() == 1
    assert read_output(spark, out, "quarantine").count() == 1


def test_gzip_chunks_read_back(spark, tmp_path):
    df = spark.createDataFrame([(str(i), f"note, {i}") for i in range(30)], "id string, note string")
    rows_, files = write_chunks(spark, df.repartition(2), str(tmp_path / "gz"), max_rows=10, compression="gzip")
    names = [p.name for p in (tmp_path / "gz").iterdir() if p.name.startswith("part-")]
    assert rows_ == 30 and files >= 3 and all(n.endswith(".csv.gz") for n in names)
    back = spark.read.option("header", "true").csv(str(tmp_path / "gz"))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
