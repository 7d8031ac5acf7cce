"""Delivered CSV files on storage: typed read, line numbering and loading."""

from __future__ import annotations

import datetime as dt

import pytest

from wardstar.plans.loading import load_audit, raw_scan
from wardstar.sources.csv_lines import raw_fields
from wardstar.sources.delivered import delivered_lines, materialize, read_feed

HEADER = "visit_id,patient_id,doctor_id,department,visit_date,visit_type,diagnosis_code,diagnosis_desc,status,duration_minutes,follow_up_needed,created_at"


def write_files(folder):
    folder.mkdir()
    (folder / "appointments_d001_0001.csv").write_text(
        HEADER + "\n"
        'V1,P1,D1,Cardiology,2024-01-01,OPD,A01.1,"note, with comma",Completed,45,Y,2024-01-01 10:00:00\n'
        "V2,P2,D2,Cardiology,2024-01-02,OPD,A01.1,x,Completed,abc,Y,2024-01-02 10:00:00\n"
        "V3,P3\n",
        encoding="utf-8",
    )
    (folder / "appointments_d001_0002.csv").write_text(HEADER + "\n", encoding="utf-8")


def test_read_feed_keeps_rows_and_nulls_bad_fields(spark, tmp_path):
    write_files(tmp_path / "in")
    rows = {r["visit_id"]: r for r in read_feed(spark, str(tmp_path / "in"), "appointments").collect()}
    assert rows["V1"]["duration_minutes"] == 45 and rows["V1"]["diagnosis_desc"] == "note, with comma"
    assert rows["V2"]["duration_minutes"] is None
    assert set(rows) == {"V1", "V2", "V3"}


def test_delivered_lines_feed_the_loader(spark, tmp_path):
    write_files(tmp_path / "in")
    lines = delivered_lines(spark, str(tmp_path / "in"))
    assert lines.where("line_no = 1").count() == 2
    audit = {r["file_name"]: (r["rows_loaded"], r["rows_rejected"]) for r in load_audit(lines).collect()}
    assert audit == {"appointments_d001_0001.csv": (2, 1), "appointments_d001_0002.csv": (0, 0)}
    scanned = {r["visit_id"]: r["diagnosis_desc"] for r in raw_scan(lines).collect()}
    assert scanned["V1"] == "note, with comma"


def test_materialize_table_and_view(spark, tmp_path):
    df = spark.createDataFrame([(1, dt.date(2024, 1, 1))], "a int, d date")
    back = materialize(df, "t", "table", str(tmp_path / "t"))
    assert back.collect() == df.collect()
    materialize(df, "wardstar_test_view", "view")
    assert spark.sql("SELECT count(*) FROM wardstar_test_view").first()[0] == 1


# Lines made up for this test, some with broken quotes.
@pytest.mark.parametrize(
    ("line", "fields"),
    [
        ('V1,"a, b",c', ["V1", '"a, b"', "c"]),
        ('V1,"abc,def,ghi', ["V1", '"abc,def,ghi']),
        ('V1,"a,b" x,c', ["V1", '"a,b" x', "c"]),
        ('V1, "say ""a,b""" ,', ["V1", ' "say ""a,b""" ', ""]),
        (",,", ["", "", ""]),
    ],
)
def test_commas_inside_quotes_do_not_split(spark, line, fields):
    assert spark.createDataFrame([(line,)], "line string").select(raw_fields("line")).first()[0] == fields


@pytest.mark.parametrize("part_bytes", ["37", "1000"])
def test_a_large_file_is_numbered_by_several_tasks(spark, tmp_path, part_bytes):
    texts = {"a.csv": [f"é{k}," + "x" * (k % 23) for k in range(400)], "b.csv": ["", "", "one", ""], "c.csv": ["last line without an end"]}
    for name, lines in texts.items():
        end = "" if name == "c.csv" else "\r\n" if name == "b.csv" else "\n"
        (tmp_path / name).write_bytes((("\r\n" if end == "\r\n" else "\n").join(lines) + end).encode())
    old = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for k in old:
            spark.conf.set(k, part_bytes)
        lines = delivered_lines(spark, str(tmp_path))
        tasks = spark.read.option("lineSep", "\n").text(str(tmp_path)).rdd.getNumPartitions()
        found = sorted(map(tuple, lines.collect()))
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    assert tasks > 5 and found == [(name, k + 1, line) for name, lines in sorted(texts.items()) for k, line in enumerate(lines)]
