"""Jobs without a reference statement, checked against exact or brute-force versions."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from wardstar import jobs
from wardstar.operators.layout import clustering_report, write_clustered
from wardstar.sources.feeds import APPOINTMENTS, read_table

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_patients_estimate(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    est = {(r[0], r[1]): r[2] for r in jobs.approx_distinct_patients_by_month(spark, d).collect()}
    exact_df = jobs.fact_visits(spark, d).groupBy("visit_year", "visit_month").agg(F.count_distinct("patient_id"))
    exact = {(r[0], r[1]): r[2] for r in exact_df.collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        if n <= 1000:
            assert est[k] == n, k
        else:
            assert abs(est[k] - n) <= 0.05 * n, k


@pytest.mark.parametrize("folder", FOLDERS)
def test_quantile_ranks(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    got = {r["visit_type"]: r for r in jobs.billing_amount_quantiles(spark, d).collect()}
    amounts: dict = {}
    for r in jobs.fact_billing(spark, d).where("total_amount IS NOT NULL").select("visit_type", "total_amount").collect():
        amounts.setdefault(r[0], []).append(float(r[1]))
    assert got.keys() == amounts.keys()
    for vt, xs in amounts.items():
        xs.sort()
        n = len(xs)
        assert got[vt]["bills"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact_rank = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, x in enumerate(xs) if x == got[vt][col]]
            assert ranks, (vt, col)
            assert min(abs(r - exact_rank) for r in ranks) <= max(1, 0.01 * n), (vt, col)


def test_clustered_layout_round_trip_and_disjoint_files(spark, data_root, tmp_path):
    d = f"{data_root}/sf0.01"
    fact = jobs.fact_billing(spark, d)
    path = str(tmp_path / "bills")
    rows, files = write_clustered(spark, fact, path, ["billing_date"], partitions=6)
    back = spark.read.parquet(path)
    assert rows == fact.count() and files >= 2
    assert back.exceptAll(fact).count() == 0 and fact.exceptAll(back).count() == 0
    report = clustering_report({"fact_billing": (back, ["billing_date"])}).collect()
    assert len(report) == files and not any(r["overlaps_other"] for r in report)
    assert sum(r["rows"] for r in report) == rows


def split_fields(line: str) -> tuple[list[tuple[str, bool]], bool]:
    """Brute-force field splitter: (value, quoted) per field, and an open-quote flag."""
    fields, i, n, bad = [], 0, len(line), False
    while True:
        j = i
        while j < n and line[j] == " ":
            j += 1
        if j < n and line[j] == '"':
            k, buf, closed = j + 1, [], False
            while k < n:
                if line[k] == '"':
                    if k + 1 < n and line[k + 1] == '"':
                        buf.append('"')
                        k += 2
                        continue
                    closed = True
                    k += 1
                    break
                buf.append(line[k])
                k += 1
            m = k
            while m < n and line[m] == " ":
                m += 1
            if closed and (m == n or line[m] == ","):
                fields.append(("".join(buf), True))
                i = m
            else:
                if not closed:
                    bad = True
                end = line.find(",", i)
                end = n if end < 0 else end
                fields.append((line[i:end], False))
                i = end
        else:
            end = line.find(",", i)
            end = n if end < 0 else end
            fields.append((line[i:end], False))
            i = end
        if i >= n:
            return fields, bad
        i += 1
        if i == n:
            fields.append(("", False))
            return fields, bad


@pytest.mark.parametrize("folder", FOLDERS)
def test_typed_and_raw_scans_match_brute_force(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    lines = read_table(spark, d, "feed_files").where(F.col("file_name").startswith("appointments_")).collect()
    headers = {r["file_name"]: [v.strip().replace("﻿", "") for v, _ in split_fields(r["line"])[0]] for r in lines if r["line_no"] == 1}
    typed = {(r["file_name"], r["line_no"]): r for r in jobs.csv_typed_scan(spark, d).collect()}
    raw = {(r["file_name"], r["line_no"]): r for r in jobs.csv_raw_scan(spark, d).collect()}
    records = [r for r in lines if r["line_no"] > 1]
    assert len(typed) == len(records) == len(raw)
    for r in records:
        fields, _ = split_fields(r["line"])
        key = (r["file_name"], r["line_no"])
        for i, col in enumerate(APPOINTMENTS.columns):
            v = fields[i] if i < len(fields) else None
            want = None if v is None or (v[0] == "" and not v[1]) else v[0]
            if col == "duration_minutes":
                ok = want is not None and want.lstrip("+-").isdigit() and want[:1] not in ("",) and (want[0] in "+-0123456789")
                want = int(want) if ok and -2**31 <= int(want) < 2**31 else None
            assert typed[key][col] == want, (key, col)
        vals = [v.strip(" ") for v, _ in fields]
        vals = [None if v in ("", "NULL", "null", "None") else v for v in vals]
        header = headers[r["file_name"]]
        assert raw[key]["n_fields"] == len(fields)
        for col in APPOINTMENTS.columns:
            want = vals[header.index(col)] if col in header and header.index(col) < len(vals) else None
            assert raw[key][col] == want, (key, col)


def test_folder_level_prunes_files(spark, data_root, tmp_path):
    from wardstar.operators.layout import read_clustered

    d = f"{data_root}/sf0.01"
    fact = jobs.fact_visits(spark, d)
    path = str(tmp_path / "visits")
    rows, files = write_clustered(spark, fact, path, ["visit_year", "visit_month"], folder_key="visit_year")
    back = read_clustered(spark, path, fact.schema)
    assert back.columns == fact.columns and rows == fact.count()
    assert back.exceptAll(fact).count() == 0 and fact.exceptAll(back).count() == 0
    plan = back.where("visit_year = 2022")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(visit_year" in plan
    report = clustering_report({"fact_visits": (back, ["visit_year", "visit_month"])}).collect()
    assert len(report) == files and not any(r["overlaps_other"] for r in report)


@pytest.mark.parametrize("folder", FOLDERS)
def test_bulk_load_and_audit_match_brute_force(spark, data_root, folder, tmp_path):
    import datetime as dt
    import re

    from wardstar.plans.loading import bulk_load, read_loaded

    d = f"{data_root}/{folder}"
    table = read_table(spark, d, "feed_files")
    lines = table.collect()
    feed_of = re.compile(r"^(patients|doctors|departments|appointments|lab_results|billing)_d[0-9]+_[0-9]+\.csv$")
    headers = {r["file_name"]: len(split_fields(r["line"])[0]) for r in lines if r["line_no"] == 1}
    want_rejected, want_audit, want_loaded = set(), {}, {}
    for r in lines:
        m = feed_of.match(r["file_name"])
        if not m:
            continue
        want_audit.setdefault(r["file_name"], [m.group(1), 0, 0])
        if r["line_no"] == 1:
            continue
        fields, bad = split_fields(r["line"])
        if len(fields) == headers[r["file_name"]] and not bad:
            want_audit[r["file_name"]][1] += 1
            want_loaded[m.group(1)] = want_loaded.get(m.group(1), 0) + 1
        else:
            want_audit[r["file_name"]][2] += 1
            want_rejected.add((r["file_name"], r["line_no"], r["line"]))
    audit = {r["file_name"]: [r["feed"], r["rows_loaded"], r["rows_rejected"]] for r in jobs.load_audit(spark, d).collect()}
    assert audit == want_audit
    out = str(tmp_path / "load")
    rejected = bulk_load(spark, table, dt.datetime(2025, 1, 2), out)
    assert {(r["file_name"], r["line_no"], r["line"]) for r in rejected.collect()} == want_rejected
    for feed, n in want_loaded.items():
        assert read_loaded(spark, out, feed).count() == n, feed
