"""Operators against brute-force Python versions on generated rows."""

from __future__ import annotations

import unicodedata

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from wardstar.functions import title_case
from wardstar.operators.merge import upsert, without_bookkeeping

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

ALPHABET = st.sampled_from(list("abcXYZ éÉß'’-/ .,0129\t") + ["\u0001", "ø", "Ñ"])


def title_reference(text: str) -> str:
    """Lower-case, then title-case (Unicode mapping) each letter that starts a word."""
    out, start = [], True
    for ch in text.lower():
        is_word = unicodedata.category(ch)[0] in ("L", "N") or ch == "'"
        out.append(ch.title() if start and is_word else ch)
        start = not is_word
    return "".join(out)


@SETTINGS
@given(st.lists(st.text(ALPHABET, min_size=1, max_size=12), min_size=1, max_size=40))
def test_title_case_matches_reference(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "x string")
    got = [r[0] for r in df.select(title_case("x")).collect()]
    assert got == [title_reference(t) for t in texts]


KEYS = st.sampled_from(["k1", "k2", " k1", None])
VALS = st.one_of(st.none(), st.sampled_from(["", "a", "b", "2021-01-01", "2021-01-02"]))


def _smallest(rows):
    def key(r):
        return tuple((0, "") if v is None else (1, v) for v in (r[1],) + r[2:])

    return min(rows, key=key)


def merge_reference(table, changes):
    """Apply changes one at a time in sequence order."""
    rows = [dict(r) for r in table]
    inserted = {}
    for cid, key, fixed, status in sorted(set(changes)):
        if key is None:
            continue
        hits = [r for r in rows if r["k"] == key]
        if hits:
            for r in hits:
                r["status"] = status
        else:
            rows.append({"k": key, "fixed": fixed, "status": status})
        inserted.setdefault(key, None)
    return sorted(((r["k"], r["fixed"], r["status"]) for r in rows), key=repr)


CHANGE = st.tuples(st.integers(1, 40), st.sampled_from(["A", "B", "C", None]), st.sampled_from(["x", "y"]), st.sampled_from(["s1", "s2", None]))


@SETTINGS
@given(
    st.lists(CHANGE, min_size=1, max_size=20, unique_by=lambda c: c[0]),
    st.integers(1, 4),
    st.data(),
)
def test_upsert_in_any_batches_equals_sequential_apply(spark, changes, n_batches, data):
    table = [("A", "t", "old"), ("A", "t", "old"), ("B", "t", "old")]
    tdf = spark.createDataFrame(table, "k string, fixed string, status string")
    schema = "change_id bigint, k string, fixed string, status string"
    batches = [[] for _ in range(n_batches)]
    for c in changes:
        batches[data.draw(st.integers(0, n_batches - 1))].append(c)
    replay = data.draw(st.lists(st.sampled_from(changes), max_size=3))
    batches.append(replay)
    current = tdf
    for b in batches:
        if b:
            current = upsert(current, spark.createDataFrame(b, schema), "k", ["status"])
    got = sorted(map(tuple, without_bookkeeping(current).collect()), key=repr)
    want = merge_reference([{"k": k, "fixed": f, "status": s} for k, f, s in table], changes)
    assert got == want


CSV_TEXT = st.one_of(
    st.none(),
    st.sampled_from(["", "NULL", "null", " "]),
    st.text(st.sampled_from(list('ab ,"\n\r;x0é\tµ')), max_size=8),
)


@SETTINGS
@given(st.lists(st.tuples(CSV_TEXT, CSV_TEXT, CSV_TEXT), min_size=1, max_size=25))
def test_csv_round_trip_is_exact(spark, tmp_path_factory, rows):
    from wardstar.plans.export import export_round_trip

    df = spark.createDataFrame(rows, "a string, b string, c string")
    back = export_round_trip(spark, df, str(tmp_path_factory.mktemp("csv")))
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


DAILY_CHANGE = st.tuples(
    st.integers(1, 60), st.sampled_from(["V1", "V2", "V8", "V9"]), st.sampled_from(["Completed", "Pending", None]),
    st.integers(1, 4), st.sampled_from(["10", "20"]),
)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(DAILY_CHANGE, min_size=1, max_size=12, unique_by=lambda c: c[0]))
def test_daily_snapshots_equal_merge_of_arrivals(spark, tmp_path_factory, changes):
    import datetime as dt

    from pyspark.sql import functions as F

    from tests.rows import raw
    from wardstar.plans import staging
    from wardstar.plans.changes import merge_appointments, publish_daily_snapshots, read_daily_snapshot

    target = staging.stage_appointments(raw(spark, "appointments", [
        {"visit_id": "V1", "status": "Pending", "duration_minutes": "30"},
        {"visit_id": "V2", "status": "Pending", "duration_minutes": "40"},
    ]))
    rows = [
        (cid, v, "P1", "D1", "x", "2024-01-01", "OPD", "A", "d", s, dur, "N", None, dt.datetime(2025, 2, day, 1, 0))
        for cid, v, s, day, dur in changes
    ]
    schema = ("change_id bigint, visit_id string, patient_id string, doctor_id string, department string, "
              "visit_date string, visit_type string, diagnosis_code string, diagnosis_desc string, status string, "
              "duration_minutes string, follow_up_needed string, created_at string, _load_timestamp timestamp_ntz")
    ch = spark.createDataFrame(rows, schema)
    root = str(tmp_path_factory.mktemp("snaps"))
    for day in publish_daily_snapshots(spark, target, ch, root):
        want = merge_appointments(target, ch.where(F.to_date("_load_timestamp") <= F.lit(day)))
        got = read_daily_snapshot(spark, root, day)
        assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr), day
