"""Column rules: title case, parsers, flags, keys, masks, calendar."""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import functions as F

from wardstar.functions import (
    clean_text,
    decimal_number,
    exact_double,
    exact_int,
    flag,
    mask_dob,
    mask_email,
    mask_phone,
    safe_date,
    safe_timestamp,
    surrogate_key,
    title_case,
    whole_number,
)


def one(spark, expr, value, schema="x string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_title_case_breaks_words_after_punctuation(spark):
    cases = {
        "NO-SHOW": "No-Show",
        "OPD": "Opd",
        "parkinson's disease": "Parkinson's Disease",
        "general medicine": "General Medicine",
        "2nd floor": "2nd Floor",
        "ÉCOLE élan": "École Élan",
        "a\u0001 b": "A\u0001 B",
    }
    for raw, want in cases.items():
        assert one(spark, title_case(F.col("x")), raw) == want
    assert one(spark, title_case(F.col("x")), None) is None


def test_clean_text_trims_spaces_not_tabs_and_nulls_empty(spark):
    assert one(spark, clean_text("x"), "  P1 ") == "P1"
    assert one(spark, clean_text("x"), "   ") is None
    assert one(spark, clean_text("x"), "\tP1") == "\tP1"


def test_safe_date_accepts_real_days_only(spark):
    assert one(spark, safe_date("x"), "2023-6-7") == dt.date(2023, 6, 7)
    for bad in ["2021-02-30", "31/12/2022", "n/a", "2022-03-04 10:15:00", "abc"]:
        assert one(spark, safe_date("x"), bad) is None


def test_safe_timestamp(spark):
    assert one(spark, safe_timestamp("x"), "2021-01-05 10:11:12") == dt.datetime(2021, 1, 5, 10, 11, 12)
    assert one(spark, safe_timestamp("x"), "2021-01-05") is None


def test_whole_number_rounds_half_up_and_rejects_junk(spark):
    got = {v: one(spark, whole_number("x"), v) for v in ["45.0", "0.5", "-0.5", "45 min", "abc", "1e3", "99999999999"]}
    assert got == {"45.0": 45, "0.5": 1, "-0.5": -1, "45 min": None, "abc": None, "1e3": None, "99999999999": None}


def test_decimal_number(spark):
    d = decimal.Decimal
    got = [one(spark, decimal_number("x", 10, 2), v) for v in ["1.005", "-5", "1,234.50", "$880.00", "123456789.1", "1e3"]]
    assert got == [d("1.01"), d("-5.00"), None, None, None, None]


def test_exact_parsers_for_ingest(spark):
    assert [one(spark, exact_int("x"), v) for v in ["12", "-1", "+3", "12.0", "abc"]] == [12, -1, 3, None, None]
    assert [one(spark, exact_double("x"), v) for v in ["1e3", "45.5", "1,234.50", "$880.00"]] == [1000.0, 45.5, None, None]


def test_flag_is_case_insensitive_and_never_null(spark):
    assert [one(spark, flag("x", "Y"), v) for v in ["y", "Y", "Yes", None]] == [True, True, False, False]


def test_surrogate_key_matches_md5_of_text(spark):
    df = spark.createDataFrame([("P0000001", dt.date(2021, 3, 4))], "p string, d date")
    assert df.select(surrogate_key("p", "d")).first()[0] == "7f7d6962c7db97dc937b7940278c12b6"
    df = spark.createDataFrame([("P0000001", None)], "p string, d date")
    assert df.select(surrogate_key("p", "d")).first()[0] is None


def test_masks(spark):
    # Made-up contact details for the test.
    df = spark.createDataFrame([("jo@example.com", "555-123-4567x890", dt.date(1980, 7, 4))], "e string, p string, d date")
    r = df.select(mask_email("e"), mask_phone("p"), mask_dob("d")).first()
    assert tuple(r) == ("j***@***.***", "***-***-x890", dt.date(1980, 1, 1))
    n = spark.createDataFrame([(None, "12", None)], "e string, p string, d date")
    r = n.select(mask_email("e"), mask_phone("p"), mask_dob("d")).first()
    assert tuple(r) == (None, "***-***-12", None)
