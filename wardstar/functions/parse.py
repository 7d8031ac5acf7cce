"""Null-safe parsing of text fields into dates, timestamps and numbers.

Every parser returns null on anything it does not accept instead of failing
the job, which matters because the session runs with ANSI mode on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal: optional sign, digits, optional point followed by digits.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# Optionally signed whole number.
SIGNED_WHOLE = r"^[+-]?[0-9]+$"
# Decimal number with an optional exponent.
SCIENTIFIC = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_date(c: Column | str) -> Column:
    """``y-M-d`` text naming a real day (``2023-6-7`` included), else null."""
    return F.try_to_date(_col(c), "yyyy-M-d")


TIMESTAMP_TEXT = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"


def safe_timestamp(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text as a timestamp without zone, else null.

    The parts are assembled directly into a zone-free timestamp, so the
    result never depends on the session time zone (no daylight-saving gaps).
    """
    x = _col(c)
    part = [F.regexp_extract(x, TIMESTAMP_TEXT, i).cast("int") for i in range(1, 7)]
    ts = F.try_make_timestamp_ntz(part[0], part[1], part[2], part[3], part[4], part[5])
    return F.when(x.rlike(TIMESTAMP_TEXT) & (part[5] < 60), ts)


def whole_number(c: Column | str) -> Column:
    """Plain decimal text rounded half up to an int; null on junk or overflow."""
    x = _col(c)
    rounded = F.when(x.rlike(PLAIN_DECIMAL), x).try_cast("decimal(38,0)")
    return rounded.try_cast("int")


def decimal_number(c: Column | str, precision: int, scale: int) -> Column:
    """Plain decimal text rounded half up to ``decimal(precision, scale)``.

    Exponents, thousands separators, currency signs and values too large for
    the precision give null.
    """
    x = _col(c)
    return F.when(x.rlike(PLAIN_DECIMAL), x).try_cast(f"decimal({precision},{scale})")


def exact_int(c: Column | str) -> Column:
    """Int when the text is an optionally signed whole number (``12.0`` is not)."""
    x = _col(c)
    return F.when(x.rlike(SIGNED_WHOLE), x).try_cast("int")


def exact_double(c: Column | str) -> Column:
    """Double when the text is a decimal number, exponent allowed, else null."""
    x = _col(c)
    return F.when(x.rlike(SCIENTIFIC), x).try_cast("double")


def ntz_literal(value) -> Column:
    """A Python datetime as a timestamp-without-zone literal (no zone conversion)."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
