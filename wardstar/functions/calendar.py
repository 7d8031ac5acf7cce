"""Calendar parts of a date column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quarter_label(d: Column | str) -> Column:
    """``Q1``..``Q4``; null for a null date."""
    return F.concat(F.lit("Q"), F.quarter(_col(d)).cast("string"))


def day_name(d: Column | str) -> Column:
    """Three-letter English day name, ``Sun``..``Sat``."""
    return F.date_format(_col(d), "EEE")


def month_name(d: Column | str) -> Column:
    """Three-letter English month name, ``Jan``..``Dec``."""
    return F.date_format(_col(d), "MMM")


def date_key(d: Column | str) -> Column:
    """Integer ``yyyyMMdd`` key of a date."""
    return F.date_format(_col(d), "yyyyMMdd").cast("int")


def year_month(d: Column | str) -> Column:
    """``yyyy-MM`` label of a date."""
    return F.date_format(_col(d), "yyyy-MM")
