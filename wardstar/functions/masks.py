"""Column masks for roles that may not see contact details or birth dates.

Nulls stay null under every mask.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mask_email(c: Column | str) -> Column:
    """First character followed by ``***@***.***``."""
    x = _col(c)
    return F.concat(F.substring(x, 1, 1), F.lit("***@***.***"))


def mask_phone(c: Column | str) -> Column:
    """``***-***-`` followed by the last four characters, digits or not."""
    x = _col(c)
    return F.concat(F.lit("***-***-"), F.right(x, F.lit(4)))


def mask_dob(c: Column | str) -> Column:
    """1 January of the birth year."""
    return F.trunc(_col(c), "year")
