"""Surrogate keys for the star schema."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_key(*parts: Column | str) -> Column:
    """Lower-case hex MD5 of the parts' text joined with no separator.

    Dates are rendered as ``yyyy-MM-dd``. A null part makes the key null, as
    ``concat`` does; wrap a part in ``coalesce`` where that is not wanted.
    """
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    return F.md5(F.concat(*[c.cast("string") for c in cols]))
