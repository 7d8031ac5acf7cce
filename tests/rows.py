"""Build small raw feed tables for tests (all business columns as text)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from wardstar.sources.feeds import FEEDS

LOADED = dt.datetime(2025, 1, 2, 1, 0, 0)


def raw(spark: SparkSession, feed: str, rows: list[dict], loaded: dt.datetime = LOADED) -> DataFrame:
    """A raw feed table: unspecified columns are null; load metadata is filled."""
    f = FEEDS[feed]
    fields = [StructField(c, StringType(), True) for c in f.columns]
    if f.has_source_file:
        fields.append(StructField("_source_file", StringType(), True))
    fields.append(StructField("_load_timestamp", TimestampNTZType(), True))
    data = []
    for r in rows:
        vals = [r.get(c) for c in f.columns]
        if f.has_source_file:
            vals.append(r.get("_source_file", f"{feed}_2024_01.csv"))
        vals.append(r.get("_load_timestamp", loaded))
        data.append(tuple(vals))
    return spark.createDataFrame(data, StructType(fields))
