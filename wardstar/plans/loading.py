"""Raw load of delivered CSV files held as lines, and the per-file load audit.

A record is accepted when its field count equals its header's and no quote is
left open; rejected records are quarantined unchanged with a reason. Accepted
records land in the six raw tables, columns by header name, stamped with the
load time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.functions import exact_int
from wardstar.functions.parse import ntz_literal
from wardstar.sources.csv_lines import FEED_FILE, by_header, parse_lines, raw_fields, field_values, raw_value, typed_value
from wardstar.sources.feeds import APPOINTMENTS, FEEDS

REJECT_REASON = "field_count"


def _feed_of(file_name) -> F.Column:
    return F.nullif(F.regexp_extract(file_name, FEED_FILE, 1), F.lit(""))


def typed_scan(lines: DataFrame, prefix: str = "appointments_") -> DataFrame:
    """Appointment records by position with the declared types.

    Line 1 of each file is skipped. Missing fields are null, extra ones are
    dropped, an unquoted empty field is null and the duration is an int when
    it is an optionally signed whole number.
    """
    recs = lines.where(F.col("file_name").startswith(prefix) & (F.col("line_no") > 1))
    vals = field_values(raw_fields(F.col("line")))
    recs = recs.select("file_name", "line_no", vals.alias("_v"))
    cols = []
    for i, name in enumerate(APPOINTMENTS.columns):
        v = typed_value(F.try_element_at(F.col("_v"), F.lit(i + 1)))
        cols.append((exact_int(v) if name == "duration_minutes" else v).alias(name))
    return recs.select("file_name", "line_no", *cols)


def raw_scan(lines: DataFrame, prefix: str = "appointments_") -> DataFrame:
    """Appointment records as text, by header name, trimmed, null tokens as null."""
    parsed = parse_lines(lines.where(F.col("file_name").startswith(prefix)))
    vals = F.transform(F.col("_vals"), raw_value)
    return parsed.select(
        "file_name",
        "line_no",
        "n_fields",
        *[by_header(F.col("header"), vals, c).alias(c) for c in APPOINTMENTS.columns],
    )


def classify(lines: DataFrame) -> DataFrame:
    """Parsed records of the six feeds with ``feed`` and ``accepted``."""
    feed_lines = lines.withColumn("feed", _feed_of(F.col("file_name"))).where(F.col("feed").isNotNull())
    parsed = parse_lines(feed_lines)
    ok = (F.col("n_fields") == F.col("n_header")) & ~F.col("bad_quote")
    return parsed.withColumn("accepted", ok)


def audit_counts(parsed: DataFrame, lines: DataFrame) -> DataFrame:
    """Loaded and rejected records per file, zero for a file with only a header."""
    files = (
        lines.select("file_name", _feed_of(F.col("file_name")).alias("feed"))
        .where(F.col("feed").isNotNull())
        .distinct()
    )
    counts = parsed.groupBy("file_name").agg(
        F.count_if(F.col("accepted")).alias("rows_loaded"), F.count_if(~F.col("accepted")).alias("rows_rejected")
    )
    zero = F.lit(0).cast("bigint")
    return files.join(counts, "file_name", "left").select(
        "file_name",
        "feed",
        F.coalesce("rows_loaded", zero).alias("rows_loaded"),
        F.coalesce("rows_rejected", zero).alias("rows_rejected"),
    )


def load_audit(lines: DataFrame) -> DataFrame:
    """Per delivered file: records loaded and records rejected."""
    return audit_counts(classify(lines), lines)


def raw_rows(parsed: DataFrame, feed: str, loaded_at: dt.datetime) -> DataFrame:
    """Accepted records of one feed as raw-table rows."""
    f = FEEDS[feed]
    vals = F.transform(F.col("_vals"), raw_value)
    cols = [by_header(F.col("header"), vals, c).alias(c) for c in f.columns]
    if f.has_source_file:
        cols.append(F.col("file_name").alias("_source_file"))
    cols.append(ntz_literal(loaded_at).alias("_load_timestamp"))
    return parsed.where(F.col("accepted") & (F.col("feed") == feed)).select(*cols)


def load_id(loaded_at: dt.datetime) -> str:
    """Folder name of one load inside each raw table, quarantine and audit."""
    return f"load={loaded_at.strftime('%Y%m%dT%H%M%S%f')}"


def bulk_load(spark: SparkSession, lines: DataFrame, loaded_at: dt.datetime, out_dir: str) -> DataFrame:
    """Add accepted records to the raw tables under ``out_dir``; quarantine the rest.

    Each load writes its own ``load=<time>`` folder in ``raw/<feed>`` and in
    ``quarantine`` (so the tables accumulate loads, and rerunning a load that
    failed part-way replaces its partial output instead of duplicating it).
    The parsed records are written once, partitioned by feed, so each raw table
    is filled by reading only its own partition. Feeds without files are
    skipped. Returns this load's quarantined records.
    """
    out_dir = out_dir.rstrip("/")
    part = load_id(loaded_at)
    work = f"{out_dir}/_parsed/{part}"
    records = classify(lines).drop("_fields")
    records.write.mode("overwrite").partitionBy("feed").parquet(work)
    parsed = spark.read.schema(records.schema).parquet(work)
    present = {r["feed"] for r in parsed.select("feed").distinct().collect()}
    for feed in FEEDS:
        if feed in present:
            raw_rows(parsed.where(F.col("feed") == feed), feed, loaded_at).write.mode("overwrite").parquet(
                f"{out_dir}/raw/{feed}/{part}"
            )
    rejected = parsed.where(~F.col("accepted")).select(
        "file_name", "line_no", "line", F.lit(REJECT_REASON).alias("reason")
    )
    rejected.write.mode("overwrite").parquet(f"{out_dir}/quarantine/{part}")
    return spark.read.parquet(f"{out_dir}/quarantine/{part}")


def read_loaded(spark: SparkSession, out_dir: str, feed: str) -> DataFrame:
    """A raw table filled by :func:`bulk_load`, all loads together."""
    return spark.read.parquet(f"{out_dir.rstrip('/')}/raw/{feed}").drop("load")
