"""Load delivered CSV files continuously as they arrive in a landing folder.

The lines of each file are numbered and loaded under the raw-load rules: accepted records go to the six raw tables, rejected ones to the quarantine,
and one audit row per file to the load audit. Each batch writes its own
``batch=<id>`` folder in every output (overwriting it), so a batch replayed
after a failure part-way through replaces its earlier output instead of
adding to it. The file source's checkpoint records which files were
consumed, so a restart neither reloads nor skips a file.
"""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.plans.loading import REJECT_REASON, audit_counts, classify, raw_rows
from wardstar.session import path_exists, run_concurrently, write_marker
from wardstar.sources.delivered import LINE_OPTIONS, located, numbered
from wardstar.sources.feeds import FEEDS

#: Text that one batch loads, about. A batch takes seconds whatever it holds, so its size decides how long many small files take.
BATCH_BYTES = 1 << 28


def load_batch(spark: SparkSession, lines: DataFrame, loaded_at: dt.datetime, out_dir: str, batch_id: int) -> None:
    """Load one batch of delivered lines into raw tables, quarantine and audit."""
    out_dir = out_dir.rstrip("/")
    marker = f"{out_dir}/_batches/{batch_id}"
    if path_exists(spark, marker):
        return
    part = f"batch={batch_id}"
    work = f"{out_dir}/_parsed/{part}"
    classify(lines).drop("_fields").write.mode("overwrite").partitionBy("feed").parquet(work)
    parsed = spark.read.parquet(work)
    outputs = {f"raw/{feed}": raw_rows(parsed.where(F.col("feed") == feed), feed, loaded_at) for feed in FEEDS}
    outputs["quarantine"] = parsed.where(~F.col("accepted")).select(
        "file_name", "line_no", "line", F.lit(REJECT_REASON).alias("reason")
    )
    outputs["audit"] = audit_counts(parsed, lines)
    run_concurrently(
        {name: partial(df.write.mode("overwrite").parquet, f"{out_dir}/{name}/{part}") for name, df in outputs.items()}
    )
    write_marker(spark, marker, str(batch_id))


def stream_feed_files(
    spark: SparkSession,
    landing: str,
    out_dir: str,
    checkpoint: str,
    loaded_at: dt.datetime,
    max_files_per_batch: int | None = None,
) -> None:
    """Consume every file now in ``landing`` (``availableNow``), then stop.

    A batch takes files of about ``BATCH_BYTES`` together, or ``max_files_per_batch`` files if that is given.
    """
    limit = {"maxFilesPerTrigger": max_files_per_batch} if max_files_per_batch else {"maxBytesPerTrigger": BATCH_BYTES}
    reader = spark.readStream.format("text").options(**LINE_OPTIONS, **limit)
    query = (
        located(reader.load(landing))
        .writeStream.foreachBatch(lambda df, bid: load_batch(spark, numbered(df), loaded_at, out_dir, bid))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_output(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """An output of the stream (``audit``, ``quarantine`` or ``raw/<feed>``), all batches."""
    return spark.read.parquet(f"{out_dir.rstrip('/')}/{name}").drop("batch")


def read_audit(spark: SparkSession, out_dir: str) -> DataFrame:
    """The load audit: one row per consumed file."""
    return read_output(spark, out_dir, "audit")
