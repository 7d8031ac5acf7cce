"""Keep staged appointments current from the appointment change stream.

The change table is read as an append-only file stream. Every micro-batch is added to a
versioned table under the clock hours its changes belong to (``foreachBatch``). The
checkpoint makes progress durable: a restart resumes after the last committed batch, and
a run with nothing new starts no batch. A batch that is replayed changes nothing, as the
table knows the changes it holds. States older than the days to keep are folded away,
which rewrites only partitions with a changed visit.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardstar.operators import versioned
from wardstar.operators.history import publish, snapshots
from wardstar.plans.changes import CHANGE_ID, UPDATED, quarterly_kpi, typed_changes


def stream_location(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """A file stream reads a folder; a single file is read as its folder filtered to its name."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return hpath.getParent().toString(), hpath.getName()
    return path, None


def read_current(spark: SparkSession, target_root: str) -> DataFrame:
    """The target with all changes so far."""
    return versioned.read(spark, target_root)


def sync_appointments(
    spark: SparkSession,
    changes_path: str,
    changes_schema,
    initial: DataFrame,
    target_root: str,
    checkpoint: str,
    kpi_root: str | None = None,
    max_files_per_batch: int | None = None,
    every: str | None = None,
    keep_days: int = 7,
) -> StreamingQuery:
    """Consume all available changes, batch by batch; then stop.

    ``initial`` seeds the target the first time only. With ``kpi_root`` the
    quarterly KPI is republished after every batch. With ``every`` (such as
    ``"60 minutes"``) the sync runs on that schedule until the returned query is stopped.
    The target can be read as of every hour of the ``keep_days`` before its last change.
    """
    if versioned.state(spark, target_root) is None:
        versioned.create(initial, target_root, "visit_id", UPDATED, "", CHANGE_ID)

    def publish_kpi() -> None:
        publish(spark, quarterly_kpi(read_current(spark, target_root)), kpi_root, f"v{len(snapshots(spark, kpi_root)):020d}")

    if kpi_root is not None and not snapshots(spark, kpi_root):
        publish_kpi()

    def apply(batch: DataFrame, batch_id: int) -> None:
        if versioned.add(spark, target_root, typed_changes(batch), F.date_trunc("hour", "loaded_at").cast("timestamp_ntz")):
            last = dt.datetime.fromisoformat(versioned.last_period(spark, target_root))
            versioned.retain(spark, target_root, str(last - dt.timedelta(days=keep_days)))
            versioned.remove_unused(spark, target_root)
        # Also after a replayed batch: a stop may have left the KPI behind.
        if kpi_root is not None:
            publish_kpi()

    reader = spark.readStream.schema(changes_schema)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_batch))
    folder, pattern = stream_location(spark, changes_path)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    query = (
        reader.parquet(folder)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .start()
    )
    if not every:
        query.awaitTermination()
    return query


def sync_runs(spark: SparkSession, target_root: str) -> DataFrame:
    """What the changes of each clock hour did to the target: one row per hour with a change.

    ``changes`` counts change ids, those without a visit included. ``updated_visits`` were known
    before the hour, ``inserted_visits`` were not; ``target_rows`` is the size after it, and
    ``retained`` tells whether the target can still be read as of that hour.
    """
    return versioned.periods(spark, target_root).where("changes > 0").select(
        F.col("period").cast("timestamp_ntz").alias("sync_hour"), "changes", F.col("updated").alias("updated_visits"),
        F.col("inserted").alias("inserted_visits"), F.col("table_rows").alias("target_rows"), F.col("readable").alias("retained"),
    )
