"""Small tables that are replaced as a whole, as a series of committed versions.

A table is a folder of snapshots, ``<root>/<snapshot id>/``; a snapshot is
complete once its ``_COMMITTED`` marker exists, so readers never see a
half-written state. Snapshot ids sort in time order (ISO dates or padded
numbers). Policies (row filters, masks) are applied by readers, so a restore
cannot remove them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.session import list_dirs, path_exists, write_marker

MARKER = "_COMMITTED"


def publish(spark: SparkSession, df: DataFrame, root: str, snapshot_id: str) -> str:
    """Write ``df`` as snapshot ``snapshot_id`` and mark it committed."""
    path = f"{root.rstrip('/')}/{snapshot_id}"
    df.write.mode("overwrite").parquet(path)
    write_marker(spark, f"{path}/{MARKER}", snapshot_id)
    return path


def snapshots(spark: SparkSession, root: str) -> list[str]:
    """Committed snapshot ids, oldest first."""
    root = root.rstrip("/")
    return [s for s in list_dirs(spark, root) if path_exists(spark, f"{root}/{s}/{MARKER}")]


def read_snapshot(spark: SparkSession, root: str, snapshot_id: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{snapshot_id}")


def delete_where(df: DataFrame, predicate) -> DataFrame:
    """Rows where ``predicate`` is not true (null keeps the row)."""
    return df.where(~F.coalesce(predicate, F.lit(False)))
