"""Range-clustered table layout and a report of how well files separate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F



def write_clustered(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    keys: Sequence[str],
    partitions: int | None = None,
    folder_key: str | None = None,
) -> tuple[int, int]:
    """Write ``df`` range-partitioned and sorted by ``keys`` (nulls first).

    Range partitioning keeps the partitions in key order, so file key ranges meet
    at most at a boundary and key filters skip data through Parquet min/max
    statistics. Rows with equal keys are further ordered by a hash of the row, so a
    value that owns many rows spreads over several partitions. ``folder_key``
    (the leading key, with few values) also becomes a folder level, so a
    filter on it skips whole files before any is opened. Without a partition
    count, Spark's shuffle setting applies and AQE merges small neighbouring
    ranges. Returns (rows, files) of what was written.
    """
    order = [F.asc_nulls_first(k) for k in keys]
    tie = F.xxhash64(*df.columns)
    parts = df.repartitionByRange(partitions, *order, tie) if partitions else df.repartitionByRange(*order, tie)
    writer = parts.sortWithinPartitions(*order).write.mode("overwrite")
    if folder_key:
        writer = writer.partitionBy(folder_key)
    writer.parquet(path)
    written = read_clustered(spark, path, df.schema)
    return written.count(), count_data_files(spark, path)


def read_clustered(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a clustered table back with its own schema and column order."""
    return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])


def count_data_files(spark: SparkSession, path: str) -> int:
    """Parquet data files under ``path``, folder levels included."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = fs.listFiles(hpath, True)
    n = 0
    while files.hasNext():
        name = files.next().getPath().getName()
        if name.endswith(".parquet") and not name.startswith(("_", ".")):
            n += 1
    return n


def file_ranges(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per data file of a Parquet table: rows and the min and max key tuple."""
    k = F.struct(*[F.col(c) for c in keys])
    return df.select(F.col("_metadata.file_path").alias("file_name"), k.alias("_k")).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows"), F.min("_k").alias("min_key"), F.max("_k").alias("max_key")
    )


def clustering_report(tables: dict[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Per file: key range and how many other files' ranges overlap it.

    Two files overlap when each starts before the other ends; touching at one
    shared boundary value is not an overlap. Ranges are compared after sorting
    files by their minimum key, with a window over the file list (one row per
    file, never per data row).
    """
    parts = []
    for name, (df, keys) in tables.items():
        r = file_ranges(df, keys)
        by_min = Window.orderBy("min_key", "max_key", "file_name")
        before = by_min.rowsBetween(Window.unboundedPreceding, -1)
        after = by_min.rowsBetween(1, Window.unboundedFollowing)
        ranked = r.withColumns(
            {
                "_prev_max": F.max("max_key").over(before),
                "_next_min": F.min("min_key").over(after),
            }
        )
        overlaps = (F.coalesce(F.col("_prev_max") > F.col("min_key"), F.lit(False))) | (
            F.coalesce(F.col("_next_min") < F.col("max_key"), F.lit(False))
        )
        parts.append(
            ranked.select(
                F.lit(name).alias("table_name"),
                "file_name",
                "rows",
                F.to_json("min_key").alias("min_key"),
                F.to_json("max_key").alias("max_key"),
                overlaps.alias("overlaps_other"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
