"""Read delivered CSV files from storage.

``read_feed`` reads headered files with a feed's declared schema: fields that
do not parse become null and the row stays. ``delivered_lines`` gives the (file
name, line number, line) table the raw loader, the load audit and the scans work
on. A large file is read by several tasks, each of which numbers the lines of its
part; the parts' line counts then say where each part begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from wardstar.session import stored
from wardstar.sources.feeds import FEEDS

# Declared types of the delivered feeds; every other column is text.
DECLARED = {
    "doctors": {"experience_years": IntegerType(), "consultation_fee": DoubleType()},
    "departments": {"floor": IntegerType()},
    "appointments": {"duration_minutes": IntegerType()},
    "billing": {"total_amount": DoubleType(), "insurance_covered": DoubleType(), "patient_due": DoubleType()},
}


def feed_schema(feed: str) -> StructType:
    """The declared schema of a delivered feed file."""
    types = DECLARED.get(feed, {})
    return StructType([StructField(c, types.get(c, StringType()), True) for c in FEEDS[feed].columns])


def read_feed(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Headered CSV files of one feed with its declared schema (no inference)."""
    return (
        spark.read.schema(feed_schema(feed))
        .option("header", "true")
        .option("mode", "PERMISSIVE")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", "true")
        .csv(path)
    )


#: Reader options under which a line ends at a line feed only, as a part of a file may begin anywhere.
LINE_OPTIONS = {"lineSep": "\n"}


def located(text: DataFrame) -> DataFrame:
    """Lines read with ``LINE_OPTIONS``, with the file and the part of it that they come from."""
    return text.select(
        F.regexp_replace("value", r"\r$", "").alias("line"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("part"),
    )


def numbered(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, line) of located lines that are still in the order they were read in."""
    placed = lines.withColumn("_at", F.monotonically_increasing_id())
    parts = placed.groupBy("file", "part").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = stored(parts.select("file", "part", "_first", F.coalesce(before, F.lit(0)).alias("_before")), "file-parts")
    return placed.join(parts, ["file", "part"]).select("file_name", (F.col("_at") - F.col("_first") + F.col("_before") + 1).alias("line_no"), "line")


def delivered_lines(spark: SparkSession, path: str) -> DataFrame:
    """(file_name, line_no, line) of every delivered file under ``path``. An empty file has no line."""
    return numbered(located(spark.read.options(**LINE_OPTIONS).text(path)))


def materialize(df: DataFrame, name: str, kind: str = "table", path: str | None = None) -> DataFrame:
    """Publish a query result as a Parquet table at ``path`` or as a temporary view."""
    if kind == "view":
        df.createOrReplaceTempView(name)
        return df
    if kind != "table" or not path:
        raise ValueError("a table needs kind='table' and a path")
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
