"""CSV exports: a round-trippable table export and per-table chunked exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampNTZType, TimestampType

from wardstar.sources.csv_io import count_files, read_csv, text_schema, write_csv

CHUNK_ROWS = 400_000


def as_text(df: DataFrame) -> DataFrame:
    """Every column as text; timestamps as ``yyyy-MM-dd HH:mm:ss.SSSSSS``."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (TimestampNTZType, TimestampType)):
            cols.append(F.date_format(F.col(f.name), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias(f.name))
        elif isinstance(f.dataType, StringType):
            cols.append(F.col(f.name))
        else:
            cols.append(F.col(f.name).cast("string").alias(f.name))
    return df.select(*cols)


def export_round_trip(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as headered CSV under ``path`` and read it back as text."""
    text = as_text(df)
    write_csv(text, path)
    return read_csv(spark, path, text_schema(text.columns))


def write_chunks(spark: SparkSession, df: DataFrame, path: str, max_rows: int = CHUNK_ROWS, compression: str | None = None) -> tuple[int, int]:
    """Export one table as CSV files of at most ``max_rows`` rows, each with a header.

    A table that fits in one chunk is written as a single file; larger tables
    keep their partitioning and every task splits its output at ``max_rows``.
    Returns (rows, files).
    """
    text = as_text(df)
    rows = df.count()
    out = text.coalesce(1) if rows <= max_rows else text
    write_csv(out, path, max_rows_per_file=max_rows, compression=compression)
    return rows, count_files(spark, path)


def export_tables(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str, max_rows: int = CHUNK_ROWS, compression: str | None = None) -> DataFrame:
    """Chunked export of several tables, one folder each; rows and files per table."""
    out_dir = out_dir.rstrip("/")
    stats = [(name, *write_chunks(spark, df, f"{out_dir}/{name}", max_rows, compression)) for name, df in tables.items()]
    return spark.createDataFrame(stats, "table_name string, rows bigint, files int")


# Reference SQL (DuckDB): the appointments table as text, as the export reads back.
CSV_EXPORT_SQL = """
SELECT * REPLACE (strftime(_load_timestamp, '%Y-%m-%d %H:%M:%S.%f') AS _load_timestamp) FROM appointments"""
