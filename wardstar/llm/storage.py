"""Tables and files that the corpus jobs write between their steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.session import run_folder


def saved(df: DataFrame, name: str, compression: str = "lz4") -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    This cuts the lineage: what was written survives a lost executor, and Spark
    knows its real size when it plans the steps that read it.
    """
    path = run_folder(df.sparkSession, name)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(work: DataFrame, most_tasks: int = 20_000) -> DataFrame:
    """Deal a short list of large pieces of work out to as many tasks, which Spark does not merge again."""
    return work.repartition(max(1, min(work.count(), most_tasks)))


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_key(text: Column) -> Column:
    """128-bit fingerprint of a text; equal texts, and only they, share it. Null counts as empty."""
    return F.unhex(F.md5(F.coalesce(text, F.lit("")).cast("binary")))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
