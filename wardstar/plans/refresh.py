"""Full refresh: ingest-clean every feed, land it as raw text, rebuild the star."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, FloatType, StringType

from wardstar.plans.ingest import ingest_to_csv
from wardstar.functions.parse import ntz_literal
from wardstar.plans.star import build_star
from wardstar.sources.feeds import FEEDS


def plain_text(df: DataFrame) -> DataFrame:
    """Every column as text: dates ``yyyy-MM-dd``, numbers in plain decimal form."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, StringType):
            cols.append(c)
        elif isinstance(f.dataType, (DoubleType, FloatType)):
            # Doubles print in exponent form when large or small; write all digits
            # and drop trailing fractional zeros.
            txt = F.when(c.isNotNull(), F.format_string("%.20f", c.cast("double")))
            txt = F.regexp_replace(F.regexp_replace(txt, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")
            cols.append(txt.alias(f.name))
        elif isinstance(f.dataType, DecimalType):
            cols.append(c.cast("string").alias(f.name))
        else:
            cols.append(c.cast("string").alias(f.name))
    return df.select(*cols)


def land_raw(cleaned: DataFrame, feed: str, loaded_at: dt.datetime) -> DataFrame:
    """A cleaned feed as a raw table: its raw columns as text, stamped with the load time."""
    f = FEEDS[feed]
    text = plain_text(cleaned)
    cols = [F.col(c) if c in text.columns else F.lit(None).cast("string").alias(c) for c in f.columns]
    if f.has_source_file:
        cols.append(F.col("_source_file") if "_source_file" in text.columns else F.lit(None).cast("string").alias("_source_file"))
    cols.append(ntz_literal(loaded_at).alias("_load_timestamp"))
    return text.select(*cols)


def refresh(
    spark: SparkSession, feeds: dict[str, DataFrame], as_of: dt.date, loaded_at: dt.datetime, out_dir: str
) -> DataFrame:
    """Ingest every feed, replace the raw tables with the results, build the star.

    Returns one row per star relation with its row count.
    """
    from wardstar.session import run_concurrently

    out_dir = out_dir.rstrip("/")
    raw_dir = f"{out_dir}/raw"

    def one(name: str):
        cleaned = ingest_to_csv(spark, feeds[name], name, as_of, f"{out_dir}/ingest")
        land_raw(cleaned, name, loaded_at).write.mode("overwrite").parquet(f"{raw_dir}/{name}")

    run_concurrently({name: (lambda n=name: one(n)) for name in FEEDS})
    raw = {name: spark.read.parquet(f"{raw_dir}/{name}") for name in FEEDS}
    return build_star(spark, raw, as_of, f"{out_dir}/star")


def refresh_sql(as_of: dt.date, loaded_at: dt.datetime) -> str:
    """Reference SQL (DuckDB): relation counts of the star rebuilt on the landed feeds."""
    from wardstar.plans.ingest import ingest_sql
    from wardstar.plans.star import RELATIONS, star_sql

    sources = {}
    for name, f in FEEDS.items():
        cols = [f"CAST({c} AS VARCHAR) AS {c}" for c in f.columns]
        if f.has_source_file:
            cols.append("_source_file")
        cols.append(f"TIMESTAMP '{loaded_at.isoformat(sep=' ')}' AS _load_timestamp")
        sources[name] = (f"landed_{name}", f"SELECT {', '.join(cols)} FROM ({ingest_sql(name, as_of)}) i")
    counts = "\nUNION ALL ".join(f"SELECT '{r}' AS relation, count(*) AS row_count FROM {r}" for r in RELATIONS)
    return star_sql(counts, as_of, sources=sources)
