"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that the stage before it kept and the
folder of the other tables. What it returns is written and read back before the next
one starts, so a stage never repeats the work of an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.llm import quality
from wardstar.llm.benchmark_leaks import without_benchmark_leaks
from wardstar.llm.line_chunks import without_repeated_lines
from wardstar.llm.near_text import keep_one_of_each
from wardstar.llm.packing import packed
from wardstar.llm.queries import fold, word_tokenizer
from wardstar.llm.storage import saved, table


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are likelier good than bad."""
    model = quality.fit(docs, table(spark, data_dir, "labels").where(fold(3) != 1))
    return docs.where(quality.score(F.col("text"), model) >= 0.5)


def unrepeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without repeated passages; those that held nothing else go."""
    kept = without_repeated_lines(docs, drop_emptied=True).select(docs.columns)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else kept


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return keep_one_of_each(docs)


def unleaked(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return without_benchmark_leaks(docs, table(spark, data_dir, "benchmark"))


def sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of all documents, packed into sequences of 4,096 tokens."""
    return packed(docs, word_tokenizer())


STAGES = [
    ("quality", good_quality),
    ("lines", unrepeated_lines),
    ("near_duplicates", one_of_near_duplicates),
    ("decontamination", unleaked),
    ("packing", sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), f"pipeline-{name}")
    return docs
