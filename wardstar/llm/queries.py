"""The corpus operators applied to the tables of a data folder, each over its whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.llm import language, quality
from wardstar.llm.benchmark_leaks import benchmark_leaks
from wardstar.llm.byte_pairs import decoded, encoded
from wardstar.llm.centroids import clustered
from wardstar.llm.line_chunks import without_repeated_lines
from wardstar.llm.near_text import near_duplicate_classes
from wardstar.llm.near_vectors import near_vectors
from wardstar.llm.packing import packed
from wardstar.llm.repeated_passages import without_repeated_passages
from wardstar.llm.storage import table
from wardstar.llm.token_frames import read_documents, write_documents
from wardstar.llm.token_scan import document_lengths, write_flat_files
from wardstar.session import run_folder

#: Closes every document in the flat token files; no text is encoded to it.
SEPARATOR = 49407


def word_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def piece_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def fold(parts: int) -> Column:
    """Fold of a document among ``parts``, fixed by its doc_id."""
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(parts))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near-duplicates of every document."""
    return near_duplicate_classes(table(spark, data_dir, "documents")).drop("text_key")


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document when repeated 400-byte passages are removed."""
    return without_repeated_passages(table(spark, data_dir, "documents")).drop("kept")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from two of three folds of the labels."""
    docs = table(spark, data_dir, "documents")
    held_out = fold(3) == 1
    model = quality.fit(docs, table(spark, data_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents contain."""
    return benchmark_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and component of every embedding."""
    return near_vectors(table(spark, data_dir, "embeddings"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three of four folds."""
    docs = table(spark, data_dir, "documents")
    held_out = fold(4) == 2
    model = language.fit(docs.where(~held_out), piece_vocabulary())
    found = docs.select("doc_id", held_out.alias("held_out"), language.predicted(F.col("text"), model).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score"))


def compressed_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to seekable token files and describe what is read back."""
    files = write_documents(table(spark, data_dir, "documents"), run_folder(spark, "token-frames"), word_tokenizer())
    return read_documents(files).drop("path")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences; one row per piece."""
    pieces = packed(table(spark, data_dir, "documents"), word_tokenizer())
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the passages of several lines that an earlier one has."""
    return without_repeated_lines(table(spark, data_dir, "documents")).select("doc_id", "text", "removed_lines")


def flat_file_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to flat token files and count their tokens by searching for separators."""
    folder = run_folder(spark, "flat-tokens")
    order = write_flat_files(table(spark, data_dir, "documents"), folder, word_tokenizer(), SEPARATOR)
    found = document_lengths(spark, folder, SEPARATOR)
    return order.join(found, ["path", "ordinal"]).select("doc_id", "n_tokens", "start", "ordinal", F.element_at(F.split("path", "/"), -1).alias("file"))


def encoded_and_decoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document by byte pairs and decode it again; digests of both."""
    path = piece_vocabulary()
    ids = table(spark, data_dir, "documents").select("doc_id", encoded(F.col("text"), path).alias("ids"))
    listed = F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary")
    return ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"), F.sha2(decoded(F.col("ids"), path), 256).alias("decoded_sha256"))


def clustered_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every embedding and a digest of its centroid."""
    found = clustered(table(spark, data_dir, "embeddings"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ",").cast("binary"), 256)
    return found.withColumn("centroid_sha256", digest).drop("centroid")
