"""Token counts of documents in flat token files that have no index.

A flat file is nothing but ids, one document after the other, each closed by a
separator id. Files are cut into blocks of a fixed size; every block is searched for
separators on its own, and a prefix scan over the blocks of a file joins the
documents that cross their borders.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardstar.llm.encoding import encoder
from wardstar.llm.storage import saved, spread

BLOCK_TOKENS = 1 << 22


def write_flat_files(docs: DataFrame, folder: str, tokenizer_path: str, separator: int) -> DataFrame:
    """Write the ids of whole documents to flat files of unsigned 16-bit integers, one file per partition.

    ``docs`` needs ``doc_id`` and ``text`` (null: empty). Texts that spell a special token
    are encoded as ordinary text, so the separator occurs only between documents.
    Returns the order of the documents, which the files do not hold: ``path``,
    ``ordinal`` from 0 and ``doc_id``.
    """
    target = folder if "://" in folder else folder.replace("file:", "", 1)
    end = np.array([separator], "<u2").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, context = encoder(tokenizer_path, True).encode, TaskContext.get().partitionId(), TaskContext.get()
        path, n = f"{target}/part-{part:06d}.bin", 0
        store, place = fs.FileSystem.from_uri(path)
        attempt = f"{place}.{context.taskAttemptId()}"
        with store.open_output_stream(attempt) as out:
            for batch in batches:
                for k in range(0, len(batch), 2000):
                    for ids in encode(batch.column("text")[k : k + 2000].to_pylist()):
                        out.write(np.frombuffer(ids, "<u4").astype("<u2").tobytes() + end)
                ordinals = pa.array(np.arange(n, n + len(batch)))
                n += len(batch)
                yield pa.RecordBatch.from_arrays([pa.array([path] * len(batch), pa.string()), ordinals, batch.column("doc_id")], ["path", "ordinal", "doc_id"])
        store.move(attempt, place)

    store, place = fs.FileSystem.from_uri(target)
    store.create_dir(place)
    schema = "path string, ordinal long, doc_id " + docs.schema["doc_id"].dataType.simpleString()
    return saved(docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(write, schema), "document-order")


def document_lengths(spark: SparkSession, folder: str, separator: int, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Find every document in the flat files of ``folder``.

    Returns ``path``, ``ordinal`` (from 0 in its file), ``start`` (position of its first
    token in the file) and ``n_tokens`` without the separator. Two separators in a row
    hold an empty document; tokens after the last separator are a last document;
    an empty file has none, and a folder without files gives no rows.
    """
    target = folder if "://" in folder else folder.replace("file:", "", 1)
    store, place = fs.FileSystem.from_uri(target)
    scheme = target[: len(target) - len(place)] if target.endswith(place) else ""
    sizes = [(scheme + f.path, f.size // 2) for f in store.get_file_info(fs.FileSelector(place)) if f.path.endswith(".bin")]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, tokens, block in zip(*(batch.column(c).to_pylist() for c in ("path", "tokens", "block")), strict=True):
                source, name = fs.FileSystem.from_uri(path)
                at = block * block_tokens
                with source.open_input_file(name) as file:
                    ids = np.frombuffer(file.read_at(2 * min(block_tokens, tokens - at), 2 * at), "<u2")
                ends = np.flatnonzero(ids == separator) + at
                if at + len(ids) == tokens and ids[-1] != separator:
                    ends = np.append(ends, tokens)
                yield pa.RecordBatch.from_pydict({"path": [path], "block": [block], "ends": pa.array([ends], pa.list_(pa.int64()))})

    files = spark.createDataFrame(sizes, "path string, tokens long").where("tokens > 0")
    blocks = files.withColumn("block", F.explode(F.sequence(F.lit(0), F.expr(f"(tokens - 1) div {block_tokens}"))))
    found = saved(spread(blocks).mapInArrow(scan, "path string, block long, ends array<long>"), "separators")
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sums = found.select("path", "block", F.size("ends").alias("n"), F.try_element_at("ends", F.lit(-1)).alias("last"))
    sums = sums.select("path", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"), F.coalesce(F.max("last").over(before), F.lit(-1)).alias("carried"))
    rows = found.join(sums, ["path", "block"]).select("path", "first", "carried", "ends", F.posexplode("ends").alias("k", "end"))
    start = F.when(F.col("k") == 0, F.col("carried")).otherwise(F.get("ends", F.col("k") - 1)) + 1
    return rows.select("path", (F.col("first") + F.col("k")).alias("ordinal"), start.alias("start"), (F.col("end") - start).alias("n_tokens"))
