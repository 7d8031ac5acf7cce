"""Near-duplicate documents by weighted word shingles.

Signatures follow BagMinHash: a text is a bag of five-word shingles, and each
shingle owns random arrival times spread over its possible counts. The count axis
is cut into levels that double in width (1, 2, 3-4, 5-8, ...), every level has its
own Poisson process, and an arrival applies to the texts in which the shingle
occurs often enough. A signature component keeps the earliest arrival that falls
on it, so two texts agree in a component with a probability equal to their
weighted Jaccard similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardstar.llm import words
from wardstar.llm.graph import stars
from wardstar.llm.storage import free_name, saved, text_key

BANDS, ROWS = 20, 5
SIMILARITY = 0.8
_ROUNDING = 1e-6


def signatures(group: np.ndarray, element: np.ndarray, count: np.ndarray, n_groups: int, size: int = BANDS * ROWS) -> np.ndarray:
    """BagMinHash signature of each group of counted elements; one row per group, zeros for an empty one."""
    earliest = np.full(n_groups * size, np.inf)
    winner = np.zeros(n_groups * size, np.uint64)
    total = np.bincount(group, count, n_groups)
    reach = np.log(size) + 2.5
    left = total > 0
    while left.any():
        use = left[group]
        levels = 1 + np.ceil(np.log2(count[use])).astype(np.int64)
        at = np.repeat(np.flatnonzero(use), levels)
        level = np.arange(len(at)) - np.repeat(np.cumsum(levels) - levels, levels)
        low = np.where(level, 1 << np.maximum(level - 1, 0), 0)
        width = np.maximum(low, 1)
        state = words.mixed(element[at] + level.astype(np.uint64) * np.uint64(0xA0761D6478BD642F))
        place, most, rate, horizon = group[at] * size, count[at], width * float(size), reach / total[group[at]]
        time = np.zeros(len(at))
        found = []
        while len(time):
            state = words.mixed(state + np.uint64(0x9E3779B97F4A7C15))
            time = time - np.log(((state >> np.uint64(11)).astype(np.float64) + 1) * 2.0**-53) / rate
            stay = time <= horizon
            state, time, place, most, rate, horizon, low, width = (x[stay] for x in (state, time, place, most, rate, horizon, low, width))
            mark = words.mixed(state)
            slot = (((mark >> np.uint64(32)) * np.uint64(size)) >> np.uint64(32)).astype(np.int64)
            needs = low + 1 + (((mark & np.uint64(0xFFFFFFFF)) * width.astype(np.uint64)) >> np.uint64(32)).astype(np.int64)
            fits = needs <= most
            found.append(((place + slot)[fits], time[fits], mark[fits]))
        slot, time, mark = (np.concatenate(x) for x in zip(*found, strict=True))
        np.minimum.at(earliest, slot, time)
        first = time == earliest[slot]
        winner[slot[first]] = mark[first]
        left &= np.isinf(earliest).reshape(n_groups, size).any(axis=1)
        reach *= 2
    return winner.reshape(n_groups, size)


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each signature; the key also holds the band's number."""
    parts = signature.reshape(len(signature), BANDS, ROWS)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), parts.shape[:2])
    for k in range(ROWS):
        keys = words.mixed(keys * np.uint64(0xD6E8FEB86659FD93) + parts[:, :, k])
    return keys.view(np.int64)


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, has_words = [], []
        for _, texts in words.blocks(batch.column("text").to_pylist()):
            split = words.split_words(texts)
            at, hashes = words.shingles(split)
            text, bag, counts = words.counted(split.text[at], hashes)
            has_words.append(np.diff(split.first) > 0)
            keys.append(band_keys(signatures(text, bag << np.uint64(12), counts, len(texts)))[has_words[-1]].ravel())
        if keys:
            ends = np.cumsum(np.concatenate([[0], np.concatenate(has_words) * BANDS]))
            bands = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(keys)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_key"), bands], ["doc_id", "text_key", "bands"])


def _comparison(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Similarity of pairs of texts ``a`` and ``b``, the size of ``b`` and what sets it apart from ``a``."""
    for batch in batches:
        left, right = (batch.column(c).to_pylist() for c in ("text_a", "text_b"))
        for at, texts in words.blocks(left):
            c = words.compared(texts, [t or b"" for t in right[at : at + len(texts)]])
            ends = pa.array(np.concatenate([[0], np.cumsum(c.n_apart)]), pa.int32())
            columns = [batch.column(k).slice(at, len(texts)) for k in ("a", "b")]
            columns += [pa.array(c.similarity), pa.array(c.right_size), pa.ListArray.from_arrays(ends, pa.array(c.apart))]
            yield pa.RecordBatch.from_arrays(columns, ["a", "b", "similarity", "size", "apart"])


def _still_possible(tried: DataFrame, roots: DataFrame, similarity: float) -> DataFrame:
    """Pairs of texts of different components that met the same text and may be similar, by their differences from it.

    Let two texts x and y meet the same text a. If x and y are similar, they share a part
    of what sets them apart from a, and their sizes tell how large a part. So when the
    differences of each are put in one common order, a shared one stands early in both.
    The rarest come first: among many copies that all lack this or that sentence, only
    those meet that also share an edit that few have.
    """
    placed = tried.join(roots, F.col("b") == F.col("node"), "left").withColumn("root", F.coalesce("root", "b"))
    mixed = placed.groupBy("a").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high").select("a")
    parts = placed.join(mixed, "a").select("a", "b", "root", "size", F.size("apart").alias("n_apart"), F.explode("apart").alias("part"))
    parts = saved(parts, "differences")
    common = parts.groupBy("a", "part").agg(F.count("*").alias("n")).where("n > 1")
    rarest = Window.partitionBy("a", "b").orderBy(F.coalesce("n", F.lit(1)), "part")
    parts = parts.join(common, ["a", "part"], "left").withColumn("place", F.row_number().over(rarest) - 1).where("n > 1").drop("n")
    parts = saved(parts, "ranked-differences")
    far = parts.select("a", "part", F.col("b").alias("y"), F.col("root").alias("y_root"), F.col("size").alias("y_size"), F.col("n_apart").alias("y_apart"), F.col("place").alias("y_place"))
    close = parts.where(F.col("place") <= F.col("size") * ((1 - similarity) / similarity / 2) + _ROUNDING)
    apart = (F.col("size") + F.col("y_size")) * ((1 - similarity) / (1 + similarity))
    shared = (F.col("n_apart") + F.col("y_apart") - apart) / 2 - _ROUNDING
    pairs = close.join(far, ["a", "part"]).where(
        (F.col("root") != F.col("y_root"))
        & (F.struct("n_apart", "b") < F.struct("y_apart", "y"))
        & (F.col("place") <= F.col("n_apart") - shared)
        & (F.col("y_place") <= F.col("y_apart") - shared)
    )
    return pairs.select(F.least("b", "y").alias("a"), F.greatest("b", "y").alias("b")).distinct()


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Group documents whose texts are linked by a shingle similarity of at least ``similarity``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one row
    per input row: ``doc_id``, ``text_key``, ``class_id`` (smallest doc_id of the class),
    ``class_size`` (rows) and ``kept`` (true for the member that stands for its class:
    the one with the smallest doc_id, then the smallest text key; rows equal in both are
    all marked). Null doc_ids come last in that order. A document without words,
    null and empty texts included, is a class of its own; it is always kept.

    Equal texts count once: all comparisons run on distinct texts. Texts that share a
    band key first meet the one among them that shares most keys with other texts,
    such as the original of many edited copies. Those still unconnected are then
    compared if they depart from that text in a common way, which every similar pair
    does. So the classes are those of comparing all pairs of each bucket, while a
    large group of copies costs one comparison per text. The 20 bands of 5 miss a
    pair at 0.8 once in 2,800.
    """
    texts = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), F.col("text").cast("binary").alias("text"))
    schema = "doc_id " + docs.schema["doc_id"].dataType.simpleString() + ", text_key binary, bands array<long>"
    sketches = saved(texts.mapInArrow(_sketched, schema), "sketches")

    distinct = sketches.groupBy("text_key").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.first("bands").alias("bands"))
    distinct = saved(distinct.withColumn("node", F.monotonically_increasing_id()), "distinct")

    bands = distinct.select("node", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    buckets = saved(bands.join(shared, "band"), "buckets")
    reach = buckets.groupBy("node").agg(F.sum("n").alias("reach"))
    leaders = buckets.join(reach, "node").groupBy("band").agg(F.max(F.struct("reach", "node")).alias("most"))
    pairs = buckets.join(leaders.select("band", F.col("most.node").alias("a")), "band").where("a != node")
    pairs = saved(pairs.select("a", F.col("node").alias("b")).distinct(), "pairs")

    wanted = distinct.join(buckets.select("node").distinct(), "node").select("node", F.col("text_key").alias("key"), F.col("doc_id").alias("one"))
    found = texts.join(wanted, (F.col("text_key") == F.col("key")) & F.col("doc_id").eqNullSafe(F.col("one")))
    found = saved(found.select("node", "text").dropDuplicates(["node"]), "texts")

    def compared(pairs: DataFrame) -> DataFrame:
        rows = pairs.join(found.toDF("a", "text_a"), "a").join(found.toDF("b", "text_b"), "b")
        return rows.mapInArrow(_comparison, "a long, b long, similarity double, size double, apart array<int>")

    tried = saved(compared(pairs), "compared")
    near = tried.where(F.col("similarity") >= similarity).select("a", "b")
    roots = stars(near)
    late = saved(compared(_still_possible(tried, roots, similarity)).where(F.col("similarity") >= similarity).select("a", "b"), "late-links")
    if not late.isEmpty():
        roots = stars(roots.toDF("a", "b").unionByName(late))

    order = F.struct(F.isnull("doc_id"), "doc_id", "text_key")
    rooted = distinct.where(F.size("bands") > 0).join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    classes = rooted.groupBy("root").agg(F.min(order).alias("first"), F.sum("copies").alias("n"))
    classes = rooted.select("text_key", "root").join(classes, "root").drop("root")
    return sketches.select("doc_id", "text_key").join(classes, "text_key", "left").select(
        "doc_id",
        "text_key",
        F.when(F.col("n").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("class_id"),
        F.coalesce("n", F.lit(1)).alias("class_size"),
        F.coalesce(F.col("first") == order, F.lit(True)).alias("kept"),
    )


def keep_one_of_each(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Rows of ``docs`` without near-duplicates: one row stays of each class, with all its columns."""
    doc_id, own, key = (free_name(docs, name) for name in ("kept_doc_id", "own_text_key", "kept_text_key"))
    kept = near_duplicate_classes(docs, similarity).where("kept").select("doc_id", "text_key").distinct().toDF(doc_id, key)
    keyed = docs.withColumn(own, text_key(F.col("text")))
    same = (F.col(own) == F.col(key)) & F.col("doc_id").eqNullSafe(F.col(doc_id))
    return keyed.join(kept, same, "left_semi").dropDuplicates(["doc_id", own]).drop(own)
