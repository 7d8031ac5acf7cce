"""Removal of passages that occur in many documents, line by line.

From every line on, the shortest run of whole lines that is long enough forms a chunk,
and so does the shortest one up to every line. Chunks depend on nothing outside them,
so a repeated passage has the same chunks wherever it stands, and they cover all of it.
Everything is expressed in Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.llm.storage import free_name, saved, text_key

#: Shorter chunks repeat by chance in unrelated texts.
SHORTEST_CHUNK = 100
#: Matches one line after the other, and captures the shortest chunk from its start.
_CHUNK = rf"(?s)(?=(.{{{SHORTEST_CHUNK}}}[^\n]*))[^\n]*\n?"


def _breaks(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit("")))


def _chunks(text: Column, last_line: Column) -> Column:
    """First and last line number and hash of each chunk."""

    def span(first: Column, last: Column, chunk: Column) -> Column:
        return F.struct(first.cast("int").alias("first"), last.cast("int").alias("last"), F.xxhash64(chunk).alias("hash"))

    def backward(chunk: Column, i: Column) -> Column:
        # A chunk that is too short without its last line is one of the forward chunks.
        end = F.instr(chunk, "\n")
        return F.when((end > 0) & (F.length(chunk) - end >= SHORTEST_CHUNK), span(last_line - i - _breaks(chunk), last_line - i, F.reverse(chunk)))

    ahead = F.transform(F.regexp_extract_all(text, F.lit(_CHUNK), F.lit(1)), lambda c, i: span(i, i + _breaks(c), c))
    back = F.transform(F.regexp_extract_all(F.reverse(text), F.lit(_CHUNK), F.lit(1)), backward)
    return F.concat(ahead, F.filter(back, lambda c: c.isNotNull()))


def _chunk_text(lines: Column, first: Column, last: Column) -> Column:
    return F.array_join(F.slice(lines, first + 1, last - first + 1), "\n")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Line ranges to remove: ``doc_id``, ``text_key`` and ``spans``, for documents that have any.

    Every run of lines of at least ``SHORTEST_CHUNK`` characters is removed
    wherever it repeats an earlier one, by doc_id (null last), text key and line. Equal hashes only
    propose a repeat; the chunk's text is compared with that of its first occurrence.
    Of a chunk that overlaps its first occurrence, only the lines after that are removed.
    """
    texts = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    spans = texts.withColumn("last_line", _breaks(F.col("text")))
    spans = spans.select("doc_id", "text_key", F.explode(_chunks(F.col("text"), F.col("last_line"))).alias("c")).select("doc_id", "text_key", "c.*")
    spans = saved(spans, "chunks")

    place = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "text_key", "first", "last")
    groups = spans.groupBy("hash").agg(F.count("*").alias("n"), F.min(place).alias("original")).where("n > 1").drop("n")
    own = (F.col("original.text_key") == F.col("text_key")) & F.col("original.doc_id").eqNullSafe(F.col("doc_id"))
    repeats = spans.join(groups, "hash").withColumn("is_original", own & (F.col("original.first") == F.col("first")))
    repeats = saved(repeats.withColumn("after", F.when(own, F.col("original.last") + 1).otherwise(0)).drop("original"), "repeats")

    wanted = repeats.groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("first", "last", "hash", "is_original", "after")).alias("spans"))
    wanted = wanted.toDF("wanted_id", "wanted_key", "spans")
    same = (F.col("text_key") == F.col("wanted_key")) & F.col("doc_id").eqNullSafe(F.col("wanted_id"))
    found = texts.join(wanted, same).select("doc_id", "text_key", F.split("text", "\n").alias("lines"), F.explode("spans").alias("s"))
    found = found.select("doc_id", "text_key", "s.*", _chunk_text(F.col("lines"), F.col("s.first"), F.col("s.last")).alias("chunk"))
    found = saved(found, "chunk-texts")
    originals = found.where("is_original").select("hash", F.col("chunk").alias("original")).dropDuplicates(["hash"])
    proven = found.where("not is_original").join(originals, "hash").where("chunk = original")
    return proven.groupBy("doc_id", "text_key").agg(F.collect_set(F.struct(F.greatest("first", "after").alias("first"), "last")).alias("spans"))


def without_repeated_lines(docs: DataFrame, drop_emptied: bool = False) -> DataFrame:
    """``docs`` with repeated passages removed from ``text`` and the number of removed lines in ``removed_lines``.

    The first occurrence of every passage stays. All rows and columns are kept; with
    ``drop_emptied``, documents that had a text and are left without any go. Null and
    empty texts stay as they are. Rows equal in doc_id and text count as one
    document and are changed alike. An existing ``removed_lines`` column is replaced.
    """
    doc_id, key, own, spans = (free_name(docs, name) for name in ("span_doc_id", "span_text_key", "own_text_key", "spans"))
    removed = repeated_lines(docs).toDF(doc_id, key, spans)
    rows = docs.withColumn(own, text_key(F.col("text")))
    rows = rows.join(removed, (F.col(own) == F.col(key)) & F.col("doc_id").eqNullSafe(F.col(doc_id)), "left")
    lines = F.split("text", "\n")
    outside = F.filter(lines, lambda line, i: ~F.exists(spans, lambda s: (s["first"] <= i) & (i <= s["last"])))
    changed = F.col(spans).isNotNull()
    rows = rows.withColumn("removed_lines", F.when(changed, F.size(lines) - F.size(outside)).otherwise(0))
    rows = rows.withColumn("text", F.when(changed, F.array_join(outside, "\n")).otherwise(F.col("text")))
    if drop_emptied:
        rows = rows.where(~(changed & (F.trim("text") == "")))
    return rows.drop(doc_id, key, own, spans)
