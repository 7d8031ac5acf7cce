"""Removal of long passages that occur more than once in a corpus, byte by byte.

A passage is a string of 400 bytes. Suffixes are sorted where equal passages can
meet: every 400-byte window belongs to the 48-byte string in it whose hash is
smallest, so equal windows belong to equal strings. Neighbouring windows of one string form a
segment of text. Segments that are equal as a whole are only counted; those that
share their string but differ are joined to a text of limited size, whose
suffixes are sorted in two stages, and neighbours with a common prefix of 400
bytes are repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstar.llm import words
from wardstar.llm.storage import saved, text_key

PASSAGE_BYTES = 400
ANCHOR_BYTES = 48
#: Text whose suffixes are sorted at once, about.
SORTED_BYTES = 1 << 18
#: Segments of one string that are sorted in one task, at most: 2.4 MB of text. Where a string has
#: more, Spark counts the hashes of all their windows instead, which any number of tasks can share.
MOST_VARIANTS = 4096
_LONGEST_SLICE = 1 << 23


def suffix_order(text: bytes, depth: int = PASSAGE_BYTES) -> np.ndarray:
    """Start of every suffix, sorted by at least the first ``depth`` bytes.

    Only suffixes smaller than the one that follows them are compared directly. All
    others begin with a byte at least as large as the next one, so their order follows from a scan of the
    smaller buckets: a suffix comes up when its successor has been placed.
    """
    data = np.frombuffer(text, np.uint8)
    n = len(data)
    if not n:
        return np.zeros(0, np.int64)
    turns = np.append(np.flatnonzero(data[1:] != data[:-1]), n - 1)
    rises = np.append(data[turns[:-1] + 1] > data[turns[:-1]], False)
    direct = np.repeat(rises, np.diff(np.concatenate([[-1], turns])))
    ordered = np.flatnonzero(direct)
    pairs = data[ordered].astype(np.uint16) * 256 + data[ordered + 1]
    ordered, pairs = ordered[np.argsort(pairs, kind="stable")], np.sort(pairs)
    buckets = np.split(ordered, np.flatnonzero(pairs[1:] != pairs[:-1]) + 1)
    ordered = np.array([i for bucket in buckets for i in sorted(bucket.tolist(), key=lambda i: text[i : i + depth])], np.int64)
    bounds = np.searchsorted(data[ordered], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[data[-1]].append(np.array([n - 1]))
    out = []
    for c in range(256):
        level = np.concatenate(waiting[c]) if waiting[c] else np.zeros(0, np.int64)
        bucket = []
        while len(level):
            bucket.append(level)
            before = level[level > 0] - 1
            level = before[(data[before] == c) & ~direct[before]]
        bucket = np.concatenate([*bucket, ordered[bounds[c] : bounds[c + 1]]])
        if len(bucket):
            out.append(bucket)
            before = bucket[bucket > 0] - 1
            before = before[(data[before] > c) & ~direct[before]]
            before = before[np.argsort(data[before], kind="stable")]
            firsts = np.flatnonzero(np.diff(data[before], prepend=-1))
            for part in np.split(before, firsts[1:]) if len(before) else []:
                waiting[data[part[0]]].append(part)
    return np.concatenate(out)


def common_prefixes(data: np.ndarray, left: np.ndarray, right: np.ndarray, most: int = PASSAGE_BYTES) -> np.ndarray:
    """Length of the common prefix of each pair of suffixes, in steps of eight bytes, up to ``most``."""
    eight = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(data, 8)).view(np.uint64).ravel()
    out = np.zeros(len(left), np.int64)
    going = np.arange(len(left))
    for at in range(0, most, 8):
        going = going[eight[left[going] + at] == eight[right[going] + at]]
        out[going] = at + 8
    return out


def repeated_windows(segments: list[bytes], size: int = PASSAGE_BYTES) -> list[np.ndarray]:
    """For each segment, the starts of its windows that also start elsewhere in these segments."""
    text = b"".join(segments)
    lengths = np.array([len(s) for s in segments])
    first = np.cumsum(lengths) - lengths
    inside = np.zeros(len(text), bool)
    for a, n in zip(first, lengths, strict=True):
        inside[a : a + max(0, n - size + 1)] = True
    order = suffix_order(text, size)
    order = order[inside[order]]
    same = common_prefixes(np.frombuffer(text, np.uint8), order[:-1], order[1:], size) >= size if len(order) > 1 else np.zeros(0, bool)
    found = np.sort(order[np.append(same, False) | np.append(False, same)] if len(order) else order)
    return [found[a:b] - start for a, b, start in zip(np.searchsorted(found, first), np.searchsorted(found, first + lengths), first, strict=True)]


def _hash_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    up, down = words.powers(len(data) + 1)
    return np.concatenate([[np.uint64(0)], np.cumsum((data.astype(np.uint64) + np.uint64(7)) * up[:-1], dtype=np.uint64)]), down


def _sliding_minimum(x: np.ndarray, width: int) -> np.ndarray:
    n = len(x) - width + 1
    padded = np.concatenate([x, np.full(-len(x) % width, np.iinfo(x.dtype).max, x.dtype)]).reshape(-1, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def _segments(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Segments of a block of texts: text, anchor hash, content hash, first and last window start in the text."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    found = []
    for at in range(0, max(1, len(data) - PASSAGE_BYTES + 1), _LONGEST_SLICE):
        part = data[at : at + _LONGEST_SLICE + PASSAGE_BYTES - 1]
        if len(part) < PASSAGE_BYTES:
            continue
        sums, down = _hash_sums(part)
        anchors = words.mixed((sums[ANCHOR_BYTES:] - sums[:-ANCHOR_BYTES]) * down[: len(part) - ANCHOR_BYTES + 1])
        position = np.uint64((1 << 24) - 1)
        least = _sliding_minimum((anchors & ~position) | np.arange(len(anchors), dtype=np.uint64), PASSAGE_BYTES - ANCHOR_BYTES + 1)
        text = np.searchsorted(ends, np.arange(at, at + len(least)), side="right")
        whole = np.flatnonzero(np.arange(at, at + len(least)) + PASSAGE_BYTES <= ends[np.minimum(text, len(ends) - 1)])
        if not len(whole):
            continue
        anchor = (least[whole] & position).astype(np.int64)
        starts = np.flatnonzero(np.diff(anchor, prepend=-1))
        first, last = whole[starts], whole[np.append(starts[1:], len(whole)) - 1]
        content = words.mixed((sums[last + PASSAGE_BYTES] - sums[first]) * down[first] + (last - first).astype(np.uint64))
        owner = text[first]
        begin = np.concatenate([[0], ends])[owner] - at
        found.append((owner, anchors[anchor[starts]].view(np.int64), content.view(np.int64), first - begin, last - begin))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else tuple(np.zeros(0, np.int64) for _ in range(5))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["text_key", "doc_id", "anchor", "content", "first", "last"]
    for batch in batches:
        for at, texts in words.blocks(batch.column("text").to_pylist()):
            owner, *rest = _segments(texts)
            rows = pa.array(owner + at)
            yield pa.RecordBatch.from_arrays([batch.column("text_key").take(rows), batch.column("doc_id").take(rows), *map(pa.array, rest)], names)


_SPANS = "text_key binary, first long, last long"


def _runs(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last of each run of consecutive numbers."""
    cuts = np.flatnonzero(np.diff(starts) != 1)
    return starts[np.concatenate([[0], cuts + 1])], starts[np.append(cuts, len(starts) - 1)]


def _sorted_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeats among segments that arrive ordered by anchor; an anchor's segments are always sorted together."""
    run: list[tuple] = []
    size, anchor = 0, None

    def found() -> Iterator[pa.RecordBatch]:
        for (key, first, _), starts in zip(run, repeated_windows([s for _, _, s in run]), strict=True):
            if len(starts):
                a, b = _runs(starts + first)
                yield pa.RecordBatch.from_arrays([pa.array([key] * len(a), pa.binary()), pa.array(a), pa.array(b)], ["text_key", "first", "last"])

    for batch in batches:
        for key, this, first, segment in zip(*(batch.column(c).to_pylist() for c in ("text_key", "anchor", "first", "segment")), strict=True):
            if this != anchor and size >= SORTED_BYTES:
                yield from found()
                run, size = [], 0
            run.append((key, first, segment))
            size, anchor = size + len(segment), this
    if run:
        yield from found()


def _window_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Two 64-bit hashes of every window of the segments."""
    for batch in batches:
        for key, first, segment in zip(*(batch.column(c).to_pylist() for c in ("text_key", "first", "segment")), strict=True):
            windows = np.lib.stride_tricks.sliding_window_view(np.frombuffer(segment, np.uint8), PASSAGE_BYTES)
            digests = [hashlib.blake2b(w.tobytes(), digest_size=16).digest() for w in windows]
            yield pa.RecordBatch.from_arrays([pa.array([key] * len(digests), pa.binary()), pa.array(np.arange(len(digests)) + first), pa.array(digests, pa.binary())], ["text_key", "first", "digest"])


def _removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
    for batch in batches:
        rows = []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
            text, kept, at, removed, n_spans = text or b"", [], 0, 0, 0
            for first, last in sorted((s["first"], s["last"]) for s in spans or []):
                if first > at or not n_spans:
                    kept.append(text[at:first])
                    at, n_spans = first, n_spans + 1
                removed += max(0, last + PASSAGE_BYTES - at)
                at = max(at, last + PASSAGE_BYTES)
            kept.append(text[at:])
            rest = b"".join(kept)
            rows.append((len(text), removed, n_spans, hashlib.sha256(rest).hexdigest(), rest))
        columns = zip(*rows, strict=True) if rows else [[]] * 5
        types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))], names)


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Windows of the distinct texts that start anywhere else too: ``text_key`` and ``spans`` of first and last starts."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), F.col("text").cast("binary").alias("text"))
    segments = texts.where(F.length("text") >= PASSAGE_BYTES).mapInArrow(_cut, f"text_key binary, doc_id {kind}, anchor long, content long, first long, last long")
    segments = saved(segments, "segments")

    place = F.struct("text_key", "doc_id", "first", "last")
    variants = segments.groupBy("anchor", "content").agg(F.count("*").alias("n"), F.min(place).alias("place"))
    shared = variants.groupBy("anchor").agg(F.count("*").alias("variants"), F.sum("n").alias("uses")).where("uses > 1")
    variants = saved(variants.join(shared.drop("uses"), "anchor"), "variants")

    whole = segments.join(variants.where("n > 1").select("anchor", "content"), ["anchor", "content"]).select("text_key", "first", "last")

    wanted = variants.where("variants > 1").select("anchor", "variants", "place.*")
    wanted = wanted.groupBy("text_key", "doc_id").agg(F.collect_list(F.struct("anchor", "variants", "first", "last")).alias("parts"))
    wanted = wanted.toDF("wanted_key", "wanted_id", "parts")
    same = (F.col("text_key") == F.col("wanted_key")) & F.col("doc_id").eqNullSafe(F.col("wanted_id"))
    found = texts.join(wanted, same).select("text_key", "text", F.explode("parts").alias("p"))
    segment = F.substring("text", F.col("p.first").cast("int") + 1, (F.col("p.last") - F.col("p.first")).cast("int") + PASSAGE_BYTES)
    found = saved(found.select("text_key", "p.anchor", "p.variants", "p.first", segment.alias("segment")), "segment-texts")

    few = found.where(F.col("variants") <= MOST_VARIANTS).repartition("anchor").sortWithinPartitions("anchor")
    few = few.mapInArrow(_sorted_repeats, _SPANS)
    windows = found.where(F.col("variants") > MOST_VARIANTS).mapInArrow(_window_hashes, "text_key binary, first long, digest binary")
    windows = saved(windows, "windows")
    often = windows.groupBy("digest").agg(F.count("*").alias("n")).where("n > 1").select("digest")
    many = windows.join(often, "digest").select("text_key", "first", F.col("first").alias("last"))
    return whole.unionByName(few).unionByName(many).groupBy("text_key").agg(F.collect_set(F.struct("first", "last")).alias("spans"))


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """Remove every byte that a repeated 400-byte string covers, all its occurrences included.

    ``docs`` needs ``doc_id`` and ``text``; texts are UTF-8 bytes, null counts as empty, and
    strings never cross documents. Repeated rows are documents of their own, so they
    remove each other's passages. Returns one row per input row: ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (maximal removed runs), ``kept_sha256`` and ``kept`` (the remaining
    bytes, which may cut a character in two).
    """
    texts = docs.select("doc_id", text_key(F.col("text")).alias("own_key"), F.col("text").cast("binary").alias("text"))
    joined = texts.join(repeated_spans(docs), F.col("own_key") == F.col("text_key"), "left").select("doc_id", "text", "spans")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return joined.mapInArrow(_removed, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
