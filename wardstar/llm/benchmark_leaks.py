"""Documents that contain items of a benchmark.

Every window of a document that is as long as an item gets a 64-bit SimHash of its
words. The fingerprints of the items stand in four tables, one per 16-bit block, under
every value up to four bits away: of two fingerprints at most 19 bits apart, some
block differs in four bits or fewer, so no such pair is missed. Candidates are then
compared exactly, by weighted five-word shingles. A document that is shorter than an item
is one window by itself; it is compared exactly if enough of it is known from items.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstar.llm import words

SIMILARITY = 0.8
RADIUS = 19
#: Items are sent to the executors in blocks of at most this size; every block meets all documents.
BLOCK_ITEMS, BLOCK_BYTES = 2000, 8 << 20
_WINDOWS_AT_ONCE = 2048
_FLIPS = np.array([sum(1 << b for b in bits) for k in range(RADIUS // 4 + 1) for bits in combinations(range(16), k)])


def fingerprints(hashes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """SimHash of ``length`` words from each start: per bit, what most of the words have."""
    bits = np.unpackbits(hashes[starts[:, None] + np.arange(length)].view(np.uint8).reshape(len(starts), length, 8), axis=2)
    return np.packbits(2 * bits.sum(axis=1, dtype=np.int32) > length, axis=1).view(np.uint64).ravel()


def _slices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indexes start, start + 1, ... for each pair, one after the other."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


class Items:
    """Index of one block of benchmark items."""

    def __init__(self, items: list[tuple[object, bytes]], similarity: float):
        self.similarity = similarity
        split = words.split_words([text for _, text in items])
        at, hashes = words.shingles(split)
        sizes = np.diff(split.first)
        use = np.flatnonzero(sizes >= words.SHINGLE_WORDS)
        self.ids = [items[k][0] for k in use]
        self.sizes = sizes[use]
        first = np.searchsorted(at, split.first[use])
        self.shingles = [hashes[a : a + n - words.SHINGLE_WORDS + 1] for a, n in zip(first, self.sizes, strict=True)]
        self.known = np.unique(np.concatenate([*self.shingles, np.zeros(0, np.uint64)]))
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[self.known >> np.uint64(42)] = True
        marks = [fingerprints(split.hashes, split.first[k : k + 1], n)[0] for k, n in zip(use, self.sizes, strict=True)]
        self.marks = np.array(marks, np.uint64)
        blocks = self.marks.view(np.uint16).reshape(-1, 4).astype(np.int64)
        keys = ((np.arange(4) << 16) + blocks)[:, :, None] ^ _FLIPS
        order = np.argsort(keys.ravel(), kind="stable")
        self.owner = (order // (4 * len(_FLIPS))).astype(np.int32)
        self.at = np.searchsorted(keys.ravel()[order], np.arange((4 << 16) + 1))

    def near(self, marks: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (fingerprint, item of this length) at most RADIUS bits apart."""
        keys = ((np.arange(4) << 16) + marks.view(np.uint16).reshape(-1, 4)).ravel()
        counts = self.at[keys + 1] - self.at[keys]
        window, item = np.repeat(np.arange(len(keys)) // 4, counts), self.owner[_slices(self.at[keys], counts)]
        close = (self.sizes[item] == length) & (np.bitwise_count(marks[window] ^ self.marks[item]) <= RADIUS)
        pairs = np.unique(window[close] * len(self.ids) + item[close])
        return pairs // len(self.ids), pairs % len(self.ids)

    def found(self, texts: list[bytes]) -> dict[tuple[int, int], tuple[float, int]]:
        """Best similarity and first word of every (text, item) pair that is similar enough."""
        out: dict[tuple[int, int], tuple[float, int]] = {}
        split = words.split_words(texts)
        at, hashes = words.shingles(split)
        hit = np.flatnonzero(self.maybe[hashes >> np.uint64(42)])
        hit = at[hit[np.isin(hashes[hit], self.known)]]
        if not len(hit):
            return out
        shingle = np.zeros(len(split.hashes), np.uint64)
        shingle[at] = hashes
        sums = np.zeros(len(split.hashes) + 1, np.int64)
        sums[hit + 1] = 1
        sums = np.cumsum(sums)
        touched = np.unique(split.text[hit])
        text_sizes = np.diff(split.first)[touched]
        places = _slices(split.first[touched], text_sizes)
        text_hits = sums[split.first[touched + 1]] - sums[split.first[touched]]
        for length in np.unique(self.sizes):
            n = length - words.SHINGLE_WORDS + 1
            starts = places[places + length <= split.first[split.text[places] + 1]]
            # Fewer shared shingles than this can't give the similarity that is asked for.
            starts = starts[sums[starts + n] - sums[starts] >= self.similarity * n]
            for k in range(0, len(starts), _WINDOWS_AT_ONCE):
                run = starts[k : k + _WINDOWS_AT_ONCE]
                window, item = self.near(fingerprints(split.hashes, run, length), length)
                self._compare(out, split, shingle, run[window], item, np.full(len(window), n))
            short = (text_sizes < length) & (text_hits >= self.similarity * n)
            whole, item = touched[short], np.flatnonzero(self.sizes == length)
            for k in range(0, len(whole), _WINDOWS_AT_ONCE):
                run = np.repeat(whole[k : k + _WINDOWS_AT_ONCE], len(item))
                sizes = split.first[run + 1] - split.first[run] - words.SHINGLE_WORDS + 1
                self._compare(out, split, shingle, split.first[run], np.tile(item, len(run) // len(item)), sizes)
        return out

    def _compare(self, out: dict, split: words.Words, shingle: np.ndarray, starts: np.ndarray, items: np.ndarray, sizes: np.ndarray) -> None:
        """Note the windows, of so many shingles from each start, that are similar enough to their items."""
        for j in range(0, len(starts), words.BLOCK_TEXTS):
            w, i, n = (x[j : j + words.BLOCK_TEXTS] for x in (starts, items, sizes))
            for text, which, score, start in zip(split.text[w], i, self._similar(shingle, w, i, n), w - split.first[split.text[w]], strict=True):
                if score >= self.similarity and score > out.get((text, which), (0, 0))[0]:
                    out[(text, which)] = (float(score), int(start))

    def _similar(self, shingle: np.ndarray, starts: np.ndarray, items: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        item_sizes = self.sizes[items] - words.SHINGLE_WORDS + 1
        pairs = np.arange(len(starts))
        _, left, lc = words.counted(np.repeat(pairs, sizes), shingle[_slices(starts, sizes)])
        group, right, rc = words.counted(np.repeat(pairs, item_sizes), np.concatenate([self.shingles[i] for i in items]))
        _, i, j = np.intersect1d(left, right, assume_unique=True, return_indices=True)
        common = np.bincount(group[j], np.minimum(lc[i], rc[j]), len(starts))
        return common / (sizes + item_sizes - common)


def _item_blocks(items: DataFrame) -> Iterator[list[tuple[object, bytes]]]:
    """The benchmark in blocks that fit in memory, read one after the other."""
    run, size = [], 0
    for item_id, text in items.select("item_id", F.col("text").cast("binary")).where("text is not null").toLocalIterator():
        if run and (len(run) == BLOCK_ITEMS or size + len(text) > BLOCK_BYTES):
            yield run
            run, size = [], 0
        run.append((item_id, bytes(text)))
        size += len(text)
    if run:
        yield run


def benchmark_leaks(docs: DataFrame, items: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Benchmark items found in documents: one row per document row and item.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and ``text``. Returns
    ``doc_id``, ``item_id``, ``similarity`` (of the best window of the item's length, or of
    the whole text if that is shorter) and ``first_word`` (where it begins). Null texts match nothing,
    and items of fewer than five words are too short to prove a leak. Repeated items and
    documents are reported each on its own.
    """
    kinds = docs.schema["doc_id"].dataType.simpleString(), items.schema["item_id"].dataType.simpleString()
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, similarity double, first_word long"

    def search(block: list[tuple[object, bytes]]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = Items(block, similarity)
            for batch in batches:
                found = [(first + t, index.ids[i], *best) for first, texts in words.blocks(batch.column("text").to_pylist()) for (t, i), best in index.found(texts).items()]
                if found:
                    rows, ids, scores, starts = zip(*found, strict=True)
                    yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(rows)), pa.array(ids), pa.array(scores), pa.array(starts)], ["doc_id", "item_id", "similarity", "first_word"])

        return run

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    found = [texts.mapInArrow(search(block), schema) for block in _item_blocks(items)]
    return reduce(DataFrame.unionByName, found) if found else docs.sparkSession.createDataFrame([], schema)


def without_benchmark_leaks(docs: DataFrame, items: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Rows of ``docs`` that contain no benchmark item, with all their columns; nothing is shuffled."""

    def keep(block: list[tuple[object, bytes]]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = Items(block, similarity)
            for batch in batches:
                texts = batch.column("text").cast(pa.large_binary()).to_pylist()
                leaks = {first + t for first, run in words.blocks(texts) for t, _ in index.found(run)}
                yield batch.filter(pa.array([k not in leaks for k in range(len(batch))]))

        return run

    return reduce(lambda rows, block: rows.mapInArrow(keep(block), docs.schema), _item_blocks(items), docs)
