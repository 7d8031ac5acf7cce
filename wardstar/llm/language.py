"""Language of documents by unigram models over word pieces.

All languages share one fixed vocabulary of byte pieces, and each has its own piece
probabilities. The probability of a word is the sum over all ways to cut it into
pieces, found by the forward algorithm; words are independent of each other. The
piece probabilities are learned by expectation maximisation.
"""

from __future__ import annotations

import base64
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstar.llm import words

#: Different texts per language used to learn, about, whatever their length.
SAMPLE_DOCS = 500
#: Of each language, this many of the most frequent words in those texts are used.
SAMPLE_WORDS = 100_000
ROUNDS = 4
#: Longer words, a leading space included, are cut into parts between characters.
PART_BYTES = 24
_CACHED_WORDS = 500_000
#: Lower-case letters and digits for those of words, spaces for all other bytes.
_WORD_BYTES = bytes(c if words.IN_WORD[c] else 32 for c in range(256)).lower()
_BASE = np.uint64(0x9E3779B97F4A7C15)


class Vocabulary(NamedTuple):
    """Sorted hashes of all beginnings of the pieces, and the piece that each one completes, or -1."""

    hashes: np.ndarray
    pieces: np.ndarray
    size: int


@lru_cache(maxsize=1)
def vocabulary(path: str) -> Vocabulary:
    """Pieces of a rank file that fit into a part: one base64 piece and its rank a line."""
    with open(path, "rb") as file:
        pieces = sorted({base64.b64decode(line.split()[0]) for line in file if line.strip()})
    pieces = [p for p in pieces if 0 < len(p) <= PART_BYTES]
    padded = np.frombuffer(b"".join(p.ljust(PART_BYTES, b"\0") for p in pieces), np.uint8).reshape(-1, PART_BYTES)
    sizes = np.array([len(p) for p in pieces])
    found, complete, hashes = [], [], np.zeros(len(pieces), np.uint64)
    for k in range(PART_BYTES):
        rows = np.flatnonzero(sizes > k)
        hashes[rows] = hashes[rows] * _BASE + padded[rows, k] + np.uint64(1)
        found.append(hashes[rows])
        complete.append(np.where(sizes[rows] == k + 1, rows, -1))
    found, complete = np.concatenate(found), np.concatenate(complete)
    order = np.lexsort((-complete, found))
    hashes, first = np.unique(found[order], return_index=True)
    return Vocabulary(hashes, complete[order][first], len(pieces))


def _cut(word: bytes) -> Iterator[bytes]:
    """Parts of a word with a space before it; a character stays whole."""
    word, start = b" " + word, 0
    while len(word) - start > PART_BYTES:
        end = start + PART_BYTES
        while word[end] & 0xC0 == 0x80 and end > start + PART_BYTES - 3:
            end -= 1
        yield word[start:end]
        start = end
    yield word[start:]


def _table(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and sizes of some parts."""
    joined = b"".join(p.ljust(PART_BYTES, b"\0") for p in parts)
    return np.frombuffer(joined, np.uint8).reshape(-1, PART_BYTES), np.array([len(p) for p in parts], np.int64)


def _matches(data: np.ndarray, sizes: np.ndarray, known: Vocabulary) -> list[tuple[int, int, np.ndarray, np.ndarray]]:
    """Pieces found in the parts: (start, end, rows, piece numbers), by ascending end."""
    found = []
    for start in range(int(sizes.max(initial=0))):
        rows = np.flatnonzero(sizes > start)
        hashes = np.zeros(len(rows), np.uint64)
        for end in range(start + 1, PART_BYTES + 1):
            hashes = hashes * _BASE + data[rows, end - 1] + np.uint64(1)
            at = np.minimum(np.searchsorted(known.hashes, hashes), len(known.hashes) - 1)
            pieces = np.where(known.hashes[at] == hashes, known.pieces[at], -2)
            hit = pieces >= 0
            if hit.any():
                found.append((start, end, rows[hit], pieces[hit]))
            more = (pieces > -2) & (sizes[rows] > end)
            rows, hashes = rows[more], hashes[more]
            if not len(rows):
                break
    return sorted(found, key=lambda m: m[1])


def _forward(n: int, matches: list, chances: np.ndarray) -> np.ndarray:
    """Sum over all segmentations up to each byte; ``chances`` is pieces by models."""
    sums = np.zeros((PART_BYTES + 1, n, chances.shape[1]))
    sums[0] = 1
    for start, end, rows, pieces in matches:
        sums[end, rows] += sums[start, rows] * chances[pieces]
    return sums


def _learned(counts: Counter, path: str) -> np.ndarray:
    """Piece probabilities of one language from the counts of its word parts, by expectation maximisation."""
    known = vocabulary(path)
    data, sizes = _table(list(counts))
    weight = np.array(list(counts.values()), float)
    matches = _matches(data, sizes, known)
    chances = np.full(known.size, 1.0 / known.size)
    for _ in range(ROUNDS):
        sums = _forward(len(data), matches, chances[:, None])[:, :, 0]
        total = np.maximum(sums[sizes, np.arange(len(data))], 1e-300)
        back = np.zeros_like(sums)
        back[sizes, np.arange(len(data))] = weight / total
        expected = np.full(known.size, 0.01)
        for start, end, rows, pieces in reversed(matches):
            gain = back[end, rows] * chances[pieces]
            back[start, rows] += gain
            expected += np.bincount(pieces, gain * sums[start, rows], known.size)
        chances = expected / expected.sum()
    return chances


class Model(NamedTuple):
    """Languages, their shares among the training documents, and piece probabilities by language."""

    languages: tuple[str, ...]
    shares: np.ndarray
    chances: np.ndarray
    path: str


def _counted_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word parts of each text with their counts; repeats of a text within a task are skipped."""
    seen = set()
    for batch in batches:
        for lang, key, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "key", "text")), strict=True):
            if (lang, key) in seen:
                continue
            seen.add((lang, key))
            found = Counter(text.translate(_WORD_BYTES).split())
            parts = Counter()
            for word, n in found.items():
                for part in _cut(word):
                    parts[part] += n
            columns = [pa.array([lang] * len(parts), pa.string()), pa.array([key] * len(parts), pa.int64()), pa.array(list(parts), pa.binary()), pa.array(list(parts.values()), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "key", "part", "n"])


def fit(docs: DataFrame, vocabulary_path: str, sample_docs: int = SAMPLE_DOCS) -> Model:
    """Learn one model for each ``lang`` of ``docs`` from about ``sample_docs`` of its different texts.

    Rows without ``lang`` or ``text`` teach nothing. Texts are picked by a hash, whatever their
    length, and a text that many documents share counts once; if a language has fewer texts,
    all are used. Their words are counted by Spark. With no usable row there is no language to predict.
    """
    usable = docs.where("lang is not null and text is not null").select("lang", F.xxhash64("text").alias("key"), F.col("text").cast("binary").alias("text"))
    sizes = {r.lang: (r.n, r.texts) for r in usable.groupBy("lang").agg(F.count("*").alias("n"), F.approx_count_distinct("key").alias("texts")).collect()}
    share = F.coalesce(*(F.when(F.col("lang") == lang, sample_docs / max(texts, 1)) for lang, (_, texts) in sizes.items()), F.lit(0.0))
    picked = usable.where(F.pmod("key", F.lit(1 << 40)) < share * (1 << 40))
    parts = picked.mapInArrow(_counted_parts, "lang string, key long, part binary, n long")
    parts = parts.groupBy("lang", "key", "part").agg(F.max("n").alias("n")).groupBy("lang", "part").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "part"))
    counts: dict[str, Counter] = {}
    for row in parts.withColumn("place", place).where(F.col("place") <= SAMPLE_WORDS).orderBy("lang", "place").collect():
        counts.setdefault(row.lang, Counter())[bytes(row.part)] = row.n
    languages = tuple(sorted(counts))
    shares = np.array([sizes[lang][0] for lang in languages], float)
    chances = [_learned(counts[lang], vocabulary_path) for lang in languages]
    return Model(languages, shares / max(shares.sum(), 1), np.array(chances).T, vocabulary_path)


class Scorer:
    """Log-probabilities of texts under all languages; words seen before are looked up."""

    def __init__(self, model: Model):
        self.model = model
        self.hashes = np.zeros(0, np.uint64)
        self.scores = np.zeros((0, len(model.languages)))

    def _learn(self, hashes: np.ndarray, texts: list[bytes]) -> None:
        cut = [[b" " + t] if len(t) < PART_BYTES else list(_cut(t)) for t in texts]
        data, sizes = _table([p for parts in cut for p in parts])
        sums = _forward(len(data), _matches(data, sizes, vocabulary(self.model.path)), self.model.chances)
        logs = np.log(np.maximum(sums[sizes, np.arange(len(data))], 1e-300))
        scores = np.add.reduceat(logs, np.cumsum([0] + [len(parts) for parts in cut[:-1]]), axis=0)
        if len(self.hashes) > _CACHED_WORDS:
            self.hashes, self.scores = self.hashes[:0], self.scores[:0]
        hashes = np.concatenate([self.hashes, hashes])
        order = np.argsort(hashes)
        self.hashes, self.scores = hashes[order], np.concatenate([self.scores, scores])[order]

    def logs(self, texts: list[bytes]) -> np.ndarray:
        """One row per text of a block, one column per language, shares of the languages included."""
        split = words.split_words(texts)
        out = np.tile(np.log(self.model.shares), (len(texts), 1))
        if not len(split.hashes):
            return out
        seen, first, which, counts = np.unique(split.hashes, return_index=True, return_inverse=True, return_counts=True)
        known = np.isin(seen, self.hashes)
        if not known.all():
            if len(self.hashes) > _CACHED_WORDS:
                known[:] = False
            data = split.data.tobytes()
            self._learn(seen[~known], [data[split.starts[k] : split.ends[k]].lower() for k in first[~known]])
        scores = self.scores[np.searchsorted(self.hashes, seen)][which]
        for k in range(scores.shape[1]):
            out[:, k] += np.bincount(split.text, scores[:, k], len(texts))
        return out


def predicted(text: Column, model: Model) -> Column:
    """Struct of ``lang`` (``und`` for a text that is null or has no letter) and ``score``, its probability."""

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        scorer = _scorer(model)
        logs = np.concatenate([scorer.logs(run) for _, run in words.blocks(texts.to_pylist())] or [np.zeros((0, len(model.languages)))])
        chances = np.exp(logs - logs.max(axis=1, keepdims=True))
        best = chances.argmax(axis=1)
        return pa.StructArray.from_arrays([pa.array(np.array(model.languages, object)[best], pa.string()), pa.array(1 / chances.sum(axis=1))], ["lang", "score"])

    unknown = F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"))
    if not model.languages:
        return unknown
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), predict(text.cast("binary"))).otherwise(unknown)


_SCORERS: dict[int, Scorer] = {}


def _scorer(model: Model) -> Scorer:
    """The scorer of this worker process, kept from batch to batch and task to task."""
    key = hash((model.languages, model.chances.tobytes()))
    if key not in _SCORERS:
        _SCORERS.clear()
        _SCORERS[key] = Scorer(model)
    return _SCORERS[key]
