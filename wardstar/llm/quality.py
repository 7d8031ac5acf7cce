"""Quality of documents, judged by how well they compress.

Two zstandard dictionaries are built, one from good and one from bad labelled texts.
A text resembles the texts whose dictionary shortens it more; the difference of the
two compressed sizes and the compressed size itself, both by byte of text, are turned
into a probability by a logistic curve that is fitted on other labelled texts.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstar.llm.storage import saved

#: Labelled documents used to fit, at most; half of them for the dictionaries.
SAMPLE_ROWS = 8000
#: The dictionaries see this many pieces of a text, at most, spread evenly over all of it.
SAMPLE_PIECES = 20
DICTIONARY_BYTES = 112 << 10
#: Texts are compressed in pieces of this size, so that the dictionary matters to the end of a long text.
PIECE_BYTES = 1000
_LEVEL = 3


class Model(NamedTuple):
    """Dictionary contents for good and bad texts, and the weights of the calibration."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...]


def _pieces(text: bytes) -> list[bytes]:
    return [text[k : k + PIECE_BYTES] for k in range(0, len(text), PIECE_BYTES)] or [b""]


def _dictionary(pieces: list[bytes]) -> bytes:
    """Content of a trained dictionary, or the pieces themselves where there are too few to train one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces).as_bytes()
    except zstandard.ZstdError:
        return b"".join(pieces)[:DICTIONARY_BYTES]


@lru_cache(maxsize=4)
def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    options = {"level": _LEVEL, "write_content_size": False, "write_dict_id": False}
    if len(content) < 8:
        return zstandard.ZstdCompressor(**options)
    dictionary = zstandard.ZstdCompressionDict(content)
    dictionary.precompute_compress(level=_LEVEL)
    return zstandard.ZstdCompressor(dict_data=dictionary, **options)


def _features(texts: list[bytes | None], good: bytes, bad: bytes) -> np.ndarray:
    out = np.ones((len(texts), 3))
    first, second = _compressor(good), _compressor(bad)
    for k, text in enumerate(texts):
        pieces = _pieces(text or b"")
        a, b = sum(len(first.compress(p)) for p in pieces), sum(len(second.compress(p)) for p in pieces)
        size = len(text or b"") + 1
        out[k, :2] = (b - a) / size, a / size
    return out


def _calibrated(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    """Weights of a logistic regression by Newton's method, slightly drawn to zero."""
    weights = np.zeros(x.shape[1])
    for _ in range(40):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(len(weights))
        weights += np.linalg.solve(slope, x.T @ (y - p) - 1e-3 * weights)
    return tuple(weights)


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Model:
    """Learn from ``labels`` (``doc_id``, ``quality`` 0 or 1) and the texts of those documents.

    At most ``sample_rows`` labelled documents are used, picked by a hash of their doc_id, with
    texts of any length. If a doc_id has several texts or labels, the smallest counts.
    Whole texts stay in Spark. Without any labelled text every score is 0.5.
    """
    order = [F.xxhash64("doc_id"), "doc_id"]
    picked = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality")).orderBy(*order).limit(sample_rows)
    turn = F.row_number().over(Window.partitionBy("quality").orderBy(*order)) % 2
    texts = docs.where("text is not null").select("doc_id", F.col("text").cast("binary").alias("text"))
    texts = texts.join(F.broadcast(picked.withColumn("turn", turn)), "doc_id")
    texts = saved(texts.groupBy("doc_id", "quality", "turn").agg(F.min("text").alias("text")), "labelled-texts")

    @F.arrow_udf("array<binary>")
    def spread_pieces(texts: pa.Array) -> pa.Array:
        pieces = [_pieces(t) for t in texts.to_pylist()]
        return pa.array([p[:: -(-len(p) // SAMPLE_PIECES)] for p in pieces], pa.list_(pa.binary()))

    bags: dict[int, list[bytes]] = {0: [], 1: []}
    for row in texts.where("turn = 1").select("quality", spread_pieces("text").alias("pieces")).orderBy(*order).collect():
        bags[row.quality] += map(bytes, row.pieces)
    good, bad = _dictionary(bags[1]), _dictionary(bags[0])

    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array(list(_features(texts.to_pylist(), good, bad)), pa.list_(pa.float64()))

    rest = texts.where("turn = 0").select("quality", features("text").alias("x")).collect()
    x = np.array([r.x for r in rest], float).reshape(-1, 3)
    return Model(good, bad, _calibrated(x, np.array([r.quality for r in rest], float)))


def score(text: Column, model: Model) -> Column:
    """Probability that a text is good, between 0 and 1. Null counts as empty; whole texts are read."""

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        x = _features(texts.to_pylist(), model.good, model.bad)
        return pa.array(1 / (1 + np.exp(-np.clip(x @ np.array(model.weights), -30, 30))))

    return scored(text.cast("binary"))
