"""Packing of tokenised documents into training sequences of a fixed length."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstar.llm.encoding import encoder
from wardstar.llm.storage import saved

SEQUENCE_TOKENS = 4096
OPEN_WINDOWS = 16
SHORTEST_CUT = 32
MERGED_PARTITIONS = 64

_SCHEMA = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, closed boolean"


class Windows:
    """A fixed number of open sequences that take pieces best-fit.

    A piece goes to the fullest window that has room for it. When none has, the
    fullest window takes the head of the piece, if its gap is worth a cut, and is
    emitted; the rest of the piece is placed anew.
    """

    def __init__(self, size: int, n_open: int, first_id: int):
        self.size, self.next_id = size, first_id
        self.open: list[list] = [[] for _ in range(n_open)]
        self.fill = [0] * n_open
        self.done: list[tuple] = []

    def _emit(self, k: int, closed: bool = True) -> None:
        if self.open[k]:
            offset = 0
            for doc, start, ids, doc_tokens in self.open[k]:
                self.done.append((doc, start, len(ids) // 4, ids, doc_tokens, self.next_id, offset, closed))
                offset += len(ids) // 4
            self.next_id += 1
        self.open[k], self.fill[k] = [], 0

    def _put(self, k: int, piece: tuple) -> None:
        self.open[k].append(piece)
        self.fill[k] += len(piece[2]) // 4
        if self.fill[k] == self.size:
            self._emit(k)

    def place(self, doc, start: int, ids: bytes, doc_tokens: int) -> None:
        while ids:
            n = len(ids) // 4
            fits = [k for k, used in enumerate(self.fill) if used + n <= self.size]
            if fits:
                self._put(max(fits, key=self.fill.__getitem__), (doc, start, ids, doc_tokens))
                return
            k = max(range(len(self.fill)), key=self.fill.__getitem__) if n < self.size else min(range(len(self.fill)), key=self.fill.__getitem__)
            gap = self.size - self.fill[k]
            if gap < SHORTEST_CUT:
                self._emit(k)
                continue
            self._put(k, (doc, start, ids[: 4 * gap], doc_tokens))
            start, ids = start + gap, ids[4 * gap :]

    def flush(self, closed: bool) -> None:
        for k in range(len(self.open)):
            self._emit(k, closed)

    def taken(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """What was emitted since the last call, in the columns of ``batch``'s doc_id and the piece schema."""
        rows, self.done = self.done, []
        names = ["doc_id"] + [part.split()[0] for part in _SCHEMA.split(", ")]
        types = [batch.schema.field("doc_id").type] + [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.bool_()]
        columns = zip(*rows, strict=True) if rows else [[]] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def _first_id(level: int) -> int:
    return (level << 62) | (TaskContext.get().partitionId() << 32)


def packed(docs: DataFrame, tokenizer_path: str, end_id: int = 2, size: int = SEQUENCE_TOKENS, n_open: int = OPEN_WINDOWS) -> DataFrame:
    """Cut and pack whole documents into sequences of at most ``size`` tokens.

    Every partition packs its documents as they come, with ``n_open`` open windows,
    so memory does not depend on the data. What is still open at the end of a
    partition is packed once more, with the rest of 64 partitions together; only
    those merged windows can end with a longer gap.

    ``docs`` needs ``doc_id`` and ``text``. A null text counts as empty; every
    document ends with ``end_id``, so an empty one is a single token. Repeated rows
    and null doc_ids are packed like any others. Returns one row per piece: ``doc_id``,
    ``start`` (tokens of the document before it), ``length``, ``ids`` (little-endian
    unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.
    """
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    end = end_id.to_bytes(4, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows, encode, batch = Windows(size, n_open, _first_id(0)), encoder(tokenizer_path).encode, None
        for batch in batches:
            text = batch.column("text")
            for k in range(0, len(batch), 2000):
                for doc, ids in zip(batch.column("doc_id")[k : k + 2000].to_pylist(), encode(text[k : k + 2000].to_pylist()), strict=True):
                    windows.place(doc, 0, ids + end, len(ids) // 4 + 1)
                yield windows.taken(batch)
        if batch is not None:
            windows.flush(closed=False)
            yield windows.taken(batch)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows, batch = Windows(size, 1, _first_id(1)), None
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "start", "ids", "doc_tokens")), strict=True):
                windows.place(*row)
            yield windows.taken(batch)
        if batch is not None:
            windows.flush(closed=True)
            yield windows.taken(batch)

    schema = f"doc_id {doc_type}, {_SCHEMA}"
    pieces = saved(docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(pack, schema), "pieces", "zstd")
    rest = pieces.where("not closed").withColumn("group", F.shiftright("sequence_id", 32) / MERGED_PARTITIONS)
    rest = rest.repartition(F.floor("group")).sortWithinPartitions("sequence_id", "offset").drop("group")
    return pieces.where("closed").unionByName(rest.mapInArrow(merge, schema)).drop("closed")
