"""Token files of independently compressed documents with a table to seek by.

Layout of a file: one zstandard frame per document, in ascending doc_id order, each
with its own content checksum; a skippable frame with the doc_ids as 64-bit integers;
and the seek table of the public "zstd seekable format": for every document frame its
compressed size, its size and the low 32 bits of the XXH64 of its content. Any
zstandard reader can decompress the file as a whole; a reader that wants some of the
documents reads the table at the end and decompresses only their frames.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardstar.llm.encoding import encoder
from wardstar.llm.storage import saved, spread

_SKIPPABLE, _SEEK_TABLE, _SEEKABLE, _CHECKSUMS = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1, 0x80
_ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("check", "<u4")])
_FOOTER = 9
NULL_ID = -(1 << 63)


def _u4(*values: int) -> bytes:
    return np.array(values, "<u4").tobytes()


def write_file(path: str, documents: Iterable[tuple[int | None, bytes]], level: int = 3) -> tuple[int, int]:
    """Write documents (id, content) to ``path``, a URI or plain path; returns their number and total content size.

    The file appears under its name only when it is complete, so a task that is
    lost or repeated leaves no half-written file there. A null id is stored as the
    smallest 64-bit integer.
    """
    store, place = fs.FileSystem.from_uri(path)
    compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
    ids, entries = [], []
    attempt = f"{place}.{TaskContext.get().taskAttemptId() if TaskContext.get() else 0}"
    with store.open_output_stream(attempt) as out:
        for doc_id, content in documents:
            frame = compressor.compress(content)
            out.write(frame)
            ids.append(NULL_ID if doc_id is None else doc_id)
            entries.append((len(frame), len(content), xxhash.xxh64_intdigest(content) & 0xFFFFFFFF))
        index, table = np.array(ids, "<i8").tobytes(), np.array(entries, _ENTRY).tobytes()
        out.write(_u4(_SKIPPABLE, len(index)) + index)
        out.write(_u4(_SEEK_TABLE, len(table) + _FOOTER) + table + _u4(len(ids)) + bytes([_CHECKSUMS]) + _u4(_SEEKABLE))
    store.move(attempt, place)
    return len(ids), sum(e[1] for e in entries)


def read_file(path: str, wanted: set | None = None) -> Iterator[tuple[int | None, int, bytes]]:
    """Documents of a file as (id, content size before it, content), all or those with a ``wanted`` id.

    Only the frames of wanted documents are read. Raises ValueError when the file has
    no seek table or a frame does not match its checksum.
    """
    store, place = fs.FileSystem.from_uri(path)
    with store.open_input_file(place) as file:
        end = file.size()
        footer = file.read_at(_FOOTER, max(0, end - _FOOTER))
        if len(footer) < _FOOTER or footer[5:] != _u4(_SEEKABLE):
            raise ValueError(f"{path} has no seek table")
        n = int.from_bytes(footer[:4], "little")
        table_at = end - _FOOTER - n * _ENTRY.itemsize
        entries = np.frombuffer(file.read_at(n * _ENTRY.itemsize, table_at), _ENTRY)
        ids = np.frombuffer(file.read_at(8 * n, table_at - 8 - 8 * n), "<i8")
        at = np.concatenate([[0], np.cumsum(entries["packed"], dtype=np.int64)])
        before = np.concatenate([[0], np.cumsum(entries["size"], dtype=np.int64)])
        decompressor = zstandard.ZstdDecompressor()
        for k in range(n):
            doc_id = None if ids[k] == NULL_ID else int(ids[k])
            if wanted is None or doc_id in wanted:
                frame = file.read_at(int(entries["packed"][k]), int(at[k]))
                content = decompressor.decompress(frame, max_output_size=max(1, int(entries["size"][k])))
                if xxhash.xxh64_intdigest(content) & 0xFFFFFFFF != entries["check"][k]:
                    raise ValueError(f"{path}: document {doc_id} does not match its checksum")
                yield doc_id, int(before[k]), content


def write_documents(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 2) -> DataFrame:
    """Encode whole documents and write them to files under ``folder`` in ascending doc_id order.

    ``docs`` needs ``doc_id`` (null first) and ``text`` (null: empty); every document ends
    with ``end_id``; rows with equal doc_ids follow each other. The order runs on from file
    to file by name. Returns one row per file: ``path``, ``part``, ``documents``, ``tokens``
    and ``tokens_before`` (tokens of all files before it). ``folder`` must be shared by
    driver and executors; any file system that pyarrow opens by URI will do.
    """
    end = end_id.to_bytes(4, "little")
    target = folder if "://" in folder else folder.replace("file:", "", 1)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = encoder(tokenizer_path).encode, TaskContext.get().partitionId()
        path = f"{target}/part-{part:06d}.zst"

        def contents() -> Iterator[tuple[int | None, bytes]]:
            for batch in batches:
                for k in range(0, len(batch), 2000):
                    ids = encode(batch.column("text")[k : k + 2000].to_pylist())
                    yield from zip(batch.column("doc_id")[k : k + 2000].to_pylist(), (x + end for x in ids), strict=True)

        n, size = write_file(path, contents())
        yield pa.RecordBatch.from_pydict({"path": [path], "part": pa.array([part], pa.int32()), "documents": [n], "tokens": [size // 4]})

    store, place = fs.FileSystem.from_uri(target)
    store.create_dir(place)
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = saved(ordered.mapInArrow(write, "path string, part int, documents long, tokens long"), "token-files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("tokens_before", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_documents(files: DataFrame) -> DataFrame:
    """Documents of token files, read back frame by frame.

    ``files`` is what ``write_documents`` returned. Returns ``doc_id``, ``start`` (tokens of
    all documents before it), ``n_tokens``, ``ids_crc32`` (of the ids as stored) and ``path``.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "start", "n_tokens", "ids_crc32", "path"]
        types = [pa.int64()] * 4 + [pa.string()]
        for batch in batches:
            for path, base in zip(batch.column("path").to_pylist(), batch.column("tokens_before").to_pylist(), strict=True):
                rows = [(i, base + at // 4, len(x) // 4, zlib.crc32(x), path) for i, at, x in read_file(path)]
                columns = zip(*rows, strict=True) if rows else [[]] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    return spread(files.select("path", "tokens_before")).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long, path string")
