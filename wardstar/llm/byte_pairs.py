"""Byte-level BPE in both directions, with the ids that the tiktoken library gives.

A text is cut by a split pattern, and each piece is encoded on its own. For every
prefix of a piece exactly one token can come last in its encoding. These last tokens
are found from left to right: a token that ends at a byte is the last one if it may
follow the last token of the prefix before it, which holds if merging the bytes of the
two alone gives the two. Reading the last tokens backwards gives the whole encoding.

Later bytes never change the last token of an earlier prefix, so a piece can grow, and
after an edit only the bytes near it are worked out anew (``Prefixes``).
"""

from __future__ import annotations

import base64
from array import array
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Split pattern of the public byte-level vocabularies with about 50,000 tokens, its commonest cases first.
PATTERN = r""" ?\p{L}+| ?\p{N}+|'s|'t|'re|'ve|'m|'ll|'d| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_CACHED_PIECES, _CACHED_CHARS = 300_000, 60
_CACHED_PAIRS = 1_000_000
_DECODED_ROWS = 256


class Vocabulary:
    """Tokens of a rank file (one base64 token and its rank a line) and which of them may follow each other."""

    def __init__(self, ranks: dict[bytes, int]):
        if missing := [b for b in range(256) if bytes([b]) not in ranks]:
            raise ValueError(f"the vocabulary lacks the single bytes {missing}")
        self.ranks = ranks
        self.tokens: list[bytes] = [b""] * (max(ranks.values()) + 1)
        self.endings = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.tokens[rank] = token
            self.endings.add_word(token.decode("latin-1"), (rank, len(token)))
        self.endings.make_automaton()
        self.longest = max(map(len, ranks))
        self.pairs: dict[tuple[int, int], bool] = {}

    def merged(self, data: bytes) -> list[int]:
        """Encoding of a few bytes by its definition: the pair of the lowest rank merges first."""
        ranks, none = self.ranks, len(self.tokens)
        parts = [data[k : k + 1] for k in range(len(data))]
        pairs = [ranks.get(a + b, none) for a, b in zip(parts, parts[1:], strict=False)]
        while pairs and (least := min(pairs)) < none:
            k = pairs.index(least)
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
            del pairs[k]
            for at in range(max(0, k - 1), min(k + 1, len(pairs))):
                pairs[at] = ranks.get(parts[at] + parts[at + 1], none)
        return [ranks[p] for p in parts]

    def may_follow(self, left: int, right: int) -> bool:
        """Whether ``right`` can come directly after ``left``; with -1, whether it can come first."""
        found = self.pairs.get(left << 32 | right)
        if found is None:
            if len(self.pairs) >= _CACHED_PAIRS:
                self.pairs.clear()
            before = [] if left < 0 else [left]
            found = self.merged(b"".join(self.tokens[t] for t in [*before, right])) == [*before, right]
            self.pairs[left << 32 | right] = found
        return found


class Prefixes:
    """The last token of every prefix of one piece."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data, self.last = vocabulary, b"", [-1]
        self.append(data)

    def _extend(self, data: bytes, old: list[int]) -> None:
        """Add bytes. ``old`` has the last tokens that the end of ``data`` had before an edit.

        A last token depends on no more bytes than the longest token has, so once as many
        old and new ones agree, the rest are as they were.
        """
        vocabulary, last, context = self.vocabulary, self.last, max(0, len(self.data) - self.vocabulary.longest + 1)
        known, self.data, agreed = vocabulary.pairs, self.data + data, 0
        old_from = len(self.data) + 1 - len(old)
        at = len(last)
        wanted = at - context - 1
        for end, (rank, size) in vocabulary.endings.iter(self.data[context:].decode("latin-1")):
            if end != wanted:
                continue
            before = last[at - size]
            fits = known.get(before << 32 | rank)
            if fits or (fits is None and vocabulary.may_follow(before, rank)):
                last.append(rank)
                wanted += 1
                at += 1
                if old and at > old_from:
                    agreed = agreed + 1 if old[at - 1 - old_from] == rank else 0
                    if agreed == vocabulary.longest:
                        last += old[at - old_from :]
                        return

    def append(self, data: bytes) -> None:
        """Add bytes at the end."""
        self._extend(data, [])

    def replace(self, start: int, end: int, data: bytes) -> None:
        """Put ``data`` in the place of the bytes from ``start`` to ``end``."""
        tail, old = self.data[end:], self.last[end + 1 :]
        self.data, self.last = self.data[:start], self.last[: start + 1]
        self._extend(data + tail, old)

    def ids(self) -> list[int]:
        """Encoding of the whole piece."""
        found, at = [], len(self.data)
        while at:
            found.append(self.last[at])
            at -= len(self.vocabulary.tokens[self.last[at]])
        return found[::-1]


@lru_cache(maxsize=1)
def _newer_letters() -> dict[int, str]:
    """Letters and numbers that only the regex library knows, as its Unicode tables are newer than tiktoken's.

    Each maps to a sign that both take for neither.
    """
    every = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000))))
    known = regex.sub(r"[^\p{L}\p{N}]+", "", every)
    by_bytes = tiktoken.Encoding("bytes", pat_str=r"[\p{L}\p{N}]", mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={})
    return dict.fromkeys(set(map(ord, known)) - set(map(ord, bytes(by_bytes.encode_ordinary(known)).decode())), "\ue000")


class Encoder(dict):
    """Ids of whole texts.

    As a dict it holds the ids of pieces that it has met. When it is full, they move to
    ``older``, from where those that come up again are taken back.
    """

    def __init__(self, vocabulary: Vocabulary, pattern: str = PATTERN):
        super().__init__()
        self.vocabulary, self.pattern, self.older = vocabulary, regex.compile(pattern), {}

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece)
        if ids is None:
            data = piece.encode()
            whole = self.vocabulary.ranks.get(data)
            ids = array("i", [whole] if whole is not None else Prefixes(self.vocabulary, data).ids()).tobytes()
        if len(piece) <= _CACHED_CHARS:
            if len(self) >= _CACHED_PIECES:
                self.older = dict(self)
                self.clear()
            self[piece] = ids
        return ids

    def pieces(self, text: str) -> list[str]:
        """The text cut by the split pattern."""
        if text.isascii() or _newer_letters().keys().isdisjoint(map(ord, set(text))):
            return self.pattern.findall(text)
        return [text[m.start() : m.end()] for m in self.pattern.finditer(text.translate(_newer_letters()))]

    def encode(self, text: str | None) -> bytes:
        """Ids as 32-bit integers in the order of this machine's bytes; none for a null text."""
        return b"".join(map(self.__getitem__, self.pieces(text or "")))


def _ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, file))}


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a rank file, read once per worker process."""
    return Vocabulary(_ranks(path))


@lru_cache(maxsize=2)
def _token_bytes(path: str) -> pa.Array:
    """Bytes of every token by its rank, which is all that decoding needs; null for a rank that no token has."""
    by_rank = {rank: token for token, rank in _ranks(path).items()}
    return pa.array([by_rank.get(rank) for rank in range(max(by_rank) + 1)], pa.binary())


@lru_cache(maxsize=2)
def _encoder(path: str, pattern: str) -> Encoder:
    return Encoder(vocabulary(path), pattern)


def encoded_batch(texts: pa.Array, encoder: Encoder) -> pa.ListArray:
    """Ids of every text of a batch. They are held once, as a batch can have millions."""
    ids, ends = bytearray(), [0]
    for text in texts:
        ids += encoder.encode(text.as_py())
        ends.append(len(ids) // 4)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(ids, np.int32)))


def encoded(text: Column, ranks_path: str, pattern: str = PATTERN) -> Column:
    """Token ids of a text column, as an array of integers; empty for null and empty texts.

    ``ranks_path`` must be readable by every executor. Strings that look like special
    tokens are ordinary text. Spark would repeat the work for every use of the column;
    calling the function nondeterministic keeps it from that.
    """

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return encoded_batch(texts, _encoder(ranks_path, pattern))

    return encode.asNondeterministic()(text)


def decoded_batch(arrays: pa.ListArray, tokens: pa.Array) -> pa.Array:
    """Bytes of every array of ids of a batch, some rows at a time, as single tokens take more room than their bytes."""
    found = [pa.array([], pa.binary())]
    for at in range(0, len(arrays), _DECODED_ROWS):
        rows = arrays.slice(at, _DECODED_ROWS)
        ends = rows.offsets.to_numpy()
        parts = tokens.take(rows.values.slice(ends[0], ends[-1] - ends[0])).fill_null(b"")
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends - ends[0]), parts), b"")
        found.append(pc.if_else(rows.is_valid(), joined, None))
    return pa.concat_arrays(found)


def decoded(ids: Column, ranks_path: str) -> Column:
    """Bytes that an array of token ids stands for; null for a null array. A null id stands for nothing.

    An id that the vocabulary lacks is an error.
    """

    @F.arrow_udf("binary")
    def decode(arrays: pa.Array) -> pa.Array:
        return decoded_batch(arrays, _token_bytes(ranks_path))

    return decode(ids)
