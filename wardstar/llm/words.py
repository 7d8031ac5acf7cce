"""Words and word shingles of many texts at once, hashed with numpy.

A word is a run of ASCII letters and digits or of bytes above 127 (letters of
other scripts); everything else separates words, and ASCII letters compare
without case. A shingle is five words in a row; a text of one to four words is
a single shingle, a text without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

SHINGLE_WORDS = 5
BLOCK_BYTES = 1 << 20
BLOCK_TEXTS = 4096

_BYTES = np.arange(256)
_LETTER = ((_BYTES | 32) >= 97) & ((_BYTES | 32) <= 122) & (_BYTES < 128)
IN_WORD = _LETTER | ((_BYTES >= 48) & (_BYTES <= 57)) | (_BYTES >= 128)
_PLAIN, _CODES = np.random.default_rng(2024).integers(1, 1 << 63, (2, 256), dtype=np.uint64)
_CODES[65:91] = _CODES[97:123]
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_PAD = np.uint64(0x2545F4914F6CDD1D)


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that all their bits look random."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_CACHED = BLOCK_BYTES + BLOCK_TEXTS + 3
_UP, _DOWN = _powers(_BASE, _CACHED), _powers(_BASE_INVERSE, _CACHED)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n-1 of the hash base and of its inverse, modulo 2**64."""
    return (_UP[:n], _DOWN[:n]) if n <= _CACHED else (_powers(_BASE, n), _powers(_BASE_INVERSE, n))


def blocks(texts: list[bytes | None]) -> Iterator[tuple[int, list[bytes]]]:
    """Cut a list of texts into runs of about a megabyte, with the index of the first text of each."""
    first, size, run = 0, 0, []
    for text in texts:
        text = text or b""
        if run and (size + len(text) > BLOCK_BYTES or len(run) == BLOCK_TEXTS):
            yield first, run
            first, size, run = first + len(run), 0, []
        run.append(text)
        size += len(text)
    if run:
        yield first, run


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray | None = None) -> np.ndarray:
    """Hash of the bytes from each start to its end; ``codes`` replaces the value of each byte."""
    up, down = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_PLAIN if codes is None else codes)[data] * up[:-1], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts])


class Words(NamedTuple):
    """Words of a block of texts, in order; text ``i`` owns ``first[i]:first[i + 1]``.

    ``text`` has the text of each word; word ``k`` is ``data[starts[k]:ends[k]]``.
    """

    hashes: np.ndarray
    text: np.ndarray
    first: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def split_words(texts: list[bytes]) -> Words:
    """Hash every word of the texts of one block."""
    data = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", np.uint8)
    inside = IN_WORD[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[0::2] + 1, edges[1::2] + 1
    hashes = range_hashes(data, starts, ends, _CODES)
    bounds = np.cumsum([0] + [len(t) + 1 for t in texts])
    first = np.searchsorted(starts, bounds + 1)
    return Words(hashes, np.repeat(np.arange(len(texts)), np.diff(first)), first, data, starts, ends)


def shingles(words: Words, length: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Position of the first word and hash of every shingle."""
    n = len(words.hashes)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at, last = np.arange(n), words.first[words.text + 1]
    padded = np.concatenate([words.hashes, np.full(length, _PAD, np.uint64)])
    rolled = np.zeros(n, np.uint64)
    for k in range(length):
        rolled = rolled * np.uint64(0xD6E8FEB86659FD93) + np.where(at + k < last, padded[k : n + k], _PAD)
    whole = np.flatnonzero((at + length <= last) | (at == words.first[words.text]))
    return whole, mixed(rolled[whole])


def counted(group: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (group, hash) pairs: group, key and count of each.

    A key holds the group, which is below 4,096, above the 52 bits that are kept of the hash.
    """
    keys = np.sort((group.astype(np.uint64) << np.uint64(52)) | (hashes >> np.uint64(12)))
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    counts = np.diff(np.append(first, len(keys)))
    return (keys[first] >> np.uint64(52)).astype(np.int64), keys[first], counts


def bags(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Counted shingles of the texts of one block, as ``counted`` gives them."""
    split = split_words(texts)
    at, hashes = shingles(split)
    return counted(split.text[at], hashes)


class Compared(NamedTuple):
    """Pairs of texts: shingle similarity, sizes, and where the right text departs from the left one.

    ``n_apart`` counts the shingle occurrences that only one of the two has. ``apart``
    holds a 32-bit key of each, pair after pair: first those that the left text
    lacks, then those that the right one lacks, each part ordered by hash.
    """

    similarity: np.ndarray
    left_size: np.ndarray
    right_size: np.ndarray
    n_apart: np.ndarray
    apart: np.ndarray


def compared(left: list[bytes], right: list[bytes]) -> Compared:
    """Weighted Jaccard similarity of the shingles of each pair of texts: common over all occurrences.

    A pair in which neither text has a word scores 0. Both lists belong to one block.
    """
    (lg, lk, lc), (rg, rk, rc) = bags(left), bags(right)
    left_size, right_size = np.bincount(lg, lc, len(left)), np.bincount(rg, rc, len(left))
    _, i, j = np.intersect1d(lk, rk, assume_unique=True, return_indices=True)
    both = np.minimum(lc[i], rc[j])
    common = np.bincount(lg[i], both, len(left))
    only_left, only_right = lc.copy(), rc.copy()
    only_left[i] -= both
    only_right[j] -= both

    group, extra = np.concatenate([rg, lg]), np.concatenate([only_right, only_left])
    at = np.repeat(np.arange(len(group)), extra)
    nth = np.concatenate([rc, lc])[at] - np.arange(len(at)) + np.repeat(np.cumsum(extra) - extra, extra)
    hashes = mixed((np.concatenate([rk, lk])[at] & np.uint64((1 << 52) - 1)) + nth.astype(np.uint64) * np.uint64(_BASE))
    order = np.lexsort((hashes, at >= len(rg), group[at]))
    apart = (hashes[order] >> np.uint64(32)).astype(np.uint32).view(np.int32)
    similarity = common / np.maximum(left_size + right_size - common, 1)
    return Compared(similarity, left_size, right_size, np.bincount(group[at], minlength=len(left)), apart)
