"""Fast token ids for the tokenizers library: every distinct word is encoded once per worker.

Made for tokenizers that ignore case and white space and split texts into runs of
letters, single digits and runs of punctuation, such as ``word_bpe_49k.json``. Such a
run has the same ids wherever it stands. Texts are therefore cut into runs and looked up
with numpy, many at once, and only new runs go through the library. Between
spaces, whatever holds an apostrophe, a control character or a character beyond the
Latin letters goes through the library as a whole.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np

from wardstar.llm import words

_CACHED = 1_000_000
_SPACE, _LETTER, _DIGIT, _MARK, _WHOLE = range(5)

_KIND = np.full(256, _WHOLE, np.uint8)
_KIND[33:127] = _MARK
_KIND[48:58] = _DIGIT
_KIND[65:91] = _KIND[97:123] = _LETTER
_KIND[[9, 10, 11, 12, 13, 32]] = _SPACE
_KIND[39] = _WHOLE


def _runs(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case bytes of a block, and the kind of run each byte belongs to."""
    kind, lower = _KIND[data], data + 32 * ((data >= 65) & (data <= 90)).astype(np.uint8)
    # Latin letters of two bytes: 195, then 128 to 191 without the signs for times and divided by.
    lead = np.flatnonzero(data[:-1] == 195)
    second = data[lead + 1]
    lead, second = lead[(second != 151) & (second != 183)], second[(second != 151) & (second != 183)]
    kind[lead] = kind[lead + 1] = _LETTER
    lower[lead[second < 159] + 1] += 32
    kind[:-1][(data[:-1] == 60) & (data[1:] == 124)] = _WHOLE  # special tokens begin with <|
    odd = np.flatnonzero(kind == _WHOLE)
    if len(odd):
        spaces = np.flatnonzero(kind == _SPACE)
        for k in np.unique(np.searchsorted(spaces, odd)):
            at = slice(spaces[k - 1] + 1, spaces[k])
            kind[at], lower[at] = _WHOLE, data[at]
    return lower, kind


class Encoder:
    """Token ids of whole texts, as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str, special_as_text: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = special_as_text
        # For lower-case words between spaces, which need no other preparation.
        self.for_words = Tokenizer.from_file(path)
        self.for_words.normalizer = normalizers.Sequence([])
        self.for_words.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.at, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, "<u4")

    def _encoded(self, runs: list[bytes], of_letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of new runs, one after the other, and how many each has."""
        sizes, parts = np.zeros(len(runs), np.int64), []
        letters, others = np.flatnonzero(of_letters), np.flatnonzero(~of_letters)
        for k in range(0, len(letters), 500):
            joined = b" ".join([runs[i] for i in letters[k : k + 500]]).decode()
            ids = np.array(self.for_words.encode_batch_fast([joined], add_special_tokens=False)[0].ids, "<u4")
            sizes[letters[k : k + 500]] = np.diff(np.flatnonzero(self.closes[ids]), prepend=-1)
            parts.append(ids)
        found = self.tokenizer.encode_batch_fast([runs[i].decode() for i in others], add_special_tokens=False)
        sizes[others] = [len(e.ids) for e in found]
        parts += [np.array(e.ids, "<u4") for e in found]
        order = np.concatenate([letters, others])
        at = np.zeros(len(runs), np.int64)
        at[order] = np.cumsum(sizes[order]) - sizes[order]
        self.ids, at = np.concatenate([self.ids, *parts]), at + len(self.ids)
        return at, sizes

    def _block(self, texts: list[bytes]) -> list[bytes]:
        raw = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", np.uint8)
        lower, kind = _runs(raw)
        edges = np.flatnonzero(kind[1:] != kind[:-1]) + 1
        starts = edges[kind[edges] != _SPACE]
        ends = edges[np.searchsorted(edges, starts) + 1] if len(starts) else starts
        hashes = words.range_hashes(lower, starts, ends)
        seen, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.hashes) > _CACHED:
            self._forget()
        place = np.searchsorted(self.hashes, seen)
        new = np.append(self.hashes, np.uint64(0))[place] != seen
        new |= place == len(self.hashes)
        if new.any():
            data = lower.tobytes()
            at, sizes = self._encoded([data[starts[k] : ends[k]] for k in first[new]], kind[starts[first[new]]] == _LETTER)
            self.at, self.sizes = np.insert(self.at, place[new], at), np.insert(self.sizes, place[new], sizes)
            self.hashes = np.insert(self.hashes, place[new], seen[new])
            place = np.searchsorted(self.hashes, seen)
        at, sizes = self.at[place][which], self.sizes[place][which]
        total = np.cumsum(sizes)
        ids = self.ids[np.repeat(at - total + sizes, sizes) + np.arange(total[-1] if len(total) else 0)].tobytes()
        bounds = np.searchsorted(starts, np.cumsum([0] + [len(t) + 1 for t in texts]) + 1)
        bounds = (4 * np.append(0, total)[bounds]).tolist()
        return [ids[a:b] for a, b in zip(bounds, bounds[1:], strict=False)]

    def encode(self, texts: list[str | bytes | None]) -> list[bytes]:
        """Ids of each text; none for a null text."""
        data = [t.encode() if isinstance(t, str) else t for t in texts]
        return [ids for _, run in words.blocks(data) for ids in self._block(run)]


@lru_cache(maxsize=2)
def encoder(path: str, special_as_text: bool = False) -> Encoder:
    """One encoder per worker process, so what it has seen lasts from task to task."""
    return Encoder(path, special_as_text)
