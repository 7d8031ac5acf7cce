"""Byte-level BPE against the tiktoken library and against merging by definition."""

from __future__ import annotations

import os
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wardstar.llm.byte_pairs import Encoder, Prefixes, Vocabulary, decoded, decoded_batch, encoded, encoded_batch, vocabulary

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
#: As published with the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD = [
    None, "", " ", "  \n\n  x", "It's they'LL we'd", "a" * 3000, "中文字符" * 700, "naïve—dash “quote” ½ ²", "<|endoftext|>", "\x00\x1c\t", "same", "same",
    "letters newer than some tables: ࢏ \U000323b0a 1\U00011de0",
]
#: Merges that overlap and compete, so that later bytes change earlier choices.
SMALL = {bytes([b]): b for b in range(256)} | {t: 256 + k for k, t in enumerate([b"ab", b"bc", b"aa", b"abc", b"cab", b"aab", b"bcab", b"aaaa"])}


@pytest.fixture(scope="module")
def library():
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=vocabulary(RANKS).ranks, special_tokens={})


@settings(max_examples=300, deadline=None)
@given(text=st.text(st.one_of(st.characters(exclude_categories=["Cs"]), st.sampled_from(" '\nsteabñ中1"))))
def test_ids_equal_the_library(library, text):
    assert np.frombuffer(Encoder(vocabulary(RANKS)).encode(text), "<i4").tolist() == library.encode_ordinary(text)


@settings(max_examples=300, deadline=None)
@given(data=st.lists(st.sampled_from(b"abc"), max_size=40).map(bytes), edits=st.lists(st.tuples(st.integers(0, 40), st.integers(0, 5), st.lists(st.sampled_from(b"abc"), max_size=4).map(bytes)), max_size=4))
def test_appends_and_edits_equal_a_new_encoding(data, edits):
    small = Vocabulary(SMALL)
    piece = Prefixes(small, data)
    for start, length, new in edits:
        start = min(start, len(piece.data))
        whole = piece.data[:start] + new + piece.data[start + length :]
        piece.replace(start, min(start + length, len(piece.data)), new)
        assert (piece.data, piece.last) == (whole, Prefixes(small, whole).last)
        piece.append(new)
        assert piece.ids() == small.merged(piece.data)


def test_an_edit_far_from_the_end_keeps_the_rest(monkeypatch):
    piece = Prefixes(vocabulary(RANKS), "日本語の文章です".encode() * 500)
    asked = []
    monkeypatch.setattr(Vocabulary, "may_follow", lambda self, a, b, real=Vocabulary.may_follow: asked.append(1) or real(self, a, b))
    piece.vocabulary.pairs.clear()
    piece.replace(3000, 3003, b"x")
    assert len(asked) < 2000 and piece.last == Prefixes(piece.vocabulary, piece.data).last


def test_columns_round_trip(spark, library):
    docs = spark.createDataFrame([(k, t, "other") for k, t in enumerate(ODD)], "doc_id long, text string, ids string").repartition(3)
    found = docs.select("doc_id", encoded(F.col("text"), RANKS).alias("tokens")).select("*", decoded(F.col("tokens"), RANKS).alias("bytes"))
    for row in found.collect():
        text = ODD[row.doc_id] or ""
        assert row.tokens == library.encode_ordinary(text) and bytes(row.bytes) == text.encode()
    assert docs.limit(0).select(encoded(F.col("text"), RANKS)).count() == 0
    odd = spark.createDataFrame([(None,), ([],), ([64, None],)], "ids array<int>").select(decoded(F.col("ids"), RANKS).alias("b"))
    assert [r.b and bytes(r.b) for r in odd.collect()] == [None, b"", b"a"]


def test_a_batch_holds_its_ids_once():
    texts, encoder = pa.array(["a b " * 5000] * 200), Encoder(vocabulary(RANKS))
    encoded_batch(texts[:1], encoder)
    tracemalloc.start()
    ids = encoded_batch(texts, encoder)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 1.5 * ids.values.nbytes


def test_decoding_takes_parts_of_batches_and_refuses_unknown_ids():
    ids = pa.array([[0], None, [1, 2], [], [None, 2]] * 200, pa.list_(pa.int32()))
    tokens = pa.array([b"a", b"\xff", b"bc"])
    assert decoded_batch(ids[1:], tokens).to_pylist() == ([b"a", None, b"\xffbc", b"", b"bc"] * 200)[1:]
    for unknown in (3, -1):
        with pytest.raises(IndexError):
            decoded_batch(pa.array([[unknown]], pa.list_(pa.int32())), tokens)


def test_a_vocabulary_must_have_all_bytes():
    with pytest.raises(ValueError, match="single bytes"):
        Vocabulary({b"a": 0})
