"""Token files, packing, language and vectors: exact round trips and brute force on made-up rows."""

from __future__ import annotations

import base64
import os
import random

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

from wardstar.llm import language
from wardstar.llm.encoding import Encoder
from wardstar.llm.near_vectors import near_vectors
from wardstar.llm.packing import packed
from wardstar.llm.token_frames import read_documents, read_file, write_documents, write_file
from wardstar.llm.token_scan import document_lengths, write_flat_files

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
ODD = [
    None, "", " ", "Don't stop!! it's 12,5% <|endoftext|> x", "É́tude ΑΣ Σ σ ÀÉÎ×÷", "a" * 9000, "tab\tnew\r\nline\x1c y", "ﬁne ½ ² İ",
    "word<|endoftext|>word", "naïve—dash “quote” 中文字", "the,the.the 'S we'RE", "many words here " * 4000, "<|startoftext|>", "same", "same",
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(7 * k % 15, t, 1) for k, t in enumerate(ODD)], "doc_id long, text string, tokens int").repartition(3)


@pytest.mark.parametrize("special_as_text", [False, True])
def test_ids_equal_the_library(special_as_text):
    encoder = Encoder(WORDS, special_as_text)
    for _ in range(2):
        for text, ids in zip(ODD, encoder.encode(ODD), strict=True):
            assert np.frombuffer(ids, "<u4").tolist() == encoder.tokenizer.encode(text or "", add_special_tokens=False).ids


def expected_ids() -> dict[int, list[int]]:
    return {7 * k % 15: np.frombuffer(ids, "<u4").tolist() + [2] for k, ids in enumerate(Encoder(WORDS).encode(ODD))}


def test_packing_keeps_every_token_once(docs):
    pieces = packed(docs, WORDS, size=256).collect()
    rebuilt, sequences = {}, {}
    for p in sorted(pieces, key=lambda p: p.start):
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert p.start == len(rebuilt.setdefault(p.doc_id, [])) and len(ids) == p.length
        rebuilt[p.doc_id] += ids
    assert rebuilt == expected_ids()
    for p in sorted(pieces, key=lambda p: p.offset):
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + p.length
    assert max(sequences.values()) <= 256 and sum(sequences.values()) > 0.95 * 256 * (len(sequences) - 1)
    assert packed(docs.limit(0), WORDS).count() == 0


def test_token_files_round_trip(docs, tmp_path):
    expected = expected_ids()
    files = write_documents(docs, f"file://{tmp_path}/tokens", WORDS)
    found = sorted(read_documents(files).collect())
    assert [r.doc_id for r in found] == sorted(expected)
    assert [r.start for r in found] == np.cumsum([0] + [len(expected[k]) for k in sorted(expected)])[:-1].tolist()
    paths = [r.path for r in files.orderBy("part").collect()]
    wanted = [(i, np.frombuffer(x, "<u4").tolist()) for p in paths for i, _, x in read_file(p, {3, 11})]
    assert wanted == [(3, expected[3]), (11, expected[11])]


def test_a_damaged_token_file_is_reported(tmp_path):
    path = str(tmp_path / "one.zst")
    assert write_file(path, [(None, b"abcd" * 50), (5, b""), (6, b"efgh")]) == (3, 204)
    assert list(read_file(path)) == [(None, 0, b"abcd" * 50), (5, 200, b""), (6, 200, b"efgh")]
    data = bytearray((tmp_path / "one.zst").read_bytes())
    data[8] ^= 1  # deliberately corrupted for the test
    (tmp_path / "two.zst").write_bytes(data)
    with pytest.raises((ValueError, zstandard.ZstdError)):
        list(read_file(str(tmp_path / "two.zst"), {None}))
    (tmp_path / "three.zst").write_bytes(b"nothing")
    with pytest.raises(ValueError, match="seek table"):
        list(read_file(str(tmp_path / "three.zst")))


@pytest.mark.parametrize("block", [1, 7, 1 << 20])
def test_flat_files_are_counted_across_blocks(spark, tmp_path, block):
    documents = [[5, 6], [], [7] * 20, [8], []]
    np.array([i for d in documents for i in [*d, 9]] + [4, 4], "<u2").tofile(tmp_path / "a.bin")
    (tmp_path / "b.bin").write_bytes(b"")
    found = document_lengths(spark, f"file://{tmp_path}", 9, block).orderBy("ordinal").collect()
    assert [r.n_tokens for r in found] == [2, 0, 20, 1, 0, 2]
    assert [r.start for r in found] == [0, 3, 4, 25, 27, 28]


def test_flat_files_of_documents(spark, docs, tmp_path):
    folder = f"file://{tmp_path}/flat"
    order = write_flat_files(docs, folder, WORDS, 49407)
    found = {r.doc_id: r.n_tokens for r in document_lengths(spark, folder, 49407, 1000).join(order, ["path", "ordinal"]).collect()}
    assert found == {7 * k % 15: len(ids) // 4 for k, ids in enumerate(Encoder(WORDS, True).encode(ODD))}


def test_word_chances_sum_over_all_segmentations():
    known = sorted({base64.b64decode(line.split()[0]) for line in open(PIECES, "rb") if line.strip()})
    model = language.Model(("x", "y"), np.array([0.5, 0.5]), np.random.default_rng(3).random((len([p for p in known if len(p) <= language.PART_BYTES]), 2)) / 50, PIECES)
    number = {p: k for k, p in enumerate(p for p in known if len(p) <= language.PART_BYTES)}

    def listed(rest):
        """Chance of each way to cut ``rest`` into pieces, one after the other."""
        if not rest:
            yield np.ones(2)
        for k in range(1, len(rest) + 1):
            if rest[:k] in number:
                yield from (model.chances[number[rest[:k]]] * tail for tail in listed(rest[k:]))

    for word in ("a", "the", "straße", "information", "中文字", "understanding"):
        expected = np.log(0.5) + np.log(sum(listed(b" " + word.encode())))
        assert np.allclose(language.Scorer(model).logs([word.encode()])[0], expected)


def test_long_words_are_cut_between_characters():
    for word in ("中" * 50, "a" * 100, "éa" * 40, "a" * 23, "a" * 24):
        parts = list(language._cut(word.encode()))
        assert "".join(p.decode() for p in parts) == " " + word and all(0 < len(p) <= language.PART_BYTES for p in parts)


def test_languages_with_only_long_or_only_equal_texts_are_learned(spark):
    rng = random.Random(8)
    letters = {"long": "aeioklm", "same": "uvwxyz", "usual": "bcdfgh"}  # invented languages

    def text(lang, n):
        return " ".join("".join(rng.choices(letters[lang], k=rng.randint(2, 6))) for _ in range(n))

    same = text("same", 40)
    rows = [(text("long", 15_000), "long") for _ in range(4)] + [(same, "same")] * 2000 + [(text("usual", 40), "usual") for _ in range(1200)]
    model = language.fit(spark.createDataFrame(rows, "text string, lang string"), PIECES)
    assert model.languages == ("long", "same", "usual")
    new = spark.createDataFrame([(text(lang, 30), lang) for lang in letters], "text string, lang string")
    assert {r.lang: r.found for r in new.select("lang", language.predicted(F.col("text"), model).lang.alias("found")).collect()} == {lang: lang for lang in letters}


def test_languages_are_told_apart(spark):
    rng = random.Random(4)
    stems = {"en": ["the", "with", "ing", "sh", "ou"], "de": ["ung", "sch", "der", "ein", "ß"]}
    rows = [(k, " ".join("".join(rng.choices(stems[lang], k=3)) for _ in range(30)), lang) for k in range(200) for lang in stems]
    rows += [(900, None, "en"), (901, "", "de"), (902, "12 !! 34", None), (903, "with" * 20_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(docs.where("doc_id % 4 <> 2"), PIECES)
    found = docs.select("doc_id", "lang", language.predicted(F.col("text"), model).alias("p")).collect()
    assert np.mean([r.p.lang == r.lang for r in found if r.doc_id < 900 and r.doc_id % 4 == 2]) > 0.98
    assert [r.p.lang for r in found if r.doc_id >= 900] == ["und", "und", "und", "en"]
    assert all(0 <= r.p.score <= 1 for r in found)
    none = language.fit(docs.limit(0), PIECES)
    assert {r.p.lang for r in docs.select(language.predicted(F.col("text"), none).alias("p")).collect()} == {"und"}


def test_vector_links_equal_all_pairs(spark):
    rng = np.random.default_rng(6)
    base = rng.standard_normal((300, 16))
    vectors = np.concatenate([base, base[:60] + 0.1 * rng.standard_normal((60, 16)), base[:1] + 0.05 * rng.standard_normal((150, 16)), base[5:7], 3 * base[9:10]])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    first = np.arange(len(near))
    for _ in range(20):
        first = np.minimum(first, np.where(near, first, len(near)).min(axis=1))
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [1.0, None], [float("inf")] * 16]
    rows = [(k, v.tolist(), "x") for k, v in enumerate(vectors)] + [(1000 + k, v, "x") for k, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, node string")
    found = {r.vec_id: r for r in near_vectors(table).collect()}
    assert len(found) == len(rows)
    assert [found[k].n_links for k in range(len(near))] == near.sum(axis=1).tolist()
    assert [found[k].component_id for k in range(len(near))] == first.tolist()
    assert all(found[1000 + k][1:] == (0, 1000 + k, True) for k in range(len(odd)))
    assert near_vectors(table.limit(0)).count() == 0


def test_dense_groups_linked_to_each_other_are_one_component(spark):
    rng = np.random.default_rng(9)
    centres = np.linalg.qr(rng.standard_normal((64, 8)))[0].T
    groups = [c for k in range(0, 8, 2) for c in (centres[k], 0.965 * centres[k] + 0.262 * centres[k + 1])]
    vectors = np.concatenate([c + 0.003 * rng.standard_normal((400, 64)) for c in groups] + [rng.standard_normal((3000, 64))])
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(table).collect()}
    assert [found[k] for k in range(3200)] == [(799, k // 800 * 800) for k in range(3200)]
    assert all(found[k] == (0, k) for k in range(3200, len(vectors)))


def test_no_pair_is_lost_beside_a_large_group(spark):
    rng = np.random.default_rng(3)
    left, aside = rng.standard_normal((2, 6000, 64))
    left /= np.linalg.norm(left, axis=1, keepdims=True)
    aside -= (aside * left).sum(axis=1, keepdims=True) * left
    right = 0.952 * left + np.sqrt(1 - 0.952**2) * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    group = rng.standard_normal(64) + 0.01 * rng.standard_normal((500, 64))
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(np.concatenate([left, right, group]))], "vec_id long, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(table).collect()}
    assert [k for k in range(12_000) if found[k] != (1, k % 6000)] == []
    assert all(found[k] == (499, 12_000) for k in range(12_000, 12_500))


def test_many_files_are_read_by_many_tasks(spark, tmp_path):
    docs = spark.range(400).selectExpr("id as doc_id", "concat('text ', id) as text")
    files = write_documents(docs.repartition(8), str(tmp_path / "frames"), WORDS)
    many = files.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(40)))).drop("copy")
    assert read_documents(many).select(F.spark_partition_id()).distinct().count() >= min(8, many.count())
