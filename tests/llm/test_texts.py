"""Text operators against brute-force versions, on made-up rows with odd cases."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardstar.llm import quality, words
from wardstar.llm.benchmark_leaks import SIMILARITY, Items, benchmark_leaks, without_benchmark_leaks
from wardstar.llm.graph import components
from wardstar.llm.line_chunks import without_repeated_lines
from wardstar.llm.near_text import keep_one_of_each, near_duplicate_classes, signatures
from wardstar.llm.repeated_passages import suffix_order, without_repeated_passages

SCHEMA = "doc_id long, text string, band string, spans string"


def prose(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n)]


def rows(spark, texts):
    """Documents with columns that share names with the operators' own."""
    return spark.createDataFrame([(k, t, "x", "y") for k, t in texts], SCHEMA)


def shingle_similarity(a: str, b: str) -> float:
    def bag(text):
        w = text.split()
        return Counter(tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))) if w else Counter()

    x, y = bag(a), bag(b)
    return sum((x & y).values()) / max(1, sum((x | y).values()))


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(3)
    elements = rng.integers(0, 1 << 63, 200, dtype=np.uint64)
    a, b = rng.integers(1, 30, 200), rng.integers(1, 30, 200)
    found = signatures(np.repeat([0, 1], 200), np.tile(elements, 2), np.concatenate([a, b]), 3, 10_000)
    assert abs((found[0] == found[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.02
    assert not found[2].any()


def test_near_duplicates_equal_components_of_all_pairs(spark):
    texts, rng = [], random.Random(5)
    for k in range(40):
        base = prose(k, 120)
        for _ in range(rng.choice([1, 1, 2, 4])):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 2, 8, 30])):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    near = {(i, j) for i in range(len(texts)) for j in range(i) if shingle_similarity(texts[i], texts[j]) >= 0.8}
    first = list(range(len(texts)))
    for _ in texts:
        for i, j in near:
            first[i] = first[j] = min(first[i], first[j])
    odd = [(900, None), (901, ""), (902, "!!"), (903, "!!"), (None, "one two"), (None, "one two"), (904, "w " * 30_000)]
    docs = rows(spark, [*enumerate(texts), *odd])
    found = near_duplicate_classes(docs).collect()
    assert len(found) == len(texts) + len(odd)
    classes = {r.doc_id: r.class_id for r in found if r.doc_id is not None}
    assert [classes[k] for k in range(len(texts))] == first
    assert all(classes[k] == k for k in range(900, 905))
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter([*set(first), *range(900, 905), None])
    assert near_duplicate_classes(docs.limit(0)).count() == 0


def test_near_duplicates_among_many_edited_copies(spark):
    rng, base = random.Random(8), prose(77, 150)
    drafts = [base]
    for k in range(250):
        copy = list(rng.choice(drafts))
        for n in range(rng.choice([1, 2, 4, 5])):
            copy[rng.randrange(150)] = f"edit{k}x{n}"
        drafts.append(copy)
    texts = [" ".join(d) for d in drafts]
    parts = {k: {k} for k in range(len(texts))}
    for i in range(len(texts)):
        for j in range(i):
            if parts[i] is not parts[j] and shingle_similarity(texts[i], texts[j]) >= 0.8:
                parts[i] |= parts[j]
                for k in parts[j]:
                    parts[k] = parts[i]
    found = {r.doc_id: r.class_id for r in near_duplicate_classes(rows(spark, enumerate(texts))).collect()}
    assert found == {k: min(part) for k, part in parts.items()}
    assert len(set(found.values())) > 10


def test_components_of_chains_and_stars(spark):
    chain = [(k, k + 1) for k in range(20)] + [(100, k) for k in range(101, 130)] + [(7, 7), (300, 300)]
    found = {r.node: r.root for r in components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {k: 0 for k in range(21)} | {k: 100 for k in range(100, 130)}


@pytest.mark.parametrize("text", [b"", b"banana", b"aaaa\0aa", b"\xff\xfe" * 30, bytes(random.Random(1).choices(b"ab", k=300))])
def test_suffix_order(text):
    assert suffix_order(text, 400).tolist() == sorted(range(len(text)), key=lambda k: text[k:])


def test_repeated_passages_equal_brute_force(spark):
    passage, long = " ".join(prose(1, 120)), " ".join(prose(2, 400))
    texts = ["été " + passage + " end", "start " + passage, long + long[:399], long[:500], "x" * 900, None, "", long[:400], "short"]
    data = [(t or "").encode() for t in texts]
    seen = Counter(t[k : k + 400] for t in data for k in range(len(t) - 399))
    found = {r.doc_id: r for r in without_repeated_passages(rows(spark, enumerate(texts))).collect()}
    for k, text in enumerate(data):
        covered = np.zeros(len(text), bool)
        for at in range(len(text) - 399):
            covered[at : at + 400] |= seen[text[at : at + 400]] > 1
        assert (found[k].n_bytes, found[k].n_removed) == (len(text), covered.sum())
        assert bytes(found[k].kept) == bytes(b for b, c in zip(text, covered, strict=True) if not c)
        assert found[k].n_spans == (np.diff(covered.astype(int), prepend=0) == 1).sum()


def test_repeated_lines_keep_their_first_occurrence(spark):
    passage = "\n".join(" ".join(prose(k, 12)) for k in range(12))
    texts = [(1, "first\n" + passage + "\nend one"), (2, "other\nlines\n" + passage + "\nend two"), (3, passage), (4, None), (5, ""), (6, "a\nb"), (7, "a\nb")]
    docs = rows(spark, texts)
    found = {r.doc_id: r for r in without_repeated_lines(docs).collect()}
    assert found[1].text == texts[0][1] and found[1].removed_lines == 0
    assert found[2].text.startswith("other\nlines") and found[2].text.endswith("end two") and found[2].removed_lines >= 6
    assert [found[k].text for k in (4, 5, 6, 7)] == [None, "", "a\nb", "a\nb"]
    left = without_repeated_lines(docs.where("doc_id in (1, 3, 5)").unionByName(rows(spark, [(8, texts[0][1])])), drop_emptied=True)
    assert {1, 5} <= {r.doc_id for r in left.collect()} and 8 not in {r.doc_id for r in left.collect()}


def test_every_long_enough_run_of_repeated_lines_goes(spark):
    rng, texts, expected = random.Random(12), [], {}
    for k in range(60):
        passage = [" ".join(prose(1000 + 20 * k + n, rng.choice([1, 4, 9, 60]))) for n in range(rng.choice([1, 2, 3, 6]))]
        passage += [" ".join(prose(5000 + k, 60)), "é", ""][: rng.choice([1, 3])]
        before, after = ([" ".join(prose(9000 + 4 * k + n, 7))] for n in (0, 1))
        texts += [(k, "\n".join(["start", *passage, "end"])), (100 + k, "\n".join(before + passage + after))]
        expected[k], expected[100 + k] = texts[-2][1], "\n".join(before + after)
    texts.append((300, "\n".join(["the same line"] * 40)))
    expected[300] = "\n".join(["the same line"] * 8)
    assert {r.doc_id: r.text for r in without_repeated_lines(rows(spark, texts)).collect()} == expected


def test_benchmark_leaks_equal_brute_force(spark):
    items = [(k, " ".join(prose(100 + k, 20 + 3 * k))) for k in range(12)] + [(50, None), (51, "too short"), (52, "")]
    texts = []
    for k in range(12):
        leak = items[k][1].split()
        if k % 3 == 1:
            leak[0] = "edge"
        if k % 3 == 2:
            leak[5] = leak[9] = leak[14] = "altered"
        texts.append((k, " ".join(prose(k, 40) + leak + prose(k + 50, 30)).upper()))
    docs = rows(spark, [*texts, (20, None), (21, ""), (22, " ".join(prose(77, 5000)))])

    def best(text: str, item: str) -> float:
        w, n = text.lower().split(), len(item.split())
        return max(shingle_similarity(" ".join(w[k : k + n]), item) for k in range(len(w) - n + 1))

    expected = {(d, i) for d, t in texts for i, item in items[:12] if best(t, item) >= 0.8}
    table = spark.createDataFrame(items, "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in benchmark_leaks(docs, table).collect()} == expected
    assert len(expected) >= 8
    clean = without_benchmark_leaks(docs, table)
    assert {r.doc_id for r in clean.collect()} == {r.doc_id for r in docs.collect()} - {d for d, _ in expected}
    assert benchmark_leaks(docs, table.limit(0)).count() == 0


def test_documents_shorter_than_the_benchmark_item_are_compared_whole(spark):
    items = [prose(300 + k, 30) for k in range(6)]
    texts = [(10 * k + cut, " ".join(item[cut // 2 : len(item) - (cut + 1) // 2])) for k, item in enumerate(items) for cut in range(9)]
    table = spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)], "item_id long, text string")
    docs = rows(spark, [*texts, (900, "one two"), (901, " ".join(prose(5, 28)))])
    found = {(r.doc_id, r.item_id): r.similarity for r in benchmark_leaks(docs, table).collect()}
    assert found == {(10 * k + cut, k): pytest.approx((26 - cut) / 26) for k in range(6) for cut in range(6)}
    assert without_benchmark_leaks(docs, table).count() == 6 * 3 + 2


@pytest.mark.parametrize("seed", [173, 756, 879, 2498])
def test_windows_that_end_in_other_words_are_found(seed):
    text = prose(seed, 24)
    item, window = " ".join(text[:22]), " ".join(text[:20] + text[22:])
    assert shingle_similarity(item, window) >= SIMILARITY
    assert list(Items([(1, item.encode())], SIMILARITY).found([window.encode()])) == [(0, 0)]


def test_word_blocks_keep_every_text():
    texts = [None, b"a b", b"x" * (words.BLOCK_BYTES + 5), b"", b"c"] * 3
    assert [t for _, run in words.blocks(texts) for t in run] == [t or b"" for t in texts]


def test_quality_is_learned_and_defined_everywhere(spark):
    texts = [(k, " ".join(prose(k, 80)) if k % 3 else "BUY!! " * 5 + "!! ".join(prose(k, 60)).upper()) for k in range(240)]
    docs = rows(spark, texts + [(900, None), (901, ""), (902, "é" * 100_000)])
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(120)], "doc_id long, quality int")
    model = quality.fit(docs, labels)
    found = {r.doc_id: r.s for r in docs.select("doc_id", quality.score(F.col("text"), model).alias("s")).collect()}
    assert all(0 <= s <= 1 for s in found.values())
    assert np.mean([(found[k] >= 0.5) == (k % 3 > 0) for k in range(120, 240)]) > 0.95
    none = quality.fit(docs, labels.limit(0))
    assert docs.select(quality.score(F.col("text"), none).alias("s")).distinct().collect()[0].s == 0.5


def test_quality_is_learned_from_long_texts(spark):
    """All labelled texts have over 50,000 characters, and one document is repeated."""
    texts = [(k, " ".join(prose(k, 12_000)) if k % 2 else "!! ".join(prose(k, 12_000)).upper()) for k in range(24)]
    docs = rows(spark, texts + [texts[0]] * 3)
    labels = spark.createDataFrame([(k, k % 2) for k in range(16)] + [(0, 0), (99, 1), (None, 1)], "doc_id long, quality int")
    model = quality.fit(docs, labels)
    found = docs.select("doc_id", quality.score(F.col("text"), model).alias("s")).where("doc_id >= 16").collect()
    assert all((r.s >= 0.5) == (r.doc_id % 2 > 0) for r in found)
