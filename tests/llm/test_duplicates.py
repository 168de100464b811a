"""Near-duplicate vectors and documents against all-pairs comparison of small tables."""

import difflib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakegraph.llm import embedding_duplicates, near_duplicates

VECTOR = "vec_id long, embedding array<double>"


def classes(pairs, ids):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {i: find(i) for i in ids}


@pytest.mark.parametrize("block", [embedding_duplicates.BLOCK, 20_000])
def test_close_vectors_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(embedding_duplicates, "BLOCK", block)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(60, 24))
    x = np.concatenate([centres, centres[rng.integers(0, 60, 2500)] + rng.normal(scale=0.22, size=(2500, 24)), centres[:5] * 3, centres[:5]])
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.95
    np.fill_diagonal(close, False)
    odd = [None, [], [0.0] * 24, [1.0, None], [float("nan")] * 24, [float("inf")] + [1.0] * 23]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(10_000 + k, v) for k, v in enumerate(odd)] + [(None, [1.0] * 24)]
    found = {r.vec_id: r for r in embedding_duplicates.find_close_vectors(spark.createDataFrame(rows, VECTOR)).collect()}
    want = classes(zip(*np.nonzero(close)), range(len(x)))
    assert len(found) == len(rows)
    assert {i: found[i].n_links for i in want} == dict(enumerate(close.sum(axis=1)))
    assert {i: found[i].component_id for i in want} == want
    assert all(found[10_000 + k].n_links == 0 and found[10_000 + k].kept for k in range(len(odd)))


def test_pairs_below_the_threshold_are_never_linked():
    x = np.array([[1.0, 0.0]])
    angle = np.arccos(0.95 - 1e-9)
    assert len(embedding_duplicates.close_pairs(x, np.array([[np.cos(angle), np.sin(angle)]]), 0.95)[0]) == 0
    angle = np.arccos(0.95 + 1e-9)
    assert len(embedding_duplicates.close_pairs(x, np.array([[np.cos(angle), np.sin(angle)]]), 0.95)[0]) == 1


def runs(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))] if words else []


def edited(rng, words, edits):
    out = list(words)
    for at in rng.integers(0, len(out), edits):
        out[at] = f"new{rng.integers(1_000_000)}"
    return " ".join(out)


@pytest.fixture(scope="module")
def copies():
    """Families of texts with few and with many edits, exact copies, and odd rows."""
    rng = np.random.default_rng(8)
    rows = []
    for family in range(12):
        words = [f"w{k}" for k in rng.integers(0, 3000, 300)]
        rows += [edited(rng, words, e) for e in (0, 0, 1, 2, 3, 40, 60)]
    rows += [None, "", "...", "three short words", "Three short, words!", "three short word"]
    return list(enumerate(rows))


def similar_classes(rows):
    lower = [(i, runs((t or "").lower())) for i, t in rows]
    pairs = []
    for i, a in lower:
        for j, b in lower:
            if i < j and a and b:
                shared = sum(m.size for m in difflib.SequenceMatcher(None, a, b, autojunk=False).get_matching_blocks())
                if shared >= 0.8 * (len(a) + len(b) - shared):
                    pairs.append((i, j))
    return classes(pairs, [i for i, _ in rows])


def test_near_duplicates_equal_all_pairs(spark, copies):
    found = {r.doc_id: r for r in near_duplicates.find_near_duplicates(spark.createDataFrame(copies, "doc_id long, text string")).collect()}
    want = similar_classes(copies)
    assert {i: r.component_id for i, r in found.items()} == want
    assert all(r.kept == (i == want[i]) for i, r in found.items())


def test_short_near_duplicates_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    rows = []
    for size in [*range(5, 21), 30, 44, 48, 54, 58, 64]:
        for edit in (lambda w: w[:-1], lambda w: w[1:], lambda w: [*w, "more"], lambda w: [*w[:-1], "other"], lambda w: ["again", *w[:-2]]):
            words = ["the", "same", "five", "first", "words"][: size // 4] + [f"w{k}" for k in rng.integers(0, 100_000, size - min(5, size // 4))]
            rows += [" ".join(words), " ".join(edit(words))]
    rows = list(enumerate(rows))
    want = similar_classes(rows)
    assert sum(i != c for i, c in want.items()) > 60
    found = near_duplicates.find_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == want


def test_pairs_of_a_large_group_stay_in_their_tasks(spark, monkeypatch):
    """A text just too different from many near copies asks their class once, not each of them."""
    rng = np.random.default_rng(5)
    words = [f"w{k}" for k in rng.integers(0, 3000, 200)]
    rows = list(enumerate([edited(rng, words, 1) for _ in range(60)] + [edited(rng, words, 7) for _ in range(4)]))
    asked, real = [], near_duplicates.open_questions
    monkeypatch.setattr(near_duplicates, "open_questions", lambda *a: asked.append(real(*a).checkpoint()) or asked[-1])
    found = near_duplicates.find_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == similar_classes(rows)
    assert len(asked) == 1 and asked[0].count() <= 16


def test_one_document_of_each_class_stays(spark, copies):
    rows = spark.createDataFrame([*copies, copies[0], (None, "no id"), (None, "no id")], "doc_id long, text string").withColumn("size", F.lit(1))
    kept = near_duplicates.drop_near_duplicates(rows)
    assert kept.columns == rows.columns
    found = near_duplicates.find_near_duplicates(rows).filter("kept and doc_id is not null").select("doc_id").distinct()
    ids = sorted(r.doc_id for r in kept.collect() if r.doc_id is not None)
    assert ids == sorted(r.doc_id for r in found.collect())
    assert kept.filter("doc_id is null").count() == 2


@pytest.mark.parametrize("size", [3, 40, 900])
def test_signatures_never_rule_out_similar_texts(size):
    rng = np.random.default_rng(size)
    for _ in range(300):
        a, new = rng.integers(0, 1 << 63, (2, size), dtype=np.uint64)
        a[rng.integers(0, size, size // 10)] = a[0]  # repeated shingles
        b = np.where(np.arange(size) < size // 9, new, a)
        far = np.where(np.arange(size) < size // 2, new, a)
        one, two, three = (np.frombuffer(near_duplicates.signature(x).tobytes(), np.uint8)[None] for x in (a, b, far))
        assert near_duplicates.estimated_similarity(one, two)[0] >= near_duplicates.lowest_estimate(2 * size, 0.8)
        assert size < 100 or near_duplicates.estimated_similarity(one, three)[0] < 0.6


def test_empty_tables(spark):
    assert not near_duplicates.find_near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect()
    assert not embedding_duplicates.find_close_vectors(spark.createDataFrame([], VECTOR)).collect()
