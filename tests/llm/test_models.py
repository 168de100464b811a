"""Trained operators: held-out accuracy, and probabilities that sum to one."""

import itertools
import math
import re
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakegraph.llm import backoff_model, jobs, languages, toxicity

DOCUMENT = "doc_id long, text string"


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.01"


def test_languages_of_held_out_documents(spark, root):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang").collect()}
    found = [r for r in jobs.document_languages(spark, root).collect() if r.held_out and r.lang_pred != "und" and truth[r.doc_id]]
    assert len(found) > 100
    assert np.mean([r.lang_pred == truth[r.doc_id] for r in found]) > 0.95


def test_languages_of_odd_rows(spark):
    learn = spark.createDataFrame([("the cat and the dog " * 9, "en"), ("der Hund und die Katze " * 9, "de"), (None, "en"), ("x", None)], "text string, lang string")
    rows = spark.createDataFrame([(1, None), (2, ""), (3, "123 -- !"), (4, "the dog " * 50), (None, "und die " * 50)], DOCUMENT).withColumn("score", F.lit("own"))
    found = {r.doc_id: r.lang_pred for r in languages.predict_languages(rows, learn).collect()}
    assert found == {1: "und", 2: "und", 3: "und", 4: "en", None: "de"}
    assert {r.lang_pred for r in languages.predict_languages(rows, learn.limit(0)).collect()} == {"und"}


def test_gradients_of_the_network_are_those_of_its_loss():
    network = languages.Network(["a", "b", "c"], hidden=3)
    for reader in (network.forward, network.backward):
        reader.inputs, reader.gates, reader.candidate = (x.astype(np.float64) for x in (reader.inputs, reader.gates, reader.candidate))
    network.out, network.bias = network.out.astype(np.float64), network.bias.astype(np.float64)
    codes, labels = np.random.default_rng(0).integers(97, 101, (5, 4)), np.array([0, 1, 2, 1])
    codes[4, 2] = languages.PAD

    def loss():
        ahead, back = network.forward.run(codes)[0], network.backward.run(codes[::-1])[0][::-1]
        x = languages.log_softmax(np.concatenate([ahead, back], axis=2) @ network.out + network.bias)
        there = codes != languages.PAD
        return -(x[:, np.arange(4), labels] * there).sum() / there.sum()

    for values, slopes in zip(network.parameters(), network.gradients(codes, labels)):
        spot = np.unravel_index(np.abs(slopes).argmax(), slopes.shape)
        held, step = values[spot], 1e-3
        values[spot] = held + step
        up = loss()
        values[spot] = held - step
        down = loss()
        values[spot] = held
        assert (up - down) / 2 / step == pytest.approx(slopes[spot], rel=0.02, abs=1e-5)


def test_toxicity_of_held_out_documents(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    truth = {r.doc_id: r.toxic for r in spark.read.parquet(f"{root}/labels.parquet").collect()}
    found = [r for r in jobs.document_toxicity(spark, root).collect() if r.held_out and truth.get(r.doc_id) is not None]
    bad, good = ([r.score for r in found if truth[r.doc_id] == y] for y in (1, 0))
    assert bad and good
    assert np.mean([(b > g) + (b == g) / 2 for b in bad for g in good]) > 0.9
    assert all(r.predicted == (r.score >= 0.7) and 0 <= r.score <= 1 for r in found)


def test_marginals_equal_a_sum_over_all_labellings():
    chain = toxicity.Chain(np.zeros(0, dtype=np.uint64), np.zeros(0), 0.0, np.array([[0.3, -0.7], [0.1, 0.9]]))
    odds = np.random.default_rng(1).normal(size=(3, 5))
    there = np.arange(5) < np.array([[5], [3], [1]])
    chance, pairs, size = chain.marginals(odds, there)
    want_pairs = np.zeros((2, 2))
    for row, length in enumerate(there.sum(axis=1)):
        weights = {}
        for y in itertools.product((0, 1), repeat=int(length)):
            weights[y] = math.exp(sum(odds[row, t] * y[t] for t in range(length)) + sum(chain.transitions[a, b] for a, b in zip(y, y[1:])))
        total = sum(weights.values())
        assert size[row] == pytest.approx(math.log(total))
        assert chance[row, :length] == pytest.approx([sum(w for y, w in weights.items() if y[t]) / total for t in range(length)])
        for y, w in weights.items():
            for a, b in zip(y, y[1:]):
                want_pairs[a, b] += w / total
    assert pairs == pytest.approx(want_pairs)


def test_toxicity_of_odd_rows(spark):
    texts = [(i, f"word{i % 7} vilest nonsense here" if i % 2 else f"word{i % 7} pleasant talk here") for i in range(60)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)] + [(None, 1), (61, None)], "doc_id long, toxic int")
    rows = spark.createDataFrame(texts + [(100, None), (101, ""), (102, "Grüße, VILEST 🙂 nonsense"), (None, "pleasant")], DOCUMENT)
    found = {r.doc_id: r for r in toxicity.score_toxicity(rows, labels).collect()}
    assert found[100].score == found[101].score == 0 and found[None].predicted == 0 and found[102].predicted == 1
    assert "VILEST" in ["Grüße, VILEST 🙂 nonsense"[s.start : s.end] for s in found[102].spans]
    assert all(r.score < 0.1 for r in toxicity.score_toxicity(rows, labels.limit(0)).collect())
    assert toxicity.score_toxicity(rows.limit(0), labels).collect() == []


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


def test_single_word_scores_equal_a_plain_count(spark, data_dir):
    stored = [(r.doc_id, r.text) for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()]
    rows = spark.createDataFrame(stored + [(-1, None), (-2, ""), (-3, "A a\x0bB b\xa0b")], DOCUMENT).withColumn("held_out", F.col("doc_id") % 10 == 0)
    texts = {r.doc_id: (r.held_out, tokens(r.text)) for r in rows.collect()}
    count = Counter(t for held, words in texts.values() if not held for t in words)
    total, kinds = sum(count.values()), len(count)
    found = backoff_model.score_documents(rows).collect()
    assert {r.doc_id for r in found} == set(texts)
    for r in found:
        words = texts[r.doc_id][1]
        base = sum(math.log10((count[t] + 0.1) / (total + 0.1 * (kinds + 1))) for t in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(t in count for t in words), total)
        assert r.base_score == pytest.approx(base, rel=1e-9)
    held = [r for r in found if texts[r.doc_id][0]]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_back_off_weights_normalise_every_context():
    rng = np.random.default_rng(3)
    words, contexts = rng.zipf(1.4, 40_000) % 900, rng.integers(0, 6, 40_000)
    single = np.bincount(words, minlength=900)
    kinds, pair = np.unique(words * 6 + contexts, return_counts=True)
    word, context = kinds // 6, kinds % 6
    w = backoff_model.Weights(backoff_model.type_sums(6, single[single > 0], context, pair, single[word]), np.bincount(contexts, minlength=6))
    cut = lambda n, d: np.where(n <= backoff_model.SMALL, n * np.append(0, d)[np.minimum(n, backoff_model.SMALL)], n - backoff_model.KEPT)
    alone = np.where(single > 0, cut(single, w.single), 0) / w.total
    assert alone.sum() + w.unknown == pytest.approx(1)
    for c in range(6):
        own = context == c
        rest = np.ones(900, dtype=bool)
        rest[word[own]] = False
        total = (cut(pair[own], w.pair) / np.sum(contexts == c)).sum() + w.back_off[c] * (alone[rest].sum() + w.unknown)
        assert total == pytest.approx(1)


def plain_katz(texts):
    """log10 probability of each text, every word after the very word before it."""
    before = lambda words: zip([None, *words], words)
    single = Counter(t for held, words in texts.values() if not held for t in words)
    pairs = Counter(p for held, words in texts.values() if not held for p in before(words))
    after = {}
    for (a, b), n in pairs.items():
        after.setdefault(a, {})[b] = n
    small, total = backoff_model.SMALL, sum(single.values())
    of = lambda counts: np.array([sum(n == r for n in counts.values()) for r in range(1, small + 1)] + [sum(n > small for n in counts.values())])
    cut = lambda n, d: n * d[n - 1] if n <= small else n - backoff_model.KEPT
    one, two = backoff_model.discounts(of(single)), backoff_model.discounts(of(pairs))
    alone = {t: cut(n, one) / total for t, n in single.items()}
    unknown = 1 - sum(alone.values())
    share = lambda a: (1 - sum(cut(n, two) for n in after[a].values()) / single[a]) / (1 - sum(alone[b] for b in after[a]))
    weight = {a: share(a) for a in after}
    chance = lambda a, b: cut(pairs[a, b], two) / single[a] if (a, b) in pairs else weight.get(a, 1) * alone.get(b, unknown)
    return {i: sum(math.log10(chance(a, b)) for a, b in before(words)) for i, (_, words) in texts.items()}


@pytest.mark.parametrize("part_words", [backoff_model.PART_WORDS, 9000])
def test_scores_equal_a_plain_model_of_word_pairs(spark, data_dir, monkeypatch, part_words):
    monkeypatch.setattr(backoff_model, "PART_WORDS", part_words)
    rows = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text", (F.col("doc_id") % 10 == 0).alias("held_out"))
    want = plain_katz({r.doc_id: (r.held_out, tokens(r.text)) for r in rows.collect()})
    found = {r.doc_id: r.score for r in backoff_model.score_documents(rows).collect()}
    assert found == pytest.approx(want, rel=1e-9)


def test_stored_sums_grow_with_the_words_not_with_the_partitions(spark, monkeypatch):
    rows = spark.range(1000).select(F.col("id").alias("doc_id"), F.concat_ws(" ", F.lit("w"), "id", F.col("id") * 7).alias("text"), (F.col("id") % 10 == 0).alias("held_out"))
    stored = lambda: sum(p.stat().st_size for p in Path(urlparse(spark.sparkContext.getCheckpointDir()).path).rglob("part-*"))
    scores, sizes = [], []
    for words in (backoff_model.PART_WORDS, 20):
        monkeypatch.setattr(backoff_model, "PART_WORDS", words)
        before = stored()
        scores.append([r.score for r in backoff_model.score_documents(rows).orderBy("doc_id").collect()])
        sizes.append(stored() - before)
    assert scores[0] == pytest.approx(scores[1], rel=1e-9)
    assert sizes[1] < 300_000  # sums for every text in each of the 201 partitions take more
