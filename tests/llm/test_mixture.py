"""The training mix: targets, limits, and texts that consist of the planned words; and the whole pipeline."""

import re
from collections import Counter

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from lakegraph.llm import mixture

ROW = "doc_id long, text string, source string"


def targets(sizes, share=1.5, most=2.0):
    """Weighted shares of 150% of all words, the excess above twice a source's size handed on by weight."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: (3, 1, 2)[k % 3] for k, s in enumerate(order)}
    full: set = set()
    while True:
        left = share * sum(sizes.values()) - sum(most * sizes[s] for s in full)
        free = sum(weight[s] for s in order if s not in full)
        found = {s: most * sizes[s] if s in full else left * weight[s] / free for s in order}
        over = {s for s in order if s not in full and found[s] > most * sizes[s]}
        if not over:
            return found
        full |= over


@pytest.fixture(scope="module")
def rows(spark, data_dir):
    stored = [(r.doc_id, r.text, r.source) for r in spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").collect()]
    return stored + [(-1, None, "empty"), (-2, "", None), (-3, "one two", None), (-3, "one two", None), (None, "three", "a"), (-4, "x " * 50_000, "a")]


def test_every_source_comes_near_its_target(spark, rows):
    found = mixture.mixture_digest(spark.createDataFrame(rows, ROW)).collect()
    words = lambda t: len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    sizes, source = Counter(), {}
    for i, text, s in rows:
        sizes[s] += words(text)
        source[i] = s
    want, taken = targets(sizes), Counter()
    assert sorted((str(r.doc_id), r.size) for r in found) == sorted((str(i), words(t)) for i, t, _ in rows)
    for r in found:
        assert r.source_size == sizes[source[r.doc_id]] and r.target == pytest.approx(want[source[r.doc_id]])
        assert 0 <= r.taken <= 2 * r.size
        taken[source[r.doc_id]] += r.taken
    for s, size in sizes.items():
        assert taken[s] == pytest.approx(want[s], rel=0.02, abs=130)
    again = mixture.mixture_digest(spark.createDataFrame(rows[::-1], ROW).repartition(5))
    assert sorted(map(str, again.collect())) == sorted(map(str, found))


def test_the_mix_consists_of_the_planned_words(spark, rows):
    frame = spark.createDataFrame(rows, ROW)
    mixed = mixture.mix(frame).collect()
    assert len({r.slot for r in mixed}) == len(mixed) and all(len(r.text.split(" ")) <= 64 for r in mixed)
    taken = mixture.mixture_digest(frame).agg(F.sum("taken")).first()[0]
    assert sum(len(re.findall(r"[^\x20\x09-\x0D]+", r.text)) for r in mixed) == taken


@pytest.mark.parametrize("slots", [1, 2, 7, 100_000, 500_019])
def test_shards_draw_their_sources_at_random(spark, slots):
    size, share = 4096, 0.3
    dealt = spark.range(slots).select("id", mixture.permuted(F.col("id"), F.lit(slots).cast("long"), 20_011).alias("slot"))
    first = F.sum((F.col("id") < share * slots).cast("long"))
    shards = dealt.groupBy(F.floor(F.col("slot") / size).alias("shard")).agg(F.countDistinct("slot").alias("slots"), first.alias("first")).collect()
    assert sum(r.slots for r in shards) == slots and max(r.shard for r in shards) == (slots - 1) // size
    full = [(r["first"] - share * size) ** 2 / (size * share * (1 - share)) for r in shards if r.slots == size]
    assert not full or 0.3 < sum(full) / len(full) < 2  # 1 is expected of random draws


def test_no_documents_no_mix(spark):
    assert not mixture.mixture_digest(spark.createDataFrame([], ROW)).collect()
    assert {r.taken for r in mixture.mixture_digest(spark.createDataFrame([(1, None, None)], ROW)).collect()} == {0}


def test_pipeline_stages_keep_the_columns_and_clean_documents(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    before = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, before, root).checkpoint()
        assert after.columns == docs.columns and after.schema.simpleString() == docs.schema.simpleString()
        assert 0.5 * before.count() < after.count() <= before.count()
        before = after
    assert corpus_pipeline.STAGES[-1][1](spark, before, root).count() > 0


def test_decontamination_sends_each_text_once(spark, data_dir, monkeypatch):
    seen, real = [], corpus_pipeline.contamination.find_contamination
    monkeypatch.setattr(corpus_pipeline.contamination, "find_contamination", lambda rows, *a, **k: seen.append(rows.schema) or real(rows, *a, **k))
    docs = spark.createDataFrame([("a b", 1, "x"), (None, 2, None)], "text string, doc_id long, source string")
    kept = corpus_pipeline.drop_contaminated(spark, docs, f"{data_dir}/sf0.001")
    assert kept.columns == docs.columns and sorted(kept.collect(), key=lambda r: r.doc_id) == docs.collect()
    assert seen[0]["doc_id"].dataType.names == ["doc_id", "source"]


def test_pipeline_takes_odd_rows(spark, data_dir):
    assert corpus_pipeline.run(spark, f"{data_dir}/odd").count() > 0


def test_all_stages_take_columns_of_any_name(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    rows = [(1, "a plain text about nothing much at all", "en", "own", 1, 2, 3), (2, None, "en", None, 1, 2, 3), (3, "", None, "own", 1, 2, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, secrets int, `count` int, `my col` int")
    docs = docs.withColumn("n_chars", F.char_length("text").cast("long"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, root)
        assert kept.columns == docs.columns
        assert (1, 2, 3) in {(r["secrets"], r["count"], r["my col"]) for r in kept.collect()}
        assert stage(spark, docs.limit(0), root).collect() == []
        docs = kept
    assert corpus_pipeline.STAGES[-1][1](spark, docs, root).count() > 0
