"""Mixing sources to target weights.

Each source's words, in a fixed order of its documents, are packed into blocks of
equal length. A source's target fixes how many slots of the mix its blocks fill.
Slots are dealt to output shards by one pseudorandom permutation over all of
them, which draws each shard's source counts at random (multinomial, given the
totals); a permutation of each source's own blocks decides which of them fill its
slots. Both are arithmetic on indexes, so every document finds its slots by
itself, and the parts of a block meet again by the slot's index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakegraph.llm.matches import once
from lakegraph.session import checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
GROUP_ROWS = 4096
NO_SLOTS = "cast(array() as array<struct<slot:long,place:long,first:long,count:long>>)"
ROUNDS = 24  # of a permutation; each halves what is left of the old order


def permuted(x: Column, n: Column, seed: int) -> Column:
    """Position of x in a pseudorandom order of 0..n-1.

    Every round pairs all positions by a sum drawn for it and swaps each pair or
    not by the hash of its larger one, which permutes any number of positions.
    """

    def swap(at: Column, r: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(F.lit(seed), r), n) - at, n)
        return once(other, lambda o: F.when(F.xxhash64(F.lit(seed), r, F.greatest(at, o)) % 2 == 0, o).otherwise(at))

    rounds = F.array(*map(F.lit, range(ROUNDS)))
    return F.when(n > 0, F.aggregate(rounds, x.cast("long"), swap))


def source_targets(sizes: DataFrame, share: float, most: float) -> DataFrame:
    """Words that each source shall give: (source, source_size, target).

    ``sizes`` has one row a source. Weights repeat in the order of the sources'
    names, null last. Every target is the weight times one common factor, but at
    most ``most`` times the source's size; the factor is raised until all targets
    add up, with sums over the sources as the only values that leave the cluster.
    """
    checkpoint_dir(sizes.sparkSession)
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (place % len(WEIGHTS) + 1).cast("int"))
    table = sizes.withColumn("weight", weight.cast("double")).checkpoint()
    limit, factor = F.col("source_size") * most, 0.0
    total = (table.agg(F.sum("source_size")).first()[0] or 0) * share
    while True:
        full = limit <= F.col("weight") * factor
        r = table.agg(F.sum(F.when(full, limit).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        raised = (total - (r[0] or 0.0)) / r[1] if r[1] else factor
        if raised <= factor * (1 + 1e-12):
            break
        factor = raised
    return table.select("source", "source_size", F.least(limit, F.col("weight") * factor).alias("target"))


def plan_mix(documents: DataFrame, share: float = 1.5, most: float = 2.0, block: int = 64, seed: int = 20_011) -> DataFrame:
    """Which words of every document the mix takes.

    Returns (doc_id, text, size, source_size, target, slots, taken). ``slots`` has
    (slot, place, first, count): ``count`` words from word ``first`` stand at
    ``place`` of that slot. Null or empty texts have no words and give none; equal
    rows give one part each.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    rows = documents.select("doc_id", "text", "source", size.alias("size"), F.xxhash64("doc_id", "text").alias("key"))
    groups = documents.count() // GROUP_ROWS + 1
    rows = rows.withColumn("part", F.pmod("key", F.lit(groups)))
    parts = rows.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    parts = parts.withColumn("before", F.sum("part_size").over(Window.partitionBy("source").orderBy("part")) - F.col("part_size")).checkpoint()
    targets = source_targets(parts.groupBy("source").agg(F.sum("part_size").alias("source_size")), share, most)
    blocks = F.ceil(F.col("source_size") / block)
    draws = F.when(F.col("source_size") > 0, F.round(F.col("target") / F.col("source_size") * blocks)).otherwise(0).cast("long")
    targets = targets.withColumn("blocks", blocks).withColumn("draws", draws)
    targets = targets.withColumn("first_slot", F.sum("draws").over(Window.orderBy(F.col("source").asc_nulls_last())) - F.col("draws")).checkpoint()
    total = targets.agg(F.sum("draws")).first()[0] or 0
    placed = parts.alias("p").join(targets.alias("t"), F.col("p.source").eqNullSafe(F.col("t.source"))).drop(F.col("t.source"))
    order = Window.partitionBy("source", "part").orderBy("key", "doc_id")
    rows = rows.withColumn("within", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
    full = rows.alias("r").join(placed.alias("q"), F.col("r.source").eqNullSafe(F.col("q.source")) & (F.col("r.part") == F.col("q.part")))
    full = full.withColumn("start", F.col("before") + F.col("within"))

    def slots_of(b: Column) -> Column:
        """Slots that block b fills, with the words of this document in it."""
        return once(permuted(b, F.col("blocks"), seed), lambda place: slots_at(b, place))

    def slots_at(b: Column, place: Column) -> Column:
        start, size = F.col("start"), F.col("size")
        first = F.greatest(b * block, start)
        words = F.least((b + 1) * block, start + size) - first
        times = F.floor((F.col("draws") - place - 1) / F.col("blocks")) + 1
        fill = lambda e: F.struct(
            permuted(F.col("first_slot") + place + e * F.col("blocks"), F.lit(total), seed).alias("slot"),
            (first - b * block).alias("place"),
            (first - start).alias("first"),
            words.alias("count"),
        )
        return F.when(times > 0, F.transform(F.sequence(F.lit(0).cast("long"), times - 1), fill)).otherwise(F.expr(NO_SLOTS))

    own = F.sequence(F.floor(F.col("start") / block), F.floor((F.col("start") + F.col("size") - 1) / block))
    slots = F.when(F.col("size") > 0, F.flatten(F.transform(own, slots_of))).otherwise(F.expr(NO_SLOTS))
    taken = F.aggregate("slots", F.lit(0).cast("long"), lambda n, s: n + s["count"])
    return full.withColumn("slots", slots).select("doc_id", "text", "size", "source_size", "target", "slots", taken.alias("taken"))


def mix(documents: DataFrame, shard_slots: int = 4096, **options) -> DataFrame:
    """The mixed corpus: (shard, slot, text), blocks of words in their output order.

    ``options`` are those of :func:`plan_mix`.
    """
    planned = plan_mix(documents, **options).filter("taken > 0")
    words = F.regexp_extract_all("text", F.lit(WORD), F.lit(0))
    cut = lambda w: F.transform("slots", lambda s: F.struct(s["slot"], s["place"], F.array_join(F.slice(w, (s["first"] + 1).cast("int"), s["count"].cast("int")), " ").alias("words")))
    pieces = planned.select(F.inline(once(words, cut)))
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "words"))), lambda p: p["words"]), " ")
    return pieces.groupBy("slot").agg(text.alias("text")).select(F.floor(F.col("slot") / shard_slots).alias("shard"), "slot", "text")


def mixture_digest(documents: DataFrame) -> DataFrame:
    """Words that the mix takes of every document: (doc_id, size, source_size, target, taken)."""
    return plan_mix(documents).select("doc_id", "size", "source_size", "target", "taken")
