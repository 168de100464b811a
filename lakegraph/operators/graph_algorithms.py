"""Iterative graph algorithms over an edge DataFrame (src, dst).

All are frontier loops of joins and aggregates: each round joins only the
newly reached rows with the edges, removes what is already known with an
anti-join, and stops when the frontier is empty, so cycles terminate. Every
round is cut with a reliable ``checkpoint()`` into the shared checkpoint
folder (``spark.checkpoint.dir``): the plan stays small and a lost executor
recomputes one round, not the whole history. The driver only sees one
number per round (is the frontier empty?); no rows pass through it.

Edges are deduplicated up front. Joins are equi-joins on node ids, which
adaptive execution plans as broadcast joins while a side is small and as
sort-merge joins (with skew splitting) once it is not.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegraph.session import checkpoint_dir


PARTITION_EDGES = 250_000  # edges that one task of the component search writes, about
PARTS = 10  # rounds whose nodes are stored apart before they are put together
SENT_NODES = 100_000  # nodes of a frontier that are sent to all edges, at most


def _cut(df: DataFrame) -> DataFrame:
    """Materialize into the shared checkpoint folder and truncate the plan."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _edges(edges: DataFrame) -> DataFrame:
    return edges.select("src", "dst").filter(F.col("src").isNotNull() & F.col("dst").isNotNull()).distinct()


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _nodes_of(e: DataFrame) -> DataFrame:
    return e.select(F.col("src").alias("node")).unionByName(e.select(F.col("dst").alias("node"))).distinct()


def dense_index(nodes: DataFrame, col: str = "node", ordered: bool = True) -> DataFrame:
    """(node, idx): contiguous integer ids; with ``ordered`` the ids follow the byte order of the names.

    A range-partitioned sort (when ordered) numbers nodes by partition and
    position; partition offsets come from one count per partition, so no row
    passes through the driver. The numbering is checkpointed so it stays fixed.
    """
    n = nodes.select(F.col(col).alias("node")).distinct()
    if ordered:
        n = n.orderBy("node")
    numbered = _cut(n.select("node", F.spark_partition_id().alias("pid"), F.monotonically_increasing_id().alias("mid")))
    counts = sorted((r["pid"], r["n"]) for r in numbered.groupBy("pid").agg(F.count("*").alias("n")).collect())
    offsets, total = [], 0
    for pid, k in counts:
        offsets += [F.lit(pid), F.lit(total)]
        total += k
    offset = F.create_map(*offsets)[F.col("pid")] if offsets else F.lit(0)
    pos = F.col("mid").bitwiseAND(F.lit((1 << 33) - 1))
    return _cut(numbered.select("node", (offset + pos).cast("long").alias("idx")))


def encode_edges(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Edges over order-preserving integer ids, and the id table to decode them.

    Long ids instead of long IRI strings cut the bytes every iterative round
    shuffles and hashes by an order of magnitude.
    """
    e = _edges(edges)
    ids = dense_index(_nodes_of(e))
    src = ids.select(F.col("node").alias("src"), F.col("idx").alias("s"))
    dst = ids.select(F.col("node").alias("dst"), F.col("idx").alias("d"))
    coded = e.join(src, "src").join(dst, "dst").select(F.col("s").alias("src"), F.col("d").alias("dst"))
    return _cut(coded), ids


def decode(df: DataFrame, ids: DataFrame, *cols: str) -> DataFrame:
    """Replace integer id columns by node names."""
    for c in cols:
        df = df.join(ids.select(F.col("idx").alias(c), F.col("node").alias(f"__{c}")), c).drop(c).withColumnRenamed(
            f"__{c}", c
        )
    return df


def _sent(frontier: DataFrame) -> tuple[DataFrame, int]:
    """A stored frontier and its size; one of up to SENT_NODES nodes goes to all edges, so that these stay where they are."""
    size = frontier.count()
    return (F.broadcast(frontier) if size <= SENT_NODES else frontier), size


def reach(
    edges: DataFrame,
    seeds: DataFrame,
    direction: str = "forward",
    max_hops: int | None = None,
) -> DataFrame:
    """Nodes reachable from seeds (column ``node``) with the least hop count; seeds at 0.

    direction 'forward' follows src -> dst, 'backward' follows dst -> src. The edges are
    read in every round, so pass them stored. A frontier of up to SENT_NODES nodes is sent
    to them; only larger ones, of which there can be few, make the edges move.
    """
    if direction not in ("forward", "backward"):
        raise ValueError("direction must be 'forward' or 'backward'")
    source, target = ("src", "dst") if direction == "forward" else ("dst", "src")
    e = edges.select(F.col(source).alias("node"), F.col(target).alias("next"))
    frontier = _cut(seeds.select("node").distinct().withColumn("hops", F.lit(0)))
    visited, hop = [frontier], 0
    while max_hops is None or hop < max_hops:
        sent, size = _sent(frontier.select("node"))
        if not size:
            break
        hop += 1
        if len(visited) == PARTS:
            visited = [_cut(_union(visited))]
        met = e.join(sent, "node").select(F.col("next").alias("node"))
        new = met.filter("node is not null").distinct().join(_union(visited), "node", "left_anti")
        frontier = _cut(new.select("node", F.lit(hop).alias("hops")))
        visited.append(frontier)
    return _union(visited).select("node", F.col("hops").cast("int").alias("hops"))


def earliest_reach(transfers: DataFrame, seeds: DataFrame) -> DataFrame:
    """Earliest time at which something that only moves forward in time is at each node.

    ``transfers`` (src, dst, at) pass it on at one moment, if it has reached ``src`` by
    then; ``seeds`` (node, since) have it from the start. Returns (node, since) of every
    node it reaches. Each round moves only from nodes whose time has just improved, so
    cycles end.
    """
    moves = _cut(transfers.select("src", "dst", "at").filter(F.col("src") != F.col("dst")).distinct())
    known = _cut(seeds.groupBy("node").agg(F.min("since").alias("since")))
    changed = known
    while True:
        found = changed.join(moves, (F.col("node") == F.col("src")) & (F.col("at") >= F.col("since")))
        found = found.groupBy("dst").agg(F.min("at").alias("since")).select(F.col("dst").alias("node"), "since")
        before = known.select("node", F.col("since").alias("before"))
        earlier = F.col("before").isNull() | (F.col("since") < F.col("before"))
        changed = _cut(found.join(before, "node", "left").filter(earlier).select("node", "since"))
        if changed.isEmpty():
            return known
        known = _cut(known.unionByName(changed).groupBy("node").agg(F.min("since").alias("since")))


def transitive_closure(edges: DataFrame, max_hops: int | None = None) -> DataFrame:
    """All (src, dst) pairs joined by a path of one or more edges, with the least hop count."""
    e, ids = encode_edges(edges)
    return decode(_closure_by_joins(e, max_hops), ids, "src", "dst").select("src", "dst", "hops")


def _closure_by_joins(e: DataFrame, max_hops: int | None) -> DataFrame:
    """Semi-naive evaluation: only pairs first found in the last round are
    extended, and a pair is kept the first (shortest) time it is found."""
    first = _cut(e.withColumn("hops", F.lit(1)))
    # Each round's new pairs are kept as their own checkpointed part, so no
    # round rewrites the pairs found before it.
    parts = [first]
    frontier = first
    hop = 1
    while max_hops is None or hop < max_hops:
        hop += 1
        known = _union(parts).select("src", "dst")
        ext = (
            frontier.select("src", F.col("dst").alias("mid"))
            .join(e.select(F.col("src").alias("mid"), "dst"), "mid")
            .select("src", "dst")
            .distinct()
            .join(known, ["src", "dst"], "left_anti")
            .withColumn("hops", F.lit(hop))
        )
        ext = _cut(ext)
        if ext.isEmpty():
            break
        parts.append(ext)
        frontier = ext
    return _union(parts).select("src", "dst", F.col("hops").cast("int").alias("hops"))


def reach_sets(edges: DataFrame) -> DataFrame:
    """The same pairs as :func:`transitive_closure`, for graphs in which many nodes reach many others.

    What a node reaches is kept as bitmaps over blocks of 32,768 nodes, so a round
    moves one row per edge and block, not one per pair. Only sets that grew in the
    last round are handed on, and a pair's hops are the round in which its bit
    first appeared.
    """
    e, ids = encode_edges(edges)
    bits = e.select("src", F.bitmap_bucket_number(F.col("dst") + 1).alias("block"), F.bitmap_bit_position(F.col("dst") + 1).alias("bit"))
    known = _cut(bits.groupBy("src", "block").agg(F.bitmap_construct_agg("bit").alias("bits")))
    grown, rounds = known, [known.withColumn("hops", F.lit(1))]
    while True:
        handed = grown.withColumnRenamed("src", "dst").join(e, "dst").select("src", "block", "bits", F.lit(0).cast("long").alias("had"))
        both = known.withColumn("had", F.bitmap_count("bits")).unionByName(handed).groupBy("src", "block")
        sets = _cut(both.agg(F.bitmap_or_agg("bits").alias("bits"), F.max("had").alias("had")))
        known, grown = sets.drop("had"), sets.filter(F.bitmap_count("bits") > F.col("had")).drop("had")
        if grown.isEmpty():
            break
        rounds.append(grown.withColumn("hops", F.lit(len(rounds) + 1)))
    sets = _union(rounds).repartition("src", "block").sortWithinPartitions("src", "block", "hops")
    return decode(sets.mapInArrow(_new_bits, "src long, dst long, hops int"), ids, "src", "dst").select("src", "dst", "hops")


BLOCK_BITS = 32_768
PAIRS = 1 << 20  # pairs in one batch, at most


def _new_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(src, dst, hops) of the bits that each set has and the one before it lacks."""
    key, before = None, np.zeros(BLOCK_BITS // 8, dtype=np.uint8)
    for batch in batches:
        for start in range(0, len(batch), PAIRS // BLOCK_BITS):
            found = []
            for row in batch.slice(start, PAIRS // BLOCK_BITS).to_pylist():
                if key != (row["src"], row["block"]):
                    key, before = (row["src"], row["block"]), np.zeros(BLOCK_BITS // 8, dtype=np.uint8)
                now = np.frombuffer(row["bits"], dtype=np.uint8)
                dst = np.flatnonzero(np.unpackbits(now & ~before, bitorder="little")) + (row["block"] - 1) * BLOCK_BITS
                found.append((np.full(len(dst), row["src"]), dst, np.full(len(dst), row["hops"], dtype=np.int32)))
                before = now
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names=["src", "dst", "hops"])


def star_components(edges: DataFrame) -> DataFrame:
    """Connected components over integer ids: (node, component), component = smallest member.

    Alternates two steps on undirected edges. Large star: every node links its
    larger neighbours to the smallest node it knows. Small star: it links its
    smaller neighbours and itself to the smallest of them. Paths shrink by about
    half each time, so a chain takes a number of rounds that grows with the
    logarithm of its length; the edges never become more than they were. Loops
    keep a node that has no other edge.
    """
    src, dst = F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
    e = edges.select("src", "dst").filter("src is not null and dst is not null").select(src, dst).distinct()
    nodes = _cut(_nodes_of(e))
    e = _cut(e.filter("src > dst"))
    # Few edges stay in few partitions, or each round would deal out many tiny files.
    mark = lambda d: tuple(d.agg(F.count("*"), F.bit_xor(F.xxhash64("src", "dst"))).first())
    before = mark(e)
    while before[0]:
        both = e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        least = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("low"))
        large = both.filter("dst > src").join(least, "src").select(F.col("dst").alias("src"), F.col("low").alias("dst")).distinct()
        lower = large.groupBy("src").agg(F.min("dst").alias("low"))
        small = large.join(lower, "src").filter("dst > low").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
        fresh = small.unionByName(lower.withColumnRenamed("low", "dst")).distinct()
        e = _cut(fresh.coalesce(before[0] // PARTITION_EDGES + 1))
        after = mark(e)
        if after == before:
            break
        before = after
    roots = e.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    return nodes.join(roots, "node", "left").select("node", F.coalesce("component", "node").alias("component"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Weakly connected components: (node, component) with component = smallest node id."""
    e, ids = encode_edges(edges)
    return decode(star_components(e), ids, "node", "component").select("node", "component")


def _trim(e: DataFrame) -> DataFrame:
    """Drop edges touching nodes without an incoming or an outgoing edge, until none is left."""
    n = e.count()
    while n:
        srcs = e.select(F.col("src").alias("node")).distinct()
        dsts = e.select(F.col("dst").alias("node")).distinct()
        keep = srcs.join(dsts, "node")
        t = (
            e.join(keep.withColumnRenamed("node", "src"), "src", "left_semi")
            .join(keep.withColumnRenamed("node", "dst"), "dst", "left_semi")
            .select("src", "dst")
        )
        t = _cut(t)
        m = t.count()
        if m == n:
            return t
        e, n = t, m
    return e


def _min_colors(e: DataFrame) -> DataFrame:
    """color(v) = smallest node that reaches v (v itself included), by forward propagation."""
    colors = _cut(_nodes_of(e).withColumn("color", F.col("node")))
    changed = colors
    while True:
        msgs = (
            changed.join(e, changed["node"] == e["src"])
            .groupBy(F.col("dst").alias("node"))
            .agg(F.min("color").alias("cand"))
        )
        upd = _cut(
            colors.join(msgs, "node").filter(F.col("cand") < F.col("color")).select("node", F.col("cand").alias("color"))
        )
        if upd.isEmpty():
            return colors
        colors = _cut(
            colors.join(upd.withColumnRenamed("color", "new"), "node", "left").select(
                "node", F.coalesce("new", "color").alias("color")
            )
        )
        changed = upd


def strongly_connected(edges: DataFrame) -> DataFrame:
    """Nodes on a directed cycle with their strongly connected group: (node, scc, size).

    Forward-backward decomposition without the quadratic closure: trim nodes
    that cannot lie on a cycle; colour every node with the smallest node that
    reaches it; each colour's root (the node equal to its colour) collects
    its group by a backward search restricted to edges inside the colour. The
    root is the group's smallest member, so it names the group. Found groups
    are removed and the rest is decomposed again. A self-loop makes a node a
    group of its own when it belongs to no larger one.
    """
    e0, ids = encode_edges(edges)
    loops = _cut(e0.filter(F.col("src") == F.col("dst")).select(F.col("src").alias("node")).distinct())
    e = _trim(e0.filter(F.col("src") != F.col("dst")))
    found_parts: list[DataFrame] = []
    while not e.isEmpty():
        colors = _min_colors(e)
        ce = _cut(
            e.join(colors.select(F.col("node").alias("src"), F.col("color").alias("cs")), "src")
            .join(colors.select(F.col("node").alias("dst"), F.col("color").alias("cd")), "dst")
            .filter(F.col("cs") == F.col("cd"))
            .select("src", "dst", F.col("cs").alias("scc"))
        )
        found = _cut(colors.filter(F.col("node") == F.col("color")).select("node", F.col("color").alias("scc")))
        frontier = found
        while True:
            nxt = (
                frontier.select(F.col("node").alias("dst"), "scc")
                .join(ce, ["dst", "scc"])
                .select(F.col("src").alias("node"), "scc")
                .distinct()
                .join(found.select("node"), "node", "left_anti")
            )
            nxt = _cut(nxt)
            if nxt.isEmpty():
                break
            found = _cut(found.unionByName(nxt))
            frontier = nxt
        found_parts.append(found)
        gone = found.select("node")
        e = _trim(
            e.join(gone.withColumnRenamed("node", "src"), "src", "left_anti")
            .join(gone.withColumnRenamed("node", "dst"), "dst", "left_anti")
        )
    if found_parts:
        groups = found_parts[0]
        for f in found_parts[1:]:
            groups = groups.unionByName(f)
    else:
        groups = loops.limit(0).withColumn("scc", F.col("node"))
    sized = groups.join(groups.groupBy("scc").agg(F.count("*").alias("size")), "scc")
    big = sized.filter(F.col("size") >= 2).select("node", "scc", "size")
    lone_loops = loops.join(big.select("node"), "node", "left_anti").select(
        "node", F.col("node").alias("scc"), F.lit(1).cast("bigint").alias("size")
    )
    return decode(big.unionByName(lone_loops), ids, "node", "scc").select("node", "scc", "size")


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-10,
    checkpoint_every: int = 10,
) -> DataFrame:
    """PageRank of every node (column ``rank``); dangling mass is spread uniformly.

    Nodes are all names in the edges; self-loops are dropped and edges counted
    once. rank(v) = (1-d)/N + d * (sum over u->v of rank(u)/outdeg(u) + D/N),
    D the total rank of nodes without out-edges. Iterates until the L1 change
    is below ``tol``; each round is one join, one aggregate and one action
    returning two numbers (the change and the next dangling mass).
    """
    coded, ids = encode_edges(edges)
    nodes = ids.select(F.col("idx").alias("node"))
    n = nodes.count()
    if n == 0:
        return ids.select("node").withColumn("rank", F.lit(0.0))
    e = coded.filter(F.col("src") != F.col("dst"))
    outdeg = e.groupBy("src").agg(F.count("*").alias("deg"))
    flags = nodes.join(outdeg.select(F.col("src").alias("node"), F.lit(True).alias("has_out")), "node", "left").select(
        "node", F.coalesce("has_out", F.lit(False)).alias("has_out")
    )
    # One message table: an edge row per u->v carrying 1/outdeg(u), plus a self
    # row per node carrying its flag, so each round reads the ranks only once
    # and the plan grows by one join per round.
    msgs = _cut(
        e.join(outdeg, "src")
        .select("src", "dst", (1.0 / F.col("deg")).alias("w"), F.lit(False).alias("self"), F.lit(False).alias("has_out"))
        .unionByName(
            flags.select(
                F.col("node").alias("src"), F.col("node").alias("dst"), F.lit(0.0).alias("w"),
                F.lit(True).alias("self"), "has_out",
            )
        )
    )
    ranks = _cut(flags.withColumn("rank", F.lit(1.0 / n)))
    dangling = ranks.filter(~F.col("has_out")).agg(F.sum("rank")).first()[0] or 0.0
    ranks = ranks.select("node", "rank")
    cached = None
    for i in count():  # the change shrinks by the damping factor each round
        base = (1.0 - damping) / n + damping * dangling / n
        agg = (
            ranks.join(msgs, ranks["node"] == msgs["src"])
            .groupBy(F.col("dst").alias("node"))
            .agg(
                F.sum(F.when(~F.col("self"), F.col("rank") * F.col("w"))).alias("c"),
                F.max(F.when(F.col("self"), F.col("rank"))).alias("old"),
                F.max(F.when(F.col("self"), F.col("has_out"))).alias("has_out"),
            )
        )
        new = agg.select(
            "node", "has_out", "old", (F.lit(base) + F.lit(damping) * F.coalesce("c", F.lit(0.0))).alias("rank")
        )
        # Cut the lineage into the checkpoint folder every few rounds; in
        # between, keep the round cached so the next one reads it from memory.
        if (i + 1) % checkpoint_every == 0:
            new = _cut(new)
        else:
            new = new.persist()
        stats = new.agg(
            F.sum(F.abs(F.col("rank") - F.col("old"))).alias("delta"),
            F.sum(F.when(~F.col("has_out"), F.col("rank")).otherwise(0.0)).alias("dangling"),
        ).first()
        if cached is not None:
            cached.unpersist()
        cached = new if new.is_cached else None
        ranks = new.select("node", "rank")
        dangling = stats["dangling"] or 0.0
        if stats["delta"] is not None and stats["delta"] < tol:
            break
    return decode(ranks.select("node", "rank"), ids, "node").select("node", "rank")


def seed_frame(spark, seeds: Iterable[str]) -> DataFrame:
    return spark.createDataFrame([(s,) for s in seeds], "node string")
