"""Near-duplicate documents by Order MinHash.

A sketch samples the few occurrence-labelled shingles of a text with the smallest
hashes and keeps them in text order, so that texts agree on it when they are close
in edits, not only in vocabulary. Texts that share a sketch are candidates. Those
whose signatures show that they share too few shingles, such as texts around one
long common passage, are ruled out; a banded alignment of the shingles decides on
the others.

Samples tell little about short texts: one word more or less changes most of them.
Short texts are candidates when they share one of their rarest shingles instead, so
many of them that no similar pair is missed.

Equal texts are grouped first and take part once. Three passes find the links. The
first takes from the texts of some shared sketches only the likeliest pairs that would
tie them together, so a group of copies costs little more than its size. The second
does the same for the classes that still meet on any sketch. The last compares each
text that still has a likely partner in another class with all texts of that class, in
the task that holds them, so of these pairs only links are stored, and the classes are
those of all candidate pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegraph.llm.text import Words, byte_slices, mixed
from lakegraph.operators.graph_algorithms import star_components
from lakegraph.session import checkpoint_dir

SHINGLE = 5
SKETCHES = 40
SAMPLED = 8
SHORT = 50  # shingles of texts that meet on their rarest ones
SLICE = 1 << 18
BINS = 512
TILE = 1024  # texts of one side of a comparison
BLOCK = 1 << 20  # shingles that a task aligns at a time, on average
FIRST = 10  # one in so many groups is tied together before the others
BROADCAST_IDS = 4_000_000  # document ids sent to every task: 32 MB at most, else a shuffled join

# A-Z in lower case, other ASCII characters that aren't letters or digits as blanks.
PLAIN = np.array([c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)], dtype=np.uint8)
_draw = np.random.default_rng(11)
SALTS = _draw.integers(0, 1 << 63, (SKETCHES, 1), dtype=np.uint64)
FACTORS = _draw.integers(0, 1 << 63, (SKETCHES, 1), dtype=np.uint64) | np.uint64(1)
PLACES = _draw.integers(0, 1 << 63, max(SHINGLE, SAMPLED), dtype=np.uint64) | np.uint64(1)


def shingles(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Hashes of every run of SHINGLE words of each text; a shorter text is one run, an empty one has none."""
    plain = PLAIN[data]
    words = Words(plain, offsets, plain != 32)
    hashes = words.hashes()
    runs = np.zeros(len(hashes), dtype=np.uint64)
    for k in range(SHINGLE):
        runs[: len(hashes) - k] += hashes[k:] * PLACES[k]
    runs, out = mixed(runs), []
    for a, b in zip(words.bounds[:-1], words.bounds[1:]):
        if b - a >= SHINGLE:
            out.append(runs[a : b - SHINGLE + 1])
        else:
            out.append(mixed((hashes[a:b] * PLACES[: b - a]).sum(keepdims=True)) if b > a else runs[:0])
    return out


def labelled(runs: np.ndarray) -> np.ndarray:
    """Shingles told apart by how often they stood in the text before."""
    order = np.argsort(runs, kind="stable")
    values = runs[order]
    fresh = np.append(True, values[1:] != values[:-1])
    if fresh.all():
        return runs
    spots = np.arange(len(runs))
    count = np.empty(len(runs), dtype=np.uint64)
    count[order] = spots - np.maximum.accumulate(np.where(fresh, spots, 0))
    return np.where(count > 0, mixed(runs + count * PLACES[0]), runs)


def sketch(runs: np.ndarray) -> np.ndarray:
    """SKETCHES values, each of the SAMPLED least shingles in text order."""
    known, out = labelled(runs), []
    block = max(1, 2_000_000 // len(runs))
    for a in range(0, SKETCHES, block):
        ranks = (known ^ SALTS[a : a + block]) * FACTORS[a : a + block]
        if len(runs) > SAMPLED:
            picked = np.sort(np.argpartition(ranks, SAMPLED - 1, axis=1)[:, :SAMPLED], axis=1)
        else:
            picked = np.tile(np.arange(len(runs)), (len(ranks), 1))
        out.append(mixed((known[picked] * PLACES[: picked.shape[1]]).sum(axis=1)))
    return np.concatenate(out)


def signature(runs: np.ndarray) -> np.ndarray:
    """One byte of the least shingle in each of BINS equal ranges of hashes, 0 where there is none."""
    known = np.sort(labelled(runs))
    edges = np.searchsorted(known, np.arange(BINS, dtype=np.uint64) * np.uint64((1 << 64) // BINS))
    found = np.append(edges[1:], len(known)) > edges
    out = np.zeros(BINS, dtype=np.uint8)
    out[found] = known[edges[found]] % np.uint64(255) + np.uint64(1)
    return out


def estimated_similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Shared shingles among all of two texts, from the signatures in each row."""
    return ((a == b) & (a > 0)).sum(axis=1) / np.maximum(1, ((a > 0) | (b > 0)).sum(axis=1))


def lowest_estimate(total: np.ndarray, least: float) -> np.ndarray:
    """Estimated similarity that texts of ``total`` shingles together, similar at ``least``, stay above.

    Bins sample the distinct shingles without replacement, all but completely in
    short texts. Allows for four standard deviations and two shingles hidden by
    others in their bins.
    """
    distinct = total / (1 + least)
    seen = BINS * -np.expm1(-distinct / BINS)
    return least - 4 * np.sqrt(least * (1 - least) / seen * (1 - seen / distinct)) - 2 / distinct


def most_shared(a: np.ndarray, b: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Shingles that two texts of ``total`` shingles together share at most: those seen, and all hidden by others in their bins."""
    return ((a == b) & (a > 0)).sum(axis=1) + total - (a > 0).sum(axis=1) - (b > 0).sum(axis=1)


def similar(a: np.ndarray, b: np.ndarray, least: float) -> bool:
    """Whether shingles shared in order are at least ``least`` of all shingles of both texts.

    Alignment of positions no further apart than that share allows, a whole row
    at a time: bit i of an integer stands for position i of the first text.
    """
    total = len(a) + len(b)
    needed = int(np.ceil(least * total / (1 + least) - 1e-9))
    if min(len(a), len(b)) < needed:
        return False
    short = min(len(a), len(b))
    differ = np.flatnonzero(a[:short] != b[:short])
    head = int(differ[0]) if len(differ) else short
    a, b = a[head:], b[head:]
    short = min(len(a), len(b))
    differ = np.flatnonzero(a[::-1][:short] != b[::-1][:short])
    tail = int(differ[0]) if len(differ) else short
    a, b, common = a[: len(a) - tail], b[: len(b) - tail], head + tail
    if common >= needed:
        return True
    if common + min(np.isin(a, b).sum(), np.isin(b, a).sum()) < needed:
        return False
    band = total - 2 * needed
    spots: dict[int, int] = {}
    for i, value in enumerate(a.tolist()):
        spots[value] = spots.get(value, 0) | 1 << i
    full, window = (1 << len(a)) - 1, (1 << (2 * band + 1)) - 1
    row = full
    for j, value in enumerate(b.tolist()):
        match = spots.get(value)
        if match:
            match &= window << (j - band) if j > band else window >> (band - j)
            both = row & match
            row = ((row + both) | (row - both)) & full
    return common + len(a) - row.bit_count() >= needed


def sketch_documents(documents: DataFrame, least: float) -> DataFrame:
    """(doc_id, content, size, sketches, signature, shingles) of every text with words; equal word sequences have equal content.

    Texts of up to SHORT shingles keep them. Those that can only be similar to such
    texts have no sketches.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            content, sizes, values, signatures, known = [], [], [], [], []
            for part in byte_slices(batch.column("text"), SLICE):
                for runs in shingles(*part):
                    sizes.append(len(runs))
                    content.append(np.append(mixed(runs + np.arange(len(runs), dtype=np.uint64) * PLACES[1]).sum(keepdims=True), np.bitwise_xor.reduce(mixed(runs ^ PLACES[2]))).tobytes())
                    values.append(sketch(runs).view(np.int64) if len(runs) > least * SHORT else np.zeros(0, dtype=np.int64))
                    known.append(labelled(runs).view(np.int64) if 0 < len(runs) <= SHORT else np.zeros(0, dtype=np.int64))
                    signatures.append(signature(runs).tobytes())
            columns = [batch.column("doc_id"), pa.array(content, pa.binary()), pa.array(sizes, pa.int64()), pa.array(values, pa.list_(pa.int64())), pa.array(signatures, pa.binary()), pa.array(known, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "content", "size", "sketches", "signature", "shingles"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter("doc_id is not null")
    return rows.mapInArrow(read, "doc_id long, content binary, size long, sketches array<long>, signature binary, shingles array<long>").filter("size > 0")


def rarest_shingles(texts: DataFrame, least: float) -> DataFrame:
    """(doc, place, value): the rarest shingles of every short text, of which similar ones share at least one.

    A text shares at least ``least`` of its shingles with a similar one. So both have
    the rarest shared one among their rarest, as many as may differ and one more.
    Shingles of a single text come first in that order and are left out.
    """
    each = texts.select("doc", "size", F.explode("shingles").alias("value"))
    counts = each.groupBy("value").count().filter("count > 1")
    known = each.join(counts, "value").groupBy("doc", "size").agg(F.array_sort(F.collect_list(F.struct("count", "value"))).alias("known"))
    left = F.size("known") - F.ceil(F.col("size") * least - 1e-9).cast("int") + 1
    return known.filter(left > 0).select("doc", F.lit(SKETCHES).alias("place"), F.explode(F.slice("known.value", F.lit(1), left)).alias("value"))


def likely_pairs(rows: pd.DataFrame, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows (i, j) of the same tile that may be similar, and their estimated similarity.

    Rows are sorted by tile. Pairs of one class or of one side are left out; side 0
    is compared with itself as well.
    """
    tile, size, component, side = (rows[c].to_numpy() for c in ("tile", "size", "component", "side"))
    signatures = np.frombuffer(b"".join(rows["signature"]), dtype=np.uint8).reshape(-1, BINS)
    found = [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0))]
    first = np.flatnonzero(tile[1:] == tile[:-1])
    step = 1
    while len(first):  # all pairs that are ``step`` rows apart
        i, j = first, first + step
        new = (component[i] != component[j]) & ((side[i] != side[j]) | (side[i] == 0))
        new &= np.minimum(size[i], size[j]) >= least * np.maximum(size[i], size[j])
        i, j = i[new], j[new]
        estimate = estimated_similarity(signatures[i], signatures[j])
        can = estimate >= lowest_estimate(size[i] + size[j], least)
        short = np.flatnonzero(~can & (np.minimum(size[i], size[j]) <= SHORT))
        can[short] = most_shared(signatures[i[short]], signatures[j[short]], size[i[short]] + size[j[short]]) >= least * (size[i[short]] + size[j[short]]) / (1 + least) - 1e-9
        found.append((i[can], j[can], estimate[can]))
        step += 1
        first = first[first + step < len(tile)]
        first = first[tile[first] == tile[first + step]]
    return tuple(np.concatenate(x) for x in zip(*found))


def spanning(i: np.ndarray, j: np.ndarray, estimate: np.ndarray) -> np.ndarray:
    """Positions of the likeliest pairs of classes that tie together all that the pairs tie together."""
    root: dict[int, int] = {}

    def find(x: int) -> int:
        while (up := root.get(x, x)) != x:
            root[x] = x = root.get(up, up)
        return x

    kept = []
    order = np.argsort(-estimate, kind="stable")
    for k, a, b in zip(order.tolist(), i[order].tolist(), j[order].tolist()):
        a, b = find(a), find(b)
        if a != b:
            root[a] = b
            kept.append(k)
    return np.array(kept, dtype=np.int64)


def whole_tiles(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows sorted by tile, in frames that cut no tile."""
    held = None
    for f in frames:
        f = f if held is None else pd.concat([held, f], ignore_index=True)
        start = int(np.searchsorted(f["tile"], f["tile"].iloc[-1])) if len(f) else 0
        held = f.iloc[start:]
        yield f.iloc[:start]
    if held is not None:
        yield held


def by_tile(tiles: DataFrame) -> DataFrame:
    return tiles.select("tile", "side", "doc", "component", "size", "signature").repartition("tile").sortWithinPartitions("tile")


def tying_pairs(tiles: DataFrame, least: float) -> DataFrame:
    """Candidates (doc, leader, size, tile) among the rows (tile, side, doc, component, size, signature): those that tie the classes of each tile together."""

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in whole_tiles(frames):
            if len(f) > 1:
                i, j, estimate = likely_pairs(f, least)
                doc, size, component = (f[c].to_numpy() for c in ("doc", "size", "component"))
                kept = spanning(component[i], component[j], estimate)
                i, j = i[kept], j[kept]
                ends = {"doc": np.maximum(doc[i], doc[j]), "leader": np.minimum(doc[i], doc[j])}
                yield pd.DataFrame(ends | {"size": np.maximum(size[i], size[j]), "tile": f["tile"].to_numpy()[i]})

    pairs = by_tile(tiles).mapInPandas(compare, "doc long, leader long, size long, tile long")
    # A pair met in several tiles stays in one of them, any, so that no tile gets them all.
    return pairs.groupBy("doc", "leader").agg(F.max("size").alias("size"), F.min_by("tile", F.xxhash64("doc", "leader", "tile")).alias("tile"))


def open_questions(tiles: DataFrame, least: float) -> DataFrame:
    """Distinct (doc, component): texts with a likely partner in another class. Of two classes, the one with fewer texts asks."""

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in whole_tiles(frames):
            if len(f) > 1:
                i, j, _ = likely_pairs(f, least)
                component = f["component"].to_numpy()
                _, place, count = np.unique(component, return_inverse=True, return_counts=True)
                more = count[place[i]] - count[place[j]]
                asks = (more < 0) | ((more == 0) & (component[i] > component[j]))
                rows = {"doc": f["doc"].to_numpy()[np.where(asks, i, j)], "component": component[np.where(asks, j, i)]}
                yield pd.DataFrame(rows).drop_duplicates()

    return by_tile(tiles).mapInPandas(compare, "doc long, component long").distinct()


def shingle_runs(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """(id, runs): the shingles of the texts with the given ids."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = [r.tobytes() for part in byte_slices(batch.column("text"), SLICE) for r in shingles(*part)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(runs, pa.binary())], names=["id", "runs"])

    rows = documents.select(F.col("doc_id").cast("long").alias("id"), "text")
    rows = rows.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "id", "left_semi")
    return rows.mapInArrow(read, "id long, runs binary").groupBy("id").agg(F.min("runs").alias("runs"))  # one text for a repeated id


def verified(pairs: DataFrame, documents: DataFrame, least: float) -> DataFrame:
    """The pairs (doc, leader) of the candidates whose texts are similar.

    A text is sent once to each tile that has pairs of it, not once for each pair.
    Tiles of long texts are cut into smaller ones, small tiles share a task.
    """
    cuts = F.ceil(F.col("size") / 4096)
    pairs = pairs.withColumn("tile", F.xxhash64("tile", cuts, F.pmod("doc", cuts), F.pmod("leader", cuts))).checkpoint()
    members = pairs.select("tile", "size", F.explode(F.array("doc", "leader")).alias("id")).groupBy("tile", "id").agg(F.max("size").alias("size")).checkpoint()
    blocks = (members.agg(F.sum("size")).first()[0] or 0) // BLOCK + pairs.count() // 2000 + 1
    block = F.pmod("tile", F.lit(blocks)).alias("block")
    texts = members.select("id", block).distinct().join(shingle_runs(documents, members.select("id").distinct()), "id")

    def check(f: pd.DataFrame, t: pd.DataFrame) -> pd.DataFrame:
        runs = {i: np.frombuffer(r, np.uint64) for i, r in zip(t["id"], t["runs"])}
        same = [similar(runs[a], runs[b], least) for a, b in zip(f["doc"], f["leader"])]
        return f.loc[np.array(same, dtype=bool), ["doc", "leader"]]

    return pairs.select("doc", "leader", block).groupBy("block").cogroup(texts.groupBy("block")).applyInPandas(check, "doc long, leader long")


def first_similar(runs: np.ndarray, own: np.ndarray, others: list[np.ndarray], signatures: np.ndarray, least: float) -> int | None:
    """Place of a text that is similar to the given one, the likeliest tried first."""
    sizes = np.array([len(r) for r in others])
    estimate = estimated_similarity(signatures, own[None])
    can = estimate >= lowest_estimate(sizes + len(runs), least)
    can |= (np.minimum(sizes, len(runs)) <= SHORT) & (most_shared(signatures, own[None], sizes + len(runs)) >= least * (sizes + len(runs)) / (1 + least) - 1e-9)
    tried = np.flatnonzero(can)
    return next((k for k in tried[np.argsort(-estimate[tried], kind="stable")].tolist() if similar(runs, others[k], least)), None)


def answered(questions: DataFrame, texts: DataFrame, documents: DataFrame, least: float) -> DataFrame:
    """Links (doc, leader) from each asking text to a similar one of the class (doc, component) it asks, where there is any.

    ``texts`` has (doc, size, component). A large class is cut into parts, and each of
    them answers.
    """
    questions = questions.checkpoint()
    hosts = texts.join(questions.select("component").distinct(), "component").checkpoint()
    parts = hosts.groupBy("component").agg(F.ceil(F.sum("size") / BLOCK).alias("parts"))
    held = hosts.join(parts, "component").select("doc", "component", F.pmod(F.xxhash64("doc"), "parts").alias("part"), F.lit(False).alias("asks"))
    asked = questions.join(parts, "component").select("doc", "component", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), F.lit(True).alias("asks"))
    blocks = (hosts.agg(F.sum("size")).first()[0] or 0) // BLOCK + questions.count() // 200 + 1
    rows, block = held.unionByName(asked).checkpoint(), F.pmod(F.xxhash64("component", "part"), F.lit(blocks)).alias("block")
    runs = rows.select(block, F.col("doc").alias("id")).distinct().join(shingle_runs(documents, rows.select(F.col("doc").alias("id")).distinct()), "id")

    def answer(f: pd.DataFrame, t: pd.DataFrame) -> pd.DataFrame:
        runs = {i: np.frombuffer(r, np.uint64) for i, r in zip(t["id"], t["runs"])}
        signatures, links = {i: signature(r) for i, r in runs.items()}, []
        for _, own in f.groupby(["component", "part"]):
            others = own.loc[~own["asks"], "doc"].tolist()
            if others:
                known = np.stack([signatures[i] for i in others])
                for doc in own.loc[own["asks"], "doc"].tolist():
                    k = first_similar(runs[doc], signatures[doc], [runs[i] for i in others], known, least)
                    if k is not None:
                        links.append((doc, others[k]))
        return pd.DataFrame(links, columns=["doc", "leader"], dtype="int64")

    return rows.select("*", block).groupBy("block").cogroup(runs.groupBy("block")).applyInPandas(answer, "doc long, leader long")


def tie_tiles(groups: DataFrame) -> DataFrame:
    """Tiles of the first pass: some groups (place, value), each cut into parts at random, anew for each place."""
    part = F.pmod(F.xxhash64("doc", "place"), F.ceil(F.col("count") / TILE))
    some = groups.filter(F.pmod(F.xxhash64("value", "place"), F.lit(FIRST)) == 0)
    return some.select("doc", "size", F.col("doc").alias("component"), F.xxhash64("place", "value", part).alias("tile"), F.lit(0).alias("side"))


def mixed_tiles(groups: DataFrame, classes: DataFrame) -> DataFrame:
    """Tiles of the later passes: in them all texts of a group meet those of other classes.

    The parts of a group's largest class, numbered last, meet only the other parts.
    """
    rows = groups.join(classes.withColumnRenamed("node", "doc"), "doc", "left").withColumn("component", F.coalesce("component", "doc"))
    sizes = rows.groupBy("place", "value", "component").count()
    most = F.max(F.struct("count", "component"))
    mixed_groups = sizes.groupBy("place", "value").agg(most.alias("main"), (F.sum("count") - most["count"]).alias("others")).filter("others > 0")
    rows = rows.join(mixed_groups, ["place", "value"])
    one, main = F.col("count") <= TILE, F.col("component") == F.col("main.component")
    others, mains = F.ceil(F.col("others") / TILE), F.ceil(F.col("main.count") / TILE)
    spot = F.xxhash64("doc")
    rows = rows.withColumn("part", F.when(one, 0).when(main, others + F.pmod(spot, mains)).otherwise(F.pmod(spot, others)))
    last = F.when(one, 0).when(main, others - 1).otherwise(others + mains - 1)
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), last)))
    low, high = F.least("part", "other"), F.greatest("part", "other")
    side = F.when(low == high, 0).when(F.col("part") == low, 1).otherwise(2)
    return rows.select("doc", "size", "component", F.xxhash64("place", "value", low, high).alias("tile"), side.alias("side"))


def find_near_duplicates(documents: DataFrame, least: float = 0.8) -> DataFrame:
    """Classes of near-duplicate documents: (doc_id, component_id, kept).

    Texts are linked when the shingles they share in the same order are at least
    ``least`` of all shingles of both; classes are the connected groups, named by
    their smallest doc_id, the one that is ``kept``. Texts without words, null ones
    included, are classes of their own, as are rows without a doc_id (class null,
    kept). Rows that repeat a doc_id are one document.
    """
    checkpoint_dir(documents.sparkSession)
    read = sketch_documents(documents, least).checkpoint()
    texts = read.groupBy("content").agg(F.min(F.struct("doc_id", "size", "sketches", "signature", "shingles")).alias("t")).select("content", F.col("t.doc_id").alias("doc"), "t.*").drop("doc_id").checkpoint()
    copies = read.join(texts.select("content", "doc"), "content").select(F.col("doc_id").alias("src"), F.col("doc").alias("dst"))
    groups = texts.select("doc", F.posexplode("sketches").alias("place", "value")).unionByName(rarest_shingles(texts, least))
    shared = groups.groupBy("place", "value").count().filter("count > 1")
    groups = groups.join(shared, ["place", "value"]).join(texts.select("doc", "size"), "doc").checkpoint()
    signed = lambda tiles: tiles.join(texts.select("doc", "signature"), "doc")
    # Rows that repeat a doc_id with other texts tie those texts together.
    several = copies.groupBy("src").agg(F.min("dst").alias("leader"), F.max("dst").alias("last")).filter("leader < last")
    links = copies.join(several, "src").select(F.col("dst").alias("src"), F.col("leader").alias("dst")).distinct()
    tiles = tie_tiles(groups)
    for _ in range(2):
        tied = verified(tying_pairs(signed(tiles), least), documents, least)
        links = links.unionByName(tied.toDF("src", "dst")).checkpoint()
        classes = star_components(links).checkpoint()
        tiles = mixed_tiles(groups, classes)
    members = texts.select("doc", "size").join(classes.withColumnRenamed("node", "doc"), "doc", "left").withColumn("component", F.coalesce("component", "doc"))
    rest = answered(open_questions(signed(tiles), least), members, documents, least)
    classes = star_components(links.unionByName(rest.toDF("src", "dst")).checkpoint()).checkpoint()
    # The text of a row names its class; what a doc_id repeats lies in one class.
    own = copies.join(classes.withColumnRenamed("node", "dst"), "dst", "left").select(F.col("src").alias("node"), F.coalesce("component", "dst").alias("component"))
    rows = documents.select("doc_id", F.col("doc_id").cast("long").alias("node")).join(own.distinct(), "node", "left")
    component = F.coalesce("component", "node")
    return rows.select("doc_id", component.alias("component_id"), F.coalesce(component == F.col("node"), F.lit(True)).alias("kept"))


def drop_near_duplicates(documents: DataFrame, least: float = 0.8) -> DataFrame:
    """One document of each class, with all its columns; rows without a doc_id stay."""
    gone = find_near_duplicates(documents, least).filter(~F.col("kept")).select("doc_id").distinct()
    again = documents.filter("doc_id is not null").groupBy("doc_id").count().filter("count > 1").select("doc_id")
    small = lambda ids: F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
    gone, again = small(gone.checkpoint()), small(again.checkpoint())
    left = documents.join(gone, "doc_id", "left_anti")
    repeated = left.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return left.join(again, "doc_id", "left_anti").unionByName(repeated).select(documents.columns)
