"""Near-duplicate embeddings: every pair whose cosine reaches a threshold.

Vectors are turned to the principal axes of a sample, so that leading dimensions
carry most of a product, and packed into blocks by their first coordinate. Two
blocks are compared unless the ranges of their leading coordinates lie further
apart than close vectors can. A comparison adds up the leading dimensions of all its
pairs first and drops each pair as soon as what is left, at most the product of the
two remaining norms, can't lift it to the threshold. No bound ever drops a close
pair; where vectors spread evenly in all directions, every two blocks meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegraph.operators.graph_algorithms import star_components
from lakegraph.session import checkpoint_dir

BLOCK = 4 << 20  # bytes of the vectors of a block, about
TILE = 1024  # vectors of one side of a comparison
STEP = 16  # dimensions added at a time


def principal_axes(sample: np.ndarray) -> np.ndarray:
    """Orthonormal axes as columns, those of largest variance first."""
    return np.linalg.eigh(sample.T @ sample)[1][:, ::-1]


def unit_rows(vectors: pd.Series) -> np.ndarray:
    x = np.array(vectors.tolist(), dtype=np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)  # no square overflows or vanishes
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def close_pairs(x: np.ndarray, y: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows (i, j) with x[i] . y[j] >= least, adding dimensions only while a pair can still reach it."""
    left = [np.sqrt(np.maximum(0, 1 - np.cumsum(v * v, axis=1))) for v in (x, y)]
    slack = 1e-7
    dots = x[:, :STEP] @ y[:, :STEP].T
    k = min(STEP, x.shape[1])
    i, j = np.nonzero(dots + np.outer(left[0][:, k - 1], left[1][:, k - 1]) >= least - slack)
    dots = dots[i, j]
    while k < x.shape[1] and len(i):
        dots = dots + np.einsum("nd,nd->n", x[i, k : k + STEP], y[j, k : k + STEP])
        k = min(k + STEP, x.shape[1])
        can = dots + left[0][i, k - 1] * left[1][j, k - 1] >= least - slack
        i, j, dots = i[can], j[can], dots[can]
    reached = dots >= least - 1e-14  # what rounding may take from a product
    return i[reached], j[reached]


def tile_links(one: pd.DataFrame, x: np.ndarray, other: pd.DataFrame | None, y: np.ndarray, least: float) -> pd.DataFrame:
    """Links of the vectors (id, copies) of two tiles with each other, or of one tile: (id, links, root)."""
    i, j = close_pairs(x, y, least)
    if other is None:
        i, j = i[i < j], j[i < j]
    else:
        j = j + len(one)
        one = pd.concat([one, other], ignore_index=True)
    ids, copies = one["id"].to_numpy(), one["copies"].to_numpy()
    links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
    root = np.arange(len(ids))
    while True:  # smallest reachable row
        low = root.copy()
        np.minimum.at(low, i, root[j])
        np.minimum.at(low, j, root[i])
        low = low[low]
        if (low == root).all():
            break
        root = low
    found = links > 0
    return pd.DataFrame({"id": ids[found], "links": links[found].astype(np.int64), "root": ids[root[found]]})


def near_blocks(blocks: DataFrame, least: float) -> DataFrame:
    """Pairs (size, a, b) of blocks, each with itself too, whose ranges of coordinates allow a close pair."""
    boxes = blocks.select("size", "block", "low", "high")
    one, other = boxes.toDF("size", "a", "low_a", "high_a"), boxes.toDF("size", "b", "low_b", "high_b")
    apart = lambda low, high: F.zip_with(low, high, lambda p, q: F.greatest(p - q, F.lit(0.0)))
    gaps = F.concat(apart("low_a", "high_b"), apart("low_b", "high_a"))
    distance = F.aggregate(gaps, F.lit(0.0), lambda total, g: total + g * g)
    return one.join(other, "size").filter((F.col("a") <= F.col("b")) & (distance <= 2 - 2 * least + 1e-7)).select("size", "a", "b")


def find_close_vectors(embeddings: DataFrame, least: float = 0.95, sample: int = 20_000) -> DataFrame:
    """Links between vectors by cosine: (vec_id, n_links, component_id, kept).

    ``n_links`` counts the other rows at ``least`` or above,
    ``component_id`` is the smallest vec_id reachable by links and ``kept`` marks
    that row. Vectors that are null, empty, zero or hold null or non-finite
    components link with nothing, nor do vectors of different lengths. Equal
    vectors are compared once and count as often as they occur. The axes and the
    limits of the blocks come from at most ``sample`` vectors and affect speed alone.
    """
    spark = embeddings.sparkSession
    checkpoint_dir(spark)
    value = F.transform("embedding", lambda v: v.cast("double"))
    finite = F.forall(value, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite & F.exists(value, lambda v: v != 0)
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").filter(F.coalesce(usable, F.lit(False)))
    vectors = rows.groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")).checkpoint()
    axes, limits = {}, {}
    fit = vectors.select("embedding", F.size("embedding").alias("size")).limit(sample).toPandas()
    rows_per_sampled = vectors.count() / max(1, len(fit))
    for size, group in fit.groupby("size"):
        x = unit_rows(group["embedding"])
        axes[int(size)] = principal_axes(x)
        blocks = int(np.ceil(len(x) * rows_per_sampled * size * 8 / BLOCK))
        limits[int(size)] = np.quantile(x @ axes[int(size)][:, 0], np.arange(1, blocks) / blocks)
    shared = spark.sparkContext.broadcast((axes, limits))

    def turn(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        axes, limits = shared.value
        for f in frames:
            for size, group in f.groupby(f["embedding"].str.len()):
                x = unit_rows(group["embedding"])
                x = x @ axes[size] if size in axes else x
                block = np.searchsorted(limits[size], x[:, 0]) if size in limits else 0
                out = pd.DataFrame({"id": group["id"].to_numpy(), "copies": group["copies"].to_numpy(), "size": size})
                yield out.assign(block=block, x=[r.tobytes() for r in x])

    def pack(f: pd.DataFrame) -> pd.DataFrame:
        x = np.frombuffer(b"".join(f["x"]), dtype=np.float64).reshape(len(f), -1)
        row = {"size": f["size"].iloc[0], "block": f["block"].iloc[0], "low": x[:, :STEP].min(axis=0), "high": x[:, :STEP].max(axis=0)}
        return pd.DataFrame([row | {"ids": f["id"].to_numpy().tobytes(), "copies": f["copies"].to_numpy().tobytes(), "x": x.tobytes()}])

    turned = vectors.mapInPandas(turn, "id long, copies long, size int, block long, x binary")
    packed = "size int, block long, low array<double>, high array<double>, ids binary, copies binary, x binary"
    blocks = turned.groupBy("size", "block").applyInPandas(pack, packed).checkpoint()
    members = near_blocks(blocks, least).withColumn("block", F.explode(F.array_distinct(F.array("a", "b"))))
    tiles = members.join(blocks.select("size", "block", "ids", "copies", "x"), ["size", "block"])

    def compare(f: pd.DataFrame) -> pd.DataFrame:
        sides = []
        for r in f.itertuples():
            known = pd.DataFrame({"id": np.frombuffer(r.ids, np.int64), "copies": np.frombuffer(r.copies, np.int64)})
            sides.append((known, np.frombuffer(r.x, np.float64).reshape(len(known), -1)))
        (one, x), (other, y), alone = sides[0], sides[-1], len(sides) == 1
        found = []
        for a in range(0, len(one), TILE):
            for b in range(a if alone else 0, len(other), TILE):
                right = None if alone and a == b else other[b : b + TILE]
                found.append(tile_links(one[a : a + TILE], x[a : a + TILE], right, y[b : b + TILE], least))
        return pd.concat(found)

    found = tiles.groupBy("size", "a", "b").applyInPandas(compare, "id long, links long, root long").checkpoint()
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = star_components(found.select(F.col("id").alias("src"), F.col("root").alias("dst")))
    known = vectors.join(links, "id", "left").join(classes.withColumnRenamed("node", "id"), "id", "left")
    linked = known.select(
        "embedding",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    )
    out = embeddings.select("vec_id", "embedding").join(linked, "embedding", "left")
    component = F.coalesce("component_id", F.col("vec_id").cast("long"))
    return out.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept")
    )
