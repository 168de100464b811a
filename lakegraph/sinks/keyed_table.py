"""A keyed table maintained by merges, with atomic switches between versions.

Each merge writes the merged rows of the touched key buckets as new folders
and then points the table's name (a view) at the current folder of every
bucket with one catalog update, so readers see the old state or the new one,
never a partial write. Merge rules are idempotent (newest row wins, or the
incoming aggregate replaces the stored one), so a micro-batch replayed after
a failure leaves the same result. Superseded folders are left to the table
owner's retention policy.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegraph.operators.history import latest_by_key

MergeRule = Callable[[DataFrame | None, DataFrame], DataFrame]
BUCKET = "__bucket"


def replace_by_key(keys: Sequence[str]) -> MergeRule:
    """Incoming rows replace stored rows with the same key."""

    def rule(stored: DataFrame | None, incoming: DataFrame) -> DataFrame:
        if stored is None:
            return incoming
        new = incoming.select(*[F.col(k).alias(f"new_{k}") for k in keys])
        same = [F.col(k).eqNullSafe(F.col(f"new_{k}")) for k in keys]  # NULL is a key of its own
        return stored.join(new, same, "left_anti").unionByName(incoming)

    return rule


def newest_by_key(keys: Sequence[str], sequence: str) -> MergeRule:
    """Per key keep the row with the greatest ``sequence`` (NULL lowest) among stored and incoming.

    Ties on ``sequence`` are broken by the remaining columns, so merging the
    same rows again always keeps the same row.
    """

    def rule(stored: DataFrame | None, incoming: DataFrame) -> DataFrame:
        both = incoming if stored is None else stored.unionByName(incoming)
        rest = sorted(c for c in both.columns if c not in set(keys) | {sequence})
        return latest_by_key(both, list(keys), sequence, tie_break=rest)

    return rule


def fold_by_key(keys: Sequence[str], **folds: Callable[[str], Column]) -> MergeRule:
    """Per key fold each column over stored and incoming rows, such as ``F.min`` or ``F.max``.

    Folds must not mind repeats, so that merging the same rows again changes nothing.
    Rows may know only some of the columns; NULLs leave the others as they are.
    """

    def rule(stored: DataFrame | None, incoming: DataFrame) -> DataFrame:
        both = incoming if stored is None else stored.unionByName(incoming)
        return both.groupBy(*keys, BUCKET).agg(*[fold(c).alias(c) for c, fold in folds.items()])

    return rule


class KeyedTable:
    """A named table of rows merged batch by batch, stored in hash buckets of the key.

    Rows live in ``buckets`` hash buckets of the key columns. A merge reads and
    rewrites only the buckets its incoming rows touch (one write job, one
    folder per touched bucket), then switches the view ``name`` to the new set
    of bucket folders in one catalog update. The cost of a micro-batch thus
    grows with the buckets it touches, not with the whole table.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        rule: MergeRule,
        keys: Sequence[str],
        buckets: int = 32,
        location: str | None = None,
    ):
        self.spark = spark
        self.name = name
        self.rule = rule
        self.keys = list(keys)
        self.buckets = buckets
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        self.location = (location or f"{base}/{name}").rstrip("/")

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def state(self) -> dict[str, str]:
        """Bucket number -> folder holding that bucket's current rows, from the finished versions in storage, newest last."""
        root = self.spark._jvm.org.apache.hadoop.fs.Path(self.location)
        fs = root.getFileSystem(self.spark._jsc.hadoopConfiguration())
        folders = lambda p: sorted(f.getPath().toString() for f in fs.listStatus(p)) if fs.exists(p) else []
        path, out = self.spark._jvm.org.apache.hadoop.fs.Path, {}
        for version in folders(root):
            if fs.exists(path(f"{version}/_SUCCESS")):
                found = (f for f in folders(path(version)) if f"/{BUCKET}=" in f)
                out |= {f.rsplit("=", 1)[1]: f for f in found}
        return out

    def read(self) -> DataFrame | None:
        """The current rows; a new session finds them in storage. None before the first merge."""
        state = {} if self.exists() else self.state()
        if state:
            self.publish(state, self.spark.read.parquet(next(iter(state.values()))).columns)
        return self.spark.table(self.name) if self.exists() else None

    def publish(self, state: dict[str, str], cols: Sequence[str]) -> None:
        """Point the view at the buckets' current folders."""
        select = ", ".join(f"`{c}`" for c in cols)
        body = " UNION ALL ".join(f"SELECT {select} FROM parquet.`{path}`" for _, path in sorted(state.items()))
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name} AS {body}")

    def merge(self, incoming: DataFrame) -> None:
        bucket = F.pmod(F.xxhash64(*[F.col(k) for k in self.keys]), F.lit(self.buckets)).cast("int")
        inc = incoming.withColumn(BUCKET, bucket).persist()  # read for the touched buckets and for the merge
        try:
            self._merge(inc, incoming)
        finally:
            inc.unpersist()

    def _merge(self, inc: DataFrame, incoming: DataFrame) -> None:
        cols = incoming.columns
        touched = sorted(r[0] for r in inc.select(BUCKET).distinct().collect())
        if not touched:
            return
        state = self.state()
        stored_parts = [
            self.spark.read.schema(incoming.schema).parquet(state[str(b)]).withColumn(BUCKET, F.lit(b))
            for b in touched
            if str(b) in state
        ]
        stored = None
        for part in stored_parts:
            stored = part if stored is None else stored.unionByName(part)
        merged = self.rule(stored, inc)
        version = f"{self.location}/v_{time.time_ns():020d}"
        # Adaptive execution gives small buckets one task together and splits large ones.
        out = merged.select(*cols, BUCKET).hint("rebalance", BUCKET)
        out.write.partitionBy(BUCKET).parquet(version)
        for b in touched:
            state[str(b)] = f"{version}/{BUCKET}={b}"
        self.publish(state, cols)

    def foreach_batch(self, prepare: Callable[[DataFrame], DataFrame] | None = None):
        """A foreachBatch function merging each micro-batch (optionally prepared first)."""

        def fn(batch: DataFrame, epoch_id: int) -> None:
            self.merge(prepare(batch) if prepare else batch)

        return fn
