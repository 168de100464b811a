"""Reports over query history and table lineage events.

Query history holds several versions per statement (RUNNING, then final);
``final_statements`` keeps the row with the greatest update time. Lineage can
be delivered twice; distinct counts on ``record_id`` make duplicates harmless.
Approximate reports use Spark's sketches (HyperLogLog and the
Greenwald-Khanna quantile summary), which merge map-side and keep state per
group bounded, so they stay cheap over the whole history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegraph.operators.history import latest_by_key
from lakegraph.sources.tables import Tables

DEFAULT_AS_OF = dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc)


def final_statements(t: Tables) -> DataFrame:
    """Final row of each statement: greatest update_time per (workspace_id, statement_id)."""
    return latest_by_key(t("query_history"), ["workspace_id", "statement_id"], "update_time")


def query_outcomes_by_compute(t: Tables) -> DataFrame:
    """Per (workspace, compute id): how final statements ended and their total duration."""
    f = final_statements(t).filter(F.col("execution_status") != "RUNNING")
    status = F.col("execution_status")
    return (
        f.select(
            "workspace_id",
            F.coalesce("compute.warehouse_id", "compute.cluster_id").alias("compute_id"),
            status,
            "total_duration_ms",
        )
        .groupBy("workspace_id", "compute_id")
        .agg(
            F.count("*").alias("statements"),
            F.count(F.when(status == "FINISHED", 1)).alias("finished"),
            F.count(F.when(status == "FAILED", 1)).alias("failed"),
            F.count(F.when(status == "CANCELED", 1)).alias("canceled"),
            F.sum("total_duration_ms").cast("bigint").alias("duration_ms"),
        )
    )


def query_duration_quantiles(t: Tables, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 duration of finished statements per warehouse."""
    f = final_statements(t).filter(
        (F.col("execution_status") == "FINISHED") & F.col("compute.warehouse_id").isNotNull()
    )
    q = F.percentile_approx("total_duration_ms", [0.5, 0.9, 0.99], accuracy)
    return (
        f.select("workspace_id", F.col("compute.warehouse_id").alias("warehouse_id"), "total_duration_ms")
        .groupBy("workspace_id", "warehouse_id")
        .agg(F.count("*").alias("n"), q.alias("q"))
        .select(
            "workspace_id",
            "warehouse_id",
            "n",
            F.col("q")[0].cast("bigint").alias("p50"),
            F.col("q")[1].cast("bigint").alias("p90"),
            F.col("q")[2].cast("bigint").alias("p99"),
        )
    )


def lineage_daily_activity(t: Tables) -> DataFrame:
    """Per (event date, actor kind): distinct events, tables touched and actors."""
    tl = t("table_lineage")
    keys = ["event_date", "entity_type"]
    ev = tl.groupBy(*keys).agg(
        F.countDistinct("record_id").alias("events"), F.countDistinct("entity_id").alias("actors")
    )
    names = (
        tl.select(*keys, F.explode(F.array("source_table_full_name", "target_table_full_name")).alias("n"))
        .filter(F.col("n").isNotNull())
        .groupBy(*keys)
        .agg(F.countDistinct("n").alias("tables"))
    )
    return ev.join(names, keys, "left").select(
        *keys, "events", F.coalesce("tables", F.lit(0)).cast("bigint").alias("tables"), "actors"
    )


def stale_tables(t: Tables, as_of: dt.datetime = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Tables with no lineage read or write in the ``days`` before ``as_of``; last touch before it."""
    tl = t("table_lineage")
    asof = F.lit(as_of)
    keys = ["table_catalog", "table_schema", "table_name"]
    touches = tl.select(
        F.explode(
            F.array(
                F.struct(
                    F.col("source_table_catalog").alias("c"),
                    F.col("source_table_schema").alias("s"),
                    F.col("source_table_name").alias("n"),
                ),
                F.struct(
                    F.col("target_table_catalog").alias("c"),
                    F.col("target_table_schema").alias("s"),
                    F.col("target_table_name").alias("n"),
                ),
            )
        ).alias("k"),
        "event_time",
    ).filter(F.col("event_time") < asof)
    last = touches.groupBy(
        F.col("k.c").alias("table_catalog"), F.col("k.s").alias("table_schema"), F.col("k.n").alias("table_name")
    ).agg(F.max("event_time").alias("last_event_time"))
    tables = t("table_info").select(*keys).distinct()
    cutoff = asof - F.expr(f"INTERVAL {int(days)} DAYS")
    return (
        tables.join(last, keys, "left")
        .filter(F.col("last_event_time").isNull() | (F.col("last_event_time") < cutoff))
        .select(*keys, "last_event_time")
    )


def table_workspace_spread(t: Tables) -> DataFrame:
    """Per source table: distinct reading workspaces and distinct reading actors."""
    tl = t("table_lineage").filter(F.col("source_table_full_name").isNotNull())
    actor = F.when(F.col("entity_id").isNotNull(), F.struct("entity_type", "entity_id"))
    return tl.groupBy(F.col("source_table_full_name").alias("table_full_name")).agg(
        F.countDistinct("workspace_id").alias("workspaces"), F.countDistinct(actor).alias("readers")
    )


def distinct_readers_approx(t: Tables, lg_k: int = 14) -> DataFrame:
    """HyperLogLog sketch estimate of distinct reading actors per source table.

    The sketch (2^lg_k registers, about 0.8% standard error at lg_k = 14)
    keeps exact coupons while a table has few readers, so small counts are
    not hit by register collisions; sketches merge map-side, so a table read
    by a third of all rows costs one sketch per task in the shuffle.
    """
    tl = t("table_lineage").filter(
        F.col("source_table_full_name").isNotNull() & F.col("entity_id").isNotNull()
    )
    actor = F.concat_ws("\u0001", "entity_type", "entity_id")
    return tl.groupBy(F.col("source_table_full_name").alias("table_full_name")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(actor, lg_k)).cast("double").alias("readers_estimate")
    )


def heavy_hitter_tables(t: Tables, share: float = 0.01) -> DataFrame:
    """Tables read in at least ``share`` of lineage rows, with their read counts.

    Counts are combined map-side per table, so the shuffle carries one small
    record per (task, table); the row total is one scalar aggregate.
    """
    tl = t("table_lineage")
    n = tl.count()
    counts = (
        tl.filter(F.col("source_table_full_name").isNotNull())
        .groupBy(F.col("source_table_full_name").alias("table_full_name"))
        .agg(F.count("*").cast("double").alias("estimate"))
    )
    return counts.filter(F.col("estimate") >= F.lit(share * n))
