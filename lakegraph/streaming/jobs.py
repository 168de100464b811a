"""Structured Streaming jobs over arriving lineage, query history and pipeline changes.

Sources are folders of Parquet files read with ``readStream`` (a file-name
filter selects one table when several share a folder). Every query keeps its
progress in a checkpoint under the shared checkpoint folder, so a stopped job
resumes where it left off:

* mapping streams append triples to a Parquet file sink, whose commit log
  makes each micro-batch land exactly once;
* stateful streams (hourly counts, edge first/last seen) aggregate in update
  mode behind a watermark and merge each micro-batch into a keyed table;
* upsert streams (current statements, current pipelines) merge change rows
  into a keyed table with an idempotent newest-wins rule.

``run_available`` processes everything that has arrived and stops, which is
how a scheduled job (or a test) drives a stream to completion.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakegraph.functions.terms import DEFAULT_NS
from lakegraph.plans import metadata
from lakegraph.sinks.keyed_table import KeyedTable, fold_by_key, newest_by_key, replace_by_key

LATENESS = "4 days"


def read_stream(
    spark: SparkSession, folder: str, name: str | None = None, schema=None, files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files of ``folder`` (only ``<name>.parquet`` when a name is given)."""
    folder = folder.rstrip("/")
    if schema is None and not name:
        schema = spark.read.option("recursiveFileLookup", "true").parquet(folder).schema
    elif schema is None:
        schema = spark.read.parquet(f"{folder}/{name}.parquet" if name else folder).schema
    r = spark.readStream.schema(schema)
    if name:
        folder = f"{folder}/{name}.parquet*"  # one file or a folder of part files
    else:
        # A landing folder may hold one sub-folder of part files per delivery.
        r = r.option("recursiveFileLookup", "true")
    if files_per_trigger:
        r = r.option("maxFilesPerTrigger", files_per_trigger)
    return r.parquet(folder)


def stream_location(spark: SparkSession, job: str, source: str) -> str:
    """Folder of a job and source beside the tables it feeds, the same in every session."""
    tag = hashlib.sha1(source.encode()).hexdigest()[:12]
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_streams/{job}-{tag}"


def run_available(q: StreamingQuery) -> None:
    q.awaitTermination()


def lineage_triples_stream(lineage: DataFrame, ns: str = DEFAULT_NS) -> DataFrame:
    """Notebook, query and pipeline link triples of arriving lineage rows (one fused mapping)."""
    return metadata.map_rows(lineage, ["notebook_to_table", "query_to_table", "pipeline_to_table"], ns)


def query_triples_stream(history: DataFrame, ns: str = DEFAULT_NS) -> DataFrame:
    return metadata.map_rows(history, ["query_history"], ns)


def append_triples(triples: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Append a triple stream to a Parquet table; exactly once through the sink's commit log."""
    return (
        triples.writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def hourly_write_counts(lineage: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Distinct lineage events per (hour, written table); duplicates by record_id count once."""
    rows = (
        lineage.filter(F.col("target_table_full_name").isNotNull())
        .withWatermark("event_time", lateness)
        .dropDuplicates(["record_id", "event_time"])
    )
    return rows.groupBy(
        F.window("event_time", "1 hour").start.alias("window_start"), "target_table_full_name"
    ).agg(F.count("*").alias("events"))


def edge_state(lineage: DataFrame) -> DataFrame:
    """First and last flow time and distinct events per (actor, source table, target table).

    Rows count however late they arrive, so the state of seen records has no watermark.
    """
    flows = lineage.filter(F.col("source_table_full_name").isNotNull() & F.col("target_table_full_name").isNotNull())
    rows = flows.dropDuplicates(["record_id"])
    return rows.groupBy("entity_type", "entity_id", "source_table_full_name", "target_table_full_name").agg(
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
        F.count("*").alias("events"),
    )


def merge_stream(df: DataFrame, table: KeyedTable, checkpoint: str, mode: str = "update") -> StreamingQuery:
    return (
        df.writeStream.outputMode(mode)
        .foreachBatch(table.foreach_batch())
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def _name(job: str, source: str) -> str:
    return f"{job}_{hashlib.sha1(source.encode()).hexdigest()[:12]}"


# ---------------------------------------------------------------- jobs of (spark, folder)


def lineage_stream_triples(spark: SparkSession, folder: str, ns: str = DEFAULT_NS) -> DataFrame:
    """Map lineage as it arrives into link triples appended to a triple table; returns that table."""
    loc = stream_location(spark, "lineage_stream_triples", folder)
    q = append_triples(lineage_triples_stream(read_stream(spark, folder, "table_lineage"), ns), f"{loc}/data", f"{loc}/checkpoint")
    run_available(q)
    return spark.read.parquet(f"{loc}/data")


def query_history_stream_triples(spark: SparkSession, folder: str, ns: str = DEFAULT_NS) -> DataFrame:
    """Map query history as it arrives into query triples appended to a triple table."""
    loc = stream_location(spark, "query_history_stream_triples", folder)
    q = append_triples(query_triples_stream(read_stream(spark, folder, "query_history"), ns), f"{loc}/data", f"{loc}/checkpoint")
    run_available(q)
    return spark.read.parquet(f"{loc}/data")


def lineage_hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly distinct events per written table, merged into a keyed table as windows change."""
    loc = stream_location(spark, "lineage_hourly_counts", folder)
    keys = ["window_start", "target_table_full_name"]
    table = KeyedTable(spark, _name("lineage_hourly_counts", folder), replace_by_key(keys), keys)
    run_available(merge_stream(hourly_write_counts(read_stream(spark, folder, "table_lineage")), table, f"{loc}/checkpoint"))
    return table.read()


def lineage_edge_state(spark: SparkSession, folder: str) -> DataFrame:
    """Per actor and table pair: first/last flow time and events, merged as lineage arrives."""
    loc = stream_location(spark, "lineage_edge_state", folder)
    keys = ["entity_type", "entity_id", "source_table_full_name", "target_table_full_name"]
    table = KeyedTable(spark, _name("lineage_edge_state", folder), replace_by_key(keys), keys)
    run_available(merge_stream(edge_state(read_stream(spark, folder, "table_lineage")), table, f"{loc}/checkpoint"))
    return table.read()


QUERY_COLUMNS = [
    "workspace_id", "statement_id", "execution_status", "executed_by_user_id", "statement_type",
    "total_duration_ms", "start_time", "end_time", "update_time",
]


def query_stream_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the newest row per statement as history rows stream in (upsert by update_time)."""
    loc = stream_location(spark, "query_stream_dedup", folder)
    keys = ["workspace_id", "statement_id"]
    table = KeyedTable(spark, _name("query_stream_dedup", folder), newest_by_key(keys, "update_time"), keys)
    src = read_stream(spark, folder, "query_history").select(*QUERY_COLUMNS)
    run_available(merge_stream(src, table, f"{loc}/checkpoint", mode="append"))
    return table.read()


PIPELINE_COLUMNS = ["workspace_id", "pipeline_id", "name", "created_by", "run_as", "change_time"]


def pipeline_state(spark: SparkSession, folder: str) -> KeyedTable:
    """Newest change per pipeline (deleted ones kept as tombstones), merged in arrival order."""
    loc = stream_location(spark, "dataflows_current_upsert", folder)
    keys = ["workspace_id", "pipeline_id"]
    table = KeyedTable(spark, _name("dataflows_current_upsert", folder), newest_by_key(keys, "change_time"), keys)
    src = read_stream(spark, folder, "pipeline_changes").select(*PIPELINE_COLUMNS, "delete_time")
    run_available(merge_stream(src, table, f"{loc}/checkpoint", mode="append"))
    return table


def dataflows_current_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Current pipelines: newest change per pipeline, omitted when that change deletes it."""
    table = pipeline_state(spark, folder)
    return table.read().filter(F.col("delete_time").isNull()).select(*PIPELINE_COLUMNS)


def record_arrivals(lineage: DataFrame, deliveries: DataFrame) -> DataFrame:
    """What lineage rows and deliveries each know about a record, as one stream."""
    known = lineage.select("record_id", "event_date", "workspace_id", F.lit(None).cast("timestamp").alias("arrived"))
    arrived = deliveries.select(
        "record_id",
        F.lit(None).cast("date").alias("event_date"),
        F.lit(None).cast("string").alias("workspace_id"),
        F.col("delivered_at").alias("arrived"),
    )
    return known.unionByName(arrived)


def completeness(records: DataFrame) -> DataFrame:
    """Per day and workspace: records, those that arrived before the day closed (UTC), and the last arrival."""
    day_end = (F.unix_date("event_date").cast("long") + 1) * 86_400_000_000
    on_time = F.count_if(F.unix_micros("arrived") < day_end)
    found = records.filter("event_date is not null").groupBy("event_date", "workspace_id")
    found = found.agg(F.count("*").alias("records"), on_time.alias("on_time"), F.max("arrived").alias("complete_at"))
    return found.select(
        "event_date", "workspace_id", "records", "on_time", (F.col("records") - F.col("on_time")).alias("late"), "complete_at"
    )


def lineage_completeness(spark: SparkSession, folder: str, buckets: int = 64) -> DataFrame:
    """Per day and workspace, how much lineage had arrived when the day closed.

    Lineage rows and their deliveries are read as streams, and either may come
    first, however late. A table keyed by record keeps what is known so far: the day and
    workspace from the one, the earliest delivery from the other. The result is
    that table's summary, so it is up to date after every batch. Records without a
    delivery are late; deliveries of unknown records wait for their lineage row.
    """
    loc = stream_location(spark, "lineage_completeness", folder)
    rule = fold_by_key(["record_id"], event_date=F.max, workspace_id=F.max, arrived=F.min)
    table = KeyedTable(spark, _name("lineage_completeness", folder), rule, ["record_id"], buckets)
    source = record_arrivals(read_stream(spark, folder, "table_lineage"), read_stream(spark, folder, "lineage_deliveries"))
    run_available(merge_stream(source, table, f"{loc}/checkpoint", mode="append"))
    return completeness(table.read())
