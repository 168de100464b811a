from collections import Counter

from pyspark.sql import functions as F

from lakegraph.plans import metadata
from lakegraph.sources.tables import Tables
from lakegraph.streaming import jobs as sj

NS = "http://example.org/kg/"


def split_into_files(spark, rows, schema, folder, name, parts):
    """Write rows as several files of one folder, as if delivered in batches."""
    step = max(1, len(rows) // parts)
    for i in range(0, len(rows), step):
        spark.createDataFrame(rows[i:i + step], schema).coalesce(1).write.parquet(f"{folder}/{name}-{i:06d}.parquet")


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_lineage_stream_resumes_without_loss_or_duplicates(spark, data_dir, scratch_dir):
    src = spark.read.parquet(data_dir + "/sf0.001/table_lineage.parquet")
    rows = src.collect()
    landing = scratch_dir + "/landing"
    split_into_files(spark, rows[:300], src.schema, landing, "part-a", 3)
    lineage = sj.read_stream(spark, landing, schema=src.schema, files_per_trigger=1)
    out, ck = scratch_dir + "/out", scratch_dir + "/ck"
    sj.run_available(sj.append_triples(sj.lineage_triples_stream(lineage, NS), out, ck))
    # More files arrive; the restarted query picks up only the new ones.
    split_into_files(spark, rows[300:], src.schema, landing, "part-b", 2)
    lineage = sj.read_stream(spark, landing, schema=src.schema, files_per_trigger=1)
    sj.run_available(sj.append_triples(sj.lineage_triples_stream(lineage, NS), out, ck))
    # A rerun with nothing new appends nothing.
    sj.run_available(sj.append_triples(sj.lineage_triples_stream(lineage, NS), out, ck))
    want = metadata.graph_triples(
        Tables(spark, overrides={"table_lineage": src}), NS,
        names=["notebook_to_table", "query_to_table", "pipeline_to_table"],
    )
    assert bag(spark.read.parquet(out)) == bag(want)


def test_hourly_counts_merge_across_batches(spark, data_dir, scratch_dir):
    src = spark.read.parquet(data_dir + "/sf0.001/table_lineage.parquet")
    landing = scratch_dir + "/landing"
    split_into_files(spark, src.collect(), src.schema, landing, "lineage", 4)
    keys = ["window_start", "target_table_full_name"]
    table = sj.KeyedTable(spark, "hourly_test", sj.replace_by_key(keys), keys, buckets=8)
    counts = sj.hourly_write_counts(sj.read_stream(spark, landing, schema=src.schema, files_per_trigger=1))
    sj.run_available(sj.merge_stream(counts, table, scratch_dir + "/ck"))
    want = (
        src.filter(F.col("target_table_full_name").isNotNull())
        .groupBy(F.window("event_time", "1 hour").start.alias("window_start"), "target_table_full_name")
        .agg(F.countDistinct("record_id").alias("events"))
    )
    assert bag(spark.table("hourly_test")) == bag(want)
