"""Streams continue in a new session and read tables stored as part files."""

import datetime as dt

from pyspark.sql import functions as F

from lakegraph.sinks.keyed_table import KeyedTable, replace_by_key
from lakegraph.streaming import jobs


def test_edge_state_over_deliveries_equals_the_batch_result(spark, data_dir, scratch_dir):
    rows = spark.read.parquet(f"{data_dir}/sf0.001/table_lineage.parquet").filter(
        "source_table_full_name is not null and target_table_full_name is not null"
    )
    late = rows.limit(1).withColumn("record_id", F.lit("late")).withColumn("event_time", F.col("event_time") - dt.timedelta(days=10))
    unnamed = rows.limit(5).withColumn("entity_id", F.lit(None).cast("string"))
    table = f"{scratch_dir}/table_lineage.parquet"
    key = ["entity_type", "entity_id", "source_table_full_name", "target_table_full_name"]
    deliveries = [rows.filter("crc32(record_id) % 2 = 0"), rows.filter("crc32(record_id) % 2 = 1").unionByName(late), unnamed.withColumn("record_id", F.concat(F.lit("n"), "record_id")), unnamed.withColumn("record_id", F.concat(F.lit("m"), "record_id"))]
    for part in deliveries:
        part.coalesce(1).write.mode("append").parquet(table)
        got = jobs.lineage_edge_state(spark.newSession(), scratch_dir)
    stored = spark.read.parquet(table).dropDuplicates(["record_id"])
    want = stored.groupBy(*key).agg(F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen"), F.count("*").alias("events"))
    shown = lambda df: sorted(map(str, df.select(*key, "first_seen", "last_seen", "events").collect()))
    assert shown(got) == shown(want)


def test_keyed_table_is_found_again_without_its_view(spark, scratch_dir):
    rows = spark.createDataFrame([(None, 1), ("a", 2)], "k string, v int")
    make = lambda: KeyedTable(spark, "found_again", replace_by_key(["k"]), ["k"], location=f"{scratch_dir}/t")
    make().merge(rows)
    spark.sql("DROP VIEW found_again")
    make().merge(rows.limit(1).withColumn("v", F.lit(3)))
    spark.sql("DROP VIEW found_again")
    assert sorted((r.v, r.k) for r in make().read().collect()) == [(2, "a"), (3, None)]
