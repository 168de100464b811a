from collections import Counter

import pandas as pd

from lakegraph.plans.graph import merge_graph, refresh_graph, source_fingerprint, stored_state
from lakegraph.sinks.keyed_table import KeyedTable, newest_by_key
from lakegraph.sinks.ntriples import ntriples_lines, write_ntriples
from lakegraph.sources.tables import Tables

NS = "http://example.org/kg/"


def test_ntriples_escaping_and_round_trip(spark, scratch_dir):
    t = spark.createDataFrame(
        [(NS + "table/a/b/c", NS + "tableName", 'say "hi"\\ok\nnext\r'),
         (NS + "metastore/m", NS + "metastoreRegion", "region/azure/middle east"),
         (NS + "metastore/m", NS + "metastoreRegion", "region/azure/middle east")],
        "s string, p string, o string",
    )
    lines = ntriples_lines(t, NS)
    path = scratch_dir + "/nt"
    write_ntriples(lines, path)
    back = sorted(r.value for r in spark.read.text(path).collect())
    assert back == sorted([
        f'<{NS}table/a/b/c> <{NS}tableName> "say \\"hi\\"\\\\ok\\nnext\\r" .',
        f"<{NS}metastore/m> <{NS}metastoreRegion> <{NS}region/azure/middle%20east> .",
    ])


def test_refresh_twice_stores_rows_once_and_merge_rewrites_changed_parts(spark, data_dir):
    t = Tables(spark, data_dir + "/sf0.001")
    first = Counter(tuple(r) for r in refresh_graph(t, "kg_test_refresh", NS).collect())
    parts_before = stored_state(spark, "kg_test_refresh")
    second = Counter(tuple(r) for r in refresh_graph(t, "kg_test_refresh", NS).collect())
    assert first == second
    parts_second = stored_state(spark, "kg_test_refresh")
    assert set(parts_second["sources"]) == set(parts_before["sources"])
    merged = merge_graph(t, "kg_test_refresh", NS)
    assert Counter(tuple(r) for r in merged.collect()) == first
    # Nothing changed, so the merge kept every source's triples as they were.
    assert stored_state(spark, "kg_test_refresh") == parts_second


def test_merge_rewrites_only_changed_sources(spark, data_dir):
    small = Tables(spark, data_dir + "/sf0.001")
    refresh_graph(small, "kg_test_merge", NS)
    before = stored_state(spark, "kg_test_merge")
    lineage = small("table_lineage")
    changed = small.with_overrides(table_lineage=lineage.limit(10))
    merged = merge_graph(changed, "kg_test_merge", NS)
    after = stored_state(spark, "kg_test_merge")
    assert after["table"] == before["table"]
    after, before = after["sources"], before["sources"]
    assert after["table_lineage"]["load"] != before["table_lineage"]["load"]
    assert all(after[g] == before[g] for g in after if g != "table_lineage")
    full = refresh_graph(changed, "kg_test_merge_full", NS)
    assert Counter(tuple(r) for r in merged.collect()) == Counter(tuple(r) for r in full.collect())


def test_keyed_table_merge_is_idempotent(spark):
    kt = KeyedTable(spark, "kt_test_newest", newest_by_key(["k"], "t"), ["k"], buckets=4)
    batch = spark.createDataFrame([("a", 1, "x"), ("a", 2, "y"), ("b", 1, "z")], "k string, t int, v string")
    kt.merge(batch)
    once = sorted(tuple(r) for r in spark.table("kt_test_newest").collect())
    kt.merge(batch)
    kt.merge(spark.createDataFrame([("a", 0, "old")], "k string, t int, v string"))
    assert sorted(tuple(r) for r in spark.table("kt_test_newest").collect()) == once == [("a", 2, "y"), ("b", 1, "z")]


def test_file_replaced_under_its_name_changes_the_fingerprint(spark, tmp_path):
    path = tmp_path / "some table.parquet"
    pd.DataFrame({"k": [1, 2]}).to_parquet(path)
    before = source_fingerprint(spark.read.parquet(str(path)))
    assert source_fingerprint(spark.read.parquet(str(path))) == before
    pd.DataFrame({"k": [1, 3]}).to_parquet(path)
    assert source_fingerprint(spark.read.parquet(str(path))) != before
