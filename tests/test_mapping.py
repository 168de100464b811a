from collections import Counter

from pyspark.sql import functions as F

from lakegraph.functions.terms import RDF_TYPE
from lakegraph.operators.mapping import Mapping, map_triples
from lakegraph.plans import metadata
from lakegraph.sources.tables import Tables

NS = "http://example.org/kg/"


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_null_objects_dropped_and_duplicates_kept(spark):
    df = spark.createDataFrame([("1", "n"), ("1", "n"), ("2", None)], "id string, name string")
    m = Mapping(subject=F.concat(F.lit("e/"), "id"), rdf_type="C", pairs=(("name", F.col("name")),))
    got = rows(map_triples(df, m))
    assert got == Counter({("e/1", RDF_TYPE, "C"): 2, ("e/1", "name", "n"): 2, ("e/2", RDF_TYPE, "C"): 1})


def test_multivalued_emails_null_empty_and_null_elements(spark):
    # Made-up directory rows for the test.
    df = spark.createDataFrame(
        [("1", None), ("2", []), ("3", ["a@x", None, "b@x"])], "id string, emails array<string>"
    )
    got = rows(metadata.map_rows(df, ["users"], NS))
    emails = [k for k in got if k[1] == NS + "userEmail"]
    types = [k for k in got if k[1] == RDF_TYPE]
    assert sorted(e[2] for e in emails) == ["a@x", "b@x"]
    assert len(types) == 3 and sum(1 for k in got if k[1] == NS + "userId") == 3


def test_compute_link_prefers_warehouse_then_cluster(spark):
    df = spark.createDataFrame(
        [("w", "s1", "u", ("WAREHOUSE", "wh", "cl")), ("w", "s2", "u", ("CLUSTER", None, "cl")),
         ("w", "s3", None, ("X", None, None))],
        "workspace_id string, statement_id string, executed_by_user_id string, "
        "compute struct<type:string,warehouse_id:string,cluster_id:string>",
    )
    got = metadata.map_rows(df, ["query_history"], NS)
    d = {(r.s, r.p): r.o for r in got.collect()}
    assert got.filter(F.col("p") == NS + "queryCompute").count() == 2
    assert d[(NS + "query/w/s1", NS + "queryCompute")] == NS + "warehouse/w/wh"
    assert d[(NS + "query/w/s2", NS + "queryCompute")] == NS + "cluster/w/cl"
    assert (NS + "query/w/s3", NS + "queryCompute") not in d
    assert d[(NS + "query/w/s3", NS + "executedBy")] == NS + "user/null"


def test_lineage_guards(spark):
    schema = (
        "workspace_id string, statement_id string, source_table_catalog string, source_table_schema string, "
        "source_table_name string, target_table_catalog string, target_table_schema string, "
        "target_table_name string, entity_metadata struct<notebook_id:string,sql_query_id:string,"
        "dlt_pipeline_info:struct<dlt_pipeline_id:string,dlt_update_id:string>>"
    )
    df = spark.createDataFrame(
        [
            ("w", "st", "c", "s", "t", None, None, None, (None, None, None)),  # statement only: no triple
            ("w", None, "c", "s", "t", None, None, None, (None, None, (None, "u"))),  # pipeline id NULL
            ("w", "st", None, None, None, "c", "s", "t2", ("nb", "sq", None)),
        ],
        schema,
    )
    t = Tables(spark, overrides={"table_lineage": df})
    got = rows(metadata.graph_triples(t, NS, names=["notebook_to_table", "query_to_table", "pipeline_to_table"]))
    assert got == Counter(
        {
            (NS + "pipeline/w/null", NS + "pipelineReadTable", NS + "table/c/s/t"): 1,
            (NS + "notebook/w/nb", NS + "notebookWriteTable", NS + "table/c/s/t2"): 1,
            (NS + "query/w/st", NS + "queryWriteTable", NS + "table/c/s/t2"): 1,
        }
    )


def test_plain_mapping_has_no_exchange_and_no_python(spark, data_dir):
    df = metadata.mapping_triples(Tables(spark, data_dir + "/sf0.001"), "tables", NS)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_lineage_mappings_share_one_scan(spark, data_dir):
    g = metadata.graph_triples(
        Tables(spark, data_dir + "/sf0.001"), NS, names=["notebook_to_table", "query_to_table", "pipeline_to_table"]
    )
    plan = g._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1


def test_predicate_pruning_reads_only_needed_source(spark, data_dir):
    g = metadata.graph_triples(Tables(spark, data_dir + "/sf0.001"), NS, predicates=[NS + "inCatalog"])
    plan = g._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1 and "schema_info" in plan
