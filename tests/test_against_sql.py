"""Every job with a reference SQL statement must return the same bag of rows as DuckDB."""

import os

import pytest

import oracle
from lakegraph import jobs
from lakegraph.plans import graph_sql as G
from lakegraph.plans import reports_sql as R
from lakegraph.plans import semantics_sql as X
from lakegraph.streaming import streams_sql as S

CASES = {
    "kg_metastores": G.MAPPING_SQL["metastores"],
    "kg_catalogs": G.MAPPING_SQL["catalogs"],
    "kg_schemata": G.MAPPING_SQL["schemata"],
    "kg_tables": G.MAPPING_SQL["tables"],
    "kg_columns": G.MAPPING_SQL["columns"],
    "kg_volumes": G.MAPPING_SQL["volumes"],
    "kg_query_history": G.MAPPING_SQL["query_history"],
    "kg_warehouses": G.MAPPING_SQL["warehouses"],
    "kg_clusters": G.MAPPING_SQL["clusters"],
    "kg_users": G.MAPPING_SQL["users"],
    "kg_dataflows": G.MAPPING_SQL["pipelines"],
    "kg_notebook_to_table": G.MAPPING_SQL["notebook_to_table"],
    "kg_query_to_table": G.MAPPING_SQL["query_to_table"],
    "kg_dataflow_to_table": G.MAPPING_SQL["pipeline_to_table"],
    "kg_workspaces": G.MAPPING_SQL["workspaces"],
    "graph_build": G.GRAPH_SQL,
    "graph_distinct": G.GRAPH_DISTINCT_SQL,
    "catalog_readers": G.CATALOG_READERS_SQL,
    "tables_per_catalog": G.TABLES_PER_CATALOG_SQL,
    "match_pattern": G.MATCH_PATTERN_SQL,
    "user_table_reads": G.USER_TABLE_READS_SQL,
    "compute_usage": G.COMPUTE_USAGE_SQL,
    "table_popularity": G.TABLE_POPULARITY_SQL,
    "top_read_tables": G.TOP_READ_TABLES_SQL,
    "multi_writer_tables": G.MULTI_WRITER_TABLES_SQL,
    "unread_tables": G.UNREAD_TABLES_SQL,
    "table_owner_users": G.TABLE_OWNER_USERS_SQL,
    "predicate_statistics": G.PREDICATE_STATISTICS_SQL,
    "class_instance_counts": G.CLASS_INSTANCE_COUNTS_SQL,
    "entity_degree": G.ENTITY_DEGREE_SQL,
    "iri_entities": G.IRI_ENTITIES_SQL,
    "dangling_links": G.DANGLING_LINKS_SQL,
    "lineage_edges": G.LINEAGE_EDGES_SQL,
    "match_graph": G.QUERY_TABLE_CONTAINERS_SQL,
    "query_runs": G.QUERY_RUNS_SQL,
    "idle_users": G.IDLE_USERS_SQL,
    "mapping_views": G.MAPPING_VIEWS_SQL,
    "graph_triples": G.GRAPH_SQL,
    "users_ingest": R.USERS_INGEST_SQL,
    "schema_inventory": R.SCHEMA_INVENTORY_SQL,
    "column_type_profile": R.COLUMN_TYPE_PROFILE_SQL,
    "user_profiles": R.USER_PROFILES_SQL,
    "clusters_latest": R.CLUSTERS_LATEST_SQL,
    "warehouses_latest": R.WAREHOUSES_LATEST_SQL,
    "dataflow_change_history": R.DATAFLOW_CHANGE_HISTORY_SQL,
    "warehouse_renames": R.WAREHOUSE_RENAMES_SQL,
    "owners_without_user": R.OWNERS_WITHOUT_USER_SQL,
    "workspace_summary": R.WORKSPACE_SUMMARY_SQL,
    "query_outcomes_by_compute": R.QUERY_OUTCOMES_BY_COMPUTE_SQL,
    "lineage_daily_activity": R.LINEAGE_DAILY_ACTIVITY_SQL,
    "stale_tables": R.STALE_TABLES_SQL,
    "table_workspace_spread": R.TABLE_WORKSPACE_SPREAD_SQL,
    "leaver_holdings": R.LEAVER_HOLDINGS_SQL,
    "iri_collisions": R.IRI_COLLISIONS_SQL,
    "infer_superproperties": X.INFER_SUPERPROPERTIES_SQL,
    "infer_domain_range": X.INFER_DOMAIN_RANGE_SQL,
    "infer_supertypes": X.INFER_SUPERTYPES_SQL,
    "infer_all": X.INFER_ALL_SQL,
    "classify_privileges": X.CLASSIFY_PRIVILEGES_SQL,
    "principal_privileges": X.PRINCIPAL_PRIVILEGES_SQL,
    "graph_audit": X.GRAPH_AUDIT_SQL,
    "containment_paths": X.CONTAINMENT_PATHS_SQL,
    "export_ntriples": X.EXPORT_NTRIPLES_SQL,
    "lineage_downstream": X.LINEAGE_DOWNSTREAM_SQL,
    "lineage_upstream": X.LINEAGE_UPSTREAM_SQL,
    "lineage_closure": X.LINEAGE_CLOSURE_SQL,
    "lineage_components": X.LINEAGE_COMPONENTS_SQL,
    "lineage_cycles": X.LINEAGE_CYCLES_SQL,
    "lineage_layers": X.LINEAGE_LAYERS_SQL,
    "lineage_stream_triples": S.LINEAGE_STREAM_TRIPLES_SQL,
    "query_history_stream_triples": S.QUERY_HISTORY_STREAM_TRIPLES_SQL,
    "lineage_hourly_counts": S.LINEAGE_HOURLY_COUNTS_SQL,
    "lineage_edge_state": S.LINEAGE_EDGE_STATE_SQL,
    "query_stream_dedup": S.QUERY_STREAM_DEDUP_SQL,
}

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    if not os.path.isdir(root):
        pytest.skip(f"no {folder} tables")
    got = oracle.spark_rows(getattr(jobs, name)(spark, root))
    want = oracle.duck_rows(oracle.duck(root), CASES[name])
    assert got == want, oracle.diff(got, want)
