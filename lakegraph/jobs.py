"""Job entry points: each takes (spark, root) and returns a DataFrame.

``root`` is a folder holding the metadata tables as ``<name>.parquet``. Jobs
over the knowledge graph plan it straight from those tables, building only
the predicates the job needs; ``NS`` is the default namespace.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegraph.functions.terms import DEFAULT_NS
from lakegraph.operators import paths
from lakegraph.plans import activity_reports as ar
from lakegraph.plans import catalog_reports as cr
from lakegraph.plans import graph as graph_plan
from lakegraph.plans import graph_reports as gr
from lakegraph.plans import access, audit, handover, identifiers, incidents, inference, learning
from lakegraph.plans import lineage, metadata, privileges
from lakegraph.plans import similarity, statement_tables, vocabulary
from lakegraph.sources.tables import Tables
from lakegraph.streaming import jobs as streaming
from lakegraph.sinks.ntriples import ntriples_lines, write_ntriples
from lakegraph.sources.users import flatten_users, read_directory

NS = DEFAULT_NS


def _graph(spark: SparkSession, root: str, include_columns: bool = False) -> graph_plan.SourceGraph:
    return graph_plan.source_graph(spark, root, NS, include_columns)


# ------------------------------------------------------------------ mappings


def _mapping(name: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return metadata.mapping_triples(Tables(spark, root), name, NS)

    job.__name__ = f"kg_{name}"
    job.__doc__ = f"Triples of the '{name}' mapping."
    return job


kg_metastores = _mapping("metastores")
kg_catalogs = _mapping("catalogs")
kg_schemata = _mapping("schemata")
kg_tables = _mapping("tables")
kg_columns = _mapping("columns")
kg_volumes = _mapping("volumes")
kg_query_history = _mapping("query_history")
kg_warehouses = _mapping("warehouses")
kg_clusters = _mapping("clusters")
kg_users = _mapping("users")
kg_dataflows = _mapping("pipelines")
kg_notebook_to_table = _mapping("notebook_to_table")
kg_query_to_table = _mapping("query_to_table")
kg_dataflow_to_table = _mapping("pipeline_to_table")
kg_workspaces = _mapping("workspaces")


def users_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Flattened users table read from the raw directory with its declared schema."""
    return flatten_users(read_directory(spark, f"{root.rstrip('/')}/user_directory.parquet"))


def graph_triples(spark: SparkSession, root: str) -> DataFrame:
    """The full graph as a lazily planned bag of triples (no columns mapping)."""
    return metadata.graph_triples(Tables(spark, root), NS)


def graph_build(
    spark: SparkSession, root: str, table: str = "knowledge_graph", include_columns: bool = False, ns: str = NS
) -> DataFrame:
    """Full refresh: store the graph as a table (new version, view switched at the end)."""
    return graph_plan.refresh_graph(Tables(spark, root), table, ns, include_columns)


def graph_custom_mappings(
    spark: SparkSession,
    root: str,
    table: str = "knowledge_graph_extended",
    ns: str = NS,
    full_names: dict[str, str] | None = None,
) -> DataFrame:
    """Full refresh with the mappings that users declare in ``mapping_rules``, beside the built-in ones.

    ``full_names`` gives sources that lie elsewhere in the catalog by their full names.
    Rejected rules and their reasons are stored as ``<table>_rejected_rules``.
    """
    tables = Tables(spark, root, full_names=full_names)
    return graph_plan.refresh_with_rules(tables, tables("mapping_rules"), table, ns)


def mapping_views(spark: SparkSession, root: str) -> DataFrame:
    """Publish every mapping as a view named kg_<mapping> and read the graph back through them."""
    names = graph_plan.publish_mapping_views(Tables(spark, root), NS)
    out = spark.table(names[0])
    for n in names[1:]:
        out = out.unionByName(spark.table(n))
    return out


def graph_distinct(spark: SparkSession, root: str) -> DataFrame:
    """The graph as a set: every distinct triple of the full refresh once."""
    return graph_plan.graph_distinct(_graph(spark, root))


# ------------------------------------------------------------------ graph reports


def catalog_readers(spark: SparkSession, root: str) -> DataFrame:
    """Per catalog: distinct queries reading its tables and distinct users who ran them."""
    return gr.catalog_readers(_graph(spark, root), NS)


def match_graph(spark: SparkSession, root: str) -> DataFrame:
    """Bindings of ?q queryReadTable ?t . ?t tableInSchema ?s . ?s inCatalog ?c."""
    return gr.query_table_containers(_graph(spark, root), NS)


def tables_per_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Per catalog name, the distinct tables reached by table -> schema -> catalog links."""
    return gr.tables_per_catalog(_graph(spark, root), NS)


def match_pattern(spark: SparkSession, root: str) -> DataFrame:
    """Bindings of (?q executedBy ?u): which user ran each query."""
    return gr.query_users(_graph(spark, root), NS)


def user_table_reads(spark: SparkSession, root: str) -> DataFrame:
    """Per user, the distinct tables and queries of the saved-query statements they ran."""
    return gr.user_table_reads(_graph(spark, root), NS)


def compute_usage(spark: SparkSession, root: str) -> DataFrame:
    """Per warehouse or cluster, the distinct queries that ran on it and their distinct users."""
    return gr.compute_usage(_graph(spark, root), NS)


def table_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Per table, distinct reading and writing actors and the number of read triples."""
    return gr.table_popularity(_graph(spark, root), NS)


def top_read_tables(spark: SparkSession, root: str) -> DataFrame:
    """The ten tables read by the most distinct actors (ties by IRI)."""
    return gr.top_read_tables(_graph(spark, root), NS)


def multi_writer_tables(spark: SparkSession, root: str) -> DataFrame:
    """Tables written by two or more actors, with how many kinds of actor write them."""
    return gr.multi_writer_tables(_graph(spark, root), NS)


def match_path(spark: SparkSession, root: str) -> DataFrame:
    """Per user, the catalogs whose data may be in the tables of their queries, directly or through pipelines."""
    p = lambda name: paths.link(NS + name)
    fed_by = ~p("pipelineWriteTable") / p("pipelineReadTable")
    used = ~p("executedBy") / (p("queryReadTable") | p("queryWriteTable"))
    return paths.match_path(_graph(spark, root), used / fed_by.any() / p("tableInSchema") / p("inCatalog"))


def query_runs(spark: SparkSession, root: str) -> DataFrame:
    """Which user ran each query, and on which compute where that is known."""
    return gr.query_runs(_graph(spark, root), NS)


def idle_users(spark: SparkSession, root: str) -> DataFrame:
    """Users of the directory who never ran a query."""
    return gr.idle_users(_graph(spark, root), NS)


def unread_tables(spark: SparkSession, root: str) -> DataFrame:
    """Tables that no notebook, query or pipeline reads."""
    return gr.unread_tables(_graph(spark, root), NS)


def table_owner_users(spark: SparkSession, root: str) -> DataFrame:
    """Every table's owner e-mail with the directory users holding that e-mail, if any."""
    return gr.table_owner_users(_graph(spark, root), NS)


def predicate_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Per predicate: triples, distinct subjects and distinct objects (planner statistics)."""
    return gr.predicate_statistics(_graph(spark, root))


def class_instance_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per asserted class: distinct instances and type assertions."""
    return gr.class_instance_counts(_graph(spark, root))


def entity_degree(spark: SparkSession, root: str) -> DataFrame:
    """Out- and in-degree of every node, to find hubs and isolated entities."""
    return gr.entity_degree(_graph(spark, root), NS)


def iri_entities(spark: SparkSession, root: str) -> DataFrame:
    """Every entity IRI the mappings make (columns included) with its kind."""
    return gr.iri_entities(_graph(spark, root, include_columns=True), NS)


def dangling_links(spark: SparkSession, root: str) -> DataFrame:
    """Link triples whose target is never described as a subject."""
    return gr.dangling_links(_graph(spark, root), NS)


def lineage_edges(spark: SparkSession, root: str) -> DataFrame:
    """Table-to-table flow edges: an actor read the first table and wrote the second."""
    return gr.lineage_edges(_graph(spark, root), NS)


# ------------------------------------------------------------------ source reports


def schema_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Per schema: tables, views, volumes and columns it holds."""
    return cr.schema_inventory(Tables(spark, root))


def column_type_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per catalog and normalised data type: columns and tables using it."""
    return cr.column_type_profile(Tables(spark, root))


def user_profiles(spark: SparkSession, root: str) -> DataFrame:
    """One clean row per directory user with normalised e-mails and group names."""
    return cr.user_profiles(Tables(spark, root))


def dataflows_latest(spark: SparkSession, root: str) -> DataFrame:
    """Newest version of each pipeline from its change history."""
    return cr.dataflows_latest(Tables(spark, root))


def clusters_latest(spark: SparkSession, root: str) -> DataFrame:
    """Current cluster inventory: newest version of each cluster not deleted."""
    return cr.clusters_latest(Tables(spark, root))


def warehouses_latest(spark: SparkSession, root: str) -> DataFrame:
    """Current warehouse inventory: newest version of each warehouse not deleted."""
    return cr.warehouses_latest(Tables(spark, root))


def dataflow_change_history(spark: SparkSession, root: str) -> DataFrame:
    """Validity interval of every pipeline version."""
    return cr.dataflow_change_history(Tables(spark, root))


def warehouse_renames(spark: SparkSession, root: str) -> DataFrame:
    """Warehouses that carried more than one name, with first and last name."""
    return cr.warehouse_renames(Tables(spark, root))


def owners_without_user(spark: SparkSession, root: str) -> DataFrame:
    """Owner and creator e-mails that match no directory user."""
    return cr.owners_without_user(Tables(spark, root))


def workspace_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per workspace: statements, users, compute, pipelines and lineage events."""
    return cr.workspace_summary(Tables(spark, root))


def query_outcomes_by_compute(spark: SparkSession, root: str) -> DataFrame:
    """Per compute resource: how final statements ended and the time they used."""
    return ar.query_outcomes_by_compute(Tables(spark, root))


def query_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate p50, p90 and p99 duration of finished statements per warehouse."""
    return ar.query_duration_quantiles(Tables(spark, root))


def lineage_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per day and actor kind: lineage events, tables touched and actors."""
    return ar.lineage_daily_activity(Tables(spark, root))


def stale_tables(spark: SparkSession, root: str) -> DataFrame:
    """Tables without lineage reads or writes in the 30 days before the reference time."""
    return ar.stale_tables(Tables(spark, root))


def table_workspace_spread(spark: SparkSession, root: str) -> DataFrame:
    """Per source table: how many workspaces and actors read it."""
    return ar.table_workspace_spread(Tables(spark, root))


def distinct_readers_approx(spark: SparkSession, root: str) -> DataFrame:
    """Sketch estimate of distinct reading actors per table."""
    return ar.distinct_readers_approx(Tables(spark, root))


def heavy_hitter_tables(spark: SparkSession, root: str) -> DataFrame:
    """Tables read in at least 1% of lineage rows, with their counts."""
    return ar.heavy_hitter_tables(Tables(spark, root))


def iri_collisions(spark: SparkSession, root: str) -> DataFrame:
    """IRIs that two or more distinct source key tuples map to."""
    return identifiers.iri_collisions(Tables(spark, root), NS)


# ------------------------------------------------------------------ vocabulary and inference


def vocabulary_triples(spark: SparkSession, root: str) -> DataFrame:
    """The vocabulary as triples, published beside the graph, with how often the graph uses each subject."""
    terms = vocabulary.vocabulary_triples(spark, NS)
    return terms.join(gr.term_uses(_graph(spark, root)), F.col("s") == F.col("term"), "left").select(
        "s", "p", "o", F.coalesce("uses", F.lit(0)).alias("uses")
    )


def infer_superproperties(spark: SparkSession, root: str) -> DataFrame:
    """Each triple restated under every ancestor property (rdfs7)."""
    return inference.superproperties(_graph(spark, root), NS)


def infer_domain_range(spark: SparkSession, root: str) -> DataFrame:
    """Types entailed by property domains and ranges (rdfs2, rdfs3)."""
    return inference.domain_range_types(_graph(spark, root), NS)


def infer_supertypes(spark: SparkSession, root: str) -> DataFrame:
    """Ancestor classes of every asserted or entailed type (rdfs9)."""
    return inference.supertypes(_graph(spark, root), NS)


def infer_all(spark: SparkSession, root: str, table: str = "knowledge_graph_entailed") -> DataFrame:
    """Entailed graph as a set, stored as its own table (new version, view switched at the end)."""
    return graph_plan.store_graph(
        inference.entail(_graph(spark, root), NS), table, "Knowledge graph with its RDFS entailments"
    )


def classify_privileges(spark: SparkSession, root: str) -> DataFrame:
    """Every granted privilege label with its vocabulary class and action."""
    return privileges.classify_privileges(Tables(spark, root), NS)


def principal_privileges(spark: SparkSession, root: str) -> DataFrame:
    """Per principal and action: securables granted and grant rows."""
    return privileges.principal_privileges(Tables(spark, root), NS)


def graph_audit(spark: SparkSession, root: str) -> DataFrame:
    """Undeclared predicates, unused declared properties and dangling links per predicate."""
    return audit.graph_audit(_graph(spark, root, include_columns=True), NS)


def containment_paths(spark: SparkSession, root: str) -> DataFrame:
    """Every container of every object (column, table, schema, catalog) with hop counts."""
    return audit.containment_paths(_graph(spark, root, include_columns=True), NS)


def export_ntriples(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write the distinct graph as N-Triples text files and return the written lines.

    Without ``path`` the files go to a new folder under the session's warehouse.
    """
    import uuid

    if path is None:
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        path = f"{base}/knowledge_graph_ntriples/{uuid.uuid4().hex}"
    write_ntriples(ntriples_lines(_graph(spark, root).triples(), NS), path)
    return spark.read.text(path).select(F.col("value").alias("line"))


# ------------------------------------------------------------------ lineage analysis

CORE_CALENDAR = ("core", "reference", "calendar_days")


def lineage_downstream(spark: SparkSession, root: str) -> DataFrame:
    """Impact analysis: tables downstream of the shared calendar table, with least hops."""
    e = lineage.edges(_graph(spark, root), NS)
    return lineage.downstream(e, lineage.table_seed(spark, NS, *CORE_CALENDAR))


def lineage_upstream(spark: SparkSession, root: str) -> DataFrame:
    """Provenance: tables upstream of the most-written table, with least hops."""
    e = lineage.edges(_graph(spark, root), NS)
    return lineage.upstream(e, lineage.most_written_table(e))


def lineage_closure(spark: SparkSession, root: str) -> DataFrame:
    """All (upstream, downstream) table pairs with a path between them, with least hops."""
    return lineage.closure(lineage.edges(_graph(spark, root), NS))


def lineage_components(spark: SparkSession, root: str) -> DataFrame:
    """Weakly connected lineage components with their smallest table and size."""
    return lineage.with_numbers(_graph(spark, root), NS, lineage.components, "table_iri", "component")


def lineage_cycles(spark: SparkSession, root: str) -> DataFrame:
    """Tables on directed lineage cycles with their strongly connected group."""
    return lineage.with_numbers(_graph(spark, root), NS, lineage.cycles, "table_iri", "scc")


def table_pagerank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of tables over the lineage edges."""
    return lineage.with_numbers(_graph(spark, root), NS, lineage.pagerank, "table_iri")


def lineage_link_prediction(spark: SparkSession, root: str) -> DataFrame:
    """Table flows that statement texts state but lineage lacks, with a calibrated score."""
    t = Tables(spark, root)
    e = lineage.edges(_graph(spark, root), NS)
    return lineage.suggested_edges(lineage.statement_flows(t, NS), e)


def lineage_layers(spark: SparkSession, root: str) -> DataFrame:
    """Depth of each table from the root tables of the lineage graph."""
    return lineage.with_numbers(_graph(spark, root), NS, lineage.layers, "table_iri")


def incident_impact(
    spark: SparkSession,
    root: str,
    table: str = ".".join(CORE_CALENDAR),
    start: dt.datetime = dt.datetime(2026, 9, 15, tzinfo=dt.timezone.utc),
) -> DataFrame:
    """After ``table`` went bad at ``start``: every table that bad data has reached, and since when."""
    return incidents.incident_impact(Tables(spark, root), table, start)


# ------------------------------------------------------------------ use of tables


def unused_access(spark: SparkSession, root: str) -> DataFrame:
    """Per user: tables they may select from, have read, and may read but never did."""
    return access.unused_access(Tables(spark, root))


def leaver_holdings(spark: SparkSession, root: str) -> DataFrame:
    """Everything that users who left still own, run or hold grants on."""
    return handover.leaver_holdings(Tables(spark, root), NS)


def statement_table_use(spark: SparkSession, root: str) -> DataFrame:
    """Tables that finished statements name in their text, and whether lineage recorded that use."""
    return statement_tables.statement_table_use(Tables(spark, root))


# ------------------------------------------------------------------ streaming


def lineage_stream_triples(spark: SparkSession, root: str) -> DataFrame:
    """Lineage mapped to link triples as it arrives, appended to a triple table."""
    return streaming.lineage_stream_triples(spark, root, NS)


def query_history_stream_triples(spark: SparkSession, root: str) -> DataFrame:
    """Query history mapped to query triples as it arrives."""
    return streaming.query_history_stream_triples(spark, root, NS)


def lineage_hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Hourly distinct lineage events per written table, maintained from the stream."""
    return streaming.lineage_hourly_counts(spark, root)


def lineage_edge_state(spark: SparkSession, root: str) -> DataFrame:
    """Per actor and table pair: first and last flow time and events, from the stream."""
    return streaming.lineage_edge_state(spark, root)


def query_stream_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Newest row per statement, merged into a keyed table as history streams in."""
    return streaming.query_stream_dedup(spark, root)


def dataflows_current_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Current pipelines merged from change rows as they arrive; deleted ones removed."""
    return streaming.dataflows_current_upsert(spark, root)


def lineage_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Per day and workspace: how much lineage had arrived when the day closed, from two streams."""
    return streaming.lineage_completeness(spark, root)


# ------------------------------------------------------------------ learning


def query_failure_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Failure probability of held-out statements from a model trained on the rest."""
    return learning.query_failure_classifier(Tables(spark, root))


def entity_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """A vector per linked graph entity from factorizing the link graph."""
    return learning.entity_embeddings(_graph(spark, root), NS)


def entity_similarity(
    spark: SparkSession, root: str, as_of: dt.datetime = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)
) -> DataFrame:
    """A vector per entity of the graph as lineage stood at ``as_of``, and its ten most similar ones."""
    return similarity.entity_similarity(similarity.graph_before(Tables(spark, root), as_of, NS), NS)
