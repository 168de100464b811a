"""Reference SQL (DuckDB dialect) stating what the graph and its reports return.

These texts are independent, hand-written statements of the mappings and the
graph reports over the metadata tables (registered as views under their
names). Tests run them in DuckDB and compare with the Spark jobs. DuckDB's
``url_encode`` follows RFC 3986, so ``ENC`` rewrites it into form encoding
(space to '+', '*' kept, '~' encoded). ``||`` propagates NULL, so every key
part is wrapped in ``coalesce(.., 'null')``.
"""

from __future__ import annotations

NS = "http://example.org/kg/"
RDF_TYPE = "http://www.w3.org/1999/02/22-rdf-syntax-ns#type"


def _enc(x: str) -> str:
    return f"coalesce(replace(replace(replace(url_encode({x}), '%20', '+'), '%2A', '*'), '~', '%7E'), 'null')"


def _k(x: str) -> str:
    return f"coalesce(CAST({x} AS VARCHAR), 'null')"


_N = f"'{NS}'"
_T = f"'{RDF_TYPE}'"


def _table_iri(c: str, s: str, t: str) -> str:
    return f"{_N} || 'table/' || {_enc(c)} || '/' || {_enc(s)} || '/' || {_enc(t)}"


def _lineage(subject: str, read: str, write: str, where: str) -> str:
    src = f"CASE WHEN source_table_name IS NOT NULL THEN {_table_iri('source_table_catalog', 'source_table_schema', 'source_table_name')} END"
    tgt = f"CASE WHEN target_table_name IS NOT NULL THEN {_table_iri('target_table_catalog', 'target_table_schema', 'target_table_name')} END"
    return f"""
SELECT {subject} AS s, v.p, v.o FROM table_lineage,
  LATERAL (VALUES ({_N} || '{read}', {src}), ({_N} || '{write}', {tgt})) v(p, o)
WHERE {where} AND v.o IS NOT NULL"""


# Triples of each mapping, one SELECT each (bag semantics, NULL objects dropped).
MAPPING_SQL = {
    "metastores": f"""
SELECT {_N} || 'metastore/' || {_k('metastore_id')} AS s, v.p, v.o FROM metastores,
  LATERAL (VALUES ({_T}, {_N} || 'Metastore'),
                  ({_N} || 'metastoreId', metastore_id),
                  ({_N} || 'metastoreName', metastore_name),
                  ({_N} || 'metastoreRegion', 'region/' || {_k('cloud')} || '/' || {_k('region')})) v(p, o)
WHERE v.o IS NOT NULL""",
    "catalogs": f"""
SELECT {_N} || 'catalog/' || {_enc('catalog_name')} AS s, v.p, v.o FROM catalog_info,
  LATERAL (VALUES ({_T}, {_N} || 'Catalog'),
                  ({_N} || 'catalogName', catalog_name),
                  ({_N} || 'catalogOwnerEmail', catalog_owner)) v(p, o)
WHERE v.o IS NOT NULL""",
    "schemata": f"""
SELECT {_N} || 'schema/' || {_enc('catalog_name')} || '/' || {_enc('schema_name')} AS s, v.p, v.o FROM schema_info,
  LATERAL (VALUES ({_T}, {_N} || 'Schema'),
                  ({_N} || 'schemaName', schema_name),
                  ({_N} || 'schemaOwnerEmail', schema_owner),
                  ({_N} || 'inCatalog', {_N} || 'catalog/' || {_enc('catalog_name')})) v(p, o)
WHERE v.o IS NOT NULL""",
    "tables": f"""
SELECT {_table_iri('table_catalog', 'table_schema', 'table_name')} AS s, v.p, v.o FROM table_info,
  LATERAL (VALUES ({_T}, {_N} || 'Table'),
                  ({_N} || 'tableName', table_name),
                  ({_N} || 'tableType', table_type),
                  ({_N} || 'tableOwnerEmail', table_owner),
                  ({_N} || 'tableInSchema', {_N} || 'schema/' || {_enc('table_catalog')} || '/' || {_enc('table_schema')})) v(p, o)
WHERE v.o IS NOT NULL""",
    "columns": f"""
WITH c AS (
  SELECT table_catalog, table_schema, table_name, e.column_name AS column_name, e.data_type AS data_type
  FROM (SELECT table_catalog, table_schema, table_name, unnest(columns) AS e FROM table_info)
)
SELECT {_N} || 'column/' || {_enc('table_catalog')} || '/' || {_enc('table_schema')} || '/' || {_enc('table_name')} || '/' || {_enc('column_name')} AS s, v.p, v.o FROM c,
  LATERAL (VALUES ({_T}, {_N} || 'Column'),
                  ({_N} || 'columnName', column_name),
                  ({_N} || 'columnDataType', data_type),
                  ({_N} || 'inTable', {_table_iri('table_catalog', 'table_schema', 'table_name')})) v(p, o)
WHERE v.o IS NOT NULL""",
    "volumes": f"""
SELECT {_N} || 'volume/' || {_enc('volume_catalog')} || '/' || {_enc('volume_schema')} || '/' || {_enc('volume_name')} AS s, v.p, v.o FROM volume_info,
  LATERAL (VALUES ({_T}, {_N} || 'Volume'),
                  ({_N} || 'volumeName', volume_name),
                  ({_N} || 'volumeOwnerEmail', volume_owner),
                  ({_N} || 'volumeInSchema', {_N} || 'schema/' || {_enc('volume_catalog')} || '/' || {_enc('volume_schema')})) v(p, o)
WHERE v.o IS NOT NULL""",
    "query_history": f"""
SELECT {_N} || 'query/' || {_k('workspace_id')} || '/' || {_k('statement_id')} AS s, v.p, v.o FROM query_history,
  LATERAL (VALUES ({_T}, {_N} || 'Query'),
                  ({_N} || 'statementId', statement_id),
                  ({_N} || 'executedBy', {_N} || 'user/' || {_k('executed_by_user_id')}),
                  ({_N} || 'executedInWorkspace', {_N} || 'workspace/' || {_k('workspace_id')}),
                  ({_N} || 'queryCompute',
                     CASE WHEN compute.warehouse_id IS NOT NULL
                            THEN {_N} || 'warehouse/' || {_k('workspace_id')} || '/' || compute.warehouse_id
                          WHEN compute.cluster_id IS NOT NULL
                            THEN {_N} || 'cluster/' || {_k('workspace_id')} || '/' || compute.cluster_id END)) v(p, o)
WHERE v.o IS NOT NULL""",
    "warehouses": f"""
SELECT {_N} || 'warehouse/' || {_k('workspace_id')} || '/' || {_k('warehouse_id')} AS s, v.p, v.o FROM warehouses,
  LATERAL (VALUES ({_T}, {_N} || 'Warehouse'),
                  ({_N} || 'warehouseId', warehouse_id),
                  ({_N} || 'warehouseName', warehouse_name),
                  ({_N} || 'warehouseInWorkspace', {_N} || 'workspace/' || {_k('workspace_id')})) v(p, o)
WHERE v.o IS NOT NULL""",
    "clusters": f"""
SELECT {_N} || 'cluster/' || {_k('workspace_id')} || '/' || {_k('cluster_id')} AS s, v.p, v.o FROM clusters,
  LATERAL (VALUES ({_T}, {_N} || 'Cluster'),
                  ({_N} || 'clusterId', cluster_id),
                  ({_N} || 'clusterName', cluster_name),
                  ({_N} || 'dbrVersion', dbr_version),
                  ({_N} || 'clusterOwnerEmail', owned_by),
                  ({_N} || 'clusterInWorkspace', {_N} || 'workspace/' || {_k('workspace_id')})) v(p, o)
WHERE v.o IS NOT NULL""",
    "users": f"""
SELECT {_N} || 'user/' || {_k('id')} AS s, {_T} AS p, {_N} || 'User' AS o FROM user_directory
UNION ALL
SELECT {_N} || 'user/' || {_k('id')}, {_N} || 'userId', id FROM user_directory WHERE id IS NOT NULL
UNION ALL
SELECT s, p, o FROM (
  SELECT {_N} || 'user/' || {_k('id')} AS s, {_N} || 'userEmail' AS p, unnest(emails).value AS o FROM user_directory
) WHERE o IS NOT NULL""",
    "pipelines": f"""
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY workspace_id, pipeline_id ORDER BY change_time DESC NULLS LAST) AS rn
    FROM pipeline_changes) WHERE rn = 1
)
SELECT {_N} || 'pipeline/' || {_k('workspace_id')} || '/' || {_k('pipeline_id')} AS s, v.p, v.o FROM latest,
  LATERAL (VALUES ({_T}, {_N} || 'Pipeline'),
                  ({_N} || 'pipelineId', pipeline_id),
                  ({_N} || 'pipelineName', name),
                  ({_N} || 'pipelineCreatorEmail', created_by),
                  ({_N} || 'pipelineRunAsEmail', run_as),
                  ({_N} || 'pipelineInWorkspace', {_N} || 'workspace/' || {_k('workspace_id')})) v(p, o)
WHERE v.o IS NOT NULL""",
    "notebook_to_table": _lineage(
        f"{_N} || 'notebook/' || {_k('workspace_id')} || '/' || {_k('entity_metadata.notebook_id')}",
        "notebookReadTable", "notebookWriteTable", "entity_metadata.notebook_id IS NOT NULL"),
    "query_to_table": _lineage(
        f"{_N} || 'query/' || {_k('workspace_id')} || '/' || {_k('statement_id')}",
        "queryReadTable", "queryWriteTable", "entity_metadata.sql_query_id IS NOT NULL"),
    "pipeline_to_table": _lineage(
        f"{_N} || 'pipeline/' || {_k('workspace_id')} || '/' || {_k('entity_metadata.dlt_pipeline_info.dlt_pipeline_id')}",
        "pipelineReadTable", "pipelineWriteTable", "entity_metadata.dlt_pipeline_info IS NOT NULL"),
    "workspaces": f"""
SELECT {_N} || 'workspace/' || {_k('workspace_id')} AS s, v.p, v.o FROM workspaces,
  LATERAL (VALUES ({_T}, {_N} || 'Workspace'),
                  ({_N} || 'workspaceName', workspace_name),
                  ({_N} || 'workspaceStatus', status)) v(p, o)
WHERE v.o IS NOT NULL""",
}

_DEFAULT = [n for n in MAPPING_SQL if n != "columns"]

GRAPH_SQL = "\nUNION ALL\n".join(f"SELECT s, p, o FROM ({MAPPING_SQL[n]})" for n in _DEFAULT)
GRAPH_WITH_COLUMNS_SQL = GRAPH_SQL + f"\nUNION ALL\nSELECT s, p, o FROM ({MAPPING_SQL['columns']})"


def over_graph(body: str, with_columns: bool = False) -> str:
    """Wrap a report over the graph ``g`` into one self-contained statement."""
    graph = GRAPH_WITH_COLUMNS_SQL if with_columns else GRAPH_SQL
    body = body.strip()
    if body[:14].upper() == "WITH RECURSIVE":
        return f"WITH RECURSIVE g AS ({graph}),\n{body[14:]}"
    if body[:4].upper() == "WITH":
        return f"WITH g AS ({graph}),\n{body[4:]}"
    return f"WITH g AS ({graph})\n{body}"


_LINKS = ", ".join(
    f"'{NS}{p}'"
    for p in (
        "inCatalog tableInSchema volumeInSchema inTable metastoreRegion executedBy executedInWorkspace "
        "queryCompute clusterInWorkspace pipelineInWorkspace warehouseInWorkspace notebookReadTable "
        "queryReadTable pipelineReadTable notebookWriteTable queryWriteTable pipelineWriteTable"
    ).split()
)

GRAPH_DISTINCT_SQL = over_graph("SELECT DISTINCT s, p, o FROM g")

CATALOG_READERS_SQL = over_graph(f"""
SELECT n.o AS catalog_name, count(DISTINCT qt.s) AS queries, count(DISTINCT qu.o) AS users
FROM g qt
JOIN g qu ON qu.s = qt.s AND qu.p = '{NS}executedBy'
JOIN g ts ON ts.s = qt.o AND ts.p = '{NS}tableInSchema'
JOIN g sc ON sc.s = ts.o AND sc.p = '{NS}inCatalog'
JOIN g n ON n.s = sc.o AND n.p = '{NS}catalogName'
WHERE qt.p = '{NS}queryReadTable'
GROUP BY n.o""")

TABLES_PER_CATALOG_SQL = over_graph(f"""
SELECT n.o AS catalog_name, count(DISTINCT ts.s) AS tables
FROM g ts
JOIN g sc ON sc.s = ts.o AND sc.p = '{NS}inCatalog'
JOIN g n ON n.s = sc.o AND n.p = '{NS}catalogName'
WHERE ts.p = '{NS}tableInSchema'
GROUP BY n.o""")

MATCH_PATTERN_SQL = over_graph(f"SELECT DISTINCT s AS q, o AS u FROM g WHERE p = '{NS}executedBy'")

QUERY_RUNS_SQL = over_graph(f"""
SELECT DISTINCT qu.s AS q, qu.o AS u, qc.o AS c
FROM g qu LEFT JOIN g qc ON qc.s = qu.s AND qc.p = '{NS}queryCompute'
WHERE qu.p = '{NS}executedBy'""")

IDLE_USERS_SQL = over_graph(f"""
SELECT DISTINCT s AS u FROM g
WHERE p = '{RDF_TYPE}' AND o = '{NS}User' AND s NOT IN (SELECT o FROM g WHERE p = '{NS}executedBy')""")

USER_TABLE_READS_SQL = over_graph(f"""
SELECT qu.o AS user_iri, count(DISTINCT qt.o) AS tables, count(DISTINCT qt.s) AS queries
FROM g qu JOIN g qt ON qt.s = qu.s AND qt.p = '{NS}queryReadTable'
WHERE qu.p = '{NS}executedBy'
GROUP BY qu.o""")

COMPUTE_USAGE_SQL = over_graph(f"""
SELECT qc.o AS compute_iri, count(DISTINCT qc.s) AS queries, count(DISTINCT qu.o) AS users
FROM g qc LEFT JOIN g qu ON qu.s = qc.s AND qu.p = '{NS}executedBy'
WHERE qc.p = '{NS}queryCompute'
GROUP BY qc.o""")

_READS = f"'{NS}notebookReadTable', '{NS}queryReadTable', '{NS}pipelineReadTable'"
_WRITES = f"'{NS}notebookWriteTable', '{NS}queryWriteTable', '{NS}pipelineWriteTable'"

TABLE_POPULARITY_SQL = over_graph(f"""
SELECT o AS table_iri,
       count(DISTINCT CASE WHEN p IN ({_READS}) THEN s END) AS readers,
       count(CASE WHEN p IN ({_READS}) THEN 1 END) AS read_triples,
       count(DISTINCT CASE WHEN p IN ({_WRITES}) THEN s END) AS writers
FROM g WHERE p IN ({_READS}, {_WRITES})
GROUP BY o""")

TOP_READ_TABLES_SQL = over_graph(f"""
SELECT CAST(row_number() OVER (ORDER BY readers DESC, table_iri) AS INTEGER) AS rank, table_iri, readers
FROM (SELECT o AS table_iri, count(DISTINCT CASE WHEN p IN ({_READS}) THEN s END) AS readers
      FROM g WHERE p IN ({_READS}, {_WRITES}) GROUP BY o) x
QUALIFY row_number() OVER (ORDER BY readers DESC, table_iri) <= 10""")

MULTI_WRITER_TABLES_SQL = over_graph(f"""
SELECT o AS table_iri, count(DISTINCT s) AS writers, count(DISTINCT p) AS kinds
FROM g WHERE p IN ({_WRITES}) GROUP BY o HAVING count(DISTINCT s) >= 2""")

UNREAD_TABLES_SQL = over_graph(f"""
SELECT DISTINCT s AS table_iri FROM g
WHERE p = '{RDF_TYPE}' AND o = '{NS}Table'
  AND s NOT IN (SELECT o FROM g WHERE p IN ({_READS}))""")

TABLE_OWNER_USERS_SQL = over_graph(f"""
WITH owners AS (SELECT DISTINCT s AS t, o AS e FROM g WHERE p = '{NS}tableOwnerEmail'),
     mails AS (SELECT DISTINCT s AS u, lower(trim(o)) AS k FROM g WHERE p = '{NS}userEmail')
SELECT owners.t AS table_iri, owners.e AS owner_email, mails.u AS "user"
FROM owners LEFT JOIN mails ON lower(trim(owners.e)) = mails.k""")

PREDICATE_STATISTICS_SQL = over_graph("""
SELECT p, count(*) AS triples, count(DISTINCT s) AS subjects, count(DISTINCT o) AS objects
FROM g GROUP BY p""")

CLASS_INSTANCE_COUNTS_SQL = over_graph(f"""
SELECT o AS class, count(DISTINCT s) AS instances, count(*) AS assertions
FROM g WHERE p = '{RDF_TYPE}' GROUP BY o""")

ENTITY_DEGREE_SQL = over_graph(f"""
WITH t AS (SELECT * FROM g WHERE p <> '{RDF_TYPE}'),
nodes AS (SELECT s AS node FROM t UNION SELECT o FROM t WHERE p IN ({_LINKS})),
od AS (SELECT s AS node, count(*) AS n FROM t GROUP BY s),
idg AS (SELECT o AS node, count(*) AS n FROM t WHERE p IN ({_LINKS}) GROUP BY o)
SELECT nodes.node, coalesce(od.n, 0) AS out_degree, coalesce(idg.n, 0) AS in_degree
FROM nodes LEFT JOIN od USING (node) LEFT JOIN idg USING (node)""")

IRI_ENTITIES_SQL = over_graph(f"""
WITH iris AS (SELECT s AS iri FROM g UNION SELECT o FROM g WHERE p IN ({_LINKS}))
SELECT CASE WHEN starts_with(iri, '{NS}') THEN split_part(substr(iri, {len(NS) + 1}), '/', 1)
            WHEN starts_with(iri, 'region/') THEN 'region' END AS kind, iri
FROM iris""", with_columns=True)

DANGLING_LINKS_SQL = over_graph(f"""
SELECT DISTINCT s, p, o FROM g
WHERE p IN ({_LINKS}) AND o NOT IN (SELECT s FROM g)""")

LINEAGE_EDGES_SQL = over_graph(f"""
SELECT DISTINCT r.o AS src, w.o AS dst
FROM g r JOIN g w ON r.s = w.s
WHERE (r.p = '{NS}notebookReadTable' AND w.p = '{NS}notebookWriteTable')
   OR (r.p = '{NS}queryReadTable' AND w.p = '{NS}queryWriteTable')
   OR (r.p = '{NS}pipelineReadTable' AND w.p = '{NS}pipelineWriteTable')""")

QUERY_TABLE_CONTAINERS_SQL = over_graph(f"""
SELECT DISTINCT qt.s AS q, qt.o AS t, ts.o AS s, sc.o AS c
FROM g qt
JOIN g ts ON ts.s = qt.o AND ts.p = '{NS}tableInSchema'
JOIN g sc ON sc.s = ts.o AND sc.p = '{NS}inCatalog'
WHERE qt.p = '{NS}queryReadTable'""")

MAPPING_VIEWS_SQL = GRAPH_SQL
