"""Reference SQL (DuckDB dialect) for the reports read straight from the metadata tables.

Hand-written statements of what each report returns; tests compare them with
the Spark jobs over the same tables registered as views under their names.
"""

from __future__ import annotations

from lakegraph.plans.graph_sql import NS, _table_iri

USERS_INGEST_SQL = """
SELECT id, active, display_name, list_transform(groups, lambda g: g.value) AS groups,
       list_transform(emails, lambda e: e.value) AS emails
FROM user_directory
"""

SCHEMA_INVENTORY_SQL = """
WITH s AS (SELECT DISTINCT catalog_name, schema_name FROM schema_info),
t AS (SELECT table_catalog AS catalog_name, table_schema AS schema_name,
             count(*) FILTER (WHERE table_type <> 'VIEW') AS tables,
             count(*) FILTER (WHERE table_type = 'VIEW') AS views,
             sum(coalesce(len(columns), 0)) AS columns
      FROM table_info GROUP BY ALL),
v AS (SELECT volume_catalog AS catalog_name, volume_schema AS schema_name, count(*) AS volumes
      FROM volume_info GROUP BY ALL)
SELECT s.catalog_name, s.schema_name,
       coalesce(t.tables, 0)::BIGINT AS tables, coalesce(t.views, 0)::BIGINT AS views,
       coalesce(v.volumes, 0)::BIGINT AS volumes, coalesce(t.columns, 0)::BIGINT AS columns
FROM s LEFT JOIN t USING (catalog_name, schema_name) LEFT JOIN v USING (catalog_name, schema_name)
"""

COLUMN_TYPE_PROFILE_SQL = """
WITH c AS (SELECT table_catalog, table_schema, table_name, unnest(columns) AS e FROM table_info)
SELECT table_catalog, lower(trim(e.data_type)) AS data_type, count(*) AS columns,
       count(DISTINCT (table_schema, table_name)) AS tables
FROM c GROUP BY 1, 2
"""

USER_PROFILES_SQL = """
WITH u AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id) AS rn FROM user_directory) WHERE rn = 1)
SELECT id, user_name, active,
       lower(trim(list_filter(coalesce(emails, []), lambda e: coalesce(e."primary", false))[1].value)) AS primary_email,
       list_sort(list_distinct(list_filter(list_transform(coalesce(emails, []), lambda e: lower(trim(e.value))),
                                           lambda x: x IS NOT NULL))) AS emails,
       list_sort(list_distinct(list_filter(list_transform(coalesce(groups, []), lambda g: g.display),
                                           lambda x: x IS NOT NULL))) AS groups
FROM u
"""

CLUSTERS_LATEST_SQL = """
SELECT workspace_id, cluster_id, cluster_name, owned_by, dbr_version, change_time FROM (
  SELECT *, row_number() OVER (PARTITION BY workspace_id, cluster_id ORDER BY change_time DESC) AS rn
  FROM clusters) WHERE rn = 1 AND delete_time IS NULL
"""

WAREHOUSES_LATEST_SQL = """
SELECT workspace_id, warehouse_id, warehouse_name, warehouse_size, change_time FROM (
  SELECT *, row_number() OVER (PARTITION BY workspace_id, warehouse_id ORDER BY change_time DESC) AS rn
  FROM warehouses) WHERE rn = 1 AND delete_time IS NULL
"""

DATAFLOW_CHANGE_HISTORY_SQL = """
WITH r AS (SELECT DISTINCT * FROM pipeline_changes WHERE change_time IS NOT NULL),
iv AS (
  SELECT workspace_id, pipeline_id, name, created_by, run_as, change_time AS valid_from,
         (SELECT min(x.change_time) FROM r x WHERE x.workspace_id = r.workspace_id
            AND x.pipeline_id = r.pipeline_id AND x.change_time > r.change_time) AS valid_to
  FROM r)
SELECT *, valid_to IS NULL AS is_current FROM iv
"""

WAREHOUSE_RENAMES_SQL = """
SELECT workspace_id, warehouse_id, count(DISTINCT warehouse_name) AS names,
       arg_min(warehouse_name, (epoch_us(change_time), warehouse_name)) AS first_name,
       arg_min(warehouse_name, (-epoch_us(change_time), warehouse_name)) AS last_name
FROM warehouses WHERE warehouse_name IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT warehouse_name) >= 2
"""

OWNERS_WITHOUT_USER_SQL = """
WITH c AS (
  SELECT catalog_owner AS e FROM catalog_info UNION ALL SELECT schema_owner FROM schema_info
  UNION ALL SELECT table_owner FROM table_info UNION ALL SELECT volume_owner FROM volume_info
  UNION ALL SELECT owned_by FROM clusters UNION ALL SELECT created_by FROM pipeline_changes
  UNION ALL SELECT run_as FROM pipeline_changes),
d AS (SELECT DISTINCT lower(trim(e)) AS email FROM (
        SELECT unnest(emails).value AS e FROM user_directory UNION ALL SELECT user_name FROM user_directory)
      WHERE e IS NOT NULL)
SELECT lower(trim(e)) AS email, count(*) AS objects FROM c
WHERE contains(e, '@') AND lower(trim(e)) NOT IN (SELECT email FROM d)
GROUP BY 1
"""

WORKSPACE_SUMMARY_SQL = """
SELECT w.workspace_id, w.workspace_name,
  (SELECT count(DISTINCT statement_id) FROM query_history q WHERE q.workspace_id = w.workspace_id) AS statements,
  (SELECT count(DISTINCT executed_by_user_id) FROM query_history q WHERE q.workspace_id = w.workspace_id) AS users,
  (SELECT count(DISTINCT warehouse_id) FROM warehouses x WHERE x.workspace_id = w.workspace_id) AS warehouses,
  (SELECT count(DISTINCT cluster_id) FROM clusters x WHERE x.workspace_id = w.workspace_id) AS clusters,
  (SELECT count(DISTINCT pipeline_id) FROM pipeline_changes x WHERE x.workspace_id = w.workspace_id) AS pipelines,
  (SELECT count(DISTINCT record_id) FROM table_lineage x WHERE x.workspace_id = w.workspace_id) AS lineage_events
FROM workspaces w
"""

_FINAL = """
final AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY workspace_id, statement_id
                                                 ORDER BY update_time DESC) AS rn FROM query_history)
          WHERE rn = 1)"""

QUERY_OUTCOMES_BY_COMPUTE_SQL = f"""
WITH {_FINAL}
SELECT workspace_id, coalesce(compute.warehouse_id, compute.cluster_id) AS compute_id,
       count(*) AS statements,
       count(*) FILTER (WHERE execution_status = 'FINISHED') AS finished,
       count(*) FILTER (WHERE execution_status = 'FAILED') AS failed,
       count(*) FILTER (WHERE execution_status = 'CANCELED') AS canceled,
       sum(total_duration_ms)::BIGINT AS duration_ms
FROM final WHERE execution_status <> 'RUNNING'
GROUP BY 1, 2
"""

LINEAGE_DAILY_ACTIVITY_SQL = """
WITH n AS (SELECT event_date, entity_type, source_table_full_name AS t FROM table_lineage
           UNION ALL SELECT event_date, entity_type, target_table_full_name FROM table_lineage),
tt AS (SELECT event_date, entity_type, count(DISTINCT t) AS tables FROM n GROUP BY 1, 2)
SELECT l.event_date, l.entity_type, count(DISTINCT record_id) AS events,
       any_value(tt.tables) AS tables, count(DISTINCT entity_id) AS actors
FROM table_lineage l JOIN tt USING (event_date, entity_type)
GROUP BY 1, 2
"""

STALE_TABLES_SQL = """
WITH touch AS (
  SELECT source_table_catalog AS c, source_table_schema AS s, source_table_name AS n, event_time FROM table_lineage
  UNION ALL
  SELECT target_table_catalog, target_table_schema, target_table_name, event_time FROM table_lineage),
last AS (SELECT c, s, n, max(event_time) AS last_event_time FROM touch
         WHERE event_time < TIMESTAMPTZ '2026-11-01 00:00:00+00' GROUP BY 1, 2, 3)
SELECT t.table_catalog, t.table_schema, t.table_name, last.last_event_time
FROM (SELECT DISTINCT table_catalog, table_schema, table_name FROM table_info) t
LEFT JOIN last ON last.c = t.table_catalog AND last.s = t.table_schema AND last.n = t.table_name
WHERE last.last_event_time IS NULL
   OR last.last_event_time < TIMESTAMPTZ '2026-11-01 00:00:00+00' - INTERVAL 30 DAY
"""

TABLE_WORKSPACE_SPREAD_SQL = """
SELECT source_table_full_name AS table_full_name, count(DISTINCT workspace_id) AS workspaces,
       count(DISTINCT CASE WHEN entity_id IS NOT NULL THEN (entity_type, entity_id) END) AS readers
FROM table_lineage WHERE source_table_full_name IS NOT NULL
GROUP BY 1
"""


def _enc(x: str) -> str:
    return f"coalesce(replace(replace(replace(url_encode({x}), '%20', '+'), '%2A', '*'), '~', '%7E'), 'null')"


def _k(x: str) -> str:
    return f"coalesce(CAST({x} AS VARCHAR), 'null')"


_N = f"'{NS}'"

IRI_COLLISIONS_SQL = f"""
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY workspace_id, pipeline_id
                                              ORDER BY change_time DESC NULLS LAST) AS rn
                 FROM pipeline_changes) WHERE rn = 1),
cols AS (SELECT table_catalog, table_schema, table_name, unnest(columns).column_name AS column_name FROM table_info),
lin AS (SELECT *, (entity_metadata.notebook_id IS NOT NULL OR entity_metadata.sql_query_id IS NOT NULL
                   OR entity_metadata.dlt_pipeline_info IS NOT NULL) AS actor,
               (source_table_name IS NOT NULL OR target_table_name IS NOT NULL) AS any_side
        FROM table_lineage),
ids AS (
  SELECT 'metastore' AS kind, {_N} || 'metastore/' || {_k('metastore_id')} AS iri, [metastore_id] AS keys FROM metastores
  UNION ALL SELECT 'region', 'region/' || {_k('cloud')} || '/' || {_k('region')}, [cloud, region] FROM metastores
  UNION ALL SELECT 'catalog', {_N} || 'catalog/' || {_enc('catalog_name')}, [catalog_name] FROM catalog_info
  UNION ALL SELECT 'catalog', {_N} || 'catalog/' || {_enc('catalog_name')}, [catalog_name] FROM schema_info
  UNION ALL SELECT 'schema', {_N} || 'schema/' || {_enc('catalog_name')} || '/' || {_enc('schema_name')},
                   [catalog_name, schema_name] FROM schema_info
  UNION ALL SELECT 'schema', {_N} || 'schema/' || {_enc('table_catalog')} || '/' || {_enc('table_schema')},
                   [table_catalog, table_schema] FROM table_info
  UNION ALL SELECT 'schema', {_N} || 'schema/' || {_enc('volume_catalog')} || '/' || {_enc('volume_schema')},
                   [volume_catalog, volume_schema] FROM volume_info
  UNION ALL SELECT 'table', {_N} || 'table/' || {_enc('table_catalog')} || '/' || {_enc('table_schema')} || '/' || {_enc('table_name')},
                   [table_catalog, table_schema, table_name] FROM table_info
  UNION ALL SELECT 'table', {_N} || 'table/' || {_enc('table_catalog')} || '/' || {_enc('table_schema')} || '/' || {_enc('table_name')},
                   [table_catalog, table_schema, table_name] FROM cols
  UNION ALL SELECT 'column', {_N} || 'column/' || {_enc('table_catalog')} || '/' || {_enc('table_schema')} || '/' || {_enc('table_name')} || '/' || {_enc('column_name')},
                   [table_catalog, table_schema, table_name, column_name] FROM cols
  UNION ALL SELECT 'volume', {_N} || 'volume/' || {_enc('volume_catalog')} || '/' || {_enc('volume_schema')} || '/' || {_enc('volume_name')},
                   [volume_catalog, volume_schema, volume_name] FROM volume_info
  UNION ALL SELECT 'query', {_N} || 'query/' || {_k('workspace_id')} || '/' || {_k('statement_id')}, [workspace_id, statement_id] FROM query_history
  UNION ALL SELECT 'user', {_N} || 'user/' || {_k('executed_by_user_id')}, [executed_by_user_id] FROM query_history
  UNION ALL SELECT 'workspace', {_N} || 'workspace/' || {_k('workspace_id')}, [workspace_id] FROM query_history
  UNION ALL SELECT 'warehouse', {_N} || 'warehouse/' || {_k('workspace_id')} || '/' || compute.warehouse_id,
                   [workspace_id, compute.warehouse_id] FROM query_history WHERE compute.warehouse_id IS NOT NULL
  UNION ALL SELECT 'cluster', {_N} || 'cluster/' || {_k('workspace_id')} || '/' || compute.cluster_id,
                   [workspace_id, compute.cluster_id] FROM query_history
                   WHERE compute.warehouse_id IS NULL AND compute.cluster_id IS NOT NULL
  UNION ALL SELECT 'warehouse', {_N} || 'warehouse/' || {_k('workspace_id')} || '/' || {_k('warehouse_id')}, [workspace_id, warehouse_id] FROM warehouses
  UNION ALL SELECT 'workspace', {_N} || 'workspace/' || {_k('workspace_id')}, [workspace_id] FROM warehouses
  UNION ALL SELECT 'cluster', {_N} || 'cluster/' || {_k('workspace_id')} || '/' || {_k('cluster_id')}, [workspace_id, cluster_id] FROM clusters
  UNION ALL SELECT 'workspace', {_N} || 'workspace/' || {_k('workspace_id')}, [workspace_id] FROM clusters
  UNION ALL SELECT 'user', {_N} || 'user/' || {_k('id')}, [id] FROM user_directory
  UNION ALL SELECT 'pipeline', {_N} || 'pipeline/' || {_k('workspace_id')} || '/' || {_k('pipeline_id')}, [workspace_id, pipeline_id] FROM latest
  UNION ALL SELECT 'workspace', {_N} || 'workspace/' || {_k('workspace_id')}, [workspace_id] FROM latest
  UNION ALL SELECT 'workspace', {_N} || 'workspace/' || {_k('workspace_id')}, [workspace_id] FROM workspaces
  UNION ALL SELECT 'notebook', {_N} || 'notebook/' || {_k('workspace_id')} || '/' || {_k('entity_metadata.notebook_id')},
                   [workspace_id, entity_metadata.notebook_id] FROM lin
                   WHERE entity_metadata.notebook_id IS NOT NULL AND any_side
  UNION ALL SELECT 'query', {_N} || 'query/' || {_k('workspace_id')} || '/' || {_k('statement_id')},
                   [workspace_id, statement_id] FROM lin WHERE entity_metadata.sql_query_id IS NOT NULL AND any_side
  UNION ALL SELECT 'pipeline', {_N} || 'pipeline/' || {_k('workspace_id')} || '/' || {_k('entity_metadata.dlt_pipeline_info.dlt_pipeline_id')},
                   [workspace_id, entity_metadata.dlt_pipeline_info.dlt_pipeline_id] FROM lin
                   WHERE entity_metadata.dlt_pipeline_info IS NOT NULL AND any_side
  UNION ALL SELECT 'table', {_N} || 'table/' || {_enc('source_table_catalog')} || '/' || {_enc('source_table_schema')} || '/' || {_enc('source_table_name')},
                   [source_table_catalog, source_table_schema, source_table_name] FROM lin
                   WHERE actor AND source_table_name IS NOT NULL
  UNION ALL SELECT 'table', {_N} || 'table/' || {_enc('target_table_catalog')} || '/' || {_enc('target_table_schema')} || '/' || {_enc('target_table_name')},
                   [target_table_catalog, target_table_schema, target_table_name] FROM lin
                   WHERE actor AND target_table_name IS NOT NULL)
SELECT any_value(kind) AS kind, iri, count(DISTINCT keys) AS keys FROM ids
GROUP BY iri HAVING count(DISTINCT keys) >= 2
"""

_SECURABLES = {
    "catalog": ("catalog_info", f"'{NS}catalog/' || {_enc('catalog_name')}", "catalog_owner"),
    "schema": ("schema_info", f"'{NS}schema/' || {_enc('catalog_name')} || '/' || {_enc('schema_name')}", "schema_owner"),
    "table": ("table_info", _table_iri("table_catalog", "table_schema", "table_name"), "table_owner"),
    "volume": (
        "volume_info",
        f"'{NS}volume/' || {_enc('volume_catalog')} || '/' || {_enc('volume_schema')} || '/' || {_enc('volume_name')}",
        "volume_owner",
    ),
}


def _newest(table: str, key: str) -> str:
    return f"""(SELECT * FROM (SELECT *, max(delete_time IS NOT NULL) OVER (PARTITION BY workspace_id, {key}) AS gone
      FROM (SELECT *, rank() OVER (PARTITION BY workspace_id, {key} ORDER BY change_time DESC NULLS LAST) AS r FROM {table})
      WHERE r = 1) WHERE NOT gone)"""


LEAVER_HOLDINGS_SQL = "WITH held AS (" + "\nUNION ALL\n".join(
    [f"SELECT '{k}' AS kind, {iri} AS object, 'owner' AS role, {owner} AS a FROM {t}" for k, (t, iri, owner) in _SECURABLES.items()]
    + [
        f"SELECT '{k}', {iri}, 'grantee', g.principal FROM (SELECT *, unnest(grants) AS g FROM {t})"
        for k, (t, iri, _) in _SECURABLES.items()
    ]
    + [f"SELECT 'cluster', '{NS}cluster/' || {_k('workspace_id')} || '/' || {_k('cluster_id')}, 'owner', owned_by FROM {_newest('clusters', 'cluster_id')}"]
    + [
        f"SELECT 'pipeline', '{NS}pipeline/' || {_k('workspace_id')} || '/' || {_k('pipeline_id')}, '{role}', {c} FROM {_newest('pipeline_changes', 'pipeline_id')}"
        for role, c in (("creator", "created_by"), ("run_as", "run_as"))
    ]
) + """), leavers AS (
  SELECT DISTINCT id, lower(trim(a)) AS a FROM (
    SELECT id, user_name AS a FROM user_directory WHERE NOT active
    UNION ALL SELECT id, unnest(list_transform(emails, lambda e: e.value)) FROM user_directory WHERE NOT active)
)
SELECT DISTINCT id AS user_id, kind, object, role FROM held JOIN leavers ON lower(trim(held.a)) = leavers.a
"""
