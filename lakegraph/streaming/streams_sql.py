"""Reference SQL (DuckDB dialect) for the streaming jobs: what each returns once the whole table has arrived."""

from __future__ import annotations

from lakegraph.plans.graph_sql import MAPPING_SQL

LINEAGE_STREAM_TRIPLES_SQL = " UNION ALL ".join(
    f"SELECT s, p, o FROM ({MAPPING_SQL[m]})" for m in ("notebook_to_table", "query_to_table", "pipeline_to_table")
)

QUERY_HISTORY_STREAM_TRIPLES_SQL = MAPPING_SQL["query_history"]

LINEAGE_HOURLY_COUNTS_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, event_time) AS window_start, target_table_full_name,
       count(DISTINCT record_id) AS events
FROM table_lineage WHERE target_table_full_name IS NOT NULL GROUP BY 1, 2
"""

LINEAGE_EDGE_STATE_SQL = """
SELECT entity_type, entity_id, source_table_full_name, target_table_full_name,
       min(event_time) AS first_seen, max(event_time) AS last_seen, count(DISTINCT record_id) AS events
FROM table_lineage
WHERE source_table_full_name IS NOT NULL AND target_table_full_name IS NOT NULL
GROUP BY 1, 2, 3, 4
"""

QUERY_STREAM_DEDUP_SQL = """
SELECT workspace_id, statement_id, execution_status, executed_by_user_id, statement_type,
       total_duration_ms, start_time, end_time, update_time
FROM (SELECT *, row_number() OVER (PARTITION BY workspace_id, statement_id ORDER BY update_time DESC) AS rn
      FROM query_history)
WHERE rn = 1
"""
