"""Approximate reports stay within their stated error bounds against exact answers from DuckDB."""

import math

import oracle
from lakegraph import jobs


def test_distinct_readers_within_five_percent(spark, data_dir):
    root = data_dir + "/sf0.1"
    est = {r.table_full_name: r.readers_estimate for r in jobs.distinct_readers_approx(spark, root).collect()}
    exact = dict(
        oracle.duck(root).execute(
            "SELECT source_table_full_name, count(DISTINCT (entity_type, entity_id)) FROM table_lineage "
            "WHERE source_table_full_name IS NOT NULL AND entity_id IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    assert set(est) == set(exact)
    for t, n in exact.items():
        assert abs(est[t] - n) <= 0.05 * n


def test_duration_quantiles_rank_error(spark, data_dir):
    root = data_dir + "/sf0.1"
    got = {(r.workspace_id, r.warehouse_id): r for r in jobs.query_duration_quantiles(spark, root).collect()}
    rows = oracle.duck(root).execute(
        """
        WITH f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY workspace_id, statement_id
                                                            ORDER BY update_time DESC) rn FROM query_history)
                   WHERE rn = 1 AND execution_status = 'FINISHED' AND compute.warehouse_id IS NOT NULL)
        SELECT workspace_id, compute.warehouse_id, list_sort(list(total_duration_ms)) FROM f GROUP BY 1, 2
        """
    ).fetchall()
    assert len(rows) == len(got)
    for ws, wh, values in rows:
        r = got[(ws, wh)]
        n = len(values)
        assert r.n == n
        tol = max(1, math.ceil(0.01 * n))
        for x, v in ((50, r.p50), (90, r.p90), (99, r.p99)):
            target = math.ceil(x / 100 * n)
            ranks = [i + 1 for i, val in enumerate(values) if val == v]
            assert ranks and min(abs(k - target) for k in ranks) <= tol


def test_heavy_hitters_bounds(spark, data_dir):
    root = data_dir + "/sf0.1"
    con = oracle.duck(root)
    n = con.execute("SELECT count(*) FROM table_lineage").fetchone()[0]
    counts = dict(
        con.execute(
            "SELECT source_table_full_name, count(*) FROM table_lineage "
            "WHERE source_table_full_name IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    got = {r.table_full_name: r.estimate for r in jobs.heavy_hitter_tables(spark, root).collect()}
    for t, c in counts.items():
        if c >= 0.01 * n:
            assert t in got
        if c < 0.005 * n:
            assert t not in got
    for t, e in got.items():
        assert counts[t] <= e <= counts[t] + 0.001 * n
