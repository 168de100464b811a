"""Jobs whose ties are open, checked against a brute-force reading of the rules."""

import os
from collections import defaultdict

import pytest

from lakegraph import jobs

FIELDS = ["workspace_id", "pipeline_id", "name", "created_by", "run_as", "change_time"]


def groups(spark, root):
    rows = spark.read.parquet(root + "/pipeline_changes.parquet").collect()
    by = defaultdict(list)
    for r in rows:
        by[(r.workspace_id, r.pipeline_id)].append(r)
    best = {}
    for k, rs in by.items():
        times = [r.change_time for r in rs if r.change_time is not None]
        top = max(times) if times else None
        best[k] = [r for r in rs if r.change_time == top]
    return best


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dataflows_latest_keeps_one_newest_row_per_pipeline(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    if not os.path.isdir(root):
        pytest.skip(f"no {folder} tables")
    best = groups(spark, root)
    out = jobs.dataflows_latest(spark, root).collect()
    assert len(out) == len(best) == len({(r.workspace_id, r.pipeline_id) for r in out})
    for r in out:
        assert r.row_num == 1
        cands = [c.asDict() for c in best[(r.workspace_id, r.pipeline_id)]]
        assert {k: v for k, v in r.asDict().items() if k != "row_num"} in cands


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_current_pipelines_upsert(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    if not os.path.isdir(root):
        pytest.skip(f"no {folder} tables")
    best = groups(spark, root)
    out = {(r.workspace_id, r.pipeline_id): r for r in jobs.dataflows_current_upsert(spark, root).collect()}
    for k, rs in best.items():
        live = [r for r in rs if r.delete_time is None]
        if not live:
            assert k not in out
        elif len(live) == len(rs):
            assert k in out
        if k in out:
            assert tuple(out[k][f] for f in FIELDS) in [tuple(r[f] for f in FIELDS) for r in live]
    # A rerun of the same changes leaves the table unchanged.
    again = {(r.workspace_id, r.pipeline_id): tuple(r) for r in jobs.dataflows_current_upsert(spark, root).collect()}
    assert again == {k: tuple(v) for k, v in out.items()}
