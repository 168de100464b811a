"""Reports over the graph read each large table once."""

import re

import pytest

from lakegraph import jobs


@pytest.mark.parametrize(
    "name", ["compute_usage", "graph_audit", "infer_supertypes", "iri_collisions", "lineage_edges", "predicate_statistics"]
)
def test_large_tables_are_read_once(spark, data_dir, name):
    plan = getattr(jobs, name)(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    read = re.findall(r"FileScan parquet[^\n]*/(table_lineage|query_history)\.parquet", plan)
    assert len(read) == len(set(read)), read
