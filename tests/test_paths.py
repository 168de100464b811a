"""Path answers against a plain reading of each path as a set of pairs."""

import random

import pytest

from lakegraph import jobs
from lakegraph.plans.graph import source_graph

NS = "http://example.org/kg/"


def then(a, b):
    after = {}
    for x, y in b:
        after.setdefault(x, set()).add(y)
    return {(x, z) for x, y in a for z in after.get(y, ())}


def repeated(a):
    found = set(a)
    while not then(found, a) <= found:
        found |= then(found, a)
    return found


def back(a):
    return {(y, x) for x, y in a}


def test_catalogs_behind_what_users_queried(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    links = {}
    for s, p, o in source_graph(spark, root, NS).triples().collect():
        links.setdefault(p.removeprefix(NS), set()).add((s, o))
    used = then(back(links["executedBy"]), links["queryReadTable"] | links["queryWriteTable"])
    fed = repeated(then(back(links["pipelineWriteTable"]), links["pipelineReadTable"]))
    want = then(then(used | then(used, fed), links["tableInSchema"]), links["inCatalog"])
    assert {tuple(r) for r in jobs.match_path(spark, root).collect()} == want
