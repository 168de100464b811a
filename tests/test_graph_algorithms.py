import random
from collections import deque

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from lakegraph.operators import graph_algorithms as ga
from lakegraph.plans.graph import source_graph


def edges_df(spark, edges):
    return spark.createDataFrame(edges or [("x", "x")][:0], "src string, dst string")


def bfs(adj, start):
    dist = {start: 0}
    q = deque([start])
    while q:
        u = q.popleft()
        for v in adj.get(u, ()):
            if v not in dist:
                dist[v] = dist[u] + 1
                q.append(v)
    return dist


def brute_closure(edges):
    """Least path length (one or more edges) for every connected ordered pair."""
    adj = {}
    for a, b in edges:
        adj.setdefault(a, set()).add(b)
    out = {}
    for a, succ in adj.items():
        for b in succ:
            for v, d in bfs(adj, b).items():
                if out.get((a, v), 10**9) > d + 1:
                    out[(a, v)] = d + 1
    return out


def test_reach_terminates_on_cycle(spark):
    e = edges_df(spark, [("a", "b"), ("b", "c"), ("c", "a")])
    got = {r.node: r.hops for r in ga.reach(e, ga.seed_frame(spark, ["a"])).collect()}
    assert got == {"a": 0, "b": 1, "c": 2}


def test_reach_backward_and_absent_seed(spark):
    e = edges_df(spark, [("a", "b"), ("b", "c")])
    got = {r.node: r.hops for r in ga.reach(e, ga.seed_frame(spark, ["c", "z"]), "backward").collect()}
    assert got == {"c": 0, "z": 0, "b": 1, "a": 2}


node = st.sampled_from(list("abcdef"))


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(node, node), min_size=1, max_size=12))
def test_closure_matches_brute_force(spark, edges):
    want = brute_closure(set(edges))
    e = edges_df(spark, edges)
    by_search = {(r.src, r.dst): r.hops for r in ga.reach_sets(e).collect()}
    by_joins = {(r.src, r.dst): r.hops for r in ga.transitive_closure(e).collect()}
    assert by_search == want and by_joins == want


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(node, node), min_size=1, max_size=10))
def test_components_and_scc_match_brute_force(spark, edges):
    e = edges_df(spark, edges)
    nodes = {x for ed in edges for x in ed}
    und = {}
    for a, b in edges:
        und.setdefault(a, set()).add(b)
        und.setdefault(b, set()).add(a)
    want_cc = {n: min(bfs(und, n)) for n in nodes}
    got_cc = {r.node: r.component for r in ga.connected_components(e).collect()}
    assert got_cc == want_cc
    clo = brute_closure(set(edges))
    want_scc = {}
    for n in nodes:
        if (n, n) in clo:
            members = [m for m in nodes if (n, m) in clo and (m, n) in clo]
            want_scc[n] = (min(members), len(members))
    got_scc = {r.node: (r.scc, r.size) for r in ga.strongly_connected(e).collect()}
    assert got_scc == want_scc


def test_pagerank_matches_power_iteration(spark):
    random.seed(3)
    nodes = [f"n{i}" for i in range(12)]
    edges = {(random.choice(nodes), random.choice(nodes)) for _ in range(30)}
    edges = {(a, b) for a, b in edges if a != b}
    got = {r.node: r.rank for r in ga.pagerank(edges_df(spark, sorted(edges))).collect()}
    ns = sorted({x for e in edges for x in e})
    idx = {n: i for i, n in enumerate(ns)}
    n = len(ns)
    out = np.zeros(n)
    for a, _b in edges:
        out[idx[a]] += 1
    r = np.full(n, 1.0 / n)
    for _ in range(500):
        nr = np.zeros(n)
        for a, b in edges:
            nr[idx[b]] += r[idx[a]] / out[idx[a]]
        dangling = r[out == 0].sum()
        r = 0.15 / n + 0.85 * (nr + dangling / n)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for k, i in idx.items():
        assert abs(got[k] - r[i]) < 1e-9


def test_components_of_a_long_chain_take_few_rounds(spark, monkeypatch):
    rounds = []
    cut = ga._cut
    monkeypatch.setattr(ga, "_cut", lambda df: rounds.append(1) or cut(df))
    chain = spark.range(1000).selectExpr("(id * 7919) % 1001 as src", "((id + 1) * 7919) % 1001 as dst")
    got = ga.star_components(chain).collect()
    assert len(got) == 1001 and {r.component for r in got} == {0}
    assert len(rounds) <= 2 + 2 * 10


def test_a_small_frontier_goes_to_the_edges(spark, monkeypatch):
    plans, cut = [], ga._cut
    e = cut(edges_df(spark, [("a", "b"), ("b", "c"), ("x", "a")]))
    monkeypatch.setattr(ga, "_cut", lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or cut(df))
    assert {r.node: r.hops for r in ga.reach(e, ga.seed_frame(spark, ["a"])).collect()} == {"a": 0, "b": 1, "c": 2}
    assert all("BroadcastHashJoin" in plan for plan in plans[1:])


def test_reach_along_a_chain_of_many_rounds(spark):
    e = ga._cut(edges_df(spark, [(f"n{i}", f"n{i + 1}") for i in range(13)] + [("n13", "n0")]))
    seeds = ga.seed_frame(spark, ["n0"])
    assert {r.node: r.hops for r in ga.reach(e, seeds).collect()} == {f"n{i}": i for i in range(14)}
    assert ga.reach(e, seeds, max_hops=11).count() == 12
