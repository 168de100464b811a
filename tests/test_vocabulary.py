from collections import Counter

from lakegraph import jobs
from lakegraph.functions.terms import RDF_TYPE
from lakegraph.plans import metadata
from lakegraph.plans import vocabulary as V
from lakegraph.sources.tables import Tables

NS = "http://example.org/kg/"


def test_axiom_counts():
    assert len(V.class_parents()) == 178
    assert len(V.properties()) == 58
    assert sum(len(p) for p in V.class_parents().values()) == 287
    assert sum(len(p) for p in V.property_parents().values()) == 42
    assert len(V.domains()) == 49
    assert len(V.ranges()) == 11
    assert len(V.privilege_classes()) == 112


def test_privilege_rule_examples():
    parents = V.class_parents()
    assert set(parents["CatalogExternalUseSchema"]) == {"CatalogPrivilege", "Use"}
    assert set(parents["CreateSchema"]) == {"CatalogPrivilege", "Create"}
    assert set(parents["ServiceCredentialAccess"]) == {"ServiceCredentialPrivilege", "Access"}
    assert V.class_ancestors("Table") == {"Tabular", "Securable", "Resource"}


def test_every_emitted_term_is_declared(spark, data_dir):
    g = metadata.graph_triples(Tables(spark, data_dir + "/sf0.001"), NS, include_columns=True)
    preds = {r.p for r in g.select("p").distinct().collect()}
    classes = {r.o for r in g.filter(g.p == RDF_TYPE).select("o").distinct().collect()}
    declared = {NS + p for p in V.properties()}
    assert preds - {RDF_TYPE} <= declared
    assert classes <= {NS + c for c in V.class_parents()}


def test_vocabulary_triples_frame(spark):
    df = V.vocabulary_triples(spark, NS)
    assert df.filter(df.p.endswith("#label")).count() == 112


def test_vocabulary_tells_how_often_the_graph_uses_its_terms(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    rows = jobs.vocabulary_triples(spark, root).collect()
    assert sorted((r.s, r.p, r.o) for r in rows) == sorted(V.axiom_triples(jobs.NS))
    used = Counter()
    for r in jobs.graph_triples(spark, root).select("p", "o").toLocalIterator():
        used.update([r.p, r.o] if r.p == RDF_TYPE else [r.p])
    assert all(r.uses == used[r.s] for r in rows) and any(r.uses for r in rows)
