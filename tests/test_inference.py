from collections import Counter

from lakegraph.functions.terms import RDF_TYPE
from lakegraph.operators.patterns import FrameGraph
from lakegraph.plans import inference
from lakegraph.plans.graph import source_graph

NS = "http://example.org/kg/"


def test_single_read_link_entails_eight_triples(spark):
    g = spark.createDataFrame([("q", NS + "queryReadTable", "t")], "s string, p string, o string")
    out = {tuple(r) for r in inference.entail(FrameGraph(g), NS).collect()}
    new = out - {("q", NS + "queryReadTable", "t")}
    assert new == {
        ("q", NS + "readTable", "t"),
        ("q", NS + "tableLineageAction", "t"),
        ("q", NS + "lineageAction", "t"),
        ("q", RDF_TYPE, NS + "Query"),
        ("q", RDF_TYPE, NS + "Resource"),
        ("t", RDF_TYPE, NS + "Tabular"),
        ("t", RDF_TYPE, NS + "Securable"),
        ("t", RDF_TYPE, NS + "Resource"),
    }


def test_entailment_is_idempotent_and_contains_input(spark, data_dir):
    g = source_graph(spark, data_dir + "/sf0.001", NS)
    once = inference.entail(g, NS).cache()
    twice = inference.entail(FrameGraph(once), NS)
    assert Counter(tuple(r) for r in twice.collect()) == Counter(tuple(r) for r in once.collect())
    assert g.triples().distinct().subtract(once).count() == 0


def test_parts_agree_with_full_entailment(spark, data_dir):
    g = source_graph(spark, data_dir + "/sf0.001", NS)
    parts = (
        g.triples().distinct()
        .union(inference.superproperties(g, NS))
        .union(inference.domain_range_types(g, NS))
        .union(inference.supertypes(g, NS))
        .distinct()
    )
    full = inference.entail(g, NS)
    assert parts.subtract(full).count() == 0 and full.subtract(parts).count() == 0
