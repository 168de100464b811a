"""Declared mapping rules against a row-by-row reading of them."""

import re
from collections import Counter
from urllib.parse import quote_plus

import pytest
from pyspark.sql import functions as F

from lakegraph.functions.terms import RDF_TYPE
from lakegraph.operators.rules import Rule, compile_rule
from lakegraph.plans import graph, metadata
from lakegraph.sources.tables import Tables

NS = "http://test.example/graph/"


def encode(value):
    if value is None:
        return "null"
    text = {True: "true", False: "false"}.get(value, str(value)) if isinstance(value, bool) else str(value)
    return quote_plus(text, safe="*").replace("~", "%7E")


def value(row, path):
    """Value at a dotted path of a collected row; lists give the list of their elements' values."""
    for i, name in enumerate(path.split(".")):
        if isinstance(row, list):
            return [value(e, ".".join(path.split(".")[i:])) if e is not None else None for e in row]
        if row is None:
            return None
        row = row[name]
    return row


def plain_triples(rule, rows):
    """Triples of a sound rule, one row at a time."""
    fill = lambda template, row: NS + re.sub(r"\{([^}]*)\}", lambda m: encode(value(row, m[1])), template)
    out = Counter()
    for row in rows:
        if any(value(row, p) is None for p in rule["required"] or []):
            continue
        s = fill(rule["subject"], row)
        if rule["object_kind"] == "class":
            out[s, RDF_TYPE, NS + rule["object"]] += 1
        elif rule["object_kind"] == "iri":
            out[s, NS + rule["predicate"], fill(rule["object"], row)] += 1
        else:
            found = value(row, rule["object"])
            for v in found if isinstance(found, list) else [found]:
                if v is not None:
                    out[s, NS + rule["predicate"], str(v)] += 1
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_declared_rules_extend_the_graph(spark, data_dir, folder):
    t = Tables(spark, f"{data_dir}/{folder}")
    name = f"rules_{folder.replace('.', '_')}"
    stored = graph.refresh_with_rules(t, t("mapping_rules"), name, NS)
    rejected = {r["rule_id"]: r["reason"] for r in spark.table(f"{name}_rejected_rules").collect()}
    declared = [r for r in t("mapping_rules").collect() if r["rule_id"] not in rejected]
    assert declared and rejected and all(rejected.values())
    want = Counter(tuple(r) for r in metadata.graph_triples(t, NS).collect())
    for rule in declared:
        want += plain_triples(rule, t(rule["source"]).collect())
    assert Counter(tuple(r) for r in stored.collect()) == want


# Made-up rules, each with one fault.
FAULTS = {
    "source": (Rule("1", "no_such_table", "x/{a}", "p", "literal", "a"), "unknown source"),
    "column": (Rule("2", "t", "x/{b}", "p", "literal", "a"), "unknown column"),
    "object": (Rule("3", "t", "x/{a}", "p", "literal", "s.z"), "unknown column"),
    "required": (Rule("4", "t", "x/{a}", "p", "literal", "a", required=("b",)), "unknown column"),
    "kind": (Rule("5", "t", "x/{a}", "p", "blank", "a"), "unknown object kind"),
    "brace": (Rule("6", "t", "x/{a", "p", "literal", "a"), "unclosed brace"),
    "list": (Rule("7", "t", "x/{l.v}", "p", "literal", "a"), "is a list"),
    "predicate": (Rule("8", "t", "x/{a}", None, "iri", "y/{a}"), "missing predicate"),
    "plain value": (Rule("9", "t", "x/{+a}", "p", "literal", "a"), "unknown column"),
    "relative": (Rule("10", "t", "x/{a}", "p", "relative", "y/{a}"), "unknown object kind"),
}
ROWS = "a string, s struct<x:int>, l array<struct<v:string>>, `odd name` string"


@pytest.fixture()
def tables(spark, scratch_dir):
    rows = [("k/1", (5,), [("v",), (None,), None], "o"), (None, None, None, None)]
    return Tables(spark, scratch_dir, overrides={"t": spark.createDataFrame(rows, ROWS)})


def test_faulty_rules_are_reported_and_stop_no_others(tables):
    sound = Rule("0", "t", "x/{a}", "p", "literal", "l.v")
    good, faulty = metadata.check_rules(tables, [r for r, _ in FAULTS.values()] + [sound])
    assert good == [sound]
    assert [i for i, _ in faulty] == [r.rule_id for r, _ in FAULTS.values()]
    assert all(part in reason for (_, reason), (_, part) in zip(faulty, FAULTS.values()))


def test_values_lists_and_nulls(tables):
    rules = [
        Rule("1", "t", "x/{a}", "list", "literal", "l.v"),
        Rule("2", "t", "x/{odd name}", "deep", "iri", "y/{s.x}", required=("s.x",)),
        Rule("3", "t", "x/{a}", None, "class", "{Thing}"),
    ]
    found = metadata.source_triples(tables, NS, {"t": rules})["t"]
    want = {("x/k%2F1", "list", "v"), ("x/o", "deep", NS + "y/5"), ("x/k%2F1", "type", NS + "{Thing}"), ("x/null", "type", NS + "{Thing}")}
    got = {(r.s.removeprefix(NS), "type" if r.p == RDF_TYPE else r.p.removeprefix(NS), r.o) for r in found.collect()}
    assert got == want


def test_sources_may_lie_anywhere_in_the_catalog(spark, data_dir):
    spark.read.parquet(f"{data_dir}/sf0.001/workspaces.parquet").limit(3).write.mode("overwrite").saveAsTable("moved_workspaces")
    t = Tables(spark, f"{data_dir}/sf0.001", full_names={"workspaces": "default.moved_workspaces"})
    g = metadata.graph_triples(t, NS, names=["workspaces"])
    assert g.filter(F.col("p") == RDF_TYPE).count() == 3


def test_rules_on_one_source_share_its_scan(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.001")
    rules, _ = metadata.check_rules(t, [Rule("1", "table_lineage", "job/{entity_id}", None, "class", "Job")])
    parts = metadata.source_triples(t, NS, metadata.rules_by_source(metadata.mapping_names(), rules))
    plan = parts["table_lineage"]._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1


def test_compiled_rule_keeps_the_reason(tables):
    with pytest.raises(ValueError, match="missing predicate"):
        compile_rule(FAULTS["predicate"][0], tables("t").schema, NS)
