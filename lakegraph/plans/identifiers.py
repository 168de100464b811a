"""Identifier checks: IRIs that different source keys map to.

Some templates do not encode their keys (a '/' inside a key shifts the path)
and every template prints a NULL key part as the text 'null'. Both make two
different key tuples share one IRI. The mapping rules say which IRIs each
source's rows make, as subjects or as links; each is listed with the raw values
it came from, where NULL and the text 'null' stay different. Every source is read
once, and its tuples are reduced to distinct ones before the shuffle, so a hot
table read by millions of lineage rows costs one record per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegraph.functions.terms import DEFAULT_NS
from lakegraph.operators.rules import identifier_array
from lakegraph.plans.metadata import mapping_names, rule_source, rules_by_source
from lakegraph.sources.tables import Tables


def iri_key_tuples(t: Tables, ns: str = DEFAULT_NS, include_columns: bool = True) -> DataFrame:
    """(kind, iri, raw key tuple) for every subject and link object the mappings make."""
    out = None
    for source, rules in rules_by_source(mapping_names(include_columns)).items():
        part = rule_source(t, source).select(F.inline(identifier_array(rules, ns)))
        out = part if out is None else out.unionByName(part)
    return out


def iri_collisions(t: Tables, ns: str = DEFAULT_NS) -> DataFrame:
    """IRIs made from two or more distinct key tuples, with the number of tuples."""
    k = iri_key_tuples(t, ns).select("kind", "iri", "keys").distinct()
    return (
        k.groupBy("iri")
        .agg(F.first("kind").alias("kind"), F.count("*").alias("keys"))
        .filter(F.col("keys") >= 2)
        .select("kind", "iri", "keys")
    )
