"""Checks of the graph against its vocabulary and of its containment structure."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakegraph.functions.terms import CONTAINMENT_PREDICATES, RDF_TYPE, link_predicates
from lakegraph.operators import graph_algorithms as ga
from lakegraph.operators.joins import anti_join
from lakegraph.operators.patterns import Graph
from lakegraph.plans import vocabulary as V


def graph_audit(g: Graph, ns: str) -> DataFrame:
    """Rows (check, term, n): undeclared predicates, unused declared properties, dangling links.

    The graph is read once, into how often each node stands on either side of each
    predicate; all checks are answered from that. The declared-property list is the
    fixed vocabulary (broadcast). Dangling objects of each link predicate are those
    never seen as a subject.
    """
    t = g.triples()
    is_link = F.col("p").isin(link_predicates(ns))
    sides = F.array(
        F.struct(F.col("s").alias("node"), "p", F.lit(True).alias("subject")),
        F.when(is_link, F.struct(F.col("o").alias("node"), "p", F.lit(False).alias("subject"))),
    )
    uses = t.select(F.inline(F.filter(sides, lambda side: side.isNotNull()))).groupBy("node", "p", "subject")
    uses = ga._cut(uses.agg(F.count("*").alias("n")))
    spark = t.sparkSession
    declared = F.broadcast(
        spark.createDataFrame([(V._iri(ns, p),) for p in V.properties()], T.StructType([T.StructField("p", T.StringType())]))
    )
    counts = uses.filter("subject").groupBy("p").agg(F.sum("n").alias("n"))
    undeclared = (
        anti_join(counts.filter(F.col("p") != RDF_TYPE), declared, ["p"])
        .select(F.lit("undeclared").alias("check"), F.col("p").alias("term"), "n")
    )
    unused = anti_join(declared, counts, ["p"]).select(
        F.lit("unused").alias("check"), F.col("p").alias("term"), F.lit(0).cast("bigint").alias("n")
    )
    targets = uses.groupBy("node").agg(
        F.max("subject").alias("described"), F.collect_set(F.when(~F.col("subject"), F.col("p"))).alias("links")
    )
    dangling = (
        targets.filter(~F.col("described"))
        .select(F.explode("links").alias("p"))
        .groupBy("p")
        .agg(F.count("*").alias("n"))
        .select(F.lit("dangling").alias("check"), F.col("p").alias("term"), "n")
    )
    return undeclared.unionByName(unused).unionByName(dangling)


def containment_paths(g: Graph, ns: str) -> DataFrame:
    """Every (node, container) reachable through containment links, with the least hops."""
    preds = [ns + p for p in CONTAINMENT_PREDICATES]
    e = g.triples(preds).filter(F.col("p").isin(preds)).select(F.col("s").alias("src"), F.col("o").alias("dst"))
    return ga.transitive_closure(e).select(
        F.col("src").alias("node"), F.col("dst").alias("container"), "hops"
    )
