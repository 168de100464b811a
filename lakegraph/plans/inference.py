"""RDFS entailment over the graph (rules rdfs2, rdfs3, rdfs7 and rdfs9).

The vocabulary is fixed, so its closures are computed once into small rule
tables that are broadcast (their size is bounded by the vocabulary, not by the
data). Each rule is then one broadcast join of the triples on the predicate
(or, for rdf:type, on the class), with no shuffle of the graph until the
final ``distinct``:

* superproperties: (s, p, o) gives (s, a, o) for every strict ancestor a of p;
* domain and range: (s, p, o) gives (s, type, D) for every domain of p or of
  an ancestor of p, and (o, type, R) for every such range when o is an IRI;
* supertypes: (x, type, C), asserted or entailed, gives (x, type, A) for every
  strict ancestor class A of C.

Applying the rules to the union again adds nothing, so one pass suffices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakegraph.functions.terms import LINK_PREDICATES, RDF_TYPE
from lakegraph.operators.patterns import Graph
from lakegraph.plans import vocabulary as V

_PAIR = T.StructType([T.StructField("k", T.StringType(), False), T.StructField("v", T.StringType(), False)])


def _pairs(spark: SparkSession, rows) -> DataFrame:
    return F.broadcast(spark.createDataFrame(sorted(set(rows)), _PAIR))


def _iri(ns: str, name: str) -> str:
    return V._iri(ns, name)


def superproperty_rules(spark: SparkSession, ns: str) -> DataFrame:
    """(property, strict ancestor property) pairs."""
    return _pairs(spark, ((ns + p, _iri(ns, a)) for p in V.properties() for a in V.property_ancestors(p)))


def domain_rules(spark: SparkSession, ns: str, with_supertypes: bool = False) -> DataFrame:
    """(property, class) pairs: domains of the property and of its ancestors."""
    return _pairs(spark, _domain_rows(ns, with_supertypes))


def range_rules(spark: SparkSession, ns: str, with_supertypes: bool = False) -> DataFrame:
    """(link property, class) pairs: ranges of the property and of its ancestors."""
    return _pairs(spark, _range_rows(ns, with_supertypes))


def _domain_rows(ns: str, with_supertypes: bool) -> list[tuple[str, str]]:
    doms = V.domains()
    rows = []
    for p in V.properties():
        for q in {p} | V.property_ancestors(p):
            if q in doms:
                rows.append((ns + p, ns + doms[q]))
                if with_supertypes:
                    rows.extend((ns + p, ns + a) for a in V.class_ancestors(doms[q]))
    return rows


def _range_rows(ns: str, with_supertypes: bool) -> list[tuple[str, str]]:
    rngs = V.ranges()
    rows = []
    for p in LINK_PREDICATES:
        for q in {p} | V.property_ancestors(p):
            if q in rngs:
                rows.append((ns + p, ns + rngs[q]))
                if with_supertypes:
                    rows.extend((ns + p, ns + a) for a in V.class_ancestors(rngs[q]))
    return rows


def _spark(g: Graph) -> SparkSession:
    return g.triples([RDF_TYPE]).sparkSession


def superproperties(g: Graph, ns: str) -> DataFrame:
    """Triples restated under every strict ancestor of their predicate."""
    spark = _spark(g)
    rules = superproperty_rules(spark, ns)
    t = g.triples([ns + p for p in V.properties() if V.property_ancestors(p)])
    return (
        t.join(rules, t["p"] == rules["k"])
        .select("s", F.col("v").alias("p"), "o")
        .distinct()
    )


def domain_range_types(g: Graph, ns: str, with_supertypes: bool = False) -> DataFrame:
    """Type triples entailed by domains and ranges (of predicates and their ancestors)."""
    spark = _spark(g)
    doms, rngs = V.domains(), V.ranges()
    typed = [
        ns + p
        for p in V.properties()
        if any(q in doms or (p in LINK_PREDICATES and q in rngs) for q in {p} | V.property_ancestors(p))
    ]
    t = g.triples(typed)
    dom = domain_rules(spark, ns, with_supertypes)
    rng = range_rules(spark, ns, with_supertypes)
    by_domain = t.join(dom, t["p"] == dom["k"]).select("s", F.lit(RDF_TYPE).alias("p"), F.col("v").alias("o"))
    by_range = t.join(rng, t["p"] == rng["k"]).select(
        F.col("o").alias("s"), F.lit(RDF_TYPE).alias("p"), F.col("v").alias("o")
    )
    return by_domain.unionByName(by_range).distinct()


def supertypes(g: Graph, ns: str) -> DataFrame:
    """Ancestor classes of every asserted or domain/range-entailed type.

    One scan of the graph: the rules say what each predicate, or each asserted
    class, makes of the subject or the object.
    """
    rows = {("T|" + ns + c, False, ns + a) for c in V.class_parents() for a in V.class_ancestors(c)}
    for entailed, of_object in ((_domain_rows(ns, False), False), (_range_rows(ns, False), True)):
        rows |= {("P|" + p, of_object, ns + a) for p, c in entailed for a in V.class_ancestors(c.removeprefix(ns))}
    rules = F.broadcast(_spark(g).createDataFrame(sorted(rows), "key string, of_object boolean, class string"))
    t = g.triples(sorted({RDF_TYPE} | {key[2:] for key, _, _ in rows if key.startswith("P|")}))
    return (
        t.withColumn("key", _rule_key())
        .join(rules, "key")
        .select(F.when(F.col("of_object"), F.col("o")).otherwise(F.col("s")).alias("s"), F.lit(RDF_TYPE).alias("p"), F.col("class").alias("o"))
        .distinct()
    )


def _rule_key() -> F.Column:
    """What rules go by: the asserted class of type triples, the predicate of others."""
    return F.when(F.col("p") == RDF_TYPE, F.concat(F.lit("T|"), "o")).otherwise(F.concat(F.lit("P|"), "p"))


_RULE = T.StructType(
    [
        T.StructField("key", T.StringType(), False),
        T.StructField("from_object", T.BooleanType(), False),
        T.StructField("out_p", T.StringType(), False),
        T.StructField("out_o", T.StringType(), True),
    ]
)


def entailment_rules(spark: SparkSession, ns: str) -> DataFrame:
    """All rules in one broadcast table keyed by 'P|predicate' or 'T|class'.

    A row says: from a matching triple emit (s or o, out_p, out_o or o).
    """
    rows = set()
    for p in V.properties():
        for a in V.property_ancestors(p):
            rows.add(("P|" + ns + p, False, _iri(ns, a), None))
    for p, c in _domain_rows(ns, True):
        rows.add(("P|" + p, False, RDF_TYPE, c))
    for p, c in _range_rows(ns, True):
        rows.add(("P|" + p, True, RDF_TYPE, c))
    for c in V.class_parents():
        for a in V.class_ancestors(c):
            rows.add(("T|" + ns + c, False, RDF_TYPE, ns + a))
    return F.broadcast(spark.createDataFrame(sorted(rows, key=str), _RULE))


def entail(g: Graph, ns: str) -> DataFrame:
    """The graph plus everything the rules entail, as a set of triples.

    One scan of the graph and one broadcast join against the rule table; each
    triple emits itself and its consequences, and a final distinct makes a set.
    """
    spark = _spark(g)
    t = g.triples()
    rules = entailment_rules(spark, ns)
    j = t.withColumn("key", _rule_key()).join(rules, "key", "left")
    derived = F.when(
        F.col("out_p").isNotNull(),
        F.struct(
            F.when(F.col("from_object"), F.col("o")).otherwise(F.col("s")).alias("s"),
            F.col("out_p").alias("p"),
            F.coalesce("out_o", "o").alias("o"),
        ),
    )
    both = F.array(F.struct("s", "p", "o"), derived)
    return (
        j.select(F.inline(F.filter(both, lambda x: x.isNotNull())))
        .select("s", "p", "o")
        .distinct()
    )
