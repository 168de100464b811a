"""Questions answered over the knowledge graph with graph patterns and aggregates.

Every function takes a :class:`Graph` (planned from sources or stored) and the
namespace, and returns a DataFrame. Pattern bindings are deduplicated before
they are joined, so repeated triples never change a count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegraph.functions.iri import iri_kind
from lakegraph.functions.terms import (
    RDF_TYPE,
    READ_PREDICATES,
    WRITE_PREDICATES,
    link_predicates,
)
from lakegraph.operators.graph_algorithms import _cut
from lakegraph.operators.joins import anti_join
from lakegraph.operators.patterns import Graph, absent, match, optional, pattern_frame


def catalog_readers(g: Graph, ns: str) -> DataFrame:
    """Per catalog name: distinct queries reading its tables and distinct users running them."""
    t_name = match(
        g,
        ("?t", ns + "tableInSchema", "?s"),
        ("?s", ns + "inCatalog", "?c"),
        ("?c", ns + "catalogName", "?name"),
    ).select("t", "name")
    q_name = match(g, ("?q", ns + "queryReadTable", "?t")).join(t_name, "t").select("q", "name").distinct()
    q_user = match(g, ("?q", ns + "executedBy", "?u"))
    b = q_name.join(q_user, "q")
    # Distinct counts are rewritten to (name, value) aggregates first, so a
    # catalog holding most reads is still spread over many tasks.
    return b.groupBy(F.col("name").alias("catalog_name")).agg(
        F.countDistinct("q").alias("queries"), F.countDistinct("u").alias("users")
    )


def query_table_containers(g: Graph, ns: str) -> DataFrame:
    """Bindings of a basic graph pattern: query ?q reads table ?t in schema ?s of catalog ?c."""
    return match(
        g,
        ("?q", ns + "queryReadTable", "?t"),
        ("?t", ns + "tableInSchema", "?s"),
        ("?s", ns + "inCatalog", "?c"),
    ).select("q", "t", "s", "c")


def tables_per_catalog(g: Graph, ns: str) -> DataFrame:
    """Per catalog name: distinct tables found by table -> schema -> catalog -> name."""
    b = match(
        g,
        ("?t", ns + "tableInSchema", "?s"),
        ("?s", ns + "inCatalog", "?c"),
        ("?c", ns + "catalogName", "?name"),
    )
    return (
        b.select("name", "t").distinct().groupBy("name").agg(F.count("*").alias("tables"))
        .select(F.col("name").alias("catalog_name"), "tables")
    )


def query_users(g: Graph, ns: str) -> DataFrame:
    """Which user ran each query: bindings of (?q executedBy ?u)."""
    return match(g, ("?q", ns + "executedBy", "?u"))


def user_table_reads(g: Graph, ns: str) -> DataFrame:
    """Per user: distinct tables their saved-query statements read, and distinct queries."""
    b = match(g, ("?q", ns + "executedBy", "?u"), ("?q", ns + "queryReadTable", "?t"))
    tables = b.select("u", "t").distinct().groupBy("u").agg(F.count("*").alias("tables"))
    queries = b.select("u", "q").distinct().groupBy("u").agg(F.count("*").alias("queries"))
    return tables.join(queries, "u").select(F.col("u").alias("user_iri"), "tables", "queries")


def compute_usage(g: Graph, ns: str) -> DataFrame:
    """Per compute IRI: distinct queries on it and distinct users of those queries."""
    compute, user = ns + "queryCompute", ns + "executedBy"
    t = g.triples([compute, user]).filter(F.col("p").isin(compute, user))
    of = lambda p: F.collect_set(F.when(F.col("p") == p, F.col("o")))  # a query has few of either
    queries = t.groupBy("s").agg(of(compute).alias("compute"), of(user).alias("users"))
    ran = queries.select("s", "users", F.explode("compute").alias("compute_iri"))
    ran = ran.select("s", "compute_iri", F.explode_outer("users").alias("user"))
    return ran.groupBy("compute_iri").agg(F.countDistinct("s").alias("queries"), F.countDistinct("user").alias("users"))


def table_popularity(g: Graph, ns: str) -> DataFrame:
    """Per table that is read or written: distinct readers, read triples (bag) and distinct writers."""
    reads = [ns + p for p in READ_PREDICATES]
    writes = [ns + p for p in WRITE_PREDICATES]
    t = g.triples(reads + writes).filter(F.col("p").isin(reads + writes))
    is_read = F.col("p").isin(reads)
    # Per (table, actor, direction) first, so the hot table is aggregated map-side.
    per_actor = t.groupBy("o", "s", is_read.alias("r")).agg(F.count("*").alias("n"))
    return per_actor.groupBy(F.col("o").alias("table_iri")).agg(
        F.sum(F.when(F.col("r"), 1).otherwise(0)).cast("bigint").alias("readers"),
        F.sum(F.when(F.col("r"), F.col("n")).otherwise(0)).cast("bigint").alias("read_triples"),
        F.sum(F.when(~F.col("r"), 1).otherwise(0)).cast("bigint").alias("writers"),
    )


def top_read_tables(g: Graph, ns: str, k: int = 10) -> DataFrame:
    """The k tables with the most distinct readers; ties by IRI in byte order."""
    pop = table_popularity(g, ns).select("table_iri", "readers")
    top = pop.orderBy(F.col("readers").desc(), F.col("table_iri").asc()).limit(k)
    from pyspark.sql import Window

    w = Window.orderBy(F.col("readers").desc(), F.col("table_iri").asc())
    return top.select(F.row_number().over(w).alias("rank"), "table_iri", "readers")


def multi_writer_tables(g: Graph, ns: str) -> DataFrame:
    """Tables written by two or more distinct actors, with the number of writer kinds."""
    writes = [ns + p for p in WRITE_PREDICATES]
    w = g.triples(writes).filter(F.col("p").isin(writes)).select("o", "s", "p").distinct()
    return (
        w.groupBy(F.col("o").alias("table_iri"))
        .agg(F.countDistinct("s").alias("writers"), F.countDistinct("p").alias("kinds"))
        .filter(F.col("writers") >= 2)
    )


def unread_tables(g: Graph, ns: str) -> DataFrame:
    """Tables typed Table that no notebook, query or pipeline reads."""
    reads = [ns + p for p in READ_PREDICATES]
    tables = pattern_frame(g, ("?t", RDF_TYPE, ns + "Table"))
    read = g.triples(reads).filter(F.col("p").isin(reads)).select(F.col("o").alias("t")).distinct()
    return anti_join(tables, read, ["t"]).select(F.col("t").alias("table_iri"))


def query_runs(g: Graph, ns: str) -> DataFrame:
    """Which user ran each query, and on which compute where that is known: (q, u, c)."""
    return optional(query_users(g, ns), g, ("?q", ns + "queryCompute", "?c"))


def idle_users(g: Graph, ns: str) -> DataFrame:
    """Users of the directory who never ran a query: (u)."""
    return absent(match(g, ("?u", RDF_TYPE, ns + "User")), g, ("?q", ns + "executedBy", "?u")).select("u")


def table_owner_users(g: Graph, ns: str) -> DataFrame:
    """Each (table, owner e-mail), with every directory user having that e-mail up to case and blanks."""
    owners = match(g, ("?t", ns + "tableOwnerEmail", "?e"))
    emails = match(g, ("?u", ns + "userEmail", "?f")).select(
        "u", F.lower(F.trim("f")).alias("k")
    ).distinct()
    return (
        owners.withColumn("k", F.lower(F.trim("e")))
        .join(emails, "k", "left")
        .select(F.col("t").alias("table_iri"), F.col("e").alias("owner_email"), F.col("u").alias("user"))
    )


def predicate_statistics(g: Graph) -> DataFrame:
    """Per predicate: triples (bag), distinct subjects and distinct objects."""
    # Spark reads the graph once and counts distinct pairs of (p, s) and of (p, o) side by side.
    return g.triples().groupBy("p").agg(
        F.count("*").alias("triples"), F.countDistinct("s").alias("subjects"), F.countDistinct("o").alias("objects")
    )


def term_uses(g: Graph) -> DataFrame:
    """Per term: triples (bag) that have it as predicate or assert it as a class."""
    t = g.triples().groupBy("p", F.when(F.col("p") == RDF_TYPE, F.col("o")).alias("class")).agg(F.count("*").alias("n"))
    terms = t.select("n", F.explode(F.array("p", "class")).alias("term")).filter("term is not null")
    return terms.groupBy("term").agg(F.sum("n").alias("uses"))


def class_instance_counts(g: Graph) -> DataFrame:
    """Per asserted class: distinct instances and type assertions (bag)."""
    t = g.triples([RDF_TYPE]).filter(F.col("p") == RDF_TYPE)
    per = t.groupBy("o", "s").agg(F.count("*").alias("n"))
    return per.groupBy(F.col("o").alias("class")).agg(
        F.count("*").alias("instances"), F.sum("n").cast("bigint").alias("assertions")
    )


def entity_degree(g: Graph, ns: str) -> DataFrame:
    """Out- and in-degree of every node (subjects and link objects), rdf:type excluded."""
    links = link_predicates(ns)
    t = g.triples().filter(F.col("p") != RDF_TYPE)
    out_deg = t.groupBy(F.col("s").alias("node")).agg(F.count("*").alias("out_degree"))
    in_deg = (
        t.filter(F.col("p").isin(links))
        .groupBy(F.col("o").alias("node"))
        .agg(F.count("*").alias("in_degree"))
    )
    return out_deg.join(in_deg, "node", "full").select(
        "node",
        F.coalesce("out_degree", F.lit(0)).alias("out_degree"),
        F.coalesce("in_degree", F.lit(0)).alias("in_degree"),
    )


def iri_entities(g: Graph, ns: str) -> DataFrame:
    """Every distinct entity IRI (subjects and link objects) with its kind."""
    links = link_predicates(ns)
    t = g.triples()
    subjects = t.select(F.col("s").alias("iri"))
    objects = t.filter(F.col("p").isin(links)).select(F.col("o").alias("iri"))
    return subjects.unionByName(objects).distinct().select(iri_kind(ns, "iri").alias("kind"), "iri")


def dangling_links(g: Graph, ns: str) -> DataFrame:
    """Distinct link triples whose object never occurs as a subject."""
    links = link_predicates(ns)
    t = g.triples()
    # Distinct link triples first (the shuffle carries each triple once), then
    # an anti-join on the object; adaptive execution splits a hot object.
    subjects = t.select(F.col("s").alias("o")).distinct()
    lk = t.filter(F.col("p").isin(links)).distinct()
    return anti_join(lk, subjects, ["o"]).select("s", "p", "o")


GRID_TABLES = 1024  # reads and writes of one actor that meet in one group, at most about


def flow_links(g: Graph, ns: str) -> DataFrame:
    """Distinct (s, kind, read, o): which actor read or wrote which table. Read once and kept."""
    reads, writes = ([ns + p for p in side] for side in (READ_PREDICATES, WRITE_PREDICATES))
    t = g.triples(reads + writes).filter(F.col("p").isin(reads + writes))
    actor = F.array_position(F.array(*[F.lit(p) for p in reads + writes]), F.col("p")) % len(reads)  # its kind
    return _cut(t.select("s", actor.alias("kind"), F.col("p").isin(reads).alias("read"), "o").distinct())


def flows(links: DataFrame) -> DataFrame:
    """Distinct (src, dst) of tables that one actor read and wrote.

    An actor with many links makes the product of its reads and writes, so these are
    dealt to a grid of groups of even size and its pairs are made in many tasks.
    """
    sizes = links.groupBy("s", "kind").agg(F.count_if("read").alias("reads"), F.count_if(~F.col("read")).alias("writes"))
    parts = lambda n: F.ceil(F.col(n) / GRID_TABLES)
    sizes = sizes.filter("reads > 0 and writes > 0").select("s", "kind", parts("reads").alias("rows"), parts("writes").alias("columns"))
    held = links.join(sizes, ["s", "kind"])
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    own = lambda n: F.pmod(F.xxhash64("o"), F.col(n))
    read = held.filter("read").select("s", "kind", F.col("o").alias("src"), own("rows").alias("row"), every("columns").alias("column"))
    wrote = held.filter("not read").select("s", "kind", F.col("o").alias("dst"), every("rows").alias("row"), own("columns").alias("column"))
    return read.join(wrote, ["s", "kind", "row", "column"]).select("src", "dst").distinct()


def lineage_edges(g: Graph, ns: str) -> DataFrame:
    """Table-to-table flow edges: an actor read src and wrote dst (any time, any row)."""
    return flows(flow_links(g, ns))
