"""Building, publishing and storing the knowledge graph.

``SourceGraph`` plans the graph straight from the metadata tables and, when a
query needs only some predicates, builds only the mapping pairs that emit
them: a query about table lineage then scans ``table_lineage`` and nothing
else, with only the columns those pairs read. Queries therefore run either
on a refresh (``SourceGraph``) or on a stored triple table (``FrameGraph``)
with the same code.

``refresh_graph`` is the full refresh: it writes the flattened users table,
publishes each mapping's triples as a view under its mapping name, and stores
the bag union as one table, with a column for the source each triple came from.
Users' own mapping rules may be stored with the built-in ones. The name readers
use is a view of that table, switched only after everything is written, so a
stop mid-run leaves the previous graph in place and a rerun never doubles rows.
``merge_graph`` adds new triples of the sources that changed to the same table and
switches the view to them.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegraph.functions.terms import DEFAULT_NS
from lakegraph.operators.patterns import FrameGraph, Graph
from lakegraph.operators.rules import Rule, read_rules
from lakegraph.plans import metadata
from lakegraph.sources.tables import Tables
from lakegraph.sources.users import flatten_users

GRAPH_COMMENT = "Platform metadata as RDF triples (s, p, o)"


class SourceGraph(Graph):
    """The graph as planned from the metadata tables, built per needed predicate."""

    def __init__(self, tables: Tables, ns: str = DEFAULT_NS, include_columns: bool = False):
        self.tables = tables
        self.ns = ns
        self.include_columns = include_columns

    def triples(self, predicates: Iterable[str] | None = None) -> DataFrame:
        return metadata.graph_triples(self.tables, self.ns, self.include_columns, predicates)


def source_graph(spark: SparkSession, root: str, ns: str = DEFAULT_NS, include_columns: bool = False) -> SourceGraph:
    return SourceGraph(Tables(spark, root), ns, include_columns)


def graph_distinct(g: Graph) -> DataFrame:
    """The graph as a set: every distinct (s, p, o) once."""
    return g.triples().distinct()


def _version_name(table: str, suffix: str) -> str:
    return f"{table}__{suffix}_{uuid.uuid4().hex[:12]}"


def write_users_table(tables: Tables, table: str) -> DataFrame:
    """Flatten the user directory and store it before the user mapping reads it."""
    spark = tables.spark
    name = _version_name(table, "users")
    flatten_users(tables("user_directory")).write.format("parquet").saveAsTable(name)
    return spark.table(name)


def publish_mapping_views(
    tables: Tables, ns: str = DEFAULT_NS, include_columns: bool = False, prefix: str = "kg_"
) -> list[str]:
    """Register each mapping's triples as a temporary view named prefix + mapping name."""
    names = []
    for name in metadata.mapping_names(include_columns):
        view = prefix + name
        metadata.mapping_triples(tables, name, ns).createOrReplaceTempView(view)
        names.append(view)
    return names


def sorted_triples(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Range-partition and sort by (s, p, o) so readers skip row groups by subject or predicate."""
    cols = ["s", "p", "o"]
    out = df.repartitionByRange(partitions, *cols) if partitions else df.repartitionByRange(*cols)
    return out.sortWithinPartitions(*cols)


def store_graph(graph: DataFrame, table: str, comment: str = GRAPH_COMMENT) -> DataFrame:
    """Store triples as a new table version and point the view ``table`` at it.

    The view switch is a single catalog update made after the version is fully
    written, so readers see the old graph or the new one, never a mix.
    """
    spark = graph.sparkSession
    version = _version_name(table, "v")
    sorted_triples(graph.select("s", "p", "o")).write.format("parquet").saveAsTable(version)
    spark.sql(f"CREATE OR REPLACE VIEW {table} COMMENT '{_quoted(comment)}' AS SELECT s, p, o FROM {version}")
    return spark.table(table)


STATE_PROPERTY = "lakegraph.state"


def source_fingerprint(df: DataFrame) -> str:
    """Fingerprint of a source: its files and query plan, or its content when it has no files.

    For file-backed sources the names, sizes and modification times of the files
    plus the plan's semantic hash identify the data without reading it. Sources
    without files (DataFrames built in memory) fall back to an order-independent
    content hash: row count and sum of 64-bit row hashes.
    """
    files = df.inputFiles()
    if files:
        listed = df.sparkSession.read.format("binaryFile").load([unquote(f) for f in files])
        found = content_hash(listed.select("path", "length", "modificationTime"))
        return f"files:{found}:{df.semanticHash()}"
    return f"rows:{content_hash(df)}"


def content_hash(df: DataFrame) -> str:
    """Row count and sum of 64-bit row hashes."""
    row = df.select(F.xxhash64(*df.columns).cast("decimal(38,0)").alias("h")).agg(
        F.count("*").alias("n"), F.sum("h").alias("h")
    ).first()
    return f"{row['n']}:{row['h']}"


def _rows(tables: Tables, rules: Mapping[str, Sequence[Rule]], ns: str, load: str) -> DataFrame:
    """Triples of several sources, sorted for storage by source and (s, p, o)."""
    out = None
    for source, triples in metadata.source_triples(tables, ns, rules).items():
        part = triples.select("s", "p", "o", F.lit(source).alias("source"))
        out = part if out is None else out.unionByName(part)
    order = ["source", "s", "p", "o"]
    return out.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("load", F.lit(load))


def _store(rows: DataFrame, stored: str, comment: str) -> None:
    """Add rows to the stored table, one folder per load and source."""
    rows.write.format("parquet").mode("append").partitionBy("load", "source").option("comment", comment).saveAsTable(stored)


def _publish(spark: SparkSession, table: str, state: dict, comment: str) -> DataFrame:
    """Point the view ``table`` at the current load of each source, in one catalog update."""
    current = " OR ".join(f"(source = '{s}' AND load = '{v['load']}')" for s, v in sorted(state["sources"].items()))
    props = json.dumps(state, sort_keys=True).replace("'", "")
    spark.sql(
        f"CREATE OR REPLACE VIEW {table} COMMENT '{_quoted(comment)}' TBLPROPERTIES ('{STATE_PROPERTY}' = '{props}') "
        f"AS SELECT s, p, o FROM {state['table']} WHERE {current or 'false'}"
    )
    return spark.table(table)


def _quoted(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")


def stored_state(spark: SparkSession, table: str) -> dict:
    """Where a stored graph lies, and per source its current load and fingerprint; empty if there is none."""
    if not spark.catalog.tableExists(table):
        return {}
    rows = spark.sql(f"SHOW TBLPROPERTIES {table}").filter(F.col("key") == STATE_PROPERTY).collect()
    try:
        return json.loads(rows[0]["value"]) if rows else {}
    except json.JSONDecodeError:
        # Unreadable (for example redacted) state: the merge stores everything anew.
        return {}


def _fingerprints(tables: Tables, rules: Mapping[str, Sequence[Rule]], ns: str) -> dict[str, str]:
    """What each source's triples depend on: its table, its rules and the namespace."""
    names = {s: metadata.PREPARED[s][0] if s in metadata.PREPARED else s for s in rules}
    tables_now = {n: source_fingerprint(tables(n)) for n in set(names.values())}
    said = {s: hashlib.sha256(repr((ns, list(own))).encode()).hexdigest()[:16] for s, own in rules.items()}
    return {s: f"{tables_now[names[s]]}|{said[s]}" for s in rules}


def refresh_graph(
    tables: Tables,
    table: str = "knowledge_graph",
    ns: str = DEFAULT_NS,
    include_columns: bool = False,
    comment: str = GRAPH_COMMENT,
    rules: Sequence[Rule] = (),
) -> DataFrame:
    """Full refresh: users table, per-mapping views, then the stored graph.

    All triples go to one new table, sorted by (s, p, o) within each source, in a
    single job; ``rules`` are further ones, already checked. The view ``table``
    records each source's fingerprint, taken before it is read, so that
    ``merge_graph`` can later rewrite only what changed since.
    """
    chosen = metadata.rules_by_source(metadata.mapping_names(include_columns), rules)
    found = _fingerprints(tables, chosen, ns)
    t = tables.with_overrides(users=write_users_table(tables, table))
    publish_mapping_views(t, ns, include_columns)
    stored, load = _version_name(table, "triples"), uuid.uuid4().hex[:12]
    _store(_rows(t, chosen, ns, load), stored, comment)
    state = {"table": stored, "sources": {s: {"load": load, "fingerprint": found[s]} for s in chosen}}
    return _publish(tables.spark, table, state, comment)


def merge_graph(
    tables: Tables,
    table: str = "knowledge_graph",
    ns: str = DEFAULT_NS,
    include_columns: bool = False,
    comment: str = GRAPH_COMMENT,
    rules: Sequence[Rule] = (),
) -> DataFrame:
    """Update a stored graph from new source versions, writing only triples of changed sources.

    These are added to the stored table as a new load; the view then switches to
    it for the changed sources at once, so a stop mid-merge leaves the old graph
    or the new one, never a mix. Without a stored graph this is a full refresh.
    """
    old = stored_state(tables.spark, table)
    if not old:
        return refresh_graph(tables, table, ns, include_columns, comment, rules)
    chosen = metadata.rules_by_source(metadata.mapping_names(include_columns), rules)
    found, load = _fingerprints(tables, chosen, ns), uuid.uuid4().hex[:12]
    sources = {s: v for s, v in old["sources"].items() if found.get(s) == v["fingerprint"]}
    changed = {s: own for s, own in chosen.items() if s not in sources}
    if changed:
        _store(_rows(tables, changed, ns, load), old["table"], comment)
        sources |= {s: {"load": load, "fingerprint": found[s]} for s in changed}
    return _publish(tables.spark, table, {"table": old["table"], "sources": sources}, comment)


def refresh_with_rules(
    tables: Tables, declared: DataFrame, table: str = "knowledge_graph", ns: str = DEFAULT_NS, include_columns: bool = False
) -> DataFrame:
    """Full refresh with the mapping rules that users declared in a table.

    Rules that can't be applied give no triples and stop no others; they are stored
    with their reasons as ``<table>_rejected_rules`` (rule_id, reason).
    """
    rules, faulty = metadata.check_rules(tables, read_rules(declared), ns)
    report = tables.spark.createDataFrame(faulty, "rule_id string, reason string")
    stored = _version_name(table, "rejected_rules")
    report.coalesce(1).write.format("parquet").saveAsTable(stored)
    tables.spark.sql(f"CREATE OR REPLACE VIEW {table}_rejected_rules AS SELECT rule_id, reason FROM {stored}")
    return refresh_graph(tables, table, ns, include_columns, rules=rules)


def stored_graph(spark: SparkSession, table: str) -> FrameGraph:
    return FrameGraph(spark.table(table))
