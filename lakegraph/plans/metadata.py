"""The metadata mappings: platform metadata tables to knowledge-graph triples.

What the graph says about each table is declared in ``metadata_rules.csv``, one
triple pattern a line, in the form that users' own rules take
(``lakegraph.operators.rules``). Links to other entities are built from key
columns of the same row, without a join, so they may dangle; audits find them.
All rules over one source are compiled into one projection.

Three sources are prepared before they are mapped: ``users`` (the flattened
directory), ``current_pipelines`` (the newest version of each pipeline) and
``table_columns`` (one row per column of a table). The ``columns`` mapping is left out
unless asked for, as it is larger than all others.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterable, Mapping, Sequence
from functools import cache
from importlib.resources import files

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegraph.functions.terms import DEFAULT_NS
from lakegraph.operators.history import latest_by_key
from lakegraph.operators.mapping import empty_triples, map_triples
from lakegraph.operators.rules import Rule, compile_rule, rule_predicate
from lakegraph.sources.tables import Tables
from lakegraph.sources.users import flatten_users


@cache
def metadata_rules() -> dict[str, tuple[Rule, ...]]:
    """The declared rules of each mapping, by its name."""
    text = files("lakegraph.plans").joinpath("metadata_rules.csv").read_text(encoding="utf-8")
    out: dict[str, list[Rule]] = {}
    for n, row in enumerate(csv.DictReader(io.StringIO(text))):
        name = row.pop("mapping")
        lists = {k: tuple(row.pop(k).split()) for k in ("required", "absent")}
        out.setdefault(name, []).append(Rule(f"{name}-{n}", **row, **lists, extended=True))
    return {name: tuple(rules) for name, rules in out.items()}


def mapping_names(include_columns: bool = False) -> list[str]:
    return [n for n in metadata_rules() if include_columns or n != "columns"]


def pipelines_source(tables: Tables) -> DataFrame:
    """Newest version of each pipeline; no deletion filter."""
    return latest_by_key(tables("pipeline_changes"), ["workspace_id", "pipeline_id"], "change_time")


def columns_source(tables: Tables) -> DataFrame:
    """One row per element of each table's columns list; NULL or empty lists give none."""
    keys = ["table_catalog", "table_schema", "table_name"]
    return tables("table_info").select(*keys, F.explode("columns").alias("c")).select(*keys, "c.column_name", "c.data_type")


# Prepared sources, and the table each is made from.
PREPARED = {
    "users": ("user_directory", lambda t: flatten_users(t("user_directory"))),
    "current_pipelines": ("pipeline_changes", pipelines_source),
    "table_columns": ("table_info", columns_source),
}


def rule_source(tables: Tables, name: str) -> DataFrame:
    """Rows that rules over ``name`` read; a prepared source given as a table is taken as it is."""
    if name in PREPARED and not tables.given(name):
        return PREPARED[name][1](tables)
    return tables(name)


def check_rules(tables: Tables, rules: Iterable[Rule], ns: str = DEFAULT_NS) -> tuple[list[Rule], list[tuple[str, str]]]:
    """Rules that can be applied, and (rule_id, reason) of those that can't."""
    good, faulty = [], []
    for rule in rules:
        try:
            compile_rule(rule, tables(rule.source).schema, ns)
            good.append(rule)
        except AnalysisException:
            faulty.append((rule.rule_id, f"unknown source {rule.source!r}"))
        except ValueError as reason:
            faulty.append((rule.rule_id, str(reason)))
    return good, faulty


def rules_by_source(names: Iterable[str], more: Sequence[Rule] = ()) -> dict[str, list[Rule]]:
    """Rules of the named mappings and further ones, by the source they read."""
    out: dict[str, list[Rule]] = {}
    for rule in [r for n in names for r in metadata_rules()[n]] + list(more):
        out.setdefault(rule.source, []).append(rule)
    return out


def source_triples(
    tables: Tables, ns: str, rules: Mapping[str, Sequence[Rule]], predicates: Iterable[str] | None = None
) -> dict[str, DataFrame]:
    """Triples of each source that has rules making any of the predicates (default: all)."""
    wanted = None if predicates is None else set(predicates)
    out = {}
    for source, own in rules.items():
        used = [r for r in own if wanted is None or rule_predicate(r, ns) in wanted]
        if used:
            rows = rule_source(tables, source)
            out[source] = map_triples(rows, [compile_rule(r, rows.schema, ns) for r in used])
    return out


def graph_triples(
    tables: Tables,
    ns: str = DEFAULT_NS,
    include_columns: bool = False,
    predicates: Iterable[str] | None = None,
    names: Iterable[str] | None = None,
) -> DataFrame:
    """Bag union of the mappings' triples (s, p, o); lazily planned, nothing runs yet."""
    chosen = mapping_names(include_columns) if names is None else names
    out = None
    for part in source_triples(tables, ns, rules_by_source(chosen), predicates).values():
        out = part if out is None else out.unionByName(part)
    return empty_triples(tables.spark) if out is None else out


def mapping_triples(
    tables: Tables, name: str, ns: str = DEFAULT_NS, predicates: Iterable[str] | None = None
) -> DataFrame:
    """Triples of one mapping."""
    return graph_triples(tables, ns, predicates=predicates, names=[name])


def map_rows(rows: DataFrame, names: Sequence[str], ns: str = DEFAULT_NS) -> DataFrame:
    """Triples that the named mappings make of rows at hand, such as a stream of their source."""
    return map_triples(rows, [compile_rule(r, rows.schema, ns) for n in names for r in metadata_rules()[n]])
