"""Mapping rules: triple patterns declared as rows of a table, compiled to Spark columns.

A rule names a source, a template for the subject, what kind of object it has
and where the object comes from. Its columns:

    source       table the rule reads
    subject      IRI template under the namespace
    required     column paths that must not be NULL for a row to count
    predicate    predicate name; none for classes
    object_kind  class: the subject is an instance of the class ``object``
                 iri: the object is another entity, ``object`` its IRI template
                 literal: the object is the value at the path ``object``, as text;
                 a list gives one triple per element
    object       class name, template or path

Compiling checks each rule against the columns its source really has. A faulty
rule is reported with a reason and stops no other. Rules over one source become
one projection, so a source is read once however many rules use it.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakegraph.functions.iri import Placeholder, column, parse_template, template_text
from lakegraph.functions.terms import RDF_TYPE
from lakegraph.operators.mapping import Mapping

# Object kinds that a table of rules may use.
OBJECT_KINDS = ("class", "iri", "literal")


@dataclass(frozen=True)
class Rule:
    """One declared triple pattern; see the module for its fields.

    ``absent`` lists paths that must be NULL. Rules with ``extended`` may also leave
    values unencoded (``{+path}``) and use the object kind ``relative``: a template
    without the namespace.
    """

    rule_id: str
    source: str
    subject: str
    predicate: str | None
    object_kind: str
    object: str
    required: tuple[str | None, ...] = ()
    absent: tuple[str, ...] = ()
    extended: bool = False


def read_rules(table: DataFrame) -> list[Rule]:
    """Rules declared in a table. There are as many as people write, so they fit the driver."""
    rows = table.select("rule_id", "source", "subject", "predicate", "object_kind", "object", "required").collect()
    return [Rule(*row[:6], required=tuple(row["required"] or ())) for row in rows]


def value_type(schema: T.StructType, path: str | None) -> T.DataType:
    """Type of the value at a dotted path; a field inside a list of structs gives a list."""
    found, listed = schema, False
    for name in (path or "").split("."):
        if isinstance(found, T.ArrayType) and not listed:
            found, listed = found.elementType, True
        if not isinstance(found, T.StructType) or name not in found.names:
            raise ValueError(f"unknown column {path!r}")
        found = found[name].dataType
    return T.ArrayType(found) if listed else found


def checked_template(rule: Rule, template: str, schema: T.StructType) -> tuple[str | Placeholder, ...]:
    """Pieces of a template whose paths all name single values."""
    pieces = parse_template(template, plain_marks=rule.extended)
    for piece in pieces:
        if isinstance(piece, Placeholder) and isinstance(value_type(schema, piece.path), T.ArrayType):
            raise ValueError(f"{piece.path!r} is a list and can't stand in a template")
    return pieces


def compile_rule(rule: Rule, schema: T.StructType, ns: str) -> Mapping:
    """The rule as a mapping of its source's rows; raises ValueError with the reason if it is faulty."""
    if rule.object_kind not in OBJECT_KINDS + ("relative",) * rule.extended:
        raise ValueError(f"unknown object kind {rule.object_kind!r}")
    if rule.object_kind != "class" and not rule.predicate:
        raise ValueError("missing predicate")
    subject = template_text(ns, checked_template(rule, rule.subject, schema))
    for path in (*rule.required, *rule.absent):
        value_type(schema, path)
    where = None
    for guard in [column(p).isNotNull() for p in rule.required] + [column(p).isNull() for p in rule.absent]:
        where = guard if where is None else where & guard
    if rule.object_kind == "class":
        return Mapping(subject, rdf_type=ns + rule.object, where=where)
    predicate = ns + rule.predicate
    if rule.object_kind == "literal":
        kind = value_type(schema, rule.object)
        if isinstance(kind, T.ArrayType):
            return Mapping(subject, multi=((predicate, column(rule.object)),), where=where)
        return Mapping(subject, pairs=((predicate, column(rule.object)),), where=where)
    prefix = ns if rule.object_kind == "iri" else ""
    return Mapping(subject, pairs=((predicate, template_text(prefix, checked_template(rule, rule.object, schema))),), where=where)


def rule_predicate(rule: Rule, ns: str) -> str:
    return RDF_TYPE if rule.object_kind == "class" else ns + (rule.predicate or "")


def identifier_array(rules: Iterable[Rule], ns: str):
    """array<struct<kind, iri, keys>> of every entity IRI that the rules make from one row.

    ``keys`` are the values behind the IRI, where NULL and the text 'null' differ.
    """
    made = {}
    for rule in rules:
        made[rule.subject, ns, rule.required, rule.absent] = None
        if rule.object_kind in ("iri", "relative"):
            made[rule.object, ns if rule.object_kind == "iri" else "", rule.required, rule.absent] = None
    out = []
    for template, prefix, required, absent in made:
        pieces = parse_template(template)
        keys = [column(p.path).cast("string") for p in pieces if isinstance(p, Placeholder)]
        found = F.struct(
            F.lit(template.split("/")[0]).alias("kind"), template_text(prefix, pieces).alias("iri"), F.array(*keys).alias("keys")
        )
        for guard in [column(p).isNotNull() for p in required] + [column(p).isNull() for p in absent]:
            found = F.when(guard, found)
        out.append(found)
    return F.filter(F.array(*out), lambda e: e.isNotNull())
