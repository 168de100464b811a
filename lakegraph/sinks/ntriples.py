"""N-Triples export: the graph as text lines a triplestore can load.

Objects of rdf:type and of link predicates are IRIs, everything else is a
plain literal. Region IRIs, which carry no namespace, are resolved against
the namespace. In IRIs the characters N-Triples forbids (space < > " { } | ^
` and backslash) are percent-encoded; in literals backslash, double quote,
line feed and carriage return are escaped. Every expression is a built-in
string function, so the export runs in whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegraph.functions.terms import iri_object_predicates

# Characters not allowed inside an N-Triples IRI and their percent encodings.
IRI_ESCAPES = (
    (" ", "%20"),
    ("<", "%3C"),
    (">", "%3E"),
    ('"', "%22"),
    ("{", "%7B"),
    ("}", "%7D"),
    ("|", "%7C"),
    ("^", "%5E"),
    ("`", "%60"),
    ("\\", "%5C"),
)

# Escapes inside a literal, backslash first.
LITERAL_ESCAPES = (("\\", "\\\\"), ('"', '\\"'), ("\n", "\\n"), ("\r", "\\r"))


def iri_term(c: Column, ns: str) -> Column:
    v = F.when(c.startswith("region/"), F.concat(F.lit(ns), c)).otherwise(c)
    for ch, rep in IRI_ESCAPES:
        v = F.replace(v, F.lit(ch), F.lit(rep))
    return F.concat(F.lit("<"), v, F.lit(">"))


def literal_term(c: Column) -> Column:
    v = c
    for ch, rep in LITERAL_ESCAPES:
        v = F.replace(v, F.lit(ch), F.lit(rep))
    return F.concat(F.lit('"'), v, F.lit('"'))


def ntriples_lines(triples: DataFrame, ns: str) -> DataFrame:
    """One N-Triples line per distinct triple (column ``line``)."""
    t = triples.select("s", "p", "o").distinct()
    is_iri = F.col("p").isin(iri_object_predicates(ns))
    obj = F.when(is_iri, iri_term(F.col("o"), ns)).otherwise(literal_term(F.col("o")))
    line = F.concat_ws(" ", iri_term(F.col("s"), ns), iri_term(F.col("p"), ns), obj, F.lit("."))
    return t.select(line.alias("line"))


def write_ntriples(lines: DataFrame, path: str) -> None:
    """Write the lines as UTF-8 text files into a new folder ``path``."""
    lines.write.mode("errorifexists").text(path)
