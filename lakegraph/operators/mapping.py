"""Declarative row-to-triple mappings.

A :class:`Mapping` says how one source row becomes triples: a subject IRI
expression, an optional class, and (predicate, object expression) pairs. An
object may also be an array, giving one triple per element. Turning rows into
triples is a single projection plus ``inline`` over an array of (s, p, o)
structs, so it runs inside whole-stage codegen with no shuffle and no Python.

Several mappings over the same source are fused into one scan: each mapping's
row filter becomes a guard on its objects instead of a separate filtered read.
A triple whose object is NULL is left out; duplicates are kept (a bag).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakegraph.functions.terms import RDF_TYPE

TRIPLE_SCHEMA = T.StructType(
    [
        T.StructField("s", T.StringType(), False),
        T.StructField("p", T.StringType(), False),
        T.StructField("o", T.StringType(), False),
    ]
)


@dataclass(frozen=True)
class Mapping:
    """How rows of one source become triples.

    subject: IRI expression of the row's entity.
    rdf_type: class IRI asserted for the subject, or None.
    pairs: (predicate IRI, object expression) pairs; NULL objects give no triple.
    multi: (predicate IRI, array expression) pairs; one triple per non-NULL element.
    where: optional row guard; rows failing it give no triples of this mapping.
    """

    subject: Column
    rdf_type: str | None = None
    pairs: Sequence[tuple[str, Column]] = field(default_factory=tuple)
    multi: Sequence[tuple[str, Column]] = field(default_factory=tuple)
    where: Column | None = None

    def predicates(self) -> list[str]:
        out = [RDF_TYPE] if self.rdf_type else []
        out += [p for p, _ in self.pairs]
        out += [p for p, _ in self.multi]
        return out

    def restrict(self, predicates: Iterable[str] | None) -> Mapping | None:
        """The same mapping limited to some predicates, or None if nothing is left."""
        if predicates is None:
            return self
        keep = set(predicates)
        m = Mapping(
            subject=self.subject,
            rdf_type=self.rdf_type if RDF_TYPE in keep else None,
            pairs=tuple((p, o) for p, o in self.pairs if p in keep),
            multi=tuple((p, a) for p, a in self.multi if p in keep),
            where=self.where,
        )
        return m if m.predicates() else None


def _triple(s: Column, p: str, o: Column) -> Column:
    return F.struct(s.alias("s"), F.lit(p).alias("p"), o.cast("string").alias("o"))


def _guard(where: Column | None, value: Column) -> Column:
    return value if where is None else F.when(where, value)


def _element_triple(s: Column, p: str):
    def f(e: Column) -> Column:
        return _triple(s, p, e)

    return f


def triple_array(mappings: Sequence[Mapping]) -> Column:
    """array<struct<s,p,o>> of every triple the mappings make from one row."""
    fixed: list[Column] = []
    arrays: list[Column] = []
    empty = F.array().cast(T.ArrayType(TRIPLE_SCHEMA))
    for m in mappings:
        if m.rdf_type:
            fixed.append(_triple(m.subject, RDF_TYPE, _guard(m.where, F.lit(m.rdf_type))))
        for p, o in m.pairs:
            fixed.append(_triple(m.subject, p, _guard(m.where, o)))
        for p, arr in m.multi:
            elems = F.transform(
                F.coalesce(arr.cast(T.ArrayType(T.StringType())), F.array().cast("array<string>")),
                _element_triple(m.subject, p),
            )
            # concat() returns NULL when any input is NULL, so guards fall back to [].
            arrays.append(F.coalesce(_guard(m.where, elems), empty) if m.where is not None else elems)
    parts = ([F.array(*fixed)] if fixed else []) + arrays
    allt = parts[0] if len(parts) == 1 else F.concat(*parts)
    return F.filter(allt, lambda t: t["o"].isNotNull())


def map_triples(
    source: DataFrame,
    mappings: Mapping | Sequence[Mapping],
    predicates: Iterable[str] | None = None,
) -> DataFrame:
    """Apply one or more mappings to a source in one pass; returns (s, p, o).

    predicates, when given, limits output to those predicate IRIs (rdf:type
    included only if listed) and drops the other pairs before the plan is built,
    so the scan reads only the columns the kept pairs need.
    """
    ms = [mappings] if isinstance(mappings, Mapping) else list(mappings)
    ms = [r for r in (m.restrict(predicates) for m in ms) if r is not None]
    if not ms:
        return source.sparkSession.createDataFrame([], TRIPLE_SCHEMA)
    if all(m.where is not None for m in ms):
        # Rows no mapping accepts give nothing; filtering first lets the scan skip them.
        keep = ms[0].where
        for m in ms[1:]:
            keep = keep | m.where
        source = source.filter(keep)
    return source.select(F.inline(triple_array(ms))).select("s", "p", "o")


def empty_triples(spark) -> DataFrame:
    return spark.createDataFrame([], TRIPLE_SCHEMA)
