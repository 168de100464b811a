"""Graph pattern matching over a triple table.

A pattern is a triple ``(s, p, o)`` whose places are constants or variables
(strings starting with ``?``). ``match`` binds the variables of one or more
patterns and returns a DataFrame with one column per variable and one row per
distinct binding, so callers group, sort and limit with plain Spark.

Each pattern becomes a filtered projection of the triples with a constant
predicate; the projections are deduplicated (a partial aggregate before the
shuffle) and joined on their shared variables, connected patterns first.
Joins are equi-joins planned by Catalyst; adaptive execution broadcasts a
side only when its measured size is small and splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegraph.operators.joins import anti_join

Pattern = tuple[str, str, str]


def is_var(x: str) -> bool:
    return isinstance(x, str) and x.startswith("?")


class Graph:
    """Source of triples that can be asked for only some predicates."""

    def triples(self, predicates: Iterable[str] | None = None) -> DataFrame:
        raise NotImplementedError


class FrameGraph(Graph):
    """A graph held as a (s, p, o) DataFrame, e.g. a stored triple table."""

    def __init__(self, df: DataFrame):
        self.df = df.select("s", "p", "o")

    def triples(self, predicates=None) -> DataFrame:
        if predicates is None:
            return self.df
        preds = list(predicates)
        if len(preds) == 1:
            return self.df.filter(F.col("p") == preds[0])
        return self.df.filter(F.col("p").isin(preds))


def as_graph(g: Graph | DataFrame) -> Graph:
    return g if isinstance(g, Graph) else FrameGraph(g)


def pattern_frame(g: Graph | DataFrame, pattern: Pattern) -> DataFrame:
    """Distinct bindings of one pattern's variables."""
    g = as_graph(g)
    s, p, o = pattern
    df = g.triples(None if is_var(p) else [p])
    if not is_var(p):
        df = df.filter(F.col("p") == p)
    cols = {}
    conds = []
    for place, value in (("s", s), ("p", p), ("o", o)):
        if is_var(value):
            name = value[1:]
            if name in cols:
                conds.append(F.col(place) == F.col(cols[name]))
            else:
                cols[name] = place
        else:
            conds.append(F.col(place) == value)
    for c in conds:
        df = df.filter(c)
    if not cols:
        return df.select(F.lit(True).alias("_matched")).limit(1)
    return df.select(*[F.col(place).alias(name) for name, place in cols.items()]).distinct()


def _vars(pattern: Pattern) -> set[str]:
    return {x[1:] for x in pattern if is_var(x)}


def match(g: Graph | DataFrame, *patterns: Pattern, distinct: bool = True) -> DataFrame:
    """Bindings of all patterns (a basic graph pattern), one row per distinct binding."""
    if not patterns:
        raise ValueError("match needs at least one pattern")
    g = as_graph(g)
    remaining = list(patterns)
    first = remaining.pop(0)
    out = pattern_frame(g, first)
    bound = _vars(first)
    while remaining:
        idx = next((i for i, p in enumerate(remaining) if _vars(p) & bound), 0)
        pat = remaining.pop(idx)
        right = pattern_frame(g, pat)
        shared = sorted(_vars(pat) & bound)
        if shared:
            out = out.join(right, shared, "inner")
        else:
            # Disconnected patterns would need a cartesian product; refuse it.
            raise ValueError(f"pattern {pat} shares no variable with the others")
        bound |= _vars(pat)
    return out.distinct() if distinct else out


def optional(bindings: DataFrame, g: Graph | DataFrame, *patterns: Pattern) -> DataFrame:
    """Left-join the bindings of optional patterns; unmatched rows keep NULLs."""
    opt = match(g, *patterns)
    shared = sorted(set(bindings.columns) & set(opt.columns))
    if not shared:
        raise ValueError("optional patterns share no variable with the bindings")
    return bindings.join(opt, shared, "left")


def absent(bindings: DataFrame, g: Graph | DataFrame, *patterns: Pattern) -> DataFrame:
    """Keep bindings for which the patterns have no match (negation as failure)."""
    neg = match(g, *patterns)
    shared = sorted(set(bindings.columns) & set(neg.columns))
    if not shared:
        raise ValueError("absent patterns share no variable with the bindings")
    return anti_join(bindings, neg, shared)
