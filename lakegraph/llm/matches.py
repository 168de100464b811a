"""Positions of regular-expression matches as SQL expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<start:int,end:int,value:string>>"
BLOCK = 256


def match_spans(text: Column, pattern: str) -> Column:
    """Leftmost matches that don't overlap: array of (start, end, value).

    Positions count characters (code points) from 0, the end excluded. The
    pattern must not match the empty string. Null gives an empty array.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), F.char_length)
    pairs = F.zip_with(found, F.slice(gaps, 1, F.size(found)), lambda v, g: F.struct(v.alias("value"), g.alias("gap")))
    none = F.expr(f"cast(array() as {SPANS})")

    def extend(state: Column, pair: Column) -> Column:
        begin = state["at"] + pair["gap"]
        end = begin + F.char_length(pair["value"])
        span = F.struct(begin.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    def in_blocks(matches: Column) -> Column:
        """Spans block by block, as each added span copies those before it in its block."""
        block = lambda k: F.slice(matches, k * BLOCK + 1, F.lit(BLOCK))
        blocks = F.sequence(F.lit(0), F.floor((F.size(matches) - 1) / BLOCK).cast("int"))
        length = lambda k: F.aggregate(block(k), F.lit(0), lambda n, m: n + m["gap"] + F.char_length(m["value"]))

        def spans(lengths: Column) -> Column:
            begin = lambda k: F.aggregate(F.slice(lengths, F.lit(1), k), F.lit(0), lambda n, x: n + x)
            own = lambda k: F.aggregate(block(k), F.struct(begin(k).alias("at"), none.alias("spans")), extend, lambda s: s["spans"])
            return F.flatten(F.transform(blocks, own))

        return once(F.transform(blocks, length), spans)

    return F.when(text.rlike(pattern), once(pairs, in_blocks)).otherwise(none)


def once(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)
