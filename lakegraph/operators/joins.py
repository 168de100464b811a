"""Join helpers for graphs planned as a union of mappings.

Catalyst pushes semi- and anti-joins below aggregates and into every branch
of a union. Over a graph planned as the union of many mappings that copies the
other side into each branch, so one report would scan every source dozens of
times. Expressing the same filters as outer or inner joins keeps a single
join above the union; adaptive execution still splits skewed keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_HIT = "__matched"


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``left`` whose keys do not occur in ``right`` (NULL keys never match)."""
    marks = right.select(*keys).distinct().withColumn(_HIT, F.lit(True))
    return left.join(marks, list(keys), "left").filter(F.col(_HIT).isNull()).drop(_HIT)


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``left`` whose keys occur in ``right``."""
    return left.join(right.select(*keys).distinct(), list(keys), "inner")
