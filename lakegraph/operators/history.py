"""Operators over change histories (several versions per key, ordered by a time).

``latest_by_key`` keeps the newest version per key with ``row_number`` over a
window. Spark plans a rank-1 filter as a window group limit, which also runs
before the shuffle, so a key with millions of versions is cut to one row per
map task before it is exchanged: hot keys do not pile up in one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(seq: str | Column, tie_break: Sequence[str | Column]) -> list[Column]:
    cols = [seq, *tie_break]
    out = []
    for c in cols:
        c = F.col(c) if isinstance(c, str) else c
        out.append(c.desc_nulls_last())
    return out


def latest_by_key(
    df: DataFrame,
    keys: Sequence[str],
    sequence: str | Column,
    tie_break: Sequence[str | Column] = (),
    rank_column: str | None = None,
) -> DataFrame:
    """Newest row per key: greatest ``sequence`` (NULL ranks last), then ``tie_break``.

    With ``rank_column`` the rank (always 1) is kept under that name, as a
    type-2 history reader expects; otherwise it is dropped.
    """
    name = rank_column or "__rank"
    w = Window.partitionBy(*keys).orderBy(*_order(sequence, tie_break))
    out = df.withColumn(name, F.row_number().over(w)).filter(F.col(name) == 1)
    return out if rank_column else out.drop(name)


def current_versions(
    df: DataFrame,
    keys: Sequence[str],
    sequence: str,
    deleted: str = "delete_time",
    tie_break: Sequence[str | Column] = (),
) -> DataFrame:
    """Latest version per key, dropping keys whose latest version is deleted."""
    return latest_by_key(df, keys, sequence, tie_break).filter(F.col(deleted).isNull())


def validity_intervals(
    df: DataFrame,
    keys: Sequence[str],
    sequence: str,
) -> DataFrame:
    """Type-2 intervals: valid_from = sequence, valid_to = next greater sequence of the key.

    Rows with a NULL sequence are ignored and exact repeats count once. Rows tied
    on the sequence share the interval. Next-greater is computed on the distinct
    (key, time) points, then joined back, so ties never see each other as "next".
    """
    rows = df.filter(F.col(sequence).isNotNull()).dropDuplicates()
    points = rows.select(*keys, sequence).distinct()
    w = Window.partitionBy(*keys).orderBy(sequence)
    nxt = points.withColumn("valid_to", F.lead(sequence).over(w))
    return (
        rows.join(nxt, [*keys, sequence], "inner")
        .withColumn("valid_from", F.col(sequence))
        .withColumn("is_current", F.col("valid_to").isNull())
    )
