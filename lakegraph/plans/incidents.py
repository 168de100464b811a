"""Incidents: where bad data went after a table went bad.

Lineage records when a table was copied into another. A copy carries bad data
only if its source was bad by then, so the search follows copies forward in
time; hop counts alone would name tables that were filled before the incident.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegraph.operators.graph_algorithms import earliest_reach
from lakegraph.sources.tables import Tables


def incident_impact(t: Tables, table: str, start: dt.datetime) -> DataFrame:
    """Every table that bad data has reached: (table_full_name, bad_since, bad_copies).

    ``table`` is bad from ``start`` on. A copy made while its source is bad, the same
    instant included, makes its target bad from then on; nothing becomes good again.
    ``bad_copies`` counts the distinct records of such copies into the table.
    """
    rows = t("table_lineage").filter("source_table_full_name is not null and target_table_full_name is not null")
    copies = rows.filter(F.col("event_time") >= F.lit(start)).select(
        F.col("source_table_full_name").alias("src"),
        F.col("target_table_full_name").alias("dst"),
        F.col("event_time").alias("at"),
        "record_id",
    )
    seed = t.spark.range(1).select(F.lit(table).alias("node"), F.lit(start).alias("since"))
    bad = earliest_reach(copies, seed)
    carried = copies.join(bad, (F.col("src") == F.col("node")) & (F.col("at") >= F.col("since")))
    counts = carried.groupBy(F.col("dst").alias("node")).agg(F.countDistinct("record_id").alias("bad_copies"))
    return bad.join(counts, "node", "left").select(
        F.col("node").alias("table_full_name"),
        F.col("since").alias("bad_since"),
        F.coalesce("bad_copies", F.lit(0)).cast("long").alias("bad_copies"),
    )
