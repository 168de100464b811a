"""Resolving granted privilege labels to vocabulary classes and actions.

Grants sit on catalogs, schemas, tables and volumes as arrays of (principal,
privileges). Labels come in SQL form ('USE CATALOG') or API form
('USE_CATALOG') in any case; they are matched after trimming, upper-casing and
turning '_' into a space. The lookup table comes from the vocabulary (fixed
size) and is broadcast; unknown labels keep NULL class and action.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakegraph.functions.terms import DEFAULT_NS
from lakegraph.plans import vocabulary as V
from lakegraph.sources.tables import Tables

_LOOKUP = T.StructType(
    [
        T.StructField("scope", T.StringType(), False),
        T.StructField("norm", T.StringType(), False),
        T.StructField("privilege_class", T.StringType(), False),
        T.StructField("action", T.StringType(), False),
    ]
)


def privilege_lookup(spark, ns: str = DEFAULT_NS) -> DataFrame:
    rows = [(scope, label, ns + cls, ns + action) for cls, scope, label, action in V.privilege_classes()]
    return F.broadcast(spark.createDataFrame(rows, _LOOKUP))


def grant_rows(t: Tables) -> DataFrame:
    """(scope, securable, principal, label) for every non-NULL grant entry and label."""

    def explode_grants(df: DataFrame, scope, securable) -> DataFrame:
        g = df.select(scope.alias("scope"), securable.alias("securable"), F.explode("grants").alias("g"))
        return g.filter(F.col("g").isNotNull()).select(
            "scope",
            "securable",
            F.col("g.principal").alias("principal"),
            F.explode(F.coalesce(F.col("g.privileges"), F.array().cast("array<string>"))).alias("label"),
        )

    ttype = F.col("table_type")
    table_scope = F.when(ttype == "VIEW", "View").when(ttype == "MATERIALIZED_VIEW", "MaterializedView").otherwise(
        "Table"
    )
    parts = [
        explode_grants(t("catalog_info"), F.lit("Catalog"), F.col("catalog_name")),
        explode_grants(t("schema_info"), F.lit("Schema"), F.concat_ws(".", "catalog_name", "schema_name")),
        explode_grants(
            t("table_info"), table_scope, F.concat_ws(".", "table_catalog", "table_schema", "table_name")
        ),
        explode_grants(
            t("volume_info"), F.lit("Volume"), F.concat_ws(".", "volume_catalog", "volume_schema", "volume_name")
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def normalise_label(c) -> F.Column:
    return F.translate(F.upper(F.trim(c)), "_", " ")


def classify_privileges(t: Tables, ns: str = DEFAULT_NS) -> DataFrame:
    """Every grant label with its privilege class and action (NULL when unknown)."""
    g = grant_rows(t).withColumn("norm", normalise_label(F.col("label")))
    lk = privilege_lookup(t.spark, ns)
    return g.join(lk, ["scope", "norm"], "left").select(
        "scope", "securable", "principal", "label", "privilege_class", "action"
    )


def principal_privileges(t: Tables, ns: str = DEFAULT_NS) -> DataFrame:
    """Per (principal, action): distinct securables granted and grant rows."""
    c = classify_privileges(t, ns).filter(F.col("action").isNotNull())
    return (
        c.select(F.lower(F.trim("principal")).alias("principal"), "action", "scope", "securable")
        .groupBy("principal", "action")
        .agg(F.countDistinct("scope", "securable").alias("securables"), F.count("*").alias("grants"))
    )
