"""Handover: what users who left still own, run or hold grants on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakegraph.functions.iri import fill_template
from lakegraph.functions.terms import DEFAULT_NS
from lakegraph.plans.access import address_key, user_addresses
from lakegraph.sources.tables import Tables

# Source, IRI template and owner of each kind of object that can be granted.
SECURABLES = {
    "catalog": ("catalog_info", "catalog/{catalog_name}", "catalog_owner"),
    "schema": ("schema_info", "schema/{catalog_name}/{schema_name}", "schema_owner"),
    "table": ("table_info", "table/{table_catalog}/{table_schema}/{table_name}", "table_owner"),
    "volume": ("volume_info", "volume/{volume_catalog}/{volume_schema}/{volume_name}", "volume_owner"),
}


def newest_existing(history: DataFrame, *keys: str) -> DataFrame:
    """Newest rows of each key, all of them if tied; none if any of these says it was deleted."""
    versions = Window.partitionBy(*keys)
    newest = history.withColumn("rank", F.rank().over(versions.orderBy(F.desc_nulls_last("change_time")))).filter("rank = 1")
    return newest.withColumn("gone", F.max(F.col("delete_time").isNotNull()).over(versions)).filter("not gone")


def holdings(t: Tables, ns: str = DEFAULT_NS) -> DataFrame:
    """Distinct (kind, object, role, address): who stands in which role on every object."""

    def roles(rows: DataFrame, kind: str, template: str, **columns: str) -> DataFrame:
        held = F.array(*[F.struct(F.lit(role).alias("role"), F.col(c).alias("address")) for role, c in columns.items()])
        return rows.select(F.lit(kind).alias("kind"), fill_template(ns, template).alias("object"), F.inline(held))

    parts = []
    for kind, (source, template, owner) in SECURABLES.items():
        rows = t(source)
        parts.append(roles(rows, kind, template, owner=owner))
        parts.append(roles(rows.withColumn("grantee", F.explode("grants.principal")), kind, template, grantee="grantee"))
    clusters = newest_existing(t("clusters"), "workspace_id", "cluster_id")
    parts.append(roles(clusters, "cluster", "cluster/{+workspace_id}/{+cluster_id}", owner="owned_by"))
    pipelines = newest_existing(t("pipeline_changes"), "workspace_id", "pipeline_id")
    parts.append(roles(pipelines, "pipeline", "pipeline/{+workspace_id}/{+pipeline_id}", creator="created_by", run_as="run_as"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.withColumn("address", address_key("address")).filter("address is not null").distinct()


def leaver_holdings(t: Tables, ns: str = DEFAULT_NS) -> DataFrame:
    """(user_id, kind, object, role) of everything that inactive users still hold.

    Addresses are compared without case and outer blanks; one that several leavers
    have counts for each of them.
    """
    leavers = user_addresses(t("user_directory").filter("active = false"))
    return holdings(t, ns).join(leavers, "address").select("user_id", "kind", "object", "role").distinct()
