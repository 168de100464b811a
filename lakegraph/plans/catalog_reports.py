"""Reports read straight from the metadata tables (no graph needed).

Inventory of schemas and column types, clean user profiles, current compute
inventories from change histories, pipeline validity intervals, orphaned
owners, and per-workspace activity. All are aggregates planned by Catalyst:
each side is aggregated on its key before any join, so a hot workspace or
catalog is reduced map-side instead of piling up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegraph.operators.joins import anti_join
from lakegraph.operators.history import current_versions, latest_by_key, validity_intervals
from lakegraph.sources.tables import Tables


def schema_inventory(t: Tables) -> DataFrame:
    """Per schema: tables (non-view), views, volumes and total column count of its tables."""
    keys = ["catalog_name", "schema_name"]
    schemas = t("schema_info").select(*keys).distinct()
    tbl = (
        t("table_info")
        .select(
            F.col("table_catalog").alias("catalog_name"),
            F.col("table_schema").alias("schema_name"),
            (F.col("table_type") == "VIEW").alias("is_view"),
            F.when(F.col("columns").isNull(), 0).otherwise(F.size("columns")).alias("ncols"),
        )
        .groupBy(*keys)
        .agg(
            F.sum(F.when(~F.col("is_view"), 1).otherwise(0)).cast("bigint").alias("tables"),
            F.sum(F.when(F.col("is_view"), 1).otherwise(0)).cast("bigint").alias("views"),
            F.sum("ncols").cast("bigint").alias("columns"),
        )
    )
    vol = (
        t("volume_info")
        .groupBy(F.col("volume_catalog").alias("catalog_name"), F.col("volume_schema").alias("schema_name"))
        .agg(F.count("*").alias("volumes"))
    )
    out = schemas.join(tbl, keys, "left").join(vol, keys, "left")
    return out.select(
        *keys,
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("tables", "views", "volumes", "columns")],
    )


def column_type_profile(t: Tables) -> DataFrame:
    """Per (catalog, normalised data type): column elements and distinct tables using it."""
    cols = t("table_info").select(
        "table_catalog", "table_schema", "table_name", F.explode("columns").alias("c")
    )
    return (
        cols.select(
            "table_catalog",
            F.lower(F.trim(F.col("c.data_type"))).alias("data_type"),
            "table_schema",
            "table_name",
        )
        .groupBy("table_catalog", "data_type")
        .agg(
            F.count("*").alias("columns"),
            F.countDistinct("table_schema", "table_name").alias("tables"),
        )
    )


def user_profiles(t: Tables) -> DataFrame:
    """One row per directory user: normalised sorted e-mails, primary e-mail and group names."""
    raw = t("user_directory").dropDuplicates(["id"])
    norm = F.transform(F.coalesce("emails", F.array()), lambda e: F.lower(F.trim(e["value"])))
    primary = F.filter(F.coalesce("emails", F.array()), lambda e: F.coalesce(e["primary"], F.lit(False)))
    groups = F.transform(F.coalesce("groups", F.array()), lambda g: g["display"])
    return raw.select(
        "id",
        "user_name",
        "active",
        F.lower(F.trim(F.get(primary, 0)["value"])).alias("primary_email"),
        F.array_sort(F.array_distinct(F.filter(norm, lambda x: x.isNotNull()))).alias("emails"),
        F.array_sort(F.array_distinct(F.filter(groups, lambda x: x.isNotNull()))).alias("groups"),
    )


def dataflows_latest(t: Tables) -> DataFrame:
    """Newest version of each pipeline (NULL change time ranks last); deleted ones kept."""
    return latest_by_key(
        t("pipeline_changes"), ["workspace_id", "pipeline_id"], "change_time", rank_column="row_num"
    )


def clusters_latest(t: Tables) -> DataFrame:
    """Current clusters: newest version per cluster, dropped when that version is deleted."""
    cur = current_versions(t("clusters"), ["workspace_id", "cluster_id"], "change_time")
    return cur.select("workspace_id", "cluster_id", "cluster_name", "owned_by", "dbr_version", "change_time")


def warehouses_latest(t: Tables) -> DataFrame:
    """Current warehouses: newest version per warehouse, dropped when that version is deleted."""
    cur = current_versions(t("warehouses"), ["workspace_id", "warehouse_id"], "change_time")
    return cur.select("workspace_id", "warehouse_id", "warehouse_name", "warehouse_size", "change_time")


def dataflow_change_history(t: Tables) -> DataFrame:
    """Validity interval of every distinct pipeline version."""
    iv = validity_intervals(t("pipeline_changes"), ["workspace_id", "pipeline_id"], "change_time")
    return iv.select(
        "workspace_id", "pipeline_id", "name", "created_by", "run_as", "valid_from", "valid_to", "is_current"
    )


def warehouse_renames(t: Tables) -> DataFrame:
    """Warehouses with two or more distinct names, with the first and the last name."""
    w = t("warehouses").filter(F.col("warehouse_name").isNotNull())
    micros = F.unix_micros("change_time")
    return (
        w.groupBy("workspace_id", "warehouse_id")
        .agg(
            F.countDistinct("warehouse_name").alias("names"),
            F.min_by("warehouse_name", F.struct(micros, F.col("warehouse_name"))).alias("first_name"),
            F.min_by("warehouse_name", F.struct(-micros, F.col("warehouse_name"))).alias("last_name"),
        )
        .filter(F.col("names") >= 2)
    )


def _emails(df: DataFrame, col: str) -> DataFrame:
    return df.select(F.col(col).alias("e")).filter(F.col("e").contains("@"))


def owners_without_user(t: Tables) -> DataFrame:
    """Owner and creator e-mails (normalised) that match no directory e-mail or user name."""
    cands = [
        _emails(t("catalog_info"), "catalog_owner"),
        _emails(t("schema_info"), "schema_owner"),
        _emails(t("table_info"), "table_owner"),
        _emails(t("volume_info"), "volume_owner"),
        _emails(t("clusters"), "owned_by"),
        _emails(t("pipeline_changes"), "created_by"),
        _emails(t("pipeline_changes"), "run_as"),
    ]
    c = cands[0]
    for x in cands[1:]:
        c = c.unionByName(x)
    c = c.select(F.lower(F.trim("e")).alias("email"))
    d = t("user_directory")
    directory = (
        d.select(F.explode("emails.value").alias("e"))
        .unionByName(d.select(F.col("user_name").alias("e")))
        .filter(F.col("e").isNotNull())
        .select(F.lower(F.trim("e")).alias("email"))
        .distinct()
    )
    return anti_join(c.groupBy("email").agg(F.count("*").alias("objects")), directory, ["email"])


def workspace_summary(t: Tables) -> DataFrame:
    """Per workspace: statements, users, warehouses, clusters, pipelines and lineage events."""
    ws = t("workspaces").select("workspace_id", "workspace_name")
    qh = t("query_history").groupBy("workspace_id").agg(
        F.countDistinct("statement_id").alias("statements"),
        F.countDistinct("executed_by_user_id").alias("users"),
    )
    wh = t("warehouses").groupBy("workspace_id").agg(F.countDistinct("warehouse_id").alias("warehouses"))
    cl = t("clusters").groupBy("workspace_id").agg(F.countDistinct("cluster_id").alias("clusters"))
    pl = t("pipeline_changes").groupBy("workspace_id").agg(F.countDistinct("pipeline_id").alias("pipelines"))
    le = t("table_lineage").groupBy("workspace_id").agg(F.countDistinct("record_id").alias("lineage_events"))
    out = ws
    for part in (qh, wh, cl, pl, le):
        out = out.join(part, "workspace_id", "left")
    counts = ("statements", "users", "warehouses", "clusters", "pipelines", "lineage_events")
    return out.select(
        "workspace_id", "workspace_name", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts]
    )
