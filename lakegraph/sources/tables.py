"""Reading the platform metadata tables.

A :class:`Tables` object resolves a source name to a DataFrame. Sources live
either as Parquet files ``<root>/<name>.parquet`` or as catalog tables; callers
may also pass DataFrames directly (for tests or already-prepared inputs).
Reads are lazy, so Catalyst prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

from collections.abc import Mapping as MappingABC

from pyspark.sql import DataFrame, SparkSession

# Every metadata source the graph mappings read.
METADATA_SOURCES = (
    "metastores",
    "workspaces",
    "catalog_info",
    "schema_info",
    "table_info",
    "volume_info",
    "warehouses",
    "clusters",
    "user_directory",
    "pipeline_changes",
    "query_history",
    "table_lineage",
)


class Tables:
    """Named sources: Parquet files under a root folder, catalog tables, or DataFrames.

    ``Tables(spark, root)`` reads ``root/<name>.parquet``;
    ``Tables(spark, database="meta")`` reads ``meta.<name>`` from the catalog;
    ``full_names`` gives single sources their own catalog table, whatever its schema;
    ``overrides`` maps names to DataFrames that take precedence over all.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        database: str | None = None,
        overrides: MappingABC[str, DataFrame] | None = None,
        full_names: MappingABC[str, str] | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/") if root else None
        self.database = database
        self.full_names = dict(full_names or {})
        self._overrides = dict(overrides or {})
        self._cache: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        if self.root is None:
            raise ValueError("no root folder configured")
        return f"{self.root}/{name}.parquet"

    def __call__(self, name: str) -> DataFrame:
        if name in self._overrides:
            return self._overrides[name]
        if name not in self._cache:
            if name in self.full_names:
                df = self.spark.table(self.full_names[name])
            elif self.root is not None:
                df = self.spark.read.parquet(self.path(name))
            elif self.database is not None:
                df = self.spark.table(f"{self.database}.{name}")
            else:
                df = self.spark.table(name)
            self._cache[name] = df
        return self._cache[name]

    def given(self, name: str) -> bool:
        """Whether the caller named or passed this source."""
        return name in self._overrides or name in self.full_names

    def with_overrides(self, **frames: DataFrame) -> Tables:
        return Tables(self.spark, self.root, self.database, {**self._overrides, **frames}, self.full_names)
