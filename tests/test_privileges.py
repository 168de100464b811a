from lakegraph.plans.privileges import classify_privileges, principal_privileges
from lakegraph.sources.tables import Tables

NS = "http://example.org/kg/"
GRANTS = "array<struct<principal:string,privileges:array<string>>>"


def tables(spark):
    # Made-up securables and grants for the test.
    cat = spark.createDataFrame(
        [("c1", [("Ann@X.com ", ["USE CATALOG", "use_catalog", "UNKNOWN"]), None])],
        f"catalog_name string, grants {GRANTS}",
    )
    sch = spark.createDataFrame([("c1", "s1", None)], f"catalog_name string, schema_name string, grants {GRANTS}")
    tbl = spark.createDataFrame(
        [("c1", "s1", "v1", "VIEW", [("ann@x.com", ["SELECT", "MODIFY"])])],
        f"table_catalog string, table_schema string, table_name string, table_type string, grants {GRANTS}",
    )
    vol = spark.createDataFrame(
        [("c1", "s1", "vol", [])],
        f"volume_catalog string, volume_schema string, volume_name string, grants {GRANTS}",
    )
    return Tables(spark, overrides={"catalog_info": cat, "schema_info": sch, "table_info": tbl, "volume_info": vol})


def test_classify_labels(spark):
    rows = classify_privileges(tables(spark), NS).collect()
    got = sorted((r.scope, r.label, r.privilege_class, r.action) for r in rows)
    assert got == sorted([
        ("Catalog", "USE CATALOG", NS + "CatalogUseCatalog", NS + "Use"),
        ("Catalog", "USE CATALOG", NS + "UseCatalog", NS + "Use"),
        ("Catalog", "use_catalog", NS + "CatalogUseCatalog", NS + "Use"),
        ("Catalog", "use_catalog", NS + "UseCatalog", NS + "Use"),
        ("Catalog", "UNKNOWN", None, None),
        ("View", "SELECT", NS + "ViewSelect", NS + "Select"),
        ("View", "MODIFY", None, None),
    ])


def test_principal_privileges_normalises_principal(spark):
    rows = {(r.principal, r.action): (r.securables, r.grants) for r in principal_privileges(tables(spark), NS).collect()}
    assert rows == {("ann@x.com", NS + "Use"): (1, 4), ("ann@x.com", NS + "Select"): (1, 1)}
