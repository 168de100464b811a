"""Access reviews: which tables users may select from, and which they have read.

A grant on a catalog or schema covers all its tables. Such grants are never
expanded to a row per user and table: tables are numbered in the order of their
names, and sets of them are bitmaps of 32,768 numbers each. The bitmap of a
schema or catalog is made once and handed to everyone who holds a grant on it.
Users with the same granted principals share one set. What users have read stays a
row each: they read few of all tables, and bitmaps of these would be all but empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegraph.operators.graph_algorithms import dense_index
from lakegraph.plans.privileges import normalise_label
from lakegraph.sources.tables import Tables

TABLE = ("table_catalog", "table_schema", "table_name")
READ_LABELS = ("SELECT", "ALL PRIVILEGES")
BITMAP_BITS = 32_768
TASK_BITMAPS = 20_000  # bitmaps of 4 KB that one task puts together, about


def address_key(address: str | Column) -> Column:
    """An e-mail or principal as it is compared: without outer blanks and case."""
    return F.lower(F.trim(address))


def user_addresses(directory: DataFrame) -> DataFrame:
    """Distinct (user_id, address) of user names and e-mails."""
    emails = F.coalesce(F.col("emails.value"), F.expr("cast(array() as array<string>)"))
    return _keys(directory, F.concat(F.array("user_name"), emails))


def user_principals(directory: DataFrame) -> DataFrame:
    """Distinct (user_id, address) that grants to the user may name: addresses and groups."""
    return user_addresses(directory).union(_keys(directory, F.col("groups.display"))).distinct()


def _keys(directory: DataFrame, names: Column) -> DataFrame:
    rows = directory.select(F.col("id").alias("user_id"), F.explode(names).alias("name"))
    return rows.select("user_id", address_key("name").alias("address")).filter("address is not null").distinct()


def read_grants(securables: DataFrame, *keys: str) -> DataFrame:
    """Distinct (keys, principal) of grants that let the principal select from tables."""
    grants = securables.select(*keys, F.explode("grants").alias("g"))
    may_read = F.exists("g.privileges", lambda label: normalise_label(label).isin(*READ_LABELS))
    found = grants.filter(may_read).select(*keys, address_key(F.col("g.principal")).alias("principal"))
    return found.filter("principal is not null").distinct()


def table_numbers(t: Tables) -> DataFrame:
    """(table_catalog, table_schema, table_name, idx): tables numbered by name, a schema's side by side."""
    return dense_index(t("table_info").select(F.struct(*TABLE).alias("node"))).select("node.*", "idx")


def bitmaps(numbered: DataFrame, *keys: str) -> DataFrame:
    """(keys, bucket, bits): the numbers ``idx`` of each key as bitmaps."""
    rows = numbered.select(*keys, F.bitmap_bucket_number("idx").alias("bucket"), F.bitmap_bit_position("idx").alias("bit"))
    return rows.groupBy(*keys, "bucket").agg(F.bitmap_construct_agg("bit").alias("bits"))


def has_bit() -> Column:
    """1 if the bitmap ``bits`` has the bit at position ``bit``, else 0."""
    byte = F.conv(F.hex(F.expr("substring(bits, cast(bit div 8 as int) + 1, 1)")), 16, 10).cast("int")
    return F.getbit(byte, F.col("bit") % 8).cast("long")


def granted_bitmaps(t: Tables, numbers: DataFrame) -> DataFrame:
    """(principal, bucket, bits): tables each principal may select from, at any level."""
    catalog, schema = TABLE[0], TABLE[1]
    on_catalog = read_grants(t("catalog_info"), "catalog_name").withColumnRenamed("catalog_name", catalog)
    on_schema = read_grants(t("schema_info"), "catalog_name", "schema_name")
    on_schema = on_schema.withColumnsRenamed({"catalog_name": catalog, "schema_name": schema})
    on_table = read_grants(t("table_info"), *TABLE).join(numbers, list(TABLE))
    parts = [
        bitmaps(on_table, "principal"),
        bitmaps(numbers, catalog, schema).join(on_schema, [catalog, schema]).select("principal", "bucket", "bits"),
        bitmaps(numbers, catalog).join(on_catalog, catalog).select("principal", "bucket", "bits"),
    ]
    held = parts[0].union(parts[1]).union(parts[2])
    return held.groupBy("principal", "bucket").agg(F.bitmap_or_agg("bits").alias("bits"))


def access_sets(t: Tables, numbers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Users' access sets (user_id, held), and the tables of each set (held, bucket, bits).

    ``held`` stands for the granted principals a user has; many users share one.
    """
    granted = granted_bitmaps(t, numbers)
    holders = granted.select(F.col("principal").alias("address")).distinct()
    own = user_principals(t("user_directory")).join(holders, "address").groupBy("user_id")
    own = own.agg(F.array_sort(F.collect_list("address")).alias("principals"))
    own = own.withColumn("held", F.sha2(F.to_json("principals"), 256))
    sets = own.groupBy("held").agg(F.first("principals").alias("principals"))
    sets = sets.select("held", F.explode("principals").alias("principal")).checkpoint()
    # Bitmaps shrink a lot on their way, so tasks sized by what is sent would hold far too many.
    tasks = sets.count() * (numbers.count() // BITMAP_BITS + 1) // TASK_BITMAPS + 1
    sets = sets.join(granted, "principal").repartition(tasks, "held", "bucket")
    return own.select("user_id", "held"), sets.groupBy("held", "bucket").agg(F.bitmap_or_agg("bits").alias("bits"))


def unused_access(t: Tables) -> DataFrame:
    """Per user: tables they may select from, have read, and may read but never did.

    Returns (user_id, tables_granted, tables_read, tables_unused), one row per
    directory id. A table counts as read if a lineage row with one of the user's
    addresses names it as source. Ownership is no grant.
    """
    numbers = table_numbers(t)
    own, sets = access_sets(t, numbers)
    names = [F.col(f"source_{c}").alias(c) for c in TABLE]
    reads = t("table_lineage").select(address_key("created_by").alias("address"), *names).distinct().join(numbers, list(TABLE))
    read = reads.join(user_addresses(t("user_directory")), "address").select("user_id", "idx").distinct()
    spots = read.select("user_id", F.bitmap_bucket_number("idx").alias("bucket"), F.bitmap_bit_position("idx").cast("int").alias("bit"))
    both = spots.join(own, "user_id").join(sets, ["held", "bucket"]).select("user_id", has_bit().alias("used"))
    users = t("user_directory").select(F.col("id").alias("user_id")).distinct()
    counts = [
        own.join(sets.groupBy("held").agg(F.sum(F.bitmap_count("bits")).alias("granted")), "held").drop("held"),
        read.groupBy("user_id").agg(F.count("*").alias("read")),
        both.groupBy("user_id").agg(F.sum("used").alias("used")),
    ]
    for found in counts:
        users = users.join(found, "user_id", "left")
    granted, read, used = (F.coalesce(c, F.lit(0)) for c in ("granted", "read", "used"))
    return users.select(
        "user_id", granted.alias("tables_granted"), read.alias("tables_read"), (granted - used).alias("tables_unused")
    )
