"""User directory ingest: flatten a raw directory listing into the users table.

The raw listing holds, per user, arrays of group and e-mail objects. The users
table keeps the id, active flag and display name, and reduces each object to
its ``value``. NULL lists stay NULL and empty lists stay empty, so a user with
no e-mail still gets its type and id triples.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared schema of the raw directory listing.
RAW_DIRECTORY_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("display_name", T.StringType()),
        T.StructField("active", T.BooleanType()),
        T.StructField(
            "groups",
            T.ArrayType(
                T.StructType(
                    [T.StructField("value", T.StringType()), T.StructField("display", T.StringType())]
                )
            ),
        ),
        T.StructField(
            "emails",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("value", T.StringType()),
                        T.StructField("primary", T.BooleanType()),
                        T.StructField("type", T.StringType()),
                    ]
                )
            ),
        ),
    ]
)

# Schema of the flattened users table the user mapping reads.
USERS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("active", T.BooleanType()),
        T.StructField("display_name", T.StringType()),
        T.StructField("groups", T.ArrayType(T.StringType())),
        T.StructField("emails", T.ArrayType(T.StringType())),
    ]
)


def read_directory(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a raw directory export (Parquet or JSON lines) with the declared schema."""
    return spark.read.schema(RAW_DIRECTORY_SCHEMA).format(fmt).load(path)


def flatten_users(raw: DataFrame) -> DataFrame:
    """One users row per directory row: groups and emails reduced to their values."""
    return raw.select(
        F.col("id").cast("string").alias("id"),
        F.col("active").cast("boolean").alias("active"),
        F.col("display_name").cast("string").alias("display_name"),
        F.transform("groups", lambda g: g["value"]).alias("groups"),
        F.transform("emails", lambda e: e["value"]).alias("emails"),
    )
