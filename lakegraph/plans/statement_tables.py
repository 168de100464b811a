"""Tables that statement texts name, found for all tables at once.

Texts and table names are cut into the same tokens: runs of letters, digits and
underscores, and single other characters. A name then starts and ends with whole
tokens, whatever blanks and signs it holds. Table names come in few shapes (how
many tokens catalog, schema and name have), so a text is searched only where dots
stand as some shape demands, and what is found there is looked up by joining on
the whole name. No list of names is sent to the tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakegraph.operators.history import latest_by_key
from lakegraph.sources.tables import Tables

TABLE = ("table_catalog", "table_schema", "table_name")
TOKEN = r"[\p{L}\p{Nd}_]+|[^\p{L}\p{Nd}_]"
WORD = r"^[\p{L}\p{Nd}_]"


def tokens(text: str | Column) -> Column:
    """Lower-case tokens of a text; joined they give it back."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN), F.lit(0))


def table_shapes(names: DataFrame) -> list[tuple[int, int, int]]:
    """Distinct numbers of tokens in catalog, schema and name; far fewer than tables."""
    rows = names.select(*[F.size(tokens(c)).alias(c) for c in TABLE]).distinct()
    return sorted(tuple(r) for r in rows.collect())


def possible_names(shapes: list[tuple[int, int, int]]) -> Column:
    """array<struct<at, name>>: every run of the tokens ``found`` that may be a table's name.

    ``dots`` are the places of dots among the tokens, ``at`` that of a run's first token.
    No letter, digit or underscore may stand beside the run.
    """
    token = lambda i: F.get("found", i.cast("int"))
    word = lambda i: F.coalesce(token(i).rlike(WORD), F.lit(False))
    out = []
    for catalog, schema, name in shapes:
        size = catalog + schema + name + 2
        fits = lambda dot: (
            (dot >= catalog)
            & (dot - catalog + size <= F.size("found"))
            & (token(dot + schema + 1) == ".")
            & ~word(dot - catalog - 1)
            & ~word(dot - catalog + size)
        )
        run = lambda dot: F.struct(
            (dot - catalog).alias("at"), F.array_join(F.slice("found", dot - catalog + 1, size), "").alias("name")
        )
        out.append(F.transform(F.filter("dots", fits), run))
    return F.array_distinct(F.concat(*out))


def named_tables(statements: DataFrame, tables: DataFrame, *keys: str) -> DataFrame:
    """Distinct (keys, table_catalog, table_schema, table_name) that each ``statement_text`` names.

    Case doesn't matter. Of several names that start at one place only the longest
    counts; names that differ only in case or in where their dots divide them all do.
    """
    shapes = table_shapes(tables)
    if not shapes:
        return statements.select(*keys).join(tables.select(*TABLE), F.lit(False))
    texts = statements.filter(F.col("statement_text").contains(".")).select(*keys, tokens("statement_text").alias("found"))
    dots = F.filter(F.transform("found", lambda t, i: F.when(t == ".", i)), lambda i: i.isNotNull())
    texts = texts.select(*keys, "found", dots.alias("dots"))
    places = texts.select(*keys, F.explode(possible_names(shapes)).alias("place")).select(*keys, "place.*")
    known = tables.select(*TABLE).distinct().withColumn("name", F.lower(F.concat_ws(".", *TABLE)))
    longest = Window.partitionBy(*keys, "at").orderBy(F.length("name").desc())
    hits = places.join(known, "name").withColumn("rank", F.rank().over(longest)).filter("rank = 1")
    return hits.select(*keys, *TABLE).distinct()


def statement_table_use(t: Tables) -> DataFrame:
    """Tables that finished statements name, and whether lineage recorded that use.

    Returns (workspace_id, statement_id, table_catalog, table_schema, table_name,
    recorded), one row per statement and table. The newest row of a statement
    tells whether it finished and what it said.
    """
    keys = ["workspace_id", "statement_id"]
    history = t("query_history").select(*keys, "update_time", "execution_status", "statement_text")
    finished = latest_by_key(history, keys, "update_time").filter("execution_status = 'FINISHED'")
    named = named_tables(finished, t("table_info"), *keys)
    sides = F.array(*[F.struct(*[F.col(f"{side}_{c}").alias(c) for c in TABLE]) for side in ("source", "target")])
    lineage = t("table_lineage").filter("statement_id is not null").select(*keys, F.inline(sides))
    seen = lineage.filter("table_name is not null").distinct().withColumn("recorded", F.lit(True))
    return named.join(seen, [*keys, *TABLE], "left").select(*keys, *TABLE, F.coalesce("recorded", F.lit(False)).alias("recorded"))
