"""From raw documents to a training mix, in stages.

Every stage takes (spark, docs, root) and works on all documents that the one
before it kept; ``root`` holds the side tables. All but the last return the
columns of ``documents``; the last returns the mix. :func:`run` writes each
stage's result as Parquet and reads it again, so a lost executor never costs more
than the stage at hand.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegraph.llm import contamination, languages, mixture, near_duplicates, secrets
from lakegraph.llm.jobs import table
from lakegraph.session import checkpoint_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents whose text has no letters, so that no language can be told.

    Any text with letters stays, whatever language is found for it. Without any
    labelled document no language can be told either, and all are dropped.
    """
    # Other columns go by number meanwhile, as they may have any name.
    names = {c: c if c == "text" else f"c{i}" for i, c in enumerate(docs.columns)}
    found = languages.predict_languages(docs.withColumnsRenamed(names), docs.select("text", "lang"))
    return found.filter("lang_pred != 'und'").select(*[F.col(n).alias(c) for c, n in names.items()])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-duplicates. Texts without words, null ones included, all stay."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that repeat passages of the benchmark. Null and empty texts repeat none and stay."""
    # The text travels beside the other columns, not a second time among them.
    rows = docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("doc_id"), "text")
    found = contamination.find_contamination(rows, table(spark, root, "benchmark"), keep_text=True)
    return found.filter("not contaminated").select("doc_id.*", "text").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Blank out credentials; the documents stay, with their new lengths. Null and empty texts stay as they are."""
    return secrets.redact(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Blocks of words from all sources in the shares that their weights ask for. Null and empty texts give none."""
    return mixture.mix(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secret redaction", redact_secrets),
    ("source mixture", mix_sources),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = table(spark, root, "documents")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
