"""Corpus jobs: each takes (spark, root) and returns a DataFrame.

``root`` is a folder that holds ``documents``, ``embeddings``, ``labels`` and
``benchmark`` as ``<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegraph.llm import (
    backoff_model,
    chat_format,
    contamination,
    embedding_duplicates,
    fill_in_middle,
    languages,
    licenses,
    mixture,
    near_duplicates,
    resampling,
    secrets,
    token_transducer,
    toxicity,
)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def fold(id_column: str, folds: int):
    """Which of ``folds`` equal parts of the documents a row belongs to."""
    return F.crc32(F.coalesce(F.col(id_column).cast("string"), F.lit(""))) % folds


def embedding_links(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate embeddings: links of each vector and the class it belongs to."""
    return embedding_duplicates.find_close_vectors(table(spark, root, "embeddings"))


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document under the 32k BPE vocabulary, and which exceed a 4,096-token context."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_transducer.count_tokens(table(spark, root, "documents"), model, limit=4096)


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Documents that repeat passages of the benchmark."""
    return contamination.find_contamination(table(spark, root, "documents"), table(spark, root, "benchmark"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials and random-looking strings in every document."""
    return secrets.secret_digest(table(spark, root, "documents"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License notices in every document."""
    return licenses.find_licenses(table(spark, root, "documents"))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a training mix of weighted sources takes."""
    return mixture.mixture_digest(table(spark, root, "documents"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of two thirds of them."""
    documents = table(spark, root, "documents")
    labels = table(spark, root, "labels").filter(fold("doc_id", 3) != 1)
    scored = toxicity.score_toxicity(documents, labels)
    return scored.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", "predicted", "spans")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from four fifths of them."""
    documents = table(spark, root, "documents")
    labelled = documents.filter(fold("doc_id", 5) != 0).select("text", "lang")
    predicted = languages.predict_languages(documents.select("doc_id", "text"), labelled)
    return predicted.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score")


def document_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Classes of near-duplicate documents and the one of each class to keep."""
    return near_duplicates.find_near_duplicates(table(spark, root, "documents"))


def document_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Probability of every document under a model of nine tenths of them."""
    held_out = fold("doc_id", 10) == 0
    scored = backoff_model.score_documents(table(spark, root, "documents").select("doc_id", "text", held_out.alias("held_out")))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def chat_digest(conversations: DataFrame) -> DataFrame:
    """Conversations as marked-up training text, read back from that text."""
    return chat_format.read_back(chat_format.format_conversations(conversations))


def middle_filling(spark: SparkSession, root: str) -> DataFrame:
    """Every document rearranged for fill-in-the-middle training, and restored from that form."""
    return fill_in_middle.digest_documents(fill_in_middle.rearrange_documents(table(spark, root, "documents")))


def target_resampling(spark: SparkSession, root: str) -> DataFrame:
    """The twentieth of the documents that is drawn to resemble the benchmark, and every document's weight."""
    drawn = resampling.resample_documents(table(spark, root, "documents"), table(spark, root, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
