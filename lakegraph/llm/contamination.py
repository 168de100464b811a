"""Benchmark decontamination: documents that repeat passages of test questions and answers.

The benchmark is cut into windows of consecutive words. One Aho-Corasick
automaton over all windows reads each normalised document once; matches are
mapped back to words and, for spans, to characters of the original text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Lower-cases A-Z and blanks every other ASCII character that isn't a letter or digit.
# Bytes from 0x80 up belong to non-ASCII characters, which are all parts of words.
NORMAL = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))

HITS = "n_words long, items array<string>, hits array<struct<first:long,last:long,start:long,end:long>>"


def normal_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(NORMAL).split()


def windows(text: str | None, size: int) -> list[str]:
    """Every run of ``size`` words; a shorter text is one window, an empty one has none."""
    words = [w.decode() for w in normal_words(text)]
    return [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []


def build_automaton(items: list[tuple[str, str | None]], size: int) -> ahocorasick.Automaton | None:
    """Automaton over the items' windows; each carries its word count and the items that hold it."""
    holders: dict[str, set[str]] = {}
    for item, text in items:
        for w in windows(text, size):
            holders.setdefault(w, set()).add(item)
    if not holders:
        return None
    automaton = ahocorasick.Automaton()
    for w, names in holders.items():
        automaton.add_word(f" {w} ", (len(w) + 2, w.count(" ") + 1, sorted(names)))
    automaton.make_automaton()
    return automaton


def find_windows(text: str | None, automaton: ahocorasick.Automaton | None, items: list[str], hits: list[dict]) -> tuple[int, list[str], list[dict]]:
    """Number of words, items matched, and merged hit passages, together with those found before.

    A passage names its first and last word and its characters in the text (end exclusive).
    """
    words = normal_words(text)
    line = f" {b' '.join(words).decode()} "
    found = list(automaton.iter(line)) if words and automaton else []
    if not found:
        return len(words), items, hits
    blanks = np.flatnonzero(np.frombuffer(line.encode("utf-32-le"), dtype=np.uint32) == 32)
    change, names = np.zeros(len(words) + 1, dtype=np.int64), set(items)
    for h in hits:
        change[h["first"]] += 1
        change[h["last"] + 1] -= 1
    for end, (length, count, holders) in found:
        first = int(np.searchsorted(blanks, end - length + 1))
        change[first] += 1
        change[first + count] -= 1
        names.update(holders)
    hit = np.flatnonzero(np.cumsum(change)[:-1] > 0)
    edge = np.flatnonzero(np.diff(hit) > 1)
    starts, ends = word_characters(text)
    merged = [
        {"first": int(a), "last": int(b), "start": int(starts[a]), "end": int(ends[b])}
        for a, b in zip(hit[np.append(0, edge + 1)], hit[np.append(edge, len(hit) - 1)])
    ]
    return len(words), sorted(names), merged


def word_characters(text: str) -> tuple[np.ndarray, np.ndarray]:
    """First and end character of every normalised word in the original text."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32)
    inside = np.frombuffer(NORMAL, dtype=np.uint8)[np.minimum(codes, 128)] != 32
    edges = np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8))
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


HIT_LIST = pa.list_(pa.struct([(n, pa.int64()) for n in ("first", "last", "start", "end")]))


def _scan(items: Broadcast, window: int, keep_text: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = build_automaton(items.value, window)
        for batch in batches:
            found = [
                find_windows(t.as_py(), automaton, i, h)
                for t, i, h in zip(batch.column("text"), batch.column("items").to_pylist(), batch.column("hits").to_pylist())
            ]
            counts, names, hits = zip(*found) if found else ((), (), ())
            columns = [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(names, pa.list_(pa.string())), pa.array(hits, HIT_LIST)]
            columns += [batch.column("text")] * keep_text
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "items", "hits", "text"][: len(columns)])

    return scan


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = 13, one_word_in: int = 20, block_chars: int = 20_000_000, keep_text: bool = False
) -> DataFrame:
    """Benchmark passages in every document's whole text.

    Returns (doc_id, n_words, n_hit, n_items, items_sha256, contaminated, hits).
    A word is hit when it lies in an occurrence of any window of ``window``
    words; a document is contaminated when at least one word in ``one_word_in``
    is hit. Null or empty texts have no words and are clean, as is everything
    under an empty benchmark. Repeated items count once, and an item without an
    id goes by the empty string. ``hits`` are the passages found, by words and by
    characters of the original text.

    ``doc_id`` may be of any type and is handed through; with ``keep_text`` the texts
    are as well, as a last column. A task holds one automaton of
    at most about ``block_chars`` of benchmark text; a larger benchmark is dealt to
    several, which read each document in turn.
    """
    size = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = int(size // block_chars) + 1
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), F.col("text")).filter("text is not null")
    given = T.StructType([T.StructField("doc_id", documents.schema["doc_id"].dataType)])  # may hold names that DDL can't
    found = documents.select(
        "doc_id", "text", F.expr("cast(array() as array<string>) as items"), F.expr("cast(array() as array<struct<first:long,last:long,start:long,end:long>>) as hits")
    )
    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        held = documents.sparkSession.sparkContext.broadcast([tuple(r) for r in part.toLocalIterator()])
        more = keep_text or block < blocks - 1
        found = found.mapInArrow(_scan(held, window, more), T.StructType(given.fields + T.StructType.fromDDL(HITS + ", text string" * more).fields))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, h: n + h["last"] - h["first"] + 1)
    return found.withColumn("n_hit", n_hit).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (F.col("n_hit") * one_word_in >= F.col("n_words"))).alias("contaminated"),
        "hits",
        *["text"] * keep_text,
    )
