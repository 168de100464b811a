"""Importance resampling: documents drawn so that their mix looks like a target text.

A text's features are its runs of one to three words, dealt to a fixed number of
buckets by CRC-32. Comparing how often the target and the whole corpus use each
bucket gives the bucket's gain; a document's weight is the sum over its features.
Random noise with a Gumbel distribution turns the highest scores into a sample
drawn by weight.

CRCs are worked out in bulk: distinct features of equal length form a matrix of
bytes, and all their checksums advance together, one column at a time.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakegraph.llm.contamination import NORMAL
from lakegraph.llm.text import Words, byte_slices
from lakegraph.session import checkpoint_dir

RUN = 3
BLANK = 32
SLICE_BYTES = 1 << 20
MATRIX_CELLS = 1 << 18
CHUNK = 256


def _crc_table() -> np.ndarray:
    """Change of a CRC-32 by each value of a byte (reflected polynomial 0xEDB88320)."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1).astype(np.uint32)
    return table


CRC_TABLE = _crc_table()


def advance(crc: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """CRC states after another row of bytes each, all advanced column by column."""
    for column in np.ascontiguousarray(matrix.T):
        crc = np.take(CRC_TABLE, crc.astype(np.uint8) ^ column) ^ (crc >> 8)
    return crc


def byte_rows(data: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """The ``width`` bytes from each start, as rows of a matrix."""
    return np.lib.stride_tricks.sliding_window_view(data, width)[starts] if width else np.zeros((len(starts), 0), dtype=np.uint8)


def _far_tables() -> np.ndarray:
    """What ``CHUNK`` zero bytes make of a CRC state, for each value of each of its four bytes."""
    states = (np.arange(256, dtype=np.uint32) << np.array([[0], [8], [16], [24]], dtype=np.uint32)).ravel()
    return advance(states, np.zeros((len(states), CHUNK), dtype=np.uint8)).reshape(4, 256)


FAR_TABLES = _far_tables()


def crc_ranges(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of ranges of ``data``, one matrix for each length.

    Ranges longer than ``CHUNK`` are cut into chunks, which are rows of one matrix; as
    CRCs are linear, the states of a range's chunks add up once moved into place.
    """
    out = np.empty(len(starts), dtype=np.uint32)
    # Two-byte keys sort in linear time; only features beyond them need wider ones.
    order = np.argsort(lengths.astype(np.uint16) if lengths.max(initial=0) < 1 << 16 else lengths, kind="stable")
    edges = np.flatnonzero(np.diff(lengths[order], prepend=0, append=0)).tolist()
    for a, b in zip(edges, edges[1:]):
        size = int(lengths[order[a]])
        step = MATRIX_CELLS // min(size, CHUNK)
        for i in range(a, b, step):
            rows = order[i : min(i + step, b)]
            at, head = starts[rows], size % CHUNK
            crc = advance(np.full(len(rows), 0xFFFFFFFF, dtype=np.uint32), byte_rows(data, at, head))
            wide = max(1, MATRIX_CELLS // (len(rows) * CHUNK)) * CHUNK
            for begin in range(head, size, wide):
                cells = byte_rows(data, at + begin, min(wide, size - begin)).reshape(-1, CHUNK)
                for states in advance(np.zeros(len(cells), dtype=np.uint32), cells).reshape(len(rows), -1).T:
                    near = [FAR_TABLES[k][(crc >> np.uint32(8 * k)) & 0xFF] for k in range(4)]
                    crc = near[0] ^ near[1] ^ near[2] ^ near[3] ^ states
            out[rows] = ~crc
    return out


def feature_buckets(data: np.ndarray, offsets: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all features of consecutive texts, the text each belongs to, and words per text."""
    normal = np.frombuffer(NORMAL, dtype=np.uint8)[data]
    inside = normal != BLANK
    # Keep the words with one blank after each, so that a run of words is one range of bytes.
    follows = np.zeros(len(data), dtype=bool)
    follows[1:] = inside[:-1]
    follows[offsets[:-1][offsets[:-1] < len(data)]] = False
    keep = inside | follows
    kept = np.concatenate([[0], np.cumsum(keep)])
    data, offsets = normal[keep], kept[offsets]
    words = Words(data, offsets, data != BLANK)
    starts, ends, owners = [], [], []
    for run in range(1, RUN + 1):
        first = np.arange(max(0, len(words.starts) - run + 1))
        first = first[words.owner[first] == words.owner[first + run - 1]]
        starts.append(words.starts[first])
        ends.append(words.ends[first + run - 1])
        owners.append(words.owner[first])
    starts, ends, owners = map(np.concatenate, (starts, ends, owners))
    which, distinct = pd.factorize(words.range_hashes(starts, ends))
    one = np.empty(len(distinct), dtype=np.int64)
    one[which] = np.arange(len(which))
    found = (crc_ranges(data, starts[one], (ends - starts)[one]) % np.uint32(buckets)).astype(np.int64)
    return found[which], owners, np.diff(words.bounds)


def _bucket_type(buckets: int) -> type:
    return np.uint16 if buckets <= 1 << 16 else np.uint32


def _hash(buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, features = [np.zeros(0, dtype=np.int64)], []
            for data, offsets in byte_slices(batch.column("text"), SLICE_BYTES):
                found, owners, words = feature_buckets(data, offsets, buckets)
                found = found.astype(_bucket_type(buckets))[np.argsort(owners, kind="stable")]
                bounds = np.concatenate([[0], np.cumsum(np.bincount(owners, minlength=len(words)))])
                counts.append(words)
                features += [found[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
            columns = [pa.array(np.concatenate(counts)), pa.array(features, pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=["doc_id", "n_words", "features"])

    return hash_texts


def hash_features(texts: DataFrame, buckets: int) -> DataFrame:
    """(doc_id, n_words, features): the bucket of every feature of each text, as packed integers."""
    kind = texts.schema["doc_id"].dataType.simpleString()
    rows = texts.select("doc_id", F.col("text").cast("string"))
    return rows.mapInArrow(_hash(buckets), f"doc_id {kind}, n_words long, features binary")


def packed_features(column: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """All packed buckets of a column and where those of each row start and end."""
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int32)[column.offset : column.offset + len(column) + 1]
    size = np.dtype(_bucket_type(buckets)).itemsize
    values = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)[offsets[0] : offsets[-1]].view(_bucket_type(buckets))
    return values, (offsets - offsets[0]) // size


def _count(buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            total += np.bincount(packed_features(batch.column("features"), buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "features"])

    return count


def bucket_counts(hashed: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket; tasks add up their own first."""
    counted = hashed.select("features").mapInArrow(_count(buckets), "bucket long, features long")
    total = np.zeros(buckets, dtype=np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("features").alias("features")).collect():
        total[row["bucket"]] = row["features"]
    return total


def bucket_gains(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target and in the corpus."""
    t_all, s_all, buckets = float(target.sum()), float(corpus.sum()), len(target)
    ratios = (((t + 1.0) * (s_all + buckets)) / ((s + 1.0) * (t_all + buckets)) for t, s in zip(target.tolist(), corpus.tolist()))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], dtype=np.int64)


def _weigh(gains: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, bounds = packed_features(batch.column("features"), len(gains))
            sums = np.concatenate([[0], np.cumsum(gains[values])])
            columns = [pa.array(np.diff(bounds).astype(np.int64)), pa.array(np.diff(sums[bounds]))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_words"), *columns], names=["doc_id", "n_words", "n_features", "weight"]
            )

    return weigh


def resample_documents(
    documents: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, buckets: int = 10_000, seed: int = 42
) -> DataFrame:
    """Every document with its weight, score and, if drawn, its rank.

    Takes documents (doc_id, text) and target texts (text). Of the documents with at
    least ``least_words`` words, ``percent`` in a hundred (rounded down) are drawn, those
    with the highest scores; equal scores go by the smaller ``doc_id``. Returns
    (doc_id, n_words, n_features, weight, score, rank), where ``rank`` counts the drawn
    ones from 1 and is null for the others.

    Null and empty texts have no features and weigh 0; an empty target or corpus
    counts as one that uses all buckets alike. The noise depends on the seed and the
    id alone. Repeated rows are documents of their own with equal scores. Other columns
    are left out. Equal features are found by 64-bit hashes, within a few hundred texts
    at a time.
    """
    checkpoint_dir(documents.sparkSession)
    # Hashing is most of the work, so its result is stored: about one byte per byte of text.
    hashed = hash_features(documents, buckets).checkpoint()
    wanted = hash_features(target.select(F.lit(None).cast("long").alias("doc_id"), "text"), buckets)
    gains = bucket_gains(bucket_counts(wanted, buckets), bucket_counts(hashed, buckets))
    kind = documents.schema["doc_id"].dataType.simpleString()
    weighed = hashed.mapInArrow(_weigh(gains), f"doc_id {kind}, n_words long, n_features long, weight long")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(drawn, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    scored = weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))
    # Documents lie in order of their rank over all partitions, so each partition needs
    # only the number of rows before it. The checkpoint fixes where every row lies.
    order = [(F.col("n_words") >= least_words).desc(), F.desc("score"), F.asc("doc_id")]
    placed = scored.repartitionByRange(*order).withColumn("part", F.spark_partition_id()).checkpoint()
    parts = placed.groupBy("part").agg(F.count("*").alias("rows"), F.count_if(F.col("n_words") >= least_words).alias("able"))
    before, able = {}, 0
    total = 0
    for row in parts.orderBy("part").collect():
        before[row["part"]], total, able = total, total + row["rows"], able + row["able"]
    starts = documents.sparkSession.createDataFrame(list(before.items()), "part int, before long")
    place = F.row_number().over(Window.partitionBy("part").orderBy(*order)) + F.col("before")
    return (
        placed.join(F.broadcast(starts), "part")
        .withColumn("place", place)
        .select("doc_id", "n_words", "n_features", "weight", "score", F.when(F.col("place") <= percent * able // 100, F.col("place")).alias("rank"))
    )
