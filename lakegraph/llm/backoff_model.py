"""Probability of texts under a Katz back-off model trained on a corpus.

The model predicts each word from the word before it. A pair seen in training
gives its Good-Turing discounted share; otherwise the back-off weight of the word
before times the word's own probability, which backs off again to one unknown word.
The weights make the words after any word sum to one exactly.

Counts live in partitions by the hash of the word before, where its pairs are
complete. The most frequent words would crowd their partitions: pairs that begin
with one lie with their second word, and pairs of two are counted before and sent to
the documents. As every word but an end is followed by another, and the end stands
before a text's first word, a word's own count is that of the pairs it begins.

What a document needs from a partition returns as sums; discounts, known only after
all partitions are counted, are applied to those sums. Pairs that training lacks wait
until the partitions have told each other the counts of single words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegraph.llm.text import Words, byte_slices, mixed
from lakegraph.session import checkpoint_dir

SMALL = 5  # counts up to this are discounted by Good-Turing
KEPT = 0.05  # what larger counts give up, so that no context is left without weight
PART_WORDS = 2_000_000
SLICE = 1 << 20
BLOCK_BYTES = 4 << 20  # text whose sums are put together at once; a longer text stands alone
COLUMNS = 6 + 2 * SMALL  # of text_sums
LOGARITHMS = (0, 2)  # those that aren't counts
END = np.uint64(0x5851F42D4C957F2D)
FREQUENT = 2000  # words above this share of a sample (1 / FREQUENT) are counted apart
COMMON = 60_000  # words that every task knows by a number of two bytes, at most

LOWER = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], dtype=np.uint8)
INSIDE = np.array([c != 32 and not 9 <= c <= 13 for c in range(256)])


def read_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word, word before, text) of every word, each text closed by an end."""
    words = Words(LOWER[data], offsets, INSIDE[data])
    texts = len(offsets) - 1
    owner = np.concatenate([words.owner, np.arange(texts)])
    order = np.argsort(owner, kind="stable")
    keys = np.concatenate([words.hashes(), np.full(texts, END)])[order]
    return keys, np.concatenate([[END], keys[:-1]]), owner[order]  # the word before a text's first is the last text's end


def find(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Place of each key in a sorted table, or -1."""
    if not len(table):
        return np.full(len(keys), -1)
    spot = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return np.where(table[spot] == keys, spot, -1)


def text_sums(texts: int, owner: np.ndarray, own: np.ndarray, before: np.ndarray, pair: np.ndarray, single: np.ndarray) -> np.ndarray:
    """What the score of each text needs from the counts of its pairs.

    ``before`` and ``single`` count the first and the second word of each pair; where
    ``own``, the first is counted as a word of the text too. A ``pair`` of -1 is scored
    elsewhere. Columns: sum of log10(count + 0.1); known words; logarithms of counts
    above SMALL less those of the words before; pairs by count 1..SMALL; words by count
    1..SMALL where the pair is new; unknown words; known words whose pair is new; words.
    """
    out = np.zeros((texts, COLUMNS))
    add = lambda column, where, weight=None: np.add(out[:, column], np.bincount(owner[where], weight, texts), out=out[:, column])
    seen, new = pair > 0, (pair == 0) & (single > 0)
    add(0, own, np.log10(before[own] + 0.1))
    add(1, own & (before > 0))
    large, known = pair > SMALL, new & (single > SMALL)
    add(2, large, np.log10(pair[large] - KEPT))
    add(2, seen, -np.log10(before[seen]))
    add(2, known, np.log10(single[known] - KEPT))
    for r in range(1, SMALL + 1):
        add(2 + r, pair == r)
        add(2 + SMALL + r, new & (single == r))
    add(3 + 2 * SMALL, (pair == 0) & (single == 0))
    add(4 + 2 * SMALL, new)
    add(5 + 2 * SMALL, own)
    return out


def pack_sums(sums: np.ndarray) -> bytes:
    """:func:`text_sums` column by column, the counts as small integers, compressed."""
    logs = np.isin(np.arange(sums.shape[1]), LOGARITHMS)
    return pa.compress(sums[:, logs].T.tobytes() + sums[:, ~logs].T.astype(np.uint32).tobytes(), codec="zstd", asbytes=True)


def unpack_sums(packed: bytes, texts: int) -> np.ndarray:
    out = np.zeros((texts, COLUMNS))
    logs = np.isin(np.arange(out.shape[1]), LOGARITHMS)
    split = 8 * texts * len(LOGARITHMS)
    data = pa.decompress(packed, split + 4 * texts * (out.shape[1] - len(LOGARITHMS)), codec="zstd", asbytes=True)
    out[:, logs] = np.frombuffer(data[:split]).reshape(len(LOGARITHMS), texts).T
    out[:, ~logs] = np.frombuffer(data[split:], np.uint32).reshape(out.shape[1] - len(LOGARITHMS), texts).T
    return out


def block_sums(owner: np.ndarray, own: np.ndarray, place: np.ndarray, before: np.ndarray, pair: np.ndarray, single: np.ndarray) -> dict[str, bytes]:
    """Sums of those texts of a block that have any of the pairs, and the frequent words (by ``place``) that begin new ones."""
    texts, text = np.unique(owner, return_inverse=True)
    sums = text_sums(len(texts), text, own, before, pair, single)
    missed = np.stack([owner[pair == 0], place[pair == 0]])
    return {"texts": texts.astype(np.uint32).tobytes(), "sums": pack_sums(sums), "missed": missed.astype(np.uint32).tobytes()}


def type_sums(rows: int, single: np.ndarray, before: np.ndarray, pair: np.ndarray, pair_single: np.ndarray) -> np.ndarray:
    """Counts of counts over the distinct pairs in each of ``rows`` (``before``), and over distinct words in a last row.

    Columns: pairs (words in the last row) by count 1..SMALL; those above SMALL
    and the sum of their counts; the same for the single counts of the pairs' words.
    """
    out = np.zeros((rows + 1, 2 * (SMALL + 2)))
    for base, row, counts in ((0, before, pair), (SMALL + 2, before, pair_single), (0, np.full(len(single), rows), single)):
        for r in range(1, SMALL + 1):
            out[:, base + r - 1] += np.bincount(row[counts == r], minlength=rows + 1)
        large = counts > SMALL
        out[:, base + SMALL] += np.bincount(row[large], minlength=rows + 1)
        out[:, base + SMALL + 1] += np.bincount(row[large], counts[large], rows + 1)
    return out


def discounts(of: np.ndarray, sizes: int = SMALL) -> np.ndarray:
    """Katz's factors for counts 1..SMALL from the number of types of each count; plain ones where too few types tell."""
    n = np.append(of[:sizes], of[sizes] / 4)  # types just above SMALL, taken as a quarter of all above
    plain = 1 - 0.5 / np.arange(1, sizes + 1)
    if (n <= 0).any():
        return plain
    r = np.arange(1, sizes + 1)
    ratio, rest = (r + 1) * n[1:] / n[:-1] / r, (sizes + 1) * n[sizes] / n[0]
    found = (ratio - rest) / (1 - rest) if rest < 1 else plain
    return np.where((found > 0.05) & (found < 0.99), found, plain)


class Weights:
    """Discounts and back-off weights from the summed :func:`type_sums` and the count of each row's word before."""

    def __init__(self, sums: np.ndarray, before: np.ndarray):
        self.total = max(1.0, before.sum())
        self.words = sums[-1, : SMALL + 1].sum()
        self.single, self.pair = discounts(sums[-1]), discounts(sums[:-1].sum(axis=0))
        self.unknown = 1 - self.mass(sums[-1], self.single) / self.total if self.words else 1.0
        self.back_off = self.weigh(sums[:-1], before)

    @staticmethod
    def mass(sums: np.ndarray, factors: np.ndarray) -> np.ndarray:
        """Sum of discounted counts."""
        return sums[..., :SMALL] @ (factors * np.arange(1, SMALL + 1)) + sums[..., SMALL + 1] - KEPT * sums[..., SMALL]

    def weigh(self, sums: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Back-off weight of each row: what its pairs leave, over what their words leave alone."""
        left = 1 - self.mass(sums, self.pair) / np.maximum(before, 1)
        lower = 1 - self.mass(sums[:, SMALL + 2 :], self.single) / self.total
        return np.where(before > 0, left / np.maximum(lower, 1e-300), 1.0)

    def alone(self, single: np.ndarray) -> np.ndarray:
        """Probability of words by their own counts."""
        small = np.append(0, self.single)[np.minimum(single, SMALL)] * single
        return np.where(single > 0, np.where(single > SMALL, single - KEPT, small) / self.total, self.unknown)

    def score(self, sums: np.ndarray) -> np.ndarray:
        """log10 probabilities of texts from :func:`text_sums`, without back-off weights."""
        r = np.arange(1, SMALL + 1)
        out = sums[:, 2] + sums[:, 3 : 3 + SMALL] @ np.log10(self.pair * r) + sums[:, 3 + SMALL : 3 + 2 * SMALL] @ np.log10(self.single * r)
        return out + sums[:, 3 + 2 * SMALL] * np.log10(self.unknown) - sums[:, 4 + 2 * SMALL] * np.log10(self.total)


def frequent_words(documents: DataFrame, rows: int, sample: int = 2000) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of words in a sample of texts (their first million characters): those above 1 / FREQUENT of it, and the COMMON ones."""
    chosen = documents.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < int(1_000_003 * min(1.0, sample / max(1, rows))))
    texts = pa.array([r[0] for r in chosen.select(F.substring("text", 1, 1_000_000)).toLocalIterator()], pa.string())
    keys = [read_words(*part)[0] for part in byte_slices(texts, SLICE)]
    names, counts = np.unique(np.concatenate(keys), return_counts=True) if keys else (np.zeros(0, np.uint64), np.zeros(0))
    frequent = np.union1d(names[counts * FREQUENT > counts.sum()], [END])
    most = np.argsort(-counts, kind="stable")[:COMMON]
    return frequent, np.union1d(names[most[counts[most] > 1]], frequent)


def count_frequent(documents: DataFrame, names: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Exact training counts: (pairs of two frequent words, each frequent word and all others together, common words, words of all texts)."""
    side, level = len(names) + 1, np.append(find(names, common), -1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, singles, words = np.zeros(side * side, dtype=np.int64), np.zeros(len(common) + 1, dtype=np.int64), 0
        for batch in batches:
            train, done = batch.column("train").to_numpy(zero_copy_only=False), 0
            for data, offsets in byte_slices(batch.column("text"), SLICE):
                keys, _, owner = read_words(data, offsets)
                use, spot = train[done + owner], find(common, keys)
                place = level[spot] % side  # others stand last
                cell = np.concatenate([[np.searchsorted(names, END)], place[:-1]]) * side + place
                cells += np.bincount(cell[use], minlength=len(cells))
                singles += np.bincount(spot[use] + 1, minlength=len(singles))
                words, done = words + len(keys), done + len(offsets) - 1
        found = np.concatenate([cells, singles[1:], [words]])
        spots = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(spots), pa.array(found[spots])], names=["cell", "n"])

    table = documents.select("text", "train").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    found = np.zeros(side * side + len(common) + 1, dtype=np.int64)
    found[table["cell"]] = table["n"]
    cells = found[: side * side].reshape(side, side)
    return cells[:-1, :-1], cells.sum(axis=1), found[side * side : -1], int(found[-1])


def pack_keys(keys: np.ndarray, common: np.ndarray) -> bytes:
    """Words as numbers of common ones, 0 for others, whose hashes follow."""
    spot = find(common, keys)
    return pa.compress((spot + 1).astype(np.uint16).tobytes() + keys[spot < 0].tobytes() + bytes(8 * int((spot >= 0).sum())), codec="zstd", asbytes=True)


def unpack_keys(packed: list[bytes], sizes: list[int], common: np.ndarray) -> np.ndarray:
    ends = np.cumsum([0, *sizes])
    out = np.empty(ends[-1], dtype=np.uint64)
    for data, n, a in zip(packed, sizes, ends.tolist()):
        data = pa.decompress(data, 10 * n, codec="zstd", asbytes=True)
        spot = np.frombuffer(data, np.uint16, n).astype(np.int64) - 1
        part = common[spot]
        part[spot < 0] = np.frombuffer(data, np.uint64, int((spot < 0).sum()), 2 * n)
        out[a : a + n] = part
    return out


def score_documents(documents: DataFrame) -> DataFrame:
    """Probability of every whole text: (doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score).

    ``documents`` has (doc_id, text, held_out); the model learns from rows that
    aren't held out. Tokens are runs of characters other than ASCII white space,
    A-Z in lower case, and one end for each text; null texts are empty and have
    the end alone. ``base_score`` is the log10 probability under single words
    with 0.1 added to each count, ``score`` that of the back-off model.
    """
    spark = documents.sparkSession
    checkpoint_dir(spark)
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", (~F.col("held_out")).alias("train"))
    names, common = frequent_words(rows.filter("train and text is not null"), rows.count())
    pairs, singles, commons, words = count_frequent(rows, names, common)
    parts, rest = words // PART_WORDS + 1, len(names)
    shared = spark.sparkContext.broadcast((names, pairs, singles, common, commons))
    part_of = lambda keys: ((keys >> np.uint64(20)) % np.uint64(parts)).astype(np.int64)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, pairs, singles, common, _ = shared.value
        number = 0
        for batch in batches:
            ids, train, done = batch.column("doc_id").to_pylist(), batch.column("train").to_numpy(zero_copy_only=False), 0
            for data, offsets in byte_slices(batch.column("text"), BLOCK_BYTES):
                keys, before, owner = read_words(data, offsets)
                texts = slice(done, done + len(offsets) - 1)
                place, done = find(names, keys), texts.stop
                first = np.concatenate([[np.searchsorted(names, END)], place[:-1]])
                own, both = first >= 0, (first >= 0) & (place >= 0)
                pair = np.where(both, pairs[first, place], -1)[own]
                sums = block_sums(owner[own], np.ones(len(pair), dtype=bool), first[own], singles[first[own]], pair, singles[place[own]])
                keys, before, mark, part = keys[~both], before[~both], (2 * owner + train[texts][owner])[~both], part_of(np.where(own, keys, before)[~both])
                order = np.lexsort((before, part))
                cuts = np.searchsorted(part[order], np.arange(parts + 1))
                block, number = (TaskContext.get().partitionId() << 24) + number, number + 1
                home, rows = block % parts, []  # the part that also hands on what is known already
                for p in np.union1d(np.flatnonzero(np.diff(cuts)), [home]).astype(int).tolist():
                    of = order[cuts[p] : cuts[p + 1]]
                    row = {"part": p, "block": block, "size": len(of), "before": pack_keys(before[of], common), "words": pack_keys(keys[of], common), "mark": mark[of].astype(np.uint32).tobytes()}
                    rows.append(row | ({"ids": ids[texts], **sums} if p == home else {}))
                yield pa.RecordBatch.from_pylist(rows, schema=layout)

    binary = ("before", "words", "mark", "texts", "sums", "missed")
    layout = pa.schema([("part", pa.int64()), ("block", pa.int64()), ("size", pa.int64()), ("ids", pa.list_(pa.int64())), *((n, pa.binary()) for n in binary)])

    def count(f: pd.DataFrame) -> pd.DataFrame:
        names, _, singles, common, commons = shared.value
        here, sizes = int(f["part"].iloc[0]), f["size"].tolist()
        before, keys = (unpack_keys(f[c].tolist(), sizes, common) for c in ("before", "words"))
        mark = np.frombuffer(b"".join(f["mark"]), np.uint32)
        train, place = mark % 2 == 1, find(names, before)
        own = place < 0  # begun by a word of this part; the others end with one
        _, kind, pair_of = np.unique(mixed(before) + keys, return_index=True, return_inverse=True)
        pair = np.bincount(pair_of[train], minlength=len(kind))
        known, word = np.unique(before[own], return_inverse=True)
        count_of = np.bincount(word[train[own]], minlength=len(known))
        first, single = singles[place], np.zeros(len(keys), dtype=np.int64)
        first[own], single[~own] = count_of[word], count_of[find(known, keys[~own])]
        met = kind[pair > 0]
        types = type_sums(rest + 1, count_of[count_of > 0], np.where(own, rest, place)[met], pair[pair > 0], single[met])
        pair_of_row = pair[pair_of]
        waits = own & (pair_of_row == 0)
        other = find(common, known) < 0
        out, at = [{"kind": "types", "data": types.tobytes()}, {"kind": "known", "part": here, "data": known[other].tobytes() + count_of[other].astype(np.uint32).tobytes()}], 0
        for row, n in zip(f.itertuples(), sizes):
            s = slice(at, at + n)
            out.append({"kind": "texts", "block": row.block} | block_sums(mark[s] // 2, own[s], place[s], first[s], np.where(waits[s], -1, pair_of_row[s]), single[s]))
            if row.ids is not None:
                out.append({"kind": "texts", "block": row.block, "ids": row.ids, "texts": row.texts, "sums": row.sums, "missed": row.missed})
            at += n
        if waits.any():
            # New pairs, and all pairs that begin with the same words, need the counts of their second words.
            starts, start = np.unique(before[waits], return_inverse=True)
            met = met[own[met]]
            of = find(starts, before[met])
            met, of = met[of >= 0], of[of >= 0]
            spot, new = find(common, keys[met]), find(common, keys[waits])
            sums = type_sums(len(starts), spot[:0], of, pair_of_row[met], np.where(spot >= 0, np.append(commons, 0)[spot], 0))[:-1]
            asked = np.unique(np.concatenate([keys[met][spot < 0], keys[waits][new < 0]]))
            home = part_of(asked)
            order, at = np.argsort(home, kind="stable"), np.zeros(len(asked), dtype=np.int64)
            at[order] = np.arange(len(asked))
            for p in np.unique(home).tolist():
                out.append({"kind": "asked", "part": p, "other": here, "data": asked[home == p].tobytes()})
            new[new < 0] = at[find(asked, keys[waits][new < 0])] + len(common)
            old = np.stack([of[spot < 0], at[find(asked, keys[met][spot < 0])]]).astype(np.uint32)
            new = np.stack([start, new, np.repeat(f["block"].to_numpy(), sizes)[waits], mark[waits] // 2]).astype(np.int64)
            first = np.zeros(len(starts), dtype=np.int64)
            first[start] = count_of[word[waits[own]]]
            sums = np.column_stack([first, sums]).T.astype(np.int64).tobytes()
            out += [{"kind": k, "part": here, "other": len(d), "data": pa.compress(d, codec="zstd", asbytes=True)} for k, d in (("sums", sums), ("old", old.tobytes()), ("new", new.tobytes()))]
        columns = ("kind", "part", "other", "data", "block", "ids", "texts", "sums", "missed")
        return pd.DataFrame({c: pd.Series([r.get(c) for r in out], dtype="Int64" if c in ("part", "other", "block") else object) for c in columns})

    asking, summed = "kind string, part long, other long, data binary", "block long, ids array<long>, texts binary, sums binary, missed binary"
    counted = rows.select("doc_id", "text", "train").mapInArrow(deal, "part long, block long, size long, ids array<long>, " + ", ".join(f"{n} binary" for n in binary))
    counted = counted.groupBy("part").applyInPandas(count, f"{asking}, {summed}").checkpoint()
    first, second = np.nonzero(pairs)
    own = singles[:-1]
    sums = type_sums(rest + 1, own[own > 0], first, pairs[first, second], own[second])
    for r in counted.filter("kind = 'types'").select("data").toLocalIterator():
        sums = sums + np.frombuffer(r["data"]).reshape(sums.shape)
    learned = spark.sparkContext.broadcast(Weights(sums, singles))

    def answer(f: pd.DataFrame) -> pd.DataFrame:
        known = f.loc[f["kind"] == "known", "data"].iloc[0]
        size = len(known) // 12
        names, counts = np.frombuffer(known, np.uint64, size), np.frombuffer(known, np.uint32, size, 8 * size)
        asked = f[f["kind"] == "asked"]
        told = [counts[find(names, np.frombuffer(d, np.uint64))].tobytes() for d in asked["data"]]
        return pd.DataFrame({"kind": "told", "part": asked["other"], "other": asked["part"], "data": told})

    def settle(f: pd.DataFrame) -> pd.DataFrame:
        w, told = learned.value, f[f["kind"] == "told"].sort_values("other")
        held = {r.kind: np.frombuffer(pa.decompress(r.data, int(r.other), codec="zstd", asbytes=True), np.uint32 if r.kind == "old" else np.int64) for r in f.itertuples() if r.kind != "told"}
        told = np.frombuffer(b"".join(told["data"]), np.uint32).astype(np.int64)
        sums, (start, word) = held["sums"].reshape(1 + 2 * (SMALL + 2), -1).T, held["old"].reshape(2, -1).astype(np.int64)
        new_start, new_word, block, owner = held["new"].reshape(4, -1)
        others = type_sums(len(sums), told[:0], start, np.zeros(len(start), dtype=np.int64), told[word])[:-1]
        back_off, single = w.weigh(sums[:, 1:] + others, sums[:, 0]), np.concatenate([shared.value[4], told])
        score = np.log10(back_off[new_start]) + np.log10(w.alone(single[new_word]))
        out = []
        for b in np.unique(block).tolist():
            texts, text = np.unique(owner[block == b], return_inverse=True)
            total = np.zeros((len(texts), COLUMNS))
            total[:, 2] = np.bincount(text, score[block == b])
            out.append({"block": b, "ids": None, "texts": texts.astype(np.uint32).tobytes(), "sums": pack_sums(total), "missed": b""})
        return pd.DataFrame(out)

    def finish(f: pd.DataFrame) -> pd.DataFrame:
        w = learned.value
        ids = next(i for i in f["ids"] if i is not None)
        total = np.zeros((len(ids), COLUMNS))
        for texts, sums in zip(f["texts"], f["sums"]):
            texts = np.frombuffer(texts, np.uint32)
            total[texts] += unpack_sums(sums, len(texts))
        missed = np.concatenate([np.frombuffer(m, np.uint32).reshape(2, -1) for m in f["missed"]], axis=1)
        score = w.score(total) + np.bincount(missed[0], np.log10(w.back_off[missed[1]]), len(ids))
        tokens = total[:, -1].round().astype(np.int64)
        base = total[:, 0] - tokens * np.log10(w.total + 0.1 * (w.words + 1))
        return pd.DataFrame({"doc_id": pd.array(ids, dtype="Int64"), "n_tokens": tokens, "n_known": total[:, 1].round().astype(np.int64), "base_score": base, "score": score})

    between = counted.select("kind", "part", "other", "data")
    told = between.filter("kind in ('known', 'asked')").groupBy("part").applyInPandas(answer, asking)
    settled = between.filter("kind in ('sums', 'old', 'new')").unionByName(told).groupBy("part").applyInPandas(settle, summed)
    texts = counted.filter("kind = 'texts'").select("block", "ids", "texts", "sums", "missed").unionByName(settled)
    scored = texts.groupBy("block").applyInPandas(finish, "doc_id long, n_tokens long, n_known long, base_score double, score double")
    return scored.withColumn("train_tokens", F.lit(int(singles.sum())).cast("long"))
