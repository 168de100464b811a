"""Toxic spans and document scores from a linear-chain conditional random field.

Labels mark whole documents, so words are labelled first: a word of a toxic
document is toxic when it, or its stem, tells toxic from clean documents. A two-label chain is trained on the labelled
words in numpy; forward-backward marginals over every text give the offending
words, and the strongest of them gives the document's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegraph.llm.text import Words, byte_slices
from lakegraph.session import checkpoint_dir

STEMS = (4, 5, 6)  # first bytes of a word that are features of their own
RUN = 48  # words of a chain
SLICE = 1 << 20
# A-Z in lower case, other ASCII characters that aren't letters as blanks.
LETTERS = np.array([c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256)], dtype=np.uint8)


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[Words, np.ndarray]:
    """Words of texts and the hashes of each word and its stems, (feature, word)."""
    plain = LETTERS[data]
    words = Words(plain, offsets, plain != 32)
    return words, np.stack([words.hashes(), *(words.hashes(n) ^ np.uint64(n) for n in STEMS)])


@dataclass
class Chain:
    """Emission weights of known features (hash order) and transitions between labels 0 and 1."""

    features: np.ndarray
    weights: np.ndarray  # log odds for label 1, one a feature
    bias: float
    transitions: np.ndarray  # (2, 2)

    def known(self, hashes: np.ndarray) -> np.ndarray:
        """Index of each feature, or the number of features where it isn't known."""
        if not len(self.features):
            return np.zeros(len(hashes), dtype=np.int64)
        spot = np.minimum(np.searchsorted(self.features, hashes), len(self.features) - 1)
        return np.where(self.features[spot] == hashes, spot, len(self.features))

    def marginals(self, odds: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Forward-backward over (chain, word) log odds.

        Returns the probability of label 1 at each word, the expected label pairs
        (2, 2) and the log partition of each chain. ``there`` marks real words.
        """
        step = np.exp(self.transitions)
        n, size = odds.shape
        emit = np.stack([np.ones_like(odds), np.exp(np.clip(odds, -30, 30))], axis=2)
        ahead, scale = np.zeros((size, n, 2)), np.ones((size, n))
        now = np.ones((n, 2))
        for t in range(size):
            fresh = (now @ step if t else now) * emit[:, t]
            scale[t] = np.where(there[:, t], fresh.sum(axis=1), 1.0)
            now = np.where(there[:, t, None], fresh / scale[t][:, None], now)
            ahead[t] = now
        chance, pairs, back = np.zeros((n, size)), np.zeros((2, 2)), np.ones((n, 2))
        for t in range(size - 1, -1, -1):
            both = ahead[t] * back
            chance[:, t] = np.where(there[:, t], both[:, 1] / both.sum(axis=1), 0.0)
            if t:
                after = emit[:, t] * back / scale[t][:, None]
                pairs += step * (ahead[t - 1][there[:, t]].T @ after[there[:, t]])
                back = np.where(there[:, t, None], after @ step.T, back)
        return chance, pairs, np.log(scale).sum(axis=0)


def chains(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words [first, last) of each chain as a padded (chain, word) index, and which entries are real."""
    spots = first[:, None] + np.arange(RUN)
    there = spots < last[:, None]
    return np.where(there, spots, 0), there


def cut_chains(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Consecutive chains of at most RUN words that cover every text."""
    pieces = -(-np.diff(bounds) // RUN)
    owner = np.repeat(np.arange(len(pieces)), pieces)
    first = bounds[owner] + (np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * RUN
    return first, np.minimum(first + RUN, bounds[owner + 1])


def passage_features(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, Words, np.ndarray]]:
    """Labels, words and word features of consecutive (toxic, passage) rows."""
    for batch in batches:
        labels, row = np.array(batch.column("toxic").to_pylist(), dtype=np.int64), 0
        for data, offsets in byte_slices(batch.column("passage"), SLICE):
            yield labels[row : row + len(offsets) - 1], *tokens(data, offsets)
            row += len(offsets) - 1


def holders(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (feature, text) pairs, sorted by feature."""
    features, owners = hashes.ravel(), np.tile(words.owner, len(hashes))
    order = np.lexsort((owners, features))
    features, owners = features[order], owners[order]
    fresh = np.append(True, (features[1:] != features[:-1]) | (owners[1:] != owners[:-1]))[: len(features)]
    return features[fresh], owners[fresh]


def _count_holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Toxic and clean passages that hold each feature."""
    for labels, words, hashes in passage_features(batches):
        features, owners = holders(words, hashes)
        names, place = np.unique(features, return_inverse=True)
        bad = np.bincount(place, weights=labels[owners], minlength=len(names)).astype(np.int64)
        columns = [names.view(np.int64), bad, np.bincount(place, minlength=len(names)) - bad]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["feature", "bad", "good"])


def choose_features(held: list[np.ndarray], value: np.ndarray, least: int) -> np.ndarray:
    """Indexes of the features that best account for the toxic passages.

    ``held`` are the candidates in each toxic passage, ``value`` how much each tells.
    They are taken greedily by the number of passages that hold them, down to half of
    ``least``; a passage counts half as much after each feature taken from it, so
    words that merely stand beside toxic ones are left out.
    """
    owners = np.repeat(np.arange(len(held)), [len(x) for x in held])
    place = np.concatenate([np.zeros(0, dtype=np.int64), *held])
    share, value, taken = np.ones(len(held)), value.copy(), []
    while len(place):
        left = np.bincount(place, weights=share[owners], minlength=len(value)) * value
        best = int(np.argmax(left))
        if left[best] < least / 2:
            break
        taken.append(best)
        share[owners[place == best]] /= 2
        value[best] = 0
    return np.sort(np.array(taken, dtype=np.int64))


def telling_features(passages: DataFrame, least: int = 4, ratio: float = 12.0) -> np.ndarray:
    """The features that tell toxic passages from clean ones, in hash order.

    Candidates stand in ``least`` toxic passages or more and are ``ratio`` times as
    common there. Spark counts them; only candidates reach the driver.
    """
    sizes = {r["toxic"]: r["count"] for r in passages.groupBy("toxic").count().collect()}
    n_bad, n_good = max(1, sizes.get(1, 0)), max(1, sizes.get(0, 0))
    counted = passages.mapInArrow(_count_holders, "feature long, bad long, good long").groupBy("feature")
    counted = counted.agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    telling = (F.col("bad") >= least) & (F.col("bad") / n_bad >= ratio * (F.col("good") + 0.5) / n_good)
    rows = counted.filter(telling).collect()
    names = np.array([r["feature"] for r in rows], dtype=np.int64).view(np.uint64)
    value = np.array([1 - r["good"] / n_good / (r["bad"] / n_bad) for r in rows])
    order = np.argsort(names)
    names, value = names[order], value[order]
    known = Chain(names, np.zeros(len(names)), 0.0, np.zeros((2, 2)))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for labels, words, hashes in passage_features(batches):
            features, owners = holders(words, hashes)
            place = known.known(features)
            use = place < len(names)
            bounds = np.searchsorted(np.sort(owners[use]), np.arange(len(labels) + 1))
            found = place[use][np.argsort(owners[use], kind="stable")]
            yield pa.RecordBatch.from_arrays([pa.array([found[a:b].tolist() for a, b in zip(bounds, bounds[1:])], pa.list_(pa.int64()))], names=["held"])

    held = passages.filter("toxic = 1").mapInArrow(find, "held array<long>").filter("size(held) > 0").collect()
    return names[choose_features(sorted((np.array(r["held"]) for r in held), key=lambda x: x.tolist()), value, least)]


def training_chains(passages: DataFrame, telling: np.ndarray, each: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Known features (kind, chain, word), marked words and real words of the chains to learn from.

    Takes up to ``each`` chains with a telling word and as many without, by the hash
    of their words.
    """
    known = Chain(telling, np.zeros(len(telling)), 0.0, np.zeros((2, 2)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for labels, words, hashes in passage_features(batches):
            first, last = cut_chains(words.bounds)
            spots, there = chains(first, last)
            found = np.stack([known.known(h) for h in hashes]).astype(np.int32)
            busy = ((found < len(telling)).any(axis=0)[spots] & there).any(axis=1)
            mixed_words = np.where(there, hashes[0][spots], 0).sum(axis=1, dtype=np.uint64).view(np.int64)
            rows = [np.ascontiguousarray(found[:, spot]).tobytes() for spot in spots]
            columns = [busy, labels[words.owner[first]], last - first, mixed_words]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns] + [pa.array(rows, pa.binary())], names=["busy", "toxic", "words", "key", "known"])

    found = passages.mapInArrow(cut, "busy boolean, toxic long, words long, key long, known binary")
    order = [F.xxhash64("key"), "key", "toxic"]
    rows = [r for busy in (True, False) for r in found.filter(F.col("busy") == busy).orderBy(*order).limit(each).collect()]
    held = np.stack([np.frombuffer(r["known"], dtype=np.int32).reshape(-1, RUN) for r in rows], axis=1)
    there = np.arange(RUN) < np.array([r["words"] for r in rows])[:, None]
    held = np.where(there, held, len(telling))
    marked = (held < len(telling)).any(axis=0) & (np.array([r["toxic"] for r in rows]) == 1)[:, None]
    return held, marked, there


def train_chain(passages: DataFrame, each: int = 2000, rounds: int = 80, rate: float = 0.4) -> Chain:
    """Label words from labelled passages and fit the chain to them by gradient ascent.

    ``passages`` has (toxic, passage). The driver gets the telling features and at most
    twice ``each`` chains of words.
    """
    telling = telling_features(passages)
    if not len(telling):
        return Chain(telling, np.zeros(0), -9.0, np.zeros((2, 2)))
    chain = Chain(telling, np.zeros(len(telling)), -3.0, np.zeros((2, 2)))
    held, goal, there = training_chains(passages, telling, each)
    seen = np.zeros((2, 2))
    for x in range(2):
        for y in range(2):
            seen[x, y] = ((goal[:, :-1] == x) & (goal[:, 1:] == y) & there[:, 1:]).sum()
    first = [np.zeros(len(telling)), 0.0, np.zeros((2, 2))]
    second = [np.zeros(len(telling)), 0.0, np.zeros((2, 2))]
    for k in range(1, rounds + 1):  # Adam
        w = np.append(chain.weights, 0.0)
        chance, pairs, _ = chain.marginals(chain.bias + w[held].sum(axis=0), there)
        miss = (goal - chance) * there
        slope = np.bincount(held.ravel(), np.tile(miss.ravel(), len(held)), len(w))[:-1]
        slopes = [slope - 0.05 * chain.weights, miss.sum(), seen - pairs - 0.05 * chain.transitions]
        first = [0.9 * m + 0.1 * s for m, s in zip(first, slopes)]
        second = [0.99 * v + 0.01 * s * s for v, s in zip(second, slopes)]
        moves = [rate * (m / (1 - 0.9**k)) / (np.sqrt(v / (1 - 0.99**k)) + 1e-6) for m, v in zip(first, second)]
        chain.weights, chain.bias, chain.transitions = chain.weights + moves[0], chain.bias + moves[1], chain.transitions + moves[2]
    return chain


def score_texts(chain: Chain, data: np.ndarray, offsets: np.ndarray, mark: float = 0.5) -> tuple[np.ndarray, list[list[tuple[int, int]]]]:
    """Score of each text and the (start, end) bytes of its toxic words.

    Chains without a known feature all have the marginals of their length; one
    of the full length stands for them.
    """
    words, hashes = tokens(data, offsets)
    known = np.stack([chain.known(h) for h in hashes])
    busy = (known < len(chain.features)).any(axis=0)
    plain = chain.marginals(np.full((1, RUN), chain.bias), np.ones((1, RUN), dtype=bool))[0].max()
    scores = np.where(np.diff(words.bounds) > 0, plain, 0.0)
    spans: list[list[tuple[int, int]]] = [[] for _ in scores]
    first, last = cut_chains(words.bounds)
    hits = np.concatenate([[0], np.cumsum(busy)])
    held = np.flatnonzero(hits[last] > hits[first]) if len(first) else first
    if len(held):
        spots, there = chains(first[held], last[held])
        w = np.append(chain.weights, 0.0)
        chance, _, _ = chain.marginals(chain.bias + w[known[:, spots]].sum(axis=0), there)
        np.maximum.at(scores, words.owner[first[held]], chance.max(axis=1))
        for k in np.sort(spots[(chance >= mark) & there]):
            spans[words.owner[k]].append((int(words.starts[k] - offsets[words.owner[k]]), int(words.ends[k] - offsets[words.owner[k]])))
    return scores, spans


def sample_labelled(documents: DataFrame, labels: DataFrame, each: int, characters: int) -> DataFrame:
    """(toxic, passage) of about ``each`` documents of either label, chosen by a hash; longer ones give one passage."""
    usable = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).filter("doc_id is not null and toxic in (0, 1)")
    counts = {r["toxic"]: r["count"] for r in usable.groupBy("toxic").count().toLocalIterator()}
    share = F.when(F.col("toxic") == 1, min(1.0, each / max(1, counts.get(1, 0)))).otherwise(min(1.0, each / max(1, counts.get(0, 0))))
    chosen = usable.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003 < share)
    texts = documents.select("doc_id", "text").filter("text is not null").join(F.broadcast(chosen), "doc_id")  # about 2 * each rows
    start = F.pmod(F.xxhash64("text"), F.greatest(F.char_length("text") - characters, F.lit(1))).cast("int") + 1
    return texts.select("toxic", F.substring("text", start, F.lit(characters)).alias("passage")).distinct()


def score_toxicity(
    documents: DataFrame, labels: DataFrame, each: int = 4000, characters: int = 20_000, chains_each: int = 2000, threshold: float = 0.7
) -> DataFrame:
    """Toxicity of every whole text: (doc_id, score, predicted, spans).

    The chain learns from the documents that ``labels``, rows of (doc_id, toxic)
    with toxic 0 or 1, name. About ``each`` of either label are taken, a passage of up to
    ``characters`` from each, and of these up to ``chains_each`` runs of words with and as
    many without a telling one. ``spans`` are the toxic words as characters of the text
    (start, end exclusive). Null and empty texts score 0; without labelled toxic rows
    every text scores near 0.
    """
    checkpoint_dir(documents.sparkSession)
    passages = sample_labelled(documents, labels, each, characters).checkpoint()
    chain = documents.sparkSession.sparkContext.broadcast(train_chain(passages, chains_each))
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, found = [np.zeros(0)], []
            for data, offsets in byte_slices(batch.column("text"), SLICE):
                part, spans = score_texts(chain.value, data, offsets)
                scores.append(part)
                for k, own in enumerate(spans):
                    first = np.concatenate([[0], np.cumsum((data[offsets[k] : offsets[k + 1]] & 0xC0) != 0x80)]) if own else None
                    found.append([{"start": int(first[a]), "end": int(first[b])} for a, b in own])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.concatenate(scores), pa.float64()), pa.array(found, span)], names=["doc_id", "score", "spans"]
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    scored = documents.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double, spans array<struct<start:long,end:long>>")
    return scored.select("doc_id", "score", (F.col("score") >= threshold).cast("int").alias("predicted"), "spans")
