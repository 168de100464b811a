"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads UTF-8 bytes in windows, forwards and backwards, and gives every
position a probability for each language; a document takes the language with the
best mean log probability over all its positions. It is trained here, in numpy,
by backpropagation through time on a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegraph.llm.text import byte_slices

SLICE_BYTES = 1 << 20  # of text that a task reads at once

WINDOW = 64
PAD = 256
LANES = 1024  # windows read side by side


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


@dataclass
class Reader:
    """One direction: a GRU with inputs looked up by byte. Gates are ordered update, reset, candidate."""

    inputs: np.ndarray  # (257, 3h)
    gates: np.ndarray  # (h, 2h)
    candidate: np.ndarray  # (h, h)

    @classmethod
    def new(cls, hidden: int, rng: np.random.Generator) -> Reader:
        draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
        return cls(draw(257, 3 * hidden), draw(hidden, 2 * hidden), draw(hidden, hidden))

    def step(self, codes: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, ...]:
        n = h.shape[1]
        x = self.inputs[codes]
        zr = sigmoid(x[:, : 2 * n] + h @ self.gates)
        z, r = zr[:, :n], zr[:, n:]
        c = np.tanh(x[:, 2 * n :] + (r * h) @ self.candidate)
        return c + z * (h - c), z, r, c

    def run(self, codes: np.ndarray) -> tuple[np.ndarray, list]:
        """States after every position of (time, lane) codes, with what the gradient needs."""
        h = np.zeros((codes.shape[1], self.candidate.shape[0]), dtype=np.float32)
        states, kept = [], []
        for row in codes:
            after, z, r, c = self.step(row, h)
            kept.append((h, z, r, c))
            states.append(h := after)
        return np.stack(states), kept

    def gradient(self, codes: np.ndarray, kept: list, upstream: np.ndarray) -> list[np.ndarray]:
        """Backpropagation through time for gradients ``upstream`` on the states."""
        g_in, g_gates, g_cand = np.zeros_like(self.inputs), np.zeros_like(self.gates), np.zeros_like(self.candidate)
        carry = np.zeros_like(upstream[0])
        for t in range(len(codes) - 1, -1, -1):
            h, z, r, c = kept[t]
            d = upstream[t] + carry
            dc = d * (1 - z) * (1 - c * c)
            drh = dc @ self.candidate.T
            dz, dr = d * (h - c) * z * (1 - z), drh * h * r * (1 - r)
            dzr = np.concatenate([dz, dr], axis=1)
            g_cand += (r * h).T @ dc
            g_gates += h.T @ dzr
            np.add.at(g_in, codes[t], np.concatenate([dzr, dc], axis=1))
            carry = d * z + drh * r + dzr @ self.gates.T
        return [g_in, g_gates, g_cand]


class Network:
    """Two readers and a softmax at every position."""

    def __init__(self, languages: list[str], hidden: int = 8, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.forward, self.backward = Reader.new(hidden, rng), Reader.new(hidden, rng)
        self.out = rng.normal(0, 0.3, (2 * hidden, len(languages))).astype(np.float32)
        self.bias = np.zeros(len(languages), dtype=np.float32)

    def parameters(self) -> list[np.ndarray]:
        f, b = self.forward, self.backward
        return [f.inputs, f.gates, f.candidate, b.inputs, b.gates, b.candidate, self.out, self.bias]

    def train(self, windows: np.ndarray, labels: np.ndarray, steps: int = 300, batch: int = 192, rate: float = 0.02) -> None:
        """Adam on the cross-entropy of every position."""
        rng = np.random.default_rng(5)
        first = [np.zeros_like(p) for p in self.parameters()]
        second = [np.zeros_like(p) for p in self.parameters()]
        for k in range(1, steps + 1):
            pick = rng.integers(0, len(windows), batch)
            for p, g, m, v in zip(self.parameters(), self.gradients(windows[pick].T, labels[pick]), first, second):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= rate * (1 - k / (steps + 1)) * (m / (1 - 0.9**k)) / (np.sqrt(v / (1 - 0.99**k)) + 1e-6)

    def gradients(self, codes: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        hidden = self.forward.candidate.shape[0]
        ahead, kept_f = self.forward.run(codes)
        back, kept_b = self.backward.run(codes[::-1])
        states = np.concatenate([ahead, back[::-1]], axis=2)
        error = np.exp(log_softmax(states @ self.out + self.bias))
        error[:, np.arange(len(labels)), labels] -= 1
        error *= (codes != PAD)[:, :, None] / max(1, (codes != PAD).sum())
        to_states = error @ self.out.T
        g_out = np.einsum("tlh,tlc->hc", states, error)
        return [
            *self.forward.gradient(codes, kept_f, to_states[:, :, :hidden]),
            *self.backward.gradient(codes[::-1], kept_b, to_states[::-1, :, hidden:]),
            g_out,
            error.sum(axis=(0, 1)),
        ]

    def pooled(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probabilities of each text, pooled over the labels of all its bytes."""
        windows, owner = cut_windows(data, offsets)
        total = np.zeros((len(offsets) - 1, len(self.languages)))
        ahead, back = FastReader(self.forward, LANES), FastReader(self.backward, LANES)
        size = self.forward.candidate.shape[0]
        for a in range(0, len(windows), LANES):
            codes = np.full((WINDOW, LANES), PAD, dtype=np.int64)
            codes[:, : len(windows) - a] = windows[a : a + LANES].T
            logits = np.stack([h @ self.out[:size] for h in ahead.run(codes)])
            scores = np.zeros((LANES, len(self.languages)), dtype=np.float32)
            for t, h in zip(range(WINDOW - 1, -1, -1), back.run(codes[::-1])):
                x = logits[t] + h @ self.out[size:] + self.bias  # states are within -1..1, so exp can't overflow
                x -= np.log(np.exp(x).sum(axis=1, keepdims=True) if x.shape[1] > 8 else np.exp(x) @ np.ones((x.shape[1], 1), np.float32))
                scores += x * (codes[t] != PAD)[:, None]
            found = owner[a : a + LANES]
            np.add.at(total, found, scores[: len(found)])
        return np.exp(log_softmax(total / np.maximum(np.diff(offsets), 1)[:, None]))


class FastReader:
    """A reader's states without gradients, in reused buffers.

    sigmoid(x) is 0.5 + 0.5 tanh(x / 2); the halves are folded into the weights.
    """

    def __init__(self, reader: Reader, lanes: int):
        n = reader.candidate.shape[0]
        self.size, self.lanes = n, lanes
        half = np.float32(0.5)
        self.inputs = [np.ascontiguousarray(x) for x in (reader.inputs[:, :n] * half, reader.inputs[:, n : 2 * n] * half, reader.inputs[:, 2 * n :])]
        self.weights = [np.ascontiguousarray(x) for x in (reader.gates[:, :n] * half, reader.gates[:, n:] * half, reader.candidate * half)]
        self.z, self.r, self.c, self.work = (np.empty((lanes, n), dtype=np.float32) for _ in range(4))

    def run(self, codes: np.ndarray) -> Iterator[np.ndarray]:
        h = np.zeros((self.lanes, self.size), dtype=np.float32)
        z, r, c, work = self.z, self.r, self.c, self.work
        for row in codes:
            for gate, inputs, weights in zip((z, r), self.inputs, self.weights):
                np.take(inputs, row, axis=0, out=gate, mode="clip")
                np.matmul(h, weights, out=work)
                gate += work
                np.tanh(gate, out=gate)
            r += 1
            r *= h
            np.take(self.inputs[2], row, axis=0, out=c, mode="clip")
            np.matmul(r, self.weights[2], out=work)
            c += work
            np.tanh(c, out=c)
            z += 1
            z *= np.float32(0.5)
            h -= c
            h *= z
            h += c
            yield h


def log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=-1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=-1, keepdims=True))


def cut_windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every byte once: rows of WINDOW codes, padded at each text's end, and their texts."""
    lengths = np.diff(offsets)
    pieces = -(-lengths // WINDOW)
    owner = np.repeat(np.arange(len(lengths)), pieces)
    at = (np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * WINDOW + offsets[owner]
    spots = at[:, None] + np.arange(WINDOW)
    padded = np.append(data, 0)[np.minimum(spots, len(data))].astype(np.int16)
    return np.where(spots < offsets[owner + 1][:, None], padded, PAD), owner


def sample_texts(labelled: DataFrame, texts: int, characters: int) -> list[tuple[str, str]]:
    """About ``texts`` (lang, passage) for each language, chosen by a hash of the text."""
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().toLocalIterator()}
    if not counts:
        return []
    chance = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, texts / n))])
    unit = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003
    start = F.pmod(F.xxhash64("text", F.lit(1)), F.greatest(F.char_length("text") - characters, F.lit(1))).cast("int") + 1
    chosen = labelled.filter(unit < F.element_at(chance, F.col("lang")))
    return sorted({(r["lang"], r["passage"]) for r in chosen.select("lang", F.substring("text", start, F.lit(characters)).alias("passage")).toLocalIterator()})


def train_network(labelled: DataFrame, texts: int = 400, characters: int = 400) -> Network | None:
    """Network trained on about ``texts`` passages of ``characters`` for each language of (text, lang)."""
    rows = sample_texts(labelled, texts, characters)
    languages = sorted({lang for lang, _ in rows})
    if not languages:
        return None
    column = pa.array([t for _, t in rows])
    windows, labels = [], []
    place = np.array([languages.index(lang) for lang, _ in rows])
    done = 0
    for data, offsets in byte_slices(column):
        cut, owner = cut_windows(data, offsets)
        windows.append(cut)
        labels.append(place[done + owner])
        done += len(offsets) - 1
    windows, labels = np.concatenate(windows), np.concatenate(labels)
    even = np.random.default_rng(1)  # as many windows of each language
    picks = [even.choice(np.flatnonzero(labels == k), 4000) for k in range(len(languages)) if (labels == k).any()]
    network = Network(languages)
    network.train(windows[np.concatenate(picks)], labels[np.concatenate(picks)])
    return network


def predict_languages(documents: DataFrame, labelled: DataFrame) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every document, learned from the (text, lang) rows of ``labelled``.

    Texts that are null, empty or hold no letter get ``und`` and 0, as do all
    without any labelled row. Columns of those names are replaced.
    """
    learn = labelled.select("text", "lang").filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    network = documents.sparkSession.sparkContext.broadcast(train_network(learn))
    kept = documents.drop("lang_pred", "score")
    letters = kept.withColumn("score", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    schema = kept.schema.add("lang_pred", "string").add("score", "double")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = np.asarray(batch.column("score").to_numpy(zero_copy_only=False), dtype=bool)
            best, chance = np.zeros(len(known), dtype=int), np.zeros(len(known))
            names = network.value.languages if network.value else []
            if names:
                parts = [network.value.pooled(*s) for s in byte_slices(batch.column("text"), SLICE_BYTES)]
                pooled = np.concatenate(parts) if parts else np.zeros((0, len(names)))
                best, chance = pooled.argmax(axis=1), np.where(known, pooled.max(axis=1), 0.0)
            found = [names[k] if ok and names else "und" for k, ok in zip(best, known)]
            columns = [c for n, c in zip(batch.schema.names, batch.columns) if n != "score"]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(found, pa.string()), pa.array(chance, pa.float64())], names=schema.names
            )

    return letters.mapInArrow(predict, schema)
