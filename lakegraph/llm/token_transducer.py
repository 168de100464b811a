"""Token counts of a BPE vocabulary by a finite-state transducer.

A byte-pair encoding can be read left to right: the last token of every prefix
follows from the last tokens of the few shorter prefixes where a token could
begin, because two neighbouring tokens stand in an encoding exactly when the
pair, encoded alone, stays the pair. Those few last tokens are a finite state,
and each transition carries the number of tokens that a character adds to the
encoding so far (zero or less when it merges with earlier ones).

States are compiled the first time a text needs them and kept in dense tables,
so that numpy moves thousands of chunks of text one character at a time. A
chunk maps the state in which it is entered to the state in which it is left
and a count. All chunks start in parallel from the assumption that nothing
precedes them; the maps are then composed along each text, and only the chunks
that turn out to be entered in another state are run again.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegraph.llm.text import text_slices

CHUNK = 96
BLANK = "▁"
ROOT = 0
UNKNOWN = -1


class Vocabulary:
    """Pieces of a sentencepiece BPE model and their merge priorities."""

    def __init__(self, model: bytes):
        import sentencepiece

        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.score = {
            sp.id_to_piece(i): sp.get_score(i)
            for i in range(sp.get_piece_size())
            if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))
        }
        self.split = {p: self.last_merge(p) for p in self.score}
        self.starting: dict[str, list[str]] = {}
        for p in self.score:
            for k in range(1, len(p)):
                self.starting.setdefault(p[:k], []).append(p)
        self.touching = {pair for p in self.score for pair in zip(p, p[1:])}

    def last_merge(self, piece: str) -> tuple[str, str] | None:
        """The two tokens whose merge makes a piece; None for a single character."""
        parts = list(piece)
        while len(parts) > 2:
            best = max((self.score.get(a + b, -np.inf), -i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if best[0] == -np.inf:
                return None
            i = -best[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return (parts[0], parts[1]) if len(parts) == 2 else None

    def neighbours(self, a: str, b: str) -> bool:
        """Whether token b can follow token a in an encoding.

        Undoes the latest merge of either side step by step: the pair stays
        apart unless the parts that then touch would have merged earlier.
        """
        score, split = self.score, self.split
        if not a:
            return True
        latest, ties = -np.inf, False
        while True:
            joined = score.get(a + b)
            if joined is not None and (joined > latest or joined == latest and ties):
                return False
            left, right = split[a], split[b]
            if left is None and right is None:
                return True
            if right is None or (left is not None and score[a] < score[b]):
                latest, ties, a = score[a], False, left[1]
            else:
                latest, ties, b = score[b], True, right[0]


class Transducer:
    """Transitions over characters, compiled when first needed.

    A state lists, for every suffix of the text that could still grow into a
    piece, (suffix length, last token before the suffix, tokens since then).
    ``max_states`` bounds memory: a full table is emptied and built anew.
    """

    DENSE = 96  # frequent characters with a column of their own

    def __init__(self, vocabulary: Vocabulary, max_states: int = 250_000):
        self.vocabulary, self.max_states = vocabulary, max_states
        self.column = np.full(0x110000, 0, dtype=np.uint8)
        self.columns = 1
        self.clear()

    def clear(self) -> None:
        self.ids: dict = {}
        self.states: list = []
        self.rare: dict[tuple[int, int], tuple[int, int]] = {}
        self.next = np.full((1024, self.DENSE), UNKNOWN, dtype=np.int32)
        self.adds = np.zeros((1024, self.DENSE), dtype=np.int8)
        self.state_id(("", ((0, "", 0),)))

    def state_id(self, state: tuple) -> int:
        if state not in self.ids:
            self.ids[state] = len(self.states)
            self.states.append(state)
            if len(self.states) > len(self.next):
                self.next = np.concatenate([self.next, np.full_like(self.next, UNKNOWN)])
                self.adds = np.concatenate([self.adds, np.zeros_like(self.adds)])
        return self.ids[state]

    def compile(self, state: int, code: int) -> tuple[int, int]:
        """The state after one more character and the tokens it adds."""
        v, char = self.vocabulary, chr(code)
        if char not in v.score:  # spelled as bytes, and nothing merges with it
            return ROOT, len(char.encode("utf-8", "replace"))
        suffix, starts = self.states[state]
        grown = suffix + char
        for length, before, since in starts:
            token = grown[len(grown) - length - 1 :]
            if token in v.score and v.neighbours(before, token):
                break
        else:
            raise ValueError(f"the vocabulary has no encoding for {grown!r}")
        added = 1 - since
        after = [(0, token, 0)]
        for length, before, since in starts:
            begun = grown[len(grown) - length - 1 :]
            if begun in v.starting:
                # A token on whose last character nothing can build is as good as none.
                before = before if before and (before[-1], begun[0]) in v.touching else ""
                after.append((length + 1, before, since + added))
        longest = max(n for n, _, _ in after)
        return self.state_id((grown[len(grown) - longest :], tuple(after))), added

    def step(self, states: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One character for every chunk."""
        columns = self.column[codes]
        after, added = self.next[states, columns], self.adds[states, columns].astype(np.int64)
        missing = np.flatnonzero((after == UNKNOWN) | (columns == 0))
        if len(missing):
            pairs, place = np.unique(states[missing].astype(np.int64) << 21 | codes[missing], return_inverse=True)
            found = np.array([self.lookup(int(p >> 21), int(p & 0x1FFFFF)) for p in pairs], dtype=np.int64)
            after[missing], added[missing] = found[place, 0], found[place, 1]
        return after, added

    def lookup(self, state: int, code: int) -> tuple[int, int]:
        if not self.column[code] and self.columns < self.DENSE:
            self.column[code] = self.columns
            self.columns += 1
        column = self.column[code]
        if column:
            if self.next[state, column] == UNKNOWN:
                after, added = self.compile(state, code)
                self.next[state, column], self.adds[state, column] = after, added
            return int(self.next[state, column]), int(self.adds[state, column])
        if (state, code) not in self.rare:
            self.rare[state, code] = self.compile(state, code)
        return self.rare[state, code]

    def run(self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Move every chunk from its entry state to its end: (exit states, counts)."""
        order = np.argsort(starts - ends, kind="stable")
        at, lengths = starts[order], (ends - starts)[order]
        now, counts = states[order].copy(), np.zeros(len(order), dtype=np.int64)
        live = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), side="left")
        for k, n in enumerate(live):
            now[:n], added = self.step(now[:n], codes[at[:n] + k])
            counts[:n] += added
        exits, totals = np.empty_like(now), np.empty_like(counts)
        exits[order], totals[order] = now, counts
        return exits, totals

    def count(self, codes: np.ndarray, offsets: np.ndarray, chunk: int = CHUNK) -> np.ndarray:
        """Tokens of each text; text i is codes[offsets[i]:offsets[i + 1]]."""
        if len(self.states) > self.max_states:
            self.clear()
        starts, owner, blank = chunk_starts(codes, offsets, chunk)
        if not len(starts):
            return np.zeros(len(offsets) - 1, dtype=np.int64)
        ends = np.append(starts[1:], offsets[-1])
        first = np.append(True, owner[1:] != owner[:-1])
        entry = np.where(blank, self.lookup(ROOT, ord(BLANK))[0], ROOT).astype(np.int32)
        exits, counts = self.run(codes, starts, ends, entry)
        while True:
            entered = np.where(first, ROOT, np.append(ROOT, exits[:-1]))
            again = np.flatnonzero(entered != entry)
            if not len(again):
                return np.bincount(owner, weights=counts, minlength=len(offsets) - 1).astype(np.int64)
            entry[again] = entered[again]
            exits[again], counts[again] = self.run(codes, starts[again], ends[again], entry[again])


def chunk_starts(codes: np.ndarray, offsets: np.ndarray, chunk: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut each text about every ``chunk`` characters, after the first blank of a run where there is one.

    Returns the starts, the text that each chunk belongs to, and whether the cut
    follows a blank: there the state is known without what came before.
    """
    lengths = np.diff(offsets)
    pieces = -(-lengths // chunk)
    owner = np.repeat(np.arange(len(lengths)), pieces)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts = offsets[owner] + within * chunk
    blanks = np.flatnonzero(codes == ord(BLANK))
    blanks = blanks[np.append(True, np.diff(blanks) > 1)] + 1 if len(blanks) else blanks
    after = np.append(blanks, len(codes))[np.searchsorted(blanks, starts)]
    found = (within > 0) & (after < np.minimum(starts + chunk, offsets[owner + 1])) & (after > starts + 1)
    return np.where(found, after, starts), owner, found


def encoded_lengths(transducer: Transducer, texts: pa.Array) -> np.ndarray:
    """Token counts of a column of texts; null counts as empty."""
    out = []
    for part in text_slices(texts):
        # The library puts a blank before every text that isn't empty and writes blanks as U+2581.
        joined = "".join(BLANK + t if t else "" for t in part).replace(" ", BLANK)
        codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.int64)
        offsets = np.concatenate([[0], np.cumsum([len(t) + 1 if t else 0 for t in part])]).astype(np.int64)
        out.append(transducer.count(codes, offsets))
    return np.concatenate(out) if out else np.zeros(0, dtype=np.int64)


@lru_cache(maxsize=1)
def compiled(model: bytes) -> Transducer:
    """The transducer of a model, kept between the tasks of one Python worker."""
    return Transducer(Vocabulary(model))


def count_tokens(documents: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document's whole text: (doc_id, n_bytes, n_tokens, over_limit).

    ``model_path`` names a sentencepiece BPE model that the driver can read.
    Counts are those of the library without begin, end or special tokens. A null
    or empty text has no bytes and no tokens; repeated rows are counted each.
    """
    model = documents.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = encoded_lengths(compiled(model.value), batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(counts, pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"],
            )

    texts = documents.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    kind = texts.schema["doc_id"].dataType.simpleString()
    tokens = texts.mapInArrow(counted, f"doc_id {kind}, n_bytes long, n_tokens long")
    return tokens.withColumn("over_limit", F.col("n_tokens") > limit)
