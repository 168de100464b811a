"""Chat formatting: conversations as marked-up training text that reads back exactly.

A turn is written as ``<|im_start|>role``, a line break, its text and
``<|im_end|>`` with another line break. Texts may hold these marks themselves.
Every turn is therefore written, parsed again and compared with its source, and
the parts that came back different are escaped until the turn is identical.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END, BREAK = "<|im_start|>", "<|im_end|>", "<|im_break|>"
MARK = re.compile(r"<\|(\\*)(im_start|im_end|im_break)\|>")
ESCAPED = re.compile(r"<\|\\(\\*)(im_start|im_end|im_break)\|>")


def escape(text: str) -> str:
    """The text with one more backslash in each of its marks, so that none ends a turn."""
    return MARK.sub(r"<|\\\1\2|>", text)


def unescape(text: str) -> str:
    """The text as it was before :func:`escape`."""
    return ESCAPED.sub(r"<|\1\2|>", text)


def parse_turns(formatted: str) -> list[tuple[str, str]] | None:
    """(role, text) of every turn, or None if the text isn't a run of whole turns."""
    turns, at = [], 0
    while at < len(formatted):
        end = formatted.find(END, at)
        head = formatted.find("\n", at)
        if not formatted.startswith(START, at) or not at < head < end or not formatted.startswith("\n", end + len(END)):
            return None
        role, text = formatted[at + len(START) : head], formatted[head + 1 : end]
        if START in role or START in text:
            return None
        turns.append((unescape(role.replace(BREAK, "\n")), unescape(text)))
        at = end + len(END) + 1
    return turns


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """A turn as marked-up text, and where its own text starts and ends in it."""
    plain_role, safe_role, safe_text = role, escape(role).replace("\n", BREAK), escape(text)
    for r, t in ((plain_role, text), (plain_role, safe_text), (safe_role, safe_text)):
        turn = f"{START}{r}\n{t}{END}\n"
        if parse_turns(turn) == [(role, text)]:
            start = len(START) + len(r) + 1
            return turn, start, start + len(t)
    raise ValueError("a turn can't be written so that it reads back")


TURN = pa.schema([("formatted", pa.string()), ("text_start", pa.int64()), ("text_end", pa.int64())])


def _write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        roles, texts = batch.column("role").to_pylist(), batch.column("text").to_pylist()
        turns = [format_turn(r or "", t or "") for r, t in zip(roles, texts)]
        columns = [pa.array([t[i] for t in turns], TURN.types[i]) for i in range(3)]
        keys = ["conv_id", "turn", "role"]
        yield pa.RecordBatch.from_arrays([batch.column(k) for k in keys] + columns, names=keys + TURN.names)


def format_conversations(conversations: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Conversations as marked-up turns with a loss mask.

    Takes (conv_id, turn, role, text) and returns one row per turn: (conv_id, turn,
    formatted, loss_start, loss_end). All turns of a conversation lie in one
    partition, in order of ``turn``; their ``formatted`` texts joined without
    anything between are the conversation. A model learns from the characters
    ``loss_start`` up to ``loss_end`` of turns of the ``trained_role``; in other turns
    both are null.

    Null roles and texts are written as empty ones, rows without a turn come first,
    and rows with equal turns follow each other by their text; repeated rows are
    repeated turns. Other columns are left out. A conversation of any length is
    streamed, never held.
    """
    kinds = {f.name: f.dataType.simpleString() for f in conversations.schema}
    schema = f"conv_id {kinds['conv_id']}, turn {kinds['turn']}, role string, formatted string, text_start long, text_end long"
    turns = conversations.select("conv_id", "turn", F.col("role").cast("string"), F.col("text").cast("string")).mapInArrow(_write, schema)
    trained = F.col("role").eqNullSafe(F.lit(trained_role))
    masked = turns.select(
        "conv_id",
        "turn",
        "formatted",
        F.when(trained, F.col("text_start")).alias("loss_start"),
        F.when(trained, F.col("text_end")).alias("loss_end"),
    )
    return masked.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")


def join_turns(turns: DataFrame) -> DataFrame:
    """Whole conversations as (conv_id, formatted), for conversations that fit in a row."""
    ordered = F.array_sort(F.collect_list(F.struct("turn", "formatted")))
    return turns.groupBy("conv_id").agg(F.array_join(F.transform(ordered, lambda t: t["formatted"]), "").alias("formatted"))


class _Readback:
    """What is read back from the turns of one conversation."""

    def __init__(self, conv_id: object):
        self.conv_id, self.turns, self.characters, self.loss_characters = conv_id, 0, 0, 0
        self.content, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, start: int | None, end: int | None) -> None:
        for role, text in parse_turns(formatted):
            self.turns += 1
            self.content.update(f"{role}\n{text}\n".encode("utf-8", "replace"))
        self.characters += len(formatted)
        if start is not None:
            learned = unescape(formatted[start:end])
            self.loss_characters += len(learned)
            self.loss.update(learned.encode("utf-8", "replace"))

    def row(self) -> tuple:
        return self.conv_id, self.turns, self.content.hexdigest(), self.loss_characters, self.loss.hexdigest(), self.characters


DIGEST = {"n_turns": "long", "turns_sha256": "string", "loss_chars": "long", "loss_sha256": "string", "formatted_chars": "long"}


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, kind = None, None

    def batch_of(done: list[_Readback]) -> pa.RecordBatch:
        columns = list(zip(*(c.row() for c in done))) or [()] * 6
        types = [kind] + [pa.int64() if t == "long" else pa.string() for t in DIGEST.values()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["conv_id", *DIGEST])

    for batch in batches:
        done, kind = [], batch.column("conv_id").type
        for conv_id, *turn in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "formatted", "loss_start", "loss_end"))):
            if current is None or conv_id != current.conv_id:
                done += [current] if current else []
                current = _Readback(conv_id)
            current.add(*turn)
        yield batch_of(done)
    if current:
        yield batch_of([current])


def read_back(turns: DataFrame) -> DataFrame:
    """Digests of what the output of :func:`format_conversations` says.

    Returns (conv_id, n_turns, turns_sha256, loss_chars, loss_sha256,
    formatted_chars). The turns are parsed from the marked-up text: ``turns_sha256``
    covers role, line break, text and line break of each, ``loss_sha256`` the
    unescaped text under the loss mask. Characters are code points.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    return turns.mapInArrow(_read, f"conv_id {kind}, " + ", ".join(f"{n} {t}" for n, t in DIGEST.items()))
