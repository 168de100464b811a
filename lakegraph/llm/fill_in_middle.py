"""Fill-in-the-middle: documents rearranged so that a model learns to fill gaps.

Every text is cut into prefix, middle and suffix. These are emitted as short
pieces keyed by document and output position; one shuffle and a sort within
partitions put them in order, and digests read them one after the other. Sorting
the same partitions by the place in the original restores the text. However long
a text is, no task after the first holds more than some of its pieces.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegraph.llm.text import text_slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PIECE_CHARACTERS = 4096
# Place of each part in the original; rows with digests follow all parts.
PLACES = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}
DIGEST_ROW = 3


def choose_form(doc_id: object, text: str, seed: int, plain_percent: int, suffix_first_percent: int) -> tuple[str, int, int]:
    """Form of a document and the characters where its prefix and its middle end.

    The choice depends on the seed and the id alone, so reruns agree.
    """
    drawn = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, form, order = (int(drawn[8 * i : 8 * i + 8], 16) for i in range(4))
    first, second = sorted((one % (len(text) + 1), two % (len(text) + 1)))
    if not text or any(mark in text for mark in PLACES) or form % 100 >= 100 - plain_percent:
        return "plain", first, second
    return ("spm" if order % 100 < suffix_first_percent else "psm"), first, second


def cut_pieces(text: str, form: str, first: int, second: int) -> list[str]:
    """The output text in pieces; a mark is a piece of its own."""
    prefix, middle, suffix = (0, first), (first, second), (second, len(text))
    parts = {
        "plain": [(None, (0, len(text)))],
        "psm": [(PREFIX, prefix), (SUFFIX, suffix), (MIDDLE, middle)],
        "spm": [(SUFFIX, suffix), (PREFIX, prefix), (MIDDLE, middle)],
    }[form]
    pieces = []
    for mark, (start, end) in parts:
        pieces += [mark] if mark else []
        pieces += [text[i : min(i + PIECE_CHARACTERS, end)] for i in range(start, end, PIECE_CHARACTERS)]
    return pieces or [""]


def _cut(seed: int, plain_percent: int, suffix_first_percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for texts in text_slices(batch.column("text")):
                owner, forms, positions, pieces = [], [], [], []
                for text in texts:
                    form, first, second = choose_form(batch.column("doc_id")[row].as_py(), text, seed, plain_percent, suffix_first_percent)
                    found = cut_pieces(text, form, first, second)
                    owner += [row] * len(found)
                    forms += [form] * len(found)
                    positions += range(len(found))
                    pieces += found
                    row += 1
                ids = [batch.column(c).take(pa.array(owner, pa.int64())) for c in ("doc_id", "version")]
                columns = [*ids, pa.array(forms, pa.string()), pa.array(positions, pa.int64()), pa.array(pieces, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "version", "form", "position", "piece"])

    return cut


def rearrange_documents(documents: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """Documents in fill-in-the-middle form, as pieces of text in output order.

    Returns (doc_id, version, form, position, piece). The pieces of a document, joined by
    ``position``, are its output: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle (psm),
    ``<S>`` suffix ``<P>`` prefix ``<M>`` middle (spm), or the text as it was (plain).
    All pieces of a document lie in one partition, sorted by position.

    Null texts count as empty. Empty texts and texts that hold one of the marks stay
    plain. ``doc_id`` may be of any type; rows that share one are told apart by
    ``version``, a hash of their text, and equal rows give each piece as often as
    there are rows. Other columns are left out.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = documents.select("doc_id", F.xxhash64(text).alias("version"), text.alias("text"))
    schema = f"doc_id {kind}, version long, form string, position long, piece string"
    pieces = rows.mapInArrow(_cut(seed, plain_percent, suffix_first_percent), schema)
    return pieces.repartition("doc_id", "version").sortWithinPartitions("doc_id", "version", "position")


def join_pieces(pieces: DataFrame) -> DataFrame:
    """Whole output texts as (doc_id, form, text), for texts that fit in a row; equal rows give one."""
    ordered = F.array_sort(F.collect_set(F.struct("position", "piece")))
    text = F.array_join(F.transform(ordered, lambda p: p["piece"]), "").alias("text")
    return pieces.groupBy("doc_id", "version").agg(F.first("form").alias("form"), text).drop("version")


def _digest_outputs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hands pieces on with their place in the original, followed by the digest of the output."""
    key = form = output = last = place = None
    copies, kind = 0, None

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * 6
        types = [kind, pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["doc_id", "version", "form", "place", "position", "piece"])

    def ended() -> list[tuple]:
        return [(*key, form, DIGEST_ROW, i, output.hexdigest()) for i in range(copies)]

    for batch in batches:
        rows, kind = [], batch.column("doc_id").type
        for doc_id, version, new_form, position, piece in zip(*(c.to_pylist() for c in batch.columns)):
            if key != (doc_id, version):
                rows += ended()
                key, form, output, last, place, copies = (doc_id, version), new_form, hashlib.sha256(), None, 0, 0
            copies += position == 0
            if position == last:
                continue  # the same piece of an equal row
            last = position
            output.update(piece.encode("utf-8", "replace"))
            if form != "plain" and piece in PLACES:
                place = PLACES[piece]
            else:
                rows.append((doc_id, version, form, place, position, piece))
        yield batch_of(rows)
    if key:
        yield batch_of(ended())


DIGESTS = {"n": "long", "form": "string", "prefix_chars": "long", "middle_chars": "long", "output_sha256": "string", "restored_sha256": "string"}


def _digest_restored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reads pieces in their original order and gives one row per document."""
    key, restored, lengths = None, hashlib.sha256(), [0, 0, 0]
    for batch in batches:
        rows = []
        for doc_id, version, form, place, _, piece in zip(*(c.to_pylist() for c in batch.columns)):
            if key != (doc_id, version):
                key, restored, lengths = (doc_id, version), hashlib.sha256(), [0, 0, 0]
            if place == DIGEST_ROW:
                prefix, middle = (None, None) if form == "plain" else lengths[:2]
                rows.append((doc_id, sum(lengths), form, prefix, middle, piece, restored.hexdigest()))
            else:
                restored.update(piece.encode("utf-8", "replace"))
                lengths[place] += len(piece)
        types = [batch.column("doc_id").type] + [pa.int64() if t == "long" else pa.string() for t in DIGESTS.values()]
        columns = list(zip(*rows)) or [()] * 7
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["doc_id", *DIGESTS])


def digest_documents(pieces: DataFrame) -> DataFrame:
    """Digests of the outputs of :func:`rearrange_documents` and of the texts restored from them.

    Returns (doc_id, n, form, prefix_chars, middle_chars, output_sha256,
    restored_sha256), one row per document. The marks in the output and its form say
    where each piece belongs; sorted so, within the same partitions, they are the
    original text of ``n`` characters. Both lengths are null for plain documents.
    """
    kind = pieces.schema["doc_id"].dataType.simpleString()
    placed = pieces.mapInArrow(_digest_outputs, f"doc_id {kind}, version long, form string, place int, position long, piece string")
    order = placed.sortWithinPartitions("doc_id", "version", "place", "position")
    return order.mapInArrow(_digest_restored, f"doc_id {kind}, " + ", ".join(f"{n} {t}" for n, t in DIGESTS.items()))
