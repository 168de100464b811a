"""Chat formatting, fill-in-the-middle and resampling against plain versions and exact round trips."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from lakegraph.llm import chat_format, fill_in_middle, resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


# Chat turns and texts below are made up for the tests.
TURNS = [
    (1, 0, "system", "be kind"),
    (1, 2, "assistant", "second <|im_end|>\n<|im_start|>user\nno"),
    (1, 1, "user", "first <|\\im_end|> <|\\\\im_start|> <|im_break|>"),
    (2, 0, None, None),
    (2, None, "assistant", ""),
    (2, 1, "assistant", "same"),
    (2, 1, "assistant", "same"),
    (3, 0, "two\nlines<|im_break|>", "\n"),
    (3, 1, "<|im_start|>", "<|im_end|>"),
    (3, 2, "assistant\n", "not learned"),
    (4, 0, "assistant", "🙂 é\r\n" * 3000),
    (None, 0, "assistant", "a conversation without an id"),
]
CHAT = "conv_id long, turn long, role string, text string"


def test_formatted_conversations_read_back_as_they_were(spark):
    turns = chat_format.format_conversations(spark.createDataFrame(TURNS, CHAT))
    got = {r["conv_id"]: r for r in chat_format.read_back(turns).collect()}
    whole = {r["conv_id"]: r["formatted"] for r in chat_format.join_turns(turns).collect()}
    assert set(got) == set(whole) == {1, 2, 3, 4, None}
    for conv_id, row in got.items():
        own = sorted((t for t in TURNS if t[0] == conv_id), key=lambda t: (t[1] is not None, t[1] or 0))
        said = [(role or "", text or "") for _, _, role, text in own]
        assert chat_format.parse_turns(whole[conv_id]) == said
        learned = "".join(text for role, text in said if role == "assistant")
        assert (row["n_turns"], row["formatted_chars"]) == (len(own), len(whole[conv_id]))
        assert row["turns_sha256"] == sha("".join(f"{r}\n{t}\n" for r, t in said))
        assert (row["loss_chars"], row["loss_sha256"]) == (len(learned), sha(learned))


def test_texts_without_marks_are_not_escaped():
    assert chat_format.format_turn("user", "a \\ b <| c")[0] == "<|im_start|>user\na \\ b <| c<|im_end|>\n"
    assert chat_format.parse_turns("<|im_start|>user\nopen") is None
    assert chat_format.parse_turns("stray<|im_start|>user\nx<|im_end|>\n") is None


def test_conversations_may_be_empty_and_have_other_columns(spark):
    rows = spark.createDataFrame([], CHAT)
    assert chat_format.read_back(chat_format.format_conversations(rows)).collect() == []
    more = spark.createDataFrame([(1, 0, "user", "x", "clash", 2)], CHAT + ", formatted string, loss_start long")
    assert chat_format.read_back(chat_format.format_conversations(more)).first()["n_turns"] == 1


def plain_middle(doc_id, text):
    """Form, output, and lengths of prefix and middle, worked out on the whole text."""
    text = text or ""
    h = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(h[i : i + 8], 16) for i in (0, 8, 16, 24))
    a, b = sorted((h1 % (len(text) + 1), h2 % (len(text) + 1)))
    if not text or "<P>" in text or "<S>" in text or "<M>" in text or h3 % 100 >= 90:
        return "plain", text, None, None
    if h4 % 100 < 20:
        return "spm", f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}", a, b - a
    return "psm", f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}", a, b - a


@pytest.fixture(scope="module")
def documents(spark, data_dir):
    stored = [(r.doc_id, r.text) for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()]
    odd = [None, "", "x", "has <M> inside", "<P", "é🙂" * 10_000, "P><S" * 5000, "same text", "same text"]
    return stored + [(-1 - i, t) for i, t in enumerate(odd)] + [(None, "no id"), (None, None), (7000, "a"), (7000, "b"), (7000, "b")]


def test_middles_match_a_plain_version_and_texts_are_restored(spark, documents):
    pieces = fill_in_middle.rearrange_documents(spark.createDataFrame(documents, "doc_id long, text string"))
    got = Counter(tuple(r) for r in fill_in_middle.digest_documents(pieces).collect())
    want = Counter()
    for doc_id, text in documents:
        form, output, prefix, middle = plain_middle(doc_id, text)
        want[doc_id, len(text or ""), form, prefix, middle, sha(output), sha(text or "")] += 1
    assert got == want
    outputs = {(r["doc_id"], r["form"], r["text"]) for r in fill_in_middle.join_pieces(pieces).collect()}
    assert outputs == {(i, *plain_middle(i, t)[:2]) for i, t in documents}


def test_middles_of_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string, piece string")
    assert fill_in_middle.digest_documents(fill_in_middle.rearrange_documents(none)).collect() == []


def features(text):
    words = WORD.findall((text or "").translate(LOWER))
    return words, [" ".join(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1)]


def plain_resampling(documents, target, buckets):
    """Every document's features, weight, score and rank, one feature at a time."""
    place = lambda f: zlib.crc32(f.encode()) % buckets
    corpus = Counter(place(f) for _, text in documents for f in features(text)[1])
    wanted = Counter(place(f) for text in target for f in features(text)[1])
    s_all, t_all, rows = sum(corpus.values()), sum(wanted.values()), []
    for doc_id, text in documents:
        words, own = features(text)
        gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (s_all + buckets) / ((corpus[b] + 1) * (t_all + buckets))))
        weight = sum(gain(place(f)) for f in own)
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([doc_id, len(words), len(own), weight, score, None])
    able = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[4], r[0] is not None, r[0] or 0))
    for rank, row in enumerate(able[: 5 * len(able) // 100], 1):
        row[5] = rank
    return Counter(map(tuple, rows))


def test_resampling_matches_a_plain_version(spark, data_dir, documents):
    benchmark = spark.read.parquet(f"{data_dir}/sf0.001/benchmark.parquet")
    target = [r.text for r in benchmark.collect()]
    rows = spark.createDataFrame(documents, "doc_id long, text string").repartition(5)
    got = resampling.resample_documents(rows, benchmark)
    assert Counter(map(tuple, got.collect())) == plain_resampling(documents, target, 10_000)


def test_resampling_of_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, rank long")
    assert resampling.resample_documents(none, none).collect() == []
    row = spark.createDataFrame([(1, "a b", "clash")], "doc_id long, text string, part string")
    found = resampling.resample_documents(row, none).first()
    assert (found["n_features"], found["rank"]) == (3, None)


def test_checksums_of_byte_ranges():
    data = np.frombuffer(bytes(range(251)) * 20_000, dtype=np.uint8)
    starts, lengths = np.array([0, 5, 700, 9, 3, 8, 1, 2, 7]), np.array([1, 700, 3, 3, 256, 255, 4_000_001, 512, 512])
    want = [zlib.crc32(data[s : s + n].tobytes()) for s, n in zip(starts, lengths)]
    assert resampling.crc_ranges(data, starts, lengths).tolist() == want
