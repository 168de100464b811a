"""Secrets in texts: known credential formats, and strings that look random.

Strings outside the known formats are judged by a battery of randomness tests
for the encoding that their characters suggest: evenness over the alphabet,
runs above and below its middle, and correlation of neighbours. A string that
fails is structured text. How much may fail is decided by the share of structured
strings among those reported, within each length class, since longer strings give
the tests more power. All work is SQL expressions over whole texts.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegraph.llm.matches import SPANS, match_spans, once

ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX_STRING = r"[0-9a-f]{24,}"
KINDS = ("assign", "access", "hex", "random")

# Strings that an encoder may have written: long runs with letters and digits, not beside a known secret.
HIDDEN = "\x01"
ENCODED = rf"(?<![A-Za-z0-9+/_{HIDDEN}-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{{20,}}+(?!{HIDDEN})"

COMMON, RARE, DIGITS = "etaoinshrdlu", "bcfgjkmpqvwxyz", "0123456789"  # letters of ordinary words, and the others

# Alphabets by encoding, narrowest first, and the parts whose shares tell words from random draws.
ALPHABETS = (
    ("0123456789abcdef", r"^[0-9a-f]+$", ("0123", "4567", "89ab", "cdef")),
    ("0123456789ABCDEF", r"^[0-9A-F]+$", ("0123", "4567", "89AB", "CDEF")),
    ("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", r"^[A-Z2-7]+$", (COMMON.upper(), RARE.upper(), "234567")),
    ("0123456789abcdefghijklmnopqrstuvwxyz", r"^[0-9a-z]+$", (COMMON, RARE, DIGITS)),
    ("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ", r"^[0-9A-Z]+$", (COMMON.upper(), RARE.upper(), DIGITS)),
)
BASE64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
BASE64_PARTS = (COMMON, RARE, (COMMON + RARE).upper(), DIGITS + "+/")

LEVELS = 64  # p-values are compared in steps of a quarter power of two


def two_sided(z: Column) -> Column:
    """Two-sided normal tail, by the logistic approximation (error below 0.0002)."""
    a = F.abs(z)
    return 2 / (1 + F.exp(1.5976 * a + 0.070565992 * a * a * a))


def evenness(value: Column, parts: tuple[str, ...], size: int) -> Column:
    """Chi-squared test of how a string divides over parts of its alphabet, as a normal value."""
    n, squares, free = F.char_length(value), F.lit(0.0), len(parts) - 1
    for part in parts:
        expected = n * len(part) / size
        found = n - F.char_length(F.translate(value, part, ""))
        squares = squares + (found - expected) * (found - expected) / expected
    return (F.cbrt(squares / free) - (1 - 2 / (9 * free))) / (2 / (9 * free)) ** 0.5


def randomness(value: Column) -> Column:
    """p-value of a string as uniform draws from its alphabet: three tests, Bonferroni-combined."""
    alphabet, even = F.lit(BASE64), evenness(F.translate(value, "-_", "+/"), BASE64_PARTS, len(BASE64))
    for letters, pattern, parts in reversed(ALPHABETS):
        alphabet = F.when(value.rlike(pattern), F.lit(letters)).otherwise(alphabet)
        even = F.when(value.rlike(pattern), evenness(value, parts, len(letters))).otherwise(even)

    def battery(x: Column) -> Column:
        """x: ranks in the alphabet, scaled to the middles of equal steps between 0 and 1."""
        n = F.size(x).cast("double")
        pairs = F.zip_with(F.slice(x, 1, F.size(x) - 1), F.slice(x, 2, F.size(x) - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
        high = F.size(F.filter(x, lambda v: v >= 0.5)).cast("double")
        mean = 2 * high * (n - high) / n
        spread = F.sqrt(F.greatest(mean * (mean - 1) / (n - 1), F.lit(1e-9)))
        changes = F.size(F.filter(pairs, lambda p: (p["a"] >= 0.5) != (p["b"] >= 0.5)))
        runs = F.when((high == 0) | (high == n), F.lit(9.0)).otherwise((changes - mean) / spread)
        serial = 12 * F.aggregate(pairs, F.lit(0.0), lambda s, p: s + (p["a"] - 0.5) * (p["b"] - 0.5)) / F.sqrt(n - 1)
        uneven = two_sided(F.greatest(even, F.lit(0.0))) / 2
        return F.least(F.lit(1.0), 3 * F.least(uneven, two_sided(runs), two_sided(serial)))

    def ranks(letters: Column) -> Column:
        plain = F.translate(value, "-_", "+/")
        spot = lambda c: (F.greatest(F.position(c, letters), F.lit(1)) - 0.5) / F.char_length(letters)
        return F.transform(F.split(plain, "(?<=.)(?=.)"), spot)

    return once(once(alphabet, ranks), battery)


def length_class(value: Column) -> Column:
    """Lengths in steps of half a power of two."""
    return F.floor(2 * F.log2(F.char_length(value))).cast("int")


def level(p: Column) -> Column:
    return F.least(F.lit(LEVELS - 1), F.floor(-4 * F.log2(F.greatest(p, F.lit(1e-9))))).cast("int")


def structure_limits(documents: DataFrame, rate: float) -> dict[int, int]:
    """For each length class, the level of p up to which strings are reported as random.

    Random strings spread evenly over all p-values, structured ones gather at small
    values. The strings with large p-values therefore tell how many random ones there
    are, and those beyond that number are structured. The limit is the smallest p
    from which at most ``rate`` of the strings are structured; long strings, for which
    the tests have more power, get a lower one. Only counts by class and level reach
    the driver, at most a few thousand.
    """
    texts = documents.select("text").filter(F.col("text").rlike(ENCODED))
    found = texts.select(F.explode(encoded_strings(F.col("text"))).alias("s")).select(F.col("s.value").alias("value"))
    counts = found.groupBy(length_class(F.col("value")).alias("size"), level(randomness(F.col("value"))).alias("level")).count()
    by_class: dict[int, dict[int, int]] = {}
    for r in counts.toLocalIterator():
        by_class.setdefault(r["size"], {})[r["level"]] = r["count"]
    limits = {}
    for size, levels in by_class.items():
        above = [sum(n for step, n in levels.items() if step < limit) for limit in range(LEVELS + 1)]
        random = max(above[limit] / (1 - 2 ** (-limit / 4)) for limit in (4, 8))
        fits = lambda limit: above[limit] - random * (1 - 2 ** (-limit / 4)) <= rate * above[limit]
        limits[size] = max((limit for limit in range(4, LEVELS + 1) if above[limit] and fits(limit)), default=0)
    return limits


def with_known_hidden(text: Column) -> Column:
    """The text with a mark in place of each character of the known formats, so that no other string is found there."""

    def hide(text: Column, pattern: str, counts: Callable[[Column], Column]) -> Column:
        mark = lambda v: F.when(counts(v), F.repeat(F.lit(HIDDEN), F.char_length(v))).otherwise(v)
        hidden = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), mark)
        pieces = F.zip_with(F.split(text, pattern, -1), hidden, lambda gap, v: F.concat(gap, F.coalesce(v, F.lit(""))))
        return F.when(text.rlike(pattern), F.array_join(pieces, "")).otherwise(text)

    long_value = lambda v: F.char_length(F.regexp_extract(v, ASSIGNMENT, 2)) >= 6
    every = lambda v: F.lit(True)
    text = once(hide(text, ASSIGNMENT, long_value), lambda t: hide(t, ACCESS_KEY, every))
    return once(text, lambda t: hide(t, HEX_STRING, every))


def encoded_strings(text: Column) -> Column:
    """Spans of strings outside the known formats that an encoder may have written."""
    # Hiding only takes strings away, so most texts need no more than one look.
    found = once(with_known_hidden(text), lambda t: match_spans(t, ENCODED))
    return F.when(text.rlike(ENCODED), found).otherwise(F.expr(f"cast(array() as {SPANS})"))


def find_secrets(documents: DataFrame, rate: float = 0.05) -> DataFrame:
    """Add ``secrets``: array of (start, end, value, kind) by start, then kind, to every document.

    Kinds are ``assign`` (a password, token or key with a value of at least 6
    characters), ``access`` (access key ids), ``hex`` (24 hex digits or more) and
    ``random`` (other encoded strings that pass the randomness tests, outside the
    spans of the first three). Null or empty texts hold none. A column named
    ``secrets`` is replaced; all others stay as they are.
    """
    limits = structure_limits(documents, rate)
    text = F.col("text")

    def of_kind(spans: Column, kind: str) -> Column:
        order = F.lit(KINDS.index(kind)).alias("rank")
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), order, s["end"].alias("end"), s["value"].alias("value"), F.lit(kind).alias("kind")))

    assigned = F.filter(match_spans(text, ASSIGNMENT), lambda s: F.char_length(F.regexp_extract(s["value"], ASSIGNMENT, 2)) >= 6)
    base = F.concat(of_kind(assigned, "assign"), of_kind(match_spans(text, ACCESS_KEY), "access"), of_kind(match_spans(text, HEX_STRING), "hex"))
    table = F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in limits.items())) if limits else F.expr("map(0, 0)")
    random = lambda s: level(randomness(s["value"])) < F.coalesce(F.element_at(table, length_class(s["value"])), F.lit(LEVELS))

    others = F.filter(encoded_strings(text), random)
    return documents.withColumn("secrets", F.array_sort(F.concat(base, of_kind(others, "random"))))


def joined_spans(spans: Column) -> Column:
    """kind:start:end of every span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(documents: DataFrame, rate: float = 0.05, mark: str = "[SECRET]") -> DataFrame:
    """Documents with every secret's characters replaced by ``mark``; the rest of the text and other columns stay."""

    def cut(spans: Column) -> Column:
        step = lambda s, x: F.when(
            x["end"] > s["at"],
            F.struct(
                x["end"].alias("at"),
                F.concat(s["text"], F.substring(F.col("text"), s["at"] + 1, F.greatest(x["start"] - s["at"], F.lit(0))), F.lit(mark)).alias("text"),
            ),
        ).otherwise(s)
        rest = lambda s: F.concat(s["text"], F.substring(F.col("text"), s["at"] + 1, F.char_length("text")))
        return F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), step, rest)

    columns = documents.columns
    own = documents.select(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(columns)])  # a column may be named secrets
    text = columns.index("text")
    found = find_secrets(own.withColumnRenamed(f"c{text}", "text"), rate)
    clean = F.when(F.size("secrets") > 0, cut(F.col("secrets"))).otherwise(F.col("text"))
    return found.select(*[(clean if i == text else F.col(f"c{i}")).alias(c) for i, c in enumerate(columns)])


def secret_digest(documents: DataFrame) -> DataFrame:
    """Counts and positions of secrets: (doc_id, n_assign, n_access, n_hex, base_sha256, spans)."""
    known = F.filter("secrets", lambda s: s["kind"] != "random")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return find_secrets(documents).select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(joined_spans(known), 256).alias("base_sha256"),
        joined_spans(F.col("secrets")).alias("spans"),
    )
