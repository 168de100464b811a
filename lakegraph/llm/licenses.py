"""License notices in texts: fixed phrases, and text blocks that contain a known notice.

Blocks are joined exactly with license templates by token sets: a block matches
when it holds at least ``threshold`` of a template's distinct tokens. Every line is
a block. So is every stretch of words of a template's length, wherever its lines
break, because notices are mostly wrapped.
Tokens are ordered by their frequency in the whole corpus. A block that matches
must hold one of the template's rarest few tokens, so only blocks with such a
token enter the join; the block's length and the position of its first shared
token rule out most of the rest before tokens are compared.
"""

from __future__ import annotations

import functools
import math

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from lakegraph.llm.matches import once

# Short notices by which works name their license.
TEMPLATES = (
    ("agpl-3", "This work is licensed under the GNU Affero General Public License, version 3"),
    ("apache-2", "Licensed under the Apache License, Version 2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("bsd", "Released under the BSD License"),
    ("cc-by", "Licensed under CC BY 4.0"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution license"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial license"),
    ("cc-by-nc-nd", "Licensed under CC BY-NC-ND 4.0"),
    ("cc-by-nc-nd", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives license"),
    ("cc-by-nc-sa", "Licensed under CC BY-NC-SA 4.0"),
    ("cc-by-nc-sa", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike license"),
    ("cc-by-nd", "Licensed under CC BY-ND 4.0"),
    ("cc-by-nd", "This work is licensed under a Creative Commons Attribution-NoDerivatives license"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike license"),
    ("gpl-2", "This work is licensed under the GNU General Public License, version 2"),
    ("gpl-3", "This work is licensed under the GNU General Public License, version 3"),
    ("lgpl-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1"),
    ("lgpl-3", "This work is licensed under the GNU Lesser General Public License, version 3"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
)
PHRASES = (("mit", "under the mit license"), ("apache-2", "apache license version 2"), ("cc-by-nc", "cc by nc"))

BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"  # what ends a word once A-Z are lower case
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"  # the same before that
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """Lower-case words of a text; null and empty texts have none."""
    parts = F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), f"{BREAK}+")
    return F.filter(parts, lambda w: w != "")


def phrase_pattern() -> str:
    """Any of the phrases as whole words, whatever stands between its words."""
    phrases = "|".join(f"{GAP}+".join(p.split()) for _, p in PHRASES)
    return f"(?i)(?<=^|{GAP})(?:{phrases})(?={GAP}|$)"


def telling_tokens(tokens: dict[int, frozenset[str]], labels: dict[int, str], needed: dict[int, int], one: int) -> tuple[list[str], list[list[str]]]:
    """What tells a template's license from those with almost the same notice.

    First the tokens a block must hold: those that are missing from another
    license's notice which would match otherwise. Then sets of tokens of which it
    must not hold all: what a longer notice has more than this one.
    """
    must, barred = set(), []
    for other, theirs in tokens.items():
        if labels[other] != labels[one] and len(tokens[one] & theirs) >= needed[one]:
            must |= tokens[one] - theirs
            if tokens[one] < theirs:
                barred.append(sorted(theirs - tokens[one]))
    return sorted(must), sorted(barred)


def ordered_templates(documents: DataFrame, templates: DataFrame, threshold: float) -> DataFrame:
    """Each template with its length in words, its distinct tokens, rarest in the corpus first, the overlap it asks for, and what tells it apart."""
    spark = documents.sparkSession
    listed = sorted({t for r in templates.select(words(F.col("text")).alias("w")).toLocalIterator() for t in r["w"]})
    seen = F.array_intersect(words(F.col("text")), F.array(*map(F.lit, listed)))
    counts = {r["token"]: r["count"] for r in documents.select(F.explode(seen).alias("token")).groupBy("token").count().toLocalIterator()}
    found = [r for r in templates.select("label", words(F.col("text")).alias("w")).toLocalIterator() if r["w"]]
    sets = {i: frozenset(r["w"]) for i, r in enumerate(found)}
    labels = {i: r["label"] for i, r in enumerate(found)}
    needed = {i: math.ceil(threshold * len(t) - 1e-9) for i, t in sets.items()}
    rows = []
    for i, r in enumerate(found):
        must, barred = telling_tokens(sets, labels, needed, i)
        tokens = sorted(sets[i], key=lambda t: (counts.get(t, 0), t))
        rows.append(Row(label=r["label"], length=len(r["w"]), tokens=tokens, needed=needed[i], must=must, barred=barred))
    return spark.createDataFrame(rows, "label string, length int, tokens array<string>, needed int, must array<string>, barred array<array<string>>")


def match_templates(documents: DataFrame, templates: DataFrame, threshold: float) -> DataFrame:
    """Labels and best containment of every text with a matching block: (doc_id, text_key, found, containment)."""
    known = ordered_templates(documents, templates, threshold)
    prefix = F.slice("tokens", 1, F.size("tokens") - F.col("needed") + 1)
    index = known.select("label", "length", "tokens", "needed", "must", "barred", F.posexplode(prefix).alias("position", "token"))
    rare = sorted({r["token"] for r in index.select("token").toLocalIterator()})
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    # One search for the rare tokens as whole words; only texts and lines with one are cut into words.
    has_rare = lambda c: F.translate(c, UPPER, LOWER).rlike(f"(?:^|{BREAK})(?:{'|'.join(rare)})(?:{BREAK}|$)")
    texts = texts.filter(has_rare("text")) if rare else texts.limit(0)
    lines = texts.select("doc_id", "text_key", F.explode(F.split("text", "[\r\n]+")).alias("line")).filter(has_rare("line"))
    blocks = lines.select("doc_id", "text_key", F.array_distinct(words(F.col("line"))).alias("block"))
    keyed = blocks.withColumn("token", F.explode(F.array_intersect("block", F.array(*map(F.lit, rare)))))
    keyed = keyed.join(F.broadcast(index), "token")
    # The words around a rare token, as many on each side as the template has. Only these
    # leave a text, which may be long and hold many such tokens.
    most = known.agg(F.max("length")).first()[0] or 0

    def around_rare(found: Column) -> Column:
        window = lambda i: F.slice(found, F.greatest(i - most, F.lit(0)) + 1, F.lit(2 * most + 1))
        spot = lambda t, i: F.when(t.isin(rare), F.struct(F.least(i, F.lit(most)).alias("at"), t.alias("token"), window(i).alias("words")))
        return F.filter(F.transform(found, spot), lambda s: s.isNotNull())

    wrapped = texts.filter(F.col("text").rlike("[\r\n]")).select("doc_id", "text_key", F.explode(once(words(F.col("text")), around_rare)).alias("spot"))
    wrapped = wrapped.select("doc_id", "text_key", "spot.*").join(F.broadcast(index), "token")
    first = F.greatest(F.lit(1), F.col("at") + 1 - F.col("length"))
    around = F.array_distinct(F.slice("words", first, F.col("at") + 2 + F.col("length") - first))
    keyed = keyed.unionByName(wrapped.withColumn("block", around).drop("words", "at"))
    near = keyed.filter((F.size("block") >= F.col("needed")) & (F.size("tokens") - F.col("position") >= F.col("needed")))
    shared = F.size(F.array_intersect("block", "tokens"))
    holds = lambda tokens: F.size(F.array_except(tokens, "block")) == 0
    matched = near.withColumn("shared", shared).filter(F.col("shared") >= F.col("needed"))
    matched = matched.filter(holds(F.col("must")) & ~F.exists("barred", holds))
    return matched.groupBy("doc_id", "text_key").agg(
        F.collect_set("label").alias("found"), F.max(F.col("shared") / F.size("tokens")).alias("containment")
    )


def find_licenses(documents: DataFrame, templates: DataFrame | None = None, threshold: float = 0.8) -> DataFrame:
    """License labels of every document's whole text.

    Returns (doc_id, n_words, n_base, first_word, last_word, base_labels, labels,
    score). ``n_base`` counts the places where a phrase stands, ``first_word`` and
    ``last_word`` are the smallest and largest word at which one begins, and
    ``base_labels`` their labels; ``labels`` adds those of templates that a block
    contains. The score is 1 with a phrase, else the best containment found, else
    0. Null or empty texts have no words. Where two licenses have almost the same
    notice, a block must also hold the words that tell them apart. ``templates`` has
    (label, text), one short notice a row, and is held by every task: at most 1,000.
    """
    spark = documents.sparkSession
    if templates is None:
        templates = spark.createDataFrame(list(TEMPLATES), "label string, text string")
    elif templates.limit(1001).count() > 1000:
        raise ValueError("at most 1,000 license templates")
    text = F.col("text")

    def places(found: Column) -> Column:
        """Where phrases begin among the words, in one pass over them."""
        next_is = lambda i, words: functools.reduce(Column.__and__, [F.get(found, i + k) == w for k, w in enumerate(words)])
        begun = F.transform(found, lambda _, i: F.coalesce(*[F.when(next_is(i, p.split()), F.struct(i.cast("long").alias("word"), F.lit(label).alias("label"))) for label, p in PHRASES]))
        return F.filter(begun, lambda p: p.isNotNull())

    none = F.expr("cast(array() as array<struct<word:long,label:string>>)")
    base = documents.select(
        "doc_id",
        F.xxhash64("text").alias("text_key"),
        F.size(words(text)).cast("long").alias("n_words"),
        F.when(text.rlike(phrase_pattern()), once(words(text), places)).otherwise(none).alias("places"),
    )
    found = match_templates(documents.select("doc_id", "text"), templates, threshold)
    both = base.alias("b").join(found.alias("f"), F.col("b.doc_id").eqNullSafe(F.col("f.doc_id")) & (F.col("b.text_key") == F.col("f.text_key")), "left")
    own = F.array_sort(F.array_distinct("places.label"))
    everything = F.array_sort(F.array_union(own, F.coalesce("found", F.expr("cast(array() as array<string>)"))))
    return both.select(
        "b.doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.word").alias("first_word"),
        F.array_max("places.word").alias("last_word"),
        F.array_join(own, ",").alias("base_labels"),
        F.array_join(everything, ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"),
    )
