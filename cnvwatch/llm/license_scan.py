"""License notices in texts: exact phrases, and text blocks that hold most of a notice's words.

The second part is a set-similarity join between text blocks and notice
templates. Blocks are sentences, which may run over several lines, but not over
a blank one. Words are put in order of their frequency in the
corpus, rarest first. A block that holds the required share of a template
shares one of the template's first, rarest words, so only blocks with such a
word are looked at (prefix filter). They need enough words (length filter), and
enough of them after the first shared word in either order (positional filter).
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What separates words, after A-Z became small letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Blank lines, also those of a comment, and ends of sentences.
BLOCK_ENDS = r"\n[^\S\n]*+[#*/;%-]*+[^\S\n]*+(?=\n)|(?<=[.!?;])\s+"
PHRASES = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}
#: Notices as licensors write them.
NOTICES = (
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("apache-2", "licensed under the apache license version 2 0"),
    ("gpl", "licensed under the gnu general public license version 3"),
    ("gpl", "free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("mpl-2", "subject to the terms of the mozilla public license v 2 0"),
    ("cc-by", "licensed under a creative commons attribution license"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("all-rights-reserved", "all rights reserved"),
)
CONTAINED = 0.8


def _words(text: str | Column) -> Column:
    return F.array_remove(F.split(F.lower(text), SEPARATORS), "")


def _strings(values: list[str]) -> Column:
    return F.array(*map(F.lit, values)).cast("array<string>")


def notice_blocks(texts: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES, contained: float = CONTAINED) -> DataFrame:
    """(`key`, `label`, `share`) for every block of a table (`key`, `text`, `words`) with that share of a notice's words.

    The driver receives the frequencies of the notices' own words.
    """
    own = sorted({w for _, notice in notices for w in notice.split()})
    used = texts.select(F.explode(F.array_intersect("words", _strings(own))).alias("word"))
    frequency = {r["word"]: r["count"] for r in used.groupBy("word").count().collect()}
    order = sorted(own, key=lambda w: (frequency.get(w, 0), w))

    index = []
    for label, notice in notices:
        template = sorted(set(notice.split()), key=order.index)
        least = math.ceil(contained * len(template) - 1e-9)
        for at, word in enumerate(template[: len(template) - least + 1]):
            index.append((word, at, label, template, least))
    schema = "word string, at int, label string, template array<string>, least int"
    index_table = texts.sparkSession.createDataFrame(index, schema)
    first_words = _strings(sorted({row[0] for row in index}))

    blocks = texts.where(F.arrays_overlap("words", first_words)).select("key", F.explode(F.split("text", BLOCK_ENDS)).alias("block"))
    # The block's words that any template has, in the order of frequency.
    blocks = blocks.select("key", F.array_intersect(_strings(order), _words("block")).alias("ordered"))
    blocks = blocks.select("key", "ordered", F.explode(F.array_intersect("ordered", first_words)).alias("word"))
    met = blocks.join(index_table, "word").where("size(ordered) >= least")
    after = F.size("ordered") - F.array_position("ordered", F.col("word")) + 1
    met = met.where(F.least(after, F.size("template") - F.col("at")) >= F.col("least"))
    shared = F.array_intersect("template", "ordered")
    # Each template is judged where its first shared word leads to it.
    met = met.where(F.get(shared, F.lit(0)) == F.col("word")).where(F.size(shared) >= F.col("least"))
    return met.select("key", "label", (F.size(shared) / F.size("template")).alias("share"))


def _places(label: str, phrase: list[str]) -> Column:
    """Where the words of a phrase stand one after another in `__words`, as (start, label)."""

    def stands(i: Column) -> Column:
        return reduce(Column.__and__, [F.get("__words", i + n) == word for n, word in enumerate(phrase)])

    starts = F.filter(F.sequence(F.lit(0), F.size("__words") - 1), stands)
    found = F.transform(starts, lambda i: F.struct(i.cast("bigint").alias("start"), F.lit(label).alias("label")))
    # Only texts with all of the phrase's words are searched place by place.
    likely = F.size(F.array_intersect(_strings(phrase), "__words")) == len(set(phrase))
    return F.when(likely, found).otherwise(F.array().cast("array<struct<start:bigint,label:string>>"))


def find_licenses(
    docs: DataFrame,
    text: str = "text",
    keep: tuple[str, ...] = ("doc_id",),
    phrases: dict[str, str] = PHRASES,
    notices: tuple[tuple[str, str], ...] = NOTICES,
    contained: float = CONTAINED,
) -> DataFrame:
    """The `keep` columns of every document with the license phrases and notices in its whole text.

    `n_words` counts its words, `places` lists the phrases found as (label,
    start in words) in order, `notices` are the labels of notices of which a block
    holds the share `contained` of the words, and `share` is the largest such
    share. Null and empty texts have none. Repeated rows are repeated; other
    columns are left out.
    """
    rows = docs.select(*[F.col(f"`{c}`") for c in keep], F.col(f"`{text}`").alias("__text")).withColumn("__key", F.xxhash64("__text"))
    rows = rows.withColumn("__words", F.coalesce(_words("__text"), _strings([])))
    places = [_places(label, phrase.split()) for label, phrase in phrases.items()]
    scanned = rows.select(
        *[F.col(f"`{c}`") for c in keep],
        "__key",
        F.size("__words").cast("bigint").alias("n_words"),
        F.array_sort(F.concat(*places)).alias("places"),
    )
    texts = rows.where("size(__words) > 0").select(F.col("__key").alias("key"), F.col("__text").alias("text"), F.col("__words").alias("words"))
    blocks = notice_blocks(texts, notices, contained)
    labels = blocks.groupBy(F.col("key").alias("__key")).agg(F.array_sort(F.collect_set("label")).alias("notices"), F.max("share").alias("share"))
    joined = scanned.join(labels, "__key", "left").drop("__key")
    return joined.withColumns({"notices": F.coalesce("notices", _strings([])), "share": F.coalesce("share", F.lit(0.0))})
