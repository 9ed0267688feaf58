"""Licence notices in texts, by a positional index of rare licence words.

Notices are known by template.  An index leads from each licence word to its templates and its
positions in them.  Of the words that a text shares with a template, the rarest (by how many texts
of the corpus hold them) are looked up; each template has its own, so several notices in one text do
not displace each other.  Words that stand in the text at the same distances as in the template vote
for it, and a mandatory phrase of the template must stand in the text as well.  Four short phrases are
reported wherever they stand.  All of it is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestkit.llm.shared import stored, table

# Phrases that name a licence by themselves.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Opening words of common notices: label, mandatory phrase, notice.
TEMPLATES = (
    ("gpl", "gnu general public license", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("apache", "apache license", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("mit", "permission is hereby granted", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("bsd", "redistribution and use in source and binary forms", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("mpl", "mozilla public license", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at"),
    ("cc-by", "creative commons attribution", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
)

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SEPARATOR = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MIN_LETTERS = 5  # shorter words are in every text
TOP_WORDS = 8
LEAST_SHARE = 0.5


def notice_words(notice: str) -> list[str]:
    return "".join(c if c.isalnum() else " " for c in notice.lower()).split()


def index_rows() -> list[tuple[str, str, int, int]]:
    """(word, label, position, words of that template in the index), long words only."""
    rows = []
    for label, _, notice in TEMPLATES:
        words = [(w, i) for i, w in enumerate(notice_words(notice)) if len(w) >= MIN_LETTERS]
        rows += [(w, label, i, len({w for w, _ in words})) for w, i in words]
    return rows


def _stands_at(words: Column, place: Column, phrase: str) -> Column:
    parts = phrase.split()
    return F.slice(words, place + 1, len(parts)) == F.array(*map(F.lit, parts))


def scan_words(docs: DataFrame, text: str, keep: tuple[str, ...]) -> DataFrame:
    """Per text: ``n_words``, ``places`` of the phrases, ``rare`` licence words with positions, and
    ``proved`` labels whose mandatory phrase stands in it."""
    phrases = [(p, label) for p, label in PHRASES.items()]
    mandatory = [(p, label) for label, p, _ in TEMPLATES]
    firsts = {p.split()[0] for p, _ in phrases + mandatory}
    wanted = sorted({row[0] for row in index_rows()} | firsts)

    def at_phrase(found: Column, words: Column, phrase: str) -> Column:
        return F.filter(found, lambda f: (f["word"] == phrase.split()[0]) & _stands_at(words, f["at"], phrase))

    def labelled(found: Column, label: str) -> Column:
        return F.transform(found, lambda f: F.struct(f["at"].alias("at"), F.lit(label).alias("label")))

    split = docs.select(
        F.struct(*keep).alias("kept"),
        F.split(F.translate(F.coalesce(F.col(text), F.lit("")), CAPITALS, SMALL), SEPARATOR).alias("raw"),
    )
    # a text that begins or ends with a separator splits into an empty first or last part
    words = split.select(
        "kept",
        F.slice("raw", F.when(F.col("raw")[0] == "", 2).otherwise(1), F.size("raw")).alias("words"),
    ).select(
        "kept", "words", (F.size("words") - F.when(F.try_element_at("words", F.lit(-1)) == "", 1).otherwise(0)).alias("n_words")
    )
    found = words.withColumn(
        "found",
        F.filter(
            F.transform("words", lambda w, i: F.when(w.isin(wanted), F.struct(w.alias("word"), i.alias("at")))),
            lambda f: f.isNotNull(),
        ),
    )
    places = F.concat(*[labelled(at_phrase(F.col("found"), F.col("words"), p), label) for p, label in phrases])
    proved = F.array_compact(
        F.array(*[F.when(F.size(at_phrase(F.col("found"), F.col("words"), p)) > 0, F.lit(label)) for p, label in mandatory])
    )
    return found.select(
        "kept",
        F.col("n_words").cast("long").alias("n_words"),
        places.alias("places"),
        F.filter("found", lambda f: F.length(f["word"]) >= MIN_LETTERS).alias("rare"),
        proved.alias("proved"),
    )


def find_licenses(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` columns, ``n_words``, ``places`` (where a phrase stands, with its label),
    ``templates`` (labels of recognised notices) and ``score`` (0 to 1: how much of the best
    template's rare words stand in place).

    One row comes back per row of ``docs``, repeated rows and null keys included; a null text counts
    as empty and scores 0.  Kept columns with one of these names are replaced.
    """
    new = ("n_words", "places", "templates", "score")
    keep = tuple(c for c in keep if c not in new)
    scanned = stored(
        scan_words(docs, text, keep).withColumn("row", F.monotonically_increasing_id()), "license-words"
    )
    spark = docs.sparkSession
    # both lookups hold at most the words of the templates
    postings = F.broadcast(spark.createDataFrame(index_rows(), "word string, label string, place int, label_words int"))
    texts_with = scanned.select("row", F.inline("rare")).select("row", "word").distinct().groupBy("word").agg(F.count(F.lit(1)).alias("texts"))
    rarest = F.slice(F.array_sort(F.collect_set(F.struct("texts", "word"))), 1, TOP_WORDS)
    placed = (
        scanned.where(F.size("proved") > 0).select("row", "proved", F.inline("rare")).join(postings, "word")
        .where(F.array_contains("proved", F.col("label")))
    )
    chosen = (
        placed.select("row", "label", "word").distinct().join(F.broadcast(texts_with), "word")
        .groupBy("row", "label").agg(rarest.alias("top")).select("row", "label", F.inline("top"))
    )
    votes = (
        placed.join(chosen.select("row", "label", "word"), ["row", "label", "word"])
        .groupBy("row", "label", "label_words", (F.col("at") - F.col("place")).alias("shift"))
        .agg(F.size(F.collect_set("word")).alias("votes"))
        .select("row", "label", F.least(F.lit(1.0), F.col("votes") / F.least("label_words", F.lit(TOP_WORDS))).alias("share"))
    )
    best = votes.groupBy("row").agg(
        F.array_sort(F.collect_set(F.when(F.col("share") >= LEAST_SHARE, F.col("label")))).alias("templates"),
        F.max("share").alias("score"),
    )
    return scanned.join(best, "row", "left").select(
        "kept.*",
        "n_words",
        "places",
        F.coalesce("templates", F.array().cast("array<string>")).alias("templates"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    found = find_licenses(table(spark, tables_dir, "documents"))
    labels = F.array_distinct(F.transform("places", lambda p: p["label"]))
    places = F.transform("places", lambda p: p["at"].cast("long"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"),
        F.concat_ws(",", F.array_sort(labels)).alias("base_labels"),
        F.concat_ws(",", F.array_sort(F.array_union(labels, F.col("templates")))).alias("labels"),
        "score",
    )
