"""License notices in documents, found by an exact set-similarity join.

A notice and a document are sets of words.  The notices' words are ordered by the
number of documents that have them, rarest first.  A document can hold the wanted
share of a notice only if it has one of the notice's first few words (prefix),
enough words (length), and its first shared word comes early enough in the
notice (position).  What passes is compared exactly, in overlapping stretches of
twice the notice's length, wherever lines break.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.common import read_table

#: Wordings that name a license in running text, and the label they give.
LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Usual notices, file headers and telling paragraphs of license texts, and their labels.
LICENSE_NOTICES = {
    "released under the mit license": "mit",
    "licensed under the apache license version 2 0": "apache-2",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by",
    "this work is licensed under the gnu general public license version 3": "gpl-3",
    "this program is distributed under the gnu lesser general public license version 3": "lgpl-3",
    "this source code is subject to the terms of the mozilla public license version 2 0": "mpl-2",
    "use of this source code is governed by a bsd style license": "bsd",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files the software to deal in the software without restriction including without limitation the "
    "rights to use copy modify merge publish distribute sublicense and or sell copies of the software": "mit",
    "you may not use this file except in compliance with the license you may obtain a copy of the license at http www "
    "apache org licenses license 2 0": "apache-2",
    "apache license version 2 0 january 2004 http www apache org licenses terms and conditions for use reproduction and "
    "distribution": "apache-2",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met": "bsd",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
    "license as published by the free software foundation either version 2 of the license or at your option any later "
    "version": "gpl-2",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
    "license as published by the free software foundation either version 3 of the license or at your option any later "
    "version": "gpl-3",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu lesser general public "
    "license as published by the free software foundation either version 2 1 of the license or at your option any later "
    "version": "lgpl-2.1",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu lesser general public "
    "license as published by the free software foundation either version 3 of the license or at your option any later "
    "version": "lgpl-3",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu affero general public "
    "license as published by the free software foundation either version 3 of the license or at your option any later "
    "version": "agpl-3",
    "gnu general public license version 2 june 1991 copyright c free software foundation inc": "gpl-2",
    "gnu general public license version 3 29 june 2007 copyright c free software foundation inc": "gpl-3",
    "this source code form is subject to the terms of the mozilla public license v 2 0 if a copy of the mpl was not "
    "distributed with this file you can obtain one at http mozilla org mpl 2 0": "mpl-2",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted "
    "provided that the above copyright notice and this permission notice appear in all copies": "isc",
    "this is free and unencumbered software released into the public domain": "unlicense",
}

#: Wordings that tell a license from others whose notices differ in a word or two.
TELLING = {
    "gpl-2": ["gnu general public license", "version 2"],
    "gpl-3": ["gnu general public license", "version 3"],
    "lgpl-2.1": ["gnu lesser general public license", "version 2 1"],
    "lgpl-3": ["gnu lesser general public license", "version 3"],
    "agpl-3": ["gnu affero general public license", "version 3"],
}

#: Share of a notice's words that a stretch must hold.
CONTAINMENT = 0.9

_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"


def words(text: Column) -> Column:
    """The words of a text with A-Z in lower case; none for a null text."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.filter(F.split(lower, f"{_GAP}+"), lambda w: w != "")


def held_notices(
    docs: DataFrame, notices: Mapping[str, str] = LICENSE_NOTICES, containment: float = CONTAINMENT
) -> DataFrame:
    """``(doc_id, label, containment)`` for every notice of which a stretch of the
    document holds at least the ``containment`` share of distinct words, and the
    wordings that tell its license from others.

    Null and empty texts hold none; repeated rows give repeated results.
    """
    sets = {notice: set(re.findall("[a-z0-9]+", notice)) for notice in notices}
    known = sorted(set().union(*sets.values()))
    shared = F.array_intersect(words(F.col("text")), F.array(*map(F.lit, known)))
    # one row for each word of the notices
    counts = docs.select(F.explode(shared).alias("word")).groupBy("word").count().collect()
    frequency = {r["word"]: r["count"] for r in counts}
    rows = []
    for notice, members in sets.items():
        length, telling = len(notice.split()), [f" {x} " for x in TELLING.get(notices[notice], [])]
        ordered = sorted(members, key=lambda w: (frequency.get(w, 0), w))
        need = math.ceil(containment * len(ordered) - 1e-9)
        rows += [
            (word, place, ordered, need, length, telling, notices[notice])
            for place, word in enumerate(ordered[: len(ordered) - need + 1])
        ]
    table = docs.sparkSession.createDataFrame(
        rows, "word string, place int, notice array<string>, need int, length int, telling array<string>, label string"
    )
    first_words = sorted({row[0] for row in rows})
    holds_one = F.col("text").rlike(f"(?i)(?<!{_WORD})(?:{'|'.join(first_words)})(?!{_WORD})")
    texts = (
        docs.where(holds_one)
        .select("doc_id", words(F.col("text")).alias("all"))
        .withColumn("words", F.array_intersect("all", F.array(*map(F.lit, known))))
        .withColumn("word", F.explode(F.array_intersect("words", F.array(*map(F.lit, first_words)))))
    )
    # the notices are a fixed list of this module's size
    met = texts.join(F.broadcast(table), "word").where(
        (F.size("words") >= F.col("need"))
        & (F.size("notice") - F.col("place") >= F.col("need"))
        & (F.size(F.array_intersect("words", F.slice("notice", F.lit(1), F.col("place")))) == 0)
        & (F.size(F.array_intersect("words", "notice")) >= F.col("need"))
    )
    # any stretch of one and a half times the notice's length lies in one of these
    held = F.expr("""
        array_max(transform(
            transform(sequence(1, size(all), cast(ceil(length / 2) as int)), i -> slice(all, i, 2 * length)),
            part -> if(
                size(array_intersect(part, notice)) >= need
                    and forall(telling, x -> contains(concat(' ', array_join(part, ' '), ' '), x)),
                size(array_intersect(part, notice)), 0)))
    """)
    found = met.select("doc_id", "label", "need", "notice", held.alias("held")).where("held >= need")
    return found.select("doc_id", "label", (F.col("held") / F.size("notice")).alias("containment"))


def phrase_places(docs: DataFrame, phrases: Mapping[str, str] = LICENSE_PHRASES) -> DataFrame:
    """``(doc_id, n_words, n_base, first_word, last_word, base)`` per document:
    its words, the places where a phrase's words stand consecutively, the first
    and last such place counted in words, and the phrases' labels."""
    text = F.coalesce("text", F.lit(""))
    places = [
        F.regexp_count(text, F.lit(f"(?i)(?<!{_WORD})" + f"{_GAP}+".join(phrase.split()) + f"(?!{_WORD})"))
        for phrase in phrases
    ]
    counted = docs.select(
        "doc_id",
        F.regexp_count(text, F.lit(f"{_WORD}+")).cast("long").alias("n_words"),
        F.array(*places).alias("places"),
        "text",
    ).withColumn("n_base", F.expr("aggregate(places, 0L, (a, x) -> a + x)"))
    spaced = F.when(F.col("n_base") > 0, F.concat(F.lit(" "), F.array_join(words(F.col("text")), " "), F.lit(" ")))
    spaces = lambda part: F.length(part) - F.length(F.replace(part, F.lit(" "), F.lit("")))
    first, last = [], []
    for i, phrase in enumerate(phrases):
        there = F.col("places")[i] > 0
        first.append(F.when(there, spaces(F.substring_index("spaced", f" {phrase} ", 1))))
        after = spaces(F.substring_index("spaced", f" {phrase} ", -1))
        last.append(F.when(there, F.col("n_words") - after - len(phrase.split())))
    labels = F.array(*(F.when(F.col("places")[i] > 0, label) for i, label in enumerate(phrases.values())))
    return counted.withColumn("spaced", spaced).select(
        "doc_id",
        "n_words",
        "n_base",
        F.array_min(F.array(*first)).cast("long").alias("first_word"),
        F.array_max(F.array(*last)).cast("long").alias("last_word"),
        F.array_compact(labels).alias("base"),
    )


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Per document: license phrases and where they stand, and all labels that
    phrases or notices give.  ``score`` is the largest share of a notice that a
    stretch holds, 1 where a phrase stands.  Documents are told apart by doc_id,
    so rows that repeat one share their labels."""
    found = (
        held_notices(docs)
        .groupBy("doc_id")
        .agg(F.collect_set("label").alias("more"), F.max("containment").alias("containment"))
    )
    return (
        phrase_places(docs)
        .join(found, "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            "n_base",
            "first_word",
            "last_word",
            F.array_join(F.array_sort(F.array_distinct("base")), ",").alias("base_labels"),
            F.array_join(F.array_sort(F.array_union("base", F.coalesce("more", F.array().cast("array<string>")))), ",").alias("labels"),
            F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"),
        )
    )


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licenses that the documents name."""
    return scan_licenses(read_table(spark, root, "documents", "doc_id", "text"))
