"""Licence notices in documents, by a positional index of rare words.

One pass over the texts notes where each document uses a word of any licence
template. How rare these words are in the whole corpus tells which of them are
worth looking up: a document without any template's rarest word is done. For
the others, the places of words are intersected with their places in the
templates: words that agree on where a template would begin form a match, and
it counts if the template's key phrase stands there word for word. How much of
the rest agrees only decides the score.
"""

from __future__ import annotations

import math
import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.line_dedup import CAPITALS
from cohortkit.llm.tables import saved

#: Runs of ASCII letters, digits and non-ASCII characters.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Words of each template that are indexed, the rarest first, besides those of its key phrase.
INDEXED = 6


class Template(NamedTuple):
    """A notice, and the phrase in it that must occur word for word."""

    label: str
    text: str
    key: str


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission
notice shall be included in all copies or substantial portions of the Software."""

BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""

ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held
liable for any damages arising from the use of this software. Permission is granted to anyone to use this software for any
purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following
restrictions: The origin of this software must not be misrepresented; you must not claim that you wrote the original
software."""

APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""

GPL = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later
version."""

#: Texts and usual notices of public licences. A long text has key phrases in several of its clauses, so that it is still
#: found if some words were changed.
NOTICES = (
    Template("apache-2.0", APACHE, "apache license version 2 0"),
    Template("apache-2.0", APACHE, "www apache org licenses license 2 0"),
    Template("mit", "released under the mit license", "mit license"),
    Template("mit", MIT, "permission is hereby granted free of charge"),
    Template("mit", MIT, "deal in the software without restriction"),
    Template("mit", MIT, "all copies or substantial portions of the software"),
    Template("isc", ISC, "software for any purpose with or without fee is hereby granted"),
    Template("isc", ISC, "this permission notice appear in all copies"),
    Template("zlib", ZLIB, "including commercial applications and to alter it and redistribute it freely"),
    Template("zlib", ZLIB, "the origin of this software must not be misrepresented"),
    Template("gpl-3.0", "licensed under the gnu general public license version 3", "general public license version 3"),
    Template("gpl-3.0", GPL, "free software foundation either version 3 of the license"),
    Template("gpl-2.0", "licensed under the gnu general public license version 2", "general public license version 2"),
    Template("gpl-2.0", GPL.replace("3", "2"), "free software foundation either version 2 of the license"),
    Template("lgpl", "gnu lesser general public license", "lesser general public license"),
    Template("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Template("bsd", BSD, "source and binary forms"),
    Template("bsd", BSD, "redistributions of source code must retain the above copyright notice"),
    Template("bsd", BSD, "redistributions in binary form must reproduce the above copyright notice"),
    Template("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    Template("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Template("unlicense", "free and unencumbered software released into the public domain", "unencumbered software"),
)


def plain(text: str) -> str:
    """The words of a phrase in lower case, with single spaces."""
    return " ".join(re.findall(WORD, text.lower()))


def template_words(templates: list[Template], rarity: dict[str, float]) -> list[tuple[str, int, int, float, bool]]:
    """The index: word, number of its template, place there, share of the template's weight, and if it is in the key."""
    out = []
    for number, template in enumerate(templates):
        text, key = template.text.split(), template.key.split()
        begin = next(i for i in range(len(text)) if text[i : i + len(key)] == key)
        rare = sorted(range(len(text)), key=lambda i: (-rarity[text[i]], i))[:INDEXED]
        total = sum(rarity[text[i]] for i in rare)
        for i, word in enumerate(text):
            inside = begin <= i < begin + len(key)
            if inside or i in rare:
                out.append((word, number, i, rarity[word] / total if i in rare else 0.0, inside))
    return out


def licence_words(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """``row`` (a number for the input row), ``doc_id``, ``n_words`` and ``found``: each place of a vocabulary word."""

    def note(word: Column, place: Column) -> Column:
        # lower() is quick but maps a few foreign letters to ASCII, so what it lets through is looked at again.
        lower = F.translate(word, CAPITALS, CAPITALS.lower())
        hit = F.lower(word).isin(vocabulary) & lower.isin(vocabulary)
        return F.when(hit, F.struct(lower.alias("word"), place.alias("place")))

    words = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(WORD), F.lit(0))
    return docs.select("doc_id", words.alias("words")).select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.array_compact(F.transform("words", note)).alias("found"),
    )


def scan_licenses(docs: DataFrame, phrases: dict[str, str], notices: tuple[Template, ...] = NOTICES) -> DataFrame:
    """Licence labels of every document: ``phrases`` (label by phrase) word for word, and ``notices`` by their rare words.

    One row per input row: ``doc_id``, ``n_words``, ``n_phrases`` (places of
    any of the phrases), ``first_word`` and ``last_word`` (the smallest and
    largest start among them, words from 0; null without any),
    ``phrase_labels`` and ``labels`` (with the notices' labels; both sorted
    and distinct arrays) and ``score``, the share of the best match's weight
    that was found, 0 without a match. A null text is empty. Repeated rows,
    and rows without a doc_id, are scanned like others. Other columns are
    ignored.
    """
    spaced = {plain(phrase): label for phrase, label in phrases.items()}
    templates = [Template(label, phrase, phrase) for phrase, label in spaced.items()]
    templates += [Template(notice.label, plain(notice.text), plain(notice.key)) for notice in notices]
    vocabulary = sorted({word for template in templates for word in template.text.split()})
    postings = saved(licence_words(docs, vocabulary), "licence-words")
    # One row per vocabulary word at most.
    counts = postings.select(F.explode(F.array_distinct("found.word")).alias("word")).groupBy("word").count().collect()
    known, total = {row.word: row["count"] for row in counts}, postings.count()
    rarity = {word: math.log((total + 1) / (known.get(word, 0) + 0.5)) + 0.01 for word in vocabulary}
    rarest = {max(template.key.split(), key=lambda word: (rarity[word], word)) for template in templates}
    spark = docs.sparkSession
    index = spark.createDataFrame(
        template_words(templates, rarity), "word string, template int, at int, weight double, in_key boolean"
    )
    names = spark.createDataFrame(
        [(n, t.label, len(t.key.split()), n < len(spaced)) for n, t in enumerate(templates)],
        "template int, label string, key_words int, phrase boolean",
    )
    matches = (
        postings.where(F.arrays_overlap("found.word", F.array(*map(F.lit, sorted(rarest)))))
        .select("row", F.inline("found"))
        .join(F.broadcast(index), "word")
        .groupBy("row", "template", (F.col("place") - F.col("at")).alias("start"))
        .agg(F.sum("weight").alias("weight"), F.count_if("in_key").alias("in_key"))
        .join(F.broadcast(names), "template")
        .where(F.col("in_key") == F.col("key_words"))
    )
    labels = matches.groupBy("row").agg(
        F.count_if("phrase").alias("n_phrases"),
        F.min(F.when(F.col("phrase"), F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(F.col("phrase"), F.col("start"))).cast("long").alias("last_word"),
        F.array_sort(F.collect_set(F.when(F.col("phrase"), F.col("label")))).alias("phrase_labels"),
        F.array_sort(F.collect_set("label")).alias("labels"),
        F.least(F.max("weight"), F.lit(1.0)).alias("score"),
    )
    none = F.array().cast("array<string>")
    return postings.join(labels, "row", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_phrases", F.lit(0)).alias("n_phrases"),
        "first_word",
        "last_word",
        F.coalesce("phrase_labels", none).alias("phrase_labels"),
        F.coalesce("labels", none).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
