"""License notices in documents, by an exact set-similarity join of text blocks with notice templates.

A template matches where a stretch of text, little longer than the template, holds at
least the given share of its words, and all words that name the license. The join
finds blocks of text that may hold such a stretch. Words are ordered by how often they occur in the corpus, the
rarest first. A match must then share a word among the first few of both sides
(prefix filter), the block must have enough words (length filter), and enough of
them must follow the shared one (positional filter). What passes is compared in full.
"""

from __future__ import annotations

import math
import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apilens.llm.scratch import Scratch

#: Labels and the phrases that stand for them wherever their words follow each other.
PHRASES = {
    "gpl": "gnu general public license",
    "apache": "apache license",
    "cc-by": "cc by",
    "mit": "mit license",
}

_CC = "This work is licensed under a Creative Commons {} 4.0 International License."
_GNU = "redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version"

#: The sentences that usually give notice of a license. What follows a slash in a name tells notices with the same label apart.
TEMPLATES = {
    "agpl-3.0": "This work is licensed under the GNU Affero General Public License, version 3.",
    "agpl-3.0/file": _GNU.format("Affero General Public License", 3),
    "apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "cc-by-4.0": _CC.format("Attribution"),
    "cc-by-nc-4.0": "Licensed under CC BY-NC 4.0.",
    "cc-by-nc-4.0/long": _CC.format("Attribution-NonCommercial"),
    "cc-by-nc-nd-4.0": _CC.format("Attribution-NonCommercial-NoDerivatives"),
    "cc-by-nc-sa-4.0": _CC.format("Attribution-NonCommercial-ShareAlike"),
    "cc-by-nd-4.0": _CC.format("Attribution-NoDerivatives"),
    "cc-by-sa-4.0": "Licensed under CC BY-SA 4.0.",
    "cc-by-sa-4.0/long": _CC.format("Attribution-ShareAlike"),
    "cc0-1.0": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    "gpl-2.0/file": _GNU.format("General Public License", 2),
    "gpl-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-3.0/file": _GNU.format("General Public License", 3),
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "lgpl-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "lgpl-3.0/file": _GNU.format("Lesser General Public License", 3),
    "mit": "Released under the MIT License.",
    "mit-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "unlicense": "This is free and unencumbered software released into the public domain.",
}

#: The words of each template that a notice can't do without. Matches are placed at the first one.
TELLING = {
    "agpl-3.0": "affero gnu 3",
    "agpl-3.0/file": "affero gnu 3",
    "apache-2.0": "apache 2",
    "bsd": "redistribution binary",
    "cc-by-4.0": "attribution creative commons 4",
    "cc-by-nc-4.0": "nc cc by 4",
    "cc-by-nc-4.0/long": "noncommercial attribution commons 4",
    "cc-by-nc-nd-4.0": "noderivatives noncommercial attribution commons 4",
    "cc-by-nc-sa-4.0": "sharealike noncommercial attribution commons 4",
    "cc-by-nd-4.0": "noderivatives attribution commons 4",
    "cc-by-sa-4.0": "sa cc by 4",
    "cc-by-sa-4.0/long": "sharealike attribution commons 4",
    "cc0-1.0": "waived copyright",
    "gpl-2.0/file": "general gnu public 2",
    "gpl-3.0": "general gnu public 3",
    "gpl-3.0/file": "general gnu public 3",
    "isc": "fee permission",
    "lgpl-3.0": "lesser gnu 3",
    "lgpl-3.0/file": "lesser gnu 3",
    "mit": "mit",
    "mit-text": "charge permission free",
    "mpl-2.0": "mozilla 2",
    "unlicense": "unencumbered",
}

#: A notice with the first word names another license where one of the others stands among its words.
RIVALS = {
    "gnu": "affero lesser library",
    "commons": "noncommercial noderivatives noderivs sharealike",
    "cc": "nc nd sa",
}

#: A word: lower-case letters, digits and everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: The one character beyond ASCII whose lower case is an ASCII letter (k).
KELVIN = "K"


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def _literal(values: list) -> Column:
    return F.array(*[F.lit(v) for v in values])


def _places(words: Column, phrase: list[str], label: str) -> Column:
    """Where the words of ``phrase`` follow each other in ``words``."""

    def at(word: Column, i: Column) -> Column:
        here = reduce(Column.__and__, (F.get(words, i + k) == w for k, w in enumerate(phrase) if k), word == phrase[0])
        return F.when(here, F.struct(i.cast("long").alias("at"), F.lit(label).alias("label")))

    return F.array_compact(F.transform(words, at))


def _span(template: str, threshold: float) -> int:
    """How many words a stretch of text that matches ``template`` has at most."""
    return math.ceil(len(re.findall(WORD, template.lower())) / threshold - 1e-9)


def rivals(telling: str) -> list[str]:
    """The words that must not stand in a notice with these telling words."""
    own = telling.split()
    return sorted({word for name in own for word in RIVALS.get(name, "").split()} - set(own))


def _most_held() -> Column:
    """For each word of ``words`` that is the template's first telling one: its number, and the most template words in a stretch around it that has all telling ones and no rival."""

    def held(i: Column) -> Column:
        stretch = F.slice("words", i + 1, F.col("span"))
        named = (F.size(F.array_intersect("telling", stretch)) == F.size("telling")) & ~F.arrays_overlap("rivals", stretch)
        return F.when(named, F.size(F.array_intersect("template", stretch)))

    def around(word: Column, i: Column) -> Column:
        starts = F.sequence(F.greatest(F.lit(0), i - F.col("span") + 1), i)
        return F.when(word == F.get("telling", F.lit(0)), F.struct((F.col("start") + i).alias("at"), F.array_max(F.transform(starts, held)).alias("held")))

    return F.array_compact(F.transform("words", around))


def _matches(blocks: DataFrame, templates: dict[str, str], telling: dict[str, str], order: dict[str, int], threshold: float) -> DataFrame:
    """row, label, at (number of a word) and share for each place in ``blocks`` (row, start, words) where a template matches.

    ``order`` numbers the templates' words from the rarest to the most frequent.
    """
    heads = []
    for label, text in templates.items():
        words = sorted(set(re.findall(WORD, text.lower())), key=order.get)
        need = math.ceil(threshold * len(words) - 1e-9)
        for place, word in enumerate(words[: len(words) - need + 1]):
            heads.append(F.struct(
                F.lit(order[word]).alias("rank"), F.lit(place).alias("place"), F.lit(need).alias("need"), F.lit(label).alias("label"), _literal(words).alias("template"),
                _literal(telling[label].split()).alias("telling"), _literal(rivals(telling[label])).cast("array<string>").alias("rivals"), F.lit(_span(text, threshold)).alias("span"),
            ))
    index = blocks.sparkSession.range(1).select(F.inline(F.array(*heads)))
    ranks = F.create_map(*[F.lit(x) for pair in order.items() for x in pair])
    own = F.array_sort(F.transform(F.array_intersect("words", _literal(list(order))), lambda t: F.element_at(ranks, t)))
    starts = blocks.withColumn("own", own).select("row", "start", "words", F.size("own").alias("size"), F.posexplode("own").alias("own_place", "rank"))
    after = F.least(F.col("size") - F.col("own_place"), F.size("template") - F.col("place"))
    found = starts.join(index, "rank").where((F.col("size") >= F.col("need")) & (F.col("own_place") <= F.col("size") - F.col("need")) & (after >= F.col("need")))
    found = found.where(F.size(F.array_intersect("template", "words")) >= F.col("need"))
    held = found.select("row", "label", "need", F.size("template").alias("many"), F.inline(_most_held()))
    return held.where("held >= need").select("row", "label", "at", (F.col("held") / F.col("many")).alias("share"))


def licenses(docs: DataFrame, threshold: float = 0.8, phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES, telling: dict[str, str] = TELLING) -> DataFrame:
    """Which licenses the texts of ``docs`` (doc_id, text) name.

    One row per row of ``docs``: doc_id, n_words, n_base (places of ``phrases``),
    first_word and last_word (number of the first word of the first and the last such
    place, from 0; null without one), base_labels, labels (those of matching
    ``templates`` too; both distinct, sorted, joined by commas, empty if none) and
    score: 1 if a phrase stands in the text, else the largest share of a matching
    template, else 0. A null text counts as empty.
    ``telling`` has words of every template, without which it doesn't match; nor does it
    where words stand among them that name a related license.
    """
    scratch = Scratch(docs.sparkSession)
    known = sorted(set().union(*(re.findall(WORD, text.lower()) for text in templates.values())))
    text = F.lower(F.replace(F.coalesce(F.col("text"), F.lit("")), F.lit(KELVIN), F.lit("é")))
    texts = docs.select("doc_id", text.alias("text")).withColumn("words", _words(F.col("text")))

    # Every stretch that can match lies within one of the overlapping blocks. Blocks without a first telling word can't match.
    step = max(_span(t, threshold) for t in templates.values())
    first = _literal(sorted({telling[label].split()[0] for label in templates}))
    blocks = F.transform(F.sequence(F.lit(0), F.size("words"), F.lit(step)), lambda i: F.struct(i.alias("start"), F.slice("words", i + 1, F.lit(2 * step)).alias("words")))
    blocks = F.when(F.arrays_overlap("words", first), F.filter(blocks, lambda b: F.arrays_overlap(b["words"], first)))

    places = []
    for label, phrase in phrases.items():
        may = reduce(Column.__and__, (F.contains(F.col("text"), F.lit(w)) for w in phrase.split()))
        places.append(F.when(may, _places(F.col("words"), phrase.split(), label)))
    scanned = texts.select(
        F.monotonically_increasing_id().alias("row"), "doc_id",
        F.size("words").cast("long").alias("n_words"), F.flatten(F.array_compact(F.array(*places))).alias("places"), blocks.alias("blocks"),
    )
    scanned = scratch.save(scanned, "scanned")

    counts = scanned.select(F.explode(F.flatten(F.transform("blocks", lambda b: F.array_intersect(b["words"], _literal(known))))).alias("word")).groupBy("word").count()
    often = {r["word"]: r["count"] for r in counts.collect()}  # at most as many as the templates have words
    order = {w: i for i, w in enumerate(sorted(known, key=lambda w: (often.get(w, 0), w)))}
    found = _matches(scanned.select("row", F.inline("blocks")), templates, telling, order, threshold)
    by_row = found.groupBy("row").agg(F.collect_set(F.substring_index("label", "/", 1)).alias("matched"), F.max("share").alias("share"))

    at = F.transform("places", lambda p: p["at"])
    base = F.array_distinct(F.transform("places", lambda p: p["label"]))
    joined = lambda labels: F.array_join(F.array_sort(labels), ",")
    return scanned.join(by_row, "row", "left").select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min(at).alias("first_word"), F.array_max(at).alias("last_word"),
        joined(base).alias("base_labels"), joined(F.array_union(base, F.coalesce("matched", F.array().cast("array<string>")))).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
    )
