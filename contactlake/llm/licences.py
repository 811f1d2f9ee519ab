"""Finds the licence of every file, in DataFrame operations only.

Texts are compared by the cosine of their TF-IDF vectors: each line of a file
with short notices, each paragraph with standard headers and licence titles,
and the opening comment and the whole text of a licence file with the texts of
licences. A file that names no licence inherits that of the nearest directory
above it with a licence file.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from importlib.resources import files as packaged

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contactlake.llm.tables import stored

# Notices by which files name their licence.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("BSD-2-Clause", "Use of this source code is governed by a BSD 2-Clause License"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD 3-Clause License"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3"),
    ("MIT", "Released under the MIT License"),
    ("MPL-2.0", "This file is subject to the terms of the Mozilla Public License, version 2.0"),
)
_GNU = ("is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the "
        "Free Software Foundation; either version {} of the License, or (at your option) any later version.")
# Paragraphs of standard headers, and the titles of licences whose texts are much like another's.
HEADERS = (
    ("AGPL-3.0", "This program " + _GNU.format("Affero General Public License", "3")),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
                   "compliance with the License. You may obtain a copy of the License at"),
    ("Apache-2.0", "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements. "
                   "See the NOTICE file distributed with this work for additional information regarding copyright "
                   "ownership. The ASF licenses this file to You under the Apache License, Version 2.0 (the "
                   '"License"); you may not use this file except in compliance with the License. You may obtain a '
                   "copy of the License at"),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International Public License"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International Public License"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International Public License"),
    ("GPL-2.0", "This program " + _GNU.format("General Public License", "2")),
    ("GPL-3.0", "This program " + _GNU.format("General Public License", "3")),
    ("LGPL-2.0", "GNU Library General Public License Version 2, June 1991"),
    ("LGPL-2.1", "This library " + _GNU.format("Lesser General Public License", "2.1")),
    ("LGPL-3.0", "This library " + _GNU.format("Lesser General Public License", "3")),
    ("MPL-1.1", "Mozilla Public License Version 1.1"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the "
                "MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
)
# The comments that open a file, before its first other line.
OPENING = (r"\A(?:\s*+(?:(?:#|//|--|;|%|<\?)[^\n]*+|/\*(?s:.*?)\*/|<!--(?s:.*?)-->|\{-(?s:.*?)-\}|\(\*(?s:.*?)\*\)"
           r"|\"{3}(?s:.*?)\"{3}|'{3}(?s:.*?)'{3}))++")
MENTION = "licen[cs]e"  # headers have this word
LICENCE_FILE = r"(?i)^(licen[cs]e|copying)([-._].*)?$"


def _terms(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def licence_texts() -> list[tuple[str, str]]:
    """The whole texts of licences, by name."""
    folder = packaged("contactlake.llm") / "licence_texts"
    return sorted((f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in folder.iterdir())


def _weights(notices) -> tuple[dict[str, float], float]:
    """The inverse document frequency of each notice term, and of a term that no notice has."""
    seen = Counter(t for _, text in notices for t in set(_terms(text)))
    return {t: 1 + math.log((1 + len(notices)) / (1 + n)) for t, n in seen.items()}, 1 + math.log(1 + len(notices))


def _telling_terms(notices, weights: dict[str, float], threshold: float) -> list[str]:
    """Terms without which no text reaches the threshold: without them, a notice has too little weight left.

    The commonest terms of running text are given up first.
    """
    telling = set()
    for _, text in notices:
        squares = {t: (weights[t] * n) ** 2 for t, n in Counter(_terms(text)).items()}
        left, total = dict(squares), sum(squares.values())
        for t in sorted(squares, key=lambda t: (-len(t), t)):
            if sum(left.values()) < threshold**2 * total:
                break
            telling.add(t)
            del left[t]
    return sorted(telling)


def named_licences(units: DataFrame, notices=NOTICES, threshold: float = 0.75) -> DataFrame:
    """The best notice of each file among its ``units`` (path, piece of text): path, licence and similarity.

    Equal pieces are compared once. Each is sent whole to the task that counts
    and weighs its words, so the many rows of single words are not shuffled.
    """
    weights, other = _weights(notices)
    pulls: dict[str, list] = {t: [] for t in weights}
    for n, (_, text) in enumerate(notices):
        values = {t: weights[t] * c for t, c in Counter(_terms(text)).items()}
        norm = math.sqrt(sum(v * v for v in values.values()))
        for t, v in values.items():
            pulls[t].append((n, v / norm * weights[t]))
    vocabulary = F.broadcast(units.sparkSession.createDataFrame(
        [(t, weights[t], p) for t, p in pulls.items()], "term string, idf double, pulls array<struct<notice: int, value: double>>"))

    units = stored(units.select("path", "piece", F.sha2("piece", 256).alias("unit")), "pieces")
    words = units.groupBy("unit").agg(F.any_value("piece").alias("piece")).select(
        "unit", F.explode(F.split("piece", r"[^\p{L}\p{N}]+")).alias("term")).where("term <> ''")
    counts = words.groupBy("unit", "term").agg(F.count("*").alias("n")).join(vocabulary, "term", "left")
    # The squared length of the piece is summed beside its products with the notices.
    length = F.struct(F.lit(-1).alias("notice"), F.pow(F.col("n") * F.coalesce("idf", F.lit(other)), 2).alias("value"))
    products = F.transform("pulls", lambda p: F.struct(p.notice, (p.value * F.col("n")).alias("value")))
    parts = F.when(F.col("pulls").isNull(), F.array(length)).otherwise(F.concat(F.array(length), products))
    sums = counts.select("unit", F.inline(parts)).groupBy("unit", "notice").agg(F.sum("value").alias("value")).groupBy("unit").agg(
        F.sqrt(F.max(F.when(F.col("notice") < 0, F.col("value")))).alias("norm"),
        F.collect_list(F.when(F.col("notice") >= 0, F.struct("notice", "value"))).alias("products"))
    names = F.array(*[F.lit(licence) for licence, _ in notices])
    best = F.array_max(F.transform("products", lambda p: F.struct(
        F.round(p.value / F.col("norm"), 9).alias("similarity"), F.get(names, p.notice).alias("licence"))))
    named = sums.select("unit", best.alias("best")).where(F.col("best.similarity") >= threshold)
    return units.select("path", "unit").join(named, "unit").groupBy("path").agg(F.max("best").alias("best")).select(
        "path", "best.licence", "best.similarity")


def scan_licences(files: DataFrame, notices=NOTICES, threshold: float = 0.75) -> DataFrame:
    """Licence, similarity and origin of each file.

    ``files`` has ``doc_id``, ``path`` and ``text``; other columns are ignored.
    ``origin`` is ``named`` if the file names a licence in a
    line, a paragraph or its opening comment, or in its whole text if it is a
    licence file; ``inherited`` if the
    nearest directory above it with such a licence file decides; else ``none``
    with NULL licence. ``origin_path`` is the file or directory that decided.
    Ties go to the last licence by name. NULL and empty texts name nothing; a
    NULL path inherits nothing and its text is not looked at. Files that share
    a path share the licence.
    """
    weights, _ = _weights(notices)
    telling = r"(?<![\p{L}\p{N}])(" + "|".join(_telling_terms(notices, weights, threshold)) + r")(?![\p{L}\p{N}])"
    name = F.regexp_extract("path", r"([^/]*)$", 1)
    texts = files.where("path IS NOT NULL").select(
        "path", F.lower(F.col("text").cast("string")).alias("text"), name.rlike(LICENCE_FILE).alias("licence_file"))

    def pieces(border: str, pattern: str) -> DataFrame:
        return texts.where(F.col("text").rlike(pattern)).select(
            "path", F.explode(F.split("text", border)).alias("piece")).where(F.col("piece").rlike(pattern))

    lines, paragraphs = pieces(r"\n", telling), pieces(r"\n[^\p{L}\p{N}\n]*(?=\n)", MENTION)
    wholes = texts.where("licence_file").select("path", F.col("text").alias("piece"))
    opening = texts.select("path", F.regexp_extract("text", OPENING, 0).alias("piece")).where("piece <> ''")
    named = stored(
        named_licences(lines.unionByName(wholes), notices, threshold)
        .unionByName(named_licences(paragraphs, HEADERS, threshold))
        .unionByName(named_licences(wholes.unionByName(opening), licence_texts(), threshold))
        .groupBy("path").agg(F.max(F.struct("similarity", "licence")).alias("best"))
        .select("path", "best.licence", "best.similarity"), "named"
    )

    folder = F.regexp_extract("path", r"^(.*)/[^/]*$", 1)
    decided = named.where(name.rlike(LICENCE_FILE)).groupBy(folder.alias("above")).agg(
        F.max(F.struct("similarity", "licence")).alias("given"))
    parts = F.split("folder", "/")
    above = files.where("path IS NOT NULL").select(folder.alias("folder")).distinct().select(
        "folder", F.explode(F.sequence(F.lit(0), F.size(parts))).alias("depth")
    ).withColumn("above", F.array_join(F.slice(parts, F.lit(1), F.col("depth")), "/"))
    inherited = above.join(decided, "above").groupBy("folder").agg(
        F.max(F.struct("depth", "above", "given")).alias("nearest")
    ).select("folder", F.col("nearest.above").alias("above"), F.col("nearest.given").alias("given"))

    own, given = F.col("n.licence"), F.col("i.given")
    return (
        files.select("doc_id", "path", folder.alias("folder")).alias("f")
        .join(named.alias("n"), F.col("f.path") == F.col("n.path"), "left")
        .join(inherited.alias("i"), F.col("f.folder") == F.col("i.folder"), "left")
        .select(
            "f.doc_id", "f.path", F.coalesce(own, given.licence).alias("licence"),
            F.coalesce(F.col("n.similarity"), given.similarity).alias("similarity"),
            F.when(own.isNotNull(), "named").when(given.isNotNull(), "inherited").otherwise("none").alias("origin"),
            F.when(own.isNotNull(), F.col("f.path")).otherwise(F.col("i.above")).alias("origin_path"),
        )
    )
