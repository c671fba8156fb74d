"""Licences of files: texts and notices compared with templates, then inherited from directories above."""

from __future__ import annotations

import json
import math
import re
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.llm.tables import broadcast_if_small
from shoppulse.session import materialize

TEXTS = Path(__file__).with_name("licences")
# The words with which the compared part of each licence text begins, after titles and copyright lines.
OPENINGS = {
    "Apache-2.0": "terms and conditions for use reproduction and distribution",
    "Artistic-1.0-Perl": "the intent of this document is to state the conditions under which a package may be copied",
    "BSD-2-Clause": "redistribution and use in source and binary forms",
    "BSD-3-Clause": "redistribution and use in source and binary forms",
    "BSL-1.0": "permission is hereby granted free of charge to any person or organization",
    "CC-BY-SA-4.0": "creative commons attribution sharealike 4 0 international public license by exercising",
    "CC0-1.0": "the laws of most jurisdictions throughout the world automatically confer",
    "GFDL-1.2": "the purpose of this license is to make a manual textbook",
    "GFDL-1.3": "the purpose of this license is to make a manual textbook",
    "GPL-1.0": "the license agreements of most software companies try to keep users",
    "GPL-2.0": "the licenses for most software are designed to take away your freedom",
    "GPL-3.0": "the gnu general public license is a free copyleft license",
    "ISC": "permission to use copy modify and or distribute this software for any purpose",
    "LGPL-2.0": "the licenses for most software are designed to take away your freedom",
    "LGPL-2.1": "the licenses for most software are designed to take away your freedom",
    "LGPL-3.0": "this version of the gnu lesser general public license incorporates",
    "MIT": "permission is hereby granted free of charge to any person obtaining",
    "MPL-1.1": "1 definitions 1 0 1 commercial use means distribution",
    "MPL-2.0": "1 definitions 1 1 contributor means each individual or legal entity",
    "NCSA": "permission is hereby granted free of charge to any person obtaining",
    "OFL-1.1": "the goals of the open font license ofl are to stimulate",
    "Unicode-3.0": "permission is hereby granted free of charge to any person obtaining",
    "Unlicense": "this is free and unencumbered software released into the public domain",
    "Zlib": "this software is provided as is without any express or implied warranty",
}
GNU = {"GPL": ("General", "1.0", "2.0", "3.0"), "LGPL": ("Lesser General", "2.0", "2.1", "3.0"), "AGPL": ("Affero General", "3.0")}
CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
                    "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
# What tells licences apart, in texts of lower-case words with single spaces.
SUBJECTS = {
    "apache": "apache", "mit": "mit", "bsd": "bsd", "isc": "isc", "mpl": "mpl|mozilla public", "epl": "epl|eclipse public",
    "lgpl": "lgpl|lgplv|(lesser|library) general public", "agpl": "agpl|agplv|affero",
    "gpl": "gpl|gplv|(?<!lesser |library |affero )general public", "boost": "boost", "cc0": "cc 0",
    "cc": "cc by|creative commons|attribution", "nc": "nc|non ?commercial", "sa": "sa|share ?alike",
    "nd": "nd|no ?deriv[a-z]*", "exception": "exceptions?",
}
VERSION = (r"\b(?:licen[sc]e|[al]?gplv?|mpl|epl|apache|bsd|boost|by|nc|sa|nd|cc|attribution|noncommercial|sharealike"
           r"|noderivatives|noderivs|versions?|v)(?: version| v)? ([0-9]{1,2}(?: [0-9](?![0-9]))?)\b")
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)([-._][^/]*)?$"
IDENTIFIER = r"SPDX-License-Identifier:[ \t]*([A-Za-z0-9.+() -]*[A-Za-z0-9.+)])"
COMMENT_MARK = r"(?m)^[ \t]*(?:/\*+|\*+/?|//+!?|#+|;+|--+|%+|<!--)[ \t]*"
COPYRIGHT_LINE = r"(?im)^.*\bcopyright (?:\(c\)|©|[0-9]{4}).*$|^[ \t]*all rights reserved\.?[ \t]*$"
WORD = "[a-z0-9]+"


def licence_names() -> dict[str, list[str]]:
    """The names by which notices call each licence."""
    names = {
        "Apache-2.0": ["Apache License, Version 2.0", "Apache 2.0 License"], "MIT": ["MIT License"], "ISC": ["ISC License"],
        "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License"], "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License"],
        "MPL-1.1": ["Mozilla Public License, version 1.1", "MPL 1.1"], "MPL-2.0": ["Mozilla Public License, version 2.0", "MPL 2.0"],
        "EPL-1.0": ["Eclipse Public License, version 1.0", "EPL 1.0"], "EPL-2.0": ["Eclipse Public License, version 2.0", "EPL 2.0"],
        "BSL-1.0": ["Boost Software License, Version 1.0"], "CC0-1.0": ["CC0 1.0 Universal License"],
    }
    for short, (kind, *versions) in GNU.items():
        for version in versions:
            names[f"{short}-{version}"] = [f"GNU {kind} Public License, version {version}", f"{short} version {version}", f"{short}v{version}"]
    for short, kind in CREATIVE_COMMONS.items():
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            names[f"CC-{short}-{version}"] = [f"CC {short} {version}", f"Creative Commons {kind} {version} International License"]
    return names


def usual_notices() -> list[tuple[str, str, bool]]:
    """Licence, notice, and whether it is a mere title, which counts in licence files only."""
    forms = ("Licensed under the {}.", "Released under the {}.", "This work is licensed under a {}.",
             "This file is subject to the terms of the {}.", "This project is distributed under the terms of the {}.",
             "This project is licensed under the {}, see the LICENSE file for details.")
    found = [(licence, form.format(name), False) for licence, names in licence_names().items() for name in names for form in forms]
    found += [(licence, name, True) for licence, names in licence_names().items() for name in names]
    for short, (kind, *versions) in GNU.items():
        for version in versions:
            terms = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                     f"{kind} Public License as published by the Free Software Foundation")
            found += [(f"{short}-{version}", f"{terms}, either version {version} of the License, or (at your option) any later version.", False),
                      (f"{short}-{version}", f"{terms}, version {version} of the License.", False)]
    found += [(f"CC-{short}-4.0", f"{kind} 4.0 International", True) for short, kind in CREATIVE_COMMONS.items()]
    return found + [
        ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007", True),
        ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except '
                       "in compliance with the License.", False),
        ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license.", False),
        ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.", False),
        ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", False),
    ]


def _plain(text: Column) -> Column:
    """Lower-case words and numbers with single spaces."""
    return F.trim(F.regexp_replace(F.lower(text), "[^a-z0-9]+", " "))


def licence_subject(text: Column) -> Column:
    """Which licences and versions a notice speaks of, as one text; equal for notices of the same licence."""
    plain = F.regexp_replace(_plain(text), "(?<=[a-z])(?=[0-9])", " ")
    named = [F.when(plain.rlike(rf"\b(?:{pattern})\b"), F.lit(name)) for name, pattern in SUBJECTS.items()]
    versions = F.concat(F.regexp_extract_all(plain, F.lit(VERSION)), F.regexp_extract_all(plain, F.lit(r"\b([0-9]) clause\b")))
    versions = F.array_sort(F.array_distinct(F.transform(versions, lambda x: F.regexp_replace(x, " 0$", ""))))
    return F.concat_ws(" ", *named, versions)


def _local_rows(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A small table that is part of the plan."""
    fields = [field.split() for field in schema.split(", ")]
    text = json.dumps([dict(zip([name for name, _ in fields], row)) for row in rows])
    kind = f"array<struct<{','.join(map(':'.join, fields))}>>"
    return spark.range(1).select(F.inline(F.from_json(F.lit(text), kind)))


def document_counts(files: DataFrame, vocabulary: Iterable[str]) -> dict[str, int]:
    """In how many files each word of the vocabulary occurs."""
    known = F.array(*map(F.lit, sorted(vocabulary)))
    # The split gives the same words as matching them, at less cost.
    words = F.array_intersect(F.split(F.lower("text"), "[^a-z0-9]+"), known)
    return dict(files.select(F.explode(words).alias("word")).groupBy("word").count().collect())


def word_weights(vocabulary: Iterable[str], counts: dict[str, int], total: int) -> dict[str, float]:
    """Inverse document frequency of each word."""
    return {word: math.log((1 + total) / (1 + counts.get(word, 0))) + 1 for word in vocabulary}


def unit_vector(text: str, weights: dict[str, float]) -> dict[str, float]:
    """Unit TF-IDF vector of a template."""
    vector = {word: count * weights[word] for word, count in Counter(re.findall(WORD, text.lower())).items()}
    length = math.sqrt(sum(value ** 2 for value in vector.values()))
    return {word: value / length for word, value in vector.items()}


def needed_words(vectors: Iterable[dict[str, float]], least: float) -> list[str]:
    """Words of which a text must hold one to reach the cosine ``least`` with any vector."""
    needed = set()
    for vector in vectors:
        rest = 1.0
        for word, value in sorted(vector.items(), key=lambda item: (-item[1], item[0])):
            if rest < 0.999 * least ** 2:
                break
            needed.add(word)
            rest -= value ** 2
    return sorted(needed)


def _cosines(passages: DataFrame, templates: DataFrame, weights: dict[str, float], unseen: float) -> DataFrame:
    """``path``, ``licence`` and ``score`` of each passage with each template of the same ``subject``.

    Passages have ``path``, ``subject`` and ``passage``; templates ``subject``, ``licence``,
    ``template`` (a number), ``word`` and ``value``.
    """
    key = ["path", "subject", "passage"]
    words = F.regexp_extract_all(F.lower("passage"), F.lit(f"({WORD})"))
    counts = (passages.select("path", "subject", F.xxhash64("passage").alias("passage"), F.explode(words).alias("word"))
              .groupBy(*key, "word").count())
    weight = F.broadcast(_local_rows(passages.sparkSession, list(weights.items()), "word string, weight double"))
    values = materialize(counts.join(weight, "word", "left").select(
        *key, "word", (F.col("count") * F.coalesce("weight", F.lit(unseen))).alias("found")))
    norms = values.groupBy(*key).agg(F.sqrt(F.sum(F.col("found") ** 2)).alias("norm"))
    dots = (values.join(F.broadcast(templates), ["subject", "word"]).groupBy(*key, "licence", "template")
            .agg(F.sum(F.col("found") * F.col("value")).alias("dot")))
    return dots.join(norms, key).select("path", "licence", (F.col("dot") / F.col("norm")).alias("score"))


def noticed_licences(files: DataFrame, least: float) -> DataFrame:
    """Licences by notices: ``path``, ``licence`` and ``score`` of each sufficient cosine.

    Every line, sentence and block of lines is compared, and licence files also as a whole, with the
    notices of exactly the licences and versions that it speaks of. Passages without a word that a
    sufficient cosine needs are left out first, which changes no result.
    """
    spark, notices = files.sparkSession, usual_notices()
    vocabulary = {word for _, notice, _ in notices for word in re.findall(WORD, notice.lower())}
    total = files.count()
    weights = word_weights(vocabulary, document_counts(files, vocabulary), total)
    vectors = [unit_vector(notice, weights) for _, notice, _ in notices]
    about = _local_rows(spark, [(i, *notice) for i, notice in enumerate(notices)],
                        "template int, licence string, notice string, title boolean")
    subject = F.concat_ws(" ", F.when(F.col("title"), F.lit("title")), licence_subject(F.col("notice")))
    about = about.select("template", "licence", subject.alias("subject"))
    entries = _local_rows(spark, [(i, *item) for i, vector in enumerate(vectors) for item in vector.items()],
                          "template int, word string, value double")
    templates = materialize(entries.join(F.broadcast(about), "template"))
    anchor = rf"(?i)(?<![a-z0-9])({'|'.join(needed_words(vectors, least))})(?![a-z0-9])"
    blocks = F.regexp_replace(F.regexp_replace("text", COMMENT_MARK, ""), COPYRIGHT_LINE, "\n")
    passages = F.concat(F.split("text", r"\n+|(?<=[.!?])\s+"), F.split(blocks, r"\n\s*\n|(?<=[.!?])\s+(?=[A-Z\"(])"))
    licence_file = F.col("path").rlike(LICENCE_FILE)
    passages = F.when(licence_file, F.concat(passages, F.array("text"))).otherwise(passages)
    found = (files.where(F.col("text").rlike(anchor))
             .select("path", F.explode(F.array_distinct(F.filter(passages, lambda x: x.rlike(anchor)))).alias("passage"))
             .withColumn("subject", licence_subject(F.col("passage"))).where("subject != ''"))
    found = materialize(found)
    titles = found.where(licence_file).withColumn("subject", F.concat(F.lit("title "), "subject"))
    return _cosines(found.unionByName(titles), templates, weights, math.log(1 + total) + 1).where(F.col("score") >= least)


def licence_texts() -> dict[str, str]:
    """The compared part of each licence text, as lower-case words with single spaces."""
    texts = {}
    for licence, opening in OPENINGS.items():
        words = " ".join(re.findall(WORD, (TEXTS / f"{licence}.txt").read_text("utf-8").lower()))
        texts[licence] = words[words.index(opening):]
    return texts


def _text_parts(licence: str, length: int) -> Column:
    """Of each place in ``plain`` where the licence may begin, as many characters as it has."""
    opening = OPENINGS[licence]
    parts = F.filter(F.split("plain", rf"(?=\b{opening}\b)"), lambda x: x.startswith(opening))
    return F.transform(parts, lambda x: F.struct(F.lit(licence).alias("subject"), F.substring(x, 1, length).alias("passage")))


def contained_licences(files: DataFrame, least: float) -> DataFrame:
    """Licences by their texts anywhere in a file: ``path``, ``licence`` and ``score`` of each sufficient cosine.

    From each place where a licence text may begin, as much is compared as that licence is long.
    """
    spark, texts = files.sparkSession, licence_texts()
    counts = Counter(word for text in texts.values() for word in set(text.split()))
    weights = word_weights(counts, counts, len(texts))
    entries = [(licence, licence, i, *item) for i, (licence, text) in enumerate(texts.items())
               for item in unit_vector(text, weights).items()]
    templates = _local_rows(spark, entries, "subject string, licence string, template int, word string, value double")
    starts = "|".join(sorted({"[^a-z0-9]+".join(opening.split()[:5]) for opening in OPENINGS.values()}))
    parts = [_text_parts(licence, len(text)) for licence, text in texts.items()]
    found = (files.where(F.col("text").rlike(f"(?i){starts}")).select("path", _plain(F.col("text")).alias("plain"))
             .select("path", F.inline(F.flatten(F.array(*parts)))))
    return _cosines(found, templates, weights, math.log(1 + len(texts)) + 1).where(F.col("score") >= least)


def own_licences(files: DataFrame, least: float = 0.7, least_text: float = 0.9) -> DataFrame:
    """The licence that a file states: ``path``, ``licence`` and ``score``, its best cosine.

    An SPDX identifier counts as written, with score 1; else the nearest licence text or notice does.
    Files that state none have no row.
    """
    stated = F.regexp_extract("text", IDENTIFIER, 1)
    stated = files.where(stated != "").select("path", stated.alias("licence"), F.lit(1.0).alias("score"), F.lit(0).alias("rank"))
    found = contained_licences(files, least_text).withColumn("rank", F.lit(1)).unionByName(
        noticed_licences(files, least).withColumn("rank", F.lit(2)))
    best = F.min_by(F.struct("licence", "score"), F.struct("rank", -F.round("score", 9), F.col("licence")))
    return stated.unionByName(found).groupBy("path").agg(best.alias("best")).select("path", "best.*")


def scan_licences(files: DataFrame, least: float = 0.7) -> DataFrame:
    """The licence of every file: the one it states, else that of the nearest directory above.

    Needs ``path`` (with / between names) and ``text``; other columns are ignored. Returns ``path``,
    ``licence``, ``score`` and ``licensed_by``, the path of the file that states it; the last
    three are null where no licence applies. Files named like LICENSE, COPYING or NOTICE license
    their directory and all below it; of several in one directory, the best score counts, then the
    first path. Null texts state none; rows that repeat a path are one file; a null path is in no
    directory; no rows give no rows.
    """
    files = files.select(F.col("path").cast("string"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    own = materialize(own_licences(files.where("path is not null"), least))
    folder = F.regexp_replace("path", "/?[^/]*$", "")
    licensed = materialize(own.where(F.col("path").rlike(LICENCE_FILE)).groupBy(folder.alias("folder")).agg(
        F.min_by(F.struct("licence", "score", F.col("path").alias("licensed_by")),
                 F.struct(-F.col("score"), F.col("path"))).alias("given")))
    paths = files.select("path").distinct().join(own.withColumn("licensed_by", F.col("path")), "path", "left")
    paths = materialize(paths)
    names = F.split(folder, "/")
    above = F.transform(F.sequence(F.lit(0), F.size(names)), lambda n: F.struct(
        n.alias("depth"), F.array_join(F.slice(names, 1, n), "/").alias("folder")))
    inherited = (paths.where("licence is null").select("path", F.inline(above))
                 .join(broadcast_if_small(licensed), "folder").groupBy("path")
                 .agg(F.max_by("given", "depth").alias("given")).select("path", "given.*"))
    unlicensed = paths.where("licence is null").select("path").join(inherited, "path", "left")
    return paths.where("licence is not null").unionByName(unlicensed)
