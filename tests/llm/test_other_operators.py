"""Urls, vectors, files and conversations made up for the tests, odd ones included."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoppulse.llm import license_scan
from shoppulse.llm.license_scan import scan_licences
from shoppulse.llm.preference_chat import format_preferences
from shoppulse.llm.url_filter import Rule, filter_urls
from shoppulse.llm.vector_search import nearest_vectors

RULES = [Rule("allow", "org", "/"), Rule("block", "a.org", "/x/")]


def test_longest_rule_wins(spark):
    urls = [(1, "http://A.ORG/x/1?q"), (2, "http://b.a.org/X/1"), (3, "https://aa.org/x/"), (4, None), (5, "no host"),
            (6, "http://a.com?x/"), (7, "http://a.org#/x/"), (7, "http://a.org#/x/")]
    frame = spark.createDataFrame([(i, u, "z") for i, u in urls], "page_id long, url string, verdict string")
    found = sorted(tuple(r)[:5] for r in filter_urls(frame, RULES).select("page_id", "host", "path", F.coalesce("rule", F.lit("")), "verdict").collect())
    assert found == [(1, "a.org", "/x/1", "a.org/x/", "block"), (2, "b.a.org", "/X/1", "org/", "allow"),
                     (3, "aa.org", "/x/", "org/", "allow"), (4, "", "", "", "allow"), (5, "", "", "", "allow"),
                     (6, "a.com", "", "", "allow"), (7, "a.org", "", "", "allow"), (7, "a.org", "", "", "allow")]
    assert filter_urls(frame.limit(0), RULES).count() == 0


def test_templates_with_mostly_blocked_urls_are_blocked(spark):
    rules = [Rule("block", "s.com", "/spam/1"), Rule("allow", "s.com", "/good/")]
    urls = [f"http://s.com/{part}/{n}" for part in ("spam", "good") for n in range(1000, 2050)]
    frame = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = filter_urls(frame, rules)
    left = found.where("rule is null")
    assert {(r["template"], r["verdict"]) for r in left.select("template", "verdict").distinct().collect()} == {("/spam/*", "block")}


def test_branches_that_differ_far_down_get_their_own_verdicts(spark):
    urls = [(f"http://s.com/a/b/c/d/e/{part}/{n}/x", part == "bad" if n % 2 else None) for part in ("bad", "fine") for n in range(200)]
    urls += [("http://s.com" + "/deep" * 300, None), ("http://other.com/a/b/c/d/e/bad/1", None)]
    frame = spark.createDataFrame([(i, *row) for i, row in enumerate(urls)], "page_id long, url string, spam boolean")
    found = {r["page_id"]: r for r in filter_urls(frame, RULES, unwanted="spam").collect()}
    assert [found[i]["verdict"] for i in range(402)] == ["block"] * 200 + ["allow"] * 202
    assert found[0]["template"] == "/*/*/*/*/*/bad/*/*" and found[399]["template"] == "/*/*/*/*/*/fine/*/*"


def test_nearest_vectors_find_most_and_rank_exactly(spark):
    random = np.random.default_rng(1)
    vectors = np.vstack([random.normal(size=(3000, 16)), np.tile(random.normal(size=16), (300, 1))])
    odd = [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [None] * 16), (9005, []), (9006, [1.0])]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd + [(5, vectors[5].tolist())]
    frame = spark.createDataFrame([(i, v, 1.0) for i, v in rows], "vec_id long, embedding array<double>, score double")
    found = nearest_vectors(frame, F.col("vec_id") % 50 == 0, k=10).toPandas()
    hits = 0
    for query, near in found.groupby("query_id"):
        near = near.sort_values("rank")
        scores = np.cumsum(vectors * vectors[query], axis=1)[:, -1]
        others = np.setdiff1d(np.arange(len(vectors)), [query])
        best = others[np.lexsort((others, -scores[others]))[:10]]
        hits += len(set(best) & set(near["vec_id"]))
        assert near["rank"].tolist() == list(range(1, 11)) and np.array_equal(near["score"], scores[near["vec_id"]])
        assert sorted(zip(-near["score"], near["vec_id"])) == list(zip(-near["score"], near["vec_id"]))
    assert found["query_id"].nunique() == 66 and hits >= 0.9 * 660
    assert nearest_vectors(frame.limit(0), F.lit(True)).count() == 0
    assert nearest_vectors(frame.where("vec_id < 4"), F.lit(True)).count() == 12


def exact_neighbours(vectors, is_query, k):
    scores = np.cumsum(vectors[None] * vectors[:, None], axis=2)[:, :, -1]
    np.fill_diagonal(scores, -np.inf)
    return {(q, rank + 1, int(i)) for q in range(len(vectors)) if is_query(q)
            for rank, i in enumerate(np.lexsort((np.arange(len(vectors)), -scores[q]))[:min(k, len(vectors) - 1)])}


@pytest.mark.parametrize("near, far", [(1, 1), (15, 5), (145, 5), (250, 50), (2500, 3)])
def test_small_far_clusters_get_all_neighbours(spark, near, far):
    random = np.random.default_rng(near)
    vectors = np.vstack([random.normal(size=(near, 8)), 0.1 * random.normal(size=(far, 8)) - 50])
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = nearest_vectors(frame, F.col("vec_id") % 5 == 0, k=20)
    assert found.groupBy("query_id").count().where(F.col("count") == min(20, near + far - 1)).count() == -(-(near + far) // 5)
    whole = nearest_vectors(frame, F.col("vec_id") % 5 == 0, k=20, lists=None, ratio=float("inf"))
    assert {tuple(r)[:3] for r in whole.collect()} == exact_neighbours(vectors, lambda i: i % 5 == 0, 20)


def test_licences_come_from_the_file_or_the_nearest_directory(spark):
    notice = "Released under the MIT License."
    files = [("a/LICENSE", "Words.\nLicensed under the Apache License, Version 2.0.\nMore"), ("a/b/one.txt", f"Text. {notice}"),
             ("a/b/two.txt", None), ("a/b/c/COPYING.txt", notice), ("a/b/c/d/three", "the license of life"), ("e", "x" * 9000),
             ("ab/four", ""), ("ab/four", ""), (None, "text")]
    frame = spark.createDataFrame([(p, t, "GPL") for p, t in files], "path string, text string, licence string")
    found = {r["path"]: (r["licence"], r["licensed_by"]) for r in scan_licences(frame).collect()}
    assert found == {"a/LICENSE": ("Apache-2.0", "a/LICENSE"), "a/b/one.txt": ("MIT", "a/b/one.txt"),
                     "a/b/two.txt": ("Apache-2.0", "a/LICENSE"), "a/b/c/COPYING.txt": ("MIT", "a/b/c/COPYING.txt"),
                     "a/b/c/d/three": ("MIT", "a/b/c/COPYING.txt"), "e": (None, None), "ab/four": (None, None), None: (None, None)}
    assert scan_licences(frame.limit(0)).count() == 0


def test_licence_texts_headers_and_near_versions(spark):
    # Made-up files around real licence texts and headers; all names and years are invented.
    def text(name):
        return (license_scan.TEXTS / f"{name}.txt").read_text("utf-8")

    def header(kind, version):
        return f"""/* frob.c - frobs
 * Copyright (C) 2019 A. Person
 *
 * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU {kind} Public License as published by
 * the Free Software Foundation, either version {version} of the License, or
 * (at your option) any later version.
 */
int frob;"""

    mit = text("MIT").replace("<year> <copyright holders>", "2020 A. Person")
    files = {
        "m/LICENSE": (mit, "MIT"), "n/LICENSE": (mit.split("\n", 3)[3], "MIT"), "m/src/main.c": ("int main;", "MIT"),
        "h1.c": ("".join(f"// {line}\n" for line in mit.splitlines()) + "int main;\n" * 400, "MIT"),
        "h2.c": (header("General", 2), "GPL-2.0"), "h3.c": (header("General", 3), "GPL-3.0"),
        "h4.c": (header("Lesser General", "2.1"), "LGPL-2.1"), "h5.c": (header("Affero General", 3), "AGPL-3.0"),
        "h6.py": ("# SPDX-License-Identifier: MIT\nimport os", "MIT"), "h7.c": ("/* SPDX-License-Identifier: MIT OR Apache-2.0 */", "MIT OR Apache-2.0"),
        "h8": ("Licensed under CC BY 4.0.", "CC-BY-4.0"), "h9": ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
        "h10": ("Licensed under the Apache License, Version 1.1.", None),
        "h11": ("This work is licensed under the GNU General Public License, version 2.", "GPL-2.0"),
        "h12": ("This work is licensed under the GNU Lesser General Public License, version 3.", "LGPL-3.0"),
        "h13.js": ("/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was"
                   " not distributed with this\n * file, You can obtain one at http://mozilla.org/MPL/2.0/. */", "MPL-2.0"),
        "h14.go": ('// Copyright 2019 A. Person\n// Licensed under the Apache License, Version 2.0 (the "License");\n// you may not use this'
                   " file except in compliance with the License.\npackage main", "Apache-2.0"),
    } | {f"t/{name}/COPYING": (text(name), name) for name in license_scan.OPENINGS}
    frame = spark.createDataFrame([(path, words) for path, (words, _) in files.items()], "path string, text string")
    found = {r["path"]: r["licence"] for r in scan_licences(frame).collect()}
    assert {path: (found[path], licence) for path, (_, licence) in files.items() if found[path] != licence} == {}


def test_pairs_share_their_prompt_and_mask_all_but_answers(spark):
    turns = [(1, s, 0, "user", "Hi") for s in ("chosen", "rejected")] + [
        (1, "chosen", 1, "assistant", "Yes"), (1, "rejected", 1, "assistant", "No"), (1, "rejected", 2, "user", None),
        (2, "chosen", None, "user", "same"), (2, "rejected", None, "user", "same"), (3, "chosen", 0, None, "alone"), (4, "other", 0, "user", "x")]
    frame = spark.createDataFrame([(*t, "z") for t in turns], "pair_id long, side string, turn long, role string, text string, part string")
    rows = [tuple(r) for r in format_preferences(frame).drop("place").orderBy("pair_id", "part", "turn").collect()]
    assert rows == [
        (1, "chosen", 1, "<|assistant|>\nYes<|end|>\n", 14, 25), (1, "prompt", 0, "<|user|>\nHi<|end|>\n", 0, 0),
        (1, "rejected", 1, "<|assistant|>\nNo<|end|>\n", 14, 24), (1, "rejected", 2, "<|user|>\n<|end|>\n", 0, 0),
        (2, "prompt", None, "<|user|>\nsame<|end|>\n", 0, 0), (3, "chosen", 0, "<|unknown|>\nalone<|end|>\n", 0, 0)]
    assert format_preferences(frame.limit(0)).count() == 0
