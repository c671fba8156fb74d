"""Allow or block urls by given rules and, where none fits, by the url templates of each host."""

from __future__ import annotations

from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoppulse.llm.tables import ascii_lower, broadcast_if_small
from shoppulse.session import materialize

ANY = "*"


class Rule(NamedTuple):
    """Judges a host and all its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first ``://``: the host with A-Z lower-cased, then the path up to ? or #.

    Both are empty for null and where there is no ``://``.
    """
    def part(group: int) -> Column:
        return F.coalesce(F.regexp_extract(url, "(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))

    return ascii_lower(part(1)), part(2)


def longest_rule(rules: list[Rule], host: Column, path: Column) -> Column:
    """The longest fitting rule as a struct of ``length``, ``rule`` and ``verdict``, or null."""
    fitting = [F.when(((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path), F.struct(
        F.lit(len(rule.host + rule.path)).alias("length"), F.lit(rule.host + rule.path).alias("rule"),
        F.lit(rule.verdict).alias("verdict"))) for rule in rules]
    return F.array_max(F.array(*fitting))


def path_shape(path: Column) -> Column:
    """The segments of a path, those with a digit generalised to a wildcard."""
    segments = F.filter(F.split(path, "/"), lambda x: x != "")
    return F.transform(segments, lambda x: F.when(x.rlike("[0-9]"), ANY).otherwise(x))


def template_tree(pages: DataFrame, min_pages: int = 20, deviations: float = 2.0) -> DataFrame:
    """The template of each ``host`` and ``shape``, with the labels that it gathers.

    ``pages`` has ``host``, ``shape`` and ``blocked`` (true, false or null). Level by level from the
    root of each host, a segment becomes a wildcard if it varies (fewer than ``min_pages`` pages
    have it) or if its branch is statistically like its siblings (its blocked share lies within
    ``deviations`` standard deviations of theirs together), so that such branches merge. Branches
    can only differ below a node with both labels and ``min_pages`` pages, so the descent ends at
    the first level without one, and all deeper segments are wildcards. Returns ``host``,
    ``shape``, ``template``, ``labelled`` and ``blocked``, one row per shape.
    """
    tree = materialize(pages.groupBy("host", "shape").agg(
        F.count("*").alias("pages"), F.count("blocked").alias("labelled"),
        F.count_if("blocked").alias("blocked")).withColumn("template", F.col("shape")))
    sums = [F.sum(name).alias(name) for name in ("pages", "labelled", "blocked")]
    node = ["host", "parent", "segment"]
    for level in count():
        placed = tree.withColumns({"parent": F.slice("template", 1, level),
                                   "segment": F.get("template", F.lit(level))})
        branches = materialize(placed.where("segment is not null").groupBy(*node).agg(*sums))
        mixed = materialize(branches.groupBy("host", "parent").agg(*sums)
                            .where((F.col("pages") >= min_pages) & (F.col("blocked") > 0) & (F.col("blocked") < F.col("labelled")))
                            .select("host", "parent", (F.col("blocked") / F.col("labelled")).alias("share")))
        if mixed.isEmpty():
            break
        expected = F.col("labelled") * F.col("share")
        unlike = F.abs(F.col("blocked") - expected) > deviations * F.sqrt(expected * (1 - F.col("share"))) + 0.5
        own = materialize(branches.join(broadcast_if_small(mixed), ["host", "parent"])
                          .where((F.col("pages") >= min_pages) & unlike).select(*node, F.lit(True).alias("literal")))
        wild = F.transform("template", lambda x, i: F.when(i == level, ANY).otherwise(x))
        tree = materialize(placed.join(broadcast_if_small(own), node, "left").withColumn(
            "template", F.when(F.col("segment").isNull() | F.col("literal"), F.col("template")).otherwise(wild))
            .select(tree.columns))
    tree = tree.withColumn("template", F.transform("template", lambda x, i: F.when(i >= level, ANY).otherwise(x)))
    totals = materialize(tree.groupBy("host", "template").agg(F.sum("labelled").alias("labelled"),
                                                              F.sum("blocked").alias("blocked")))
    return tree.select("host", "shape", "template").join(totals, ["host", "template"])


def filter_urls(pages: DataFrame, rules: list[Rule], reject_from: float = 0.7, smoothing: float = 10.0,
                unwanted: str | None = None) -> DataFrame:
    """Judge the url of every page.

    Needs ``page_id`` and ``url``; other columns are ignored. Returns ``page_id``, ``host``,
    ``path``, ``rule``, ``verdict`` (allow or block), ``template`` and ``blocked_share``. The longest
    fitting rule decides. Labels of the templates are the boolean column ``unwanted`` where it is
    named and not null, and else the rules' verdicts: a url that no rule fits is blocked if the share of blocked labels in its template, smoothed towards the share in all pages as if by
    ``smoothing`` more labels, is at least ``reject_from``. A url that is null or has no host is
    judged like the pages of a host without name; repeated rows get one result each; no rows give
    no rows.
    """
    host, path = host_and_path(F.col("url"))
    label = F.col(unwanted) if unwanted else F.lit(None)
    judged = pages.select("page_id", host.alias("host"), path.alias("path"), label.cast("boolean").alias("unwanted")).select(
        "*", longest_rule(rules, F.col("host"), F.col("path")).alias("found"), path_shape(F.col("path")).alias("shape"))
    blocked = F.coalesce("unwanted", F.col("found.verdict") == "block")
    tree = materialize(template_tree(judged.select("host", "shape", blocked.alias("blocked"))))
    totals = tree.select("host", "template", "labelled", "blocked").distinct().agg(F.sum("blocked"), F.sum("labelled")).first()
    overall = (totals[0] or 0) / max(totals[1] or 0, 1)
    share = (F.col("blocked") + smoothing * overall) / (F.col("labelled") + smoothing)
    return judged.join(broadcast_if_small(tree), ["host", "shape"], "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.when(share >= reject_from, "block").otherwise("allow")).alias("verdict"),
        F.concat(F.lit("/"), F.array_join("template", "/")).alias("template"), share.alias("blocked_share"))
