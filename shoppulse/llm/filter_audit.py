"""How filters that drop documents act on each other in every order of applying them."""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoppulse.session import materialize

# Words are separated by ASCII white space.
WORD_GAP = r"[\x20\x09-\x0D]+"


def quality_failures(docs: DataFrame) -> dict[str, DataFrame]:
    """One stored table of failing ids (``doc_id``) per filter, for five filters on whole texts.

    ``A``: under 100 words. ``B``: fewer than 80 different words in 100. ``C``: over 10 capitals A-Z
    in 100 characters. ``D``: holds one of ``#$%&*|``. ``E``: equal to the text of a smaller id.
    A null text counts as empty. Rows without an id fail nothing; an id with several rows fails
    where one of them does.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    # Splitting leaves an empty word where a text starts or ends with white space.
    words = F.filter(F.split(text, WORD_GAP), lambda word: word != "")
    judged = docs.where("doc_id is not null").select("doc_id", text.alias("text"), words.alias("words")).select(
        "doc_id", (F.size("words") < 100).alias("A"),
        (100 * F.size(F.array_distinct("words")) < 80 * F.size("words")).alias("B"),
        (100 * F.regexp_count("text", F.lit("[A-Z]")) > 10 * F.length("text")).alias("C"),
        F.col("text").rlike("[#$%&*|]").alias("D"), F.sha2("text", 256).alias("digest"))
    judged = materialize(judged)
    failing = {name: materialize(judged.where(name).select("doc_id")) for name in "ABCD"}
    first = judged.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    repeated = first.where("first_id < last_id").select("digest", "first_id")
    failing["E"] = materialize(judged.join(repeated, "digest").where("doc_id > first_id").select("doc_id"))
    return failing


def failure_sets(docs: DataFrame, failing: dict[str, DataFrame]) -> DataFrame:
    """Add ``failed``, the filters that each document fails, as bits in the order of ``failing``.

    A left-semi join with a filter's ids finds those that it removes, a left-anti join those that
    survive it. Both go on to the next filter, so each id passes every filter once.
    """
    rows = docs.withColumn("failed", F.lit(0))
    for place, ids in enumerate(failing.values()):
        removed = rows.join(ids, "doc_id", "left_semi").withColumn("failed", F.col("failed") + F.lit(1 << place))
        rows = materialize(removed.unionByName(rows.join(ids, "doc_id", "left_anti")))
    return rows


def audit_filters(docs: DataFrame, failing: dict[str, DataFrame], labels: DataFrame, part: Column) -> DataFrame:
    """What each filter does at each place of each order, per part of the documents.

    ``docs`` needs ``doc_id`` and what ``part`` reads; ``failing`` has a table of ``doc_id`` for each
    filter; ``labels`` has ``doc_id`` and the marks ``good`` and ``toxic`` (boolean). Returns one row
    per ``part``, ``filter_order`` (array of names) and ``step`` (from 1) with counts of documents:
    ``kept`` after the step; ``removed`` by it; ``redundant``, failing its filter but removed before;
    ``unique_fails``, failing no other filter; ``good_lost`` and ``toxic_lost``, marked ones among the
    removed; and ``shapley``, all that the filter removes, summed over all orders.

    A null part is the empty text. Documents without label or with null marks have none; repeated
    rows count as often as they occur; a null id fails nothing; no rows give no rows. Orders number
    the factorial of the filters, so use this for a handful.
    """
    spark, names = docs.sparkSession, list(failing)
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.coalesce(F.max("good"), F.lit(False)).alias("good"), F.coalesce(F.max("toxic"), F.lit(False)).alias("toxic"))
    rows = failure_sets(docs.select("doc_id", F.coalesce(part, F.lit("")).alias("part")), failing)
    # At most one row for each part and set of failed filters is left from here on.
    sets = materialize(rows.join(marks, "doc_id", "left").groupBy("part", "failed").agg(
        F.count("*").alias("documents"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")))
    fails, failed_before = (F.col("failed").bitwiseAND(F.col(bits)) != 0 for bits in ("own", "before"))
    removed = fails & ~failed_before

    def total(condition: Column, value: str = "documents") -> Column:
        return F.sum(F.when(condition, F.col(value)).otherwise(0))

    every_set = F.sequence(F.lit(0), F.lit((1 << len(names)) - 1))
    own = F.explode(F.array(*[F.lit(1 << place) for place in range(len(names))])).alias("own")
    steps = (sets.select("*", F.explode(every_set).alias("before")).select("*", own)
             .where(F.col("before").bitwiseAND(F.col("own")) == 0)
             .groupBy("part", "before", "own").agg(
                 total(~fails & ~failed_before).alias("kept"), total(removed).alias("removed"),
                 total(fails & failed_before).alias("redundant"),
                 total(F.col("failed") == F.col("own")).alias("unique_fails"),
                 total(removed, "good").alias("good_lost"), total(removed, "toxic").alias("toxic_lost")))
    places = [([names[i] for i in order], step + 1, sum(1 << i for i in order[:step]), 1 << order[step])
              for order in permutations(range(len(names))) for step in range(len(names))]
    orders = spark.createDataFrame(places, "filter_order array<string>, step int, before int, own int")
    found = materialize(steps.join(F.broadcast(orders), ["before", "own"]))
    shapley = found.groupBy("part", "own").agg(F.sum("removed").alias("shapley"))
    return found.join(shapley, ["part", "own"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
