"""The filter audit against plain loops over a small made-up corpus."""

from collections import Counter
from itertools import permutations

from pyspark.sql import functions as F

from shoppulse.llm.filter_audit import audit_filters, quality_failures

LONG = " ".join(f"w{n}" for n in range(120))
TEXTS = [
    (1, LONG, "en"), (2, LONG, "en"), (3, LONG + " 5%", "de"), (4, "a " * 300, "de"), (5, None, None), (6, "", ""),
    (7, "SHOUT " * 150, "en"), (8, "Short | text", "en"), (9, "\x0b\t" + LONG.upper() + "\n", "de"), (10, " ".join("é" for _ in range(99)), "fr"),
    (11, "a b " * 50 + LONG, "fr"), (12, LONG, None), (None, LONG, "en"), (2, LONG, "en"), (13, "&" * 50_000 + " x" * 50_000, "en"),
]
LABELS = [(1, 1, 0), (2, 1, 1), (4, None, 1), (7, 0, 1), (8, 1, None), (99, 1, 1), (None, 1, 1)]


def failures():
    """Ids that fail each filter, by the filters' definitions."""
    failed = {name: set() for name in "ABCDE"}
    for doc, text, _ in TEXTS:
        text = text or ""
        words = text.encode().split()
        bad = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
               "C": 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text), "D": any(c in "#$%&*|" for c in text),
               "E": any((other or "") == text and i is not None and doc is not None and i < doc for i, other, _ in TEXTS)}
        for name in "ABCDE":
            if bad[name] and doc is not None:
                failed[name].add(doc)
    return failed


def test_every_order_matches_a_run_of_the_filters(spark):
    docs = spark.createDataFrame([(*row, 7) for row in TEXTS], "doc_id long, text string, lang string, failed int")
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int").select(
        "doc_id", (F.col("quality") == 1).alias("good"), (F.col("toxic") == 1).alias("toxic"))
    failing = quality_failures(docs)
    expected_ids = failures()
    assert {name: {r[0] for r in ids.collect()} for name, ids in failing.items()} == expected_ids
    good, toxic = {i for i, q, _ in LABELS if q and i}, {i for i, _, t in LABELS if t and i}
    expected, shapley = {}, Counter()
    for part in {lang or "" for _, _, lang in TEXTS}:
        everyone = [doc for doc, _, lang in TEXTS if (lang or "") == part]
        for order in permutations("ABCDE"):
            left = everyone
            for step, name in enumerate(order, 1):
                removed = [doc for doc in left if doc in expected_ids[name]]
                left = [doc for doc in left if doc not in expected_ids[name]]
                fails = [doc for doc in everyone if doc in expected_ids[name]]
                only = [doc for doc in fails if sum(doc in ids for ids in expected_ids.values()) == 1]
                shapley[part, name] += len(removed)
                expected[part, "".join(order), step] = (
                    len(left), len(removed), len(fails) - len(removed), len(only),
                    sum(doc in good for doc in removed), sum(doc in toxic for doc in removed))
    found = audit_filters(docs, failing, labels, F.col("lang")).collect()
    assert len(found) == len(expected)
    for part, order, step, *counts, total in found:
        assert tuple(counts) == expected[part, "".join(order), step] and total == shapley[part, order[step - 1]]


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, good boolean, toxic boolean")
    assert audit_filters(docs, quality_failures(docs), labels, F.col("lang")).count() == 0
