"""Language of a text by its nearest language centroid."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.llm.tables import broadcast_if_small
from shoppulse.session import materialize

UNDETERMINED = "und"
KEY_BITS = 20
# Characters counted at a time: bounds memory for texts of any length.
CHARS_AT_ONCE = 1 << 20
# Text lengths are told apart by powers of two, from 1 letter to 2 ** (LENGTHS - 1) and more.
LENGTHS = 16
# Labelled texts that a limit is learned from, at least.
LEAST_TEXTS = 20


class LanguageModel(NamedTuple):
    """``weights`` has the inverse document frequency of each known n-gram and, last, of all others.

    ``limits`` has, for each centroid and text length, the least cosine of a text in its language.
    """

    features: np.ndarray
    weights: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    limits: np.ndarray


@lru_cache(maxsize=1)
def letter_codes() -> np.ndarray:
    """For each character its lower-case letter, or 0 if it is no letter."""
    return np.array([ord(chr(code).lower()[0]) if chr(code).isalpha() else 0 for code in range(0x110000)], np.int64)


def ngram_keys(text: str) -> np.ndarray:
    """Hashed keys of all runs of two and three letters; a gap between words counts as one letter.

    Empty if the text has no letter.
    """
    codes = letter_codes()[np.frombuffer(text.encode("utf-32-le"), np.uint32)]
    codes = np.concatenate(([0], codes, [0]))
    codes = codes[np.concatenate(([True], (codes[1:] != 0) | (codes[:-1] != 0)))]
    if len(codes) < 3:
        return np.empty(0, np.int64)
    pairs = codes[:-1] * 0x9E3779B1 + codes[1:]
    triples = pairs[:-1] * 0x85EBCA77 + codes[2:]
    keys = np.concatenate((pairs, triples)) * 0xC2B2AE3D
    return (keys >> 20) & ((1 << KEY_BITS) - 1)


def _parts(text: str) -> Iterator[str]:
    """The text in parts that end at a gap between words, or at full length where none is near."""
    at = 0
    while at < len(text):
        end = at + CHARS_AT_ONCE
        if end < len(text):
            end = max(text.rfind(" ", end - 1000, end), text.rfind("\n", end - 1000, end)) + 1 or end
        yield text[at:end]
        at = end


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-gram keys of a text and how often each occurs."""
    found = [np.unique(ngram_keys(part), return_counts=True) for part in _parts(text)]
    if len(found) < 2:
        return found[0] if found else (np.empty(0, np.int64), np.empty(0, np.int64))
    keys, place = np.unique(np.concatenate([keys for keys, _ in found]), return_inverse=True)
    return keys, np.bincount(place, np.concatenate([counts for _, counts in found])).astype(np.int64)


def _excerpts(text: str) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """N-gram counts of pieces from the middle of a text, one for each length that it reaches.

    The longest piece has some ``2 ** LENGTHS`` letters, so the middle ``CHARS_AT_ONCE`` characters do.
    """
    start = max(len(text) - CHARS_AT_ONCE, 0) // 2
    keys = ngram_keys(text[start:start + CHARS_AT_ONCE])
    pairs = (len(keys) + 1) // 2
    for length in range(min(LENGTHS, pairs.bit_length())):
        size = 1 << length
        at = (pairs - size) // 2
        piece = np.concatenate((keys[at:at + size], keys[pairs + at:pairs + at + size - 1]))
        yield length, *np.unique(piece, return_counts=True)


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The n-gram counts of each labelled text, with length -1, and of its excerpts."""
    for batch in batches:
        for lang, text in zip(batch.column(0), batch.column(1)):
            found = [(-1, *ngram_counts(text.as_py())), *_excerpts(text.as_py())]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang.as_py()] * len(found), pa.string()), pa.array([length for length, _, _ in found], pa.int32()),
                 pa.array([keys for _, keys, _ in found], pa.list_(pa.int32())),
                 pa.array([counts for _, _, counts in found], pa.list_(pa.int32()))], ["lang", "length", "keys", "counts"])


def _unit_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)


def _vectors(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Unit TF-IDF vectors. The last count is of unknown n-grams, taken as all different."""
    damped = np.log1p(counts)
    damped[:, -1] = np.sqrt(counts[:, -1])
    return _unit_rows(damped * weights)


def _cluster(vectors: np.ndarray, clusters: int, rounds: int = 10) -> np.ndarray:
    """Spherical k-means that starts from vectors far from each other."""
    picked = [vectors.mean(axis=0)]
    for _ in range(min(clusters, len(vectors))):
        picked.append(vectors[np.argmin((vectors @ np.array(picked).T).max(axis=1))])
    centres = _unit_rows(np.array(picked[1:]))
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(axis=1)
        centres = _unit_rows(np.array([vectors[nearest == i].mean(axis=0) if (nearest == i).any() else centres[i]
                                       for i in range(len(centres))]))
    return centres


def _least_cosines(cosines: np.ndarray, before: np.ndarray) -> np.ndarray:
    """For each centroid, the cosine below which hardly any text of its language falls.

    ``cosines`` has a row per text. The limit lies five times as far below the median as the lower
    quartile does, so odd texts in the sample don't move it, but at half the median at most, so a
    text with much foreign matter stays in its language. A centroid with few texts takes the
    limit of its whole language, and a language with few texts of this length the one ``before``.
    """
    nearest, best = cosines.argmax(axis=1), cosines.max(axis=1)
    if len(best) < LEAST_TEXTS:
        return before
    groups = [best[nearest == i] for i in range(cosines.shape[1])]
    quartiles = [np.quantile(group if len(group) >= LEAST_TEXTS else best, (0.25, 0.5)) for group in groups]
    return np.array([np.clip(middle - 5 * (middle - low), 0, middle / 2) for low, middle in quartiles])


def fit_languages(labelled: DataFrame, docs_per_language: int = 500, features: int = 6000,
                  clusters: int = 4) -> LanguageModel:
    """Learn several centroids per language from a bounded sample of labelled texts.

    Needs ``doc_id``, ``text`` and ``lang``; rows without text or label are not learned from. At
    most ``docs_per_language`` texts of each language are used, picked by a hash of their id; what
    reaches the driver is bounded by the number of features and languages. No labelled rows give a
    model that knows no language.
    """
    usable = labelled.select("doc_id", F.col("lang").cast("string"), F.col("text").cast("string")).where(
        "lang is not null and text is not null")
    ids = usable.select("doc_id", "lang", F.xxhash64("doc_id").alias("hash"))
    # Of each language only the lowest hashes are ranked, about twice as many as needed.
    sizes = ids.groupBy("lang").agg(F.approx_count_distinct("hash").alias("texts"))
    share = F.col("hash") / 2.0 ** 64 + 0.5
    low = ids.join(broadcast_if_small(materialize(sizes)), "lang").where(
        share * F.col("texts") <= 2 * docs_per_language + 50)
    by_hash = Window.partitionBy("lang").orderBy("hash", "doc_id")
    picked = (low.withColumn("place", F.row_number().over(by_hash))
              .where(F.col("place") <= docs_per_language).select("doc_id", "lang"))
    sample = usable.join(broadcast_if_small(materialize(picked)), ["doc_id", "lang"], "left_semi")
    profiles = materialize(sample.select("lang", "text").mapInArrow(
        _profiles, "lang string, length int, keys array<int>, counts array<int>").where(F.size("keys") > 0))
    whole = profiles.where("length = -1")
    total = whole.count()
    known = (whole.select(F.explode("keys").alias("key")).groupBy("key").count()
             .orderBy(F.desc("count"), "key").limit(features).toPandas())
    size = len(known)
    lookup = np.full(1 << KEY_BITS, size, np.int32)
    lookup[known["key"].to_numpy(np.int64)] = np.arange(size)
    weights = np.log((1 + total) / (1 + np.append(known["count"].to_numpy(np.float64), 0))) + 1
    weights = weights.astype(np.float32)

    def vectors(group: pd.DataFrame) -> np.ndarray:
        counts = np.zeros((len(group), size + 1), np.float32)
        for row, keys, times in zip(counts, group["keys"], group["counts"]):
            np.add.at(row, lookup[keys], times)
        return _vectors(counts, weights)

    def centroids(group: pd.DataFrame) -> pd.DataFrame:
        centres = _cluster(vectors(group[group["length"] == -1]), clusters)
        known_part = centres.copy()
        known_part[:, size] = 0
        limits = [np.zeros(len(centres))]
        for length in range(LENGTHS):
            excerpts = group[group["length"] == length]
            limits.append(_least_cosines(vectors(excerpts) @ known_part.T, limits[-1]) if len(excerpts) else limits[-1])
        return pd.DataFrame({"lang": group["lang"].iloc[0], "centroid": list(centres), "limits": list(np.array(limits[1:]).T)})

    learned = (profiles.groupBy("lang").applyInPandas(centroids, "lang string, centroid array<float>, limits array<double>")
               .orderBy("lang", "centroid").toPandas())
    centres = np.array(learned["centroid"].tolist(), np.float32).reshape(-1, size + 1)
    centres[:, size] = 0
    limits = np.array(learned["limits"].tolist(), np.float64).reshape(-1, LENGTHS)
    return LanguageModel(lookup, weights, learned["lang"].tolist(), centres, limits)


def identify_languages(docs: DataFrame, model: LanguageModel, max_distance: float = 0.97) -> DataFrame:
    """The language of every whole text.

    Needs ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id``, ``lang_pred``,
    ``score`` (cosine similarity to the nearest centroid, 0 to 1) and ``rejected``. A null text or
    one without letters is ``und`` with score 0. A text is rejected if it is ``und``, farther from
    every centroid than labelled texts of its length are, or farther than ``max_distance`` (one
    minus the cosine); but a model that knows no language rejects only texts without letters. Ties
    go to the language that comes first in the alphabet; repeated rows get one result each; no rows
    give no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, weights, languages, centroids, limits = shared.value
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                counts = np.zeros((part.num_rows, len(weights)), np.float32)
                for row, text in zip(counts, part.column(1)):
                    for piece in _parts(text.as_py() or ""):
                        row += np.bincount(features[ngram_keys(piece)], minlength=len(weights))
                lettered = counts.any(axis=1)
                found = lettered & bool(languages)
                names, scores = np.full(len(found), UNDETERMINED, object), np.zeros(len(found))
                far = np.ones(len(found), bool)
                if found.any():
                    likeness = _vectors(counts[found], weights) @ centroids.T
                    names[found] = np.array(languages, object)[likeness.argmax(axis=1)]
                    scores[found] = np.clip(likeness.max(axis=1), 0, 1)
                    length = np.log2((counts[found].sum(axis=1) + 1) / 2).astype(int).clip(0, LENGTHS - 1)
                    far[found] = (likeness < limits[:, length].T).all(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64()),
                     pa.array(far | (1 - scores > max_distance) if languages else ~lettered)],
                    ["doc_id", "lang_pred", "score", "rejected"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        identify, "doc_id long, lang_pred string, score double, rejected boolean")
