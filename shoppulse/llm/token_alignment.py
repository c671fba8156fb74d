"""Which tokens of two tokenizers stand for the same text, counted over a corpus.

Every pair of tokens has an inverted list of its documents: bitmaps, one for whether a document
links the pair and more for the binary digits of how often. The lists are kept per segment, a
run of documents that one task reads together, so that counts return to documents segment by segment.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoppulse.llm.byte_bpe import PART_CHARS, encode, load_encoding
from shoppulse.session import job_dir, materialize

# Documents of a segment, which fit Spark's bitmaps of 4,096 bytes, and the links after which it ends.
SEGMENT_DOCS, SEGMENT_LINKS = 1 << 15, 6_000_000
BITMAP_BYTES = SEGMENT_DOCS // 8
# Characters that are aligned together.
CHARS_AT_ONCE = 1 << 20
TOKEN_BITS = 24
# A lone space: no piece goes on beyond it, and each text gets a space before it.
LONE_SPACE = regex.compile("(?<=[^ ]) (?=[^ ])")

STORED = ("segment long, place int, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
          "pair long, plane int, bits binary")


class Tokens(NamedTuple):
    """The bytes of each token of a vocabulary, their number, and the ids as text before ``,`` and before the end of a group."""

    spelled: list[bytes]
    sizes: np.ndarray
    written: list[str]


class Alignment(NamedTuple):
    """``documents`` and ``pairs`` as :func:`align_tokenizers` describes them."""

    documents: DataFrame
    pairs: DataFrame


def _tokens(spelled: list[bytes], group_end: str) -> Tokens:
    return Tokens(spelled, np.array([len(token) for token in spelled]),
                  [f"{token}{end}" for token in range(len(spelled)) for end in (",", group_end)])


@lru_cache(maxsize=2)
def load_byte_tokens(rank_path: str) -> Tokens:
    encoding = load_encoding(rank_path)
    return _tokens([encoding.decode_single_token_bytes(token) for token in range(encoding.n_vocab)], "|")


@lru_cache(maxsize=2)
def load_pieces(model_path: str) -> tuple[sentencepiece.SentencePieceProcessor, Tokens]:
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    pieces = [(model.id_to_piece(token), model.is_byte(token)) for token in range(model.get_piece_size())]
    return model, _tokens([bytes([int(piece[3:5], 16)]) if is_byte else piece.replace("▁", " ").encode()
                           for piece, is_byte in pieces], ";")


def encode_pieces(text: str, model: sentencepiece.SentencePieceProcessor) -> list[int]:
    """The piece ids of a whole text; a long one is cut at lone spaces, which changes no id."""
    ids, start = [], 0
    while len(text) - start > PART_CHARS and (cut := LONE_SPACE.search(text, start + PART_CHARS)):
        ids += model.encode(text[start:cut.start()])
        start = cut.end()
    return ids + model.encode(text[start:])


def encode_both(text: str | None, rank_path: str, model_path: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of a space and the text in both vocabularies; none if their bytes aren't exactly these."""
    if text:
        encoding, (model, pieces), spelled = load_encoding(rank_path), load_pieces(model_path), f" {text}".encode()
        left, right = encode(f" {text}", encoding), encode_pieces(text, model)
        if encoding.decode_bytes(left) == spelled == b"".join(map(pieces.spelled.__getitem__, right)):
            return np.frombuffer(left, np.uint32).astype(np.int64), np.array(right, np.int64)
    return np.empty(0, np.int64), np.empty(0, np.int64)


def align(encoded: list[tuple[np.ndarray, np.ndarray]], left: Tokens, right: Tokens) -> tuple[pa.RecordBatch, np.ndarray]:
    """Groups and links of some documents that are taken as one long text.

    Tokens overlap in one stretch between two neighbouring token ends of either side, so there are
    as many links as such stretches. Returns a row per document and the links as numbers made of
    both token ids and the document's place, in this order.
    """
    a, b = (np.concatenate(ids) for ids in zip(*encoded))
    ends_a, ends_b = left.sizes[a].cumsum(), right.sizes[b].cumsum()
    closes_a, closes_b = np.isin(ends_a, ends_b, assume_unique=True), np.isin(ends_b, ends_a, assume_unique=True)
    # In the text of the groups, a token stands after the other side's tokens of the groups before.
    closed_a, closed_b = np.flatnonzero(closes_a) + 1, np.concatenate([[0], np.flatnonzero(closes_b) + 1])
    order = np.empty(len(a) + len(b), np.int64)
    written = left.written + right.written
    order[np.arange(len(a)) + closed_b[closes_a.cumsum() - closes_a]] = 2 * a + closes_a
    order[np.arange(len(b)) + closed_a[closes_b.cumsum() - closes_b]] = len(left.written) + 2 * b + closes_b
    n_a, n_b = (np.array([len(ids) for ids in side]) for side in zip(*encoded))
    token_ends = np.concatenate([[0], (n_a + n_b).cumsum()])
    groups = ["".join(map(written.__getitem__, order[start:end].tolist()))[:-1] for start, end in zip(token_ends, token_ends[1:])]
    n_groups = np.diff(np.concatenate([[0], closes_a.cumsum()])[np.concatenate([[0], n_a.cumsum()])])
    stretches = np.sort(np.concatenate([ends_a, ends_b[~closes_b]]))
    pair = (a[np.searchsorted(ends_a, stretches)] << TOKEN_BITS) | b[np.searchsorted(ends_b, stretches)]
    n_links = n_a + n_b - n_groups
    rows = pa.RecordBatch.from_arrays([*map(pa.array, (n_a, n_b, n_groups, n_links, groups))],
                                      ["n_a", "n_b", "n_groups", "n_links", "groups"])
    return rows, pair * SEGMENT_DOCS + np.repeat(np.arange(len(encoded)), n_links)


def pair_bitmaps(links: np.ndarray) -> Iterator[tuple[int, np.ndarray, pa.Array]]:
    """The compressed bitmaps of a segment's links: plane, pairs, and the documents of each pair.

    Plane 0 holds the documents that link a pair at all; plane p the digit 2**(p - 1) of how often
    they do so again. A bitmap of few documents is a list of 16-bit places, which is always shorter than
    a full bitmap of 4,096 bytes.
    """
    links.sort()
    first = np.flatnonzero(np.diff(links, prepend=-1))
    links, again = links[first], np.diff(first, append=len(links)) - 1
    for plane in range(int(again.max(initial=0)).bit_length() + 1):
        chosen = links if plane == 0 else links[(again >> (plane - 1)) & 1 == 1]
        pairs, places = chosen // SEGMENT_DOCS, (chosen % SEGMENT_DOCS).astype("<u2")
        bounds = np.append(np.flatnonzero(np.diff(pairs, prepend=-1)), len(pairs))
        pairs, sizes = pairs[bounds[:-1]], 2 * np.diff(bounds)
        full = sizes >= BITMAP_BYTES
        listed = places[np.repeat(~full, sizes // 2)]
        offsets = np.concatenate([[0], sizes[~full].cumsum()]).astype(np.int32)
        yield plane, pairs[~full], pa.Array.from_buffers(
            pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(listed.tobytes())])
        for row in np.flatnonzero(full):
            bitmap = np.zeros(SEGMENT_DOCS, bool)
            bitmap[places[bounds[row]:bounds[row + 1]]] = True
            yield plane, pairs[row:row + 1], pa.array([np.packbits(bitmap, bitorder="little").tobytes()], pa.binary())


def _batches_of_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slices of about CHARS_AT_ONCE bytes of text, or of a single longer one."""
    for batch in batches:
        sizes = batch.column(1).cast(pa.binary()).fill_null(b"")
        ends, start = np.cumsum([len(text.as_buffer()) for text in sizes]), 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + CHARS_AT_ONCE, "right")))
            yield batch.slice(start, end - start)
            start = end


def _aligned(rank_path: str, model_path: str):
    """A task that returns a row per document and then, per segment, a row for each pair's bitmap."""
    schema = pa.schema([("segment", pa.int64()), ("place", pa.int32()), ("doc_id", pa.int64()), ("n_a", pa.int64()),
                        ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()), ("groups", pa.string()),
                        ("pair", pa.int64()), ("plane", pa.int32()), ("bits", pa.binary())])

    def rows(size: int, **columns) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[field.name], field.type) if field.name in columns else pa.nulls(size, field.type)
             for field in schema], schema=schema)

    def bitmaps(segment: int, links: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        for plane, pairs, bits in pair_bitmaps(np.concatenate(links)):
            yield rows(len(pairs), segment=np.full(len(pairs), segment), pair=pairs, plane=np.full(len(pairs), plane), bits=bits)

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left, right = load_byte_tokens(rank_path), load_pieces(model_path)[1]
        segment, docs, links = TaskContext.get().partitionId() << 32, 0, []
        for batch in _batches_of_texts(batches):
            size = batch.num_rows
            if docs + size > SEGMENT_DOCS or sum(map(len, links)) > SEGMENT_LINKS:
                yield from bitmaps(segment, links)
                segment, docs, links = segment + 1, 0, []
            found, new = align([encode_both(text.as_py(), rank_path, model_path) for text in batch.column(1)], left, right)
            links.append(new + docs)
            yield rows(size, segment=np.full(size, segment), place=np.arange(docs, docs + size), doc_id=batch.column(0),
                       **{name: found.column(name) for name in found.schema.names})
            docs += size
        if docs:
            yield from bitmaps(segment, links)

    return aligned


def count_pairs(bitmaps: DataFrame) -> DataFrame:
    """``documents`` and ``links`` of each ``pair`` over the corpus, and whether it is its right token's ``best``."""
    size = F.octet_length("bits")
    ones = F.when(size < BITMAP_BYTES, F.floor(size / 2)).otherwise(F.bitmap_count("bits"))
    times = F.when(F.col("plane") == 0, 1).otherwise(F.expr("shiftleft(1L, plane - 1)"))
    pairs = materialize(bitmaps.groupBy("pair").agg(F.sum(F.when(F.col("plane") == 0, ones)).alias("documents"),
                                                    F.sum(ones * times).alias("links")))
    right = F.col("pair").bitwiseAND((1 << TOKEN_BITS) - 1).alias("b")
    most = pairs.groupBy(right).agg(F.max("links").alias("most"))
    return pairs.select("*", right).join(most, "b").select("pair", "documents", "links", (F.col("links") == F.col("most")).alias("best"))


def return_counts(bitmaps: pa.Table) -> pa.Table:
    """Add up what the pairs of one segment bring to each of its documents."""
    best, total = np.zeros(SEGMENT_DOCS, np.int64), np.zeros(SEGMENT_DOCS, np.int64)
    for batch in bitmaps.to_batches():
        plane, counts, is_best = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("plane", "links", "best"))
        times = 1 << np.maximum(plane.astype(np.int64) - 1, 0)
        bits = batch.column("bits")
        sizes = np.array([len(one.as_buffer()) for one in bits])
        full = sizes == BITMAP_BYTES
        listed = bits.filter(pa.array(~full))
        places = np.frombuffer(b"".join(listed.to_pylist()), "<u2")
        np.add.at(best, places, np.repeat((times * is_best)[~full], sizes[~full] // 2))
        np.add.at(total, places, np.repeat((times * counts)[~full], sizes[~full] // 2))
        for row in np.flatnonzero(full):
            bitmap = np.unpackbits(np.frombuffer(bits[row].as_py(), np.uint8), bitorder="little")
            best += bitmap * (times[row] * is_best[row])
            total += bitmap * (times[row] * counts[row])
    places = np.flatnonzero(total)
    return pa.table({"segment": np.full(len(places), bitmaps.column("segment")[0].as_py()), "place": places.astype(np.int32),
                     "n_best": best[places], "count_sum": total[places]})


def align_tokenizers(docs: DataFrame, rank_path: str, model_path: str, groups: Column | None = None) -> Alignment:
    """Align the tokens of a byte-level BPE rank file (a) and of a piece model (b) over whole texts.

    Both encode a space and the text. Tokens link where they share bytes, and form a group between
    two places where both end. Needs ``doc_id`` and ``text``; other columns are ignored.

    ``documents`` has per input row ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``groups``
    (like ``a1,a2|b1;a3|b2,b3``), ``n_best`` (links of pairs that no other pair with the same b
    exceeds in the corpus) and ``count_sum`` (the corpus counts of its links, added up). ``groups`` may
    be an expression on that text, such as a digest, to store instead. ``pairs`` has ``a``, ``b``,
    ``documents`` and ``links``. Null and empty texts, and those whose tokens don't give back the text's
    bytes, have no tokens: zeros and an empty text. Repeated rows count each; no rows give no rows.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_aligned(rank_path, model_path), STORED)
    # Encoding is the costly step: its results are stored once and read twice, by documents and by pairs.
    target = f"{job_dir(spark, 'token_alignment')}/rows"
    rows.withColumn("groups", F.col("groups") if groups is None else groups).write.parquet(target)
    stored = spark.read.parquet(target)
    bitmaps = stored.where("pair is not null").select("segment", "pair", "plane", "bits")
    pairs = materialize(count_pairs(bitmaps))
    scores = (bitmaps.join(pairs, "pair").select("segment", "plane", "bits", "links", "best").groupBy("segment")
              .applyInArrow(return_counts, "segment long, place int, n_best long, count_sum long"))
    documents = stored.where("place is not null").join(scores, ["segment", "place"], "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups",
        *[F.coalesce(name, F.lit(0)).alias(name) for name in ("n_best", "count_sum")])
    return Alignment(documents, pairs.select(
        F.shiftright("pair", TOKEN_BITS).alias("a"), F.col("pair").bitwiseAND((1 << TOKEN_BITS) - 1).alias("b"), "documents", "links"))
