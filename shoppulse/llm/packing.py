"""Pack tokenised documents into training sequences of one length with little padding."""

from __future__ import annotations

import heapq
import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoppulse.session import materialize

SEQUENCE_TOKENS = 4096
END_ID = 2
# Latin letters, with or without accents, come before this character.
LATIN_END = "\u0250"
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


class WordIds(dict):
    """Token ids, as little-endian 32-bit numbers, of each run of non-space characters.

    For a tokenizer that drops white space and never joins characters across it, a text's ids are
    those of its words one after the other. Words are looked up with A-Z lower-cased, as the
    tokenizer does first. Memory stays bounded: beyond ``most`` words it starts afresh.
    """

    def __init__(self, path: str, most: int = 300_000):
        from tokenizers import Tokenizer, pre_tokenizers

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.accented = {code: as_bytes(chr(code))[0][0] for code in range(0x80, ord(LATIN_END))}
        self.most = most

    def __missing__(self, word: bytes) -> bytes:
        stem = word.rstrip(b".,;:!?")
        letters = stem.decode().lower()
        if letters.isalpha() and max(letters) < LATIN_END:
            # One word, of letters that no normalising changes, and perhaps punctuation after it.
            if not stem.isascii():
                letters = letters.translate(self.accented)
            ids = array("I", [token.id for token in self.model.tokenize(letters)]).tobytes()
            if stem != word:
                ids += self[word[len(stem):]]
        else:
            ids = array("I", self.tokenizer.encode(word.decode(), add_special_tokens=False).ids).tobytes()
        if len(self) >= self.most:
            self.clear()
        self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, (text or "").encode().lower().split()))


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """One table per Python worker, which keeps it from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordIds(path)


def cut_pieces(docs: DataFrame, tokenizer_path: str, sequence_tokens: int = SEQUENCE_TOKENS,
               end_id: int = END_ID) -> DataFrame:
    """Tokenise each text, add ``end_id`` and cut the ids into pieces that fit a sequence.

    Only the last piece of a document is shorter than a sequence. Returns ``doc_id``, ``start``,
    ``length``, ``ids_crc32`` and ``doc_tokens`` per piece.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(tokenizer_path)
        end = np.array([end_id], "<u4").tobytes()
        width = 4 * sequence_tokens
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = words.encode(text.as_py()) + end
                for at in range(0, len(ids), width):
                    piece = ids[at:at + width]
                    rows.append((doc_id, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4))
            columns = [pa.array(column, pa.int64()) for column in zip(*rows)] or [pa.array([], pa.int64())] * 5
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES)


def pack_histogram(counts: dict[int, int], sequence_tokens: int = SEQUENCE_TOKENS) -> list[tuple[int, list[int]]]:
    """Shortest-pack-first packing: how often to build which pattern of lengths.

    Lengths are placed longest first, each into the pattern with the most room left, or into a new
    pattern if it fits nowhere. Patterns carry a count, and a length that runs out part of the way
    splits it, so the work depends on the number of lengths, not of documents.
    """
    done, open_patterns, ties = [], [], 0
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            if open_patterns and -open_patterns[0][0] >= length:
                room, _, times, lengths = heapq.heappop(open_patterns)
                room = -room
            else:
                room, times, lengths = sequence_tokens, left, []
            used = min(times, left)
            if times > used:
                heapq.heappush(open_patterns, (-room, ties := ties + 1, times - used, lengths))
            left -= used
            if room == length:
                done.append((used, [*lengths, length]))
            else:
                heapq.heappush(open_patterns, (length - room, ties := ties + 1, used, [*lengths, length]))
    return done + [(times, lengths) for _, _, times, lengths in open_patterns]


def slot_table(patterns: list[tuple[int, list[int]]]) -> np.ndarray:
    """Rows of length, first rank, first sequence and offset, sorted by length and rank.

    The pieces of one length are numbered by rank; a pattern built n times takes the next n ranks
    for each of its slots.
    """
    next_rank: dict[int, int] = {}
    rows, sequence = [], 0
    for times, lengths in patterns:
        offset = 0
        for length in lengths:
            rank = next_rank.get(length, 0)
            rows.append((length, rank, sequence, offset))
            next_rank[length] = rank + times
            offset += length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def rank_by_length(pieces: DataFrame, spread: int) -> DataFrame:
    """Number the pieces of each length from 0.

    The rows of a length are dealt over ``spread`` groups, each numbered by itself after the counts
    of the groups before it, so a length that most documents share does not meet in one task.
    """
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(spread)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (dealt.groupBy("length", "part").agg(F.count("*").alias("n"))
              .select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")))
    own = Window.partitionBy("length", "part").orderBy("doc_id", "start", "ids_crc32")
    return (dealt.withColumn("own", F.row_number().over(own) - 1).join(firsts, ["length", "part"])
            .withColumn("rank", F.col("first") + F.col("own")).drop("part", "own", "first"))


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer_path: str,
                   sequence_tokens: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Pack all documents into sequences of at most ``sequence_tokens`` tokens.

    Needs ``doc_id`` and ``text``; other columns are ignored. Returns one row per piece: the
    columns of :func:`cut_pieces`, ``sequence_id`` and ``offset``, its place there. A null or empty
    text is one piece that holds the end token; repeated rows are packed as often as they occur; no
    rows give no rows.

    Only the length histogram, which has at most ``sequence_tokens`` rows, and the patterns made
    from it are held on the driver.
    """
    pieces = materialize(cut_pieces(docs, tokenizer_path, sequence_tokens, end_id))
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    slots = spark.sparkContext.broadcast(slot_table(pack_histogram(counts, sequence_tokens)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, rank, sequence, offset = slots.value.T
        # Ranks stay below 2**48, so length and rank sort as one number.
        keys = (length << 48) + rank
        for batch in batches:
            own_length, own_rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            slot = np.searchsorted(keys, (own_length << 48) + own_rank, side="right") - 1
            columns = [*batch.columns[:-1], pa.array(sequence[slot] + own_rank - rank[slot]), pa.array(offset[slot])]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "sequence_id", "offset"])

    spread = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranked = rank_by_length(pieces, spread).select(*pieces.columns, "rank")
    return ranked.mapInArrow(place, f"{PIECES}, sequence_id long, offset long")
