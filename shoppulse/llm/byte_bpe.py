"""Byte-level BPE: whole texts to token ids and ids back to bytes, by a local rank file."""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How texts are split before merging; it belongs to the vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Places that no match of the split pattern spans, whatever stands around them: a space after
# something else, and a change between letters, digits and other signs (but for apostrophes).
SAFE_BOUNDARY = regex.compile(
    r"(?<=\S)(?=[ \n])|(?<=\p{L})(?=\p{N})|(?<=\p{N})(?=\p{L})|(?<=[^\s\p{L}\p{N}'])(?=[\p{L}\p{N}])")
# A run of white space that the library's regular expressions can't take in one match. All but its
# last character is one match, or all of it at the end of a text.
LONG_GAP = regex.compile(r"(?<!\p{White_Space})\p{White_Space}{10000,}+")
ONE_MATCH = "(?s:.+)"
PART_CHARS = 1 << 18
ROWS_AT_ONCE = 256


@lru_cache(maxsize=4)
def load_encoding(rank_path: str, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """One encoding per Python worker, rank file (lines of a base64 token and its rank) and pattern.

    The encoding is named after its file.
    """
    with open(rank_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(rank_path, pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def split_safely(text: str, part_chars: int = PART_CHARS) -> Iterator[str]:
    """Cut a long text where encoding the parts one by one gives the same ids as the whole."""
    start = 0
    while len(text) - start > part_chars and (cut := SAFE_BOUNDARY.search(text, start + part_chars)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def encode(text: str | None, encoding: tiktoken.Encoding) -> array:
    """The token ids of a whole text, special tokens' names being ordinary text; null is empty."""
    ids, text, start = array("I"), text or "", 0
    for gap in LONG_GAP.finditer(text):
        end = gap.end() if gap.end() == len(text) else gap.end() - 1
        for part in split_safely(text[start:gap.start()]):
            ids.extend(encoding.encode_ordinary(part))
        ids.extend(load_encoding(encoding.name, ONE_MATCH).encode_ordinary(text[gap.start():end]))
        start = end
    for part in split_safely(text[start:]):
        ids.extend(encoding.encode_ordinary(part))
    return ids


def encode_documents(docs: DataFrame, rank_path: str) -> DataFrame:
    """Token ids of every text.

    Needs ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id``, ``n_tokens`` and
    ``ids``, the ids as little-endian unsigned 32-bit numbers in one binary value. A null or empty
    text has no ids; repeated rows get one result each; no rows give no rows.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(rank_path)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                ids = [encode(text.as_py(), encoding) for text in part.column(1)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(map(len, ids), pa.int64()),
                     pa.array([one.tobytes() for one in ids], pa.binary())], ["doc_id", "n_tokens", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        encoded, "doc_id long, n_tokens long, ids binary")


def decode_documents(encoded: DataFrame, rank_path: str) -> DataFrame:
    """Add ``decoded``, the raw bytes that the ids of each row stand for.

    Takes the rows of :func:`encode_documents`. Bytes are never read as text, so ids that end in
    the middle of a character decode too. Null ids give null; an id outside the vocabulary is an
    error.
    """

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(rank_path)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                texts = [None if ids is None else encoding.decode_bytes(array("I", ids))
                         for ids in part.column(2).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())],
                                                 [*part.schema.names, "decoded"])

    return encoded.select("doc_id", "n_tokens", "ids").mapInArrow(
        decoded, "doc_id long, n_tokens long, ids binary, decoded binary")
