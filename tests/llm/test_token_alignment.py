"""Token alignment against plain loops over all links of a small made-up corpus."""

import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from shoppulse.llm import token_alignment
from shoppulse.llm.token_alignment import align_tokenizers

TEXTS = ["The cat sat on the mat.", "the cat", "  two  gaps ", None, "", "naïve café — 中文 😀\n\ttabs", "a▁b", "<s>x</s><|endoftext|>", "1234 56",
         "\x00\x85　x", "word " * 70_000, "x" * 5000, "the cat", " ", "\r\n" * 40]


def file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def spans(tokens):
    """Byte range and id of each token."""
    ends = np.cumsum([len(spelled) for _, spelled in tokens])
    return [(end - len(spelled), end, token) for end, (token, spelled) in zip(ends.tolist(), tokens)]


def expected_rows(texts):
    byte_level, pieces = Tokenizer.from_file(file("byte_bpe_50k.json")), sentencepiece.SentencePieceProcessor(model_file=file("piece_bpe_32k.model"))
    byte_level.encode_special_tokens = True
    letters = {chr(code): byte for byte, code in byte_letters().items()}
    found, counts, documents = [], Counter(), Counter()
    for text in texts:
        left = byte_level.encode(f" {text}", add_special_tokens=False) if text else None
        a = [(i, bytes(letters[c] for c in token)) for i, token in zip(left.ids, left.tokens)] if left else []
        b = [(i, bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode())
             for i in pieces.encode(text or "") for p in [pieces.id_to_piece(i)]]
        if any(b"".join(spelled for _, spelled in side) != f" {text}".encode() for side in (a, b)):
            a, b = [], []
        a, b = spans(a), spans(b)
        common = sorted({end for _, end, _ in a} & {end for _, end, _ in b})
        links, at, groups, start = Counter(), 0, [], 0
        for low, high, token in a:
            while at and b[at - 1][1] > low:
                at -= 1
            while at < len(b) and b[at][0] < high:
                if b[at][1] > low:
                    links[token, b[at][2]] += 1
                at += 1
        sides = [iter(a), iter(b)]
        for end in common:
            group = []
            for side in sides:
                ids = []
                for _, stop, token in side:
                    ids.append(str(token))
                    if stop == end:
                        break
                group.append(",".join(ids))
            groups.append("|".join(group))
        counts.update(links)
        documents.update(links.keys())
        found.append((len(a), len(b), len(common), ";".join(groups), links))
    most = Counter()
    for (_, b), count in counts.items():
        most[b] = max(most[b], count)
    rows = [(n_a, n_b, n_groups, links.total(), groups, sum(n for pair, n in links.items() if counts[pair] == most[pair[1]]),
             sum(n * counts[pair] for pair, n in links.items())) for n_a, n_b, n_groups, groups, links in found]
    return rows, {pair: (documents[pair], count) for pair, count in counts.items()}


def byte_letters():
    """The letter that stands for each byte in a byte-level vocabulary: printable ones for themselves."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    return {byte: byte for byte in printable} | {byte: 256 + place for place, byte in enumerate(others)}


@pytest.mark.parametrize("segment_links", [token_alignment.SEGMENT_LINKS, 10])
def test_links_groups_and_counts(spark, monkeypatch, segment_links):
    monkeypatch.setattr(token_alignment, "SEGMENT_LINKS", segment_links)
    monkeypatch.setattr(token_alignment, "CHARS_AT_ONCE", 50)
    frame = spark.createDataFrame([(i, text, 3) for i, text in enumerate(TEXTS)], "doc_id long, text string, pair int")
    found = align_tokenizers(frame.repartition(3), file("byte_bpe_50k.tiktoken"), file("piece_bpe_32k.model"))
    rows, pairs = expected_rows(TEXTS)
    assert [tuple(r)[1:] for r in found.documents.orderBy("doc_id").collect()] == rows
    assert {(r["a"], r["b"]): (r["documents"], r["links"]) for r in found.pairs.collect()} == pairs


def test_frequent_pairs_fill_bitmaps(spark):
    texts = ["the cat"] * 5000 + ["the the dog"] * 2500
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    found = align_tokenizers(frame, file("byte_bpe_50k.tiktoken"), file("piece_bpe_32k.model"))
    rows, pairs = expected_rows(texts)
    assert [tuple(r)[1:] for r in found.documents.orderBy("doc_id").collect()] == rows
    assert {(r["a"], r["b"]): (r["documents"], r["links"]) for r in found.pairs.collect()} == pairs


def test_no_documents(spark):
    frame = spark.createDataFrame([], "doc_id long, text string")
    found = align_tokenizers(frame, file("byte_bpe_50k.tiktoken"), file("piece_bpe_32k.model"))
    assert found.documents.count() == found.pairs.count() == 0
