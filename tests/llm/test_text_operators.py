"""Documents built for each test, odd ones included: null and empty texts, ties, repeated rows, no
rows, and further columns whose names clash with those of the operators."""


import os
import random
import zlib

import numpy as np
import pytest

from shoppulse.llm import byte_bpe, exact_dedup, language_id, packing, simhash_dedup, token_histogram
from shoppulse.operators.components import connected_components

SCHEMA = "doc_id long, text string, lang string, fingerprint string, length int, keep_id string, tokens int"
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def documents(spark, rows):
    return spark.createDataFrame([(i, t, None, "x", 1, "y", 2) for i, t in rows], SCHEMA)


def sentence(seed, words=30):
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdefghij") for _ in range(5)) for _ in range(words))


ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "Equal Text"), (5, "equal text"), (6, "Équal"), (7, "équal"),
       (8, sentence(1, 3000)), (9, sentence(1, 3000).upper()), (10, "a"), (10, "a"), (None, "no id"), (None, "NO ID")]


def test_exact_duplicates_equal_brute_force(spark):
    found = exact_dedup.exact_duplicates(documents(spark, ODD)).collect()
    rows = {(r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in found}
    groups = {}
    for i, text in set(ODD):
        groups.setdefault((text or "").encode().lower(), set()).add(i)
    assert rows == {(i, k, len(g), i == k) for g in groups.values()
                    for k in [max([x for x in g if x is not None], default=None)] for i in g}


def test_colliding_fingerprints_are_told_apart(spark):
    docs = documents(spark, [(1, "a"), (2, "b"), (3, "a"), (4, "b"), (5, "c")])
    same = docs.selectExpr("doc_id", "1L AS size", "array(0L, 0L, 0L, 0L) AS hash")
    found = exact_dedup.exact_duplicates(docs, same).collect()
    assert {(r["doc_id"], r["keep_id"], r["group_size"]) for r in found} == {
        (1, 3, 2), (3, 3, 2), (2, 4, 2), (4, 4, 2), (5, 5, 1)}


def test_chunk_hashes_combine(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "CHUNK_CHARS", 700)
    docs = documents(spark, [(1, sentence(2, 2000)), (2, "short"), (1, sentence(2, 2000))])
    found = {(r["doc_id"], r["size"], tuple(r["hash"])) for r in exact_dedup.fingerprints(docs).collect()}
    texts = [sentence(2, 2000).encode(), b"short"]
    assert found == {(i + 1, len(t), tuple(h)) for i, (t, h) in enumerate(zip(texts, exact_dedup.polynomial_hashes(texts).tolist()))}


@pytest.mark.parametrize("distance", [2, 3])
def test_near_links_connect_all_close_fingerprints(spark, distance):
    pick = random.Random(distance)
    base = [pick.getrandbits(64) for _ in range(30)]
    prints = sorted({p ^ sum(1 << b for b in pick.sample(range(64), pick.randint(0, 3))) for p in base for _ in range(4)})
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    frame = spark.createDataFrame(signed, "fingerprint long")
    found = {r["node"]: r["component"] for r in connected_components(simhash_dedup.near_links(frame, distance)).collect()}
    root = {p: p for (p,) in signed}
    for _ in signed:
        root = {p: min(root[q] for (q,) in signed if ((p ^ q) & (1 << 64) - 1).bit_count() <= distance) for (p,) in signed}
    assert {p: found.get(p, p) for (p,) in signed} == root


def test_near_duplicates_of_odd_documents(spark):
    found = {(r["doc_id"], r["component_id"]) for r in simhash_dedup.near_duplicates(documents(spark, ODD)).collect()}
    assert {(1, 1), (2, 1), (3, 1), (4, 4), (5, 4), (8, 8), (9, 8), (10, 10), (None, None)} <= found


def test_a_long_chain_is_one_component(spark):
    links = spark.range(1, 200).selectExpr("id AS a", "id - 1 AS b").union(spark.createDataFrame([(500, 501), (7, 7)], "a long, b long"))
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(1, 200)} | {501: 500}


def test_pieces_hold_every_token_once(spark):
    docs = documents(spark, [(i, sentence(i, i * 7)) for i in range(40)] + ODD[:11])
    rows = packing.pack_documents(spark, docs, WORDS, sequence_tokens=64).collect()
    assert len({(r["sequence_id"], r["offset"]) for r in rows}) == len(rows)
    tokenizer = packing.WordIds(WORDS).tokenizer
    expected = []
    for i, text in [(r["doc_id"], r["text"]) for r in docs.collect()]:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        expected += [(i, at, len(ids[at:at + 64]), zlib.crc32(ids[at:at + 64].tobytes()), len(ids)) for at in range(0, len(ids), 64)]
    assert sorted(tuple(r)[:5] for r in rows) == sorted(expected)
    sequences = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert sequences.get(r["sequence_id"], 0) == r["offset"]
        sequences[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(sequences.values()) <= 64 and sorted(sequences) == list(range(len(sequences)))


def test_word_table_gives_the_tokenizer_s_ids():
    words, pick = packing.WordIds(WORDS, most=50), random.Random(5)
    for _ in range(3000):
        text = "".join(pick.choice("abzÜüßİıé,.!?'s \n\t\x1fx1٣中Σς") for _ in range(pick.randint(0, 12)))
        ids = np.frombuffer(words.encode(text), "<u4").tolist()
        assert ids == words.tokenizer.encode(text, add_special_tokens=False).ids, text


def test_bpe_round_trip_and_safe_cuts(spark):
    rows = ODD + [(20, "don't 中文 12abc \x1f  x\n\n y"), (21, "z" * 5000)]
    encoded = byte_bpe.encode_documents(documents(spark, rows), RANKS)
    encoding = byte_bpe.load_encoding(RANKS)
    for r in byte_bpe.decode_documents(encoded, RANKS).collect():
        assert r["n_tokens"] * 4 == len(r["ids"])
        assert (r["doc_id"], bytes(r["decoded"])) in {(i, (t or "").encode()) for i, t in rows}
    pick = random.Random(3)
    for _ in range(2000):
        text = "".join(pick.choice("ab's12 ,.\n\x1f　中é") for _ in range(40))
        parts = list(byte_bpe.split_safely(text, 5))
        assert "".join(parts) == text
        assert [i for part in parts for i in encoding.encode_ordinary(part)] == encoding.encode_ordinary(text)


def test_length_totals_equal_brute_force(spark):
    lengths = [0, 0, 3, 3, 3, 1500, 4000, 9]
    histogram = spark.createDataFrame([(n, lengths.count(n)) for n in set(lengths)], "tokens long, documents long")
    sums = token_histogram.suffix_sums(histogram)
    for r in sums.collect():
        longer = [n for n in lengths if n >= r["tokens"]]
        assert (r["documents_from"], r["tokens_from"]) == (len(longer), sum(longer))
        assert r["quantile"] == sum(n <= r["tokens"] for n in lengths) / len(lengths)
    found = token_histogram.totals_at_limits(sums, [0, 2, 1500, 2000, 99999]).collect()
    assert {tuple(r) for r in found} == {(c, sum(n >= c for n in lengths), sum(min(n, c) for n in lengths))
                                         for c in (0, 2, 1500, 2000, 99999)}
    assert sum(r["documents"] for r in token_histogram.length_histogram(documents(spark, ODD), RANKS).collect()) == len(ODD)


def test_without_known_languages_only_texts_without_letters_are_rejected(spark):
    docs = documents(spark, [(1, "abc"), (2, "12 !"), (3, None)])
    found = language_id.identify_languages(docs, language_id.fit_languages(docs)).collect()
    assert {r["doc_id"]: (r["lang_pred"], r["rejected"]) for r in found} == {1: ("und", False), 2: ("und", True), 3: ("und", True)}


def test_long_texts_count_like_their_words(spark):
    text = "some words of a text\n" * 60_000
    keys, counts = language_id.ngram_counts(text)
    whole, times = np.unique(language_id.ngram_keys(text), return_counts=True)
    assert len(text) > language_id.CHARS_AT_ONCE and set(keys) == set(whole)
    assert np.abs(counts - times).max() <= 1


def test_unlearned_languages_and_random_letters_are_rejected(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = "crc32(cast(doc_id as string)) % 4 = 2"
    model = language_id.fit_languages(docs.where(f"not {held_out}"))
    pick = random.Random(5)
    letters = "".join(pick.choice("abcdefghijklmnopqrstuvwxyz     ") for _ in range(900))
    # Made-up sentences in languages that the documents don't have.
    finnish = "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan. Heille on annettu järki ja omatunto. "
    dutch = "Alle mensen worden vrij en gelijk in waardigheid en rechten geboren. Zij zijn begiftigd met verstand en geweten. "
    asked = [(1, letters), (2, finnish * 4), (3, dutch * 4), (4, "That it."), (5, "Von.")]
    found = {r["doc_id"]: r["rejected"] for r in language_id.identify_languages(documents(spark, asked), model).collect()}
    assert found == {1: True, 2: True, 3: True, 4: False, 5: False}
    kept = language_id.identify_languages(docs.where(f"{held_out} and text rlike '[a-z]'"), model)
    assert kept.where("rejected").count() <= 0.02 * kept.count()


def test_languages_of_held_out_and_odd_texts(spark):
    # Made-up languages: words of two different alphabets.
    def text(lang, seed):
        pick = random.Random(seed)
        return " ".join("".join(pick.choice({"aa": "abcde", "bb": "defgh"}[lang]) for _ in range(5)) for _ in range(40))

    rows = [(i, text(lang, i), lang) for i in range(60) for lang in ("aa", "bb")]
    model = language_id.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = [(i, text(lang, i)) for i, lang in ((1001, "aa"), (1002, "bb"))] + [(1, None), (2, ""), (3, "12 !"), (4, "жжж щщщ " * 9)]
    found = {r["doc_id"]: r for r in language_id.identify_languages(documents(spark, asked), model).collect()}
    assert [found[i]["lang_pred"] for i in (1001, 1002, 1, 2, 3)] == ["aa", "bb", "und", "und", "und"]
    assert [i for i in sorted(found) if found[i]["rejected"]] == [1, 2, 3, 4]


def test_no_rows_give_no_rows(spark):
    none = documents(spark, [])
    model = language_id.fit_languages(none)
    for result in (exact_dedup.exact_duplicates(none), simhash_dedup.near_duplicates(none), packing.pack_documents(spark, none, WORDS),
                   byte_bpe.decode_documents(byte_bpe.encode_documents(none, RANKS), RANKS),
                   token_histogram.suffix_sums(token_histogram.length_histogram(none, RANKS)),
                   language_id.identify_languages(none, model)):
        assert result.count() == 0
    assert language_id.identify_languages(documents(spark, [(1, "abc")]), model).first()["lang_pred"] == "und"


