"""Packing against a plain reading of the same sequences, and word encoding against the library."""

import random
import zlib

import numpy as np
import pytest

from shelfwise.llm.encoding import load_tokenizer, read_definition, tokenizer_path
from shelfwise.llm.packing import first_pieces, packed_pieces, packed_sequences, rest_lengths
from shelfwise.llm.word_encoding import WordEncoder

# texts made up for the test
ODD = ["", None, " ", "It's  the words' END.\n\nAnd MORE...", "x <|endoftext|> y <|EndOfText|>",
       "ΣΑΣ ΟΔΟΣ", "J̌ ǰ İstanbul é é", "日本語 　 12,5\x1c\x85 don't'stop", "same", "same",
       "Many words, as many as it takes. " * 700, "z" * 5000]


@pytest.fixture(scope="module")
def definition():
    return read_definition(tokenizer_path("word_bpe_49k.json"))


def test_words_encode_like_whole_texts(definition):
    encoder, tokenizer = WordEncoder(definition), load_tokenizer(definition)
    draw = random.Random(5)
    parts = ["a", "Word", "'re", "'S", " ", "\n", "\t", ".", "...", "é", "É", "́", "7", "Σ", " ",
             "<|endoftext|>", "-", "ß", "K", "ﬁ", "Å"]
    made = ["".join(draw.choice(parts) for _ in range(60)) for _ in range(300)]
    for text in [*made, *[t or "" for t in ODD]]:
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), np.uint32).tolist() == expected, text


def test_best_cut_has_the_fewest_pieces():
    first, sizes = first_pieces(60), {60 // k for k in range(1, 61)}
    fewest = [0]
    for length in range(1, 61):
        fewest.append(1 + min(fewest[length - s] for s in sizes if s <= length))
        pieces, left = 0, length
        while left:
            pieces, left = pieces + 1, left - first[left]
        assert pieces == fewest[length]


def test_every_id_lies_in_one_piece(spark, definition):
    tokenizer = load_tokenizer(definition)
    rows = [(i, t, "clash") for i, t in enumerate(ODD)] + [(None, "no id", "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    found = packed_sequences(docs.repartition(3), capacity=256, end_id=1).collect()
    texts, padding = {}, 0
    for row in found:
        ids = np.frombuffer(row["ids"], "<u4")
        assert 0 < len(ids) <= 256
        padding += 0 if len(ids).bit_count() == 1 else 256 - len(ids)
        assert [p["place"] for p in row["pieces"]] == [
            sum(p["length"] for p in row["pieces"][:i]) for i in range(len(row["pieces"]))]
        for p in row["pieces"]:
            texts.setdefault(p["doc_id"], []).append(
                (p["start"], ids[p["place"]:p["place"] + p["length"]].tolist(), p["doc_tokens"]))
    assert len({r["sequence_id"] for r in found}) == len(found)
    total = 0
    for doc_id, text, _ in rows:
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        pieces = sorted(texts.pop(doc_id))
        assert [i for p in pieces for i in p[1]] == expected
        assert {p[2] for p in pieces} == {len(expected)}
        total += len(expected)
    assert not texts and padding < 0.02 * total
    assert packed_sequences(docs.limit(0), capacity=256, end_id=1).count() == 0


def test_last_stretch_needs_no_padding():
    assert rest_lengths(2 * 2048 + 1000, 2048) == [2048, 2048, 512, 256, 128, 64, 32, 8]
    assert rest_lengths(0, 2048) == []


def test_piece_report_gives_the_checksums(spark, sf_small, definition):
    tokenizer = load_tokenizer(definition)
    found = packed_pieces(spark, sf_small).toPandas()
    texts = dict(spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text").collect())
    for doc_id, pieces in found.groupby("doc_id"):
        ids = np.array([*tokenizer.encode(texts.pop(doc_id) or "", add_special_tokens=False).ids, 1], "<u4")
        assert pieces["length"].sum() == len(ids)
        for p in pieces.itertuples():
            assert p.ids_crc32 == zlib.crc32(ids[p.start:p.start + p.length].tobytes())
    assert not texts
    used = found.groupby("sequence_id")["length"].sum()
    padding = (2048 - used[~used.isin([1 << b for b in range(12)])]).sum()
    assert padding < 0.01 * used.sum()
