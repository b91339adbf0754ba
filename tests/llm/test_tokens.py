"""Token counts, token files and lexicon encoding against the tokenizers library."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from shelfwise.llm.encoding import load_tokenizer, read_definition, tokenizer_path
from shelfwise.llm.lexicon import (Lexicon, LexiconEncoder, compile_lexicon, encode_and_decode,
                                   frequent_words, save_lexicon)
from shelfwise.llm.token_counts import ChunkCounter, count_tokens
from shelfwise.llm.token_files import Coder, read_token_files, scaled_frequencies, write_token_files

# texts made up for the test
ODD = ["", None, " ", "  two  spaces ", "a\0b \0", "x<|endoftext|> y", "don't  stop\t\tnow \n\n",
       "日本語 　 é", "same same same", "same same same", "word " * 3000]


@pytest.fixture(scope="module")
def definition():
    return read_definition(tokenizer_path())


@pytest.fixture(scope="module")
def expected(definition):
    tokenizer = load_tokenizer(definition)
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in ODD]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "clash") for i, t in enumerate(ODD)],
                                 "doc_id long, text string, ids string")


def test_spliced_chunks_count_like_whole_texts(definition):
    counter, tokenizer = ChunkCounter(definition, 64, 16), load_tokenizer(definition)
    draw = random.Random(1)
    parts = [" ", "a", "b", "'re", "\n", "<|endoftext|>", "!!", "  ", "1", "é", "<|", "|>"]
    texts = ["".join(draw.choice(parts) for _ in range(400)) for _ in range(50)]
    for text in [*texts, "a" * 900, " " * 500 + "x"]:
        assert counter.count(text) == len(tokenizer.encode(text, add_special_tokens=False).ids)


def test_counts(docs, expected):
    rows = {r.doc_id: r for r in count_tokens(docs).collect()}
    assert [rows[i].n_tokens for i in range(len(ODD))] == [len(e) for e in expected]
    assert rows[7].n_bytes == len(ODD[7].encode()) and rows[10].over_limit


def test_blocks_decode_whole_and_in_part():
    ids = np.random.default_rng(3).zipf(1.3, 600_000).clip(max=50_000).astype(np.uint32)
    coder = Coder(scaled_frequencies(np.bincount(ids)))
    coded = coder.encode(ids)
    assert (coder.decode(len(ids), **coded) == ids).all()
    assert (coder.decode(len(ids), **coded, first=1, last=2) == ids[262_144:524_288]).all()
    coded["words"] = coded["words"][:1000] + b"\1\2\3\4" + coded["words"][1004:]
    with pytest.raises(ValueError, match="checksum"):
        coder.decode(len(ids), **coded)


def test_token_files_round_trip(spark, docs, expected, tmp_path):
    write_token_files(docs, str(tmp_path / "files"), end_id=2)
    rows = read_token_files(spark, str(tmp_path / "files")).orderBy("start").collect()
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in rows] == [[*e, 2] for e in expected]
    assert [r.start for r in rows] == np.cumsum([0, *(len(e) + 1 for e in expected[:-1])]).tolist()


def test_lexicon_finds_its_words_alone(tmp_path):
    words = sorted({b" the", b" then", b" other", b" mother", b" he"})
    save_lexicon(compile_lexicon(words, [[i, i + 1] for i in range(5)]), str(tmp_path / "words"))
    found = Lexicon(str(tmp_path / "words")).find([*words, b" th", b" thens", b"", b"x"])
    assert found.tolist() == [0, 1, 2, 3, 4, -1, -1, -1, -1]


def test_encode_and_decode(docs, expected):
    rows = {r.doc_id: r for r in encode_and_decode(docs).collect()}
    assert [rows[i].ids for i in range(len(ODD))] == expected
    assert [rows[i].decoded for i in range(len(ODD))] == [t or "" for t in ODD]
    assert encode_and_decode(docs.limit(0)).count() == 0


def test_memory_does_not_follow_the_batch(definition, tmp_path):
    save_lexicon(compile_lexicon([b" word"], [[5]]), str(tmp_path / "words"))
    coder = LexiconEncoder(definition, str(tmp_path / "words"))

    def peak(n):
        batch = pa.RecordBatch.from_pydict({"doc_id": range(n), "text": ["some other text " * 600] * n})
        tracemalloc.start()
        assert sum(b.num_rows for b in coder.coded(batch)) == n
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return most

    assert peak(400) < 1.5 * peak(100)


def test_frequent_words_are_counted_over_all_texts(spark):
    rows = spark.range(60_000).selectExpr(
        "id as doc_id", "if(id < 50, concat('word', id, ' common'), 'common') as text")
    assert frequent_words(rows, 100) == ["common", *sorted(f"word{i}" for i in range(50))]
    assert frequent_words(rows, 1) == ["common"]
