"""Duplicates, mixing, fingerprints, toxicity and page text on small made-up rows."""

import random

import pytest
from pyspark.sql import functions as F

from shelfwise.llm.fingerprints import edited_fingerprints
from shelfwise.llm.html_text import main_text
from shelfwise.llm.line_dedup import drop_repeated_lines, index_keys, probe_keys, within_edits
from shelfwise.llm.minhash import near_duplicates
from shelfwise.llm.mixing import mix, mixed_documents
from shelfwise.llm.toxicity import THRESHOLD, train

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def table(spark, texts, sources=("a",)):
    return spark.createDataFrame([(i, t, "en", sources[i % len(sources)], len(t or ""))
                                  for i, t in enumerate(texts)], SCHEMA)


def words(draw, n):
    return [f"w{draw.randrange(3000)}" for _ in range(n)]


def shingle_set(text, n):
    parts = (text or "").lower().split()
    return {tuple(parts[i:i + n]) for i in range(max(1, len(parts) - n + 1))} if parts else set()


def test_groups_match_brute_force(spark):
    draw, texts = random.Random(4), [None, "", "one two", "One  two"]
    for _ in range(12):
        base = words(draw, 120)
        for _ in range(8):
            copy = list(base)
            for _ in range(draw.randrange(7)):
                copy[draw.randrange(120)] = "changed"
            texts.append(" ".join(copy))
    sets = [shingle_set(t, 5) for t in texts]
    label = list(range(len(texts)))
    for _ in label:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
        if label == (label := list(label)):
            break
    rows = {r.doc_id: r for r in near_duplicates(table(spark, texts)).collect()}
    assert [rows[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert [rows[i].component_id for i in range(len(texts))] == label
    assert near_duplicates(table(spark, texts).limit(0)).count() == 0


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_edit_join_agrees_with_edit_distance(spark, edits):
    draw, rows = random.Random(2), []
    for _ in range(200):
        a = [draw.choice("abcé") for _ in range(draw.randrange(6, 60))]
        b = list(a)
        for _ in range(draw.randrange(4)):
            i = draw.randrange(len(b))
            b[i:i + draw.randrange(2)] = draw.choice(["", "a", "é"])
        rows.append(("".join(a), "".join(b)))
    near = F.levenshtein("a", "b") <= edits
    met = F.arrays_overlap(index_keys(F.col("a"), edits), probe_keys(F.col("b"), edits)) | (
        F.arrays_overlap(index_keys(F.col("b"), edits), probe_keys(F.col("a"), edits)))
    wrong = spark.createDataFrame(rows, "a string, b string").where(
        (near != within_edits(F.col("a"), F.col("b"), edits)) | (near & ~met))
    assert wrong.count() == 0


def test_repeated_lines_go(spark):
    line = "This line of the text is found in several places, number 1."
    texts = [f"first\n{line}", f"second\n{line}\nend", line.replace("1", "2"), None, "", "short"]
    kept = {r.doc_id: r.text for r in drop_repeated_lines(table(spark, texts)).collect()}
    assert kept == {0: texts[0], 1: "second\nend", 3: None, 4: "", 5: "short"}


def test_short_lines_and_three_edits_repeat(spark):
    line = "The quick brown fox jumps over the lazy dog near the river."
    near, far = line.replace("quick", "quack").replace("dog", "dg") + "!", line.replace("quick", "slow")
    texts = [f"{line}\nAll rights reserved.\n\nend", f"{near}\n\nAll rights reserved.\nnew",
             f"All rights reserved!\n{far}", "end\n\n\nnew"]
    kept = {r.doc_id: r.text for r in drop_repeated_lines(table(spark, texts)).collect()}
    assert kept == {0: texts[0], 1: "\nnew", 2: texts[2]}


def test_mix_shuffles_the_rows_once(spark, capsys):
    docs = spark.createDataFrame([(1, "one two", "a"), (2, "three", None)],
                                 "doc_id long, text string, source string")
    with_joins = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(with_joins)
    spark.conf.set(with_joins, "-1")
    try:
        mixed_documents(docs).explain("formatted")
    finally:
        spark.conf.set(with_joins, before)
    nodes = capsys.readouterr().out.split("\n\n")
    shuffles = [n for n in nodes if " Exchange\n" in n]
    assert len([n for n in shuffles if "row#" in n]) == 1


def test_mix_reaches_targets(spark):
    draw = random.Random(5)
    docs = table(spark, [" ".join(words(draw, draw.randrange(1, 40))) for _ in range(900)] + [None],
                 ("a", "b", "c", None))
    rows = mix(docs).collect()
    taken = {}
    for r in rows:
        taken.setdefault(r.row.source, [0, r.target])[0] += r.copies * r["size"]
        assert 0 <= r.copies <= 2
    assert all(abs(n - target) <= 0.03 * target for n, target in taken.values())
    assert mixed_documents(docs).columns == docs.columns
    assert mixed_documents(docs).count() == sum(r.copies for r in rows)


def test_fingerprints_of_edited_texts(spark):
    texts = [" ".join(f"Part {i} of {d}." for i in range(20)) for d in range(6)] + ["", None]
    rows = {r.doc_id: r for r in edited_fingerprints(table(spark, texts)).collect()}
    assert len(rows) == 8 and all(0.3 < rows[i].near_edited < 0.8 for i in range(5))
    assert rows[0].near_next == 0 and rows[6].near_edited == 1
    assert rows[6].fingerprint == rows[7].fingerprint != rows[0].fingerprint


def test_toxic_words_are_learned():
    draw = random.Random(6)
    rows = [(" ".join([*words(draw, 60), *(["dreadfulword"] * 3 if i % 4 == 0 else [])]),
             int(i % 4 == 0)) for i in range(400)]
    score = train(rows[:300]).scorer()
    right = sum((score(t) >= THRESHOLD) == bool(y) for t, y in rows[300:])
    assert right >= 95 and 0 <= score("") < THRESHOLD


def test_main_text():
    page = ("<html><head><title>t</title></head><body><nav><a href=x>Home</a></nav>"
            "<div class='ad'>Buy this now</div><article><h1>Head &amp; tail</h1><p>One<br>two"
            "<p>Three</p></article><div id=comments><p>Nice text</p></div><footer>end</footer>")
    assert main_text(page) == "Head & tail\n\nOne two\n\nThree"
    assert main_text("") == ""
