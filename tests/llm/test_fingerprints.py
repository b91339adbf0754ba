"""Fingerprints against plain sets of digests."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from shelfwise.llm import fingerprints
from shelfwise.llm.fingerprints import digests, edited_fingerprints


def made_up_text(draw, sentences):
    return " ".join(" ".join("".join(draw.choices("abinorst", k=4)) for _ in range(6)) + "."
                    for _ in range(sentences))


def test_likeness_equals_a_comparison_of_sets(spark):
    draw = random.Random(3)
    texts = [made_up_text(draw, n) for n in (1, 5, 30, 900, 0, 12, 12, 300)]
    texts += [texts[3], texts[3] + " One more.", None, "n n n n", "One. One. One."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    plain = [t or "" for t in texts]
    edited = [t[:len(t) - len(t) // 2] + plain[(i + 1) % len(plain)][:len(t) // 2]
              for i, t in enumerate(plain)]
    sets = {r.t: set(r.d) for r in spark.createDataFrame(
        [(t,) for t in plain + edited], "t string").select("t", digests(F.col("t")).alias("d"))
        .collect()}

    def alike(a, b):
        total = len(sets[a]) + len(sets[b])
        return 1 - len(sets[a] ^ sets[b]) / total if total else 1.0

    rows = edited_fingerprints(docs).orderBy("doc_id").collect()
    assert [r.doc_id for r in rows] == list(range(len(texts)))
    for i, r in enumerate(rows):
        assert r.n_chars == len(plain[i])
        assert r.edited_sha256 == hashlib.sha256(edited[i].encode()).hexdigest()
        assert r.near_edited == pytest.approx(alike(plain[i], edited[i]))
        assert r.near_next == pytest.approx(alike(plain[i], plain[(i + 1) % len(plain)]))
    assert rows[3].fingerprint == rows[8].fingerprint != rows[9].fingerprint


def test_later_passes_start_from_the_rows_that_are_left(spark, monkeypatch):
    passes = []

    def seen(rows, columns, tables, seed=0, sketches=fingerprints.sketches):
        passes.append(rows._jdf.queryExecution().optimizedPlan().toString())
        return sketches(rows, columns, tables, seed)

    monkeypatch.setattr(fingerprints, "sketches", seen)
    draw = random.Random(4)
    texts = [made_up_text(draw, n) for n in (1, 700, 900, 40)]
    assert edited_fingerprints(spark.createDataFrame(
        list(enumerate(texts)), "doc_id long, text string")).count() == 4
    assert len(passes) > 1 and not any("Join" in plan for plan in passes)


def test_fingerprints_are_not_stored_on_the_way(spark, monkeypatch):
    kept = []

    def seen(df, stored=fingerprints.stored):
        kept.append(df.columns)
        return stored(df)

    monkeypatch.setattr(fingerprints, "stored", seen)
    rows = edited_fingerprints(spark.createDataFrame([(1, "One. Two."), (2, "Three.")],
                                                     "doc_id long, text string"))
    assert rows.where("fingerprint != ''").count() == 2
    assert kept and not any("fingerprint" in columns for columns in kept)


def test_no_documents(spark):
    assert edited_fingerprints(spark.createDataFrame([], "doc_id long, text string")).count() == 0
