"""Pipeline stages on rows without an id and on repeated rows."""

import pytest

from corpus_pipeline import drop_lines, drop_near_duplicates
from shelfwise.llm import minhash, tables

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def rows(spark, *docs):
    return spark.createDataFrame([(i, t, None, None, len(t or "")) for i, t in docs], SCHEMA)


@pytest.mark.parametrize("stage", [drop_lines, drop_near_duplicates])
def test_rows_without_id_stay_and_copies_go(spark, stage):
    one, two, three = (" ".join(f"{w}{i}" for i in range(30)) for w in ("river", "stone", "cloud"))
    docs = rows(spark, (None, one), (None, two), (7, three), (7, three), (8, three), (9, None))
    kept = stage(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((str(r.doc_id), r.text or "") for r in kept.collect()) == sorted(
        [("None", one), ("None", two), ("7", three), ("9", "")])


def test_near_duplicates_do_not_store_the_texts_again(spark, monkeypatch):
    written = []

    def stored(df):
        written.append(df.columns)
        return keep(df)

    keep = tables.stored
    for module in (tables, minhash):
        monkeypatch.setattr(module, "stored", stored)
    text = " ".join(f"river{i}" for i in range(30))
    docs = rows(spark, (2, text), (1, text), (3, text + " stone"))
    assert [r.doc_id for r in drop_near_duplicates(spark, docs, "").collect()] == [1]
    assert written and not any("text" in columns for columns in written)


def test_near_duplicates_keep_every_row_without_words(spark):
    docs = rows(spark, (1, ""), (1, ""), (2, None), (None, None), (None, None), (None, " \n"))
    assert drop_near_duplicates(spark, docs, "").count() == 6


def test_near_duplicates_with_one_id_are_told_apart(spark):
    one, two = (" ".join(f"{w}{i}" for i in range(30)) for w in ("river", "stone"))
    docs = rows(spark, (0, one), (None, one), (0, two), (None, two + " end"), (0, two))
    kept = drop_near_duplicates(spark, docs, "").collect()
    assert sorted((r.doc_id, r.text) for r in kept) == [(0, one), (0, two)]
