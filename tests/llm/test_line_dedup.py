"""Repeated lines against a comparison of all lines with all earlier ones."""

import random

import pytest
from pyspark.sql import functions as F

from shelfwise.llm import line_dedup
from shelfwise.llm.line_dedup import drop_repeated_lines, line_keys, repeated_lines


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.fixture(scope="module")
def made() -> list[tuple[int, str]]:
    """Documents made up for the test: a large group of near copies, shifts, short lines and nulls."""
    draw = random.Random(2)
    base = "the quick brown fox jumps over the lazy dog again"
    lines = []
    for i in range(150):
        line = list(base)
        for _ in range(draw.randrange(5)):
            at = draw.randrange(len(line))
            line[at:at + draw.choice([0, 1, 1])] = draw.choice(["", "x", "é", "z"])
        words = "".join(line).split(" ")
        words[draw.randrange(len(words))] = draw.choice(["other", "word", str(i), words[0]])
        lines.append(" ".join(words))
    lines += ["short", "shore", "short", "", "  ", base, "another line that stands alone here", base]
    draw.shuffle(lines)
    return [(i, "\n".join(lines[i * 4:i * 4 + 4])) for i in range(len(lines) // 4 + 1)] + [(99, None)]


@pytest.mark.parametrize("crowd", [0, 5, 10 ** 6])
def test_join_equals_all_pairs(spark, made, monkeypatch, crowd):
    monkeypatch.setattr(line_dedup, "CROWD", crowd)
    monkeypatch.setattr(line_dedup, "BLOCK", 7)
    found = repeated_lines(spark.createDataFrame(made, "doc_id long, text string"))
    lines = [(d, p, line) for d, text in made if text is not None
             for p, line in enumerate(text.split("\n")) if line.strip()]
    expected = {}
    for i, (d, p, line) in enumerate(lines):
        first = next((e for e, _, other in lines[:i] if other == line or (
            min(len(line), len(other)) >= 25 and abs(len(line) - len(other)) <= 3
            and distance(line, other) <= 3)), None)
        if first is not None:
            expected[d, p] = first
    got = {(r["doc_id"], r["place"]): r["first_doc"] for r in found.collect()}
    assert got == expected and len(expected) > 50


def test_near_lines_share_one_of_few_keys(spark):
    """Lines made up for the test, each beside a copy with up to three edits anywhere in it."""
    draw = random.Random(5)
    pairs = []
    for _ in range(600):
        line = draw.choices("abcdé ", k=draw.choice([4, 9, 25, 31, 32, 33, 48, 50, 64, 97, 110, 130]))
        other = list(line)
        for _ in range(draw.randrange(4)):
            at = draw.randrange(len(other) + 1)
            other[at:at + draw.randrange(2)] = draw.choice(["", "x", "a"])
        pairs.append(("".join(line), "".join(other)))
    keys = [line_keys(F.col(c), F.length(c), 3) for c in ("a", "b")]
    rows = spark.createDataFrame(pairs, "a string, b string").select(
        "a", F.arrays_overlap(*keys).alias("meet"), F.size(keys[0]).alias("n")).collect()
    assert all(r.meet for r in rows)
    assert sum(r.n for r in rows if len(r.a) == 110) == 6 * sum(len(r.a) == 110 for r in rows)


def test_empty_table(spark):
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string, n_chars long")).count() == 0
