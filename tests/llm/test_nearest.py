"""Vector search against a full scan."""

import numpy as np
import pytest

from shelfwise.llm.nearest import build_graph, nearest_neighbours

SCHEMA = "vec_id long, embedding array<double>"


def recall(spark, rows, odd, every, k, **options):
    """Share of the true neighbours found, and the queries answered with ``k`` of them."""
    table = spark.createDataFrame(rows + odd, SCHEMA)
    found = {}
    for r in nearest_neighbours(table, table.where(f"vec_id % {every} = 0"), k, **options
                                ).orderBy("rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    ids, held = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    hits = 0
    for query, near in found.items():
        score = (held * held[ids == query][0]).sum(axis=1)
        score[ids == query] = -np.inf
        hits += len(set(near) & set(ids[np.lexsort((ids, -score))[:k]]))
    return hits / (k * len(found)), sum(len(near) == k for near in found.values())


def test_recall_and_odd_vectors(spark):
    vectors = np.random.default_rng(8).normal(size=(1500, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(2000 + i, vectors[0].tolist()) for i in range(50)]
    odd = [(3000, None), (3001, [0.0] * 16), (3002, [float("nan")] * 16), (3003, [None] * 16)]
    share, whole = recall(spark, rows, odd, 50, 10)
    assert share >= 0.9 and whole == 31


def test_recall_with_far_more_lists_than_are_searched(spark):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(300, 12))
    vectors = centres[draw.integers(300, size=8000)] + 0.3 * draw.normal(size=(8000, 12))
    share, whole = recall(spark, [(i, v.tolist()) for i, v in enumerate(vectors)], [], 40, 10,
                          lists=400)
    assert share >= 0.9 and whole == 200


def test_lists_are_balanced():
    draw = np.random.default_rng(4)
    # a third of the vectors lie close together
    vectors = np.concatenate([draw.normal(size=(4000, 24)), 3 + draw.normal(size=(2000, 24))])
    longest = float(np.sqrt((vectors ** 2).sum(axis=1)).max())
    graph = build_graph(vectors, 60, longest)
    own = (graph.lifted(vectors, queries=False) @ graph.centroids.T).argmax(axis=1)
    assert np.bincount(own, minlength=60).max() <= 4 * 100


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0])], [(1, None), (2, [0.0, 0.0])]])
def test_nothing_to_find(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA)
    assert nearest_neighbours(table, table).count() == 0
