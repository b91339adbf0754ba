"""Approximate nearest neighbours with balanced posting lists.

Vectors are grouped around centroids into lists of even length, and each is put
into the lists of several close centroids, so that none is lost at a border.
The centroids form a graph in memory, which is walked to find the lists closest
to a query; lists much farther away than the closest one are skipped.  How many
lists to search, and how far, is measured: a few queries are answered by a full
scan first, and both limits are set so that their neighbours are found.  The
lists chosen are searched exactly.  Inner products become distances by one more coordinate that gives all
vectors the same length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.tables import stored
from shelfwise.sources.tables import read_table

#: Vectors drawn at random to place the centroids, and how many of them each centroid needs.
SAMPLE, SAMPLE_PER_LIST = 20_000, 16

#: Lists for each square root of the number of vectors, so lists and their number grow alike.
LISTS_PER_ROOT = 0.4

#: Copies of a vector at most, and how much farther than the nearest centroid their lists may be.
COPIES, BORDER = 4, 1.25

#: Queries answered by a full scan, and the shares of their neighbours that must lie within the
#: number of lists searched and within the distance ratio.
TRIALS, IN_LISTS, IN_RATIO = 256, 0.965, 0.995

#: Vectors of a list that one row holds, and vectors compared or assigned at once.
BLOCK, STEP = 16_384, 1_024


@dataclass
class CentroidGraph:
    """Centroids linked to their neighbours, searched by a greedy walk."""

    centroids: np.ndarray
    links: np.ndarray
    longest: float

    def lifted(self, vectors: np.ndarray, queries: bool) -> np.ndarray:
        """Vectors with the coordinate that turns large products into short distances."""
        rest = np.zeros(len(vectors)) if queries else np.sqrt(np.maximum(
            0.0, self.longest ** 2 - (vectors ** 2).sum(axis=1)))
        return np.column_stack([vectors, rest])

    def closest(self, point: np.ndarray, most: int, ratio: float, width: int = 32) -> np.ndarray:
        """The ``most`` closest centroids, nearest first, up to ``ratio`` times as far as the first.

        The walk goes on until it has visited all of these and the ``width`` closest.
        """
        size = len(self.centroids)
        pool = np.unique(np.linspace(0, size - 1, min(size, 32)).astype(np.int64))
        seen, walked = np.zeros(size, bool), np.zeros(size, bool)
        seen[pool] = True
        far = np.sqrt(((self.centroids[pool] - point) ** 2).sum(axis=1))
        while True:
            order = np.argsort(far, kind="stable")
            pool, far = pool[order], far[order]
            reached = min(most, int(np.searchsorted(far, far[0] * ratio + 1e-12, side="right")))
            ahead = pool[:max(width, reached)]
            ahead = ahead[~walked[ahead]]
            if not len(ahead):
                return pool[:reached]
            walked[ahead] = True
            new = np.unique(self.links[ahead])
            new = new[~seen[new]]
            seen[new] = True
            pool = np.concatenate([pool, new])
            far = np.concatenate([far, np.sqrt(((self.centroids[new] - point) ** 2).sum(axis=1))])


def build_graph(sample: np.ndarray, n_lists: int, longest: float, passes: int = 12,
                degree: int = 24) -> CentroidGraph:
    """Place ``n_lists`` centroids so that the sample spreads evenly over them.

    Centroids are as long as the vectors, since shorter ones would draw vectors
    from all sides.  After each pass but the last few, the thinnest lists start
    anew inside the most crowded ones.
    """
    points = CentroidGraph(np.empty(0), np.empty(0), longest).lifted(sample, queries=False)
    draw = np.random.default_rng(5)
    centroids = points[draw.permutation(len(points))[:n_lists]].copy()
    mean = len(points) / len(centroids)
    for turn in range(passes):
        own = np.concatenate([(part @ centroids.T).argmax(axis=1) for part in np.array_split(
            points, len(points) // STEP + 1)])
        count = np.bincount(own, minlength=len(centroids))
        total = np.zeros_like(centroids)
        np.add.at(total, own, points)
        size = np.sqrt((total ** 2).sum(axis=1))
        full = size > 1e-9 * longest
        centroids[full] = total[full] / size[full, None] * longest
        if turn < passes - 3:
            crowded = np.argsort(-count, kind="stable")
            crowded = crowded[count[crowded] > 1.5 * mean]
            thin = np.argsort(count, kind="stable")[:len(crowded)]
            for old, new in zip(crowded, thin[count[thin] < mean], strict=False):
                centroids[new] = points[draw.choice(np.flatnonzero(own == old))]
    return CentroidGraph(centroids, np.argsort(-centroids @ centroids.T, axis=1)[:, :degree],
                         longest)


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, vector`` in double precision, without null, zero or non-finite vectors."""
    good = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
            .where(F.col("vec_id").isNotNull() & F.coalesce(good, F.lit(False))
                   & F.exists("vector", lambda x: x != 0)))


def _matrix(cells: pa.Array) -> np.ndarray:
    return cells.flatten().to_numpy().reshape(len(cells), -1)


def in_lists(vectors: DataFrame, graph: CentroidGraph, most: int, ratio: float,
             queries: bool) -> DataFrame:
    """``vec_id, vector, list``: each vector once for every list it goes to or asks."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, STEP) for i in range(0, len(batch), STEP)):
                lists = [graph.closest(p, most, ratio)
                         for p in graph.lifted(_matrix(part.column(1)), queries)]
                row = pa.array(np.repeat(np.arange(len(part)), [len(x) for x in lists]))
                yield pa.RecordBatch.from_arrays(
                    [*(c.take(row) for c in part.columns), pa.array(np.concatenate(lists))],
                    names=["vec_id", "vector", "list"])

    return vectors.mapInArrow(assign, "vec_id long, vector array<double>, list long")


def in_blocks(rows: DataFrame, name: str) -> DataFrame:
    """The lists' rows in blocks of bounded size, however long a list is."""
    sizes = rows.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    return (rows.join(sizes, "list")
            .groupBy("list", F.pmod(F.xxhash64("vec_id"), "blocks").alias("block"))
            .agg(F.collect_list(F.struct("vec_id", "vector")).alias(name)).select("list", name))


def best_of(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
            k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's ``k`` best vectors but itself: query's row, vector's row, inner product."""
    out = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for start in range(0, len(queries), STEP):
        rough = queries[start:start + STEP] @ vectors.T
        rough[query_ids[start:start + STEP, None] == ids] = -np.inf
        for i, scores in enumerate(rough, start):
            cut = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
            slack = 1e-9 * (1 + abs(cut)) if np.isfinite(cut) else 0.0
            near = np.flatnonzero((scores >= cut - slack) & np.isfinite(scores))
            # summed alike for every pair, so equal vectors score equal
            exact = (vectors[near] * queries[i]).sum(axis=1)
            top = np.lexsort((ids[near], -exact))[:k]
            out.append((np.full(len(top), i), near[top], exact[top]))
    return tuple(np.concatenate(c) for c in zip(*out, strict=True))


def best_in_blocks(pairs: DataFrame, k: int) -> DataFrame:
    """``query_id, vec_id, score``: each query's ``k`` best of every block it asks."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for asked, held in zip(batch.column(0), batch.column(1), strict=True):
                (qi, q), (vi, v) = ((c.values.field(0).to_numpy(), _matrix(c.values.field(1)))
                                    for c in (asked, held))
                query, near, score = best_of(qi, q, vi, v, k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(qi[query]), pa.array(vi[near]), pa.array(score)],
                    names=["query_id", "vec_id", "score"])

    return pairs.mapInArrow(search, "query_id long, vec_id long, score double")


def best_ranked(found: DataFrame, k: int) -> DataFrame:
    """Number each query's rows, best first, and keep ``k``."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def measured_reach(held: DataFrame, trials: pa.Table, graph: CentroidGraph, k: int
                   ) -> tuple[int, float]:
    """How many lists a query must search, and how much farther than its closest they may be.

    The trial queries, ``TRIALS`` at most, are compared with every vector.  Each
    neighbour found tells the place and the distance of the first list that holds it.
    """
    ids, asked = trials.column(0).to_numpy(), _matrix(trials.column(1).combine_chunks())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            query, near, score = best_of(ids, asked, batch.column(0).to_numpy(),
                                         _matrix(batch.column(1)), k)
            yield pa.RecordBatch.from_arrays(
                [pa.array(query), *(c.take(pa.array(near)) for c in batch.columns),
                 pa.array(score)], names=["query_id", "vec_id", "vector", "score"])

    best = best_ranked(held.mapInArrow(
        scan, "query_id long, vec_id long, vector array<double>, score double"), k).toArrow()
    if not len(best):
        return 1, 1.0
    near = graph.lifted(_matrix(best.column("vector").combine_chunks()), queries=False)
    far = np.sqrt(((graph.lifted(asked, queries=True)[:, None] - graph.centroids) ** 2).sum(axis=2))
    place = far.argsort(axis=1).argsort(axis=1)
    lists, ratio = [], []
    for q, p in zip(best.column("query_id").to_numpy(), near, strict=True):
        own = graph.closest(p, COPIES, BORDER)
        lists.append(place[q, own].min() + 1)
        ratio.append(far[q, own].min() / max(far[q].min(), 1e-12))
    return (int(np.quantile(lists, IN_LISTS, method="higher")),
            float(np.quantile(ratio, IN_RATIO, method="higher")))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20,
                       lists: int | None = None) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` largest inner products found per query.

    Both tables hold ``vec_id, embedding``; a query never finds its own id.
    Null, zero and non-finite vectors take no part, and ties go to the smaller
    id.  Of equal vectors only the ``k + 1`` smallest ids are indexed, since no
    others can be among a query's best.  Without usable vectors or queries the
    result is empty.  ``lists`` sets the number of lists, which otherwise follows
    the number of vectors.
    """
    held, asked = usable(vectors), usable(queries)
    same = Window.partitionBy("vector").orderBy("vec_id")
    held = stored(held.distinct().withColumn("copy", F.row_number().over(same))
                  .where(F.col("copy") <= k + 1).drop("copy"))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    n, longest = held.agg(F.count(F.lit(1)), F.max(length)).first()
    trials = asked.orderBy(F.xxhash64("vec_id", F.lit(1))).limit(TRIALS).toArrow()
    if not n or not len(trials):
        return held.limit(0).select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"),
                                    "vec_id", F.lit(0.0).alias("score"))
    sample = _matrix(held.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("vector").toArrow()
                     .column(0).combine_chunks())
    lists = int(np.clip(lists or LISTS_PER_ROOT * n ** 0.5, 1,
                        max(1, len(sample) // SAMPLE_PER_LIST)))
    graph = build_graph(sample, lists, longest)
    most, ratio = measured_reach(held, trials, graph, k)
    pairs = (in_blocks(in_lists(asked, graph, most, ratio, True), "asked")
             .join(in_blocks(in_lists(held, graph, COPIES, BORDER, False), "held"), "list")
             .select("asked", "held"))
    return (best_ranked(best_in_blocks(pairs, k).distinct(), k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, among all others."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
