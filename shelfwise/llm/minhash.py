"""Near-duplicate documents by circulant MinHash, confirmed on full shingle sets.

Two fixed permutations make the whole signature: the first places a shingle,
and coordinate ``k`` is the smallest value that the second one, shifted by
``k``, gives to any shingle of the document.  A shingle thus adds one stretch
of a single array, whatever the signature's length.

Documents with equal sets form one class, and only classes are compared.
Classes that agree on a band of the signature are candidates.  Within a band
everything is first compared with one pivot, so a large group of near copies
costs one comparison each; later passes compare only what is still in
different components, until no uncompared candidates are left apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.components import merged_components
from shelfwise.llm.tables import documents, stored, texts

#: Places of the two permutations.
PLACES = 1 << 20

#: Bands and coordinates in each.  Sets 80% alike miss every band about once in 200,000.
BANDS, ROWS = 40, 6

#: Passes that compare with one pivot per band before all remaining pairs are compared.
PIVOT_PASSES = 2

#: Shingles that one block of a component holds, about 2 MB.
BLOCK_GRAMS = 250_000

#: Sets as alike as asked for fall this far below it by signature once in a million.
SLACK = 0.14


def shingles(text: str, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``words`` words of a text.

    Words are separated by ASCII white space, with A-Z lower-cased.  A text
    with fewer words is one shingle; one without words has none.
    """
    import xxhash

    parts = text.encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, parts), np.uint64, len(parts))
    span = min(words, len(h))
    mixed = np.full(len(h) - span + 1, span, np.uint64)
    for i in range(span):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + h[i:len(h) - span + 1 + i]
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


class Circulant:
    """Signatures from two permutations of ``PLACES`` places."""

    def __init__(self, length: int, seed: int = 11):
        draw = np.random.Generator(np.random.PCG64(seed))
        self.place = draw.permutation(PLACES).astype(np.int32)
        value = draw.permutation(PLACES).astype(np.int32)
        ring = np.concatenate([value, value[:length]])
        self.shifted = np.lib.stride_tricks.sliding_window_view(ring, length)

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        at = self.place[(hashes >> np.uint64(20)).astype(np.int64) & (PLACES - 1)]
        low = self.shifted[at[:2048]].min(axis=0)
        for i in range(2048, len(at), 2048):
            np.minimum(low, self.shifted[at[i:i + 2048]].min(axis=0), out=low)
        return low


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One 64-bit key per row and band of the signatures."""
    parts = signatures.reshape(len(signatures), BANDS, ROWS).astype(np.uint64)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), parts.shape[:2]).copy()
    for i in range(ROWS):
        keys = (keys ^ parts[:, :, i]) * np.uint64(0xFF51AFD7ED558CCD)
        keys ^= keys >> np.uint64(32)
    return keys.view(np.int64)


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id, n_shingles, digest, bands, low`` of every document.

    ``low`` holds one byte of each signature coordinate.  Without words both
    it and the bands are null.
    """
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        circulant = Circulant(BANDS * ROWS)
        for batch in batches:
            for start in range(0, len(batch), 1024):
                part = batch.slice(start, 1024)
                sets = [shingles(t.as_py(), words) for t in part.column(1)]
                sized = [s for s in sets if len(s)]
                drawn = np.array([circulant.signature(s) for s in sized])
                bands = iter(band_keys(drawn) if sized else ())
                low = iter(drawn.astype(np.uint8))
                yield pa.RecordBatch.from_arrays([
                    part.column(0),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                    pa.array([next(bands) if len(s) else None for s in sets],
                             pa.list_(pa.int64())),
                    pa.array([next(low).tobytes() if len(s) else None for s in sets],
                             pa.binary())],
                    names=["doc_id", "n_shingles", "digest", "bands", "low"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts(docs).mapInArrow(
        sketch,
        f"doc_id {kind}, n_shingles long, digest binary, bands array<long>, low binary")


def shingle_sets(rows: DataFrame, words: int) -> DataFrame:
    """``node, grams`` from ``node, text``: the full shingle sets."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1024):
                part = batch.slice(start, 1024)
                grams = [shingles(t.as_py(), words).view(np.int64) for t in part.column(1)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(grams, pa.list_(pa.int64()))],
                    names=["node", "grams"])

    return rows.mapInArrow(build, "node long, grams array<long>")


def confirmed(pairs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """The ``a, b`` pairs whose sets share at least ``similarity`` percent of their union."""
    left = sets.select(F.col("node").alias("a"), F.col("grams").alias("ga"))
    right = sets.select(F.col("node").alias("b"), F.col("grams").alias("gb"))
    shared = F.size(F.array_intersect("ga", "gb")).cast("long")
    union = F.size("ga") + F.size("gb") - F.col("shared")
    return (pairs.join(left, "a").join(right, "b")
            .select("a", "b", "ga", "gb", shared.alias("shared"))
            .where(F.col("shared") * 100 >= union * similarity).select("a", "b"))


def pivot_pairs(members: DataFrame, turn: int, similarity: int) -> DataFrame:
    """Distinct pairs of each band's members with its pivot, another one each ``turn``.

    ``members`` holds ``band, node, n, component``; pairs in one component or
    too different in size are left out.
    """
    pick = F.min(F.struct(F.xxhash64(F.lit(turn), "node").alias("h"), "node", "n", "component"))
    pivots = members.groupBy("band").agg(pick.alias("p"))
    return (members.join(pivots, "band")
            .where((F.col("component") != F.col("p.component"))
                   & (F.least("n", "p.n") * 100 >= F.greatest("n", "p.n") * similarity))
            .select(F.least("node", "p.node").alias("a"), F.greatest("node", "p.node").alias("b"))
            .distinct())


def open_members(members: DataFrame) -> DataFrame:
    """Members outside their band's largest component, with that component as ``main``."""
    parts = members.groupBy("band", "component").agg(F.count(F.lit(1)).alias("c"))
    mains = (parts.groupBy("band").agg(F.max(F.struct("c", "component")).alias("top"),
                                       F.count(F.lit(1)).alias("k"))
             .where("k > 1").select("band", F.col("top.component").alias("main")))
    return members.join(mains, "band").where(F.col("component") != F.col("main"))


def links_in_blocks(asked: DataFrame, held: DataFrame, similarity: int) -> DataFrame:
    """Confirmed links between rows of one ``key`` that join different components.

    Both tables hold ``key, node, component, grams, low``.  They are read in
    blocks of bounded size, so no pair becomes a row before it is confirmed.
    Signatures choose whose full sets are compared, the most alike first, and
    one link from a class to a component is enough.
    """
    def blocks(rows: DataFrame, name: str) -> DataFrame:
        total = rows.groupBy("key").agg(
            F.ceil(F.sum(F.size("grams") + 64) / BLOCK_GRAMS).alias("blocks"))
        return (rows.join(total, "key")
                .groupBy("key", F.pmod(F.xxhash64("node"), "blocks").alias("block"))
                .agg(F.collect_list(F.struct("node", "component", "grams", "low")).alias(name))
                .select("key", name))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def fields(cell):
            v = cell.values
            low = np.frombuffer(b"".join(v.field(3).to_pylist()), np.uint8)
            return (v.field(0).to_pylist(), v.field(1).to_pylist(), v.field(2),
                    low.reshape(len(v), -1))

        for batch in batches:
            found = []
            for asked_cell, held_cell in zip(batch.column(0), batch.column(1), strict=True):
                (x, cx, gx, lx), (y, cy, gy, ly) = fields(asked_cell), fields(held_cell)
                members = [g.values.to_numpy() for g in gy]
                sizes = np.array([len(m) for m in members])
                for node, component, grams, sig in zip(x, cx, gx, lx, strict=True):
                    joined = {component}
                    own = grams.values.to_numpy()
                    alike = (ly == sig).mean(axis=1)
                    fits = np.minimum(sizes, len(own)) * 100 >= np.maximum(
                        sizes, len(own)) * similarity
                    near = np.flatnonzero(fits & (alike >= similarity / 100 - SLACK))
                    for i in near[np.argsort(-alike[near])]:
                        if cy[i] in joined:
                            continue
                        shared = len(np.intersect1d(own, members[i], assume_unique=True))
                        if shared * 100 >= (len(own) + sizes[i] - shared) * similarity:
                            found.append((node, y[i]))
                            joined.add(cy[i])
            links = np.array(found, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])],
                                             names=["a", "b"])

    return (blocks(asked, "asked").join(blocks(held, "held"), "key")
            .select("asked", "held").mapInArrow(search, "a long, b long"))


def remaining_links(members: DataFrame, labels: DataFrame, sets: DataFrame,
                    similarity: int) -> DataFrame:
    """Links between all members that share a band but still no component.

    Every such pair has a side outside the band's largest component.  Those
    are compared with that component, and with each other inside the band.
    """
    apart = stored(open_members(members))
    asked = (apart.select(F.col("main").alias("key"), "node", "component").distinct()
             .join(sets, "node"))
    held = (labels.withColumn("key", F.col("component"))
            .join(asked.select("key").distinct(), "key").join(sets, "node"))
    outside = apart.select(F.col("band").alias("key"), "node", "component")
    several = outside.groupBy("key").agg(F.count_distinct("component").alias("c")).where("c > 1")
    outside = outside.join(several.select("key"), "key").join(sets, "node")
    return (links_in_blocks(asked, held, similarity)
            .union(links_in_blocks(outside, outside, similarity)))


def near_duplicates(docs: DataFrame, words: int = 5, similarity: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    Documents are linked when their sets of ``words``-word shingles share at
    least ``similarity`` percent of their union; ``component_id`` is the
    smallest ``doc_id`` reachable over links, and the document that carries
    it is ``kept``.  Ids may be of any type that has an order, structs too.
    A null or empty text has no shingles and stands alone.
    Repeated rows are copies of each other.  An empty table gives an empty
    result.
    """
    drawn = stored(sketches(docs, words))
    classes = stored(drawn.where("n_shingles > 0").groupBy("digest")
                     .agg(F.min("doc_id").alias("first"), F.first("n_shingles").alias("n"),
                          F.first("bands").alias("bands"), F.first("low").alias("low"))
                     .withColumn("node", F.monotonically_increasing_id()))
    bands = classes.select("node", "n", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.count(F.lit(1)).alias("c")).where("c > 1").select("band")
    bands = stored(bands.join(shared, "band"))

    met = bands.select("node").distinct().join(classes.select("node", "first", "digest"), "node")
    source = texts(docs).join(met.withColumnRenamed("first", "doc_id"), "doc_id")
    sets = stored(shingle_sets(source.select("node", "text"), words).join(
        classes.select("node", "n", "low"), "node").where(F.size("grams") == F.col("n"))
        .dropDuplicates(["node"]).select("node", "grams", "low"))

    members = bands.withColumn("component", F.col("node"))
    labels = sets.select("node", F.col("node").alias("component"))
    for turn in range(PIVOT_PASSES):
        found = confirmed(pivot_pairs(members, turn, similarity), sets, similarity)
        labels = merged_components(labels, found)
        members = bands.join(labels, "node")
    labels = merged_components(labels, remaining_links(members, labels, sets, similarity))
    return _labelled(drawn, classes, labels)


def _labelled(drawn: DataFrame, classes: DataFrame, labels: DataFrame) -> DataFrame:
    """Give each document the smallest doc_id of its class's component."""
    named = classes.join(labels, "node", "left").select(
        "digest", "first", F.coalesce("component", "node").alias("component"))
    least = named.groupBy("component").agg(F.min("first").alias("component_id"))
    named = named.join(least, "component").select("digest", "component_id")
    own = F.coalesce("component_id", "doc_id")
    return drawn.join(named, "digest", "left").select(
        "doc_id", "n_shingles", own.alias("component_id"), (F.col("doc_id") == own).alias("kept"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose four-word shingles are at least 80% alike."""
    return near_duplicates(documents(spark, data_dir), words=4)
