"""Mix sources to target weights by systematic sampling.

Every document of a source is expected to appear equally often.  Walking
through the source, the running sum of expected copies plus one random offset
crosses whole numbers, and each crossing emits the document once.  The walk
goes from short to long documents, so the words taken follow the target too.
Everything runs as DataFrame functions; the walk is cut into cells whose row
counts are summed first, so no source has to fit into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.tables import documents

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

#: Weights given to the sources in code point order, repeating.
WEIGHTS = (5, 2, 1)

#: Cells that share the documents of one source and length, at least.
CELLS = 64


def size_in_words(text: Column) -> Column:
    """Words in a text; none in a null or empty one."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float,
                   most: float) -> DataFrame:
    """Words to take from each source: ``source, source_size, target``.

    ``sizes`` holds ``source`` and ``source_size``, one row per source.  The
    sources share ``share`` times all words by weight, none gets more than
    ``most`` times its own, and what that leaves over goes to the others by
    weight.  Sources are filled up in the order in which they reach their
    limit, so the common level follows from two running sums.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    limited = sizes.select("source", "source_size",
                           F.get(F.array(*[F.lit(float(w)) for w in weights]), turn).alias("w"),
                           (F.col("source_size") * F.lit(float(most))).alias("cap"))
    order = Window.orderBy(F.col("cap") / F.col("w"), F.col("source").asc_nulls_last())
    full, rest = (order.rowsBetween(Window.unboundedPreceding, -1),
                  order.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    left = (F.sum("source_size").over(everything) * F.lit(float(share))
            - F.coalesce(F.sum("cap").over(full), F.lit(0.0)))
    levels = limited.withColumn("level", left / F.sum("w").over(rest))
    # the first source that the level does not fill sets it for all after it
    open_level = F.when(F.col("level") * F.col("w") <= F.col("cap"), F.col("level"))
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = F.first(open_level, ignorenulls=True).over(whole)
    return levels.select("source", "source_size", F.coalesce(
        F.least("cap", level * F.col("w")), "cap").alias("target"))


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5,
        most: float = 2.0, seed: int = 7) -> DataFrame:
    """How often each row of ``docs`` enters the mix.

    Returns ``row`` (the whole input row as a struct, so no column name can
    clash), ``size``, ``source_size``, ``target`` and ``copies``.  A null text
    has size 0; null sources form one source, the last.  Repeated rows count
    each.  The same rows and seed give the same mix in any order; an empty
    table gives an empty mix.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col("source"),
                       size_in_words(F.col("text")).alias("size"),
                       F.xxhash64(*[docs[c] for c in ("doc_id", "text", "source")]).alias("tie"))
    return _mix_sized(rows, weights, share, most, seed)


def _mix_sized(rows: DataFrame, weights: Sequence[float], share: float,
               most: float, seed: int) -> DataFrame:
    """``mix`` over rows that have ``source``, ``size`` and ``tie`` already."""
    # without nulls in the keys, the join and the walk share one shuffle of the rows
    keys = ["name", "unnamed", "band", "cell"]
    rows = rows.withColumns({
        "name": F.coalesce("source", F.lit("")), "unnamed": F.col("source").isNull(),
        "band": F.floor(F.log2(F.col("size") + 1.0) * 16),
        "cell": F.pmod(F.col("tie"), F.lit(CELLS))})
    cells = rows.groupBy("source", *keys).agg(
        F.count(F.lit(1)).alias("n"), F.sum("size").alias("words"))
    sizes = cells.groupBy("source").agg(F.sum("words").alias("source_size"))
    walk = Window.partitionBy("source").orderBy("band", "cell")
    before = F.coalesce(F.sum("n").over(walk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    targets = source_targets(sizes, weights, share, most)
    starts = cells.select("source", *keys, before.alias("before"))
    starts = starts.join(targets, starts["source"].eqNullSafe(targets["source"])).select(
        *keys, "before", "source_size", "target")
    joined = rows.join(starts, keys)
    place = F.col("before") + F.row_number().over(
        Window.partitionBy(*keys).orderBy("size", "tie"))
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 20)) / float(1 << 20)
    each = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    return (joined.withColumns({"place": place, "each": each, "offset": offset})
            .withColumn("copies", F.floor(F.col("offset") + F.col("each") * F.col("place"))
                        - F.floor(F.col("offset") + F.col("each") * (F.col("place") - 1)))
            .select("row", "size", "source_size", "target",
                    F.least("copies", F.ceil("each")).alias("copies")))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The rows of the mix: each document as often as it was drawn, columns unchanged."""
    drawn = mix(docs, **options).where(F.col("copies") > 0)
    return drawn.select("row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies")))
                        ).select("row.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken from every document when sources weigh 5, 2, 1 and share 150% of all words."""
    docs = documents(spark, data_dir)
    sized = docs.select(F.struct("doc_id").alias("row"), "source",
                        size_in_words(F.col("text")).alias("size"),
                        F.xxhash64("doc_id", "source").alias("tie"))
    mixed = _mix_sized(sized, WEIGHTS, 1.5, 2.0, 7)
    return mixed.select("row.doc_id", "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).alias("taken"))
