"""Fingerprints of documents as invertible Bloom lookup sketches.

A text's paragraphs are hashed, and every digest is added to three cells of a
small table, the text's fingerprint.  Subtracting two fingerprints cancels all
shared digests; peeling cells that hold a single one recovers the digests that
differ.  If they are too many to be peeled, the digests of both texts are dealt
over more tables until every table gives its share.  The cells are summed as
rows and peeled table by table, so the work grows with the length of a text.
Everything runs as DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.tables import documents, stored, texts

#: Cells of a table, a multiple of three, and the differing digests meant for each of several.
CELLS, TABLE_DIGESTS = 96, 50

#: Digests that one task adds to their cells, on average.
TASK_DIGESTS = 500_000

#: Where a text is cut into paragraphs: at line breaks and after sentences.
PARAGRAPH_END = r"\n+|(?<=[.!?]) +"

#: Documents that one window over neighbours holds, on average.
NEIGHBOURS = 1_000


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def digests(text: Column) -> Column:
    """Distinct 64-bit digests of the text's paragraphs; none without text."""
    parts = F.filter(F.split(text, PARAGRAPH_END), lambda p: F.length(p) > 0)
    return F.array_distinct(F.transform(parts, lambda p: F.xxhash64(p)))


def _check(key: Column) -> Column:
    return F.hash(key, F.lit(17))


def _places(key: Column) -> Column:
    """The key's cell in each third of the table."""
    third = CELLS // 3
    return F.array(*[(F.pmod(F.xxhash64(key, F.lit(i)), F.lit(third)) + i * third).cast("int")
                     for i in range(3)])


def sketches(rows: DataFrame, columns: Sequence[str], tables: Column, seed: int = 0) -> DataFrame:
    """The tables of several digest columns side by side: ``row_key, table, cells``.

    A row's digests are dealt over ``tables`` tables.  Each used cell has its
    ``place`` and, under every column's name, the count ``n`` of its digests and
    the exclusive-or of their ``key`` and ``check``.  ``rows`` should be
    partitioned by ``row_key``; nothing else is shuffled then.
    """
    sides = F.array(*[F.struct(F.lit(i).alias("side"), F.col(c).alias("keys"))
                      for i, c in enumerate(columns)])
    entries = (rows.select("row_key", tables.alias("tables"), F.inline(sides))
               .select("row_key", "tables", "side", F.explode("keys").alias("key"))
               .select("row_key", "side", "key", _check(F.col("key")).alias("check"),
                       F.pmod(F.xxhash64("key", F.lit(100 + seed)), "tables").alias("table"),
                       F.explode(_places(F.col("key"))).alias("place")))
    sums = []
    for i, c in enumerate(columns):
        own = F.col("side") == i
        sums += [F.count_if(own).cast("int").alias(f"n_{c}"),
                 F.coalesce(F.bit_xor(F.when(own, F.col("key"))), F.lit(0)).alias(f"key_{c}"),
                 F.coalesce(F.bit_xor(F.when(own, F.col("check"))), F.lit(0)).alias(f"check_{c}")]
    cell = F.struct("place", *[F.struct(*[F.col(f"{part}_{c}").alias(part) for part in (
        "n", "key", "check")]).alias(c) for c in columns])
    return (entries.groupBy("row_key", "table", "place").agg(*sums)
            .groupBy("row_key", "table").agg(F.sort_array(F.collect_list(cell)).alias("cells")))


def _cell(place: Column, n: Column, key: Column, check: Column) -> Column:
    return F.struct(place.alias("place"), n.alias("n"), key.alias("key"), check.alias("check"))


def difference(cells: Column, left: str, right: str) -> Column:
    """The digests that two columns of a table don't share, or null if they can't all be recovered."""
    def in_use(cells: Column) -> Column:
        return F.filter(cells, lambda c: (c["n"] != 0) | (c["key"] != 0))

    def peel(state: Column, _: Column) -> Column:
        single = F.array_distinct(F.transform(
            F.filter(state["cells"], lambda c: (F.abs(c["n"]) == 1) & (_check(c["key"]) == c["check"])),
            lambda c: F.struct(c["n"].alias("n"), c["key"].alias("key"), c["check"].alias("check"),
                               _places(c["key"]).alias("places"))))
        return let(single, lambda found: F.when(F.size(found) == 0, state).otherwise(F.struct(
            in_use(F.transform(state["cells"], lambda cell: F.aggregate(
                F.filter(found, lambda e: F.array_contains(e["places"], cell["place"])), cell,
                lambda c, e: _cell(c["place"], c["n"] - e["n"], c["key"].bitwiseXOR(e["key"]),
                                   c["check"].bitwiseXOR(e["check"]))))).alias("cells"),
            F.concat(state["keys"], F.transform(found, lambda e: e["key"])).alias("keys"))))

    apart = in_use(F.transform(cells, lambda c: _cell(
        c["place"], c[left]["n"] - c[right]["n"], c[left]["key"].bitwiseXOR(c[right]["key"]),
        c[left]["check"].bitwiseXOR(c[right]["check"]))))
    start = F.struct(apart.alias("cells"), F.array().cast("array<bigint>").alias("keys"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(CELLS // 6)), start, peel,
                       lambda s: F.when(F.size(s["cells"]) == 0, s["keys"]))


def fingerprint(cells: Column, side: str) -> Column:
    """One column's table as text: place, count, key and check of each used cell in hexadecimal."""
    used = F.filter(cells, lambda c: c[side]["n"] > 0)
    return F.coalesce(F.array_join(F.transform(used, lambda c: F.concat_ws(
        ":", F.hex(c["place"]), F.hex(c[side]["n"]), F.hex(c[side]["key"]),
        F.right(F.hex(c[side]["check"]), F.lit(8)))), ","), F.lit(""))


def spread(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``rows`` partitioned by ``row_key``, with about ``TASK_DIGESTS`` digests in each partition."""
    size = sum((F.size(c) for c in columns), F.lit(0))
    total = rows.agg(F.sum(size.cast("long"))).first()[0] or 0
    return rows.repartition(max(rows.sparkSession.sparkContext.defaultParallelism,
                                total // TASK_DIGESTS + 1), "row_key")


def differing(tables: DataFrame, pairs: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Per ``row_key`` and pair of columns, how many digests differ; null if a table can't be peeled."""
    counted = tables.select("row_key", *[F.array_size(difference(F.col("cells"), *pair)).alias(name)
                                         for name, pair in pairs.items()])
    return counted.groupBy("row_key").agg(*[
        F.when(F.count(name) == F.count(F.lit(1)), F.sum(name)).alias(name) for name in pairs])


def compared(rows: DataFrame, columns: Sequence[str], pairs: Mapping[str, tuple[str, str]]) -> DataFrame:
    """``differing`` for every row with digests: one table, for rows too far apart several, then four times as many.

    ``rows`` are ``row_key`` and ``columns``.
    """
    total = sum((F.size(c) for c in columns), F.lit(0))
    tables, seed, more, done = F.lit(1), 0, 1, None
    failed = F.greatest(*[F.col(name).isNull() for name in pairs])
    while True:
        placed = spread(rows, columns)
        # only rows that go on keep their digests, so no later pass goes through all rows again
        found = stored(placed.join(differing(sketches(placed, columns, tables, seed), pairs), "row_key").select(
            "row_key", *pairs, *[F.when(failed, F.col(c)).alias(c) for c in columns]))
        settled = found.where(~failed).select("row_key", *pairs)
        done = settled if done is None else done.unionByName(settled)
        rows = found.where(failed).select("row_key", *columns)
        if rows.isEmpty():
            return done
        tables, seed, more = (F.ceil(total / TABLE_DIGESTS) * more).cast("int"), more, more * 4


def with_next_text(docs: DataFrame) -> DataFrame:
    """``doc_id, text, next_text``: each text beside the next one's, the last beside the first's.

    Rows go by ``doc_id``, those with equal ids by a hash of the text.  Ids are
    cut into ranges, and only each range's first text crosses to the one
    before, so no task sees the whole table.
    """
    rows = texts(docs).withColumn("h", F.xxhash64("text"))
    low, high, n = rows.agg(F.min("doc_id"), F.max("doc_id"), F.count(F.lit(1))).first()
    if low is None:
        return rows.select("doc_id", "text", F.col("text").alias("next_text"))
    width = max(1, (high - low + 1) * NEIGHBOURS // n)
    rows = rows.withColumn("range", F.floor((F.coalesce("doc_id", F.lit(low)) - low) / width))
    order = F.struct("doc_id", "h")
    firsts = rows.groupBy("range").agg(F.min_by("text", order).alias("first_text"))
    ranges = firsts.select("range")
    everything = Window.orderBy("range")
    follow = ranges.select(F.col("range").alias("at"), F.coalesce(
        F.lead("range").over(everything), F.first("range").over(everything)).alias("range"))
    across = follow.join(firsts, "range").select(F.col("at").alias("range"), "first_text")
    within = Window.partitionBy("range").orderBy("doc_id", "h")
    return (rows.withColumn("_next", F.lead("text").over(within)).join(across, "range")
            .select("doc_id", "text", F.coalesce("_next", "first_text").alias("next_text")))


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and a version whose last half comes from the next document.

    ``near_edited`` and ``near_next`` are the shares of digests that the
    fingerprint has in common with the edited text's and the next document's.
    A null text is empty; an empty text equals its edited version, and two texts
    without digests are alike.  Repeated rows follow each other.  An empty table
    gives an empty result.
    """
    columns = ("own", "changed", "following")
    pairs = {"near_edited": ("own", "changed"), "near_next": ("own", "following")}
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.col("text").substr(F.lit(1), n - half),
                      F.col("next_text").substr(F.lit(1), half))
    keyed = stored(with_next_text(docs).withColumn("edited", edited).select(
        F.monotonically_increasing_id().alias("row_key"), "doc_id", n.cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"), digests(F.col("text")).alias("own"),
        digests(F.col("edited")).alias("changed"), digests(F.col("next_text")).alias("following"))
        .select("*", *[(F.size(a) + F.size(b)).alias(f"{name}_total") for name, (a, b) in pairs.items()]))

    counts = compared(keyed.select("row_key", *columns), columns, pairs)
    # fingerprints are far larger than digests: made last, they are neither stored nor shuffled
    shown = ("own", "changed")
    placed = spread(keyed.drop("following"), shown)
    prints = sketches(placed, shown, F.lit(1)).select(
        "row_key", fingerprint(F.col("cells"), "own").alias("fingerprint"),
        fingerprint(F.col("cells"), "changed").alias("edited_fingerprint"))

    def likeness(name: str) -> Column:
        total = F.col(f"{name}_total")
        return F.when(total == 0, F.lit(1.0)).otherwise(1 - F.col(name) / total).alias(name)

    return placed.drop(*shown).join(prints, "row_key", "left").join(counts, "row_key", "left").select(
        "doc_id", "n_chars", "edited_sha256", F.coalesce("fingerprint", F.lit("")).alias("fingerprint"),
        F.coalesce("edited_fingerprint", F.lit("")).alias("edited_fingerprint"), *map(likeness, pairs))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, compared with an edited version and the next document."""
    return edited_fingerprints(documents(spark, data_dir))
