"""Remove repeated and nearly repeated lines with a segment-partition edit join.

A line within ``t`` edits of another shares one of ``t + 1`` segments with it
unchanged, at nearly the same place from the start or the end.  Distinct lines
are keyed by hashes of these segments; only lines that share a key with another
of similar length have their text fetched, and such candidates are verified with
a banded bit-parallel edit distance.  Short lines repeat only their exact copies,
as few edits make another phrase of them.  Everything runs as DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.tables import documents, stored

#: Edits between lines that count as repeats.
MAX_EDITS = 3

#: Characters from which a line also repeats lines that differ by edits.
SHORTEST = 25

#: A key that more lines hold is searched in blocks of this many lines.
CROWD, BLOCK = 32, 256

#: Characters at each end of two lines that are compared before the whole lines.
ENDS = 20

LINE_BREAK = "\n"

#: Found in every text that is not blank.
VISIBLE = r"\S"


def _shared_length(size: Column) -> Column:
    """The longest length up to ``size`` that is a power of two or midway between two."""
    step = F.pow(F.lit(2), F.length(F.bin(size)) - 2).cast("int")
    return size - size % F.greatest(step, F.lit(1))


def line_keys(line: Column, size: Column, edits: int) -> Column:
    """Hashes of which any two lines at most ``edits`` apart have one in common.

    Half of the ``edits + 1`` segments are laid from the start of a line and
    half from its end, all of one width for many lengths.  One half has fewer
    edits than segments, so it has an untouched segment with ``i`` others
    outside it that moved by ``i`` places at most.  Keys are ``i`` characters
    shorter than the segment and start at its first ``i + 1`` places: whichever
    way it moved, one line's first key is among the other's.  Lines just above
    a shared length also have the keys of the one below.
    """
    left = (edits + 2) // 2
    right = edits + 1 - left

    def ends(shared: Column) -> Column:
        width = F.floor(shared / (edits + 1)).cast("int")
        return F.struct(width.alias("width"), line.substr(F.lit(1), width * left).alias("head"),
                        line.substr(size - width * right + 1, width * right).alias("tail"))

    def keys(x: Column) -> Column:
        width = x["width"]
        segments = [("head", i, i) for i in range(left)] + [("tail", i, right - 1 - i) for i in range(right)]
        return F.array(*[
            F.xxhash64(width, F.lit(f"{end}{i}"), x[end].substr(width * before + (shift + 1), width - i))
            for end, i, before in segments for shift in range(i + 1)])

    shared = F.array_distinct(F.array(*[
        _shared_length(F.greatest(size - less, F.lit(0))) for less in range(edits + 1)]))
    return F.array_distinct(F.flatten(F.transform(F.transform(shared, ends), keys)))


def index_keys(line: Column, edits: int) -> Column:
    """The keys under which a line is held for joins with ``probe_keys``."""
    return line_keys(line, F.length(line), edits)


def probe_keys(line: Column, edits: int) -> Column:
    """The keys that find all held lines near this one; both sides have the same ones."""
    return index_keys(line, edits)


def within_edits(a: Column, b: Column, edits: int) -> Column:
    """Whether two texts are at most ``edits`` apart.

    Each error level keeps one bit for each diagonal of the band; reading a
    character of ``b`` moves all diagonals at once.
    """
    width = 2 * edits + 1
    mask = (1 << width) - 1

    def level(state: Column, e: int) -> Column:
        return F.shiftright(state, e * width).bitwiseAND(F.lit(mask))

    def step(state: Column, same: Column) -> Column:
        levels: list[Column] = []
        for e in range(edits + 1):
            new = level(state, e).bitwiseAND(same)
            if e:
                below = level(state, e - 1)
                new = (new.bitwiseOR(below).bitwiseOR(F.shiftright(below, 1))
                       .bitwiseOR(F.shiftleft(levels[-1], 1).bitwiseAND(F.lit(mask))))
            levels.append(new)
        return reduce(lambda x, y: x.bitwiseOR(y),
                      [F.shiftleft(v, e * width) for e, v in enumerate(levels)])

    start = sum(sum(1 << (edits + i) for i in range(e + 1)) << (e * width)
                for e in range(edits + 1))
    letters = F.split(a, "")
    shifted = [F.concat(F.array_repeat(F.lit(""), edits - d), letters) if d < edits
               else F.slice(letters, d - edits + 1, F.greatest(F.length(a), F.lit(1)))
               for d in range(width)]
    beside = F.slice(F.arrays_zip(F.split(b, "").alias("own"), *[
        x.alias(f"d{d}") for d, x in enumerate(shifted)]), 1, F.length(b))
    # for each character of b, the diagonals on which a has the same one
    same = F.transform(beside, lambda x: reduce(lambda m, n: m + n, [
        F.when(x["own"] == x[f"d{d}"], F.lit(1 << d)).otherwise(F.lit(0))
        for d in range(width)]).cast("long"))
    end = F.aggregate(same, F.lit(start).cast("long"), step)
    diagonal = F.length(a) - F.length(b) + edits
    reached = F.expr("1L") * F.pmod(F.floor(level(end, edits) / F.pow(F.lit(2.0), diagonal)), 2)
    return (F.abs(F.length(a) - F.length(b)) <= edits) & (reached == 1)


def near(a: Column, b: Column, edits: int) -> Column:
    """Whether two lines are at most ``edits`` apart.

    Spark's own bounded distance, which is compiled, turns most candidates away
    before the diagonals are followed.  As its time grows with the square of the
    length, it sees the ends of the lines first: cutting both at one place adds
    no more edits than there are.
    """
    ends = [F.levenshtein(part(a, F.lit(ENDS)), part(b, F.lit(ENDS)), 2 * edits) >= 0
            for part in (F.left, F.right)]
    return F.when(ends[0] & ends[1] & (F.levenshtein(a, b, edits) >= 0),
                  within_edits(a, b, edits)).otherwise(False)


def _in_pairs(hits: DataFrame, lines: DataFrame, edits: int) -> DataFrame:
    """``h1, near``: the earlier line of each pair that shares a key and is near."""
    one, other = (hits.select("key", F.col("h1").alias(x), F.col("size").alias(f"size_{x}")) for x in "ab")
    pairs = (one.join(other, "key").where((F.col("a") < F.col("b"))
                                          & (F.abs(F.col("size_a") - F.col("size_b")) <= edits))
             .select("a", "b").distinct())
    a, b = (lines.select(F.col("h1").alias(x), F.col("at").alias(f"at_{x}"), F.col("line").alias(f"line_{x}"))
            for x in "ab")
    return (pairs.join(a, "a").join(b, "b").where(near(F.col("line_a"), F.col("line_b"), edits))
            .select(F.when(F.col("at_a") > F.col("at_b"), F.col("a")).otherwise(F.col("b")).alias("h1"),
                    F.least("at_a", "at_b").alias("near")))


def _in_blocks(hits: DataFrame, lines: DataFrame, edits: int) -> DataFrame:
    """As ``_in_pairs`` for crowded keys: each line meets the others in blocks, not one by one.

    ``near`` is null where a block has no earlier line that is near.
    """
    block = F.pmod("h1", F.ceil(F.col("holders") / BLOCK))
    blocks = (hits.select("key", "h1", block.alias("block")).join(lines, "h1").groupBy("key", "block")
              .agg(F.sort_array(F.collect_list(F.struct("at", "line"))).alias("lines")))
    # in a block, only the lines up to the first near one are compared
    first = F.aggregate("lines", F.lit(None).cast(lines.schema["at"].dataType),
                        lambda found, x: F.when(found.isNotNull() | (x["at"] >= F.col("at")), found).when(
                            near(x["line"], F.col("line"), edits), x["at"]))
    return (hits.select("key", "h1").join(lines, "h1").join(blocks, "key")
            .select("h1", first.alias("near")))


def _lines(docs: DataFrame) -> DataFrame:
    """``at, line, h1``: every line that is not blank, with its place and a hash."""
    parts = docs.select("doc_id", F.xxhash64("text").alias("version"),
                        F.split("text", LINE_BREAK).alias("parts"))
    return parts.select("doc_id", "version", F.posexplode("parts").alias("place", "line")).where(F.col("line").rlike(VISIBLE)).select(
        F.struct("doc_id", "place", "version").alias("at"), "line", F.xxhash64("line").alias("h1"))


def repeated_lines(docs: DataFrame, edits: int = MAX_EDITS, shortest: int = SHORTEST) -> DataFrame:
    """``doc_id, version, place, first_doc`` for every line that an earlier line repeats.

    ``version`` is a hash of the text, which tells rows with one id apart;
    ``place`` counts the document's lines from 0, and ``first_doc`` holds the
    earlier line.  Lines are ordered by ``doc_id``, then place.  Those of less
    than ``shortest`` characters repeat exact copies only, and blank ones nothing.
    A null text has no lines; exact copies of a row, and rows without an id, are
    not told apart; other columns don't matter; an empty table gives no rows.
    """
    rows = _lines(docs).withColumn("h2", F.xxhash64(F.lit(1), "line"))
    own = ["h1", "h2"]
    # one row per distinct line, with its keys in place of its text
    keys = F.when(F.col("size") >= shortest, line_keys(F.col("line"), F.col("size"), edits))
    classes = stored(rows.withColumn("size", F.length("line")).select(
        *own, "at", "size", keys.alias("keys")).groupBy(*own).agg(
            F.min("at").alias("at"), F.count(F.lit(1)).alias("copies"),
            F.any_value("size").alias("size"), F.any_value("keys").alias("keys")))

    # most keys are no other line's: the few that lines of similar length share go on
    by_size = Window.partitionBy("key").orderBy("size")
    close = classes.select(F.explode("keys").alias("key"), "h1", "size").select(
        "*", (F.col("size") - F.lag("size").over(by_size)).alias("below"),
        (F.lead("size").over(by_size) - F.col("size")).alias("above")).where(F.least("below", "above") <= edits)
    # lines that are too different in length to be near rarely meet
    bands = F.array_distinct(F.array(*[F.floor((F.col("size") + more) / (edits + 1)) for more in (0, edits)]))
    hits = stored(close.select("key", "h1", "size", F.explode(bands).alias("band")).select(
        F.xxhash64("key", "band").alias("key"), "h1", "size"))
    touched = stored(classes.select("h1", F.col("at").alias("first")).join(
        hits.select("h1").distinct(), "h1", "left_semi"))
    lines = stored(_lines(docs).join(touched, "h1").where(F.col("at") == F.col("first"))
                   .select("h1", "at", "line").dropDuplicates(["h1"]))
    holders = hits.groupBy("key").agg(F.count(F.lit(1)).alias("holders"))
    counted = stored(hits.join(holders, "key"))
    found = (_in_pairs(counted.where(F.col("holders") <= CROWD), lines, edits)
             .union(_in_blocks(counted.where(F.col("holders") > CROWD), lines, edits))
             .groupBy("h1").agg(F.min("near").alias("near")))

    known = (classes.select(*own, "at", "copies").join(found, "h1", "left")
             .where("copies > 1 or near is not null")
             .select(*own, F.least("at", "near").alias("first")))
    return (rows.select(*own, "at").join(known, own).where(F.col("at") != F.col("first"))
            .select("at.doc_id", "at.version", "at.place", F.col("first.doc_id").alias("first_doc")))


def line_repeats(docs: DataFrame, **options) -> DataFrame:
    """``doc_id, version, places, first_docs``: the repeated lines of each document."""
    return repeated_lines(docs, **options).groupBy("doc_id", "version").agg(
        F.array_sort(F.collect_set("place")).alias("places"),
        F.array_sort(F.collect_set("first_doc")).alias("first_docs"))


def drop_repeated_lines(docs: DataFrame, **options) -> DataFrame:
    """``docs`` without repeated lines, columns unchanged; ``n_chars`` follows the text.

    The first copy of every line stays.  A document left without any line goes;
    documents that had no text to begin with stay.
    """
    repeats = line_repeats(docs, **options).select(
        F.col("doc_id").alias("_doc"), F.col("version").alias("_version"),
        F.col("places").alias("_places"))
    rows = docs.select(F.struct("*").alias("row")).join(
        repeats, (F.col("row.doc_id") == F.col("_doc"))
        & (F.xxhash64("row.text") == F.col("_version")), "left")
    kept = F.filter(F.split("row.text", LINE_BREAK),
                    lambda line, i: ~F.array_contains("_places", i))
    text = F.when(F.col("_places").isNull(), F.col("row.text")).otherwise(
        F.array_join(kept, LINE_BREAK))
    cleaned = rows.select("row", text.alias("_text")).where(
        (F.col("_text") == F.col("row.text")) | F.col("row.text").isNull()
        | F.col("_text").rlike(VISIBLE))
    new = {"text": F.col("_text"), "n_chars": F.length("_text").cast("long")}
    return cleaned.select([new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def repeated_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its lines that an earlier line repeats, and where those stand."""
    docs = documents(spark, data_dir)
    repeats = line_repeats(docs)
    rows = docs.select("doc_id", F.xxhash64("text").alias("version"),
                       F.coalesce(F.size(F.split("text", LINE_BREAK)), F.lit(0)).alias("n_lines"))
    return rows.join(repeats, ["doc_id", "version"], "left").select(
        "doc_id", "n_lines", F.coalesce(F.size("places"), F.lit(0)).alias("n_repeated"),
        F.coalesce("places", F.array().cast("array<int>")).alias("repeated_lines"),
        F.coalesce("first_docs", F.array().cast("array<long>")).alias("first_docs"))
