"""How far the sources of each language differ in their words.

Identical texts of a language are collapsed first: each distinct text is cut
into terms once, and counts for its sources as often as they hold it.  Terms
that enough documents use make up the language's vocabulary.  A pair of sources
is compared sparsely: terms that one or both lack add a sum that depends on
their smoothed share alone, so only terms that both use are taken in pairs.
All figures are whole numbers, so results don't depend on the order of adding.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.tables import documents, stored

#: A term: letters A to Z and characters beyond ASCII.
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")

#: Upper-case ASCII letters to lower case; other letters stay.
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}

#: Shares are given in this fraction of one.
UNIT = 1_000_000_000

#: Terms counted in a task before they are handed on.
MOST_COUNTS = 1_000_000

#: Pairs of sources compared before their sums are handed on.
MOST_PAIRS = 2_000_000

#: Sources compared with all others at a time.
BLOCK = 256


def divergence(p, q):
    """The squared difference of two shares over their sum, rounded down."""
    return (p - q) * (p - q) // (p + q)


def _divergence(p: str, q: str) -> str:
    """``divergence`` as an SQL expression."""
    return f"(({p} - {q}) * ({p} - {q}) div ({p} + {q}))"


def _share(count: str, total: str, terms: str) -> Column:
    """The smoothed share of a term; decimals keep the product exact."""
    return F.expr(f"1 + (cast({count} + 2 as decimal(20, 0)) * {UNIT}) div ({total} + 2 * {terms})")


def distinct_texts(docs: DataFrame) -> DataFrame:
    """``lang, text, held``: each text of a language once, with how often each source holds it."""
    named = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    marked = named.withColumn("mark", F.unhex(F.sha2("text", 256)))
    held = (marked.groupBy("lang", "mark", "source").agg(F.count(F.lit(1)).alias("copies"))
            .groupBy("lang", "mark").agg(F.collect_list(F.struct("source", "copies")).alias("held")))
    once = marked.select("lang", "mark", "text").dropDuplicates(["lang", "mark"])
    return once.join(held, ["lang", "mark"]).select("lang", "text", "held")


def term_counts(texts: DataFrame) -> DataFrame:
    """``lang, source, term, n, docs``: occurrences and documents per term, summed per task so far."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = defaultdict(lambda: defaultdict(lambda: [0, 0]))

        def rows():
            for (lang, source), terms in total.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(terms), pa.string()),
                     pa.array([source] * len(terms), pa.string()), pa.array(list(terms), pa.string()), *(pa.array([c[i] for c in terms.values()], pa.int64())
                                              for i in (0, 1))],
                    names=["lang", "source", "term", "n", "docs"])
            total.clear()

        held_terms = 0
        for batch in batches:
            for lang, text, held in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                terms = defaultdict(int)
                for term in TERM.findall(text.translate(LOWER)):
                    terms[term] += 1
                for one in held:
                    copies, counts = one["copies"], total[lang, one["source"]]
                    held_terms -= len(counts)
                    for term, n in terms.items():
                        c = counts[term]
                        c[0] += n * copies
                        c[1] += copies
                    held_terms += len(counts)
                if held_terms > MOST_COUNTS:
                    yield from rows()
                    held_terms = 0
        yield from rows()

    return texts.mapInArrow(count, "lang string, source string, term string, n long, docs long")


def vocabulary(counts: DataFrame, least_docs: int) -> DataFrame:
    """``counts`` summed up, of the terms that ``least_docs`` documents of their language hold."""
    by_term = counts.repartition("lang", "term").groupBy("lang", "term", "source").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    in_lang = F.sum("docs").over(Window.partitionBy("lang", "term"))
    return by_term.withColumn("in_lang", in_lang).where(F.col("in_lang") >= least_docs).select(
        "lang", "term", "source", "n")


def _numbered(groups: DataFrame) -> DataFrame:
    """``groups`` with each source's place in its language."""
    return groups.withColumn("number", F.row_number().over(
        Window.partitionBy("lang").orderBy("source")).cast("long"))


def common_terms(kept: DataFrame) -> DataFrame:
    """What the terms that both sources of a pair use add to its one-sided sums.

    ``kept`` holds ``lang, term, number, p, z``: the source's number in its
    language, the term's share there and the share of a term it lacks.
    Returns ``lang, a, b, value``, partly summed.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, size = defaultdict(list), 0

        def rows():
            for lang, found in pairs.items():
                keys = np.concatenate([k for k, _ in found])
                order = np.argsort(keys, kind="stable")
                keys, values = keys[order], np.concatenate([v for _, v in found])[order]
                starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(starts), pa.string()), pa.array(keys[starts] >> 32),
                     pa.array(keys[starts] & 0xFFFFFFFF), pa.array(np.add.reduceat(values, starts))],
                    names=["lang", "a", "b", "value"])
            pairs.clear()

        for batch in batches:
            lists = batch.column("used")
            number, p, z = (lists.values.field(i).to_numpy() for i in range(3))
            bounds = lists.offsets.to_numpy()
            for i, lang in enumerate(batch.column("lang").to_pylist()):
                at = slice(bounds[i], bounds[i + 1])
                for first in range(bounds[i], bounds[i + 1], BLOCK):
                    some = slice(first, min(first + BLOCK, bounds[i + 1]))
                    own, zero = p[some, None], z[some, None]
                    value = (divergence(own, p[at]) - divergence(own, z[at])
                             - divergence(zero, p[at]) + divergence(zero, z[at]))
                    pairs[lang].append((((number[some, None] << 32) | number[at]).ravel(), value.ravel()))
                    size += value.size
                    if size > MOST_PAIRS:
                        yield from rows()
                        size = 0
        yield from rows()

    used = kept.groupBy("lang", "term").agg(F.collect_list(F.struct("number", "p", "z")).alias("used"))
    return used.select("lang", "used").mapInArrow(compare, "lang string, a long, b long, value long")


def source_divergence(docs: DataFrame, least_docs: int = 10, top: int = 10) -> DataFrame:
    """How far every source is from each other source and from its whole language.

    ``docs`` holds ``text, lang, source``; nulls are read as empty.  Each
    language keeps the terms that at least ``least_docs`` of its documents hold,
    repeated documents counted each.  Returns ``lang, source, part, item, value,
    rank``.  Part ``pair`` has the divergence from every other source of the
    language, summed over all kept terms; part ``term`` the ``top`` kept terms
    that the source uses more than its language does.  Ranks go by falling
    value, then by item.  Sources without terms take part; a language without
    kept terms has pairs of value 0; other columns don't matter; an empty table
    gives no rows.
    """
    kept = stored(vocabulary(term_counts(distinct_texts(docs)), least_docs))
    in_lang = kept.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"))
    sizes = in_lang.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_n").alias("lang_total"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source"))).distinct()
    groups = stored(_numbered(groups).join(sizes, "lang", "left").join(totals, ["lang", "source"], "left")
                    .fillna(0, ["terms", "lang_total", "total"])
                    .withColumn("z", F.when(F.col("terms") > 0, _share("0", "total", "greatest(terms, 1)"))))
    shares = kept.join(groups, ["lang", "source"]).withColumn("p", _share("n", "total", "terms"))

    common = (common_terms(shares).groupBy("lang", "a", "b").agg(F.sum("value").alias("common")))
    spread = (shares.groupBy("lang", "number", "p").agg(F.count(F.lit(1)).alias("terms"))
              .groupBy("lang", "number").agg(F.collect_list(F.struct("p", "terms")).alias("shares")))
    sides = groups.join(spread, ["lang", "number"], "left")
    a, b = (sides.select("lang", "terms", *(F.col(c).alias(f"{side}_{c}") for c in
                                            ("source", "number", "z", "shares"))) for side in "ab")
    pairs = a.join(b.drop("terms"), "lang").where("a_number != b_number").join(
        common.select("lang", F.col("a").alias("a_number"), F.col("b").alias("b_number"), "common"),
        ["lang", "a_number", "b_number"], "left")

    def alone(own: str, other: str) -> str:
        """What the terms of one source add, if the other lacks them all, to terms that both lack."""
        change = f"{_divergence('s.p', f'{other}_z')} - {_divergence(f'{own}_z', f'{other}_z')}"
        return (f"coalesce(aggregate({own}_shares, 0L, (sum, s) -> sum + s.terms * ({change})), 0L)")

    value = F.expr(f"terms * {_divergence('a_z', 'b_z')} + {alone('a', 'b')} + {alone('b', 'a')}"
                   " + coalesce(common, 0L)")
    by_source = pairs.select("lang", F.col("a_source").alias("source"), F.lit("pair").alias("part"),
                             F.col("b_source").alias("item"), F.coalesce(value, F.lit(0)).alias("value"))

    by_term = (shares.join(in_lang, ["lang", "term"])
               .withColumn("q", _share("lang_n", "lang_total", "terms")).where("p > q")
               .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                       F.expr(_divergence("p", "q")).alias("value")))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return (by_term.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .unionByName(by_source.withColumn("rank", F.row_number().over(order))))


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divergence of all sources of the documents, per language."""
    return source_divergence(documents(spark, data_dir))
