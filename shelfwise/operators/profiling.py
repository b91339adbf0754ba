"""Profiles of a table: overview, missing values, summary statistics and
distributions, exact and approximate.

Column-wise statistics unpivot the columns into (column_name, value) rows
and run one grouped aggregation, so every column is profiled in a single
scan with partial aggregation before the shuffle.  Exact quartiles use
Spark's ``percentile``, whose buffer is a value-to-count map: its size is
bounded by the distinct values of a group, not by its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUARTILES = (0.25, 0.5, 0.75)


def _long_format(df: DataFrame, columns: Sequence[str], keys: Sequence[str] = (),
                 as_double: bool = True) -> DataFrame:
    """Unpivot ``columns`` into (keys..., column_name, value); nulls are kept.

    Dates become days since 1970-01-01.
    """
    types = dict(df.dtypes)

    def value(c: str) -> Column:
        v = F.unix_date(F.col(c)) if types[c] == "date" else F.col(c)
        return v.cast("double") if as_double else v.cast("string")

    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), value(c).alias("value"))
                        for c in columns])
    return df.select(*keys, F.inline(entries))


def table_overview(df: DataFrame) -> DataFrame:
    """Each column's type and non-null count beside the table's row count."""
    counts = df.agg(F.count(F.lit(1)).alias("_total"),
                    *[F.count(F.col(c)).alias(f"_nn{i}") for i, c in enumerate(df.columns)])
    entries = F.array(*[F.struct(F.lit(f.name).alias("column_name"),
                                 F.lit(f.dataType.simpleString()).alias("data_type"),
                                 F.col(f"_nn{i}").alias("non_null"))
                        for i, f in enumerate(df.schema.fields)])
    return counts.select(F.inline(entries), F.col("_total").alias("total_rows"))


def missing_value_profile(df: DataFrame) -> DataFrame:
    """Null fraction per column with any nulls, highest first (ties in table order)."""
    fractions = df.agg(*[F.avg(F.col(c).isNull().cast("int")).alias(f"_f{i}")
                         for i, c in enumerate(df.columns)])
    entries = F.array(*[F.struct(F.lit(i).alias("_ord"), F.lit(c).alias("column_name"),
                                 F.col(f"_f{i}").alias("null_fraction"))
                        for i, c in enumerate(df.columns)])
    long = fractions.select(F.inline(entries)).where(F.col("null_fraction") > 0)
    # At most one row per column: ranking this small table is cheap.
    w = Window.orderBy(F.col("null_fraction").desc(), F.col("_ord"))
    return long.select(F.row_number().over(w).cast("int").alias("rank"), "column_name",
                       "null_fraction")


def _describe_aggs() -> list[Column]:
    q = F.percentile(F.col("value"), list(QUARTILES))
    return [
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("_std"),
        F.min("value").alias("min"),
        q.alias("_q"),
        F.max("value").alias("max"),
    ]


def _describe_select(keys: Sequence[str], date_columns: Sequence[str]) -> list[Column]:
    is_date = F.col("column_name").isin(*date_columns) if date_columns else F.lit(False)
    std = F.when((F.col("count") >= 2) & ~is_date, F.col("_std"))
    return [*keys, "column_name", F.col("count").cast("long"), "mean", std.alias("std"),
            "min", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
            F.col("_q")[2].alias("q75"), "max"]


def describe_numeric(df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
                     ) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max per
    column (and per ``keys`` group).  Deviation is null for dates and for
    fewer than two values."""
    dates = [c for c, t in df.dtypes if t == "date" and c in columns]
    long = _long_format(df, columns, keys)
    out = long.groupBy(*keys, "column_name").agg(*_describe_aggs())
    return out.select(*_describe_select(keys, dates))


def describe_categorical(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Non-null count, distinct values, most frequent value (ties to the least)
    and its frequency per text column.  Counts per value are combined first,
    so a hot value is one aggregated row."""
    long = _long_format(df, columns, as_double=False)
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    top_key = F.struct(F.col("value").isNull(), -F.col("n"), F.col("value"))
    nn = F.col("value").isNotNull()
    out = per_value.groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(nn, F.col("n"))), F.lit(0)).alias("count"),
        F.count("value").alias("unique"),
        F.min_by(F.struct("value", "n"), top_key).alias("_top"))
    return out.select(
        "column_name", F.col("count").cast("long"), F.col("unique").cast("long"),
        F.col("_top.value").alias("top"),
        F.when(F.col("_top.value").isNotNull(), F.col("_top.n")).otherwise(0).cast("long")
        .alias("freq"))


def box_plot_stats(df: DataFrame, group: str, value: str) -> DataFrame:
    """Box-plot figures of ``value`` per ``group``: n, quartiles, whiskers at the
    furthest values within 1.5 IQR of the box, and the outlier count.

    Works on a (group, value) histogram: the raw rows are counted once with
    map-side combining, and quartiles, whiskers and outliers all come from
    the histogram, weighted by counts.
    """
    rows = df.where(F.col(group).isNotNull() & F.col(value).isNotNull())
    hist = rows.groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
    stats = hist.groupBy(group).agg(
        F.sum("_n").alias("n"),
        F.percentile(F.col(value), list(QUARTILES), F.col("_n")).alias("_q"))
    stats = stats.select(group, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                         F.col("_q")[2].alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    lo, hi = F.col("q1") - 1.5 * iqr, F.col("q3") + 1.5 * iqr
    v = F.col(value)
    joined = hist.join(stats, group)
    out = joined.groupBy(group, "n", "q1", "median", "q3").agg(
        F.min(F.when(v >= lo, v)).alias("lower_whisker"),
        F.max(F.when(v <= hi, v)).alias("upper_whisker"),
        F.coalesce(F.sum(F.when((v < lo) | (v > hi), F.col("_n"))), F.lit(0)).alias("outliers"))
    return out.select(group, F.col("n").cast("long"), "q1", "median", "q3",
                      "lower_whisker", "upper_whisker", F.col("outliers").cast("long"))


def approx_quantiles(df: DataFrame, group: str, value: str, accuracy: int = 10000
                     ) -> DataFrame:
    """Approximate quartiles per group (Greenwald-Khanna sketch), exact counts."""
    rows = df.where(F.col(group).isNotNull() & F.col(value).isNotNull())
    out = rows.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value, list(QUARTILES), accuracy).alias("_q"))
    return out.select(group, F.col("n").cast("long"), F.col("_q")[0].alias("q1"),
                      F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))


def approx_describe(df: DataFrame, columns: Sequence[str], accuracy: int = 10000
                    ) -> DataFrame:
    """Exact count, mean, min and max with approximate quartiles per column."""
    long = _long_format(df, columns)
    out = long.groupBy("column_name").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.min("value").alias("min"),
        F.percentile_approx("value", list(QUARTILES), accuracy).alias("_q"),
        F.max("value").alias("max"))
    return out.select("column_name", F.col("count").cast("long"), "mean", "min",
                      F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
                      F.col("_q")[2].alias("q75"), "max")


def approx_distinct_series(df: DataFrame, group: str, lg_k: int = 14) -> DataFrame:
    """Exact row count and approximate distinct (store, product) pairs per group.

    Uses a mergeable HLL sketch (DataSketches, 2^``lg_k`` slots): exact for
    small counts, about 1% relative error beyond.
    """
    key = F.when(F.col("store_id").isNotNull() & F.col("product_id").isNotNull(),
                 F.xxhash64("store_id", "product_id"))
    out = df.where(F.col(group).isNotNull()).groupBy(group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_agg(key, lg_k).alias("_sketch"))
    return out.select(group, F.col("rows").cast("long"),
                      F.hll_sketch_estimate("_sketch").cast("long").alias("approx_series"))
