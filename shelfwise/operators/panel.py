"""Filters, orderings and per-series summaries of the daily panel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.measures import zero_if_null
from shelfwise.operators.ordered import global_row_number
from shelfwise.schemas import SERIES_KEYS

def has_series_key() -> Column:
    """Both series keys are present."""
    return F.col("store_id").isNotNull() & F.col("product_id").isNotNull()


def keyed(df: DataFrame) -> DataFrame:
    """Rows whose store and product are both present."""
    return df.where(has_series_key())


def min_history_filter(daily: DataFrame, min_points: int = 30) -> DataFrame:
    """Rows of series (both keys present) with at least ``min_points`` rows.

    Counts rows, repeats and null dates included, not distinct dates.  The
    counts are combined map-side; the rows meet one line per series.
    """
    long = (keyed(daily).groupBy(*SERIES_KEYS).agg(F.count(F.lit(1)).alias("_rows"))
            .where(F.col("_rows") >= min_points).select(*SERIES_KEYS))
    return daily.join(long, list(SERIES_KEYS), "left_semi").select(*daily.columns)


def limit_series(daily: DataFrame, n: int | None = 20, min_points: int = 30) -> DataFrame:
    """Rows of the first ``n`` series in key order, then the history filter.

    ``n`` of 0 or None means every series.  The chosen keys (at most ``n``
    rows) are broadcast into a semi-join, so the limit is applied before any
    per-series work.
    """
    rows = keyed(daily)
    if n:
        first = (rows.select(*SERIES_KEYS).distinct()
                 .orderBy(*SERIES_KEYS).limit(n))
        rows = rows.join(F.broadcast(first), list(SERIES_KEYS), "left_semi")
    return min_history_filter(rows, min_points).select(*daily.columns)


def distinct_series(daily: DataFrame) -> DataFrame:
    """Every distinct (store, product) pair with store and product ranks.

    Stores are numbered across the table by a range-partitioned row number
    (no single-partition window); products are ranked within their store.
    """
    pairs = keyed(daily).select(*SERIES_KEYS).distinct()
    stores = global_row_number(pairs.select("store_id").distinct(), [F.col("store_id")],
                               name="store_rank")
    w = Window.partitionBy("store_id").orderBy("product_id")
    ranked = pairs.withColumn("product_rank", F.row_number().over(w).cast("int"))
    return ranked.join(stores, "store_id").select(
        "store_id", "product_id", F.col("store_rank").cast("int"), "product_rank")


def panel_order(columns: Sequence[str]) -> list[Column]:
    """Store, product, date (nulls last), then the remaining columns."""
    rest = [c for c in columns if c not in ("store_id", "product_id", "date")]
    return ([F.col("store_id").asc_nulls_first(), F.col("product_id").asc_nulls_first(),
             F.col("date").asc_nulls_last()] + [F.col(c).asc_nulls_first() for c in rest])


def preview_rows(daily: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows in store, product and date order, ranked from 1."""
    order = panel_order(daily.columns)
    top = daily.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      *daily.columns)


def first_key(columns: Sequence[str]) -> Column:
    """A sort key for 'first row in series order' within one date: the remaining
    columns ascending with nulls first."""
    parts = []
    for c in columns:
        parts += [F.col(c).isNotNull(), F.col(c)]
    return F.struct(*parts)


def with_series_line(df: DataFrame, lines: DataFrame) -> DataFrame:
    """``df`` with the other columns of ``lines``, which has one row per series; null keys match.

    The lines are hashed, so the rows need no sorting, which would fill a task's memory.
    """
    lines = lines.withColumnsRenamed({k: f"_{k}" for k in SERIES_KEYS}).hint("shuffle_hash")
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in SERIES_KEYS]
    return df.join(lines, same).drop(*[f"_{k}" for k in SERIES_KEYS])


def series_first(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``_first`` per series: the values of ``columns`` on its first row; null keys form their own series.

    Only the rows of a series' first date are compared in full.
    """
    rest = [c for c in df.columns if c not in ("date", *SERIES_KEYS)]
    starts = df.groupBy(*SERIES_KEYS).agg(F.min("date").alias("_start"))
    opening = with_series_line(df, starts).where(F.col("date").eqNullSafe(F.col("_start")))
    return opening.groupBy(*SERIES_KEYS).agg(F.min_by(F.struct(*columns), first_key(rest)).alias("_first"))


def series_catalog(daily: DataFrame) -> DataFrame:
    """One line per series: span, row and date counts, units and first-row labels.

    Two partial aggregations, per (series, date) then per series, so no row
    is held in a window and repeated dates collapse before the shuffle.
    """
    per_day = keyed(daily).groupBy(*SERIES_KEYS, "date").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(zero_if_null("units_sold")).alias("_units"))
    out = per_day.groupBy(*SERIES_KEYS).agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.sum("_n").alias("rows"),
        F.count("date").alias("distinct_dates"),
        F.coalesce(F.sum("_units"), F.lit(0)).alias("total_units")
    ).join(series_first(keyed(daily), ("category", "region")), list(SERIES_KEYS))
    return out.select(*SERIES_KEYS, "first_date", "last_date",
                      F.col("rows").cast("long"), F.col("distinct_dates").cast("long"),
                      F.col("total_units").cast("long"),
                      F.col("_first.category").alias("first_category"),
                      F.col("_first.region").alias("first_region"))


def future_dates(daily: DataFrame, periods: int = 30) -> DataFrame:
    """Distinct history dates (is_future false) plus the next ``periods`` days."""
    history = (daily.where(F.col("date").isNotNull()).select("date").distinct()
               .withColumn("is_future", F.lit(False)))
    if periods <= 0:
        return history
    last = daily.select(F.max("date")).scalar()
    future = (daily.sparkSession.range(1)
              .select(F.explode(F.sequence(F.date_add(last, 1), F.date_add(last, periods)))
                      .alias("date"))
              .where(F.col("date").isNotNull())
              .withColumn("is_future", F.lit(True)))
    return history.unionByName(future)


def duplicate_key_report(daily: DataFrame) -> DataFrame:
    """Keys (date, store, product) with more than one row: rows, distinct
    versions (all columns, nulls equal) and the range of units sold."""
    dated = daily.where(F.col("date").isNotNull())
    versions = dated.groupBy(*daily.columns).agg(F.count(F.lit(1)).alias("_n"))
    out = versions.groupBy("date", *SERIES_KEYS).agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("versions"),
        F.min("units_sold").alias("min_units_sold"), F.max("units_sold").alias("max_units_sold"))
    return out.where(F.col("rows") > 1).select(
        "date", *SERIES_KEYS, F.col("rows").cast("long"), F.col("versions").cast("long"),
        "min_units_sold", "max_units_sold")
