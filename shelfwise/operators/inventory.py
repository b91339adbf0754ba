"""Stock position and inventory KPIs.

The position table joins forecasts onto the daily panel, fills missing
forecasts with a rolling mean of recent sales, and flags stockouts and
overstock.  KPIs aggregate the position per product, category or region;
category and region belong to each row, so their KPIs are never rolled up
from the product table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.measures import zero_if_null
from shelfwise.schemas import SERIES_KEYS

JOIN_KEYS = ("date", "store_id", "product_id")

#: Ending stock above this many times the mean units sold is overstock.
OVERSTOCK_FACTOR = 2.0


def series_copartitioning(spark) -> bool:
    """Whether joins may reuse a partitioning on a subset of their keys.

    With ``spark.sql.requireAllClusterKeysForCoPartition`` off, both join
    inputs can be hash-partitioned by series once, and the join on (date,
    series) and every later window or grouped function by series share that
    one shuffle.
    """
    flag = spark.conf.get("spark.sql.requireAllClusterKeysForCoPartition", "true")
    return str(flag).lower() == "false"


def join_forecast(daily: DataFrame, forecasts: DataFrame,
                  forecast_col: str = "forecast", by_series: bool = False) -> DataFrame:
    """Left equi-join of the forecast column onto daily rows by date and series.

    Each daily row yields one row per matching forecast row (repeats
    multiply) or one row with a null forecast.  Null keys never match.
    Forecasts are as large as the actuals, so no broadcast is forced: the
    planner (and AQE at run time) picks the strategy from measured sizes.
    With ``by_series`` and series co-partitioning enabled, both sides are
    partitioned by series so the per-series work after the join needs no
    second shuffle.
    """
    fc = forecasts.select(*JOIN_KEYS, F.col(forecast_col).alias("forecast"))
    left = daily
    if by_series and series_copartitioning(daily.sparkSession):
        left, fc = left.repartition(*SERIES_KEYS), fc.repartition(*SERIES_KEYS)
    joined = left.join(fc, list(JOIN_KEYS), "left")
    return joined.select(*daily.columns, "forecast")


def matched_forecasts(daily: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Pairs of a daily row and a non-null forecast with equal date and series."""
    fc = forecasts.where(F.col("forecast").isNotNull()).select(*JOIN_KEYS, "forecast")
    return daily.select(*JOIN_KEYS, "units_sold").join(fc, list(JOIN_KEYS), "inner")


def series_order(columns: Sequence[str], last: Sequence[str] = ()) -> list[Column]:
    """Series order: date ascending with nulls last, then the other columns
    ascending with nulls first, then ``last`` ascending with nulls first."""
    rest = [c for c in columns if c not in ("date", *SERIES_KEYS) and c not in last]
    return ([F.col("date").asc_nulls_last()]
            + [F.col(c).asc_nulls_first() for c in rest]
            + [F.col(c).asc_nulls_first() for c in last])


def series_window(columns: Sequence[str], last: Sequence[str] = ()) -> Window:
    return Window.partitionBy(*SERIES_KEYS).orderBy(*series_order(columns, last))


def rolling_forecast_fallback(joined: DataFrame, rows: int = 7,
                              panel_columns: Sequence[str] | None = None,
                              with_seq: bool = False) -> DataFrame:
    """Fill null forecasts with the mean units sold of the series' last ``rows`` rows.

    The frame counts rows, not days, and includes the current row.  Null
    units count as 0.  Rows with a null store or product keep a null
    forecast.  Adds ``given_forecast``, ``used_fallback`` and, on request,
    ``seq`` (the row's position in its series from 0), all from one window.
    """
    panel_columns = list(panel_columns or [c for c in joined.columns if c != "forecast"])
    # The window orders by the stored values, so ties break on the table's own columns.
    w = Window.partitionBy(*SERIES_KEYS).orderBy(*series_order(panel_columns, ["forecast"]))
    units = zero_if_null("units_sold")
    mean_recent = F.avg(units).over(w.rowsBetween(-(rows - 1), 0))
    keyed = F.col("store_id").isNotNull() & F.col("product_id").isNotNull()
    extra = {
        "given_forecast": F.col("forecast"),
        "forecast": F.coalesce(F.col("forecast"), F.when(keyed, mean_recent)),
        "used_fallback": F.col("forecast").isNull(),
    }
    if with_seq:
        extra["seq"] = (F.row_number().over(w) - 1).cast("int")
    out = joined.withColumns(extra)
    return out.withColumns({"units_sold": units,
                            "inventory_level": zero_if_null("inventory_level")})


def mean_position_units(daily: DataFrame, forecasts: DataFrame | None) -> Column:
    """Mean units sold over all position rows, as a scalar, without joining the tables.

    A daily row stands in the position once per matching forecast.  So the
    daily table gives the sums, and only keys that several forecasts share
    add their further copies.
    """
    units = zero_if_null("units_sold")
    sums = daily.agg(F.count(F.lit(1)).alias("n"), F.sum(units).alias("units"))
    if forecasts is not None:
        repeated = (forecasts.groupBy(*JOIN_KEYS).agg((F.count(F.lit(1)) - 1).alias("_more"))
                    .where(F.col("_more") > 0))
        copies = daily.select(*JOIN_KEYS, units.alias("_units")).join(repeated, list(JOIN_KEYS))
        sums = sums.unionByName(copies.agg(F.sum("_more").alias("n"),
                                           F.sum(F.col("_more") * F.col("_units")).alias("units")))
    return sums.select(F.try_divide(F.sum("units").cast("double"), F.sum("n").cast("double"))).scalar()


def position_flags(df: DataFrame, mean_units: Column, overstock_factor: float = OVERSTOCK_FACTOR) -> DataFrame:
    """Ending stock, forecast ending stock and the stockout and overstock flags.

    Overstock compares ending stock with ``overstock_factor`` times the mean
    units sold over the whole table.
    """
    ending = F.col("inventory_level") - F.col("units_sold")
    return df.withColumns({
        "ending_inventory": ending,
        "forecast_ending_inventory": F.col("inventory_level") - F.col("forecast"),
        "stockout": ending < 0,
        "overstock": ending > F.lit(overstock_factor) * mean_units,
    })


POSITION_EXTRA = ("forecast", "ending_inventory", "forecast_ending_inventory",
                  "stockout", "overstock")


def inventory_position(daily: DataFrame, forecasts: DataFrame | None,
                       fallback: bool = True, overstock_factor: float = OVERSTOCK_FACTOR,
                       keep: Sequence[str] = ()) -> DataFrame:
    """Row-level stock position of every daily row.

    Joins the forecasts (``None`` means no forecast table: every forecast
    takes the fallback), fills missing forecasts with the rolling fallback
    unless ``fallback`` is false, and adds ending stock and both flags.
    ``keep`` names extra columns to carry (``given_forecast``,
    ``used_fallback``, ``seq``).
    """
    panel = list(daily.columns)
    if forecasts is None:
        joined = daily.withColumn("forecast", F.lit(None).cast("double"))
    else:
        joined = join_forecast(daily, forecasts, by_series=True)
    if fallback:
        rolled = rolling_forecast_fallback(joined, panel_columns=panel,
                                           with_seq="seq" in keep)
    else:
        rolled = joined.withColumns({"units_sold": zero_if_null("units_sold"),
                                     "inventory_level": zero_if_null("inventory_level"),
                                     "given_forecast": F.col("forecast"),
                                     "used_fallback": F.lit(False)})
        if "seq" in keep:
            w = series_window(panel, ["forecast"])
            rolled = rolled.withColumn("seq", (F.row_number().over(w) - 1).cast("int"))
    flagged = position_flags(rolled, mean_position_units(daily, forecasts), overstock_factor)
    return flagged.select(*panel, *POSITION_EXTRA, *keep)


def _kpi_aggs() -> list[Column]:
    return [
        F.avg(F.col("stockout").cast("int")).alias("stockout_rate"),
        F.avg(F.col("overstock").cast("int")).alias("overstock_rate"),
        F.coalesce(F.sum("units_sold"), F.lit(0)).cast("long").alias("total_sales"),
        F.coalesce(F.sum("forecast"), F.lit(0.0)).alias("total_forecast"),
        F.avg("ending_inventory").alias("avg_inventory"),
    ]


def kpis(position: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Stockout and overstock rates, sales, forecast and mean ending stock per key.

    Rows with a null in any key are left out.  A two-stage hash aggregation:
    partial sums are combined map-side before the shuffle, so a hot key
    costs one small buffer per task, not a hot partition.
    """
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    return position.where(not_null).groupBy(*keys).agg(*_kpi_aggs())


def kpi_by_product(position: DataFrame) -> DataFrame:
    return kpis(position, ["store_id", "product_id"])


def kpi_by_category(position: DataFrame) -> DataFrame:
    return kpis(position, ["category"])


def kpi_by_region(position: DataFrame) -> DataFrame:
    return kpis(position, ["region"])


LEVEL_KEYS = {"product": ("store_id", "product_id"), "category": ("category",),
              "region": ("region",)}


def kpi_all_levels(position: DataFrame) -> DataFrame:
    """Product, category and region KPIs from one grouping-sets aggregation.

    One scan of the position feeds all three levels; ``grouping_id`` tells
    the levels apart, and groups with a null data key are dropped per level.
    """
    cols = ["store_id", "product_id", "category", "region"]
    sets = [[F.col("store_id"), F.col("product_id")], [F.col("category")], [F.col("region")]]
    agg = (position.groupingSets(sets, *cols)
           .agg(*_kpi_aggs(), F.grouping_id(*cols).alias("_gid")))
    # grouping_id bits: store_id, product_id, category, region (1 = aggregated away)
    level = (F.when(F.col("_gid") == 0b0011, F.lit("product"))
             .when(F.col("_gid") == 0b1101, F.lit("category"))
             .when(F.col("_gid") == 0b1110, F.lit("region")))
    out = agg.withColumn("level", level)
    keep = ((F.col("level") == "product") & F.col("store_id").isNotNull()
            & F.col("product_id").isNotNull()) \
        | ((F.col("level") == "category") & F.col("category").isNotNull()) \
        | ((F.col("level") == "region") & F.col("region").isNotNull())
    return out.where(keep).select("level", *cols, "stockout_rate", "overstock_rate",
                                  "total_sales", "total_forecast", "avg_inventory")


def forecast_coverage(daily: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Per series: joined rows, rows with a forecast, rows needing the fallback,
    and forecast rows whose date and series have no daily row."""
    keyed = F.col("store_id").isNotNull() & F.col("product_id").isNotNull()
    # both sides are counted per key first, so repeats never multiply into rows
    zero = F.lit(0).cast("long")
    sides = daily.where(keyed).select(*JOIN_KEYS, F.lit(1).alias("d"), zero.alias("f"), zero.alias("known")
                                      ).unionByName(forecasts.where(keyed).select(
                                          *JOIN_KEYS, zero.alias("d"), F.lit(1).alias("f"),
                                          F.col("forecast").isNotNull().cast("long").alias("known")))
    days = sides.groupBy(*JOIN_KEYS).agg(*[F.sum(c).alias(c) for c in ("d", "f", "known")])
    dated = F.col("date").isNotNull()
    days = days.select(
        *SERIES_KEYS, (F.col("d") * F.when(dated & (F.col("f") > 0), F.col("f")).otherwise(1)).alias("rows"),
        F.when(dated, F.col("d") * F.col("known")).otherwise(0).alias("matched_rows"),
        F.when(dated & (F.col("d") > 0), 0).otherwise(F.col("f")).alias("orphan_forecasts"))
    return days.groupBy(*SERIES_KEYS).agg(
        F.sum("rows").alias("rows"), F.sum("matched_rows").alias("matched_rows"),
        (F.sum("rows") - F.sum("matched_rows")).alias("fallback_rows"),
        F.sum("orphan_forecasts").alias("orphan_forecasts"))


def top_stockout_series(product_kpis: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` pairs with the highest stockout rate (then sales), ranked from 1.

    ``orderBy().limit()`` plans as a TakeOrderedAndProject: each task keeps
    its own top ``n`` and only those rows reach the final merge.
    """
    order = [F.col("stockout_rate").desc_nulls_last(), F.col("total_sales").desc_nulls_last(),
             F.col("store_id").asc(), F.col("product_id").asc()]
    top = product_kpis.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "store_id",
                      "product_id", "stockout_rate", "total_sales")


def forecast_bias_by_category(daily: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Signed and absolute error of the external forecasts per category and month.

    Pairs are the daily rows with a non-null matching forecast (repeats
    multiply); the category is the daily row's own.  ``mean_error`` is
    forecast minus units (positive means over-forecast) and ``bias_ratio``
    is total forecast over total units, minus one (null without units).
    """
    fc = forecasts.where(F.col("forecast").isNotNull()).select(*JOIN_KEYS, "forecast")
    pairs = (daily.where(F.col("category").isNotNull())
             .select(*JOIN_KEYS, "category", zero_if_null("units_sold").alias("u"))
             .join(fc, list(JOIN_KEYS), "inner"))
    err = F.col("forecast") - F.col("u")
    out = pairs.groupBy("category", F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("pairs"), F.avg(err).alias("mean_error"),
        F.avg(F.abs(err)).alias("mean_abs_error"), F.sum("forecast").alias("_f"),
        F.sum("u").alias("_u"))
    return out.select("category", "month", F.col("pairs").cast("long"), "mean_error",
                      "mean_abs_error",
                      (F.try_divide(F.col("_f"), F.col("_u").cast("double")) - 1)
                      .alias("bias_ratio"))


def stockout_runs(position: DataFrame) -> DataFrame:
    """Per series: stockout rows, runs of consecutive stockout rows, and the
    longest run, in series order (``position`` needs ``seq``).

    Classic gaps and islands: within a series, ``seq`` minus the row number
    among its stockout rows is constant along a run.  Both windows are
    partitioned by series; runs are then counted by aggregation.
    """
    keyed = position.where(F.col("store_id").isNotNull() & F.col("product_id").isNotNull())
    out = keyed.where(F.col("stockout")).select(*SERIES_KEYS, "seq")
    w = Window.partitionBy(*SERIES_KEYS).orderBy("seq")
    runs = (out.withColumn("_run", F.col("seq") - F.row_number().over(w))
            .groupBy(*SERIES_KEYS, "_run").agg(F.count(F.lit(1)).alias("_len")))
    per_series = runs.groupBy(*SERIES_KEYS).agg(
        F.sum("_len").alias("stockout_rows"), F.count(F.lit(1)).alias("stockout_runs"),
        F.max("_len").alias("longest_run"))
    series = keyed.select(*SERIES_KEYS).distinct()
    return series.join(per_series, list(SERIES_KEYS), "left").select(
        *SERIES_KEYS,
        F.coalesce("stockout_rows", F.lit(0)).cast("long").alias("stockout_rows"),
        F.coalesce("stockout_runs", F.lit(0)).cast("long").alias("stockout_runs"),
        F.coalesce("longest_run", F.lit(0)).cast("long").alias("longest_run"))
