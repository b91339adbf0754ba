"""Stock position and KPI jobs over the daily panel and the external forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import inventory as inv
from shelfwise.operators.panel import has_series_key
from shelfwise.sources import tables
from shelfwise.sources.sinks import replace_table

POSITION_TABLE = "inventory_simulation"
KPI_TABLES = {"product": "inventory_kpi_product", "category": "inventory_kpi_category",
              "region": "inventory_kpi_region"}


def _position(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return inv.inventory_position(tables.store_daily(spark, data_dir),
                                  tables.demand_forecast(spark, data_dir), **kw)


def join_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rows with the external forecast attached (left join, repeats multiply)."""
    return inv.join_forecast(tables.store_daily(spark, data_dir),
                             tables.demand_forecast(spark, data_dir))


def matched_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual units paired with each non-null forecast of the same date and series."""
    return inv.matched_forecasts(tables.store_daily(spark, data_dir),
                                 tables.demand_forecast(spark, data_dir))


def rolling_forecast_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined rows with missing forecasts filled by the 7-row rolling mean of sales."""
    joined = inv.join_forecast(tables.store_daily(spark, data_dir),
                               tables.demand_forecast(spark, data_dir))
    rolled = inv.rolling_forecast_fallback(joined)
    return rolled.select("date", "store_id", "product_id", "units_sold", "given_forecast",
                         "forecast", "used_fallback")


def inventory_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the row-level stock position and replace the position table."""
    return replace_table(_position(spark, data_dir), POSITION_TABLE)


def kpi_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product KPIs; replaces the product KPI table."""
    return replace_table(inv.kpi_by_product(_position(spark, data_dir)), KPI_TABLES["product"])


def kpi_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category KPIs by each row's own category; replaces the category KPI table."""
    return replace_table(inv.kpi_by_category(_position(spark, data_dir)), KPI_TABLES["category"])


def kpi_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region KPIs by each row's own region; replaces the region KPI table."""
    return replace_table(inv.kpi_by_region(_position(spark, data_dir)), KPI_TABLES["region"])


def kpi_all_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """All three KPI levels from one grouping-sets pass, with a level column."""
    return inv.kpi_all_levels(_position(spark, data_dir))


def kpi_by_product_no_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product KPIs with missing forecasts left missing (no rolling fallback)."""
    return inv.kpi_by_product(_position(spark, data_dir, fallback=False))


def forecast_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: forecast-matched rows, fallback rows and orphan forecasts."""
    return inv.forecast_coverage(tables.store_daily(spark, data_dir),
                                 tables.demand_forecast(spark, data_dir))


def top_stockout_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty pairs with the highest stockout rate, for replenishment review."""
    return inv.top_stockout_series(inv.kpi_by_product(_position(spark, data_dir)))


def first_series_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual and forecast units of the first series in key order.

    The series is found first, so its filter reaches both scans.
    """
    daily, forecasts = tables.store_daily(spark, data_dir), tables.demand_forecast(spark, data_dir)
    first = daily.where(has_series_key()).agg(F.min(F.struct("store_id", "product_id")).alias("k")
                                              ).select("k.*").first()
    key = (F.col("store_id") == F.lit(first["store_id"])) & (F.col("product_id") == F.lit(first["product_id"]))
    return inv.inventory_position(daily.where(key), forecasts.where(key)).select(
        "date", "units_sold", "forecast")


def forecast_lookup(spark: SparkSession, data_dir: str, store_id: str = "S000001",
                    product_id: str | None = None, start: str | None = "2023-01-01",
                    end: str | None = "2023-03-31") -> DataFrame:
    """One series' actual and forecast units between inclusive dates.

    The rolling fallback is computed over the whole series before the date
    filter, so the first rows in range average earlier days.  The key filter
    is pushed through the join and the series window to both scans.
    Without ``product_id`` the store's least product id is served.
    """
    daily = tables.store_daily(spark, data_dir)
    fc = tables.demand_forecast(spark, data_dir)
    if product_id is None:
        least = (daily.where(F.col("store_id") == store_id)
                 .where(F.col("product_id").isNotNull())
                 .agg(F.min("product_id")).scalar())
        key = (F.col("store_id") == store_id) & (F.col("product_id") == least)
    else:
        key = (F.col("store_id") == store_id) & (F.col("product_id") == product_id)
    pos = inv.inventory_position(daily.where(key), fc.where(key))
    in_range = F.lit(True)
    if start:
        in_range = in_range & (F.col("date") >= F.lit(start).cast("date"))
    if end:
        in_range = in_range & (F.col("date") <= F.lit(end).cast("date"))
    return pos.where(in_range).select("date", "units_sold", "forecast")


def forecast_bias_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Over- or under-forecasting of the external model per category and month."""
    return inv.forecast_bias_by_category(tables.store_daily(spark, data_dir),
                                         tables.demand_forecast(spark, data_dir))


def stockout_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: how often and for how many consecutive rows it ran out of stock."""
    return inv.stockout_runs(_position(spark, data_dir, keep=("seq",)))
