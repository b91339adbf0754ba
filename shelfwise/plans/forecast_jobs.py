"""Forecasting jobs, and the daily job that chains cleaning, forecasting,
stock positions and KPIs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import cleaning
from shelfwise.operators import forecasting as fc
from shelfwise.operators import inventory as inv
from shelfwise.operators import replenishment as rep
from shelfwise.operators.inventory import matched_forecasts
from shelfwise.operators.sales import daily_sales
from shelfwise.plans.cleaning_jobs import CLEAN_TABLE
from shelfwise.plans.inventory_jobs import KPI_TABLES, POSITION_TABLE
from shelfwise.sources import tables
from shelfwise.sources.sinks import replace_table

FORECAST_TABLE = "forecast_fitted"
BACKTEST_FORECAST_TABLE = "replenishment_forecast_fitted"
TOTAL_FORECAST_TABLE = "forecast_total"
KPI_ALL_TABLE = "inventory_kpi_all_levels"
FORECAST_COLUMNS = ("date", "store_id", "product_id", "category", "region", "forecast")


class NoSeriesForecast(RuntimeError):
    """Raised when not a single series could be forecast."""


def fitted_forecasts(daily: DataFrame, table: str = FORECAST_TABLE) -> DataFrame:
    """Fit every qualifying series, replace the forecast table and return it.

    Fails the run when no series qualifies or fits; a series whose fit fails
    is left out without stopping the others.
    """
    written = replace_table(fc.fit_series(daily).select(*FORECAST_COLUMNS), table)
    if written.isEmpty():
        raise NoSeriesForecast("no series qualified for a forecast or every fit failed")
    return written


def forecast_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-sample fitted demand of every qualifying series; replaces the forecast table."""
    return fitted_forecasts(tables.store_daily(spark, data_dir))


def forecast_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: forecast ('ok'), skipped as 'too_short', or 'failed' (a null date)."""
    return fc.series_status(tables.store_daily(spark, data_dir))


def forecast_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain-wide daily units fitted and extended thirty days; replaces its table."""
    totals = daily_sales(tables.store_daily(spark, data_dir))
    return replace_table(fc.forecast_total(totals, 30), TOTAL_FORECAST_TABLE)


def forecast_trend_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """A straight line of units against date per qualifying series."""
    return fc.trend_only(tables.store_daily(spark, data_dir))


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled error of the external forecasts against actual sales."""
    pairs = matched_forecasts(tables.store_daily(spark, data_dir),
                              tables.demand_forecast(spark, data_dir))
    return fc.accuracy(pairs)


def forecast_accuracy_fitted(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-sample error of the fitted per-series model over all fitted rows."""
    return fc.accuracy(fc.fit_series(tables.store_daily(spark, data_dir)))


def replenishment_with_fitted_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default-policy backtest driven by the fitted model instead of the external forecast.

    Rows of series that were not fitted take the rolling fallback.  Fails when
    no series qualifies.
    """
    daily = tables.store_daily(spark, data_dir)
    fitted = fitted_forecasts(daily, BACKTEST_FORECAST_TABLE)
    position = inv.inventory_position(daily, fitted, keep=("seq",))
    return rep.ledger_summary(rep.replenishment_ledger(position))


def daily_run(spark: SparkSession, raw: DataFrame) -> DataFrame:
    """The whole daily job over one raw landing feed.

    Stages run in order and each writes its table before the next starts,
    so a failing stage stops the run and later stages read stored data:
    clean table, forecast table, position table, then the product,
    category and region KPI tables (one grouping-sets pass).  Returns the
    three KPI levels in one table.
    """
    clean = replace_table(cleaning.clean_feed(raw), CLEAN_TABLE)
    fitted = fitted_forecasts(clean)
    position = replace_table(inv.inventory_position(clean, fitted), POSITION_TABLE)
    levels = replace_table(inv.kpi_all_levels(position), KPI_ALL_TABLE)
    for level, name in KPI_TABLES.items():
        keys = list(inv.LEVEL_KEYS[level])
        replace_table(levels.where(F.col("level") == level)
                      .select(*keys, *[c for c in levels.columns
                                       if c not in ("level", "store_id", "product_id",
                                                    "category", "region")]), name)
    return levels


def retail_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the landing feed, forecast, build positions and write all KPI tables."""
    return daily_run(spark, tables.inventory_feed_text(spark, data_dir))
