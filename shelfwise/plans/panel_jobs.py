"""Exploration, profiling and sales-summary jobs over the daily panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import features, panel, profiling, sales
from shelfwise.operators import inventory as inv
from shelfwise.sources import tables
from shelfwise.sources.sinks import replace_table

FEATURE_TABLE = "eda_features"
NUMERIC_COLUMNS = ("date", "units_sold", "inventory_level", "price", "is_promo", "is_holiday")
TEXT_COLUMNS = ("store_id", "product_id", "category", "region", "weather")
SERIES_STAT_COLUMNS = ("date", "units_sold", "inventory_level", "forecast")
APPROX_COLUMNS = ("units_sold", "inventory_level", "price")


def _daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.store_daily(spark, data_dir)


def eda_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the exploration feature table and replace its stored copy."""
    return replace_table(features.eda_features(_daily(spark, data_dir)), FEATURE_TABLE)


def forward_fill_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing weather filled from the last known value of the same series."""
    return features.forward_fill_series(_daily(spark, data_dir), "weather")


def forward_fill_weather_table_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing weather filled from the previous row of the whole table, in date order."""
    return features.forward_fill_table_wide(_daily(spark, data_dir), "weather")


def series_first_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row stamped with its series' first category and region."""
    return features.series_first_attributes(_daily(spark, data_dir))


def empty_shelf_rate_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of rows with an empty shelf per region, ranked highest first."""
    return sales.empty_shelf_rate_by_region(_daily(spark, data_dir))


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain-wide units sold per date."""
    return sales.daily_sales(_daily(spark, data_dir))


def daily_sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold per date and category."""
    return sales.daily_sales_by_category(_daily(spark, data_dir))


def promo_average_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean units sold on promotion days versus other days."""
    return sales.promo_average_sales(_daily(spark, data_dir))


def weekday_sales_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean units and stockout share by day of the week."""
    return sales.weekday_sales_profile(_daily(spark, data_dir))


def series_attribute_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series whose category or region changes from day to day."""
    return sales.series_attribute_changes(_daily(spark, data_dir))


def min_history_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of series with at least thirty rows of history."""
    return panel.min_history_filter(_daily(spark, data_dir), 30)


def limit_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the first twenty series in key order, then the history filter."""
    return panel.limit_series(_daily(spark, data_dir), 20, 30)


def distinct_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every store and each store's products, ranked in sorted order."""
    return panel.distinct_series(_daily(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five rows in store, product and date order."""
    return panel.preview_rows(_daily(spark, data_dir), 5)


def series_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per series: span, counts, units and first labels."""
    return panel.series_catalog(_daily(spark, data_dir))


def future_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """History dates plus the thirty days after the last one."""
    return panel.future_dates(_daily(spark, data_dir), 30)


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys occurring more than once, with their number of distinct versions."""
    return panel.duplicate_key_report(_daily(spark, data_dir))


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column types and non-null counts beside the row count."""
    return profiling.table_overview(_daily(spark, data_dir))


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null fraction of every column that has nulls."""
    return profiling.missing_value_profile(_daily(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of the numeric and date columns."""
    return profiling.describe_numeric(_daily(spark, data_dir), NUMERIC_COLUMNS)


def describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, distinct values and most frequent value of the text columns."""
    return profiling.describe_categorical(_daily(spark, data_dir), TEXT_COLUMNS)


def describe_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-series statistics of date, units, stock and forecast, all series in one pass."""
    pos = inv.inventory_position(_daily(spark, data_dir), tables.demand_forecast(spark, data_dir))
    return profiling.describe_numeric(panel.keyed(pos), SERIES_STAT_COLUMNS,
                                      keys=("store_id", "product_id"))


def sales_distribution_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot figures of units sold per weather condition."""
    return profiling.box_plot_stats(_daily(spark, data_dir), "weather", "units_sold")


def approx_sales_quantiles_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of units sold per weather condition."""
    return profiling.approx_quantiles(_daily(spark, data_dir), "weather", "units_sold")


def approx_series_count_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct series selling in each region."""
    return profiling.approx_distinct_series(_daily(spark, data_dir), "region")


def approx_describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact counts, means and extremes with approximate quartiles."""
    return profiling.approx_describe(_daily(spark, data_dir), APPROX_COLUMNS)


def lost_sales_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units of demand lost to short shelves per region and month."""
    return sales.lost_sales_by_region(_daily(spark, data_dir))


def demand_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: demand interval, variability and smooth/erratic/intermittent/lumpy class."""
    return sales.demand_classification(_daily(spark, data_dir))
