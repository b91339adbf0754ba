"""Feature columns for exploration: gap filling, calendar fields and rates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.measures import (calendar_fields, empty_shelf_flag,
                                          sell_through_rate, zero_if_null)
from shelfwise.operators.inventory import series_order
from shelfwise.operators.ordered import forward_fill_table
from shelfwise.operators.panel import series_first, with_series_line
from shelfwise.schemas import SERIES_KEYS


def forward_fill_series(df: DataFrame, column: str = "weather") -> DataFrame:
    """Fill nulls of ``column`` with the last earlier value of the same series.

    Series order: date ascending with nulls last, then the other columns
    with ``column`` last.  Null keys form their own series.  Leading nulls
    stay null.
    """
    w = (Window.partitionBy(*SERIES_KEYS)
         .orderBy(*series_order(df.columns, [column]))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return df.withColumn(column, F.last(column, ignorenulls=True).over(w))


def table_order(columns: Sequence[str], last: str) -> list[Column]:
    """Whole-table file order: date (nulls last), store, product, the rest, ``last``."""
    rest = [c for c in columns if c not in ("date", "store_id", "product_id", last)]
    return ([F.col("date").asc_nulls_last(), F.col("store_id").asc_nulls_first(),
             F.col("product_id").asc_nulls_first()]
            + [F.col(c).asc_nulls_first() for c in rest] + [F.col(last).asc_nulls_first()])


def forward_fill_table_wide(df: DataFrame, column: str = "weather",
                            partitions: int | None = None) -> DataFrame:
    """Fill nulls of ``column`` from the nearest earlier row of the whole table,
    whatever its series, in date-then-key order."""
    return forward_fill_table(df, column, table_order(df.columns, column), partitions)


def series_first_attributes(df: DataFrame, columns: Sequence[str] = ("category", "region")
                            ) -> DataFrame:
    """Stamp each row with the values of ``columns`` on its series' first row.

    Null keys form their own series.
    """
    return with_series_line(df, series_first(df, columns)).select(
        *df.columns, *[F.col(f"_first.{c}").alias(f"first_{c}") for c in columns])


def eda_features(daily: DataFrame) -> DataFrame:
    """The exploration table: stock and promotion gaps as 0, weather carried
    forward per series, calendar fields, empty-shelf flag and sell-through."""
    filled = forward_fill_series(daily, "weather").withColumns({
        "inventory_level": zero_if_null("inventory_level"),
        "is_promo": zero_if_null("is_promo").cast("int"),
    })
    return filled.withColumns({
        **calendar_fields("date"),
        "empty_shelf": empty_shelf_flag("inventory_level"),
        "sell_through_rate": sell_through_rate("units_sold", "inventory_level"),
    })
