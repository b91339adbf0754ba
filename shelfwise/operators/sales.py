"""Sales aggregates of the daily panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.measures import empty_shelf_flag, stockout_flag, zero_if_null
from shelfwise.schemas import SERIES_KEYS


def daily_sales(daily: DataFrame) -> DataFrame:
    """Total units per non-null date (nulls count as 0)."""
    return (daily.where(F.col("date").isNotNull()).groupBy("date")
            .agg(F.sum(zero_if_null("units_sold")).cast("long").alias("units_sold")))


def daily_sales_by_category(daily: DataFrame) -> DataFrame:
    """Total units per date and the row's own category."""
    return (daily.where(F.col("date").isNotNull() & F.col("category").isNotNull())
            .groupBy("date", "category")
            .agg(F.sum(zero_if_null("units_sold")).cast("long").alias("units_sold")))


def promo_average_sales(daily: DataFrame) -> DataFrame:
    """Rows and mean units sold with and without promotion (null flag as 0)."""
    return (daily.withColumn("is_promo", zero_if_null("is_promo").cast("int"))
            .groupBy("is_promo")
            .agg(F.count(F.lit(1)).alias("rows"), F.avg("units_sold").alias("avg_units")))


def weekday_sales_profile(daily: DataFrame) -> DataFrame:
    """Rows, mean units and stockout share per weekday name."""
    rows = daily.where(F.col("date").isNotNull()).select(
        F.date_format("date", "EEEE").alias("weekday"),
        zero_if_null("units_sold").alias("u"), zero_if_null("inventory_level").alias("i"))
    return rows.groupBy("weekday").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("u").alias("avg_units"),
        F.avg(stockout_flag("u", "i").cast("int")).alias("stockout_share"))


def empty_shelf_rate_by_region(daily: DataFrame) -> DataFrame:
    """Share of rows with no stock per region (null stock as 0), highest first."""
    rates = (daily.where(F.col("region").isNotNull()).groupBy("region")
             .agg(F.avg(empty_shelf_flag(zero_if_null("inventory_level"))).alias(
                 "empty_shelf_rate")))
    # One row per region: a small table, ranked after aggregation.
    w = Window.orderBy(F.col("empty_shelf_rate").desc(), F.col("region").asc())
    return rates.withColumn("rank", F.row_number().over(w).cast("int"))


def series_attribute_changes(daily: DataFrame) -> DataFrame:
    """Series with more than one category or region, and rows off the usual category.

    Works on per-(series, value) counts, so each series costs a handful of
    aggregated rows however long it is.
    """
    rows = daily.where(F.col("store_id").isNotNull() & F.col("product_id").isNotNull())
    cats = rows.groupBy(*SERIES_KEYS, "category").agg(F.count(F.lit(1)).alias("n"))
    mode_key = F.struct(F.col("category").isNull(), -F.col("n"), F.col("category"))
    per_cat = cats.groupBy(*SERIES_KEYS).agg(
        F.count("category").alias("categories"),
        F.sum("n").alias("_rows"),
        F.min_by(F.struct("category", "n"), mode_key).alias("_mode"))
    regions = (rows.where(F.col("region").isNotNull()).select(*SERIES_KEYS, "region")
               .distinct().groupBy(*SERIES_KEYS).agg(F.count(F.lit(1)).alias("regions")))
    out = per_cat.join(regions, list(SERIES_KEYS), "left").withColumn(
        "regions", F.coalesce("regions", F.lit(0)))
    mode_rows = F.when(F.col("_mode.category").isNotNull(), F.col("_mode.n")).otherwise(0)
    return (out.where((F.col("categories") > 1) | (F.col("regions") > 1))
            .select(*SERIES_KEYS, F.col("categories").cast("long"),
                    F.col("regions").cast("long"),
                    (F.col("_rows") - mode_rows).cast("long").alias("changed_rows")))


def lost_sales_by_region(daily: DataFrame) -> DataFrame:
    """Demand lost to short shelves per region and month.

    Per row, demand is units sold with returns (negatives) and nulls as 0,
    and lost units are the demand above the opening stock (null stock as 0).
    Rows count under their own region; rows without a region or date are
    left out.
    """
    units = F.greatest(zero_if_null("units_sold"), F.lit(0))
    stock = zero_if_null("inventory_level")
    lost = F.greatest(units - stock, F.lit(0))
    rows = daily.where(F.col("region").isNotNull() & F.col("date").isNotNull()).select(
        "region", F.trunc("date", "month").alias("month"), units.alias("u"), lost.alias("l"))
    out = rows.groupBy("region", "month").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("u").alias("demand_units"),
        F.sum("l").alias("lost_units"))
    return out.select("region", "month", F.col("rows").cast("long"),
                      F.col("demand_units").cast("long"), F.col("lost_units").cast("long"),
                      F.try_divide(F.col("lost_units").cast("double"),
                                   F.col("demand_units").cast("double")).alias("lost_share"))


#: Demand-pattern cut-offs of Syntetos and Boylan (2005): average demand
#: interval 1.32 rows and squared coefficient of variation 0.49.
ADI_CUTOFF = 1.32
CV2_CUTOFF = 0.49


def demand_classification(daily: DataFrame) -> DataFrame:
    """Per series: how often and how evenly it sells, and its demand class.

    ``adi`` is rows per row with positive units (the average demand
    interval), ``cv2`` the squared coefficient of variation of the positive
    quantities; the class is smooth, erratic, intermittent or lumpy by the
    two cut-offs, or no_demand when nothing sold.  One aggregation per series.
    """
    rows = daily.where(F.col("store_id").isNotNull() & F.col("product_id").isNotNull())
    units = zero_if_null("units_sold")
    size = F.when(units > 0, units.cast("double"))
    out = rows.groupBy(*SERIES_KEYS).agg(
        F.count(F.lit(1)).alias("rows"), F.count(size).alias("selling_rows"),
        F.avg(size).alias("_mean"), F.stddev_pop(size).alias("_sd"))
    adi = F.try_divide(F.col("rows").cast("double"), F.col("selling_rows").cast("double"))
    cv2 = F.when(F.col("selling_rows") > 0, F.pow(F.col("_sd") / F.col("_mean"), 2))
    cls = (F.when(F.col("selling_rows") == 0, F.lit("no_demand"))
           .when((F.col("adi") < ADI_CUTOFF) & (F.col("cv2") < CV2_CUTOFF), F.lit("smooth"))
           .when(F.col("adi") < ADI_CUTOFF, F.lit("erratic"))
           .when(F.col("cv2") < CV2_CUTOFF, F.lit("intermittent"))
           .otherwise(F.lit("lumpy")))
    return (out.withColumns({"adi": adi, "cv2": cv2})
            .select(*SERIES_KEYS, F.col("rows").cast("long"),
                    F.col("selling_rows").cast("long"), "adi", "cv2",
                    cls.alias("demand_class")))
