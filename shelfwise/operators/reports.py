"""Monthly figures for the chain and its regions and categories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Grouping levels by the labels they use.
LEVELS = {"chain": (), "region": ("region",), "category": ("category",),
          "region_category": ("region", "category")}


def plain_label(c: str) -> Column:
    """A label without surrounding spaces, its letters A to Z in lower case."""
    return F.translate(F.trim(c), UPPER, LOWER)


def month_revisions(versions: DataFrame) -> DataFrame:
    """How far each month's sales moved after its books closed, per region.

    ``versions`` is ``version_history``'s result.  A month closes at 00:00 UTC
    on the 2nd of the next one.  A key's closing version was current then; a
    key without one came late, and one whose closing version has been replaced
    was restated.  Keys count under their current version's region.
    """
    closes = (F.unix_date(F.add_months(F.trunc("date", "month"), 1)) + 1).cast("long") * 86_400_000_000
    closing = (F.unix_micros("valid_from") <= closes) & (
        F.col("valid_to").isNull() | (F.unix_micros("valid_to") > closes))
    current = F.col("valid_to").isNull()
    figures = F.struct("version", "units_sold", "revenue", plain_label("region").alias("region"))
    keys = versions.groupBy("date", "store_id", "product_id").agg(
        F.max(F.when(closing, figures)).alias("closed"), F.max(F.when(current, figures)).alias("current"))

    def total(c: str) -> Column:
        return F.coalesce(F.sum(c), F.lit(0))

    return keys.groupBy(F.trunc("date", "month").alias("month"), F.col("current.region").alias("region")).agg(
        total("closed.units_sold").alias("closed_units"), total("current.units_sold").alias("current_units"),
        total("closed.revenue").alias("closed_revenue"), total("current.revenue").alias("current_revenue"),
        F.count_if(F.col("closed").isNull()).alias("late_rows"),
        F.count_if(F.col("closed.version") != F.col("current.version")).alias("restated_rows"))


def monthly_report(current: DataFrame) -> DataFrame:
    """Sales, revenue, stockout rate and revenue growth per month, for every level of ``LEVELS``.

    ``current`` holds one current row per date, store and product.  Growth
    compares with the calendar month before; it is null when that month is
    missing or had no revenue.  One grouping-sets pass serves all levels.
    """
    rows = current.select(F.trunc("date", "month").alias("month"), plain_label("region").alias("region"),
                          plain_label("category").alias("category"), "units_sold", "revenue",
                          "stockout_flag")
    sets = [[F.col("month"), *map(F.col, labels)] for labels in LEVELS.values()]
    grouped = rows.groupingSets(sets, "month", "region", "category").agg(
        F.sum("units_sold").alias("units_sold"), F.round(F.sum("revenue"), 2).alias("revenue"),
        (F.count_if("stockout_flag") / F.count(F.lit(1))).alias("stockout_rate"),
        F.grouping("region").alias("_region"), F.grouping("category").alias("_category"))
    level = (F.when(F.col("_region") + F.col("_category") == 2, "chain")
             .when(F.col("_category") == 1, "region").when(F.col("_region") == 1, "category")
             .otherwise("region_category"))
    labelled = ((F.col("_region") == 1) | F.col("region").isNotNull()) & (
        (F.col("_category") == 1) | F.col("category").isNotNull())
    months = Window.partitionBy("level", "region", "category").orderBy("month")
    previous = F.when(F.lag("month").over(months) == F.add_months("month", -1),
                      F.lag("revenue").over(months))
    return grouped.where(labelled).withColumn("level", level).select(
        "month", "level", "region", "category", "units_sold", "revenue", "stockout_rate",
        F.try_divide(F.col("revenue") - previous, previous).alias("revenue_change"))
