"""The tables that a landing feed keeps, and what one batch of raw rows adds to them."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.operators import cleaning
from shelfwise.schemas import CLEAN_COLUMNS, CLEAN_SCHEMA, FEED_SCHEMA
from shelfwise.sources.change_table import ChangeTable

KEYS = ("date", "store_id", "product_id")
FEED_META = ("source_file", "loaded_at")

LATEST_SCHEMA = T.StructType(list(CLEAN_SCHEMA.fields) + [
    T.StructField("source_file", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("date_month", T.DateType())])
ALERT_COLUMNS = ("date", "store_id", "product_id", "units_sold", "inventory_level", "loaded_at")
ALERT_SCHEMA = T.StructType([LATEST_SCHEMA[c] for c in ALERT_COLUMNS])
DAILY_SCHEMA = T.StructType([T.StructField("date", T.DateType()),
                             T.StructField("units_sold", T.LongType())])
UPDATE_SCHEMA = T.StructType([*DAILY_SCHEMA.fields, T.StructField("batch_id", T.LongType())])
REGION_SCHEMA = T.StructType([T.StructField("region", T.StringType()),
                              T.StructField("rows", T.LongType()),
                              T.StructField("stockouts", T.LongType())])


def added_up(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """A rule for tables of changes in totals: one row per key, the other columns summed."""
    def settle(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in rows.columns if c not in keys])
    return settle


@dataclass(frozen=True)
class FeedTables:
    """Where one landing feed keeps its tables."""

    root: str

    @property
    def latest(self) -> ChangeTable:
        """The latest version of every key, its base by business month."""
        return ChangeTable(f"{self.root}/latest", LATEST_SCHEMA, cleaning.latest_versions, "date_month")

    @property
    def quarantine(self) -> ChangeTable:
        """Raw rows whose date can't be read, repeats included."""
        return ChangeTable(f"{self.root}/quarantine", FEED_SCHEMA)

    @property
    def alerts(self) -> ChangeTable:
        return ChangeTable(f"{self.root}/stockout_alerts", ALERT_SCHEMA, DataFrame.distinct)

    @property
    def daily_sales(self) -> ChangeTable:
        return ChangeTable(f"{self.root}/daily_sales", DAILY_SCHEMA, added_up("date"))

    @property
    def daily_sales_updates(self) -> ChangeTable:
        return ChangeTable(f"{self.root}/daily_sales_updates", UPDATE_SCHEMA)

    @property
    def regions(self) -> ChangeTable:
        return ChangeTable(f"{self.root}/regions", REGION_SCHEMA, added_up("region"))


def month_of(c: Column | str) -> Column:
    return F.trunc(c, "month")


def dated_rows(raw: DataFrame) -> DataFrame:
    """Cleaned rows with a date, in the columns of the current-rows table."""
    clean = cleaning.clean_feed(raw, keep=FEED_META).where(F.col("date").isNotNull())
    return clean.withColumn("date_month", month_of("date"))


def undated_rows(raw: DataFrame) -> DataFrame:
    """Raw rows whose date can't be read."""
    return raw.where(cleaning.parsed_date(raw).isNull())


def replaced_rows(rows: DataFrame, latest: ChangeTable) -> DataFrame:
    """What ``rows`` would change in the current-rows table: its rows with a ``sign``.

    A key's row after the change has sign 1, the one before it -1; sums over
    both are the change in any total.  Only months between the batch's first
    and last date are read.
    """
    spark = rows.sparkSession
    first, last = rows.agg(F.min("date_month"), F.max("date_month")).first()
    if first is None:
        return rows.withColumn("sign", F.lit(1))
    held = latest.read(spark, F.col("date_month").between(first, last)).alias("held")
    ours = rows.select(*KEYS).distinct().alias("ours")
    same = [F.col(f"held.{k}").eqNullSafe(F.col(f"ours.{k}")) for k in KEYS]
    held = held.join(ours, same, "left_semi").withColumn("_held", F.lit(True))
    rest = [c for c in rows.columns if c not in (*KEYS, *cleaning.VERSION_ORDER)]
    version = F.struct(*cleaning.VERSION_ORDER, *rest)
    both = held.unionByName(rows.withColumn("_held", F.lit(False))).groupBy(*KEYS).agg(
        F.max(version).alias("new"), F.max(F.when(F.col("_held"), version)).alias("old"))
    signed = F.array(F.struct(F.lit(1).alias("sign"), F.col("new").alias("row")),
                     F.struct(F.lit(-1).alias("sign"), F.col("old").alias("row")))
    return (both.select(*KEYS, F.inline(signed)).where(F.col("row").isNotNull())
            .select(*KEYS, "sign", "row.*"))


def current_rows(spark: SparkSession, out: FeedTables) -> DataFrame:
    """The current version of every key, in canonical column order."""
    return out.latest.read(spark).select(*CLEAN_COLUMNS, *FEED_META)
