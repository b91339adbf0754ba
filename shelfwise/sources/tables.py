"""Reading the named input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one parquet table of ``data_dir`` by name."""
    return spark.read.parquet(table_path(data_dir, name))


def store_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed daily panel: one row per date, store and product, as published."""
    return read_table(spark, data_dir, "store_daily")


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """External daily demand forecasts per series."""
    return read_table(spark, data_dir, "demand_forecast")


def reorder_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reorder-point policies to replay."""
    return read_table(spark, data_dir, "reorder_policies")


def as_text(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cast every column to string, except those named in ``keep``."""
    return df.select([F.col(c) if c in keep else F.col(c).cast("string").alias(c)
                      for c in df.columns])


def inventory_feed_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landing feed with every field read as text (``loaded_at`` stays a timestamp)."""
    return as_text(read_table(spark, data_dir, "inventory_feed"), keep=("loaded_at",))


def partner_feed_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The legacy partner export with every field read as text."""
    return as_text(read_table(spark, data_dir, "partner_feed"))
