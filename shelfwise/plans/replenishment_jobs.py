"""Reorder-policy backtest jobs over every series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import inventory as inv
from shelfwise.operators import replenishment as rep
from shelfwise.operators.panel import has_series_key
from shelfwise.sources import tables
from shelfwise.sources.sinks import replace_table

LEDGER_TABLE = "replenishment_ledger"
GRID_TABLE = "replenishment_policy_grid"


def _position(spark: SparkSession, data_dir: str, daily: DataFrame | None = None,
              forecasts: DataFrame | None = None) -> DataFrame:
    daily = daily if daily is not None else tables.store_daily(spark, data_dir)
    forecasts = forecasts if forecasts is not None else tables.demand_forecast(spark, data_dir)
    return inv.inventory_position(daily, forecasts, keep=("seq",))


def validate_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every policy marked accepted or rejected with its first failing reason."""
    return rep.validate_policies(tables.reorder_policies(spark, data_dir))


def replenishment_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the default policy over every series; replaces the ledger table."""
    return replace_table(rep.replenishment_ledger(_position(spark, data_dir)), LEDGER_TABLE)


def replenishment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total cost, lost units and orders per series under the default policy."""
    return rep.ledger_summary(rep.replenishment_ledger(_position(spark, data_dir)))


def ledger_preview(spark: SparkSession, data_dir: str, rows: int = 50) -> DataFrame:
    """The first ``rows`` ledger rows of the first series in key order.

    The series is chosen first (two scalar subqueries over the keys) and the
    filter reaches both scans, so only that series is replayed.
    """
    daily = tables.store_daily(spark, data_dir)
    keyed = daily.where(has_series_key())
    store = keyed.agg(F.min("store_id")).scalar()
    product = keyed.where(F.col("store_id") == store).agg(F.min("product_id")).scalar()
    key = (F.col("store_id") == store) & (F.col("product_id") == product)
    fc = tables.demand_forecast(spark, data_dir).where(key)
    ledger = rep.replenishment_ledger(_position(spark, data_dir, daily.where(key), fc))
    return ledger.where(F.col("seq") < rows).drop("store_id", "product_id")


def replenishment_policy_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every accepted policy on every series; replaces the grid results table."""
    grid = rep.policy_grid(_position(spark, data_dir), tables.reorder_policies(spark, data_dir))
    return replace_table(grid, GRID_TABLE)


def best_policy_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series, the accepted policy with the least total cost."""
    grid = rep.policy_grid(_position(spark, data_dir), tables.reorder_policies(spark, data_dir))
    return rep.best_policy(grid)


def policy_grid_chain_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain-wide cost, lost units and orders per accepted policy."""
    policies = tables.reorder_policies(spark, data_dir)
    grid = rep.policy_grid(_position(spark, data_dir), policies)
    return rep.chain_totals(grid, policies)


def cheapest_policy_by_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series and lead time, the cheapest accepted policy in the backtest grid."""
    policies = tables.reorder_policies(spark, data_dir)
    grid = rep.policy_grid(_position(spark, data_dir), policies)
    return rep.cheapest_by_lead_time(grid, policies)
