"""Small hand-worked cases and invariants, on rows the tests build."""

import datetime as dt

import pytest
from shelfwise.operators import inventory as inv
from shelfwise.schemas import FORECAST_SCHEMA, PANEL_SCHEMA


def _day(n: int) -> dt.date:
    return dt.date(2022, 1, n)


def _panel(spark, rows):
    full = [(d, s, p, "Toys", "West", u, i, 1.0, 0, 0, None) for d, s, p, u, i in rows]
    return spark.createDataFrame(full, PANEL_SCHEMA)


def test_position_and_kpis(spark):
    # Mean units are 4, so the overstock threshold is 8.
    daily = _panel(spark, [(_day(1), "S1", "P1", 2, 1), (_day(2), "S1", "P1", 4, 20),
                           (_day(3), "S1", "P1", 6, 6), (_day(1), "S1", "P2", 4, 12)])
    fcst = spark.createDataFrame([(_day(2), "S1", "P1", "Toys", "West", 5.0)], FORECAST_SCHEMA)
    pos = inv.inventory_position(daily, fcst).orderBy("product_id", "date").collect()
    assert [r.forecast for r in pos] == [2.0, 5.0, 4.0, 4.0]
    assert [r.ending_inventory for r in pos] == [-1, 16, 0, 8]
    assert [r.stockout for r in pos] == [True, False, False, False]
    assert [r.overstock for r in pos] == [False, True, False, False]
    kpi = {r.product_id: r for r in inv.kpi_by_product(inv.inventory_position(daily, fcst))
           .collect()}
    p1, p2 = kpi["P1"], kpi["P2"]
    assert (p1.stockout_rate, p1.overstock_rate) == pytest.approx((1 / 3, 1 / 3))
    assert (p1.total_sales, p1.total_forecast, p1.avg_inventory) == (12, 11.0, 5.0)
    assert (p2.stockout_rate, p2.overstock_rate, p2.total_sales, p2.total_forecast,
            p2.avg_inventory) == (0.0, 0.0, 4, 4.0, 8.0)


def test_kpi_totals_agree_across_levels(spark, sf_small):
    from shelfwise.sources import tables
    daily = tables.store_daily(spark, sf_small).where(
        "store_id IS NOT NULL AND product_id IS NOT NULL AND category IS NOT NULL "
        "AND region IS NOT NULL")
    levels = inv.kpi_all_levels(inv.inventory_position(
        daily, tables.demand_forecast(spark, sf_small))).toPandas()
    sums = levels.groupby("level")[["total_sales", "total_forecast"]].sum()
    assert sums["total_sales"].nunique() == 1
    assert sums["total_forecast"].max() - sums["total_forecast"].min() < 1e-6 * sums[
        "total_forecast"].max()
