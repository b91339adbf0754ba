"""Forecasting: exact straight-line and status queries, model laws and planted signals."""

import numpy as np
import pandas as pd
import pytest
from shelfwise.plans import cleaning_sql
from shelfwise.plans import forecast_jobs as jobs
from shelfwise.plans import forecast_sql as sql
from tests.oracle import check_against_sql, duck_connection


@pytest.mark.parametrize("name", ["forecast_trend_only", "forecast_status", "forecast_accuracy"])
def test_matches_sql(spark, folder, name):
    query = getattr(sql, name.upper() + "_SQL")
    check_against_sql(getattr(jobs, name)(spark, folder), query, folder, rtol=1e-6, atol=1e-6)


def _planted(n_days=731, seed=0, trend_break=400):
    rng = np.random.default_rng(seed)
    days = np.arange(18993, 18993 + n_days, dtype=float)
    t = np.arange(n_days, dtype=float)
    trend = 20 + 0.02 * t + np.where(t > trend_break, 0.05 * (t - trend_break), 0.0)
    weekly = 4 * np.sin(2 * np.pi * days / 7.0)
    yearly = 6 * np.cos(2 * np.pi * days / 365.25)
    signal = trend + weekly + yearly
    return days, signal, signal + rng.normal(0, 1.0, n_days)


def test_forecast_series_laws(spark, folder):
    statuses = {r.status for r in jobs.forecast_status(spark, folder).collect()}
    if "ok" not in statuses:
        with pytest.raises(jobs.NoSeriesForecast):
            jobs.forecast_series(spark, folder)
        return
    out = jobs.forecast_series(spark, folder).toPandas()
    con = duck_connection(folder)
    truth = con.execute(f"""
        WITH {sql.QUALIFYING_CTE}
        SELECT store_id, product_id, date, y FROM points""").df()
    out["date"] = pd.to_datetime(out["date"])
    truth["date"] = pd.to_datetime(truth["date"])
    assert len(out) == len(truth)
    assert np.isfinite(out["forecast"]).all()
    per_date = out.groupby(["store_id", "product_id", "date"])["forecast"].nunique()
    assert (per_date == 1).all()
    merged = truth.drop_duplicates(["store_id", "product_id", "date"]).merge(
        out.drop_duplicates(["store_id", "product_id", "date"]),
        on=["store_id", "product_id", "date"])
    rows = truth.merge(merged[["store_id", "product_id", "date", "forecast"]],
                       on=["store_id", "product_id", "date"])
    for _, g in rows.groupby(["store_id", "product_id"]):
        mse = np.mean((g.y - g.forecast) ** 2)
        base = np.mean((g.y - g.y.mean()) ** 2)
        assert mse <= 1.01 * base + 1e-9


def test_forecast_total_laws(spark, folder):
    out = jobs.forecast_total(spark, folder).toPandas().sort_values("date")
    totals = duck_connection(folder).execute(
        "SELECT date, sum(coalesce(units_sold, 0)) AS y FROM store_daily "
        "WHERE date IS NOT NULL GROUP BY date ORDER BY date").df()
    assert len(out) == len(totals) + 30
    assert np.isfinite(out["forecast"]).all()
    hist = out.head(len(totals))
    y = totals["y"].to_numpy(dtype=float)
    mse = np.mean((y - hist["forecast"].to_numpy()) ** 2)
    assert mse <= 1.01 * np.mean((y - y.mean()) ** 2)
    future = pd.to_datetime(out.tail(30)["date"])
    assert (future.diff().dropna() == pd.Timedelta(days=1)).all()
    assert future.iloc[0] == pd.to_datetime(totals["date"]).max() + pd.Timedelta(days=1)


def test_fitted_accuracy_bounded_by_mean(spark, sf_small):
    got = jobs.forecast_accuracy_fitted(spark, sf_small).collect()[0]
    pooled = duck_connection(sf_small).execute(f"""
        WITH {sql.QUALIFYING_CTE}
        SELECT count(*) AS n, avg((y - m) * (y - m)) AS mse FROM (
          SELECT y, avg(y) OVER (PARTITION BY store_id, product_id) AS m FROM points)""").df()
    assert got.n == pooled.n[0]
    assert got.mse <= 1.01 * pooled.mse[0]
    assert got.rmse == pytest.approx(np.sqrt(got.mse))


def test_daily_run_fixed_columns(spark, sf_medium):
    sf_small = sf_medium
    out = jobs.retail_daily_run(spark, sf_small).toPandas()
    clean = cleaning_sql.CLEAN_RETAIL_SQL
    expected = duck_connection(sf_small).execute(f"""
        WITH clean AS ({clean}),
        fitted AS (
          SELECT c.date, c.store_id, c.product_id FROM clean c
          JOIN (SELECT store_id, product_id FROM clean
                WHERE store_id IS NOT NULL AND product_id IS NOT NULL
                GROUP BY ALL HAVING count(*) >= 30 AND count(date) = count(*)) q
            ON c.store_id = q.store_id AND c.product_id = q.product_id
        ),
        joined AS (
          SELECT c.* FROM clean c LEFT JOIN fitted f
            ON c.date = f.date AND c.store_id = f.store_id AND c.product_id = f.product_id
        ),
        pos AS (
          SELECT *, inventory_level - units_sold AS ending,
                 inventory_level - units_sold > 2 * (SELECT avg(units_sold) FROM joined) AS over
          FROM joined
        )
        SELECT 'region' AS level, region AS k, avg(CAST(ending < 0 AS INT)) AS so,
               avg(CAST(over AS INT)) AS os, sum(units_sold) AS ts, avg(ending) AS ai
        FROM pos WHERE region IS NOT NULL GROUP BY region
        UNION ALL
        SELECT 'category', category, avg(CAST(ending < 0 AS INT)), avg(CAST(over AS INT)),
               sum(units_sold), avg(ending)
        FROM pos WHERE category IS NOT NULL GROUP BY category
        UNION ALL
        SELECT 'product', store_id || '/' || product_id, avg(CAST(ending < 0 AS INT)),
               avg(CAST(over AS INT)), sum(units_sold), avg(ending)
        FROM pos WHERE store_id IS NOT NULL AND product_id IS NOT NULL
        GROUP BY store_id, product_id""").df()
    got = out.copy()
    got["k"] = (got["region"].where(got.level == "region", got["category"])
                .where(got.level != "product", got["store_id"] + "/" + got["product_id"]))
    merged = got.merge(expected, on=["level", "k"])
    assert len(merged) == len(expected) == len(got)
    assert np.allclose(merged.stockout_rate, merged.so)
    assert np.allclose(merged.overstock_rate, merged.os)
    assert (merged.total_sales == merged.ts).all()
    assert np.allclose(merged.avg_inventory, merged.ai)


def test_no_series_fails_the_run(spark, sf_small):
    from shelfwise.sources import tables
    daily = tables.store_daily(spark, sf_small).limit(10)
    with pytest.raises(jobs.NoSeriesForecast):
        jobs.fitted_forecasts(daily, table="forecast_fitted_empty_check")
