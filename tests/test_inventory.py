"""Stock position and KPI jobs against independent SQL over the same tables."""

import pytest

from shelfwise.plans import inventory_jobs as jobs
from shelfwise.plans import inventory_sql as sql
from tests.oracle import check_against_sql

CASES = [
    ("join_forecast", sql.JOIN_FORECAST_SQL),
    ("matched_forecasts", sql.MATCHED_FORECASTS_SQL),
    ("rolling_forecast_fallback", sql.ROLLING_FORECAST_FALLBACK_SQL),
    ("inventory_position", sql.INVENTORY_POSITION_SQL),
    ("kpi_by_product", sql.KPI_BY_PRODUCT_SQL),
    ("kpi_by_category", sql.KPI_BY_CATEGORY_SQL),
    ("kpi_by_region", sql.KPI_BY_REGION_SQL),
    ("kpi_all_levels", sql.KPI_ALL_LEVELS_SQL),
    ("kpi_by_product_no_fallback", sql.KPI_BY_PRODUCT_NO_FALLBACK_SQL),
    ("forecast_coverage", sql.FORECAST_COVERAGE_SQL),
    ("top_stockout_series", sql.TOP_STOCKOUT_SERIES_SQL),
    ("first_series_sample", sql.FIRST_SERIES_SAMPLE_SQL),
    ("forecast_lookup", sql.FORECAST_LOOKUP_SQL),
    ("forecast_bias_by_category", sql.FORECAST_BIAS_BY_CATEGORY_SQL),
    ("stockout_runs", sql.STOCKOUT_RUNS_SQL),
]


@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, query):
    check_against_sql(getattr(jobs, name)(spark, folder), query, folder)


def _exchanges(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_series_copartitioning_saves_a_shuffle(spark, sf_small):
    from shelfwise.operators import inventory as inv
    from shelfwise.sources import tables
    from tests.oracle import assert_same_rows
    daily, fc = tables.store_daily(spark, sf_small), tables.demand_forecast(spark, sf_small)
    old = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold",
                                          "spark.sql.requireAllClusterKeysForCoPartition")}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        spark.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "true")
        plain = inv.kpi_by_product(inv.inventory_position(daily, fc))
        n_plain, rows = _exchanges(plain), plain.toPandas()
        spark.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "false")
        shared = inv.kpi_by_product(inv.inventory_position(daily, fc))
        assert _exchanges(shared) == n_plain - 1
        assert_same_rows(shared.toPandas(), rows)
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
        spark.conf.set("spark.sql.adaptive.enabled", "true")
