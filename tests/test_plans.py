"""Physical plans: native operators stay native, filters and pruning reach the scans,
and no window gathers the fact table into one partition."""

import re

import pytest

from shelfwise.plans import inventory_jobs, panel_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [inventory_jobs.kpi_all_levels, inventory_jobs.forecast_coverage,
                                 panel_jobs.describe_numeric, panel_jobs.series_catalog,
                                 panel_jobs.sales_distribution_by_weather,
                                 panel_jobs.forward_fill_weather])
def test_native_jobs_run_no_python(spark, sf_small, job):
    plan = _plan(job(spark, sf_small))
    assert "Python" not in plan and "ArrowEval" not in plan and "InPandas" not in plan


def test_series_windows_are_partitioned(spark, sf_small):
    plan = _plan(inventory_jobs.rolling_forecast_fallback(spark, sf_small))
    windows = re.findall(r"Window \[.*?\], \[(.*?)\]", plan)
    assert windows and all("store_id" in w and "product_id" in w for w in windows)
    assert "SinglePartition" not in plan


def test_table_wide_fill_has_no_unpartitioned_window_over_rows(spark, sf_small):
    plan = _plan(panel_jobs.forward_fill_weather_table_wide(spark, sf_small))
    # The only ordered windows run over one row per range partition.
    windows = re.findall(r"Window \[(.*?)\], \[(.*?)\]", plan)
    assert windows and all("_last" in computed or "_part" in order for computed, order in windows)


def test_key_filter_reaches_both_scans(spark, sf_small):
    plan = _plan(inventory_jobs.forecast_lookup(spark, sf_small))
    pushed = re.findall(r"PushedFilters: \[(.*?)\]", plan)
    with_store = [p for p in pushed if "EqualTo(store_id,S000001)" in p]
    assert len(with_store) >= 2


def test_scans_read_only_needed_columns(spark, sf_small):
    plan = _plan(panel_jobs.daily_sales(spark, sf_small))
    schemas = re.findall(r"ReadSchema: struct<(.*?)>", plan)
    assert schemas == ["date:date,units_sold:bigint"]
