"""Exploration, profiling and sales jobs against independent SQL over the same tables."""

import pytest

from shelfwise.plans import panel_jobs as jobs
from shelfwise.plans import panel_sql as sql
from tests.oracle import check_against_sql, duck_connection

CASES = [
    "forward_fill_weather", "forward_fill_weather_table_wide", "series_first_attributes",
    "eda_features", "empty_shelf_rate_by_region", "daily_sales", "daily_sales_by_category",
    "promo_average_sales", "weekday_sales_profile", "series_attribute_changes",
    "min_history_filter", "limit_series", "distinct_series", "preview_rows", "series_catalog",
    "future_dates", "duplicate_key_report", "table_overview", "missing_value_profile",
    "describe_numeric", "describe_categorical", "sales_distribution_by_weather",
    "describe_series", "lost_sales_by_region", "demand_classification",
]


@pytest.mark.parametrize("name", CASES)
def test_matches_sql(spark, folder, name):
    query = getattr(sql, name.upper() + "_SQL")
    check_against_sql(getattr(jobs, name)(spark, folder), query, folder)


def test_first_attributes_sort_no_whole_table(spark, sf_small):
    """Rows meet their series by hashing: sorting them would take memory in proportion to a task's input."""
    plan = jobs.series_first_attributes(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ShuffledHashJoin") == 2 and "SortMergeJoin" not in plan


def _rank_ok(values, value, p, tol):
    """``value`` occurs in ``values`` at a rank within ``tol`` of ceil(p * n)."""
    import math
    s = sorted(values)
    n = len(s)
    target = math.ceil(p * n)
    ranks = [i + 1 for i, v in enumerate(s) if v == value]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= tol * n


def test_approx_quantiles_are_close_in_rank(spark, folder):
    got = jobs.approx_sales_quantiles_by_weather(spark, folder).collect()
    con = duck_connection(folder)
    for row in got:
        vals = [r[0] for r in con.execute(
            "SELECT units_sold FROM store_daily WHERE weather = ? AND units_sold IS NOT NULL",
            [row.weather]).fetchall()]
        assert row.n == len(vals)
        assert row.q1 <= row.median <= row.q3
        for p, v in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            assert _rank_ok(vals, v, p, 0.01)


def test_approx_describe_is_exact_where_promised(spark, folder):
    got = {r.column_name: r for r in jobs.approx_describe_numeric(spark, folder).collect()}
    con = duck_connection(folder)
    for c in ("units_sold", "inventory_level", "price"):
        vals = [r[0] for r in con.execute(
            f"SELECT CAST({c} AS DOUBLE) FROM store_daily WHERE {c} IS NOT NULL").fetchall()]
        row = got[c]
        assert row["count"] == len(vals)
        assert row["min"] == min(vals) and row["max"] == max(vals)
        assert row["mean"] == pytest.approx(sum(vals) / len(vals), rel=1e-9)
        assert row.q25 <= row.q50 <= row.q75
        for p, v in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            assert _rank_ok(vals, v, p, 0.01)


def test_approx_series_count(spark, folder):
    got = jobs.approx_series_count_by_region(spark, folder).toPandas()
    exact = duck_connection(folder).execute("""
        SELECT region, count(*) AS rows,
               count(DISTINCT CASE WHEN store_id IS NOT NULL AND product_id IS NOT NULL
                                   THEN store_id || chr(0) || product_id END) AS n
        FROM store_daily WHERE region IS NOT NULL GROUP BY region""").df()
    merged = got.merge(exact, on="region")
    assert len(merged) == len(exact) == len(got)
    assert (merged["rows_x"] == merged["rows_y"]).all()
    for _, r in merged.iterrows():
        if r.n < 100:
            assert r.approx_series == r.n
        else:
            assert abs(r.approx_series - r.n) <= 0.05 * r.n
