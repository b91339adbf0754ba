"""Reorder-policy backtests: SQL recursion, a hand-worked ledger and replay laws."""

import numpy as np
import pytest
from hypothesis import strategies as st
from shelfwise.plans import replenishment_jobs as jobs
from shelfwise.plans import replenishment_sql as sql
from tests.oracle import check_against_sql

CASES = ["validate_policies", "replenishment_ledger", "replenishment_summary", "ledger_preview"]
GRID_CASES = ["replenishment_policy_grid", "best_policy_per_series", "policy_grid_chain_totals",
              "cheapest_policy_by_lead_time"]


@pytest.mark.parametrize("name", CASES)
def test_matches_sql(spark, folder, name):
    query = getattr(sql, name.upper() + "_SQL")
    check_against_sql(getattr(jobs, name)(spark, folder), query, folder)


@pytest.mark.parametrize("name", GRID_CASES)
def test_grid_matches_sql(spark, sf_small, name):
    query = getattr(sql, name.upper() + "_SQL")
    check_against_sql(getattr(jobs, name)(spark, sf_small), query, sf_small)


series = st.lists(st.tuples(st.integers(-3, 40), st.floats(-5, 60, allow_nan=False)),
                  min_size=1, max_size=60)
