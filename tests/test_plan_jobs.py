"""Plans and reports against the same questions in SQL, and worked cases."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import types as T
from shelfwise.operators.cleaning import clean_feed
from shelfwise.operators.history import version_history
from shelfwise.operators.ingest import LATEST_SCHEMA
from shelfwise.operators.reports import monthly_report
from shelfwise.plans import cleaning_jobs, plan_sql
from shelfwise.schemas import CLEAN_SCHEMA, PANEL_SCHEMA
from shelfwise.sources import tables
from shelfwise.sources.sinks import read_csv_raw, write_csv_folder
from tests.oracle import check_against_sql


@pytest.mark.parametrize("job, sql", [
    (cleaning_jobs.feed_version_history, plan_sql.FEED_VERSION_HISTORY_SQL),
    (cleaning_jobs.monthly_sales_report, plan_sql.MONTHLY_SALES_REPORT_SQL),
    (cleaning_jobs.monthly_report_revisions, plan_sql.MONTHLY_REPORT_REVISIONS_SQL),
    (cleaning_jobs.unified_daily_sales, plan_sql.UNIFIED_DAILY_SALES_SQL)])
def test_job_equals_sql(spark, folder, job, sql):
    check_against_sql(job(spark, folder), sql, folder)


@pytest.fixture(scope="module")
def panel(spark):
    """A weekly seller, one whose level just changed, a steady one and a short one."""
    start, rows = dt.date(2023, 1, 1), []
    for i in range(200):
        day = start + dt.timedelta(i)
        rows += [("weekly", day, 100 if day.weekday() == 5 else 10), ("moved", day, 500 if i > 160 else 5),
                 ("steady", day, 7 + i % 2)]
    rows += [("short", start + dt.timedelta(i), i) for i in range(9)] + [("weekly", None, 10 ** 6)]
    return spark.createDataFrame(
        [(day, s, "P1", None, None, units, 0, 1.0, 0, 0, None) for s, day, units in rows], PANEL_SCHEMA)


def test_values_that_return_start_a_version(spark):
    def row(units, loaded, source="a"):
        clean = (dt.date(2023, 1, 1), "S", None, "c", None, units, 5, 1.0, 0, 0, float(units), False)
        return (*clean, source, dt.datetime(2023, 1, loaded))
    feed = spark.createDataFrame([row(1, 2), row(1, 3), row(2, 4), row(9, 4, "A"), row(1, 5), row(1, 5)],
                                 T.StructType(LATEST_SCHEMA.fields[:-1]))
    found = version_history(feed).orderBy("version").collect()
    assert [(r["version"], r["units_sold"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day)
            for r in found] == [(1, 1, 2, 4), (2, 2, 4, 5), (3, 1, 5, None)]


def test_growth_needs_the_month_before(spark):
    rows = [(dt.date(2023, m, 3), "S", "P", None, " North ", 1, 5, r, 0, 0, r, False)
            for m, r in ((1, 10.0), (2, 15.0), (4, 30.0), (5, 0.0), (6, 3.0))]
    report = monthly_report(spark.createDataFrame(rows, CLEAN_SCHEMA))
    found = {(r["level"], r["region"], r["month"].month): r["revenue_change"] for r in report.collect()}
    assert found == {(level, label, m): change for level, label in (("chain", None), ("region", "north"))
                     for m, change in ((1, None), (2, 0.5), (4, None), (5, -1.0), (6, None))}


def test_csv_drops_lose_nothing(spark, folder, tmp_path):
    # field texts made up for the test
    odd = ["", None, " spaced ", 'say "hi"', '"', "a,b", "line\nbreak\r\nand\rmore", "back\\slash\\", "\\\"",
           "é日本", "NULL", "#x", "\t", "''"]
    rows = [(f"2023-01-{i + 1:02d}", text, "P", text, "9007199254740993") for i, text in enumerate(odd)]
    raw = spark.createDataFrame(rows, "day string, store string, sku string, `a,b ""c` string, quantity string")
    write_csv_folder(raw, str(tmp_path / "odd"))
    back = read_csv_raw(spark, str(tmp_path / "odd"))
    assert back.columns == raw.columns and sorted(back.collect(), key=str) == sorted(raw.collect(), key=str)
    loaded = cleaning_jobs.load_csv_drops(spark, {"odd": str(tmp_path / "odd")})
    assert {r["units_sold"] for r in loaded.collect()} == {2 ** 53 + 1}

    write_csv_folder(tables.read_table(spark, folder, "partner_feed"), str(tmp_path / "partner"))
    found = cleaning_jobs.load_csv_drops(spark, {"partner_feed": str(tmp_path / "partner")})
    expected = cleaning_jobs.clean_partner_feed(spark, folder)
    assert found.drop("source_table").exceptAll(expected).isEmpty() and found.count() == expected.count()


def test_csv_without_a_store_column_fails(spark, tmp_path):
    write_csv_folder(spark.createDataFrame([("2023-01-01", "P")], "day string, sku string"), str(tmp_path / "x"))
    with pytest.raises(ValueError, match="store_id"):
        cleaning_jobs.load_csv_drops(spark, {"x": str(tmp_path / "x")})


def test_rows_without_a_key_are_kept_apart(spark, folder):
    cleaning_jobs.unified_daily_sales(spark, folder)
    left_out = spark.table(cleaning_jobs.UNIFIED_QUARANTINE_TABLE)
    undated = clean_feed(tables.inventory_feed_text(spark, folder)).where(
        "date is null or coalesce(trim(store_id), '') = '' or coalesce(trim(product_id), '') = ''")
    assert left_out.where("source_table = 'inventory_feed'").count() == undated.count() > 0
