"""Cleaning, feed-quality and publishing jobs."""

import pytest

from shelfwise.operators import cleaning
from shelfwise.plans import cleaning_jobs as jobs
from shelfwise.plans import cleaning_sql as sql
from tests.oracle import check_against_sql

CASES = ["clean_retail", "clean_partner_feed", "feed_quality_report", "late_arrival_report",
         "ingest_feed_latest", "publish_tables"]


@pytest.mark.parametrize("name", CASES)
def test_matches_sql(spark, folder, name):
    query = getattr(sql, name.upper() + "_SQL")
    check_against_sql(getattr(jobs, name)(spark, folder), query, folder)


def test_ingest_is_idempotent(spark, sf_small):
    first = jobs.ingest_feed_latest(spark, sf_small).toPandas()
    again = jobs.ingest_feed_latest(spark, sf_small).toPandas()
    assert len(first) == len(again)
    key = ["date", "store_id", "product_id"]
    a = first.sort_values(key).reset_index(drop=True)
    b = again.sort_values(key).reset_index(drop=True)
    assert a.equals(b)


def test_resolve_columns_of_both_feeds(spark, sf_small):
    got = {(r.source_table, r.role): r.source_column
           for r in jobs.resolve_columns(spark, sf_small).collect()}
    assert got[("inventory_feed", "is_promo")] == "holiday_promotion"
    assert got[("inventory_feed", "is_holiday")] == "holiday_promotion"
    assert got[("partner_feed", "date")] == "day"
    assert got[("partner_feed", "product_id")] == "sku"
    assert got[("partner_feed", "price")] == "unit_price"
    assert got[("partner_feed", "category")] == "product_category"
    assert len(got) == 20


def test_alias_rules():
    # Pass 1 takes an exact alias; pass 2 a substring, leftmost header first.
    headers = [" Date ", "Store ID", "SKU", "Units Sold", "Stock", "Unit Price",
               "Holiday/Promotion"]
    m = cleaning.resolve_columns(headers)
    assert m["date"] == " Date "
    assert m["store_id"] == "Store ID"
    assert m["product_id"] == "SKU"
    assert m["units_sold"] == "Units Sold"
    assert m["inventory_level"] == "Stock"
    assert m["price"] == "Unit Price"
    assert m["is_promo"] == "Holiday/Promotion"
    assert m["is_holiday"] == "Holiday/Promotion"
    assert m["category"] is None and m["region"] is None
    # 'day' is a substring of 'holiday' once no exact alias matches.
    assert cleaning.resolve_columns(["holiday", "store", "sku"])["date"] == "holiday"


def test_hand_worked_rows(spark):
    # Made-up raw rows with junk values, as a landing file might hold them.
    raw = spark.createDataFrame(
        [("2022-01-01", "S1", "P1", "3.9", "10", "2.5", "1"),
         ("2022-01-02", "S1", "P1", "abc", "", "x", None),
         ("bad", "S1", "P1", "12", "5", "1.0", "0"),
         ("2023-02-30", "S1", "P1", "-4.5", "1,204", "$9.99", "TRUE"),
         ("2022/03/04", "S1", "P1", " 7 ", "NaN", "12,50", "yes")],
        "` Date ` string, `Store ID` string, SKU string, `Units Sold` string, Stock string, "
        "`Unit Price` string, `Holiday/Promotion` string")
    rows = cleaning.clean_feed(raw).collect()
    assert [str(r.date) for r in rows] == ["2022-01-01", "2022-01-02", "None", "None",
                                           "2022-03-04"]
    assert [r.units_sold for r in rows] == [3, 0, 12, -4, 7]
    assert [r.inventory_level for r in rows] == [10, 0, 5, 0, 0]
    assert [r.price for r in rows] == [2.5, 0.0, 1.0, 0.0, 0.0]
    assert [r.is_promo for r in rows] == [1, 0, 0, 1, 0]
    assert [r.is_holiday for r in rows] == [1, 0, 0, 1, 0]
    assert [r.revenue for r in rows] == [7.5, 0.0, 12.0, -0.0, 0.0]
    assert [r.stockout_flag for r in rows] == [False, False, True, False, True]
    assert {r.category for r in rows} == {"UNKNOWN"} and {r.region for r in rows} == {"UNKNOWN"}


def test_missing_required_role_fails(spark):
    raw = spark.createDataFrame([("1", "2")], "store string, sku string")
    with pytest.raises(ValueError):
        cleaning.clean_feed(raw)


def test_raw_csv_scan_then_clean(spark, tmp_path):
    from shelfwise.sources.sinks import read_csv_raw
    # A made-up landing file with the legacy headers and junk values.
    path = tmp_path / "raw.csv"
    path.write_text(" Date ,Store ID,SKU,Units Sold,Stock,Unit Price,Holiday/Promotion\n"
                    "2022-01-01,S1,P1,3.9,10,2.5,1\n"
                    "2022-01-02,S1,P1,abc,,x,\n"
                    "bad,S1,P1,12,5,1.0,0\n")
    raw = read_csv_raw(spark, str(path))
    assert all(t == "string" for _, t in raw.dtypes)
    rows = cleaning.clean_feed(raw).collect()
    assert [str(r.date) for r in rows] == ["2022-01-01", "2022-01-02", "None"]
    assert [(r.units_sold, r.inventory_level, r.price) for r in rows] == [
        (3, 10, 2.5), (0, 0, 0.0), (12, 5, 1.0)]
    assert [(r.is_promo, r.is_holiday) for r in rows] == [(1, 1), (0, 0), (0, 0)]
    assert [r.revenue for r in rows] == [7.5, 0.0, 12.0]
    assert [r.stockout_flag for r in rows] == [False, False, True]


def test_absent_columns_take_defaults(spark):
    # Made-up rows of a feed that has only the three required columns.
    raw = spark.createDataFrame([("2022-01-01", "S1", "P1")], "day string, store string, sku string")
    row = cleaning.clean_feed(raw).collect()[0]
    assert (row.units_sold, row.inventory_level, row.is_promo, row.is_holiday) == (0, 0, 0, 0)
    assert row.price is None and row.revenue is None
    assert (row.category, row.region) == ("UNKNOWN", "UNKNOWN")
    assert row.stockout_flag is False


def test_typed_csv_round_trip(spark, tmp_path):
    import datetime

    from shelfwise.schemas import PANEL_SCHEMA
    from shelfwise.sources.sinks import read_csv_typed, write_csv_folder
    # Made-up rows with nulls, a trailing space and a quoted comma.
    rows = [(None, "S1 ", "P1", "Toys, Games", None, 3, None, 2.5, 1, 0, "Rain "),
            (datetime.date(2022, 1, 2), "S1", "P1", "Toys", "West", None, 4,
             None, None, 1, None)]
    df = spark.createDataFrame(rows, PANEL_SCHEMA)
    write_csv_folder(df, str(tmp_path / "out"))
    back = read_csv_typed(spark, str(tmp_path / "out"), PANEL_SCHEMA)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
