"""Streaming ingestion: final tables, and resuming from the checkpoint."""

import pytest

from shelfwise.operators.ingest import (DAILY_SCHEMA, FeedTables, added_up, current_rows,
                                        undated_rows)
from shelfwise.plans import stream_jobs as jobs
from shelfwise.plans import stream_sql as sql
from shelfwise.sources import tables
from shelfwise.sources.change_table import ChangeTable
from shelfwise.streaming import feed_stream as fs
from tests.oracle import assert_same_rows, check_against_sql, duck_connection

CASES = ["stream_ingest_feed", "stream_daily_sales", "stream_stockout_alerts",
         "stream_region_stockout_rate"]


@pytest.mark.parametrize("name", CASES)
def test_matches_sql(spark, folder, name):
    query = getattr(sql, name.upper() + "_SQL")
    check_against_sql(getattr(jobs, name)(spark, folder), query, folder)


def _landing_files(spark, source: str, target, parts: int):
    """Split the feed into load-ordered files, as daily landing files arrive."""
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    feed = tables.read_table(spark, source, "inventory_feed")
    # A small test table: ordering it in one partition is fine here.
    ranked = feed.withColumn("_part", F.ntile(parts).over(
        Window.orderBy("loaded_at", "source_file")))
    paths = []
    for i in range(1, parts + 1):
        path = target / f"part_{i:02d}"
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(str(path))
        paths.append(path)
    return paths


def test_resumes_without_loss_or_double_counting(spark, sf_small, tmp_path):
    parts = _landing_files(spark, sf_small, tmp_path / "staged", 6)
    landing = tmp_path / "landing"
    landing.mkdir()
    out = FeedTables(str(tmp_path / "state"))
    checkpoint = str(tmp_path / "state" / "_checkpoint")
    # Files arrive in three rounds; each run stops after what is there.
    for round_parts in (parts[:2], parts[2:5], parts[5:]):
        for p in round_parts:
            for f in p.glob("*.parquet"):
                (landing / f"{p.name}_{f.name}").write_bytes(f.read_bytes())
        fs.run_feed_stream(spark, str(landing), out, checkpoint, files_per_batch=1)
    # A run with nothing new changes nothing.
    fs.run_feed_stream(spark, str(landing), out, checkpoint, files_per_batch=1)
    con = duck_connection(sf_small)
    assert_same_rows(current_rows(spark, out).toPandas(),
                     con.execute(sql.STREAM_INGEST_FEED_SQL).df())
    assert_same_rows(fs.daily_totals(spark, out).toPandas(),
                     con.execute(sql.STREAM_DAILY_SALES_SQL).df())
    assert_same_rows(fs.stockout_alerts(spark, out).toPandas(),
                     con.execute(sql.STREAM_STOCKOUT_ALERTS_SQL).df())
    assert_same_rows(fs.region_stockout_rate(spark, out).toPandas(),
                     con.execute(sql.STREAM_REGION_STOCKOUT_RATE_SQL).df())
    updates = fs.daily_sales_updates(spark, out).toPandas()
    assert updates["batch_id"].nunique() == 6
    final = fs.daily_totals(spark, out).toPandas().set_index("date")["units_sold"]
    last = updates.sort_values("batch_id").groupby("date").tail(1).set_index("date")
    assert (last["units_sold"] == final.loc[last.index]).all()


def test_replayed_batch_changes_nothing(spark, sf_small, tmp_path):
    raw = tables.inventory_feed_text(spark, sf_small)
    out = FeedTables(str(tmp_path / "state"))
    fs.process_batch(raw, out)
    first = current_rows(spark, out).toPandas()
    alerts = fs.stockout_alerts(spark, out).count()
    fs.process_batch(raw, out)
    assert_same_rows(current_rows(spark, out).toPandas(), first)
    assert fs.stockout_alerts(spark, out).count() == alerts


def test_batch_cut_short_is_finished_without_repeats(spark, sf_small, tmp_path):
    raw = tables.inventory_feed_text(spark, sf_small)
    whole, cut = FeedTables(str(tmp_path / "whole")), FeedTables(str(tmp_path / "cut"))
    first, second = raw.where("loaded_at < '2023-01-01'"), raw.where("loaded_at >= '2023-01-01'")
    for batch_id, batch in enumerate((first, second)):
        fs.process_batch(batch, whole, batch_id)
        # the first try ends within a write, after some of the steps
        fs.process_batch(batch, cut, batch_id, fs.STEPS[:1 + batch_id])
        (tmp_path / "cut" / "latest" / "changes" / f"{2 * batch_id:012d}-{batch_id}" / "_temporary").mkdir(
            parents=True)
        fs.process_batch(batch, cut, batch_id)
    for read in (current_rows, fs.daily_totals, fs.stockout_alerts, fs.region_stockout_rate,
                 lambda s, out: out.quarantine.read(s)):
        assert_same_rows(read(spark, cut).toPandas(), read(spark, whole).toPandas())
    bad = whole.quarantine.read(spark)
    assert bad.count() == undated_rows(raw).count() > 0


def test_new_base_changes_no_rows_and_no_files(spark, tmp_path):
    table = ChangeTable(str(tmp_path / "t"), DAILY_SCHEMA, added_up("date"))
    day = spark.sql("select date'2023-01-01' as date, 1L as units_sold")
    assert table.read(spark).count() == 0
    files = set()
    for i in range(20):
        table.add(day, f"b{i}")
        table.add(day, f"b{i}")  # comes again
        assert files <= set((tmp_path / "t").rglob("*.parquet"))
        files = set((tmp_path / "t").rglob("*.parquet"))
        assert [r["units_sold"] for r in table.read(spark).collect()] == [i + 1]
    assert 1 <= len(list((tmp_path / "t" / "base").iterdir())) <= 3
