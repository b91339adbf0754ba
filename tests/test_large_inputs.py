"""Inputs that once stopped a whole run or left it without rows."""

import datetime as dt

import pandas as pd
from shelfwise.plans import cleaning_jobs, stream_jobs
from shelfwise.sources.tables import read_table


def test_a_feed_of_part_files_is_streamed(spark, sf_small, tmp_path):
    feed = read_table(spark, sf_small, "inventory_feed")
    feed.repartition(3).write.parquet(str(tmp_path / "inventory_feed.parquet"))
    streamed = stream_jobs.stream_ingest_feed(spark, str(tmp_path))
    assert streamed.count() == cleaning_jobs.ingest_feed_latest(spark, str(tmp_path)).count() > 0
