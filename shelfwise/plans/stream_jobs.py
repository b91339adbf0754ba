"""Streaming jobs over the landing feed.

Each job keeps a checkpoint and the tables it needs, so all of them can run at
once: it processes the files it has not committed yet and reads its table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators.ingest import FeedTables, current_rows
from shelfwise.plans.cleaning_jobs import feed_state_root
from shelfwise.sources.tables import table_path
from shelfwise.streaming import feed_stream as fs

FEED_PATTERN = "inventory_feed*.parquet"


def feed_location(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """The folder to stream and the names of its files.

    A feed stored as a folder of part files is streamed itself; otherwise the
    feed's files lie beside other tables and are told by their name.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, "inventory_feed"))
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(path) and files.getFileStatus(path).isDirectory():
        return path.toString(), "*.parquet"
    return data_dir, FEED_PATTERN


def _run(spark: SparkSession, data_dir: str, job: str, *steps: fs.Step) -> FeedTables:
    tables = FeedTables(f"{feed_state_root(spark, data_dir)}/stream-{job}")
    # The stream's progress lives beside the tables it updates, so the two
    # always describe the same state.
    checkpoint = f"{tables.root}/_checkpoint"
    folder, pattern = feed_location(spark, data_dir)
    fs.run_feed_stream(spark, folder, tables, checkpoint, pattern=pattern, steps=steps)
    return tables


def stream_ingest_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landing feed into its clean table, latest version per key."""
    return current_rows(spark, _run(spark, data_dir, "ingest", fs.keep_current))


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain-wide units per date over the current version of every key."""
    return fs.daily_totals(spark, _run(spark, data_dir, "daily", fs.sum_daily_sales, fs.keep_current))


def stream_stockout_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct alert for a feed row selling more than its opening stock."""
    return fs.stockout_alerts(spark, _run(spark, data_dir, "alerts", fs.raise_alerts))


def stream_region_stockout_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and stockout rate per region over the current version of every key."""
    return fs.region_stockout_rate(spark, _run(spark, data_dir, "regions", fs.count_regions, fs.keep_current))
