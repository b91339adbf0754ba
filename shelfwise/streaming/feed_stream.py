"""Streaming ingestion of the landing feed, each file applied exactly once.

A streaming query reads the landing folder, a bounded number of files per
micro-batch, and applies the steps that its job needs:

- ``sum_daily_sales`` and ``count_regions`` add what the batch changes in the
  totals per date and per region, late rows and restatements included;
- ``raise_alerts`` records rows that sold more than the opening stock;
- ``keep_current`` adds the rows to the current-rows table and sets rows
  without a readable date aside.

Every table takes a micro-batch once, by its id, so a batch that is replayed
after a stop finishes what was left open and repeats nothing.  The totals come
before the current rows, which they compare with.  No watermark drops late rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.ingest import (ALERT_COLUMNS, FeedTables, dated_rows, replaced_rows,
                                        undated_rows)
from shelfwise.schemas import FEED_SCHEMA

Step = Callable[[DataFrame, FeedTables, int], None]


def feed_source(spark: SparkSession, folder: str, pattern: str = "*.parquet",
                files_per_batch: int = 1000) -> DataFrame:
    """The landing folder as a stream of raw rows with a declared schema."""
    return (spark.readStream.schema(FEED_SCHEMA)
            .option("pathGlobFilter", pattern)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(folder))


def sum_daily_sales(batch: DataFrame, out: FeedTables, batch_id: int) -> None:
    """Add the batch's changes to the totals per date and emit the new totals of those dates."""
    spark, name = batch.sparkSession, str(batch_id)
    if not out.daily_sales.holds(spark, name):
        changes = replaced_rows(dated_rows(batch), out.latest)
        out.daily_sales.add(changes.select(
            "date", (F.col("sign") * F.col("units_sold")).alias("units_sold")), name)
    if not out.daily_sales_updates.holds(spark, name):
        dates = dated_rows(batch).select("date").distinct()
        out.daily_sales_updates.add(daily_totals(spark, out).join(dates, "date", "left_semi").withColumn(
            "batch_id", F.lit(batch_id).cast("long")), name)


def count_regions(batch: DataFrame, out: FeedTables, batch_id: int) -> None:
    """Add the batch's changes to the rows and stockouts of each region."""
    if not out.regions.holds(batch.sparkSession, str(batch_id)):
        changes = replaced_rows(dated_rows(batch), out.latest).where(F.col("region").isNotNull())
        out.regions.add(changes.select(
            "region", F.col("sign").cast("long").alias("rows"),
            (F.col("sign") * F.col("stockout_flag").cast("long")).alias("stockouts")), str(batch_id))


def raise_alerts(batch: DataFrame, out: FeedTables, batch_id: int) -> None:
    """Record every row that sold more than its opening stock."""
    out.alerts.add(dated_rows(batch).where("stockout_flag").select(*ALERT_COLUMNS), str(batch_id))


def keep_current(batch: DataFrame, out: FeedTables, batch_id: int) -> None:
    """Add the batch to the current-rows table; rows without a readable date go to the quarantine."""
    out.latest.add(dated_rows(batch), str(batch_id))
    out.quarantine.add(undated_rows(batch), str(batch_id))


#: All steps, in the order in which a batch has to take them.
STEPS: tuple[Step, ...] = (sum_daily_sales, count_regions, raise_alerts, keep_current)


def process_batch(batch: DataFrame, out: FeedTables, batch_id: int = 0,
                  steps: Sequence[Step] = STEPS) -> None:
    """Apply ``steps`` to one micro-batch of raw feed rows."""
    batch = batch.persist()
    try:
        for step in steps:
            step(batch, out, batch_id)
    finally:
        batch.unpersist()


def run_feed_stream(spark: SparkSession, folder: str, out: FeedTables, checkpoint: str,
                    pattern: str = "*.parquet", files_per_batch: int = 1000,
                    steps: Sequence[Step] = STEPS) -> None:
    """Process every file available now, then stop; a later call resumes from
    the checkpoint and only reads files it has not committed."""
    query = (feed_source(spark, folder, pattern, files_per_batch).writeStream
             .foreachBatch(lambda df, batch_id: process_batch(df, out, batch_id, steps))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def daily_totals(spark: SparkSession, out: FeedTables) -> DataFrame:
    """Units sold per date over the current version of every key."""
    return out.daily_sales.read(spark)


def daily_sales_updates(spark: SparkSession, out: FeedTables) -> DataFrame:
    """The totals each micro-batch emitted for the dates it holds."""
    return out.daily_sales_updates.read(spark)


def stockout_alerts(spark: SparkSession, out: FeedTables) -> DataFrame:
    """Every distinct stockout alert raised so far."""
    return out.alerts.read(spark)


def region_stockout_rate(spark: SparkSession, out: FeedTables) -> DataFrame:
    """Rows and stockout rate per region over the current version of every key."""
    return out.regions.read(spark).where("rows > 0").select(
        "region", "rows", (F.col("stockouts") / F.col("rows")).alias("stockout_rate"))
