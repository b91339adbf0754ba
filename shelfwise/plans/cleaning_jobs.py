"""Cleaning, feed-quality and publishing jobs over the raw landing feeds."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import cleaning
from shelfwise.operators.history import version_history
from shelfwise.operators.ingest import (FEED_META, FeedTables, current_rows, dated_rows,
                                        undated_rows)
from shelfwise.operators.reports import month_revisions, monthly_report
from shelfwise.operators.unified import labelled_rows, rows_without_key, unified_rows
from shelfwise.session import output_root
from shelfwise.sources import tables
from shelfwise.sources.sinks import read_csv_raw, replace_table

CLEAN_TABLE = "retail_clean"
PARTNER_CLEAN_TABLE = "partner_clean"
PARTNER_COLUMNS_TABLE = "partner_feed_columns"
FEED_LAYOUT = "layout-4"
QUARANTINE_TABLE = "feed_quarantine"
HISTORY_TABLE = "feed_versions"
REPORT_TABLE = "monthly_sales_report"
REVISIONS_TABLE = "monthly_report_revisions"
DROPS_TABLE = "csv_drops_clean"
UNIFIED_TABLE = "unified_daily_sales"
UNIFIED_QUARANTINE_TABLE = "unified_daily_sales_quarantine"


def feed_state_root(spark: SparkSession, data_dir: str, root: str | None = None) -> str:
    """Folder holding the upserted tables of one landing feed.

    Each feed (identified by its folder) gets its own clean table, quarantine
    and stream checkpoints, so feeds never merge into each other.  The
    layout version keeps tables of an older layout apart.
    """
    tag = sha256(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{(root or output_root(spark)).rstrip('/')}/feeds/{FEED_LAYOUT}/{tag}"


def resolve_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The header chosen for each canonical role, for both raw feeds."""
    headers = {
        "inventory_feed": tables.read_table(spark, data_dir, "inventory_feed").columns,
        "partner_feed": tables.read_table(spark, data_dir, "partner_feed").columns,
    }
    return cleaning.resolution_report(spark, headers)


def clean_retail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the landing feed into the canonical daily table and publish it.

    The clean table is written sorted by store, product and date (null dates
    last); the SQL table ``retail_cleaned`` is published from the written
    rows.
    """
    raw = tables.inventory_feed_text(spark, data_dir)
    clean = cleaning.clean_feed(raw)
    ordered = clean.orderBy(F.col("store_id").asc_nulls_first(),
                            F.col("product_id").asc_nulls_first(),
                            F.col("date").asc_nulls_last())
    written = replace_table(ordered, CLEAN_TABLE)
    replace_table(written, "retail_cleaned")
    return written


def clean_partner_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the legacy partner export through the alias rules.

    The chosen header per role is stored beside the clean rows.
    """
    raw = tables.partner_feed_text(spark, data_dir)
    mapping = cleaning.resolve_columns(raw.columns)
    report = cleaning.resolution_report(spark, {"partner_feed": raw.columns})
    replace_table(report.coalesce(1), PARTNER_COLUMNS_TABLE)
    return replace_table(cleaning.clean_feed(raw, mapping), PARTNER_CLEAN_TABLE)


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing file: rows whose fields fail to parse."""
    return cleaning.feed_quality(tables.inventory_feed_text(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load day: how late rows arrive after their business date."""
    return cleaning.late_arrivals(tables.inventory_feed_text(spark, data_dir))


def files_name(table: DataFrame) -> str:
    """A name for the files that ``table`` reads, by path, size and time of change."""
    files = table.select("_metadata.file_path", "_metadata.file_size",
                         "_metadata.file_modification_time").distinct()
    return str(files.agg(F.bit_xor(F.xxhash64("*"))).first()[0] or 0).replace("-", "n")


def ingest_feed_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the whole landing feed into its clean table; return the table.

    A feed whose files haven't changed since the last run adds nothing.  Rows
    without a readable date replace the quarantine table.
    """
    out = FeedTables(feed_state_root(spark, data_dir))
    raw = tables.inventory_feed_text(spark, data_dir)
    out.latest.add(dated_rows(raw), files_name(tables.read_table(spark, data_dir, "inventory_feed")))
    replace_table(undated_rows(raw), QUARANTINE_TABLE)
    return current_rows(spark, out)


def publish_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the reporting tables: the daily rows under two names and the forecasts."""
    daily = tables.store_daily(spark, data_dir)
    published = {
        "retail_cleaned": replace_table(daily, "retail_cleaned"),
        "inventory_clean": replace_table(daily, "inventory_clean"),
        "forecast": replace_table(tables.demand_forecast(spark, data_dir), "forecast"),
    }
    counts = [(name, df.count()) for name, df in published.items()]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def feed_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each daily figure with the time it was current; replaces its table."""
    clean = cleaning.clean_feed(tables.inventory_feed_text(spark, data_dir), keep=FEED_META)
    return replace_table(version_history(clean), HISTORY_TABLE)


def monthly_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales, revenue, stockouts and growth by region and category; replaces its table.

    Only the current version of each date, store and product counts.
    """
    clean = cleaning.clean_feed(tables.inventory_feed_text(spark, data_dir), keep=FEED_META)
    current = cleaning.latest_versions(clean.where(F.col("date").isNotNull()))
    return replace_table(monthly_report(current), REPORT_TABLE)


def monthly_report_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each month's sales moved after its books closed; replaces its table."""
    clean = cleaning.clean_feed(tables.inventory_feed_text(spark, data_dir), keep=FEED_META)
    return replace_table(month_revisions(version_history(clean)), REVISIONS_TABLE)


def unified_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chain's and the partner's feeds in one table that counts each sale once.

    Rows without a date, store or product go to a quarantine table as they
    were sent.  Both tables replace earlier output.
    """
    rows = labelled_rows(tables.inventory_feed_text(spark, data_dir), "inventory_feed", own=True).unionByName(
        labelled_rows(tables.partner_feed_text(spark, data_dir), "partner_feed", own=False))
    replace_table(rows_without_key(rows), UNIFIED_QUARANTINE_TABLE)
    return replace_table(unified_rows(rows), UNIFIED_TABLE)


def load_csv_drops(spark: SparkSession, drops: Mapping[str, str]) -> DataFrame:
    """Load CSV folders of unknown layouts into one clean daily table, replacing earlier output.

    ``drops`` maps each source's name to its folder.  Every field is read as
    text and headers are matched to roles by the alias rules; a folder without
    a date, store or product column fails the load.  Every row is kept and
    named by its source in ``source_table``.
    """
    cleaned = [cleaning.clean_feed(read_csv_raw(spark, path)).select(
        F.lit(name).alias("source_table"), "*") for name, path in drops.items()]
    return replace_table(reduce(DataFrame.unionByName, cleaned), DROPS_TABLE)
