"""One clean daily table from feeds that overlap and write their keys differently."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.parsing import DATE_LAYOUTS, DATE_LAYOUTS_DAY_FIRST
from shelfwise.operators.cleaning import clean_feed, latest_versions
from shelfwise.operators.ingest import FEED_META, KEYS
from shelfwise.operators.reports import LOWER, UPPER, plain_label
from shelfwise.schemas import CLEAN_COLUMNS

#: What decides between rows of one key, most important first; the greatest wins.
PREFERENCE = ("own", "loaded_at", "source_file", "units_sold", "inventory_level", "category",
              "region", "price", "is_promo", "is_holiday")


def plain_id(c: str) -> Column:
    """An id without surrounding spaces, its letters a to z in upper case."""
    return F.translate(F.trim(c), LOWER, UPPER)


def labelled_rows(raw: DataFrame, name: str, own: bool) -> DataFrame:
    """Clean rows of one feed under plain ids and labels, each with its raw fields as JSON.

    ``own`` marks the chain's feed, which knows when each file was loaded.
    Other feeds may also write the day of a date first.
    """
    fields = F.to_json(F.struct(*[F.col(f"`{c}`") for c in raw.columns]), {"ignoreNullFields": "false"})
    clean = clean_feed(raw.withColumn("_raw", fields), keep=(*(FEED_META if own else ()), "_raw"),
                       layouts=DATE_LAYOUTS if own else DATE_LAYOUTS_DAY_FIRST)
    if not own:
        clean = clean.withColumns({"source_file": F.lit(None).cast("string"),
                                   "loaded_at": F.lit(None).cast("timestamp")})
    return clean.withColumns({
        "store_id": plain_id("store_id"), "product_id": plain_id("product_id"),
        "category": plain_label("category"), "region": plain_label("region"),
        "source_table": F.lit(name), "own": F.lit(own)})


def has_key() -> Column:
    """Whether a row has a date, a store and a product."""
    return F.col("date").isNotNull() & F.coalesce(
        (F.col("store_id") != "") & (F.col("product_id") != ""), F.lit(False))


def unified_rows(rows: DataFrame) -> DataFrame:
    """One row per date, store and product of ``labelled_rows``: the chain's latest, else a partner's.

    Copies combine before the shuffle, so a key sent thousands of times costs
    one row per task.
    """
    keyed = rows.where(has_key()).drop("_raw")
    return latest_versions(keyed, KEYS, PREFERENCE).select(*CLEAN_COLUMNS, "source_table")


def rows_without_key(rows: DataFrame) -> DataFrame:
    """The raw fields of rows that lack a date, store or product, repeats included."""
    return rows.where(~has_key()).select("source_table", F.col("_raw").alias("raw_row"))
