"""Every version of the daily figures that a feed has delivered, with the time it was current."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.cleaning import latest_versions
from shelfwise.schemas import CLEAN_COLUMNS

KEYS = ("date", "store_id", "product_id")


def version_history(clean: DataFrame) -> DataFrame:
    """One row per version of each (date, store, product), numbered from 1.

    ``clean`` holds cleaned feed rows with ``source_file`` and ``loaded_at``;
    rows without a date are left out and null keys are equal.  Of a key's rows
    loaded at the same time one counts, the one that the current table would
    keep.  A row starts a version when any value differs from the counted row
    before it, so values that return start another one and a resend starts
    none.  ``valid_to`` is null for the current version.

    Copies and ties collapse map-side; the windows see one row per key and load.
    """
    loads = latest_versions(clean.where(F.col("date").isNotNull()), keys=(*KEYS, "loaded_at"),
                            order=("source_file", "units_sold", "inventory_level"))
    key = Window.partitionBy(*KEYS).orderBy("loaded_at")
    values = F.struct(*[c for c in CLEAN_COLUMNS if c not in KEYS])
    before = F.lag(values).over(key)
    started = loads.withColumn("_new", before.isNull() | ~before.eqNullSafe(values)).where("_new")
    return started.select(
        *CLEAN_COLUMNS, F.row_number().over(key).alias("version"), F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(key).alias("valid_to"))
