"""Whole-table ordered scans without a single-partition window.

A window with no ``partitionBy`` pulls every row into one task.  These
helpers instead range-partition the rows by the full sort order (Spark
samples the key distribution, so partitions come out balanced even when
one date or store is hot), number rows inside each partition, and carry
per-partition summaries forward on a table with one row per partition.
That table's size is the partition count, a bound fixed by the job, so it
is safe to broadcast back.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.session import checkpoint_dir

#: monotonically_increasing_id keeps the record number in its low 33 bits.
_RECORD_BITS = (1 << 33) - 1

#: Target rows per range partition of a whole-table ordered scan.
ROWS_PER_PARTITION = 1_000_000


def scan_partitions(df: DataFrame, partitions: int | None = None) -> int:
    """Range partitions for an ordered scan of ``df``: enough for about
    ``ROWS_PER_PARTITION`` rows each, and at least the session's shuffle
    partitions.  The row count of a plain table scan comes from file footers.
    """
    if partitions:
        return int(partitions)
    floor = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(floor, -(-df.count() // ROWS_PER_PARTITION))


def range_sorted(df: DataFrame, order: Sequence[Column], partitions: int | None = None,
                 split_copies: bool = True) -> DataFrame:
    """Range-partition ``df`` by ``order`` and sort each partition.

    Adds ``_part`` (the partition, in global order) and ``_pos`` (the row's
    position inside its partition).  With ``split_copies`` a per-row tie
    column ends the order, so a large group of identical rows still spreads
    over several partitions.

    The result is checkpointed (reliably, in ``spark.checkpoint.dir``): the
    per-partition summary and the rows are then read from one materialised
    sort, so partition numbers and positions agree between the two and the
    shuffle runs once.  The checkpoint keeps the partitioning and order.
    """
    n = scan_partitions(df, partitions)
    order = list(order)
    if split_copies:
        df = df.withColumn("_tie", F.monotonically_increasing_id())
        order = order + [F.col("_tie")]
    s = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    s = s.withColumns({"_part": F.spark_partition_id(),
                       "_pos": F.monotonically_increasing_id().bitwiseAND(F.lit(_RECORD_BITS))})
    s = s.drop("_tie") if split_copies else s
    checkpoint_dir(df.sparkSession)
    return s.checkpoint(eager=True)


def partition_offsets(sorted_df: DataFrame) -> DataFrame:
    """Rows before each partition: ``_part``, ``_offset`` (one row per partition)."""
    counts = sorted_df.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    return counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0))
                         .alias("_offset"))


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "row_number",
                      partitions: int | None = None) -> DataFrame:
    """Add a 1-based row number in ``order`` across the whole table."""
    s = range_sorted(df, order, partitions)
    offsets = F.broadcast(partition_offsets(s))
    out = s.join(offsets, "_part").withColumn(name, F.col("_offset") + F.col("_pos") + 1)
    return out.drop("_part", "_pos", "_offset")


def forward_fill_table(df: DataFrame, column: str, order: Sequence[Column],
                       partitions: int | None = None) -> DataFrame:
    """Fill nulls of ``column`` with the nearest earlier non-null value in ``order``,
    across the whole table.  Leading nulls stay null.

    Each range partition is filled locally, batch by batch in Arrow, which leaves
    all other columns as they are; the last value of every earlier partition is
    carried in from the small per-partition summary.
    """
    n = scan_partitions(df, partitions)
    s = range_sorted(df, order, n)
    local_name = "_local_fill"

    def fill_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carry = None
        for batch in batches:
            filled = pc.fill_null_forward(batch.column(column))
            if carry is not None:
                filled = pc.fill_null(filled, carry)
            if len(filled) and filled[-1].is_valid:
                carry = filled[-1]
            yield pa.RecordBatch.from_arrays([*batch.columns, filled],
                                             names=[*batch.schema.names, local_name])

    out_schema = T.StructType(list(s.schema.fields)
                              + [T.StructField(local_name, s.schema[column].dataType)])
    local = s.mapInArrow(fill_partition, out_schema)
    last_in_part = (s.where(F.col(column).isNotNull()).groupBy("_part")
                    .agg(F.max_by(column, "_pos").alias("_last")))
    # Every partition needs a carry, also those without a value of their own.
    parts = df.sparkSession.range(n).select(F.col("id").cast("int").alias("_part"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carry = (parts.join(last_in_part, "_part", "left")
             .select("_part", F.last("_last", ignorenulls=True).over(before).alias("_carry")))
    out = local.join(F.broadcast(carry), "_part", "left")
    filled = F.coalesce(F.col(local_name), F.col("_carry"))
    return out.withColumn(column, filled).drop(local_name, "_carry", "_part", "_pos")
