"""Reading the text tables: nulls and clashing columns made plain."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.session import checkpoint_dir
from shelfwise.sources.tables import read_table


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table: ``doc_id, text, lang, source, n_chars``."""
    return read_table(spark, data_dir, "documents")


def texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` alone, a null text as the empty one."""
    return docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as a new table in the shared checkpoint folder and read back.

    This cuts the lineage as a checkpoint does.  The files' sizes also let
    Spark choose joins, and read a small table in few tasks.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` stored with a unique ``row_key``, which tells rows without an id and copies apart."""
    return stored(docs.withColumn("row_key", F.monotonically_increasing_id()))
