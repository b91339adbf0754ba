"""Writers: named tables that replace earlier output, headed CSV folders, JDBC."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from shelfwise.session import output_root


def run_token() -> str:
    """A fresh, sortable name for the output of one write."""
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:8]


def replace_table(df: DataFrame, name: str, output_dir: str | None = None) -> DataFrame:
    """Publish ``df`` as catalog table ``name``, replacing what it showed before.

    Each write goes to a new folder ``output_dir/name/<token>`` (the
    session's warehouse folder by default); the external table ``name`` is
    then repointed to it.  A half-written table is never visible, and no
    earlier files are deleted.  Returns the
    written table, read back, so later steps start from stored data instead
    of re-running the lineage.
    """
    spark = df.sparkSession
    root = (output_dir or output_root(spark)).rstrip("/")
    path = f"{root}/{name}/{run_token()}"
    df.write.mode("errorifexists").parquet(path)
    if spark.catalog.tableExists(name):
        kind = spark.catalog.getTable(name).tableType
        if kind != "EXTERNAL":
            raise ValueError(f"table {name} is {kind}; only external tables are replaced")
        spark.sql(f"DROP TABLE `{name}`")
    spark.catalog.createTable(name, path=path, source="parquet", schema=df.schema)
    return spark.table(name)


#: CSV settings shared by the writer and the reader.  A null is an empty field
#: and empty text a quoted one; a quote inside text is doubled; spaces,
#: backslashes and line breaks stay as they are; dates are ISO days.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


#: Rows of a CSV file at most; a larger export has more files.
ROWS_PER_FILE = 500_000


def write_csv_folder(df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write a new folder ``path`` of headed CSV text: one header line per file, no index.

    Reading it back with the table's schema yields the same rows.  One task
    reads a whole file, so no file holds more than ``rows_per_file`` rows.
    """
    (df.write.mode("errorifexists").options(**CSV_OPTIONS).option("maxRecordsPerFile", rows_per_file)
     .option("nullValue", "").option("emptyValue", '""').option("quoteAll", "false").csv(path))


def _csv_reader(spark: SparkSession) -> DataFrameReader:
    """A reader that tells an empty field from a quoted one.

    The reader marks empty fields with its null text and then compares every
    field with it, so that text must occur in no file: it is drawn anew.
    ``multiLine`` keeps quoted line breaks; a file is then read by one task.
    """
    return (spark.read.options(**CSV_OPTIONS).option("multiLine", "true").option("mode", "FAILFAST")
            .option("nullValue", uuid.uuid4().hex).option("emptyValue", ""))


def read_csv_folder(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a headed CSV folder with a declared schema (no inference).

    Malformed rows fail the read instead of being dropped.
    """
    return _csv_reader(spark).schema(schema).csv(path)


def read_csv_raw(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed CSV of unknown layout with every column as text.

    The names come from the first file; a file of the folder with another
    header fails the read, so its columns can't be taken for others.
    """
    names = _csv_reader(spark).option("inferSchema", "false").csv(path).schema
    return _csv_reader(spark).schema(names).option("enforceSchema", "false").csv(path)


def read_csv_typed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a headed CSV of known layout with a declared schema."""
    return read_csv_folder(spark, path, schema)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Replace the rows of a table of an external SQL database over JDBC.

    The table is emptied and refilled (``truncate``), keeping its definition,
    indexes and grants.
    """
    (df.write.mode("overwrite").option("truncate", "true")
     .jdbc(url, table, properties=properties or {}))
