"""Tables kept as a base and the changes since, for storage without a MERGE command.

Every batch writes one new folder of changes, whatever part of the table it
touches.  Readers put the newest base and the later changes together by the
table's own rule.  Once the changes outweigh half the base, a new base takes
them in, so over time each row is rewritten a few times at most and a small
batch stays cheap.

No file is ever replaced.  A folder counts once its write has ended, so a write
cut short leaves the table as it was, and readers under way keep their files.
A batch that comes again is known by its name and changes nothing.  One writer
at a time may add to a table.  Folders numbered up to the newest base are no
longer read by new readers; the storage's own rules may expire them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

#: Changes are taken into a new base from this many batches on.
LEAST_CHANGES = 8


@dataclass(frozen=True)
class ChangeTable:
    """The table at ``path``.

    ``settle`` turns rows of several batches into the table's rows, for example
    by keeping the latest version of a key.  Applied to settled rows and further
    changes it must give what it gives for all changes at once.  Without it the
    table is the rows of all batches.  A base is partitioned by ``partition``.
    """

    path: str
    schema: StructType
    settle: Callable[[DataFrame], DataFrame] | None = None
    partition: str | None = None

    def _folders(self, spark: SparkSession, kind: str) -> list[tuple[int, str, str, bool]]:
        """Number, batch name and path of every folder, and whether its write has ended."""
        Path = spark._jvm.org.apache.hadoop.fs.Path
        root = Path(f"{self.path}/{kind}")
        files = root.getFileSystem(spark._jsc.hadoopConfiguration())
        found = [f.getPath() for f in files.listStatus(root)] if files.exists(root) else []
        named = [(p, *p.getName().partition("-")[::2]) for p in found]
        return sorted((int(number), name, p.toString(), bool(files.exists(Path(p, "_SUCCESS"))))
                      for p, number, name in named)

    def _sources(self, spark: SparkSession) -> tuple[str | None, list[str]]:
        """The newest complete base and the complete changes since."""
        bases = [(n, path) for n, _, path, done in self._folders(spark, "base") if done]
        merged, base = bases[-1] if bases else (-1, None)
        return base, [path for n, _, path, done in self._folders(spark, "changes") if done and n > merged]

    def holds(self, spark: SparkSession, batch: str) -> bool:
        """Whether the batch of this name has been added."""
        return any(done and name == batch for _, name, _, done in self._folders(spark, "changes"))

    def add(self, rows: DataFrame, batch: str) -> None:
        """Add a batch's rows under its name, unless a batch of that name is there."""
        spark = rows.sparkSession
        if self.holds(spark, batch):
            return
        settled = self.settle(rows) if self.settle else rows
        number = max((n for n, *_ in self._folders(spark, "changes")), default=-1) + 1
        settled.select(*self.schema.fieldNames()).write.parquet(
            f"{self.path}/changes/{number:012d}-{batch}")
        base, changes = self._sources(spark)
        if len(changes) >= LEAST_CHANGES and 2 * self._bytes(spark, changes) > self._bytes(
                spark, [base] if base else []):
            self.compact(spark)

    def read(self, spark: SparkSession, where: Column | None = None) -> DataFrame:
        """The table's rows.  ``where`` may only use columns that ``settle`` leaves as they are."""
        base, changes = self._sources(spark)
        parts = [spark.read.schema(self.schema).parquet(p) for p in ([base] if base else [])]
        parts += [spark.read.schema(self.schema).parquet(*changes)] if changes else []
        parts = [(p if where is None else p.where(where)).select(*self.schema.fieldNames()) for p in parts]
        if not parts:
            return spark.createDataFrame([], self.schema)
        alone = len(changes) + bool(base) == 1  # every folder is settled in itself
        rows = reduce(DataFrame.unionByName, parts)
        return rows if alone or not self.settle else self.settle(rows).select(*self.schema.fieldNames())

    def compact(self, spark: SparkSession) -> None:
        """Write a new base from all that is there."""
        last = max((n for n, _, _, done in self._folders(spark, "changes") if done), default=None)
        if last is None:
            return
        tried = sum(n == last for n, *_ in self._folders(spark, "base"))
        rows = self.read(spark)
        # rebalancing packs small partitions and splits large ones into files of a good size
        writer = (rows.hint("rebalance", self.partition).write.partitionBy(self.partition)
                  if self.partition else rows.write)
        writer.parquet(f"{self.path}/base/{last:012d}-{tried}")

    def _bytes(self, spark: SparkSession, paths: list[str]) -> int:
        Path = spark._jvm.org.apache.hadoop.fs.Path
        return sum(Path(p).getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(Path(p))
                   .getLength() for p in paths)
