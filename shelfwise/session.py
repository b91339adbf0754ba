"""Session helpers: building a session and locating shared folders."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(app_name: str = "shelfwise", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session with the settings the operators expect.

    AQE stays on so joins and aggregations re-plan on measured sizes and
    skewed shuffle partitions are split at run time.
    """
    builder = (SparkSession.builder.appName(app_name)
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "256m")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.sql.requireAllClusterKeysForCoPartition", "false")
               .config("spark.ui.enabled", "false"))
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Raises when none is configured: lineage must be cut on shared storage,
    never on a machine-local folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current
        raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(configured)
    return configured


def output_root(spark: SparkSession) -> str:
    """Folder under which named output tables are written: the warehouse."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
