"""Session helpers: building a local session and resolving the checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(app_name: str = "basketlens", cores: int = 8,
                  shuffle_partitions: int = 8) -> SparkSession:
    """A local session with adaptive execution on and the web UI off."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder that reliable checkpoints go to.

    The cluster names a shared folder in ``spark.checkpoint.dir``; that setting
    is read from the session and applied to the context.  Only a local-mode
    session, where every executor thread shares one file system, may fall back
    to a fresh temporary folder; on a cluster a missing setting is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="basketlens-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        f"{CHECKPOINT_CONF} is not set; name a folder shared by all executors"
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, used to size range partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the reliable checkpoint folder and return it from there.

    The input is persisted while the checkpoint is written, so it is computed
    once rather than twice; the returned frame no longer depends on the input's
    lineage and survives the loss of executors.
    """
    ensure_checkpoint_dir(df.sparkSession)
    held = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return held.checkpoint(eager=True)
    finally:
        held.unpersist()


def store(df: DataFrame, *partition_by: str) -> DataFrame:
    """``df`` written once to a new folder beside the session's checkpoints, and read from there.

    Like :func:`materialize`, but compressed columns take a fraction of the space,
    and rows may come back in another order.  ``partition_by`` writes one sub-folder
    for each value of those columns.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark)}/rows-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path, partitionBy=list(partition_by) or None)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
