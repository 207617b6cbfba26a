"""Streaming readers over the stored export tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens.sources.schemas import SCHEMAS
from basketlens.sources.tables import table_path


STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
DISK_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
CHANGELOG = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
_UNSET = "<unset>"


def use_disk_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB on executor disk, unless the session chose a store.

    State that grows with the stream (such as the digests of every row seen,
    for de-duplication) then stays off the JVM heap, and each micro-batch
    checkpoints only its changes.  A restarted query keeps the store recorded
    in its checkpoint.
    """
    if spark.conf.get(STATE_PROVIDER, _UNSET) == _UNSET:
        spark.conf.set(STATE_PROVIDER, DISK_STATE)
        if spark.conf.get(CHANGELOG, _UNSET) == _UNSET:
            spark.conf.set(CHANGELOG, "true")


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stream_table(spark: SparkSession, source: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` below ``source`` as a stream of its files, in file order.

    A table stored as one file is addressed through a one-file glob, since the
    file source watches folders.
    """
    path = table_path(source, name)
    if not _is_dir(spark, path):
        path = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
