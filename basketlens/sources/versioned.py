"""Versioned tables with a commit log: the storage behind upserts and streams.

Each commit writes a complete new version folder and then a small JSON marker
naming the batch that produced it.  Readers see the last committed version
only, so a crash mid-write leaves nothing visible; a batch whose marker exists
is never applied again, which makes replays after a restart no-ops.  Several
batches may share a version, which then counts as each of them.  Version
folders carry a fresh suffix per attempt and are never overwritten or
removed, so nothing written earlier is deleted.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class VersionedTable:
    """A table below ``target`` with versions in ``versions/`` and markers in ``_progress/``."""

    def __init__(self, spark: SparkSession, target: str, schema: StructType):
        self.spark = spark
        self.target = target.rstrip("/")
        self.schema = schema
        self._progress = f"{self.target}/_progress"

    def _hadoop(self):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        root = jvm.org.apache.hadoop.fs.Path(self._progress)
        return root.getFileSystem(conf), jvm

    def committed(self) -> list[dict]:
        """Commit markers in version order."""
        fs, jvm = self._hadoop()
        root = jvm.org.apache.hadoop.fs.Path(self._progress)
        if not fs.exists(root):
            return []
        markers = []
        for status in fs.listStatus(root):
            if re.fullmatch(r"v\d{8}\.json", status.getPath().getName()):
                stream = fs.open(status.getPath())
                try:
                    raw = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
                finally:
                    stream.close()
                markers.append(json.loads(raw))
        return sorted(markers, key=lambda m: m["version"])

    def batches(self) -> set[str]:
        """Every batch that is part of a committed version."""
        return {batch for m in self.committed() for batch in (m["batch"], *m.get("with", ()))}

    def applied(self, batch_id: str) -> bool:
        return batch_id in self.batches()

    def version_of(self, batch_id: str) -> DataFrame:
        """The version that a committed batch wrote."""
        path = next(m["path"] for m in self.committed() if m["batch"] == batch_id)
        return self.spark.read.schema(self.schema).parquet(path)

    def current(self) -> DataFrame | None:
        """The last committed version, or None before the first commit."""
        markers = self.committed()
        if not markers:
            return None
        return self.spark.read.schema(self.schema).parquet(markers[-1]["path"])

    def current_path(self) -> str | None:
        """Folder of the last committed version."""
        markers = self.committed()
        return markers[-1]["path"] if markers else None

    def current_or_empty(self) -> DataFrame:
        current = self.current()
        return current if current is not None else self.spark.createDataFrame([], self.schema)

    def commit(self, batch_id: str, df: DataFrame, partition_by: tuple[str, ...] = (),
               others: Sequence[str] = ()) -> bool:
        """Write ``df`` as the next version for ``batch_id``; False if already committed.

        ``partition_by`` writes one sub-folder per value of those columns; ``others``
        are further batches that the version holds.
        """
        if self.applied(batch_id):
            return False
        markers = self.committed()
        version = (markers[-1]["version"] + 1) if markers else 1
        path = f"{self.target}/versions/v{version:08d}-{uuid.uuid4().hex[:12]}"
        writer = df.select(*[f.name for f in self.schema.fields]).write.option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        fs, jvm = self._hadoop()
        tmp = jvm.org.apache.hadoop.fs.Path(f"{self._progress}/.tmp-v{version:08d}.json")
        final = jvm.org.apache.hadoop.fs.Path(f"{self._progress}/v{version:08d}.json")
        out = fs.create(tmp, True)
        try:
            marker = {"version": version, "batch": batch_id, "path": path, "with": list(others)}
            out.write(bytearray(json.dumps(marker).encode("utf-8")))
        finally:
            out.close()
        if not fs.rename(tmp, final):
            raise OSError(f"could not commit version {version} of {self.target}")
        return True
