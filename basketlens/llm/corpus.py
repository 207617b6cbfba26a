"""Reading corpus tables, and the small helpers that several operators share."""

from __future__ import annotations

import gc
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.session import ensure_checkpoint_dir, shuffle_partitions

# White space that separates words; every other character belongs to a word.
WORD_SPACE = "[\\x20\\x09-\\x0D]+"


def documents(spark: SparkSession, source: str) -> DataFrame:
    """The ``documents`` table below the folder ``source``."""
    return spark.read.parquet(f"{source}/documents.parquet")


def whole_text(column: str = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def rows_in(batches: Iterator[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, so that few texts are Python objects at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def stored(rows: DataFrame) -> DataFrame:
    """``rows`` written once to a new folder beside the session's checkpoints, and read from there.

    Later stages then neither repeat the work nor depend on executors that may be lost.
    """
    spark = rows.sparkSession
    path = f"{ensure_checkpoint_dir(spark)}/rows-{uuid.uuid4().hex}"
    rows.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def grouped(rows: DataFrame, keys: list[str], each: Callable[[pa.Table], Iterator[pa.RecordBatch]], schema: str,
            least: int = 1) -> DataFrame:
    """``each`` of all rows that agree in the number columns ``keys``.

    Many small groups share a task and reach it as sorted Arrow batches, which costs
    far less than one call of Spark's grouped functions for each.  With ``least``,
    whole groups are joined until they have so many rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for batch in batches:
            table = pa.table(batch)
            if not table.num_rows:
                continue
            change = np.zeros(table.num_rows, bool)
            for key in keys:
                values = table[key].to_numpy()
                change[1:] |= values[1:] != values[:-1]
                change[0] |= bool(held) and held[-1][key][-1].as_py() != values[0]
            at, size = 0, sum(h.num_rows for h in held)
            for edge in np.flatnonzero(change).tolist():
                if size + edge - at >= least:
                    yield from each(pa.concat_tables([*held, table.slice(at, edge - at)]))
                    held, at, size = [], edge, 0
            held.append(table.slice(at))
        if held:
            yield from each(pa.concat_tables(held))

    # a fixed number of partitions, as the work is far greater than the size tells
    tasks = shuffle_partitions(rows.sparkSession)
    return rows.repartition(tasks, *keys).sortWithinPartitions(*keys).mapInArrow(run, schema)


def in_blocks(rows: DataFrame, key: str, item: str, count: str, most: int = 4096) -> DataFrame:
    """``rows`` with a number ``part``: any two rows of a key meet in one of its parts.

    A key with up to ``most`` rows, as the column ``count`` tells, has one part.  The
    rows of a larger one are dealt into blocks, and each pair of blocks is a part.
    """
    blocks = F.ceil(F.col(count) / most)
    own = F.pmod(F.xxhash64(item), blocks)
    parts = F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda other: (
        F.least(own, other) * blocks + F.greatest(own, other)))
    return rows.withColumn("part", F.explode(parts))


class Memo(dict):
    """A cache that computes missing values and holds a bounded number of them.

    When it is full, it starts afresh but takes over whatever is asked for again.
    Tasks of one worker process share it, and its size never depends on the input.
    """

    def __init__(self, compute: Callable, most: int = 400_000):
        super().__init__()
        self._compute = compute
        self._most = most
        self._older: dict = {}
        gc.freeze()     # else each full garbage collection walks through the whole cache

    def __missing__(self, key):
        value = self._older.get(key)
        if value is None:
            value = self._compute(key)
        if len(self) >= self._most:
            self._older = dict(self)
            self.clear()
            gc.freeze()
        if len(key) <= 64:
            self[key] = value
        return value
