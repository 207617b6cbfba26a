"""Streaming counters: the final state equals the batch answer whatever the
batching, and survives replays and restarts."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq
import pytest
from conftest import duck_for

STREAMED = ("purchases", "reviews")


def split_copy(src: str, folder: str, pieces: int, upto: int | None = None) -> None:
    """Copy the tables to ``folder``; the streamed ones become ``pieces`` files in
    stored row order (only the first ``upto`` when given), oldest first."""
    os.makedirs(folder, exist_ok=True)
    for name in ("customers", "purchase_items", "products"):
        target = f"{folder}/{name}.parquet"
        if not os.path.exists(target):
            shutil.copyfile(f"{src}/{name}.parquet", target)
    for name in STREAMED:
        table = pq.read_table(f"{src}/{name}.parquet")
        step = -(-table.num_rows // pieces)
        os.makedirs(f"{folder}/{name}.parquet", exist_ok=True)
        for i in range(pieces if upto is None else upto):
            path = f"{folder}/{name}.parquet/piece-{i:03d}.parquet"
            if not os.path.exists(path):
                pq.write_table(table.slice(i * step, step), path)
                os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


@pytest.fixture(scope="module")
def odd_duck(odd_dir):
    return duck_for(odd_dir)


def test_disk_state_only_where_unset(spark):
    """The RocksDB store is chosen when the session names none, never over a choice."""
    from basketlens.streaming.sources import DISK_STATE, STATE_PROVIDER, use_disk_state

    before = spark.conf.get(STATE_PROVIDER, None)
    try:
        spark.conf.unset(STATE_PROVIDER)
        use_disk_state(spark)
        assert spark.conf.get(STATE_PROVIDER) == DISK_STATE
        chosen = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
        spark.conf.set(STATE_PROVIDER, chosen)
        use_disk_state(spark)
        assert spark.conf.get(STATE_PROVIDER) == chosen
    finally:
        if before is None:
            spark.conf.unset(STATE_PROVIDER)
        else:
            spark.conf.set(STATE_PROVIDER, before)
