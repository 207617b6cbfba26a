"""Near-duplicate classes by a metric-space join on word shingles.

One minus the Jaccard similarity of two shingle sets is a metric.  Documents
that could be linked meet in buckets, where short sketches tell which are close.
Close documents form a region, and every text goes to its region once.  There,
pivots measure their exact distance to all others; by the triangle inequality,
only those in a window around the same distance from earlier pivots can be
linked, and only they are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.components import components
from basketlens.llm.corpus import documents, grouped, in_blocks, rows_in, stored
from basketlens.llm.hashing import scramble, shingles

SHINGLE = 5                 # words
SIMILAR = 0.75              # least similarity of linked documents
FAR = 1 - SIMILAR
# Two sets with this similarity share a bucket but for a chance of (1 - 0.75**3)**48, under 1e-11,
# and more than half of their 144 minima but for a chance of the same order.
BUCKETS, MINIMA = 48, 3
AGREE = 72
PIVOTS = 8                  # earlier pivots whose distances narrow the window
FACTORS = (scramble(np.arange(1, BUCKETS * MINIMA + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def minima(found: np.ndarray) -> np.ndarray:
    """The least value of each hash function over a shingle set."""
    values = (found >> np.uint64(32)).astype(np.uint32)
    least = np.empty(len(FACTORS), np.uint32)
    for at in range(0, len(FACTORS), 24):       # few at a time stay in the cache
        np.min(values * FACTORS[at:at + 24, None], axis=1, out=least[at:at + 24])
    return least


def bucket_keys(least: np.ndarray) -> np.ndarray:
    """Each bucket joins three minima."""
    rows = least.reshape(BUCKETS, MINIMA).astype(np.uint64)
    keys = np.arange(BUCKETS, dtype=np.uint64)
    for i in range(MINIMA):
        keys = scramble(keys * np.uint64(2 * i + 3) + rows[:, i])
    return keys.view(np.int64)


def profiles(docs: DataFrame) -> DataFrame:
    """Size and 126-bit digest of each document's shingle set, its bucket keys and a byte of each minimum."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows_in(batches):
            sizes, low, high, keys, sketches = [], [], [], [], []
            for text in batch.column(1).to_pylist():
                found = shingles(text, SHINGLE)
                least = minima(found) if len(found) else np.empty(0, np.uint32)
                sizes.append(len(found))
                low.append(int(found.sum()) >> 1)
                high.append(int(scramble(found).sum()) >> 1)
                keys.append(bucket_keys(least) if len(found) else np.empty(0, np.int64))
                sketches.append((least >> np.uint32(20)).astype(np.uint8).tobytes())
            offsets = np.cumsum([0, *map(len, keys)])
            yield pa.RecordBatch.from_arrays([
                batch.column(0).cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(low, pa.int64()),
                pa.array(high, pa.int64()), pa.array(sketches, pa.binary()),
                pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), np.concatenate(keys)),
            ], ["doc_id", "n_shingles", "low", "high", "sketch", "keys"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, low long, high long, sketch binary, keys array<long>")


def edges_of(ids: np.ndarray, links: list[tuple[int, np.ndarray]]) -> pa.RecordBatch:
    """Rows ``a``, ``b`` for places in ``ids`` and the places each is linked with."""
    a = np.concatenate([np.full(len(to), ids[at]) for at, to in links])
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(ids[np.concatenate([to for _, to in links])])], ["a", "b"])


def close_ones(bucket: pa.Table) -> Iterator[pa.RecordBatch]:
    """A spanning set of links between documents of a bucket whose sketches mostly agree."""
    ids = bucket["doc_id"].to_numpy()
    sketches = np.frombuffer(b"".join(bucket["sketch"].to_pylist()), np.uint8).reshape(len(ids), -1)
    left, links = np.arange(len(ids)), []
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = np.count_nonzero(sketches[left] == sketches[at], axis=1) >= AGREE
            if near.any():
                links.append((at, left[near]))
                queue.extend(left[near])
                left = left[~near]
    if links:
        yield edges_of(ids, links)


def linked_ones(region: pa.Table) -> Iterator[pa.RecordBatch]:
    """Links that join every class of a region, found from exact distances.

    Each document in turn is a pivot.  It is compared with the later ones that are
    not in its class yet and whose distances from earlier pivots allow a link.
    """
    ids = region["doc_id"].to_numpy()
    n = len(ids)
    sets = [shingles(text, SHINGLE) for text in region["text"].to_pylist()]
    sizes = np.array([len(s) for s in sets])
    # for each shingle, the documents that have it
    owner, every = np.repeat(np.arange(n), sizes), np.concatenate(sets)
    order = np.argsort(every, kind="stable")
    owner, every = owner[order], every[order]
    group = np.arange(n)
    before: list[np.ndarray] = []
    links = []
    for pivot in range(n):
        open_ = group != group[pivot]
        open_[:pivot] = False
        for distance in before:
            open_ &= np.abs(distance - distance[pivot]) <= FAR + 1e-9
        if not open_.any() and len(before) >= PIVOTS:
            continue
        if open_.sum() * 20 < n and len(before) >= PIVOTS:
            rest = np.flatnonzero(open_)
            common = np.array([np.isin(sets[pivot], sets[i], assume_unique=True).sum() for i in rest])
        else:
            first, last = (np.searchsorted(every, sets[pivot], side) for side in ("left", "right"))
            common = np.bincount(np.concatenate([owner[i:j] for i, j in zip(first, last)]), minlength=n)
            if len(before) < PIVOTS:
                before.append(1 - common / (sizes + sizes[pivot] - common))
            rest = np.flatnonzero(open_)
            common = common[rest]
        near = rest[100 * common >= 75 * (sizes[rest] + sizes[pivot] - common)]
        if len(near):
            links.append((pivot, near))
            group[np.isin(group, group[near])] = group[pivot]
    if links:
        yield edges_of(ids, links)


def classes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Documents are linked if their sets of five-word shingles have a similarity of at
    least 0.75; a component is named by its smallest ``doc_id``.  A document of fewer
    words is one shingle; one without words, or with a null text, stands alone with
    none.  Documents with equal sets share a component and are compared once.  No
    documents give no rows; other columns are ignored.
    """
    every = stored(profiles(docs))
    digest = ["n_shingles", "low", "high"]
    alike = every.where("n_shingles > 0").groupBy(*digest)
    first = stored(alike.agg(F.min("doc_id").alias("same")))
    distinct = every.join(first.select(F.col("same").alias("doc_id")), "doc_id", "left_semi")

    members = distinct.select("doc_id", F.explode("keys").alias("key"))
    several = members.groupBy("key").count().where("count > 1")
    met = members.join(several, "key").join(distinct.select("doc_id", "sketch"), "doc_id")
    close = grouped(in_blocks(met, "key", "doc_id", "count"), ["key", "part"], close_ones, "a long, b long")
    region = components(close).withColumnsRenamed({"id": "doc_id", "component": "region"})
    region = region.union(region.select("region", "region").distinct())
    sized = region.join(region.groupBy("region").count(), "region")
    # stored, so that Spark knows how few these are when it plans the join with all texts
    wanted = stored(in_blocks(sized, "region", "doc_id", "count"))
    texts = wanted.join(docs.select("doc_id", "text"), "doc_id")
    label = components(grouped(texts, ["region", "part"], linked_ones, "a long, b long"))

    return (
        every.join(first, digest, "left").withColumn("same", F.coalesce("same", "doc_id"))
        .join(label.withColumnRenamed("id", "same"), "same", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "same").alias("component_id")))


def distinct_documents(docs: DataFrame) -> DataFrame:
    """One document of each class, that with the smallest ``doc_id``; rows without an id all stay."""
    gone = classes(docs).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def near_duplicate_classes(spark: SparkSession, source: str) -> DataFrame:
    """Classes of near-duplicate documents."""
    return classes(documents(spark, source))
