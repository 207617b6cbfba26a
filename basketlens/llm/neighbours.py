"""Approximate nearest neighbours by multiprobe hashing with p-stable projections.

Each table cuts several random directions into slots of equal width, and a
vector's slots are its bucket.  A query visits its own bucket in every table and
then neighbouring ones, in the order in which they are likely to hold close
vectors.  All vectors met there are ranked by their exact distance.  Slots are as
wide as some trial queries need to meet their true neighbours.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.llm.corpus import grouped, stored
from basketlens.llm.hashing import scramble

NEAREST = 10
TABLES = 4
DIRECTIONS = 6          # of each table
PROBES = 100            # buckets that a query visits in each table
WIDTH = 1.6             # of a slot, as a multiple of the vectors' typical spread along a direction
SAMPLE = 1000           # vectors that the spread is measured on
TRIALS = 100            # queries that are compared with all vectors, to measure recall
RECALL = 0.92           # of the trials; a little above the 0.9 that is wanted of all queries
BLOCK = 20_000          # most vectors that a task compares with the queries of a bucket
SEED = 5


def perturbations(offsets: np.ndarray, most: int) -> Iterator[tuple[int, ...]]:
    """Sets of slot changes by rising cost, the empty one first.

    ``offsets`` are places within the slots, from 0 to 1.  A change to the slot below
    costs the squared distance to the lower edge, one to the slot above that to the
    upper edge.  Change ``i`` moves direction ``i // 2`` down if even, else up.
    """
    yield ()
    cost = np.stack([offsets, 1 - offsets], axis=1).ravel() ** 2
    order = np.argsort(cost)
    heap = [(cost[order[0]], (0,))]
    found = 1
    while heap and found < most:
        total, chosen = heapq.heappop(heap)
        changes = order[list(chosen)]
        if len(set(changes // 2)) == len(changes):
            found += 1
            yield tuple(changes.tolist())
        last = chosen[-1]
        if last + 1 < len(order):
            step = cost[order[last + 1]]
            heapq.heappush(heap, (total + step, (*chosen, last + 1)))
            heapq.heappush(heap, (total + step - cost[order[last]], (*chosen[:-1], last + 1)))


class Tables:
    """Random directions and shifts for vectors of one size, the same in every run."""

    def __init__(self, size: int, spread: float):
        random = np.random.default_rng(SEED)
        self.directions = random.standard_normal((size, TABLES * DIRECTIONS))
        self.shifts = random.random(TABLES * DIRECTIONS)
        self.width = WIDTH * spread or 1.0

    def slots(self, vectors: np.ndarray) -> np.ndarray:
        """Positions in units of slots: one row for each vector and table."""
        return (vectors @ self.directions / self.width + self.shifts).reshape(-1, TABLES, DIRECTIONS)

    @staticmethod
    def keys(slots: np.ndarray, table: int) -> np.ndarray:
        """One number for each row of slots."""
        key = np.full(len(slots), table, np.uint64)
        for column in slots.T:
            key = scramble(key * np.uint64(3) + column.astype(np.int64).view(np.uint64))
        return key.view(np.int64)

    def probes(self, vector: np.ndarray) -> np.ndarray:
        """Keys of the buckets that a query visits, in all tables."""
        out = []
        for table, place in enumerate(self.slots(vector[None])[0]):
            own = np.floor(place)
            visited = np.array([own] * PROBES)
            n = 0
            for n, changes in enumerate(perturbations(place - own, PROBES)):
                for change in changes:
                    visited[n, change // 2] += 1 if change % 2 else -1
            out.append(self.keys(visited[:n + 1], table))
        return np.unique(np.concatenate(out))

    def recall(self, known: list[tuple[np.ndarray, np.ndarray]]) -> float:
        """The share of the queries' given neighbours that lie in a bucket they visit."""
        met = []
        for query, near in known:
            slots = np.floor(self.slots(near))
            keys = np.stack([self.keys(slots[:, t], t) for t in range(TABLES)], axis=1)
            met.append(np.isin(keys, self.probes(query)).any(axis=1))
        return float(np.concatenate(met).mean())


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Packed vectors as rows of doubles."""
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


def packed(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and the vector as bytes, for vectors that take part."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.array(v, np.float64) for v in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([r.tobytes() for r in rows], pa.binary())], ["vec_id", "vector"])

    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return (vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
            .where(F.col("vec_id").isNotNull() & sound & F.exists("embedding", lambda x: x != 0))
            .mapInArrow(run, "vec_id long, vector binary"))


def closest(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    """Of the vectors in a bucket, the nearest to each query that visits it."""
    asks = rows["query"].to_numpy()
    ids, vectors = rows["vec_id"].to_numpy(), matrix(rows["vector"])
    here, there = np.flatnonzero(~asks), np.flatnonzero(asks)
    if not len(here) or not len(there):
        return
    points, names = vectors[here], ids[here]
    found = []
    for at in there:
        distance = np.sqrt(np.square(points - vectors[at]).sum(axis=1))
        other = np.flatnonzero(names != ids[at])
        if len(other) > NEAREST:
            edge = np.partition(distance[other], NEAREST - 1)[NEAREST - 1]
            other = other[distance[other] <= edge]
        best = other[np.lexsort([names[other], distance[other]])[:NEAREST]]
        found.append((np.full(len(best), ids[at]), names[best], distance[best]))
    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["query_id", "vec_id", "score"])


def compare(points: DataFrame, queries: DataFrame) -> DataFrame:
    """Distances between the points and queries of each ``key``, the nearest of each query.

    A key with many points has several parts, each of which all its queries visit.
    """
    visited = queries.select("key").distinct()
    parts = points.join(visited, "key").groupBy("key").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    rows = (
        points.join(parts, "key").select(
            "key", F.pmod(F.xxhash64("vec_id"), "parts").alias("part"), F.lit(False).alias("query"), "vec_id", "vector")
        .union(queries.join(parts, "key").select(
            "key", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)), F.lit(True), "vec_id", "vector")))
    return grouped(rows, ["key", "part"], closest, "query_id long, vec_id long, score double")


def nearest(found: DataFrame) -> DataFrame:
    """The nearest of all vectors found for each query, ties going to the smaller id."""
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = found.distinct().withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= NEAREST).select("query_id", "rank", "vec_id", "score")


def drawn(rows: DataFrame, most: int) -> DataFrame:
    """Up to ``most`` rows from anywhere in the table, the same in every run."""
    return rows.orderBy(F.xxhash64(F.lit(SEED), "vec_id"), "vec_id").limit(most)


def typical_gap(points: np.ndarray) -> float:
    """The median distance between a point and the nearest different one, 0 if there is none."""
    points = np.unique(points, axis=0)
    if len(points) < 2:
        return 0.0
    return float(np.sqrt(np.median([np.partition(np.square(points - p).sum(axis=1), 1)[1] for p in points])))


def true_neighbours(every: DataFrame, trials: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
    """Each trial query with those of its nearest vectors that differ from it, found among all vectors."""
    asks = trials.append_column("query", pa.array([True] * len(trials)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = pa.table(batch)
                yield from closest(pa.concat_tables([asks, rows.append_column("query", pa.array([False] * len(rows)))]))

    found = nearest(every.mapInArrow(run, "query_id long, vec_id long, score double")).where("score > 0")
    rows = found.join(every, "vec_id").select("query_id", "vector").toPandas()
    vectors = dict(zip(trials["vec_id"].to_pylist(), matrix(trials["vector"])))
    return [(vectors[query], matrix(pa.array(own["vector"], pa.binary()))) for query, own in rows.groupby("query_id")]


def fitted(every: DataFrame, queries: DataFrame) -> Tables:
    """Tables whose slots are wide enough for the trial queries to meet their neighbours."""
    def table(rows: DataFrame) -> pa.Table:
        rows = rows.toPandas()
        return pa.table({"vec_id": pa.array(rows["vec_id"], pa.int64()), "vector": pa.array(rows["vector"], pa.binary())})

    sample, trials = table(drawn(every, SAMPLE)), table(drawn(queries, TRIALS))
    points = matrix(sample["vector"]) if len(sample) else np.ones((1, 1))
    tables = Tables(points.shape[1], typical_gap(points))
    known = true_neighbours(every, trials) if len(trials) else []
    while known and tables.recall(known) < RECALL:
        tables.width *= 1.1
    return tables


def search(vectors: DataFrame, is_query: Column) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and Euclidean distance ``score`` of each query's ten nearest vectors.

    Queries are the rows for which ``is_query`` holds; all rows but the query's own are
    candidates.  Vectors that are null, zero, or hold null or non-finite components take no
    part; all others must have the same size.  A query that finds fewer than ten is
    compared with every vector.  Equal vectors are ranked by id; ``vec_id`` must be
    unique; no vectors give no rows; other columns are ignored.
    """
    every = stored(packed(vectors))
    queries = every.where(is_query)
    tables = fitted(every, queries)

    def keyed(probe: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = matrix(batch.column(1)) if batch.num_rows else np.empty((0, 1))
                if not len(rows):
                    continue
                if probe:
                    keys = [tables.probes(row) for row in rows]
                else:
                    slots = np.floor(tables.slots(rows))
                    keys = np.stack([tables.keys(slots[:, t], t) for t in range(TABLES)], axis=1)
                owner = pa.array(np.repeat(np.arange(len(rows)), [len(k) for k in keys]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(keys)), batch.column(0).take(owner), batch.column(1).take(owner)],
                    ["key", "vec_id", "vector"])
        return run

    schema = "key long, vec_id long, vector binary"
    first = stored(nearest(compare(every.mapInArrow(keyed(False), schema), queries.mapInArrow(keyed(True), schema))))
    enough = first.groupBy("query_id").count().where(F.col("count") >= NEAREST).select(F.col("query_id").alias("vec_id"))
    short = queries.join(enough, "vec_id", "left_anti").select(F.lit(0).cast("long").alias("key"), "vec_id", "vector")
    rest = compare(every.select(F.lit(0).cast("long").alias("key"), "vec_id", "vector"), short)
    return nearest(first.select("query_id", "vec_id", "score").union(rest))


def nearest_vectors(spark: SparkSession, source: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    return search(spark.read.parquet(f"{source}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
