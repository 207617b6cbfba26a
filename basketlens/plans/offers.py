"""Products to offer each person, learned from what all persons bought.

A matrix factorisation describes every person and product by a few numbers,
such that their product is high for what was bought.  How far a product's general
popularity adds to that is learned as well, from purchases that were held back.
Of all products a person has not bought the best are offered; blocks of products
that cannot be among them are passed over.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.plans.orders import delivered_order_lines
from basketlens.plans.rfm import PERSON
from basketlens.session import materialize
from basketlens.sources.tables import Tables

logger = logging.getLogger(__name__)

OFFERS = 5
RANK = 8                # numbers that describe a person or product
WEIGHTS = (0.0, 0.3, 3.0, 100.0)        # of popularity, from none to little else
BLOCK = 2048            # persons, and products, that are scored against each other at a time
USERS = 1 << 15         # persons whose offers one task finds
HELD_BACK = 5           # one person in so many has a purchase held back to measure the offers


@dataclass(frozen=True)
class HitRates:
    """Share of held-back purchases that were among the offers, and among the most-bought products.

    ``weight`` of popularity did best on one half of the persons; both shares are of the other half.
    """

    persons: int
    learned: float
    most_bought: float
    weight: float


def bought_products(t: Tables) -> DataFrame:
    """The distinct pairs of person and product in delivered orders."""
    return delivered_order_lines(t).select(PERSON, "product_id").distinct()


def numbered(values: DataFrame, column: str, number: str) -> DataFrame:
    """Each distinct value of a column with a number from 0, without gaps."""
    place = F.monotonically_increasing_id()         # the partition in the upper bits, the row in the lower 33
    rows = materialize(values.select(column).distinct().select(column, place.alias("_place")))
    part = F.shiftright("_place", 33)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)     # one row for each partition
    starts = rows.groupBy(part.alias("_part")).count().select(
        "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    return rows.withColumn("_part", part).join(starts, "_part").select(
        column, (F.col("_start") + F.col("_place").bitwiseAND((1 << 33) - 1)).cast("int").alias(number))


def best_of_tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each user, as many of the best items of its ``task`` as ``most`` asks for.

    The users of a task come first, then its items from the longest vector to the
    shortest, so that later items seldom matter.
    """
    users, best, task = [], None, None

    def vectors(rows: list[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        table = pa.Table.from_batches(rows)
        flat = table["features"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        return table["id"].to_numpy(), flat.reshape(table.num_rows, -1), table["most"].to_numpy()

    for whole in batches:
        number = whole["task"].to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(number)) + 1).tolist(), len(number)]
        for batch in (whole.slice(i, j - i) for i, j in zip(edges, edges[1:]) if j > i):
            if batch["task"][0].as_py() != task:
                if best:
                    yield from best.rows()
                users, best, task = [], None, batch["task"][0].as_py()
            split = int(np.count_nonzero(batch["most"].to_numpy()))
            if split:
                users.append(batch.slice(0, split))
            if users and split < batch.num_rows:
                best = best or Best(*vectors(users))
                for start in range(split, batch.num_rows, BLOCK):
                    best.offer(*vectors([batch.slice(start, min(BLOCK, batch.num_rows - start))])[:2])
    if best:
        yield from best.rows()


class Best:
    """The best items so far of some users, of whom each keeps ``most``."""

    def __init__(self, ids: np.ndarray, features: np.ndarray, most: np.ndarray):
        order = np.argsort(most, kind="stable")         # users who keep equally many are handled together
        self.ids, self.features, self.most = ids[order], features[order], most[order]
        edges = np.flatnonzero(np.diff(self.most)) + 1
        self.groups = [slice(i, j) for a, b in zip([0, *edges], [*edges, len(ids)])
                       for i, j in ((k, min(k + BLOCK, b)) for k in range(a, b, BLOCK))]
        self.scores = [np.full((g.stop - g.start, self.most[g.start]), -np.inf, np.float32) for g in self.groups]
        self.items = [np.full(s.shape, -1, np.int32) for s in self.scores]

    def offer(self, ids: np.ndarray, features: np.ndarray) -> None:
        low, high, length = features.min(axis=0), features.max(axis=0), np.linalg.norm(features, axis=1).max()
        for group, scores, items in zip(self.groups, self.scores, self.items):
            own, least = self.features[group], scores.min(axis=1)
            # no item of the block can score more than either of these; the margin is for rounding
            reach = np.linalg.norm(own, axis=1) * length
            bound = np.minimum(np.maximum(own * low, own * high).sum(axis=1), reach) + 1e-5 * reach
            still = np.flatnonzero(bound >= least)
            if not len(still):
                continue
            found = own[still] @ features.T
            gains = found.max(axis=1) >= least[still]
            still, found = still[gains], found[gains]
            if not len(still):
                continue
            keep = scores.shape[1]
            if found.shape[1] > keep:
                top = np.argpartition(-found, keep - 1, axis=1)[:, :keep]
                found, new = np.take_along_axis(found, top, axis=1), ids[top]
            else:
                new = np.broadcast_to(ids, found.shape)
            both, names = np.hstack([scores[still], found]), np.hstack([items[still], new])
            top = np.argpartition(-both, keep - 1, axis=1)[:, :keep]
            scores[still], items[still] = np.take_along_axis(both, top, axis=1), np.take_along_axis(names, top, axis=1)

    def rows(self) -> Iterator[pa.RecordBatch]:
        for group, scores, items in zip(self.groups, self.scores, self.items):
            real = items.ravel() >= 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(self.ids[group], scores.shape[1])[real]), pa.array(items.ravel()[real]),
                 pa.array(scores.ravel()[real].astype(float))], ["user", "item", "score"])


def best_unbought(users: DataFrame, items: DataFrame, bought: DataFrame, offers: int = OFFERS) -> DataFrame:
    """``user``, ``rank``, ``item`` and ``score`` of the best items that each user has not bought.

    ``users`` and ``items`` hold ``id`` and ``features``; ``bought`` the pairs
    ``user`` and ``item``.  A user keeps ``offers`` products more than they ever
    bought, so enough are left when bought ones are taken out.  Users are dealt to
    tasks, each of which reads all items once and keeps only its users' best.
    """
    owned = bought.groupBy(F.col("user").alias("id")).count()
    asked = materialize(users.join(owned, "id", "left").select(
        "id", "features", (offers + F.coalesce("count", F.lit(0))).cast("int").alias("most")))
    tasks = max(1, math.ceil(asked.count() / USERS))
    length = F.aggregate("features", F.lit(0.0), lambda total, x: total + x * x)
    dealt = asked.select(F.pmod(F.xxhash64("id"), F.lit(tasks)).cast("int").alias("task"), F.lit(0.0).alias("place"), "*").unionByName(
        items.select(F.explode(F.sequence(F.lit(0), F.lit(tasks - 1))).alias("task"), (1 / (1 + length)).alias("place"),
                     "id", "features", F.lit(0).alias("most")))
    scored = dealt.repartitionByRange(tasks, "task").sortWithinPartitions("task", "place").select(
        "task", "id", "features", "most").mapInArrow(best_of_tasks, "user int, item int, score double")
    order = Window.partitionBy("user").orderBy(F.desc("score"), "item")
    return (
        scored.join(bought, ["user", "item"], "left_anti")
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= offers)
    )


def factors(bought: DataFrame, rank: int = RANK, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """Vectors of all users and items, learned from the pairs that were bought.

    The last number of an item is its buyers' share of those of the most-bought one.
    """
    model = ALS(rank=rank, maxIter=10, regParam=0.01, alpha=1.0, implicitPrefs=True, userCol="user", itemCol="item",
                ratingCol="bought", seed=seed).fit(bought.withColumn("bought", F.lit(1.0)))
    buyers = bought.groupBy(F.col("item").alias("id")).agg(F.count("*").alias("n"))
    most = buyers.agg(F.max("n")).first()[0]
    popularity = F.array((F.col("n") / most).cast("float"))
    items = model.itemFactors.join(buyers, "id").select("id", F.concat("features", popularity).alias("features"))
    return materialize(model.userFactors), materialize(items)


def weighted(users: DataFrame, weight: float) -> DataFrame:
    """Users that give popularity the weight ``weight``."""
    return users.select("id", F.concat("features", F.array(F.lit(weight).cast("float"))).alias("features"))


def hit_rates(bought: DataFrame, offerable: DataFrame, offers: int = OFFERS) -> HitRates:
    """How often a purchase that was held back from learning is offered.

    Of one in ``HELD_BACK`` persons with several products, one offerable product is
    held back.  The same measure for offering all the most-bought products says
    what learning adds.
    """
    several = bought.groupBy("user").count().where(
        (F.col("count") > 1) & (F.pmod(F.xxhash64("user"), F.lit(HELD_BACK)) == 0)).select("user")
    held = materialize(
        bought.join(several, "user").join(offerable.select("item"), "item")
        .groupBy("user").agg(F.min_by("item", F.xxhash64("user", "item")).alias("item"))
        .withColumn("half", F.pmod(F.xxhash64("user", F.lit("half")), F.lit(2)).cast("int")))
    rest = materialize(bought.join(held, ["user", "item"], "left_anti"))
    persons = dict(held.groupBy("half").count().collect())
    if len(persons) < 2:
        return HitRates(0, 0.0, 0.0, WEIGHTS[0])
    users, items = factors(rest)
    asked = users.join(held.select(F.col("user").alias("id")), "id")
    choices = items.join(offerable.select(F.col("item").alias("id")), "id")

    def hits(users: DataFrame, choices: DataFrame) -> dict[int, int]:
        found = best_unbought(users, choices, rest, offers).join(held, ["user", "item"])
        return {0: 0, 1: 0} | dict(found.groupBy("half").count().collect())

    tried = {weight: hits(weighted(asked, weight), choices) for weight in WEIGHTS}
    weight = max(WEIGHTS, key=lambda w: tried[w][0])
    popular = hits(asked.select("id", F.array(F.lit(1.0).cast("float")).alias("features")),
                   choices.select("id", F.slice("features", -1, 1).alias("features")))
    return HitRates(persons[1], tried[weight][1] / persons[1], popular[1] / persons[1], weight)


def at_risk_product_offers(t: Tables, summary: DataFrame, offers: int = OFFERS) -> DataFrame:
    """The products to offer each person whose segment in ``summary`` is At Risk.

    ``score`` tells how well a product fits a person; only catalogue products that
    somebody bought are offered, and none that the person has.  The hit rates of
    :func:`hit_rates` are logged.
    """
    pairs = materialize(bought_products(t))
    people, products = numbered(pairs, PERSON, "user"), numbered(pairs, "product_id", "item")
    bought = materialize(pairs.join(people, PERSON).join(products, "product_id").select("user", "item"))
    offerable = products.join(t.products.select("product_id"), "product_id", "left_semi")
    schema = f"{PERSON} string, rank int, product_id string, score double"
    if bought.isEmpty():
        return pairs.sparkSession.createDataFrame([], schema)
    rates = hit_rates(bought, offerable, offers)
    logger.warning("product offers: of %d purchases held back, %.1f%% are offered; the most-bought products hit %.1f%%",
                   rates.persons, 100 * rates.learned, 100 * rates.most_bought)
    users, items = factors(bought)
    targets = people.join(summary.where("rfm_segment = 'At Risk'").select(PERSON), PERSON).withColumnRenamed("user", "id")
    best = best_unbought(weighted(users.join(targets, "id"), rates.weight),
                         items.join(offerable.select(F.col("item").alias("id")), "id"), bought, offers)
    return best.join(people, "user").join(products, "item").select(PERSON, "rank", "product_id", "score")
