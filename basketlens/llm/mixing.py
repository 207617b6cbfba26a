"""Mixing a corpus to target weights by iterative proportional fitting.

Targets say which share of all tokens each source, language or topic should
have.  Token totals of every combination of classes are raked, one margin after
the other, until all margins meet their targets.  The factor of a combination,
at most 1, is the probability with which its documents are kept.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.corpus import WORD_SPACE, documents, whole_text

OTHER = "(other)"       # every class without a target of its own
ROUNDS = 200
CLOSE = 1e-9            # greatest relative distance of a margin from its target
MISSED = 0.01           # relative distance from which a target counts as missed
MAY_LACK = 0.1          # classes with up to this share of a margin's targets together do not limit the mix
LEAST_MIX = 0.25        # of all tokens, unless whole classes are too small for it
SEED = 17

log = logging.getLogger(__name__)

Targets = Mapping[str, Mapping[str, float]]

# What a document is about, by words that its topic cannot do without.
TOPICS = {
    "law": ("icense", "opyright", "ontract"),
    "contacts": ("@", "elephone", "ddress"),
    "records": (" | ", "\t"),
}

# Twenty sources weigh the same, English stays the main language, and records take little room.
CORPUS_TARGETS: Targets = {
    "source": {f"src{i}": 0.05 for i in range(20)},
    "lang": {"en": 0.6, "de": 0.15, "fr": 0.15, "es": 0.1},
    "topic": {"records": 0.02},
}


def topic_of(text: Column) -> Column:
    """The first of ``TOPICS`` with one of its words in the text, else null."""
    found = F
    for topic, words in TOPICS.items():
        holds = F.lit(False)
        for word in words:
            holds = holds | F.contains(text, F.lit(word))
        found = found.when(holds, topic)
    return found


def margin_class(column: str, targets: Mapping[str, float]) -> Column:
    """The document's class on one margin: its value if that has a target, else ``OTHER``."""
    return F.when(F.col(column).isin(*targets), F.col(column)).otherwise(OTHER) if targets else F.lit(OTHER)


def margin(cells: Mapping[tuple[str, ...], float], axis: int) -> dict[str, float]:
    """Totals of the classes on one margin."""
    have: dict[str, float] = {}
    for cell, n in cells.items():
        have[cell[axis]] = have.get(cell[axis], 0.0) + n
    return have


def wanted_shares(tokens: Mapping[tuple[str, ...], float], targets: Targets) -> list[dict[str, float]]:
    """The share of all tokens that each class should have, for every margin.

    Classes without a target get what the targets leave, or keep the share they have if
    that is nothing; shares of classes without tokens are spread over the others.
    """
    total = sum(tokens.values())
    wanted = []
    for axis, shares in enumerate(targets.values()):
        have = margin(tokens, axis)
        goal = {c: shares[c] for c, n in have.items() if c != OTHER and n}
        if have.get(OTHER):
            left = 1 - sum(shares.values())
            goal[OTHER] = left if left > 1e-6 else have[OTHER] / total
        scale = sum(goal.values())
        wanted.append({c: share / scale for c, share in goal.items()} if scale else {})
    return wanted


def fit(tokens: Mapping[tuple[str, ...], float], goals: list[dict[str, float]], most: float) -> dict[tuple[str, ...], float]:
    """A factor up to ``most`` for each combination of classes, so that the weighted tokens of all classes meet their goals."""
    factor = dict.fromkeys(tokens, 1.0)
    for _ in range(ROUNDS):
        worst = 0.0
        for axis, goal in enumerate(goals):
            have = dict.fromkeys(goal, 0.0)
            for cell, n in tokens.items():
                if n:
                    have[cell[axis]] += n * factor[cell]
            step = {c: goal[c] / have[c] if have[c] else 1.0 for c in goal}
            worst = max([worst, *(abs(s - 1) for s in step.values())])
            for cell, n in tokens.items():
                factor[cell] = min(most, factor[cell] * step[cell[axis]]) if n else 1.0
        if worst < CLOSE:
            break
    return factor


def rake(tokens: Mapping[tuple[str, ...], float], targets: Targets) -> dict[tuple[str, ...], float]:
    """A factor for each combination of classes, so that the weighted tokens meet all targets and stay as many."""
    total = sum(tokens.values())
    return fit(tokens, [{c: total * s for c, s in shares.items()} for shares in wanted_shares(tokens, targets)], math.inf)


def supplied(have: Mapping[str, float], shares: Mapping[str, float], size: float) -> dict[str, float]:
    """Tokens of each class in a mix of ``size``: classes with too few give all, and the others fill their place."""
    whole: set[str] = set()
    while True:
        free = sum(s for c, s in shares.items() if c not in whole)
        left = size - sum(have[c] for c in whole)
        goal = {c: have[c] if c in whole else left * s / free for c, s in shares.items()}
        short = {c for c in goal if c not in whole and goal[c] > have[c]}
        if not short:
            return goal
        whole |= short


def mix_size(have: Mapping[str, float], shares: Mapping[str, float]) -> float:
    """The greatest mix for which all classes have enough tokens, but for some with small targets.

    Classes that are scarcest for their target may lack tokens, as long as they hold
    no more than ``MAY_LACK`` of the targets together.  However scarce they are, the
    size does not depend on it, and it never jumps as a class grows.
    """
    lacking = 0.0
    for size, share in sorted((have[c] / share, share) for c, share in shares.items() if share):
        lacking += share
        if lacking > MAY_LACK + 1e-9:
            return size
    return math.inf


def probabilities(
    tokens: Mapping[tuple[str, ...], float], targets: Targets,
) -> tuple[dict[tuple[str, ...], float], dict[tuple[str, str], tuple[float, float]]]:
    """The share to keep of each combination of classes, and the targets that cannot be met.

    The mix is as large as :func:`mix_size` allows; classes that lack tokens for it are
    kept whole.  Missed targets are named by column and class, with the share reached and
    the one wanted.
    """
    total = sum(tokens.values())
    wanted = wanted_shares(tokens, targets)
    have = [margin(tokens, axis) for axis in range(len(wanted))]
    size = min([total, *map(mix_size, have, wanted)])
    while True:
        goals = [supplied(h, shares, size) for h, shares in zip(have, wanted)]
        keep = fit(tokens, goals, 1.0)
        kept = {cell: n * keep[cell] for cell, n in tokens.items()}
        got = [margin(kept, axis) for axis in range(len(wanted))]
        met = all(abs(g[c] - n) <= MISSED * n for g, goal in zip(got, goals) for c, n in goal.items())
        if met or 0.98 * size < LEAST_MIX * total:
            break
        size *= 0.98        # some combination has too few tokens for a mix of this size
    reached = sum(kept.values()) or 1.0
    return keep, {(column, c): (g[c] / reached, s) for column, g, shares in zip(targets, got, wanted)
                  for c, s in shares.items() if abs(g[c] / reached - s) > 2 * MISSED * s}


def calibrated(docs: DataFrame, targets: Targets, tokens: Column, seed: int = SEED) -> DataFrame:
    """``docs`` with ``n_tokens``, ``probability`` and ``kept``.

    The kept tokens meet the targets in expectation and no document is repeated.
    Classes that are too small for their target are kept whole, and a warning
    names all targets that are missed.
    Whether one is kept depends on its ``doc_id`` alone: reruns agree, and rows
    with equal ids share their fate.  Null classes and those without a target are
    one class; texts without tokens take the factor of their class.  The driver
    sees one total for each combination of named classes, whose number the
    targets bound.  Columns of ``docs`` that are named like the results are replaced.
    """
    margins = [f"_{column}" for column in targets]
    classed = docs.withColumn("n_tokens", tokens.cast("long"))
    for margin, (column, shares) in zip(margins, targets.items()):
        classed = classed.withColumn(margin, margin_class(column, shares))
    totals = {tuple(r[:-1]): float(r[-1]) for r in classed.groupBy(*margins).agg(F.sum("n_tokens")).collect()}
    keep, missed = probabilities(totals, targets)
    for (column, name), (share, wanted) in missed.items():
        log.warning("%s %s gets %.4f of all tokens instead of %.4f", column, name, share, wanted)
    table = F.create_map(*[F.lit(v) for cell, p in keep.items() for v in ("\n".join(cell), p)]) \
        if keep else F.lit(None).cast("map<string,double>")
    chance = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 30)) / float(1 << 30)
    return (
        classed.withColumn("probability", F.element_at(table, F.concat_ws("\n", *margins)))
        .withColumn("kept", chance < F.col("probability"))
        .drop(*margins)
    )


def word_count(text: Column) -> Column:
    """Words of a text, the measure of tokens used for mixing."""
    return F.size(F.filter(F.split(text, WORD_SPACE), lambda w: w != ""))


def with_mix(docs: DataFrame, targets: Targets = CORPUS_TARGETS) -> DataFrame:
    """``docs`` with their topic and the columns of :func:`calibrated`."""
    return calibrated(docs.withColumn("topic", topic_of(F.col("text"))), targets, word_count(whole_text()))


def mixed(docs: DataFrame, targets: Targets = CORPUS_TARGETS) -> DataFrame:
    """The documents that the mix keeps, with their own columns only."""
    own = docs.select(F.struct("*").alias("row"), "doc_id", "text", "source", "lang")
    return with_mix(own, targets).where("kept").select("row.*")


def document_mix(spark: SparkSession, source: str) -> DataFrame:
    """Probability and fate of every document in the mixed corpus."""
    return with_mix(documents(spark, source)).select(
        "doc_id", "source", "lang", "topic", "n_tokens", "probability", "kept")
