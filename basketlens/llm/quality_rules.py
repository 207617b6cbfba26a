"""Heuristic quality rules, evaluated as a short-circuit cascade.

A document is kept if it passes every rule.  A sample shows how often each rule
rejects and how long it takes.  The rules are then chained in order of
rejections per cost, so that most bad documents fail at the first conditions
and never reach the dear ones.  The order changes the cost only, never the
verdict.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.corpus import WORD_SPACE, documents, let, whole_text

SAMPLE_ROWS = 1000      # documents on which rules are timed; they decide the order alone
SYMBOLS = "[#*$%&|<>]"
SPACES = " \t\n\x0b\f\r"


@dataclass(frozen=True)
class Rule:
    """A document fails the rule if the SQL condition ``rejects`` holds.

    The condition may read the text as ``_text`` and its words as ``_words``,
    and all columns of :func:`measured`.
    """

    name: str
    rejects: str


# The first two follow from counts that are reported anyway.
BASE_RULES = (
    Rule("too_short", "n_words < 50"),
    Rule("repetitive", "100 * n_repeat_words > 50 * n_words"),
)
RULES = (
    Rule("symbols", "n_symbols > 0.1 * n_words"),
    Rule("word_length", "word_chars not between 2 * n_words and 20 * n_words"),
    Rule("repeated_lines", "n_dup_lines > 0.5 * size(split(_text, '\\n'))"),
    Rule("capitals", "regexp_count(_text, '[A-Z]') > 0.3 * word_chars"),
    Rule("exclamations", "regexp_count(_text, '!!') > 0.1 * n_words"),
    Rule("few_distinct_words", "size(array_distinct(_words)) < 0.5 * sqrt(n_words)"),
)


def repeated_window_words(words: Column) -> Column:
    """Words of an array that lie in a three-word window occurring twice or more.

    Each window becomes one number: its hash, with its place in as many low bits
    as the text's length needs.  In sorted order, equal windows stand side by side.
    """
    def places(hashes: Column, bits: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(0), F.size(hashes) - 3), lambda i: F.call_function(
            "shiftleft", F.xxhash64(F.get(hashes, i), F.get(hashes, i + 1), F.get(hashes, i + 2)), bits).bitwiseOR(i))

        def same(x: Column, y: Column) -> Column:
            return F.coalesce(F.call_function("shiftrightunsigned", x.bitwiseXOR(y), bits) == 0, F.lit(False))

        repeated = let(F.sort_array(windows), lambda s: F.filter(
            s, lambda x, k: same(x, F.get(s, k - 1)) | same(x, F.get(s, k + 1))))
        starts = F.transform(repeated, lambda x: x.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1))
        return F.flatten(F.transform(starts, lambda i: F.array(i, i + 1, i + 2)))

    covered = let(F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: let(
        F.length(F.bin(F.size(hashes))), lambda bits: F.size(F.array_distinct(places(hashes, bits)))))
    return F.when(F.size(words) > 3, covered).otherwise(0).cast("long")


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` with counts over each whole text, its text and words as ``_text`` and ``_words``.

    ``n_words``: strings between white space; ``word_chars``: code points in
    them; ``n_symbols``: characters of ``SYMBOLS``; ``n_dup_lines``: lines with a
    word that equal an earlier one; ``n_repeat_words``: words in three-word
    windows found twice or more.
    """
    lines = F.filter(F.split("_text", "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    return (
        docs.withColumn("_text", whole_text())
        .withColumn("_words", F.filter(F.split("_text", WORD_SPACE), lambda w: w != ""))
        .withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("word_chars", F.length(F.array_join("_words", "")).cast("long"))
        .withColumn("n_symbols", F.regexp_count("_text", F.lit(SYMBOLS)).cast("long"))
        .withColumn("n_dup_lines", let(lines, lambda s: F.size(s) - F.size(F.array_distinct(s))).cast("long"))
        .withColumn("n_repeat_words", repeated_window_words(F.col("_words")))
    )


def cascade(docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """The rules by falling rejections per second, as measured on a sample of at most ``sample_rows``.

    Ties keep the given order, as do all rules if there are no documents.
    """
    sample = measured(docs.select("text").limit(sample_rows)).persist()
    sample.count()
    value = {}
    for rule in rules:
        began = time.perf_counter()
        rejected = sample.where(rule.rejects).count()
        value[rule] = rejected / (time.perf_counter() - began)
    sample.unpersist()
    return sorted(rules, key=lambda rule: value[rule], reverse=True)


def judged(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``docs`` with the counts of :func:`measured`, ``base_failed`` and ``kept``.

    ``base_failed`` holds for texts that are too short or too repetitive; ``kept``
    holds for those that pass these and all other rules.  A null or empty text
    has no words and is not kept.  Equal rows get equal verdicts; no documents
    give no rows.  All columns of ``docs`` stay, except that columns named like
    the results are replaced.
    """
    fails = [F.expr(rule.rejects) for rule in cascade(docs, rules)]
    return (
        measured(docs)
        .withColumn("base_failed", reduce(or_, (F.expr(rule.rejects) for rule in BASE_RULES)))
        .withColumn("kept", ~reduce(or_, fails, F.col("base_failed")))      # OR stops at the first that holds
        .drop("_text", "_words")
    )


def passing(docs: DataFrame) -> DataFrame:
    """The documents that pass all rules, with their own columns only."""
    verdict = judged(docs.select(F.struct("*").alias("row"), F.col("text").alias("text")))
    return verdict.where("kept").select("row.*")


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Counts and verdict for every document."""
    return judged(documents(spark, source)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
