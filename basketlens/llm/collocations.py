"""Collocations: phrases whose words stand together far more often than apart.

Every word starts a suffix: itself and the words after it, up to the length of
the longest phrase.  Suffixes are counted within a stretch of text and sent to
tasks by their leading words.  There a three-way quicksort parts the pointers to
them word by word.  Suffixes that are equal so far form a partition, and its size
is the count of a phrase.  Partitions below the least count are abandoned at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.llm.corpus import documents, grouped, rows_in, stored, whole_text
from basketlens.llm.hashing import prefix_sums, scramble, slice_hashes

LEAST = 10              # occurrences of a phrase
WORDS = 3               # of the longest phrase
TOP = 2000              # phrases reported for each language
STRETCH = 1 << 22       # bytes of text whose suffixes are counted before they are sent
MOST_TOKENS = 2_000_000         # tokens whose suffixes are counted at a time; its cube fits 63 bits
ROUTE = 400_000         # suffixes that a task sorts at a time, about
SAMPLE_ROWS = 2000      # documents that tell which leading words are too common for one task

END = b"\xff"           # follows the last word of a piece; no text in UTF-8 has this byte
_CLEAN = bytes(10 if c in b".,;:!?\n\x0b\x0c\r" else 32 if c == 9 else c + 32 if 65 <= c <= 90 else c for c in range(256))


def tokens_of(text: bytes) -> list[bytes]:
    """The words of a text in order, with ``END`` after each piece."""
    return text.translate(_CLEAN).replace(b"\n", b" \xff ").split() + [END] * WORDS


class Suffixes:
    """The distinct suffixes that start at the first ``most`` tokens.

    ``words`` holds their words as numbers in ``vocabulary``, ``counts`` how often each occurs.
    """

    def __init__(self, tokens: list[bytes], most: int):
        coded = pa.array(tokens + [END], pa.binary()).dictionary_encode()
        self.vocabulary = coded.dictionary
        ids = coded.indices.to_numpy().astype(np.int64)
        size, end = len(self.vocabulary), ids[-1]
        starts = np.flatnonzero(ids[:min(most, len(tokens) - WORDS)] != end)
        ended, key = np.zeros(len(starts), bool), np.zeros(len(starts), np.int64)
        for i in range(WORDS):
            word = ids[starts + i]
            word[ended] = end
            ended |= word == end
            key = key * size + word         # fits, as there are at most MOST_TOKENS different words
        key, self.counts = np.unique(key, return_counts=True)
        self.words = np.column_stack([key // size ** (WORDS - 1 - i) % size for i in range(WORDS)])

    def prefix_hashes(self, lang: str) -> np.ndarray:
        """One hash for each number of leading words, the language included."""
        raw = np.frombuffer(self.vocabulary.buffers()[2] or b"", np.uint8)
        edges = np.frombuffer(self.vocabulary.buffers()[1], np.int32)[:len(self.vocabulary) + 1].astype(np.int64)
        hashes = slice_hashes(prefix_sums(raw), edges[:-1], edges[1:])
        name = np.frombuffer(lang.encode("utf-8", "replace"), np.uint8)
        total = np.full(len(self.words), slice_hashes(prefix_sums(name), np.array([0]), np.array([len(name)]))[0])
        out = np.empty(self.words.shape, np.uint64)
        for i in range(WORDS):
            total = scramble(total + hashes[self.words[:, i]])
            out[:, i] = total
        return out


def by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Suffixes]]:
    """Suffixes of texts of one language, over stretches of about ``STRETCH`` bytes; documents never join."""
    held: dict[str, list[bytes]] = {}
    size = 0

    def release() -> Iterator[tuple[str, Suffixes]]:
        for lang, texts in held.items():
            tokens = tokens_of(b"\n".join(texts))
            for start in range(0, len(tokens) - WORDS, MOST_TOKENS):
                found = Suffixes(tokens[start:start + MOST_TOKENS + WORDS], MOST_TOKENS)
                if len(found.words):
                    yield lang, found

    for batch in rows_in(batches, 64):
        texts = batch.column(1).cast(pa.binary()).to_pylist()
        for lang, text in zip(batch.column(0).to_pylist(), texts):
            held.setdefault(lang, []).append(text)
            size += len(text)
        if size >= STRETCH:
            yield from release()
            held, size = {}, 0
    yield from release()


def loads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many suffixes begin with each prefix; prefix 0 stands for all."""
    for lang, found in by_language(batches):
        for column in found.prefix_hashes(lang)[:, :-1].T:
            prefix, n = np.unique(column.view(np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(prefix), pa.array(n)], ["prefix", "n"])
        yield pa.RecordBatch.from_arrays([pa.array([0]), pa.array([len(found.words)])], ["prefix", "n"])


def routing(texts: DataFrame) -> tuple[int, np.ndarray]:
    """The number of routes, and the prefixes with over a quarter of one, both estimated on a sample.

    They decide only where suffixes are sorted, never what is counted.
    """
    rows = texts.count()
    share = min(1.0, SAMPLE_ROWS / max(rows, 1))
    load = texts.sample(share, seed=1).mapInArrow(loads, "prefix long, n long").groupBy("prefix").agg(F.sum("n").alias("n"))
    load = stored(load)
    total = (load.where("prefix = 0").agg(F.sum("n")).first()[0] or 0)
    routes = int(total / share / ROUTE) + 1
    common = load.where((F.col("prefix") != 0) & (F.col("n") > total / routes / 4)).select("prefix").collect()
    return routes, np.array([row.prefix for row in common], np.int64).view(np.uint64)


def sent(batches: Iterator[pa.RecordBatch], routes: int, common: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Counted suffixes, packed by route.

    A suffix goes where its first word says, unless too many suffixes share that
    one; then the second counts as well, and so on.  ``whole`` tells how many
    leading words chose the route: groups by fewer words have parts elsewhere.
    """
    for lang, found in by_language(batches):
        prefixes = found.prefix_hashes(lang)
        whole = np.ones(len(prefixes), np.int64)
        for i in range(WORDS - 1):
            whole += (whole == i + 1) & np.isin(prefixes[:, i], common)
        route = (prefixes[np.arange(len(prefixes)), whole - 1] % np.uint64(routes)).astype(np.int64)
        order = np.lexsort([whole, route])
        place = route[order] * (WORDS + 1) + whole[order]
        edges = np.flatnonzero(np.append(True, place[1:] != place[:-1])).tolist() + [len(order)]
        spelt = found.vocabulary.to_pylist()
        used, number = np.zeros(len(spelt), bool), np.empty(len(spelt), np.int32)
        rows = []
        for start, stop in zip(edges, edges[1:]):
            words = found.words[order[start:stop]].T
            used[words] = True
            mine = np.flatnonzero(used)
            used[mine], number[mine] = False, np.arange(len(mine))
            rows.append((int(route[order[start]]), lang, int(whole[order[start]]), b" ".join([spelt[i] for i in mine.tolist()]),
                         number[words].tobytes(), found.counts[order[start:stop]].astype(np.int32).tobytes()))
        names = ["route", "lang", "whole", "vocabulary", "suffixes", "counts"]
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], names)


def equal_partitions(words: np.ndarray, counts: np.ndarray, whole: np.ndarray, least: int,
                     seed: int = 5) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Phrases with their counts, by a three-way quicksort of pointers to suffixes.

    All partitions take a step at once: each is parted into the pointers whose
    next word is less than, equal to or greater than that of a random one.  Equal
    ones are a phrase and go on to their next word.  Partitions of fewer than
    ``least`` are abandoned, unless other tasks may hold the rest of a group:
    ``whole`` tells from which depth on groups are complete.  Yields a pointer
    to each phrase found, its count, and its number of columns of ``words``; a
    negative word ends a suffix.
    """
    for level in range(words.shape[1]):         # a phrase is at most as frequent as its last word
        word = words[:, level]
        rare = np.bincount(word + 1, counts)[word + 1] < least
        words[rare & (whole <= level + 1), level:] = -1
    mixed = np.random.default_rng(seed).permutation(len(words))
    words, counts, whole = words[mixed], counts[mixed], whole[mixed]
    at = np.arange(len(words), dtype=np.int32)
    part, depth = np.zeros(len(at), np.int32), np.zeros(1, np.int32)
    while True:
        value = words[at, depth[part]]
        going = value >= 0
        at, part, value = at[going], part[going], value[going]
        if not len(at):
            return
        there = np.zeros(len(depth), bool)
        there[part] = True
        part, depth = (np.cumsum(there, dtype=np.int32) - 1)[part], depth[there]
        some = np.empty(len(depth), np.int32)
        some[part] = np.arange(len(at))                 # the last pointer of each partition, a random one
        part = 3 * part + 1 + np.sign(value - value[some][part])
        total = np.bincount(part, counts[at], 3 * len(depth))
        depth = np.repeat(depth, 3)
        kept = total >= least
        kept[part[whole[at] > depth[part] + 1]] = True
        equal = np.arange(len(depth)) % 3 == 1
        some = at[some]
        for level in range(words.shape[1]):
            found = np.flatnonzero(kept & equal & (depth == level))
            yield mixed[some[found // 3]], total[found].astype(np.int64), level + 1
        depth += equal
        stays = (kept & (depth < words.shape[1]))[part]
        at, part = at[stays], part[stays]


def phrase_counts(route: pa.Table, least: int) -> Iterator[pa.RecordBatch]:
    """``lang``, ``phrase``, its number of words and its count, for all suffixes of a route."""
    langs = route["lang"].combine_chunks().dictionary_encode()
    sizes = np.array([len(c) // 4 for c in route["counts"].to_pylist()])
    counts = np.frombuffer(b"".join(route["counts"].to_pylist()), np.int32)
    vocabularies = [v.split(b" ") for v in route["vocabulary"].to_pylist()]
    coded = pa.array(chain.from_iterable(vocabularies), pa.binary()).dictionary_encode()
    spelt = coded.dictionary.to_pylist()
    number = coded.indices.to_numpy()
    if END in spelt:
        number = np.where(number == spelt.index(END), -1, number)
    first = np.cumsum([0, *map(len, vocabularies)])
    ids = np.concatenate([number[start + np.frombuffer(suffixes, np.int32).reshape(WORDS, -1)]
                          for start, suffixes in zip(first, route["suffixes"].to_pylist())], axis=1)
    words = np.column_stack([np.repeat(langs.indices.to_numpy(), sizes), ids.T])
    whole = np.repeat(route["whole"].to_numpy(), sizes) + 1
    names = langs.dictionary.to_pylist()
    for some, total, columns in equal_partitions(words, counts, whole, least):
        if len(some):
            phrases = [b" ".join(map(spelt.__getitem__, row)).decode() for row in words[some, 1:columns].tolist()]
            yield pa.RecordBatch.from_arrays([
                pa.array([names[i] for i in words[some, 0].tolist()], pa.string()), pa.array(phrases, pa.string()),
                pa.array(np.full(len(some), columns - 1, np.int32)), pa.array(total)], ["lang", "phrase", "words", "n"])


def frequent_phrases(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """``lang``, ``phrase``, ``words`` and ``n`` of all phrases of up to three words that occur ``least`` times.

    The empty phrase of a language counts all its words.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), whole_text().alias("text"))
    routes, common = routing(texts)
    packed = texts.mapInArrow(partial(sent, routes=routes, common=common),
                              "route long, lang string, whole long, vocabulary binary, suffixes binary, counts binary")
    counted = grouped(packed, ["route"], partial(phrase_counts, least=least), "lang string, phrase string, words int, n long")
    return (counted.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))
            .where((F.col("n") >= least) | (F.col("words") == 0)))


def part_of(phrase: Column, first: Column, size: Column) -> Column:
    """``size`` words of a phrase from word ``first`` (from 1)."""
    return F.array_join(F.slice(F.split(phrase, " "), first, size), " ")


def collocations(docs: DataFrame, least: int = LEAST, top: int = TOP) -> DataFrame:
    """The strongest phrases of two or three words of each language.

    Words are lower-cased (A to Z) and never join across ``.,;:!?`` or line
    breaks.  A phrase that occurs ``a`` times is cut into two parts with counts
    ``l`` and ``r`` where ``score``, a million times a*a/(l*r), is least.  Phrases
    that lie inside a longer one with at least half their count are left out.
    ``n`` counts all words of the language; ``rank`` orders by score, count and
    phrase, up to ``top``.  A null language is ``und``; null and empty texts have
    no words; repeated rows count each time; no documents give no rows.  Other
    columns are ignored.
    """
    counts = stored(frequent_phrases(docs, least))
    candidates = counts.where("words > 1").withColumnRenamed("n", "a")

    part = counts.where("words > 0").select("lang", F.col("phrase").alias("part"), "n")
    cuts = (
        candidates.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
        .withColumn("first", part_of(F.col("phrase"), F.lit(1), F.col("cut")))
        .withColumn("rest", part_of(F.col("phrase"), F.col("cut") + 1, F.col("words") - F.col("cut")))
        .join(part.withColumnsRenamed({"part": "first", "n": "l"}), ["lang", "first"])
        .join(part.withColumnsRenamed({"part": "rest", "n": "r"}), ["lang", "rest"])
    )
    exact = {c: F.col(c).cast("decimal(15,0)") for c in "alr"}      # products may pass 64 bits
    cuts = cuts.select("lang", "phrase", "a", "l", "r", "cut", F.call_function(
        "div", F.lit(1_000_000).cast("decimal(7,0)") * exact["a"] * exact["a"], exact["l"] * exact["r"]).alias("score"))
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("weakest"))

    inside = (
        candidates.where("words > 2")
        .withColumn("size", F.explode(F.sequence(F.lit(2), F.col("words") - 1)))
        .withColumn("start", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)))
        .groupBy("lang", part_of(F.col("phrase"), F.col("start"), F.col("size")).alias("phrase"))
        .agg(F.max("a").alias("longer"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        weakest.join(inside, ["lang", "phrase"], "left").where("longer is null or 100 * longer < 50 * a")
        .select("lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.score")
        .withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
        .join(counts.where("words = 0").select("lang", "n"), "lang")
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )


def document_collocations(spark: SparkSession, source: str) -> DataFrame:
    """The 2,000 strongest phrases of each language of the documents."""
    return collocations(documents(spark, source))
