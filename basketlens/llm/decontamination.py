"""Finding benchmark passages in training documents, by winnowed fingerprints.

Every run of ten words, hashed in shorter runs, is represented by the least of
its hashes.  A text keeps only those least hashes, about two for seven words, and
two texts that share ten words in a row share at least one of them.  Documents
and benchmark items are joined on these few hashes.  Around each hit, the whole
passage is then compared word by word, so that chance hits drop out.
"""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.corpus import documents, let, stored, whole_text

PASSAGE = 10            # words in a row that must not be shared
# between words, which are letters, digits and all characters beyond ASCII
NO_WORD = "[\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+"
KIND = "array<struct<length:int,start:int,passage:string>>"
PLACES = 64             # places are told apart within as many runs, more than a passage has


def words_of(column: str = "text") -> Column:
    """The words of a text, A to Z in lower case."""
    return F.array_remove(F.split(F.translate(whole_text(column), ascii_uppercase, ascii_lowercase), NO_WORD), "")


def word_hashes(column: str = "text") -> Column:
    """A hash of each word, which ignores the case of all letters and so is quicker."""
    return F.transform(F.array_remove(F.split(whole_text(column), NO_WORD), ""), lambda w: F.xxhash64(F.lower(w)))


def numbers(first: Column, last: Column) -> Column:
    """All whole numbers from ``first`` to ``last``, none if that is smaller."""
    return F.when(last >= first, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))


def run_length(passage: int) -> int:
    """Words of the hashed runs within a passage."""
    return (passage + 1) // 2


def joined(values: Column, width: int, join: Callable[..., Column]) -> Column:
    """``join`` of each value and the ``width - 1`` after it, from overlapping halves; the last ones lack some."""
    if width == 1:
        return values
    half = (width + 1) // 2
    return let(joined(values, half, join), lambda part: F.transform(
        part, lambda x, i: join(x, F.get(part, i + (width - half)))))


def fingerprints(hashes: Column, passage: int) -> Column:
    """Hash and place of the run with the least hash in each passage of ``passage`` words, each once.

    A run's number is its hash with the place, modulo ``PLACES``, as its last bits,
    so that the least number of a passage tells both.
    """
    length = run_length(passage)
    runs = F.transform(joined(hashes, length, F.xxhash64), lambda x, i: x.bitwiseAND(-PLACES).bitwiseOR(i.bitwiseAND(PLACES - 1)))

    def fresh(least: Column) -> Column:
        changed = F.filter(numbers(F.lit(0), F.size(least) - passage),
                           lambda i: (i == 0) | (F.get(least, i) != F.get(least, i - 1)))
        return F.transform(changed, lambda i: F.struct(
            F.get(least, i).bitwiseAND(-PLACES).alias("hash"),
            (i + F.pmod(F.get(least, i) - i, F.lit(PLACES))).cast("int").alias("place")))

    return let(joined(runs, passage - length + 1, F.least), fresh)


def passages(words: Column, passage: int, starts: Column) -> Column:
    """The passages that begin at the given words, as texts."""
    return F.transform(starts, lambda i: F.struct(F.lit(passage).alias("length"), i.alias("start"), F.concat_ws(
        " ", *[F.get(words, i + k) for k in range(passage)]).alias("passage")))


def benchmark_passages(benchmark: DataFrame, longest: int) -> DataFrame:
    """Every different passage of the benchmark: its text, number of words, fingerprint and items."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), words_of().alias("words"))
    size = F.size("words")
    whole = F.concat(*[F.when(size == n, passages(F.col("words"), n, F.array(F.lit(0)))).otherwise(
        F.array().cast(KIND)) for n in range(1, longest)], F.when(size >= longest, passages(
            F.col("words"), longest, numbers(F.lit(0), size - longest))).otherwise(F.array().cast(KIND)))
    found = items.select("item", F.inline(whole)).groupBy("passage", "length").agg(F.collect_set("item").alias("items"))
    return found.withColumn("hash", F.coalesce(*[F.when(F.col("length") == n, fingerprints(
        word_hashes("passage"), n)[0]["hash"]) for n in range(1, longest + 1)]))


def contamination(docs: DataFrame, benchmark: DataFrame, longest: int = PASSAGE) -> DataFrame:
    """``doc_id`` and the benchmark passages in each document.

    A passage is ``longest`` words in a row of an item, or a whole shorter item.
    ``n_words``: words of the document; ``n_hit``: those inside a passage;
    ``n_items``: items with such passages; ``items_sha256``: digest of their
    sorted ids, joined by commas; ``contaminated``: whether there are any.

    Null and empty texts have no words and no hits, nor do empty items.  Items
    without an id count as hits but not as items.  Repeated documents each get
    their row; repeated items count once.  No documents give no rows, and
    without a benchmark all are clean.  Other columns are ignored.
    """
    known = stored(benchmark_passages(benchmark, longest))
    lengths = [row.length for row in known.select("length").distinct().collect()] or [longest]      # at most ``longest``
    texts = docs.select("doc_id", F.xxhash64("text").alias("version"), "text")
    key = ["doc_id", "version"]

    def same(a: DataFrame, b: DataFrame) -> Column:
        return a["doc_id"].eqNullSafe(b["doc_id"]) & (a["version"] == b["version"])

    prints = F.concat(*[F.transform(fingerprints(F.col("words"), n), lambda p: F.struct(
        F.lit(n).alias("length"), p["hash"].alias("hash"), p["place"].alias("place"))) for n in lengths])
    every = stored(texts.select(*key, word_hashes().alias("words")).select(
        *key, F.size("words").cast("long").alias("n_words"), prints.alias("prints")))
    hits = stored(
        every.select(*key, F.inline("prints"))
        .join(known.select("length", "hash").distinct(), ["length", "hash"], "left_semi")
        .groupBy(*key).agg(F.collect_set(F.struct("length", "place")).alias("places")))

    # a hit extends to all passages that hold its run
    near = texts.join(hits, same(texts, hits)).select(hits["*"], words_of().alias("words"))
    around = F.concat(*[passages(F.col("words"), n, F.array_distinct(F.flatten(F.transform(
        F.filter("places", lambda p: p["length"] == n),
        lambda p: numbers(F.greatest(p["place"] - (n - run_length(n)), F.lit(0)), F.least(p["place"], F.size("words") - n))
    )))) for n in lengths])
    inside = F.flatten(F.transform(
        F.collect_set(F.struct("start", "length")), lambda p: F.sequence(p["start"], p["start"] + p["length"] - 1)))
    result = (
        near.select(*key, F.inline(around)).join(known.select("length", "passage", "items"), ["length", "passage"])
        .groupBy(*key).agg(F.size(F.array_distinct(inside)).cast("long").alias("n_hit"),
                           F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")))

    items = F.coalesce(result["items"], F.array().cast("array<string>"))
    hit = F.coalesce(result["n_hit"], F.lit(0).cast("long"))
    return every.join(result, same(every, result), "left").select(
        every["doc_id"], "n_words", hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def clean_documents(docs: DataFrame, benchmark: DataFrame, longest: int = PASSAGE) -> DataFrame:
    """The documents without any benchmark passage, with their own columns; rows without an id all stay."""
    found = contamination(docs, benchmark, longest).where("contaminated").select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def contaminated_documents(spark: SparkSession, source: str) -> DataFrame:
    """Benchmark passages of ten words or more in every document."""
    return contamination(documents(spark, source), spark.read.parquet(f"{source}/benchmark.parquet"))
