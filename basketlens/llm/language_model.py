"""Scoring texts with an n-gram language model smoothed by deleted interpolation.

The model mixes three estimates of the next word: from the word before it, from
its own frequency, and an equal share for every word.  Every pair of neighbouring
words has its own count.  How much each estimate counts depends on how often the
word before was seen; expectation maximisation learns it from the pairs of a part
of the training texts that was held back from the estimates.

Texts are taken in blocks.  Each block asks once for the counts of its different
words and pairs, so that neither a token nor a common word is ever sent by itself.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.corpus import documents, grouped, rows_in, stored, whole_text
from basketlens.llm.hashing import sequence_hashes, word_hashes
from basketlens.session import shuffle_partitions

END = np.uint64(0)              # the token that closes every text
FREQUENT = 1 << 21              # how frequent the borders between ranges of keys are: one for so many tokens
PRIOR = 0.1                     # added to each count in the base score
TOKENS_AT_ONCE = 2_000_000
HELD_OUT, HELD_BACK, LEARNT = 0, 1, 2       # folds: not learnt from at all, used only for the mixture, and all others
SIZES = 64                      # a count's size is its number of binary digits
STEPS = 4                       # likelihoods within this part of an octave are learnt from as one

BLOCK = "block long, fold int, size long, ids array<long>, lengths array<long>, words binary, at binary"
ASKED = "pair int, part int, block long, fold int, keys binary, n binary"
ANSWERED = "pair int, part int, block long, n binary, early binary, distinct long"


def names(schema: str) -> list[str]:
    return [c.split()[0] for c in schema.split(", ")]


def tokens_of(text: str) -> np.ndarray:
    return np.append(word_hashes(text), END)


def pairs_of(words: np.ndarray) -> np.ndarray:
    """One hash for each word with the one before it; a text begins after an end."""
    return sequence_hashes(np.append(words[-1:], words), 2)


def packed(numbers: np.ndarray) -> bytes:
    """Whole numbers as compressed bytes: all lowest bytes first, then all next ones, so that unused ones take no room."""
    raw = numbers.astype(np.uint64).view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(numbers).to_bytes(8, "little") + pa.compress(raw, "zstd", asbytes=True)


def unpacked(data: bytes) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    raw = np.frombuffer(pa.decompress(data[8:], 8 * size, "zstd"), np.uint8)
    return np.ascontiguousarray(raw.reshape(8, size).T).view(np.uint64).ravel()


def packed_keys(keys: np.ndarray) -> bytes:
    """Sorted keys as the steps between them, which are shorter."""
    return packed(np.diff(keys, prepend=np.uint64(0)))


def unpacked_keys(data: bytes) -> np.ndarray:
    return np.cumsum(unpacked(data))


def folded(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and a fold that depends on ``doc_id`` alone; a null one is for training."""
    fold = F.least(F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10, F.lit(LEARNT)), F.lit(LEARNT)).cast("int")
    return docs.select("doc_id", whole_text().alias("text"), fold.alias("fold"))


def in_blocks_of_tokens(texts: DataFrame) -> DataFrame:
    """Texts of one fold together: their different words, sorted, and the place of each token among these."""
    def block(fold: int, ids: list, held: list[np.ndarray]) -> pa.RecordBatch:
        words, at = np.unique(np.concatenate(held), return_inverse=True)
        row = [uuid.uuid4().int >> 65, fold, len(at), ids, [len(h) for h in held], packed_keys(words), packed(at)]
        types = [pa.int64(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array([c], t) for c, t in zip(row, types)], names(BLOCK))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = {fold: ([], []) for fold in (HELD_OUT, HELD_BACK, LEARNT)}
        size = dict.fromkeys(waiting, 0)
        for batch in rows_in(batches):
            for doc, text, fold in zip(*(c.to_pylist() for c in batch.columns)):
                ids, held = waiting[fold]
                ids.append(doc)
                held.append(tokens_of(text))
                size[fold] += len(held[-1])
                if size[fold] > TOKENS_AT_ONCE:
                    yield block(fold, ids, held)
                    waiting[fold], size[fold] = ([], []), 0
        for fold, (ids, held) in waiting.items():
            if ids:
                yield block(fold, ids, held)

    return texts.select("doc_id", "text", "fold").mapInArrow(run, BLOCK)


def asked(blocks: DataFrame, ranges: int) -> DataFrame:
    """The different words and pairs of each block with how often they occur there, one row for each range of keys."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, fold, words, at in zip(*(c.to_pylist() for c in batch.columns)):
                tokens = unpacked_keys(words)[unpacked(at)]
                for pair in (0, 1):
                    keys, n = np.unique(pairs_of(tokens) if pair else tokens, return_counts=True)
                    part = (keys >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
                    first = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
                    slices = list(zip(first.tolist(), [*first[1:].tolist(), len(keys)]))
                    same = [pa.array(np.full(len(first), c, t)) for c, t in ((pair, np.int32), (block, np.int64), (fold, np.int32))]
                    yield pa.RecordBatch.from_arrays(
                        [same[0], pa.array(part[first].astype(np.int32)), *same[1:],
                         pa.array([packed_keys(keys[a:b]) for a, b in slices], pa.binary()),
                         pa.array([packed(n[a:b]) for a, b in slices], pa.binary())], names(ASKED))

    return blocks.select("block", "fold", "words", "at").mapInArrow(run, ASKED)


def answered(questions: DataFrame) -> DataFrame:
    """For every row asked, how often its keys occur in all training texts.

    ``early``, for texts that are held back: how often in those that are not;
    ``distinct``: different keys in the training texts, in one row of each range.
    """
    def each(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        keys = [unpacked_keys(k) for k in rows["keys"].to_pylist()]
        ends = np.cumsum([len(k) for k in keys])
        n, fold = np.concatenate([unpacked(k) for k in rows["n"].to_pylist()]), rows["fold"].to_numpy()
        found, at = np.unique(np.concatenate(keys), return_inverse=True)
        own = np.repeat(fold, np.diff(ends, prepend=0))
        early, late = (np.bincount(at, n * (own == f), len(found)).astype(np.int64) for f in (LEARNT, HELD_BACK))
        total, at = early + late, np.split(at, ends[:-1])
        distinct = [np.count_nonzero(total), *[None] * (len(at) - 1)]
        yield pa.RecordBatch.from_arrays(
            [*(rows[c].combine_chunks() for c in ("pair", "part", "block")), pa.array([packed(total[a]) for a in at], pa.binary()),
             pa.array([packed(early[a]) if f == HELD_BACK else None for a, f in zip(at, fold)], pa.binary()),
             pa.array(distinct, pa.int64())], names(ANSWERED))

    return grouped(questions, ["pair", "part"], each, ANSWERED)


def token_counts(rows: pa.Table) -> tuple[dict, np.ndarray, np.ndarray, np.ndarray]:
    """A block and the counts of each token's word, of the word before it and of both together."""
    block = rows.filter(pc.is_valid(rows["at"])).to_pylist()[0]
    answers = rows.filter(pc.is_valid(rows["part"])).sort_by([("pair", "ascending"), ("part", "ascending")])
    found = np.concatenate([unpacked(n) for n in answers["n"].to_pylist()]).astype(np.int64)
    words, at = unpacked_keys(block["words"]), unpacked(block["at"])
    n = found[at]
    return block, n, np.roll(n, 1), found[len(words) + np.unique(pairs_of(words[at]), return_inverse=True)[1]]


def learn_mix(held_back: DataFrame, answers: DataFrame, tokens: int, distinct: int, rounds: int = 50) -> np.ndarray:
    """Weights of the three estimates after a word, by the size of its count.

    ``answers`` and ``tokens`` count the texts that are not held back.
    """
    def each(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        _, n, before, follow = token_counts(rows)
        likely = follow / np.maximum(before, 1), n / tokens
        cell = np.frexp(before)[1].astype(np.int64)
        for c in likely:
            cell = cell << 10 | np.where(c > 0, np.rint(np.log2(np.where(c > 0, c, 1)) * STEPS), 1).astype(np.int64) + 512
        cells, at, size = np.unique(cell, return_inverse=True, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (cells, *(np.bincount(at, c) for c in likely), size)],
                                         ["cell", "after", "alone", "n"])

    cells = grouped(held_back.unionByName(answers, True), ["block"], each, "cell long, after double, alone double, n long")
    cells = cells.groupBy("cell").agg(F.sum("after"), F.sum("alone"), F.sum("n")).orderBy("cell").toPandas().to_numpy(float)
    mix = np.full((SIZES, 3), 1 / 3)
    for size in range(SIZES):
        own = cells[cells[:, 0] // (1 << 20) == size]
        likely = np.column_stack([own[:, 1:3] / own[:, 3:], np.full(len(own), 1 / (distinct + 1))])
        weights = np.full(3, 1 / 3)
        for _ in range(rounds if len(own) else 0):
            part = likely * weights
            # one more of each, so that no estimate is ever ruled out
            weights = (part / part.sum(axis=1, keepdims=True) * own[:, 3:]).sum(axis=0) + 1
            weights /= weights.sum()
        mix[size] = weights
    mix[0, 0] = 0           # nothing is known to follow a new word
    mix[0] /= mix[0].sum()
    return mix


def scores(docs: DataFrame) -> DataFrame:
    """The log10 probability of every document, after learning from nine tenths of them.

    ``held_out``: the document was not learnt from; ``n_tokens``: its words and one
    end; ``n_known``: those that occur in training texts, which have ``train_tokens``;
    ``base_score``: from single words with a little added to each count; ``score``:
    from the whole model.  A null or empty text is just an end.  Equal texts get equal
    scores; no documents give no rows; other columns are ignored.  ``doc_id`` must be
    unique.
    """
    blocks = stored(in_blocks_of_tokens(folded(docs)))
    sizes = dict(blocks.groupBy("fold").agg(F.sum("size")).collect())
    ranges = max(2 * shuffle_partitions(docs.sparkSession), sum(sizes.values()) // FREQUENT + 1)
    answers = stored(answered(asked(blocks, ranges)))
    tokens, early = sizes.get(HELD_BACK, 0) + sizes.get(LEARNT, 0), sizes.get(LEARNT, 0)
    distinct = answers.where("pair = 0").agg(F.sum("distinct")).first()[0] or 0
    answers = answers.drop("distinct")
    mix = learn_mix(blocks.where(F.col("fold") == HELD_BACK),
                    answers.where("early is not null").select("pair", "part", "block", F.col("early").alias("n")),
                    early or 1, distinct)
    equal, total = 1 / (distinct + 1), tokens + PRIOR * (distinct + 1)
    schema = "doc_id long, fold int, tokens long, known long, base double, score double"

    def each(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        block, n, before, follow = token_counts(rows)
        after, alone, none = mix.T[:, np.frexp(before)[1]]
        likely = after * follow / np.maximum(before, 1) + alone * n / max(tokens, 1) + none * equal
        first = np.cumsum([0, *block["lengths"][:-1]])
        yield pa.RecordBatch.from_arrays(
            [pa.array(block["ids"], pa.int64()), pa.array(np.full(len(first), block["fold"], np.int32)),
             pa.array(block["lengths"], pa.int64()),
             *(pa.array(np.add.reduceat(c, first)) for c in ((n > 0).astype(np.int64), np.log10((n + PRIOR) / total), np.log10(likely)))],
            names(schema))

    found = grouped(blocks.unionByName(answers.drop("early"), True), ["block"], each, schema)
    return found.groupBy("doc_id").agg(
        (F.max("fold") == HELD_OUT).alias("held_out"), F.sum("tokens").alias("n_tokens"), F.sum("known").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), F.sum("base").alias("base_score"), F.sum("score").alias("score"))


def document_scores(spark: SparkSession, source: str) -> DataFrame:
    """Scores of all documents under a model of the documents themselves."""
    return scores(documents(spark, source))
