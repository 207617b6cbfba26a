"""Removing passages that occur more than once, byte by byte.

Strings of the given length that are equal contain the same anchor, so texts are
cut into overlapping stretches by anchor.  Stretches that are equal as a whole
are repeats.  Those that share only the anchor meet in one task, whose bytes form
a Burrows-Wheeler transform.  From the prefixes that sorting has compared anyway,
each step extends all intervals of equal prefixes by one byte to the left; at the
least length, an interval of two or more is a repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.corpus import documents, grouped, in_blocks, rows_in, stored, whole_text
from basketlens.llm.hashing import prefix_sums, slice_hashes

LENGTH = 200            # bytes of the shortest repeat
GRAM = 32               # bytes whose least hash anchors a string
PLACE = np.uint64(31)   # low bits that hold a gram's place while the least is found


def anchors(raw: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of a text whose strings of ``length`` bytes share an anchor.

    The anchor of a string is the gram in it whose hash begins with the least bits, the
    first of equals, so equal strings have the same anchor at the same place.  Returns the
    anchors' hashes, the stretches' starts and ends, and hashes of their bytes.
    """
    sums = prefix_sums(raw)
    n = len(raw) - GRAM + 1
    grams = slice_hashes(sums, np.arange(n), np.arange(GRAM, len(raw) + 1))
    # least hash of each run of grams, by doubling runs
    width, run = length - GRAM + 1, 1
    least = grams >> PLACE << PLACE | np.arange(n, dtype=np.uint64)
    while run < width:
        step = min(run, width - run)
        least = np.minimum(least[:-step], least[step:])
        run += step
    change = np.flatnonzero(least[1:] != least[:-1]) + 1
    starts = np.append(0, change)
    last = np.append(change, len(least))        # one past the last string that starts in the stretch
    ends = last + length - 1
    anchor = grams[(least[starts] & (np.uint64(1) << PLACE) - np.uint64(1)).astype(np.int64)]
    return anchor, starts, ends, slice_hashes(sums, starts, ends)


def suffix_order(symbols: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Starts of the rotations of an array of small symbols, sorted by ``length`` symbols or more.

    Each pass doubles the prefix that is sorted by.  Also returned are the intervals of
    the longest such prefix within ``length``, as marks where they begin, and its size.
    """
    n = len(symbols)
    dense = np.cumsum(np.bincount(symbols) > 0)[symbols] - 1
    bits = int(dense.max()).bit_length() or 1
    step = min(63 // bits, length)
    rank = np.zeros(n, np.int64)
    for i in range(step):
        rank = rank << bits | np.roll(dense, -i)
    known, edge = 0, np.zeros(n, bool)
    while True:
        order = np.argsort(rank)
        ranked = rank[order]
        new = np.append(True, ranked[1:] != ranked[:-1])
        if step <= length:
            known, edge = step, new
        if step >= length or new.all():
            return order, edge, known
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(new)
        rank = rank * (n + 1) + np.roll(rank, -step)
        step *= 2


def repeated_starts(symbols: np.ndarray, length: int) -> np.ndarray:
    """Whether the string of ``length`` symbols that starts at each place starts elsewhere too."""
    order, edge, known = suffix_order(symbols, length)
    first, before = symbols[order], symbols[order - 1]
    back = np.argsort(before, kind="stable").astype(np.int32)   # where each rotation's second symbol stands
    # an interval never grows again, so only rows that still agree with the row above are looked at
    edge[1:] |= first[1:] != first[:-1]
    same = np.flatnonzero(~edge)
    above, here = back[same - 1], back[same]
    for _ in range(length - known):
        interval = np.cumsum(edge, dtype=np.int32)
        agree = interval[above] == interval[here]
        edge[same[~agree]] = True
        same, above, here = same[agree], above[agree], here[agree]
    alone = edge & np.append(edge[1:], True)
    repeated = np.empty(len(symbols), bool)
    repeated[order] = ~alone
    return repeated


def runs_of(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edges[::2], edges[1::2]


def stretches(docs: DataFrame, length: int) -> DataFrame:
    """All stretches of :func:`anchors`: anchor, digest of the bytes, document, start and end."""
    schema = "anchor long, digest long, doc_id long, start int, end int"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows_in(batches):
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
                if len(raw) >= length:
                    anchor, starts, ends, digest = anchors(raw, length)
                    yield pa.RecordBatch.from_arrays([
                        pa.array(anchor.view(np.int64)), pa.array(digest.view(np.int64)),
                        pa.array([doc_id] * len(anchor), pa.int64()), pa.array(starts, pa.int32()),
                        pa.array(ends, pa.int32())], ["anchor", "digest", "doc_id", "start", "end"])

    return docs.select("doc_id", whole_text().alias("text")).mapInArrow(run, schema)


def compressed(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the compressed bytes of each text, which halves what joins have to move."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows_in(batches):
            texts = [zstandard.compress(t.encode("utf-8", "replace")) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.binary())], ["doc_id", "text"])

    return docs.select(F.col("doc_id").cast("long"), whole_text().alias("text")).mapInArrow(run, "doc_id long, text binary")


def excerpts(texts: DataFrame) -> DataFrame:
    """The bytes of the ``parts`` of each text, one row for each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows_in(batches):
            rows = []
            for doc_id, text, parts in zip(*(batch.column(i).to_pylist() for i in range(3))):
                raw = zstandard.decompress(text)
                rows += [(p["anchor"], p["digest"], p["n"], doc_id, p["start"], raw[p["start"]:p["end"]]) for p in parts]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)],
                                                 ["anchor", "digest", "n", "doc_id", "start", "bytes"])

    return texts.mapInArrow(run, "anchor long, digest long, n long, doc_id long, start long, bytes binary")


def repeats_among(length: int):
    """For stretches of one or more anchors: the parts that are repeated, as byte ranges of their documents."""
    def each(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        _, once = np.unique(np.stack([rows["anchor"].to_numpy(), rows["digest"].to_numpy()]), axis=1, return_index=True)
        rows = rows.take(pa.array(once))
        parts = rows["bytes"].to_pylist()
        sizes = np.array([len(p) + 1 for p in parts])
        # each stretch ends with a zero, so bytes count from 1
        symbols = np.zeros(sizes.sum(), np.int16)
        ends = np.cumsum(sizes)
        inside = np.ones(len(symbols), bool)
        inside[ends - 1] = False
        symbols[inside] = np.frombuffer(b"".join(parts), np.uint8).astype(np.int16) + 1
        repeated = repeated_starts(symbols, length)
        # strings that reach past their stretch do not count
        start_of = np.repeat(ends - sizes, sizes)
        place = np.arange(len(symbols)) - start_of
        repeated &= place + length < np.repeat(sizes, sizes)
        first, last = runs_of(repeated)
        owner = np.searchsorted(ends, first, side="right")
        base = rows["start"].to_numpy()[owner] + place[first]
        yield pa.RecordBatch.from_arrays(
            [rows["doc_id"].combine_chunks().take(pa.array(owner)), pa.array(base, pa.int32()),
             pa.array(base + (last - first) + length - 1, pa.int32())], ["doc_id", "start", "end"])

    return each


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id`` with what is left of each text as ``kept``, and the removed bytes.

    A byte is removed if a string of ``length`` bytes that covers it also starts anywhere
    else, in the same text or another; the first occurrence goes too.  ``n_bytes``: size
    of the text in UTF-8; ``n_removed`` and ``n_spans``: removed bytes and their runs.  A
    null text counts as empty; rows with equal texts lose all strings of that length; no
    documents give no rows; other columns are ignored.  ``doc_id`` must be unique.
    """
    every = stored(stretches(docs, length))
    # most anchors occur once, and nothing can equal their stretches
    shared = stored(every.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"))
    every = stored(every.join(shared, "anchor", "left_semi"))
    kinds = stored(every.groupBy("anchor", "digest").agg(
        F.count("*").alias("n"), F.min(F.struct("doc_id", "start", "end")).alias("at")))
    contested = kinds.groupBy("anchor").agg(F.count("*").alias("count"), F.min("n").alias("least"))
    # stretches that are equal as a whole
    whole = every.join(kinds.where("n > 1").select("anchor", "digest"), ["anchor", "digest"]).select("doc_id", "start", "end")
    # stretches that share their anchor with different ones, of which some occur once
    unsure = kinds.join(contested.where("count > 1 and least = 1"), "anchor")
    wanted = unsure.groupBy("at.doc_id").agg(F.collect_list(
        F.struct("anchor", "digest", F.col("count").alias("n"), "at.start", "at.end")).alias("parts"))
    texts = compressed(docs)
    met = in_blocks(excerpts(texts.join(wanted, "doc_id")), "anchor", "digest", "n", most=1024)
    partly = grouped(met, ["anchor", "part"], repeats_among(length), "doc_id long, start int, end int", least=1024)
    ranges = whole.union(partly).groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("ranges"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows_in(batches):
            sizes, removed, spans, left = [], [], [], []
            for text, found in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                raw = np.frombuffer(zstandard.decompress(text), np.uint8)
                depth = np.zeros(len(raw) + 1, np.int32)
                if found:
                    np.add.at(depth, [r["start"] for r in found], 1)
                    np.add.at(depth, [r["end"] for r in found], -1)
                gone = np.cumsum(depth[:-1]) > 0
                sizes.append(len(raw))
                removed.append(int(gone.sum()))
                spans.append(len(runs_of(gone)[0]))
                left.append(raw[~gone].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.int64()) for c in (sizes, removed, spans)), pa.array(left, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return texts.join(ranges, "doc_id", "left").mapInArrow(
        run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_bytes(spark: SparkSession, source: str) -> DataFrame:
    """How much of each document is repeated, and a digest of the rest."""
    return without_repeats(documents(spark, source)).withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
