"""Packing documents into training sequences by the sum-of-squares rule.

Each document is tokenised and closed with an end id.  Whole windows are cut
off a long document; what remains goes to the open window whose fill level
keeps the sum of squared level counts smallest.  Only the number of open
windows at each fill level decides, so one array of ``window`` counts is all
the state that the rule needs.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from basketlens.llm.corpus import Memo, documents, rows_in

WINDOW = 2048
END_ID = 1
MOST_OPEN = 4096        # open windows of a task; beyond it, they fill one another
PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")

_encoders: dict[int, Memo] = {}


def word_encoder(model: str) -> Memo:
    """A cache from a space-free string to its ids as little-endian 32-bit integers.

    The tokenizer splits at white space before it merges, so ids of a text are
    those of its space-separated parts, one after another.  A word of Latin
    letters and the punctuation after it are likewise separate.
    """
    key = zlib.crc32(model.encode())
    if key not in _encoders:
        tokenizer = Tokenizer.from_str(model)
        merge = tokenizer.model.tokenize
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        # letters above ASCII as the merges know them: one character a byte
        latin = {c: as_bytes(chr(c))[0][0] for c in range(0x80, 0x100)}

        def encode(word: str) -> bytes:
            return np.array(tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

        def letters(stem: str) -> bytes:
            return array("I", [t.id for t in merge(stem.translate(latin))]).tobytes()

        stems, marks = Memo(letters), Memo(encode)

        def split(word: str) -> bytes:
            stem = word.rstrip(".,")
            if stem.isalpha() and max(stem) < "\u0100":
                ids = stems[stem.lower()]
                return ids + marks[word[len(stem):]] if len(stem) < len(word) else ids
            return encode(word)

        _encoders[key] = Memo(split)
    return _encoders[key]


class Windows:
    """Open windows by fill level; finished pieces come out of :meth:`add` and :meth:`close`.

    A piece is (doc_id, start, ids as bytes, doc_tokens).
    """

    def __init__(self, window: int, first_sequence: int):
        self.window = window
        self.next = first_sequence
        self.count = np.zeros(window + 1, np.int64)
        self.open: dict[int, list[list[tuple]]] = {}

    def _emit(self, pieces: Iterable[tuple]) -> Iterator[tuple]:
        offset = 0
        for doc_id, start, ids, total in pieces:
            yield doc_id, start, len(ids) // 4, zlib.crc32(ids), total, self.next, offset
            offset += len(ids) // 4
        self.next += 1

    def level_for(self, size: int) -> int:
        """The fill level whose use leaves the least sum of squared counts; 0 opens a window.

        Ties go to the fullest window.
        """
        cost = 2 * self.count[size:].copy() + 1     # the level that the window gets
        cost[-1] = 0                                # full windows leave the count
        old = self.count[:self.window - size + 1]
        cost -= np.where(np.arange(len(old)) > 0, 2 * old - 1, 0)
        cost[1:][old[1:] == 0] = np.iinfo(np.int64).max
        return len(cost) - 1 - int(np.argmin(cost[::-1]))

    def add(self, doc_id: int | None, ids: bytes) -> Iterator[tuple]:
        total, step = len(ids) // 4, 4 * self.window
        whole = len(ids) // step * step
        for at in range(0, whole, step):
            yield from self._emit([(doc_id, at // 4, ids[at:at + step], total)])
        if whole == len(ids):
            return
        size = (len(ids) - whole) // 4
        level = self.level_for(size)
        pieces = self.open[level].pop() if level else []
        self.count[level] -= level > 0
        pieces.append((doc_id, whole // 4, ids[whole:], total))
        if level + size == self.window:
            yield from self._emit(pieces)
        else:
            self.count[level + size] += 1
            self.open.setdefault(level + size, []).append(pieces)
            if self.count.sum() > MOST_OPEN:
                yield from self.close()

    def close(self) -> Iterator[tuple]:
        """Fill the windows still open from one another, cutting documents where one ends.

        What is left at last goes to sequences of falling powers of two, which need no padding.
        """
        rest = [p for level in sorted(self.open, reverse=True) for w in self.open[level] for p in w]
        self.count[:], self.open = 0, {}
        tokens = sum(len(ids) for _, _, ids, _ in rest) // 4
        sizes = [self.window] * (tokens // self.window)
        tail = tokens % self.window
        sizes += [1 << bit for bit in reversed(range(tail.bit_length())) if tail >> bit & 1]
        rest.reverse()
        for size in sizes:
            pieces, room = [], size
            while room:
                doc_id, start, ids, total = rest.pop()
                part, ids = ids[:4 * room], ids[4 * room:]
                pieces.append((doc_id, start, part, total))
                room -= len(part) // 4
                if ids:
                    rest.append((doc_id, start + len(part) // 4, ids, total))
            yield from self._emit(pieces)


def pack(docs: DataFrame, tokenizer_file: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """One row per piece of a document, with the sequence and the offset it goes to.

    Every task packs the documents it reads, so nothing is shuffled.  All sequences
    are full, except that a task may end with some whose length is a power of two.  A null or empty text is a
    document of just the end id; repeated rows are packed once each; a null
    ``doc_id`` stays null; no documents give no rows.  Columns other than
    ``doc_id`` and ``text`` are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        model = f.read()
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = word_encoder(model).__getitem__
        windows = Windows(window, TaskContext.get().partitionId() << 32)
        schema = pa.schema([(c.split()[0], pa.int64()) for c in PIECES.split(", ")])

        def table(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], schema=schema)

        for batch in rows_in(batches):
            rows: list[tuple] = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = (text or "").replace("\n", " ").split(" ")
                rows.extend(windows.add(doc_id, b"".join(map(ids_of, words)) + end))
            if rows:
                yield table(rows)
        rows = list(windows.close())
        if rows:
            yield table(rows)

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)


def packed_sequences(spark: SparkSession, source: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return pack(documents(spark, source), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
