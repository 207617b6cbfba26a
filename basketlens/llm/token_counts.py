"""Counting the tokens of a unigram tokenizer without building them.

A unigram tokenizer cuts a text into the vocabulary pieces with the greatest
total score.  To count them, an Aho-Corasick automaton lists every piece that
occurs in the text, and a Viterbi pass over the end positions carries only the
best score and the number of pieces on the way to it.  The score of a piece is its
log probability, learnt from how often it occurs in all documents.
"""

from __future__ import annotations

import math
import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from basketlens.llm.corpus import Memo, documents, rows_in

SPACE = "▁"            # stands for a space in the vocabulary
UNKNOWN_PENALTY = 10.0      # an unknown character scores this much below the worst piece


@dataclass(frozen=True)
class Vocabulary:
    """Pieces with their scores; ``bytes_for_unknown`` counts an unknown character's UTF-8 bytes."""

    pieces: tuple[tuple[str, float], ...]
    bytes_for_unknown: bool


def read_vocabulary(model_file: str) -> Vocabulary:
    """The ordinary pieces of a SentencePiece model, with the model's own scores."""
    model = SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    plain = (i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)))
    return Vocabulary(tuple((model.id_to_piece(i), model.get_score(i)) for i in plain),
                      any(model.is_byte(i) for i in ids))


def piece_counts(docs: DataFrame, model_file: str) -> dict[str, int]:
    """How often each piece occurs in all texts as the model itself cuts them."""
    with open(model_file, "rb") as file:
        proto = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = SentencePieceProcessor(model_proto=proto)
        seen = np.zeros(model.get_piece_size(), np.int64)
        for batch in rows_in(batches):
            for text in batch.column(0).to_pylist():
                seen += np.bincount(model.encode(text or ""), minlength=len(seen)) if text else 0
        ids = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays(
            [pa.array([model.id_to_piece(i) for i in ids.tolist()], pa.string()), pa.array(seen[ids])], ["piece", "n"])

    counted = docs.select("text").mapInArrow(run, "piece string, n long").groupBy("piece").agg(F.sum("n").alias("n"))
    return {r["piece"]: r["n"] for r in counted.collect()}


def learnt(vocabulary: Vocabulary, counts: Mapping[str, int]) -> Vocabulary:
    """The same pieces with log probabilities from their counts, each of which is one greater so that none is ruled out."""
    n = {piece: counts.get(piece, 0) + 1 for piece, _ in vocabulary.pieces}
    total = sum(n.values())
    return Vocabulary(tuple((piece, math.log(k / total)) for piece, k in n.items()), vocabulary.bytes_for_unknown)


class Counter:
    """Counts pieces of texts by the tokenizer's rules.

    Of two ways to a position with equal scores, the one whose last piece
    starts first wins, as in the tokenizer, which keeps the first it finds.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.singles = frozenset(p for p, _ in vocabulary.pieces if len(p) == 1)
        self.unknown = min((s for _, s in vocabulary.pieces), default=0.0) - UNKNOWN_PENALTY
        self.bytes_for_unknown = vocabulary.bytes_for_unknown
        # texts are cut wherever no piece can reach across: before spaces, and before
        # a full stop or comma that follows a letter from A to Z
        cuts = []
        if not any(re.search(f"[^{SPACE}]{SPACE}", p) for p, _ in vocabulary.pieces):
            cuts.append(f"(?<!{SPACE})(?={SPACE})")
        if not any(re.search("[A-Za-z][.,]", p) for p, _ in vocabulary.pieces):
            cuts.append("(?<=[A-Za-z])(?=[.,])")
        self.cut = re.compile("|".join(cuts) or "(?!)").split
        self.memo = Memo(self.count_part)

    def count_part(self, text: str) -> int:
        """Pieces on the best path through ``text``."""
        if not self.singles.issuperset(text):
            return self._count_with_unknown(text)
        score, count = [-math.inf] * (len(text) + 1), [0] * (len(text) + 1)
        score[0] = 0.0
        for last, (length, value) in self.automaton.iter(text):     # longest first at each end
            total = score[last + 1 - length] + value
            if total > score[last + 1]:
                score[last + 1] = total
                count[last + 1] = count[last + 1 - length] + 1
        return count[-1]

    def _count_with_unknown(self, text: str) -> int:
        """The same where some characters are no piece of their own."""
        found = defaultdict(list)
        for last, piece in self.automaton.iter(text):
            found[last + 1].append(piece)
        score, count, unknown = [0.0], [0], [False]
        for end in range(1, len(text) + 1):
            best, pieces, ends_unknown = -math.inf, 0, False
            for length, value in found.pop(end, ()):
                if score[end - length] + value > best:
                    best, pieces = score[end - length] + value, count[end - length] + 1
            char = text[end - 1]
            if char not in self.singles and score[-1] + self.unknown > best:
                best, ends_unknown = score[-1] + self.unknown, True
                # without byte pieces, neighbouring unknown characters are one piece
                pieces = count[-1] + (len(char.encode("utf-8", "replace")) if self.bytes_for_unknown else not unknown[-1])
            score.append(best)
            count.append(pieces)
            unknown.append(ends_unknown)
        return count[-1]

    def count(self, text: str) -> int:
        """Tokens of a whole text; the tokenizer puts one space before it."""
        if not text:
            return 0
        return sum(map(self.memo.__getitem__, self.cut(SPACE + text.replace(" ", SPACE))))


_counters: dict[int, Counter] = {}


def counter_for(vocabulary: Vocabulary) -> Counter:
    """One counter a worker process and vocabulary, so that its cache outlives a task."""
    key = zlib.crc32(repr(vocabulary).encode())
    if key not in _counters:
        _counters[key] = Counter(vocabulary)
    return _counters[key]


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``doc_id``, ``n_chars`` and ``n_tokens`` of every document.

    A null or empty text has no tokens.  Repeated rows are counted once each, a
    null ``doc_id`` stays null and no documents give no rows.  Columns other
    than ``doc_id`` and ``text`` are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = counter_for(vocabulary)
        for batch in rows_in(batches):
            texts = [t or "" for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), pa.array(map(len, texts), pa.int64()),
                 pa.array(map(counter.count, texts), pa.int64())], ["doc_id", "n_chars", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_chars long, n_tokens long")


def document_token_counts(spark: SparkSession, source: str) -> DataFrame:
    """Tokens of every document under the 32,000-piece vocabulary, with probabilities from the same documents.

    The model file comes from pair merging: its scores are ranks, so only its pieces are used.
    """
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = documents(spark, source)
    return count_tokens(docs, learnt(read_vocabulary(model), piece_counts(docs, model)))
