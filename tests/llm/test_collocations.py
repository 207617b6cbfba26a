"""Collocations against a direct count over small invented texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from basketlens.llm import collocations

SCHEMA = "doc_id long, text string, lang string, phrase string, n string, words string"
LOWER = {c: c + 32 for c in range(65, 91)}


def expected(docs, least, top):
    counts, total = Counter(), Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in (1, 2, 3):
                for i in range(len(words) - size + 1):
                    counts[lang, tuple(words[i:i + size])] += 1
    candidates = {k: a for k, a in counts.items() if len(k[1]) > 1 and a >= least}
    longer = Counter()
    for (lang, phrase), a in candidates.items():
        if len(phrase) == 3:
            for part in (phrase[:2], phrase[1:]):
                longer[lang, part] = max(a, longer[lang, part])
    ranked = {}
    for (lang, phrase), a in candidates.items():
        if 100 * longer[lang, phrase] < 50 * a:
            score, cut = min((10**6 * a * a // (counts[lang, phrase[:k]] * counts[lang, phrase[k:]]), k)
                             for k in range(1, len(phrase)))
            ranked.setdefault(lang, []).append(
                (-score, -a, " ".join(phrase).encode(), counts[lang, phrase[:cut]], counts[lang, phrase[cut:]]))
    return sorted((lang, rank, p.decode(), -a, l, r, total[lang], -score) for lang, rows in ranked.items()
                  for rank, (score, a, p, l, r) in enumerate(sorted(rows)[:top], 1))


def invented(seed=3):
    rng = random.Random(seed)
    words = ["of", "the", "The", "été", "x-y", "\x00", "😀", *("w%d" % i for i in range(30))]
    texts = [("en", " ".join(rng.choice(words) + rng.choice(["", "", "", ",", "\n", "\t"]) for _ in range(rng.randint(0, 90))))
             for _ in range(120)]
    texts += [("de", "new york city is new york, new york")] * 9 + [(None, "Alpha beta gamma! " * 12), ("", "a b " * 40)]
    texts += [("en", None), ("en", ""), (None, " \n\t"), ("en", "of the " * 20000), ("de", "b" * 3000)]
    return texts


def rows(spark, texts):
    return spark.createDataFrame([(i, text, lang, *["clash"] * 3) for i, (lang, text) in enumerate(texts)], SCHEMA)


def test_equals_a_direct_count(spark):
    texts = invented()
    for least, top in ((10, 2000), (4, 7)):
        found = collocations.collocations(rows(spark, texts), least, top)
        assert sorted(map(tuple, found.collect())) == expected(texts, least, top)


def test_common_leading_words_are_split(spark, monkeypatch):
    """With small routes, most words are too common for one of them; counts stay whole."""
    monkeypatch.setattr(collocations, "ROUTE", 500)
    texts = invented(4)
    routes, common = collocations.routing(rows(spark, texts).selectExpr("coalesce(lang, 'und')", "coalesce(text, '')"))
    assert routes > 5 and len(common) > 5
    found = collocations.collocations(rows(spark, texts))
    assert sorted(map(tuple, found.collect())) == expected(texts, 10, 2000)


def test_long_texts_are_counted_in_parts(monkeypatch):
    monkeypatch.setattr(collocations, "MOST_TOKENS", 50)
    tokens = collocations.tokens_of(b"a b c, a b c d. " * 40)
    parts = [collocations.Suffixes(tokens[i:i + 50 + collocations.WORDS], 50) for i in range(0, len(tokens) - 3, 50)]
    found = Counter()
    for part in parts:
        spelt = part.vocabulary.to_pylist()
        for words, n in zip(part.words.tolist(), part.counts.tolist()):
            found[tuple(spelt[i] for i in words if spelt[i] != collocations.END)] += n
    assert found == {(b"a", b"b", b"c"): 80, (b"b", b"c"): 40, (b"b", b"c", b"d"): 40, (b"c",): 40, (b"c", b"d"): 40, (b"d",): 40}


def test_partitions_below_the_least_count_are_abandoned():
    words = np.array([[0, 1, 2]] * 4 + [[0, 1, -1]] * 3 + [[0, 3, 2]] * 2)
    found = {tuple(words[at, :size]): n for some, total, size in collocations.equal_partitions(
        words.copy(), np.ones(9, int), np.ones(9, int), 3) for at, n in zip(some, total.tolist())}
    assert found == {(0,): 9, (0, 1): 7, (0, 1, 2): 4}


def test_no_documents(spark):
    assert collocations.collocations(rows(spark, invented()).where("false")).collect() == []
