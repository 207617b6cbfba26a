"""Benchmark passages in documents against a direct search over small invented texts."""

from __future__ import annotations

import hashlib
import random
import re

from basketlens.llm import decontamination

LOWER = {c: c + 32 for c in range(65, 91)}


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def expected(docs, items):
    known = {}
    for item, text in items:
        words = words_of(text)
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            known.setdefault(tuple(words[i:i + size]), set()).add(item)
    sizes = {len(passage) for passage in known}
    out = []
    for doc, text in docs:
        words, hit, found = words_of(text), set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if tuple(words[i:i + size]) in known:
                    hit.update(range(i, i + size))
                    found |= known[tuple(words[i:i + size])]
        ids = sorted(str(i) for i in found if i is not None)
        digest = hashlib.sha256(",".join(ids).encode()).hexdigest()
        out.append((doc, len(words), len(hit), len(ids), digest, bool(hit)))
    return sorted(out, key=str)


def invented():
    rng = random.Random(6)
    vocabulary = [f"w{i}" for i in range(12)] + ["É", "Σ", "straße", "İx"]

    def prose(n):
        return " ".join(rng.choice(vocabulary) for _ in range(n))

    items = [(i, prose(n)) for i, n in enumerate([10, 11, 25, 40, 9, 6, 3, 120])]
    items += [(8, "Only"), (9, None), (10, " .,"), (None, prose(14)), (2, items[2][1]), (11, "same same " * 9)]
    docs = [(i, prose(rng.randint(0, 60))) for i in range(30)]
    for item, text in items:
        if text:
            part = text.split(" ")
            docs.append((len(docs), f"{prose(7)}. {text.upper() if text.isascii() else text}, {prose(5)}"))
            docs.append((len(docs), f"{prose(3)} {' '.join(part[:9])} x {' '.join(part[-11:])}"))
    docs += [(len(docs), None), (len(docs) + 1, ""), (len(docs) + 2, "same " * 5000), (None, items[2][1]), (None, "clean")]
    return docs + docs[-9:-7], items


def tables(spark, docs, items):
    return (spark.createDataFrame([(i, t, 1, "clash", None) for i, t in docs],
                                  "doc_id long, text string, length int, passage string, items string"),
            spark.createDataFrame([(i, t, "clash") for i, t in items], "item_id long, text string, doc_id string"))


def test_equals_a_direct_search(spark):
    docs, items = invented()
    found = decontamination.contamination(*tables(spark, docs, items))
    assert sorted(map(tuple, found.collect()), key=str) == expected(docs, items)


def test_ten_shared_words_are_always_found(spark):
    """Benchmark texts of full length only, cut out of documents at every offset."""
    rng = random.Random(7)
    item = [f"i{rng.randrange(40)}" for _ in range(70)]
    docs = [(i, " ".join(["a", "b"] * (i % 5) + item[i:i + n] + ["c"])) for i in range(60) for n in (9, 10)]
    docs = [(i, text) for i, (_, text) in enumerate(docs)]
    found = decontamination.contamination(*tables(spark, docs, [(1, " ".join(item))])).collect()
    assert sorted(map(tuple, found), key=str) == expected(docs, [(1, " ".join(item))])
    assert {r.doc_id for r in found if r.contaminated} >= {i for i in range(120) if i % 2}


def test_clean_documents_stay(spark):
    docs, items = invented()
    given, benchmark = tables(spark, docs, items)
    bad = {r[0] for r in expected(docs, items) if r[5]} - {None}
    kept = decontamination.clean_documents(given, benchmark)
    assert kept.columns == given.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(
        i for i, _ in docs if i is not None and i not in bad)


def test_empty_tables(spark):
    given, benchmark = tables(spark, *invented())
    assert decontamination.contamination(given.where("false"), benchmark).collect() == []
    found = decontamination.contamination(given, benchmark.where("false"))
    assert found.where("contaminated or n_hit > 0 or n_items > 0").isEmpty() and found.count() == given.count()
