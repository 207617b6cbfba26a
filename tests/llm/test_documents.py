"""Operators on documents against direct versions in plain Python, on small invented texts with odd rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from basketlens.llm import (
    jaccard_join, language_model, licenses, mixing, packing, pii, quality_rules, repeats, token_counts,
)

WORD = r"[^\x20\x09-\x0D]+"
SCHEMA = "doc_id long, text string, lang string, source string, kept string, n_tokens string, key string, part string"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts():
    """Invented prose with copies, near copies, shared passages, long and odd texts."""
    rng = random.Random(4)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7))) for _ in range(400)]

    def prose(n):
        return " ".join(rng.choice(words) for _ in range(n))

    passage = prose(60)
    out = [prose(rng.randint(60, 160)) for _ in range(40)]
    for text in out[:12]:
        near = text.split(" ")
        near[rng.randrange(len(near))] = "Other"
        out += [text, " ".join(near), " ".join(near[:-9])]
    out += [f"{prose(40)}\n{passage}\n{prose(30)}" for _ in range(12)]
    out += [None, "", " \n\t", "one", "One", "a b c d", "x" * 500, "ab " * 400, prose(6000), "\x00é  \x1c😀 K",
            "mail a.b@c.example, 10.0.0.1, 4111 1111 1111 1111 or +44 20 7946 0958",
            "CC BY-NC cc by nc; under the MIT License. Apache License, Version 2.0 SPDX-License-Identifier: ISC"]
    return dict(enumerate(out))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, [None, "en", "de"][i % 3], f"src{i % 4}" if i % 5 else None, *["clash"] * 4) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA)


ALL = [quality_rules.judged, licenses.scan, pii.detect, mixing.with_mix, jaccard_join.classes, repeats.without_repeats,
       language_model.scores]


@pytest.mark.parametrize("run", ALL, ids=lambda f: f.__module__.rpartition(".")[2])
def test_no_documents(docs, run):
    assert run(docs.limit(0)).collect() == []


def test_quality_counts(docs, texts):
    for r in quality_rules.judged(docs).collect():
        text = texts[r.doc_id] or ""
        words = re.findall(WORD, text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in range(i, i + 3)}
        lines = [x for x in text.split("\n") if re.search(WORD, x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (r.base_failed and r.kept)
    assert quality_rules.passing(docs).columns == docs.columns


def test_order_of_rules_does_not_change_the_verdict(docs):
    verdicts = [sorted(r.doc_id for r in quality_rules.judged(docs, rules).where("kept").collect())
                for rules in (quality_rules.RULES, quality_rules.RULES[::-1])]
    assert verdicts[0] == verdicts[1]


def test_license_phrases(docs, texts):
    for r in licenses.scan(docs).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(texts[r.doc_id]))
        found = [(i, label) for phrase, label in licenses.BASE_PHRASES.items() for i in range(len(words))
                 if words[i:i + len(phrase.split())] == phrase.split()]
        at = [i for i, _ in found]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(at), min(at, default=None), max(at, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in found}))
        assert 0 <= r.score <= 1
    assert licenses.scan(docs).orderBy(F.desc("doc_id")).first().labels == "apache-2,cc-by-nc,isc,mit"


def test_every_license_name_is_found(spark):
    names = [(label, phrase) for label, (name, _) in licenses.LICENSES.items() for phrase in licenses.phrases(name)]
    texts = [(label, f"Released under {phrase}") for label, phrase in names]
    texts += [("gpl", "released under the GNU GPL"), ("apache-2", "Available under Apache 2.0"), ("bsd-3", "3-clause BSD"),
              ("cc-by", "Creative Commons Attribution 4.0"), ("wtfpl", "WTFPL"), ("python-2", "PSF License"), ("beerware", "Beerware license")]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.labels.split(",") for r in licenses.scan(docs).collect()}
    assert [(t, found[i]) for i, t in enumerate(texts) if t[0] not in found[i]] == []


LICENSE_STATEMENTS = {
    "Licensed under the GPL v3": "gpl-3",
    "GPLv3": "gpl-3",
    "GPL-3.0-or-later": "gpl-3",
    "distributed under the GPL": "gpl",
    "GNU Lesser General Public License": "lgpl",
    "LGPLv2.1": "lgpl-2.1",
    "AGPL-3.0": "agpl-3",
    "BSD License": "bsd",
    "SPDX-License-Identifier: BSD-3-Clause": "bsd-3",
    "the 3-clause BSD license": "bsd-3",
    "Creative Commons Attribution-ShareAlike 4.0": "cc-by-sa",
    "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": "cc-by-nc",
    "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0": "cc-by-nc-nd",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and": "mit",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided": "bsd",
    "Under the sun, the version of a general source for the public is free and open by 2": "",
}


def test_license_statements_get_exactly_their_label(spark):
    docs = spark.createDataFrame(list(enumerate(LICENSE_STATEMENTS)), "doc_id long, text string")
    found = {r.doc_id: r.labels for r in licenses.scan(docs).collect()}
    assert {text: found[i] for i, text in enumerate(LICENSE_STATEMENTS)} == LICENSE_STATEMENTS


def test_common_words_let_no_text_through():
    assert not licenses.COMMON - {"license", "licence"} & set(licenses.keywords())


def base_spans(text):
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}
    for kind, pattern in patterns.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 16 <= len(digits) <= 19 and pii.luhn(digits) or kind == "phone" and 8 <= len(digits) <= 15):
                yield kind, m.start(), m.end()


def test_personal_data_by_plain_patterns():
    """Invented fragments of addresses and numbers."""
    rng = random.Random(1)
    parts = ["a", "b.", "@", ".", "-", "+", "1", "12", "4111 1111 1111 1111", "(", ")", " ", "é", "300", "%", "1.2.3.4", "a@b.c", "٣"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(1, 14)))
        assert [s[:3] for s in pii.find(text) if s.kind in pii.BASE_KINDS] == list(base_spans(text))
    assert pii.luhn("4111111111111111") and not pii.luhn("4111111111111112")
    assert [s.kind for s in pii.find("bank account GB82 WEST 1234 5698 7654 32")] == ["iban"]
    assert not [s for s in pii.find("bank account GB83 WEST 1234 5698 7654 32") if s.kind == "iban"]


@pytest.mark.parametrize("account, after", [
    ("AT611904300234573201", " BIC OPSKATWW"), ("BE68 5390 0754 7034", " EUR"), ("ES9121000418450200051332", " BANK"),
    ("GB82 WEST 1234 5698 7654 32", " OK"), ("NO9386011117947", "")])
def test_accounts_end_where_their_country_says(account, after):
    """Published example accounts, not real ones, with invented words around them."""
    assert pii.mask(f"bank DE12 {account}{after}") == f"bank DE12 <IBAN>{after}"


def test_masking(docs, texts):
    out = {r.doc_id: r.text for r in pii.masked(docs).collect()}
    assert out[len(texts) - 2] == "mail <EMAIL>, <IP>, <CARD> or <PHONE>"
    assert all(out[i] == t for i, t in texts.items() if not t or not any(base_spans(t)))


def test_mix_meets_its_targets(spark):
    targets = {"source": {"a": 0.25}, "lang": {"en": 0.6, "de": 0.4}}
    tokens = {("a", "en"): 700.0, ("a", "de"): 50.0, (mixing.OTHER, "en"): 150.0, (mixing.OTHER, "de"): 100.0}
    factor = mixing.rake(tokens, targets)
    share = {cell: n * factor[cell] / 1000 for cell, n in tokens.items()}
    assert math.isclose(share["a", "en"] + share["a", "de"], 0.25, rel_tol=1e-6)
    assert math.isclose(share["a", "en"] + share[mixing.OTHER, "en"], 0.6, rel_tol=1e-6)
    rows = spark.range(20_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 4 > 0, "a").alias("source"),
                                      F.when(F.col("id") % 3 > 0, "en").otherwise("de").alias("lang"))
    kept = mixing.calibrated(rows, targets, F.lit(3)).where("kept")
    assert abs(kept.where("source = 'a'").count() / kept.count() - 0.25) < 0.02


def test_a_tiny_source_does_not_empty_the_mix():
    targets = {"source": {f"s{i}": 0.05 for i in range(20)}, "lang": {"en": 0.6, "de": 0.4}}
    tokens = {(f"s{i}", lang): n / (100 if i == 19 else 1) for i in range(20) for lang, n in (("en", 700.0), ("de", 300.0))}
    keep, missed = mixing.probabilities(tokens, targets)
    kept = {cell: n * keep[cell] for cell, n in tokens.items()}
    assert sum(kept.values()) > 0.7 * sum(tokens.values()) and max(keep.values()) <= 1
    assert keep["s19", "de"] == 1 and ("source", "s19") in missed and not any(column == "lang" for column, _ in missed)
    assert math.isclose(mixing.margin(kept, 1)["de"], 0.4 * sum(kept.values()), rel_tol=0.01)


def test_the_mix_never_jumps_as_a_source_grows():
    """One of twenty sources grows from nothing to its full target."""
    targets = {"source": {f"s{i}": 0.05 for i in range(20)}, "lang": {"en": 0.6, "de": 0.4}}
    sizes = []
    for percent in range(0, 101, 2):
        tokens = {(f"s{i}", lang): n * (percent / 100 if i == 7 else 1) for i in range(20) for lang, n in (("en", 600.0), ("de", 400.0))}
        keep, _ = mixing.probabilities(tokens, targets)
        sizes.append(sum(n * keep[cell] for cell, n in tokens.items()) / 20_000)
    assert min(sizes) > 0.9 and max(abs(a - b) for a, b in zip(sizes, sizes[1:])) < 0.03


def test_near_duplicates(docs, texts):
    sets = {}
    for i, text in texts.items():
        words = re.findall(WORD, lower(text))
        sets[i] = {tuple(words[j:j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    name = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((name[a], name[b]))
                name = {i: low if n == high else n for i, n in name.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.classes(docs).collect()}
    assert got == {i: (len(sets[i]), name[i]) for i in sets}
    left = jaccard_join.distinct_documents(docs)
    assert {r.doc_id for r in left.collect()} == set(name.values()) and left.columns == docs.columns


def test_repeated_passages(docs, texts):
    length, places = repeats.LENGTH, defaultdict(list)
    raw = {i: (t or "").encode() for i, t in texts.items()}
    for i, b in raw.items():
        for at in range(len(b) - length + 1):
            places[b[at:at + length]].append((i, at))
    gone = {i: bytearray(len(b)) for i, b in raw.items()}
    for found in places.values():
        for i, at in found if len(found) > 1 else ():
            gone[i][at:at + length] = b"\1" * length
    for r in repeats.without_repeats(docs).collect():
        mask = bytes(gone[r.doc_id])
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(mask), sum(mask), len(re.findall(b"\1+", mask)))
        assert bytes(r.kept) == bytes(b for b, g in zip(raw[r.doc_id], mask) if not g)


def test_language_model(docs, texts, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT", 64)     # most words take the joined way
    tokens = {i: [*re.findall(WORD, lower(t)), None] for i, t in texts.items()}
    held = {i for i in tokens if zlib.crc32(str(i).encode()) % 10 == 0}
    count = Counter(w for i in tokens if i not in held for w in tokens[i])
    total = sum(count.values())
    rows = language_model.scores(docs).collect()
    for r in rows:
        base = sum(math.log10((count[w] + 0.1) / (total + 0.1 * (len(count) + 1))) for w in tokens[r.doc_id])
        assert (r.held_out, r.n_tokens, r.train_tokens) == (r.doc_id in held, len(tokens[r.doc_id]), total)
        assert r.n_known == sum(count[w] > 0 for w in tokens[r.doc_id])
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0


@pytest.mark.parametrize("held", [64, 1 << 18])
def test_language_model_counts_every_pair(spark, monkeypatch, held):
    """Two thousand equally frequent words, each always followed by the same one."""
    monkeypatch.setattr(language_model, "FREQUENT", held)
    learnt, learn = [], language_model.learn_mix
    monkeypatch.setattr(language_model, "learn_mix", lambda *a: learnt.append(learn(*a)) or learnt[-1])
    rng = random.Random(3)
    texts = {i: " ".join(f"a{k} b{k}" for k in rng.sample(range(1000), 200)) for i in range(60)}
    texts |= {60: "b1 a1 new b2", 61: ""}
    tokens = {i: [*t.split(), None] for i, t in texts.items()}
    trained = [t for i, t in tokens.items() if zlib.crc32(str(i).encode()) % 10]
    words, pairs = Counter(w for t in trained for w in t), Counter(p for t in trained for p in zip([None, *t], t))
    got = {r.doc_id: r.score for r in language_model.scores(spark.createDataFrame(texts.items(), "doc_id long, text string")).collect()}
    for i, own in tokens.items():
        want = 0.0
        for before, word in zip([None, *own], own):
            after, alone, equal = learnt[0][words[before].bit_length()]
            want += math.log10(after * pairs[before, word] / max(words[before], 1) + alone * words[word] / words.total()
                               + equal / (len(words) + 1))
        assert math.isclose(got[i], want, rel_tol=1e-9)


def test_language_model_stores_little(spark, monkeypatch):
    """Almost every pair occurs once; what is stored takes far less than a key for each."""
    frames, store = [], language_model.stored
    monkeypatch.setattr(language_model, "stored", lambda rows: frames.append(store(rows)) or frames[-1])
    rng = random.Random(5)
    texts = [(i, " ".join(f"w{rng.randrange(3000)}" for _ in range(2500))) for i in range(40)]
    language_model.scores(spark.createDataFrame(texts, "doc_id long, text string").coalesce(1))
    files = [f.removeprefix("file:").replace("///", "/") for frame in frames for f in frame.inputFiles()]
    assert 0 < sum(map(os.path.getsize, files)) < 5 * 40 * 2500


def test_token_counts():
    folder = os.environ["TOKENIZER_DIR"]
    vocabulary = token_counts.read_vocabulary(os.path.join(folder, "piece_bpe_32k.model"))
    exact = Tokenizer(models.Unigram([("<unk>", 0.0), *vocabulary.pieces, *((f"<0x{b:02X}>", -1e9) for b in range(256))],
                                     unk_id=0, byte_fallback=True))
    counter, rng = token_counts.Counter(vocabulary), random.Random(2)
    for _ in range(3000):
        text = "".join(rng.choice(["a", "the", "ing", "É", "ß", ".", ",", "\n", " ", "  ", "'s", "1", "漢", "😀"]) for _ in range(9))
        marked = token_counts.SPACE + text.replace(" ", token_counts.SPACE)
        assert counter.count(text) == len(exact.encode(marked, add_special_tokens=False).ids)


def test_token_probabilities_come_from_the_documents(spark, sf001):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = [r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").select("text").collect()]
    own = sum(map(len, SentencePieceProcessor(model_file=file).encode(texts)))
    docs = token_counts.document_token_counts(spark, sf001)
    # the likeliest pieces are about as many as those that the model's merges give
    assert abs(docs.agg(F.sum("n_tokens")).first()[0] / own - 1) < 0.03
    vocabulary = token_counts.learnt(token_counts.Vocabulary((("a", -5.0), ("b", -1.0)), False), {"a": 2})
    assert np.allclose([score for _, score in vocabulary.pieces], np.log([3 / 4, 1 / 4]))


def test_packing_round_trip(docs, texts):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    exact = Tokenizer.from_file(file)
    pieces = packing.pack(docs, file).toPandas()
    for i, own in pieces.groupby("doc_id"):
        ids = np.array([*exact.encode(texts[i] or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for p in own.sort_values("start").itertuples():
            assert p.start == at and p.doc_tokens == len(ids) and p.ids_crc32 == zlib.crc32(ids[at:at + p.length].tobytes())
            at += p.length
        assert at == len(ids)
    assert set(pieces.doc_id) == set(texts)
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert list(own.offset) == [0, *own.length.cumsum()[:-1]]
        assert own.length.sum() in {2 ** k for k in range(12)}


def test_digests_name_the_spans(docs):
    for r in pii.detect(docs).where("spans <> ''").collect():
        base = [s for s in r.spans.split(",") if s.split(":")[0] in pii.BASE_KINDS]
        assert r.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
