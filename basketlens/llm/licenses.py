"""Finding license statements with ordered signature rules.

Every known license gives several signatures: patterns over a text's lower-case
words, each with keywords of which one must occur before the pattern is tried,
and a priority.  A detection that lies within one of higher priority, or within a
longer one of the same, is suppressed: "cc by" inside "cc by nc" says nothing new.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.corpus import documents, let, whole_text

# Phrases that are always reported, with their labels.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Label: (pattern of the name, words of the short identifier).  A name is matched
# between spaces; "version" and a closing "0" of a number are optional.
LICENSES = {
    "mit": ("mit", "mit"),
    "x11": ("x11", "x11"),
    "apache-1": ("apache(?: software)?(?: license)?(?: version)? 1(?: [01])?", "apache 1 1"),
    "apache-2": ("apache(?: software)?(?: license)?(?: version)? 2(?: 0)?", "apache 2 0"),
    "gpl-2": ("(?:gnu )?(?:general public license(?: version)? v?2|gpl(?: version)? ?v?2)(?: 0)?", "gpl 2 0"),
    "gpl-3": ("(?:gnu )?(?:general public license(?: version)? v?3|gpl(?: version)? ?v?3)(?: 0)?", "gpl 3 0"),
    "gpl": ("(?:gnu )?gpl|gnu general public license", "gpl"),
    "lgpl-2.1": ("(?:gnu )?(?:lesser general public license(?: version)? v?2|lgpl(?: version)? ?v?2)(?: 1)?", "lgpl 2 1"),
    "lgpl-3": ("(?:gnu )?(?:lesser general public license(?: version)? v?3|lgpl(?: version)? ?v?3)(?: 0)?", "lgpl 3 0"),
    "lgpl": ("(?:gnu )?(?:lgpl|lesser general public license)", "lgpl"),
    "agpl-3": ("(?:gnu )?(?:affero general public license(?: version)?(?: v?3)?|agpl(?: ?v?3)?)(?: 0)?", "agpl 3 0"),
    "gfdl": ("(?:gnu )?free documentation license", "gfdl 1 3"),
    "bsd": ("bsd", "bsd"),
    "bsd-2": ("(?:2|two) clause bsd|simplified bsd|bsd 2 clause", "bsd 2 clause"),
    "bsd-3": ("(?:3|three) clause bsd|(?:new|modified|revised) bsd|bsd 3 clause", "bsd 3 clause"),
    "bsd-4": ("(?:4|four) clause bsd|original bsd|bsd 4 clause", "bsd 4 clause"),
    "bsd-0": ("zero clause bsd|0 clause bsd|bsd zero clause", "0bsd"),
    "mpl-1.1": ("mozilla public license(?: version)? v?1 1", "mpl 1 1"),
    "mpl-2": ("mozilla public license(?: version)?(?: v?2)?(?: 0)?", "mpl 2 0"),
    "epl-1": ("eclipse public license(?: version)? v?1(?: 0)?", "epl 1 0"),
    "epl-2": ("eclipse public license(?: version)?(?: v?2)?(?: 0)?", "epl 2 0"),
    "edl-1": ("eclipse distribution license", "edl 1 0"),
    "cddl-1": ("common development and distribution license", "cddl 1 0"),
    "cpl-1": ("common public license", "cpl 1 0"),
    "eupl-1.2": ("european union public licen[cs]e", "eupl 1 2"),
    "isc": ("isc", "isc"),
    "zlib": ("zlib(?: libpng)?", "zlib"),
    "libpng": ("libpng", "libpng"),
    "boost-1": ("boost software license", "bsl 1 0"),
    "artistic-1": ("artistic license(?: version)? 1(?: 0)?", "artistic 1 0"),
    "artistic-2": ("artistic license(?: version)?(?: 2)?(?: 0)?", "artistic 2 0"),
    "python-2": ("python software foundation license|psf license", "python 2 0"),
    "php-3": ("php license", "php 3 01"),
    "ruby": ("ruby license", "ruby"),
    "openssl": ("openssl license", "openssl"),
    "unlicense": ("unlicense", "unlicense"),
    "wtfpl": ("wtfpl", "wtfpl"),
    "beerware": ("beer ?ware license", "beerware"),
    "postgresql": ("postgresql license", "postgresql"),
    "ncsa": ("(?:university of illinois )?ncsa open source license", "ncsa"),
    "ofl-1.1": ("(?:sil )?open font license", "ofl 1 1"),
    "osl-3": ("open software license", "osl 3 0"),
    "afl-3": ("academic free license", "afl 3 0"),
    "ms-pl": ("microsoft public license", "ms pl"),
    "ms-rl": ("microsoft reciprocal license", "ms rl"),
    "odbl-1": ("open database license", "odbl 1 0"),
    "odc-by-1": ("open data commons attribution license", "odc by 1 0"),
    "pddl-1": ("public domain dedication and license", "pddl 1 0"),
    "public-domain": ("public domain", "public domain"),
    "cc0": ("cc0(?: 1 0)?|creative commons zero", "cc0 1 0"),
    "cc-by": ("(?:cc by|creative commons attribution)(?: [1-4] [05])?", "cc by 4 0"),
    "cc-by-sa": ("(?:cc by sa|creative commons attribution share ?alike)(?: [1-4] [05])?", "cc by sa 4 0"),
    "cc-by-nd": ("(?:cc by nd|creative commons attribution no ?deriv(?:atives|s))(?: [1-4] [05])?", "cc by nd 4 0"),
    "cc-by-nc": ("(?:cc by nc|creative commons attribution non ?commercial)(?: [1-4] [05])?", "cc by nc 4 0"),
    "cc-by-nc-sa": ("(?:cc by nc sa|creative commons attribution non ?commercial share ?alike)(?: [1-4] [05])?", "cc by nc sa 4 0"),
    "cc-by-nc-nd": ("(?:cc by nc nd|creative commons attribution non ?commercial no ?deriv(?:atives|s))(?: [1-4] [05])?", "cc by nc nd 4 0"),
    "business-source": ("business source license", "busl 1 1"),
    "elastic-2": ("elastic license", "elastic 2 0"),
    "server-side": ("server side public license", "sspl 1 0"),
    "proprietary": ("all rights reserved", "licenseref proprietary"),
}

# How the texts of some licenses begin, for copies that do not name them.
OPENINGS = {
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "boost-1": "permission is hereby granted free of charge to any person or organization obtaining a copy of the software",
    "isc": "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted",
    "unlicense": "this is free and unencumbered software released into the public domain",
}

GRANT = "(?:licensed|released|distributed|available|published|provided|covered) under (?:the )?(?:terms of )?(?:the |an? )?"

# Words that many texts hold; a phrase has another one as its keyword if it can.
COMMON = {
    "license", "licence", "version", "public", "general", "software", "open", "free", "under", "common", "by", "the", "and",
    "two", "three", "four", "zero", "clause", "new", "original", "modified", "revised", "simplified", "source", "server", "business",
    "data", "database", "font", "academic", "development", "distribution", "foundation", "union", "university",
}

_NO_WORD = "\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F"


class Signature(NamedTuple):
    label: str
    keywords: tuple[str, ...]
    pattern: str
    priority: int       # from 1 to 4


def phrases(pattern: str) -> list[str]:
    """All texts that a pattern of letters, groups, classes, ``|`` and ``?`` matches."""
    def read(at: int) -> tuple[list[str], int]:
        done, found = [], [""]
        while at < len(pattern) and pattern[at] != ")":
            if pattern[at] == "|":
                done, found, at = done + found, [""], at + 1
                continue
            if pattern.startswith("(?:", at):
                part, at = read(at + 3)
            elif pattern[at] == "[":
                part, at = pattern[at + 1:pattern.index("]", at)], pattern.index("]", at)
                if part[1] == "-":
                    part = map(chr, range(ord(part[0]), ord(part[2]) + 1))
            else:
                part = pattern[at]
            at, part = at + 1, list(part)
            if pattern.startswith("?", at):
                at, part = at + 1, ["", *part]
            found = [a + b for a in found for b in part]
        return done + found, at

    return read(0)[0]


def keywords_of(pattern: str) -> tuple[str, ...]:
    """Words of which every text that the pattern matches has at least one."""
    def rarity(word: str) -> tuple[bool, bool, int]:
        return word not in COMMON and any(map(str.isalpha, word)) and len(word) > 1, word in ("license", "licence"), len(word)

    return tuple(sorted({max(p.split(), key=rarity) for p in phrases(pattern)}))


def signatures() -> list[Signature]:
    """Up to five signatures for each license: identifier tag, grant, named license, bare name, start of its text."""
    found = [Signature(label, keywords_of(text), text, 3) for label, text in OPENINGS.items()]
    for label, (name, tag) in LICENSES.items():
        keywords = keywords_of(name)
        found += [
            Signature(label, ("spdx",), f"spdx license identifier {tag}", 4),
            Signature(label, keywords, f"{GRANT}(?:{name})(?: license)?", 3),
            Signature(label, keywords, f"(?:{name}) licen[cs]e", 2),
        ]
        if " " in name or label in ("cc0", "unlicense", "wtfpl"):      # a single common word alone is no sign
            found.append(Signature(label, keywords, f"(?:{name})", 1))
    return found


def _words_in(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _cut(text: Column, pattern: Column) -> Column:
    """``text`` cut before each place of ``pattern``, overlapping ones included."""
    return F.split(text, F.concat(F.lit("(?= (?:"), pattern, F.lit(") )")))


def keywords() -> list[str]:
    """Texts without any of these words hold neither a base phrase nor a signature."""
    return sorted({k for s in signatures() for k in s.keywords} | {k for phrase in BASE_PHRASES for k in keywords_of(phrase)})


def detections(text: Column, present: Column) -> Column:
    """Start, end, priority and label of every signature's places in a normalised text with the keywords ``present``."""
    rules = F.array(*[F.struct(
        F.array(*map(F.lit, s.keywords)).alias("keywords"), F.lit(s.label).alias("label"),
        F.lit(s.pattern).alias("pattern"), F.lit(s.priority).alias("priority")) for s in signatures()])

    none = F.array().cast("array<struct<start:int,end:int,priority:int,label:string>>")

    def places(rule: Column, parts: Column) -> Column:
        # a place may reach into the next part, so its words come from the whole text
        said = F.regexp_extract_all(text, F.concat(F.lit("(?=( (?:"), rule["pattern"], F.lit(")) )")), F.lit(1))
        return F.aggregate(
            F.zip_with(F.slice(parts, 2, F.size(parts)), said, lambda part, said: F.struct(
                _words_in(part).alias("step"), _words_in(said).alias("length"))),
            F.struct(_words_in(parts[0]).alias("at"), none.alias("all")),
            lambda a, part: F.struct(
                (a["at"] + part["step"]).alias("at"),
                F.concat(a["all"], F.array(F.struct(
                    a["at"].alias("start"), (a["at"] + part["length"]).alias("end"),
                    rule["priority"].alias("priority"), rule["label"].alias("label")))).alias("all")),
            lambda a: a["all"])

    tried = F.filter(rules, lambda rule: F.arrays_overlap(rule["keywords"], present))
    return F.flatten(F.transform(tried, lambda rule: let(
        _cut(text, rule["pattern"]), lambda parts: F.when(F.size(parts) > 1, places(rule, parts)).otherwise(none))))


def surviving(found: Column) -> Column:
    """Detections that lie in no other of higher priority, nor in a longer one of the same."""
    return F.filter(found, lambda d: ~F.exists(found, lambda e: (
        (e["start"] <= d["start"]) & (e["end"] >= d["end"]) & (
            (e["priority"] > d["priority"])
            | ((e["priority"] == d["priority"]) & (e["end"] - e["start"] > d["end"] - d["start"]))))))


def scan(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the license statements of every document.

    ``n_base``, ``first_word`` and ``last_word``: number of places of the base
    phrases, and the smallest and greatest index of a word that starts one;
    ``base_labels``: their labels; ``labels``: all labels, sorted and joined by
    commas; ``score``: how explicit the clearest statement is, from 0 for none
    to 1.  A null or empty text has no words and no labels.  Equal rows get equal
    results; no documents give no rows; other columns are ignored.
    """
    words = F.filter(F.split("_text", f"[{_NO_WORD}]+"), lambda w: w != "")
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    # a full stop and then each word after one space; only for texts that can match
    normal = F.when(F.size("_present") > 0, F.concat(F.lit(". "), F.translate(F.array_join("_words", " "), upper, lower), F.lit(" ")))

    def base_places(phrase: str, label: str) -> Column:
        return let(_cut(F.col("_normal"), F.lit(phrase)), lambda parts: F.struct(
            (F.size(parts) - 1).alias("n"), _words_in(parts[0]).alias("first"),
            (F.col("n_words") + 1 - _words_in(F.get(parts, F.size(parts) - 1))).alias("last"), F.lit(label).alias("label")))

    base = F.array(*[base_places(phrase, label) for phrase, label in BASE_PHRASES.items()])
    counted = (
        docs.select("doc_id", whole_text().alias("_text"))
        .select("doc_id", words.alias("_words"))
        .withColumn("_present", F.array_intersect(F.transform("_words", F.lower), F.array(*map(F.lit, keywords()))))
        .select("doc_id", F.size("_words").cast("long").alias("n_words"), "_present", normal.alias("_normal"))
        .withColumn("_base", F.when(F.col("_normal").isNotNull(), F.filter(base, lambda b: b["n"] > 0)))
        .withColumn("_more", F.when(F.col("_normal").isNotNull(), let(detections(F.col("_normal"), F.col("_present")), surviving)))
    )

    def field(of: str, name: str) -> Column:
        return F.coalesce(F.transform(of, lambda x: x[name]), F.array())

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return counted.select(
        "doc_id", "n_words",
        F.aggregate(field("_base", "n"), F.lit(0).cast("long"), lambda a, n: a + n).alias("n_base"),
        F.array_min(field("_base", "first")).cast("long").alias("first_word"),
        F.array_max(field("_base", "last")).cast("long").alias("last_word"),
        joined(field("_base", "label")).alias("base_labels"),
        joined(F.concat(field("_base", "label"), field("_more", "label"))).alias("labels"),
        F.when(F.size(field("_base", "n")) > 0, 1.0).otherwise(
            F.coalesce(F.array_max(field("_more", "priority")) / 4, F.lit(0.0))).alias("score"),
    )


def document_licenses(spark: SparkSession, source: str) -> DataFrame:
    """License statements in every document."""
    return scan(documents(spark, source))
