"""Finding and masking personal data.

Patterns propose spans, checksums confirm those that carry one (Luhn for card
numbers, mod 97 for bank accounts), and words near a span raise or lower its
score.  Mail and network addresses, card numbers and international phone
numbers are always reported; the remaining kinds are ambiguous and are
reported only if the score says so.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.corpus import documents, rows_in

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "national_id", "local_phone")
CONTEXT = 48            # characters on either side in which context words count
ACCEPT = 0.5

# What a pattern is worth by itself, and the words that speak for each kind.
PRIOR = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.8, "national_id": 0.3, "local_phone": 0.3}
SUPPORT = {
    "email": ("mail", "contact", "write to"),
    "ip": ("server", "host", "address", "login"),
    "card": ("card", "visa", "payment", "credit"),
    "phone": ("phone", "call", "mobile", "tel"),
    "iban": ("iban", "account", "bank", "transfer"),
    "national_id": ("ssn", "social security", "tax id"),
    "local_phone": ("phone", "call", "mobile", "tel", "fax"),
}
DOUBT = ("version", "isbn", "order no", "part no", "example")

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*+")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Characters of a bank account number, and the countries whose accounts have so many.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
_IBAN = re.compile(r"\b(?:" + "|".join(
    f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{{length // 4 - 1}}}"
    + (f" ?[A-Z0-9]{{{length % 4}}}" if length % 4 else "")
    for length, countries in ACCOUNT_LENGTHS.items()) + r")\b")
_NATIONAL = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
_LOCAL_PHONE = re.compile(r"\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}(?![0-9])")


class Span(NamedTuple):
    """A find: its kind, its first and one past its last character, and a score up to 1."""

    kind: str
    start: int
    end: int
    score: float


def luhn(digits: str) -> bool:
    """The check of card numbers: every second digit from the right counts double."""
    twice = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(twice)) % 10 == 0


def mod97(account: str) -> bool:
    """The check of international bank accounts, letters counting from 10."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Mail addresses, found from the @ outwards so that long words cost nothing."""
    floor = 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > floor and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            floor = m.end()
            yield start, floor


def addresses(text: str) -> Iterator[tuple[int, int]]:
    """Network addresses: every four numbers in a row of dotted ones, each at most 255."""
    for m in _DOTTED.finditer(text):
        if m.group().count(".") < 3:
            continue
        parts, at = m.group().split("."), m.start()
        for i in range(0, len(parts) - 3, 4):
            four = parts[i:i + 4]
            end = at + sum(map(len, four)) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in four):
                yield at, end
            at = end + 1


def cards(text: str) -> Iterator[tuple[int, int]]:
    for m in _DIGITS.finditer(text):
        if m.end() - m.start() >= 16:
            digits = m.group().replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and luhn(digits):
                yield m.span()


def phones(text: str) -> Iterator[tuple[int, int]]:
    for m in _PHONE.finditer(text):
        if 8 <= sum(map(str.isdigit, m.group())) <= 15:
            yield m.span()


def accounts(text: str) -> Iterator[tuple[int, int]]:
    """Bank accounts of their country's length; one may begin within a span that fails the check."""
    m = _IBAN.search(text)
    while m:
        good = mod97(m.group().replace(" ", ""))
        if good:
            yield m.span()
        m = _IBAN.search(text, m.end() if good else m.start() + 1)


def matches_of(pattern: re.Pattern) -> Callable[[str], Iterator[tuple[int, int]]]:
    return lambda text: (m.span() for m in pattern.finditer(text))


FINDERS: dict[str, Callable[[str], Iterator[tuple[int, int]]]] = {
    "email": emails, "ip": addresses, "card": cards, "phone": phones, "iban": accounts,
    "national_id": matches_of(_NATIONAL), "local_phone": matches_of(_LOCAL_PHONE),
}


def context_score(text: str, kind: str, start: int, end: int) -> float:
    """The pattern's own worth, moved by the words around the span."""
    near = (text[max(0, start - CONTEXT):start] + " " + text[end:end + CONTEXT]).lower()
    score = PRIOR[kind] + 0.3 * any(w in near for w in SUPPORT[kind]) - 0.2 * any(w in near for w in DOUBT)
    return round(min(1.0, max(0.0, score)), 2)


def find(text: str) -> list[Span]:
    """All personal data in ``text``, by kind in the order of ``KINDS`` and then by place."""
    found: list[Span] = []
    if not any(map(text.__contains__, "@0123456789")):
        return found
    for kind, finder in FINDERS.items():
        for start, end in finder(text):
            score = context_score(text, kind, start, end)
            if kind in BASE_KINDS:
                found.append(Span(kind, start, end, score))
            elif score >= ACCEPT and not any(s.start < end and start < s.end for s in found if s.kind != kind):
                found.append(Span(kind, start, end, score))
    return found


def mask(text: str) -> str:
    """``text`` with every find replaced by its kind, as in ``<EMAIL>``; overlapping finds give one mask."""
    out, at = [], 0
    for span in sorted(find(text), key=lambda s: (s.start, -s.end)):
        if span.start >= at:
            out += [text[at:span.start], f"<{span.kind.upper()}>"]
        at = max(at, span.end)
    return "".join([*out, text[at:]])


def detect(docs: DataFrame) -> DataFrame:
    """One row per document with its finds.

    ``n_email``, ``n_ip``, ``n_card`` and ``n_phone`` count the kinds that are
    always reported, and ``base_sha256`` is the digest of those spans.
    ``spans`` lists all finds as kind:start:end in code points, and
    ``max_score`` is the greatest score, null without finds.  A null text counts as
    empty; repeated rows are searched once each; a null ``doc_id`` stays null;
    other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows_in(batches):
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = find(text or "")
                kinds = [s.kind for s in found]
                named = [f"{s.kind}:{s.start}:{s.end}" for s in found]
                base = ",".join(n for n, k in zip(named, kinds) if k in BASE_KINDS)
                rows.append((doc_id, *map(kinds.count, BASE_KINDS), hashlib.sha256(base.encode()).hexdigest(),
                             ",".join(named), max((s.score for s in found), default=None)))
            types = [pa.int64()] * 5 + [pa.string()] * 2 + [pa.float64()]
            names = ["doc_id", *(f"n_{k}" for k in BASE_KINDS), "base_sha256", "spans", "max_score"]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, "
             "spans string, max_score double")


def masked(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` masked; null texts stay null and all columns are kept."""
    @F.pandas_udf("string")
    def mask_all(texts: pd.Series) -> pd.Series:
        return texts.map(mask, na_action="ignore")

    return docs.withColumn("text", mask_all("text"))


def personal_data(spark: SparkSession, source: str) -> DataFrame:
    """Personal data in every document."""
    return detect(documents(spark, source))
