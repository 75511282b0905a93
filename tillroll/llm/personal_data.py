"""Personal data in text: patterns propose spans, checks confirm them, nearby words move the score.

Every span has a kind, a start and an end in code points (end exclusive) and a score from 0
to 1. E-mail addresses, IPv4 addresses, payment cards and phone numbers stand on their
pattern and check alone. Bank accounts (IBAN, mod-97) are confirmed by their check digits;
US social security numbers have no checksum and need a word nearby that says what they are.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.tables import read_table

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "ssn")
#: Spans below this score are not reported.
MIN_SCORE = 0.5
_CONTEXT_CHARACTERS = 60

_EMAIL_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_EMAIL_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Possessive runs and the look-behind keep very long digit runs linear; the matches are those of the plain pattern.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
# Characters of an account number in each country that prescribes them.
_IBAN_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
        25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
        28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
        31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}
_SSN = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")
_NOT_A_DIGIT = re.compile(r"[^0-9]+")

# Words that make a span of the kind likelier when they stand close to it.
_CONTEXT = {
    "email": re.compile(r"\b(?:e-?mail|contact|write to|courriel|correo)\b", re.I),
    "ip": re.compile(r"\b(?:ip|address|host|server|client)\b", re.I),
    "card": re.compile(r"\b(?:card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta)\b", re.I),
    "phone": re.compile(r"\b(?:phone|call|tel|mobile|fax|telefon|téléphone|teléfono)\b", re.I),
    "iban": re.compile(r"\b(?:iban|account|bank|konto|compte|cuenta)\b", re.I),
    "ssn": re.compile(r"\b(?:ssn|social security|tax(?:payer)? id)\b", re.I),
}
_PRIOR = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.8, "ssn": 0.3}
_CONTEXT_GAIN = 0.5  # share of the remaining doubt that a context word removes


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


def luhn_valid(digits: str) -> bool:
    """The checksum of payment cards: every second digit from the right doubled, the sum a multiple of ten."""
    odd = sum(int(d) for d in digits[-1::-2])
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (odd + doubled) % 10 == 0


def mod97_valid(account: str) -> bool:
    """The checksum of bank accounts: the first four characters last, letters as 10 to 35, remainder 1."""
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    # Starts from each @ instead of from each word: the name is the run of name characters before it.
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _EMAIL_NAME:
            start -= 1
        domain = _EMAIL_DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def _matches(pattern: re.Pattern, confirmed: Callable[[str], bool]) -> Callable[[str], Iterator[tuple[int, int]]]:
    return lambda text: (m.span() for m in pattern.finditer(text) if confirmed(m[0]))


def _is_ip(match: str) -> bool:
    parts = [part.lstrip("0") for part in match.split(".")]
    return all(len(part) <= 3 and int(part or 0) <= 255 for part in parts)


def _is_card(match: str) -> bool:
    digits = _NOT_A_DIGIT.sub("", match)
    return 13 <= len(digits) <= 19 and luhn_valid(digits)


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    # The pattern also takes capitals and digits that follow the account; its country's length says where it ends.
    found = _IBAN.search(text)
    while found:
        start, end = found.span()
        length = _IBAN_LENGTHS.get(found[0][:2])
        if length:
            places = [i for i in range(start, end) if text[i] != " "]
            end = places[length - 1] + 1 if length <= len(places) else start
        account = text[start:end].replace(" ", "")
        whole = end == found.end() or not text[end].isalnum()
        if 15 <= len(account) <= 34 and whole and mod97_valid(account):
            yield start, end
        else:
            end = start + 1  # an account can begin inside what only looked like one
        found = _IBAN.search(text, end)


_FINDERS = {
    "email": _emails,
    "ip": _matches(_IP, _is_ip),
    "card": _matches(_CARD, _is_card),
    "phone": _matches(_PHONE, lambda match: 9 <= len(_NOT_A_DIGIT.sub("", match)) <= 15),
    "iban": _ibans,
    "ssn": _matches(_SSN, lambda match: True),
}


def find_spans(text: str | None) -> list[Span]:
    """All spans of a text, by kind as in ``KINDS`` and then by start; null and empty texts have none."""
    spans = []
    for kind in KINDS if text else ():
        for start, end in _FINDERS[kind](text):
            before, after = text[max(0, start - _CONTEXT_CHARACTERS) : start], text[end : end + _CONTEXT_CHARACTERS]
            score = _PRIOR[kind]
            if _CONTEXT[kind].search(before) or _CONTEXT[kind].search(after):
                score += _CONTEXT_GAIN * (1 - score)
            if score >= MIN_SCORE:
                spans.append(Span(kind, start, end, round(score, 3)))
    return spans


def _spans_of(texts: pd.Series) -> pd.Series:
    return pd.Series([[span._asdict() for span in find_spans(text)] for text in texts], dtype=object)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per document row: ``doc_id`` and its ``spans``; texts without any keep an empty list."""
    spans = F.pandas_udf(_spans_of, "array<struct<kind: string, start: int, end: int, score: double>>")
    return docs.select("doc_id", spans("text").alias("spans"))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of e-mail, IP, card and phone spans in every document, a digest of those, and all spans as text."""
    found = find_personal_data(read_table(spark, tables_dir, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("bigint").alias(f"n_{k}") for k in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))
