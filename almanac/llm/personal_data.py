"""Personal data in texts: patterns propose spans, checksums confirm them, context scores them.

Patterns find candidates of each kind.  Candidates that have a checksum must pass it
(Luhn for payment cards, mod 97 for IBANs); the others must have plausible parts.  A
span's score starts from its kind and rises when a word that goes with the kind stands
nearby.  Kinds whose pattern alone is weak, such as a plain phone or identity number,
are only kept with such a word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.sources.tables import table_path

#: Kinds that need no context, in the order in which equal starts are listed.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "local_phone", "national_id")
#: Characters on each side of a span that are searched for context words.
CONTEXT = 40
KEEP_SCORE = 0.5

#: Score without context, and the words that raise it by half.
SCORES = {
    "email": (0.9, "mail contact write"),
    "ip": (0.6, "ip address host server login"),
    "card": (0.8, "card credit visa mastercard payment debit"),
    "phone": (0.7, "phone call tel mobile fax"),
    "iban": (0.9, "iban bank account konto compte cuenta"),
    "local_phone": (0.2, "phone call tel telefon téléphone teléfono mobile fax"),
    "national_id": (0.2, "ssn social security passport identity"),
}
_WORDS = {kind: re.compile(rf"\b(?:{'|'.join(words.split())})", re.I) for kind, (_, words) in SCORES.items()}

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Characters of an IBAN by its country.
IBAN_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA",
        23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD", 28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
        29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}
_KNOWN = "|".join(rf"{country}(?: ?[A-Z0-9]){{{length - 2}}}" for country, length in IBAN_LENGTHS.items())
#: Of countries without a known length, as much as can belong to the number.
_IBAN = re.compile(rf"\b(?=[A-Z]{{2}}[0-9]{{2}})(?:{_KNOWN}|(?!{'|'.join(IBAN_LENGTHS)})[A-Z]{{2}}(?: ?[A-Z0-9]){{13,32}})\b")
_LOCAL_PHONE = re.compile(r"(?<![0-9+.-])(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])[0-9]{3,4}[ .-]?[0-9]{3,4}(?![0-9.-])")
_NATIONAL_ID = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")


class Span(NamedTuple):
    """A stretch of text, in code points, that holds personal data of one kind."""

    kind: str
    start: int
    end: int
    score: float


def luhn(digits: str) -> bool:
    """Whether a row of digits passes the Luhn check."""
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def mod97(iban: str) -> bool:
    """Whether an IBAN without spaces passes its check digits."""
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from their @ sign so that plain words are never tried."""
    free = 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > free and text[start - 1] in _LOCAL_PART:
            start -= 1
        if start < m.start():
            free = m.end()
            yield start, free


def _candidates(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans whose pattern and checksum hold."""
    if "@" in text:
        for start, end in _emails(text):
            yield "email", start, end
    for m in _IP.finditer(text):
        if all(len(n) < 4 and int(n or "0") <= 255 for n in (part.lstrip("0") for part in m[0].split("."))):
            yield "ip", *m.span()
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := m[0].replace(" ", "").replace("-", "")) <= 19 and luhn(digits):
            yield "card", *m.span()
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= sum("0" <= c <= "9" for c in m[0]) <= 15:
                yield "phone", *m.span()
    at = 0
    while m := _IBAN.search(text, at):
        at = m.start() + 1  # another number may begin inside one that fails
        if mod97(m[0].replace(" ", "")):
            at = m.end()
            yield "iban", *m.span()
    for kind, pattern in (("local_phone", _LOCAL_PHONE), ("national_id", _NATIONAL_ID)):
        for m in pattern.finditer(text):
            yield kind, *m.span()


def find_spans(text: str | None) -> list[Span]:
    """Personal data in ``text`` by start, then kind.

    Spans of one kind never overlap; spans of the base kinds are always kept, others
    only with a score of ``KEEP_SCORE`` and outside the base spans.
    """
    base: list[Span] = []
    more: list[Span] = []
    for kind, start, end in _candidates(text or ""):
        around = f"{text[max(0, start - CONTEXT) : start]} {text[end : end + CONTEXT]}"
        score = min(1.0, SCORES[kind][0] + 0.5 * bool(_WORDS[kind].search(around)))
        (base if kind in BASE_KINDS else more).append(Span(kind, start, end, score))
    if more:
        more = [s for s in more if s.score >= KEEP_SCORE and not any(b.start < s.end and s.start < b.end for b in base)]
    return sorted(base + more, key=lambda s: (s.start, KINDS.index(s.kind)))


def redact(text: str | None) -> str | None:
    """``text`` with each span replaced by its kind in angle brackets; overlapping spans become one."""
    if not text:
        return text
    out, at = [], 0
    for span in find_spans(text):
        if span.start >= at:
            out += [text[at : span.start], f"<{span.kind}>"]
        at = max(at, span.end)
    return "".join([*out, text[at:]])


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))


def personal_data(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key`` and ``spans`` (kind, start, end, score) of every row; null texts have none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[s._asdict() for s in find_spans(t)] for t in batch.column("body").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(found, _SPANS)], [key, "spans"])

    kind = docs.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, spans array<struct<kind:string,start:int,end:int,score:double>>"
    return docs.select(F.col(key), F.col(text).alias("body")).mapInArrow(run, schema)


def redact_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the personal data of ``text`` replaced by the names of its kinds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text)
            clean = pa.array([redact(t) for t in batch.column(at).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:at], clean, *batch.columns[at + 1 :]], batch.schema.names)

    return docs.mapInArrow(run, docs.schema)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, places and a digest of the personal data in every document."""
    found = personal_data(spark.read.parquet(table_path(folder, "documents")))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds):
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id",
        *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(listed(of(*BASE_KINDS)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
