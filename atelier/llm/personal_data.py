"""Finding and masking personal data.

Patterns propose spans, and checks on their digits confirm them: the parts of an
address, the Luhn sum of a card number, the remainder modulo 97 of a bank account
number. Each span gets a score, which words nearby that name its kind raise.
Kinds without a check of their own count only with such a word nearby.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which spans that start together are listed.
KINDS = ("email", "ip", "card", "phone", "iban", "ssn")
SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.9, "ssn": 0.3}
CONTEXT = {
    "email": ("mail", "contact", "write"),
    "ip": ("ip", "address", "host", "server"),
    "card": ("card", "visa", "credit", "payment"),
    "phone": ("phone", "call", "tel", "mobile", "fax"),
    "iban": ("iban", "bank", "account"),
    "ssn": ("ssn", "social", "security"),
}
CONTEXT_SHARE, CONTEXT_CHARACTERS, THRESHOLD = 0.5, 60, 0.5
SPANS = "array<struct<kind:string,start:long,end:long,score:double>>"

# No pattern tries again from inside a run of digits, so long runs cost linear time.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}\b")
_SSN = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
_WORD = re.compile(r"[a-z]+")
_DIGIT = re.compile("[0-9]")


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


def luhn(digits: str) -> bool:
    """Whether the digits have a valid Luhn sum."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def mod97(account: str) -> bool:
    """Whether an international bank account number has the remainder 1."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at) if start < at else None
        if found:
            yield start, found.end()
            free = found.end()
        at = text.find("@", max(at + 1, free))


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers; words that follow one in capitals are given back until the check holds."""
    for found in _IBAN.finditer(text):
        end = found.end()
        while end - found.start() >= 15:
            if mod97(text[found.start() : end].replace(" ", "")):
                yield found.start(), end
                break
            end = text.rfind(" ", found.start(), end)


def _proposed(text: str) -> Iterator[tuple[str, int, int]]:
    if "@" in text:
        yield from (("email", *span) for span in _emails(text))
    if not _DIGIT.search(text):
        return
    for found in _IP.finditer(text):
        parts = [part.lstrip("0") or "0" for part in found[0].split(".")]
        if all(len(part) <= 3 and int(part) <= 255 for part in parts):
            yield "ip", *found.span()
    for found in _CARD.finditer(text):
        digits = found[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and luhn(digits):
            yield "card", *found.span()
    for found in _PHONE.finditer(text):
        if 10 <= len(_DIGIT.findall(found[0])) <= 15:
            yield "phone", *found.span()
    yield from (("iban", *span) for span in _accounts(text))
    yield from (("ssn", *found.span()) for found in _SSN.finditer(text))


def find_spans(text: str) -> list[Span]:
    """Confirmed spans by start, then kind; offsets count code points, and ``end`` is exclusive."""
    spans = []
    for kind, start, end in _proposed(text):
        near = text[max(0, start - CONTEXT_CHARACTERS) : start] + " " + text[end : end + CONTEXT_CHARACTERS]
        named = not set(CONTEXT[kind]).isdisjoint(_WORD.findall(near.lower()))
        score = SCORES[kind] + CONTEXT_SHARE * (1 - SCORES[kind]) * named
        if score >= THRESHOLD:
            spans.append(Span(kind, start, end, score))
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind)))


def mask(text: str, spans: list[Span]) -> str:
    """The text with each span, or run of overlapping spans, replaced by its kind in brackets."""
    parts, at = [], 0
    for span in spans:
        if span.start >= at:
            parts += [text[at : span.start], f"[{span.kind.upper()}]"]
        at = max(at, span.end)
    return "".join([*parts, text[at:]])


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))
    for batch in batches:
        texts = batch.column("text").to_pylist()
        found = [find_spans(text or "") for text in texts]
        masked = [mask(text, spans) if spans else text for text, spans in zip(texts, found)]
        rows = [[s._asdict() for s in spans] for spans in found]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, kind), pa.array(masked, pa.string())], ["doc_id", "spans", "masked"])


def personal_data(documents: DataFrame) -> DataFrame:
    """Find personal data in whole texts: ``doc_id``, its ``spans`` and the ``masked`` text.

    Takes ``documents(doc_id, text)``; other columns are ignored, and repeated
    rows are each searched. A null text has no spans and stays null. An empty
    table gives an empty result.
    """
    return documents.selectExpr("doc_id", "string(text) AS text").mapInArrow(_search, f"doc_id long, spans {SPANS}, masked string")


def mask_texts(documents: DataFrame) -> DataFrame:
    """``documents`` with personal data in ``text`` replaced by its kind; all rows and other columns stay as they are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            masked = [mask(text, find_spans(text)) if text else text for text in batch.column(at).to_pylist()]
            columns = [*batch.columns[:at], pa.array(masked, batch.schema.field(at).type), *batch.columns[at + 1 :]]
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    documents = documents.withColumn("text", F.col("text").cast("string"))
    return documents.mapInArrow(run, documents.schema)


def of_kinds(spans: str, *kinds: str) -> Column:
    """The spans of a column that are of the given kinds."""
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def span_list(spans: str, *kinds: str) -> Column:
    """The spans of a column (of the given kinds, if any) as ``kind:start:end``, joined by commas."""
    chosen = of_kinds(spans, *kinds) if kinds else F.col(spans)
    return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
