"""Find and mask personal data in texts.

Regular expressions propose spans, checks of their digits confirm them (value
ranges, the Luhn sum of cards, the mod-97 sum of bank accounts), and words near a
span raise its score.  Kinds with a certain form are always reported; telephone
numbers without a country code look like any other number and are reported only
when a word nearby speaks of a telephone.

Defined results: a null or empty text has no spans.  Positions are code points,
ends exclusive.  Spans of one kind do not overlap; spans of different kinds may,
and masking then covers their union.  Rows and all other columns are kept.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which spans are listed.
KINDS = ["email", "ip", "card", "phone", "iban", "local_phone"]
SPAN_TYPE = "array<struct<kind:string,start:int,end:int,score:double>>"

#: Words that, near a span, make its kind likelier.
CONTEXT = {
    "email": r"e-?mail|mail|contact|kontakt|correo|courriel",
    "ip": r"ip|address|server|host|login",
    "card": r"card|visa|mastercard|amex|credit|karte|carte|tarjeta",
    "phone": r"phone|tel|telephone|call|mobile|fax|telefon|téléphone|teléfono",
    "iban": r"iban|account|bank|konto|compte|cuenta",
    "local_phone": r"phone|tel|telephone|call|mobile|fax|telefon|téléphone|teléfono",
}
NEAR = 40  # code points on either side of a span
BASE_SCORE, CONTEXT_BONUS, LEAST_SCORE = 0.6, 0.3, 0.5
UNSURE = {"local_phone": 0.3}  # base score of kinds that need context

_CONTEXT = {k: re.compile(rf"\b(?:{v})\b", re.IGNORECASE) for k, v in CONTEXT.items()}
_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A run of digits that fails from its first digit fails from every later one, so only run starts are tried.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}\b")
#: Characters of an account number by country.
_IBAN_LENGTHS = {code: int(length) for length, codes in (line.split(":") for line in (
    "15:NO", "16:BE", "18:DK FI FK FO GL NL SD", "19:MK SI", "20:AT BA EE KZ LT LU MN XK", "21:CH HR LI LV",
    "22:BG BH CR DE GB GE IE ME RS VA", "23:AE GI IL IQ OM SO TL", "24:AD CZ ES MD PK RO SA SE SK TN VG", "25:LY PT ST",
    "26:IS TR", "27:BI DJ FR GR IT MC MR SM", "28:AL AZ BY CY DO GT HN HU LB NI PL SV", "29:BR EG PS QA UA", "30:JO KW MU YE",
    "31:MT SC", "32:LC", "33:RU")) for code in codes.split()}
_LOCAL_PHONE = re.compile(r"(?<![0-9+.-])(?:\([0-9]{2,5}\) ?|0[0-9]{1,4}[ /-])[0-9]{3,4}(?:[ -]?[0-9]{2,4}){1,2}(?![0-9])")


def luhn(digits: str) -> bool:
    """Whether a digit string passes the Luhn sum."""
    own = [int(d) for d in reversed(digits)]
    return (sum(own[::2]) + sum(d * 2 - 9 * (d > 4) for d in own[1::2])) % 10 == 0


def mod97(account: str) -> bool:
    """Whether an international bank account number passes its check sum."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _account_end(candidate: str) -> int:
    """Where the account number at the start of ``candidate`` ends; 0 if there is none.
    Numbers and words in capitals may follow it.  Where the country's length is not
    known, the longest run of words that passes the check sum counts."""
    length = _IBAN_LENGTHS.get(candidate[:2])
    end = len(candidate)
    while end > 0:
        account = candidate[:end].replace(" ", "")
        if (len(account) == length if length else len(account) >= 15) and mod97(account):
            return end
        end = candidate.rfind(" ", 0, end)
    return 0


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    m = _IBAN.search(text)
    while m:
        end = _account_end(m[0])
        if end:
            yield m.start(), m.start() + end
        m = _IBAN.search(text, m.start() + (end or 1))


def _digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    # Every address has one @; the local part is the run of its characters before it.
    floor, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > floor and text[start - 1] in _LOCAL_PART:
            start -= 1
        if start < at and (m := _DOMAIN.match(text, at)):
            yield start, m.end()
            floor = m.end()
        at = text.find("@", max(at + 1, floor))


def _found(text: str) -> Iterator[tuple[str, int, int]]:
    for start, end in _emails(text):
        yield "email", start, end
    for m in _IP.finditer(text):
        if all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in m[0].split(".")):
            yield "ip", *m.span()
    for m in _CARD.finditer(text):
        if len(m[0]) >= 13 and 13 <= len(d := _digits(m[0])) <= 19 and luhn(d):
            yield "card", *m.span()
    for m in _PHONE.finditer(text):
        if 9 <= len(_digits(m[0])) <= 15:
            yield "phone", *m.span()
    for start, end in _ibans(text):
        yield "iban", start, end
    for m in _LOCAL_PHONE.finditer(text):
        yield "local_phone", *m.span()


def find_spans(text: str | None) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) of all personal data, by kind, then start."""
    spans = []
    for kind, start, end in _found(text or ""):
        near = text[max(0, start - NEAR) : start] + " " + text[end : end + NEAR]
        score = UNSURE.get(kind, BASE_SCORE) + (CONTEXT_BONUS if _CONTEXT[kind].search(near) else 0)
        taken = kind in UNSURE and any(a < end and start < b for _, a, b, _ in spans)
        if score >= LEAST_SCORE and not taken:
            spans.append((kind, start, end, round(score, 2)))
    return spans


def mask_text(text: str | None, spans: list[tuple[str, int, int]]) -> str | None:
    """The text with each span replaced by its kind in angle brackets."""
    if not spans:
        return text
    out, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            out += [text[done:start], f"<{kind}>"]
        done = max(done, end)
    return "".join(out) + text[done:]


def _spans_udf():
    def run(texts: pa.Array) -> pa.Array:
        rows = [[dict(zip(("kind", "start", "end", "score"), s)) for s in find_spans(t.as_py())] for t in texts]
        one = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])
        return pa.array(rows, pa.list_(one))

    run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, SPAN_TYPE)


def _mask_udf():
    def run(texts: pa.Array) -> pa.Array:
        whole = (t.as_py() for t in texts)
        return pa.array([mask_text(t, [s[:3] for s in find_spans(t)]) for t in whole], pa.string())

    run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "string")


def with_spans(docs: DataFrame, text_col: str = "text", spans_col: str = "spans") -> DataFrame:
    """Add ``spans_col``: the personal data of each whole text."""
    return docs.withColumn(spans_col, _spans_udf()(F.col(text_col)))


def masked(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The same rows with all personal data in ``text_col`` masked; null stays
    null."""
    return docs.withColumn(text_col, _mask_udf()(F.col(text_col)))
