"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust the score.

Every kind has a pattern and a starting score. A checksum (Luhn for payment
cards, mod 97 for bank accounts) removes spans that fail it. Words close to a
span that name its kind raise the score, and a span counts from a score of
``MIN_SCORE``. Patterns that are plain enough start above that line; others,
such as a bare national phone number, need a word nearby that supports them.

Positions are code points, the end exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructType

from segmentry.llm.tables import documents

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
CONTEXT_SCORE = 0.3

# Kinds in the order in which spans are listed. The first four count for every text without any context.
PLAIN_KINDS = ["email", "ip", "card", "phone"]
KINDS = [*PLAIN_KINDS, "iban", "national_id", "local_phone", "short_card", "secret"]

SPAN_TYPE = ArrayType(
    StructType()
    .add("kind", StringType()).add("start", IntegerType()).add("end", IntegerType()).add("score", DoubleType())
)
_ARROW_SPANS = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])
)

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_ACCOUNT = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
# How many characters an international account number has, by country.
_ACCOUNT_CHARS = {
    c[:2]: int(c[2:])
    for c in (
        "AD24 AE23 AL28 AT20 AZ28 BA20 BE16 BG22 BH22 BI27 BR29 BY28 CH21 CR22 CY28 CZ24 DE22 DJ27 DK18 DO28 EE20 EG29 "
        "ES24 FI18 FK18 FO18 FR27 GB22 GE22 GI23 GL18 GR27 GT28 HN28 HR21 HU28 IE22 IL23 IQ23 IS26 IT27 JO30 KW30 KZ20 "
        "LB28 LC32 LI21 LT20 LU20 LV21 LY25 MC27 MD24 ME22 MK19 MN20 MR27 MT31 MU30 NI28 NL18 NO15 OM23 PK24 PL28 PS29 "
        "PT25 QA29 RO24 RS22 RU33 SA24 SC31 SD18 SE24 SI19 SK24 SM27 SO23 ST25 SV28 TL23 TN24 TR26 UA29 VA22 VG24 XK20 YE30"
    ).split()
}


def luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of those before it."""
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 if value > 9 else value
    return total % 10 == 0


def mod_97(account: str) -> bool:
    """Whether an international bank account number has the remainder 1 that its check digits promise."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses found from each @ outwards, which takes linear time in texts of any shape."""
    last = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL_PART:
            start -= 1
        found = _DOMAIN.match(text, at) if start < at else None
        if found:
            last = found.end()
            yield start, last
        else:
            last = max(last, at + 1)
        at = text.find("@", max(last, at + 1))


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """Bank accounts, cut to the length that their country uses, as capitals and digits may follow them."""
    found = _ACCOUNT.search(text)
    while found:
        start, end = found.span()
        chars = _ACCOUNT_CHARS.get(text[start:start + 2])
        usual = chars and re.compile(rf"(?:[A-Z0-9] ?){{{chars - 1}}}[A-Z0-9](?![A-Za-z0-9])").match(text, start)
        ends = [usual.end(), end] if usual else [end]
        valid = next((e for e in ends if mod_97(text[start:e].replace(" ", ""))), None)
        if valid:
            yield start, valid
        # Without one here, another may begin within these words.
        found = _ACCOUNT.search(text, valid or start + 1)


def _pattern(pattern: str, valid: Callable[[str], bool]) -> Callable[[str], Iterator[tuple[int, int]]]:
    compiled = re.compile(pattern)
    return lambda text: (m.span() for m in compiled.finditer(text) if valid(m.group()))


def _always(_: str) -> bool:
    return True


# kind: (finder, starting score, words nearby that support it)
FINDERS: dict[str, tuple[Callable[[str], Iterator[tuple[int, int]]], float, str]] = {
    "email": (_emails, 0.9, "mail|contact|write|kontakt|correo|courriel"),
    "ip": (
        _pattern(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", lambda s: all(len(p := n.lstrip("0")) <= 3 and int(p or 0) <= 255 for n in s.split("."))),
        0.6,
        "ip|address|host|server|login",
    ),
    "card": (
        _pattern(r"[0-9](?:[ -]?[0-9])++", lambda s: 16 <= len(d := _digits(s)) <= 19 and luhn(d)),
        0.7,
        "card|visa|credit|karte|tarjeta|carte",
    ),
    "phone": (
        _pattern(r"\+[0-9][ ().0-9-]+[0-9]", lambda s: 8 <= len(_digits(s)) <= 15),
        0.6,
        "phone|tel|call|mobile|fax|telefon",
    ),
    "iban": (
        _accounts,
        0.9,
        "iban|account|bank|konto|cuenta|compte",
    ),
    "national_id": (
        _pattern(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])", _always),
        0.3,
        "ssn|social|security|identity|taxpayer",
    ),
    "local_phone": (
        _pattern(r"(?<![0-9+])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])", _always),
        0.3,
        "phone|tel|call|mobile|fax|telefon|telephone|contact",
    ),
    "short_card": (
        _pattern(r"(?<![0-9])[0-9](?:[ -]?[0-9]){12,14}(?![0-9])", lambda s: luhn(_digits(s))),
        0.3,
        "card|visa|amex|credit|diners|karte|tarjeta|carte",
    ),
    "secret": (
        _pattern(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z_-]*[0-9])[A-Za-z0-9_-]{20,}+(?![A-Za-z0-9+/_-])", _always),
        0.3,
        "token|secret|password|passwd|apikey|api_key|api key|credential",
    ),
}
_CONTEXT = {kind: re.compile(rf"(?<![^\W_])(?:{words})(?![^\W_])", re.IGNORECASE) for kind, (_, _, words) in FINDERS.items()}


def find_spans(text: str) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) of every span that counts, by kind in the order of KINDS, then by start."""
    found: list[tuple[str, int, int, float]] = []
    if not re.search("[0-9@]", text):
        return found
    for kind in KINDS:
        finder, score, _ = FINDERS[kind]
        taken = [] if kind in PLAIN_KINDS else sorted((s, e) for _, s, e, _ in found)
        at = 0
        for start, end in finder(text):
            while at < len(taken) and taken[at][1] <= start:
                at += 1
            if at < len(taken) and taken[at][0] < end:
                continue  # part of a span of an earlier kind
            near = text[max(0, start - CONTEXT_CHARS):start] + "\n" + text[end:end + CONTEXT_CHARS]
            total = min(1.0, score + CONTEXT_SCORE * bool(_CONTEXT[kind].search(near)))
            if total >= MIN_SCORE:
                found.append((kind, start, end, total))
    return found


@F.arrow_udf(SPAN_TYPE)
def spans_of(texts: pa.Array) -> pa.Array:
    """The spans of each text; none for a null."""
    rows = [[dict(zip(("kind", "start", "end", "score"), s)) for s in find_spans(t.as_py() or "")] for t in texts]
    return pa.array(rows, _ARROW_SPANS)


@F.arrow_udf(StringType())
def masked(texts: pa.Array) -> pa.Array:
    """Each text with its spans replaced by their kind in brackets, such as [EMAIL]; a null stays null."""
    out = []
    for value in texts:
        text = value.as_py()
        if text is not None:
            parts, last = [], 0
            for kind, start, end, _ in sorted(find_spans(text), key=lambda s: (s[1], -s[2])):
                if end > last:
                    parts += [text[last:start], f"[{kind.upper()}]" if start >= last else ""]
                    last = end
            text = "".join([*parts, text[last:]])
        out.append(text)
    return pa.array(out, pa.string())


def joined(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts of the plain kinds, their digest, and all spans.

    A document without any, or with a null text, has zero counts and an empty list.
    """
    found = documents(spark, tables_dir).select("doc_id", spans_of("text").alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    plain = F.filter("found", lambda s: s["kind"].isin(PLAIN_KINDS))
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in PLAIN_KINDS],
        F.sha2(joined(plain).cast("binary"), 256).alias("base_sha256"),
        joined(F.col("found")).alias("spans"),
    )
