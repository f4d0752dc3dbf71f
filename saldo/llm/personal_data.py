"""Personal data in texts, disguised or plain, as spans of the original text.

Plain identifiers are matched in the text as it stands. A text that shows
signs of disguise is also rewritten by a chain of transducers: look-alike and
full-width characters become plain ones, spelled digits become digits, and
``[at]`` or ``dot`` become ``@`` and ``.``. Each transducer keeps, for every
character that it writes, the stretch of the original that it came from, so
what is found in the rewritten text is reported at its place in the original.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The order in which kinds are reported.
KINDS = ("email", "ip", "card", "phone")

Span = tuple[int, int]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits does, which keeps long runs linear.
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")


def _emails(text: str) -> Iterator[Span]:
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", max(at + 1, done))


def _luhn(digits: str) -> bool:
    doubled = (2 * int(d) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _is_ip(match: str) -> bool:
    return all(len(part) <= 3 and int(part) <= 255 for part in (p.lstrip("0") or "0" for p in match.split(".")))


def _is_card(match: str) -> bool:
    digits = match.replace(" ", "").replace("-", "")
    return 16 <= len(digits) <= 19 and _luhn(digits)


def _is_phone(match: str) -> bool:
    return 8 <= len(_DIGIT.findall(match)) <= 15


def identifiers(text: str) -> dict[str, list[Span]]:
    """Plain identifiers: leftmost matches of each kind that do not overlap, without those that fail its check."""
    found = {"email": list(_emails(text))}
    for kind, pattern, valid in (("ip", _IP, _is_ip), ("card", _CARD, _is_card), ("phone", _PHONE, _is_phone)):
        found[kind] = [m.span() for m in pattern.finditer(text) if valid(m[0])]
    return found


#: Letters of other scripts that look like Latin ones, and the Latin ones.
LOOK_ALIKES = dict(zip("аеорсухіјѕԁһкмтвнАВЕКМНОРСТХІЈЅαορνΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aeopcyxijsdhkmtbhABEKMHOPCTXIJSaopvABEZHIKMNOPTYX", strict=True))
#: Characters without width that split identifiers.
INVISIBLE = "­​‌‍⁠﻿"
SPELLED = {w: str(n) for n, w in enumerate("zero one two three four five six seven eight nine".split())} | {"oh": "0", "plus": "+"}

_NUMBER = rf"(?:{'|'.join(SPELLED)})"
_FOREIGN = re.compile(f"[{''.join(LOOK_ALIKES)}{INVISIBLE}！-～٠-٩۰-۹०-९]")
_SPELLED = re.compile(rf"\b{_NUMBER}(?:[ -]{_NUMBER})*\b", re.IGNORECASE)
#: A spelled digit beside another digit. One that stands alone is part of no identifier that the plain text hides.
_BESIDE = re.compile(
    rf"\b{_NUMBER}(?:[ ().-]+|[ ]dot[ ])(?:{_NUMBER}\b|[0-9])|[0-9](?:[ ().-]+|[ ]dot[ ]){_NUMBER}\b", re.IGNORECASE
)
_BRACKETED = re.compile(r" ?([\[({<]) ?(at|dot|@) ?[\])}>] ?|(?<=[a-z0-9])[\[({<]\.[\])}>](?=[a-z0-9])", re.IGNORECASE)
#: An address with spaces around all of its signs.
_SPREAD = re.compile(r"(?<=[A-Za-z0-9]) @ [A-Za-z0-9-]+(?: \. [A-Za-z0-9-]+)+")
#: A plain "dot" joins what stands beside it. A plain "at" needs a name with a dot and an ending in letters behind it
#: ("ann at mail dot org"); "look at the dot" is no address.
_SPACED = re.compile(
    r"(?<=[a-z0-9]) (?:at (?!(?:the|an?) )(?=(?:[a-z0-9-]+ dot )+[a-z]{2,}\b)|dot (?=[a-z0-9]))", re.IGNORECASE
)
_DOTTED = re.compile(r" dot ", re.IGNORECASE)


def _plain_character(match: re.Match) -> str:
    c = match[0]
    if c in INVISIBLE:
        return ""
    if "！" <= c <= "～":
        return chr(ord(c) - 0xFEE0)
    return LOOK_ALIKES.get(c) or str(unicodedata.digit(c))


def _plain_digits(match: re.Match) -> str:
    return "".join(SPELLED[w] for w in re.split("[ -]", match[0].lower()))


def _plain_sign(match: re.Match) -> str:
    return "@" if "at" in match[0].lower() or "@" in match[0] else "."


def _without_spaces(match: re.Match) -> str:
    return match[0].replace(" ", "")


class Aligned:
    """A text with the source stretch of each of its characters."""

    def __init__(self, text: str):
        self.text, self.starts, self.ends = text, list(range(len(text))), list(range(1, len(text) + 1))

    def rewrite(self, pattern: re.Pattern, replacement: Callable[[re.Match], str]) -> None:
        """Replace all matches; what is written for a match comes from the whole match."""
        texts, starts, ends, done = [], [], [], 0
        for m in pattern.finditer(self.text):
            new = replacement(m)
            texts += self.text[done : m.start()], new
            starts += self.starts[done : m.start()] + [self.starts[m.start()]] * len(new)
            ends += self.ends[done : m.start()] + [self.ends[m.end() - 1]] * len(new)
            done = m.end()
        if done:
            self.text = "".join(texts) + self.text[done:]
            self.starts, self.ends = starts + self.starts[done:], ends + self.ends[done:]

    def source(self, span: Span) -> Span:
        return self.starts[span[0]], self.ends[span[1] - 1]


def disguised(text: str, plain: dict[str, list[Span]]) -> dict[str, list[Span]]:
    """Identifiers that only the rewritten text shows whole, at their places in the original.

    One may hold a plain identifier: where a letter of an address is a
    look-alike, the plain text shows the part behind it.
    """
    dotted = _DOTTED.search(text)
    if not (dotted or _FOREIGN.search(text) or _BRACKETED.search(text) or _BESIDE.search(text) or _SPREAD.search(text)):
        return {}
    aligned = Aligned(text)
    aligned.rewrite(_FOREIGN, _plain_character)
    aligned.rewrite(_SPELLED, _plain_digits)
    aligned.rewrite(_BRACKETED, _plain_sign)
    aligned.rewrite(_SPREAD, _without_spaces)
    if dotted:
        aligned.rewrite(_SPACED, _plain_sign)
    found = {}
    for kind, spans in identifiers(aligned.text).items():
        known = plain[kind]
        sources = map(aligned.source, spans)
        found[kind] = [s for s in sources if s not in known and all(b <= s[0] or s[1] <= a or (s[0] <= a and b <= s[1]) for a, b in known)]
    return found


_SPANS = "array<struct<kind: string, start: long, end: long, added: boolean>>"


def _finding(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind_of = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("added", pa.bool_())]))
    for batch in batches:
        rows = []
        for value in batch.column("text"):
            text = value.as_py() or ""
            plain = identifiers(text)
            more = disguised(text, plain)
            rows.append(
                [
                    {"kind": kind, "start": a, "end": b, "added": added}
                    for kind in KINDS
                    for a, b, added in sorted([(*s, False) for s in plain[kind]] + [(*s, True) for s in more.get(kind, ())])
                ]
            )
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(rows, kind_of)], ["id", "spans"])


def personal_data(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Per row: ``key`` and ``spans``, an array of kind, start, end and whether only the rewritten text shows it.

    Positions count code points, with the end left out. Spans are sorted by
    kind (email, ip, card, phone), then by start. Null counts as empty.
    """
    docs = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    found = docs.mapInArrow(_finding, f"id {docs.schema['id'].dataType.simpleString()}, spans {_SPANS}")
    return found.withColumnRenamed("id", key)


def _joined(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data in every document; counts and digest are those of plain identifiers."""
    found = personal_data(spark.read.parquet(f"{root}/documents.parquet"), "doc_id")
    plain = F.filter("spans", lambda s: ~s["added"])

    def count(kind: str) -> Column:
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, KINDS),
        F.sha2(_joined(plain), 256).alias("base_sha256"),
        _joined(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s["added"])).cast("long").alias("n_disguised"),
    )
