"""Personal data in texts: where it stands, and the text without it.

One Aho-Corasick automaton passes over a text and finds anchors: at-signs, plus
signs before a digit, digits before a point, digits, schemes of web addresses and the
word IBAN. From each anchor a small parser expands to the boundaries of what could
stand there and validates it:

* ``email``: an address with a domain of two labels or more
* ``ip``: four numbers up to 255
* ``card``: 16 to 19 digits, alone or apart by one space or hyphen, that pass Luhn's check
* ``phone``: a plus sign and 8 to 15 digits
* ``login``: a web address with a user name before its host
* ``account``: a handle such as ``@some_name``, at the start of a word
* ``iban``: a bank account number with right check digits after the word IBAN

Spans of one kind do not overlap; those of two kinds can (the host of a login may be
part of an email). What a parser rejects is passed over whole. Positions count code
points. A null or empty text has no spans, very long texts are read whole, and repeated
rows are each scanned on their own. An empty table gives an empty one.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fiscal_lens.llm.text import slices

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "login", "account", "iban")
SCHEMES = ("http://", "https://", "ftp://", "ftps://", "sftp://", "ssh://")

CARD_DIGITS = (16, 19)
PHONE_DIGITS = (8, 15)
HANDLE_LENGTH = (3, 30)

_WORD = string.ascii_letters + string.digits
_LOCAL = _WORD + "._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_THREE_PARTS = re.compile(r"\.[0-9]+\.[0-9]+\.[0-9]+")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"[0-9 ().-]*+")
_HANDLE = re.compile(r"[A-Za-z0-9_]++")
_USER = re.compile(r"[^\s/?#@<>\"']++@(?=[A-Za-z0-9])")
_HOST = re.compile(r"[^\s<>\"']++")
_IBAN = re.compile(r"[ :.#]{0,3}([A-Za-z]{2}[0-9]{2}(?: ?[A-Za-z0-9]){11,30})")

# A parser takes the text, where the anchor starts, and where its kind's last match
# ended. It returns start and end of what it read (or None) and whether that is valid.
Read = tuple[int, int, bool] | None


def luhn(digits: str) -> bool:
    """Whether the last digit checks the others."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _only_digits(text: str) -> str:
    return "".join(c for c in text if c in string.digits)


def _back(text: str, allowed: str, at: int, bound: int) -> int:
    """Where the run of allowed characters before ``at`` starts, not before ``bound``."""
    return bound + len(text[bound:at].rstrip(allowed))


def email(text: str, at: int, bound: int) -> Read:
    start = _back(text, _LOCAL, at, bound)
    domain = _DOMAIN.match(text, at + 1)
    return (start, domain.end(), True) if domain and start < at else None


def ip(text: str, at: int, bound: int) -> Read:
    rest = _THREE_PARTS.match(text, at + 1)
    if not rest:
        return None
    start = _back(text, string.digits, at + 1, bound)
    parts = [p.lstrip("0") for p in text[start : rest.end()].split(".")]
    return start, rest.end(), all(len(p) <= 3 and int(p or 0) <= 255 for p in parts)


def card(text: str, at: int, bound: int) -> Read:
    found = _DIGITS.match(text, at)
    if not found:
        return None
    digits = _only_digits(found[0]) if found.end() - at >= CARD_DIGITS[0] else ""
    return at, found.end(), CARD_DIGITS[0] <= len(digits) <= CARD_DIGITS[1] and luhn(digits)


def phone(text: str, at: int, bound: int) -> Read:
    run = text[at + 2 : _PHONE.match(text, at + 2).end()].rstrip(" ().-")
    if len(run) < 2:
        return None
    digits = 1 + len(_only_digits(run))
    return at, at + 2 + len(run), PHONE_DIGITS[0] <= digits <= PHONE_DIGITS[1]


def login(text: str, at: int, bound: int) -> Read:
    start = text.index("://", at) + 3
    user = _USER.match(text, start)
    return (at, _HOST.match(text, user.end()).end(), True) if user else None


def account(text: str, at: int, bound: int) -> Read:
    handle = _HANDLE.match(text, at + 1)
    if not handle or (at and (text[at - 1].isalnum() or text[at - 1] in "._%+-@/")):
        return None
    is_domain = text[handle.end() : handle.end() + 1] in (".", "-") and text[handle.end() + 1 : handle.end() + 2].isalnum()
    return at, handle.end(), HANDLE_LENGTH[0] <= len(handle[0]) <= HANDLE_LENGTH[1] and not is_domain


def iban(text: str, at: int, bound: int) -> Read:
    found = _IBAN.match(text, at + 4)
    if not found:
        return None
    # Words may follow the number: the longest part with right check digits counts.
    start, end = found.span(1)
    while end - start >= 15:
        number = text[start:end].replace(" ", "").upper()
        if text[end - 1] != " " and int("".join(str(int(c, 36)) for c in number[4:] + number[:4])) % 97 == 1:
            return start, end, True
        end -= 1
    return None


PARSERS = {"email": email, "ip": ip, "card": card, "phone": phone, "login": login, "account": account, "iban": iban}


@lru_cache(maxsize=1)
def _anchors() -> ahocorasick.Automaton:
    """Each anchor with its length and the kinds that it can stand for."""
    kinds = {"@": ("email", "account")}
    for d in string.digits:
        kinds |= {d: ("card",), f"{d}.": ("ip",), f"+{d}": ("phone",)}
    kinds |= {s: ("login",) for s in SCHEMES} | {w: ("iban",) for w in ("IBAN", "Iban", "iban")}
    found = ahocorasick.Automaton()
    for anchor, which in kinds.items():
        found.add_word(anchor, (len(anchor), which))
    found.make_automaton()
    return found


def find(text: str | None) -> list[tuple[str, int, int]]:
    """kind, start and end of all personal data in one text, by kind and place."""
    ends = dict.fromkeys(KINDS, 0)
    found: dict[str, list[tuple[str, int, int]]] = {k: [] for k in KINDS}
    for last, (length, kinds) in _anchors().iter(text or ""):
        at = last + 1 - length
        for kind in kinds:
            if at < ends[kind]:
                continue
            read = PARSERS[kind](text, at, ends[kind])
            if read:
                start, ends[kind], valid = read
                if valid:
                    found[kind].append((kind, start, ends[kind]))
            elif kind == "email":
                ends[kind] = at + 1  # no address reaches over an at-sign
    return [span for kind in KINDS for span in found[kind]]


def without(text: str | None, spans: list[tuple[str, int, int]]) -> str | None:
    """The text with each span, or run of overlapping ones, replaced by ``[KIND]``."""
    parts, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            parts += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]]) if parts else text


_SPAN = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
SPAN = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType()),
]))


def find_personal_data(docs: DataFrame, text_col: str = "text", out_col: str = "personal", mask: bool = False) -> DataFrame:
    """docs with an array ``out_col`` of kind, start and end (a column of that name is
    replaced); with ``mask`` the text itself has its personal data replaced, too."""
    kept = [f for f in docs.schema.fields if f.name != out_col]
    docs = docs.select(*[docs[f"`{f.name}`"] for f in kept])
    at = docs.columns.index(text_col)

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column(at).to_pylist()
            found = [find(t) for t in texts]
            columns = list(batch.columns)
            if mask:
                columns[at] = pa.array([without(t, s) for t, s in zip(texts, found, strict=True)], pa.string())
            spans = pa.array([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in x] for x in found], _SPAN)
            yield pa.RecordBatch.from_arrays([*columns, spans], [*batch.schema.names, out_col])

    return docs.mapInArrow(scanned, T.StructType([*kept, T.StructField(out_col, SPAN)]))


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(docs: DataFrame) -> DataFrame:
    """One row per document: how many spans of each base kind, a checksum of those
    spans, and all spans."""
    spans = F.col("personal")
    base = F.filter(spans, lambda s: s["kind"].isin(*BASE_KINDS))
    return find_personal_data(docs.select("doc_id", "text")).select(
        "doc_id",
        *[_count(spans, kind) for kind in BASE_KINDS],
        F.sha2(_listed(base).cast("binary"), 256).alias("base_sha256"),
        _listed(spans).alias("spans"),
    )
