"""License scan: which licences a text names, and where.

One Aho-Corasick automaton finds all notice phrases and identifier tags in a
single pass over the words of a text. What follows a tag is a licence expression
(``MIT OR (Apache-2.0 AND BSD-3-Clause)``); a shunting-yard parser turns it into
the licences it names and whether some allowed choice is free of copyleft.

Words are runs of letters, digits and non-ASCII characters, A-Z in lower case.
A null or empty text has no words and no licence. Very long texts are scanned
whole, repeated rows each on their own; a broken expression counts as far as it
can be read.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fiscal_lens.llm.text import slices

# Phrases that name a licence, with its label.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Further wordings of notices, with the label of their licence.
NOTICE_PHRASES = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "boost software license": "boost",
    "bsd license": "bsd",
    "isc license": "isc",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "creative commons attribution": "cc-by",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nc nd": "cc-by-nc-nd",
    "cc0": "cc0",
    "released into the public domain": "public-domain",
}
TAG = "spdx license identifier"
# The label of an identifier is the one of these that it starts with. Other words after a tag name no
# licence, but for the cc-by family and references to a licence of the project's own.
IDENTIFIER_FAMILIES = (
    "agpl", "lgpl", "gpl", "gfdl", "apache", "mpl", "epl", "bsd", "isc", "mit", "cc0",
    "0bsd", "afl", "artistic", "bsl", "cddl", "eupl", "ms-pl", "ms-rl", "ncsa", "ofl", "openssl", "osl", "php",
    "postgresql", "psf", "python", "ruby", "unicode", "unlicense", "vim", "wtfpl", "x11", "zlib", "zpl",
)
COPYLEFT = {"gpl", "lgpl", "agpl", "gfdl", "mpl", "epl", "cc-by-sa", "cc-by-nc-sa"}
# How sure a text states its licence: by a tag, by a notice, by a mere name.
TAG_SCORE, NOTICE_SCORE, NAME_SCORE = 1.0, 0.9, 0.7

_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 or 48 <= b <= 57 else 32 for b in range(256))
_TAGGED = re.compile(rb"spdx-license-identifier[ \t]*:?([^\n\r]*)")
_TOKEN = re.compile(r"[()]|[a-z0-9][a-z0-9.+:-]*")
_BINDING = {"or": 1, "and": 2, "with": 3}


@dataclass(frozen=True)
class Terms:
    """What an expression comes to: its licences, and whether a choice without copyleft exists."""

    labels: frozenset[str]
    free: bool


def identifier_label(name: str) -> str | None:
    """The label of one licence identifier in lower case; None if it is no known one."""
    for family in IDENTIFIER_FAMILIES:
        if name == family or name.startswith((family + "-", family + "+")):
            return family
    # cc-by-4.0 and cc-by-nc-sa-4.0: the version is no part of the label.
    if name.startswith("cc-by"):
        return re.sub(r"-\d[\d.]*$", "", name)
    return name if name.startswith("licenseref-") else None


def evaluate(expression: str) -> Terms | None:
    """Shunting-yard evaluation of a licence expression; None if it names no licence.

    ``with`` binds tightest (licence and exception), then ``and``, then ``or``.
    """
    values: list[Terms] = []
    waiting: list[str] = []

    def combine() -> None:
        operator = waiting.pop()
        if operator == "(" or len(values) < 2:
            return
        right, left = values.pop(), values.pop()
        if operator == "with":  # an exception only adds permissions
            values.append(left)
        elif operator == "and":
            values.append(Terms(left.labels | right.labels, left.free and right.free))
        else:
            values.append(Terms(left.labels | right.labels, left.free or right.free))

    after_value = False
    for token in _TOKEN.findall(expression.lower()):
        if token == "(":
            if after_value:
                break  # prose after the expression
            waiting.append(token)
        elif token == ")":
            while waiting and waiting[-1] != "(":
                combine()
            if waiting:
                waiting.pop()
        elif token in _BINDING:
            if not after_value:
                break
            while waiting and waiting[-1] != "(" and _BINDING[waiting[-1]] >= _BINDING[token]:
                combine()
            waiting.append(token)
            after_value = False
        elif after_value:
            break
        else:
            label = identifier_label(token)
            exception = bool(waiting) and waiting[-1] == "with"
            if label is None and not exception:
                break
            values.append(Terms(frozenset([label or token]), label not in COPYLEFT))
            after_value = True
    while waiting:
        combine()
    return values[0] if values else None


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    """All phrases, with a space at both ends so that only whole words match."""
    found = ahocorasick.Automaton()
    phrases = [(p, label, True) for p, label in BASE_PHRASES.items()]
    phrases += [(p, label, False) for p, label in NOTICE_PHRASES.items()] + [(TAG, "", False)]
    for phrase, label, base in phrases:
        found.add_word(f" {phrase} ", (len(phrase) + 2, label, base))
    found.make_automaton()
    return found


@dataclass
class Scan:
    n_words: int = 0
    # Label and first word of every base phrase found.
    places: list[tuple[str, int]] = field(default_factory=list)
    labels: set[str] = field(default_factory=set)
    expressions: list[str] = field(default_factory=list)
    copyleft: bool = False
    score: float = 0.0


def scan(text: str | None) -> Scan:
    """All licences named in one text."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.translate(_PLAIN).split()
    out = Scan(len(words))
    # Latin-1 keeps one character per byte, whatever the language.
    line = f" {b' '.join(words).decode('latin-1')} "
    seen, at, tagged = 0, 0, False
    for end, (length, label, base) in _automaton().iter(line):
        start = end + 1 - length
        # Words before a match: spaces before it, counted on from the last match.
        at += line.count(" ", seen, start) if start >= seen else -line.count(" ", start, seen)
        seen = start
        if not label:
            tagged = True
            continue
        out.labels.add(label)
        out.copyleft |= label in COPYLEFT
        out.score = max(out.score, NAME_SCORE if base else NOTICE_SCORE)
        if base:
            out.places.append((label, at))
    for match in _TAGGED.finditer(raw.lower()) if tagged else ():
        expression = match[1].decode("utf-8", "replace").strip()
        if terms := evaluate(expression):
            out.labels |= terms.labels
            out.copyleft |= not terms.free
            out.expressions.append(expression)
            out.score = TAG_SCORE
    return out


LICENSE = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("places", T.ArrayType(T.StructType([T.StructField("label", T.StringType()), T.StructField("word", T.LongType())]))),
    T.StructField("labels", T.ArrayType(T.StringType())),
    T.StructField("expressions", T.ArrayType(T.StringType())),
    T.StructField("copyleft", T.BooleanType()),
    T.StructField("score", T.DoubleType()),
])
_PLACES = pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64())]))


def scan_licenses(docs: DataFrame, text_col: str = "text", out_col: str = "license") -> DataFrame:
    """docs with a struct ``out_col`` (replaced if it exists): number of words,
    places of base phrases, sorted labels, tagged expressions, whether copyleft
    applies, and a score from 0 to 1 of how clearly the text states a licence."""
    kept = [f for f in docs.schema.fields if f.name != out_col]
    docs = docs.select(*[docs[f"`{f.name}`"] for f in kept])
    at = docs.columns.index(text_col)

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [scan(t) for t in batch.column(at).to_pylist()]
            parts = pa.StructArray.from_arrays(
                [
                    pa.array([s.n_words for s in found], pa.int64()),
                    pa.array([[{"label": x, "word": w} for x, w in s.places] for s in found], _PLACES),
                    pa.array([sorted(s.labels) for s in found], pa.list_(pa.string())),
                    pa.array([s.expressions for s in found], pa.list_(pa.string())),
                    pa.array([s.copyleft for s in found], pa.bool_()),
                    pa.array([s.score for s in found], pa.float64()),
                ],
                names=LICENSE.names,
            )
            yield pa.RecordBatch.from_arrays([*batch.columns, parts], [*batch.schema.names, out_col])

    return docs.mapInArrow(scanned, T.StructType([*kept, T.StructField(out_col, LICENSE)]))


def license_report(docs: DataFrame) -> DataFrame:
    """One row per document: how often and where it names a licence, and which."""
    found = scan_licenses(docs.select("doc_id", "text"))
    base, places = F.col("license.places.label"), F.col("license.places.word")
    return found.select(
        "doc_id",
        "license.n_words",
        F.size(places).cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base)), ",").alias("base_labels"),
        F.array_join("license.labels", ",").alias("labels"),
        "license.score",
        "license.copyleft",
        F.array_join("license.expressions", "; ").alias("expressions"),
    )
