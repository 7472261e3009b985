"""Label cleaning expressions.

Published labels arrive in many raw spellings of one value (upper case, Title
Case, padded, with a trailing colon). Cleaning maps them all to one canonical
form so that they group together.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Whitespace removed around labels: space, tab, newline, vertical tab, form feed,
# carriage return.
WHITESPACE = " \t\n\r\f\u000b"

MISSING_TEXT = " "


def strip_whitespace(c: Column) -> Column:
    """Remove leading and trailing whitespace (not only spaces)."""
    return F.btrim(c, F.lit(WHITESPACE))


def is_blank(c: Column) -> Column:
    """True when the text is null, empty or whitespace only. Only text whose first character
    is no higher than a space can be, which is cheaper to find out than to strip it."""
    return c.isNull() | ((F.ascii(c) <= 32) & (strip_whitespace(c) == F.lit("")))


@F.arrow_udf(T.StringType())
def title_case_ascii(text: pa.Array) -> pa.Array:
    """Title-case every maximal run of ASCII letters.

    The first letter of a run becomes upper case and the rest lower case; any
    other character (digit, punctuation, space, non-ASCII letter) is kept and
    ends the run, so ``401(k)`` gives ``401(K)`` and ``child's`` gives
    ``Child'S``. Spark's ``initcap`` only breaks words at spaces and recases
    other letters too.
    """
    return pc.ascii_title(text)


@F.arrow_udf(T.StringType())
def clean_label(text: pa.Array) -> pa.Array:
    """Canonical form of a label; null or blank text becomes one space.

    Strip surrounding whitespace, drop one trailing colon (with no second
    strip, so ``'a :'`` gives ``'A '``), then title-case. Arrow does this to a whole
    batch of labels at a time, many times faster than patterns do it to each.
    """
    stripped = pc.ascii_trim(text, characters=WHITESPACE)
    blank, colon = pc.equal(stripped, ""), pc.ends_with(stripped, ":")
    if pc.any(colon).as_py():
        stripped = pc.if_else(colon, pc.utf8_slice_codeunits(stripped, 0, -1), stripped)
    cleaned = pc.ascii_title(stripped)
    if pc.any(blank).as_py():
        cleaned = pc.if_else(blank, MISSING_TEXT, cleaned)
    return pc.fill_null(cleaned, MISSING_TEXT)


def remove_literals(c: Column, phrases) -> Column:
    """Remove every occurrence of each literal phrase, case-sensitively."""
    out = c
    for phrase in phrases:
        out = F.replace(out, F.lit(phrase), F.lit(""))
    return out


def clean_label_columns(df, cols, suffix: str = ""):
    """``clean_label`` of several columns."""
    return df.withColumns({c + suffix: clean_label(F.col(c)) for c in cols})
