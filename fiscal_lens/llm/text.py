"""What the text operators share: words, hashes of runs of words or bytes, and row keys."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The six ASCII white-space characters; words are the runs between them.
WHITE_SPACE = " \t\n\x0b\x0c\r"
# The token after the last word of a text; no word is empty.
END = ""


def words(text: Column) -> Column:
    """The runs of non-white-space of a text, in order; null gives none."""
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, r"[\x20\x09-\x0D]+")).otherwise(
        F.array().cast("array<string>")
    )


def n_words(text: Column) -> Column:
    """The number of words of a text as a long, without building them."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def row_key(df: DataFrame) -> Column:
    """128 bits that equal rows share and others do not, the same in every read of
    the table. Columns that hold maps do not count."""
    plain = [df[f"`{f.name}`"] for f in df.schema if "map<" not in f.dataType.simpleString()]
    # A hash passes over nulls, so each column also says whether it is null.
    parts = [part for c in plain for part in (c, F.isnull(c))]
    return F.struct(*[F.xxhash64(F.lit(seed), *parts).alias(f"h{seed}") for seed in (1, 2)])


def repeated_rows(df: DataFrame, copies: DataFrame) -> DataFrame:
    """The rows of df as often as wanted, columns as they were.

    ``copies`` is a stored table with key (a ``row_key`` of df), n_rows (how many
    rows of df have it) and n (how many are wanted of them together). Equal rows
    are interchangeable, so one of them stands for all.
    """
    keyed = df.select(F.struct(*[df[f"`{c}`"] for c in df.columns]).alias("row"), row_key(df).alias("key"))
    found = keyed.join(copies.where("n_rows = 1").select("key", "n"), "key")
    equal = copies.where("n_rows > 1").select("key", "n")
    if not equal.isEmpty():
        found = found.union(keyed.join(equal, "key", "left_semi").dropDuplicates(["key"]).join(equal, "key"))
    return found.select("row", F.explode(F.array_repeat(F.lit(0), F.col("n").cast("int")))).select("row.*")


def slices(batches: Iterator[pa.RecordBatch], max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about max_bytes, so that a batch of very long
    texts is not unpacked all at once."""
    for batch in batches:
        step = max(1, min(batch.num_rows, int(batch.num_rows * max_bytes / max(1, batch.nbytes))))
        for at in range(0, batch.num_rows, step):
            yield batch.slice(at, step)


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of all texts with A-Z in lower case, each text followed by END,
    and the number of words per text, END included."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    # A trailing space makes the split end in an empty word; an empty text is one by itself.
    ended = pc.if_else(pc.equal(trimmed, ""), "", pc.binary_join_element_wise(trimmed, "", " "))
    found = pc.ascii_split_whitespace(ended)
    return found.flatten(), pc.list_value_length(found).to_numpy(zero_copy_only=False).astype(np.int64)


def hashed(words: pa.Array) -> np.ndarray:
    """A 64-bit hash per word; each distinct word is hashed once."""
    encoded = pc.dictionary_encode(words)
    distinct = pd.util.hash_array(encoded.dictionary.to_numpy(zero_copy_only=False), categorize=False)
    return distinct[encoded.indices.to_numpy(zero_copy_only=False)] if len(words) else np.zeros(0, np.uint64)


def mixed(hashes: np.ndarray) -> np.ndarray:
    """The same hashes with all bits stirred, so that their order is random."""
    x = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Runs:
    """Karp-Rabin hashes of the runs of any length in a sequence of numbers."""

    BASE = 0x9E3779B97F4A7C15
    INVERSE = pow(BASE, -1, 1 << 64)

    def __init__(self, values: np.ndarray):
        n = len(values)
        powers = np.cumprod(np.full(n, self.BASE, np.uint64))
        self.n, self.sums = n, np.concatenate(([np.uint64(0)], np.cumsum(values * powers, dtype=np.uint64)))
        self.undo = np.cumprod(np.full(n, self.INVERSE, np.uint64))

    def of(self, length: int) -> np.ndarray:
        """The hash of each run of that length, by its start."""
        n = max(0, self.n - length + 1)
        return (self.sums[length : length + n] - self.sums[:n]) * self.undo[:n]
