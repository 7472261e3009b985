"""Find and cut out long passages that occur more than once in a corpus.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts anywhere
else, in the same text or another one. The result is exact.

The index is a sparse suffix array: of every ``LENGTH`` bytes in a row, the
suffix whose first ``SEED`` bytes hash lowest is entered, in hash order. Equal
strings choose the same suffix, so wherever a string repeats, its entries stand
next to each other. An entry stands for a stretch of text, all strings that chose
it. Stretches that repeat as a whole need no further look, whatever the number of
copies. Only where entries agree but their stretches differ, at the edges of
repeated passages, are the single strings compared, one stretch of each kind.

Texts are UTF-8 bytes; matches never cross texts. Null and empty texts have
nothing to remove, and long texts are indexed whole, piece by piece. Repeated
rows count as copies of each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fiscal_lens.llm.text import Runs, mixed, slices
from fiscal_lens.session import intermediates, materialize

LENGTH = 400
SEED = 200
# Strings looked at together; about 100 bytes of memory each.
PIECE = 1 << 20
# A random number for each byte value.
_BYTES = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64)


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one array of bytes, and where each ends in it."""
    parts = [(t or "").encode("utf-8", "surrogatepass") for t in texts.to_pylist()]
    return np.frombuffer(b"".join(parts), np.uint8), np.cumsum([len(p) for p in parts], dtype=np.int64)


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` values in a row, by running minima of blocks."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, values.max(), values.dtype)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, axis=1).ravel()
    return np.minimum(ahead[:n], behind[width - 1 : width - 1 + n])


def entries(data: np.ndarray, ends: np.ndarray, length: int = LENGTH, seed: int = SEED, piece: int = PIECE):
    """(text, start, n, seed hash, stretch hash) for each entry of the index: the n
    strings from start on chose the same suffix."""
    out = []
    begins = np.concatenate(([0], ends[:-1]))
    for low in range(0, max(0, len(data) - length + 1), piece):
        part = data[low : low + piece + length - 1]
        runs = Runs(_BYTES[part])
        seeds = mixed(runs.of(seed))
        # Hash above, place below: the minimum is the lowest hash, the first of several.
        places = np.arange(len(seeds), dtype=np.uint64)
        chosen = _lowest((seeds & np.uint64(0xFFFFFFFF00000000)) | places, length - seed + 1) & np.uint64(0xFFFFFFFF)
        # Strings that end inside their text.
        inside = np.zeros(len(chosen) + 1, np.int32)
        first, last = np.clip(begins - low, 0, len(chosen)), np.clip(ends - length + 1 - low, 0, len(chosen))
        np.add.at(inside, first[last > first], 1)
        np.add.at(inside, last[last > first], -1)
        at = np.flatnonzero(np.cumsum(inside[:-1]))
        if not len(at):
            continue
        chosen = chosen[at].astype(np.int64)
        new = np.flatnonzero(np.concatenate(([True], (chosen[1:] != chosen[:-1]) | (at[1:] != at[:-1] + 1))))
        start, n = at[new], np.diff(np.concatenate((new, [len(at)])))
        size = n + length - 1
        stretch = (runs.sums[start + size] - runs.sums[start]) * runs.undo[start]
        text = np.searchsorted(ends, start + low, "right")
        out.append((text, start + low - begins[text], n, seeds[chosen[new]], mixed(stretch + size.astype(np.uint64))))
    return [np.concatenate(x) for x in zip(*out, strict=True)] if out else [np.zeros(0, np.int64)] * 3 + [np.zeros(0, np.uint64)] * 2


def _keyed(docs: DataFrame, text_col: str) -> DataFrame:
    """docs with ``_key``, the same for equal rows only."""
    return docs.withColumn("_key", F.xxhash64("doc_id", text_col))


def suffix_index(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """seed, stretch, key, start and n of all entries."""

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            text, start, n, seed, stretch = entries(*raw_bytes(batch.column(1)))
            columns = [pa.array(seed.view(np.int64)), pa.array(stretch.view(np.int64)), batch.column(0).take(pa.array(text))]
            columns += [pa.array(start, pa.int64()), pa.array(n, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["seed", "stretch", "key", "start", "n"])

    schema = "seed long, stretch long, key long, start long, n long"
    return _keyed(docs, text_col).select("_key", text_col).mapInArrow(indexed, schema)


def single_strings(docs: DataFrame, stretches: DataFrame, text_col: str = "text") -> DataFrame:
    """string (hash), key and start of every string in the given stretches (key, start, n)."""

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1 << 20):
            keys, starts, hashes = [], [], []
            for key, text, spans in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
                for span in spans:
                    start, n = span["start"], span["n"]
                    hashes.append(mixed(Runs(_BYTES[data[start : start + n + LENGTH - 1]]).of(LENGTH)).view(np.int64))
                    starts.append(np.arange(start, start + n))
                    keys.append(np.full(n, key))
            if keys:
                columns = [pa.array(np.concatenate(x)) for x in (hashes, keys, starts)]
                yield pa.RecordBatch.from_arrays(columns, ["string", "key", "start"])

    wanted = stretches.groupBy("key").agg(F.collect_list(F.struct("start", "n")).alias("spans"))
    texts = _keyed(docs, text_col).select(F.col("_key").alias("key"), text_col)
    return texts.join(wanted, "key").mapInArrow(unpacked, "string long, key long, start long")


def repeated_spans(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """key, start and stop of repeated strings and stretches of them; spans may overlap."""
    with intermediates(docs.sparkSession):
        index = materialize(suffix_index(docs, text_col))
        seeds = index.groupBy("seed").agg(F.count(F.lit(1)).alias("entries")).where("entries > 1").select("seed")
        shared = materialize(index.join(seeds, "seed"))
        kinds = materialize(
            shared.groupBy("seed", "stretch").agg(
                F.count(F.lit(1)).alias("copies"), F.min(F.struct("key", "start", "n")).alias("one")
            )
        )
        whole = shared.join(kinds.where("copies > 1").select("seed", "stretch"), ["seed", "stretch"])
        # Entries that agree while their stretches differ: compare one stretch of each kind.
        mixed_seeds = kinds.groupBy("seed").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1").select("seed")
        strings = materialize(single_strings(docs, kinds.join(mixed_seeds, "seed").select("one.*").distinct(), text_col))
        twice = strings.groupBy("string").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("string")
        single = strings.join(twice, "string")
        spans = whole.select("key", "start", (F.col("start") + F.col("n") + LENGTH - 1).alias("stop")).union(
            single.select("key", "start", (F.col("start") + LENGTH).alias("stop"))
        )
        return materialize(spans, keep=True)


def cut(data: bytes, spans: list[dict]) -> tuple[bytes, int]:
    """What is left of data without the spans, and the number of separate cuts."""
    kept, at, cuts = [], 0, 0
    for start, stop in sorted((s["start"], s["stop"]) for s in spans):
        if start > at or not cuts:
            kept.append(data[at:start])
            cuts += 1
        at = max(at, stop)
    return b"".join([*kept, data[at:]]), cuts


def without_repeats(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """docs plus ``remaining`` (the bytes that stay) and ``n_spans`` (cuts made)."""
    docs = docs.drop("remaining", "n_spans")
    spans = repeated_spans(docs, text_col).groupBy(F.col("key").alias("_key")).agg(
        F.collect_set(F.struct("start", "stop")).alias("_spans")
    )
    at = docs.columns.index(text_col)

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            left, cuts = [], []
            for text, found in zip(batch.column(at).to_pylist(), batch.column(batch.num_columns - 1).to_pylist(), strict=True):
                rest, n = cut((text or "").encode("utf-8", "surrogatepass"), found or [])
                left.append(rest)
                cuts.append(n)
            columns = [*batch.columns[:-1], pa.array(left, pa.binary()), pa.array(cuts, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "remaining", "n_spans"])

    schema = T.StructType([*docs.schema.fields]).add("remaining", "binary").add("n_spans", "long")
    return _keyed(docs, text_col).join(spans, "_key", "left").drop("_key").mapInArrow(removed, schema)


def repeats_report(docs: DataFrame) -> DataFrame:
    """One row per document: its size, what is removed, and a checksum of the rest."""
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return without_repeats(docs.select("doc_id", "text")).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("remaining")).alias("n_removed"),
        "n_spans",
        F.sha2("remaining", 256).alias("kept_sha256"),
    )
