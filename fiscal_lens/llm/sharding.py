"""Shuffle a corpus that fits no memory, and cut it into shards of equal row counts.

Two passes. The first scatters the rows uniformly into buckets by a seeded hash
of their place in the input and stores them; there are enough buckets that one fits in memory, whatever the
size of the corpus. The second shuffles each bucket in memory (Fisher-Yates) and
lays the buckets end to end. Cutting that line into equal pieces gives the
shards, so their row counts differ by one at most, and a bucket is written to
the one or two shards it falls into.

Null values, empty texts and repeated rows are shuffled like any other. Of an empty
table nothing is left to shard. Existing columns named ``shard`` or ``slot`` are
replaced. The bucket of a row is the same in every run over the same files; its
place inside the bucket is drawn anew.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fiscal_lens.session import materialize

ROW_OVERHEAD = 16


def content_size(text: Column) -> Column:
    """Bytes that a row takes: its text in UTF-8 plus a fixed overhead."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_OVERHEAD


def shuffle_into_shards(
    docs: DataFrame, n_shards: int, size: Column | None = None, seed: int = 17, bucket_bytes: int = 32 << 20
) -> DataFrame:
    """docs with ``shard`` (0 to n_shards - 1) and ``slot`` (0, 1, ... in its shard).

    ``size`` gives the bytes of a row. There are buckets enough for each to hold
    about ``bucket_bytes`` or less, and a few times the square root of all rows,
    so that they spread evenly over the tasks.
    """
    docs = docs.drop("shard", "slot")
    n_rows, n_bytes = docs.agg(F.count(F.lit(1)), F.sum(size if size is not None else F.lit(64))).first()
    n_buckets = max(1, 4 * math.isqrt(n_rows), -(-(n_bytes or 0) // bucket_bytes))

    # First pass: rows are dealt by their place in the input, so copies spread, too.
    bucket = F.pmod(F.xxhash64(F.monotonically_increasing_id(), F.lit(seed)), F.lit(n_buckets))
    scattered = materialize(
        docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"), bucket.alias("bucket"))
    )
    # One small row per bucket: where it starts on the common line.
    starts = materialize(
        scattered.groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("bucket", (F.sum("n").over(Window.orderBy("bucket")) - F.col("n")).alias("start"))
    )
    per_shard, longer = divmod(n_rows, n_shards)
    in_longer = longer * (per_shard + 1)
    place = F.col("start") + F.col("at")
    shard = F.when(place < in_longer, F.floor(place / (per_shard + 1))).otherwise(
        longer + F.floor((place - in_longer) / max(1, per_shard))
    )
    first = F.when(F.col("shard") <= longer, F.col("shard") * (per_shard + 1)).otherwise(
        in_longer + (F.col("shard") - longer) * per_shard
    )
    # Second pass: shuffle() is a Fisher-Yates shuffle of one bucket in memory.
    return (
        scattered.groupBy("bucket")
        .agg(F.collect_list("row").alias("rows"))
        .join(starts, "bucket")
        .select("start", F.posexplode(F.shuffle("rows", seed)).alias("at", "row"))
        .select("row", place.alias("place"), shard.cast("int").alias("shard"))
        .select("row.*", "shard", (F.col("place") - first).cast("long").alias("slot"))
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """One folder per shard under path."""
    sharded.write.partitionBy("shard").parquet(path)


def sharding_digest(docs: DataFrame, n_shards: int = 40) -> DataFrame:
    """Where each document goes, with the size and checksum of the text that arrived there."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return shuffle_into_shards(docs, n_shards, content_size(F.col("text"))).select(
        "doc_id",
        content_size(F.col("text")).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
