"""Looking up values by keys of which a few belong to very many rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fiscal_lens.session import materialize

# A key with more than this fraction of all rows is hot; there are HOT_KEYS of them at most.
HOT_KEYS = 10_000


def _hot_values(lookup: DataFrame, counts: DataFrame, keys: list[str], value: str, is_hot: Column) -> DataFrame:
    """The hot keys, each with its value in ``lookup`` if it has one. Stored, as the few
    rows are looked up in the whole table."""
    hot = materialize(counts.where(is_hot).select(*keys))
    found = materialize(lookup.join(F.broadcast(hot), keys).select(*keys, value))
    return hot.join(F.broadcast(found), keys, "left")


def attach_lookup(rows: DataFrame, lookup: DataFrame, keys: list[str], value: str, counts: DataFrame | None = None) -> DataFrame:
    """``rows`` (with a row_id) plus ``value`` of ``lookup`` for their keys, null where absent.

    ``lookup`` is a stored table with each combination of keys once, and in ``n_rows``
    how many rows have it. If it lacks ``n_rows``, the stored table ``counts`` has them.

    The few hot keys are broadcast. All others are joined by a hash of the keys first, so
    that sorting compares whole numbers and hardly ever texts. The rows of hot keys carry
    a hash of their row_id instead, so whichever way Spark joins them, they are dealt
    evenly over the tasks.
    """
    total = (lookup if counts is None else counts).agg(F.sum("n_rows")).first()[0] or 0
    is_hot = F.col("n_rows") * HOT_KEYS > total
    if counts is None:
        hot, others = lookup.where(is_hot), lookup.where(~is_hot)
    else:
        hot, others = _hot_values(lookup, counts, keys, value, is_hot), lookup
    hot = hot.select(*keys, F.struct(value).alias("_hot"))
    others = others.select(F.xxhash64(*keys).alias("_hash"), *keys, value)
    dealt_by = F.when(F.col("_hot").isNull(), F.xxhash64(*keys)).otherwise(F.xxhash64("row_id"))
    found = rows.join(F.broadcast(hot), keys, "left").withColumn("_hash", dealt_by).join(others, ["_hash", *keys], "left")
    return found.withColumn(value, F.coalesce(value, f"_hot.{value}")).drop("_hot", "_hash")
