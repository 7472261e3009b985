"""Near-duplicate documents by MinHash sketches.

A document is the set of its distinct five-word shingles. One hash function
orders all shingles, and the smallest hashes of a set are its sketch. Two sets
with a Jaccard similarity of 0.75 or more share most of their sketch, so
documents meet in inverted lists, one per retained hash. A sketch of the union of
two sets estimates their similarity and drops clearly different pairs; the rest
is confirmed on the full sets. Connected documents form a component.

No list is paired out in full unless it is short:

* Documents with equal sets are one entry, however many copies there are.
* In a long list every entry meets one other, the list's pivot. The pivots of an
  entry's lists differ, so a large group of near copies becomes connected.
* Two similar documents that met in no short list share at least ``LEAST_SHARED``
  long ones (three quarters of their shingles if they are so short that this is
  less) and consist mostly of shingles that others have, too. Such entries
  which are still in another component than most of a list are held against that
  whole list.

With fewer than five words the whole sequence is the only shingle. Null, empty
and blank texts have no shingles and are linked with nothing. Very long texts are
read whole; null ids are grouped like others but do not name a component.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fiscal_lens.llm.text import Runs, hashed, mixed, repeated_rows, row_key, slices, words_of
from fiscal_lens.session import intermediates, materialize

WORDS = 5
# Two sets are linked if 100 * intersection >= PERCENT * union.
PERCENT = 75
# Hashes kept per set, and how many of them have inverted lists.
SKETCH, LISTED = 64, 24
# Lists up to this length are paired out; longer ones work by pivots.
SHORT_LIST = 8
# Of 24 list hashes, two sets at 0.75 share 18 on average; fewer than 6 has a chance of about 1 in 10 million.
LEAST_SHARED = 6
# The estimate of a similarity of 0.75 has a standard error of 0.054; this is more than 5 of them below.
LEAST_ESTIMATE = 0.45
# Shingle hashes that one task compares with as many others when sets are held against whole lists.
BLOCK_BYTES = 16 << 20


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words, sizes = words_of(texts)
    hashes = hashed(words)
    runs = mixed(Runs(hashes).of(WORDS)).view(np.int64)
    for stop, size in zip(np.cumsum(sizes).tolist(), sizes.tolist(), strict=True):
        start, n = stop - size, size - 1  # without the end token
        if n >= WORDS:
            yield np.unique(runs[start : start + n - WORDS + 1])
        elif n:
            yield mixed(Runs(hashes[start : start + n]).of(n) + np.uint64(n)).view(np.int64)
        else:
            yield np.zeros(0, np.int64)


def set_key(hashes: np.ndarray) -> bytes:
    """The same for equal sets."""
    return hashlib.blake2b(hashes.tobytes(), digest_size=16).digest()


def sketches(docs: DataFrame) -> DataFrame:
    """doc_id, key (equal for equal sets, null for empty ones), n_shingles, sketch."""

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            keys, sizes, kept = [], [], []
            for found in shingle_sets(batch.column(1)):
                keys.append(set_key(found) if len(found) else None)
                sizes.append(len(found))
                kept.append(found[:SKETCH])
            offsets = np.concatenate(([0], np.cumsum([len(x) for x in kept])))
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(kept)))
            columns = [batch.column(0), pa.array(keys, pa.binary()), pa.array(sizes, pa.int64()), lists]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "key", "n_shingles", "sketch"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {doc_id}, key binary, n_shingles long, sketch array<long>"
    return docs.select("doc_id", "text").mapInArrow(sketched, schema)


def inverted_lists(sets: DataFrame) -> DataFrame:
    """value, key, n (length of the list) and pivot for all lists with two entries or more."""
    entries = sets.select("key", F.explode(F.slice("sketch", 1, LISTED)).alias("value"))
    lists = entries.groupBy("value").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct(F.xxhash64("key", "value").alias("h"), "key"))["key"].alias("pivot")
    )
    return entries.join(lists.where("n > 1"), "value")


def _ordered(a: str, b: str) -> list[Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def candidates(lists: DataFrame) -> DataFrame:
    """Pairs a < b: all of short lists, and each entry with the pivot of its long lists."""
    short = lists.where(F.col("n") <= SHORT_LIST)
    paired = short.select("value", F.col("key").alias("a")).join(short.select("value", F.col("key").alias("b")), "value")
    starred = lists.where((F.col("n") > SHORT_LIST) & (F.col("key") != F.col("pivot")))
    return paired.where("a < b").select("a", "b").union(starred.select(*_ordered("key", "pivot"))).distinct()


def estimated(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs whose union sketch allows the wanted similarity, with that estimate."""
    sides = [sets.select(F.col("key").alias(x), F.col("sketch").alias(f"s{x}"), F.col("n_shingles").alias(f"n{x}")) for x in "ab"]
    union = F.slice(F.array_sort(F.array_union("sa", "sb")), 1, SKETCH)
    shared = F.size(F.array_intersect(F.array_intersect(union, "sa"), "sb"))
    return (
        pairs.join(sides[0], "a")
        .join(sides[1], "b")
        .where(100 * F.least("na", "nb") >= PERCENT * F.greatest("na", "nb"))
        .select("a", "b", (shared / F.size(union)).alias("estimate"))
        .where(F.col("estimate") >= LEAST_ESTIMATE)
    )


def full_sets(docs: DataFrame, owners: DataFrame) -> DataFrame:
    """key and all shingle hashes of the documents whose doc_id is in owners. If
    ids repeat, sets of other documents come along, under their own keys."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = [x for x in shingle_sets(batch.column(1)) if len(x)]
            columns = [pa.array([set_key(x) for x in sets], pa.binary()), pa.array([x.tobytes() for x in sets], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["key", "hashes"])

    ids = owners.select(F.col("doc_id").alias("_owner"))
    chosen = docs.select("doc_id", "text").join(ids, F.col("doc_id").eqNullSafe(F.col("_owner")), "left_semi")
    return chosen.mapInArrow(hashes, "key binary, hashes binary")


def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose full sets are similar enough."""

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            keep = []
            for x, y in zip(batch.column("ha").to_pylist(), batch.column("hb").to_pylist(), strict=True):
                shared = len(np.intersect1d(np.frombuffer(x, np.int64), np.frombuffer(y, np.int64), assume_unique=True))
                keep.append(100 * shared >= PERCENT * ((len(x) + len(y)) // 8 - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    sides = [sets.select(F.col("key").alias(x), F.col("hashes").alias(f"h{x}")) for x in "ab"]
    joined = pairs.select("a", "b").join(sides[0], "a").join(sides[1], "b").select("a", "b", "ha", "hb")
    return joined.mapInArrow(similar, "a binary, b binary")


def components(links: DataFrame) -> DataFrame:
    """key and component (the smallest key it is connected with) of all linked keys.

    Every round each label is replaced by the label of that label, and a key then
    takes the smallest one around it, so long chains shrink by more than half.
    """
    both = materialize(links.union(links.select("b", "a")).distinct())
    labels = materialize(both.groupBy(F.col("a").alias("key")).agg(F.least(F.min("b"), F.col("key")).alias("component")))
    while True:
        next_labels = labels.select(F.col("key").alias("component"), F.col("component").alias("next"))
        jumped = labels.join(next_labels, "component").select("key", F.col("component").alias("before"), "next")
        near = both.join(jumped, both["b"] == jumped["key"]).groupBy("a").agg(F.min("next").alias("near"))
        after = materialize(
            jumped.join(near, F.col("key") == F.col("a")).select("key", F.least("next", "near").alias("component"), "before")
        )
        labels = after.select("key", "component")
        if after.where("component != before").isEmpty():
            return labels


def _apart(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    """The pairs that are not in one component yet."""
    for x in "ab":
        pairs = pairs.join(labels.select(F.col("key").alias(x), F.col("component").alias(f"c{x}")), x, "left")
    return pairs.where(F.coalesce("ca", "a") != F.coalesce("cb", "b")).drop("ca", "cb")


def shared_mostly(hashes: DataFrame) -> DataFrame:
    """The keys of sets of which PERCENT of all shingles are in another of these sets, too."""

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 4 << 20):
            sets = [np.frombuffer(x, np.int64) for x in batch.column(1).to_pylist()]
            owners = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owners)), pa.array(np.concatenate(sets))], ["key", "shingle"]
            )

    shingles = hashes.mapInArrow(unpacked, "key binary, shingle long")
    common = shingles.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("shingle")
    counts = shingles.join(common, "shingle").groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    return counts.join(hashes, "key").where(100 * F.col("n") >= PERCENT * F.length("hashes") / 8).select("key")


def outsiders(lists: DataFrame, able: DataFrame, labels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The able keys with their components, and those of them that are outside the
    main component of one of their long lists."""
    members = materialize(
        able.join(labels, "key", "left").select("key", F.coalesce("component", "key").alias("component"))
    )
    placed = lists.where(F.col("n") > SHORT_LIST).select("value", "key").join(members, "key")
    sizes = placed.groupBy("value", "component").agg(F.count(F.lit(1)).alias("n"))
    main = sizes.groupBy("value").agg(F.max(F.struct("n", "component"))["component"].alias("main"))
    return members, placed.join(main, "value").where("component != main").select("key").distinct()


def compared(queries: pa.Table, sets: pa.Table) -> pa.Table:
    """Links (a, b) from each query to the components of the sets that it is similar to."""
    out = set()
    if len(queries) and len(sets):
        keys, components = queries["key"].to_pylist(), queries["component"].to_pylist()
        found = [np.frombuffer(x, np.int64) for x in queries["hashes"].to_pylist()]
        sizes = np.array([len(x) for x in found])
        order = np.argsort(np.concatenate(found), kind="stable")
        values, owners = np.concatenate(found)[order], np.repeat(np.arange(len(found)), sizes)[order]
        for component, hashes in zip(sets["component"].to_pylist(), sets["hashes"].to_pylist(), strict=True):
            own = np.frombuffer(hashes, np.int64)
            first, last = np.searchsorted(values, own, "left"), np.searchsorted(values, own, "right")
            n = last - first
            at = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
            both = np.bincount(owners[at], minlength=len(sizes))
            similar = np.flatnonzero(100 * both >= PERCENT * (sizes + len(own) - both)).tolist()
            out.update((keys[k], component) for k in similar if components[k] != component)
    a, b = zip(*out, strict=True) if out else ((), ())
    return pa.table({"a": pa.array(a, pa.binary()), "b": pa.array(b, pa.binary())})


def held_against(queries: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) of the query sets with all sets, compared in full.

    Both have key, component and hashes; a link leads from a query to the component
    of what it is similar to. Queries and sets are each dealt into parts of about
    BLOCK_BYTES, and one task compares one part of either.
    """
    parts = [(df.agg(F.sum(F.length("hashes"))).first()[0] or 0) // BLOCK_BYTES + 1 for df in (queries, sets)]

    def dealt(df: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        part = F.pmod(F.xxhash64("key"), F.lit(n_own)).cast("int").alias(own)
        return df.select("key", "component", "hashes", part, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))).alias(other))

    left = dealt(queries, "query_part", parts[0], "set_part", parts[1]).groupBy("query_part", "set_part")
    right = dealt(sets, "set_part", parts[1], "query_part", parts[0]).groupBy("query_part", "set_part")
    return left.cogroup(right).applyInArrow(compared, "a binary, b binary")


def grouped(docs: DataFrame, found: DataFrame) -> DataFrame:
    """key and component_id of all sets; ``found`` are the stored sketches of docs."""
    sets = materialize(
        found.where("key IS NOT NULL")
        .groupBy("key")
        .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"))
    )
    lists = materialize(inverted_lists(sets))
    pairs = materialize(estimated(candidates(lists), sets))
    ends = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    hashes = materialize(full_sets(docs, sets.join(ends, "key")))

    # Each set's most promising pair first; after that only pairs that would join two components.
    best = pairs.groupBy("a").agg(F.max(F.struct("estimate", "b"))["b"].alias("b"))
    links = materialize(confirmed(best, hashes))
    labels = components(links)
    links = materialize(links.union(confirmed(_apart(pairs, labels), hashes)))
    labels = components(links)

    # What only long lists could have shown: first who could be in such a pair at all.
    long = lists.where(F.col("n") > SHORT_LIST).groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    least = F.least(F.lit(LEAST_SHARED), F.ceil(F.col("n_shingles") * PERCENT / 100))
    able = materialize(full_sets(docs, sets.join(long, "key").where(F.col("n") >= least)))
    members, outside = outsiders(lists, shared_mostly(able), labels)
    able = materialize(able.join(members, "key"))
    queries = materialize(able.join(outside, "key"))
    if not queries.isEmpty():
        more = materialize(held_against(queries, able))
        if not more.isEmpty():
            labels = components(links.union(more))

    placed = sets.join(labels, "key", "left").select("key", "doc_id", F.coalesce("component", "key").alias("component"))
    names = placed.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return placed.join(names, "component").select("key", "component_id")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id (smallest doc_id connected) and kept (its own component's name)."""
    with intermediates(docs.sparkSession):
        found = materialize(sketches(docs))
        named = grouped(docs, found)
        component_id = F.coalesce("component_id", "doc_id")
        result = found.join(named, "key", "left").select(
            "doc_id", "n_shingles", component_id.alias("component_id"), F.col("doc_id").eqNullSafe(component_id).alias("kept")
        )
        return materialize(result, keep=True)


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """docs with one row of each component (one with its smallest doc_id), columns as
    they were. ``docs`` is read several times, so it should be a stored table."""
    key = row_key(docs)
    with intermediates(docs.sparkSession):
        # Ids may repeat; with the row's key, only equal rows share one.
        kept = near_duplicates(docs.select(F.struct("doc_id", key.alias("key")).alias("doc_id"), "text")).where("kept")
        copies = kept.groupBy("doc_id.key").agg(F.count(F.lit(1)).alias("n_rows"), F.lit(1).alias("n"))
        copies = materialize(copies, keep=True)
    return repeated_rows(docs, copies)
