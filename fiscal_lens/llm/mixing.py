"""Mix sources to target weights by a low-discrepancy schedule.

The mix is a line of slots. Slot k has the k-th van der Corput point, and the
cumulative target weights map that point to a source; any stretch of slots thus
holds the sources nearly in proportion, without random streaks. All slots take
equally many words. The r-th slot of a source takes the r-th block of that source:
its documents, shuffled and laid end to end, again and again, cut into blocks. So the
slots that a source wins decide how much of it the mix takes; that comes within a few
blocks of its target. Slots and blocks meet in an equi-join.

A source's target stops at ``max_repeats`` times its size; what it cannot take
goes to the others by weight. Null is a source of its own. Empty texts take no
part and repeated rows count each. With no words at all, every target is 0. Very
long texts are cut where a block ends. Only the columns named below are used.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fiscal_lens.llm.text import n_words, repeated_rows, row_key
from fiscal_lens.session import materialize

WEIGHTS = (1.0, 2.0, 3.0)
MAX_REPEATS = 3
# Words of a slot: BLOCK_WORDS, or fewer where an average source would get less than SLOTS.
BLOCK_WORDS, SLOTS = 2048, 4096
# Fraction bits of a schedule point; a double holds them exactly.
POINT_BITS = 48


def van_der_corput(k: Column) -> Column:
    """The binary digits of k mirrored at the point: 0, 1/2, 1/4, 3/4, 1/8, ..."""
    mirrored = F.reverse(F.lpad(F.bin(k), POINT_BITS, "0"))
    return F.conv(mirrored, 2, 10).cast("double") / float(1 << POINT_BITS)


def source_targets(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Per source: source_id (code point order, null last), source_size, target.

    Targets are weight * level, or max_repeats * size where that is less; the
    level follows from sorting the sources by the level at which they run dry.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    dry_at = Window.orderBy("dry", "source_id")
    before, rest = dry_at.rowsBetween(Window.unboundedPreceding, -1), dry_at.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("source_id") % len(weights) + 1).cast("int"))
    cap = F.col("source_size") * float(max_repeats)
    return (
        sized.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source_id", (F.row_number().over(by_name) - 1).cast("long"))
        .withColumn("weight", weight)
        .withColumn("dry", cap / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(everything))
        .withColumn(
            "level",
            (F.col("total") - F.coalesce(F.sum(cap).over(before), F.lit(0.0))) / F.sum("weight").over(rest),
        )
        .withColumn("level", F.max(F.when(F.col("dry") > F.col("level"), F.col("level"))).over(everything))
        .select(
            "source",
            "source_id",
            "source_size",
            F.least(cap, F.coalesce(F.col("weight") * F.col("level"), F.lit(0.0))).alias("target"),
        )
    )


def running_total(df: DataFrame, group: str, place: str, size: Column, n_rows: int, name: str) -> DataFrame:
    """df with ``name``: the sum of size over the rows of its group before it.

    ``place`` spreads the rows of a group evenly over [0, 1) and orders them. The
    range is cut into sqrt(n_rows) parts: sums run inside the parts, then over the
    parts, so no task orders more than about the square root of all rows, even if
    one group holds most of them.
    """
    cut = df.withColumn("_part", F.floor(F.col(place) * max(1, math.isqrt(n_rows)))).withColumn("_size", size)
    order = [F.col(place)] + [F.col(c) for c in ("row",) if c in df.columns]
    inside = Window.partitionBy(group, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    parts = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = cut.groupBy(group, "_part").agg(F.sum("_size").alias("_sum")).select(
        group, "_part", F.coalesce(F.sum("_sum").over(parts), F.lit(0)).alias("_start")
    )
    return (
        cut.withColumn("_inside", F.coalesce(F.sum("_size").over(inside), F.lit(0)))
        .join(starts, [group, "_part"])
        .withColumn(name, F.col("_start") + F.col("_inside"))
        .drop("_part", "_size", "_inside", "_start")
    )


def schedule(
    targets: DataFrame, n_slots: int, n_sources: int, point: Callable[[Column], Column] = van_der_corput
) -> DataFrame:
    """slot, source_id and turn (the how-manieth slot of its source).

    Every source with a target also gets one slot at the end, so that a source too
    small for any point is not left out.
    """
    spark = targets.sparkSession
    upto = Window.orderBy("source_id").rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum("target").over(Window.partitionBy())
    spans = (
        targets.where("target > 0")
        .select("source_id", (F.sum("target").over(upto) / total).alias("hi"), (F.col("target") / total).alias("share"))
        .withColumn("lo", F.lag("hi", 1, 0.0).over(Window.orderBy("source_id")))
        # The last span ends at 1, whatever the rounding of the sums.
        .withColumn("hi", F.when(F.lead("hi").over(Window.orderBy("source_id")).isNull(), 1.0).otherwise(F.col("hi")))
    )
    # Points and spans meet in the cells of a grid, an equi-join with few spans per cell.
    cells = 4 * n_sources
    in_cells = spans.withColumn(
        "cell", F.explode(F.sequence(F.floor(F.col("lo") * cells), F.least(F.floor(F.col("hi") * cells), F.lit(cells - 1))))
    )
    points = spark.range(n_slots).select(F.col("id").alias("slot"), point(F.col("id")).alias("point"))
    drawn = (
        points.withColumn("cell", F.floor(F.col("point") * cells))
        .join(in_cells, "cell")
        .where("point >= lo AND point < hi")
        .select("slot", "source_id")
    )
    slots = drawn.union(spans.select(F.col("source_id") + n_slots, "source_id"))
    every = n_slots + n_sources
    return running_total(
        slots.withColumn("place", F.col("slot") / every), "source_id", "place", F.lit(1), every, "turn"
    ).drop("place")


def mix(
    sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS, block_words: int = BLOCK_WORDS,
    seed: int = 23, point: Callable[[Column], Column] = van_der_corput,
) -> DataFrame:
    """The mix as pieces of documents.

    ``sized`` is a stored table with row (unique), key (orders the shuffle, the
    same in every run), source and size. Each result row says that ``slot`` takes
    ``n_taken`` words from ``row``, starting at its word ``first_word``; rows of
    which nothing is taken appear once with null slot. Columns source_size and
    target come along. ``point`` gives the place of slot k on the line of sources.
    """
    n_rows, total = sized.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    targets = materialize(source_targets(sized, weights, max_repeats))
    n_sources = max(1, targets.count())
    block = max(1, min(block_words, total // (SLOTS * n_sources)))
    slots = materialize(schedule(targets, -(-total // block), n_sources, point))
    won = slots.groupBy("source_id").agg((F.count(F.lit(1)) * block).alias("won"))
    quota = F.least(F.coalesce("won", F.lit(0)), F.col("source_size") * max_repeats)
    plan = materialize(targets.join(won, "source_id", "left").withColumn("quota", quota))
    shuffled = sized.join(plan, sized["source"].eqNullSafe(plan["source"])).select(
        "row", "size", "source_id", "source_size", "target", "quota",
        (F.xxhash64("key", F.lit(seed)) / float(1 << 64) + 0.5).alias("place"),
    )
    placed = running_total(
        shuffled.withColumn("place", F.least("place", F.lit(1 - 2.0**-53))), "source_id", "place", F.col("size"), n_rows, "before"
    )

    # Every round through the source in which the document is still wanted.
    start = F.col("before") + F.col("round") * F.col("source_size")
    stop = F.least(start + F.col("size"), F.col("quota"))
    wanted = placed.withColumn("round", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1)))).select(
        "row", "size", "source_id", "source_size", "target", "round",
        start.alias("start"), stop.alias("stop"),
    ).where("round = 0 OR stop > start")
    blocks = F.sequence(F.floor(F.col("start") / block), F.floor((F.col("stop") - 1) / block))
    pieces = wanted.withColumn("turn", F.explode_outer(F.when(F.col("stop") > F.col("start"), blocks)))
    first = F.greatest("start", F.col("turn") * block)
    last = F.least("stop", (F.col("turn") + 1) * block)
    met = pieces.withColumn("from", first).withColumn("n_taken", F.when(F.col("turn").isNotNull(), last - first))
    return met.join(slots, ["source_id", "turn"], "left").select(
        "slot", "row", "size", "source_size", "target", "round",
        (F.col("from") - F.col("start")).alias("first_word"),
        F.coalesce("n_taken", F.lit(0)).alias("n_taken"),
    )


def words_taken(sized: DataFrame, **settings) -> DataFrame:
    """row, size, source_size, target and the words that the mix takes from the row."""
    return (
        mix(sized, **settings)
        .groupBy("row", "size", "source_size", "target")
        .agg(F.sum("n_taken").alias("taken"))
    )


def mixing_digest(docs: DataFrame) -> DataFrame:
    """What the mix takes from each document, beside its source's size and target."""
    sized = materialize(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            F.struct("doc_id", F.xxhash64("text")).alias("key"),
            "source",
            n_words(F.col("text")).alias("size"),
        )
    )
    return (
        words_taken(sized)
        .join(sized.select("row", "key.doc_id"), "row")
        .select("doc_id", "size", "source_size", "target", "taken")
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """docs as often as the mix takes them, whole: the document at which a source's
    target ends is not cut. Documents of which nothing is taken leave. ``docs`` is
    read twice, so it should be a stored table."""
    sized = materialize(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            row_key(docs).alias("key"),
            "source",
            n_words(F.col("text")).alias("size"),
        )
    )
    taken = words_taken(sized).join(sized.select("row", "key"), "row")
    n = F.when(F.col("taken") > 0, F.ceil(F.col("taken") / F.col("size"))).otherwise(0)
    copies = taken.groupBy("key").agg(F.count(F.lit(1)).alias("n_rows"), F.sum(n).alias("n"))
    return repeated_rows(docs, materialize(copies))
