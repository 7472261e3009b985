"""Global ranking without funnelling every row through one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fiscal_lens.session import materialize

_ROW_BITS = 33  # monotonically_increasing_id: partition index << 33 | row index


def global_position(df: DataFrame, order_cols: list[str], name: str = "position") -> DataFrame:
    """Add a 1-based position of each row in ``order_cols`` order.

    A range repartition plus ``sortWithinPartitions`` gives sorted partitions
    that follow each other in key order. The monotonically increasing id then
    carries both the partition index and the row's index inside it, so only
    one count per partition is aggregated; a running sum over those few
    counts gives each partition's offset, joined back to the rows.

    The numbered rows are written once and both the counts and the join read
    that copy: computed twice, the range boundaries (sampled from an input
    whose order varies between runs) and so the ids could differ. The rows themselves are
    stored before that, as the sampling would compute them a second time.
    """
    ordered = materialize(
        materialize(df).repartitionByRange(*order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_mono", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_mono"), _ROW_BITS))
    )
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    local = F.col("_mono") - F.shiftleft(F.col("_part"), _ROW_BITS)
    return (
        ordered.join(offsets, "_part")
        .withColumn(name, (F.col("_offset") + local + F.lit(1)).cast("bigint"))
        .drop("_part", "_mono", "_offset")
    )
