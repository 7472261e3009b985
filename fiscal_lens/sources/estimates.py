"""Scan of the compiled estimates file.

Fields are taken by position and kept as text exactly as stored; cleaning is
a separate step. ``row_id`` is the line's position in the file ("source
order") and breaks ties later on, e.g. which of two lines of the same series
and year is the prior-year value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The eight text fields of an estimate line, in file order.
ESTIMATE_FIELDS = (
    "theme_cat",
    "omb_cat",
    "name",
    "year",
    "orig_name",
    "corp",
    "indv",
    "total8182",
)

RAW_COLUMNS = ("row_id",) + ESTIMATE_FIELDS + ("loaded_at",)


def positional_lines(df: DataFrame) -> DataFrame:
    """Positional view of a stored line table: row_id, 8 fields, loaded_at."""
    cols = df.columns
    if len(cols) < len(ESTIMATE_FIELDS) + 1:
        raise ValueError(f"estimate table has {len(cols)} columns, expected at least 9")
    picked = [F.col(f"`{cols[0]}`").cast("bigint").alias("row_id")]
    picked += [
        F.col(f"`{src}`").cast("string").alias(dst)
        for src, dst in zip(cols[1 : 1 + len(ESTIMATE_FIELDS)], ESTIMATE_FIELDS)
    ]
    if len(cols) > len(ESTIMATE_FIELDS) + 1:
        picked.append(F.col(f"`{cols[len(ESTIMATE_FIELDS) + 1]}`").cast("timestamp").alias("loaded_at"))
    else:
        picked.append(F.lit(None).cast("timestamp").alias("loaded_at"))
    return df.select(*picked)


def with_file_order(df: DataFrame) -> DataFrame:
    """Number the lines of a file scan 0, 1, 2, ... in (file, offset) order.

    Each file split is read by one task in order, so within a split the
    monotonically increasing id is contiguous. A small aggregate gives every
    split its first id and its line count; a running sum over the splits (one
    row each) gives its starting line number. No row moves through a single
    task: only the per-split summary is windowed.
    """
    tagged = df.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mono"),
    )
    splits = tagged.groupBy("_file", "_block").agg(
        F.min("_mono").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    order = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select(
        "_file", "_block", "_first", F.coalesce(F.sum("_n").over(order), F.lit(0)).alias("_start")
    )
    return (
        tagged.join(splits, ["_file", "_block"])
        .withColumn("row_id", F.col("_start") + F.col("_mono") - F.col("_first"))
        .drop("_file", "_block", "_mono", "_first", "_start")
    )


def read_estimate_lines(
    spark: SparkSession, path: str, fmt: str = "parquet", multi_line: bool = False
) -> DataFrame:
    """Raw estimate lines: row_id, the eight text fields, loaded_at.

    ``fmt="parquet"`` reads a stored line table whose first column is the
    line number. ``fmt="csv"`` reads delimited exports with one header line,
    every field as text under a fixed schema, and numbers the lines in file
    order; ``loaded_at`` is then null unless a ninth column holds it. Quoted
    fields with line breaks need ``multi_line``, which reads a file in one piece.
    """
    if fmt == "parquet":
        return positional_lines(spark.read.parquet(path))
    if fmt != "csv":
        raise ValueError(f"unsupported estimates format: {fmt}")
    schema = T.StructType(
        [T.StructField(name, T.StringType(), True) for name in ESTIMATE_FIELDS + ("loaded_at",)]
    )
    raw = (
        spark.read.schema(schema)
        .option("header", True)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    numbered = with_file_order(raw)
    return numbered.select(
        "row_id",
        *ESTIMATE_FIELDS,
        F.col("loaded_at").try_cast("timestamp").alias("loaded_at"),
    )
