"""Scan of the published GDP and price index sheet.

The sheet carries title, header, blank, transition-quarter and note lines
around the data; they are kept here and fall away when the year is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fiscal_lens.sources.estimates import with_file_order

MACRO_FIELDS = ("label", "gdp", "price_index")


def read_macro_lines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Sheet lines: row_id and the first three cells as text, by position."""
    if fmt == "parquet":
        df = spark.read.parquet(path)
        cols = df.columns
        if len(cols) < 4:
            raise ValueError(f"macro table has {len(cols)} columns, expected at least 4")
        return df.select(
            F.col(f"`{cols[0]}`").cast("bigint").alias("row_id"),
            *[F.col(f"`{s}`").cast("string").alias(d) for s, d in zip(cols[1:4], MACRO_FIELDS)],
        )
    if fmt != "csv":
        raise ValueError(f"unsupported macro sheet format: {fmt}")
    schema = T.StructType([T.StructField(n, T.StringType(), True) for n in MACRO_FIELDS])
    raw = spark.read.schema(schema).option("header", False).option("escape", '"').csv(path)
    return with_file_order(raw).select((F.col("row_id") + 1).alias("row_id"), *MACRO_FIELDS)
