"""Loading the inputs of a run: estimate lines, the macro sheet and, if wanted, rules."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fiscal_lens.sources.default_rules import default_buckets, default_renames
from fiscal_lens.sources.estimates import read_estimate_lines
from fiscal_lens.sources.macro import read_macro_lines
from fiscal_lens.sources.rules import (
    BucketArm,
    Rename,
    load_bucket_rules,
    load_display_renames,
)


@dataclass
class InputTables:
    lines: DataFrame  # raw estimate lines
    macro: DataFrame  # raw sheet lines
    # Tables of rules, or None for those of the published tables.
    rules_df: DataFrame | None = None
    renames_df: DataFrame | None = None

    def rules(self) -> tuple[BucketArm, ...]:
        return default_buckets() if self.rules_df is None else load_bucket_rules(self.rules_df)

    def renames(self) -> tuple[Rename, ...]:
        return default_renames() if self.renames_df is None else load_display_renames(self.renames_df)


def load_csv(spark: SparkSession, estimates: str, sheet: str, multi_line: bool = True) -> InputTables:
    """The inputs from two CSV files, with the rules of the published tables."""
    return InputTables(read_estimate_lines(spark, estimates, "csv", multi_line), read_macro_lines(spark, sheet, "csv"))


def load_inputs(spark: SparkSession, folder: str, fmt: str = "parquet", multi_line: bool = False) -> InputTables:
    """Read ``estimate_rows``, ``macro_rows``, ``bucket_rules`` and
    ``display_renames`` (``<name>.parquet``) from ``folder``.

    With ``fmt="csv"`` the estimates and the macro sheet are read from
    ``<name>.csv``; ``multi_line`` allows line breaks in quoted fields.
    """

    def path(name: str, fmt: str = "parquet") -> str:
        return os.path.join(folder, f"{name}.{fmt}")

    return InputTables(
        lines=read_estimate_lines(spark, path("estimate_rows", fmt), fmt, multi_line),
        macro=read_macro_lines(spark, path("macro_rows", fmt), fmt),
        rules_df=spark.read.parquet(path("bucket_rules")),
        renames_df=spark.read.parquet(path("display_renames")),
    )
