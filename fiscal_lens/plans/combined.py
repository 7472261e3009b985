"""The combined table: unclaimed facts plus recomputed bucket rows.

Built from the rounded complete table (reused, not re-read): the routing
expression tags each fact with its bucket, unclaimed facts pass through with
their own shares, and claimed facts are exploded per matching arm and rolled
up per bucket and year. Bucket shares use the year totals of all facts
before bucketing; the bucket change uses the bucket's own previous year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscal_lens.config import DEFAULT, RunConfig
from fiscal_lens.functions.rounding import round_half_down_columns
from fiscal_lens.functions.text import MISSING_TEXT
from fiscal_lens.operators.regroup import (
    apply_display_names,
    bucket_members,
    bucket_shares,
    bucket_year_over_year,
    relabel_members,
    rollup_buckets,
    unclaimed_rows,
)
from fiscal_lens.plans.complete import COMPLETE_COLUMNS
from fiscal_lens.sources.rules import Rename

COMBINED_COLUMNS = tuple(c for c in COMPLETE_COLUMNS if c != "orig_name")

_BUCKET_PERCENTS = ("percent_total", "percent_corp", "percent_indv", "percent_gdp", "percent_change")


def bucket_rows(
    routed: DataFrame, year_totals: DataFrame, config: RunConfig = DEFAULT
) -> DataFrame:
    """Recomputed bucket rows in the combined layout (before renames)."""
    relabeled = relabel_members(bucket_members(routed, count_once=config.count_once))
    rollup = rollup_buckets(relabeled, keep_unmatched=config.keep_unmatched)
    metrics = bucket_year_over_year(bucket_shares(rollup, year_totals))
    rounded = round_half_down_columns(metrics, ("corp_adj", "indv_adj", "total_adj"), 0)
    rounded = round_half_down_columns(rounded, _BUCKET_PERCENTS, 2)
    return rounded.select(
        F.lit(None).cast("bigint").alias("row_id"),
        F.lit(MISSING_TEXT).alias("omb_cat"),
        "name",
        "year",
        "corp",
        "indv",
        "total",
        "gdp",
        "gdp_price_index",
        "corp_adj",
        "indv_adj",
        "total_adj",
        "percent_corp",
        "percent_gdp",
        "percent_indv",
        F.lit(None).cast("decimal(38,2)").alias("percent_omb_cat"),
        "percent_total",
        "percent_change",
    )


def stack_buckets(routed: DataFrame, buckets: DataFrame) -> DataFrame:
    """Unclaimed complete rows (orig_name dropped) and the bucket rows."""
    rest = unclaimed_rows(routed).select(*COMBINED_COLUMNS)
    return rest.unionByName(buckets.select(*COMBINED_COLUMNS))


def combined_from_complete(
    routed: DataFrame,
    year_totals: DataFrame,
    renames: tuple[Rename, ...],
    config: RunConfig = DEFAULT,
) -> DataFrame:
    """Combined table from the routed, rounded complete table and year totals."""
    stacked = stack_buckets(routed, bucket_rows(routed, year_totals, config))
    return apply_display_names(stacked, renames).select(*COMBINED_COLUMNS)
