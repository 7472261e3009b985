"""The complete table: every cleaned fact with real dollars, shares and change.

Plan shape (see ``explain``): the facts are scanned and cleaned in one
codegen stage and joined to the broadcast macro dimension. One aggregation
yields every denominator and one the prior-year values; both are materialized and
broadcast when their size allows. If there are too many prior-year values for that,
the facts are shuffled once, before other columns are added. Only publishing sorts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from fiscal_lens.operators.metrics import (
    change_column,
    deflate,
    round_amounts,
    round_percents,
    share_columns,
)

# Published columns of the complete table, in order (row_id first, as the key).
COMPLETE_COLUMNS = (
    "row_id",
    "omb_cat",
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
    "percent_omb_cat",
    "percent_total",
    "percent_change",
    "orig_name",
)

# Sort order of the published files: year, name in byte order, source order.
PUBLISH_ORDER = ("year", "name", "row_id")


# What the complete table is computed from, row by row. These values repeat from row to row,
# so they take far less room than the measures, and need no rounding before they are stored.
MEASURED_COLUMNS = (
    "row_id",
    "omb_cat",
    "name",
    "year",
    "corp",
    "indv",
    "total",
    "gdp",
    "gdp_price_index",
    "year_total",
    "year_corp",
    "year_indv",
    "theme_cat_total",
    "omb_cat_total",
    "prior_total_adj",
    "orig_name",
)


def measures(measured: DataFrame) -> DataFrame:
    """Unrounded real dollars, shares and yearly change of rows with MEASURED_COLUMNS."""
    return change_column(share_columns(deflate(measured)))


def round_published(metrics: DataFrame) -> DataFrame:
    """Round real dollars and percentages as published."""
    return round_percents(round_amounts(metrics))


def published_columns(measured: DataFrame) -> DataFrame:
    """The complete table of rows with MEASURED_COLUMNS."""
    return round_published(measures(measured)).select(*COMPLETE_COLUMNS)


def order_series(complete: DataFrame) -> DataFrame:
    """row_id, year, name and the 1-based published position.

    The position is a global rank, computed without a single-task window:
    rows are range-partitioned by the sort key, each partition counts its
    rows, and a running sum over the (few) partition counts gives each
    partition's offset.
    """
    from fiscal_lens.operators.ranking import global_position

    return global_position(complete.select("row_id", "year", "name"), list(PUBLISH_ORDER))
