"""Real dollars, shares and year-over-year change of the cleaned facts.

Denominators are computed by aggregation and joined back, never by a window
partitioned by year: a handful of decades of years would put a whole year of
facts into each task. All denominators come out of one aggregation, the prior-year
values out of a second one; both add up map-side first, which also absorbs hot keys.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscal_lens.config import DEFAULT, RunConfig
from fiscal_lens.functions import percent
from fiscal_lens.functions.numbers import exact_parts, sum_of_parts
from fiscal_lens.functions.rounding import round_half_down_columns
from fiscal_lens.operators.lookups import attach_lookup
from fiscal_lens.session import materialize

ADJ_COLUMNS = ("corp_adj", "indv_adj", "total_adj")
PERCENT_COLUMNS = (
    "percent_corp",
    "percent_indv",
    "percent_total",
    "percent_theme_cat",
    "percent_omb_cat",
    "percent_gdp",
    "percent_change",
)


def deflate(df: DataFrame) -> DataFrame:
    """Nominal amounts divided by the rebased index (null for a null or zero
    index), unrounded."""
    idx = F.col("gdp_price_index")
    return df.withColumns(
        {
            "corp_adj": F.try_divide(F.col("corp"), idx),
            "indv_adj": F.try_divide(F.col("indv"), idx),
            "total_adj": F.try_divide(F.col("total"), idx),
        }
    )


def group_totals(facts: DataFrame) -> DataFrame:
    """The denominators of all shares, in one pass over the facts.

    ``kind`` tells the grouping: ``year``, or ``theme_cat`` and ``omb_cat`` for a label
    (``key``) in a year. The facts are added up per pair of labels first, so that the
    grouping sets repeat these few sums and not the facts.
    """
    measures = ("total", "corp", "indv")
    parts = {c: exact_parts(F.col(c)) for c in measures}
    pairs = facts.groupBy("year", "theme_cat", "omb_cat").agg(
        *[F.sum(part).alias(f"_{c}{i}") for c in measures for i, part in enumerate(parts[c])]
    )
    grouped = pairs.groupingSets([["year"], ["year", "theme_cat"], ["year", "omb_cat"]], "year", "theme_cat", "omb_cat").agg(
        F.grouping_id().alias("_gid"), *[sum_of_parts(*[F.col(f"_{c}{i}") for i in range(len(parts[c]))]).alias(f"sum_{c}") for c in measures]
    )
    # grouping_id bits follow the grouping columns: theme_cat, omb_cat.
    kind = F.when(F.col("_gid") == 3, F.lit("year")).when(F.col("_gid") == 1, F.lit("theme_cat")).otherwise(F.lit("omb_cat"))
    key = F.coalesce(F.col("theme_cat"), F.col("omb_cat"))
    return grouped.select(kind.alias("kind"), "year", key.alias("key"), *[f"sum_{c}" for c in measures])


def first_values(enriched: DataFrame) -> DataFrame:
    """year, name, n_rows (their facts) and first_total_adj: total_adj of their fact with
    the lowest row_id."""
    return enriched.groupBy("year", "name").agg(
        F.min_by("total_adj", "row_id").alias("first_total_adj"), F.count(F.lit(1)).alias("n_rows")
    )


def prior_values(first: DataFrame) -> DataFrame:
    """year, name and prior_total_adj: the first value of the name one year before."""
    return first.select(F.try_add("year", F.lit(1)).alias("year"), "name", F.col("first_total_adj").alias("prior_total_adj"))


class FactStats:
    """Materialized group_totals, split into the lookup tables the joins use."""

    def __init__(self, stats: DataFrame, enriched: DataFrame, config: RunConfig = DEFAULT):
        self.table = stats
        self.enriched = enriched
        self.config = config

    @classmethod
    def of(cls, enriched: DataFrame, config: RunConfig = DEFAULT) -> "FactStats":
        return cls(materialize(group_totals(enriched)), enriched, config)

    def _part(self, kind: str) -> DataFrame:
        return self.table.where(F.col("kind") == F.lit(kind))

    @cached_property
    def _years(self) -> DataFrame:
        return materialize(self.year_totals(), keep=True)

    def year_totals_lookup(self) -> DataFrame:
        """Year totals as a table of their own, so that Spark picks the join by its size."""
        return self._years

    def year_totals(self) -> DataFrame:
        return self._part("year").select(
            "year",
            F.col("sum_total").alias("year_total"),
            F.col("sum_corp").alias("year_corp"),
            F.col("sum_indv").alias("year_indv"),
        )

    def category_totals(self) -> DataFrame:
        return self.table.where(F.col("kind").isin("theme_cat", "omb_cat")).select(
            "year",
            F.col("kind").alias("category_kind"),
            F.col("key").alias("category"),
            F.col("sum_total").alias("category_total"),
        )

    def _lookup(self, df: DataFrame) -> DataFrame:
        """A table of its own, so that Spark picks the join by its size."""
        return materialize(df)

    def attach_totals(self, enriched: DataFrame) -> DataFrame:
        """Add year_total, year_corp, year_indv, theme_cat_total, omb_cat_total."""
        years = self.year_totals_lookup()
        theme = self._lookup(
            self._part("theme_cat").select(
                "year", F.col("key").alias("theme_cat"), F.col("sum_total").alias("theme_cat_total")
            ),
        )
        omb = self._lookup(
            self._part("omb_cat").select(
                "year", F.col("key").alias("omb_cat"), F.col("sum_total").alias("omb_cat_total")
            ),
        )
        return (
            enriched.join(years, "year", "left")
            .join(theme, ["year", "theme_cat"], "left")
            .join(omb, ["year", "omb_cat"], "left")
        )

    def attach_prior(self, facts: DataFrame) -> DataFrame:
        """Add prior_total_adj: the first fact of the same name one year before."""
        first = self._lookup(first_values(self.enriched))
        return attach_lookup(facts, prior_values(first), ["year", "name"], "prior_total_adj", counts=first)


def share_columns(df: DataFrame) -> DataFrame:
    """Unrounded shares of year, category and GDP from attached denominators."""
    return df.withColumns(
        {
            "percent_total": percent(F.col("total"), F.col("year_total")),
            "percent_corp": percent(F.col("corp"), F.col("year_corp")),
            "percent_indv": percent(F.col("indv"), F.col("year_indv")),
            "percent_theme_cat": percent(F.col("total"), F.col("theme_cat_total")),
            "percent_omb_cat": percent(F.col("total"), F.col("omb_cat_total")),
            "percent_gdp": percent(F.col("total"), F.col("gdp")),
        }
    )


def change_column(df: DataFrame, value: str = "total_adj", prior: str = "prior_total_adj") -> DataFrame:
    """``(value - prior) / prior * 100``; null without a prior, for a null or
    zero prior, or a null value. The denominator keeps its sign."""
    return df.withColumn(
        "percent_change", percent(F.col(value) - F.col(prior), F.col(prior))
    )


def round_amounts(df: DataFrame, cols=ADJ_COLUMNS) -> DataFrame:
    """Whole dollars, ties toward zero, as decimal(38,0)."""
    return round_half_down_columns(df, cols, 0)


def round_percents(df: DataFrame, cols=PERCENT_COLUMNS) -> DataFrame:
    """Hundredths, ties toward zero on the exact binary value, as decimal(38,2)."""
    return round_half_down_columns(df, cols, 2)
