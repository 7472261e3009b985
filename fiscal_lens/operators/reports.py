"""Analytical views over the cleaned facts and the published tables.

Each report is an aggregation keyed by something with many values or by a
bounded dimension (years, categories, buckets); windows are only used over
such aggregated, bounded tables, or with a per-group limit that Spark applies
before the shuffle.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fiscal_lens.functions import exact_sum, percent, round_half_down
from fiscal_lens.operators.ranking import global_position
from fiscal_lens.sources.rules import BucketArm


def category_year_summary(enriched: DataFrame, year_totals: DataFrame) -> DataFrame:
    """Per year and omb_cat: row count, nominal and real sums, shares of the
    year total and of GDP (rounded)."""
    agg = enriched.groupBy("year", "omb_cat").agg(
        F.count(F.lit(1)).alias("n_rows"),
        exact_sum(F.col("total")).alias("total"),
        exact_sum(F.col("total_adj")).alias("total_adj"),
        F.max("gdp").alias("gdp"),
    )
    joined = agg.join(year_totals, "year", "left")
    return joined.select(
        "year",
        "omb_cat",
        "n_rows",
        "total",
        "total_adj",
        round_half_down(percent(F.col("total"), F.col("year_total")), 2).alias("percent_total"),
        round_half_down(percent(F.col("total"), F.col("gdp")), 2).alias("percent_gdp"),
    )


def duplicate_series_years(facts: DataFrame) -> DataFrame:
    """Name and year pairs holding two or more facts."""
    same = F.struct("theme_cat", "omb_cat", "corp", "indv", "total8182", "total")
    return (
        facts.groupBy("name", "year")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min("row_id").alias("first_row_id"),
            F.count_distinct("total").alias("n_distinct_totals"),
            F.count_distinct(same).alias("_variants"),
        )
        .where(F.col("n_rows") >= 2)
        .select(
            "name",
            "year",
            "n_rows",
            "first_row_id",
            F.col("n_distinct_totals").cast("bigint"),
            (F.col("_variants") == 1).alias("identical"),
        )
    )


def series_year_gaps(facts: DataFrame) -> DataFrame:
    """Missing years strictly inside each series' span.

    The set of years per name is bounded by the calendar, and is built by a
    partial aggregation, so a name with very many facts is not gathered.
    """
    spans = facts.groupBy("name").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.collect_set("year").alias("_years"),
    )
    missing = F.array_except(F.sequence(F.col("first_year"), F.col("last_year")), F.col("_years"))
    return spans.select("name", F.explode(missing).alias("missing_year"), "first_year", "last_year")


def unmatched_fact_years(routed_facts: DataFrame, sheet: DataFrame) -> DataFrame:
    """Fact years with no macro line: rows, nominal total, claimed rows."""
    years = sheet.select("year").distinct()
    return (
        routed_facts.join(years, "year", "left_anti")
        .groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            exact_sum(F.col("total")).alias("total"),
            F.count(F.col("bucket_label")).alias("n_bucket_rows"),
        )
    )


def combined_total_reconciliation(routed_complete: DataFrame, combined: DataFrame) -> DataFrame:
    """Per year: nominal totals of both tables, the extra counts of facts
    matching several arms, and claimed facts dropped for lack of macro data."""
    claimed = F.col("bucket_label").isNotNull()
    has_macro = F.col("gdp").isNotNull() & F.col("gdp_price_index").isNotNull()
    k = F.size("bucket_arms")
    complete = routed_complete.groupBy("year").agg(
        exact_sum(F.col("total")).alias("complete_total"),
        exact_sum(F.when(claimed & has_macro, (k - F.lit(1)) * F.col("total"))).alias("double_counted"),
        exact_sum(F.when(claimed & ~has_macro, F.col("total"))).alias("dropped"),
    )
    comb = combined.groupBy("year").agg(exact_sum(F.col("total")).alias("combined_total"))
    return complete.join(comb, "year", "left").select(
        "year", "complete_total", "combined_total", "double_counted", "dropped"
    )


def bucket_claim_summary(routed_facts: DataFrame, rules: tuple[BucketArm, ...], rules_df: DataFrame) -> DataFrame:
    """Per rule (arm): facts matched, claimed by its bucket, lost to an
    earlier bucket, and distinct names claimed."""
    from fiscal_lens.operators.regroup import contains_all_absent

    name = F.col("name")
    hits = F.filter(
        F.array(
            *[
                F.when(
                    contains_all_absent(name, a.contains_text, a.exclude_words),
                    F.struct(F.lit(a.rule_id).alias("rule_id"), F.lit(a.bucket_rank).alias("rank")),
                )
                for a in rules
            ]
        ),
        lambda x: x.isNotNull(),
    )
    per_hit = routed_facts.select("name", "bucket_rank", F.explode(hits).alias("h"))
    is_claimed = F.col("bucket_rank") == F.col("h.rank")
    agg = per_hit.groupBy(F.col("h.rule_id").alias("rule_id")).agg(
        F.count(F.lit(1)).alias("n_matched"),
        F.count(F.when(is_claimed, F.lit(1))).alias("n_claimed"),
        F.count(F.when(F.col("bucket_rank") < F.col("h.rank"), F.lit(1))).alias("n_lost"),
        F.count_distinct(F.when(is_claimed, name)).alias("n_distinct_names"),
    )
    base = rules_df.select(
        F.col("rule_id").cast("bigint"), F.col("bucket_label").cast("string"), F.col("arm").cast("int")
    )
    return base.join(agg, "rule_id", "left").select(
        "rule_id",
        "bucket_label",
        "arm",
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
            for c in ("n_matched", "n_claimed", "n_lost", "n_distinct_names")
        ],
    )


def top_breaks_per_year(combined: DataFrame, k: int = 10) -> DataFrame:
    """The k costliest rows of each year in real dollars.

    ``row_number() <= k`` lets Spark insert a per-partition group limit
    before the shuffle by year, so at most k rows per year and task move.
    """
    w = Window.partitionBy("year").orderBy(
        F.col("total_adj").desc(), F.col("name").asc(), F.col("row_id").asc_nulls_first()
    )
    return (
        combined.where(F.col("total_adj").isNotNull())
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= F.lit(k))
        .select("year", F.col("rank").cast("int"), "name", "total_adj", "percent_total")
    )


def series_history(complete: DataFrame) -> DataFrame:
    """Per cleaned name: span, distinct years, facts, gaps, real cost sum."""
    return (
        complete.groupBy("name")
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.count_distinct("year").alias("n_years"),
            F.count(F.lit(1)).alias("n_facts"),
            F.sum("total_adj").alias("total_adj_sum"),
        )
        .select(
            "name",
            "first_year",
            "last_year",
            F.col("n_years").cast("bigint"),
            "n_facts",
            (F.col("last_year") - F.col("first_year") + 1 - F.col("n_years")).cast("bigint").alias("missing_years"),
            F.col("total_adj_sum").cast("decimal(38,0)"),
        )
    )


def exact_percent_change(value, prior):
    """``(value - prior) / prior * 100`` of whole numbers, rounded to
    hundredths on the exact quotient, ties toward zero; null for a null or
    zero prior. Integer arithmetic on decimals, so nothing is lost."""
    num = (value - prior) * F.lit(10000)
    n = F.abs(num)
    d = F.abs(prior)
    rem = F.pmod(n, d)
    whole = ((n - rem) / d).cast("decimal(38,0)")
    units = whole + F.when(rem * 2 > d, F.lit(1)).otherwise(F.lit(0))
    negative = (num < 0) != (prior < 0)
    signed = F.when(negative & (units != 0), -units).otherwise(units)
    return F.when(
        prior.isNotNull() & (prior != 0) & value.isNotNull(),
        (signed.cast("decimal(38,0)") / F.lit(100)).cast("decimal(38,2)"),
    )


def category_year_over_year(complete: DataFrame) -> DataFrame:
    """Per omb_cat and year: nominal and real sums and the real change on the
    same category's previous year. The aggregate holds one row per category
    and year, so the per-category window is bounded by the calendar."""
    agg = complete.groupBy("omb_cat", "year").agg(
        exact_sum(F.col("total")).alias("total"), F.sum("total_adj").cast("decimal(38,0)").alias("total_adj")
    )
    w = Window.partitionBy("omb_cat").orderBy("year").rangeBetween(-1, -1)
    prior = F.first("total_adj").over(w)
    return agg.withColumn("_prior", prior).select(
        "omb_cat", "year", "total", "total_adj",
        exact_percent_change(F.col("total_adj"), F.col("_prior")).alias("percent_change"),
    )


def arrival_by_year(facts: DataFrame) -> DataFrame:
    """Per fiscal year: lines, first and last load, and the longest delay in
    whole days after the year's end (January 1 of the next year, UTC)."""
    agg = facts.groupBy("year").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    year_end = F.unix_micros(
        F.make_timestamp(F.col("year") + 1, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    )
    delay = F.floor((F.unix_micros("last_loaded_at") - year_end) / F.lit(86_400_000_000))
    return agg.select("year", "n_lines", "first_loaded_at", "last_loaded_at", delay.cast("bigint").alias("max_delay_days"))


def approx_cost_percentiles(complete: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per year: count and approximate median and 90th percentile of real
    cost (relative rank error about 1/accuracy)."""
    return (
        complete.where(F.col("total_adj").isNotNull())
        .groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("total_adj", 0.5, accuracy).alias("p50"),
            F.percentile_approx("total_adj", 0.9, accuracy).alias("p90"),
        )
        .select("year", "n", F.col("p50").cast("decimal(38,0)"), F.col("p90").cast("decimal(38,0)"))
    )


def approx_distinct_series(complete: DataFrame, log2_buckets: int = 14) -> DataFrame:
    """Per omb_cat and year: exact fact count and approximate distinct names."""
    return complete.groupBy("omb_cat", "year").agg(
        F.count(F.lit(1)).alias("n_facts"),
        F.hll_sketch_estimate(F.hll_sketch_agg("name", F.lit(log2_buckets))).cast("bigint").alias("n_series"),
    )


def line_item_years(complete: DataFrame) -> DataFrame:
    """One row per cleaned name and year: nominal and real sums and the
    year's price index. Aggregated map-side first, so a name with a third of
    all facts is combined inside each task before the shuffle."""
    return complete.groupBy("name", "year").agg(
        exact_sum(F.col("total")).alias("total"),
        F.sum("total_adj").cast("decimal(38,0)").alias("total_adj"),
        F.max("gdp_price_index").alias("gdp_price_index"),
    )


def rank_movement(complete: DataFrame) -> DataFrame:
    """Each line item's rank by real cost within its year and the move since
    the year before.

    Rank 1 is the costliest name of the year (ties by name in byte order).
    ``rank_change`` is ``prior_rank - rank``: positive when the item rose,
    null when it had no real cost the year before. Ranks are positions in a
    range-partitioned global sort minus each year's first position, so no
    task holds a whole year of names.
    """
    yearly = (
        line_item_years(complete.where(F.col("total_adj").isNotNull()))
        .select("name", "year", "total_adj")
        .withColumn("_desc", -F.col("total_adj"))
    )
    placed = global_position(yearly, ["year", "_desc", "name"], "_pos")
    firsts = placed.groupBy("year").agg(F.min("_pos").alias("_first"))
    ranked = placed.join(firsts, "year").select(
        "name", "year", "total_adj", (F.col("_pos") - F.col("_first") + 1).cast("bigint").alias("rank")
    )
    prior = ranked.select(
        "name", (F.col("year") + 1).alias("year"), F.col("rank").alias("prior_rank")
    )
    return ranked.join(prior, ["name", "year"], "left").select(
        "year",
        "name",
        "total_adj",
        "rank",
        "prior_rank",
        (F.col("prior_rank") - F.col("rank")).alias("rank_change"),
    )


def real_cost_decomposition(complete: DataFrame) -> DataFrame:
    """Split each line item's nominal change on the year before into a real
    part and a price part.

    With nominal cost ``N``, price index ``P`` and real cost ``R = N / P``
    (base-year dollars, before rounding) for a name in years ``t-1`` and
    ``t``: ``N_t - N_t-1 = (R_t - R_t-1) * P_t-1 + R_t * (P_t - P_t-1)``.
    The first term is the change in volume at last year's prices, the second
    the effect of this year's prices; they add up to the nominal change.
    Years without a nominal cost or an index, on either side, give nulls.
    """
    yearly = line_item_years(complete).select(
        "name",
        "year",
        F.col("total").alias("nominal"),
        "gdp_price_index",
        F.try_divide(F.col("total"), F.col("gdp_price_index")).alias("real"),
    )
    prior = yearly.select(
        "name",
        (F.col("year") + 1).alias("year"),
        F.col("nominal").alias("prior_nominal"),
        F.col("gdp_price_index").alias("prior_index"),
        F.col("real").alias("prior_real"),
    )
    joined = yearly.join(prior, ["name", "year"], "inner")
    return joined.select(
        "name",
        "year",
        "nominal",
        "prior_nominal",
        (F.col("nominal") - F.col("prior_nominal")).alias("nominal_change"),
        ((F.col("real") - F.col("prior_real")) * F.col("prior_index")).alias("real_part"),
        (F.col("real") * (F.col("gdp_price_index") - F.col("prior_index"))).alias("price_part"),
    )


def category_gdp_trend(complete: DataFrame) -> DataFrame:
    """Per omb_cat and year: nominal cost, GDP, the cost as a percentage of
    GDP (hundredths, ties toward zero) and its change in percentage points
    on the same category's previous year.

    The aggregate holds one row per category and year, so the per-category
    window over it is bounded by the calendar, not by the number of facts.
    Years without GDP give a null share and a null change.
    """
    agg = complete.groupBy("omb_cat", "year").agg(
        exact_sum(F.col("total")).alias("total"), F.max("gdp").alias("gdp")
    )
    share = agg.withColumn("percent_gdp", round_half_down(percent(F.col("total"), F.col("gdp")), 2))
    w = Window.partitionBy("omb_cat").orderBy("year").rangeBetween(-1, -1)
    return share.withColumn("_prior", F.first("percent_gdp").over(w)).select(
        "omb_cat",
        "year",
        "total",
        "gdp",
        "percent_gdp",
        (F.col("percent_gdp") - F.col("_prior")).cast("decimal(38,2)").alias("change_points"),
    )


def chart_series(combined: DataFrame) -> DataFrame:
    """Each line item's history as one nested series, ascending by year.

    All rows of a name and year are added up first, so a list holds one entry
    per year at most.
    """
    yearly = combined.groupBy("name", "year").agg(
        F.sum("total_adj").cast("decimal(38,0)").alias("total_adj"),
        F.sum("percent_total").cast("decimal(38,2)").alias("percent_total"),
        F.sum("percent_gdp").cast("decimal(38,2)").alias("percent_gdp"),
    )
    point = F.struct("year", "total_adj", "percent_total", "percent_gdp")
    return yearly.groupBy("name").agg(F.sort_array(F.collect_list(point)).alias("points"))


# Percentage of each bucket's cost that goes to income groups 1 (lowest) to 5, by bucket rank. Invented figures.
INCOME_SHARES = {
    1: (0, 1, 3, 8, 88),
    2: (2, 6, 12, 21, 59),
    3: (4, 17, 32, 31, 16),
    4: (1, 3, 7, 14, 75),
    5: (2, 5, 11, 20, 62),
}


def distribution_overlay(
    buckets: DataFrame, rules_df: DataFrame, shares: dict[int, tuple[int, ...]] = INCOME_SHARES
) -> DataFrame:
    """Each bucket's real cost per year, split over income groups to the cent."""
    ranks = rules_df.groupBy(F.col("bucket_label").alias("name")).agg(F.min("bucket_rank").alias("rank"))
    of_rank = F.create_map(*[F.lit(x) for rank, parts in shares.items() for x in (rank, list(parts))])
    split = buckets.join(ranks, "name").select(
        "name", "year", "total_adj", F.posexplode(F.element_at(of_rank, F.col("rank"))).alias("group", "share")
    )
    cents = (F.col("total_adj") * F.col("share")).cast("decimal(36,0)")
    return split.select(
        "name",
        "year",
        (F.col("group") + 1).alias("income_group"),
        (cents * F.lit(Decimal("0.01"))).cast("decimal(38,2)").alias("cost_adj"),
    )
