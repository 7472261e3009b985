"""Reports on how costs develop over the years: who gains, what drives the total,
and which estimates do not fit their neighbours.

Facts are added up per name and year before they meet other years, so a name with
a large share of all lines costs no more than others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fiscal_lens.config import DEFAULT, RunConfig
from fiscal_lens.functions import exact_sum, percent, round_half_down
from fiscal_lens.operators.lookups import attach_lookup
from fiscal_lens.session import materialize


def payer_history(enriched: DataFrame, config: RunConfig = DEFAULT) -> DataFrame:
    """What corporations and individuals gain per year, in real dollars.

    Estimates of the override years give no more than a total. It is divided in the
    ratio of the line's own parts if it has any, else in that of all lines with its name
    in the years next to that span, else in that of all lines of these years.
    ``estimated_adj`` is what was divided by other lines' ratio. Lines without any
    ratio count for neither side.
    """
    hole = list(config.override_years)
    neighbours = [min(hole) - 1, max(hole) + 1]
    parts = {c: F.greatest(F.coalesce(c, F.lit(0.0)), F.lit(0.0)) for c in ("corp", "indv")}
    facts = enriched.select(
        "year", "name", "corp_adj", "indv_adj", "total_adj", *[v.alias(f"part_{c}") for c, v in parts.items()]
    )
    has_own = F.col("part_corp") + F.col("part_indv") > 0
    in_hole = F.col("year").isin(hole)

    def share(c: str, corp: str = "part_corp", indv: str = "part_indv"):
        return F.try_divide(F.col(c), F.col(corp) + F.col(indv))

    known = facts.select(
        "year",
        F.when(~in_hole, F.col("corp_adj")).when(has_own, F.col("total_adj") * share("part_corp")).alias("corp_adj"),
        F.when(~in_hole, F.col("indv_adj")).when(has_own, F.col("total_adj") * share("part_indv")).alias("indv_adj"),
        F.lit(None).cast("double").alias("estimated_adj"),
    )
    near = facts.where(F.col("year").isin(neighbours))
    ratios = near.groupBy("name").agg(*[exact_sum(F.col(f"part_{c}")).alias(f"name_{c}") for c in ("corp", "indv")])
    of_all = near.agg(*[exact_sum(F.col(f"part_{c}")).alias(c) for c in ("corp", "indv")]).first()
    corp, indv = of_all["corp"] or 0.0, of_all["indv"] or 0.0
    overall = F.lit(corp / (corp + indv) if corp + indv > 0 else None).cast("double")
    open_totals = facts.where(in_hole & ~has_own).groupBy("year", "name").agg(exact_sum(F.col("total_adj")).alias("total_adj"))
    corp_share = F.coalesce(share("name_corp", "name_corp", "name_indv"), overall)
    divided = open_totals.join(ratios, "name", "left").withColumn("share", corp_share).where(F.col("share").isNotNull())
    estimated = divided.select(
        "year",
        (F.col("total_adj") * F.col("share")).alias("corp_adj"),
        (F.col("total_adj") * (1 - F.col("share"))).alias("indv_adj"),
        F.col("total_adj").alias("estimated_adj"),
    )
    sums = {c: exact_sum(F.col(c)) for c in ("corp_adj", "indv_adj", "estimated_adj")}
    sums["estimated_adj"] = F.coalesce(sums["estimated_adj"], F.lit(0.0))
    return known.unionByName(estimated).groupBy("year").agg(*[v.alias(c) for c, v in sums.items()])


def suspect_estimates(facts: DataFrame, factor: float = 10.0, years: int = 2, least: int = 3) -> DataFrame:
    """Lines whose total is probably mistyped, as it does not fit the median total of
    its name from ``years`` before to ``years`` after its year.

    ``problem`` is ``sign`` for the opposite sign, ``high`` for at least ``factor``
    times the median and ``low`` for at most that part of it. Lines without a total or
    with one of 0 are left out; a median of fewer than ``least`` lines, or of 0, tells
    nothing. Equal totals are counted first, so a median gathers one row per distinct
    amount of a name.
    """
    lines = facts.select("row_id", "name", "year", round_half_down(F.col("total"), 0).alias("total")).where("total != 0")
    lines = materialize(lines)
    amounts = lines.groupBy("name", "year", "total").agg(F.count(F.lit(1)).alias("n"))
    spans = amounts.select("name", F.col("year").alias("own"), "total", "n", F.explode(F.sequence(F.col("year") - years, F.col("year") + years)).alias("year"))
    typical = spans.groupBy("name", "year").agg(
        F.percentile(F.col("total").cast("double"), F.lit(0.5), F.col("n")).alias("typical"),
        F.sum("n").alias("n_lines"),
        F.sum(F.when(F.col("own") == F.col("year"), F.col("n")).otherwise(0)).alias("n_rows"),
    )
    usable = materialize(typical.where((F.col("n_rows") > 0) & (F.col("n_lines") >= least) & (F.col("typical") != 0)))
    compared = attach_lookup(lines, usable, ["name", "year"], "typical").where(F.col("typical").isNotNull())
    size, usual = F.abs(F.col("total").cast("double")), F.abs("typical")
    problem = (
        F.when(F.signum(F.col("total").cast("double")) != F.signum("typical"), "sign")
        .when(size >= usual * factor, "high")
        .when(size * factor <= usual, "low")
    )
    return compared.select("row_id", "name", "year", "total", "typical", problem.alias("problem")).where("problem is not null")


def total_change_drivers(complete: DataFrame) -> DataFrame:
    """What each name added to the change of the yearly total of published real costs.

    One row per name with rows in a year or the year before, if both years have costs.
    The changes of a year add up to that of its total, and the contributions to its
    change in percent.
    """
    sums = complete.groupBy("year", "name").agg(F.sum("total_adj").cast("decimal(38,0)").alias("cost"))
    sums = materialize(sums)
    totals = sums.groupBy("year").agg(F.sum("cost").cast("decimal(38,0)").alias("sum")).where("sum is not null")
    # One row per year, so this window is as short as the calendar.
    before = F.max("sum").over(Window.orderBy("year").rangeBetween(-1, -1))
    years = totals.select("year", before.alias("sum_before")).where("sum_before is not null")
    nothing = F.lit(None).cast("decimal(38,0)")
    this_year = sums.select("year", "name", "cost", nothing.alias("cost_before"), F.lit(1).alias("now"), F.lit(0).alias("earlier"))
    last_year = sums.select(
        (F.col("year") + 1).alias("year"), "name", nothing.alias("cost"), F.col("cost").alias("cost_before"), F.lit(0).alias("now"), F.lit(1).alias("earlier")
    )
    paired = this_year.union(last_year).groupBy("year", "name").agg(*[F.max(c).alias(c) for c in ("cost", "cost_before", "now", "earlier")])
    status = F.when(F.col("earlier") == 0, "new").when(F.col("now") == 0, "ended").otherwise("continued")
    change = (F.coalesce("cost", F.lit(0)) - F.coalesce("cost_before", F.lit(0))).cast("decimal(38,0)")
    contribution = percent(F.col("change").cast("double"), F.col("sum_before").cast("double"))
    return paired.join(years, "year").withColumn("change", change).select(
        "year", "name", status.alias("status"), "cost_before", "cost", "change", contribution.alias("contribution")
    )
