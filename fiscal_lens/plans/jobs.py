"""Ready-to-run jobs over a folder of input tables.

Every function takes a ``SparkSession`` and the folder holding
``estimate_rows``, ``macro_rows``, ``bucket_rules`` and ``display_renames``
(Parquet) and returns a DataFrame. Optional keyword arguments expose each
job's parameters. Jobs that write files take an output folder; when none is
given they write under the session's checkpoint folder.
"""

from __future__ import annotations

import datetime as _dt
import os
import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscal_lens.config import DEFAULT, RunConfig
from fiscal_lens.functions import clean_label, exact_sum, percent
from fiscal_lens.functions.text import remove_literals
from fiscal_lens.operators import cleaning, histories, macro, matching, metrics, quality, regroup, reports, revisions
from fiscal_lens.operators.cleaning import AMOUNT_COLUMNS, LABEL_COLUMNS
from fiscal_lens.plans import publish
from fiscal_lens.plans.combined import COMBINED_COLUMNS, bucket_rows
from fiscal_lens.plans.complete import MEASURED_COLUMNS, published_columns
from fiscal_lens.plans.complete import order_series as published_order
from fiscal_lens.plans.run import FACT_COLUMNS, CostRun
from fiscal_lens.session import checkpoint_dir, intermediates, materialize
from fiscal_lens.sources.csv_sink import read_table_csv, store_in_order
from fiscal_lens.sources.tables import InputTables, load_inputs


def _run(spark: SparkSession, folder: str, config: RunConfig = DEFAULT, **kw) -> CostRun:
    return CostRun(load_inputs(spark, folder), config, **kw)


def _scratch(spark: SparkSession, what: str) -> str:
    return os.path.join(checkpoint_dir(spark), "outputs", f"{what}-{uuid.uuid4().hex}")


# ---- reading and cleaning -------------------------------------------------

def read_estimate_lines(spark, folder):
    return load_inputs(spark, folder).lines


def normalize_labels(spark, folder):
    lines = load_inputs(spark, folder).lines
    return cleaning.normalize_labels(lines).select("row_id", *LABEL_COLUMNS)


def strip_qualifiers(spark, folder, config: RunConfig = DEFAULT):
    lines = load_inputs(spark, folder).lines
    return lines.select("row_id", remove_literals(clean_label(F.col("name")), config.qualifiers).alias("series_name"))


def parse_amounts(spark, folder):
    lines = load_inputs(spark, folder).lines
    return cleaning.parse_amounts(lines).select("row_id", *AMOUNT_COLUMNS)


def scale_units(spark, folder, config: RunConfig = DEFAULT):
    parsed = parse_amounts(spark, folder)
    return cleaning.scale_units(parsed, {c: config.amount_factor for c in AMOUNT_COLUMNS})


def require_year(spark, folder):
    return cleaning.require_year(load_inputs(spark, folder).lines).select("row_id", "year")


def derive_total(spark, folder):
    return cleaning.clean_amounts(load_inputs(spark, folder).lines).select("row_id", "year", "total")


def clean_estimates(spark, folder, config: RunConfig = DEFAULT):
    return cleaning.clean_estimates(load_inputs(spark, folder).lines, config)


# ---- macro sheet ------------------------------------------------------------

def extract_year(spark, folder):
    return macro.extract_year(load_inputs(spark, folder).macro)


def read_macro_sheet(spark, folder):
    return macro.read_macro_sheet(load_inputs(spark, folder).macro)


def detect_base_year(spark, folder):
    return macro.detect_base_year(read_macro_sheet(spark, folder))


def rebase_index(spark, folder, base_year: int = 2015):
    return macro.rebase_index(read_macro_sheet(spark, folder), base_year)


def prepare_deflators(spark, folder, config: RunConfig = DEFAULT):
    return macro.prepare_deflators(read_macro_sheet(spark, folder), config)


def _unstored(spark, folder):
    """A run whose facts are read once and need no stored copy."""
    return CostRun(load_inputs(spark, folder), persist_facts=False)


def _nominal(spark, folder):
    """A run over the facts alone, for totals and shares of nominal amounts."""
    return CostRun(load_inputs(spark, folder), with_macro=False)


def attach_macro(spark, folder):
    return _unstored(spark, folder).enriched.select("row_id", "year", "gdp", "gdp_price_index")


def deflate(spark, folder):
    return _unstored(spark, folder).enriched.select("row_id", "year", "corp_adj", "indv_adj", "total_adj")


# ---- denominators, shares, change -------------------------------------------

def year_totals(spark, folder):
    # Denominators of the facts as cleaned (the macro join only repeats facts
    # of a repeated sheet year, which the sheet does not have).
    facts = cleaning.clean_amounts(load_inputs(spark, folder).lines)
    return facts.groupBy("year").agg(
        *[exact_sum(F.col(c)).alias(f"year_{c}") for c in ("total", "corp", "indv")]
    )


def category_totals(spark, folder):
    return _nominal(spark, folder).stats.category_totals()


def attach_totals(spark, folder):
    run = _nominal(spark, folder)
    return run.stats.attach_totals(run.enriched).select(
        "row_id", "year_total", "year_corp", "year_indv", "theme_cat_total", "omb_cat_total"
    )


def share_of_year(spark, folder):
    return _nominal(spark, folder).metrics.select("row_id", "percent_total", "percent_corp", "percent_indv")


def share_of_category(spark, folder):
    return _nominal(spark, folder).metrics.select("row_id", "percent_theme_cat", "percent_omb_cat")


def share_of_gdp(spark, folder):
    return _unstored(spark, folder).enriched.select("row_id", percent(F.col("total"), F.col("gdp")).alias("percent_gdp"))


def year_over_year(spark, folder):
    return _run(spark, folder).metrics.select("row_id", "percent_change")


def round_amounts(spark, folder):
    return metrics.round_amounts(_unstored(spark, folder).enriched).select("row_id", *metrics.ADJ_COLUMNS)


def round_percents(spark, folder):
    return _run(spark, folder).complete_wide.select(
        "row_id",
        "percent_corp",
        "percent_indv",
        "percent_total",
        "percent_theme_cat",
        "percent_omb_cat",
        "percent_gdp",
        "percent_change",
    )


# ---- the published tables ---------------------------------------------------

def _complete(spark, folder, config: RunConfig = DEFAULT):
    return _run(spark, folder, config).complete()


def _combined(spark, folder, config: RunConfig = DEFAULT):
    return _run(spark, folder, config).combined()


def build_complete_table(spark, folder, config: RunConfig = DEFAULT, output_dir: str | None = None):
    """The complete table, also written as CSV with a report on the lines it was made from."""
    return publish.complete_of(load_inputs(spark, folder), output_dir or _scratch(spark, "complete"), config)


def real_cost_core(spark, folder):
    return _complete(spark, folder).select(
        "row_id", "name", "year", "total_adj", "percent_total", "percent_gdp", "percent_change"
    )


def complete_table_other_base(spark, folder, base_year: int = 2009):
    return _complete(spark, folder, DEFAULT.with_(base_year=base_year))


def _utc(moment: str):
    """A moment in UTC, whatever the session's time zone."""
    instant = _dt.datetime.fromisoformat(moment).replace(tzinfo=_dt.timezone.utc)
    return F.timestamp_seconds(F.lit(instant.timestamp()))


def _facts_as_of(inputs: InputTables, cutoff: str) -> DataFrame:
    return cleaning.clean_estimates(inputs.lines.where(F.col("loaded_at") <= _utc(cutoff)))


def complete_table_as_of(spark, folder, cutoff: str = "2015-06-30 00:00:00"):
    inputs = load_inputs(spark, folder)
    return CostRun(inputs, DEFAULT, facts=_facts_as_of(inputs, cutoff)).complete()


def _sheet_as_of(spark, folder, cutoff: str) -> DataFrame:
    """The lines of the macro sheet released last by the cutoff."""
    releases = spark.read.parquet(f"{folder}/macro_releases.parquet").where(F.col("released_at") <= _utc(cutoff))
    latest = releases.agg(F.max(F.unix_micros("released_at"))).first()[0]
    if latest is None:
        raise macro.MissingBaseYear(f"no macro sheet was released by {cutoff} UTC")
    return releases.where(F.unix_micros("released_at") == latest).drop("released_at")


def complete_table_as_published(spark, folder, cutoff: str = "2015-06-30 00:00:00"):
    """The complete table from the estimates and the macro sheet of a past moment."""
    inputs = load_inputs(spark, folder)
    then = replace(inputs, macro=_sheet_as_of(spark, folder, cutoff))
    return CostRun(then, DEFAULT, facts=_facts_as_of(inputs, cutoff)).complete()


def publication_restatement(
    spark, folder, before: str = "2015-06-30 00:00:00", after: str = "2020-06-30 00:00:00", base_year: int = 2015
):
    """Why real costs changed between the publications of two moments."""
    inputs = load_inputs(spark, folder)
    facts = [revisions.latest_estimates(_facts_as_of(inputs, moment)) for moment in (before, after)]
    sheets = [macro.read_macro_sheet(_sheet_as_of(spark, folder, moment)) for moment in (before, after)]
    return revisions.restatement(*facts, *[macro.rebase_index(sheet, base_year) for sheet in sheets])


def latest_estimates(spark, folder):
    return revisions.latest_estimates(clean_estimates(spark, folder))


def complete_table_latest(spark, folder, output_dir: str | None = None):
    inputs = load_inputs(spark, folder)
    latest = revisions.latest_estimates(cleaning.clean_estimates(inputs.lines)).drop("n_lines")
    return publish.complete_of(inputs, output_dir or _scratch(spark, "latest"), facts=latest)


def revision_changes(spark, folder):
    return revisions.revision_changes(clean_estimates(spark, folder))


def _deliveries(spark, folder):
    return spark.read.parquet(f"{folder}/estimate_deliveries.parquet")


def delivery_changes(spark, folder):
    return revisions.delivery_changes(clean_estimates(spark, folder), _deliveries(spark, folder))


def estimate_versions(spark, folder):
    return revisions.estimate_versions(clean_estimates(spark, folder), _deliveries(spark, folder))


def harmonized_table(spark, folder, config: RunConfig = DEFAULT):
    """The complete table with one name per line item over all years."""
    inputs = load_inputs(spark, folder)
    with intermediates(spark):
        facts = matching.harmonize(cleaning.clean_estimates(inputs.lines, config), _deliveries(spark, folder))
        facts = materialize(facts.select(*FACT_COLUMNS), keep=True)
    return CostRun(inputs, config, facts=facts, persist_facts=False).complete()


def split_series(spark, folder):
    return matching.split_series(clean_estimates(spark, folder))


def build_combined_table(spark, folder, config: RunConfig = DEFAULT, output_dir: str | None = None):
    """The combined table, also written as CSV."""
    return publish.combined_of(load_inputs(spark, folder), output_dir or _scratch(spark, "combined"), config)


def combined_table_conserving(spark, folder, output_dir: str | None = None):
    return build_combined_table(spark, folder, DEFAULT.with_(count_once=True, keep_unmatched=True), output_dir)


def order_series(spark, folder):
    return published_order(_complete(spark, folder))


def write_complete_csv(spark, folder, path: str | None = None):
    out = path or _scratch(spark, "complete")
    with intermediates(spark):
        with intermediates(spark):
            with intermediates(spark):
                # Sorting reads the rows twice, so they are computed once before it.
                measured = materialize(_run(spark, folder).measured.select(*MEASURED_COLUMNS), keep=True)
            complete = store_in_order(measured, publish.ORDER, keep=True, finish=published_columns)
        publish.write_complete_csv(complete, out, in_order=True)
    return read_table_csv(spark, out, publish.PUBLISHED_COMPLETE)


def write_combined_csv(spark, folder, path: str | None = None):
    out = path or _scratch(spark, "combined")
    with intermediates(spark):
        with intermediates(spark):
            with intermediates(spark):
                combined = materialize(publish.routed_run(load_inputs(spark, folder)).combined(), keep=True)
            combined = store_in_order(combined, publish.ORDER, keep=True)
        publish.write_combined_csv(combined, out, in_order=True)
    return read_table_csv(spark, out, publish.PUBLISHED_COMBINED)


def publish_cost_tables(spark, folder, output_dir: str | None = None, base_year: int = 2015):
    out = output_dir or _scratch(spark, "published")
    return publish.publish_cost_tables(spark, load_inputs(spark, folder), out, DEFAULT.with_(base_year=base_year))


# ---- quality ------------------------------------------------------------------

def audit_estimates(spark, folder, base_year: int = 2015):
    inputs = load_inputs(spark, folder)
    sheet = macro.read_macro_sheet(inputs.macro)
    return quality.audit_estimates(inputs.lines, sheet, macro.detect_base_year(sheet), base_year)


def reject_lines(spark, folder, path: str | None = None):
    rejected = quality.reject_lines(load_inputs(spark, folder).lines)
    out = path or _scratch(spark, "quarantine")
    rejected.write.mode("error").parquet(out)
    return spark.read.parquet(out)


def repeated_lines(spark, folder):
    return quality.repeated_lines(load_inputs(spark, folder).lines)


# ---- regrouping -------------------------------------------------------------

def _routed_facts(spark, folder):
    inputs = load_inputs(spark, folder)
    facts = cleaning.clean_estimates(inputs.lines)
    return inputs, regroup.route(facts, inputs.rules())


def select_matching(spark, folder, text: str = "Capital Gains"):
    return regroup.select_matching(clean_estimates(spark, folder), text).select("row_id", "name")


def exclude_matching(spark, folder, text: str = "Capital Gains", words=("Death", "Home", "Gift")):
    selected = regroup.select_matching(clean_estimates(spark, folder), text)
    return regroup.exclude_matching(selected, words).select("row_id", "name")


def bucket_members(spark, folder):
    _, routed = _routed_facts(spark, folder)
    return regroup.bucket_members(routed).select("row_id", "bucket_label", "arm")


def unclaimed_rows(spark, folder):
    _, routed = _routed_facts(spark, folder)
    return regroup.unclaimed_rows(routed).select("row_id", "name")


def relabel_members(spark, folder):
    run = _run(spark, folder)
    members = regroup.bucket_members(run.routed)
    return regroup.relabel_members(members).select(
        "row_id", "arm", "name", "theme_cat", "omb_cat", "year", "corp", "indv", "total",
        "gdp", "gdp_price_index", "corp_adj", "indv_adj", "total_adj",
    )


def _rollup(run: CostRun) -> DataFrame:
    members = regroup.relabel_members(regroup.bucket_members(run.routed))
    return regroup.rollup_buckets(members)


def rollup_buckets(spark, folder):
    return _rollup(_run(spark, folder)).select(
        "name", "year", "gdp", "gdp_price_index", "corp", "indv", "total", "corp_adj", "indv_adj", "total_adj"
    )


def bucket_shares(spark, folder):
    run = _run(spark, folder)
    years = run.stats.year_totals_lookup()
    shares = regroup.bucket_shares(_rollup(run), years)
    from fiscal_lens.functions import round_half_down

    return shares.select(
        "name", "year",
        *[round_half_down(F.col(c), 2).alias(c) for c in ("percent_total", "percent_corp", "percent_indv", "percent_gdp")],
    )


def bucket_year_over_year(spark, folder):
    from fiscal_lens.functions import round_half_down

    changed = regroup.bucket_year_over_year(_rollup(_run(spark, folder)))
    return changed.select("name", "year", round_half_down(F.col("percent_change"), 2).alias("percent_change"))


def stack_buckets(spark, folder):
    run = _run(spark, folder)
    years = run.stats.year_totals_lookup()
    return stack_buckets_of(run, years)


def stack_buckets_of(run: CostRun, years: DataFrame) -> DataFrame:
    from fiscal_lens.plans.combined import stack_buckets as stack

    return stack(run.routed, bucket_rows(run.routed, years, run.config)).select(*COMBINED_COLUMNS)


def distribution_overlay(spark, folder):
    run = _run(spark, folder)
    buckets = bucket_rows(run.routed, run.stats.year_totals_lookup(), run.config)
    return reports.distribution_overlay(buckets, run.inputs.rules_df)


def apply_display_names(spark, folder):
    inputs = load_inputs(spark, folder)
    facts = cleaning.clean_estimates(inputs.lines)
    return regroup.apply_display_names(facts, inputs.renames(), "name", "display_name").select("row_id", "display_name")


# ---- reports ------------------------------------------------------------------

def category_year_summary(spark, folder):
    run = _run(spark, folder)
    years = run.stats.year_totals_lookup()
    return reports.category_year_summary(run.enriched, years)


def publisher_category_shares(spark, folder):
    return _nominal(spark, folder).complete_wide.select("row_id", "theme_cat", "year", "name", "percent_theme_cat")


def duplicate_series_years(spark, folder):
    return reports.duplicate_series_years(clean_estimates(spark, folder))


def series_year_gaps(spark, folder):
    return reports.series_year_gaps(clean_estimates(spark, folder))


def unmatched_fact_years(spark, folder):
    inputs, routed = _routed_facts(spark, folder)
    return reports.unmatched_fact_years(routed, macro.read_macro_sheet(inputs.macro))


def combined_total_reconciliation(spark, folder):
    run = _run(spark, folder)
    return reports.combined_total_reconciliation(run.routed, run.combined())


def bucket_claim_summary(spark, folder):
    inputs, routed = _routed_facts(spark, folder)
    return reports.bucket_claim_summary(routed, inputs.rules(), inputs.rules_df)


def top_breaks_per_year(spark, folder, k: int = 10):
    return reports.top_breaks_per_year(_combined(spark, folder), k)


def chart_series(spark, folder, path: str | None = None):
    """The series of the published charts, also written as JSON, one document per name."""
    series = materialize(reports.chart_series(_combined(spark, folder)))
    series.write.mode("error").json(path or _scratch(spark, "chart-series"))
    return series


def series_history(spark, folder):
    return reports.series_history(_complete(spark, folder))


def category_year_over_year(spark, folder):
    return reports.category_year_over_year(_complete(spark, folder))


def arrival_by_year(spark, folder):
    return reports.arrival_by_year(clean_estimates(spark, folder))


def approx_cost_percentiles(spark, folder):
    return reports.approx_cost_percentiles(_complete(spark, folder))


def approx_distinct_series(spark, folder):
    return reports.approx_distinct_series(_complete(spark, folder))


def rank_movement(spark, folder):
    return reports.rank_movement(_complete(spark, folder))


def real_cost_decomposition(spark, folder):
    return reports.real_cost_decomposition(_complete(spark, folder))


def category_gdp_trend(spark, folder):
    return reports.category_gdp_trend(_complete(spark, folder))


def bucket_member_detail(spark, folder):
    return regroup.bucket_member_detail(_run(spark, folder).routed)


def payer_history(spark, folder, config: RunConfig = DEFAULT):
    return histories.payer_history(_run(spark, folder, config).enriched, config)


def suspect_estimates(spark, folder, factor: float = 10.0):
    return histories.suspect_estimates(clean_estimates(spark, folder), factor)


def total_change_drivers(spark, folder):
    return histories.total_change_drivers(_complete(spark, folder))
