"""One run of the cost-table jobs over a set of inputs.

``CostRun`` wires the operators together and keeps each intermediate result
so that derived tables (complete, combined, reports) share one cleaning pass,
one denominator aggregation and, where a result feeds several outputs, one
materialization.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from fiscal_lens.config import DEFAULT, RunConfig
from fiscal_lens.operators.cleaning import clean_estimates
from fiscal_lens.operators.macro import attach_macro, detect_base_year, prepare_deflators, read_macro_sheet
from fiscal_lens.operators.metrics import FactStats, deflate
from fiscal_lens.operators.quality import load_report, sheet_issues, watched
from fiscal_lens.operators.regroup import ROUTE_COLUMNS, route
from fiscal_lens.plans.combined import COMBINED_COLUMNS, combined_from_complete
from fiscal_lens.plans.complete import COMPLETE_COLUMNS, MEASURED_COLUMNS, measures, round_published
from fiscal_lens.session import materialize
from fiscal_lens.sources.rules import BucketArm, Rename
from fiscal_lens.sources.tables import InputTables

# What the published tables are made of.
FACT_COLUMNS = ("row_id", "theme_cat", "omb_cat", "name", "orig_name", "year", "corp", "indv", "total")

# Row groups of the stored facts. Rounding and shares take longer per byte than a plain scan.
ROW_GROUP_BYTES = 8 << 20


class CostRun:
    """Lazily built tables of one run.

    ``facts`` may be given directly (e.g. the lines loaded by a cutoff, or the
    latest delivery of each line item); otherwise the raw lines are cleaned.
    ``persist_facts`` (the default) materializes the cleaned facts once: the
    denominator aggregation and the main pass both read them, so the string
    cleaning runs once per line, and a lost executor does not send the job
    back to the raw scan. Real dollars are cheaper to compute again than to store. ``with_macro=False`` is for results that need no GDP
    and no real dollars: the facts then do not depend on the macro sheet.
    """

    def __init__(
        self,
        inputs: InputTables,
        config: RunConfig = DEFAULT,
        facts: DataFrame | None = None,
        persist_facts: bool = True,
        deflators: DataFrame | None = None,
        with_macro: bool = True,
    ):
        self.inputs = inputs
        self.config = config
        self._facts = facts
        self._load: Observation | None = None
        self.persist_facts = persist_facts
        self.with_macro = with_macro
        if deflators is not None:
            self.__dict__["deflators"] = deflators

    @cached_property
    def facts(self) -> DataFrame:
        if self._facts is not None:
            return self._stored(self._facts) if self.persist_facts else self._facts
        if not self.persist_facts:
            return clean_estimates(self.inputs.lines, self.config)
        self._load = Observation()
        return self._stored(clean_estimates(watched(self.inputs.lines, self._load), self.config))

    @staticmethod
    def _stored(facts: DataFrame) -> DataFrame:
        return materialize(facts.select(*FACT_COLUMNS), row_group_bytes=ROW_GROUP_BYTES)

    def load_report(self) -> DataFrame:
        """issue, field and n: lines dropped for their year, missing labels, invalid amounts
        and how the sheet was changed. The counts come from the pass that cleaned the lines;
        a run over given facts reports on the sheet alone."""
        _ = self.facts
        sheet = sheet_issues(self.sheet, detect_base_year(self.sheet), self.config.base_year)
        sheet = sheet.groupBy("issue", "field").agg(F.sum("n").alias("n"))
        return load_report(sheet.sparkSession, self._load).union(sheet) if self._load else sheet

    @cached_property
    def sheet(self) -> DataFrame:
        return read_macro_sheet(self.inputs.macro)

    @cached_property
    def deflators(self) -> DataFrame:
        """Stored, so that Spark knows how small it is and never moves the facts to join it."""
        return materialize(prepare_deflators(self.sheet, self.config), keep=True)

    @cached_property
    def enriched(self) -> DataFrame:
        return deflate(self._with_macro(self.facts))

    def _with_macro(self, facts: DataFrame) -> DataFrame:
        if self.with_macro:
            return attach_macro(facts, self.deflators)
        unknown = F.lit(None).cast("double")
        return facts.withColumns({"gdp": unknown, "gdp_price_index": unknown})

    @cached_property
    def stats(self) -> FactStats:
        return FactStats.of(self.enriched, self.config)

    def year_totals(self) -> DataFrame:
        return self.stats.year_totals()

    @cached_property
    def measured(self) -> DataFrame:
        """The facts with all values that they are measured against. The rest of the complete
        table follows from each of these rows alone (see ``measures``)."""
        s = self.stats
        # Only the prior values may need a shuffle of the facts, so all other columns come after it.
        return s.attach_totals(self._with_macro(s.attach_prior(self.facts)))

    @cached_property
    def metrics(self) -> DataFrame:
        """Unrounded wide complete table (theme_cat and helpers kept)."""
        return measures(self.measured)

    @cached_property
    def complete_wide(self) -> DataFrame:
        """Rounded wide complete table: published values plus theme_cat and
        percent_theme_cat."""
        return round_published(self.metrics)

    def complete(self) -> DataFrame:
        return self.complete_wide.select(*COMPLETE_COLUMNS)

    @cached_property
    def rules(self) -> tuple[BucketArm, ...]:
        return self.inputs.rules()

    @cached_property
    def renames(self) -> tuple[Rename, ...]:
        return self.inputs.renames()

    @cached_property
    def routed(self) -> DataFrame:
        """Rounded complete table tagged with each fact's claiming bucket. With the year
        totals, it is all that the combined table needs."""
        return round_published(measures(self.routed_measured)).select(*COMPLETE_COLUMNS, *ROUTE_COLUMNS)

    @cached_property
    def routed_measured(self) -> DataFrame:
        """What ``routed`` is computed from, materialized: both the unclaimed rows and the
        bucket rollup read it, and each works out just the measures that it needs."""
        _ = self.stats.year_totals_lookup()
        routed = route(self.measured.select(*MEASURED_COLUMNS), self.rules, names=self.facts)
        return materialize(routed, keep=True, row_group_bytes=ROW_GROUP_BYTES)

    def combined(self, config: RunConfig | None = None) -> DataFrame:
        cfg = config or self.config
        year_totals = self.stats.year_totals_lookup()
        return combined_from_complete(self.routed, year_totals, self.renames, cfg).select(
            *COMBINED_COLUMNS
        )
