"""Run settings of the cost-table jobs.

The values here are the defaults of the published tables: the reporting base
year of real dollars, the years whose split into corporate and individual cost
does not exist, the unit scale of the inputs and the name qualifier that marks
a variant of the same series.
"""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class RunConfig:
    # Real dollars are expressed in dollars of this year.
    base_year: int = 2015
    # Years in which only the combined figure (the ``total8182`` column) exists.
    override_years: tuple[int, ...] = (1981, 1982)
    # Estimates arrive in millions of dollars, GDP in billions.
    amount_factor: float = 1_000_000.0
    gdp_factor: float = 1_000_000_000.0
    # Texts removed from cleaned names so that variants form one series.
    qualifiers: tuple[str, ...] = (" (Normal Tax Method)",)
    # A regrouping option: count a fact once in its bucket, however many of the
    # bucket's arms match it (the published table counts it once per arm).
    count_once: bool = False
    # A regrouping option: keep bucket members of years without a macro row
    # (the published table drops them).
    keep_unmatched: bool = False

    def with_(self, **changes) -> "RunConfig":
        return replace(self, **changes)


DEFAULT = RunConfig()
