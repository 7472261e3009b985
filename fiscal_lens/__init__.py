"""fiscal_lens: Spark jobs for annual tax-preference cost estimates.

The library turns raw, text-only estimate lines and a published GDP / price
index sheet into two publishable tables:

* the *complete* table: every cleaned line item with nominal and
  inflation-adjusted cost, its share of the year, of its category and of GDP,
  and its real change on the previous year;
* the *combined* table: the same, with selected line items merged into named
  reporting buckets whose metrics are recomputed.

Everything is expressed as DataFrame transformations so that Catalyst can
prune, push down and plan the work; see ``fiscal_lens.plans`` for the
end-to-end jobs and ``fiscal_lens.operators`` for the building blocks.
"""

from fiscal_lens.config import RunConfig

__all__ = ["RunConfig"]
