"""The hand-derived example: complete table, combined table and audit."""

from decimal import Decimal

import pytest

from fiscal_lens.operators.macro import MissingBaseYear, detect_base_year
from fiscal_lens.operators.quality import audit_estimates
from fiscal_lens.plans.run import CostRun
from tests.inputs import golden_inputs

M = 1_000_000

# year, name, total, total_adj (millions), percent_total, percent_omb_cat, percent_gdp, percent_change
COMPLETE = [
    (1981, "Capital Gains", 100, 400, "100.00", "100.00", "5.00", None),
    (2013, "Step-Up Basis Of Capital Gains At Death", 500, 800, "100.00", "100.00", "3.12", None),
    (2014, "Capital Gains", 1200, 1600, "100.00", "100.00", "6.67", None),
    (2014, "Exclusion Of Net Imputed Rental Income", 0, 0, "0.00", None, "0.00", None),
    (2015, "Capital Gains", 2000, 2000, "40.00", "58.82", "10.00", "25.00"),
    (2015, "Capital Gains Exclusion On Home Sales", 600, 600, "12.00", "54.55", "3.00", None),
    (2015, "Employer Plans 401(K)", 500, 500, "10.00", "100.00", "2.50", None),
    (2015, "Exclusion Of Net Imputed Rental Income", 500, 500, "10.00", "45.45", "2.50", None),
    (2015, "Step-Up Basis Of Capital Gains At Death", 1000, 1000, "20.00", "29.41", "5.00", None),
    (2015, "Treatment Of Qualified Dividends", 400, 400, "8.00", "11.76", "2.00", None),
    (2030, "Keogh Plans", 70, None, "100.00", "100.00", None, None),
]

COMBINED = [
    (1981, "Special Rate on Capital Gains and Dividends", 100, 400, "100.00", None, "5.00", None),
    (2013, "Step-Up Basis Of Capital Gains At Death", 500, 800, "100.00", "100.00", "3.12", None),
    (2014, "Exclusion of Imputed Rental Income", 0, 0, "0.00", None, "0.00", None),
    (2014, "Special Rate on Capital Gains and Dividends", 1200, 1600, "100.00", None, "6.67", None),
    (2015, "Exclusion of Capital Gains on Home Sales", 600, 600, "12.00", None, "3.00", None),
    (2015, "Exclusion of Employer-Sponsored Retirement Plans", 1000, 1000, "20.00", None, "5.00", None),
    (2015, "Exclusion of Imputed Rental Income", 500, 500, "10.00", "45.45", "2.50", None),
    (2015, "Special Rate on Capital Gains and Dividends", 2400, 2400, "48.00", None, "12.00", "50.00"),
    (2015, "Step-Up Basis Of Capital Gains At Death", 1000, 1000, "20.00", "29.41", "5.00", None),
]


def _shape(rows):
    out = []
    for r in rows:
        out.append(
            (
                r.year,
                r.name,
                None if r.total is None else r.total / M,
                None if r.total_adj is None else r.total_adj / M,
                *[None if v is None else str(v) for v in (r.percent_total, r.percent_omb_cat, r.percent_gdp, r.percent_change)],
            )
        )
    return out


def _expected(rows):
    return [(y, n, float(t), None if a is None else Decimal(a), *p) for (y, n, t, a, *p) in rows]


def test_complete_table(spark):
    run = CostRun(golden_inputs(spark))
    got = _shape(run.complete().orderBy("year", "name", "row_id").collect())
    assert got == _expected(COMPLETE)


def test_complete_details(spark):
    rows = {(r.year, r.name): r for r in CostRun(golden_inputs(spark)).complete().collect()}
    first = rows[(1981, "Capital Gains")]
    assert first.omb_cat == "Commerce" and first.orig_name == "Old Name"
    assert first.gdp == 2e9 and first.gdp_price_index == 0.25
    keogh = rows[(2030, "Keogh Plans")]
    assert keogh.gdp is None and keogh.total_adj is None and keogh.orig_name == " "
    home = rows[(2015, "Capital Gains Exclusion On Home Sales")]
    assert home.corp is None and home.indv == 600 * M


def test_combined_table(spark):
    run = CostRun(golden_inputs(spark))
    got = _shape(run.combined().orderBy("year", "name", "row_id").collect())
    assert got == _expected(COMBINED)
    buckets = run.combined().where("row_id is null").collect()
    assert {r.omb_cat for r in buckets} == {" "}


def test_combined_conserving_keeps_unmatched_and_counts_once(spark):
    run = CostRun(golden_inputs(spark))
    cfg = run.config.with_(count_once=True, keep_unmatched=True)
    rows = {(r.year, r.name): r for r in run.combined(cfg).collect()}
    assert rows[(2015, "Exclusion of Employer-Sponsored Retirement Plans")].total == 500 * M
    keogh = rows[(2030, "Exclusion of Employer-Sponsored Retirement Plans")]
    assert keogh.total == 70 * M and keogh.gdp is None and keogh.total_adj is None


def test_audit(spark):
    inputs = golden_inputs(spark)
    run = CostRun(inputs)
    audit = audit_estimates(inputs.lines, run.sheet, detect_base_year(run.sheet), 2015)
    got = sorted((r.issue, r.field, r.value, r.n) for r in audit.collect())
    assert got == [
        ("invalid_amount", "corp", "*", 1),
        ("missing_text", "theme_cat", None, 1),
        ("missing_year", "year", None, 1),
        ("rebase", "gdp_price_index", "2009", 1),
    ]


def test_missing_base_year_fails(spark):
    run = CostRun(golden_inputs(spark), CostRun(golden_inputs(spark)).config.with_(base_year=1999))
    with pytest.raises(MissingBaseYear, match="1999"):
        run.complete()
