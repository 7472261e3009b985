"""Histories of items, payers and totals, against plain computations over small
tables. All rows are made up for the tests."""

import random
import re
import statistics
from decimal import Decimal

import pytest

from fiscal_lens.operators import histories


def test_payers_in_years_without_a_split(spark):
    rows = [
        (1980, "a", 30.0, 10.0), (1983, "a", 30.0, None), (1983, "b", -5.0, 30.0), (1980, "none", None, 0.0),
        (1981, "a", None, None), (1981, "own", 1.0, 3.0), (1982, "new", -1.0, None), (1990, "a", None, 7.0), (1991, "a", None, None),
    ]
    totals = [40.0, 30.0, 25.0, None, 70.0, 8.0, 100.0, 7.0, None]
    rows = [(y, n, c, i, c, i, t) for (y, n, c, i), t in zip(rows, totals, strict=True)]
    enriched = spark.createDataFrame(rows, "year long, name string, corp double, indv double, corp_adj double, indv_adj double, total_adj double")
    got = {r.year: tuple(r)[1:] for r in histories.payer_history(enriched).collect()}
    # Of a: 60 to 10; of all names: 60 to 40.
    assert got[1981] == pytest.approx((60.0 + 2.0, 10.0 + 6.0, 70.0))
    assert got[1982] == pytest.approx((60.0, 40.0, 100.0))
    assert got[1980] == (30.0, 10.0, 0.0) and got[1983] == (25.0, 30.0, 0.0)
    assert got[1990] == (None, 7.0, 0.0) and got[1991] == (None, None, 0.0)
    alone = histories.payer_history(enriched.where("year = 1982")).collect()
    assert [tuple(r) for r in alone] == [(1982, None, None, 0.0)]


def test_suspects_are_measured_by_the_median_of_their_years(spark):
    rng = random.Random(5)
    rows = [(k, rng.choice("aaab"), rng.randint(2000, 2009), rng.choice([None, 0.0, 0.5, -30.0, 3.0, 30.0, 40.0, 300.0, 333.0])) for k in range(300)]
    facts = spark.createDataFrame(rows, "row_id long, name string, year long, total double")
    got = {r.row_id: (r.total, r.typical, r.problem) for r in histories.suspect_estimates(facts).collect()}
    kept = [r for r in rows if r[3] and r[3] != 0.5]
    expected = {}
    for row_id, name, year, total in kept:
        near = [t for _, n, y, t in kept if n == name and abs(y - year) <= 2]
        typical = statistics.median(near)
        if len(near) >= 3 and typical:
            ratio = total / typical
            problem = "sign" if ratio < 0 else "high" if ratio >= 10 else "low" if ratio <= 0.1 else None
            if problem:
                expected[row_id] = (Decimal(total), typical, problem)
    assert got == expected and {p for *_, p in got.values()} == {"sign", "high", "low"}


def test_drivers_add_up_to_the_change_of_the_total(spark):
    rows = [("a", 2000, 10), ("a", 2000, 5), ("b", 2000, None), ("c", 2000, 5), ("a", 2001, 30), ("d", 2001, 2), ("b", 2001, 1), ("a", 2003, 1), ("a", 2004, None)]
    complete = spark.createDataFrame([(n, y, t if t is None else Decimal(t)) for n, y, t in rows], "name string, year long, total_adj decimal(38,0)")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in histories.total_change_drivers(complete).collect()}
    assert got == {
        (2001, "a"): ("continued", 15, 30, 15, 75.0),
        (2001, "b"): ("continued", None, 1, 1, 5.0),
        (2001, "c"): ("ended", 5, None, -5, -25.0),
        (2001, "d"): ("new", None, 2, 2, 10.0),
    }
