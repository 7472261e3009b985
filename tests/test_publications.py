"""Reports on deliveries, publications and names, against small tables worked out
by hand or a plain computation. All rows are made up for the tests."""

import itertools
import re
from decimal import Decimal

from fiscal_lens.operators import reports


def test_chart_series_adds_up_the_rows_of_a_year(spark):
    rows = [("a", 2001, 5, "0.10", None), ("a", 2000, 1, "0.01", "1.00"), ("a", 2001, 6, None, None), ("A", 2000, None, None, None)]
    rows = [(n, y, None if t is None else Decimal(t), *(x and Decimal(x) for x in p)) for n, y, t, *p in rows]
    schema = "name string, year long, total_adj decimal(38,0), percent_total decimal(38,2), percent_gdp decimal(38,2)"
    got = {r.name: [tuple(p) for p in r.points] for r in reports.chart_series(spark.createDataFrame(rows, schema)).collect()}
    assert got == {
        "a": [(2000, 1, Decimal("0.01"), 1), (2001, 11, Decimal("0.10"), None)],
        "A": [(2000, None, None, None)],
    }


def test_income_groups_add_up_to_the_bucket(spark):
    rows = [("x", 2000, Decimal(12345678901234567890)), ("y", 2000, None), ("x", 2001, Decimal(-7))]
    buckets = spark.createDataFrame(rows, "name string, year long, total_adj decimal(38,0)")
    rules = spark.createDataFrame([("x", 1), ("x", 1), ("y", 2)], "bucket_label string, bucket_rank int")
    got = reports.distribution_overlay(buckets, rules).collect()
    assert len(got) == 15 and {r.income_group for r in got} == {1, 2, 3, 4, 5}
    for name, year, total in rows:
        parts = [r.cost_adj for r in got if (r.name, r.year) == (name, year)]
        assert parts == [None] * 5 if total is None else sum(parts) == total
    assert [r.cost_adj for r in got if r.year == 2001 and r.income_group == 5] == [Decimal("-6.16")]
