"""Reports without a reference statement, checked against a brute-force
computation over a small complete table built here (nulls, repeated
name-year pairs, gaps in the years and tied real costs included)."""

from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import types as T

from fiscal_lens.operators import reports

SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("year", T.LongType()),
        T.StructField("total", T.DoubleType()),
        T.StructField("total_adj", T.DecimalType(38, 0)),
        T.StructField("gdp_price_index", T.DoubleType()),
    ]
)

INDEX = {2000: 0.8, 2001: 0.9, 2002: 1.0, 2004: 1.2}

ROWS = [
    # name, year, nominal total
    ("A", 2000, 100.0),
    ("A", 2001, 120.0),
    ("A", 2001, 30.0),  # a second fact of the same name and year
    ("A", 2002, 90.0),
    ("B", 2000, 80.0),
    ("B", 2001, 135.0),
    ("B", 2003, 50.0),  # a year without an index
    ("B", 2004, 60.0),  # after a gap
    ("C", 2001, 135.0),  # ties with B in 2001 on real cost
    ("C", 2002, None),
    ("D", 2002, 0.0),
    ("Ä", 2002, 10.0),  # non-ASCII name sorts after ASCII in byte order
]


def _complete(spark):
    rows = []
    for name, year, total in ROWS:
        idx = INDEX.get(year)
        adj = None if total is None or idx is None else Decimal(round(total / idx))
        rows.append((name, year, total, adj, idx))
    return spark.createDataFrame(rows, SCHEMA)


def _yearly(pdf: pd.DataFrame) -> dict:
    out = {}
    for (name, year), g in pdf.groupby(["name", "year"], dropna=False):
        totals = [t for t in g["total"] if pd.notna(t)]
        adj = [a for a in g["total_adj"] if a is not None and pd.notna(a)]
        idx = [i for i in g["gdp_price_index"] if pd.notna(i)]
        out[(name, year)] = (
            sum(totals) if totals else None,
            sum(adj) if adj else None,
            max(idx) if idx else None,
        )
    return out


def test_real_cost_decomposition_matches_brute_force(spark):
    complete = _complete(spark)
    yearly = _yearly(complete.toPandas())
    expected = {}
    for (name, year), (nominal, _, idx) in yearly.items():
        if (name, year - 1) not in yearly:
            continue
        p_nominal, _, p_idx = yearly[(name, year - 1)]
        real = None if nominal is None or not idx else nominal / idx
        p_real = None if p_nominal is None or not p_idx else p_nominal / p_idx
        change = None if nominal is None or p_nominal is None else nominal - p_nominal
        real_part = None if real is None or p_real is None else (real - p_real) * p_idx
        price_part = None if real is None or idx is None or p_idx is None else real * (idx - p_idx)
        expected[(name, year)] = (change, real_part, price_part)

    got = {
        (r["name"], r["year"]): (r["nominal_change"], r["real_part"], r["price_part"])
        for r in reports.real_cost_decomposition(complete).collect()
    }
    assert set(got) == set(expected)
    for key, values in expected.items():
        for want, have in zip(values, got[key]):
            if want is None:
                assert have is None, key
            else:
                assert have == pytest.approx(want, rel=1e-12, abs=1e-9), key
        change, real_part, price_part = got[key]
        if None not in (change, real_part, price_part):
            assert real_part + price_part == pytest.approx(change, rel=1e-12, abs=1e-9)


def test_rank_movement_matches_brute_force(spark):
    complete = _complete(spark)
    yearly = {k: v[1] for k, v in _yearly(complete.toPandas()).items() if v[1] is not None}
    ranks = {}
    for year in {y for _, y in yearly}:
        names = [n for n, y in yearly if y == year]
        ordered = sorted(names, key=lambda n: (-yearly[(n, year)], n.encode("utf-8")))
        for i, n in enumerate(ordered, start=1):
            ranks[(n, year)] = i

    got = {(r["name"], r["year"]): r for r in reports.rank_movement(complete).collect()}
    assert set(got) == set(ranks)
    for (name, year), rank in ranks.items():
        row = got[(name, year)]
        prior = ranks.get((name, year - 1))
        assert row["rank"] == rank
        assert row["prior_rank"] == prior
        assert row["rank_change"] == (None if prior is None else prior - rank)
        assert row["total_adj"] == yearly[(name, year)]
    # The tie on real cost in 2001 is broken by name.
    assert got[("B", 2001)]["rank"] < got[("C", 2001)]["rank"]


def test_published_positions_follow_the_sort_order(spark):
    import os

    from fiscal_lens.plans import jobs
    from tests.conftest import data_dir

    folder = os.path.join(data_dir(), "odd")
    if not os.path.isdir(folder):
        folder = os.path.join(data_dir(), "sf0.001")
    got = jobs.order_series(spark, folder).toPandas()
    got["name_bytes"] = got["name"].map(lambda n: n.encode("utf-8"))
    by_sort = got.sort_values(["year", "name_bytes", "row_id"], kind="stable")
    assert list(by_sort["position"]) == list(range(1, len(got) + 1))
