"""Spark jobs against the DuckDB reference statements over the same tables.

Runs on the smallest scale and on the copy with nulls, repeated rows and
repeated keys (when present next to it).
"""

import math
import os

import duckdb
import pandas as pd
import pytest

from fiscal_lens.plans import jobs
from fiscal_lens.plans.reference_sql import QUERY_SQL
from tests.conftest import data_dir

TABLES = ("estimate_rows", "macro_rows", "bucket_rules", "display_renames")

CHECKED = [
    "build_complete_table",
    "build_combined_table",
    "combined_table_conserving",
    "complete_table_as_of",
    "complete_table_other_base",
    "complete_table_latest",
    "clean_estimates",
    "normalize_labels",
    "parse_amounts",
    "read_macro_sheet",
    "category_totals",
    "year_over_year",
    "bucket_members",
    "audit_estimates",
    "reject_lines",
    "repeated_lines",
    "latest_estimates",
    "series_year_gaps",
    "duplicate_series_years",
    "arrival_by_year",
    "rank_movement",
    "category_gdp_trend",
    "bucket_member_detail",
]


def folders():
    out = [os.path.join(data_dir(), "sf0.001")]
    odd = os.path.join(data_dir(), "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


def _norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return "<null>"
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        return str(list(v))
    if isinstance(v, str):
        return v
    if isinstance(v, pd.Timestamp):
        return str(v.tz_localize(None) if v.tzinfo else v)
    return round(float(v), 4)


def _frame(df, cols):
    df = df[cols].copy()
    for c in cols:
        df[c] = df[c].map(_norm).astype(object)
    return df.sort_values(cols, key=lambda s: s.map(str)).reset_index(drop=True)


@pytest.mark.parametrize("folder", folders())
@pytest.mark.parametrize("name", CHECKED)
def test_matches_reference(spark, folder, name):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    ref = con.sql(QUERY_SQL[name]).df()
    got = getattr(jobs, name)(spark, folder).toPandas()
    assert sorted(ref.columns) == sorted(got.columns)
    cols = list(ref.columns)
    pd.testing.assert_frame_equal(_frame(ref, cols), _frame(got, cols))
