"""Column functions against plain-Python statements of the same rules."""

import re
from decimal import ROUND_HALF_DOWN, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fiscal_lens.functions import leading_year, parse_number, parse_year_text, round_half_down
from fiscal_lens.functions.rounding import round_half_down_columns
from fiscal_lens.functions.text import clean_label, clean_label_columns


def py_label(s):
    if s is None or s.strip(" \t\n\r\f\v") == "":
        return " "
    s = s.strip(" \t\n\r\f\v")
    if s.endswith(":"):
        s = s[:-1]
    return re.sub(r"[A-Za-z]+", lambda m: m.group(0)[0].upper() + m.group(0)[1:].lower(), s)


def one_col(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {kind}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_label_vectors(spark):
    cases = {
        "401(k) plans": "401(K) Plans",
        "children's": "Children'S",
        "U.S. IRA": "U.S. Ira",
        "1st year": "1St Year",
        "a::": "A:",
        "a :": "A ",
        ":": "",
        None: " ",
        " \t ": " ",
        "\tcapital gains:\n": "Capital Gains",
        "Éstavel": "ÉStavel",
        "ÜBER allés": "ÜBer AlléS",
    }
    got = one_col(spark, list(cases), clean_label)
    assert got == list(cases.values())


text_chars = st.sampled_from(list("abcXYZ019 ().,'-:&/\t\nÉüÑØÇå"))


@settings(max_examples=30, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(text_chars, max_size=25)), min_size=1, max_size=40))
def test_label_property(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    got = [r.x for r in clean_label_columns(df, ["x"]).collect()]
    assert got == [py_label(v) for v in values]


def test_amount_vectors(spark):
    cases = {
        "1,230": 1230.0, "-40": -40.0, " 12 ": 12.0, "1e3": 1000.0, ".5": 0.5, "1.23e+03": 1230.0,
        "12.5": 12.5, "(10)": None, "-": None, "$5": None, "1d": None, "0x1p3": None, "nan": None,
        "inf": None, "NaN": None, "NA": None, "*": None, "(z)": None, "..": None, "12 14": None, "": None,
        None: None,
    }
    assert one_col(spark, list(cases), parse_number) == list(cases.values())


def test_year_vectors(spark):
    cases = {"2004": 2004, " 2004": 2004, "2004.0": 2004, "FY04": None, "n.a.": None, "2004e": None, "": None, None: None}
    assert one_col(spark, list(cases), parse_year_text) == list(cases.values())


def test_sheet_label_year(spark):
    cases = {"1976": 1976, "2015 estimate": 2015, "TQ": None, " 1975": 197, "Fiscal Year": None, None: None}
    assert one_col(spark, list(cases), leading_year) == list(cases.values())


def test_rounding_vectors(spark):
    dollars = {2.5: "2", 3.5: "3", -2.5: "-2", 2.51: "3", -0.4: "0", 10.4: "10"}
    got = one_col(spark, list(dollars), lambda c: round_half_down(c, 0), "double")
    assert [str(g) for g in got] == list(dollars.values())
    pct = {0.125: "0.12", 0.375: "0.37", -0.375: "-0.37", 0.005: "0.01", 0.015: "0.01", 0.025: "0.03",
           2.675: "2.67", -0.001: "0.00", 3.125: "3.12"}
    got = one_col(spark, list(pct), lambda c: round_half_down(c, 2), "double")
    assert [str(g) for g in got] == list(pct.values())


doubles = st.one_of(
    st.floats(min_value=-1e9, max_value=1e9, allow_nan=False),
    st.integers(-10**6, 10**6).map(lambda k: k / 8),
    st.integers(-10**7, 10**7).map(lambda k: k / 1000),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(doubles, min_size=1, max_size=60))
def test_rounding_property(spark, values):
    df = spark.createDataFrame([(v, v) for v in values], "a double, b double")
    rows = round_half_down_columns(df, ["a"], 0).transform(lambda d: round_half_down_columns(d, ["b"], 2)).collect()
    for v, r in zip(values, rows):
        assert r.a == Decimal(v).quantize(Decimal(1), rounding=ROUND_HALF_DOWN)
        assert r.b == Decimal(v).quantize(Decimal("0.01"), rounding=ROUND_HALF_DOWN)


def test_rounding_is_exact_for_large_amounts(spark):
    from decimal import ROUND_HALF_DOWN, Decimal

    from fiscal_lens.functions.rounding import round_half_down_columns

    values = [45036995705.625, 45036996273705.625, -45036996273705.625, 70368744177663.875, 1e15 + 0.125, 999999999999.995, 0.015, 0.025, 0.5, 2.5]
    df = spark.createDataFrame([(v, v) for v in values], "v double, x double")
    for places in (0, 2):
        got = round_half_down_columns(df, ("x",), places).collect()
        for row in got:
            assert row.x == Decimal(row.v).quantize(Decimal(1).scaleb(-places), ROUND_HALF_DOWN), row
