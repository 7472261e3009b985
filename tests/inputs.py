"""Small input tables built by the tests. All rows are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from fiscal_lens.sources.estimates import positional_lines
from fiscal_lens.sources.tables import InputTables

LINE_SCHEMA = (
    "row_id bigint, theme_cat string, omb_cat string, name string, year string, orig_name string, "
    "corp string, indv string, total8182 string, loaded_at timestamp"
)
SHEET_SCHEMA = "row_id bigint, label string, gdp string, price_index string"

# The default regrouping rules: bucket rank, label, arm, contained text, excluded words.
DEFAULT_RULES = [
    (1, 1, "Special Rate on Capital Gains and Dividends", 1, "Capital Gains", ["Death", "Home", "Gift"]),
    (2, 1, "Special Rate on Capital Gains and Dividends", 2, "Treatment Of Qualified Dividends", []),
    (3, 2, "Exclusion of Capital Gains on Home Sales", 1, "Home Sales", []),
    (4, 3, "Exclusion of Social Security and Railroad System Retirement Benefits", 1,
     "Social Security Benefits For Retired Workers", []),
    (5, 3, "Exclusion of Social Security and Railroad System Retirement Benefits", 2,
     "Exclusion Of Railroad Retirement System Benefits", []),
    (6, 4, "Deduction of Charitable Contributions", 1, "Charitable Contributions", []),
    (7, 5, "Exclusion of Employer-Sponsored Retirement Plans", 1, "Employer Plans", []),
    (8, 5, "Exclusion of Employer-Sponsored Retirement Plans", 2, "401(K)", []),
    (9, 5, "Exclusion of Employer-Sponsored Retirement Plans", 3, "Keogh", []),
]

# The default display renames, in order: matched text, replacement.
DEFAULT_RENAMES = [
    (1, "Exclusion Of Employer Contributions For Medical Insurance Premiums And Medical Care",
     "Exclusion of Employer-Sponsored Health Care"),
    (2, "Deductibility Of Mortgage Interest On Owner-Occupied Homes", "Deduction of Home Mortgage Interest"),
    (3, "Exclusion Of Net Imputed Rental Income", "Exclusion of Imputed Rental Income"),
    (4, "Deductibility Of Nonbusiness State And Local Taxes Other Than On Owner-Occupied Homes",
     "Deduction of State and Local Taxes"),
    (5, "Deferral Of Income From Controlled Foreign Corporations", "Deferral of Corporate Income Earned Abroad"),
    (6, "Deductibility Of Charitable Contributions, Other Than Education And Health",
     "Deduction of Charitable Contributions (Other Than Education and Health)"),
    (7, "Exclusion Of Interest On Public Purpose State And Local Bonds",
     "Exclusion of Interest Income on State and Local Bonds"),
    (8, "Accelerated Depreciation Of Machinery And Equipment", "Accelerated Depreciation"),
]

# A made-up sheet: titles, a transition quarter, data years and a note.
GOLDEN_SHEET = [
    ("Gross domestic product and deflators", None, None),
    ("Fiscal Year", "GDP", "Price index"),
    ("TQ", "1", "0.3"),
    ("1981", "2", "0.5"),
    ("2009", "14", "1"),
    ("2013", "16", "1.25"),
    ("2014", "18", "1.5"),
    ("2015 estimate", "20", "2"),
    ("Note: invented values", None, None),
]

# Made-up estimate lines covering the cleaning, total, share and bucket rules.
GOLDEN_LINES = [
    ("income", "commerce:", "capital gains (normal tax method)", "1981", "old name", "5", None, "100"),
    ("income", "commerce", "capital gains", "2014", None, "150", "1,050", None),
    ("income", "commerce", " CAPITAL GAINS ", "2015", None, None, "2000", None),
    ("income", "commerce", "treatment of qualified dividends", "2015", None, None, "400", None),
    ("housing", "housing", "capital gains exclusion on home sales", "2015", None, "*", "600", None),
    ("income", "commerce", "step-up basis of capital gains at death", "2013", None, None, "500", None),
    ("income", "commerce", "step-up basis of capital gains at death", "2015", None, None, "1000", "999"),
    ("retirement", "income security", "employer plans 401(k)", "2015", None, None, "500", None),
    (None, "income security", "keogh plans", "2030", None, None, "70", None),
    ("housing", "housing", "exclusion of net imputed rental income", "2014", None, None, "0", None),
    ("housing", "housing", "exclusion of net imputed rental income", "2015", None, None, "500", None),
    ("income", "commerce", "row without a year", None, None, "1", "1", None),
]


def lines_df(spark, rows, start=dt.datetime(2016, 1, 1)):
    data = [(i,) + tuple(r) + (start + dt.timedelta(days=i),) for i, r in enumerate(rows)]
    return positional_lines(spark.createDataFrame(data, LINE_SCHEMA))


def sheet_df(spark, rows):
    return spark.createDataFrame([(i + 1,) + tuple(r) for i, r in enumerate(rows)], SHEET_SCHEMA)


def rules_df(spark, rules=DEFAULT_RULES):
    return spark.createDataFrame(
        rules, "rule_id bigint, bucket_rank int, bucket_label string, arm int, contains_text string, exclude_words array<string>"
    )


def renames_df(spark, renames=DEFAULT_RENAMES):
    return spark.createDataFrame(renames, "rename_id bigint, match_text string, replacement string")


def golden_inputs(spark) -> InputTables:
    return InputTables(
        lines=lines_df(spark, GOLDEN_LINES),
        macro=sheet_df(spark, GOLDEN_SHEET),
        rules_df=rules_df(spark),
        renames_df=renames_df(spark),
    )
