"""The rules of the published tables, used where an input folder brings none of its own."""

from __future__ import annotations

from fiscal_lens.sources.rules import BucketArm, Rename

# Reporting buckets in order of priority. Each has arms: the text that a cleaned name must
# contain, and the words that it must not.
BUCKETS = [
    ("Special Rate on Capital Gains and Dividends", [
        ("Capital Gains", ("Death", "Home", "Gift")),
        ("Treatment Of Qualified Dividends", ()),
    ]),
    ("Exclusion of Capital Gains on Home Sales", [("Home Sales", ())]),
    ("Exclusion of Social Security and Railroad System Retirement Benefits", [
        ("Social Security Benefits For Retired Workers", ()),
        ("Exclusion Of Railroad Retirement System Benefits", ()),
    ]),
    ("Deduction of Charitable Contributions", [("Charitable Contributions", ())]),
    ("Exclusion of Employer-Sponsored Retirement Plans", [("Employer Plans", ()), ("401(K)", ()), ("Keogh", ())]),
]

# Official names and their short display form, in the order in which they are applied.
DISPLAY_NAMES = [
    ("Exclusion Of Employer Contributions For Medical Insurance Premiums And Medical Care",
     "Exclusion of Employer-Sponsored Health Care"),
    ("Deductibility Of Mortgage Interest On Owner-Occupied Homes", "Deduction of Home Mortgage Interest"),
    ("Exclusion Of Net Imputed Rental Income", "Exclusion of Imputed Rental Income"),
    ("Deductibility Of Nonbusiness State And Local Taxes Other Than On Owner-Occupied Homes",
     "Deduction of State and Local Taxes"),
    ("Deferral Of Income From Controlled Foreign Corporations", "Deferral of Corporate Income Earned Abroad"),
    ("Deductibility Of Charitable Contributions, Other Than Education And Health",
     "Deduction of Charitable Contributions (Other Than Education and Health)"),
    ("Exclusion Of Interest On Public Purpose State And Local Bonds",
     "Exclusion of Interest Income on State and Local Bonds"),
    ("Accelerated Depreciation Of Machinery And Equipment", "Accelerated Depreciation"),
]


def default_buckets() -> tuple[BucketArm, ...]:
    arms = [
        (rank, label, arm, text, words)
        for rank, (label, arms) in enumerate(BUCKETS, 1)
        for arm, (text, words) in enumerate(arms, 1)
    ]
    return tuple(BucketArm(k, *values) for k, values in enumerate(arms, 1))


def default_renames() -> tuple[Rename, ...]:
    return tuple(Rename(k, *pair) for k, pair in enumerate(DISPLAY_NAMES, 1))
