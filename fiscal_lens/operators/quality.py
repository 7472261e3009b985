"""Data-quality reporting: the audit table, quarantined lines, verbatim repeats.

Every check is a per-line expression; the audit explodes each line's issues
and counts them, so it is one pass with a partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fiscal_lens.functions import is_blank, parse_year_text, valid_number
from fiscal_lens.operators.cleaning import AMOUNT_COLUMNS

REQUIRED_LABELS = ("theme_cat", "omb_cat", "name")
# Amount texts that mean "no value" and are not reported as invalid.
SILENT_MISSING = ("", "NA", "NULL", "NaN", "nan")

AUDIT_SCHEMA = "issue string, field string, value string, n bigint"


def _year_blank(c: Column) -> Column:
    return is_blank(c)


def _year_invalid(c: Column) -> Column:
    return ~is_blank(c) & parse_year_text(c).isNull()


def _amount_invalid(c: Column) -> Column:
    return c.isNotNull() & ~c.isin(*SILENT_MISSING) & ~valid_number(c)


def _issue(issue: str, field: str, value: Column, when: Column) -> Column:
    return F.when(
        when,
        F.struct(F.lit(issue).alias("issue"), F.lit(field).alias("field"), value.cast("string").alias("value")),
    )


def line_issues(lines: DataFrame) -> DataFrame:
    """One row per reported issue of a line: issue, field, value.

    Year problems are reported for every line; missing labels and invalid
    amounts only for lines that keep their year (the others are dropped).
    """
    year = F.col("year")
    kept = parse_year_text(year).isNotNull()
    issues = [
        _issue("missing_year", "year", F.lit(None), _year_blank(year)),
        _issue("invalid_year", "year", year, _year_invalid(year)),
    ]
    issues += [_issue("missing_text", c, F.lit(None), kept & is_blank(F.col(c))) for c in REQUIRED_LABELS]
    issues += [_issue("invalid_amount", c, F.col(c), kept & _amount_invalid(F.col(c))) for c in AMOUNT_COLUMNS]
    found = F.filter(F.array(*issues), lambda x: x.isNotNull())
    return lines.select(F.explode(found).alias("i")).select("i.*")


def line_issue_counts(lines: DataFrame) -> DataFrame:
    """Issue counts of a set of lines (the part of the audit that adds up)."""
    return line_issues(lines).groupBy("issue", "field", "value").agg(F.count(F.lit(1)).alias("n"))


# What the load report counts: issue and field of each metric.
LOAD_METRICS = (
    ("missing_year", "year"),
    ("invalid_year", "year"),
    *(("missing_text", c) for c in REQUIRED_LABELS),
    *(("invalid_amount", c) for c in AMOUNT_COLUMNS),
)


def watched(lines: DataFrame, load: Observation) -> DataFrame:
    """The same lines. When they are next computed, ``load`` counts their issues on the
    way, so that the report needs no scan of its own."""
    year = F.col("year")
    kept = parse_year_text(year).isNotNull()
    found = {("missing_year", "year"): _year_blank(year), ("invalid_year", "year"): _year_invalid(year)}
    found |= {("missing_text", c): kept & is_blank(F.col(c)) for c in REQUIRED_LABELS}
    found |= {("invalid_amount", c): kept & _amount_invalid(F.col(c)) for c in AMOUNT_COLUMNS}
    # Metrics are not compiled, so what they count is found out before, in the scan.
    flags = {f"_issue_{n}": found[key] for n, key in enumerate(LOAD_METRICS)}
    counts = [F.count_if(F.col(flag)).alias("|".join(key)) for flag, key in zip(flags, LOAD_METRICS)]
    return lines.withColumns(flags).observe(load, *counts).drop(*flags)


def load_report(spark: SparkSession, load: Observation) -> DataFrame:
    """issue, field and n of the lines that ``load`` watched, where n > 0."""
    counts = [(*name.split("|"), n) for name, n in load.get.items() if n]
    return spark.createDataFrame(counts, "issue string, field string, n bigint")


def sheet_issues(sheet: DataFrame, detected_base: DataFrame, base_year: int) -> DataFrame:
    """Audit rows about the macro sheet: rebase notice, repeated years."""
    rebase = detected_base.where(
        F.col("base_year").isNotNull() & (F.col("base_year") != F.lit(base_year))
    ).select(
        F.lit("rebase").alias("issue"),
        F.lit("gdp_price_index").alias("field"),
        F.col("base_year").cast("string").alias("value"),
        F.lit(1).cast("bigint").alias("n"),
    )
    repeated = (
        sheet.groupBy("year")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select(
            F.lit("repeated_macro_year").alias("issue"),
            F.lit("year").alias("field"),
            F.col("year").cast("string").alias("value"),
            F.col("n").cast("bigint"),
        )
    )
    return rebase.unionByName(repeated)


def audit_estimates(lines: DataFrame, sheet: DataFrame, detected_base: DataFrame, base_year: int) -> DataFrame:
    """The audit table: (issue, field, value, n) with n > 0."""
    return line_issue_counts(lines).unionByName(sheet_issues(sheet, detected_base, base_year))


def reject_lines(lines: DataFrame) -> DataFrame:
    """Lines with at least one problem, raw fields and sorted problem codes.

    Label and amount problems are reported on lines dropped for their year
    too, so a quarantined line lists everything to correct at once.
    """
    year = F.col("year")
    codes = [
        F.when(_year_blank(year), F.lit("missing_year")),
        F.when(_year_invalid(year), F.lit("invalid_year")),
    ]
    codes += [F.when(is_blank(F.col(c)), F.lit(f"missing_{c}")) for c in REQUIRED_LABELS]
    codes += [F.when(_amount_invalid(F.col(c)), F.lit(f"invalid_{c}")) for c in AMOUNT_COLUMNS]
    problems = F.array_sort(F.array_distinct(F.filter(F.array(*codes), lambda x: x.isNotNull())))
    return (
        lines.select(
            "row_id",
            "theme_cat",
            "omb_cat",
            "name",
            "year",
            "orig_name",
            "corp",
            "indv",
            "total8182",
            problems.alias("problems"),
        )
        .where(F.size("problems") > 0)
    )


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Groups of lines equal in every field but row_id (loaded_at included)."""
    fields = [c for c in lines.columns if c != "row_id"]
    return (
        lines.groupBy(*fields)
        .agg(F.min("row_id").alias("first_row_id"), F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= 2)
        .select("first_row_id", "name", "year", "n")
    )
