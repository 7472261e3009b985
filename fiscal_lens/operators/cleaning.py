"""From raw text lines to typed, cleaned facts.

No operator moves the lines: numbers and labels are cleaned in place, in time that
grows with the lines alone, however many different labels they have.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fiscal_lens.config import DEFAULT, RunConfig
from fiscal_lens.functions.text import clean_label_columns
from fiscal_lens.functions import (
    clean_label,
    parse_number,
    parse_year_text,
    remove_literals,
)

LABEL_COLUMNS = ("theme_cat", "omb_cat", "name", "orig_name")
AMOUNT_COLUMNS = ("corp", "indv", "total8182")


# Bounds of the label dictionary.
DICTIONARY_LABELS = 1 << 17
DICTIONARY_BYTES = 64 << 20


def label_dictionary(lines: DataFrame, cols=LABEL_COLUMNS) -> DataFrame:
    """label and clean: the most frequent raw labels of all columns and their published form,
    to review spellings. Small enough to be broadcast."""
    labels = lines.select(F.explode(F.array(*cols)).alias("label")).where(F.col("label").isNotNull())
    counted = labels.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    first = [F.desc("n"), "label"]
    size = F.sum(2 * F.octet_length("label")).over(Window.orderBy(*first).rowsBetween(Window.unboundedPreceding, 0))
    frequent = counted.orderBy(*first).limit(DICTIONARY_LABELS).withColumn("size", size)
    return frequent.where(F.col("size") <= DICTIONARY_BYTES).select("label", clean_label(F.col("label")).alias("clean"))


def normalize_labels(lines: DataFrame, cols=LABEL_COLUMNS) -> DataFrame:
    """Replace each label column by its canonical published form."""
    return clean_label_columns(lines, cols)


def strip_qualifiers(df: DataFrame, col: str = "name", config: RunConfig = DEFAULT) -> DataFrame:
    """Remove the qualifier phrases from an already cleaned name column."""
    return df.withColumn(col, remove_literals(F.col(col), config.qualifiers))


def parse_amounts(lines: DataFrame, cols=AMOUNT_COLUMNS) -> DataFrame:
    """Parse amount texts (commas removed) into doubles; invalid gives null."""
    return lines.withColumns({c: parse_number(F.col(c)) for c in cols})


def scale_units(df: DataFrame, factors: dict) -> DataFrame:
    """Multiply each named column by its unit factor (e.g. millions to dollars)."""
    return df.withColumns({c: F.col(c) * F.lit(float(f)) for c, f in factors.items()})


def require_year(lines: DataFrame, col: str = "year") -> DataFrame:
    """Keep lines whose year text is usable and give the year as bigint."""
    parsed = parse_year_text(F.col(col))
    return lines.withColumn(col, parsed).where(F.col(col).isNotNull())


def derive_total(df: DataFrame, config: RunConfig = DEFAULT) -> DataFrame:
    """``total``: the combined figure in override years, else corp + indv
    with a null part counting as absent (both null gives null)."""
    parts = F.coalesce(F.col("corp") + F.col("indv"), F.col("corp"), F.col("indv"))
    total = F.when(F.col("year").isin(list(config.override_years)), F.col("total8182")).otherwise(parts)
    return df.withColumn("total", total)


CLEAN_COLUMNS = (
    "row_id",
    "theme_cat",
    "omb_cat",
    "name",
    "orig_name",
    "year",
    "corp",
    "indv",
    "total8182",
    "total",
    "loaded_at",
)


def clean_amounts(lines: DataFrame, config: RunConfig = DEFAULT) -> DataFrame:
    """The lines with a usable year: the year as a whole number, amounts and the derived
    total in dollars, labels as they came."""
    return (
        lines.transform(require_year)
        .transform(parse_amounts)
        .transform(lambda d: scale_units(d, {c: config.amount_factor for c in AMOUNT_COLUMNS}))
        .transform(lambda d: derive_total(d, config))
    )


def clean_estimates(lines: DataFrame, config: RunConfig = DEFAULT) -> DataFrame:
    """Typed facts: cleaned labels and series name, integer year, amounts in
    dollars and the derived total. Lines without a usable year are dropped;
    repeated and revised lines are all kept."""
    facts = clean_amounts(lines, config)
    facts = strip_qualifiers(normalize_labels(facts), "name", config)
    return facts.select(*CLEAN_COLUMNS)
