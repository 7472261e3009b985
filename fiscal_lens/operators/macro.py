"""The macro dimension: GDP and the price index per fiscal year."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscal_lens.config import DEFAULT, RunConfig
from fiscal_lens.functions import leading_year, parse_number


log = logging.getLogger(__name__)


class MissingBaseYear(ValueError):
    """The requested base year has no usable price index on the sheet."""


def extract_year(macro_lines: DataFrame, col: str = "label") -> DataFrame:
    """row_id and the year read from the first four characters of the label."""
    return macro_lines.select("row_id", leading_year(F.col(col)).alias("year"))


def read_macro_sheet(macro_lines: DataFrame) -> DataFrame:
    """One typed row per data line: row_id, year, gdp (billions) and the
    sheet's own price index. Title, header, note and transition lines, whose
    year is null, fall away."""
    return macro_lines.select(
        "row_id",
        leading_year(F.col("label")).alias("year"),
        parse_number(F.col("gdp"), drop_commas=False).alias("gdp"),
        parse_number(F.col("price_index"), drop_commas=False).alias("gdp_price_index"),
    ).where(F.col("year").isNotNull())


def detect_base_year(sheet: DataFrame) -> DataFrame:
    """One row: the year of the first sheet line whose index is exactly 1."""
    return sheet.where(F.col("gdp_price_index") == F.lit(1.0)).agg(
        F.min_by("year", "row_id").alias("base_year")
    )


def _base_index(sheet: DataFrame, base_year: int):
    """Index of the first line of ``base_year``."""
    row = sheet.agg(
        F.min_by(
            F.when(F.col("year") == F.lit(base_year), F.col("gdp_price_index")),
            F.when(F.col("year") == F.lit(base_year), F.col("row_id")),
        ).alias("base_index"),
    ).first()
    index = row["base_index"] if row else None
    if index is None or index == 0.0:
        raise MissingBaseYear(
            f"base year {base_year} has no usable price index on the macro sheet"
        )
    return float(index)


def rebase_index(sheet: DataFrame, base_year: int = 2015) -> DataFrame:
    """row_id, year and the index divided by the base year's index.

    Fails with ``MissingBaseYear`` when the base year is absent or its index
    is null or zero.
    """
    index = _base_index(sheet, base_year)
    return sheet.select(
        "row_id", "year", (F.col("gdp_price_index") / F.lit(index)).alias("gdp_price_index")
    )


def prepare_deflators(sheet: DataFrame, config: RunConfig = DEFAULT) -> DataFrame:
    """row_id, year, gdp in dollars and the rebased index: the dimension the
    facts join to. Logs the rebase if the sheet has another base year."""
    index = _base_index(sheet, config.base_year)
    own = detect_base_year(sheet).first()["base_year"]
    if own != config.base_year:
        log.warning("price index rebased from %s to %s", own, config.base_year)
    return sheet.select(
        "row_id",
        "year",
        (F.col("gdp") * F.lit(config.gdp_factor)).alias("gdp"),
        (F.col("gdp_price_index") / F.lit(index)).alias("gdp_price_index"),
    )


def attach_macro(facts: DataFrame, deflators: DataFrame) -> DataFrame:
    """Left join of facts to the deflators on year; facts of years without a
    macro row keep null gdp and index. A repeated sheet year repeats facts."""
    return facts.join(deflators.drop("row_id"), "year", "left")
