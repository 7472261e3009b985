"""Column expressions shared by the operators.

All of them but the cleaning of labels are built from the functions of
``pyspark.sql.functions`` and run inside the JVM. Labels are cleaned by Arrow, a
batch at a time.
"""

from fiscal_lens.functions.numbers import (
    exact_sum,
    leading_year,
    parse_number,
    parse_year_text,
    percent,
    valid_number,
)
from fiscal_lens.functions.rounding import round_half_down
from fiscal_lens.functions.text import (
    clean_label,
    is_blank,
    remove_literals,
    strip_whitespace,
    title_case_ascii,
)

__all__ = [
    "clean_label",
    "exact_sum",
    "is_blank",
    "leading_year",
    "parse_number",
    "parse_year_text",
    "percent",
    "remove_literals",
    "round_half_down",
    "strip_whitespace",
    "title_case_ascii",
    "valid_number",
]
