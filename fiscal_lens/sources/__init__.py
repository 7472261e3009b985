"""Readers and writers of the job's inputs and outputs."""
from fiscal_lens.sources.estimates import ESTIMATE_FIELDS, read_estimate_lines
from fiscal_lens.sources.macro import MACRO_FIELDS, read_macro_lines
from fiscal_lens.sources.rules import BucketArm, Rename, load_bucket_rules, load_display_renames
from fiscal_lens.sources.tables import InputTables, load_inputs

__all__ = [
    "BucketArm",
    "ESTIMATE_FIELDS",
    "InputTables",
    "MACRO_FIELDS",
    "Rename",
    "load_bucket_rules",
    "load_display_renames",
    "load_inputs",
    "read_estimate_lines",
    "read_macro_lines",
]
