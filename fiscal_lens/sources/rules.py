"""Regrouping rules and display renames.

Both are small configuration tables. They are read into plain Python values
and compiled into Column expressions, which is how a rule set becomes part of
one scan instead of a join against the rules.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class BucketArm:
    rule_id: int
    bucket_rank: int
    bucket_label: str
    arm: int
    contains_text: str
    exclude_words: tuple[str, ...]


@dataclass(frozen=True)
class Rename:
    rename_id: int
    match_text: str
    replacement: str


def load_bucket_rules(df: DataFrame) -> tuple[BucketArm, ...]:
    """Bucket arms ordered by bucket rank, then arm."""
    rows = (
        df.select(
            F.col("rule_id").cast("bigint"),
            F.col("bucket_rank").cast("int"),
            F.col("bucket_label").cast("string"),
            F.col("arm").cast("int"),
            F.col("contains_text").cast("string"),
            F.col("exclude_words"),
        ).collect()
    )
    arms = [
        BucketArm(
            int(r.rule_id),
            int(r.bucket_rank),
            r.bucket_label,
            int(r.arm),
            r.contains_text,
            tuple(w for w in (r.exclude_words or []) if w is not None),
        )
        for r in rows
    ]
    return tuple(sorted(arms, key=lambda a: (a.bucket_rank, a.arm, a.rule_id)))


def load_display_renames(df: DataFrame) -> tuple[Rename, ...]:
    """Display renames in application order."""
    rows = (
        df.select(
            F.col("rename_id").cast("bigint"),
            F.col("match_text").cast("string"),
            F.col("replacement").cast("string"),
        ).collect()
    )
    return tuple(sorted((Rename(int(r.rename_id), r.match_text, r.replacement) for r in rows),
                        key=lambda r: r.rename_id))
