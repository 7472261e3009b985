"""Regrouping line items into named reporting buckets.

A bucket is a set of arms; an arm matches a fact when its cleaned name
contains a literal text and none of a list of excluded words. Buckets are
tried in rank order and the first with a matching arm claims the fact; within
that bucket the fact counts once per matching arm (or once, on request).

A few rules are compiled into one routing expression evaluated in the scan, so
the regrouping costs a single pass plus one small aggregation, instead of one
filter, rollup and anti-join per bucket. Such an expression grows with the rules
and is evaluated per fact, so larger rule tables are held against the distinct
names instead, through an index of short pieces of text, and the result is looked
up. Both give the same buckets.
"""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fiscal_lens.functions import exact_sum, percent
from fiscal_lens.functions.text import MISSING_TEXT
from fiscal_lens.operators.lookups import attach_lookup
from fiscal_lens.session import materialize
from fiscal_lens.sources.rules import BucketArm, Rename

MEASURES = ("corp", "indv", "total", "corp_adj", "indv_adj", "total_adj")
# What ``route`` adds.
ROUTE_COLUMNS = ("bucket_label", "bucket_rank", "bucket_arms")


def contains_all_absent(c: Column, text: str, exclude=()) -> Column:
    """``c`` contains ``text`` and none of ``exclude`` (literal, case-sensitive)."""
    cond = c.contains(F.lit(text))
    for word in exclude:
        cond = cond & ~c.contains(F.lit(word))
    return cond


def select_matching(facts: DataFrame, text: str = "Capital Gains", col: str = "name") -> DataFrame:
    """Facts whose name contains ``text`` anywhere, case-sensitively."""
    return facts.where(F.col(col).contains(F.lit(text)))


def exclude_matching(
    facts: DataFrame, words=("Death", "Home", "Gift"), col: str = "name"
) -> DataFrame:
    """Drop facts whose name contains any of ``words`` (substrings count)."""
    cond = F.lit(True)
    for word in words:
        cond = cond & ~F.col(col).contains(F.lit(word))
    return facts.where(cond)


def _buckets(rules):
    ordered = sorted(rules, key=lambda a: (a.bucket_rank, a.arm, a.rule_id))
    return [(rank, list(arms)) for rank, arms in groupby(ordered, key=lambda a: a.bucket_rank)]


# Larger rule tables are matched through an index.
EXPRESSION_ARMS = 100
# Length of the pieces of text that the index is made of.
PIECE = 4


def _pieces(text: str, length: int) -> Column:
    """All distinct substrings of that length."""
    last = F.length(text) - length + 1
    starts = F.when(last > 0, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(starts, lambda at: F.substring(F.col(text), at, F.lit(length))))


def claims(names: DataFrame, rules: tuple[BucketArm, ...]) -> DataFrame:
    """name, rank, label and arms of the bucket that claims each of some distinct names.

    A name can only contain a rule's text if it contains all pieces of it, so each rule
    meets only the names that hold the piece of it that the fewest names have.
    """
    labels = {rank: arms[0].bucket_label for rank, arms in _buckets(rules)}
    rows = [(k, r.bucket_rank, labels[r.bucket_rank], r.arm, r.rule_id, r.contains_text, list(r.exclude_words)) for k, r in enumerate(rules)]
    schema = "rule int, rank int, label string, arm int, rule_id long, text string, exclude array<string>"
    table = names.sparkSession.createDataFrame(rows, schema)
    lengths = sorted({min(PIECE, len(r.contains_text)) for r in rules})
    held = materialize(names.select("name", F.explode(F.flatten(F.array(*[_pieces("name", n) for n in lengths]))).alias("piece")))
    frequency = held.groupBy("piece").agg(F.count(F.lit(1)).alias("n"))
    own = F.coalesce(*[F.when(F.least(F.length("text"), F.lit(PIECE)) == n, _pieces("text", n)) for n in lengths])
    rarest = table.select("rule", F.explode(own).alias("piece")).join(frequency, "piece").groupBy("rule").agg(F.min(F.struct("n", "piece"))["piece"].alias("piece"))
    met = held.join(table.join(rarest, "rule"), "piece")
    hits = met.where(F.contains("name", "text") & ~F.exists("exclude", lambda word: F.contains(F.col("name"), word)))
    by_bucket = hits.groupBy("name", "rank", "label").agg(F.sort_array(F.collect_list(F.struct("arm", "rule_id")))["arm"].alias("arms"))
    return by_bucket.groupBy("name").agg(F.min(F.struct("rank", "label", "arms")).alias("claim")).select("name", "claim.*")


def route_by_index(df: DataFrame, rules: tuple[BucketArm, ...], col: str = "name", names: DataFrame | None = None) -> DataFrame:
    """``route`` for any number of rules. ``df`` needs a row_id; ``names`` is a stored
    table with the same rows, if there is one, to read the names from."""
    counted = (names if names is not None else df).groupBy(F.col(col).alias("name")).agg(F.count(F.lit(1)).alias("n_rows"))
    counted = materialize(counted.where("name is not null"))
    found = counted.join(claims(counted, rules), "name").select(F.col("name").alias(col), "n_rows", F.struct("rank", "label", "arms").alias("_claim"))
    routed = attach_lookup(df, materialize(found), [col], "_claim")
    parts = {"bucket_label": "_claim.label", "bucket_rank": "_claim.rank", "bucket_arms": "_claim.arms"}
    return routed.withColumns({name: F.col(part) for name, part in parts.items()}).select(*df.columns, *parts)


def route(df: DataFrame, rules: tuple[BucketArm, ...], col: str = "name", names: DataFrame | None = None) -> DataFrame:
    """Add ``bucket_label`` (null when unclaimed), ``bucket_rank`` and
    ``bucket_arms``: the matching arms of the claiming bucket, in arm order."""
    if len(rules) > EXPRESSION_ARMS:
        return route_by_index(df, rules, col, names)
    name = F.col(col)
    claim = None
    for bucket_rank, arms in _buckets(rules):
        hits = [contains_all_absent(name, a.contains_text, a.exclude_words) for a in arms]
        any_hit = hits[0]
        for h in hits[1:]:
            any_hit = any_hit | h
        matched = F.filter(
            F.array(*[F.when(h, F.lit(a.arm)) for h, a in zip(hits, arms)]), lambda x: x.isNotNull()
        )
        found = F.struct(F.lit(arms[0].bucket_label).alias("label"), F.lit(bucket_rank).alias("rank"), matched.alias("arms"))
        claim = F.when(any_hit, found) if claim is None else claim.when(any_hit, found)
    if claim is None:
        return df.withColumns(
            {
                "bucket_label": F.lit(None).cast("string"),
                "bucket_rank": F.lit(None).cast("int"),
                "bucket_arms": F.lit(None).cast("array<int>"),
            }
        )
    # One column, so that the rules are held against each name once and not for every part.
    parts = {"bucket_label": "_claim.label", "bucket_rank": "_claim.rank", "bucket_arms": "_claim.arms"}
    return df.withColumn("_claim", claim).withColumns({c: F.col(part) for c, part in parts.items()}).drop("_claim")


def bucket_members(routed: DataFrame, count_once: bool = False) -> DataFrame:
    """One row per claimed fact and matching arm of its claiming bucket
    (just the first arm with ``count_once``), with column ``arm``."""
    claimed = routed.where(F.col("bucket_label").isNotNull())
    arms = F.slice(F.col("bucket_arms"), 1, 1) if count_once else F.col("bucket_arms")
    return claimed.withColumn("arm", F.explode(arms))


def unclaimed_rows(routed: DataFrame) -> DataFrame:
    """Facts no bucket claims."""
    return routed.where(F.col("bucket_label").isNull())


def relabel_members(members: DataFrame) -> DataFrame:
    """Bucket label as name, blank categories, rounded real dollars as doubles."""
    return members.withColumns(
        {
            "name": F.col("bucket_label"),
            "theme_cat": F.lit(MISSING_TEXT),
            "omb_cat": F.lit(MISSING_TEXT),
            "corp_adj": F.col("corp_adj").cast("double"),
            "indv_adj": F.col("indv_adj").cast("double"),
            "total_adj": F.col("total_adj").cast("double"),
        }
    )


def rollup_buckets(relabeled: DataFrame, keep_unmatched: bool = False) -> DataFrame:
    """One row per bucket name, year and macro values: summed measures.

    Members whose year has no macro row are dropped unless ``keep_unmatched``.
    The aggregation is partial per task first, so a bucket holding a large
    share of all facts never gathers its rows in one place.
    """
    rows = relabeled
    if not keep_unmatched:
        rows = rows.where(F.col("gdp").isNotNull() & F.col("gdp_price_index").isNotNull())
    return rows.groupBy("name", "year", "gdp", "gdp_price_index").agg(
        *[exact_sum(F.col(m)).alias(m) for m in MEASURES]
    )


def bucket_shares(rollup: DataFrame, year_totals: DataFrame) -> DataFrame:
    """Bucket shares of the pre-bucketing year totals and of GDP (unrounded)."""
    return rollup.join(year_totals, "year", "left").withColumns(
        {
            "percent_total": percent(F.col("total"), F.col("year_total")),
            "percent_corp": percent(F.col("corp"), F.col("year_corp")),
            "percent_indv": percent(F.col("indv"), F.col("year_indv")),
            "percent_gdp": percent(F.col("total"), F.col("gdp")),
        }
    )


def bucket_year_over_year(rollup: DataFrame) -> DataFrame:
    """Add ``percent_change`` of each bucket row against the same bucket's
    row for exactly the previous year (summed rounded dollars).

    The rollup holds one row per bucket and year, so a window per bucket is
    bounded by the number of years.
    """
    prior_frame = Window.partitionBy("name").orderBy("year").rangeBetween(-1, -1)
    prior = F.min_by(F.col("total_adj"), F.struct("gdp", "gdp_price_index")).over(prior_frame)
    return rollup.withColumn("_prior", prior).withColumn(
        "percent_change", percent(F.col("total_adj") - F.col("_prior"), F.col("_prior"))
    ).drop("_prior")


def _escape_regex(text: str) -> str:
    return "".join(ch if ch.isalnum() else "\\" + ch for ch in text)


def _escape_replacement(text: str) -> str:
    return text.replace("\\", "\\\\").replace("$", "\\$")


def display_name(c: Column, renames: tuple[Rename, ...]) -> Column:
    """Apply the renames in order, each replacing every ASCII-case-insensitive
    occurrence of its text literally; later renames see earlier output. A name without
    any of the texts stays as it is, which is cheaper to find out than to replace."""
    # In lower case, ASCII text differs in nothing but case; other text is left to the patterns.
    found = F.length(c) != F.octet_length(c)
    for r in renames:
        found = found | F.lower(c).contains(F.lit(r.match_text.lower()))
    out = c
    for r in sorted(renames, key=lambda r: r.rename_id):
        out = F.regexp_replace(out, "(?i)" + _escape_regex(r.match_text), _escape_replacement(r.replacement))
    return F.when(found, out).otherwise(c)


def apply_display_names(df: DataFrame, renames: tuple[Rename, ...], col: str = "name", out: str | None = None) -> DataFrame:
    return df.withColumn(out or col, display_name(F.col(col), renames))


def bucket_member_detail(
    routed: DataFrame, count_once: bool = False, keep_unmatched: bool = False
) -> DataFrame:
    """The parts of every bucket row: one row per claimed fact and matching
    arm, with the member's own name, nominal and rounded real cost, and
    ``counted`` telling whether it enters the bucket's sums (members of years
    without a macro row are left out unless ``keep_unmatched``). Summing the
    counted members per bucket and year gives the combined table's bucket
    totals."""
    members = bucket_members(routed, count_once=count_once)
    has_macro = F.col("gdp").isNotNull() & F.col("gdp_price_index").isNotNull()
    counted = F.lit(True) if keep_unmatched else has_macro
    return members.select(
        "bucket_label",
        "year",
        "arm",
        "row_id",
        F.col("name").alias("member_name"),
        "total",
        "total_adj",
        counted.alias("counted"),
    )
