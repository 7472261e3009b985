"""Regrouping by large rule tables. Names and rules are made up for the tests."""

import random

from fiscal_lens.operators import regroup
from fiscal_lens.sources.rules import BucketArm

WORDS = ["Credit", "For", "Child", "Care", "Home", "Sales", "Öl", "401(K)", "Gains", "a", ""]


def phrase(rng, most):
    return " ".join(rng.choice(WORDS) for _ in range(rng.randint(1, most)))


def test_index_and_expression_route_alike(spark):
    rng = random.Random(4)
    rules = [BucketArm(k, rng.randint(1, 12), f"Bucket {k}", rng.randint(1, 3), phrase(rng, 3)[rng.randint(0, 3) :], tuple(phrase(rng, 1) or "x" for _ in range(k % 3))) for k in range(40)]
    rules = tuple(r for r in rules if r.contains_text or r.bucket_rank > 9)
    names = [phrase(rng, 5) for _ in range(300)] + [None, "", " "]
    facts = spark.createDataFrame([(k, n, "kept") for k, n in enumerate(names * 2)], "row_id long, name string, text string")
    by_expression, by_index = (
        {(*r[:5], tuple(r.bucket_arms or ())) for r in how(facts, rules).collect()} for how in (regroup.route, regroup.route_by_index)
    )
    assert by_index == by_expression and len(by_index) == len(names) * 2
    assert len({r[4] for r in by_index}) > 5


def test_ten_thousand_rules(spark):
    rules = tuple(BucketArm(k, k, f"Bucket {k}", 1, f"Exclusion Of Item {k:05d}", ("Not",)) for k in range(10_000))
    rows = [(k, f"The Exclusion Of Item {k:05d}" + (" Not" if k % 10 == 0 else "")) for k in range(0, 20_000, 7)]
    routed = regroup.route(spark.createDataFrame(rows, "row_id long, name string"), rules)
    got = {r.row_id: r.bucket_label for r in routed.collect()}
    assert got == {k: f"Bucket {k}" if k < 10_000 and k % 10 else None for k, _ in rows}
