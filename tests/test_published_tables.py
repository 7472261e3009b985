"""Written tables, load reports, exact sums and lookups. All rows are made up for the tests."""

import logging
import os
import random
import threading
import time
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from fiscal_lens.functions import exact_sum
from fiscal_lens.operators import cleaning, lookups, metrics, quality, regroup
from fiscal_lens.operators.macro import detect_base_year, prepare_deflators
from fiscal_lens.operators.ranking import global_position
from fiscal_lens.plans.run import CostRun
from fiscal_lens.session import checkpoint_dir, intermediates, materialize
from fiscal_lens.sources.default_rules import default_buckets, default_renames
from tests.inputs import DEFAULT_RENAMES, DEFAULT_RULES, golden_inputs


def test_load_report_equals_audit(spark):
    inputs = golden_inputs(spark)
    run = CostRun(inputs)
    audit = quality.audit_estimates(inputs.lines, run.sheet, detect_base_year(run.sheet), 2015)
    expected = {tuple(r) for r in audit.groupBy("issue", "field").agg(F.sum("n")).collect()}
    assert {tuple(r) for r in run.load_report().collect()} == expected
    assert ("missing_year", "year", 1) in expected and ("rebase", "gdp_price_index", 1) in expected


def test_rebase_is_logged(spark, caplog):
    with caplog.at_level(logging.WARNING):
        prepare_deflators(CostRun(golden_inputs(spark)).sheet)
    assert "rebased from 2009 to 2015" in caplog.text


def test_default_rules():
    rules = [(r.rule_id, r.bucket_rank, r.bucket_label, r.arm, r.contains_text, list(r.exclude_words)) for r in default_buckets()]
    assert rules == DEFAULT_RULES
    assert [(r.rename_id, r.match_text, r.replacement) for r in default_renames()] == DEFAULT_RENAMES


def test_sums_do_not_depend_on_order(spark):
    draw = random.Random(5)
    rows = [(draw.choice([0.1, 12.5e6, -3.7, 1e15, 1e23, draw.random() * 1e9]),) for _ in range(3000)]
    sums = set()
    for parts in (1, 3, 7):
        draw.shuffle(rows)
        sums.add(spark.createDataFrame(rows, "x double").repartition(parts).agg(exact_sum(F.col("x"))).first()[0])
    assert len(sums) == 1 and sums.pop() == pytest.approx(sum(x for (x,) in rows))
    few = spark.createDataFrame([(1, None), (2, 1e30), (2, 5.0), (3, None), (3, 2.5)], "k int, x double")
    assert dict(few.groupBy("k").agg(exact_sum(F.col("x"))).collect()) == {1: None, 2: 1e30 + 5, 3: 2.5}


def test_labels_outside_the_dictionary(spark, monkeypatch):
    lines = golden_inputs(spark).lines
    whole = cleaning.clean_estimates(lines).collect()
    for name, bound in (("DICTIONARY_LABELS", 3), ("DICTIONARY_BYTES", 60)):
        monkeypatch.setattr(cleaning, name, bound)
        assert cleaning.label_dictionary(lines).count() <= 3
        assert sorted(cleaning.clean_estimates(lines).collect()) == sorted(whole)


def test_cleaning_labels_stores_nothing_first(spark):
    folder = f"{checkpoint_dir(spark).removeprefix('file:')}/tables"
    stored = lambda: set(os.listdir(folder)) if os.path.isdir(folder) else set()
    lines, before = golden_inputs(spark).lines, stored()
    cleaned = cleaning.normalize_labels(lines)
    assert stored() == before and cleaned.count() == lines.count()


def test_rules_are_held_against_a_name_once(spark):
    facts = spark.createDataFrame([(1, "Capital Gains At Death"), (2, "Other"), (3, None)], "row_id long, name string")
    routed = regroup.route(facts, default_buckets())
    assert routed.columns == ["row_id", "name", "bucket_label", "bucket_rank", "bucket_arms"]
    text = default_buckets()[0].contains_text
    plan = routed._jdf.queryExecution().optimizedPlan().toString()
    # Once to find the bucket and once for its matching arms.
    assert 0 < plan.count(f", {text})") <= 2


def test_hot_keys_are_dealt_evenly(spark):
    rows = spark.range(40_000).select(
        F.col("id").alias("row_id"), F.when(F.col("id") % 10 < 4, F.lit("hot")).otherwise(F.concat(F.lit("n"), F.col("id") % 20_000)).alias("name")
    )
    lookup = rows.groupBy("name").agg(F.count(F.lit(1)).alias("n_rows"), F.max("row_id").alias("v")).where("name != 'n5'")
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        found = lookups.attach_lookup(rows, materialize(lookup), ["name"], "v")
        sizes = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(sizes) == 40_000 and max(sizes) < 1.5 * 40_000 / len(sizes) and len(sizes) == 8
        wrong = found.join(lookup.withColumnRenamed("v", "w"), "name", "left").where("NOT v <=> w")
        assert wrong.isEmpty() and found.where("v IS NULL").count() == 2
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_intermediates_of_threads_are_apart(spark):
    first_written, second_done = threading.Event(), threading.Event()
    counts = []

    def first():
        with intermediates(spark):
            table = materialize(spark.range(5))
            first_written.set()
            second_done.wait(60)
            counts.append(table.count())

    worker = threading.Thread(target=first)
    worker.start()
    first_written.wait(60)
    with intermediates(spark):
        counts.append(materialize(spark.range(7)).count())
    second_done.set()
    worker.join(120)
    assert sorted(counts) == [5, 7]


def test_hot_names_find_the_year_before(spark):
    # Half of the facts have one name; its value is missing one year before 2001.
    rows = spark.range(40_000).select(
        F.col("id").alias("row_id"),
        F.when(F.col("id") % 2 == 0, F.lit("hot")).otherwise(F.concat(F.lit("n"), F.col("id") % 999)).alias("name"),
        (F.lit(2001) + F.col("id") % 3).alias("year"),
        F.col("id").cast("double").alias("total_adj"),
    )
    first = {(r.year, r.name): r.first_total_adj for r in metrics.first_values(rows).collect()}
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        stats = metrics.FactStats(None, rows)
        found = stats.attach_prior(rows).withColumn("part", F.spark_partition_id()).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(found) == 40_000
    assert all(r.prior_total_adj == first.get((r.year - 1, r.name)) for r in found)
    assert max(Counter(r.part for r in found).values()) < 1.5 * 40_000 / 8


def test_positions_compute_the_rows_once(spark):
    computed = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def seen(x):
        computed.add(1)
        return x

    placed = global_position(spark.range(3000).select(seen("id").alias("id")), ["id"]).collect()
    assert {(r.id, r.position) for r in placed} == {(i, i + 1) for i in range(3000)}
    assert computed.value == 3000


def test_sums_of_whole_and_other_amounts(spark):
    values = [2.0**53, -(2.0**53) + 1, 12.0, -7.0, 0.25, 1e18, None, -0.5, 3e9]
    rows = spark.createDataFrame([(x,) for x in values], "x double")
    assert rows.agg(exact_sum(F.col("x"))).first()[0] == float(sum(Fraction(x) for x in values if x is not None))


def test_bucket_members_are_stored_before_shares_are_worked_out(spark):
    run = CostRun(golden_inputs(spark))
    members = regroup.relabel_members(regroup.bucket_members(run.routed)).select("row_id", "arm", "total_adj")
    stored = spark.read.parquet(*members.inputFiles()).columns
    assert "bucket_arms" in stored and not [c for c in stored if c.startswith("percent") or c == "total_adj"]
    direct = regroup.relabel_members(regroup.bucket_members(regroup.route(run.complete(), run.rules)))
    assert sorted(members.collect()) == sorted(direct.select("row_id", "arm", "total_adj").collect()) != []
