"""Totals that do not depend on the macro sheet, CSV inputs and outputs, and clean-up."""

import os

from pyspark.sql import functions as F

from fiscal_lens.operators.reports import approx_distinct_series
from fiscal_lens.plans.run import CostRun
from fiscal_lens.session import checkpoint_dir, intermediates, materialize
from fiscal_lens.sources.tables import InputTables, load_inputs

from tests.conftest import data_dir

SMALL = "sf0.001"


def test_nominal_totals_ignore_a_repeated_sheet_year_and_a_missing_base_year(spark):
    inputs = load_inputs(spark, os.path.join(data_dir(), SMALL))
    doubled = inputs.macro.union(inputs.macro).where(~F.col("label").startswith("2015"))
    odd = InputTables(lines=inputs.lines, macro=doubled, rules_df=inputs.rules_df, renames_df=inputs.renames_df)
    got = CostRun(odd, with_macro=False)
    want = got.facts.groupBy("year", "omb_cat").agg(F.sum("total").alias("want"))
    totals = got.stats.category_totals().where("category_kind = 'omb_cat'").withColumnRenamed("category", "omb_cat")
    joined = totals.join(want, ["year", "omb_cat"])
    assert joined.count() == want.count()
    assert joined.where(~F.col("category_total").eqNullSafe(F.col("want"))).count() == 0
    assert got.metrics.count() == got.facts.count()


def test_complete_table_from_csv_equals_the_one_from_parquet(spark, scratch):
    folder = os.path.join(data_dir(), SMALL)
    inputs = load_inputs(spark, folder)
    fields = [c for c in inputs.lines.columns if c != "row_id"]
    # A line break inside a quoted field, made up for the test.
    lines = inputs.lines.withColumn("orig_name", F.concat(F.coalesce("orig_name", F.lit("x")), F.lit("\nsecond line")))
    ordered = lines.coalesce(1).sortWithinPartitions("row_id").select(*fields)
    options = {"header": "true", "quoteAll": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    ordered.write.options(**options).csv(f"{scratch}/estimate_rows.csv")
    inputs.macro.coalesce(1).sortWithinPartitions("row_id").drop("row_id").write.options(**options).csv(f"{scratch}/macro_rows.csv")
    for name in ("bucket_rules", "display_renames"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    columns = ["name", "year", "total", "total_adj", "percent_total", "percent_change"]
    got = CostRun(load_inputs(spark, scratch, "csv", multi_line=True)).complete().select(*columns)
    want = CostRun(inputs).complete().select(*columns)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_distinct_series_estimates_are_close(spark):
    rows = [("a", y, f"name {k}") for y in range(40) for k in range(1 + 3 * y)]
    got = approx_distinct_series(spark.createDataFrame(rows, "omb_cat string, year int, name string")).collect()
    for r in got:
        assert abs(r.n_series - (1 + 3 * r.year)) <= 0.05 * (1 + 3 * r.year)


def test_intermediate_tables_leave_with_their_block(spark):
    tables = os.path.join(checkpoint_dir(spark).removeprefix("file:"), "tables")
    before = set(os.listdir(tables)) if os.path.isdir(tables) else set()
    with intermediates(spark):
        with intermediates(spark):
            materialize(spark.range(5))
            kept = materialize(spark.range(7), keep=True)
        assert kept.count() == 7
        assert len(set(os.listdir(tables)) - before) == 1
    assert set(os.listdir(tables)) == before
