"""Physical plan properties that matter at scale."""

from fiscal_lens.plans.run import CostRun
from tests.inputs import golden_inputs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_complete_plan_is_jvm_only_and_broadcast(spark):
    plan = _plan(CostRun(golden_inputs(spark)).complete())
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    # No window over the facts: denominators are aggregated and joined back.
    assert "Window" not in plan


def test_combined_plan_has_no_python(spark):
    plan = _plan(CostRun(golden_inputs(spark)).combined())
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_oversized_lookups_are_not_broadcast(spark):
    # With Spark's own size threshold off, the lookups are joined by shuffle.
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    saved = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        run = CostRun(golden_inputs(spark))
        plan = _plan(run.complete())
        assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan
        assert sorted(r.row_id for r in run.complete().collect()) == list(range(11))
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
