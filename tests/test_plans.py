"""Physical plan properties that matter at scale."""

import pytest

from tessera.plans import billing, feedback, media, search, suggest, taxonomy, usage

MODULES = (billing, taxonomy, feedback, search, suggest, media, usage)
BATCH_JOBS = [
    (m, name) for m in MODULES for name in dir(m)
    if not name.startswith(("_", "run_", "init_", "fold_", "refresh_index", "load", "unique_requests", "authorized_requests", "usage_events"))
    and callable(getattr(m, name)) and getattr(getattr(m, name), "__module__", "") == m.__name__
    and getattr(m, name).__code__.co_varnames[:2] == ("spark", "data_dir")
]


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", BATCH_JOBS, ids=[n for _, n in BATCH_JOBS])
def test_no_product_joins_and_python_only_for_nfc(spark, sf001, module, name):
    plan = plan_of(getattr(module, name)(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    if name != "repeated_feedback":
        assert "EvalPython" not in plan


def read_schemas(plan, table):
    return [line.split("ReadSchema")[1] for line in plan.split("\n") if table in line and "ReadSchema" in line]


def test_columns_are_pruned_at_the_scan(spark, sf001):
    seats = read_schemas(plan_of(billing.monthly_charge(spark, sf001)), "seats")
    assert seats and all("name:" not in s for s in seats)
    signals = read_schemas(plan_of(usage.payable_plays(spark, sf001)), "play_signals")
    assert signals and all("token_id" not in s for s in signals)


def test_cutoff_is_pushed_into_the_scan(spark, sf001):
    plan = plan_of(feedback.purge_feedback(spark, sf001))
    scan = [line for line in plan.split("\n") if "code_feedback" in line and "PushedFilters" in line]
    assert scan and "GreaterThan(id," in scan[0]
