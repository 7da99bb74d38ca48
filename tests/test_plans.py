"""Plan shape of the batch jobs: JVM-only, no cartesian products, pushed filters."""

from __future__ import annotations

import inspect

import pytest

from roomcast.plans import history, jobs, variants
from roomcast.plans.study import Study

STREAMING = {"quotes_stream_upsert", "driver_incremental", "regime_stream",
             "late_load_monitor", "earnings_reaction_stream"}
BATCH = {n: f for module in (jobs, variants, history) for n, f in inspect.getmembers(module, inspect.isfunction)
         if f.__module__ == module.__name__ and not n.startswith("_") and n not in STREAMING | {"published_table"}}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _assert_scales(df, name):
    plan = _plan(df)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                "CartesianProduct", "BroadcastNestedLoopJoin", "SinglePartition"):
        assert bad not in plan, f"{name} plans {bad}"


@pytest.mark.parametrize("name", sorted(BATCH))
def test_batch_plan_stays_in_jvm(spark, small_dir, name):
    _assert_scales(BATCH[name](spark, small_dir), name)


@pytest.mark.parametrize("starts", [None, jobs.STRESS_STARTS])
def test_study_plans_from_the_inputs_on(spark, small_dir, starts):
    """The same checks on whole plans, without tables stored on the way."""
    inputs = jobs._inputs(spark, small_dir)
    s = Study(inputs.windows(starts) if starts else inputs.cut(jobs.STUDY_CUT))
    results = ["trades", "backtest_summary", "series_stats", "deployed", "risk", "significance", "pooled"]
    for name in results + ([] if starts else ["nowcast", "anomalies", "event_table", "current"]):
        _assert_scales(getattr(s, name), name)


def test_study_cut_reaches_the_scan(spark, small_dir):
    plan = _plan(jobs.study_slice(spark, small_dir))
    assert plan.count("GreaterThanOrEqual") >= 4
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date" in plan


def test_close_price_scan_is_pruned(spark, small_dir):
    plan = _plan(jobs.close_prices(spark, small_dir))
    assert "volume" not in plan.split("ReadSchema:")[1].split("\n")[0]
