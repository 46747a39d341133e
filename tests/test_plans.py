"""Physical plans: shuffles, Python evaluation and single-partition steps."""

from __future__ import annotations

import re

import pytest

from adtrail.operators import (
    analysis,
    attribution,
    bronze,
    cleaning,
    journeys,
    paths,
    quality,
    touchpoints,
    user_analysis,
)
from adtrail.plans import jobs
from adtrail.sources.layers import read_table

PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def exchanges(text: str) -> list[str]:
    return re.findall(r"Exchange (hashpartitioning\([^)]*\)|SinglePartition|rangepartitioning\([^)]*\))", text)


def test_journeys_take_one_shuffle(spark, mid_dir):
    plan = plan_text(journeys.user_journeys(jobs.silver(spark, mid_dir)))
    shuffles = exchanges(plan)
    assert len(shuffles) == 1 and shuffles[0].startswith("hashpartitioning(uid")


def test_touchpoints_take_one_shuffle(spark, mid_dir):
    plan = plan_text(touchpoints.campaign_touchpoints(jobs.silver(spark, mid_dir)))
    shuffles = exchanges(plan)
    assert len(shuffles) == 1 and shuffles[0].startswith("hashpartitioning(_key")
    assert "struct(" not in shuffles[0]


def test_silver_is_one_pass_with_pushed_filter(spark, mid_dir):
    plan = plan_text(jobs.silver(spark, mid_dir))
    assert exchanges(plan) == []
    assert "GreaterThan(cost,0.0)" in plan


def test_bronze_ids_sort_no_whole_input_in_one_task(spark, mid_dir):
    table, _ = bronze.bronze_from_lines(
        read_table(spark, mid_dir, "log_lines"), read_table(spark, mid_dir, "log_files")
    )
    plan = plan_text(table)
    # The only single-partition step carries the totals of whole ranges of blocks.
    single = [m.start() for m in re.finditer(r"Exchange SinglePartition", plan)]
    assert len(single) == 1
    above = plan[single[0]:]
    assert "HashAggregate(keys=[_range" in above


OPERATORS = [
    cleaning.clean_impressions,
    quality.quality_report,
    journeys.user_journeys,
    touchpoints.campaign_touchpoints,
    analysis.campaign_performance,
    analysis.spend_elasticity,
    analysis.campaign_spend_outliers,
    user_analysis.time_to_conversion_stats,
    user_analysis.attribution_readiness,
    paths.conversion_paths,
    paths.attribution_by_touch_position,
    attribution.attributed_conversions,
    attribution.model_agreement,
    attribution.campaign_attribution_scorecard,
    attribution.budget_allocation,
]


@pytest.mark.parametrize("op", OPERATORS, ids=[o.__name__ for o in OPERATORS])
def test_no_python_evaluation(spark, mid_dir, op):
    source = read_table(spark, mid_dir, "impressions")
    df = op(source) if op in (cleaning.clean_impressions, quality.quality_report) else op(
        jobs.silver(spark, mid_dir)
    )
    plan = plan_text(df)
    assert not any(node in plan for node in PYTHON_NODES)
