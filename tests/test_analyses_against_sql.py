"""Analysis, path and attribution jobs against SQL stating the same results."""

from __future__ import annotations

import pytest

from adtrail.operators import analysis_sql, attribution_sql, paths_sql, user_analysis_sql
from adtrail.plans import jobs
from tests.compare import assert_same_rows
from tests.conftest import data_dir

A, U, P, M = analysis_sql, user_analysis_sql, paths_sql, attribution_sql

CASES = [
    ("cpo_by_row_type", A.CPO_BY_ROW_TYPE_SQL, ["rank"]),
    ("cpa_vs_cpo", A.CPA_VS_CPO_SQL, None),
    ("dataset_overview", A.DATASET_OVERVIEW_SQL, None),
    ("daily_volume", A.DAILY_VOLUME_SQL, ["day_number"]),
    ("cpo_stats", A.CPO_STATS_SQL, None),
    ("cpo_histogram", A.CPO_HISTOGRAM_SQL, ["bin"]),
    ("cpo_by_campaign", A.CPO_BY_CAMPAIGN_SQL, ["rank"]),
    ("cpo_variability_verdict", A.CPO_VARIABILITY_VERDICT_SQL, None),
    ("cpo_by_outcome", A.CPO_BY_OUTCOME_SQL, ["rank"]),
    ("outcome_correlations", A.OUTCOME_CORRELATIONS_SQL, None),
    ("cpo_cpa_gap", A.CPO_CPA_GAP_SQL, None),
    ("campaign_performance", A.CAMPAIGN_PERFORMANCE_SQL, ["rank"]),
    ("cost_efficiency", A.COST_EFFICIENCY_SQL, ["rank"]),
    ("cpa_histogram", A.CPA_HISTOGRAM_SQL, ["bin"]),
    ("hourly_performance", A.HOURLY_PERFORMANCE_SQL, ["hour_of_day", "time_period"]),
    ("daily_performance", A.DAILY_PERFORMANCE_SQL, ["day_number"]),
    ("top_converting_campaigns", A.TOP_CONVERTING_CAMPAIGNS_SQL, ["rank"]),
    ("campaign_spend_outliers", A.CAMPAIGN_SPEND_OUTLIERS_SQL, ["campaign"]),
    ("spend_elasticity", A.SPEND_ELASTICITY_SQL, ["campaign"]),
    ("unit_costs", A.UNIT_COSTS_SQL, ["campaign"]),
    ("weekday_effect", A.WEEKDAY_EFFECT_SQL, ["day_of_cycle"]),
    ("attribution_baseline", A.ATTRIBUTION_BASELINE_SQL, None),
    ("campaign_attribution", A.CAMPAIGN_ATTRIBUTION_SQL, ["rank"]),
    ("attribution_by_click_position", A.ATTRIBUTION_BY_CLICK_POSITION_SQL, ["rank"]),
    ("journey_length_stats", U.JOURNEY_LENGTH_STATS_SQL, None),
    ("journey_length_by_conversion", U.JOURNEY_LENGTH_BY_CONVERSION_SQL, ["status"]),
    ("journey_length_histogram", U.JOURNEY_LENGTH_HISTOGRAM_SQL, ["touchpoints", "converted"]),
    ("single_vs_multi_touch", U.SINGLE_VS_MULTI_TOUCH_SQL, ["journey_type"]),
    ("time_to_conversion", U.TIME_TO_CONVERSION_SQL, ["uid"]),
    ("time_to_conversion_stats", U.TIME_TO_CONVERSION_STATS_SQL, None),
    ("time_to_conversion_histogram", U.TIME_TO_CONVERSION_HISTOGRAM_SQL, ["bin"]),
    ("conversion_windows", U.CONVERSION_WINDOWS_SQL, ["rank"]),
    ("campaign_diversity_effect", U.CAMPAIGN_DIVERSITY_EFFECT_SQL, ["campaigns_seen"]),
    ("attribution_readiness", U.ATTRIBUTION_READINESS_SQL, None),
    ("conversion_paths", P.CONVERSION_PATHS_SQL, ["conversion_id"]),
    ("conversion_path_stats", P.CONVERSION_PATH_STATS_SQL, None),
    ("sample_conversion_paths", P.SAMPLE_CONVERSION_PATHS_SQL, ["rank"]),
    ("attribution_by_path_length", P.ATTRIBUTION_BY_PATH_LENGTH_SQL, ["rank"]),
    ("attribution_by_touch_position", P.ATTRIBUTION_BY_TOUCH_POSITION_SQL, ["rank"]),
    ("attribution_style_verdict", P.ATTRIBUTION_STYLE_VERDICT_SQL, None),
    ("first_touch_attribution", M.FIRST_TOUCH_ATTRIBUTION_SQL, ["impression_id"]),
    ("last_touch_attribution", M.LAST_TOUCH_ATTRIBUTION_SQL, ["impression_id"]),
    ("linear_attribution", M.LINEAR_ATTRIBUTION_SQL, ["impression_id"]),
    ("shapley_attribution", M.SHAPLEY_ATTRIBUTION_SQL, ["impression_id"]),
    ("attributed_conversions", M.ATTRIBUTED_CONVERSIONS_SQL, ["model", "impression_id"]),
    ("user_grain_attribution", M.USER_GRAIN_ATTRIBUTION_SQL, ["model", "impression_id"]),
    ("model_agreement", M.MODEL_AGREEMENT_SQL, ["model"]),
    ("model_cpa", M.MODEL_CPA_SQL, ["model", "campaign"]),
    ("campaign_attribution_scorecard", M.CAMPAIGN_ATTRIBUTION_SCORECARD_SQL, ["campaign"]),
    ("roas", M.ROAS_SQL, ["campaign"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, folder, name, sql, keys):
    d = data_dir(folder)
    assert_same_rows(getattr(jobs, name)(spark, d), sql, d, keys)
