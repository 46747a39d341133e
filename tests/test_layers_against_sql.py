"""Silver, gold and quality jobs against SQL stating the same results.

Run on the regular tables and on the ``odd`` copy (NULLs, repeated rows and
repeated keys).
"""

from __future__ import annotations

import pytest

from adtrail.operators import cleaning_sql, quality_sql
from adtrail.plans import jobs
from tests import expected
from tests.compare import assert_expected, assert_same_rows
from tests.conftest import data_dir

CASES = [
    ("floor_time_buckets", cleaning_sql.FLOOR_TIME_BUCKETS_SQL, ["impression_id"]),
    ("deduplicate_impressions", cleaning_sql.DEDUPLICATED_IMPRESSIONS_SQL, ["impression_id"]),
    ("bronze_quality_report", quality_sql.BRONZE_QUALITY_REPORT_SQL, None),
    ("attributed_share", quality_sql.ATTRIBUTED_SHARE_SQL, None),
    ("quality_report_extended", quality_sql.QUALITY_REPORT_EXTENDED_SQL, None),
    ("consistency_checks", quality_sql.CONSISTENCY_CHECKS_SQL, ["check_name"]),
    ("low_volume_campaigns", quality_sql.LOW_VOLUME_CAMPAIGNS_SQL, None),
    ("missing_days", quality_sql.MISSING_DAYS_SQL, None),
    ("conversion_integrity", quality_sql.CONVERSION_INTEGRITY_SQL, None),
    ("heavy_users", quality_sql.HEAVY_USERS_SQL, ["uid"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, folder, name, sql, keys):
    d = data_dir(folder)
    df = getattr(jobs, name)(spark, d)
    assert_same_rows(df, sql, d, keys)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_silver_and_gold_rows(spark, folder):
    d = data_dir(folder)
    silver = expected.silver_rows(expected.impressions(d))
    assert_expected(jobs.build_silver(spark, d), silver, "impression_id")
    assert_expected(jobs.build_user_journeys(spark, d), expected.journey_rows(silver), "uid")
    assert_expected(jobs.build_campaign_touchpoints(spark, d), expected.touchpoint_rows(silver), "impression_id")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_report_within_five_percent(spark, folder):
    d = data_dir(folder)
    approx = jobs.approx_quality_report(spark, d).collect()[0]
    exact = jobs.bronze_quality_report(spark, d).collect()[0]
    assert approx["total_rows"] == exact["total_rows"]
    for c in ["distinct_users", "distinct_campaigns", "distinct_conversion_ids"]:
        if exact[c] == 0:
            assert approx[c] == 0
        else:
            assert abs(approx[c] - exact[c]) <= 0.05 * exact[c], c
