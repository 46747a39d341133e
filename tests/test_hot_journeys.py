"""Journeys split into chunks give the same rows as whole journeys.

A tiny hot-key threshold forces every sizeable journey (and the NULL
user) through the chunked path.
"""

from __future__ import annotations

import pytest

from adtrail.operators import touchpoints
from adtrail.plans import jobs
from tests import expected
from tests.compare import assert_expected, assert_same_rows
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("hot_rows,chunk_rows", [(20, 7), (100, 1)])
def test_chunked_touchpoints(spark, folder, hot_rows, chunk_rows):
    d = data_dir(folder)
    df = touchpoints.campaign_touchpoints(jobs.silver(spark, d), hot_rows=hot_rows, chunk_rows=chunk_rows)
    assert_expected(df, expected.touchpoint_rows(expected.silver_rows(expected.impressions(d))), "impression_id")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("hot_rows,chunk_rows", [(20, 7), (100, 1)])
def test_chunked_journeys(spark, folder, hot_rows, chunk_rows):
    from adtrail.operators import journeys

    d = data_dir(folder)
    df = journeys.user_journeys(jobs.silver(spark, d), hot_rows=hot_rows, chunk_rows=chunk_rows)
    assert_expected(df, expected.journey_rows(expected.silver_rows(expected.impressions(d))), "uid")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_chunked_conversion_paths_match_sql(spark, folder):
    from adtrail.operators import paths
    from adtrail.operators.paths_sql import CONVERSION_PATHS_SQL

    d = data_dir(folder)
    df = paths.conversion_paths(jobs.silver(spark, d), hot_rows=5, chunk_rows=2)
    assert_same_rows(df, CONVERSION_PATHS_SQL, d, ["conversion_id"])
