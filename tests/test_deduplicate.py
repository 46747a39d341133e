"""Repeated impressions are collapsed in tasks whose size doesn't follow the log's."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from adtrail.operators.cleaning import deduplicate
from adtrail.schemas import BRONZE_SCHEMA, RAW_COLUMNS


@pytest.fixture(scope="module")
def log(spark):
    """Made-up impressions: 900 different ones, 100 of them twice, and one 500 times, with NULLs and both zeros."""
    rows = []
    for i in [*range(900), *range(100), *[7] * 500]:
        n = len(rows)
        values = dict.fromkeys(RAW_COLUMNS) | {"timestamp": i, "uid": f"u{i} " if i % 3 else None, "cost": -0.0 if i == 7 and n % 2 else 0.0}
        rows.append((1500 - n, *(values[c] for c in RAW_COLUMNS)))
    return spark.createDataFrame(rows, BRONZE_SCHEMA)


@pytest.mark.parametrize("hot_rows", [200, 1_000_000])
def test_copies_meet_however_rows_are_dealt(log, hot_rows):
    found = deduplicate(log, task_rows=100, hot_rows=hot_rows)
    lowest = log.groupBy("timestamp").agg(F.min("impression_id")).collect()
    assert sorted((r["timestamp"], r["impression_id"]) for r in found.collect()) == sorted(map(tuple, lowest))


def test_more_rows_take_more_tasks(log):
    tasks = deduplicate(log, task_rows=100).select(F.spark_partition_id().alias("task")).groupBy("task").count().collect()
    assert len(tasks) > 10 and max(r["count"] for r in tasks) < 150
