"""Approximate quantiles within their rank bound; the batch run's layers."""

from __future__ import annotations

import math
import os
import tempfile
from collections import defaultdict

import pytest

from adtrail.operators import analysis
from adtrail.plans import jobs, pipeline
from adtrail.sources.layers import read_table
from tests import expected
from tests.compare import assert_expected
from tests.conftest import data_dir


def _lower_quantile(values: list[float], p: float) -> float:
    p = min(1.0, max(0.0, p))
    rank = max(1, math.ceil(p * len(values)))
    return values[rank - 1]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_quantiles_within_one_percent_rank(spark, folder):
    silver = jobs.silver(spark, data_dir(folder))
    groups = defaultdict(list)
    for r in silver.select("campaign", "cost_per_order_predicted").collect():
        v = r["cost_per_order_predicted"]
        if v is not None:
            groups[r["campaign"]].append(v)
            groups["__all__"].append(v)
    est = analysis.approx_cpo_quantiles(silver).collect()
    assert len(est) == len([k for k in groups if k != "__all__"]) + 1
    for row in est:
        key = "__all__" if row["campaign"] is None else row["campaign"]
        vals = sorted(groups[key])
        assert row["n"] == len(vals)
        for q in analysis.APPROX_QUANTILES:
            got = row[f"p{int(round(q * 100))}"]
            assert got in set(vals)
            assert _lower_quantile(vals, q - 0.01) <= got <= _lower_quantile(vals, q + 0.01), (key, q)


@pytest.mark.parametrize("hot_rows", [1_000_000, 10])
def test_batch_run_layers_equal_their_definitions(spark, mid_dir, hot_rows):
    out = tempfile.mkdtemp(prefix="adtrail-run-")
    row = pipeline.run_pipeline_from_lines(
        spark,
        read_table(spark, mid_dir, "log_lines"),
        read_table(spark, mid_dir, "log_files"),
        out,
        hot_rows=hot_rows,
    ).first()
    bronze = row["bronze_path"]
    assert len({row[c] for c in row.asDict() if c.endswith("_path")}) == 5
    silver = expected.silver_rows([r.asDict() for r in spark.read.parquet(bronze).collect()])
    assert_expected(spark.read.parquet(row["silver_path"]), silver, "impression_id")
    assert_expected(spark.read.parquet(row["user_journeys_path"]), expected.journey_rows(silver), "uid")
    assert_expected(spark.read.parquet(row["campaign_touchpoints_path"]), expected.touchpoint_rows(silver), "impression_id")
    report = spark.read.json(row["report_path"]).first()
    assert report["total_rows"] == row["total_rows"] == spark.read.parquet(bronze).count()
    assert os.path.isdir(row["report_path"])


def test_export_writes_three_outputs(spark, mid_dir):
    out = tempfile.mkdtemp(prefix="adtrail-eda-")
    silver = jobs.silver(spark, mid_dir)
    counts = {r["output_name"]: r["row_count"] for r in pipeline.export_eda(silver, out).collect()}
    assert counts["eda_summary"] == 1
    assert counts["campaign_performance"] == analysis.campaign_performance(silver).count()
    n_paths = silver.where("conversion_id IS NOT NULL").select("conversion_id").distinct().count()
    assert counts["sample_conversion_paths"] == min(10_000, n_paths)
    small = pipeline.export_eda(silver, os.path.join(out, "small"), path_limit=5).collect()
    assert {r["output_name"]: r["row_count"] for r in small}["sample_conversion_paths"] == min(5, n_paths)
