"""Layers are replaced by new versions; single steps run from layer to layer."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from adtrail.plans import jobs, pipeline
from adtrail.sources.layers import newest_version, read_layer, write_version
from tests.compare import assert_rows


def test_readers_take_the_newest_complete_version(spark, tmp_path):
    location = str(tmp_path / "a layer")
    first = write_version(spark.range(3), location)
    assert read_layer(spark, location).count() == 3
    second = write_version(spark.range(5), location)
    assert newest_version(spark, location) == second
    assert spark.read.parquet(first).count() == 3

    # A copy without its end mark is what a stopped run leaves.
    unfinished = tmp_path / "a layer" / "version-00000003-00000000"
    shutil.copytree(second, unfinished, ignore=shutil.ignore_patterns("*_SUCCESS*"))
    assert newest_version(spark, location) == second
    assert write_version(spark.range(7), location).split("version-")[1].startswith("00000004")
    assert read_layer(spark, location).count() == 7


def test_no_complete_version(spark, tmp_path):
    (tmp_path / "layer" / "version-00000001-00000000").mkdir(parents=True)
    with pytest.raises(FileNotFoundError):
        read_layer(spark, str(tmp_path / "layer"))


def test_a_fix_in_one_step_needs_only_that_step(spark, small_dir, tmp_path):
    silver = f"{tmp_path}/my silver"
    pipeline.run_step(spark, "silver", f"{small_dir}/impressions.parquet", silver)
    journeys = pipeline.run_step(spark, "user_journeys", silver, f"{tmp_path}/journeys")
    assert spark.read.parquet(journeys).agg(F.sum("total_impressions")).first()[0] == read_layer(spark, silver).count()
    write_version(read_layer(spark, silver).where("click"), silver)
    again = pipeline.run_step(spark, "user_journeys", silver, f"{tmp_path}/journeys")
    assert again == newest_version(spark, f"{tmp_path}/journeys") != journeys
    assert read_layer(spark, f"{tmp_path}/journeys").where("total_clicks < total_impressions").count() == 0


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_rerun_layers(spark, folder, request):
    data = request.getfixturevalue(folder)
    found = {r["step"]: r for r in jobs.rerun_layers(spark, data).collect()}
    assert found["silver"]["input_path"].endswith("impressions.parquet")
    built = {"silver": jobs.build_silver, "user_journeys": jobs.build_user_journeys, "campaign_touchpoints": jobs.build_campaign_touchpoints}
    for step, build in built.items():
        expected = build(spark, data)
        assert_rows(spark.read.parquet(found[step]["output_path"]), expected.columns, [tuple(r) for r in expected.collect()])
        assert found[step]["row_count"] == expected.count()
        assert found[step]["total_cost"] == pytest.approx(found["silver"]["total_cost"], rel=1e-9)
        if step != "silver":
            assert found[step]["input_path"] == found["silver"]["output_path"]
