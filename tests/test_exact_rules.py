"""Rules that depend on exact values: constant columns, equal shares, line endings, file names."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from adtrail.functions.columns import safe_corr
from adtrail.operators.attribution import model_agreement
from adtrail.operators.analysis import spend_elasticity
from adtrail.operators.bronze import HeaderError, bronze_from_lines, header_line, parse_lines
from adtrail.plans.pipeline import read_raw_impressions
from adtrail.sources.landed import list_landed_files, read_landed_lines
from adtrail.sources.layers import write_layer


def test_constant_side_has_no_correlation(spark):
    df = spark.range(10_007).select(F.lit(0.1).alias("x"), F.rand(1).alias("y")).repartition(7)
    assert df.agg(safe_corr("x", "y")).first()[0] is None


def test_constant_spend_has_no_elasticity(spark):
    rows = [(f"c{c}", d, 0.1 + c / 7, True) for c in range(40) for d in range(9)]
    silver = spark.createDataFrame(rows, "campaign string, day_number int, cost double, conversion boolean").repartition(7)
    assert {r["elasticity"] for r in spend_elasticity(silver).collect()} == {None}


def test_credit_just_below_half_is_not_reached(spark):
    rows, at = [], 0
    for campaign, (touches, clicks) in enumerate([(97, 18), (89, 60), (83, 57), (79, 71), (73, 4)]):
        for i in range(touches):
            at += 1
            rows.append((at, at, "u", f"c{campaign}", i < clicks, True, "k", False, 0.5))
    silver = spark.createDataFrame(
        rows, "impression_id long, timestamp long, uid string, campaign string, click boolean, conversion boolean, conversion_id string, attribution boolean, cost double"
    )
    found = {r["model"]: r for r in model_agreement(silver).collect()}
    assert found["shapley"]["true_negatives"] == 1
    assert found["linear"]["true_negatives"] == (2 * 210 < 421)


def _line(cost: str = "0.5", last: str = "x") -> str:
    # A made-up impression in the order of the raw columns.
    return "\t".join(["10", "7", "12345678", "0", "-1", "-1", "0", "1", "-1", "-1", cost, "0.1", "-1", *["a"] * 8, last])


def test_one_carriage_return_is_dropped(spark):
    lines = [("f", 2, _line() + "\r\r"), ("f", 3, _line() + "\r"), ("f", 4, _line(cost="1\r"))]
    found = {r["line_no"]: r for r in parse_lines(spark.createDataFrame(lines, "file_path string, line_no long, line string")).collect()}
    assert (found[2]["cat9"], found[3]["cat9"]) == ("x\r", "x")
    assert found[4]["reason"] == "unparsable cost"


def test_file_names_with_spaces_and_percent_signs(spark, tmp_path):
    for name in ("day 1/a+b.tsv", "day%201/c.tsv", "day_2/é.tsv"):
        path = tmp_path / "landing" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(f"{header_line()}\n{_line()}\n")
    root = str(tmp_path / "landing")
    assert read_raw_impressions(spark, root).count() == 3
    paths = {r["file_path"] for r in list_landed_files(spark, root).collect()}
    assert paths == {r["file_path"] for r in read_landed_lines(spark, root).collect()}
    assert any(p.endswith("/day 1/a+b.tsv") for p in paths) and any(p.endswith("/day%201/c.tsv") for p in paths)


def test_listed_file_without_lines_stops_the_load(spark):
    lines = spark.createDataFrame([("a.tsv", 1, header_line()), ("a.tsv", 2, _line())], "file_path string, line_no long, line string")
    files = spark.createDataFrame([("a.tsv",), ("empty.tsv",)], "file_path string")
    with pytest.raises(HeaderError, match="empty.tsv"):
        bronze_from_lines(lines, files)


def test_layers_never_replace_stored_data(spark, tmp_path):
    path = write_layer(spark.range(3), str(tmp_path / "a layer"))
    with pytest.raises(AnalysisException):
        write_layer(spark.range(1), path)
    assert spark.read.parquet(path).count() == 3
