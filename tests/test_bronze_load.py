"""Landed text to bronze: parsing, rejection, dense ids, headers and files."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from adtrail.operators import bronze as bronze_ops
from adtrail.operators.bronze_sql import LOADED_BRONZE_SQL, REJECTED_LINES_SQL
from adtrail.plans import jobs, pipeline
from adtrail.schemas import RAW_HEADER
from adtrail.sources.landed import read_landed_lines
from adtrail.sources.layers import read_table
from tests.compare import assert_same_rows, duckdb_rows
from tests.conftest import data_dir
from tests.landing import write_landing


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_load_bronze_matches_sql(spark, folder):
    d = data_dir(folder)
    assert_same_rows(jobs.load_bronze(spark, d), LOADED_BRONZE_SQL, d, ["impression_id"])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rejected_lines_match_sql(spark, folder):
    d = data_dir(folder)
    assert_same_rows(jobs.rejected_lines(spark, d), REJECTED_LINES_SQL, d)


def test_ids_do_not_depend_on_block_size(spark, mid_dir):
    lines = read_table(spark, mid_dir, "log_lines")
    files = read_table(spark, mid_dir, "log_files")
    big, _ = bronze_ops.bronze_from_lines(lines, files)
    tiny, _ = bronze_ops.bronze_from_lines(lines, files, block_lines=7)
    assert sorted(map(tuple, big.collect())) == sorted(map(tuple, tiny.collect()))
    ids = [r[0] for r in tiny.select("impression_id").collect()]
    assert sorted(ids) == list(range(1, len(ids) + 1))


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_path string, line_no long, line string")


def _files(spark, paths):
    return spark.createDataFrame([(p,) for p in paths], "file_path string")


GOOD_ROW = "\t".join(
    ["10", "u1", "c1", "1", "99", "k1", "1", "1", "0", "2", "0.5", "0.25", "-1"] + ["x"] * 9
)


def test_parsing_rules_on_hand_made_lines(spark):
    rows = [
        ("a.tsv", 1, RAW_HEADER + "\r"),
        ("a.tsv", 2, GOOD_ROW + "\r"),
        ("a.tsv", 3, ""),
        ("a.tsv", 4, GOOD_ROW.replace("0.5", "n/a")),
        ("a.tsv", 5, "\t".join(GOOD_ROW.split("\t")[:21])),
        ("a.tsv", 6, GOOD_ROW.replace("\tu1\t", "\t\t")),
        ("a.tsv", 7, GOOD_ROW.replace("10\t", "1.5\t", 1)),
        ("b.tsv", 1, RAW_HEADER),
        ("b.tsv", 2, GOOD_ROW),
        ("notes.txt", 1, "ignored"),
    ]
    table, rejects = bronze_ops.bronze_from_lines(
        _lines(spark, rows), _files(spark, ["a.tsv", "b.tsv", "notes.txt"])
    )
    got = {r["impression_id"]: r for r in table.collect()}
    assert sorted(got) == [1, 2, 3]
    assert got[1]["uid"] == "u1" and got[1]["cost"] == 0.5 and got[1]["cat9"] == "x"
    assert got[2]["uid"] is None
    reasons = {r["line_no"]: r["reason"] for r in rejects.where(F.col("file_path") == "a.tsv").collect()}
    assert reasons == {
        3: "empty line",
        4: "unparsable cost",
        5: "expected 22 fields, got 21",
        7: "unparsable timestamp",
    }


def test_csv_used_only_without_tsv(spark):
    rows = [("x/p.csv", 1, RAW_HEADER), ("x/p.csv", 2, GOOD_ROW)]
    table, _ = bronze_ops.bronze_from_lines(_lines(spark, rows), _files(spark, ["x/p.csv"]))
    assert table.count() == 1


def test_missing_data_files_fail(spark):
    with pytest.raises(bronze_ops.NoDataFilesError):
        bronze_ops.bronze_from_lines(
            _lines(spark, [("r.txt", 1, "hello")]), _files(spark, ["r.txt"])
        )


def test_bad_header_fails(spark):
    rows = [("a.tsv", 1, RAW_HEADER.replace("uid", "user")), ("a.tsv", 2, GOOD_ROW)]
    with pytest.raises(bronze_ops.HeaderError):
        bronze_ops.bronze_from_lines(_lines(spark, rows), _files(spark, ["a.tsv"]))


def test_file_reader_numbers_lines_exactly(spark, mid_dir):
    root = tempfile.mkdtemp(prefix="adtrail-landing-")
    lines = read_table(spark, mid_dir, "log_lines")
    write_landing(lines, root)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        read = read_landed_lines(spark, root)
        prefix = "file:" + root + "/"
        rel = read.select(
            F.regexp_replace("file_path", "^file:(//)?" + root + "/", "").alias("file_path"),
            "line_no",
            "line",
        )
        got = sorted(map(tuple, rel.collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    expected = sorted(map(tuple, lines.collect()))
    assert prefix and got == expected


def test_pipeline_from_files_matches_lines(spark, mid_dir):
    root = tempfile.mkdtemp(prefix="adtrail-landing-")
    write_landing(read_table(spark, mid_dir, "log_lines"), os.path.join(root, "in"))
    out = os.path.join(root, "out")
    row = pipeline.run_pipeline(spark, os.path.join(root, "in"), out).first()
    _, expected = duckdb_rows(LOADED_BRONZE_SQL, mid_dir)
    assert row["total_rows"] == len(expected)
    silver = spark.read.parquet(row["silver_path"])
    journeys = spark.read.parquet(row["user_journeys_path"])
    touch = spark.read.parquet(row["campaign_touchpoints_path"])
    assert touch.count() == silver.count()
    assert journeys.agg(F.sum("total_impressions")).first()[0] == silver.count()
    for p in ["bronze_path", "report_path", "silver_path"]:
        assert os.path.exists(row[p])


def test_comma_separated_export(spark):
    comma = ",".join(GOOD_ROW.split("\t"))
    rows = [("e/x.csv", 1, bronze_ops.header_line(",")), ("e/x.csv", 2, comma)]
    table, rejects = bronze_ops.bronze_from_lines(_lines(spark, rows), _files(spark, ["e/x.csv"]), sep=",")
    assert table.count() == 1 and rejects.count() == 0
    assert table.first()["cpo"] == 0.25


def test_read_raw_impressions_single_file(spark, mid_dir):
    root = tempfile.mkdtemp(prefix="adtrail-landing-")
    lines = read_table(spark, mid_dir, "log_lines")
    paths = write_landing(lines, root)
    tsv = sorted(p for p in paths if p.endswith(".tsv"))[0]
    got = pipeline.read_raw_impressions(spark, os.path.join(root, tsv))
    body = lines.where((F.col("file_path") == tsv) & (F.col("line_no") > 1))
    assert 0 < got.count() <= body.count()
    assert sorted(r[0] for r in got.select("impression_id").collect()) == list(range(1, got.count() + 1))
