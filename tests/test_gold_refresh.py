"""Tables kept current file by file equal those built from all files at once."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from adtrail.operators.bronze import HeaderError
from adtrail.operators.bronze_sql import LOADED_BRONZE_SQL
from adtrail.operators.cleaning import clean_impressions
from adtrail.operators.journeys import user_journeys
from adtrail.plans import refresh
from adtrail.plans.refresh import LiveTables
from adtrail.schemas import RAW_COLUMNS
from adtrail.sources.layers import read_table
from tests.compare import assert_rows, duckdb_rows


def landed(*files):
    """Made-up log files: lists of ``(timestamp, user, campaign)`` become lines with their header."""
    rows = []
    for i, touches in enumerate(files):
        lines = ["\t".join(RAW_COLUMNS)]
        for at, user, campaign in touches:
            values = {"timestamp": at, "uid": user, "campaign": campaign, "cost": 0.5, "conversion_id": -1}
            lines.append("\t".join(str(values.get(c, 0)) for c in RAW_COLUMNS))
        rows += [(f"landing/{i} day.tsv", n, line) for n, line in enumerate([*lines, "cut\tshort"], 1)]
    return rows


FILES = [
    [(10, "a", "x"), (20, "b", "x"), (5, "", "y"), (30, "a", "y")],
    [(15, "a", "z"), (40, "c", "x"), (40, "c", "x")],  # one touch of a arrives late
    [(50, "", "x"), (60, "d ", "x")],
]


def tables_of(spark, rows):
    lines = spark.createDataFrame(rows, "file_path string, line_no long, line string")
    return lines, lines.select("file_path").distinct().withColumn("arrived_at", F.to_timestamp(F.lit("2024-01-01")))


def assert_current(tables, impressions):
    """Both tables hold exactly what a build from all applied ``impressions`` gives."""
    expected = clean_impressions(impressions)
    found = tables.silver()
    assert_rows(found.select(expected.columns), expected.columns, [tuple(r) for r in expected.collect()])
    journeys = user_journeys(expected)
    assert_rows(tables.journeys().select(journeys.columns), journeys.columns, [tuple(r) for r in journeys.collect()])


def bronze_of(silver):
    """Raw columns again from silver rows, so that a build can start from them."""
    flags = {c: F.col(c).cast("int") for c in ("click", "conversion", "attribution")}
    return silver.withColumns(flags).withColumnRenamed("cost_per_order_predicted", "cpo")


@pytest.mark.parametrize("rewrite_every", [2, 64])
def test_each_file_and_a_stop(spark, tmp_path, monkeypatch, rewrite_every):
    monkeypatch.setattr(refresh, "REWRITE_EVERY", rewrite_every)
    tables = LiveTables(spark, str(tmp_path / "live"))
    rows, counts = landed(*FILES), []
    for n in range(1, len(FILES) + 1):
        lines, files = tables_of(spark, [r for r in rows if int(r[0].split("/")[1][0]) < n])
        if n == 2:  # a run that stops before its record is written changes nothing
            with monkeypatch.context() as patch:
                patch.setattr(LiveTables, "_write", stop_after_journeys(LiveTables._write))
                with pytest.raises(KeyboardInterrupt):
                    refresh.refresh(tables, lines, files)
            assert tables.applied().count() == 1
            assert_current(tables, bronze_of(tables.silver()))
        refresh.refresh(tables, lines, files)
        found = refresh.refresh(tables, lines, files)  # nothing is applied twice
        assert tables.silver().count() == sum(map(len, FILES[:n]))
        assert_current(tables, bronze_of(tables.silver()))
        assert tables.journeys().count() == found.agg(F.max("journeys")).first()[0]
        counts = [tuple(r)[1:] for r in found.orderBy("batch").collect()]
    assert counts == [(1, 4, 4, 3, 3, 3), (2, 3, 3, 2, 1, 4), (3, 2, 2, 2, 1, 5)]


def stop_after_journeys(write):
    def stopping(self, df, table, attempt):
        found = write(self, df, table, attempt)
        if table == "user_journeys":
            raise KeyboardInterrupt
        return found

    return stopping


def test_waiting_files_are_written_together_and_recorded_one_by_one(spark, tmp_path, monkeypatch):
    tables, written, states = LiveTables(spark, str(tmp_path / "live")), [], []
    write, record = LiveTables._write, refresh.write_layer

    def writing(self, df, table, attempt):
        written.append(table)
        return write(self, df, table, attempt)

    def recording(df, path, **mode):
        if path.endswith("/applied") and states and not stopped:
            stopped.append(True)
            raise KeyboardInterrupt
        record(df, path, **mode)
        if path.endswith("/applied"):
            assert_current(tables, bronze_of(tables.silver()))
            states.append((tables.silver().count(), tables.journeys().count()))
        return path

    stopped = []
    monkeypatch.setattr(LiveTables, "_write", writing)
    monkeypatch.setattr(refresh, "write_layer", recording)
    lines, files = tables_of(spark, landed(*FILES, FILES[1]))
    with pytest.raises(KeyboardInterrupt):
        refresh.refresh(tables, lines, files)
    assert written == ["silver", "user_journeys"] and states == [(4, 3)]
    found = refresh.refresh(tables, lines, files)
    assert written == ["silver", "user_journeys"] * 2 and states == [(4, 3), (7, 4), (9, 5), (12, 5)]
    counts = [tuple(r)[1:] for r in found.orderBy("batch").collect()]
    assert counts == [(1, 4, 4, 3, 3, 3), (2, 3, 3, 2, 1, 4), (3, 2, 2, 2, 1, 5), (4, 3, 3, 2, 0, 5)]


def test_files_before_a_wrong_header_are_applied(spark, tmp_path):
    rows = [(p, n, "wrong" if p.startswith("landing/2") and n == 1 else line) for p, n, line in landed(*FILES, FILES[1])]
    tables = LiveTables(spark, str(tmp_path / "live"))
    with pytest.raises(HeaderError, match="landing/2 day.tsv"):
        refresh.refresh(tables, *tables_of(spark, rows))
    assert [r["file_path"] for r in tables.applied().orderBy("batch").collect()] == ["landing/0 day.tsv", "landing/1 day.tsv"]


def test_delivered_files(spark, mid_dir, tmp_path):
    lines, files = read_table(spark, mid_dir, "log_lines"), read_table(spark, mid_dir, "log_files")
    tables = LiveTables(spark, str(tmp_path / "live"))
    found = refresh.refresh(tables, lines, files).orderBy("batch").collect()
    assert [r["file_path"] for r in found] == [
        r["file_path"] for r in files.where("file_path LIKE '%.tsv'").orderBy("arrived_at", "file_path").collect()
    ]
    assert_current(tables, bronze_of(tables.silver()))
    total = 0
    for r in found:
        total += r["new_users"]
        assert r["journeys"] == total and r["accepted_lines"] >= r["silver_rows"] >= r["updated_users"]
    assert tables.journeys().count() == total
    _, loaded = duckdb_rows("SELECT count(*) FROM (" + LOADED_BRONZE_SQL + ")", mid_dir)
    assert sum(r["accepted_lines"] for r in found) == loaded[0][0]
