"""The streaming ingest lands every accepted line exactly once across
restarts, including a batch that ran but was not committed."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from adtrail.operators.bronze_sql import LOADED_BRONZE_SQL
from adtrail.sources.layers import read_table
from adtrail.streaming.ingest import read_ingested_bronze, start_bronze_ingest
from tests.compare import duckdb_rows
from tests.landing import write_landing


def _run(spark, landing, out, per_batch=1000):
    q = start_bronze_ingest(
        spark,
        landing,
        os.path.join(out, "bronze"),
        os.path.join(out, "rejects"),
        os.path.join(out, "checkpoint"),
        available_now=True,
        max_files_per_trigger=per_batch,
    )
    q.awaitTermination()


@pytest.mark.parametrize("per_batch", [1000, 1])
def test_ingest_survives_restarts_and_a_lost_commit(spark, mid_dir, per_batch):
    lines = read_table(spark, mid_dir, "log_lines")
    tsv = sorted(r[0] for r in lines.select("file_path").distinct().collect() if r[0].endswith(".tsv"))
    assert len(tsv) >= 2
    root = tempfile.mkdtemp(prefix="adtrail-stream-")
    landing, out = os.path.join(root, "landing_root"), os.path.join(root, "out")

    write_landing(lines.where(F.col("file_path") == tsv[0]), landing)
    _run(spark, landing, out, per_batch)
    for p in tsv[1:]:
        write_landing(lines.where(F.col("file_path") == p), landing)
    _run(spark, landing, out, per_batch)

    # Drop the last commit marker: the batch wrote its output, but the
    # stream must treat it as unfinished and replay it on restart.
    commits = os.path.join(out, "checkpoint", "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    os.remove(os.path.join(commits, last))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    _run(spark, landing, out, per_batch)

    got = read_ingested_bronze(spark, os.path.join(out, "bronze"))
    rows = got.select(
        F.regexp_replace("source_file", "^.*/landing_root/", "").alias("f"), "source_line", "impression_id"
    ).collect()
    keys = [(r["f"], r["source_line"]) for r in rows]
    assert len(keys) == len(set(keys))
    assert len({r["impression_id"] for r in rows}) == len(rows)
    _, expected = duckdb_rows("SELECT count(*) FROM (" + LOADED_BRONZE_SQL + ")", mid_dir)
    assert len(rows) == expected[0][0]
