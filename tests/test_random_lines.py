"""The bronze loader on random, damaged lines against its SQL statement.

The lines are made up for the test from a seeded generator, with fields
that are borderline to parse: signs, exponents, leading dots, fractions in
whole-number columns, numbers too large for their type, empty fields,
carriage returns and wrong field counts.
"""

from __future__ import annotations

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from adtrail.operators.bronze_sql import LOADED_BRONZE_SQL, REJECTED_LINES_SQL
from adtrail.plans import jobs
from adtrail.schemas import RAW_COLUMNS, RAW_HEADER
from tests.compare import assert_same_rows

WHOLE = ["0", "1", "-1", "+12", "007", "1.0", "12a", "", "99999999999", "99999999999999999999", " 5"]
DECIMAL = ["0.5", "1e3", ".5", "5.", "-0.25", "+2", "n/a", "", "1.2.3", "NaN", "1E-2"]
TEXT = ["abc", "", " padded", "x y"]
WHOLE_COLUMNS = {"timestamp", "conversion", "conversion_timestamp", "attribution", "click",
                 "click_pos", "click_nb", "time_since_last_click"}
DECIMAL_COLUMNS = {"cost", "cpo"}


def _field(rnd: random.Random, col: str) -> str:
    if col in WHOLE_COLUMNS:
        return rnd.choice(WHOLE) if rnd.random() < 0.15 else str(rnd.randrange(-1, 50))
    if col in DECIMAL_COLUMNS:
        return rnd.choice(DECIMAL) if rnd.random() < 0.15 else str(rnd.randrange(0, 64) / 64)
    return rnd.choice(TEXT) if rnd.random() < 0.2 else f"v{rnd.randrange(10)}"


def _lines(seed: int) -> tuple[list[tuple], list[tuple]]:
    rnd = random.Random(seed)
    files = ["landing/b/f2.tsv", "landing/a/f1.tsv", "landing/a/notes.txt", "landing/x.csv"]
    lines = []
    for path in files:
        lines.append((path, 1, RAW_HEADER + ("\r" if rnd.random() < 0.5 else "")))
        for no in range(2, 150):
            fields = [_field(rnd, c) for c in RAW_COLUMNS]
            r = rnd.random()
            if r < 0.03:
                fields = fields[:-1]
            elif r < 0.05:
                fields = fields + ["extra"]
            text = "\t".join(fields)
            if rnd.random() < 0.03:
                text = ""
            if rnd.random() < 0.1:
                text += "\r"
            lines.append((path, no, text))
    return lines, [(f,) for f in files]


@pytest.fixture(scope="module", params=[3, 4])
def lines_dir(request, tmp_path_factory):
    lines, files = _lines(request.param)
    folder = tmp_path_factory.mktemp(f"lines{request.param}")
    pq.write_table(
        pa.table({
            "file_path": pa.array([r[0] for r in lines], pa.string()),
            "line_no": pa.array([r[1] for r in lines], pa.int64()),
            "line": pa.array([r[2] for r in lines], pa.string()),
        }),
        str(folder / "log_lines.parquet"),
    )
    pq.write_table(pa.table({"file_path": pa.array([r[0] for r in files], pa.string())}),
                   str(folder / "log_files.parquet"))
    return str(folder)


def test_loaded_rows(spark, lines_dir):
    n = assert_same_rows(jobs.load_bronze(spark, lines_dir), LOADED_BRONZE_SQL, lines_dir, ["impression_id"])
    assert n > 100


def test_rejected_lines(spark, lines_dir):
    n = assert_same_rows(jobs.rejected_lines(spark, lines_dir), REJECTED_LINES_SQL, lines_dir)
    assert n > 10
