"""Chunked and plain plans give identical rows on awkward random input.

The rows are made up for the test from a seeded generator: few distinct
timestamps (many ties, also across chunk edges), a NULL user, NULL
campaigns, missing timestamps, repeated rows and a few very large users.
"""

from __future__ import annotations

import math
import random

import pytest

from adtrail.operators import cleaning, journeys, paths, touchpoints
from adtrail.schemas import BRONZE_SCHEMA


def _rows(seed: int) -> list[tuple]:
    rnd = random.Random(seed)
    users = ["big-a", "big-b", None] + [f"u{i}" for i in range(30)]
    weights = [30, 20, 8] + [1] * 30
    out = []
    for i in range(1, 1201):
        uid = rnd.choices(users, weights)[0]
        ts = None if rnd.random() < 0.01 else rnd.randrange(0, 200) * 600
        campaign = None if rnd.random() < 0.03 else rnd.choice(["A", "B", "C", "D"])
        converted = rnd.random() < 0.3
        cid = f"k{rnd.randrange(40)}" if converted else "-1"
        click = int(rnd.random() < 0.2)
        row = (
            i, ts, uid, campaign, int(converted), (ts or 0) + 5000 if converted else -1, cid,
            int(converted and rnd.random() < 0.3), click, -1, -1, 0.5, 0.25, -1,
        ) + ("x",) * 9
        out.append(row)
        if rnd.random() < 0.05:
            out.append((i + 100_000,) + row[1:])
    return out


def _sorted(df, key: str) -> list[tuple]:
    rows = [tuple(r) for r in df.collect()]
    idx = df.columns.index(key)
    return sorted(rows, key=lambda r: (r[idx] is None, str(r[idx])))


def _equal(a: list[tuple], b: list[tuple]) -> None:
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for p, q in zip(x, y):
            if isinstance(p, float) and isinstance(q, float):
                assert math.isclose(p, q, rel_tol=1e-12, abs_tol=1e-12), (x, y)
            else:
                assert p == q, (x, y)


@pytest.mark.parametrize("seed", [1, 2])
def test_chunked_equals_plain(spark, seed):
    bronze = spark.createDataFrame(_rows(seed), BRONZE_SCHEMA)
    silver = cleaning.clean_impressions(bronze)
    cases = [
        (journeys.user_journeys, "uid", {"hot_rows": 50, "chunk_rows": 13}),
        (touchpoints.campaign_touchpoints, "impression_id", {"hot_rows": 50, "chunk_rows": 13}),
        (paths.conversion_paths, "conversion_id", {"hot_rows": 20, "chunk_rows": 4}),
    ]
    for op, key, params in cases:
        plain = _sorted(op(silver), key)
        chunked = _sorted(op(silver, **params), key)
        _equal(plain, chunked)


@pytest.mark.parametrize("seed", [1, 2])
def test_random_rows_match_sql(spark, seed, tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq

    from adtrail.operators.paths_sql import CONVERSION_PATHS_SQL
    from tests import expected
    from tests.compare import assert_expected, assert_same_rows

    rows = _rows(seed)
    names = [f.name for f in BRONZE_SCHEMA.fields]
    table = pa.table({n: [r[i] for r in rows] for i, n in enumerate(names)})
    pq.write_table(table, str(tmp_path / "impressions.parquet"))
    silver = cleaning.clean_impressions(spark.createDataFrame(rows, BRONZE_SCHEMA))
    known = expected.silver_rows([dict(zip(names, r)) for r in rows])
    for hot in ({}, {"hot_rows": 50, "chunk_rows": 13}):
        assert_expected(journeys.user_journeys(silver, **hot), expected.journey_rows(known), "uid")
        assert_expected(touchpoints.campaign_touchpoints(silver, **hot), expected.touchpoint_rows(known), "impression_id")
        assert_same_rows(
            paths.conversion_paths(silver, **hot), CONVERSION_PATHS_SQL, str(tmp_path), ["conversion_id"]
        )
