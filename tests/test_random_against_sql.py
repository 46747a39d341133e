"""Every SQL-backed silver and bronze query on random, awkward rows.

The rows are made up for the test from a seeded generator: NULL users,
campaigns, costs and timestamps, ties, repeated rows, shared conversion
ids, cpo of -1, attribution without conversion, zero and negative cost.
"""

from __future__ import annotations

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from adtrail.plans import jobs
from adtrail.schemas import BRONZE_SCHEMA
from tests.compare import assert_same_rows
from tests.test_analyses_against_sql import CASES as ANALYSIS_CASES
from tests.test_layers_against_sql import CASES as LAYER_CASES

ARROW_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string()}


def _rows(seed: int) -> list[tuple]:
    rnd = random.Random(seed)
    users = [None, " u1", "u1", "u2"] + [f"u{i}" for i in range(3, 40)]
    out = []
    for i in range(1, 1501):
        uid = rnd.choice(users)
        ts = None if rnd.random() < 0.01 else rnd.randrange(0, 31 * 48) * 1800
        campaign = None if rnd.random() < 0.02 else rnd.choice(["c1", "c2", "c3", "c4", "c5", "c6"])
        conv = int(rnd.random() < 0.3)
        cid = rnd.choice(["k1", "k2", "k3", "k4", "k5", "k6", "k7"]) if conv else "-1"
        attr = int((conv and rnd.random() < 0.4) or rnd.random() < 0.02)
        click = int(rnd.random() < 0.25)
        cost = rnd.choice([None, 0.0, -0.25, 0.125, 0.25, 0.5, 0.75, 1.0])
        cpo = rnd.choice([-1.0, 0.0625, 0.125, 0.25, 0.5])
        conv_ts = (ts or 0) + rnd.randrange(-3, 40) * 3600 if conv else -1
        pos = rnd.randrange(0, 7) if conv and click else -1
        row = (
            i, ts, uid, campaign, conv, conv_ts, cid, attr, click, pos,
            rnd.randrange(0, 5) if conv else -1, cost, cpo, rnd.choice([-1, 60, 3600]),
        ) + tuple(rnd.choice(["a", "b", None]) for _ in range(9))
        out.append(row)
        if rnd.random() < 0.05:
            out.append((i + 100_000,) + row[1:])
    return out


@pytest.fixture(scope="module", params=[7, 8])
def random_dir(request, tmp_path_factory):
    rows = _rows(request.param)
    fields = [(f.name, ARROW_TYPES[f.dataType.simpleString()]) for f in BRONZE_SCHEMA.fields]
    table = pa.table(
        {name: pa.array([r[i] for r in rows], type=t) for i, (name, t) in enumerate(fields)}
    )
    folder = tmp_path_factory.mktemp(f"random{request.param}")
    pq.write_table(table, str(folder / "impressions.parquet"))
    return str(folder)


CASES = [c for c in LAYER_CASES + ANALYSIS_CASES]


@pytest.mark.parametrize("name,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_random_rows(spark, random_dir, name, sql, keys):
    assert_same_rows(getattr(jobs, name)(spark, random_dir), sql, random_dir, keys)
