"""Running totals, percentiles and cuts that are shared out over tasks."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from adtrail.functions.running import exact_percentiles, running_total
from adtrail.operators.hot_keys import find_hot_keys, with_chunks


def test_running_total_over_several_tasks(spark):
    rng = np.random.default_rng(6)
    rows = [(int(a), int(b), int(v)) for a, b, v in zip(rng.permutation(5000) % 70, range(5000), rng.integers(-5, 50, 5000))]
    df = spark.createDataFrame(rows, "a int, b int, v int").repartition(5)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        placed = running_total(df, ["a", "b"], "v", "before")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    total, expected = 0, []
    for a, b, v in sorted(rows):
        expected.append((a, b, v, total))
        total += v
    assert sorted(map(tuple, placed.collect())) == expected
    assert running_total(df.limit(0), ["a", "b"], "v", "before").count() == 0


@pytest.mark.parametrize("n", [1, 2, 7, 1000])
def test_percentiles_equal_linear_interpolation(spark, n):
    rng = np.random.default_rng(n)
    groups = {"x": rng.integers(0, 30, n) / 7, "y": rng.normal(size=2 * n)}
    rows = [(g, float(v)) for g, values in groups.items() for v in values] + [("x", None), ("z", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    quantiles = [0.0, 0.25, 0.5, 0.9, 1.0]
    found = {r["g"]: list(r)[1:] for r in exact_percentiles(df, "v", quantiles, by=["g"]).collect()}
    assert found == {g: pytest.approx(np.quantile(v, quantiles).tolist(), rel=1e-12) for g, v in groups.items()}
    whole = exact_percentiles(df, "v", quantiles).collect()
    assert [list(r) for r in whole] == [pytest.approx(np.quantile(np.concatenate(list(groups.values())), quantiles).tolist(), rel=1e-12)]
    assert [tuple(r) for r in exact_percentiles(df.where("g = 'z'"), "v", [0.5]).collect()] == [(None,)]


def test_a_burst_of_one_user_is_cut_by_rows(spark):
    """One user with nearly all touches in the same second, and the NULL user."""
    touches = spark.range(3000).select(
        F.col("id").alias("impression_id"),
        F.when(F.col("id") < 10, F.col("id") * 1000).otherwise(50_000).alias("timestamp"),
        F.when(F.col("id") % 3 > 0, "crawler").alias("uid"),
    ).unionAll(spark.createDataFrame([(5000, 1, "a"), (5001, None, "crawler")], "a long, b long, c string"))
    hot = find_hot_keys(touches, "uid", hot_rows=500, chunk_rows=200)
    rows = with_chunks(touches, "uid", hot)
    sizes = rows.groupBy("uid", "_chunk", "_is_hot").agg(
        F.count("*").alias("n"), F.min("impression_id").alias("lo"), F.max("impression_id").alias("hi")
    ).orderBy("uid", "_chunk").collect()
    assert rows.count() == 3002
    assert max(r["n"] for r in sizes) == 200
    assert {(r["uid"], r["_is_hot"]) for r in sizes} == {("a", False), ("crawler", True), (None, True)}
    for before, after in zip(sizes, sizes[1:]):
        if before["uid"] == after["uid"]:
            assert before["hi"] < after["lo"] and after["_chunk"] == before["_chunk"] + 1
