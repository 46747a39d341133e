"""Scores of later impressions: good enough to bid by, and blind to the future."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from adtrail.operators.propensity import CUT, conversion_propensity
from adtrail.plans import jobs
from tests.conftest import data_dir


def log_loss(outcome, probability):
    return -np.mean(np.where(outcome, np.log(probability), np.log(1 - probability)))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quality(spark, folder):
    silver = jobs.silver(spark, data_dir(folder))
    past = silver.where(F.col("timestamp") < CUT)
    known = past.where(F.col("conversion") & (F.col("conversion_timestamp") < CUT)).count() / past.count()
    found = conversion_propensity(silver).toPandas()
    expected = silver.where(F.col("timestamp") >= CUT).select("impression_id", "conversion").toPandas()
    assert sorted(zip(found.impression_id, found.conversion)) == sorted(zip(expected.impression_id, expected.conversion))
    outcome, score = found.conversion.to_numpy(bool), found.predicted_conversion.to_numpy()
    assert ((0 < score) & (score < 1)).all()
    ranks = found.predicted_conversion.rank().to_numpy()
    n = outcome.sum()
    better = (ranks[outcome].sum() - n * (n + 1) / 2) / (n * (len(found) - n))
    assert better > 0.65
    assert log_loss(outcome, score) < log_loss(outcome, known) - 0.01


def test_the_future_changes_no_score(spark, mid_dir):
    silver = jobs.silver(spark, mid_dir)
    later = CUT + 4 * 86400
    # Made up: every outcome after the cut is turned round, and the last days are missing.
    future = F.col("conversion_timestamp") >= CUT
    changed = silver.where(F.col("timestamp") < later).withColumns({
        "conversion": F.when(F.col("timestamp") >= CUT, ~F.col("conversion")).otherwise(F.col("conversion") & ~F.coalesce(future, F.lit(False))),
        "attribution": F.lit(True), "conversion_id": F.lit("7"), "click_nb": F.lit(3), "cost_per_order_actual": F.lit(9.0),
        "conversion_timestamp": F.when(F.col("timestamp") >= CUT, F.lit(5)).otherwise(F.col("conversion_timestamp")),
    })
    before = {r["impression_id"]: r["predicted_conversion"] for r in conversion_propensity(silver).collect()}
    after = conversion_propensity(changed).collect()
    assert len(after) > 1000
    for r in after:
        assert r["predicted_conversion"] == pytest.approx(before[r["impression_id"]], rel=1e-6)


@pytest.mark.parametrize(("keep", "share"), [("NOT conversion", lambda n: 0.5 / (n + 1)), ("false", lambda n: 0.5)])
def test_nothing_to_learn_from(spark, small_dir, keep, share):
    silver = jobs.silver(spark, small_dir).where(f"timestamp >= {CUT} OR {keep}")
    n = silver.where(F.col("timestamp") < CUT).count()
    scores = conversion_propensity(silver).select("predicted_conversion").distinct().collect()
    assert [r[0] for r in scores] == [pytest.approx(share(n))]
