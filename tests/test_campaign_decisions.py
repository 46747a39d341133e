"""Budgets, reach, common sequences, the conversion curve and live credit against plain Python."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from adtrail.operators.attribution import attributed_conversions
from adtrail.operators.budgets import best_shares, optimal_budgets
from adtrail.operators.conversion_curve import conversion_curve
from adtrail.operators.reach import campaign_reach, daily_reach
from adtrail.operators.sequences import frequent_campaign_sequences
from adtrail.plans import jobs
from adtrail.streaming.live_attribution import live_credit, start_live_attribution
from tests.compare import assert_rows
from tests.conftest import data_dir


@pytest.mark.parametrize("seed", range(20))
def test_no_shift_between_two_campaigns_helps(seed):
    rng = np.random.default_rng(seed)
    n = 12
    spend, conversions = rng.uniform(1, 50, n), rng.integers(0, 40, n).astype(float)
    exponent = np.clip(rng.normal(0.6, 0.5, n), 0, 1)
    conversions[:2], spend[:2], exponent[:2] = 30, 10, 1  # a tie at a steady return
    multiple = best_shares(spend, conversions, exponent, 0.5)
    budget = spend * multiple
    assert budget.sum() == pytest.approx(spend.sum(), rel=1e-9)
    assert multiple.min() >= 0.5 - 1e-9 and multiple.max() <= 1.5 + 1e-9 and multiple[0] == multiple[1]

    def brings(x):
        return (conversions * (x / spend) ** exponent).sum()

    assert brings(budget) >= brings(spend) - 1e-9
    for a in range(n):
        for b in range(n):
            step = min(1e-3, budget[a] - spend[a] * 0.5, spend[b] * 1.5 - budget[b])
            if a != b and step > 0:
                moved = budget.copy()
                moved[a], moved[b] = moved[a] - step, moved[b] + step
                assert brings(moved) <= brings(budget) + 1e-9


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_budgets_of_all_campaigns(spark, folder):
    silver = jobs.silver(spark, data_dir(folder))
    rows = optimal_budgets(silver).collect()
    assert len(rows) == silver.select("campaign").distinct().count()
    assert sum(r["proposed_budget"] for r in rows) == pytest.approx(sum(r["spend"] for r in rows), rel=1e-9)
    assert sum(r["expected_conversions"] for r in rows) > sum(r["credited_conversions"] for r in rows)


def test_reach_within_five_percent(spark, mid_dir):
    silver = jobs.silver(spark, mid_dir)
    users, impressions = defaultdict(set), Counter()
    touches = silver.select("campaign", "day_number", "uid").collect()
    end = max(r["day_number"] for r in touches)
    for r in touches:
        for day in range(r["day_number"], min(r["day_number"] + 6, end) + 1):
            for key in ((r["campaign"], day), (None, day)):
                impressions[key] += 1
                users[key] |= {r["uid"]} - {None}
    found = {(r["campaign"], r["last_day"]): r for r in campaign_reach(daily_reach(silver.unionAll(silver))).collect()}
    assert found.keys() == impressions.keys()
    for key, r in found.items():
        assert r["impressions"] == 2 * impressions[key]
        assert r["reach"] == pytest.approx(len(users[key]), rel=0.05)


def journeys_of(silver):
    found = defaultdict(list)
    for r in silver.where("conversion_id IS NOT NULL").orderBy("timestamp", "impression_id").collect():
        found[r["conversion_id"]].append(r["campaign"])
    return found


@pytest.mark.parametrize("support", [0.05, 0.25])
def test_common_sequences(spark, support):
    """Made-up journeys over a few campaigns, some with returns and repeated touches."""
    rng = np.random.default_rng(8)
    rows = [(i, i, str(i % 40) if i % 7 else None, str(c)) for i, c in enumerate(rng.choice(list("aaabbcde"), 260))]
    silver = spark.createDataFrame(rows, "impression_id long, timestamp long, conversion_id string, campaign string")
    journeys = journeys_of(silver)
    held = Counter()
    for steps in journeys.values():
        steps = [c for i, c in enumerate(steps) if not i or steps[i - 1] != c]
        held.update({s for n in range(2, len(steps) + 1) for s in combinations(steps, n)})
    expected = [(" -> ".join(s), len(s), n, n / len(journeys)) for s, n in held.items() if n > support * len(journeys)]
    assert expected
    assert_rows(frequent_campaign_sequences(silver, support), ["sequence", "length", "conversions", "support"], expected)
    assert frequent_campaign_sequences(silver.where("conversion_id IS NULL")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_conversion_curve(spark, folder):
    silver = jobs.silver(spark, data_dir(folder))
    users, end = defaultdict(lambda: [math.inf, None]), 0
    for r in silver.select("uid", "timestamp", "conversion", "conversion_timestamp").collect():
        user = users[r["uid"]]
        user[0], end = min(user[0], r["timestamp"]), max(end, r["timestamp"])
        if r["conversion"] and r["conversion_timestamp"] is not None:
            user[1] = max(user[1] or 0, r["conversion_timestamp"])
    times = [(max((at if at is not None and at <= end else end) - first, 0), at is not None and at <= end) for first, at in users.values()]
    converted, all_times = Counter(t for t, c in times if c), sorted(t for t, _ in times)
    expected, share, done = [], 1.0, set()
    for hours in range(math.ceil(max(all_times) / 3600) + 1):
        for t in sorted(t for t in converted if t <= hours * 3600 and t not in done):
            share *= 1 - converted[t] / sum(x >= t for x in all_times)
            done.add(t)
        by_now = sum(n for t, n in converted.items() if t <= hours * 3600)
        expected.append((hours, by_now, sum(t > hours * 3600 for t in all_times), 1 - share))
    assert_rows(conversion_curve(silver), ["hours", "converted_users", "waiting_users", "converted_share"], expected, ["hours"])
    assert conversion_curve(silver.limit(0)).count() == 0


def test_live_credit_equals_batch_credit(spark, odd_dir, tmp_path):
    """Rows arrive shuffled in several files, with a stop after each; one batch runs twice."""
    bronze = jobs.impressions(spark, odd_dir)
    landing, facts, checkpoint = (str(tmp_path / n) for n in ("landing", "facts", "checkpoint"))
    seen = None
    for part in range(3):
        arrived = bronze.where(F.pmod(F.xxhash64("impression_id"), F.lit(3)) == part)
        arrived.repartition(2).write.mode("append").parquet(landing)
        seen = arrived if seen is None else seen.unionAll(arrived)
        start_live_attribution(spark, landing, facts, checkpoint, available_now=True, max_files_per_trigger=1).awaitTermination()
        if part == 1:  # the last batch wrote its facts but not its end
            last = max((tmp_path / "checkpoint" / "commits").glob("[0-9]*"), key=lambda p: int(p.name))
            last.unlink()
            last.with_name(f".{last.name}.crc").unlink()
        models = attributed_conversions(jobs.cleaning.clean_impressions(seen)).groupBy("journey_id", "campaign")
        expected = models.pivot("model", ["first_touch", "last_touch", "linear", "shapley"]).agg(F.sum("credit"))
        found = live_credit(spark, facts)
        assert_rows(found.drop("touches"), found.drop("touches").columns, [tuple(r) for r in expected.collect()], ["journey_id", "campaign"])
