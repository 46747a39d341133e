"""Ten hand-written impressions with worked-out results, and model laws.

The ten rows are made up for the test: they exercise rounding at the half,
a timestamp tie, a repeated row, zero and negative cost, a missing cpo, a
NULL user and a touch after the conversion.
"""

from __future__ import annotations

import itertools
import math
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from adtrail.operators import attribution, cleaning, journeys, quality, touchpoints
from adtrail.plans import jobs
from adtrail.schemas import BRONZE_SCHEMA
from tests.conftest import data_dir

CATS = ["x"] * 9

# impression_id, timestamp, uid, campaign, conversion, conversion_timestamp,
# conversion_id, attribution, click, click_pos, click_nb, cost, cpo,
# time_since_last_click, cat1..cat9 (all made up)
GOLDEN = [
    (1, 0, "u1", "A", 1, 90000, "k1", 0, 0, -1, 2, 0.25, 0.5, -1),
    (2, 19800, "u1", "B", 1, 90000, "k1", 1, 1, 0, 2, 0.5, 0.25, -1),
    (3, 19800, "u1", "A", 1, 90000, "k1", 1, 1, 1, 2, 0.25, 0.75, 0),
    (4, 43200, "u2", "B", 0, -1, "-1", 0, 0, -1, -1, 1.0, 0.5, -1),
    (5, 43200, "u2", "B", 0, -1, "-1", 0, 0, -1, -1, 1.0, 0.5, -1),
    (6, 50000, "u3", "C", 0, -1, "-1", 0, 0, -1, -1, 0.0, 0.5, -1),
    (7, 60000, "u3", "C", 0, -1, "-1", 0, 0, -1, -1, -1.0, 0.5, -1),
    (8, 81000, "u4", "C", 1, 84600, "k2", 1, 0, -1, 0, 0.5, -1.0, -1),
    (9, 84600, None, "A", 0, -1, "-1", 0, 0, -1, -1, 0.25, 0.5, -1),
    (10, 259200, "u1", "C", 0, -1, "-1", 0, 0, -1, -1, 1.0, 0.5, 239400),
]


@pytest.fixture(scope="module")
def bronze(spark):
    return spark.createDataFrame([r + tuple(CATS) for r in GOLDEN], BRONZE_SCHEMA)


@pytest.fixture(scope="module")
def silver(bronze):
    return cleaning.clean_impressions(bronze)


def test_quality_report(bronze):
    row = tuple(quality.quality_report(bronze).first())
    assert row == (1, 1, 1, 10, 4, 3, 4, 3, 2, 0, 259200, 259200)


def test_silver_buckets_round_and_floor(silver):
    got = {r["impression_id"]: (r["day_number"], r["hour_of_day"], r["time_period"]) for r in silver.collect()}
    assert sorted(got) == [1, 2, 3, 4, 5, 8, 9, 10]
    assert got[1] == (0, 0, "night")
    assert got[2] == got[3] == (0, 6, "morning")
    assert got[4] == got[5] == (0, 12, "afternoon")
    assert got[8] == (1, 22, "evening")
    assert got[9] == (1, 24, "night")
    assert got[10] == (3, 0, "night")
    floor = {r[0]: tuple(r[1:]) for r in cleaning.floor_time_buckets(silver).collect()}
    assert floor[2] == (0, 5, "night") and floor[8] == (0, 22, "evening") and floor[9] == (0, 23, "night")
    assert [r[0] for r in quality.missing_days(silver).collect()] == [2]
    floor_silver = silver.drop("day_number").join(
        cleaning.floor_time_buckets(silver).select("impression_id", "day_number"), "impression_id"
    )
    assert sorted(r[0] for r in quality.missing_days(floor_silver).collect()) == [1, 2]


def test_journeys(silver):
    for hot_rows in (1_000_000, 1):
        rows = {r["uid"]: r for r in journeys.user_journeys(silver, hot_rows=hot_rows, chunk_rows=1).collect()}
        u1, u2, u4, un = rows["u1"], rows["u2"], rows["u4"], rows[None]
        assert (u1["total_impressions"], u1["total_clicks"], u1["total_cost"]) == (4, 2, 2.0)
        assert u1["campaign_sequence"] == "A|B|A|C" and u1["click_sequence"] == "0|1|1|0"
        assert u1["time_gaps_seconds"] == "0|19800|0|239400"
        assert u1["conversion_ids"] == "k1" and u1["time_to_conversion_seconds"] == 90000
        assert (u1["actual_cpo_sum"], u1["avg_predicted_cpo"]) == (1.0, 0.5)
        assert u1["avg_days_between_touches"] == 1.0 and u1["user_acquisition_cost"] == 2.0
        assert u2["campaign_sequence"] == "B|B" and u2["time_gaps_seconds"] == "0|0"
        assert u2["conversion_ids"] is None and u2["actual_cpo_sum"] is None
        assert u4["time_to_conversion_seconds"] == 3600 and u4["actual_cpo_sum"] == -1.0
        assert un["time_gaps_seconds"] is None and un["campaign_sequence"] == "A"


def test_touchpoints_of_u1(silver):
    for hot_rows in (1_000_000, 1):
        tp = touchpoints.campaign_touchpoints(silver, hot_rows=hot_rows, chunk_rows=1)
        got = {r["impression_id"]: r for r in tp.where(F.col("uid") == "u1").collect()}
        expect = {
            1: (0.25, 1, False, None, 90000 / 86400),
            2: (0.5, 1, True, True, 0.8125),
            3: (0.75, 2, True, False, 0.8125),
            10: (1.0, 1, True, None, -169200 / 86400),
        }
        for i, (norm, exposure, cross, first_click, until) in expect.items():
            r = got[i]
            assert r["position_normalized"] == norm
            assert r["campaign_exposure_count"] == exposure
            assert r["cross_channel_flag"] is cross
            assert r["is_first_click_in_sequence"] is first_click
            assert math.isclose(r["days_until_conversion"], until)


def test_credit_per_campaign(silver):
    credit = attribution.attributed_conversions(silver)
    per = {
        (r["model"], r["campaign"]): r["c"]
        for r in credit.groupBy("model", "campaign").agg(F.sum("credit").alias("c")).collect()
    }
    expect = {
        "first_touch": {"A": 1, "B": 0, "C": 1},
        "last_touch": {"A": 1, "B": 0, "C": 1},
        "linear": {"A": 2 / 3, "B": 1 / 3, "C": 1},
        "shapley": {"A": 1 / 2, "B": 1 / 2, "C": 1},
    }
    for model, by_campaign in expect.items():
        for campaign, value in by_campaign.items():
            assert math.isclose(per[(model, campaign)], value), (model, campaign)
    credited = {
        r["model"]: r["impression_id"]
        for r in credit.where((F.col("journey_id") == "k1") & (F.col("credit") == 1.0)).collect()
    }
    assert credited == {"first_touch": 1, "last_touch": 3}


@pytest.mark.parametrize("grain", ["conversion", "user"])
def test_credit_sums_to_one(spark, grain):
    silver = jobs.silver(spark, data_dir("odd"))
    sums = (
        attribution.attributed_conversions(silver, grain)
        .groupBy("model", "journey_id")
        .agg(F.sum("credit").alias("s"))
    )
    worst = sums.agg(F.max(F.abs(F.col("s") - 1.0))).first()[0]
    assert worst < 1e-9


def _brute_force_shapley(journeys_campaigns: list[set[str]]) -> dict[str, Fraction]:
    players = sorted(set().union(*journeys_campaigns))
    n = len(players)

    def value(coalition: frozenset) -> int:
        return sum(1 for j in journeys_campaigns if j <= coalition)

    out = {}
    for p in players:
        others = [q for q in players if q != p]
        total = Fraction(0)
        for size in range(n):
            for s in itertools.combinations(others, size):
                s = frozenset(s)
                weight = Fraction(math.factorial(size) * math.factorial(n - size - 1), math.factorial(n))
                total += weight * (value(s | {p}) - value(s))
        out[p] = total
    return out


def test_shapley_matches_brute_force(spark):
    # Made-up journeys: (conversion id, [campaigns in time order]).
    paths = [
        ("j1", ["A", "B", "A"]),
        ("j2", ["C"]),
        ("j3", ["A", "C", "D", "D"]),
        ("j4", ["B", "B"]),
        ("j5", ["D", "A", "B", "C"]),
    ]
    rows = []
    i = 0
    for jid, camps in paths:
        for pos, c in enumerate(camps):
            i += 1
            rows.append((i, 1000 * i, "u" + jid, c, 1, 10**7, jid, 0, 1, pos, len(camps), 0.5, 0.5, -1) + tuple(CATS))
    silver = cleaning.clean_impressions(spark.createDataFrame(rows, BRONZE_SCHEMA))
    got = {
        r["campaign"]: r["c"]
        for r in attribution.shapley_attribution(silver)
        .groupBy("campaign")
        .agg(F.sum("credit").alias("c"))
        .collect()
    }
    expect = _brute_force_shapley([set(c) for _, c in paths])
    assert set(got) == set(expect)
    for c, v in expect.items():
        assert math.isclose(got[c], float(v), rel_tol=1e-12), c


def test_budget_plan_keeps_total_spend(spark):
    silver = jobs.silver(spark, data_dir("sf0.01"))
    plan = attribution.budget_allocation(silver)
    total = plan.agg(F.sum("spend"), F.sum("proposed_budget")).first()
    assert math.isclose(total[0], total[1], rel_tol=1e-9)
    still = attribution.budget_allocation(silver, step=0.0)
    diff = still.agg(F.max(F.abs(F.col("proposed_budget") - F.col("spend")))).first()[0]
    assert diff < 1e-12
    assert {r[0] for r in plan.select("action").distinct().collect()} <= {"increase", "decrease", "hold"}


def test_column_groups_match_full_tables(silver):
    full = {r["uid"]: r for r in journeys.user_journeys(silver).collect()}
    for fn in [journeys.journey_span, journeys.journey_totals, journeys.journey_outcome,
               journeys.journey_costs, journeys.journey_sequences, journeys.journey_time_gaps,
               journeys.journey_conversion_ids, journeys.journey_endpoints, journeys.journey_diversity]:
        for r in fn(silver).collect():
            for c in r.asDict():
                assert r[c] == full[r["uid"]][c], (fn.__name__, c)
    tfull = {r["impression_id"]: r for r in touchpoints.campaign_touchpoints(silver).collect()}
    for fn in [touchpoints.touch_position, touchpoints.touch_timing, touchpoints.campaign_exposure,
               touchpoints.campaign_switch, touchpoints.user_attribution_flag, touchpoints.click_flags]:
        for r in fn(silver).collect():
            for c in r.asDict():
                assert r[c] == tfull[r["impression_id"]][c], (fn.__name__, c)
