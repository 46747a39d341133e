"""Touch gaps, campaign overlap and Markov credit against plain Python over the same rows."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from adtrail.operators import markov, user_analysis
from adtrail.plans import jobs
from tests.conftest import data_dir


def _ordered(rows):
    return sorted(rows, key=lambda r: (r["timestamp"] is None, r["timestamp"] or 0, r["impression_id"]))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_touch_gaps(spark, folder):
    silver = jobs.silver(spark, data_dir(folder))
    users = defaultdict(list)
    for r in _ordered(silver.collect()):
        users[r["uid"]].append(r["timestamp"])
    got = {r["uid"]: tuple(r)[1:] for r in user_analysis.journey_touch_gaps(silver).collect()}
    assert got.keys() == users.keys()
    for uid, times in users.items():
        gaps = [0 if b is None or a is None else b - a for a, b in zip(times, times[1:])]
        if uid is None:
            assert got[uid] == (None,) * 5
        elif not gaps:
            assert got[uid] == (0, None, None, None, None)
        else:
            assert got[uid] == pytest.approx((len(gaps), *np.percentile(gaps, [25, 50, 75]), max(gaps)))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_campaign_overlap(spark, folder):
    silver = jobs.silver(spark, data_dir(folder))
    seen, converted = defaultdict(set), set()
    for r in silver.collect():
        seen[r["uid"]] |= {r["campaign"]} - {None}
        if r["conversion"]:
            converted.add(r["uid"])
    single = Counter(c for u in converted for c in seen[u])
    pairs = Counter(p for u in converted for p in combinations(sorted(seen[u]), 2))
    n = len(converted)
    want = {
        (a, b): (k, single[a], single[b], k / n, k * n / (single[a] * single[b]))
        for (a, b), k in pairs.items() if 1000 * k > n
    }
    got = user_analysis.campaign_overlap(silver, min_support=user_analysis.MIN_SUPPORT / 10).collect()
    assert {tuple(r)[:2] for r in got} == want.keys()
    for r in got:
        assert tuple(r)[2:] == pytest.approx(want[tuple(r)[:2]])


def _chance_of_conversion(journeys, without=None):
    """By repeated steps from every state, instead of solving the chain."""
    leaving = defaultdict(Counter)
    for states in journeys:
        for a, b in zip(states, states[1:]):
            leaving[a][b] += 1
    chance = dict.fromkeys(leaving, 0.0) | {"yes": 1.0, "no": 0.0}
    for _ in range(100):
        for state, to in leaving.items():
            chance[state] = 0.0 if state == without else sum(n * chance[t] for t, n in to.items()) / sum(to.values())
    return chance["start"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("hot_rows", [1_000_000, 4])
def test_markov_credit(spark, folder, hot_rows):
    silver = jobs.silver(spark, data_dir(folder))
    touches = defaultdict(list)
    for r in _ordered(silver.collect()):
        key = ("yes", r["conversion_id"]) if r["conversion_id"] is not None else ("no", r["uid"])
        touches[key].append(("campaign", r["campaign"]))
    journeys = [["start", *states, outcome] for (outcome, _), states in touches.items()]
    got = {r["campaign"]: r for r in markov.markov_attribution(silver, hot_rows=hot_rows, chunk_rows=2).collect()}
    assert got.keys() == {r["campaign"] for r in silver.collect()}
    assert sum(r["credited_conversions"] for r in got.values()) == pytest.approx(sum(o == "yes" for o, _ in touches))
    everything = _chance_of_conversion(journeys)
    for campaign in sorted(got, key=str)[:3]:
        lost = 1 - _chance_of_conversion(journeys, ("campaign", campaign)) / everything
        assert got[campaign]["removal_effect"] == pytest.approx(lost, abs=1e-9)


def test_markov_credit_without_conversions_or_rows(spark):
    silver = jobs.silver(spark, data_dir("sf0.001")).where("conversion_id IS NULL")
    rows = markov.markov_attribution(silver).collect()
    assert rows and all(r["removal_effect"] is None and r["credited_conversions"] == 0 for r in rows)
    assert markov.markov_attribution(silver.where("false")).collect() == []
