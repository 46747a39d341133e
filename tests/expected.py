"""Silver, journey and touchpoint rows worked out touch by touch in plain Python."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from adtrail.schemas import BRONZE_COLUMNS

CATEGORIES = [f"cat{i}" for i in range(1, 10)]
SENTINELS = ["conversion_timestamp", "click_pos", "click_nb", "time_since_last_click"]


def impressions(folder: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, "impressions.parquet"), columns=BRONZE_COLUMNS).to_pylist()


def _period(hour: int | None) -> str:
    for last, name in ((5, "night"), (11, "morning"), (17, "afternoon"), (22, "evening")):
        if hour is not None and hour <= last:
            return name
    return "night"


def silver_rows(bronze: list[dict]) -> list[dict]:
    rows = []
    for raw in bronze:
        if raw["cost"] is None or not raw["cost"] > 0:
            continue
        row = {name: None if raw[name] == -1 else raw[name] for name in SENTINELS}
        row |= {name: None if raw[name] is None else raw[name] != 0 for name in ("click", "conversion", "attribution")}
        row |= {name: raw[name] for name in ["impression_id", "timestamp", "uid", "campaign", "cost", *CATEGORIES]}
        seconds = raw["timestamp"]
        row["day_number"] = None if seconds is None else round(seconds / 86400)
        row["hour_of_day"] = None if seconds is None else round(seconds % 86400 / 3600)
        row["time_period"] = _period(row["hour_of_day"])
        row["conversion_id"] = None if raw["conversion_id"] == "-1" else raw["conversion_id"]
        row["cost_per_order_actual"] = raw["cpo"] if raw["attribution"] == 1 else None
        row["cost_per_order_predicted"] = raw["cpo"]
        rows.append(row)
    return rows


def _journeys(silver: list[dict]) -> dict[str | None, list[dict]]:
    found = defaultdict(list)
    for row in silver:
        found[row["uid"]].append(row)
    for touches in found.values():
        touches.sort(key=lambda t: (t["timestamp"] is None, t["timestamp"] or 0, t["impression_id"]))
    return found


def _of(touches: list[dict], name: str) -> list:
    return [t[name] for t in touches if t[name] is not None]


def _latest_conversion(touches: list[dict]) -> int | None:
    return max(_of([t for t in touches if t["conversion"]], "conversion_timestamp"), default=None)


def journey_rows(silver: list[dict]) -> list[dict]:
    rows = []
    for uid, touches in _journeys(silver).items():
        days, times = _of(touches, "day_number"), _of(touches, "timestamp")
        actual, predicted = _of(touches, "cost_per_order_actual"), _of(touches, "cost_per_order_predicted")
        campaigns, stamps = _of(touches, "campaign"), [t["timestamp"] for t in touches]
        gaps = [0] + [0 if a is None or b is None else b - a for a, b in zip(stamps, stamps[1:])]
        first, converted = min(times, default=None), _latest_conversion(touches)
        cost, length = sum(t["cost"] for t in touches), max(days) - min(days) if days else None
        credited = any(_of(touches, "attribution"))
        rows.append({
            "uid": uid, "first_touch_day": min(days, default=None), "last_touch_day": max(days, default=None),
            "journey_length_days": length, "first_timestamp": first, "conversion_timestamp": converted,
            "time_to_conversion_seconds": None if converted is None or first is None else converted - first,
            "total_impressions": len(touches), "total_clicks": sum(_of(touches, "click")), "total_cost": cost,
            "converted": any(_of(touches, "conversion")), "criteo_attributed": credited,
            "actual_cpo_sum": sum(actual) if actual else None,
            "avg_predicted_cpo": sum(predicted) / len(predicted) if predicted else None,
            "total_clicks_before_conversion": max(_of(touches, "click_nb"), default=None),
            "campaign_sequence": "|".join(campaigns) if campaigns else None,
            "click_sequence": "|".join(str(int(c)) for c in _of(touches, "click")),
            "time_gaps_seconds": None if uid is None else "|".join(map(str, gaps)),
            "conversion_ids": "|".join(sorted(set(_of(touches, "conversion_id")))) or None,
            "unique_campaigns": len(set(campaigns)), "first_touch_campaign": touches[0]["campaign"],
            "last_touch_campaign": touches[-1]["campaign"], "cross_channel_journey": len(set(campaigns)) > 1,
            "avg_days_between_touches": 0.0 if len(touches) == 1 else None if length is None else length / (len(touches) - 1),
            "user_acquisition_cost": cost if credited else None,
        })
    return rows


def touchpoint_rows(silver: list[dict]) -> list[dict]:
    rows = []
    for touches in _journeys(silver).values():
        first, converted = min(_of(touches, "timestamp"), default=None), _latest_conversion(touches)
        credited, seen, before = any(_of(touches, "attribution")), Counter(), None
        for place, touch in enumerate(touches, 1):
            at, campaign = touch["timestamp"], touch["campaign"]
            seen[campaign] += 1
            differs = before is not None and before["campaign"] is not None
            if differs:  # unknown for a touch without a campaign
                differs = None if campaign is None else before["campaign"] != campaign
            rows.append(touch | {
                "touchpoint_position": place, "total_journey_length": len(touches),
                "is_first_touch": place == 1, "is_last_touch": place == len(touches), "position_normalized": place / len(touches),
                "days_since_first_touch": None if at is None else (at - first) / 86400,
                "days_until_conversion": None if at is None or converted is None else (converted - at) / 86400,
                "campaign_exposure_count": seen[campaign], "is_repeat_campaign": seen[campaign] > 1,
                "cross_channel_flag": differs, "user_has_criteo_attribution": credited,
                "is_converting_click": touch["click"] and touch["conversion"],
                "is_first_click_in_sequence": None if touch["click_pos"] is None else touch["click_pos"] == 0,
            })
            before = touch
    return rows
