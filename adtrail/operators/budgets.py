"""Dividing a total spend among campaigns so that it brings the most conversions."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.operators.analysis import spend_elasticity
from adtrail.operators.attribution import campaign_attribution_scorecard


def best_shares(spend: np.ndarray, conversions: np.ndarray, exponent: np.ndarray, max_change: float) -> np.ndarray:
    """Each campaign's new spend as a multiple of its old one.

    A campaign brings ``conversions * multiple ** exponent``. At the best
    division there is one return that a little more spend brings everywhere,
    except in campaigns at a limit; it is found by halving. Campaigns whose
    return stays at exactly that value all get the same multiple.
    """
    low, high = 1 - max_change, 1 + max_change
    first = conversions * exponent / spend  # what a little more brings at the old spend

    def multiples(wanted: float) -> np.ndarray:
        straight = np.where(first >= wanted, high, low)
        if not wanted:
            return np.full(len(spend), high)
        with np.errstate(divide="ignore", over="ignore"):
            curved = np.exp(np.clip(np.log(first / wanted) / np.where(exponent < 1, 1 - exponent, 1), -50, 50))
        return np.where((exponent < 1) & (first > 0), np.clip(curved, low, high), straight)

    positive = first[first > 0]
    if not len(positive):
        return np.ones(len(spend))
    total, enough, scarce = spend.sum(), 0.0, float(positive.max()) * 2 / low
    least = float(positive.min()) / high / 2
    if spend @ multiples(least) >= total:
        enough = least
        while (middle := (enough * scarce) ** 0.5) not in (enough, scarce):
            if spend @ multiples(middle) >= total:
                enough = middle
            else:
                scarce = middle
    else:
        scarce = least
    more, less = multiples(enough), multiples(scarce)
    room = spend @ (more - less)
    return less + (more - less) * ((total - spend @ less) / room if room else 0.0)


def optimal_budgets(silver: DataFrame, max_change: float = 0.5) -> DataFrame:
    """The division of the total spend that brings the most conversions.

    What a campaign brings follows its elasticity, held between 0 and 1: returns
    diminish. Each budget stays within ``max_change`` of the old spend (a share
    below 1); campaigns without an elasticity keep theirs. Returns one row per
    campaign: ``spend``, ``credited_conversions`` (Shapley credit),
    ``proposed_budget`` and ``expected_conversions``.
    """
    if not 0 <= max_change < 1:
        raise ValueError("max_change must be at least 0 and below 1")
    credit = campaign_attribution_scorecard(silver).select("campaign", "spend", F.col("shapley_credit").alias("credited_conversions"))
    slopes = spend_elasticity(silver).select(F.col("campaign").alias("_campaign"), "elasticity")
    rows = credit.join(slopes, F.col("campaign").eqNullSafe(F.col("_campaign")), "left").drop("_campaign")

    def divide(table: pd.DataFrame) -> pd.DataFrame:
        table = table.sort_values("campaign", ignore_index=True)
        multiple = np.ones(len(table))
        free = table["elasticity"].notna().to_numpy()
        exponent = table["elasticity"].fillna(0).clip(0, 1).to_numpy(float)
        spend, conversions = table["spend"].to_numpy(float), table["credited_conversions"].to_numpy(float)
        if free.any():
            multiple[free] = best_shares(spend[free], conversions[free], exponent[free], max_change)
        return table[["campaign", "spend", "credited_conversions"]].assign(
            proposed_budget=spend * multiple, expected_conversions=conversions * multiple**exponent
        )

    schema = "campaign string, spend double, credited_conversions double, proposed_budget double, expected_conversions double"
    return rows.groupBy().applyInPandas(divide, schema)  # one row for each campaign
