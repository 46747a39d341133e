"""Markov-chain attribution: what would be lost without a campaign.

Journeys become steps between campaigns, counted in one pass. The chain that
these steps describe has one state per campaign, so it is solved in one small
task however long the log is.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtrail.operators.hot_keys import DEFAULT_CHUNK_ROWS, DEFAULT_HOT_ROWS, find_hot_keys, touch_key, with_chunks

START, CONVERSION, NO_CONVERSION = "start", "conversion", "no conversion"


def journey_steps(
    silver: DataFrame, hot_rows: int = DEFAULT_HOT_ROWS, chunk_rows: int = DEFAULT_CHUNK_ROWS
) -> DataFrame:
    """How often journeys step from one state to another: ``source, target, steps``.

    Touches of one conversion id are a journey that converts; each user's other
    touches (a NULL uid is one user) are one that doesn't. Campaign states are
    ``campaign:<name>``. Journeys above ``hot_rows`` touches are ordered in
    chunks, whose ends are then linked.
    """
    converts = F.col("conversion_id").isNotNull()
    rows = silver.select(
        F.when(converts, F.concat(F.lit("c"), "conversion_id")).otherwise(F.concat(F.lit("u"), "uid")).alias("journey"),
        F.concat(F.lit("campaign:"), F.coalesce("campaign", F.lit(""))).alias("state"),
        "timestamp", "impression_id",
    )
    hot = find_hot_keys(rows, "journey", hot_rows, chunk_rows)
    if hot is None:
        rows = rows.withColumns({"_key": F.struct(F.col("journey").alias("v")), "_chunk": F.lit(0).cast("long")})
    else:
        rows = with_chunks(rows, "journey", hot)
    rows = rows.withColumn("k", touch_key())
    within = rows.select(
        F.lag("state").over(Window.partitionBy("_key", "_chunk").orderBy("k")).alias("source"), F.col("state").alias("target")
    ).where("source IS NOT NULL")

    chunks = rows.groupBy("_key", "_chunk").agg(F.min_by("state", "k").alias("first"), F.max_by("state", "k").alias("last"))
    order = Window.partitionBy("_key").orderBy("_chunk")
    outcome = F.when(F.col("_key.v").startswith("c"), CONVERSION).otherwise(NO_CONVERSION)
    ends = chunks.select(
        F.struct(F.coalesce(F.lag("last").over(order), F.lit(START)).alias("source"), F.col("first").alias("target")).alias("into"),
        F.when(F.lead("last").over(order).isNull(), F.struct(F.col("last").alias("source"), outcome.alias("target"))).alias("out"),
    )
    between = ends.select(F.explode(F.array_compact(F.array("into", "out"))).alias("s")).select("s.*")
    return within.union(between).groupBy("source", "target").agg(F.count("*").alias("steps"))


def removal_effects(steps: pd.DataFrame) -> pd.DataFrame:
    """Share of conversions lost if every arrival at a campaign ended without one.

    What is lost is the chance of ever reaching the campaign times the chance
    of converting from there; both follow from the expected visits of the chain.
    """
    steps = steps[steps["source"] != steps["target"]]  # staying changes no chance of arriving
    states = sorted(set(steps["source"]))
    place = {s: i for i, s in enumerate(states)}
    leaving = steps.groupby("source")["steps"].transform("sum")
    chance = steps["steps"] / leaving
    inner = steps["target"].isin(place)
    moves = np.zeros((len(states), len(states)))
    moves[steps.loc[inner, "source"].map(place), steps.loc[inner, "target"].map(place)] = chance[inner]
    converted = np.zeros(len(states))
    last = steps["target"] == CONVERSION
    converted[steps.loc[last, "source"].map(place)] = chance[last]
    visits = np.linalg.inv(np.eye(len(states)) - moves)
    converts = visits @ converted
    start = place[START]
    lost = visits[start] / np.diag(visits) * converts
    effect = lost / converts[start] if converts[start] > 0 else np.full(len(states), np.nan)
    table = pd.DataFrame({"state": states, "removal_effect": effect})
    conversions = int(steps.loc[last, "steps"].sum())
    table = table[table["state"] != START]
    total = table["removal_effect"].sum()
    table["credited_conversions"] = conversions * table["removal_effect"] / total if conversions else 0.0
    return table.astype({"removal_effect": object}).where(table.notna(), None)


def markov_attribution(
    silver: DataFrame, hot_rows: int = DEFAULT_HOT_ROWS, chunk_rows: int = DEFAULT_CHUNK_ROWS
) -> DataFrame:
    """Credit per campaign by its removal effect: ``campaign, removal_effect, credited_conversions``.

    Credit sums to the number of converting journeys. Without any, the effect is
    NULL and the credit 0. A missing campaign is a campaign of its own.
    """
    solved = journey_steps(silver, hot_rows, chunk_rows).groupBy().applyInPandas(
        removal_effects, "state string, removal_effect double, credited_conversions double"
    )
    name = F.substring("state", len("campaign:") + 1, 1 << 30)
    return solved.select(F.when(name != "", name).alias("campaign"), "removal_effect", "credited_conversions")
