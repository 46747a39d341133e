"""How many different users campaigns reached, counted from small daily summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Sketches of 2**14 registers, whose error is about 0.8%.
SKETCH_BITS = 14


def daily_reach(silver: DataFrame) -> DataFrame:
    """Per campaign and day: ``impressions`` and a sketch of the ``users``, NULL ones left out.

    Sketches of any days and campaigns can be united without counting a user twice.
    """
    return silver.groupBy("campaign", "day_number").agg(
        F.count("*").alias("impressions"),
        F.count("uid").alias("known"),
        F.hll_sketch_agg("uid", SKETCH_BITS).alias("users"),
    )


def campaign_reach(summaries: DataFrame, days: int = 7) -> DataFrame:
    """Impressions and reach of each campaign, and of all (campaign NULL), in every window of ``days``.

    ``summaries`` are rows of ``daily_reach``. A window is named by its
    ``last_day``; the first ones are shorter. ``reach`` is an estimate.
    """
    end = summaries.agg(F.max("day_number")).scalar()
    last_day = F.explode(F.sequence("day_number", F.least(F.col("day_number") + days - 1, end)))
    windows = summaries.select("campaign", last_day.alias("last_day"), "impressions", "known", "users")
    totals = [F.sum("impressions").alias("impressions"), F.sum("known").alias("known"), F.hll_union_agg("users").alias("users")]
    each = windows.groupBy("campaign", "last_day").agg(*totals)
    everyone = each.groupBy("last_day").agg(*totals).withColumn("campaign", F.lit(None).cast("string"))
    reach = F.when(F.col("known") > 0, F.hll_sketch_estimate("users")).otherwise(0).cast("double")
    return each.unionByName(everyone).select("campaign", "last_day", "impressions", reach.alias("reach"))
