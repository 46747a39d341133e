"""Campaigns that many conversion journeys have in common, in the same order."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtrail.operators.hot_keys import touch_key


def journey_steps(silver: DataFrame) -> DataFrame:
    """One row for each step of a conversion journey: touches that follow each other in one campaign."""
    order = Window.partitionBy("conversion_id").orderBy(touch_key())
    rows = silver.where("conversion_id IS NOT NULL").select("conversion_id", "campaign", touch_key().alias("at"), F.lag("campaign").over(order).alias("before"), F.row_number().over(order).alias("n"))
    return rows.where((F.col("n") == 1) | ~F.col("campaign").eqNullSafe(F.col("before"))).select("conversion_id", "campaign", "at")


def frequent_campaign_sequences(silver: DataFrame, min_support: float = 0.05) -> DataFrame:
    """Sequences of two or more campaigns in more than ``min_support`` of all conversion journeys.

    A journey contains a sequence if its steps include it in that order, with
    any others in between. Returns ``sequence`` (joined by ``->``), ``length``,
    ``conversions`` (journeys that contain it) and ``support``.

    Steps in campaigns that are too rare to be part of a result are dropped
    before journeys are put together, which keeps these short.
    """
    steps = journey_steps(silver)
    journeys = silver.agg(F.count_distinct("conversion_id")).first()[0]
    enough = F.col("journeys") > min_support * journeys
    common = steps.groupBy("campaign").agg(F.count_distinct("conversion_id").alias("journeys")).where(enough).select("campaign")
    ordered = F.sort_array(F.collect_list(F.struct("at", "campaign")))
    lists = steps.join(common, "campaign").groupBy("conversion_id").agg(F.transform(ordered, lambda s: F.array(s["campaign"])).alias("sequence"))
    # The search compares with the share of the rows that it gets; the exact comparison follows.
    rows = lists.count()
    share = min(1.0, min_support * journeys / rows) if rows else 1.0
    miner = PrefixSpan(minSupport=share * (1 - 1e-9), maxPatternLength=2**31 - 1)
    found = miner.findFrequentSequentialPatterns(lists.select("sequence"))
    return found.where((F.size("sequence") > 1) & (F.col("freq") > min_support * journeys)).select(
        F.array_join(F.flatten("sequence"), " -> ").alias("sequence"),
        F.size("sequence").alias("length"),
        F.col("freq").alias("conversions"),
        (F.col("freq") / F.lit(max(journeys, 1))).alias("support"),
    )
