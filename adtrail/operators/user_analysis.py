"""User-level analyses: journey length, time to conversion, campaign diversity.

All start from ``user_summary``, one ``groupBy("uid")`` whose aggregates
combine map-side, so a user with a huge share of the log is reduced before
the shuffle. Later steps work on the per-user table (one row per user) and
group it again into a handful of buckets.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtrail.functions.columns import count_true, pct
from adtrail.functions.stats import describe, fixed_histogram
from adtrail.operators.analysis import _label_rank
from adtrail.schemas import SECONDS_PER_DAY, SECONDS_PER_HOUR

#: Share of all converting users that a pair of campaigns must have reached.
MIN_SUPPORT = Decimal("0.01")


def user_summary(silver: DataFrame) -> DataFrame:
    """Per uid (NULL uid is one user): touchpoints, clicks, converted,
    attributed, cost, first impression, latest conversion time and the
    number of distinct campaigns seen."""
    return silver.groupBy("uid").agg(
        F.count(F.lit(1)).alias("touchpoints"),
        count_true("click").alias("clicks"),
        F.coalesce(F.bool_or("conversion"), F.lit(False)).alias("converted"),
        F.coalesce(F.bool_or("attribution"), F.lit(False)).alias("attributed"),
        F.sum("cost").alias("total_cost"),
        F.min("timestamp").alias("first_impression"),
        F.max(F.when(F.col("conversion"), F.col("conversion_timestamp"))).alias("conversion_time"),
        F.count_distinct("campaign").alias("campaigns_seen"),
    )


def journey_length_stats(silver: DataFrame) -> DataFrame:
    """Describe touchpoints per user: count, mean, std, min, quartiles, max."""
    return describe(user_summary(silver), "touchpoints", extremes_type="long")


def journey_length_by_conversion(silver: DataFrame) -> DataFrame:
    """Touchpoints of converting against non-converting users."""
    users = user_summary(silver)
    status = F.when(F.col("converted"), "Converted").otherwise("Not Converted")
    return users.groupBy(status.alias("status")).agg(
        F.avg("touchpoints").alias("avg_touchpoints"),
        F.median("touchpoints").alias("median_touchpoints"),
        F.min("touchpoints").alias("min_touchpoints"),
        F.max("touchpoints").alias("max_touchpoints"),
        F.count(F.lit(1)).alias("user_count"),
    )


def journey_length_histogram(silver: DataFrame, upto: int = 20) -> DataFrame:
    """Users per journey length up to ``upto`` touches, split by conversion."""
    return (
        user_summary(silver)
        .where(F.col("touchpoints") <= upto)
        .groupBy("touchpoints", "converted")
        .agg(F.count(F.lit(1)).alias("users"))
        .orderBy("touchpoints", "converted")
    )


def single_vs_multi_touch(silver: DataFrame) -> DataFrame:
    """Conversion and attribution rates of single- against multi-touch users."""
    kind = F.when(F.col("touchpoints") == 1, "Single-Touch").otherwise("Multi-Touch")
    return (
        user_summary(silver)
        .groupBy(kind.alias("journey_type"))
        .agg(
            F.count(F.lit(1)).alias("total_users"),
            count_true("converted").alias("conversions"),
            count_true("attributed").alias("attributed_conversions"),
        )
        .select(
            "journey_type",
            "total_users",
            "conversions",
            "attributed_conversions",
            pct("conversions", "total_users").alias("conversion_rate"),
            pct("attributed_conversions", "conversions").alias("attribution_rate"),
        )
    )


def time_to_conversion(silver: DataFrame) -> DataFrame:
    """Per converting user: hours and days from first impression to the
    latest conversion (negative values from faulty logs are kept)."""
    secs = (F.col("conversion_time") - F.col("first_impression")).cast("double")
    return (
        user_summary(silver)
        .where(F.col("conversion_time").isNotNull())
        .select(
            "uid",
            (secs / float(SECONDS_PER_HOUR)).alias("hours_to_conversion"),
            (secs / float(SECONDS_PER_DAY)).alias("days_to_conversion"),
        )
    )


def time_to_conversion_stats(silver: DataFrame) -> DataFrame:
    """Describe of hours to conversion plus the median in days."""
    ttc = time_to_conversion(silver)
    return ttc.agg(
        F.count("hours_to_conversion").alias("count"),
        F.avg("hours_to_conversion").alias("mean"),
        F.stddev_samp("hours_to_conversion").alias("std"),
        F.min("hours_to_conversion").alias("min"),
        F.percentile("hours_to_conversion", [0.25, 0.5, 0.75]).alias("_q"),
        F.max("hours_to_conversion").alias("max"),
        F.percentile("days_to_conversion", 0.5).alias("median_days"),
    ).select(
        "count",
        "mean",
        "std",
        "min",
        F.col("_q")[0].alias("p25"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p75"),
        "max",
        "median_days",
    )


def time_to_conversion_histogram(silver: DataFrame, upto: float = 168.0, bins: int = 50) -> DataFrame:
    """Hours to conversion within ``upto`` hours as ``bins`` fixed bins."""
    return fixed_histogram(time_to_conversion(silver), "hours_to_conversion", 0.0, float(upto), bins)


TIME_WINDOWS = ["0-1 hours", "1-6 hours", "6-24 hours", "1-3 days", "3-7 days", "7+ days"]


def conversion_windows(silver: DataFrame) -> DataFrame:
    """Converting users by time window to conversion, with each window's share."""
    h = F.col("hours_to_conversion")
    label = (
        F.when(h <= 1, TIME_WINDOWS[0])
        .when(h <= 6, TIME_WINDOWS[1])
        .when(h <= 24, TIME_WINDOWS[2])
        .when(h <= 72, TIME_WINDOWS[3])
        .when(h <= 168, TIME_WINDOWS[4])
        .otherwise(TIME_WINDOWS[5])
    )
    per = time_to_conversion(silver).groupBy(label.alias("time_window")).agg(
        F.count(F.lit(1)).alias("conversions")
    )
    # At most six rows: the grand total is a window over them.
    per = per.withColumn("all", F.sum("conversions").over(Window.partitionBy()))
    return (
        per.select(
            _label_rank(F.col("time_window"), TIME_WINDOWS).alias("rank"),
            "time_window",
            "conversions",
            pct("conversions", "all").alias("pct_of_conversions"),
        )
        .orderBy("rank")
    )


def campaign_diversity_effect(silver: DataFrame) -> DataFrame:
    """Conversion rate and share of converters by distinct campaigns seen."""
    n = F.col("campaigns_seen")
    bucket = F.when(n >= 4, "4+").otherwise(n.cast("string"))
    per = (
        user_summary(silver)
        .groupBy(bucket.alias("campaigns_seen"))
        .agg(F.count(F.lit(1)).alias("users"), count_true("converted").alias("converters"))
    )
    # At most four rows: the grand total is a window over them.
    per = per.withColumn("all_converters", F.sum("converters").over(Window.partitionBy()))
    return per.select(
        "campaigns_seen",
        "users",
        "converters",
        pct("converters", "users").alias("conversion_rate"),
        pct("converters", "all_converters").alias("share_of_converters"),
    )


def attribution_readiness(silver: DataFrame, limit: float = 5.0) -> DataFrame:
    """Whether the log supports multi-touch attribution: shares of clickless
    conversions, single-touch users and single-touch converters."""
    per_conv = (
        silver.where(F.col("conversion_id").isNotNull())
        .groupBy("conversion_id")
        .agg(F.coalesce(F.bool_or("click"), F.lit(False)).alias("clicked"))
        .agg(
            F.count(F.lit(1)).alias("conversions"),
            count_true(~F.col("clicked")).alias("clickless"),
        )
    )
    per_user = user_summary(silver).agg(
        F.count(F.lit(1)).alias("users"),
        count_true(F.col("touchpoints") == 1).alias("single_users"),
        count_true("converted").alias("converters"),
        count_true(F.col("converted") & (F.col("touchpoints") == 1)).alias("single_converters"),
    )
    # Both sides are single aggregate rows; the conversion figures join the
    # user figures as scalar subqueries.
    clickless_pct = pct(
        per_conv.select("clickless").scalar(), per_conv.select("conversions").scalar()
    )
    return per_user.select(
        clickless_pct.alias("pct_conversions_without_click"),
        (clickless_pct > limit).alias("many_clickless"),
        pct("single_users", "users").alias("pct_single_touch_users"),
        pct("single_converters", "converters").alias("pct_single_touch_converters"),
    )


def journey_touch_gaps(silver: DataFrame) -> DataFrame:
    """Per user, the pauses in seconds between consecutive touches: number, quartiles, largest.

    Touches are first counted by user and second, so even a crawler's journey
    is ordered as one row per second of the log. Touches without a timestamp
    come last, with pauses of 0. The NULL uid has one row of NULLs.
    """
    seconds = silver.where(F.col("uid").isNotNull()).groupBy("uid", "timestamp").agg(F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy("uid").orderBy(F.col("timestamp").asc_nulls_last())
    first = F.row_number().over(order) == 1
    pause = F.coalesce(F.col("timestamp") - F.lag("timestamp").over(order), F.lit(0))
    before = F.struct(pause.cast("long").alias("gap"), F.when(first, 0).otherwise(1).cast("long").alias("times"))
    within = F.struct(F.lit(0).cast("long").alias("gap"), (F.col("n") - 1).alias("times"))
    weighted = seconds.select("uid", F.array(before, within).alias("gaps")).select("uid", F.inline("gaps"))
    gap = F.when(F.col("times") > 0, F.col("gap"))
    q = F.percentile(gap, [0.25, 0.5, 0.75], F.col("times"))
    per = weighted.groupBy("uid").agg(F.sum("times").alias("gap_count"), q.alias("q"), F.max(gap).alias("gap_max"))
    known = per.select(
        "uid", "gap_count", F.col("q")[0].alias("gap_p25"), F.col("q")[1].alias("gap_p50"), F.col("q")[2].alias("gap_p75"), "gap_max"
    )
    unknown = silver.where(F.col("uid").isNull()).select([F.lit(None).cast(f.dataType).alias(f.name) for f in known.schema])
    return known.unionByName(unknown.distinct())


def campaign_overlap(silver: DataFrame, min_support: Decimal = MIN_SUPPORT) -> DataFrame:
    """Pairs of campaigns that more than ``min_support`` of all converting users saw.

    Only campaigns that reach that share alone can be in such a pair, so users'
    other campaigns are left out before pairs are formed. ``lift`` is 1 where
    two campaigns meet as often as by chance.
    """
    converters = (
        silver.groupBy("uid")
        .agg(F.bool_or("conversion").alias("converted"), F.sort_array(F.collect_set("campaign")).alias("campaigns"))
        .where("converted")
    )
    everyone = converters.agg(F.count(F.lit(1)).cast("decimal(18,0)")).scalar()

    def common(users: str) -> Column:
        return F.col(users).cast("decimal(18,0)") > everyone * F.lit(min_support)

    reach = converters.select(F.explode("campaigns").alias("campaign")).groupBy("campaign").agg(F.count(F.lit(1)).alias("users"))
    frequent = reach.where(common("users"))
    kept = F.array_intersect("campaigns", frequent.agg(F.collect_set("campaign")).scalar())
    pairs = F.flatten(
        F.transform("kept", lambda a, i: F.transform(F.slice("kept", i + 2, F.size("kept")), lambda b: F.struct(a.alias("a"), b.alias("b"))))
    )
    shared = (
        converters.select(kept.alias("kept")).select(F.inline(pairs))
        .groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared_converters")).where(common("shared_converters"))
    )
    total = everyone.cast("double")
    return (
        shared.join(frequent.select(F.col("campaign").alias("a"), F.col("users").alias("converters_a")), "a")
        .join(frequent.select(F.col("campaign").alias("b"), F.col("users").alias("converters_b")), "b")
        .select(
            F.col("a").alias("campaign_a"), F.col("b").alias("campaign_b"), "shared_converters", "converters_a", "converters_b",
            (F.col("shared_converters") / total).alias("support"),
            (F.col("shared_converters") * total / (F.col("converters_a").cast("double") * F.col("converters_b"))).alias("lift"),
        )
    )
