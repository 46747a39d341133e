"""Cost, campaign and time analyses over silver rows.

Each function is one (or two chained) distributed aggregates. Per-campaign
tables are reduced map-side before the shuffle, so a campaign holding a
large share of the log costs no more than a small one. Ranked reports cut
to ``k`` rows with a distributed top-k before numbering.

``cpo`` in column names means ``cost_per_order_predicted``; -1 values are
kept as values, as the log delivers them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtrail.functions.columns import count_true, pct, ratio, safe_corr
from adtrail.functions.running import exact_percentiles
from adtrail.functions.stats import histogram, ranked
from adtrail.schemas import SECONDS_PER_DAY

CPO = "cost_per_order_predicted"


def _label_rank(label: Column, labels: list[str]) -> Column:
    """1-based place of ``label`` in a fixed list of labels."""
    expr = None
    for i, name in enumerate(labels, start=1):
        expr = (F.when(label == name, i) if expr is None else expr.when(label == name, i))
    return expr.cast("int")


def _flag_counts() -> list:
    return [
        F.count(F.lit(1)).alias("impressions"),
        count_true("click").alias("clicks"),
        count_true("conversion").alias("conversions"),
        count_true("attribution").alias("attributed_conversions"),
    ]


# --- row-type and outcome comparisons ---------------------------------------

ROW_TYPES = ["Attributed (Actual CPO)", "Converted but Not Attributed", "No Conversion"]


def cpo_by_row_type(silver: DataFrame) -> DataFrame:
    """Actual and predicted cost per order for attributed, converted-only and
    unconverted rows, in that order."""
    row_type = (
        F.when(F.col("attribution"), ROW_TYPES[0])
        .when(F.col("conversion"), ROW_TYPES[1])
        .otherwise(ROW_TYPES[2])
    )
    return (
        silver.groupBy(row_type.alias("row_type"))
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.avg("cost_per_order_actual").alias("avg_actual_cpo"),
            F.avg(CPO).alias("avg_predicted_cpo"),
            F.min(CPO).alias("min_cpo"),
            F.max(CPO).alias("max_cpo"),
            F.stddev_samp(CPO).alias("stddev_cpo"),
        )
        .select(_label_rank(F.col("row_type"), ROW_TYPES).alias("rank"), "*")
        .orderBy("rank")
    )


def cpa_vs_cpo(silver: DataFrame) -> DataFrame:
    """Cost per acquisition from all spend against mean actual cpo."""
    return silver.agg(
        ratio(F.sum("cost"), count_true("attribution")).alias("actual_cpa_from_cost"),
        F.avg(F.when(F.col("attribution"), F.col("cost_per_order_actual"))).alias(
            "avg_cpo_for_attributed"
        ),
    )


OUTCOME_TYPES = [
    "Attributed Conversion",
    "Non-Attributed Conversion",
    "Click, No Conversion",
    "No Click, No Conversion",
]


def cpo_by_outcome(silver: DataFrame) -> DataFrame:
    """Predicted cpo and display cost by impression outcome, highest mean cpo first."""
    outcome = (
        F.when(F.col("conversion") & F.col("attribution"), OUTCOME_TYPES[0])
        .when(F.col("conversion") & ~F.col("attribution"), OUTCOME_TYPES[1])
        .when(~F.col("conversion") & F.col("click"), OUTCOME_TYPES[2])
        .otherwise(OUTCOME_TYPES[3])
    )
    rows = silver.select(outcome.alias("outcome_type"), CPO, "cost")
    per = rows.groupBy("outcome_type").agg(
        F.count(F.lit(1)).alias("count"), F.avg(CPO).alias("avg_cpo"), F.avg("cost").alias("avg_cost")
    )
    medians = exact_percentiles(rows, CPO, [0.5], by=["outcome_type"])
    per = per.join(medians, "outcome_type", "left").select(
        "outcome_type", "count", "avg_cpo", F.col("p0").alias("median_cpo"), "avg_cost"
    )
    return ranked(per, [F.col("avg_cpo").desc_nulls_last(), F.col("outcome_type").asc()])


def outcome_correlations(silver: DataFrame) -> DataFrame:
    """Pearson correlations of predicted cpo and cost with the outcome flags."""
    def flag(c: str) -> Column:
        return F.col(c).cast("double")

    return silver.agg(
        safe_corr(CPO, flag("conversion")).alias("cpo_conversion_corr"),
        safe_corr(CPO, flag("attribution")).alias("cpo_attribution_corr"),
        safe_corr(CPO, flag("click")).alias("cpo_click_corr"),
        safe_corr("cost", flag("conversion")).alias("cost_conversion_corr"),
        safe_corr("cost", flag("attribution")).alias("cost_attribution_corr"),
    )


def cpo_cpa_gap(silver: DataFrame) -> DataFrame:
    """Predicted cpo of attributed rows against actual CPA, with a verdict."""
    one = silver.agg(
        F.sum("cost").alias("total_spend"),
        count_true("attribution").alias("attributed_conversions"),
        F.avg(F.when(F.col("attribution"), F.col(CPO))).alias("avg_predicted_cpo_for_attributed"),
        F.avg(CPO).alias("overall_avg_cpo"),
    ).withColumn("actual_cpa", ratio("total_spend", "attributed_conversions"))
    gap = F.try_divide(
        (F.col("avg_predicted_cpo_for_attributed") - F.col("actual_cpa")) * 100.0,
        F.col("actual_cpa"),
    )
    return one.select(
        "total_spend",
        "attributed_conversions",
        "actual_cpa",
        "avg_predicted_cpo_for_attributed",
        "overall_avg_cpo",
        gap.alias("predicted_vs_actual_cpo_gap_pct"),
    ).withColumn(
        "verdict",
        F.when(F.col("predicted_vs_actual_cpo_gap_pct") > 0, "conservative").when(
            F.col("predicted_vs_actual_cpo_gap_pct") <= 0, "aggressive"
        ),
    )


# --- whole-log overview and distributions -----------------------------------


def dataset_overview(silver: DataFrame) -> DataFrame:
    """Headline volumes and time coverage of the silver rows."""
    return silver.agg(
        F.count(F.lit(1)).alias("total_impressions"),
        F.count_distinct("uid").alias("unique_users"),
        F.count_distinct("campaign").alias("unique_campaigns"),
        F.min("timestamp").alias("min_timestamp"),
        F.max("timestamp").alias("max_timestamp"),
        ((F.max("timestamp") - F.min("timestamp")) / float(SECONDS_PER_DAY)).alias("duration_days"),
        F.max("day_number").alias("max_day_number"),
        count_true("click").alias("total_clicks"),
        count_true("conversion").alias("total_conversions"),
        count_true("attribution").alias("attributed_conversions"),
        F.count_distinct("conversion_id").alias("unique_conversion_ids"),
    )


def cpo_stats(silver: DataFrame) -> DataFrame:
    """Count, mean, median, sample std, extremes and quartiles of predicted cpo."""
    totals = silver.agg(
        F.count(CPO).alias("total_records"),
        F.avg(CPO).alias("avg_cpo"),
        F.stddev_samp(CPO).alias("stddev_cpo"),
        F.min(CPO).alias("min_cpo"),
        F.max(CPO).alias("max_cpo"),
    )
    quartiles = exact_percentiles(silver, CPO, [0.25, 0.5, 0.75])
    return totals.crossJoin(F.broadcast(quartiles)).select(  # one row each
        "total_records",
        "avg_cpo",
        F.col("p1").alias("median_cpo"),
        "stddev_cpo",
        "min_cpo",
        "max_cpo",
        F.col("p0").alias("p25_cpo"),
        F.col("p2").alias("p75_cpo"),
    )


APPROX_QUANTILES = [0.25, 0.5, 0.75, 0.9, 0.99]


def approx_cpo_quantiles(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate cpo quantiles per campaign plus an overall row (campaign NULL).

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    1/accuracy of n) that merges map-side, and ``rollup`` gives the
    per-campaign rows and the overall row from one scan.
    """
    q = F.percentile_approx(F.col(CPO), APPROX_QUANTILES, accuracy)
    return (
        silver.rollup("campaign")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"), F.grouping("campaign").alias("_all"))
        .select(
            "campaign",
            "n",
            *[F.col("_q")[i].alias(f"p{int(round(p * 100))}") for i, p in enumerate(APPROX_QUANTILES)],
        )
    )


def cpo_histogram(silver: DataFrame, below: float = 0.6, bins: int = 100) -> DataFrame:
    """Equal-width bins of predicted cpo below ``below`` (its main range)."""
    return histogram(silver.where(F.col(CPO) < below), CPO, bins)


def daily_volume(silver: DataFrame) -> DataFrame:
    """Impressions, flagged and attributed conversions per day present."""
    return (
        silver.groupBy("day_number")
        .agg(
            F.count(F.lit(1)).alias("impressions"),
            count_true("conversion").alias("conversions"),
            count_true("attribution").alias("attributed_conversions"),
        )
        .orderBy("day_number")
    )


def daily_performance(silver: DataFrame) -> DataFrame:
    """Daily volumes, conversion rate and spend."""
    return (
        silver.groupBy("day_number")
        .agg(
            F.count(F.lit(1)).alias("impressions"),
            count_true("conversion").alias("conversions"),
            count_true("attribution").alias("attributed_conversions"),
            F.sum("cost").alias("daily_spend"),
        )
        .select(
            "day_number",
            "impressions",
            "conversions",
            "attributed_conversions",
            pct("conversions", "impressions").alias("cvr"),
            "daily_spend",
        )
        .orderBy("day_number")
    )


def hourly_performance(silver: DataFrame) -> DataFrame:
    """Volumes, rates, cost and cpo by (hour_of_day, time_period)."""
    return (
        silver.groupBy("hour_of_day", "time_period")
        .agg(*_flag_counts(), F.avg("cost").alias("avg_cost"), F.avg(CPO).alias("avg_cpo"))
        .select(
            "hour_of_day",
            "time_period",
            "impressions",
            "clicks",
            "conversions",
            "attributed_conversions",
            pct("clicks", "impressions").alias("ctr"),
            pct("conversions", "impressions").alias("cvr"),
            "avg_cost",
            "avg_cpo",
        )
        .orderBy("hour_of_day", "time_period")
    )


def weekday_effect(silver: DataFrame, day0: int | None = None) -> DataFrame:
    """Conversion rate per position in the 7-day cycle.

    ``day0`` is the weekday of day 0 (0 = Monday .. 6 = Sunday). The log has
    no calendar, so without it the weekend flag stays NULL.
    """
    cycle = F.pmod(F.col("day_number"), F.lit(7)).cast("int")
    per = silver.groupBy(cycle.alias("day_of_cycle")).agg(
        F.count(F.lit(1)).alias("impressions"),
        count_true("conversion").alias("conversions"),
    )
    if day0 is None:
        weekend = F.lit(None).cast("boolean")
    else:
        weekend = F.pmod(F.lit(int(day0)) + F.col("day_of_cycle"), F.lit(7)).isin(5, 6)
    return per.select(
        "day_of_cycle",
        "impressions",
        "conversions",
        pct("conversions", "impressions").alias("cvr"),
        weekend.alias("is_weekend"),
    ).orderBy("day_of_cycle")


# --- per-campaign reports ----------------------------------------------------


def _campaign_cpo(silver: DataFrame) -> DataFrame:
    return silver.groupBy("campaign").agg(
        F.count(F.lit(1)).alias("impressions"),
        F.avg(CPO).alias("avg_cpo"),
        F.stddev_samp(CPO).alias("stddev_cpo"),
        F.min(CPO).alias("min_cpo"),
        F.max(CPO).alias("max_cpo"),
    )


def cpo_by_campaign(silver: DataFrame, over: int = 100, k: int = 20) -> DataFrame:
    """Campaigns with more than ``over`` rows, top ``k`` by cpo standard deviation."""
    per = (
        _campaign_cpo(silver)
        .where(F.col("impressions") > over)
        .withColumn("cpo_range", F.col("max_cpo") - F.col("min_cpo"))
    )
    return ranked(per, [F.col("stddev_cpo").desc_nulls_last(), F.col("campaign").asc()], k)


def cpo_variability_verdict(silver: DataFrame, tol: float = 0.01, over: int = 100, k: int = 20) -> DataFrame:
    """Impression-level cpo when most checked campaigns vary by more than ``tol``."""
    checked = cpo_by_campaign(silver, over, k)
    return checked.agg(
        F.count(F.lit(1)).alias("campaigns_checked"),
        count_true(F.col("stddev_cpo") > tol).alias("high_variance_campaigns"),
    ).withColumn(
        "verdict",
        F.when(
            F.col("high_variance_campaigns") > F.col("campaigns_checked") / 2.0, "impression-level"
        ).otherwise("campaign-level"),
    )


def campaign_metrics(silver: DataFrame) -> DataFrame:
    """Per campaign: four counts, spend, mean cpo and the shared rates."""
    return (
        silver.groupBy("campaign")
        .agg(*_flag_counts(), F.sum("cost").alias("total_cost"), F.avg(CPO).alias("avg_cpo"))
        .select(
            "campaign",
            "impressions",
            "clicks",
            "conversions",
            "attributed_conversions",
            "total_cost",
            "avg_cpo",
            pct("clicks", "impressions").alias("ctr"),
            pct("conversions", "impressions").alias("cvr"),
            pct("attributed_conversions", "conversions").alias("attribution_rate"),
            ratio("total_cost", "attributed_conversions").alias("cpa"),
        )
    )


def campaign_performance(silver: DataFrame, over: int = 1000, k: int = 20) -> DataFrame:
    """Campaigns with more than ``over`` rows, top ``k`` by attributed conversions."""
    per = campaign_metrics(silver).where(F.col("impressions") > over)
    return ranked(per, [F.col("attributed_conversions").desc(), F.col("campaign").asc()], k)


def cost_efficiency(
    silver: DataFrame, min_attributed: int = 10, k: int = 30, descending: bool = False
) -> DataFrame:
    """Campaigns with at least ``min_attributed`` attributed rows, the ``k``
    cheapest by CPA (``descending=True`` gives the ``k`` dearest).

    Ranks 1..k/2 read as most efficient and the rest as least efficient,
    both within the selected ``k``.
    """
    per = (
        silver.groupBy("campaign")
        .agg(
            F.count(F.lit(1)).alias("impressions"),
            count_true("attribution").alias("attributed_conversions"),
            F.sum("cost").alias("total_cost"),
            F.avg(CPO).alias("avg_cpo"),
            F.avg("cost").alias("avg_impression_cost"),
        )
        .where(F.col("attributed_conversions") >= min_attributed)
        .withColumn("cpa", ratio("total_cost", "attributed_conversions"))
        .withColumn("cpo_cpa_diff", F.col("avg_cpo") - F.col("cpa"))
        .select(
            "campaign",
            "impressions",
            "attributed_conversions",
            "total_cost",
            "cpa",
            "avg_cpo",
            "avg_impression_cost",
            "cpo_cpa_diff",
        )
    )
    cpa = F.col("cpa").desc_nulls_last() if descending else F.col("cpa").asc_nulls_last()
    return ranked(per, [cpa, F.col("campaign").asc()], k)


def cpa_histogram(silver: DataFrame, bins: int = 50) -> DataFrame:
    """Equal-width bins of CPA over the campaigns chosen by ``cost_efficiency``."""
    return histogram(cost_efficiency(silver), "cpa", bins)


def top_converting_campaigns(silver: DataFrame, k: int = 20) -> DataFrame:
    """Top ``k`` campaigns by conversion rate (ties: more impressions, then id)."""
    per = silver.groupBy("campaign").agg(
        F.count(F.lit(1)).alias("impressions"),
        count_true("conversion").alias("conversions"),
    )
    per = per.withColumn("cvr", pct("conversions", "impressions"))
    return ranked(
        per,
        [F.col("cvr").desc_nulls_last(), F.col("impressions").desc(), F.col("campaign").asc()],
        k,
    )


def campaign_attribution(silver: DataFrame, min_conversions: int = 10, k: int = 20) -> DataFrame:
    """Campaigns with at least ``min_conversions`` flagged conversions, top ``k``
    by the share credited to the platform."""
    per = (
        campaign_metrics(silver)
        .where(F.col("conversions") >= min_conversions)
        .select("campaign", "impressions", "conversions", "attributed_conversions", "attribution_rate", "ctr")
    )
    return ranked(per, [F.col("attribution_rate").desc_nulls_last(), F.col("campaign").asc()], k)


def campaign_spend_outliers(silver: DataFrame) -> DataFrame:
    """Spend and CPM per campaign, high/low against the median spend, and an
    upper-outlier flag for CPM above Q3 + 1.5 IQR (over campaigns).

    The thresholds are window aggregates over the per-campaign table (one
    row per campaign), so that table is computed once.
    """
    per = silver.groupBy("campaign").agg(
        F.count(F.lit(1)).alias("impressions"),
        F.sum("cost").alias("total_spend"),
    )
    per = per.withColumn("cpm", F.try_divide(F.col("total_spend") * 1000.0, F.col("impressions")))
    over_campaigns = Window.partitionBy()
    per = per.select(
        "*",
        F.percentile("total_spend", 0.5).over(over_campaigns).alias("median_spend"),
        F.percentile("cpm", [0.25, 0.75]).over(over_campaigns).alias("q"),
    )
    q1, q3 = F.col("q")[0], F.col("q")[1]
    return per.select(
        "campaign",
        "impressions",
        "total_spend",
        "cpm",
        F.when(F.col("total_spend") > F.col("median_spend"), "high").otherwise("low").alias("spend_level"),
        (F.col("cpm") > q3 + 1.5 * (q3 - q1)).alias("is_outlier"),
    )


def spend_elasticity(silver: DataFrame) -> DataFrame:
    """Per campaign slope of ln(daily conversions) on ln(daily spend).

    Only days with both positive enter; the slope is NULL with fewer than
    two such days or constant spend. Below 1 means diminishing returns.
    """
    daily = silver.groupBy("campaign", "day_number").agg(
        F.sum("cost").alias("spend"),
        count_true("conversion").alias("conv"),
    )
    used = (F.col("spend") > 0) & (F.col("conv") > 0)
    x = F.when(used, F.log(F.col("spend")))
    y = F.when(used, F.log(F.col("conv").cast("double")))
    per = daily.groupBy("campaign").agg(
        count_true(used).alias("days_used"),
        F.covar_pop(x, y).alias("_cov"),
        F.var_pop(x).alias("_var"),
        (F.min(x) < F.max(x)).alias("_varies"),
    )
    slope = F.when(
        (F.col("days_used") >= 2) & F.col("_varies"), F.try_divide(F.col("_cov"), F.col("_var"))
    )
    return per.select(
        "campaign",
        "days_used",
        slope.alias("elasticity"),
        (slope < 1).alias("diminishing_returns"),
    )


def unit_costs(silver: DataFrame) -> DataFrame:
    """Cost per click and per acquisition, per campaign and overall (campaign NULL)."""
    return (
        silver.rollup("campaign")
        .agg(
            F.sum("cost").alias("total_cost"),
            count_true("click").alias("clicks"),
            count_true("attribution").alias("attributed_conversions"),
        )
        .select(
            "campaign",
            "total_cost",
            "clicks",
            "attributed_conversions",
            ratio("total_cost", "clicks").alias("cpc"),
            ratio("total_cost", "attributed_conversions").alias("cpa"),
        )
    )


# --- platform credit -------------------------------------------------------


def attribution_baseline(silver: DataFrame) -> DataFrame:
    """Flagged and attributed rows overall and split by click."""
    conv, attr, click = F.col("conversion"), F.col("attribution"), F.col("click")
    return silver.agg(
        count_true(conv).alias("total_conversions"),
        count_true(attr).alias("attributed_conversions"),
        pct(count_true(attr), count_true(conv)).alias("overall_attribution_rate"),
        count_true(click & conv).alias("conversions_with_click"),
        count_true(click & attr).alias("attributed_with_click"),
        count_true(~click & conv).alias("conversions_without_click"),
        count_true(~click & attr).alias("attributed_without_click"),
    )


CLICK_POSITIONS = ["No Click", "First Click", "Second Click", "3rd-4th Click", "5+ Clicks"]


def attribution_by_click_position(silver: DataFrame) -> DataFrame:
    """Platform credit by the click's position before the conversion."""
    pos = F.col("click_pos")
    label = (
        F.when(pos.isNull(), CLICK_POSITIONS[0])
        .when(pos == 0, CLICK_POSITIONS[1])
        .when(pos == 1, CLICK_POSITIONS[2])
        .when(pos <= 3, CLICK_POSITIONS[3])
        .otherwise(CLICK_POSITIONS[4])
    )
    return (
        silver.groupBy(label.alias("click_position"))
        .agg(
            F.count(F.lit(1)).alias("impression_count"),
            count_true("conversion").alias("conversions"),
            count_true("attribution").alias("attributed_conversions"),
        )
        .select(
            _label_rank(F.col("click_position"), CLICK_POSITIONS).alias("rank"),
            "click_position",
            "impression_count",
            "conversions",
            "attributed_conversions",
            pct("attributed_conversions", "conversions").alias("attribution_rate"),
        )
        .orderBy("rank")
    )
