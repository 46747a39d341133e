"""Multi-touch attribution models and what is built on their credit.

A *journey* is either the touches sharing one ``conversion_id``
(``grain="conversion"``) or all touches of a converting user
(``grain="user"``). Four models share one output shape
(``model, journey_id, impression_id, campaign, credit``), credit summing to
1 per model and journey:

- first touch: all credit to the earliest touch;
- last touch: all credit to the latest touch;
- linear: 1/n to each of n touches;
- Shapley: in the game where a set of campaigns is worth the journeys whose
  campaigns all lie in it, each of a journey's k distinct campaigns is worth
  1/k (Zhao, Mahboobi and Bagheri, 2018), split evenly over its m touches.

All four come from one pass: a per-(journey, campaign) aggregate (combined
map-side, so even a huge journey is reduced before the shuffle), journey
totals from a window over that small table, and one join back to the
touches on (journey, campaign). No
window sorts a whole journey in one task, and adaptive execution can split
a skewed join partition.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtrail.functions.columns import count_true, pct, ratio
from adtrail.operators.hot_keys import touch_key
from adtrail.schemas import CREDIT_COLUMNS

MODELS = ["first_touch", "last_touch", "linear", "shapley"]

# Credit sums are compared with a threshold after floating-point addition;
# this margin absorbs rounding and is far below the gap between distinct
# fractions of any realistic journey.
FRACTION_MARGIN = 1e-9


def journey_touches(silver: DataFrame, grain: str = "conversion") -> DataFrame:
    """Touches of every journey with ``journey_id`` and the fields the models use."""
    cols = ["impression_id", "campaign", "timestamp", "click", "attribution", "cost"]
    if grain == "conversion":
        return silver.where(F.col("conversion_id").isNotNull()).select(
            F.col("conversion_id").alias("journey_id"), *cols
        )
    if grain == "user":
        converted = (
            silver.groupBy("uid")
            .agg(F.bool_or("conversion").alias("converted"))
            .where(F.col("converted"))
            .select("uid")
        )
        touches = silver.alias("s").join(
            converted.alias("c"), F.col("s.uid").eqNullSafe(F.col("c.uid")), "left_semi"
        )
        return touches.select(F.col("uid").alias("journey_id"), *cols)
    raise ValueError(f"unknown grain {grain!r}; use 'conversion' or 'user'")


def credit_context(touches: DataFrame) -> DataFrame:
    """Each touch with its journey's n, k, first and last touch keys and the
    number m of its campaign's touches in the journey."""
    t = touches.withColumn("_key", touch_key())
    per_campaign = t.groupBy("journey_id", "campaign").agg(
        F.count(F.lit(1)).alias("m"),
        F.min("_key").alias("_first_c"),
        F.max("_key").alias("_last_c"),
    )
    # Journey totals over the per-campaign table: a journey has at most one
    # row per campaign there, so this window stays small however long the
    # journey is.
    journey = Window.partitionBy("journey_id")
    ctx = per_campaign.select(
        "journey_id",
        "campaign",
        "m",
        F.sum("m").over(journey).alias("n"),
        # NULL campaign counts as one more campaign, so credit still sums to 1.
        F.count(F.lit(1)).over(journey).alias("k"),
        F.min("_first_c").over(journey).alias("_first"),
        F.max("_last_c").over(journey).alias("_last"),
    )
    return t.alias("t").join(
        ctx.alias("x"),
        F.col("t.journey_id").eqNullSafe(F.col("x.journey_id"))
        & F.col("t.campaign").eqNullSafe(F.col("x.campaign")),
    ).select(
        F.col("t.journey_id").alias("journey_id"),
        "impression_id",
        F.col("t.campaign").alias("campaign"),
        "click",
        "attribution",
        "_key",
        "m",
        "n",
        "k",
        "_first",
        "_last",
    )


def credit_columns() -> dict[str, Column]:
    """Each model's credit for one touch of ``credit_context``, by model name."""
    one, zero = F.lit(1.0), F.lit(0.0)
    return {
        "first_touch": F.when(F.col("_key") == F.col("_first"), one).otherwise(zero),
        "last_touch": F.when(F.col("_key") == F.col("_last"), one).otherwise(zero),
        "linear": F.lit(1.0) / F.col("n").cast("double"),
        "shapley": F.lit(1.0) / (F.col("k") * F.col("m")).cast("double"),
    }


def _credits() -> Column:
    """Array of (model, credit) structs for one touch, in model order."""
    return F.array(
        *[
            F.struct(F.lit(name).alias("model"), c.alias("credit"))
            for name, c in credit_columns().items()
        ]
    )


def all_model_credit(silver: DataFrame, grain: str = "conversion", extra: list[str] | None = None) -> DataFrame:
    """Credit rows of all four models, four rows per touch, from one pass."""
    ctx = credit_context(journey_touches(silver, grain))
    keep = extra or []
    return ctx.select(
        "journey_id", "impression_id", "campaign", *keep, F.explode(_credits()).alias("mc")
    ).select(
        F.col("mc.model").alias("model"),
        "journey_id",
        "impression_id",
        "campaign",
        F.col("mc.credit").alias("credit"),
        *keep,
    )


def wide_credit(silver: DataFrame, grain: str = "conversion") -> DataFrame:
    """One row per touch with each model's credit as its own column
    (``first_touch_credit`` .. ``shapley_credit``)."""
    ctx = credit_context(journey_touches(silver, grain))
    return ctx.select(
        "journey_id",
        "impression_id",
        "campaign",
        "click",
        "attribution",
        *[c.alias(f"{m}_credit") for m, c in credit_columns().items()],
    )


def model_credit(silver: DataFrame, model: str, grain: str = "conversion") -> DataFrame:
    """Credit rows of one model."""
    if model not in MODELS:
        raise ValueError(f"unknown model {model!r}; use one of {MODELS}")
    ctx = credit_context(journey_touches(silver, grain))
    return ctx.select(
        F.lit(model).alias("model"),
        "journey_id",
        "impression_id",
        "campaign",
        credit_columns()[model].alias("credit"),
    )


def first_touch_attribution(silver: DataFrame, grain: str = "conversion") -> DataFrame:
    """First-touch model: each journey's whole credit goes to its earliest touch."""
    return model_credit(silver, "first_touch", grain)


def last_touch_attribution(silver: DataFrame, grain: str = "conversion") -> DataFrame:
    """Last-touch model: each journey's whole credit goes to its latest touch."""
    return model_credit(silver, "last_touch", grain)


def linear_attribution(silver: DataFrame, grain: str = "conversion") -> DataFrame:
    """Linear model: 1/n of the credit to each of a journey's n touches."""
    return model_credit(silver, "linear", grain)


def shapley_attribution(silver: DataFrame, grain: str = "conversion") -> DataFrame:
    """Shapley model: each of a journey's k distinct campaigns gets 1/k,
    split evenly over that campaign's m touches (1/(k*m) per touch)."""
    return model_credit(silver, "shapley", grain)


def attributed_conversions(silver: DataFrame, grain: str = "conversion") -> DataFrame:
    """The credit table of all four models side by side (four rows per touch)."""
    return all_model_credit(silver, grain).select(*CREDIT_COLUMNS)


def _fractions_reach(parts: Column, k: Column, share: Fraction) -> Column:
    """Whether the sum of ``clicks / m`` over ``parts`` is at least ``share * k``.

    The sum is kept as one fraction of whole numbers. Only if these outgrow 38
    digits do doubles decide.
    """

    def whole(c: Column) -> Column:
        return c.try_cast("decimal(38,0)")

    start = F.struct(whole(F.lit(0)).alias("top"), whole(F.lit(1)).alias("bottom"))
    total = F.aggregate(
        parts, start,
        lambda t, p: F.struct(
            whole(F.try_add(F.try_multiply(t["top"], whole(p["m"])), F.try_multiply(whole(p["clicks"]), t["bottom"]))).alias("top"),
            whole(F.try_multiply(t["bottom"], whole(p["m"]))).alias("bottom"),
        ),
    )
    exact = F.try_multiply(total["top"], whole(F.lit(share.denominator))) >= F.try_multiply(total["bottom"], whole(k * share.numerator))
    near = F.aggregate(parts, F.lit(0.0), lambda t, p: t + p["clicks"] / p["m"]) >= k * float(share) - FRACTION_MARGIN
    return F.coalesce(exact, near)


def model_agreement(silver: DataFrame, threshold: float = 0.5, grain: str = "conversion") -> DataFrame:
    """Agreement of each model with the platform's own credit label.

    A journey is predicted attributed when its clicked touches hold at least
    ``threshold`` of the credit, compared as whole-number fractions; its label
    is any attributed touch.
    """
    share = Fraction(threshold).limit_denominator(1000)
    touches = credit_context(journey_touches(silver, grain))
    clicked = F.col("click")
    # Touches of campaigns with equally many touches hold the same credit.
    sizes = touches.groupBy("journey_id", "k", "n", "m").agg(
        F.coalesce(F.bool_or("attribution"), F.lit(False)).alias("label"),
        F.count_if(clicked).alias("clicks"),
        F.coalesce(F.bool_or(clicked & (F.col("_key") == F.col("_first"))), F.lit(False)).alias("first_touch"),
        F.coalesce(F.bool_or(clicked & (F.col("_key") == F.col("_last"))), F.lit(False)).alias("last_touch"),
    )
    per_journey = sizes.groupBy("journey_id", "k", "n").agg(
        F.bool_or("label").alias("label"),
        (F.bool_or("first_touch") | F.lit(share <= 0)).alias("first_touch"),
        (F.bool_or("last_touch") | F.lit(share <= 0)).alias("last_touch"),
        (F.sum("clicks") * share.denominator >= F.col("n") * share.numerator).alias("linear"),
        _fractions_reach(F.collect_list(F.struct("clicks", "m")), F.col("k"), share).alias("shapley"),
    )
    per = per_journey.select(
        "label", F.explode(F.array(*[F.struct(F.lit(m).alias("model"), F.col(m).alias("pred")) for m in MODELS])).alias("mp")
    ).select("label", "mp.model", "mp.pred")
    pred = F.col("pred")
    lab = F.col("label")
    counts = per.groupBy("model").agg(
        count_true(pred & lab).alias("true_positives"),
        count_true(pred & ~lab).alias("false_positives"),
        count_true(~pred & ~lab).alias("true_negatives"),
        count_true(~pred & lab).alias("false_negatives"),
    )
    tp, fp, tn, fn = (F.col(c) for c in ["true_positives", "false_positives", "true_negatives", "false_negatives"])
    precision = ratio(tp, tp + fp)
    recall = ratio(tp, tp + fn)
    return counts.select(
        "model",
        "true_positives",
        "false_positives",
        "true_negatives",
        "false_negatives",
        ratio(tp + tn, tp + fp + tn + fn).alias("agreement"),
        precision.alias("precision"),
        recall.alias("recall"),
        F.try_divide(2.0 * precision * recall, precision + recall).alias("f1"),
    ).orderBy("model")


def campaign_spend(silver: DataFrame) -> DataFrame:
    """Per campaign of silver: impressions, spend, flags and mean cpo."""
    return silver.groupBy("campaign").agg(
        F.count(F.lit(1)).alias("impressions"),
        F.sum("cost").alias("spend"),
        count_true("click").alias("clicks"),
        count_true("conversion").alias("conversions"),
        count_true("attribution").alias("platform_attributed"),
        F.avg("cost_per_order_predicted").alias("avg_cpo"),
    )


def campaign_credit(silver: DataFrame, grain: str = "conversion") -> DataFrame:
    """Per campaign, the credited conversions of each model as columns."""
    wide = wide_credit(silver, grain)
    return wide.groupBy("campaign").agg(
        *[F.sum(f"{m}_credit").alias(f"{m}_credit") for m in MODELS]
    )


def model_cpa(silver: DataFrame, grain: str = "conversion") -> DataFrame:
    """Cost per acquisition per model and campaign, and its gap to mean cpo.

    Campaigns without credit stay in, with 0 credited conversions and a NULL
    CPA. The per-campaign tables are joined NULL-safely on campaign.
    """
    spend = campaign_spend(silver)
    credit = campaign_credit(silver, grain)
    wide = spend.alias("s").join(
        credit.alias("c"), F.col("s.campaign").eqNullSafe(F.col("c.campaign")), "left"
    )
    long = wide.select(
        F.col("s.campaign").alias("campaign"),
        "spend",
        "avg_cpo",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(m).alias("model"),
                        F.coalesce(F.col(f"{m}_credit"), F.lit(0.0)).alias("credited_conversions"),
                    )
                    for m in MODELS
                ]
            )
        ).alias("mc"),
    )
    cpa = ratio("spend", "mc.credited_conversions")
    return long.select(
        F.col("mc.model").alias("model"),
        "campaign",
        F.col("mc.credited_conversions").alias("credited_conversions"),
        "spend",
        cpa.alias("model_cpa"),
        "avg_cpo",
        (cpa - F.col("avg_cpo")).alias("cpa_cpo_gap"),
    )


def campaign_attribution_scorecard(silver: DataFrame, grain: str = "conversion") -> DataFrame:
    """One row per campaign: delivery, spend, rates, platform credit and the
    conversions credited by each model (0 when none)."""
    spend = campaign_spend(silver)
    credit = campaign_credit(silver, grain)
    wide = spend.alias("s").join(
        credit.alias("c"), F.col("s.campaign").eqNullSafe(F.col("c.campaign")), "left"
    )
    return wide.select(
        F.col("s.campaign").alias("campaign"),
        "impressions",
        "spend",
        pct("clicks", "impressions").alias("ctr"),
        pct("conversions", "impressions").alias("cvr"),
        "platform_attributed",
        *[F.coalesce(F.col(f"{m}_credit"), F.lit(0.0)).alias(f"{m}_credit") for m in MODELS],
    )


def roas(silver: DataFrame, value_per_conversion: float) -> DataFrame:
    """Return on ad spend under last-touch credit, per campaign and overall
    (campaign NULL); the caller supplies the value of one conversion."""
    if value_per_conversion <= 0:
        raise ValueError("value_per_conversion must be positive")
    # Spend rows and credited-conversion rows in one tall table, so one
    # rollup gives every campaign and the whole in a single aggregation.
    spend_rows = silver.select("campaign", F.col("cost").alias("spend"), F.lit(0).alias("credit"))
    credit_rows = (
        last_touch_attribution(silver)
        .where(F.col("credit") > 0)
        .select("campaign", F.lit(None).cast("double").alias("spend"), F.lit(1).alias("credit"))
    )
    both = (
        spend_rows.unionByName(credit_rows)
        .rollup("campaign")
        .agg(F.sum("spend").alias("spend"), F.sum("credit").cast("long").alias("credited_conversions"))
    )
    revenue = F.col("credited_conversions") * float(value_per_conversion)
    r = ratio(revenue, "spend")
    return both.select(
        "campaign",
        "spend",
        "credited_conversions",
        revenue.alias("revenue"),
        r.alias("roas"),
        (r > 1).alias("profitable"),
    )


def budget_allocation(
    silver: DataFrame,
    model: str = "shapley",
    step: float = 0.5,
    grain: str = "conversion",
) -> DataFrame:
    """Propose campaign budgets that follow attributed returns.

    Keeps the total spend and moves each campaign's share a fraction
    ``step`` of the way from its current spend share toward its share of
    the conversions credited by ``model``. ``conversions_per_spend`` is the
    attributed return a unit of spend buys today; campaigns that return
    more than average gain budget.
    """
    if not 0.0 <= step <= 1.0:
        raise ValueError("step must lie in [0, 1]")
    card = campaign_attribution_scorecard(silver, grain).select(
        "campaign", "spend", F.col(f"{model}_credit").alias("credited_conversions")
    )
    # Totals over the campaign table (one row per campaign) by a window,
    # so the per-campaign plan is not computed a second time.
    everything = Window.partitionBy()
    card = card.select(
        "*",
        F.sum("spend").over(everything).alias("total_spend"),
        F.sum("credited_conversions").over(everything).alias("total_credit"),
    )
    spend_share = ratio("spend", "total_spend")
    credit_share = F.coalesce(ratio("credited_conversions", "total_credit"), spend_share)
    proposed = F.col("total_spend") * ((1.0 - step) * spend_share + step * credit_share)
    out = card.select(
        "campaign",
        "spend",
        F.lit(model).alias("model"),
        "credited_conversions",
        spend_share.alias("spend_share"),
        credit_share.alias("credit_share"),
        ratio("credited_conversions", "spend").alias("conversions_per_spend"),
        ratio("spend", "credited_conversions").alias("cost_per_credited_conversion"),
        proposed.alias("proposed_budget"),
    )
    change = F.col("proposed_budget") - F.col("spend")
    return out.withColumn("budget_change", change).withColumn(
        "action",
        F.when(change > 1e-12 * F.abs(F.col("spend")), "increase")
        .when(change < -1e-12 * F.abs(F.col("spend")), "decrease")
        .otherwise("hold"),
    )
