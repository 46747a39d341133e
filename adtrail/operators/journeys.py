"""Gold table of user journeys: one row per ``uid`` (NULL uid is one journey).

For ordinary users the whole table is one ``groupBy`` over silver: sums,
counts and extremes combine map-side, and the ordered sequences come from
one sorted list of (timestamp, impression_id, campaign, click) structs per
user. Time gaps are differences of neighbours in that sorted list, so no
window, no second pass and no join are needed: a single exchange.

Users with very many touches (see ``hot_keys``) are split into time
chunks: each chunk sorts and joins only its own touches, and the user's
strings are the chunk strings concatenated in chunk order, the first gap
of a chunk measured from the last touch of the chunk before. A user's
sequence strings are single output values, so their final assembly is
necessarily one task per user; everything before it is spread out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtrail.functions.columns import join_non_null, ordered_touch
from adtrail.operators.hot_keys import (
    DEFAULT_CHUNK_ROWS,
    DEFAULT_HOT_ROWS,
    DETECT,
    resolve_hot_keys,
    with_chunks,
)
from adtrail.schemas import USER_JOURNEY_COLUMNS

SEP = "|"


def _scalar_aggregates() -> list:
    conv_ts = F.when(F.col("conversion"), F.col("conversion_timestamp"))
    return [
        F.min("day_number").alias("first_touch_day"),
        F.max("day_number").alias("last_touch_day"),
        F.min("timestamp").alias("first_timestamp"),
        F.max(conv_ts).alias("conversion_timestamp"),
        F.count(F.lit(1)).alias("total_impressions"),
        F.sum(F.col("click").cast("long")).alias("total_clicks"),
        F.sum("cost").alias("total_cost"),
        F.bool_or("conversion").alias("converted"),
        F.bool_or("attribution").alias("criteo_attributed"),
        F.sum("cost_per_order_actual").alias("actual_cpo_sum"),
        F.avg("cost_per_order_predicted").alias("avg_predicted_cpo"),
        F.max("click_nb").alias("total_clicks_before_conversion"),
        F.collect_set("conversion_id").alias("conv_ids"),
        F.collect_set("campaign").alias("campaigns"),
    ]


def _clicks(seq: Column) -> Column:
    return F.transform(seq, lambda x: x["click"].cast("int").cast("string"))


def _gaps(seq: Column, first_gap: Column) -> Column:
    """Seconds since the previous touch; ``first_gap`` for the first element.

    Every touch gets an entry: a gap that cannot be measured (a missing
    timestamp on either side) is 0.
    """
    return F.transform(
        seq,
        lambda x, i: F.when(i == 0, first_gap).otherwise(
            F.coalesce(x["ts"] - F.get(seq, i - 1)["ts"], F.lit(0).cast("long"))
        ),
    ).cast("array<string>")


def _sequence_strings(seq: Column) -> list:
    """Sequence columns of a whole journey from its sorted touches."""
    return [
        join_non_null(seq["campaign"], SEP).alias("campaign_sequence"),
        join_non_null(_clicks(seq), SEP).alias("click_sequence"),
        join_non_null(_gaps(seq, F.lit(0).cast("long")), SEP).alias("gap_sequence"),
        seq[0]["campaign"].alias("first_touch_campaign"),
        F.element_at(seq, -1)["campaign"].alias("last_touch_campaign"),
    ]


def _finish(df: DataFrame) -> DataFrame:
    """Final journey columns from scalar aggregates and sequence strings."""
    length_days = F.col("last_touch_day") - F.col("first_touch_day")
    unique_campaigns = F.size("campaigns").cast("long")
    return df.select(
        "uid",
        "first_touch_day",
        "last_touch_day",
        length_days.alias("journey_length_days"),
        "first_timestamp",
        "conversion_timestamp",
        (F.col("conversion_timestamp") - F.col("first_timestamp")).alias("time_to_conversion_seconds"),
        "total_impressions",
        "total_clicks",
        "total_cost",
        "converted",
        "criteo_attributed",
        "actual_cpo_sum",
        "avg_predicted_cpo",
        "total_clicks_before_conversion",
        "campaign_sequence",
        "click_sequence",
        # NULL uid rows form one journey, but its gaps are left NULL.
        F.when(F.col("uid").isNotNull(), F.col("gap_sequence")).alias("time_gaps_seconds"),
        join_non_null(F.array_sort("conv_ids"), SEP).alias("conversion_ids"),
        unique_campaigns.alias("unique_campaigns"),
        "first_touch_campaign",
        "last_touch_campaign",
        (unique_campaigns > 1).alias("cross_channel_journey"),
        F.when(
            F.col("total_impressions") > 1,
            length_days.cast("double") / (F.col("total_impressions") - 1).cast("double"),
        )
        .otherwise(F.lit(0.0))
        .alias("avg_days_between_touches"),
        F.when(F.col("criteo_attributed"), F.col("total_cost")).alias("user_acquisition_cost"),
    ).select(*USER_JOURNEY_COLUMNS)


def _ordinary_journeys(rows: DataFrame) -> DataFrame:
    seq = F.col("seq")
    agg = rows.groupBy("uid").agg(
        *_scalar_aggregates(), F.sort_array(F.collect_list(ordered_touch("campaign", "click"))).alias("seq")
    )
    return agg.select("*", *_sequence_strings(seq)).drop("seq")


def _chunked_journeys(rows: DataFrame) -> DataFrame:
    """Journeys of hot users from per-chunk sequence pieces."""
    seq = F.col("seq")
    per_chunk = rows.groupBy("_key", "_chunk").agg(
        F.sort_array(F.collect_list(ordered_touch("campaign", "click"))).alias("seq")
    )
    # Inner gaps of a chunk; its first gap needs the chunk before, below.
    pieces = per_chunk.select(
        "_key",
        F.struct(
            F.col("_chunk").alias("chunk"),
            join_non_null(seq["campaign"], SEP).alias("campaigns"),
            join_non_null(_clicks(seq), SEP).alias("clicks"),
            join_non_null(F.slice(_gaps(seq, F.lit(None).cast("long")), 2, 1 << 30), SEP).alias(
                "inner_gaps"
            ),
            seq[0]["ts"].alias("first_ts"),
            F.element_at(seq, -1)["ts"].alias("last_ts"),
            seq[0]["campaign"].alias("first_campaign"),
            F.element_at(seq, -1)["campaign"].alias("last_campaign"),
        ).alias("p"),
    )
    parts = pieces.groupBy("_key").agg(F.sort_array(F.collect_list("p")).alias("ps"))
    ps = F.col("ps")
    lead_gaps = F.transform(
        ps,
        lambda p, i: F.concat_ws(
            SEP,
            F.when(i == 0, F.lit("0")).otherwise(
                F.coalesce(p["first_ts"] - F.get(ps, i - 1)["last_ts"], F.lit(0).cast("long")).cast(
                    "string"
                )
            ),
            p["inner_gaps"],
        ),
    )
    strings = parts.select(
        "_key",
        join_non_null(ps["campaigns"], SEP).alias("campaign_sequence"),
        join_non_null(ps["clicks"], SEP).alias("click_sequence"),
        join_non_null(lead_gaps, SEP).alias("gap_sequence"),
        ps[0]["first_campaign"].alias("first_touch_campaign"),
        F.element_at(ps, -1)["last_campaign"].alias("last_touch_campaign"),
    )
    scalars = rows.groupBy("_key").agg(*_scalar_aggregates())
    return scalars.join(strings, "_key").withColumn("uid", F.col("_key")["v"]).drop("_key")


def user_journeys(
    silver: DataFrame,
    hot_rows: int = DEFAULT_HOT_ROWS,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    hot_keys=DETECT,
) -> DataFrame:
    """The 25-column user journeys table from silver rows.

    ``hot_keys`` is a hot-user table already found for these rows (or None
    when there is none); by default the users are counted here.
    """
    cols = [
        "uid",
        "timestamp",
        "impression_id",
        "day_number",
        "campaign",
        "click",
        "conversion",
        "conversion_timestamp",
        "attribution",
        "cost",
        "cost_per_order_actual",
        "cost_per_order_predicted",
        "click_nb",
        "conversion_id",
    ]
    base = silver.select(*cols)
    hot_keys = resolve_hot_keys(base, "uid", hot_keys, hot_rows, chunk_rows)
    if hot_keys is None:
        return _finish(_ordinary_journeys(base))
    rows = with_chunks(base, "uid", hot_keys)
    ordinary = _ordinary_journeys(rows.where(~F.col("_is_hot")).select(*cols))
    hot = _chunked_journeys(rows.where(F.col("_is_hot")))
    return _finish(ordinary).unionByName(_finish(hot))


# Column groups of the journey table. Each selects from ``user_journeys``;
# Catalyst prunes the aggregates a group does not use, so a group costs no
# more than its own columns.


def _group(silver: DataFrame, cols: list[str]) -> DataFrame:
    return user_journeys(silver).select("uid", *cols)


def journey_span(silver: DataFrame) -> DataFrame:
    """First and last touch day, their difference, first timestamp and
    mean days between touches."""
    return _group(
        silver,
        ["first_touch_day", "last_touch_day", "journey_length_days", "first_timestamp",
         "avg_days_between_touches"],
    )


def journey_totals(silver: DataFrame) -> DataFrame:
    """Impressions, clicks, cost and clicks before conversion per user."""
    return _group(
        silver, ["total_impressions", "total_clicks", "total_cost", "total_clicks_before_conversion"]
    )


def journey_outcome(silver: DataFrame) -> DataFrame:
    """Converted, platform-attributed, latest conversion time and time to it."""
    return _group(
        silver,
        ["converted", "criteo_attributed", "conversion_timestamp", "time_to_conversion_seconds"],
    )


def journey_costs(silver: DataFrame) -> DataFrame:
    """Actual cpo sum, mean predicted cpo and acquisition cost per user."""
    return _group(silver, ["actual_cpo_sum", "avg_predicted_cpo", "user_acquisition_cost"])


def journey_sequences(silver: DataFrame) -> DataFrame:
    """Campaign and click sequences in journey order."""
    return _group(silver, ["campaign_sequence", "click_sequence"])


def journey_time_gaps(silver: DataFrame) -> DataFrame:
    """Seconds since the previous touch, in journey order."""
    return _group(silver, ["time_gaps_seconds"])


def journey_conversion_ids(silver: DataFrame) -> DataFrame:
    """Distinct conversion ids of the user, sorted as text."""
    return _group(silver, ["conversion_ids"])


def journey_endpoints(silver: DataFrame) -> DataFrame:
    """Campaigns of the first and last touch."""
    return _group(silver, ["first_touch_campaign", "last_touch_campaign"])


def journey_diversity(silver: DataFrame) -> DataFrame:
    """Distinct campaigns seen and whether the journey crossed campaigns."""
    return _group(silver, ["unique_campaigns", "cross_channel_journey"])
