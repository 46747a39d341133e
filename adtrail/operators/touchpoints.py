"""Gold table of campaign touchpoints: every silver row with its journey context.

A journey is the rows of one ``uid`` (NULL is one journey) ordered by
(timestamp, impression_id). Ordinary journeys are handled by windows over
``(struct(uid), chunk 0)`` that share one exchange: the per-campaign window
and the join with the hot-chunk table reuse that partitioning.

Very large journeys (see ``hot_keys``) are split into time chunks so no
task sorts a whole journey. Each chunk is ranked on its own; a small table
with one row per hot chunk then carries what a chunk needs from earlier
ones (rows before it, the campaign of the touch just before it, earlier
touches per campaign) and the journey-wide values, and is joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtrail.operators.hot_keys import (
    DEFAULT_CHUNK_ROWS,
    DEFAULT_HOT_ROWS,
    DETECT,
    resolve_hot_keys,
    touch_key,
    with_chunks,
)
from adtrail.schemas import SECONDS_PER_DAY, TOUCHPOINT_BASE_COLUMNS, TOUCHPOINT_COLUMNS


def touch_order() -> list:
    """Journey order: timestamp, then impression_id, missing values last."""
    return [F.col("timestamp").asc_nulls_last(), F.col("impression_id").asc_nulls_last()]


def _conv_ts():
    return F.when(F.col("conversion"), F.col("conversion_timestamp"))


def _hot_chunk_context(rows: DataFrame) -> DataFrame:
    """One row per chunk of a hot journey: offsets and journey-wide values."""
    hot = rows.where(F.col("_is_hot"))
    by_chunk = Window.partitionBy("_key").orderBy("_chunk")
    before = by_chunk.rowsBetween(Window.unboundedPreceding, -1)
    chunks = hot.groupBy("_key", "_chunk").agg(
        F.count(F.lit(1)).alias("_cn"),
        F.max_by("campaign", touch_key()).alias("_clast"),
    )
    chunks = chunks.select(
        "_key",
        "_chunk",
        F.coalesce(F.sum("_cn").over(before), F.lit(0)).alias("_coff"),
        F.lag("_clast").over(by_chunk).alias("_cprev"),
    )
    per_campaign = hot.groupBy("_key", "_chunk", "campaign").agg(F.count(F.lit(1)).alias("_m"))
    camp_before = (
        Window.partitionBy("_key", "campaign")
        .orderBy("_chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    per_campaign = per_campaign.withColumn(
        "_mprev", F.coalesce(F.sum("_m").over(camp_before), F.lit(0))
    )
    maps = per_campaign.groupBy("_key", "_chunk").agg(
        F.map_from_entries(
            F.collect_list(F.struct(F.struct("campaign").alias("k"), F.col("_mprev").alias("v")))
        ).alias("_cmap")
    )
    journey = hot.groupBy("_key").agg(
        F.count(F.lit(1)).alias("_un"),
        F.min("timestamp").alias("_ufirst"),
        F.max(_conv_ts()).alias("_uconv"),
        F.bool_or("attribution").alias("_uattr"),
    )
    ctx = chunks.join(maps, ["_key", "_chunk"]).join(journey, "_key")
    return ctx.select(
        F.col("_key").alias("_kkey"),
        F.col("_chunk").alias("_kchunk"),
        "_coff",
        "_cprev",
        "_cmap",
        "_un",
        "_ufirst",
        "_uconv",
        "_uattr",
    )


def campaign_touchpoints(
    silver: DataFrame,
    hot_rows: int = DEFAULT_HOT_ROWS,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    hot_keys=DETECT,
) -> DataFrame:
    """The 30-column touchpoints table: 17 silver columns and 13 derived.

    ``hot_keys`` is a hot-user table already found for these rows (or None
    when there is none); by default the users are counted here.
    """
    base = silver.select(*TOUCHPOINT_BASE_COLUMNS, "conversion_timestamp")
    hot_keys = resolve_hot_keys(base, "uid", hot_keys, hot_rows, chunk_rows)
    if hot_keys is None:
        # Nothing is joined back, so the plain uid column (NULL uid one
        # partition) can key the windows.
        rows = base.select(
            "*",
            F.col("uid").alias("_key"),
            F.lit(0).cast("long").alias("_chunk"),
            F.lit(False).alias("_is_hot"),
        )
    else:
        rows = with_chunks(base, "uid", hot_keys)
    part = Window.partitionBy("_key", "_chunk")
    ordered = part.orderBy(*touch_order())
    by_campaign = Window.partitionBy("_key", "_chunk", "campaign").orderBy(*touch_order())
    local = rows.select(
        *TOUCHPOINT_BASE_COLUMNS,
        "_key",
        "_chunk",
        "_is_hot",
        F.row_number().over(ordered).alias("_lpos"),
        F.count(F.lit(1)).over(part).alias("_ln"),
        F.min("timestamp").over(part).alias("_lfirst"),
        F.max(_conv_ts()).over(part).alias("_lconv"),
        F.bool_or("attribution").over(part).alias("_lattr"),
        F.lag("campaign").over(ordered).alias("_lprev"),
        F.row_number().over(by_campaign).alias("_lexp"),
    )
    if hot_keys is None:
        ctx_cols = {
            "_coff": "long", "_cprev": "string", "_cmap": "map<struct<campaign:string>,bigint>",
            "_un": "long", "_ufirst": "long", "_uconv": "long", "_uattr": "boolean",
        }
        joined = local.select("*", *[F.lit(None).cast(t).alias(c) for c, t in ctx_cols.items()])
    else:
        ctx = _hot_chunk_context(rows)
        joined = local.join(
            ctx,
            (F.col("_key") == F.col("_kkey")) & (F.col("_chunk") == F.col("_kchunk")),
            "left",
        )
    hot = F.col("_is_hot")
    pos = (F.coalesce(F.col("_coff"), F.lit(0)) + F.col("_lpos")).cast("long")
    length = F.when(hot, F.col("_un")).otherwise(F.col("_ln")).cast("long")
    first_ts = F.when(hot, F.col("_ufirst")).otherwise(F.col("_lfirst"))
    conv_ts = F.when(hot, F.col("_uconv")).otherwise(F.col("_lconv"))
    prev = F.when(F.col("_lpos") == 1, F.col("_cprev")).otherwise(F.col("_lprev"))
    earlier = F.coalesce(F.try_element_at("_cmap", F.struct("campaign")), F.lit(0))
    exposure = (earlier + F.col("_lexp")).cast("long")
    day = float(SECONDS_PER_DAY)
    return joined.select(
        *TOUCHPOINT_BASE_COLUMNS,
        pos.alias("touchpoint_position"),
        (pos == 1).alias("is_first_touch"),
        (pos == length).alias("is_last_touch"),
        length.alias("total_journey_length"),
        ((F.col("timestamp") - first_ts) / day).alias("days_since_first_touch"),
        ((conv_ts - F.col("timestamp")) / day).alias("days_until_conversion"),
        (pos.cast("double") / length.cast("double")).alias("position_normalized"),
        (exposure > 1).alias("is_repeat_campaign"),
        exposure.alias("campaign_exposure_count"),
        (prev.isNotNull() & (prev != F.col("campaign"))).alias("cross_channel_flag"),
        F.when(hot, F.col("_uattr")).otherwise(F.col("_lattr")).alias("user_has_criteo_attribution"),
        (F.col("click") & F.col("conversion")).alias("is_converting_click"),
        (F.col("click_pos") == 0).alias("is_first_click_in_sequence"),
    ).select(*TOUCHPOINT_COLUMNS)


# Column groups of the touchpoints table; unused windows are pruned.


def _group(silver: DataFrame, cols: list[str]) -> DataFrame:
    return campaign_touchpoints(silver).select("impression_id", "uid", *cols)


def touch_position(silver: DataFrame) -> DataFrame:
    """Place in the journey, journey length, first/last flags, normalised place."""
    return _group(
        silver,
        ["touchpoint_position", "total_journey_length", "is_first_touch", "is_last_touch",
         "position_normalized"],
    )


def touch_timing(silver: DataFrame) -> DataFrame:
    """Days since the journey's first touch and until its latest conversion."""
    return _group(silver, ["days_since_first_touch", "days_until_conversion"])


def campaign_exposure(silver: DataFrame) -> DataFrame:
    """Running count of the user's touches of this campaign, and repeat flag."""
    return _group(silver, ["campaign_exposure_count", "is_repeat_campaign"])


def campaign_switch(silver: DataFrame) -> DataFrame:
    """Whether the previous touch was of another campaign."""
    return _group(silver, ["cross_channel_flag"])


def user_attribution_flag(silver: DataFrame) -> DataFrame:
    """Whether any touch of the user's journey was attributed."""
    return _group(silver, ["user_has_criteo_attribution"])


def click_flags(silver: DataFrame) -> DataFrame:
    """Converting click, and first click before the conversion."""
    return _group(silver, ["is_converting_click", "is_first_click_in_sequence"])
