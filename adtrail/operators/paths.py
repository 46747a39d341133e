"""Conversion paths: the touches sharing one ``conversion_id``, in time order.

``conversion_paths`` is one ``groupBy("conversion_id")`` for ordinary ids;
counts and sums combine map-side and the path string comes from a sorted
list of (timestamp, impression_id, campaign) structs. Ids with very many
touches are chunked in time (see ``hot_keys``). Reports that need only
lengths or flags never build path strings: Catalyst prunes the unused
aggregate. The touch-position analysis
uses per-user first/last keys from an aggregate joined back, instead of a
window, so a very long journey never has to be sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.functions.columns import count_true, join_non_null, ordered_touch, pct
from adtrail.functions.stats import describe, ranked
from adtrail.operators.analysis import _label_rank
from adtrail.operators.hot_keys import (
    DEFAULT_CHUNK_ROWS,
    DEFAULT_HOT_ROWS,
    find_hot_keys,
    touch_key,
    with_chunks,
)

PATH_SEPARATOR = " -> "


def _path_scalars() -> list:
    return [
        F.count(F.lit(1)).alias("touchpoints_in_path"),
        F.size(F.collect_set("campaign")).cast("long").alias("unique_campaigns_in_path"),
        count_true("click").alias("clicks_in_path"),
        F.when(F.bool_or("attribution"), 1).otherwise(0).cast("int").alias("criteo_attributed"),
        F.sum("cost").alias("total_path_cost"),
        F.avg("cost_per_order_predicted").alias("avg_path_cpo"),
    ]


PATH_COLUMNS = [
    "conversion_id",
    "touchpoints_in_path",
    "unique_campaigns_in_path",
    "clicks_in_path",
    "criteo_attributed",
    "journey_path",
    "total_path_cost",
    "avg_path_cpo",
]


def conversion_paths(
    silver: DataFrame,
    hot_rows: int = DEFAULT_HOT_ROWS,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """One row per non-NULL conversion id: touches, distinct campaigns,
    clicks, platform credit (0/1), ordered campaign path, spend and mean cpo.

    Ordinary ids take one aggregate; ids with more than ``hot_rows`` touches
    build their path from time chunks joined in order (see ``hot_keys``).
    """
    cols = ["conversion_id", "timestamp", "impression_id", "campaign", "click", "attribution",
            "cost", "cost_per_order_predicted"]
    base = silver.where(F.col("conversion_id").isNotNull()).select(*cols)
    seq = F.col("_seq")

    def ordinary(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("conversion_id")
            .agg(*_path_scalars(), F.sort_array(F.collect_list(ordered_touch("campaign"))).alias("_seq"))
            .withColumn("journey_path", join_non_null(seq["campaign"], PATH_SEPARATOR))
            .select(*PATH_COLUMNS)
        )

    hot_keys = find_hot_keys(base, "conversion_id", hot_rows, chunk_rows)
    if hot_keys is None:
        return ordinary(base)
    rows = with_chunks(base, "conversion_id", hot_keys)
    plain = ordinary(rows.where(~F.col("_is_hot")).select(*cols))
    hot = rows.where(F.col("_is_hot"))
    pieces = hot.groupBy("conversion_id", "_chunk").agg(
        F.sort_array(F.collect_list(ordered_touch("campaign"))).alias("_seq")
    ).select(
        "conversion_id",
        F.struct("_chunk", join_non_null(seq["campaign"], PATH_SEPARATOR).alias("s")).alias("p"),
    )
    strings = pieces.groupBy("conversion_id").agg(
        join_non_null(F.sort_array(F.collect_list("p"))["s"], PATH_SEPARATOR).alias("journey_path")
    )
    chunked = (
        hot.groupBy("conversion_id")
        .agg(*_path_scalars())
        .join(strings, "conversion_id")
        .select(*PATH_COLUMNS)
    )
    return plain.unionByName(chunked)


def _path_lengths(silver: DataFrame) -> DataFrame:
    """Touches and platform credit of every conversion id, without its path."""
    return (
        silver.where(F.col("conversion_id").isNotNull())
        .groupBy("conversion_id")
        .agg(F.count(F.lit(1)).alias("touchpoints_in_path"), F.bool_or("attribution").alias("credited"))
    )


def conversion_path_stats(silver: DataFrame) -> DataFrame:
    """Describe touches per conversion path."""
    return describe(_path_lengths(silver), "touchpoints_in_path", extremes_type="long")


def first_conversion_paths(silver: DataFrame, n: int) -> DataFrame:
    """Full ``conversion_paths`` rows of the ``n`` smallest conversion ids.

    The ids are chosen first (a distributed top-n over distinct ids), then
    only their rows are grouped, so the cost does not depend on how many
    other paths exist. The id list has at most ``n`` rows.
    """
    ids = (
        silver.where(F.col("conversion_id").isNotNull())
        .select("conversion_id")
        .distinct()
        .orderBy("conversion_id")
        .limit(n)
    )
    chosen = silver.join(F.broadcast(ids) if n <= 100_000 else ids, "conversion_id", "left_semi")
    return conversion_paths(chosen)


def sample_conversion_paths(silver: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` conversion paths by id (text order), ranked 1..n."""
    paths = first_conversion_paths(silver, n).select(
        "conversion_id",
        "touchpoints_in_path",
        "unique_campaigns_in_path",
        "criteo_attributed",
        "journey_path",
    )
    return ranked(paths, [F.col("conversion_id").asc()], n)


PATH_BUCKETS = ["1", "2", "3", "4-5", "6-10", "10+"]


def attribution_by_path_length(silver: DataFrame) -> DataFrame:
    """Share of conversion paths credited to the platform by path length."""
    t = F.col("touchpoints_in_path")
    bucket = (
        F.when(t == 1, "1")
        .when(t == 2, "2")
        .when(t == 3, "3")
        .when(t <= 5, "4-5")
        .when(t <= 10, "6-10")
        .otherwise("10+")
    )
    return (
        _path_lengths(silver)
        .groupBy(bucket.alias("touchpoint_bucket"))
        .agg(
            F.count(F.lit(1)).alias("conversion_count"),
            count_true("credited").alias("attributed_count"),
        )
        .select(
            _label_rank(F.col("touchpoint_bucket"), PATH_BUCKETS).alias("rank"),
            "touchpoint_bucket",
            "conversion_count",
            "attributed_count",
            pct("attributed_count", "conversion_count").alias("attribution_rate"),
        )
        .orderBy("rank")
    )


def attribution_by_touch_position(silver: DataFrame) -> DataFrame:
    """Platform credit rate of the first, middle and last converting touches
    of users with more than one such touch.

    Per user the number of touches and the keys of the first and last touch
    are aggregated (map-side combined), then joined back on ``uid`` with a
    NULL-safe key so the NULL uid is one user.
    """
    rows = silver.where(F.col("conversion_id").isNotNull()).select(
        "uid", "attribution", touch_key().alias("k")
    )
    ends = (
        rows.groupBy("uid")
        .agg(F.count(F.lit(1)).alias("n"), F.min("k").alias("k_first"), F.max("k").alias("k_last"))
        .where(F.col("n") > 1)
    )
    joined = rows.alias("r").join(ends.alias("e"), F.col("r.uid").eqNullSafe(F.col("e.uid")))
    kind = (
        F.when(F.col("r.k") == F.col("e.k_first"), "First")
        .when(F.col("r.k") == F.col("e.k_last"), "Last")
        .otherwise("Middle")
    )
    per = joined.groupBy(kind.alias("position_type")).agg(
        F.count(F.lit(1)).alias("total_impressions"),
        count_true(F.col("r.attribution")).alias("attributed_impressions"),
    )
    per = per.withColumn("attribution_rate", pct("attributed_impressions", "total_impressions"))
    return ranked(per, [F.col("attribution_rate").desc_nulls_last(), F.col("position_type").asc()])


def attribution_style_verdict(silver: DataFrame, threshold: float = 70.0) -> DataFrame:
    """Whether the platform's credit behaves like last- or first-touch."""
    rates = attribution_by_touch_position(silver)
    one = rates.agg(
        F.max(F.when(F.col("position_type") == "First", F.col("attribution_rate"))).alias("first_rate"),
        F.max(F.when(F.col("position_type") == "Last", F.col("attribution_rate"))).alias("last_rate"),
    )
    return one.withColumn(
        "verdict",
        F.when(F.col("last_rate") > threshold, "last-touch")
        .when(F.col("first_rate") > threshold, "first-touch")
        .otherwise("other"),
    )
