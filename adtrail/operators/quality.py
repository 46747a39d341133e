"""Data-quality reports over bronze and consistency checks over silver.

Every report is one global aggregate (a single scan; distinct counts share
one Expand) so its cost is one pass over the columns it names, and the
result is a bounded one-row (or seven-row) table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.functions.columns import count_true, ratio
from adtrail.schemas import SECONDS_PER_DAY


def _real_conversion_id():
    cid = F.col("conversion_id").cast("string")
    return F.when(cid != "-1", cid)


def _report_columns() -> list:
    ts_min, ts_max = F.min("timestamp"), F.max("timestamp")
    return [
        count_true(F.col("uid").isNull()).alias("null_uids"),
        count_true(F.col("cost") < 0).alias("negative_costs"),
        count_true((F.col("attribution") == 1) & (F.col("cpo") == -1)).alias(
            "bad_attribution_records"
        ),
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("uid").alias("distinct_users"),
        F.count_distinct("campaign").alias("distinct_campaigns"),
        F.coalesce(F.sum(F.col("conversion").cast("long")), F.lit(0)).alias("total_conversions"),
        F.coalesce(F.sum(F.col("attribution").cast("long")), F.lit(0)).alias(
            "attributed_conversions"
        ),
        F.count_distinct(_real_conversion_id()).alias("distinct_conversion_ids"),
        ts_min.alias("min_timestamp"),
        ts_max.alias("max_timestamp"),
        (ts_max - ts_min).alias("timestamp_duration"),
    ]


def quality_report(bronze: DataFrame) -> DataFrame:
    """One-row bronze report: violations, volumes and time range.

    Repeated rows count each time; distinct counts ignore NULL (and '-1'
    for conversion ids) and compare text exactly.
    """
    return bronze.agg(*_report_columns())


def attributed_share(bronze: DataFrame) -> DataFrame:
    """Share of flagged conversions credited to the platform (a fraction)."""
    return bronze.agg(
        F.coalesce(F.sum(F.col("conversion").cast("long")), F.lit(0)).alias("total_conversions"),
        F.coalesce(F.sum(F.col("attribution").cast("long")), F.lit(0)).alias(
            "attributed_conversions"
        ),
    ).withColumn(
        "attributed_share", ratio("attributed_conversions", "total_conversions")
    )


def quality_report_extended(bronze: DataFrame) -> DataFrame:
    """The bronze report plus duration in days and cpo levels by attribution."""
    attributed = F.col("attribution") == 1
    return bronze.agg(
        *_report_columns(),
        F.avg(F.when(attributed, F.col("cpo"))).alias("avg_cpo_attributed"),
        F.avg(F.when(F.col("attribution") == 0, F.col("cpo"))).alias("avg_cpo_not_attributed"),
        F.min("cpo").alias("min_cpo"),
        F.max("cpo").alias("max_cpo"),
    ).select(
        *[
            c
            for c in [
                "null_uids",
                "negative_costs",
                "bad_attribution_records",
                "total_rows",
                "distinct_users",
                "distinct_campaigns",
                "total_conversions",
                "attributed_conversions",
                "distinct_conversion_ids",
                "min_timestamp",
                "max_timestamp",
                "timestamp_duration",
            ]
        ],
        (F.col("timestamp_duration") / float(SECONDS_PER_DAY)).alias("duration_days"),
        "avg_cpo_attributed",
        "avg_cpo_not_attributed",
        F.col("min_cpo").cast("double").alias("min_cpo"),
        F.col("max_cpo").cast("double").alias("max_cpo"),
    )


def approx_quality_report(bronze: DataFrame, rsd: float = 0.01) -> DataFrame:
    """The report's distinct counts as HyperLogLog++ estimates.

    ``approx_count_distinct`` keeps a fixed-size sketch per task (16k
    registers at the default) and merges sketches, so memory does not grow
    with the data. A relative standard deviation of 1% puts a 5% error at
    five standard deviations; small counts are exact (sparse mode).
    """
    return bronze.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.approx_count_distinct("uid", rsd).cast("double").alias("distinct_users"),
        F.approx_count_distinct("campaign", rsd).cast("double").alias("distinct_campaigns"),
        F.approx_count_distinct(_real_conversion_id(), rsd)
        .cast("double")
        .alias("distinct_conversion_ids"),
    )


def consistency_check_conditions() -> list:
    """(check name, condition over a silver row); None counts every row."""
    return [
        ("Total Records", None),
        ("Records with NULL uid", F.col("uid").isNull()),
        ("Records with cost = 0", F.col("cost") == 0),
        ("Conversions without clicks", F.col("conversion") & ~F.col("click")),
        ("Attributed conversions without clicks", F.col("attribution") & ~F.col("click")),
        (
            "Conversions without conversion_id",
            F.col("conversion") & F.col("conversion_id").isNull(),
        ),
        ("Attribution without conversion", F.col("attribution") & ~F.col("conversion")),
    ]


def consistency_checks(silver: DataFrame) -> DataFrame:
    """Seven named counts over silver as (check_name, value text) rows.

    One aggregate computes all counts in a single scan; ``unpivot`` turns the
    one-row result into the seven rows.
    """
    checks = consistency_check_conditions()
    aggs = []
    for i, (_, cond) in enumerate(checks):
        expr = F.count(F.lit(1)) if cond is None else count_true(cond)
        aggs.append(expr.cast("string").alias(f"c{i}"))
    one = silver.agg(*aggs)
    named = one.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("check_name"), F.col(f"c{i}").alias("value"))
                    for i, (name, _) in enumerate(checks)
                ]
            )
        ).alias("r")
    )
    return named.select("r.check_name", "r.value")


def low_volume_campaigns(silver: DataFrame, below: int = 100) -> DataFrame:
    """Number of campaigns (NULL is one) with fewer than ``below`` silver rows."""
    return (
        silver.groupBy("campaign")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(count_true(F.col("n") < below).alias(f"campaigns_with_under_{below}_impressions"))
    )


def missing_days(silver: DataFrame) -> DataFrame:
    """Days 0..max(day_number) with no silver row (outages, load gaps).

    The day range is bounded by the log's span, so the generated series is
    tiny; the anti join against distinct days is broadcast.
    """
    days = silver.select("day_number").where(F.col("day_number").isNotNull()).distinct()
    span = silver.agg(F.max("day_number").alias("hi")).where(F.col("hi").isNotNull())
    series = span.select(F.explode(F.sequence(F.lit(0), F.col("hi"))).alias("day_number"))
    return series.join(days, "day_number", "left_anti").select(
        F.col("day_number").cast("int").alias("day_number")
    )


def conversion_integrity(bronze: DataFrame) -> DataFrame:
    """Conversion records that break the log's rules.

    Row-level faults are counted in the same pass that builds per-id
    summaries; ids tied to several users or times are counted from those
    summaries. The per-id step combines map-side (bounded distinct sets of
    users and times per id), so a heavy id cannot overload one task.
    """
    cid = _real_conversion_id()
    rows = bronze.where(cid.isNotNull()).select(
        cid.alias("cid"),
        "uid",
        "timestamp",
        "conversion_timestamp",
    )
    per_id = rows.groupBy("cid").agg(
        count_true(
            (F.col("conversion_timestamp") >= 0)
            & (F.col("conversion_timestamp") < F.col("timestamp"))
        ).alias("before"),
        count_true((F.col("conversion_timestamp") - F.col("timestamp")) > 30 * SECONDS_PER_DAY).alias(
            "after30"
        ),
        (
            F.count_distinct("uid") + F.max(F.col("uid").isNull().cast("int"))
        ).alias("n_users"),
        F.count_distinct("conversion_timestamp").alias("n_times"),
    )
    return per_id.agg(
        F.coalesce(F.sum("before"), F.lit(0)).cast("long").alias("converted_before_impression"),
        F.coalesce(F.sum("after30"), F.lit(0)).cast("long").alias("converted_after_30_days"),
        count_true(F.col("n_users") > 1).alias("ids_with_several_users"),
        count_true(F.col("n_times") > 1).alias("ids_with_several_times"),
    )


def heavy_users(silver: DataFrame, share: float = 0.005) -> DataFrame:
    """Users (NULL uid is one) holding more than ``share`` of all silver rows.

    Automated traffic shows up here: a crawler has many impressions spread
    over many days with almost no clicks or conversions. The per-user
    counts combine map-side; the total is a scalar subquery.
    """
    total = silver.agg(F.count(F.lit(1))).scalar()
    per = silver.groupBy("uid").agg(
        F.count(F.lit(1)).alias("impressions"),
        count_true("click").alias("clicks"),
        count_true("conversion").alias("conversions"),
        F.count_distinct("day_number").alias("days_active"),
    )
    return per.where(F.col("impressions") > F.lit(float(share)) * total).select(
        "uid",
        "impressions",
        ratio("impressions", total).alias("share_of_impressions"),
        "clicks",
        "conversions",
        "days_active",
    )
