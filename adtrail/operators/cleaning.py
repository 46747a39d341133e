"""Bronze to silver: the cleaning steps and the 27-column silver table.

Each step is a ``DataFrame -> DataFrame`` function usable with
``df.transform``. ``clean_impressions`` chains them into one projection over
a filtered scan: no shuffle, so silver costs a single pass over bronze.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from adtrail.operators.hot_keys import DEFAULT_HOT_ROWS, find_hot_keys
from adtrail.schemas import (
    RAW_COLUMNS,
    RAW_FIELDS,
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    SILVER_COLUMNS,
)

# Columns where -1 means "missing" in the raw log.
SENTINEL_COLUMNS = ["conversion_timestamp", "click_pos", "click_nb", "time_since_last_click"]
FLAG_COLUMNS = ["click", "conversion", "attribution"]
# Different rows that one task keeps while it looks for copies (about half a kilobyte each).
DEFAULT_TASK_ROWS = 250_000
# Raw columns that place a row. Grouping changes doubles (-0.0 is 0.0), so dealing by them would need a second shuffle.
DEALT_BY = [name for name, kind in RAW_FIELDS if not isinstance(kind, DoubleType)]


def filter_paid(df: DataFrame) -> DataFrame:
    """Keep impressions with cost > 0; zero, negative and NULL cost go."""
    return df.where(F.col("cost") > 0)


def deduplicate(
    df: DataFrame, ignore_id: bool = True, task_rows: int = DEFAULT_TASK_ROWS, hot_rows: int = DEFAULT_HOT_ROWS
) -> DataFrame:
    """Collapse repeated impressions.

    ``ignore_id=True`` (the default): rows equal in all 22 raw columns
    collapse to the one with the lowest ``impression_id``; NULL equals NULL
    and text compares exactly. ``ignore_id=False`` is a whole-row distinct,
    which removes nothing while ids are unique.

    Most rows have no copy, and a task keeps all different rows it has seen. So
    rows are counted first and dealt to tasks of about ``task_rows`` each.
    Rows with more than ``hot_rows`` likely copies are combined before they are
    dealt, so that even a group holding a large share of the log stays small.
    """
    if not ignore_id:
        return df.distinct()
    n = df.count()
    if n <= task_rows:
        return _lowest_ids(df)
    hot = None
    if n > hot_rows:
        keyed = df.withColumn("_copies", F.xxhash64(*DEALT_BY))
        hot = find_hot_keys(keyed, "_copies", hot_rows)
    if hot is None:
        return _lowest_ids(df.repartition(ceil(n / task_rows), *DEALT_BY))
    hot = hot.select("_copies")
    others = keyed.join(hot, "_copies", "left_anti").repartition(ceil(n / task_rows), *DEALT_BY)
    return _lowest_ids(others).unionByName(_lowest_ids(keyed.join(hot, "_copies", "left_semi")))


def _lowest_ids(df: DataFrame) -> DataFrame:
    """One row for each group of copies, with its lowest ``impression_id``."""
    lowest = df.groupBy(*RAW_COLUMNS).agg(F.min("impression_id").alias("impression_id"))
    return lowest.select("impression_id", *RAW_COLUMNS)


def day_hour(bucketing: str = "round") -> tuple[Column, Column]:
    """Day and hour bucket expressions over ``timestamp`` (seconds).

    ``"round"``: nearest integer, halves to even, so the day changes at noon
    and the hour runs 0..24 (what the silver table stores). ``"floor"``:
    whole days and hours elapsed, hours 0..23.
    """
    ts = F.col("timestamp")
    day = ts / float(SECONDS_PER_DAY)
    hour = (ts % SECONDS_PER_DAY) / float(SECONDS_PER_HOUR)
    if bucketing == "round":
        return F.bround(day, 0).cast("int"), F.bround(hour, 0).cast("int")
    if bucketing == "floor":
        return F.floor(day).cast("int"), F.floor(hour).cast("int")
    raise ValueError(f"unknown bucketing {bucketing!r}; use 'round' or 'floor'")


def time_period(hour: Column) -> Column:
    """Hours 6-11 morning, 12-17 afternoon, 18-22 evening, anything else night."""
    return (
        F.when(hour.between(6, 11), "morning")
        .when(hour.between(12, 17), "afternoon")
        .when(hour.between(18, 22), "evening")
        .otherwise("night")
    )


def add_time_buckets(df: DataFrame, bucketing: str = "round") -> DataFrame:
    day, hour = day_hour(bucketing)
    return df.withColumns({"day_number": day, "hour_of_day": hour})


def add_time_period(df: DataFrame) -> DataFrame:
    return df.withColumn("time_period", time_period(F.col("hour_of_day")))


def cast_flags(df: DataFrame) -> DataFrame:
    """0/1 flags to boolean; any non-zero value is true."""
    return df.withColumns({c: F.col(c).cast("boolean") for c in FLAG_COLUMNS})


def null_sentinels(df: DataFrame) -> DataFrame:
    """-1 to NULL in the sentinel columns and '-1' to NULL in conversion_id."""
    cols = {c: F.nullif(F.col(c), F.lit(-1)) for c in SENTINEL_COLUMNS}
    cols["conversion_id"] = F.nullif(F.col("conversion_id").cast("string"), F.lit("-1"))
    return df.withColumns(cols)


def split_cpo(df: DataFrame) -> DataFrame:
    """cpo to ``cost_per_order_actual`` (attributed rows only) and
    ``cost_per_order_predicted`` (every row, -1 kept)."""
    attributed = F.col("attribution").cast("int") == 1
    return df.withColumns(
        {
            "cost_per_order_actual": F.when(attributed, F.col("cpo")),
            "cost_per_order_predicted": F.col("cpo"),
        }
    ).drop("cpo")


def clean_impressions(bronze: DataFrame, bucketing: str = "round") -> DataFrame:
    """The silver table: paid impressions, time buckets, boolean flags,
    sentinels as NULL and cpo split in two; 27 columns in silver order.

    Repeated rows are kept (each has its own id); use ``deduplicate`` on
    bronze first to drop copies.
    """
    return (
        bronze.transform(filter_paid)
        .transform(split_cpo)
        .transform(null_sentinels)
        .transform(cast_flags)
        .transform(lambda d: add_time_buckets(d, bucketing))
        .transform(add_time_period)
        .select(*SILVER_COLUMNS)
    )


def floor_time_buckets(silver: DataFrame) -> DataFrame:
    """Whole days and hours elapsed (hours 0..23) with the matching period,
    the documented alternative to silver's rounded buckets."""
    day, hour = day_hour("floor")
    return silver.select(
        "impression_id",
        day.alias("day_number"),
        hour.alias("hour_of_day"),
        time_period(hour).alias("time_period"),
    )


__all__ = [
    "add_time_buckets",
    "add_time_period",
    "cast_flags",
    "clean_impressions",
    "day_hour",
    "deduplicate",
    "filter_paid",
    "floor_time_buckets",
    "null_sentinels",
    "split_cpo",
    "time_period",
]
