"""Share of users who convert within a time, when some hadn't converted as the log ended."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtrail.functions.running import running_total
from adtrail.schemas import SECONDS_PER_HOUR


def conversion_times(silver: DataFrame) -> DataFrame:
    """How long each user was watched (``seconds``) and whether that ended in a conversion (``converted``).

    Users without a conversion by the end of the log were watched until then.
    """
    converted_at = F.max(F.when(F.col("conversion"), F.col("conversion_timestamp")))
    users = silver.groupBy("uid").agg(F.min("timestamp").alias("first"), converted_at.alias("converted_at"))
    end = silver.agg(F.max("timestamp")).scalar()
    converted = F.coalesce(F.col("converted_at") <= end, F.lit(False))
    seconds = F.greatest(F.when(converted, F.col("converted_at")).otherwise(end) - F.col("first"), F.lit(0))
    return users.select(converted.alias("converted"), seconds.alias("seconds"))


def conversion_curve(silver: DataFrame) -> DataFrame:
    """The Kaplan-Meier estimate of the share converted, for each whole hour since the first paid impression.

    Returns ``hours``, ``converted_users`` (by then), ``waiting_users`` (still
    watched after it) and ``converted_share``. The last row is the first hour
    after which no user is watched; without users there are none.
    """
    seconds = conversion_times(silver).groupBy("seconds").agg(F.count("*").alias("n"), F.count_if("converted").alias("converted"))
    placed = running_total(seconds, ["seconds"], "n", "gone")
    users = placed.agg(F.sum("n")).scalar()
    watched = users - F.col("gone")
    # Of all who are watched that long, this share goes on; the logarithm of 0 is NULL in Spark.
    stays = F.when(F.col("converted") == watched, float("-inf")).otherwise(F.log1p(-F.col("converted") / watched))
    hours = placed.groupBy(F.ceil(F.col("seconds") / SECONDS_PER_HOUR).cast("int").alias("hours")).agg(
        F.sum("n").alias("n"), F.sum("converted").alias("converted"), F.sum(stays).alias("stays")
    )
    every = hours.agg(F.max("hours").alias("last")).where("last IS NOT NULL").select(F.explode(F.sequence(F.lit(0), "last")).alias("hours"))
    until = Window.orderBy("hours").rowsBetween(Window.unboundedPreceding, 0)  # one row for each hour of the log
    return every.join(hours, "hours", "left").select(
        "hours",
        F.coalesce(F.sum("converted").over(until), F.lit(0)).alias("converted_users"),
        (users - F.coalesce(F.sum("n").over(until), F.lit(0))).alias("waiting_users"),
        (1 - F.exp(F.coalesce(F.sum("stays").over(until), F.lit(0.0)))).alias("converted_share"),
    )
