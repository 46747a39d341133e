"""Distribution summaries, equal-width histograms and top-k ranking.

All of them reduce data with distributed aggregates first; the only
unpartitioned steps run on a handful of rows (one summary row used as a
scalar subquery, ``bins`` bin rows or ``k`` ranked rows), never on the
input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUARTILES = [0.25, 0.5, 0.75]


def describe(df: DataFrame, column: str, extremes_type: str | None = None) -> DataFrame:
    """One row: count, mean, std (sample), min, p25, p50, p75, max of ``column``.

    Percentiles are exact and continuous: linear interpolation between the
    two nearest order statistics at position ``q * (count - 1)``, the same
    rule pandas uses. ``extremes_type`` casts min and max (e.g. ``"long"``).
    """
    v = F.col(column)
    q = F.percentile(v, QUARTILES)
    lo, hi = F.min(v), F.max(v)
    if extremes_type:
        lo, hi = lo.cast(extremes_type), hi.cast(extremes_type)
    return (
        df.agg(
            F.count(v).alias("count"),
            F.avg(v).cast("double").alias("mean"),
            F.stddev_samp(v).alias("std"),
            lo.alias("min"),
            q.alias("_q"),
            hi.alias("max"),
        )
        .select(
            "count",
            "mean",
            "std",
            "min",
            F.col("_q")[0].alias("p25"),
            F.col("_q")[1].alias("p50"),
            F.col("_q")[2].alias("p75"),
            "max",
        )
    )


def _bin_of(v: Column, lo: Column, w: Column, bins: int) -> Column:
    """1-based bin with ``lo + (bin-1)*w <= v < lo + bin*w``, clamped to 1..bins.

    The first guess from division is corrected against the same edge
    expressions that are reported, so the reported edges and the counts
    never disagree by a floating-point hair.
    """
    guess = (F.floor((v - lo) / w) + 1).cast("long")
    start = lo + (guess - 1) * w
    end = lo + guess * w
    fixed = guess - F.when(v < start, 1).otherwise(0) + F.when(v >= end, 1).otherwise(0)
    return F.least(F.greatest(fixed, F.lit(1)), F.lit(bins)).cast("int")


def histogram(df: DataFrame, column: str, bins: int) -> DataFrame:
    """Equal-width histogram over the data's own range.

    Rows ``bin, bin_start, bin_end, count`` for every bin 1..bins, empty bins
    included; the maximum goes into the last bin. A single distinct value
    gives one bin with start = end; no values give no rows.
    """
    vals = df.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull())
    # The range is one aggregate row, used as scalar subqueries.
    rng = vals.agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    lo = rng.select("lo").scalar()
    w = rng.select(((F.col("hi") - F.col("lo")) / F.lit(float(bins))).alias("w")).scalar()
    counted = (
        vals.select(F.when(w > 0, _bin_of(F.col("v"), lo, w, bins)).otherwise(F.lit(1)).alias("bin"))
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    grid = (
        df.sparkSession.range(1, bins + 1)
        .select(F.col("id").cast("int").alias("bin"))
        .where(lo.isNotNull() & ((w > 0) | (F.col("bin") == 1)))
    )
    return grid.join(F.broadcast(counted), "bin", "left").select(
        "bin",
        (lo + (F.col("bin") - 1) * w).alias("bin_start"),
        (lo + F.col("bin") * w).alias("bin_end"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )


def fixed_histogram(df: DataFrame, column: str, lo: float, hi: float, bins: int) -> DataFrame:
    """Histogram with fixed edges ``lo..hi``: values outside are dropped, ``hi`` goes
    into the last bin, and all ``bins`` rows exist even with no value."""
    w = (hi - lo) / bins
    spark = df.sparkSession
    vals = df.select(F.col(column).cast("double").alias("v")).where(
        (F.col("v") >= lo) & (F.col("v") <= hi)
    )
    counted = (
        vals.select(_bin_of(F.col("v"), F.lit(float(lo)), F.lit(float(w)), bins).alias("bin"))
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return grid.join(F.broadcast(counted), "bin", "left").select(
        "bin",
        (F.lit(float(lo)) + (F.col("bin") - 1) * F.lit(float(w))).alias("bin_start"),
        (F.lit(float(lo)) + F.col("bin") * F.lit(float(w))).alias("bin_end"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )


def ranked(df: DataFrame, order: Sequence[Column], k: int | None = None) -> DataFrame:
    """Keep the first ``k`` rows in ``order`` (all when ``k`` is None) and
    prepend ``rank`` 1..k.

    The input is first cut to ``k`` rows by a distributed top-k
    (TakeOrderedAndProject); numbering then runs on those few rows only.
    Without ``k`` the input must be small (a per-label or per-bucket table).
    """
    top = df.orderBy(*order)
    if k is not None:
        top = top.limit(k)
    w = Window.orderBy(*order)
    cols = [c for c in df.columns]
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *cols)
