"""Running totals and exact percentiles over rows of any number.

A window without partitions puts all rows in one task. Here the rows are dealt
by ranges of their order and stored; each range is added up by itself, and only
the ranges' totals, one for each task, are carried from one to the next.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtrail.sources.layers import new_run_dir, write_layer


def running_total(df: DataFrame, order: Sequence[str], value: str, name: str) -> DataFrame:
    """``df`` with the sum of ``value`` over all rows before each in ``order``, as column ``name``.

    Rows that are equal in ``order`` stay in one task, so there should be few of
    them: aggregate before. Writes the rows to the shared work folder at once.
    """
    ranges = df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    path = write_layer(ranges, new_run_dir(df.sparkSession, "running_totals"))
    # Reading by the stored number keeps ranges apart, however the files are dealt to tasks.
    stored = df.sparkSession.read.schema(ranges.schema).parquet(path)
    totals = stored.groupBy("_range").agg(F.sum(value).alias("_total"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select("_range", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_carried"))
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    placed = stored.withColumn(name, F.coalesce(F.sum(value).over(within), F.lit(0)))
    placed = placed.join(F.broadcast(carried), "_range")  # one row for each task that wrote
    return placed.withColumn(name, (F.col(name) + F.col("_carried")).cast("long")).select(*df.columns, name)


def exact_percentiles(df: DataFrame, column: str, quantiles: Sequence[float], by: Sequence[str] = ()) -> DataFrame:
    """Exact continuous percentiles of ``column``, for each group of ``by`` (a few labels, never NULL).

    Columns: ``by``, then ``p0``, ``p1``, ... in the order of ``quantiles``. Groups
    without values are left out; without ``by`` there is always one row. Values
    are interpolated linearly at position ``q * (count - 1)``.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(*by, F.col(column).alias("_value")).agg(F.count("*").alias("_n"))
    placed = running_total(counts, [*by, "_value"], "_n", "_before")
    groups = placed.groupBy(*by).agg(F.min("_before").alias("_first"), F.sum("_n").alias("_all"))
    placed = placed.join(F.broadcast(groups), list(by)) if by else placed.crossJoin(F.broadcast(groups))  # one row
    rank, found = F.col("_before") - F.col("_first"), []
    for i, q in enumerate(quantiles):
        position = (F.col("_all") - 1) * F.lit(float(q))
        ends = [
            F.max(F.when((rank <= end(position)) & (end(position) < rank + F.col("_n")), F.col("_value")))
            for end in (F.floor, F.ceil)
        ]
        share = F.max(position - F.floor(position))
        exact = F.when(share == 0, ends[0]).otherwise((1 - share) * ends[0] + share * ends[1])
        found.append(exact.alias(f"p{i}"))
    return placed.groupBy(*by).agg(*found)
