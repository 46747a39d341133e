"""Column-level building blocks.

Everything here returns a ``Column`` made of Spark built-ins, so it stays
inside whole-stage code generation and never calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double, NULL when ``den`` is 0 or NULL (ANSI-safe)."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def pct(num: str | Column, den: str | Column) -> Column:
    """``100 * num / den`` as a double, NULL on a zero denominator."""
    return F.try_divide(_col(num).cast("double") * F.lit(100.0), _col(den).cast("double"))


def count_true(c: str | Column) -> Column:
    """Number of rows where a boolean column is true (0 on empty input)."""
    return F.count_if(_col(c))


def join_non_null(arr: Column, sep: str) -> Column:
    """Join an array of strings, skipping NULLs; NULL when nothing is left.

    ``array_join`` of an empty array gives ``""``; string aggregation in SQL
    gives NULL for no values, which is what the tables promise.
    """
    return F.when(
        F.size(F.filter(arr, lambda x: x.isNotNull())) > 0, F.array_join(arr, sep)
    )


def safe_corr(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation over complete pairs; NULL when undefined.

    Spark's ``corr`` raises under ANSI mode when a side is constant, so the
    correlation is built from population covariance and deviations, with a
    NULL (not an error) for fewer than two pairs or a constant side.
    """
    xc, yc = _col(x).cast("double"), _col(y).cast("double")
    both = xc.isNotNull() & yc.isNotNull()
    xx = F.when(both, xc)
    yy = F.when(both, yc)
    cov = F.covar_pop(xx, yy)
    sx = F.stddev_pop(xx)
    sy = F.stddev_pop(yy)
    return F.when(
        (F.count(xx) >= 2) & (F.min(xx) < F.max(xx)) & (F.min(yy) < F.max(yy)), F.try_divide(cov, sx * sy)
    )


def ordered_touch(*fields: str) -> Column:
    """Sort key plus payload for ordering touches by (timestamp, impression_id).

    The leading NULL flag puts a missing timestamp last, as SQL engines do for
    ascending sorts; ``sort_array`` of these structs gives the journey order.
    """
    return F.struct(
        F.col("timestamp").isNull().alias("ts_missing"),
        F.col("timestamp").alias("ts"),
        F.col("impression_id").alias("id"),
        *[F.col(f) for f in fields],
    )
