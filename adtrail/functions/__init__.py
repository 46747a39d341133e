"""Column expressions and small reusable DataFrame helpers shared by all jobs."""

from adtrail.functions.columns import (
    count_true,
    join_non_null,
    pct,
    ratio,
    safe_corr,
    ordered_touch,
)
from adtrail.functions.stats import describe, histogram, fixed_histogram, ranked

__all__ = [
    "count_true",
    "join_non_null",
    "pct",
    "ratio",
    "safe_corr",
    "ordered_touch",
    "describe",
    "histogram",
    "fixed_histogram",
    "ranked",
]
