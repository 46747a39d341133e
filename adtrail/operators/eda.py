"""The exploratory summary record that bundles the headline analyses.

Each part is a one-row aggregate (or, for campaign performance, at most
``k`` rows folded into an array) used as a scalar subquery of the record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtrail.operators import analysis, user_analysis


def _as_struct(df: DataFrame) -> Column:
    """The single row of ``df`` as a struct-valued scalar subquery."""
    return df.select(F.struct(*df.columns)).scalar()


def eda_summary(silver: DataFrame) -> DataFrame:
    """One nested record: overview, cpo stats, top campaign performance,
    attribution baseline, journey length describe, median hours to
    conversion and the predicted-cpo-against-CPA gap."""
    perf = analysis.campaign_performance(silver)
    gap = analysis.cpo_cpa_gap(silver)
    parts = {
        "overview": _as_struct(analysis.dataset_overview(silver)),
        "cpo_stats": _as_struct(analysis.cpo_stats(silver)),
        "campaign_performance": perf.agg(
            F.sort_array(F.collect_list(F.struct(*perf.columns)))
        ).scalar(),
        "attribution_baseline": _as_struct(analysis.attribution_baseline(silver)),
        "journey_length": _as_struct(user_analysis.journey_length_stats(silver)),
        "median_hours_to_conversion": user_analysis.time_to_conversion_stats(silver)
        .select("p50")
        .scalar(),
        "cpo_cpa_gap_pct": gap.select("predicted_vs_actual_cpo_gap_pct").scalar(),
        "cpo_cpa_verdict": gap.select("verdict").scalar(),
    }
    return silver.sparkSession.range(1).select(*[c.alias(n) for n, c in parts.items()])
