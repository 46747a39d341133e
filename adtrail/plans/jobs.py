"""Ready-to-run jobs over a data folder holding the log tables.

Each job takes ``(spark, data_dir)``: ``data_dir`` holds ``impressions.parquet``
(the bronze impressions) and, for the text loaders, ``log_lines.parquet`` and
``log_files.parquet``. A job returns a DataFrame; jobs that publish a layer
write its new version in the shared work folder first and return the rows
read back from there.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.operators import (
    analysis,
    attribution,
    bronze,
    budgets,
    cleaning,
    eda,
    journeys,
    markov,
    paths,
    propensity,
    quality,
    reach,
    sequences,
    touchpoints,
    user_analysis,
)
from adtrail.operators import conversion_curve as curves
from adtrail.plans import pipeline, refresh
from adtrail.sources.layers import layer_location, new_run_dir, read_layer, read_table, write_report, write_version
from adtrail.streaming.live_attribution import live_credit, start_live_attribution


def impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bronze impressions table."""
    return read_table(spark, data_dir, "impressions")


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows derived from bronze (one filtered projection, no shuffle)."""
    return cleaning.clean_impressions(impressions(spark, data_dir))


# --- bronze reports -------------------------------------------------------


def bronze_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality report over bronze, also saved as JSON (it never blocks)."""
    report = quality.quality_report(impressions(spark, data_dir))
    path = write_report(report, new_run_dir(spark, "quality_report"))
    return spark.read.schema(report.schema).json(path)


def _on_bronze(op):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return op(impressions(spark, data_dir))

    job.__name__ = op.__name__
    job.__doc__ = op.__doc__
    return job


attributed_share = _on_bronze(quality.attributed_share)
quality_report_extended = _on_bronze(quality.quality_report_extended)
approx_quality_report = _on_bronze(quality.approx_quality_report)
conversion_integrity = _on_bronze(quality.conversion_integrity)
deduplicate_impressions = _on_bronze(cleaning.deduplicate)


# --- silver and gold layers --------------------------------------------------


def build_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver layer and return its rows."""
    path = write_version(silver(spark, data_dir), layer_location(spark, "silver"))
    return spark.read.parquet(path)


def build_user_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the user journeys table and return its rows."""
    table = journeys.user_journeys(silver(spark, data_dir))
    path = write_version(table, layer_location(spark, "user_journeys"))
    return spark.read.parquet(path)


def build_campaign_touchpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the touchpoints table and return its rows."""
    table = touchpoints.campaign_touchpoints(silver(spark, data_dir))
    path = write_version(table, layer_location(spark, "campaign_touchpoints"))
    return spark.read.parquet(path)


def rerun_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver from the stored bronze layer and both gold tables from
    silver, each step by itself, then all of them again at the same locations.

    One row per step: where it read and wrote, and the rows and cost found there.
    """
    bronze, run = f"{data_dir.rstrip('/')}/impressions.parquet", new_run_dir(spark, "single steps")
    for _ in range(2):
        made = [("silver", bronze, pipeline.run_step(spark, "silver", bronze, f"{run}/silver"))]
        for step in ("user_journeys", "campaign_touchpoints"):
            made.append((step, made[0][2], pipeline.run_step(spark, step, f"{run}/silver", f"{run}/{step}")))
    found = [
        spark.read.parquet(written).agg(
            F.lit(step).alias("step"),
            F.lit(read).alias("input_path"),
            F.lit(written).alias("output_path"),
            F.count(F.lit(1)).alias("row_count"),
            F.sum("total_cost" if step == "user_journeys" else "cost").alias("total_cost"),
        )
        for step, read, written in made
    ]
    return reduce(DataFrame.unionAll, found)


# --- silver checks and analyses ----------------------------------------------
# Each job applies one operator to silver rows derived from bronze.


def _on_silver(op):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return op(silver(spark, data_dir))

    job.__name__ = op.__name__
    job.__doc__ = op.__doc__
    return job


floor_time_buckets = _on_silver(cleaning.floor_time_buckets)
consistency_checks = _on_silver(quality.consistency_checks)
low_volume_campaigns = _on_silver(quality.low_volume_campaigns)
missing_days = _on_silver(quality.missing_days)
heavy_users = _on_silver(quality.heavy_users)

cpo_by_row_type = _on_silver(analysis.cpo_by_row_type)
cpa_vs_cpo = _on_silver(analysis.cpa_vs_cpo)
dataset_overview = _on_silver(analysis.dataset_overview)
daily_volume = _on_silver(analysis.daily_volume)
cpo_stats = _on_silver(analysis.cpo_stats)
approx_cpo_quantiles = _on_silver(analysis.approx_cpo_quantiles)
cpo_histogram = _on_silver(analysis.cpo_histogram)
cpo_by_campaign = _on_silver(analysis.cpo_by_campaign)
cpo_variability_verdict = _on_silver(analysis.cpo_variability_verdict)
cpo_by_outcome = _on_silver(analysis.cpo_by_outcome)
outcome_correlations = _on_silver(analysis.outcome_correlations)
cpo_cpa_gap = _on_silver(analysis.cpo_cpa_gap)
campaign_performance = _on_silver(analysis.campaign_performance)
cost_efficiency = _on_silver(analysis.cost_efficiency)
cpa_histogram = _on_silver(analysis.cpa_histogram)
hourly_performance = _on_silver(analysis.hourly_performance)
daily_performance = _on_silver(analysis.daily_performance)
top_converting_campaigns = _on_silver(analysis.top_converting_campaigns)
campaign_spend_outliers = _on_silver(analysis.campaign_spend_outliers)
spend_elasticity = _on_silver(analysis.spend_elasticity)
unit_costs = _on_silver(analysis.unit_costs)
weekday_effect = _on_silver(analysis.weekday_effect)
attribution_baseline = _on_silver(analysis.attribution_baseline)
campaign_attribution = _on_silver(analysis.campaign_attribution)
attribution_by_click_position = _on_silver(analysis.attribution_by_click_position)

journey_length_stats = _on_silver(user_analysis.journey_length_stats)
journey_length_by_conversion = _on_silver(user_analysis.journey_length_by_conversion)
journey_length_histogram = _on_silver(user_analysis.journey_length_histogram)
single_vs_multi_touch = _on_silver(user_analysis.single_vs_multi_touch)
time_to_conversion = _on_silver(user_analysis.time_to_conversion)
time_to_conversion_stats = _on_silver(user_analysis.time_to_conversion_stats)
time_to_conversion_histogram = _on_silver(user_analysis.time_to_conversion_histogram)
conversion_windows = _on_silver(user_analysis.conversion_windows)
campaign_diversity_effect = _on_silver(user_analysis.campaign_diversity_effect)
attribution_readiness = _on_silver(user_analysis.attribution_readiness)

journey_touch_gaps = _on_silver(user_analysis.journey_touch_gaps)
campaign_overlap = _on_silver(user_analysis.campaign_overlap)
markov_attribution = _on_silver(markov.markov_attribution)

conversion_propensity = _on_silver(propensity.conversion_propensity)

conversion_curve = _on_silver(curves.conversion_curve)
optimal_budgets = _on_silver(budgets.optimal_budgets)
frequent_campaign_sequences = _on_silver(sequences.frequent_campaign_sequences)

conversion_paths = _on_silver(paths.conversion_paths)
conversion_path_stats = _on_silver(paths.conversion_path_stats)
sample_conversion_paths = _on_silver(paths.sample_conversion_paths)
attribution_by_path_length = _on_silver(paths.attribution_by_path_length)
attribution_by_touch_position = _on_silver(paths.attribution_by_touch_position)
attribution_style_verdict = _on_silver(paths.attribution_style_verdict)

first_touch_attribution = _on_silver(attribution.first_touch_attribution)
last_touch_attribution = _on_silver(attribution.last_touch_attribution)
linear_attribution = _on_silver(attribution.linear_attribution)
shapley_attribution = _on_silver(attribution.shapley_attribution)
model_agreement = _on_silver(attribution.model_agreement)
model_cpa = _on_silver(attribution.model_cpa)
campaign_attribution_scorecard = _on_silver(attribution.campaign_attribution_scorecard)
budget_allocation = _on_silver(attribution.budget_allocation)
eda_summary = _on_silver(eda.eda_summary)


def campaign_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the daily reach summaries, and answer every seven-day window from them."""
    location = layer_location(spark, "daily_reach")
    write_version(reach.daily_reach(silver(spark, data_dir)), location)
    return reach.campaign_reach(read_layer(spark, location))


def live_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit per conversion and campaign after streaming in all impressions."""
    run = new_run_dir(spark, "live_attribution")
    source = f"{data_dir.rstrip('/')}/impressions.parquet"
    start_live_attribution(spark, source, f"{run}/facts", f"{run}/checkpoint", available_now=True).awaitTermination()
    return live_credit(spark, f"{run}/facts")


def user_grain_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four models over each converting user's whole journey."""
    return attribution.attributed_conversions(silver(spark, data_dir), grain="user")


def attributed_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four-model credit table and return its rows."""
    table = attribution.attributed_conversions(silver(spark, data_dir))
    path = write_version(table, layer_location(spark, "attributed_conversions"))
    return spark.read.parquet(path)


# Value of one conversion for the return-on-spend report; the log carries
# no revenue, so the value is a parameter of the job.
DEFAULT_VALUE_PER_CONVERSION = 1.0


def roas(spark: SparkSession, data_dir: str, value_per_conversion: float = DEFAULT_VALUE_PER_CONVERSION) -> DataFrame:
    """Return on ad spend under last-touch credit, per campaign and overall."""
    return attribution.roas(silver(spark, data_dir), value_per_conversion)


# --- landed text to bronze and the whole batch run -------------------------


def load_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed lines (``log_lines``, ``log_files``) into bronze and
    return the bronze rows; rejected lines are written beside it."""
    path = pipeline.load_bronze(
        read_table(spark, data_dir, "log_lines"),
        read_table(spark, data_dir, "log_files"),
        layer_location(spark, "bronze"),
        layer_location(spark, "rejected_lines"),
    )
    return spark.read.parquet(path)


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the landed data files that the bronze load sets aside, with
    file, line number and the reason (empty, wrong field count, or the first
    field that does not parse)."""
    _, rejects = bronze.bronze_from_lines(
        read_table(spark, data_dir, "log_lines"), read_table(spark, data_dir, "log_files")
    )
    return rejects


def run_attribution_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole batch run over the landed lines; one row of locations and
    quality metrics."""
    return pipeline.run_pipeline_from_lines(
        spark,
        read_table(spark, data_dir, "log_lines"),
        read_table(spark, data_dir, "log_files"),
        new_run_dir(spark, "attribution_etl"),
    )


def incremental_gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the landed files one by one to silver and the user journeys; one
    row per file with what it changed."""
    tables = refresh.LiveTables(spark, new_run_dir(spark, "live_tables"))
    return refresh.refresh(tables, read_table(spark, data_dir, "log_lines"), read_table(spark, data_dir, "log_files"))


def export_eda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the summary, campaign performance and up to 10,000 paths."""
    return pipeline.export_eda(silver(spark, data_dir), new_run_dir(spark, "eda_export"))
