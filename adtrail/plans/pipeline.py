"""The batch run from landed text to the gold tables, and the EDA export.

Each layer is written once as zstd Parquet and read back by the next step,
so every stage starts from stored data: a lost executor recomputes at most
one stage, and the plans stay short.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.operators import analysis, bronze as bronze_ops, cleaning, eda, journeys, paths, quality, touchpoints
from adtrail.operators.hot_keys import DEFAULT_HOT_ROWS, find_hot_keys
from adtrail.sources.landed import list_landed_files, read_landed_lines
from adtrail.sources.layers import new_run_dir, read_layer, write_layer, write_report, write_version

log = logging.getLogger(__name__)

EXPORT_PATH_LIMIT = 10_000


def load_bronze(
    lines: DataFrame,
    files: DataFrame,
    bronze_path: str,
    rejects_path: str,
    block_lines: int = bronze_ops.DEFAULT_BLOCK_LINES,
    sep: str = "\t",
) -> str:
    """Landed lines to a new version of the bronze layer at ``bronze_path``;
    rejected lines go to ``rejects_path`` with file, line number and reason.
    Returns the folder of the new bronze version.

    Raises when no data file is listed or a header is wrong. The parsed
    lines are written once to the shared work folder, and both outputs are
    made from them, so every line is read and split once.
    """
    parsed = bronze_ops.parsed_data_lines(lines, files, sep)
    spark = lines.sparkSession
    parsed = spark.read.schema(parsed.schema).parquet(write_layer(parsed, new_run_dir(spark, "parsed_lines")))
    table, rejects = bronze_ops.split_parsed(parsed, block_lines)
    path = write_version(table, bronze_path)
    write_version(rejects, rejects_path)
    return path


STEPS = {
    "silver": cleaning.clean_impressions,
    "user_journeys": journeys.user_journeys,
    "campaign_touchpoints": touchpoints.campaign_touchpoints,
}


def run_step(spark: SparkSession, step: str, input_path: str, output_path: str) -> str:
    """Rebuild one layer from another: ``silver`` from bronze, ``user_journeys``
    or ``campaign_touchpoints`` from silver.

    Reads the newest version at ``input_path`` and nothing else, and writes a
    new version at ``output_path``, which readers take from then on. Returns
    the folder of that version.
    """
    return write_version(STEPS[step](read_layer(spark, input_path)), output_path)


def read_raw_impressions(spark: SparkSession, path: str, sep: str = "\t") -> DataFrame:
    """Typed impressions (bronze, with file-order ids) from delimited text.

    ``path`` is one file or a folder searched recursively; ``.tsv`` files are
    preferred to ``.csv`` ones and the call fails when there are neither.
    Damaged lines are left out (``load_bronze`` keeps them aside).
    """
    table, _ = bronze_ops.bronze_from_lines(
        read_landed_lines(spark, path), list_landed_files(spark, path), sep=sep
    )
    return table


def run_pipeline_from_lines(
    spark: SparkSession,
    lines: DataFrame,
    files: DataFrame,
    out_dir: str,
    sep: str = "\t",
    hot_rows: int = DEFAULT_HOT_ROWS,
) -> DataFrame:
    """Bronze, quality report, silver, user journeys and touchpoints.

    Returns one row: the five written folders and the twelve report
    metrics. Every layer under ``out_dir`` gets a new version, which replaces
    that of an earlier run for its readers. A report showing problems does not
    stop the run; a failed load or header check does. The attributed share is
    printed at the end.
    ``hot_rows`` is the journey size above which a user is split (see
    ``hot_keys``).
    """
    out = out_dir.rstrip("/")
    bronze_path = load_bronze(lines, files, f"{out}/bronze", f"{out}/rejected_lines", sep=sep)
    bronze = spark.read.parquet(bronze_path)
    report = quality.quality_report(bronze)
    report_path = write_report(report, f"{out}/quality_report/{uuid.uuid4().hex}")
    silver_path = run_step(spark, "silver", bronze_path, f"{out}/silver")
    silver = spark.read.parquet(silver_path)
    hot = find_hot_keys(silver, "uid", hot_rows)  # once for both gold tables
    locations = {
        "bronze_path": bronze_path,
        "report_path": report_path,
        "silver_path": silver_path,
        "user_journeys_path": write_version(
            journeys.user_journeys(silver, hot_rows, hot_keys=hot), f"{out}/gold/user_journeys"
        ),
        "campaign_touchpoints_path": write_version(
            touchpoints.campaign_touchpoints(silver, hot_rows, hot_keys=hot), f"{out}/gold/campaign_touchpoints"
        ),
    }

    saved = spark.read.schema(report.schema).json(report_path)
    totals = saved.first()
    share = totals["attributed_conversions"] / totals["total_conversions"] if totals["total_conversions"] else None
    message = f"attributed share of conversions: {share}"
    print(message)
    log.info(message)
    return saved.select(*[F.lit(v).alias(k) for k, v in locations.items()], *report.columns)


def run_pipeline(spark: SparkSession, landing_root: str, out_dir: str, sep: str = "\t") -> DataFrame:
    """The whole batch run from a landing folder of delivered text files."""
    return run_pipeline_from_lines(
        spark,
        read_landed_lines(spark, landing_root),
        list_landed_files(spark, landing_root),
        out_dir,
        sep,
    )


def export_eda(silver: DataFrame, out_dir: str, path_limit: int = EXPORT_PATH_LIMIT) -> DataFrame:
    """Publish the exploratory results under ``out_dir``.

    Writes the summary record as JSON, the campaign performance table and
    the conversion paths of the ``path_limit`` smallest ids as Parquet.
    Returns ``output_name, row_count`` per output, counted from what was
    written.
    """
    spark = silver.sparkSession
    out = out_dir.rstrip("/")
    summary_path = write_report(eda.eda_summary(silver), f"{out}/eda_summary")
    perf_path = write_layer(analysis.campaign_performance(silver), f"{out}/campaign_performance")
    sample_path = write_layer(
        paths.first_conversion_paths(silver, path_limit), f"{out}/sample_conversion_paths"
    )
    counts = [
        spark.read.text(summary_path).where(F.length("value") > 0).select(F.lit("eda_summary").alias("output_name")),
        spark.read.parquet(perf_path).select(F.lit("campaign_performance").alias("output_name")),
        spark.read.parquet(sample_path).select(F.lit("sample_conversion_paths").alias("output_name")),
    ]
    names = spark.createDataFrame(
        [("eda_summary",), ("campaign_performance",), ("sample_conversion_paths",)], ["output_name"]
    )
    rows = counts[0].unionByName(counts[1]).unionByName(counts[2])
    per = rows.groupBy("output_name").agg(F.count(F.lit(1)).alias("row_count"))
    return names.join(per, "output_name", "left").select(
        "output_name", F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count")
    )
