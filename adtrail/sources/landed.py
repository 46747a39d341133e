"""Landed text files as line tables.

``read_landed_lines`` turns a landing folder (nested delivery folders of
text files) into ``(file_path, line_no, line)`` rows, the shape every
loader in this package takes. Lines are split on ``\\n`` only, so a
carriage return before it stays part of the line, as delivered.

Line numbers are exact and distributed: Spark reads each file split in
order, so within a split the position of a line is its row id minus the
split's first row id; the lines of earlier splits of the same file come
from a per-split count table (one row per split, tiny) summed by a window
partitioned by file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def decoded_file_path() -> Column:
    """Path of a scanned row's file as it is named; Spark's metadata has it URL-encoded."""
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def list_landed_files(spark: SparkSession, root: str) -> DataFrame:
    """Listing of every file under ``root``: ``file_path, arrived_at``.

    Uses the binary-file source with the content column pruned, so only
    file metadata is read; ``arrived_at`` is the modification time.
    """
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select(decoded_file_path().alias("file_path"), F.col("modificationTime").alias("arrived_at"))
    )


def read_landed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every file under ``root``: ``file_path, line_no, line``."""
    raw = (
        spark.read.option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .text(root)
        .select(
            decoded_file_path().alias("file_path"),
            F.col("_metadata.file_block_start").alias("split_start"),
            F.monotonically_increasing_id().alias("row_id"),
            F.col("value").alias("line"),
        )
    )
    return number_lines(raw)


def number_lines(raw: DataFrame) -> DataFrame:
    """Line numbers from (file_path, split_start, row_id) tagged scan rows."""
    splits = raw.groupBy("file_path", "split_start").agg(
        F.count(F.lit(1)).alias("n"), F.min("row_id").alias("first_row")
    )
    earlier = Window.partitionBy("file_path").orderBy("split_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = splits.select(
        "file_path",
        "split_start",
        "first_row",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("lines_before"),
    )
    return raw.join(offsets, ["file_path", "split_start"]).select(
        "file_path",
        (F.col("lines_before") + F.col("row_id") - F.col("first_row") + 1).alias("line_no"),
        "line",
    )
