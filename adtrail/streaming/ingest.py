"""Incremental bronze ingest: landed ``.tsv`` files as a stream.

A file-source stream watches the landing folder; each micro-batch holds
the files that landed since the last one, in arrival order, each read
whole. ``foreachBatch`` numbers their lines, checks headers, parses and
rejects lines exactly as the batch loader does, and writes the batch to
``<bronze>/batch_id=<n>`` (and rejects to ``<rejects>/batch_id=<n>``).

Exactly once across stops and restarts: the checkpoint records which
files each batch holds and which batches committed. A batch that ran but
did not commit is replayed with the same id and the same files after a
restart, and its write replaces the folder of that id, so no line is lost
or written twice. ``impression_id`` is ``batch_id * 2**40`` plus the line's
dense rank within the batch (in file path, line number order): unique over
the whole table and stable when a batch is replayed.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adtrail.operators.bronze import assign_impression_ids, check_headers, parse_lines
from adtrail.schemas import RAW_COLUMNS
from adtrail.sources.landed import decoded_file_path, number_lines
from adtrail.sources.layers import write_layer

BATCH_ID_SHIFT = 1 << 40

INGEST_COLUMNS = ["source_file", "source_line", "impression_id"] + RAW_COLUMNS


def landed_line_stream(
    spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming lines of the ``.tsv`` files under ``landing_dir``, oldest
    first; ``max_files_per_trigger`` bounds one micro-batch after a backlog."""
    reader = (
        spark.readStream.format("text")
        .option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.tsv")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(int(max_files_per_trigger)))
    return (
        reader.load(landing_dir)
        .select(
            decoded_file_path().alias("file_path"),
            F.col("_metadata.file_block_start").alias("split_start"),
            F.col("value").alias("line"),
        )
    )


def ingest_batch(batch: DataFrame, batch_id: int, bronze_dir: str, rejects_dir: str) -> None:
    """Parse one micro-batch of landed lines and write it under its batch id.

    The numbered lines are kept for the length of the batch (memory, then
    disk), so the header check and the two writes read the new files once.
    A lost cached block is recomputed from the batch's files.
    """
    raw = batch.withColumn("row_id", F.monotonically_increasing_id())
    lines = number_lines(raw).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        check_headers(lines)
        parsed = parse_lines(lines)
        accepted = parsed.where(F.col("reason").isNull()).drop("reason")
        numbered = assign_impression_ids(accepted).select(
            F.col("file_path").alias("source_file"),
            F.col("line_no").alias("source_line"),
            (F.lit(batch_id * BATCH_ID_SHIFT) + F.col("impression_id")).alias("impression_id"),
            *RAW_COLUMNS,
        )
        write_layer(numbered, f"{bronze_dir.rstrip('/')}/batch_id={batch_id}", mode="overwrite")
        rejects = parsed.where(F.col("reason").isNotNull()).select("file_path", "line_no", "reason")
        write_layer(rejects, f"{rejects_dir.rstrip('/')}/batch_id={batch_id}", mode="overwrite")
    finally:
        lines.unpersist()


def start_bronze_ingest(
    spark: SparkSession,
    landing_dir: str,
    bronze_dir: str,
    rejects_dir: str,
    checkpoint_dir: str,
    available_now: bool = False,
    processing_time: str = "1 minute",
    max_files_per_trigger: int | None = 1000,
) -> StreamingQuery:
    """Start the ingest stream; ``available_now`` processes what has landed
    (in batches of at most ``max_files_per_trigger`` files) and stops."""
    writer = (
        landed_line_stream(spark, landing_dir, max_files_per_trigger)
        .writeStream.foreachBatch(
            lambda df, bid: ingest_batch(df, bid, bronze_dir, rejects_dir)
        )
        .option("checkpointLocation", checkpoint_dir)
        .queryName("bronze_ingest")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_ingested_bronze(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """The ingested bronze table (all committed batches)."""
    return spark.read.parquet(bronze_dir).select(*INGEST_COLUMNS)
