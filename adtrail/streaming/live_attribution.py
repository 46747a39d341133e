"""Conversion credit per campaign, kept current while impressions stream in.

All four models' credit follows from three facts about a journey's touches of
each campaign: how many there are, the first and the last. Spark keeps these as
the stream's state. After each batch, those that changed are stored, and readers
take the newest of each. The checkpoint makes a restart resume with the batch
that wasn't finished; as it writes the same facts again, nothing counts twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adtrail.operators.cleaning import clean_impressions
from adtrail.operators.hot_keys import touch_key
from adtrail.sources.layers import is_file, write_layer


def campaign_touches(silver: DataFrame) -> DataFrame:
    """Number, first and last of each conversion's touches by campaign."""
    touches = silver.where("conversion_id IS NOT NULL").withColumn("_at", touch_key())
    return touches.groupBy(F.col("conversion_id").alias("journey_id"), "campaign").agg(
        F.count("*").alias("touches"), F.min("_at").alias("first_touch"), F.max("_at").alias("last_touch")
    )


def start_live_attribution(spark: SparkSession, impressions_path: str, facts_path: str, checkpoint_path: str, available_now: bool = False, processing_time: str = "1 minute", max_files_per_trigger: int = 1000) -> StreamingQuery:
    """Follow the Parquet files of bronze impressions that land in the folder ``impressions_path``.

    The path may also be that of a single file. ``available_now`` processes
    what has landed and stops.
    """
    reader = spark.readStream.schema(spark.read.parquet(impressions_path).schema).option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, impressions_path):  # streams read folders only
        impressions_path, name = impressions_path.rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
    arriving = reader.parquet(impressions_path)

    def store(facts: DataFrame, batch: int) -> None:
        write_layer(facts, f"{facts_path}/attempt=a{uuid.uuid4().hex}")

    writer = campaign_touches(clean_impressions(arriving)).writeStream.outputMode("update").foreachBatch(store)
    writer = writer.option("checkpointLocation", checkpoint_path).queryName("live_attribution")
    return writer.trigger(**({"availableNow": True} if available_now else {"processingTime": processing_time})).start()


def live_credit(spark: SparkSession, facts_path: str) -> DataFrame:
    """The credit of all rows read so far: one row per journey and campaign.

    Columns: ``journey_id``, ``campaign``, ``touches`` and each model's credit,
    which adds up to 1 for a journey.
    """
    newest = Window.partitionBy("journey_id", "campaign").orderBy(F.desc("touches"))  # their number only grows
    facts = spark.read.parquet(facts_path).withColumn("_age", F.row_number().over(newest)).where("_age = 1")
    journey = Window.partitionBy("journey_id")  # one row for each of its campaigns
    return facts.select(
        "journey_id", "campaign", "touches",
        (F.col("first_touch") == F.min("first_touch").over(journey)).cast("double").alias("first_touch_credit"),
        (F.col("last_touch") == F.max("last_touch").over(journey)).cast("double").alias("last_touch_credit"),
        (F.col("touches") / F.sum("touches").over(journey)).alias("linear_credit"),
        (F.lit(1.0) / F.count("*").over(journey)).alias("shapley_credit"),
    )
