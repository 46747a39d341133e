"""SparkSession settings the jobs are designed for.

Adaptive execution re-plans joins and partition counts from runtime sizes:
it turns a join into a broadcast only after measuring the small side, splits
skewed join partitions, and coalesces small shuffle partitions.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.parquet.filterPushdown": "true",
}


LOCAL_HEAP = "8g"


def build_session(master: str | None = None, app_name: str = "adtrail", **conf: str) -> SparkSession:
    """Get or create a session with the recommended settings plus ``conf``.

    On a cluster leave ``master`` unset and size ``spark.sql.shuffle.partitions``
    and ``spark.sql.files.maxPartitionBytes`` to the input.
    """
    b = SparkSession.builder.appName(app_name)
    settings = {**RECOMMENDED_CONF, **{k.replace("__", "."): v for k, v in conf.items()}}
    if master:
        b = b.master(master)
        if master.startswith("local"):
            # In local mode every task runs in the driver JVM; Spark's 1 GB
            # default heap is far below what one executor gets on a cluster.
            settings.setdefault("spark.driver.memory", LOCAL_HEAP)
    for k, v in settings.items():
        b = b.config(k, v)
    return b.getOrCreate()
