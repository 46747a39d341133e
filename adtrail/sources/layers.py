"""Reading and writing the Parquet layers and JSON reports.

Every layer is zstd-compressed Parquet. A layer's location holds numbered
versions. Each run writes a new one, and readers take the newest that was
written to its end, so a run replaces the last one at once, readers of the
old version aren't disturbed, and no stored file is ever removed. Jobs exchange
paths between layers: each layer is written once and read back by the next,
which also cuts the lineage so a lost executor only recomputes from the last layer.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_CONF = "adtrail.work.dir"
VERSION = "version-"
#: Written into a folder once all its files are complete.
DONE = "_SUCCESS"


def _file_system(spark: SparkSession, path: str):
    """The Hadoop path and its file system, whatever storage it names."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``."""
    found, files = _file_system(spark, path)
    return files.exists(found)


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is one file rather than a folder."""
    found, files = _file_system(spark, path)
    return files.exists(found) and files.getFileStatus(found).isFile()


def _versions(spark: SparkSession, location: str) -> list[str]:
    """Names of all versions at ``location``, complete or not, oldest first."""
    path, files = _file_system(spark, location)
    if not files.exists(path):
        return []
    return sorted(name for s in files.listStatus(path) if (name := s.getPath().getName()).startswith(VERSION))


def newest_version(spark: SparkSession, location: str) -> str:
    """Folder of the newest complete version at ``location``.

    A location without versions is taken as a plain Parquet table. Raises
    ``FileNotFoundError`` if no version was written to its end.
    """
    names = _versions(spark, location)
    for name in reversed(names):
        if exists(spark, f"{location.rstrip('/')}/{name}/{DONE}"):
            return f"{location.rstrip('/')}/{name}"
    if names:
        raise FileNotFoundError(f"no version at {location} is complete")
    return location


def write_version(df: DataFrame, location: str) -> str:
    """Write ``df`` as the new version of the layer at ``location``; returns its folder.

    Versions written at the same time both stay; the later name counts.
    """
    names = _versions(df.sparkSession, location)
    number = int(names[-1].removeprefix(VERSION).split("-")[0]) + 1 if names else 1
    path = f"{location.rstrip('/')}/{VERSION}{number:08d}-{uuid.uuid4().hex[:8]}"
    df.write.option("compression", "zstd").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(path)
    return path


def read_layer(spark: SparkSession, location: str) -> DataFrame:
    """Parquet scan of a layer's newest version; filters and column pruning reach the scan."""
    return spark.read.parquet(newest_version(spark, location))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def write_layer(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "errorifexists") -> str:
    """Write ``df`` as one zstd Parquet table without versions at ``path``, which must not exist yet (see ``mode`` of Spark's writers)."""
    w = df.write.mode(mode).option("compression", "zstd")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def write_report(df: DataFrame, path: str) -> str:
    """Save a (small) report DataFrame as JSON at a new ``path``, writing NULL fields out."""
    (
        df.coalesce(1)
        .write.option("ignoreNullFields", False)
        .json(path)
    )
    return path


def shared_work_dir(spark: SparkSession) -> str:
    """Folder for intermediate and job outputs that every executor can reach.

    Taken from ``adtrail.work.dir`` if set, else the cluster's
    ``spark.checkpoint.dir`` (a folder every executor can reach), else the
    SparkContext's checkpoint directory, else the SQL warehouse directory.
    """
    conf = spark.conf
    for key in (WORK_DIR_CONF, "spark.checkpoint.dir"):
        val = conf.get(key, None)
        if val:
            return val.rstrip("/")
    try:
        ckpt = spark.sparkContext.getCheckpointDir()
    except Exception:
        # Sessions without a SparkContext handle (Spark Connect) skip this.
        ckpt = None
    if ckpt:
        return ckpt.rstrip("/")
    return conf.get("spark.sql.warehouse.dir").rstrip("/") + "/adtrail_work"


def layer_location(spark: SparkSession, name: str) -> str:
    """Where jobs keep the versions of the layer ``name``."""
    return f"{shared_work_dir(spark)}/layers/{name}"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared work folder for one run of ``job``."""
    return f"{shared_work_dir(spark)}/{job}/{uuid.uuid4().hex}"
