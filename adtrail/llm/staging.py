"""Intermediate tables kept where every executor can read them again."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from adtrail.sources.layers import shared_work_dir


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder in the shared work folder and read it back.

    The copy cuts the lineage: an executor lost later costs only a re-read.
    The folder stays after the run, since results may still be read from it.
    """
    path = f"{shared_work_dir(df.sparkSession)}/{name}/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
