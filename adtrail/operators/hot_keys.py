"""Splitting very large journeys into ordered chunks.

Window functions and ordered lists put every row of one key in one task.
A single user (a crawler, say) or the NULL user can hold a large share of
the log, so the ordered operators first count rows per key. The count
combines map-side and its result has one row per key; only keys above
``hot_rows`` are kept, at most ``total rows / hot_rows`` of them. The rows of
each hot key are ranked by a distributed running total and cut after every
``chunk_rows`` of them, however close in time they are; every other key is
one chunk (number 0).

``find_hot_keys`` checks first whether any key is hot; when none is, the
operators run their plain plan with no chunking at all.

Chunks follow the journey order (timestamp, then impression_id): all rows
of chunk c come before those of chunk c + 1, so per-chunk results combine
with running sums over the chunk table, which has a bounded number of rows
per key.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtrail.functions.running import running_total

DEFAULT_HOT_ROWS = 1_000_000
DEFAULT_CHUNK_ROWS = 200_000
# Pass as ``hot_keys`` to have an operator find the hot keys itself.
DETECT = "detect"
# Hot-key tables up to this many keys (a few megabytes) are broadcast;
# larger ones are joined with a shuffle.
MAX_BROADCAST_HOT_KEYS = 100_000


def find_hot_keys(
    df: DataFrame,
    key: str,
    hot_rows: int = DEFAULT_HOT_ROWS,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame | None:
    """The hot-key table, or None when no key has more than ``hot_rows`` rows.

    The table is computed once and kept (memory, then disk; a lost block is
    recomputed), so every branch of a plan reuses it and the planner knows
    its exact size. It is counted, and marked for broadcast only when it
    holds at most ``MAX_BROADCAST_HOT_KEYS`` keys; a larger one is joined
    with a shuffle. When it is empty it is released at once and callers
    keep their plain, single-exchange plan.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    hot = counts.where(F.col("_rows") > hot_rows).select(key, F.lit(chunk_rows).alias("_chunk_rows"))
    hot = hot.persist(StorageLevel.MEMORY_AND_DISK)
    n = hot.count()
    if n == 0:
        hot.unpersist()
        return None
    return F.broadcast(hot) if n <= MAX_BROADCAST_HOT_KEYS else hot


def resolve_hot_keys(
    df: DataFrame, key: str, hot_keys, hot_rows: int, chunk_rows: int
) -> DataFrame | None:
    """``hot_keys`` as given (a table, or None for none), or found when it
    is ``DETECT``."""
    if isinstance(hot_keys, str) and hot_keys == DETECT:
        return find_hot_keys(df, key, hot_rows, chunk_rows)
    return hot_keys


def with_chunks(df: DataFrame, key: str, hot: DataFrame) -> DataFrame:
    """Add ``_key``, ``_chunk`` (0 for ordinary keys) and ``_is_hot`` to every row.

    ``_key`` is ``struct(key)``: never NULL, and equal for two NULL keys, so
    plain equi-joins and partitioning on it treat the NULL key as one key
    and keep a shuffle on ``(_key, _chunk)`` reusable downstream.

    The rows of hot keys are ranked, which stores them in the shared work
    folder; the others pass through.
    """
    h = hot.withColumnRenamed(key, "_hot_key")
    same = df[key].eqNullSafe(h["_hot_key"])
    keyed = F.struct(F.col(key).alias("v")).alias("_key")
    ordinary = df.join(h, same, "left_anti").select(
        *df.columns, keyed, F.lit(0).cast("long").alias("_chunk"), F.lit(False).alias("_is_hot")
    )
    rows = df.join(h, same).select(*df.columns, keyed, "_chunk_rows", touch_key().alias("_touch"), F.lit(1).alias("_one"))
    ranked = running_total(rows, ["_key", "_touch"], "_one", "_rank")
    first = ranked.groupBy("_key").agg(F.min("_rank").alias("_first"))
    chunk = F.floor((F.col("_rank") - F.col("_first")) / F.col("_chunk_rows")).alias("_chunk")
    split = ranked.join(first, "_key")
    return ordinary.unionByName(split.select(*df.columns, "_key", chunk, F.lit(True).alias("_is_hot")))


def touch_key() -> Column:
    """Struct that sorts touches in journey order, missing timestamps last."""
    return F.struct(
        F.col("timestamp").isNull().alias("a"),
        F.col("timestamp").alias("b"),
        F.col("impression_id").alias("c"),
    )
