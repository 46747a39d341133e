"""Exact nearest vectors by inner product, from a bit-sliced index.

Vectors are quantised to whole numbers. For a block of rows the index holds one
bitmap for each bit of each component. A query's scores are sums of
components times weights, so they are added up for all rows at once with
bitmap arithmetic, which gives the bits of every row's score. The best rows are
selected from the most significant bit downward. The index is built once and
stored; each block of queries reads it again.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtrail.llm.staging import stage

#: Rows of one index block and queries answered together; both bound a task's memory.
BLOCK_ROWS, BLOCK_QUERIES = 32_768, 4_096
#: Queries that are worth a task of their own while cores are free.
LEAST_QUERIES = 256


def slice_components(vectors: np.ndarray) -> tuple[np.ndarray, int]:
    """``(bitmaps, lowest)``: bitmap ``[d, b]`` has bit ``b`` of component ``d``, less ``lowest``, for all rows."""
    lowest = int(vectors.min())
    raised = (vectors - lowest).T.astype(np.uint64)
    bits = max(1, int(raised.max()).bit_length())
    planes = [np.packbits((raised >> np.uint64(b) & np.uint64(1)).astype(np.uint8), axis=1) for b in range(bits)]
    packed = np.stack(planes, axis=1)
    padded = np.zeros((*packed.shape[:2], -(-packed.shape[2] // 8) * 8), np.uint8)
    padded[:, :, : packed.shape[2]] = packed
    return padded.view(np.uint64), lowest


def add_slices(bitmaps: np.ndarray, query: np.ndarray) -> list[np.ndarray]:
    """Bits of every row's score, least significant first, up to a constant.

    A negative weight counts the complement of a component's bits, so that all
    addends are positive. Three bitmaps of one significance become a sum of
    the same and a carry of the next, until one is left of each.
    """
    columns: list[list[np.ndarray]] = []
    for component, weight in zip(bitmaps, query.tolist(), strict=True):
        for shift in range(abs(weight).bit_length()):
            if abs(weight) >> shift & 1:
                while len(columns) < shift + len(component):
                    columns.append([])
                for bit, rows in enumerate(component):
                    columns[shift + bit].append(~rows if weight < 0 else rows)
    sums, at = [], 0
    while at < len(columns):
        waiting = columns[at]
        if len(waiting) > 1 and at + 1 == len(columns):
            columns.append([])
        while len(waiting) > 2:
            a, b, c = waiting.pop(), waiting.pop(), waiting.pop()
            differ = a ^ b
            waiting.append(differ ^ c)
            columns[at + 1].append((a & b) | (differ & c))
        if len(waiting) == 2:
            a, b = waiting
            waiting = [a ^ b]
            columns[at + 1].append(a & b)
        sums.append(waiting[0] if waiting else np.zeros_like(bitmaps[0, 0]))
        at += 1
    return sums


def select_top(sums: list[np.ndarray], rows: np.ndarray, k: int) -> np.ndarray:
    """Row numbers of the ``k`` highest scores among ``rows``, with all rows that tie with the last."""
    sure, open_ = np.zeros_like(rows), rows
    for bit in reversed(sums):
        high = open_ & bit
        n = int(np.bitwise_count(sure | high).sum())
        if n >= k:
            open_ = high
        else:
            sure, open_ = sure | high, open_ & ~bit
    return np.flatnonzero(np.unpackbits((sure | open_).view(np.uint8)))


def row_scores(sums: list[np.ndarray], at: np.ndarray, query: np.ndarray, bits: int, lowest: int) -> np.ndarray:
    """Inner products of ``query`` with the rows ``at``, from the bits of their scores."""
    scores = np.zeros(len(at), np.int64)
    for shift, rows in enumerate(sums[:64]):
        scores += (rows.view(np.uint8)[at // 8] >> (7 - at % 8) & 1).astype(np.int64) << shift
    complements = int(-query[query < 0].sum()) * (2**bits - 1)
    return scores - complements + lowest * int(query.sum())


def _index_block(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("vec_id", ignore_index=True)
    bitmaps, lowest = slice_components(np.stack(rows["parts"]))
    ids = rows["vec_id"].to_numpy(np.int64).tobytes()
    return pd.DataFrame([(*key, ids, bitmaps.tobytes(), bitmaps.shape[1], lowest)], columns=["size", "row_block", "ids", "bitmaps", "bits", "lowest"])


def _best_of_block(k: int):
    def run(key: tuple, index: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple] = []
        if len(index) and len(queries):
            block = index.iloc[0]
            ids, bits, lowest = np.frombuffer(block["ids"], np.int64), int(block["bits"]), int(block["lowest"])
            bitmaps = np.frombuffer(block["bitmaps"], np.uint64).reshape(int(block["size"]), bits, -1)
            every = np.packbits(np.ones(len(ids), np.uint8))
            present = np.zeros(bitmaps.shape[2] * 8, np.uint8)
            present[: len(every)] = every
            for query, parts in zip(queries["vec_id"], queries["parts"], strict=True):
                others = present.copy()
                for own in range(*np.searchsorted(ids, [query, query + 1])):
                    others[own // 8] &= 255 ^ (128 >> own % 8)
                sums = add_slices(bitmaps, parts)
                at = select_top(sums, others.view(np.uint64), k)
                scores = row_scores(sums, at, parts, bits, lowest)
                best = np.lexsort((ids[at], -scores))[:k]  # the boundary's ties go to smaller ids
                found += zip([query] * len(best), ids[at][best], scores[best], strict=True)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype("int64")

    return run


def quantised(vector: str) -> Column:
    """Each component as ``floor(256 * x)``."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * 256))


def top_matches(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` rows with the highest inner product for each query row.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` picks the queries
    among its rows. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``, the product of the quantised vectors; ties go to the smaller id.
    A query's own id is no match, and vectors match only those of equal length.
    Vectors that are NULL or empty or hold a NULL, NaN or infinite component take
    no part, nor do rows without an id. Repeated rows each count as a match and
    as a query.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & sound)
    rows = rows.select(
        F.col("vec_id").cast("long"), F.size("embedding").alias("size"), quantised("embedding").alias("parts"), is_query.alias("asks")
    )
    n_rows, n_queries = rows.agg(F.count("*"), F.count_if("asks")).first()
    row_blocks = n_rows // BLOCK_ROWS + 1
    busy = -(-vectors.sparkSession.sparkContext.defaultParallelism // row_blocks)
    query_blocks = max(n_queries // BLOCK_QUERIES + 1, min(n_queries // LEAST_QUERIES + 1, busy))

    def block(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<bigint>"))

    index = rows.drop("asks").withColumn("row_block", block(row_blocks)).groupBy("size", "row_block").applyInPandas(
        _index_block, "size int, row_block long, ids binary, bitmaps binary, bits int, lowest long"
    )
    keys = ["size", "row_block", "query_block"]
    by_row = stage(index, "bit_slices").withColumn("query_block", every(query_blocks)).groupBy(*keys)
    queries = rows.where("asks").drop("asks").withColumn("query_block", block(query_blocks))
    by_query = queries.withColumn("row_block", every(row_blocks)).groupBy(*keys)
    best = by_row.cogroup(by_query).applyInPandas(_best_of_block(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
