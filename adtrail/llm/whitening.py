"""Whitening of embeddings by shifted CholeskyQR.

The principal components of a table of vectors are the right singular vectors
of its centred rows. The rows are never gathered: each pass over them adds up
one small Gram matrix, whose Cholesky factor R makes the rows more nearly
orthogonal when they are solved against it. The first pass shifts the diagonal,
so that the factor exists for any data; the next ones repair what rounding and
the shift left. The product of all factors has the singular values and vectors
of the rows, to the precision of one number rather than of its square.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtrail.llm.staging import stage

GRAM_PASSES = 3
#: Directions whose variance is below this share of the largest count as constant.
NO_VARIANCE = 1e-13
#: Larger entries count as infinite, since their sums couldn't be told apart.
LARGEST_ENTRY = 2.0**50
_LARGEST_LONG = 2**63 - 1


@dataclass
class Whitening:
    """What turns a vector of whole numbers into its whitened components."""

    n: int
    sums: list[int]
    axes: np.ndarray  # one column for each component, over the square root of its variance
    explained: np.ndarray
    identity_error: float

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        return _centred(vectors, self.n, self.sums)

    def deviation(self, vector: list[int]) -> int | None:
        """Squared distance from the mean times ``n`` squared; None if no long can hold it."""
        total = sum((self.n * x - s) ** 2 for x, s in zip(vector, self.sums, strict=True))
        return total if total <= _LARGEST_LONG else None

    def deviations(self, vectors: np.ndarray) -> list[int | None]:
        furthest = np.abs(self.centred(vectors)).max(initial=0.0) * self.n
        largest = max(abs(s) for s in self.sums)
        if furthest**2 * vectors.shape[1] < 2**62 and largest < 2**61:
            return (((self.n * vectors - np.array(self.sums)) ** 2).sum(axis=1)).tolist()
        return [self.deviation(v) for v in vectors.tolist()]


def _centred(vectors: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """Distance of each entry from its column's mean; whole parts are subtracted as whole numbers."""
    whole = np.array([s // n for s in sums])
    return (vectors - whole).astype(float) - np.array([s % n / n for s in sums])


def _vectors(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def gram(rows: DataFrame, size: int, project: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of the outer products of all projected vectors.

    Each task adds up a matrix of its own rows. Spark adds those cell by cell,
    so the driver gets one matrix, whatever the number of tasks.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            found = project(_vectors(batch.column("x"), size))
            total = total + found.T @ found
        cells = np.ravel(total)
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(cells))), pa.array(cells)], ["cell", "value"])

    cells = rows.select("x").mapInArrow(run, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    found = cells.toArrow().sort_by("cell").column("value").to_numpy()
    return found.reshape(round(len(found) ** 0.5), -1)


def _upper_factor(matrix: np.ndarray, n: int, shifted: bool) -> np.ndarray:
    """Upper triangular R with R'R = ``matrix``, whose diagonal is raised if asked or if there is no R otherwise."""
    size = len(matrix)
    rounding = np.finfo(float).eps * np.linalg.norm(matrix, 2)
    shift = 5.5 * (n * size + size * (size + 1)) * rounding if shifted else 0.0
    while True:
        try:
            return np.linalg.cholesky(matrix + shift * np.eye(size)).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, size * rounding)


def fit_whitening(distinct: DataFrame, components: int) -> Whitening | None:
    """Fit to a stored table of distinct vectors ``x`` of one length; None for fewer than two."""
    totals = distinct.select(F.posexplode("x")).groupBy("pos").agg(
        F.count("*").alias("n"), F.sum(F.col("col").cast("decimal(38,0)")).alias("total")
    )
    found = sorted(totals.collect())  # one row for each dimension
    if not found or found[0]["n"] < 2:
        return None
    n, sums, size = found[0]["n"], [int(r["total"]) for r in found], len(found)
    factor = np.eye(size)
    for turn in range(GRAM_PASSES):
        solved = factor

        def orthogonal(x: np.ndarray) -> np.ndarray:
            return np.linalg.solve(solved.T, _centred(x, n, sums).T).T

        factor = _upper_factor(gram(distinct, size, orthogonal), n, turn == 0) @ factor
    _, singular, axes = np.linalg.svd(factor)
    variance = singular**2 / n
    kept = np.flatnonzero(variance[:components] > NO_VARIANCE * variance[0])
    axes = axes[kept].T / np.sqrt(variance[kept])
    whitened = gram(distinct, size, lambda x: _centred(x, n, sums) @ axes) / n if len(kept) else np.empty((0, 0))
    error = float(np.abs(whitened - np.eye(len(kept))).max(initial=0.0))
    return Whitening(n, sums, axes, variance[kept] / variance.sum() if len(kept) else variance[kept], error)


def quantised(vector: str | Column) -> Column:
    """Each entry as ``floor(64 * c) + 1000000``."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * 64) + 1_000_000)


def whitened_components(vectors: DataFrame, components: int = 16, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The first ``components`` whitened principal components of every vector.

    Vectors are quantised to whole numbers. The components are fitted to all
    different vectors, each counted once, so that copies don't pull them.
    Returns for each row and component: ``id_col``, ``component`` (from 1, by
    falling variance), ``n`` (vectors fitted to), ``deviation`` (squared
    distance from the mean, times ``n`` squared; NULL if it exceeds a long),
    ``whitened``, ``explained`` (the component's share of all variance) and
    ``identity_error`` (how far the covariance of the whitened vectors is from
    the identity).

    Rows are left out if their vector is NULL or empty, holds a NULL, NaN or
    infinite entry (as are those of 2**50 and more), or has another length than
    most (of equally common lengths the greater counts). Repeated rows each get
    their results. Directions in which the vectors don't differ have no
    component; without any, as with one vector or none, the result is empty.
    """
    sound = F.forall(vector_col, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < LARGEST_ENTRY))
    rows = vectors.where((F.size(vector_col) > 0) & sound).select(F.col(id_col).alias("id"), quantised(vector_col).alias("x"))
    rows = stage(rows, "whitening/rows")
    sizes = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = sizes["size"] if sizes else 0
    rows = rows.where(F.size("x") == size)
    model = fit_whitening(stage(rows.select("x").distinct(), "whitening/distinct"), components)
    id_type = vectors.schema[id_col].dataType.simpleString()
    out = f"`{id_col}` {id_type}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None or not len(model.explained):
        return vectors.sparkSession.createDataFrame([], out)
    shared = vectors.sparkSession.sparkContext.broadcast(model)  # components * dimensions numbers

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        k = len(model.explained)
        for batch in batches:
            x = _vectors(batch.column("x"), size)
            each = np.repeat(np.arange(len(x)), k)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").take(pa.array(each)),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(each), model.n)),
                    pa.array(model.deviations(x), pa.int64()).take(pa.array(each)),
                    pa.array(np.ravel(model.centred(x) @ model.axes)),
                    pa.array(np.tile(model.explained, len(x))),
                    pa.array(np.full(len(each), model.identity_error)),
                ],
                [id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return rows.mapInArrow(run, out)
