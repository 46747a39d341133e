"""Toxicity scores from a factorization machine over hashed terms.

Besides one weight for each term, the model learns a short vector for each;
the product of two terms' vectors is the weight of the pair, so an insult next
to a mention of a group can count for more than both alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from adtrail.llm.words import column_bytes, list_column

HASH_BITS = 22
#: Labelled documents to learn from, at most; those with the smallest id hashes are taken.
TRAINING_DOCS = 20_000
#: The model keeps the terms that say most about the label, of those that so many training documents hold.
MAX_TERMS, MIN_DOCS = 3000, 8
FACTORS = 4

#: Digits and lower-case letters stay, A-Z become lower case, other ASCII becomes a space.
_FOLD = bytes(
    i if i >= 128 or chr(i).isdigit() or chr(i).islower() else ord(chr(i).lower()) if chr(i).isupper() else 32
    for i in range(256)
)
_MASK = (1 << HASH_BITS) - 1


def terms(text: bytes) -> list[int]:
    """Distinct hashed terms of the whole text: its words, and their beginnings, which inflected forms share."""
    words = set(text.translate(_FOLD).split())
    stems = {b"^" + w[:n] for w in words for n in (4, 5) if len(w) > n}
    return list({xxh3_64_intdigest(w) & _MASK for w in words | stems})


@dataclass
class FactorizationMachine:
    """Weights by term number; ``numbers`` maps hashed terms to them."""

    numbers: dict[int, int]
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, hashed: list[int]) -> float:
        """Probability of the positive class; the bias alone decides for unknown terms."""
        known = [self.numbers[t] for t in hashed if t in self.numbers]
        v = self.factors[known]
        pairs = 0.5 * float((v.sum(axis=0) ** 2 - (v**2).sum(axis=0)).sum())
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[known].sum() + pairs, -30, 30))))


def _telling_terms(docs: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """The terms whose share of positive documents is furthest from the overall share, in standard errors."""
    size = 1 << HASH_BITS
    n_docs, n_positive = np.zeros(size), np.zeros(size)
    for doc, label in zip(docs, labels, strict=True):
        n_docs[doc] += 1
        n_positive[doc] += label
    at = np.flatnonzero(n_docs >= MIN_DOCS)
    share = labels.mean() if len(labels) else 0.0
    distance = np.abs(n_positive[at] - share * n_docs[at]) / np.sqrt(n_docs[at] * max(share * (1 - share), 1e-9))
    return np.sort(at[np.argsort(-distance, kind="stable")[:MAX_TERMS]])


def fit(docs: list[np.ndarray], labels: np.ndarray, epochs: int = 12, rate: float = 0.05, decay: float = 2e-3) -> FactorizationMachine:
    """Fit to hashed terms by mini-batch gradient steps on the logistic loss.

    Without documents, or with one class only, the model is the share of
    positive labels.
    """
    rng = np.random.default_rng(5)
    positive = (labels.sum() + 0.5) / (len(labels) + 1)
    bias = float(np.log(positive / (1 - positive)))
    seen = _telling_terms(docs, labels)
    numbers = {int(t): i for i, t in enumerate(seen)}
    n = len(seen)
    weights = np.zeros((n, 1 + FACTORS))
    weights[:, 1:] = rng.normal(0, 0.01, (n, FACTORS))
    if not n or labels.min() == labels.max():
        return FactorizationMachine(numbers, bias, weights[:, 0] * 0, weights[:, 1:] * 0)
    place = np.full(1 << HASH_BITS, -1)
    place[seen] = np.arange(n)
    rows = [place[d][place[d] >= 0] for d in docs]
    squares = np.full_like(weights, 1e-4)
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(len(rows)), min(len(rows), max(40, len(rows) // 200))):
            at = np.concatenate([rows[i] for i in batch])
            doc = np.repeat(np.arange(len(batch)), [len(rows[i]) for i in batch])
            x = weights[at]
            sums = np.stack([np.bincount(doc, x[:, f], len(batch)) for f in range(1 + FACTORS)], axis=1)
            own = np.bincount(doc, (x[:, 1:] ** 2).sum(axis=1), len(batch))
            margin = bias + sums[:, 0] + 0.5 * ((sums[:, 1:] ** 2).sum(axis=1) - own)
            error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[batch]) / len(batch)
            bias -= rate * float(error.sum())
            slope = np.concatenate([np.ones((len(at), 1)), sums[doc, 1:] - x[:, 1:]], axis=1) * error[doc, None]
            step = np.stack([np.bincount(at, slope[:, f], n) for f in range(1 + FACTORS)], axis=1)
            step += decay * weights / len(batch)
            squares += step**2
            weights -= rate * step / np.sqrt(squares)
    return FactorizationMachine(numbers, bias, weights[:, 0], weights[:, 1:])


def _term_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [np.array(terms(t), np.int32) for t in column_bytes(batch, "text")]
        yield pa.RecordBatch.from_arrays([list_column(found, pa.int32()), batch.column("toxic")], ["terms", "toxic"])


def learn(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> FactorizationMachine:
    """Fit a model to the labelled documents.

    Labels that are NULL don't count; of several labels for one id the highest
    holds. At most ``TRAINING_DOCS`` labels are used.
    """
    sample = (
        labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
        .groupBy(F.col(id_col).cast("long").alias("id")).agg(F.max(label_col).cast("int").alias("toxic"))
        .orderBy(F.xxhash64("id"), "id").limit(TRAINING_DOCS)
    )
    rows = (
        docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
        .join(F.broadcast(sample), "id")  # bounded by TRAINING_DOCS
        .select("text", "toxic").mapInArrow(_term_batches, "terms array<int>, toxic int").toArrow()
    )
    found = [np.sort(np.asarray(x.values)) for x in rows.column("terms")]
    return fit(found, rows.column("toxic").to_numpy().astype(float))


def score_toxicity(docs: DataFrame, model: FactorizationMachine, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, score)`` for every row of ``docs``, from its whole text.

    NULL and empty texts get the score of a text without known terms.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # at most MAX_TERMS terms

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(terms(t)) for t in column_bytes(batch, "text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(scores, pa.float64())], [id_col, "score"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"`{id_col}` long, score double")


def drop_toxic(docs: DataFrame, model: FactorizationMachine, threshold: float = 0.3, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # at most MAX_TERMS terms

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [shared.value.score(terms(t)) < threshold for t in column_bytes(batch, text_col)]
            yield batch.filter(pa.array(keep, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
