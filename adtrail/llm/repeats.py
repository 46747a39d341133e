"""Removal of passages that already stand earlier in the corpus.

A window is ``WINDOW`` consecutive words. Every window that also starts
earlier (in a document with a smaller id, or before it in the same document)
is removed. The work goes in four steps:

1. Each window is represented by one short phrase in it, chosen by smallest
   hash, so equal windows choose equal phrases. Only hashes are counted;
   phrases that occur once in the corpus are dropped, the others recur.
2. Documents are dealt into shards of bounded size. Each shard compiles an
   Aho-Corasick automaton of the recurring phrases that its documents hold and
   streams them through it. Only windows around a located phrase can recur.
3. Within a shard, a window's later places are settled at once. Its first
   place is compared with the first places of other shards, so a passage
   with a very large number of copies leaves one row for each shard.
4. Words under windows that stand earlier are cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtrail.llm.staging import stage
from adtrail.llm.words import column_bytes, hash_phrases, hash_words, list_column

WINDOW = 20
PHRASE = 6
#: Text for one shard, which a task holds in memory.
SHARD_BYTES = 8_000_000

_PER_WINDOW = WINDOW - PHRASE + 1


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest value of each run of ``width`` consecutive ones."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _chosen_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shards, phrases, counts = [], [], []
        for shard, text in zip(batch.column("shard").to_pylist(), column_bytes(batch, "text"), strict=True):
            hashes = hash_phrases(hash_words(text.split()), PHRASE)
            if len(hashes) < _PER_WINDOW:
                continue
            distinct, n = np.unique(hashes, return_counts=True)
            chosen = np.searchsorted(distinct, np.unique(_lowest(hashes, _PER_WINDOW)))
            phrases.append(distinct[chosen].view(np.int64))
            counts.append(n[chosen])
            shards.append(np.full(len(chosen), shard))
        if phrases:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(phrases), pa.int64()), pa.array(np.concatenate(shards), pa.int32()),
                 pa.array(np.concatenate(counts), pa.int64())],
                ["phrase", "shard", "n"],
            )


_LOCATED = (
    "id long, twin int, text_key long, text binary, n_words long, starts array<int>, windows array<long>, repeated array<int>"
)


def _twins(ids: list[int | None], keys: list[int]) -> list[int]:
    """Numbers that tell apart the different texts of one id, from 0, for rows sorted by id and key."""
    twins: list[int] = []
    for i, key in enumerate(keys):
        twins.append(twins[-1] + (key != keys[i - 1]) if i and ids[i] == ids[i - 1] else 0)
    return twins


def _locate(docs: pa.Table, phrases: pa.Table) -> pa.Table:
    docs = docs.sort_by([("id", "ascending"), ("text_key", "ascending")])
    recurring = np.sort(phrases.column("phrase").to_numpy().view(np.uint64))
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    texts, sizes, hashes = [], [], []
    for text in docs.column("text").cast(pa.binary()).to_pylist():
        words = (text or b"").split()
        texts.append(b" ".join(words))
        sizes.append(len(words))
        hashes.append(hash_words(words))
        if len(words) < WINDOW or not len(recurring):
            continue
        found = hash_phrases(hashes[-1], PHRASE)
        place = np.minimum(np.searchsorted(recurring, found), len(recurring) - 1)
        for i in np.flatnonzero(recurring[place] == found).tolist():
            automaton.add_word(f" {b' '.join(words[i : i + PHRASE]).decode('latin-1')} ")
    automaton.make_automaton()
    starts, windows = [], []
    none = np.empty(0, np.int64)
    for text, size, hashed in zip(texts, sizes, hashes, strict=True):
        starts.append(none)
        windows.append(none)
        if size < WINDOW or not len(automaton):
            continue
        line = b" " + text + b" "
        ends = [end for end, _ in automaton.iter(line.decode("latin-1"))]
        if not ends:
            continue
        gaps = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
        first = np.searchsorted(gaps, np.unique(ends)) - PHRASE
        steps = np.zeros(size + 1, np.int64)
        np.add.at(steps, np.maximum(first - _PER_WINDOW + 1, 0), 1)
        np.add.at(steps, first + 1, -1)
        near = np.flatnonzero(np.cumsum(steps)[: size - WINDOW + 1])
        starts[-1] = near
        windows[-1] = hash_phrases(hashed, WINDOW)[near].view(np.int64)
    every = np.concatenate(windows) if windows else none
    new = np.zeros(len(every), bool)
    new[np.unique(every, return_index=True)[1]] = True
    parts = np.split(new, np.cumsum([len(w) for w in windows])[:-1]) if windows else []
    return pa.Table.from_arrays(
        [docs.column("id"), pa.array(_twins(docs.column("id").to_pylist(), docs.column("text_key").to_pylist()), pa.int32()),
         docs.column("text_key"), pa.array(texts, pa.binary()), pa.array(sizes, pa.int64()),
         list_column([s[p] for s, p in zip(starts, parts, strict=True)], pa.int32()),
         list_column([w[p] for w, p in zip(windows, parts, strict=True)], pa.int64()),
         list_column([s[~p] for s, p in zip(starts, parts, strict=True)], pa.int32())],
        ["id", "twin", "text_key", "text", "n_words", "starts", "windows", "repeated"],
    )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, removed = [], []
        for text, here, elsewhere in zip(
            column_bytes(batch, "text"), batch.column("repeated"), batch.column("later"), strict=True
        ):
            starts = np.concatenate([np.asarray(x.values, np.int64) for x in (here, elsewhere) if x.is_valid] or [[]])
            if not len(starts):
                texts.append(text)
                removed.append(0)
                continue
            words = text.split()
            steps = np.zeros(len(words) + 1, np.int64)
            np.add.at(steps, starts.astype(np.int64), 1)
            np.add.at(steps, starts.astype(np.int64) + WINDOW, -1)
            kept = np.flatnonzero(np.cumsum(steps)[:-1] == 0).tolist()
            texts.append(b" ".join([words[i] for i in kept]))
            removed.append(len(words) - len(kept))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("text_key"), batch.column("n_words"), pa.array(removed, pa.int64()),
             pa.array(texts, pa.binary()).cast(pa.string())],
            ["id", "text_key", "n_words", "n_removed", "text"],
        )


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every window of 20 words that also starts earlier in the corpus.

    Words end at ASCII white space and count unchanged. Returns for each row
    ``id_col``, ``n_words``, ``n_removed`` and ``text``, the kept words joined
    by one space (empty for NULL text or if nothing is left), and ``text_key``,
    a hash that tells apart rows that share an id. A passage that two such rows
    hold in the same place counts as standing there once. A NULL id comes
    before all others. Other columns of ``docs`` are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    docs = docs.withColumn("text_key", F.xxhash64("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = size // SHARD_BYTES + 1
    docs = docs.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))

    recurring = (
        docs.select("shard", "text").mapInArrow(_chosen_phrases, "phrase long, shard int, n long")
        .groupBy("phrase").agg(F.sum("n").alias("n"), F.collect_set("shard").alias("shards")).where("n > 1")
        .select("phrase", F.explode("shards").alias("shard"))
    )
    located = stage(docs.groupBy("shard").cogroup(recurring.groupBy("shard")).applyInArrow(_locate, _LOCATED), "located")

    windows = located.select("id", "twin", F.explode(F.arrays_zip("starts", "windows")).alias("w")).select("id", "twin", "w.*")
    order = Window.partitionBy("windows").orderBy("id", "starts")
    later = (
        windows.withColumn("place", F.rank().over(order)).where("place > 1")
        .groupBy("id", "twin").agg(F.collect_list("starts").alias("later"))
    )
    # Documents without a window to compare keep their place; only the others meet what was found.
    columns = ["id", "text_key", "n_words", "text", "repeated"]
    settled = located.where("size(starts) = 0").select(*columns, F.lit(None).cast("array<int>").alias("later"))
    same = (F.col("d.twin") == F.col("l.twin")) & F.col("d.id").eqNullSafe(F.col("l.id"))
    compared = located.where("size(starts) > 0").alias("d").join(later.alias("l"), same, "left")
    return (
        compared.select(*(f"d.{c}" for c in columns), "l.later").union(settled)
        .mapInArrow(_cut, "id long, text_key long, n_words long, n_removed long, text string")
        .withColumnRenamed("id", id_col)
    )
