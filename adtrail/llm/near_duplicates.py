"""Near-duplicate documents: MinHash bands propose, odd sketches sift, full sets decide.

A document is the set of its distinct five-word shingles. Equal sets form one
class, and only a class's first document is compared further. Samples of the
sets' smallest hashes are grouped into bands; documents that agree in a band
become candidates. An odd sketch folds all samples into a parity bitmap: the
number of differing bits between two bitmaps estimates how many samples
differ, which is precise at high similarity. Pairs that pass it are confirmed
on the full shingle sets.

Crowded bands never expand into all pairs. First every document is compared
with one random pivot in each of its bands, which joins most groups. Then only
documents outside their band's main component are compared with the others; where
these are many, only those that share one of their rarest shingles, as all
similar sets do.
"""

from __future__ import annotations

import hashlib
import math
from collections import OrderedDict
from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtrail.llm.components import connected_components
from adtrail.llm.staging import stage
from adtrail.llm.words import column_bytes, hash_phrases, hash_words, list_column, mix

SHINGLE = 5
SAMPLES = 512
BANDS, BAND_ROWS = 36, 5
SKETCH_BITS = 1024
#: Standard deviations left for the sketch's error, so that no similar pair is lost to it.
SKETCH_MARGIN = 4.0
#: Documents outside a band's main component from which on rare shingles are compared first.
CROWD = 100
#: Counters by which shingles are ordered from rare to common; a fixed number, so that they can be broadcast.
COUNTERS = 2**20

_FACTORS = np.random.default_rng(20).integers(0, 2**31, SAMPLES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SAMPLE_NO = np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32)
_BAND_NO = np.arange(BANDS, dtype=np.uint64) << np.uint64(32)


def shingles(text: bytes) -> np.ndarray:
    """Sorted distinct hashes of the five-word shingles of ``text``.

    A-Z count as a-z, words end at ASCII white space. Fewer than five words
    are one shingle; no words are none.
    """
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    return np.unique(hash_phrases(hash_words(words), min(SHINGLE, len(words))))


def minhash(items: np.ndarray) -> np.ndarray:
    """The smallest hash of a non-empty set under each of ``SAMPLES`` functions."""
    x = (items >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(SAMPLES, 2**32 - 1, np.uint32)
    for start in range(0, len(x), 128):
        block = x[start : start + 128, None] * _FACTORS
        np.minimum(lowest, block.min(axis=0), out=lowest)
    return lowest


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """Parity bitmap of the samples, as 64-bit integers."""
    at = mix(_SAMPLE_NO | samples) % np.uint64(SKETCH_BITS)
    odd = np.bincount(at.astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def band_keys(samples: np.ndarray) -> np.ndarray:
    rows = samples[: BANDS * BAND_ROWS].reshape(BANDS, BAND_ROWS).astype(np.uint64)
    key = mix(_BAND_NO + rows[:, 0])
    for i in range(1, BAND_ROWS):
        key = mix(key + rows[:, i])
    return key.view(np.int64)


def most_differing_bits(percent: int) -> int:
    """Sketch bits in which two sets of at least that similarity may differ."""
    differ = 1 - percent / 100
    toggles = 2 * SAMPLES * differ
    share = math.exp(-2 * toggles / SKETCH_BITS)
    from_samples = 2 * math.sqrt(SAMPLES * differ * (1 - differ)) * share
    # Bits of one sketch aren't independent: the number of toggles is fixed, which narrows their count.
    from_folding = math.sqrt(SKETCH_BITS * (1 - share * share * (1 + 4 * toggles / SKETCH_BITS)) / 4)
    return math.ceil(SKETCH_BITS * (1 - share) / 2 + SKETCH_MARGIN * math.hypot(from_samples, from_folding))


_SKETCH_SCHEMA = "id long, n_shingles long, set_key binary, bands array<long>, sketch array<long>"


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    none = np.empty(0, np.int64)
    for batch in batches:
        sizes, keys, bands, sketches = [], [], [], []
        for text in column_bytes(batch, "text"):
            items = shingles(text)
            sizes.append(len(items))
            if len(items):
                samples = minhash(items)
                keys.append(hashlib.blake2b(items.tobytes(), digest_size=16).digest())
                bands.append(band_keys(samples))
                sketches.append(odd_sketch(samples))
            else:
                keys.append(None)
                bands.append(none)
                sketches.append(none)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
             list_column(bands, pa.int64()), list_column(sketches, pa.int64())],
            ["id", "n_shingles", "set_key", "bands", "sketch"],
        )


def sketch_documents(docs: DataFrame) -> DataFrame:
    """Set size, set key, band keys and odd sketch of each ``(id, text)`` row."""
    return docs.mapInArrow(_sketch_batches, _SKETCH_SCHEMA)


def _differing_bits(a: str, b: str) -> Column:
    words = range(SKETCH_BITS // 64)
    return reduce(add, (F.bit_count(F.get(a, F.lit(i)).bitwiseXOR(F.get(b, F.lit(i)))) for i in words))


def _alike(a: str, b: str, percent: int) -> Column:
    """Whether set sizes and sketches of two aliased rows allow the similarity."""
    low = F.least(f"{a}.n_shingles", f"{b}.n_shingles")
    high = F.greatest(f"{a}.n_shingles", f"{b}.n_shingles")
    return (low * 100 >= high * percent) & (_differing_bits(f"{a}.sketch", f"{b}.sketch") <= most_differing_bits(percent))


def _confirm(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        recent: OrderedDict[int, np.ndarray] = OrderedDict()

        def items(key: int, text: bytes) -> np.ndarray:
            if key not in recent:
                recent[key] = shingles(text)
                if len(recent) > 500:
                    recent.popitem(last=False)
            return recent[key]

        for batch in batches:
            left, right = batch.column("a").to_pylist(), batch.column("b").to_pylist()
            texts = zip(column_bytes(batch, "text_a"), column_bytes(batch, "text_b"), strict=True)
            keep = []
            for a, b, (text_a, text_b) in zip(left, right, texts, strict=True):
                x, y = items(a, text_a), items(b, text_b)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def confirm_links(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full shingle sets reach the similarity."""
    return (
        pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
        .join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
        .select("a", "b", "text_a", "text_b")
        .mapInArrow(_confirm(percent), "a long, b long")
    )


def _shingle_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["id", "n_items", "shingle"]
    for batch in batches:
        held, size = [], 0
        for number, text in zip(batch.column("id").to_pylist(), column_bytes(batch, "text"), strict=True):
            items = shingles(text).view(np.int64)
            held.append((np.full(len(items), number), np.full(len(items), len(items)), items))
            size += len(items)
            if size > 500_000:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*held, strict=True)], names)
                held, size = [], 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*held, strict=True)], names)


def rare_shingles(texts: DataFrame, percent: int) -> DataFrame:
    """The rarest shingles of each text, as ``(id, shingle)``.

    Two sets that share ``percent`` hundredths of their union also share one of
    these, as no set can miss more than the rest of its shingles in the other.
    That holds for any order common to all texts, so counters may be shared.
    """
    rows = texts.select("id", "text").mapInArrow(_shingle_rows, "id long, n_items long, shingle long")
    rows = rows.withColumn("counter", F.pmod("shingle", F.lit(COUNTERS)))
    counts = rows.groupBy("counter").agg(F.count("*").alias("n"))
    order = Window.partitionBy("id").orderBy("n", "shingle")
    ranked = rows.join(F.broadcast(counts), "counter").withColumn("place", F.row_number().over(order))
    return ranked.where(f"place <= n_items - (n_items * {percent} + 99) div 100 + 1").select("id", "shingle")


def _crowd_pairs(crowd: DataFrame, texts: DataFrame, profiles: DataFrame, percent: int) -> DataFrame:
    """Candidates ``(a, b)`` among the members of crowded bands: those with a rare shingle and a band in common."""
    members = stage(crowd.groupBy("id", "root").agg(F.max(F.col("root") != F.col("main")).alias("apart")), "crowd")
    rare = stage(rare_shingles(texts.join(members, "id", "left_semi"), percent).join(members, "id"), "rare_shingles")
    pairs = (
        rare.where("apart").alias("x").join(rare.alias("y"), F.col("x.shingle") == F.col("y.shingle"))
        .where("x.root != y.root AND (NOT y.apart OR x.id < y.id)")
        .select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()
    )
    return (
        pairs.join(profiles.alias("x"), F.col("a") == F.col("x.id")).join(profiles.alias("y"), F.col("b") == F.col("y.id"))
        .where(_alike("x", "y", percent) & F.exists(F.arrays_zip(F.col("x.bands").alias("p"), F.col("y.bands").alias("q")), lambda z: z["p"] == z["q"]))
        .select("a", "b")
    )


def near_duplicates(docs: DataFrame, percent: int = 85, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Component of near-duplicates of every document.

    Two documents are linked if their shingle sets share at least ``percent``
    hundredths of their union. Returns ``id_col``, ``n_shingles`` (0 for NULL
    or blank text, which links with nothing), ``component_id`` (the smallest
    id that can be reached over links) and ``kept`` (whether the document is
    that one). Rows that share an id share a component; a NULL id gives a NULL
    component. Other columns of ``docs`` are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = stage(sketch_documents(docs), "sketches")
    filled = sketches.where("n_shingles > 0 AND id IS NOT NULL")

    firsts = filled.groupBy("set_key").agg(F.min("id").alias("first"))
    classes = stage(filled.select("id", "set_key").join(firsts, "set_key").select("id", "first"), "classes")
    leaders = (
        filled.join(firsts.select("set_key", F.col("first").alias("id")), ["set_key", "id"], "left_semi")
        .dropDuplicates(["id"])
    )

    banded = leaders.select("id", F.explode("bands").alias("band"))
    order = F.xxhash64("band", "id")
    crowded = banded.groupBy("band").agg(F.count("*").alias("n"), F.min(F.struct(order, "id")).alias("p")).where("n > 1")
    banded = stage(banded.join(crowded.select("band", F.col("p.id").alias("pivot")), "band"), "bands")
    profiles = stage(
        leaders.join(banded.select("id").distinct(), "id", "left_semi").select("id", "n_shingles", "sketch", "bands"), "profiles"
    )
    texts = stage(docs.join(profiles.select("id"), "id", "left_semi").dropDuplicates(["id"]), "texts")

    # Every document against one pivot in each of its bands; the two closest are confirmed.
    pairs = banded.where("id != pivot").select("id", "pivot").distinct().alias("p")
    bits = _differing_bits("x.sketch", "y.sketch")
    near = (
        pairs.join(profiles.alias("x"), F.col("p.id") == F.col("x.id"))
        .join(profiles.alias("y"), F.col("p.pivot") == F.col("y.id"))
        .where(_alike("x", "y", percent))
        .groupBy("p.id")
        .agg(F.slice(F.array_sort(F.collect_list(F.struct(bits.alias("bits"), F.col("p.pivot").alias("pivot")))), 1, 2).alias("best"))
        .select("id", F.explode("best.pivot").alias("pivot"))
    )
    links = stage(
        confirm_links(near.select(F.least("id", "pivot").alias("a"), F.greatest("id", "pivot").alias("b")).distinct(), texts, percent),
        "confirmed",
    )
    grouped = connected_components(links)

    # What a band holds besides its main component, against all that the band holds.
    roots = grouped.select(F.col("node").alias("id"), "root")
    labelled = banded.join(roots, "id", "left").select("band", "id", F.coalesce("root", "id").alias("root"))
    mains = (
        labelled.groupBy("band", "root").agg(F.count("*").alias("n"))
        .groupBy("band").agg(F.max(F.struct("n", "root")).alias("m"), F.count("*").alias("roots"), F.sum("n").alias("n"))
        .where("roots > 1").select("band", F.col("m.root").alias("main"), (F.col("n") - F.col("m.n") > CROWD).alias("crowded"))
    )
    mixed = stage(labelled.join(mains, "band").join(profiles, "id"), "mixed")
    apart = mixed.where("root != main AND NOT crowded").alias("x")
    shared = F.filter("x.bands", lambda band, i: band == F.get("y.bands", i))
    rest = (
        apart.join(mixed.alias("y"), F.col("x.band") == F.col("y.band"))
        .where("x.root != y.root AND (y.root = y.main OR x.id < y.id)")
        .where(_alike("x", "y", percent) & (F.get(shared, F.lit(0)) == F.col("x.band")))  # once for each pair
        .select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b"))
        .distinct()
    )
    crowd = mixed.where("crowded")
    if not crowd.isEmpty():
        rest = rest.union(_crowd_pairs(crowd, texts, profiles, percent)).distinct()
    more = stage(confirm_links(rest, texts, percent), "confirmed")
    if not more.isEmpty():
        grouped = connected_components(grouped.union(more))

    found = classes.join(grouped.select(F.col("node").alias("first"), "root"), "first", "left")
    found = found.groupBy("id").agg(F.min(F.coalesce("root", "first")).alias("component"))
    return sketches.select("id", "n_shingles").join(found, "id", "left").select(
        F.col("id").alias(id_col),
        "n_shingles",
        F.coalesce("component", "id").alias("component_id"),
        (F.coalesce("component", "id") == F.col("id")).alias("kept"),
    )
