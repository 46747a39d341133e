"""Ranked lexical search over an index that is split by term.

Each owner of terms holds the postings of its own terms only. Bundles of items
travel from owner to owner: each item carries the scores that documents have
reached so far, and each owner adds what its terms contribute. Scores are whole
numbers, so the order of the owners doesn't matter. After the last one, the best
documents are selected.

Documents are dealt to shards of bounded size, and a bundle's scores for one
shard travel by themselves, so no task holds the scores of all documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtrail.llm.staging import stage
from adtrail.llm.words import column_bytes, list_column

OWNERS = 3
#: Documents of a shard and items of a bundle; together they bound the scores that one task holds.
SHARD_DOCS, BUNDLE_ITEMS = 8192, 512
#: Bits of the filter that tells which terms no item has, whatever the number of items.
FILTER_BITS = 1 << 22

#: Digits, letters and all that isn't ASCII make terms; A-Z become lower case, the rest separates.
_FOLD = bytes(i if i >= 128 or chr(i).isalnum() and not chr(i).isupper() else i + 32 if chr(i).isupper() else 32 for i in range(256))


def term_counts(text: bytes) -> Counter:
    """Terms of the whole text and how often each occurs."""
    return Counter(text.translate(_FOLD).split())


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [term_counts(t) for t in column_bytes(batch, "text")]
        each = pa.array(np.repeat(np.arange(len(found)), [len(c) for c in found]))
        terms = pa.array([t for c in found for t in c], pa.binary())
        repeats = pa.array([n for c in found for n in c.values()], pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column("item").take(each), terms, repeats], ["item", "term", "repeats"])


def _wanted_terms(terms: DataFrame) -> bytes:
    """One byte for each checksum of a term, 1 if an item may have it."""
    place = F.crc32("term") % FILTER_BITS + 1
    parts = terms.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    found = {r["part"] - 1: r["bits"] for r in parts.collect()}  # FILTER_BITS bits at most
    size = 4096  # bytes of a part
    bits = b"".join(found.get(i, bytes(size)) for i in range(FILTER_BITS // (8 * size)))
    return np.unpackbits(np.frombuffer(bits, np.uint8), bitorder="little").tobytes()


def _postings(wanted, owners: int):
    """Number of terms of each document, and for each owner its terms that items may have, with their counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = wanted.value
        for batch in batches:
            n_terms, terms, counts = [], [[] for _ in range(owners)], [[] for _ in range(owners)]
            for text in column_bytes(batch, "text"):
                found = term_counts(text)
                n_terms.append(found.total())
                own = [[] for _ in range(owners)]
                for term, n in found.items():
                    place = crc32(term)
                    if seen[place % FILTER_BITS]:
                        own[place % owners].append((term, n))
                for owner, pairs in enumerate(own):
                    terms[owner].append([t for t, _ in pairs])
                    counts[owner].append(np.array([n for _, n in pairs], np.int64))
            columns = [batch.column("id"), pa.array(n_terms, pa.int64())]
            for owner in range(owners):
                columns += [pa.array(terms[owner], pa.list_(pa.binary())), list_column(counts[owner], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_terms", *(f"{kind}_{o}" for o in range(owners) for kind in ("terms", "counts"))])

    return run


def _contributions(docs: pa.Table, terms: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Borders of each term's postings, their documents, and what each adds to a score for a weight of 1."""
    lists = docs.column("terms").combine_chunks()
    number = pc.fill_null(pc.index_in(lists.flatten(), terms), -1).to_numpy(zero_copy_only=False)
    doc = np.repeat(np.arange(len(docs)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    count = docs.column("counts").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    known = np.flatnonzero(number >= 0)
    known = known[np.argsort(number[known], kind="stable")]
    number, doc, count = number[known], doc[known], count[known]
    length = docs.column("length_factor").to_numpy()[doc]
    return np.searchsorted(number, np.arange(len(terms) + 1)), doc, 1_000_000_000 * count // (1000 * count + 8 * length)


def _add_owner(items: pa.Table, docs: pa.Table) -> tuple[pa.Table, list[np.ndarray], list[np.ndarray]]:
    """The documents of a shard, and by item the places and scores of those above 0, after this owner's terms."""
    docs = docs.sort_by("row")  # the same order at every owner, so that scores can name documents by place
    wanted = items.column("wanted").combine_chunks()
    terms = pc.unique(wanted.flatten().field("term"))
    borders, doc, added = _contributions(docs, terms)
    places, scores = [], []
    for old, reached, own in zip(items.column("docs"), items.column("scores"), wanted, strict=True):
        total = np.zeros(len(docs), np.int64)
        total[old.values.to_numpy()] = reached.values.to_numpy()
        numbers = pc.index_in(own.values.field("term"), terms).to_pylist()
        for term, weight in zip(numbers, own.values.field("weight").to_pylist(), strict=True):
            postings = slice(borders[term], borders[term + 1])
            total[doc[postings]] += weight * added[postings]
        places.append(np.flatnonzero(total))
        scores.append(total[places[-1]])
    return docs, places, scores


def _travel_on(items: pa.Table, docs: pa.Table) -> pa.Table:
    """A bundle's items with the scores that they take to the next owner."""
    _, places, scores = _add_owner(items, docs)
    kept = items.drop_columns(["wanted", "docs", "scores"])
    return kept.append_column("docs", list_column(places, pa.int32())).append_column("scores", list_column(scores, pa.int64()))


def _select_best(k: int):
    """The best documents of each item in a shard, with all that tie with the last."""

    def run(items: pa.Table, docs: pa.Table) -> pa.Table:
        docs, places, scores = _add_owner(items, docs)
        for i, reached in enumerate(scores):
            if len(reached) > k:
                best = reached >= np.partition(reached, -k)[-k]
                places[i], scores[i] = places[i][best], reached[best]
        each = pa.array(np.repeat(np.arange(len(items)), np.array([len(p) for p in places], np.int64)))
        return pa.table({
            "item": items.column("item").take(each), "item_id": items.column("item_id").take(each),
            "id": docs.column("id").take(list_column(places, pa.int64()).flatten()), "score": list_column(scores, pa.int64()).flatten(),
        })

    return run


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """The ``k`` documents with the highest scores for each item.

    Terms are runs of digits, letters and characters beyond ASCII, in lower case
    as far as A-Z go. Rare terms weigh more; repeats in a document count less
    and less, and less in long documents. Returns ``item_col``, ``rank`` (from
    1), ``id_col`` and ``score``; equal scores go by ``id_col``.

    NULL and empty texts have no terms: such documents are never found, and such
    items find none. Equal rows of ``docs`` are documents of their own. Equal
    rows of ``items`` count once; items that share an id but not a text are
    ranked by themselves. Without documents or items the result is empty.

    The index is read once for every ``BUNDLE_ITEMS`` items.
    """
    spark, owners = docs.sparkSession, range(OWNERS)
    id_type, item_type = docs.schema[id_col].dataType.simpleString(), items.schema[item_col].dataType.simpleString()
    # Numbers given while a table is written stay the same whenever it is read.
    queries = items.select(F.col(item_col).alias("item_id"), F.col(text_col).alias("text")).distinct()
    queries = stage(queries.withColumn("item", F.monotonically_increasing_id()), "search/items")
    terms = stage(queries.select("item", "text").mapInArrow(_item_terms, "item long, term binary, repeats long"), "search/terms")
    wanted = spark.sparkContext.broadcast(_wanted_terms(terms))  # FILTER_BITS bytes

    lists = ", ".join(f"terms_{o} array<binary>, counts_{o} array<long>" for o in owners)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    index = texts.mapInArrow(_postings(wanted, OWNERS), f"id {id_type}, n_terms long, {lists}").where("n_terms > 0")
    index = stage(index.withColumn("row", F.monotonically_increasing_id()), "search/index")
    n_docs, n_terms = index.agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(1))).first()

    held = index.select(F.explode(F.concat(*(f"terms_{o}" for o in owners))).alias("term"))
    weight = F.floor(1000 * F.log((2.0 * n_docs + 2) / (2.0 * F.col("df") + 1)))
    weighted = terms.join(held.groupBy("term").agg(F.count("*").alias("df")), "term")
    pair = F.struct("term", (F.col("repeats") * weight).alias("weight"))
    by_owner = [F.collect_list(F.when(F.crc32("term") % OWNERS == o, pair)).alias(f"owner_{o}") for o in owners]
    found = weighted.groupBy("item").agg(*by_owner)
    bundles = stage(queries.select("item", "item_id").join(found, "item"), "search/bundles")
    n_bundles, n_shards = bundles.count() // BUNDLE_ITEMS + 1, n_docs // SHARD_DOCS + 1

    # What a document's length takes off; the products on the way may exceed a long.
    length_factor = F.expr(f"CAST(25 + (CAST(75 AS DECIMAL(38, 0)) * n_terms * {n_docs}) DIV {n_terms} AS LONG)")
    index = index.withColumns({"shard": F.pmod(F.xxhash64("row"), F.lit(n_shards)), "length_factor": length_factor})
    index = index.withColumn("bundle", F.explode(F.sequence(F.lit(0), F.lit(n_bundles - 1)).cast("array<long>")))
    travelling = bundles.select(
        "item", "item_id", F.pmod(F.xxhash64("item"), F.lit(n_bundles)).alias("bundle"),
        F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1)).cast("array<long>")).alias("shard"),
        *(f"owner_{o}" for o in owners), F.array().cast("array<int>").alias("docs"), F.array().cast("array<long>").alias("scores"),
    )
    for owner in owners:
        travelling = travelling.withColumnRenamed(f"owner_{owner}", "wanted")
        own = index.select("bundle", "shard", "row", "id", "length_factor", F.col(f"terms_{owner}").alias("terms"), F.col(f"counts_{owner}").alias("counts"))
        met = travelling.groupBy("bundle", "shard").cogroup(own.groupBy("bundle", "shard"))
        if owner < OWNERS - 1:
            later = ", ".join(f"owner_{o} array<struct<term: binary, weight: long>>" for o in owners[owner + 1 :])
            travelling = met.applyInArrow(_travel_on, f"item long, item_id {item_type}, bundle long, shard long, {later}, docs array<int>, scores array<long>")
    best = met.applyInArrow(_select_best(k), f"item long, item_id {item_type}, id {id_type}, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(F.col("item_id").alias(item_col), "rank", F.col("id").alias(id_col), "score")
