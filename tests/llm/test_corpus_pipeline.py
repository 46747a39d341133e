"""The stages from raw documents to packed sequences."""

from __future__ import annotations

import corpus_pipeline
from adtrail.sources.layers import read_table


def test_one_of_several_copies_stays(spark, documents):
    """Made-up texts: a near copy, an exact copy under another id, and a repeated row."""
    text = " ".join(f"word{i}" for i in range(200))
    docs = documents(text, text + " more", text, "something else entirely that no other text holds", None)
    docs = docs.unionAll(docs.where("doc_id IN (0, 3, 4)"))
    kept = corpus_pipeline.without_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 3, 4]


def test_cut_passages_leave_other_columns_alone(spark, documents):
    shared = " ".join(f"shared{i}" for i in range(60))
    docs = documents(f"first {shared}\nstart", f"own words here {shared} and an end", "untouched\n  text")
    kept = {r["doc_id"]: r for r in corpus_pipeline.without_repeats(spark, docs, "").collect()}
    assert {i: r["text"] for i, r in kept.items()} == {
        0: f"first {shared}\nstart", 1: "own words here and an end", 2: "untouched\n  text"
    }
    assert kept[1]["n_chars"] == len("own words here and an end") and kept[1]["lang"] == "en"


def test_whole_run(spark, small_dir):
    packed = corpus_pipeline.run(spark, small_dir)
    documents = {r["doc_id"] for r in read_table(spark, small_dir, "documents").select("doc_id").collect()}
    sequences, pieces = {}, {}
    for r in packed.collect():
        assert len(r["ids"]) == 4 * r["length"]
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        pieces.setdefault(r["doc_id"], []).append((r["start"], r["length"]))
    assert 0.5 * len(documents) < len(pieces) and pieces.keys() < documents
    for spans in [*sequences.values(), *pieces.values()]:
        at = 0
        for start, length in sorted(spans):
            assert start == at
            at += length
    assert all(sum(n for _, n in spans) <= 2048 for spans in sequences.values())
