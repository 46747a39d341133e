"""Rankings against a scan of all documents for every item."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pytest

from adtrail.llm import lexical_search
from adtrail.llm.jobs import lexical_matches
from adtrail.llm.lexical_search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), " ".join(TERM.findall(text or ""))).split(" ") if TERM.search(text or "") else []


def ranking(docs, items, k):
    """``(item id, rank, document id, score)`` for lists of ``(id, text)``."""
    counted = [(i, Counter(terms(t))) for i, t in docs]
    counted = [(i, c) for i, c in counted if c]
    n_docs, n_terms = len(counted), sum(c.total() for _, c in counted)
    held = Counter(t for _, c in counted for t in c)
    rows = []
    for item, text in items:
        scores = []
        for doc, c in counted:
            m = 25 + 75 * c.total() * n_docs // n_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                for t in terms(text) if t in c
            )
            if score:
                scores.append((-score, doc))
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows)


def items_table(spark, items):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in items], "item_id long, text string, term string, row int")


@pytest.mark.parametrize(("shard_docs", "bundle_items"), [(8192, 512), (7, 2)])
def test_small_texts(spark, documents, monkeypatch, shard_docs, bundle_items):
    monkeypatch.setattr(lexical_search, "SHARD_DOCS", shard_docs)
    monkeypatch.setattr(lexical_search, "BUNDLE_ITEMS", bundle_items)
    texts = ["The cat sat", "the CAT sat", "cat", None, "", "!? ...", "état ÉTAT 12,5", "dog " * 3000, "a cat and a dog and a cat"]
    texts += [f"filler{i % 5} number {i} cat" for i in range(30)]
    docs = list(enumerate(texts))
    items = [(1, "cat"), (2, "Cat cat dog"), (3, None), (4, "unknown!"), (5, "ÉTAT 5 the"), (6, "filler3 number 8 filler3")]
    repeated = documents(*texts).unionAll(documents(*texts[:2]))
    found = rank_documents(repeated, items_table(spark, [*items, items[0]]), k=4)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == ranking(docs + docs[:2], items, 4)


def test_nothing_to_search(spark, documents):
    assert rank_documents(documents("x").limit(0), items_table(spark, [(1, "x")])).count() == 0
    assert rank_documents(documents("x"), items_table(spark, [])).count() == 0


def test_whole_table(spark, small_dir):
    read = lambda name, key: [(r[key], r["text"]) for r in spark.read.parquet(f"{small_dir}/{name}.parquet").collect()]
    found = lexical_matches(spark, small_dir).collect()
    assert sorted(map(tuple, found)) == ranking(read("documents", "doc_id"), read("benchmark", "item_id"), 10)
    per_item = defaultdict(int)
    for r in found:
        per_item[r["item_id"]] += 1
    assert set(per_item.values()) == {10}
