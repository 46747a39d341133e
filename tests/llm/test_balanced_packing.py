"""Every token lies in exactly one place, and sequences are full."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from adtrail.llm import balanced_packing
from adtrail.llm.balanced_packing import SpacelessTokenizer, balance, even_windows, pack_evenly
from adtrail.llm.jobs import SPACELESS_TOKENIZER_FILE, balanced_sequences, tokenizer_path


def is_full(tokens: int, capacity: int) -> bool:
    return tokens == capacity or (tokens < capacity and tokens & (tokens - 1) == 0)


def check_places(pieces, lengths, capacity):
    """``pieces`` of documents cover each once; those of a window follow each other without a gap."""
    starts, windows = defaultdict(list), defaultdict(list)
    for document, start, length, window, offset in pieces:
        assert length > 0
        starts[document].append((start, length))
        windows[window].append((offset, length))
    for spans, ends in ((starts, None), (windows, capacity)):
        for key, found in spans.items():
            at = 0
            for begin, length in sorted(found):
                assert begin == at
                at += length
            assert is_full(at, ends) if ends else at == lengths[key]
    assert set(starts) == {i for i, n in enumerate(lengths) if n}


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 63), max_size=60))
def test_balanced_windows_are_full(lengths):
    check_places(balance(lengths, 64).tolist(), lengths, 64)


def test_windows_are_near_equal():
    lengths = np.random.default_rng(4).lognormal(6, 0.8, 1000).astype(int) % 4096 + 1
    sums = np.bincount(even_windows(lengths, 100), lengths, 100)
    dealt = np.bincount(np.arange(1000) % 100, np.sort(lengths), 100)
    assert np.ptp(sums) < 0.02 * sums.mean() < np.ptp(dealt)


def test_differencing_example():
    """The method's usual example: 8, 7, 6, 5 and 4 in two windows end 2 apart."""
    lengths = np.array([8, 7, 6, 5, 4])
    assert sorted(np.bincount(even_windows(lengths, 2), lengths)) == [14, 16]


def test_word_by_word_ids_equal_whole_texts():
    texts = ["", " ", "It's  a\ttest\n\nof white space\x1c!", "é ́x ÅΣ ΣΑΣ.", "12 345<|endoftext|> <|endOfText|>x <|startoftext|>", "İstanbul\x00\xa0½² ǅ \x85don'T ¡a's!", "你好 \U0001f600\r\n...'LL"]
    path = tokenizer_path(SPACELESS_TOKENIZER_FILE)
    whole = Tokenizer.from_file(path)
    expected = [whole.encode(t, add_special_tokens=False).ids for t in texts]
    tokenizer = SpacelessTokenizer(path)
    for _ in range(2):  # the second time all words are known
        assert [ids.tolist() for ids in tokenizer.encode(texts)] == expected
    assert tokenizer.encode([]) == []


@pytest.mark.parametrize("group_docs", [3, 2048])
def test_packed_ids(spark, documents, monkeypatch, group_docs):
    monkeypatch.setattr(balanced_packing, "GROUP_DOCS", group_docs)
    texts = [None, "", "one two three", "one two three", "word " * 500, *[f"number {i} " * (i % 17) for i in range(40)]]
    docs = documents(*texts).unionAll(documents(*texts[:3]))  # repeated rows
    path = tokenizer_path(SPACELESS_TOKENIZER_FILE)
    whole = Tokenizer.from_file(path)
    rows = pack_evenly(docs, path, capacity=64).collect()
    sequences = defaultdict(dict)
    found = defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"]
        assert r["offset"] not in sequences[r["sequence_id"]]
        sequences[r["sequence_id"]][r["offset"]] = len(ids)
        found[r["doc_id"]].append((r["start"], ids, r["doc_tokens"]))
    for parts in sequences.values():
        at = 0
        for offset, n in sorted(parts.items()):
            assert offset == at
            at += n
        assert is_full(at, 64)
    for i, text in enumerate(texts):
        expected = whole.encode(text or "", add_special_tokens=False).ids + [2]
        copies = 2 if i < 3 else 1
        tokens = sorted((start + k, t) for start, ids, _ in found[i] for k, t in enumerate(ids))
        assert tokens == sorted(copies * list(enumerate(expected)))
        assert {n for *_, n in found[i]} == {len(expected)}


def test_no_documents(spark, documents):
    path = tokenizer_path(SPACELESS_TOKENIZER_FILE)
    assert pack_evenly(documents("x").limit(0), path).count() == 0


def test_whole_table_without_padding(spark, small_dir):
    table = balanced_sequences(spark, small_dir)
    sums = [r["n"] for r in table.groupBy("sequence_id").agg({"length": "sum"}).withColumnRenamed("sum(length)", "n").collect()]
    assert all(is_full(n, 4096) for n in sums) and sums.count(4096) > 0.5 * len(sums)
