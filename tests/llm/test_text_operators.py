"""Operators on documents against brute force over small texts made up for the tests."""

from __future__ import annotations

import os
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adtrail.llm import near_duplicates as near_duplicates_module
from adtrail.llm.decontamination import benchmark_matches, closest_match, drop_contaminated
from adtrail.llm.licenses import NOTICES, license_notices
from adtrail.llm.near_duplicates import near_duplicates, rare_shingles, shingles
from adtrail.llm.packing import pack_documents, plan_sequences
from adtrail.llm.repeats import WINDOW, remove_repeats
from adtrail.llm.toxicity import drop_toxic, learn, score_toxicity

ODD = [None, "", " \n\t ", "one", "é\u00a0ü \x1c x"]
VOCABULARY = [f"w{i}" for i in range(400)]


def _text(rng: random.Random, n: int) -> str:
    return " ".join(rng.choices(VOCABULARY, k=n))


def _edited(rng: random.Random, text: str, n: int) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), n):
        words[i] = "changed"
    return "  ".join(words).upper()


def test_near_duplicates_equal_brute_force(documents):
    rng = random.Random(3)
    base = [_text(rng, 200) for _ in range(4)]
    texts = ODD + base + [_edited(rng, t, n) for t in base for n in (0, 1, 2, 3, 4, 6)] + ["one", "a b c", "A b c"]
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if (w := (t or "").encode().lower().split()) else set() for t in texts]
    group = list(range(len(texts)))
    for a, b in combinations(group, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    found = {r["doc_id"]: r for r in near_duplicates(documents(*texts)).collect()}
    assert [found[i]["component_id"] for i in range(len(texts))] == group
    assert [found[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found.values())


def test_pages_with_common_text_give_few_candidates(documents, monkeypatch):
    """Pages that share 70% of their words are no duplicates; some hidden among them are."""
    rng = random.Random(8)
    shared, counts = _text(rng, 140), []
    texts = [f"{shared} {' '.join(f'x{rng.randrange(10**9)}' for _ in range(60))}" for _ in range(1500)]
    texts += [f"{text} more" for text in texts[:40]] + [f"{text} and some more" for text in texts[:20]]
    choose = near_duplicates_module.rare_shingles

    def counted(*given):
        rare = choose(*given)
        counts.extend(r["count"] for r in rare.groupBy("shingle").count().collect())
        return rare

    monkeypatch.setattr(near_duplicates_module, "rare_shingles", counted)
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates(documents(*texts)).collect()}
    assert found == {i: i if i < 1500 else (i - 1500) % 40 for i in range(len(texts))}
    assert counts and sum(n * (n - 1) // 2 for n in counts) < 50 * len(texts)  # all pairs would be 780 for each text


@pytest.mark.parametrize("percent", [80, 85])
def test_similar_sets_share_a_rare_shingle(spark, percent):
    rng = random.Random(10)
    texts = [_text(rng, n) for n in (6, 7, 11, 40, 200)]
    texts += [_edited(rng, t, n) for t in texts for n in (0, 1, 2) for _ in range(4)] + [t + " end" for t in texts]
    rows = rare_shingles(spark.createDataFrame(list(enumerate(texts)), "id long, text string"), percent).collect()
    rare = [{r["shingle"] for r in rows if r["id"] == i} for i in range(len(texts))]
    sets = [set(shingles(t.encode()).tolist()) for t in texts]
    alike = [(i, j) for i, j in combinations(range(len(texts)), 2) if 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
    assert len(alike) > 50 and all(rare[i] & rare[j] for i, j in alike)


def test_repeats_equal_brute_force(documents):
    rng = random.Random(4)
    shared, phrase = _text(rng, 60), _text(rng, WINDOW)
    texts = [*ODD, shared, f"{_text(rng, 30)} {shared} {_text(rng, 5)}", f"{phrase} {phrase}", "a " * 50, shared[10:], _text(rng, 300)]
    texts += [f"{_text(rng, 9)} {phrase}"] * 3
    seen, want = set(), {}
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        gone = set()
        for at in range(len(words) - WINDOW + 1):
            window = tuple(words[at : at + WINDOW])
            gone |= set(range(at, at + WINDOW)) if window in seen else set()
            seen.add(window)
        want[i] = (len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone))
    found = remove_repeats(documents(*texts)).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"]) for r in found} == want


def test_edit_distance_equals_dynamic_programming():
    rng = random.Random(5)
    for _ in range(200):
        item, words = rng.choices("abc", k=rng.randint(1, 7)), rng.choices("abc", k=rng.randint(0, 9))
        row = [0] * (len(words) + 1)
        for i, x in enumerate(item, 1):
            new = [i]
            for j, y in enumerate(words, 1):
                new.append(min(row[j - 1] + (x != y), row[j] + 1, new[-1] + 1))
            row = new
        assert closest_match(item, words) == min((d, end) for end, d in enumerate(row))


def test_benchmark_items_are_found_within_their_budget(spark, documents):
    rng = random.Random(6)
    item = _text(rng, 30)
    docs = documents(*ODD, f"{_text(rng, 50)} {_edited(rng, item, 3)}. End", _edited(rng, item, 4), item, _text(rng, 90))
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "one"), (4, "")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"], r["distance"], r["end_word"] - r["first_word"]) for r in benchmark_matches(docs, benchmark).collect()}
    assert {f[:3] for f in found} == {(5, 1, 3), (7, 1, 0), (3, 3, 0)} and (7, 1, 0, 30) in found
    kept = drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {0, 1, 2, 4, 6, 8}
    assert benchmark_matches(docs, benchmark.limit(0)).isEmpty()


def test_license_phrases_and_notices(documents):
    texts = [*ODD, "CC BY cc-by", "All rights reserved. all RIGHTS, reserved", "xcc by", "Licensed under the Apache License, Version 2.0.",
             "Permission is granted, free of charge, to any person obtaining a copy of this software and associated documentation files"]
    found = {r["doc_id"]: r for r in license_notices(documents(*texts)).collect()}
    assert [found[i]["n_words"] for i in range(8)] == [0, 0, 0, 1, 2, 4, 6, 2]
    assert [(found[i]["n_base"], found[i]["first_word"], found[i]["last_word"], found[i]["base_labels"]) for i in (0, 5, 6, 7)] == [
        (0, None, None, ""), (2, 0, 2, "cc-by"), (2, 0, 3, "reserved"), (0, None, None, "")]
    assert found[8]["labels"] == "apache-2.0" and found[9]["labels"] == "mit" and 0.75 <= found[9]["score"] < 1


def test_short_and_unspaced_benchmark_items_are_found(spark, documents):
    long = "水在标准大气压下的沸点是多少摄氏度请选择正确答案"
    docs = documents("Quiz: what is the capital of France? Paris", "What is the big capital of France", f"问题{long}。好", f"问题{long.replace('沸', '冰')}好",
                     "首都是哪里", "首都在哪里", "a wordless one-off")
    items = [(1, "What is the capital of France?"), (2, long), (3, "首都是哪里？"), (4, "?"), (5, "word")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r["doc_id"], r["item_id"], r["distance"]) for r in benchmark_matches(docs, benchmark).collect()}
    assert found == {(0, 1, 0), (2, 2, 0), (3, 2, 1), (4, 3, 0)}
    assert {r["doc_id"] for r in drop_contaminated(docs, benchmark).collect()} == {1, 5, 6}


def test_every_license_wording_is_found_under_its_own_label_only(documents):
    known = [(text, label) for label, texts in NOTICES.items() for text in texts]
    known += [("Released under the MIT License.", "mit"), ("licensed under the MIT license", "mit"), ("Licensed under CC BY-NC 4.0.", "cc-by-nc"),
              ("Licensed under a CC BY-NC 4.0 license", "cc-by-nc"), ("Licensed under the BSD 3-Clause License", "bsd"),
              ("Released under the GNU Lesser General Public License, version 3", "lgpl-3.0"), ("It was released under the MIT brand", None),
              ("Released under the new license", None), ("Released under the GNU General Public License, version 4", None),
              ("You can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software "
               "Foundation, either version 2 of the License, or (at your option) any later version.", "gpl-2.0")]
    texts = [f"Some words before. {text} And some after it." for text, _ in known]
    found = {r["doc_id"]: set(r["labels"].split(",")) & NOTICES.keys() for r in license_notices(documents(*texts)).collect()}
    assert [found[i] for i in range(len(known))] == [{label} if label else set() for _, label in known]


@pytest.mark.parametrize("seed", range(5))
def test_packing_plan_places_every_piece(seed):
    rng = random.Random(seed)
    counts = {rng.randint(1, 100): rng.randint(1, 50) for _ in range(rng.randint(0, 40))} | {100: 7}
    plan = plan_sequences(dict(counts), 100)
    placed: dict[int, int] = {}
    for n, members in plan:
        assert n > 0 and sum(length * k for length, k in members.items()) <= 100
        for length, k in members.items():
            placed[length] = placed.get(length, 0) + n * k
    assert placed == counts
    least = -(-sum(length * n for length, n in counts.items()) // 100)
    assert least <= sum(n for n, _ in plan) <= max(least * 1.25, sum(n for length, n in counts.items() if length > 50) + 2)


def test_packed_ids_equal_the_tokenizer(documents):
    texts = [*ODD, "it's  we'll\n\n x", "word " * 700, "a b c"]
    texts += ["<|endoftext|>", "one<|endoftext|>two <|endoftext|> <|endoftext|>  <|endoftext|>\n x <|endoftext|"]
    folder = os.environ["TOKENIZER_DIR"]
    known = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    rows = pack_documents(documents(*texts), f"{folder}/byte_bpe_50k.tiktoken", capacity=64).collect()
    for i, text in enumerate(texts):
        pieces = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        assert all(r["length"] == 64 for r in pieces[1:])
        ids = np.concatenate([np.frombuffer(r["ids"], "<u4") for r in pieces]).tolist()
        assert ids == [*known.encode(text or "", add_special_tokens=False).ids, 0]
    for sequence in {r["sequence_id"] for r in rows}:
        end = 0
        for r in sorted((r for r in rows if r["sequence_id"] == sequence), key=lambda r: r["offset"]):
            assert r["offset"] == end
            end += r["length"]
        assert end <= 64


def test_toxicity_on_held_out_texts(spark, documents):
    rng = random.Random(7)
    marks = [i % 3 == 0 for i in range(400)]
    docs = documents(*(_text(rng, 40) + (" blockhead" if toxic else "") for toxic in marks), None)  # a made-up insult
    labels = docs.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"))
    model = learn(docs, labels.where("doc_id < 300"))
    scores = {r["doc_id"]: r["score"] for r in score_toxicity(docs, model).collect()}
    assert len(scores) == 401 and all(0 <= s <= 1 for s in scores.values())
    pairs = [(scores[i], scores[j]) for i in range(300, 400) for j in range(300, 400) if marks[i] and not marks[j]]
    assert sum(high > low for high, low in pairs) > 0.98 * len(pairs)
    kept = drop_toxic(docs, model, 0.5)
    assert kept.columns == docs.columns and kept.where("text LIKE '%blockhead'").count() < 14
    assert score_toxicity(docs, learn(docs, labels.limit(0))).where("score BETWEEN 0 AND 1").count() == 401


@pytest.mark.parametrize("operator", [near_duplicates, remove_repeats, license_notices])
def test_empty_tables(documents, operator):
    assert operator(documents("x").limit(0)).isEmpty()


def test_repeats_tell_texts_of_one_id_apart(spark):
    rng = random.Random(9)
    shared, one, two = _text(rng, 40), _text(rng, 7), _text(rng, 30)
    docs = spark.createDataFrame([(0, shared), (1, f"{one} {shared}"), (1, f"{two} {shared}")], "doc_id long, text string")
    assert sorted(r["text"] for r in remove_repeats(docs).collect()) == sorted([shared, one, two])


def test_license_scan_reads_each_text_once(documents):
    # Made-up texts; the Kelvin sign (U+212A) isn't the letter K, however it is lower-cased.
    work = "This wor{} is licensed under the GNU General Public License version 3"
    texts = ["Released under the ISC LICENSE.", "", None, "one", "CC BY", work.format("K"), work.format("\u212a")]
    found = license_notices(documents(*texts))
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Repartition") == 1
    rows = [(r["n_words"], r["n_base"], r["labels"]) for r in found.orderBy("doc_id").collect()]
    assert rows[:5] == [(5, 0, "isc"), (0, 0, ""), (0, 0, ""), (1, 0, ""), (2, 1, "cc-by")]
    assert [r[:2] for r in rows[5:]] == [(12, 1)] * 2
    assert found.where("doc_id = 5").first()["score"] == found.where("doc_id = 6").first()["score"] == 1
