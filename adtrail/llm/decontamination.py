"""Benchmark passages in training documents, found despite a few changed words.

With a budget of ``e`` changed, missing or added words, an item is split into
``e + 1`` pieces: at least one of them must stand unchanged in any copy within
the budget. An automaton finds all pieces in one pass over a document, and
Myers' bit-parallel algorithm measures the word edit distance around each hit.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: One changed word is allowed for so many words of an item; shorter items must stand word for word.
WORDS_PER_ERROR = 10
#: Benchmark items searched in one pass over the documents.
ITEMS_PER_PASS = 20_000

#: Scripts without spaces between words: Thai, Lao, Burmese, Khmer, kana and Chinese characters.
_UNSPACED = (
    "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f"
    "\U00020000-\U0003ffff"
)
_WORD = re.compile(rf"[^\W_{_UNSPACED}]+|[^\W_]")


def normalized_words(text: str | None) -> list[str]:
    """Lower-case words of letters and digits; punctuation and markup don't count.

    In scripts without spaces between words, each character is a word.
    """
    return _WORD.findall((text or "").lower())


def closest_match(item: list[str], words: list[str]) -> tuple[int, int]:
    """``(distance, end)``: the fewest word edits that turn ``item`` into a run of ``words``, and where the run ends.

    Among equally close runs the first to end counts. Bit ``i`` of each mask
    stands for the item's word ``i``.
    """
    places: dict[str, int] = defaultdict(int)
    for i, word in enumerate(item):
        places[word] |= 1 << i
    every, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, distance = every, 0, len(item)
    best = (distance, 0)
    for end, word in enumerate(words, 1):
        same = places.get(word, 0)
        flat = (((same & up) + up) ^ up) | same | down
        rise, fall = down | (every & ~(flat | up)), up & flat
        distance += bool(rise & last) - bool(fall & last)
        rise, fall = (rise << 1) & every, (fall << 1) & every
        up, down = fall | (every & ~(flat | rise)), rise & flat
        best = min(best, (distance, end))
    return best


def _pieces(items: list[tuple[int, list[str]]]) -> ahocorasick.Automaton:
    """Automaton of all pieces; each holds ``(item number, first word, words)`` of where it stands."""
    found = defaultdict(list)
    for number, (_, words) in enumerate(items):
        parts = len(words) // WORDS_PER_ERROR + 1
        cuts = [len(words) * i // parts for i in range(parts + 1)]
        for start, end in zip(cuts, cuts[1:], strict=False):
            found[f" {' '.join(words[start:end])} "].append((number, start, end - start))
    automaton = ahocorasick.Automaton()
    for piece, places in found.items():
        automaton.add_word(piece, places)
    automaton.make_automaton()
    return automaton


def _matches(words: list[str], items: list[tuple[int, list[str]]], automaton: ahocorasick.Automaton) -> dict[int, list[tuple[int, int, int]]]:
    """By item number: ``(first word, end, distance)`` of its copies among ``words``."""
    line = f" {' '.join(words)} "
    hits = list(automaton.iter(line)) if len(automaton) else []
    found: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
    if not hits:
        return found
    gaps = np.flatnonzero(np.frombuffer(line.encode("utf-32-le"), np.uint32) == 32)
    windows = set()
    for end, places in hits:
        after = int(np.searchsorted(gaps, end))
        windows.update((number, after - size - start) for number, start, size in places)
    for number, start in sorted(windows):
        item = items[number][1]
        if found[number] and start < found[number][-1][1]:
            continue  # another piece of a copy that is known
        budget = len(item) // WORDS_PER_ERROR
        low = max(0, start - budget)
        around = words[low : max(0, start + len(item) + budget)]
        distance, stop = closest_match(item, around)
        if distance <= budget:
            _, back = closest_match(item[::-1], around[:stop][::-1])
            found[number].append((low + stop - back, low + stop, distance))
    return found


def _search(items: list[tuple[int, list[str]]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _pieces(items)
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                for number, places in _matches(normalized_words(text), items, automaton).items():
                    rows += [(doc, items[number][0], *place) for place in places]
            columns = list(zip(*rows, strict=True)) or [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["id", "item_id", "first_word", "end_word", "distance"])

    return run


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, list[str]]]]:
    """The benchmark's items in blocks that one automaton can hold."""
    queries = benchmark.select(F.col("item_id").cast("long"), "text").where("text IS NOT NULL")
    passes = -(-queries.count() // ITEMS_PER_PASS) or 1
    for number in range(passes):
        block = queries.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).collect()
        yield [(row.item_id, words) for row in block if (words := normalized_words(row.text))]


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every place where a document holds a benchmark item, up to one changed word in ten.

    ``benchmark`` has ``item_id`` and ``text``. Returns ``id_col``, ``item_id``,
    ``first_word`` and ``end_word`` (places among the document's normalized
    words) and ``distance`` (changed words). Clean documents have no row. Items
    without words match nothing; short ones match wherever they stand whole, even
    if they are a single common word. Repeated rows each give their matches.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    schema = "id long, item_id long, first_word long, end_word long, distance long"
    found = [docs.mapInArrow(_search(items), schema) for items in _blocks(benchmark)]
    return reduce(DataFrame.union, found).withColumnRenamed("id", id_col)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns."""

    def clean(items: list[tuple[int, list[str]]]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            automaton = _pieces(items)
            for batch in batches:
                texts = batch.column(text_col).to_pylist()
                keep = [not any(_matches(normalized_words(t), items, automaton).values()) for t in texts]
                yield batch.filter(pa.array(keep, pa.bool_()))

        return run

    return reduce(lambda rest, items: rest.mapInArrow(clean(items), docs.schema), _blocks(benchmark), docs)
