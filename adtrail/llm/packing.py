"""Packing documents into training sequences of fixed capacity.

There are at most ``capacity`` different piece lengths, so the packing is
planned on the number of pieces of each length, a table whose size doesn't
depend on the corpus. Martello and Toth's dominance rules first fix sets that
some best packing must contain; best fit decreasing places the rest. The plan
is then carried out on the pieces, each by its rank among those of its length.
"""

from __future__ import annotations

import base64
import json
import re
from array import array
from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtrail.llm.staging import stage

CAPACITY = 2048
#: How the vocabulary splits text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Beyond so many different words, a task forgets the token ids that it remembers.
CACHED_WORDS = 1_000_000

_SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")


class WordTokenizer:
    """Token ids of a byte-level BPE vocabulary, remembered word by word.

    ``path`` is a file of base64-coded tokens and their ranks; the ``.json`` file
    of the same name beside it lists the added tokens, whose strings in a text
    become their ids. The split pattern never joins a word with the single space
    after it, so a text can be cut before each such space without changing its ids.
    """

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        added = json.loads(Path(path).with_suffix(".json").read_text("utf-8"))["added_tokens"]
        for token in added:
            if token["lstrip"] or token["rstrip"] or token["single_word"] or re.search(r"\s", token["content"]):
                raise ValueError(f"added token {token['content']!r} depends on the white space around or in it")
        special = {token["content"]: token["id"] for token in added}
        self.vocabulary = tiktoken.Encoding("words", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.known: dict[str, bytes] = {}

    def _ids(self, text: str) -> bytes:
        return array("I", self.vocabulary.encode(text, allowed_special="all")).tobytes()

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        cut = [_cut_at_single_spaces(text) for text in texts]
        for word in {word for words in cut for word in words[1:]} - self.known.keys():
            self.known[word] = self._ids(" " + word)
        known = self.known
        for words in cut:
            yield self._ids(words[0]) + b"".join([known[word] for word in words[1:]])


def _cut_at_single_spaces(text: str) -> list[str]:
    """Split at spaces that have no other white space beside them."""
    words = text.split(" ")
    if "" not in words and words == [word.strip() for word in words]:
        return words
    return _SINGLE_SPACE.split(text)


def cut_into_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of each document in pieces of at most ``capacity``.

    A document is its text's ids and then ``end_id``; NULL counts as empty.
    Longer documents are cut into full pieces, of which the first may be
    shorter. Returns ``id_col``, ``piece`` (from 0), ``start`` (ids before it),
    ``length`` and ``ids`` (little-endian unsigned 32-bit integers).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(tokenizer_path)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [t or "" for t in part.column("text").to_pylist()]
                docs, pieces, starts, lengths, ids = [], [], [], [], []
                for doc, found in zip(part.column("id").to_pylist(), tokenizer.encode(texts), strict=True):
                    found += end
                    total = len(found) // 4
                    cuts = [0, *range((total - 1) % capacity + 1, total + 1, capacity)]
                    for piece, (start, stop) in enumerate(zip(cuts, cuts[1:], strict=False)):
                        docs.append(doc)
                        pieces.append(piece)
                        starts.append(start)
                        lengths.append(stop - start)
                        ids.append(found[4 * start : 4 * stop])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(docs, pa.int64()), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()),
                     pa.array(lengths, pa.int64()), pa.array(ids, pa.binary())],
                    [id_col, "piece", "start", "length", "ids"],
                )

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"`{id_col}` long, piece int, start long, length long, ids binary")


class _Lengths:
    """Piece lengths that are still to be packed, with their counts."""

    def __init__(self, counts: dict[int, int]):
        self.counts = {n: c for n, c in counts.items() if c}
        self.sorted = sorted(self.counts)

    def take(self, length: int, n: int) -> None:
        self.counts[length] -= n
        if not self.counts[length]:
            del self.counts[length]
            self.sorted.pop(bisect_left(self.sorted, length))

    def largest(self, room: int, without: Counter | None = None) -> int:
        """The largest length of at most ``room``, or 0; ``without`` names pieces in use."""
        i = bisect_right(self.sorted, room)
        while i:
            i -= 1
            if self.counts[self.sorted[i]] > (without or {}).get(self.sorted[i], 0):
                return self.sorted[i]
        return 0

    def smallest_sum(self, over: int, n: int, without: Counter) -> float:
        """The least sum of ``n`` free pieces longer than ``over``."""
        total, i = 0, bisect_right(self.sorted, over)
        while n:
            if i == len(self.sorted):
                return float("inf")
            free = min(n, self.counts[self.sorted[i]] - without.get(self.sorted[i], 0))
            total, n, i = total + free * self.sorted[i], n - free, i + 1
        return total


def dominating_set(left: _Lengths, capacity: int) -> list[int] | None:
    """A set with the longest piece that is at least as good as any other, if the rules prove one.

    It may be swapped into any packing: whatever shares the longest piece's
    sequence fits where the set's members came from.
    """
    longest = left.sorted[-1]
    room, used = capacity - longest, Counter([longest])
    one = left.largest(room, used)
    if not one:
        return [longest]
    if one == room or left.smallest_sum(0, 2, used) > room:
        return [longest, one]  # it fills the room, or no two pieces fit
    if left.smallest_sum(0, 3, used) > room:
        two = left.largest(room - one, used + Counter([one]))
        if left.smallest_sum(two, 2, used) > room:
            return [longest, one, two] if two else [longest, one]
    return None


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, Counter]]:
    """``(number of sequences, pieces of each length in one)`` for pieces given by length."""
    left, plan = _Lengths(counts), []
    while left.sorted and (best := dominating_set(left, capacity)):
        members = Counter(best)
        n = 1 if len(members) != len(best) else min(left.counts[m] for m in members)
        if len(best) > 2:
            n = 1  # the third rule depends on how many short pieces are left
        for length, k in members.items():
            left.take(length, n * k)
        plan.append((n, members))

    open_bins: dict[int, list[tuple[int, Counter]]] = {}
    rooms: list[int] = []

    def put(room: int, n: int, members: Counter) -> None:
        if n:
            if room not in open_bins:
                insort(rooms, room)
            open_bins.setdefault(room, []).append((n, members))

    for length in reversed(left.sorted):
        todo = left.counts[length]
        while todo:
            i = bisect_left(rooms, length)
            if i == len(rooms):
                per = capacity // length
                put(capacity - per * length, todo // per, Counter({length: per}))
                if todo % per:
                    put(capacity - todo % per * length, 1, Counter({length: todo % per}))
                break
            room = rooms[i]
            n, members = open_bins[room].pop()
            if not open_bins[room]:
                del open_bins[room]
                rooms.pop(i)
            per = room // length
            full = min(n, todo // per)
            put(room - per * length, full, members + Counter({length: per}))
            todo -= full * per
            if full < n and todo:
                put(room - todo * length, 1, members + Counter({length: todo}))
                full, todo = full + 1, 0
            put(room, n - full, members)
    return plan + [one for group in open_bins.values() for one in group]


def _places(plan: list[tuple[int, Counter]]) -> dict[int, np.ndarray]:
    """By length, in order: first rank, pieces in one sequence, first sequence, offset in it."""
    ranks, rows, sequence = Counter(), {}, 0
    for n, members in plan:
        offset = 0
        for length, k in sorted(members.items(), reverse=True):
            rows.setdefault(length, []).append((ranks[length], k, sequence, offset))
            ranks[length] += n * k
            offset += k * length
        sequence += n
    return {length: np.array(r, np.int64) for length, r in rows.items()}


def place_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` of each.

    Needs a ``length`` of 1 to ``capacity`` in each row and reads the rows
    three times, so they should come from a stored table. All columns travel
    along; rows that are equal throughout are placed apart.
    """
    names = pieces.columns
    dealt = pieces.withColumn("_deal", F.pmod(F.xxhash64(*names), F.lit(4096)))
    sizes = dealt.groupBy("length", "_deal").agg(F.count("*").alias("_n"))  # at most capacity * 4096 rows
    before = Window.partitionBy("length").orderBy("_deal").rowsBetween(Window.unboundedPreceding, -1)
    first = sizes.select("length", "_deal", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    places = pieces.sparkSession.sparkContext.broadcast(_places(plan_sequences(counts, capacity)))
    within = Window.partitionBy("length", "_deal").orderBy(*names)
    ranked = dealt.withColumn("_rank", F.row_number().over(within) - 1).join(first, ["length", "_deal"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ranks = batch.column("length").to_numpy(), batch.column("_rank").to_numpy()
            sequences, offsets = np.empty(len(ranks), np.int64), np.empty(len(ranks), np.int64)
            for length in np.unique(lengths).tolist():
                at = np.flatnonzero(lengths == length)
                first_rank, per, sequence, offset = places.value[length].T
                row = np.searchsorted(first_rank, ranks[at], side="right") - 1
                inside = ranks[at] - first_rank[row]
                sequences[at] = sequence[row] + inside // per[row]
                offsets[at] = offset[row] + inside % per[row] * length
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in names), pa.array(sequences), pa.array(offsets)], [*names, "sequence_id", "offset"]
            )

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.select(*names, (F.col("_rank") + F.col("_first")).cast("long").alias("_rank")).mapInArrow(
        run, f"{kinds}, sequence_id long, offset long"
    )


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, id_col: str = "doc_id") -> DataFrame:
    """Pieces of all documents with their ids and their places in as few sequences as possible."""
    return place_pieces(stage(cut_into_pieces(docs, tokenizer_path, capacity, id_col=id_col), "pieces"), capacity)
