"""Packing documents into near-equal windows by Karmarkar-Karp differencing.

Documents are dealt to groups of bounded size. In each, the differencing method
keeps partial partitions of the documents into all windows, and again and again
merges the two most uneven ones so that the fullest window of one meets the
emptiest of the other. That gives windows of nearly one size. What exceeds their
capacity fills those with room; the number of windows rises by what is left.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adtrail.llm.staging import stage

CAPACITY = 4096
#: Documents that are balanced together; each has less than a window left by then.
GROUP_DOCS = 2048
#: Beyond so many different words, a task forgets the token ids that it remembers.
CACHED_WORDS = 1_000_000

#: How the vocabulary splits text before merging bytes.
_WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
_OTHER_SPACE = regex.compile(r"[^\S ]+")
_SPECIAL = regex.compile(r"[^\x01-\u024F]|<\|")


def letters_of_bytes() -> dict[int, str]:
    """The visible character that stands for each byte in the vocabulary: its own, or the next from 256 on."""
    visible = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    hidden = [byte for byte in range(256) if byte not in visible]
    return {byte: chr(byte) for byte in visible} | {byte: chr(256 + i) for i, byte in enumerate(hidden)}


class SpacelessTokenizer:
    """Token ids from a vocabulary that drops white space, remembered word by word.

    ``path`` is a ``tokenizers`` file of a lower-case vocabulary with word ends.
    As no token spans white space, the ids of a text are those of its parts
    between spaces. New parts are encoded together by ``tiktoken``, which needs
    less time for the same merges: a NUL stands for a word's end, and the ids
    of spaces tell the parts apart. Parts with added tokens or with characters
    that normalising may change are left to ``tokenizers``.
    """

    def __init__(self, path: str):
        self.vocabulary = Tokenizer.from_file(path)
        letters = {letter: byte for byte, letter in letters_of_bytes().items()}
        ranks = {}
        for token, number in self.vocabulary.get_vocab(with_added_tokens=False).items():
            word = token.removesuffix("</w>")
            ranks[bytes(letters[c] for c in word) + b"\0" * (word != token)] = number
        self.merges = tiktoken.Encoding("parts", pat_str=r"[^\x00 ]+\x00| ", mergeable_ranks=ranks, special_tokens={})
        self.space = ranks[b" "]
        self._forget()

    def _forget(self) -> None:
        self.numbers: dict[str, int] = defaultdict(count().__next__)
        self.ids, self.starts, self.sizes = np.empty(0, "<u4"), np.empty(0, np.int64), np.empty(0, np.int64)

    def _learn(self, parts: list[str]) -> None:
        """Append the ids of new parts, which have the next numbers."""
        plain, special = " ".join(parts), {}
        if _SPECIAL.search(plain):
            special = {i: part for i, part in enumerate(parts) if _SPECIAL.search(part)}
            plain = " ".join(["" if i in special else part for i, part in enumerate(parts)])
        marked = _OTHER_SPACE.sub("", _WORD.sub("\\g<0>\0", plain.lower()))
        ids = np.array(self.merges.encode_ordinary(marked), "<u4")
        cuts = np.flatnonzero(ids == self.space)
        starts, stops = np.concatenate([[0], cuts + 1]), np.concatenate([cuts, [len(ids)]])
        whole = self.vocabulary.encode_batch_fast(list(special.values()), add_special_tokens=False)
        for i, found in zip(special, whole, strict=True):
            starts[i], stops[i] = len(ids), len(ids) + len(found.ids)
            ids = np.concatenate([ids, np.array(found.ids, "<u4")])
        self.starts = np.concatenate([self.starts, starts + len(self.ids)])
        self.sizes = np.concatenate([self.sizes, stops - starts])
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.numbers) > CACHED_WORDS:
            self._forget()
        known, parts = len(self.numbers), [text.replace("\n", " ").split(" ") for text in texts]
        number = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(parts)), np.int64)
        if len(self.numbers) > known:
            self._learn(list(islice(self.numbers, known, None)))
        size = self.sizes[number]
        end = np.cumsum(size)
        ids = self.ids[np.repeat(self.starts[number] - end + size, size) + np.arange(end[-1] if len(end) else 0)]
        return np.split(ids, end[np.cumsum([len(p) for p in parts])[:-1] - 1]) if texts else []


def even_windows(lengths: np.ndarray, n_windows: int) -> np.ndarray:
    """Window of each piece, so that the sums of the windows differ little.

    A partial partition is the sums of its windows that hold anything, in
    falling order and less what all of them hold, and a tree of pieces for each.
    """
    left, right = np.full(2 * len(lengths), -1), np.full(2 * len(lengths), -1)
    free, order = len(lengths), count()
    heap = [(-float(n), next(order), np.array([n]), np.array([i])) for i, n in enumerate(lengths.tolist())]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, _, sums, trees = heapq.heappop(heap)
        _, _, more, others = heapq.heappop(heap)
        shared = len(sums) + len(more) - n_windows
        if shared > 0:  # the emptiest windows of one meet the fullest of the other, from the last one backward
            apart = len(sums) - shared
            made = np.arange(free, free + shared)
            left[made], right[made], free = trees[apart:], others[::-1][:shared], free + shared
            joint = sums[apart:] + more[::-1][:shared]
            sums = np.concatenate([sums[:apart], joint, more[::-1][shared:]])
            trees = np.concatenate([trees[:apart], made, others[::-1][shared:]])
        else:
            sums, trees = np.concatenate([sums, more]), np.concatenate([trees, others])
        falling = np.argsort(-sums, kind="stable")
        sums, trees = sums[falling], trees[falling]
        least = sums[-1] if len(sums) == n_windows else 0
        heapq.heappush(heap, (float(least - sums[0]), next(order), sums - least, trees))
    window = np.full(free, -1)
    if heap:
        window[heap[0][3]] = np.arange(len(heap[0][3]))
    for node in range(free - 1, len(lengths) - 1, -1):
        window[[left[node], right[node]]] = window[node]
    return window[: len(lengths)]


def balance(lengths: list[int], capacity: int = CAPACITY) -> np.ndarray:
    """Pieces of documents of the given ``lengths``: rows of ``document, start, length, window, offset``.

    Near-equal windows have little room left and little over. What is over is
    cut off, from the longest document of each, and fills the room; the rest
    gets windows of its own. Each window in the end holds ``capacity`` tokens
    or a power of two, and most documents stay whole.
    """
    sizes = np.array(lengths, np.int64)
    n_windows, rest = divmod(int(sizes.sum()), capacity)
    window = even_windows(sizes, n_windows) if n_windows else np.zeros(len(sizes), np.int64)
    document = np.lexsort((sizes, window))
    size, window = sizes[document], window[document]
    before = np.cumsum(size) - size
    offset = before - before[np.searchsorted(window, window)]
    inside = np.clip(capacity - offset, 0, size) if n_windows else 0 * size
    placed = np.stack([document, 0 * size, inside, window, offset], axis=1)

    used = np.bincount(window, inside, n_windows).astype(np.int64)[:n_windows]
    short = [1 << bit for bit in range(capacity.bit_length()) if rest >> bit & 1]
    room = np.concatenate([capacity - used, np.array(short, np.int64)])
    full_before = np.concatenate([used, np.zeros(len(short), np.int64)])
    # Both the cut ends and the rooms are laid end to end; each stretch between two borders is a piece.
    end, border = np.cumsum(size - inside), np.cumsum(room)
    stop = np.union1d(end, border)
    stop = stop[stop > 0]
    start = np.concatenate([[0], stop])[:-1].astype(np.int64)
    of, to = np.searchsorted(end, start, "right"), np.searchsorted(border, start, "right")
    moved = np.stack([
        document[of], size[of] - (end[of] - start), stop - start, to, full_before[to] + room[to] - (border[to] - start)
    ], axis=1)
    return np.concatenate([placed[inside > 0], moved])


def _token_rows(tokenizer_path: str, capacity: int, end_id: int):
    """Ids of each document: full windows by themselves, then what is left."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = SpacelessTokenizer(tokenizer_path)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                of, starts, totals, ids = [], [], [], []
                for i, found in enumerate(tokenizer.encode([t or "" for t in part.column("text").to_pylist()])):
                    found = np.append(found, np.uint32(end_id))
                    for start in range(0, len(found), capacity):
                        of.append(i)
                        starts.append(start)
                        totals.append(len(found))
                        ids.append(found[start : start + capacity].tobytes())
                lengths = pa.array([len(i) // 4 for i in ids], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(pa.array(of, pa.int64())), pa.array(starts, pa.int64()), lengths, pa.array(totals, pa.int64()), pa.array(ids, pa.binary())],
                    ["id", "start", "length", "doc_tokens", "ids"],
                )

    return run


def pack_evenly(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of all documents in sequences of ``capacity`` tokens; a few hold a lower power of two.

    A document is its text's ids and then ``end_id``; NULL counts as empty text,
    and equal rows are documents of their own. Full sequences are cut from the
    front of longer documents; the rest of each is balanced with others. Returns
    for each piece: ``id_col``, ``start`` (its document's ids before it),
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (place in the
    sequence) and ``ids`` (little-endian unsigned 32-bit integers). Without
    documents there are no rows.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = rows.mapInArrow(_token_rows(tokenizer_path, capacity, end_id), f"id {id_type}, start long, length long, doc_tokens long, ids binary")
    # Numbers given while the table is written stay the same whenever it is read.
    rows = stage(rows.withColumn("row", F.monotonically_increasing_id()), "token_rows")
    full = F.col("length") == capacity
    groups = rows.where(~full).count() // GROUP_DOCS + 1

    def pack(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("row")
        ids, starts, group = table.column("ids").to_pylist(), table.column("start").to_pylist(), table.column("part")[0].as_py()
        placed = balance(table.column("length").to_pylist(), capacity)
        of, begin, length, window, offset = placed.T
        pieces = [ids[i][4 * b : 4 * (b + n)] for i, b, n, *_ in placed.tolist()]
        return pa.table({
            id_col: table.column("id").take(pa.array(of)),
            "start": np.array(starts)[of] + begin,
            "length": length,
            "doc_tokens": table.column("doc_tokens").take(pa.array(of)),
            # Odd numbers, so that they differ from those of full windows.
            "sequence_id": 2 * (window * groups + group) + 1,
            "offset": offset,
            "ids": pa.array(pieces, pa.binary()),
        })

    out = f"`{id_col}` {id_type}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    part = F.pmod(F.xxhash64("row"), F.lit(groups)).alias("part")
    balanced = rows.where(~full).select("*", part).groupBy("part").applyInArrow(pack, out)
    alone = rows.where(full).select(
        F.col("id").alias(id_col), "start", "length", "doc_tokens",
        (2 * F.col("row")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"), "ids",
    )
    return balanced.unionByName(alone)
