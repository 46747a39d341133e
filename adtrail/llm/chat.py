"""Chat transcripts repaired to a legal order of turns at the least cost, and rendered.

A legal chat starts with at most one system turn; then user and assistant take
turns. A turn may keep its role, take another, continue the turn before it, or
follow an empty turn that fills a gap. Dynamic programming over the role of the
last turn finds the cheapest repair.

Long conversations are cut into stretches. What a stretch costs between any
two roles is a small table, and the tables of a conversation are chained to
find the roles at its cuts; each stretch is then repaired on its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby, islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.functions.running import running_total
from adtrail.llm.staging import stage

#: The last turn's role; 0 is before the first turn.
ROLES = ["", "system", "user", "assistant"]
FOLLOWS = {0: (1, 2), 1: (2,), 2: (3,), 3: (2,)}
#: Costs of a repair. A turn without a known role takes any at little cost.
MERGE, RELABEL, NAME, INSERT = 1.0, 2.0, 0.5, 3.0
#: Turns in one stretch.
STRETCH = 1000


def _step(role: int, last: int, new: int) -> tuple[float, int]:
    """Cost of giving a turn of ``role`` the role ``new`` after ``last``, and the empty turn before it (0: none)."""
    cost = 0.0 if role == new else RELABEL if role else NAME
    if new in FOLLOWS[last]:
        return cost, 0
    if new == last:
        return cost + MERGE, 0
    gap = next((g for g in FOLLOWS[last] if new in FOLLOWS[g]), 0)
    return (cost + INSERT, gap) if gap else (np.inf, 0)


#: By role of the turn, last role and new role.
COSTS = np.array([[[_step(r, last, new)[0] if new else np.inf for new in range(4)] for last in range(4)] for r in range(4)])


def stretch_costs(roles: list[int]) -> np.ndarray:
    """Least cost of a stretch from each last role before it to each after it."""
    total = np.where(np.eye(4, dtype=bool), 0.0, np.inf)
    for role in roles:
        total = (total[:, :, None] + COSTS[role][None]).min(axis=1)
    return total


def repaired_roles(roles: list[int], before: int, after: int) -> list[int]:
    """The cheapest new roles of a stretch between two given last roles; of equal repairs, the one with earlier roles last."""
    reach, back = np.full(4, np.inf), []
    reach[before] = 0
    for role in roles:
        total = reach[:, None] + COSTS[role]
        back.append(total.argmin(axis=0))
        reach = total.min(axis=0)
    found = [after]
    for choice in reversed(back[1:]):
        found.append(int(choice[found[-1]]))
    return found[::-1]


def _by_stretch(batches: Iterator[pd.DataFrame], columns: int) -> Iterator[tuple[tuple, list[tuple]]]:
    rows = (tuple(None if pd.isna(v) else v for v in row) for batch in batches for row in batch.itertuples(index=False, name=None))
    for key, group in groupby(rows, key=lambda row: row[:columns]):
        yield key, list(group)


def _known(role: str | None) -> int:
    role = (role or "").strip().lower()
    return ROLES.index(role) if role in ROLES else 0


def _frames(rows: Iterator[tuple], kinds: dict[str, str]) -> Iterator[pd.DataFrame]:
    while block := list(islice(rows, 5000)):
        yield pd.DataFrame(block, columns=list(kinds)).astype(kinds)


def _measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    found = (
        (*key, stretch_costs([_known(row[3]) for row in rows]).ravel().tolist()) for key, rows in _by_stretch(batches, 2)
    )
    return _frames(found, {"conv": "Int64", "stretch": "int64", "costs": "object"})


def _chain(rows: pd.DataFrame) -> pd.DataFrame:
    """Last roles before and after each stretch of one conversation."""
    rows = rows.sort_values("stretch", ignore_index=True)
    reach, back = np.array([0, np.inf, np.inf, np.inf]), []
    for costs in rows["costs"]:
        total = reach[:, None] + np.reshape(costs, (4, 4))
        back.append(total.argmin(axis=0))
        reach = total.min(axis=0)
    at = [int(reach.argmin())]
    for choice in reversed(back):
        at.append(int(choice[at[-1]]))
    at.reverse()
    return rows[["conv", "stretch"]].assign(before=at[:-1], after=at[1:], ends=[i == len(rows) - 1 for i in range(len(rows))])


def without_markers(text: str, markers: tuple[str, ...]) -> str:
    """``text`` without any marker, also none that appears as another one is taken out."""
    while any(marker in text for marker in markers):
        for marker in markers:
            text = text.replace(marker, "")
    return text


def _render(start: str, end: str) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def opened(role: int) -> str:
        return f"{start}{ROLES[role]}\n"

    def parts(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        for (conv, _, before, after, ends), rows in _by_stretch(batches, 5):
            roles = [_known(row[6]) for row in rows]
            if before is None:  # the only stretch
                before, after, ends = 0, int(stretch_costs(roles)[0].argmin()), True
            last = int(before)
            for i, (row, role, new) in enumerate(zip(rows, roles, repaired_roles(roles, last, int(after)), strict=True)):
                text = without_markers(row[7] or "", (start, end))
                _, gap = _step(role, last, new)
                merged = new == last
                action = "merge" if merged else "insert" if gap else "keep" if role == new else "relabel"
                head = "\n" if merged else (f"{end}\n" if last else "") + (f"{opened(gap)}{end}\n" if gap else "") + opened(new)
                tail = f"{end}\n" if ends and i == len(rows) - 1 else ""
                yield conv, row[5], row[6], ROLES[new], action, head + text + tail
                last = new

    kinds = {"conv_id": "Int64", "turn": "Int64", "role": "object", "new_role": "object", "action": "object", "rendered": "object"}
    return lambda batches: _frames(parts(batches), kinds)


def repaired_chats(turns: DataFrame, start: str = "<|im_start|>", end: str = "<|im_end|>") -> DataFrame:
    """Every turn with its role in the repaired chat and its part of the rendered text.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. The ``rendered``
    parts of a conversation, in order of ``turn``, make up the whole chat.
    ``action`` is keep, relabel, merge (it continues the turn before) or insert
    (an empty turn of the missing role comes first). Markers inside a text are
    removed. Turns with equal numbers go by role, then in a fixed order; a NULL
    number comes first; a NULL or unknown role takes the role that fits; turns
    without a conversation make up one of their own. Repeated turns all stay; NULL
    text counts as empty; no turns give no rows.
    """
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv"), F.col("turn").cast("long"), "role", "text", F.xxhash64("text").alias("mark")
    )
    order = ["conv", "turn", "role", "mark"]
    sizes = rows.groupBy("conv").agg(F.count("*").alias("n")).where(F.col("n") > STRETCH).alias("s")
    same = F.col("r.conv").eqNullSafe(F.col("s.conv"))
    # Long conversations are cut by their turns' places among all, whatever their numbers are.
    placed = running_total(rows.alias("r").join(sizes, same, "left_semi").withColumn("one", F.lit(1)), order, "one", "place")
    long = placed.withColumn("stretch", F.floor(F.col("place") / STRETCH)).select("conv", "stretch", "turn", "role", "text", "mark")
    short = rows.alias("r").join(sizes, same, "left_anti").select("conv", F.lit(-1).cast("long").alias("stretch"), "turn", "role", "text", "mark")

    keys, order = ["conv", "stretch"], ["conv", "stretch", "turn", "role", "mark"]
    dealt = long.drop("text").repartition(*keys).sortWithinPartitions(*order).select(*keys, "turn", "role")
    costs = dealt.mapInPandas(_measure, "conv long, stretch long, costs array<double>")
    cuts = stage(
        costs.groupBy("conv").applyInPandas(_chain, "conv long, stretch long, before long, after long, ends boolean"), "chat_cuts"
    )
    same = F.col("r.conv").eqNullSafe(F.col("c.conv")) & (F.col("r.stretch") == F.col("c.stretch"))
    return (
        long.union(short).alias("r").join(cuts.alias("c"), same, "left")
        .select("r.conv", "r.stretch", "before", "after", "ends", "turn", "role", "text", "mark")
        .repartition(*keys).sortWithinPartitions(*order).drop("mark")
        .mapInPandas(_render(start, end), "conv_id long, turn long, role string, new_role string, action string, rendered string")
    )
