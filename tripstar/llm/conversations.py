"""Repair of conversations whose turns are missing, blank, repeated or out of
order.

A sound conversation is an optional system turn and then pairs of a user's and
an assistant's turn. The cheapest edits that make one are the shortest path
through a lattice: a place is the number of turns read and the role written
last, a step keeps, changes, deletes or inserts a turn. The search runs from
both ends at once and stops where the two meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

SPACE = " \t\n\v\f\r"
# The roles that may follow each role; "" is the start. Only "" and "a" may come last.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
# Longer conversations are searched in segments of this many turns.
_SEGMENT = 512

COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
TURN = pa.struct([("role", pa.string()), ("text", pa.string())])


def _steps(turn: tuple[str, str] | None, last: str) -> Iterator[tuple[str, int, str]]:
    """(edit, cost, role written last) for a turn's role initial and fault, or for an insertion."""
    if turn is None:
        yield from (("I", INSERT, role) for role in NEXT[last] if role in NAMES)
        return
    initial, fault = turn
    yield "D", DELETE, last
    if fault not in ("blank", "duplicate"):
        extra = TRUNCATED if fault == "truncated" else 0
        if initial and initial in NEXT[last]:
            yield "K", extra, initial
        yield from (("R", REROLE + extra, role) for role in NEXT[last] if role in NAMES)


@lru_cache(maxsize=10_000)
def _search(turns: tuple[tuple[str, str], ...], start: str, ends: str | tuple[str, ...]) -> tuple[int, str] | None:
    """Cost and edits of the cheapest way from ``start`` through all turns to
    one of ``ends``; of equally cheap ones the first in ASCII order.

    Both directions settle places by cost, then by distance from their own
    end, as keeping a turn is free. They stop once no way through unsettled
    places can be as cheap as the best known one, so that all equally cheap
    crossings are in.
    """
    found = [{(0, start): (0, "")}, {(len(turns), end): (0, "") for end in ends}]
    heaps = [[(0, 0, start)], [(0, 0, end) for end in ends]]
    best = float("inf")

    def around(place: tuple[int, str], back: bool) -> Iterator[tuple[str, int, tuple[int, str]]]:
        at, role = place
        for read in (0, 1):
            other = at - read if back else at + read
            if 0 <= other <= len(turns):
                turn = turns[min(at, other)] if read else None
                if back:
                    yield from ((edit, cost, (other, last)) for last in NEXT for edit, cost, after in _steps(turn, last) if after == role)
                else:
                    yield from ((edit, cost, (other, after)) for edit, cost, after in _steps(turn, role))

    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best:
        back = heaps[1][0][:2] < heaps[0][0][:2]
        cost, far, role = heappop(heaps[back])
        place = (len(turns) - far if back else far, role)
        known, edits = found[back][place]
        if known < cost:
            continue
        for edit, more, other in around(place, back):
            label = (cost + more, edit + edits if back else edits + edit)
            if other not in found[back] or label < found[back][other]:
                found[back][other] = label
                heappush(heaps[back], (label[0], len(turns) - other[0] if back else other[0], other[1]))
                if other in found[not back]:
                    best = min(best, label[0] + found[not back][other][0])
    met = [(found[0][p][0] + found[1][p][0], found[0][p][1] + found[1][p][1]) for p in found[0].keys() & found[1].keys()]
    return min(met, default=None)


def cheapest_edits(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Cost and edits (K, R, D or I) that turn (role initial, fault) pairs into a sound conversation."""
    if len(turns) <= _SEGMENT:
        return _search(tuple(turns), "", ("", "a"))
    ways = {"": (0, "")}
    for at in range(0, len(turns), _SEGMENT):
        part = tuple(turns[at : at + _SEGMENT])
        reached: dict[str, tuple[int, str]] = {}
        for start, (cost, edits) in ways.items():
            for end in NEXT:
                more = _search(part, start, (end,))
                if more:
                    reached[end] = min(reached.get(end, (float("inf"), "")), (cost + more[0], edits + more[1]))
        ways = reached
    return min(ways[end] for end in ("", "a") if end in ways)


def faults(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of each (role, text), or an empty string."""
    seen, out = set(), []
    for turn in turns:
        body = turn[1].rstrip(SPACE)
        out.append("blank" if not body else "duplicate" if turn in seen else "" if body[-1] in ".!?" else "truncated")
        seen.add(turn)
    return out


def repaired(turns: list[tuple[str, str]], edits: str) -> Iterator[tuple[str, str]]:
    """The (role, text) pairs that the edits leave."""
    rest, last = iter(turns), ""
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(rest)
        if edit != "D":
            last = role[0] if edit == "K" else NEXT[last][-1]
            yield (role if edit == "K" else NAMES[last]), text


def _repair(rows: list[tuple]) -> dict:
    """The result for one conversation's (turn, role, text) rows in order."""
    turns = [(" " if role is None else role, " " if text is None else text) for _, role, text in rows]
    numbers = {number for number, *_ in rows if number is not None}
    found, initials = faults(turns), [role[:1] for role, _ in turns]
    cost, edits = cheapest_edits(list(zip(initials, found)))
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        **{fault: found.count(fault) for fault in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        "cost": cost, "audit": edits, "turns": [{"role": role, "text": text} for role, text in repaired(turns, edits)],
    }


def repair_conversations(
    turns: DataFrame, all_ids: DataFrame | None = None,
    id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
) -> DataFrame:
    """One row per conversation: ``id_col``, ``gaps`` (turn numbers missing),
    ``blank``, ``duplicate`` and ``truncated`` (turns by their first fault),
    ``illegal`` (neighbours whose roles can't follow each other), ``cost`` and
    ``audit`` of the cheapest edits (Keep, Rerole, Delete, Insert), and the
    repaired ``turns``.

    Turns are read by number, nulls first, then by role and text. Null roles
    and texts count as a blank. Ids of ``all_ids`` that have no turns get an empty
    result, and so does an empty table. Rows of a null id are one conversation.
    A conversation is held by one task while it is repaired.
    """
    rows = turns.select(F.col(id_col).alias("id"), F.lit(1).alias("real"), F.col(turn_col).cast("bigint").alias("turn"), F.col(role_col).alias("role"), F.col(text_col).alias("text"))
    if all_ids is not None:
        rows = rows.unionByName(all_ids.select(F.col(id_col).alias("id"), F.lit(0).alias("real")).distinct(), allowMissingColumns=True)

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def results() -> Iterator[tuple]:
            flat = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
            for key, group in groupby(flat, itemgetter(0)):
                yield key, _repair([row[2:] for row in group if row[1]])

        held, size = [], 0
        for key, result in results():
            held.append({"id": key, **result})
            size += 1 + len(result["turns"])
            if size > 5_000:
                yield pa.RecordBatch.from_pylist(held, schema)
                held, size = [], 0
        yield pa.RecordBatch.from_pylist(held, schema)

    kind = rows.schema["id"].dataType
    schema = pa.schema([("id", to_arrow_type(kind)), *[(name, pa.int64()) for name in COUNTS], ("audit", pa.string()), ("turns", pa.list_(TURN))])
    ordered = rows.repartition("id").sortWithinPartitions("id", "turn", "role", "text")
    counts = ", ".join(f"{name} bigint" for name in COUNTS)
    out = ordered.mapInArrow(repair, f"id {kind.simpleString()}, {counts}, audit string, turns array<struct<role: string, text: string>>")
    return out.withColumnRenamed("id", id_col)
