"""Repair the structure of conversations with the fewest edits.

A conversation that can be trained on starts with an optional system turn and then
alternates between user and assistant, ending with the assistant. Turns may be kept, given
another role, deleted or inserted, each at a cost. The cheapest edits are found as the
shortest path through a graph: its nodes are a place in the conversation, the role that
the repaired part ends with, and the number of inserted turns.

A path's weight is one integer. Its high digits are the cost, and its low digits spell the
edits in order, one digit for each. All paths to a node have equally many edits, so a plain
minimum picks the cheapest path and, among those, the one whose edits come first in the
alphabet. At the end shorter paths are filled up with zeros.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type

from reckon.llm.text import runs

_SPACE = " \t\n\v\f\r"
#: The digit of each edit, in alphabetical order; 0 fills up.
_LETTERS = "\0DIKR"
_BASE = len(_LETTERS)
_DELETE, _INSERT, _KEEP, _REROLE = range(1, _BASE)
#: Which role may follow what the repaired part ends with ("" is nothing yet).
_NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
_ROLES = {"u": "user", "a": "assistant"}
_COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
_TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))


@dataclass(frozen=True)
class Costs:
    """The cost of each edit, over 0, and of a truncated turn that stays. Keeping is free."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


def fault(role: str | None, text: str | None, seen: set) -> str | None:
    """The first fault of a turn: ``blank``, ``duplicate`` or ``truncated``."""
    bare = (text or "").rstrip(_SPACE)
    key, known = hash((role, text)), len(seen)
    seen.add(key)
    if not bare:
        return "blank"
    if len(seen) == known:
        return "duplicate"
    return None if bare[-1] in ".!?" else "truncated"


def cheapest_edits(initials: list[str], faults: list[str | None], costs: Costs = Costs()) -> tuple[int, str]:
    """The least cost of repairing a conversation, and its edits.

    ``initials`` are the first letters of the roles. A blank or repeated turn must go.
    """
    # A path that is dearer than another by this much can't win: the other can follow it.
    slack = 2 * costs.insert + costs.delete
    nodes = {("", 0): 0}  # what it ends with, inserted turns -> weight

    def offer(to: dict, node: tuple, weight: int, letter: int, cost: int, length: int) -> None:
        weight = weight * _BASE + letter + cost * _BASE ** (length + 1)
        if node not in to or weight < to[node]:
            to[node] = weight

    def with_inserts(nodes: dict, done: int) -> dict:
        def cost(node: tuple) -> int:
            return nodes[node] // _BASE ** (done + node[1])

        best, more = min(map(cost, nodes)), min(x for _, x in nodes)
        while here := [x for x in nodes if x[1] >= more]:
            for end, _ in [x for x in here if x[1] == more and cost(x) <= best + slack]:
                for role in _NEXT[end].replace("s", ""):
                    offer(nodes, (role, more + 1), nodes[end, more], _INSERT, costs.insert, done + more)
            more += 1
        return {x: weight for x, weight in nodes.items() if cost(x) <= best + slack}

    nodes = with_inserts(nodes, 0)
    for i, (own, wrong) in enumerate(zip(initials, faults)):
        after: dict = {}
        for (end, more), weight in nodes.items():
            offer(after, (end, more), weight, _DELETE, costs.delete, i + more)
            if wrong in ("blank", "duplicate"):
                continue
            extra = costs.truncated if wrong else 0
            if own and own in _NEXT[end]:
                offer(after, (own, more), weight, _KEEP, extra, i + more)
            for role in _NEXT[end].replace("s", ""):
                offer(after, (role, more), weight, _REROLE, costs.rerole + extra, i + more)
        nodes = with_inserts(after, i + 1)
    longest = len(initials) + max(more for _, more in nodes)
    ended = {(end, more): w * _BASE ** (longest - len(initials) - more) for (end, more), w in nodes.items() if end in ("", "a")}
    cost, digits = divmod(min(ended.values()), _BASE**longest)
    letters = []
    for _ in range(longest):
        digits, digit = divmod(digits, _BASE)
        letters.append(_LETTERS[digit])
    return cost, "".join(reversed(letters)).rstrip("\0")


def apply_edits(turns: list[tuple], edits: str) -> list[tuple[str, str]]:
    """The repaired turns, as pairs of role and text."""
    out: list[tuple[str, str]] = []
    left, end = iter(turns), ""
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(left)
        if edit == "D":
            continue
        if edit != "K":
            role = _ROLES["a" if end == "u" else "u"]
        out.append((role, text))
        end = role[0]
    return out


def repair_conversation(turns: list[tuple], costs: Costs = Costs()) -> dict:
    """The faults, cheapest edits and repaired turns of one conversation.

    ``turns`` are its rows in order, each with number, role and text.
    """
    seen: set = set()
    faults = [fault(role, text, seen) for _, role, text in turns]
    initials = [(role or "")[:1] for _, role, _ in turns]
    numbers = {n for n, _, _ in turns if n is not None}
    cost, edits = cheapest_edits(initials, faults, costs)
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        **{x: faults.count(x) for x in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        "cost": cost,
        "audit": edits,
        "turns": [{"role": role, "text": text} for role, text in apply_edits([x[1:] for x in turns], edits)],
    }


def repair_conversations(rows: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """One row for each ``conv_id`` in ``rows`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``gaps`` are missing turn numbers; ``blank``, ``duplicate`` and ``truncated`` count each
    turn's first fault, ``illegal`` neighbours whose roles don't fit. ``cost`` and ``audit``
    are the cheapest edits (K keep, R another role, D delete, I insert), and ``turns`` the
    repaired conversation. Turns are taken by number, NULL first, then by role and text, so
    repeated rows are neighbours. A NULL text is blank, a NULL role never fits, and rows
    without ``conv_id`` are one conversation. A task holds one conversation at a time.
    """
    columns = ["conv_id", "turn", "role", "text"]
    kind = rows.schema["conv_id"].dataType
    arrow = to_arrow_type(kind)
    names = [*_COUNTS, "audit", "turns"]

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (conv_id,), turns in runs(batches, 1):
            found = repair_conversation(turns, costs)
            kinds = [pa.int64()] * len(_COUNTS) + [pa.string(), _TURNS]
            yield pa.record_batch([pa.array([conv_id], arrow), *(pa.array([found[x]], t) for x, t in zip(names, kinds))], names=["conv_id", *names])

    schema = f"conv_id {kind.simpleString()}, {', '.join(f'{x} long' for x in _COUNTS)}, audit string, turns array<struct<role: string, text: string>>"
    return rows.select(*columns).repartition("conv_id").sortWithinPartitions(*columns).mapInArrow(repaired, schema)
