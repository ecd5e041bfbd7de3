"""Conversation repair against a search of all edits, on chat turns made up for the tests."""

from __future__ import annotations

import random
import re
from itertools import product

import pytest

from reckon.llm import conversations
from reckon.llm.conversations import Costs


def all_repairs(initials, faults, costs, inserts=2):
    """The least (cost, edits) over every sequence of edits with a few inserted turns."""
    best = None
    options = []
    for own, wrong in zip(initials, faults):
        extra = costs.truncated if wrong == "truncated" else 0
        stay = [] if wrong in ("blank", "duplicate") else [("K", own, extra), ("R", "u", costs.rerole + extra), ("R", "a", costs.rerole + extra)]
        options.append([("D", "", costs.delete), *stay])
    gaps = [[("", "", 0), *(("I" * n, "".join(x), n * costs.insert) for n in range(1, inserts + 1) for x in product("ua", repeat=n))]]
    slots = gaps + [x for own in options for x in (own, gaps[0])]
    for chosen in product(*slots):
        roles = "".join(x[1] for x in chosen)
        if re.fullmatch("(s?(ua)+)?", roles):
            found = sum(x[2] for x in chosen), "".join(x[0] for x in chosen)
            best = found if best is None else min(best, found)
    return best


@pytest.mark.parametrize("costs", [Costs(), Costs(rerole=3, delete=4, insert=1, truncated=2), Costs(rerole=1, delete=1, insert=1, truncated=0)])
def test_edits_are_the_cheapest_and_first_of_all(costs):
    r = random.Random(5)
    for _ in range(60):
        n = r.randint(0, 3)
        initials = [r.choice("suat") for _ in range(n)]
        faults = [r.choice([None, None, "blank", "duplicate", "truncated"]) for _ in range(n)]
        assert conversations.cheapest_edits(initials, faults, costs) == all_repairs(initials, faults, costs), (initials, faults)


def test_longer_conversations_without_inserted_turns():
    r = random.Random(6)
    for _ in range(40):
        n = r.randint(4, 7)
        initials = [r.choice("ssuuuaaat") for _ in range(n)]
        faults = [r.choice([None, None, None, "blank", "truncated"]) for _ in range(n)]
        assert conversations.cheapest_edits(initials, faults) == all_repairs(initials, faults, Costs(), inserts=0)


def test_faults_and_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 1, "user", "Hi!"), (1, 4, "user", "No end"), (1, 5, "assistant", "Hello. "),
        (2, None, None, None), (2, None, None, None), (3, 7, "user", "Why?"), (3, 8, "user", "Because."), (None, 1, "user", "x."), (4, 2, "tool", ""),
    ]
    made = spark.createDataFrame([(*x, "a", "b") for x in rows], "conv_id long, turn long, role string, text string, cost string, turns string")
    found = {x.conv_id: x for x in conversations.repair_conversations(made.repartition(3)).collect()}
    one = found[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal, one.cost, one.audit) == (2, 0, 1, 1, 2, 4, "KKDDK")
    assert [tuple(x) for x in one.turns] == [("system", "Be kind."), ("user", "Hi!"), ("assistant", "Hello. ")]
    assert (found[2].gaps, found[2].blank, found[2].audit, found[2].turns) == (0, 2, "DD", [])
    assert (found[3].cost, found[3].audit, [x.role for x in found[3].turns]) == (1, "KR", ["user", "assistant"])
    assert (found[None].audit, found[4].audit) == ("D", "D")
    assert conversations.repair_conversations(made.limit(0)).collect() == []


def test_long_conversations():
    turns = [(i, "ua"[i % 2] + "x", f"{i}.") for i in range(3000)] + [(3000, "user", "x.")]
    found = conversations.repair_conversation(turns)
    assert (found["cost"], found["audit"]) == (2, "K" * 3000 + "D")
