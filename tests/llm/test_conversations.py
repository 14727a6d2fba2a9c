"""Repaired conversations against a search of all cheap edits, on made-up chat turns."""

from __future__ import annotations

import random
import re

import pytest

from tripstar.llm import conversations
from tripstar.llm.conversations import cheapest_edits, faults, repair_conversations, repaired

SCHEMA = "conv_id bigint, turn bigint, role string, text string, cost string"


def plain_edits(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """The least (cost, edits) by extending every way by one turn at a time,
    with up to two insertions before each turn and at the end."""
    ways = {("", ""): 0}  # (roles written, edits)

    def inserted(ways: dict) -> dict:
        out = dict(ways)
        for _ in range(2):
            out |= {(roles + role, edits + "I"): cost + 5 for (roles, edits), cost in out.items() for role in "ua"}
        return {key: cost for key, cost in out.items() if re.fullmatch("s?(ua)*u?", key[0])}

    for initial, fault in turns:
        after = {}
        for (roles, edits), cost in inserted(ways).items():
            after[roles, edits + "D"] = cost + 2
            if fault not in ("blank", "duplicate"):
                more = 5 * (fault == "truncated")
                after[roles + (initial or "?"), edits + "K"] = cost + more
                after |= {(roles + role, edits + "R"): cost + more + 1 for role in "ua"}
        ways = {key: cost for key, cost in after.items() if re.fullmatch("s?(ua)*u?", key[0])}
    return min((cost, edits) for (roles, edits), cost in inserted(ways).items() if re.fullmatch("(s?(ua)+)?", roles))


@pytest.mark.parametrize("segment", [512, 2])
def test_edits_equal_all_ways(monkeypatch, segment):
    monkeypatch.setattr(conversations, "_SEGMENT", segment)
    chance = random.Random(segment)
    for _ in range(250):
        turns = [(chance.choice("suauaua x")[:1].strip(), chance.choice(["", "", "", "blank", "duplicate", "truncated"])) for _ in range(chance.randint(0, 5))]
        assert cheapest_edits(turns) == plain_edits(turns), turns


def test_faults_and_repair():
    turns = [("user", "Hi."), ("user", "Hi."), ("assistant", " \n"), ("assistant", "and so"), ("user", "Hi!\t")]
    assert faults(turns) == ["", "duplicate", "blank", "truncated", ""]
    assert list(repaired([("system", "S."), ("x", "A."), ("user", "B.")], "KRR")) == [("system", "S."), ("user", "A."), ("assistant", "B.")]
    assert list(repaired([("user", "A."), ("user", "B.")], "KID")) == [("user", "A."), ("assistant", "")]


def test_long_conversations_are_searched_in_segments():
    turns = [("u", ""), ("a", "")] * 3000 + [("u", "")]
    assert cheapest_edits(turns) == (2, "K" * 6000 + "D")


def test_conversations_of_a_table(spark):
    rows = [
        (1, 0, "user", "Hello there."), (1, 1, "assistant", "Good day."), (1, 4, "user", "Again?"), (1, 5, "assistant", "Yes."),
        (2, None, None, None), (2, None, "user", ""), (3, 1, "assistant", "One."), (3, 0, "assistant", "Two."), (None, 7, "user", "Alone."),
    ]
    df = spark.createDataFrame([(*row, "x") for row in rows], SCHEMA)
    ids = spark.createDataFrame([(1,), (1,), (9,), (None,)], "conv_id bigint")
    found = {r["conv_id"]: r for r in repair_conversations(df, ids).collect()}
    assert set(found) == {1, 2, 3, 9, None}
    assert (found[1]["gaps"], found[1]["cost"], found[1]["audit"], len(found[1]["turns"])) == (2, 0, "KKKK", 4)
    assert (found[2]["gaps"], found[2]["blank"], found[2]["illegal"], found[2]["audit"], found[2]["turns"]) == (0, 2, 1, "DD", [])
    assert (found[3]["cost"], found[3]["audit"], [tuple(t) for t in found[3]["turns"]]) == (1, "RK", [("user", "Two."), ("assistant", "One.")])
    assert (found[9]["cost"], found[9]["audit"], found[9]["turns"]) == (0, "", []) and found[None]["audit"] == "D"
    assert repair_conversations(df.where("false")).collect() == []
