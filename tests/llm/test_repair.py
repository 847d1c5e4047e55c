"""Conversation repair against a search of all edits, on conversations made up for the test."""

from __future__ import annotations

import heapq
import itertools
import random

from ledgerflow.llm import repair


def cheapest(turns: str) -> tuple[int, str]:
    """Cost and letters of the first whole path in the order of cost, then letters."""
    paths = [(0, "", 0, "^")]
    while True:
        cost, letters, place, before = heapq.heappop(paths)
        if place == len(turns) and before in "^a":
            return cost, letters
        follows = "a" if before == "u" else "u"
        steps = [(3, "I", place, follows)]
        if place < len(turns):
            turn, role = turns[place], turns[place].lower()
            extra = 3 if turn.isupper() else 0
            steps.append((4, "D", place + 1, before))
            if turn != "-":
                steps.append((3 + extra, "R", place + 1, follows))
                if role == follows or (role, before) == ("s", "^"):
                    steps.append((extra, "K", place + 1, role))
        for more, letter, then, role in steps:
            heapq.heappush(paths, (cost + more, letters + letter, then, role))


def test_edits_are_the_cheapest_and_first():
    rng = random.Random(2)
    plans = ["".join(p) for n in range(4) for p in itertools.product("suaSUA?-", repeat=n)]
    plans += ["".join(rng.choices("suaUA?-", [1, 4, 4, 1, 1, 1, 1], k=6)) for _ in range(40)]
    for plan in plans:
        assert repair.cheapest_edits(plan) == cheapest(plan), plan


def test_long_conversations_end_soon():
    plan = "".join(random.Random(1).choices("uaUA?-", [40, 40, 3, 3, 1, 8], k=2000))
    cost, letters = repair.cheapest_edits(plan)
    assert cost > 0 and sum(letter != "I" for letter in letters) == 2000


def test_repair_of_conversations(spark):
    rows = [  # conversations made up for the test
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"),
        (2, 0, "user", "Well?"), (2, 3, "user", "Well?"), (2, 4, "assistant", "cut off in mid"), (2, 5, "assistant", " \t"),
        (3, None, None, None), (3, None, "assistant", "No one asked."),
        (None, 7, "system", "Be brief."), (None, 8, "user", "É?"),
    ]
    turns = spark.createDataFrame([(*r, "clash") for r in rows], "conv_id long, turn int, role string, text string, cost string")
    got = {r.conv_id: r for r in repair.repair_conversations(turns).collect()}
    counts = {c: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for c, r in got.items()}
    assert counts == {1: (0, 0, 0, 0, 0, 0, "KK"), 2: (2, 1, 1, 1, 2, 11, "KDKD"), 3: (0, 1, 0, 0, 1, 7, "DIK"),
                      None: (0, 0, 0, 0, 0, 3, "KKI")}
    assert [tuple(t) for t in got[3].repaired] == [("user", ""), ("assistant", "No one asked.")]
    assert [tuple(t) for t in got[None].repaired] == [("system", "Be brief."), ("user", "É?"), ("assistant", "")]


def test_repair_of_nothing(spark):
    none = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert repair.repair_conversations(none).collect() == []
