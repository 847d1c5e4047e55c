"""Cheapest repair of broken conversations.

A conversation in order is an optional system turn followed by any number of
user and assistant pairs, or nothing at all.  Turns are deleted, kept, given
the role of user or assistant, or inserted without text until that holds.
Blank turns and repeats have to go; a turn that ends in mid-sentence costs
extra unless it goes.

The edits are found by iterative-deepening A*.  A depth-first search tries the
edits of each turn in the order of their letters (``D``elete, ``I``nsert,
``K``eep, ``R``erole) and leaves every path whose cost so far, plus a lower
bound for the rest, passes the limit.  The limit then rises to the least cost
that passed it, so the first path to reach the end is the cheapest, and among
equally cheap ones the first by letters.  A table holds what each failed state
would have cost at least, so that no failure is repeated.

Turns are taken by turn number, those without one first, then by role and
text; repeated rows are turns of their own.  A NULL role or text counts as one
space.  A conversation with a NULL id is one like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DELETE, INSERT, REROLE, UNFINISHED = 4, 3, 3, 3

#: The role to come after each one; "^" is the start, where a system turn may stand too.
NEXT = {"^": "u", "s": "u", "u": "a", "a": "u"}
LEGAL = {"^s", "^u", "su", "ua", "au"}
ROLES = {"u": "user", "a": "assistant"}

#: The search sees one sign for each turn: the initial of its role, as a capital if it is unfinished,
#: OTHER for any other role, or GONE for a turn that has to go.
OTHER, GONE = "?", "-"

SPACE = " \t\n\v\f\r"

REPAIR = ("blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired array<struct<role string, text string>>")


def _least_rest(turns: str) -> list[dict[str, int]]:
    """By place and role before it, the least cost from there on if an edited turn fitted any neighbour ("*")."""
    rest = [{before: 0 if before in "*^a" else INSERT for before in "*^sua" + OTHER}]
    for sign in reversed(turns):
        after = rest[-1]
        if sign == GONE:
            rest.append({before: DELETE + cost for before, cost in after.items()})
            continue
        role, extra = sign.lower(), UNFINISHED * sign.isupper()
        edited = min(DELETE, REROLE + extra) + after["*"]
        rest.append({before: min(edited, extra + after[role] + INSERT * (before != "*" and before + role not in LEGAL))
                     for before in after})
    return rest[::-1]


def _edits(turns: str, place: int, before: str) -> list[tuple[str, int, int, str]]:
    """The edits possible at a place: letter, cost, next place and the role then before it."""
    found = [("I", INSERT, place, NEXT[before])]
    if place < len(turns):
        sign = turns[place]
        found.insert(0, ("D", DELETE, place + 1, before))
        if sign != GONE:
            role, extra = sign.lower(), UNFINISHED * sign.isupper()
            if before + role in LEGAL:
                found.append(("K", extra, place + 1, role))
            found.append(("R", REROLE + extra, place + 1, NEXT[before]))
    return found


@dataclass
class _Step:
    """A state on the path being tried: the edit that led here, the cost left, edits to try and the least cost of those that failed."""

    letter: str
    cost: int
    place: int
    before: str
    left: int
    edits: Iterator[tuple[str, int, int, str]]
    need: float = inf


@lru_cache(100_000)
def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits of a conversation given as one sign for each turn."""
    rest = _least_rest(turns)
    while True:
        limit = rest[0]["^"]
        path = [_Step("", 0, 0, "^", limit, iter(_edits(turns, 0, "^")))]
        while path:
            step = path[-1]
            if step.place == len(turns) and step.before in "^a":
                return limit, "".join(s.letter for s in path)
            # Until it is known better, the state can't be left within its means; this also stops circles.
            rest[step.place][step.before] = step.left + 1
            for letter, cost, place, before in step.edits:
                if cost + rest[place][before] <= step.left:
                    path.append(_Step(letter, cost, place, before, step.left - cost, iter(_edits(turns, place, before))))
                    break
                step.need = min(step.need, cost + rest[place][before])
            else:
                rest[step.place][step.before] = step.need
                path.pop()
                if path:
                    path[-1].need = min(path[-1].need, step.cost + step.need)


def _initial(role: str) -> str:
    return role[:1] if role[:1] in ("s", "u", "a") else OTHER


def repair(turns: list[tuple[str, str]]) -> dict:
    """Faults, cheapest edits and repaired turns of one conversation given as roles and texts in order."""
    seen: set[tuple[str, str]] = set()
    signs, faults = [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for role, text in turns:
        shown = text.rstrip(SPACE)
        sign = _initial(role)
        if not shown:
            fault, sign = "blank", GONE
        elif (role, text) in seen:
            fault, sign = "duplicate", GONE
        elif shown[-1] not in ".!?":
            fault, sign = "truncated", sign.upper()
        else:
            fault = None
        if fault:
            faults[fault] += 1
        seen.add((role, text))
        signs.append(sign)
    initials = [_initial(role) for role, _ in turns]
    cost, audit = cheapest_edits("".join(signs))
    repaired, left, before = [], iter(turns), "^"
    for letter in audit:
        role, text = (ROLES[NEXT[before]], "") if letter == "I" else next(left)
        if letter == "D":
            continue
        if letter == "R":
            role = ROLES[NEXT[before]]
        before = role[0]
        repaired.append({"role": role, "text": text})
    return faults | {"illegal": sum(a + b not in LEGAL for a, b in zip(initials, initials[1:])),
                     "cost": cost, "audit": audit, "repaired": repaired}


def _repairs(turns: pa.Array) -> pa.Array:
    found = [repair([(t["role"], t["text"]) for t in chat]) for chat in turns.to_pylist()]
    turn = pa.struct([("role", pa.string()), ("text", pa.string())])
    return pa.array(found, pa.struct([(name, pa.int64()) for name in ("blank", "duplicate", "truncated", "illegal", "cost")]
                                     + [("audit", pa.string()), ("repaired", pa.list_(turn))]))


def repair_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """One row per conversation: its id, ``gaps``, ``blank``, ``duplicate``, ``truncated``, ``illegal``, ``cost``, ``audit``
    and the ``repaired`` turns.

    ``gaps`` counts the turn numbers missing between the first and the last,
    ``illegal`` the neighbours whose roles don't follow each other, and each
    turn counts for the first of its faults only.  ``audit`` holds a letter per edit.
    """
    space = F.lit(" ")
    given = turns.select(F.col(id_col).alias("id"), F.col(turn_col).alias("turn"),
                         F.coalesce(F.col(role_col), space).alias("role"), F.coalesce(F.col(text_col), space).alias("text"))
    chats = given.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    known = F.filter("turns.turn", lambda t: t.isNotNull())
    gaps = F.array_max(known) - F.array_min(known) + 1 - F.size(F.array_distinct(known))
    chats = chats.select("id", F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"), F.arrow_udf(_repairs, REPAIR)("turns").alias("found"))
    return chats.select(F.col("id").alias(id_col), "gaps", "found.*")
