"""Conversation repair against a search through all edits. All conversations are made up for the tests."""

import hashlib
import random
import re
from functools import lru_cache

import pytest
from pyspark.sql import functions as F

from plantline.llm.conversations import Repair, repair_conversations, repair_report
from tests.llm.conftest import INTERNAL

LINES = ["Fine.", "Well!", "and then", " ", "", "a\n", "Why? ", "ok?  "]
ROLES = ["user", "assistant", "system", "tool", ""]


def plain_faults(rows):
    seen, faults = set(), []
    for role, text in rows:
        ink = re.findall(r"[^\x20\x09-\x0D]", text)
        fault = "blank" if not ink else "duplicate" if (role, text) in seen else None if ink[-1] in ".!?" else "truncated"
        seen.add((role, text))
        faults.append(fault)
    return faults


def cheapest(rows):
    """Cost and signs of the best repair, from the end to the start, so that ties are compared as whole texts."""
    faults = plain_faults(rows)

    @lru_cache(None)
    def rest(i, last, inserted):
        options = []
        may = lambda role: role in {"": "su", "s": "u", "u": "a", "a": "u"}[last]
        if i == len(rows) and last in ("", "a"):
            options.append((0, ""))
        if inserted < 2:
            options += [(3 + c, "I" + s) for new in "ua" if may(new) for c, s in [rest(i, new, inserted + 1)]]
        if i < len(rows):
            extra = 3 * (faults[i] == "truncated")
            options += [(4 + c, "D" + s) for c, s in [rest(i + 1, last, 0)]]
            if faults[i] not in ("blank", "duplicate"):
                own = rows[i][0][:1]
                if own and may(own):
                    options += [(extra + c, "K" + s) for c, s in [rest(i + 1, own, 0)]]
                options += [(3 + extra + c, "R" + s) for new in "ua" if may(new) for c, s in [rest(i + 1, new, 0)]]
        return min(options, default=(10**9, ""))

    return rest(0, "", 0)


def repaired(rows):
    repair, signs, held = Repair(), "", 0
    for n, ((role, _), fault) in enumerate(zip(rows, plain_faults(rows)), 1):
        signs += "".join(edit.sign for edit in repair.add(role, fault))
        held = max(held, n - len(signs.replace("I", "")))
    edits, cost = repair.end()
    return cost, signs + "".join(edit.sign for edit in edits), held


def test_repairs_are_the_cheapest_and_first():
    rng = random.Random(3)
    for _ in range(4_000):
        rows = [(rng.choice(ROLES[: rng.choice([2, 3, 5])]), rng.choice(LINES) + rng.choice(["", "x", "y."])) for _ in range(rng.randint(0, 9))]
        assert repaired(rows)[:2] == cheapest(rows), rows


def test_long_conversations_are_settled_on_the_way():
    rng = random.Random(5)
    rows = [(rng.choice(["user", "assistant"]), f"{n}" + rng.choice([".", ""])) for n in range(20_000)]
    assert repaired(rows)[2] < 200


def test_report(spark):
    rng = random.Random(8)
    rows = [
        (conv, rng.choice([None, *range(12)]), rng.choice([None, *ROLES]), rng.choice([None, *LINES]) )
        for conv in range(60) for _ in range(rng.randint(1, 9))
    ]
    rows += [(100, n, "user" if n % 2 == 0 else "assistant", f"Message {n}." * 3_000) for n in range(40)]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    turns = turns.withColumns({name: F.lit("own") for name in INTERNAL})
    ids = turns.unionByName(turns.limit(1).withColumn("conv_id", F.lit(999).cast("bigint")))
    found = {r.conv_id: r for r in repair_report(turns, ids).collect()}
    assert found.keys() == {r[0] for r in rows} | {999}
    nothing = hashlib.sha256(b"").hexdigest()
    assert tuple(found[999])[1:] == (0, 0, 0, 0, 0, 0, "", nothing)
    for conv, r in found.items():
        own = [(t, role or "", text or "") for c, t, role, text in rows if c == conv]
        own.sort(key=lambda m: (m[0] is not None, m[0] or 0, m[1].encode(), m[2].encode()))
        messages = [m[1:] for m in own]
        faults = plain_faults(messages)
        assert (r.blank, r.duplicate, r.truncated) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))
        assert (r.cost, r.audit) == cheapest(messages)
        initials = [role[:1] for role, _ in messages]
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        numbers = [m[0] for m in own if m[0] is not None]
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0)
        lines, left, last = [], iter(messages), ""
        for sign in r.audit:
            role, text = ("", "") if sign == "I" else next(left)
            if sign in "IR":
                role = "assistant" if last == "u" else "user"
            if sign != "D":
                lines.append(f"{role}:{text}")
                last = role[:1]
        assert r.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_steps_hold_the_repaired_messages(spark):
    turns = spark.createDataFrame(
        [(1, 0, "user", "Hello."), (1, 1, "user", "Hello."), (1, 2, "user", "So?"), (1, 3, "assistant", "Yes.")],
        "conv_id string, turn int, role string, text string",
    )
    steps = repair_conversations(turns).orderBy("step").collect()
    assert [(r.edit, r.role, r.text, r.turn, r.given_role, r.fault) for r in steps] == [
        ("keep", "user", "Hello.", 0, "user", None), ("delete", None, None, 1, "user", "duplicate"),
        ("insert", "assistant", "", None, None, None), ("keep", "user", "So?", 2, "user", None),
        ("keep", "assistant", "Yes.", 3, "assistant", None),
    ]
    assert repair_conversations(turns.limit(0)).count() == 0
