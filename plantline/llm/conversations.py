"""Repairs the structure of conversations with as few edits as possible.

A sound conversation is empty, or has an optional system message and then user
and assistant messages in turn, ending with an assistant message. Messages may
be kept, given another role or deleted, and empty ones inserted. The cheapest
way through a conversation is found by the Viterbi algorithm over the role of
the last message kept: for each role one survivor, the cheapest sequence of
edits that ends with it.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator
from itertools import batched, chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Costs of edits, and what a message that breaks off costs unless it is deleted.
REROLE, DELETE, INSERT, BROKEN_OFF = 3, 4, 3, 3

#: Initials of the roles that may follow each other; the empty string stands before the first message.
FOLLOWS = {"s": ("",), "u": ("", "s", "a"), "a": ("u",)}
ENDS = ("", "a")
ROLES = {"u": "user", "a": "assistant"}

#: For two last roles, what going on from the first costs at most beyond going on from the second.
DETOUR = {("a", ""): DELETE, ("a", "s"): 0, ("", "a"): 0, ("", "s"): 0, ("", "u"): INSERT, ("u", "s"): INSERT, ("u", ""): INSERT + DELETE}


class Edit:
    """A node of the tree of edits; ``refs`` counts the edits after it and the survivor that ends here."""

    __slots__ = ("before", "sign", "role", "refs")

    def __init__(self, before: Edit | None, sign: str, role: str):
        self.before, self.sign, self.role, self.refs = before, sign, role, 1
        if before:
            before.refs += 1


class Repair:
    """Edits of one conversation, given out as soon as no later message can change them.

    Survivors share their edits up to where they part. What lies before that
    place is settled, so only the messages after it are held. Of equally cheap
    ways the one whose signs come first in ASCII order stays; all signs that
    aren't settled are compared. Neither can be the beginning of the other, as
    both cover the same messages and an insertion more would cost more.
    """

    def __init__(self):
        self.root = Edit(None, "", "")
        self.survivors: dict[str, tuple[int, Edit]] = {"": (0, self.root)}
        self._insert()

    def add(self, role: str, fault: str | None) -> list[Edit]:
        """Takes the next message's role and fault; returns the edits that are settled now."""
        old, self.survivors = self.survivors, {}
        kept, extra = role[:1], BROKEN_OFF if fault == "truncated" else 0
        for last, (cost, edit) in old.items():
            self._offer(last, cost + DELETE, edit, "D", "")
            if fault not in ("blank", "duplicate"):
                if last in FOLLOWS.get(kept, ()):
                    self._offer(kept, cost + extra, edit, "K", role)
                for new in ROLES:
                    if new != kept and last in FOLLOWS[new]:
                        self._offer(new, cost + extra + REROLE, edit, "R", ROLES[new])
        for _, edit in old.values():
            self._drop(edit)
        self._insert()
        costs = {last: cost for last, (cost, _) in self.survivors.items()}
        for (better, worse), detour in DETOUR.items():
            if worse in self.survivors and better in costs and costs[better] + detour < costs[worse]:
                self._drop(self.survivors.pop(worse)[1])
        return self._settled(next(iter(self.survivors.values()))[1]) if self.root.refs == 1 else []

    def end(self) -> tuple[list[Edit], int]:
        """The remaining edits, and the cost of all."""
        cost, edit = min((self.survivors[last] for last in ENDS if last in self.survivors), key=lambda s: (s[0], self._signs(s[1])))
        return self._path(edit), cost

    def _offer(self, last: str, cost: int, before: Edit, sign: str, role: str) -> bool:
        known = self.survivors.get(last)
        if known and (cost, cost == known[0] and self._signs(before) + sign) >= (known[0], cost == known[0] and self._signs(known[1])):
            return False
        self.survivors[last] = cost, Edit(before, sign, role)
        if known:
            self._drop(known[1])
        return True

    def _insert(self) -> None:
        """Offers every survivor's continuation by inserted messages."""
        changed = True
        while changed:
            changed = False
            for new, role in ROLES.items():
                for last in FOLLOWS[new]:
                    if last in self.survivors:
                        cost, edit = self.survivors[last]
                        changed |= self._offer(new, cost + INSERT, edit, "I", role)

    def _drop(self, edit: Edit) -> None:
        edit.refs -= 1
        while not edit.refs and edit.before:
            edit = edit.before
            edit.refs -= 1

    def _path(self, edit: Edit) -> list[Edit]:
        path = []
        while edit is not self.root:
            path.append(edit)
            edit = edit.before
        return path[::-1]

    def _signs(self, edit: Edit) -> str:
        return "".join([step.sign for step in self._path(edit)])

    def _settled(self, edit: Edit) -> list[Edit]:
        """Moves the root to where the survivors part; returns the edits it passes."""
        settled = []
        for step in self._path(edit):
            if self.root.refs > 1:
                break
            settled.append(step)
            self.root = step
        self.root.before = None
        return settled


EDITS = {"K": "keep", "R": "rerole", "D": "delete", "I": "insert"}

WHITE_SPACE = "\t\n\v\f\r "


def _fault(text: str, repeated: bool) -> str | None:
    ink = text.rstrip(WHITE_SPACE)
    return "blank" if not ink else "duplicate" if repeated else None if ink[-1] in ".!?" else "truncated"


def _batch(rows: list[tuple], types: dict[str, pa.DataType]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*rows), types.values())], names=list(types))


def _repaired(rows: Iterator[dict]) -> Iterator[tuple]:
    """Steps of one conversation whose messages come in order."""
    repair, waiting = Repair(), deque()

    def steps(edits: list[Edit]) -> Iterator[tuple]:
        for edit in edits:
            if edit.sign == "I":
                yield "insert", edit.role, "", None, None, None, INSERT
                continue
            row, fault = waiting.popleft()
            gone = edit.sign == "D"
            cost = {"K": 0, "R": REROLE, "D": DELETE}[edit.sign] + (0 if gone or fault != "truncated" else BROKEN_OFF)
            yield EDITS[edit.sign], None if gone else edit.role, None if gone else row["text"], row["turn"], row["role"], fault, cost

    for row in rows:
        fault = _fault(row["text"], row["repeated"])
        waiting.append((row, fault))
        yield from steps(repair.add(row["role"], fault))
    yield from steps(repair.end()[0])


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The edits that make each conversation sound, one row an edit, in order within a partition.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Messages are taken by turn, NULL first, and within a turn by role
    and text. NULL roles and texts count as empty; an empty or unknown role can't
    be kept. A message's first fault counts: ``blank`` (white space only),
    ``duplicate`` (role and text were there before), ``truncated`` (its last
    character isn't ``.``, ``!`` or ``?``). Blank and repeated messages must go.

    Returns ``conv_id``, ``step`` (from 0), ``edit`` (keep, rerole, delete or
    insert), the repaired ``role`` and ``text`` (NULL where deleted), the given
    ``turn`` and ``given_role`` (NULL where inserted), ``fault`` and ``cost``.

    A conversation is read as a stream by one task, sorted by Spark with spilling,
    so its length is bounded by no memory: repeats are numbered by a window, and
    only messages whose edits are still open are held.
    """
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    rows = turns.select("conv_id", "turn", text("role"), text("text")).repartition("conv_id")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    ordered = rows.withColumn("repeated", F.row_number().over(same) > 1).sortWithinPartitions(
        "conv_id", "turn", "role", "text", "repeated"
    )
    kinds = {name: turns.schema[name].dataType.simpleString() for name in ("conv_id", "turn")}
    schema = (
        f"conv_id {kinds['conv_id']}, step long, edit string, role string, text string, "
        f"turn {kinds['turn']}, given_role string, fault string, cost long"
    )

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        text = pa.string()
        types = {
            "conv_id": first.schema.field("conv_id").type, "step": pa.int64(), "edit": text, "role": text, "text": text,
            "turn": first.schema.field("turn").type, "given_role": text, "fault": text, "cost": pa.int64(),
        }

        messages = (row for batch in chain([first], batches) for row in _in_parts(batch))
        steps = (
            (conv_id, number, *step)
            for conv_id, own in groupby(messages, key=lambda row: row["conv_id"])
            for number, step in enumerate(_repaired(own))
        )
        for part in batched(steps, 500):
            yield _batch(part, types)

    return ordered.mapInArrow(repaired, schema)


def _in_parts(batch: pa.RecordBatch, rows: int = 200) -> Iterator[dict]:
    for start in range(0, batch.num_rows, rows):
        yield from batch.slice(start, rows).to_pylist()


LEGAL_PAIRS = {"su", "ua", "au"}

COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
TEXTS = ("audit", "repaired_sha256")


def _report(steps: Iterator[dict]) -> tuple:
    """Counts, edits and digest of one conversation, from its steps in order."""
    digest, joined = hashlib.sha256(), b""
    faults, turns, audit = {"blank": 0, "duplicate": 0, "truncated": 0}, [None, None, 0], []
    illegal = cost = 0
    last = None
    for step in steps:
        audit.append(step["edit"][0].upper())
        cost += step["cost"]
        if step["edit"] != "delete":
            digest.update(joined + f"{step['role']}:{step['text']}".encode())
            joined = b"\n"
        if step["edit"] == "insert":
            continue
        if step["fault"]:
            faults[step["fault"]] += 1
        initial = step["given_role"][:1]
        illegal += last is not None and last + initial not in LEGAL_PAIRS
        last = initial
        if step["turn"] is not None and step["turn"] != turns[1]:
            turns = [step["turn"] if turns[0] is None else turns[0], step["turn"], turns[2] + 1]
    gaps = 0 if turns[0] is None else turns[1] - turns[0] + 1 - turns[2]
    return gaps, *faults.values(), illegal, cost, "".join(audit), digest.hexdigest()


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What was wrong with each conversation and how it was repaired, one row for each of ``conversations``.

    ``gaps`` are missing turn numbers, ``illegal`` neighbouring messages whose
    roles may not follow each other. ``audit`` has the initial of every edit, and
    ``repaired_sha256`` is the digest of the repaired ``role:text`` lines.
    ``conversations`` has the ``conv_id`` values to report; those without messages
    have zeros, no edits and the digest of an empty text.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        types = {"found_id": first.schema.field("conv_id").type}
        types |= dict.fromkeys(COUNTS, pa.int64()) | dict.fromkeys(TEXTS, pa.string())
        steps = (step for batch in chain([first], batches) for step in _in_parts(batch))
        rows = ((conv_id, *_report(own)) for conv_id, own in groupby(steps, key=lambda step: step["conv_id"]))
        for part in batched(rows, 100):
            yield _batch(part, types)

    fields = ", ".join([f"found_id {kind}", *[f"{name} long" for name in COUNTS], *[f"{name} string" for name in TEXTS]])
    found = repair_conversations(turns).mapInArrow(summed, fields)
    ids = conversations.select("conv_id").distinct()
    empty = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return ids.join(found, F.col("conv_id").eqNullSafe(F.col("found_id")), "left").select(
        "conv_id", *[F.coalesce(name, F.lit(empty.get(name, 0))).alias(name) for name in COUNTS + TEXTS]
    )
