"""Repair of conversations whose turns were lost, repeated, emptied, cut off or given a wrong role.

A sound conversation has an optional system turn, then user and assistant turns in alternation.
The cheapest edits that make a conversation sound are found turn by turn, with one best list of
edits per role that may have come last. Lists share their common beginnings as linked nodes, each
with its ancestors at distances of powers of two and a hash of the whole list up to it, so that two
lists are compared at the first edit that differs without reading them.

Turns stream through a task in order. What all candidate lists agree on is settled and passed on,
so memory does not grow with the length of a conversation in practice.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

KEEP, REROLE, DELETE, INSERT = "KRDI"
_COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
# After each last role: the role that an edit may write next.
_NEXT = {"": "user", "s": "user", "a": "user", "u": "assistant"}
_SOUND = {"su", "ua", "au"}
# No state is worth keeping that costs this much more than the best: two insertions and a deletion
# lead from any state to wherever another one can go.
_SLACK = 5
_WHITE = " \t\n\x0b\f\r"
_MODULUS = (1 << 61) - 1
_SETTLE_NODES = 1 << 12


class EditLists:
    """Lists of edits as nodes of a tree; a node stands for the edits from the root to itself."""

    def __init__(self):
        self.letter, self.depth, self.hash = [""], [0], [0]
        self.up: list[list[int]] = [[]]

    def add(self, node: int, letter: str) -> int:
        up = [node]
        while len(self.up[up[-1]]) >= len(up):
            up.append(self.up[up[-1]][len(up) - 1])
        self.letter.append(letter)
        self.depth.append(self.depth[node] + 1)
        self.hash.append((self.hash[node] * 1_000_003 + ord(letter)) % _MODULUS)
        self.up.append(up)
        return len(self.up) - 1

    def ancestor(self, node: int, depth: int) -> int:
        while self.depth[node] > depth:
            node = self.up[node][(self.depth[node] - depth).bit_length() - 1]
        return node

    def split(self, a: int, b: int) -> tuple[int, int]:
        """The first nodes at which two lists differ, or their last common depth's nodes."""
        depth = min(self.depth[a], self.depth[b])
        a, b = self.ancestor(a, depth), self.ancestor(b, depth)
        if self.hash[a] != self.hash[b]:
            for k in reversed(range(len(self.up[a]))):
                if k < len(self.up[a]) and self.hash[self.up[a][k]] != self.hash[self.up[b][k]]:
                    a, b = self.up[a][k], self.up[b][k]
        return a, b

    def edits(self, node: int, after: int = 0) -> str:
        found = []
        while node != after:
            found.append(self.letter[node])
            node = self.up[node][0]
        return "".join(reversed(found))

    def less(self, a: int, b: int) -> bool:
        """Whether list ``a`` comes before list ``b`` in code point order."""
        x, y = self.split(a, b)
        if x == y:
            return self.depth[a] < self.depth[b]
        if self.up[x][0] == self.up[y][0]:
            return self.letter[x] < self.letter[y]
        return self.edits(a) < self.edits(b)  # equal hashes of different nodes prove nothing

    def shared(self, nodes: list[int]) -> int:
        """The last node that all lists pass through."""
        first = nodes[0]
        for node in nodes[1:]:
            depth = min(self.depth[first], self.depth[node])
            first, node = self.ancestor(first, depth), self.ancestor(node, depth)
            for k in reversed(range(len(self.up[first]))):
                if k < len(self.up[first]) and self.up[first][k] != self.up[node][k]:
                    first, node = self.up[first][k], self.up[node][k]
            if first != node:
                first = self.up[first][0]
        return first


class Repair:
    """Cheapest edits of one conversation. States are named by the initial of the last role."""

    def __init__(self):
        self.lists = EditLists()
        self.states = {"": (0, 0)}
        self._limit = _SETTLE_NODES
        self._insert()

    def _offer(self, states: dict, last: str, cost: int, node: int, letter: str) -> bool:
        known = states.get(last)
        if known and known[0] < cost:
            return False
        node = self.lists.add(node, letter)
        if known and known[0] == cost and not self.lists.less(node, known[1]):
            return False
        states[last] = cost, node
        return True

    def _insert(self) -> None:
        """Turns may be inserted before and after every turn."""
        waiting = list(self.states)
        while waiting:
            last = waiting.pop()
            cost, node = self.states[last]
            if self._offer(self.states, _NEXT[last][0], cost + _COST[INSERT], node, INSERT):
                waiting.append(_NEXT[last][0])
        limit = min(cost for cost, _ in self.states.values()) + _SLACK
        self.states = {s: found for s, found in self.states.items() if found[0] <= limit}

    def turn(self, initial: str, fault: str | None) -> None:
        after: dict = {}
        for last, (cost, node) in self.states.items():
            self._offer(after, last, cost + _COST[DELETE], node, DELETE)
            if fault in ("blank", "duplicate"):
                continue
            cost += fault == "truncated"
            if last + initial in _SOUND or (not last and initial in ("s", "u")):
                self._offer(after, initial, cost + _COST[KEEP], node, KEEP)
            self._offer(after, _NEXT[last][0], cost + _COST[REROLE], node, REROLE)
        self.states = after
        self._insert()

    def settled(self) -> str:
        """The edits on which all states agree, once there are many; they are then forgotten."""
        if len(self.lists.up) < self._limit:
            return ""
        old, nodes = self.lists, {s: node for s, (_, node) in self.states.items()}
        common = old.shared(list(nodes.values()))
        self.lists = EditLists()
        known = {common: 0}
        for state, node in nodes.items():
            path = []
            while node not in known:
                path.append(node)
                node = old.up[node][0]
            for own in reversed(path):
                known[own] = self.lists.add(known[old.up[own][0]], old.letter[own])
            self.states[state] = self.states[state][0], known[nodes[state]]
        self._limit = max(_SETTLE_NODES, 2 * len(self.lists.up))
        return old.edits(common)

    def finish(self) -> tuple[int, str]:
        """The cost of all edits, and those not settled yet."""
        ends = [self.states[s] for s in ("", "a") if s in self.states]
        best = ends[0]
        for cost, node in ends[1:]:
            if cost < best[0] or (cost == best[0] and self.lists.less(node, best[1])):
                best = cost, node
        return best[0], self.lists.edits(best[1])


def _repair(turns: Iterator[tuple]) -> Iterator[tuple[str, str | None, str | None] | dict]:
    """The edits of one conversation with the role and text of each turn left (none if deleted),
    and at last its counts. ``turns`` are (id, turn, role, text, fault) in order."""
    repair, waiting = Repair(), deque()
    counts = dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal"), 0)
    before, last, first_turn, last_turn, distinct = None, "", None, None, 0

    def apply(edits: str):
        nonlocal last
        for edit in edits:
            role, text = waiting.popleft() if edit != INSERT else (None, "")
            if edit == DELETE:
                yield edit, None, None
                continue
            if edit != KEEP:
                role = _NEXT[last]
            last = role[:1]
            yield edit, role, text

    for _, turn, role, text, fault in turns:
        if role is None:
            continue
        if turn is not None and (distinct == 0 or turn != last_turn):
            first_turn = turn if distinct == 0 else first_turn
            last_turn, distinct = turn, distinct + 1
        if fault:
            counts[fault] += 1
        counts["illegal"] += before is not None and before + role[:1] not in _SOUND
        before = role[:1]
        waiting.append((role, text))
        repair.turn(before, fault)
        yield from apply(repair.settled())
    cost, edits = repair.finish()
    yield from apply(edits)
    if distinct:
        counts["gaps"] = last_turn - first_turn + 1 - distinct
    yield counts | {"cost": cost}


def _ordered_turns(conversations: DataFrame) -> DataFrame:
    """Turns with their first fault, each conversation whole and in order within one partition."""
    role, text = F.col("role"), F.col("text")
    named_only = role.isNull() & text.isNull()
    rows = conversations.select(
        "conv_id", "turn", F.when(~named_only, F.coalesce(role, F.lit(""))).alias("role"),
        F.when(~named_only, F.coalesce(text, F.lit(""))).alias("text")).repartition("conv_id")
    seen = F.expr("row_number() over (partition by conv_id, role, text "
                  "order by turn nulls first) > 1")
    inner = F.rtrim(text, F.lit(_WHITE))
    fault: Column = (F.when(inner == "", "blank").when(F.col("seen"), "duplicate")
                     .when(~F.right(inner, F.lit(1)).isin(*".!?"), "truncated"))
    return (rows.withColumn("seen", seen)
            .select("conv_id", "turn", "role", "text", fault.alias("fault"))
            .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text"))


def _by_conversation(batches: Iterator[pa.RecordBatch]):
    rows = (row for b in batches for row in zip(*[c.to_pylist() for c in b.columns]))
    return groupby(rows, key=itemgetter(0))


def _in_batches(rows: Iterator[dict], schema: pa.Schema, size: int = 2048):
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """The edited turns of every conversation: ``conv_id``, ``step`` (from 1), ``edit`` (K keep,
    R give another role, D delete, I insert), ``role`` and ``text`` (null if deleted).

    See :func:`audit_conversations` for the input and the rules.
    """
    kind = conversations.schema["conv_id"].dataType
    schema = pa.schema([("conv_id", to_arrow_type(kind)), ("step", pa.int64()),
                        ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])

    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for conv_id, turns in _by_conversation(batches):
            for step, found in enumerate(_repair(turns), 1):
                if isinstance(found, tuple):
                    yield dict(zip(schema.names, (conv_id, step, *found)))

    return _ordered_turns(conversations).mapInArrow(
        lambda b: _in_batches(steps(b), schema),
        f"conv_id {kind.simpleString()}, step bigint, edit string, role string, text string")


def audit_conversations(conversations: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are ordered by
    ``turn`` (nulls first), then role and text. A row's first fault counts: blank, duplicate (role
    and text came earlier) or truncated (the last character is no ``.``, ``!`` or ``?``). Blank and
    duplicate turns are deleted. Deleting costs 3, another role and an empty inserted turn 2 each,
    and a truncated turn that stays 1. Of equally cheap lists of edits the first in code point
    order is taken.

    Per conversation: ``gaps`` (missing turn numbers), ``blank``, ``duplicate``, ``truncated``,
    ``illegal`` (neighbouring roles out of order), ``cost``, ``audit`` (the edits' letters) and
    ``repaired_sha256`` of the turns left, as lines ``role:text``. A null role or text counts as
    empty; a row in which both are null is no turn and only names its conversation. Rows without
    ``conv_id`` form one conversation.
    """
    kind = conversations.schema["conv_id"].dataType
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = pa.schema([("conv_id", to_arrow_type(kind)), *[(n, pa.int64()) for n in numbers],
                        ("audit", pa.string()), ("repaired_sha256", pa.string())])

    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for conv_id, turns in _by_conversation(batches):
            digest, edits, between = hashlib.sha256(), [], ""
            for found in _repair(turns):
                if isinstance(found, dict):
                    yield {"conv_id": conv_id, **found, "audit": "".join(edits),
                           "repaired_sha256": digest.hexdigest()}
                    continue
                edit, role, text = found
                edits.append(edit)
                if role is not None:
                    digest.update(f"{between}{role}:{text}".encode())
                    between = "\n"

    return _ordered_turns(conversations).mapInArrow(
        lambda b: _in_batches(summaries(b), schema),
        f"conv_id {kind.simpleString()}, " + ", ".join(f"{n} bigint" for n in numbers)
        + ", audit string, repaired_sha256 string")
