"""Repaired conversations against a plain search. All turns are made up for these tests."""

import hashlib
import random
import re
from functools import cache

from gradewise.llm.conversations import (EditLists, Repair, audit_conversations,
                                         repair_conversations)

SCHEMA = "conv_id bigint, turn bigint, role string, text string, fault string"


def faults(turns):
    seen, found = set(), []
    for _, role, text in turns:
        inner = text.rstrip(" \t\n\v\f\r")
        found.append("blank" if not inner else "duplicate" if (role, text) in seen
                     else "truncated" if inner[-1] not in ".!?" else None)
        seen.add((role, text))
    return found


def cheapest(initials, found):
    """Cost and edits, looked for from the end."""
    @cache
    def best(i, last, inserts):
        options = [(0, "")] if i == len(initials) and last in ("", "a") else []
        ahead = "a" if last == "u" else "u"
        if inserts < 3:
            options.append((2, "I", i, ahead, inserts + 1))
        if i < len(initials):
            options.append((3, "D", i + 1, last, 0))
            if found[i] not in ("blank", "duplicate"):
                cut = int(found[i] == "truncated")
                options.append((2 + cut, "R", i + 1, ahead, 0))
                if initials[i] == ahead or (initials[i] == "s" and not last):
                    options.append((cut, "K", i + 1, initials[i], 0))
        results = []
        for cost, letter, *rest in options:
            more, edits = best(*rest) if rest else (0, "")
            results.append((cost + more, letter + edits))
        return min(results, default=(10**6, ""))

    return best(0, "", 0)


def expected(turns):
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
    found = faults(turns)
    initials = [role[:1] for _, role, _ in turns]
    cost, audit = cheapest(tuple(initials), tuple(found))
    numbers = [n for n, _, _ in turns if n is not None]
    kept, rows = [], iter(turns)
    for edit in audit:
        _, role, text = next(rows) if edit != "I" else (None, None, "")
        if edit in "RI":
            role = "assistant" if kept and kept[-1][0] == "u" else "user"
        if edit != "D":
            kept.append(f"{role}:{text}")
    return (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
            *[found.count(f) for f in ("blank", "duplicate", "truncated")],
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            cost, audit, hashlib.sha256("\n".join(kept).encode()).hexdigest())


def made_conversations():
    pick = random.Random(2)
    found = {}
    for conv in range(400):
        found[conv] = [
            (pick.choice([None, *range(9)]), pick.choice(["user", "assistant"] * 4 + [
                "system", "tool", ""]), pick.choice(["One.", "Two?", "Three! ", "four", " \n", "é."]))
            for _ in range(pick.randint(1, 9))]
    found[1000] = [(i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(9000) if i % 700]
    return found


def test_repairs_equal_a_plain_search(spark):
    made = made_conversations()
    rows = [(c, *t, "x") for c, turns in made.items() for t in turns]
    rows += [(2000, None, None, None, "x"), (2001, 3, "user", None, "x")]
    random.Random(1).shuffle(rows)
    got = {r.conv_id: tuple(r)[1:] for r in
           audit_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    nothing = hashlib.sha256(b"").hexdigest()
    assert got.pop(2000) == (0, 0, 0, 0, 0, 0, "", nothing)
    assert got.pop(2001) == (0, 1, 0, 0, 0, 3, "D", nothing)
    long = got.pop(1000)
    assert long[:5] == (12, 0, 0, 0, 12) and len(long[6]) > 8900
    made.pop(1000)
    assert got == {c: expected(turns) for c, turns in made.items()}


def test_repaired_turns_are_sound(spark):
    rows = [(c, *t, "x") for c, turns in made_conversations().items() for t in turns]
    turns = repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    by_conversation = {}
    for t in sorted(turns, key=lambda t: (t.conv_id, t.step)):
        assert (t.edit == "D") == (t.role is None)
        by_conversation.setdefault(t.conv_id, []).append((t.role or "")[:1])
    assert all(re.fullmatch("(s?(ua)+)?", "".join(r)) for r in by_conversation.values())
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_settled_edits_change_nothing(monkeypatch):
    pick = random.Random(8)
    for _ in range(20):
        turns = [(pick.choice("uuaas"), pick.choice([None] * 5 + ["truncated", "blank"]))
                 for _ in range(300)]
        whole, settling, early = Repair(), Repair(), ""
        for turn in turns:
            whole.turn(*turn)
            settling.turn(*turn)
            settling._limit = 50
            early += settling.settled()
        cost, late = settling.finish()
        assert early and (cost, early + late) == whole.finish()


def test_lists_with_equal_hashes_are_compared_as_written(monkeypatch):
    monkeypatch.setattr("gradewise.llm.conversations._MODULUS", 2)
    pick, lists = random.Random(6), EditLists()
    nodes = {"": 0}
    for _ in range(300):
        start = pick.choice(list(nodes))
        letter = pick.choice("DIKR")
        if start + letter not in nodes:
            nodes[start + letter] = lists.add(nodes[start], letter)
    for _ in range(3000):
        a, b = pick.choice(list(nodes)), pick.choice(list(nodes))
        assert lists.less(nodes[a], nodes[b]) == (a < b)
