"""Conversation repair against a search over all edits.  All turns are made up for the test."""

import random
import re
from functools import lru_cache

from weaklabel.llm import conversations

NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
ROLES = {"u": "user", "a": "assistant"}


def cheapest(rows):
    """(cost, edits, repaired turns) of one conversation, rows being (role, text, fault)."""

    @lru_cache(None)
    def go(i, last, inserted):
        found = [(0, "", ())] if i == len(rows) and last in ("", "a") else []
        steps = []
        if inserted < 3:
            steps += [(2, "I", r, i, inserted + 1, (ROLES[r], "")) for r in "ua"]
        if i < len(rows):
            role, text, fault = rows[i]
            cost, edits, turns = go(i + 1, last, 0)
            found.append((3 + cost, "D" + edits, turns))
            if fault in ("", "truncated"):
                extra = fault == "truncated"
                steps.append((extra, "K", (role or " ")[:1], i + 1, 0, (role, text)))
                steps += [(2 + extra, "R", r, i + 1, 0, (ROLES[r], text)) for r in "ua"]
        for cost, letter, initial, at, n, turn in steps:
            if (last, initial) in NEXT:
                more, edits, turns = go(at, initial, n)
                found.append((cost + more, letter + edits, (turn, *turns)))
        return min(found, key=lambda f: f[:2]) if found else (10**9, "", ())

    return go(0, "", 0)


def expected(turns):
    out = {}
    for conv in {t[0] for t in turns}:
        rows, seen = [], set()
        own = sorted((t[1:] for t in turns if t[0] == conv), key=lambda t: (t[0] is not None, t[0] or 0, t[1] is not None, t[1] or "", t[2] or ""))
        for _, role, text in own:
            shown = re.findall(r"[^\x20\x09-\x0D]", text or "")
            fault = "blank" if not shown else "duplicate" if (role, text) in seen else "truncated" if shown[-1] not in ".!?" else ""
            seen.add((role, text))
            rows.append((role, text, fault))
        numbers = {t[0] for t in own} - {None}
        initials = [(r or " ")[:1] or " " for r, _, _ in rows]
        cost, edits, repaired = cheapest(tuple(rows))
        out[conv] = (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *(sum(r[2] == f for r in rows) for f in conversations.FAULTS),
                     sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, edits), list(repaired)
    return out


def test_equals_a_search_over_all_edits(spark):
    draw = random.Random(5)
    texts = ["Yes.", "No!", "Why?", "cut off", "", " \n", None, "Long. " * 3, "See. \t"]
    turns = [(conv, draw.choice([None, *range(9)]), draw.choice(["user", "assistant", "system", "user", "assistant", None, "", "tool"]), draw.choice(texts))
             for conv in [None, *range(60)] for _ in range(draw.randint(1, 11))]
    turns += turns[:20]  # repeated rows
    rows = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn int, role string, text string, edits string").repartition(5)
    found, want = conversations.repairs(rows), expected(turns)
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == {conv: report for conv, (report, _) in want.items()}
    repaired = {}
    for r in conversations.repaired_turns(rows, found).collect():
        assert r.place == len(repaired.setdefault(r.conv_id, [])) + 1
        repaired[r.conv_id].append((r.role, r.text))
    assert repaired == {conv: turns for conv, (_, turns) in want.items() if turns}


def test_long_conversation():
    tables = conversations.tables()
    sound = bytes([0] + [1, 2] * 50_000)
    assert tables.repair(sound) == (0, "K" * 100_001)
    assert tables.repair(sound[:-1]) == (2, "K" * 100_000 + "I")
    assert tables.repair(b"") == (0, "")


def test_no_turns(spark):
    rows = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    found = conversations.repairs(rows)
    assert found.collect() == [] and conversations.repaired_turns(rows, found).collect() == []
