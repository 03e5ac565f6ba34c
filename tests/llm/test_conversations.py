"""Conversation repair against a search through all edits of short conversations."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

from burnbook.llm.conversations import repair_conversations, repaired_turns

SOUND = re.compile("(s?(ua)+)?")
ROLES = {"u": "user", "a": "assistant"}


def faults_of(turns):
    seen, out = set(), []
    for _, role, text in turns:
        visible = text.rstrip(" \t\n\x0b\f\r")
        out.append("blank" if not visible else "duplicate" if (role, text) in seen else
                   "truncated" if visible[-1] not in ".!?" else "")
        seen.add((role, text))
    return out


def cheapest(turns):
    """(cost, edits, transcript) of the best repair, by trying every sequence of edits."""
    found = faults_of(turns)
    inserts = [()] + [(("I", 3, f"{r}:"),) for r in ROLES.values()]
    inserts += [a + b for a, b in product(inserts[1:], repeat=2)]
    partial = [(0, "", ())]
    for (_, role, text), fault in zip(turns, found):
        ways = [("D", 4, None)]
        if fault not in ("blank", "duplicate"):
            more = 3 * (fault == "truncated")
            ways += [("K", more, f"{role}:{text}")] + [("R", 3 + more, f"{r}:{text}") for r in ROLES.values()]
        partial = [(cost + sum(e[1] for e in steps), edits + "".join(e[0] for e in steps),
                    lines + tuple(e[2] for e in steps if e[2] is not None))
                   for cost, edits, lines in partial for before in inserts for way in ways for steps in [(*before, way)]]
        partial = sorted(partial)[:20_000]
    ends = [(cost + 3 * len(more), edits + "I" * len(more), lines + tuple(e[2] for e in more))
            for cost, edits, lines in partial for more in inserts]
    return min(e for e in ends if SOUND.fullmatch("".join(line[0] for line in e[2])))


def made_up(rng, length):
    """Invented turns: few texts, so that some repeat, some end early and some are blank."""
    return [(rng.choice((None, 0, 1, 1, 2, 3, 5, 9)), rng.choice(("system", "user", "assistant", "user", "assistant", "tool", " ")),
             rng.choice(("Yes.", "No!", "Why?", "and then", " ", "", "So it is.\n", "Ä."))) for _ in range(length)]


def test_repairs_equal_a_full_search(spark):
    rng = random.Random(5)
    talks = {i: made_up(rng, i % 5) for i in range(90)}
    talks[500] = [(i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(4000)]
    rows = [(i, turn, role, text, "x") for i, turns in talks.items() for turn, role, text in turns]
    table = spark.createDataFrame(rows, "conv_id int, turn long, role string, text string, fault string")
    repairs = repair_conversations(table)
    found = {r["conv_id"]: r for r in repairs.collect()}
    lines = {}
    for r in sorted(repaired_turns(table, repairs).collect(), key=lambda r: (r["conv_id"], r["position"])):
        lines.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
    assert found.keys() == {i for i, turns in talks.items() if turns}
    for i, row in found.items():
        turns = sorted(talks[i], key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
        numbers = [t[0] for t in turns if t[0] is not None]
        faults = faults_of(turns)
        roles = [t[1][0] for t in turns]
        assert row["gaps"] == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0)
        assert [row["blank"], row["duplicate"], row["truncated"]] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert row["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
        cost, edits, transcript = (0, "K" * 4000, [f"{r}:{t}" for _, r, t in turns]) if i == 500 else cheapest(turns)
        assert (row["cost"], row["audit"]) == (cost, edits), turns
        assert row["repaired_sha256"] == hashlib.sha256("\n".join(transcript).encode()).hexdigest()
        assert lines.get(i, []) == list(transcript)


def test_odd_tables(spark):
    # Made-up turns: no role, no text, no conversation.
    table = spark.createDataFrame([(None, None, None, None), ("a", 1, "user", "Hi."), ("a", 1, "user", "Hi.")],
                                  "conv_id string, turn int, role string, text string")
    found = {r["conv_id"]: (r["audit"], r["cost"]) for r in repair_conversations(table).collect()}
    assert found == {None: ("D", 4), "a": ("KDI", 7)}
    assert repair_conversations(table.limit(0)).count() == 0
