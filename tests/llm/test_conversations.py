"""Conversation repair against a table of all states with whole edit strings, on turns made up for the tests."""

from __future__ import annotations

import random

from tabwright.llm import conversations
from tabwright.llm.conversations import FOLLOWS, NEXT_SIDE, SIDES, Repair, repair_report, repair_turns


def with_insertions(states: dict) -> dict:
    changed = True
    while changed:
        changed = False
        for state, (cost, letters, lines) in list(states.items()):
            side = NEXT_SIDE[state]
            found = (cost + 5, letters + "I", [*lines, SIDES[side] + ":"])
            if FOLLOWS[state, side] not in states or found < states[FOLLOWS[state, side]]:
                states[FOLLOWS[state, side]], changed = found, True
    return states


def cheapest(turns: list[tuple[str, str, str | None]]) -> tuple[int, str, list[str]]:
    """Cost, edit letters and lines of the best repair, comparing whole strings."""
    states = {0: (0, "", [])}
    for role, text, fault in turns:
        after: dict[int, tuple] = {}
        for state, (cost, letters, lines) in with_insertions(states).items():
            options = [(state, (cost + 2, letters + "D", lines))]
            if fault not in ("blank", "duplicate"):
                paid = cost + (5 if fault else 0)
                if (state, role[:1]) in FOLLOWS:
                    options.append((FOLLOWS[state, role[:1]], (paid, letters + "K", [*lines, f"{role}:{text}"])))
                side = NEXT_SIDE[state]
                options.append((FOLLOWS[state, side], (paid + 1, letters + "R", [*lines, f"{SIDES[side]}:{text}"])))
            for to, found in options:
                if to not in after or found < after[to]:
                    after[to] = found
        states = after
    return min(v for k, v in with_insertions(states).items() if k in (0, 3))


def test_search_equals_the_full_table_whenever_edits_settle(monkeypatch):
    rng = random.Random(7)
    for patience in (1, 64):
        monkeypatch.setattr(conversations, "PATIENCE", patience)
        for _ in range(2500):
            roles = rng.choice([["user", "assistant"], ["system", "user", "assistant", "tool"], ["tool", " ", ""], ["assistant", "system"]])
            faults = rng.choice([[None], [None, None, None, "blank", "truncated"], ["truncated", None]])
            turns = [(rng.choice(roles) if rng.random() < 0.4 else ["user", "assistant"][i % 2], f"t{i}", rng.choice(faults)) for i in range(rng.choice([0, 1, 2, 5, 30]))]
            search, edits = Repair(), []
            for role, text, fault in turns:
                edits += search.add((text,), role, fault)
            edits += search.finish()
            _, letters, lines = cheapest(turns)
            assert "".join(e.letter for e in edits) == letters
            assert [f"{e.role}:{e.row[0] if e.row else ''}" for e in edits if e.letter != "D"] == lines


def test_long_conversation_keeps_only_its_undecided_end():
    search, most = Repair(), 0
    for i in range(5000):
        search.add((i,), "assistant" if i % 50 == 0 else ["user", "assistant"][i % 2], "truncated" if i % 70 == 0 else None)
        most = max(most, search.waiting)
    assert most <= conversations.PATIENCE


def test_report_of_small_conversations(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello."),  # sound
        (2, 0, "user", "Hi."), (2, 0, "user", "Hi."), (2, 3, "assistant", "Well"), (2, 4, "assistant", "Fine."),  # repeated, cut off, a gap
        (3, None, None, None), (3, 7, "user", " \t"),  # nothing visible
        (None, 1, "user", "Alone."),
    ]
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows], "conv_id bigint, turn bigint, role string, text string, earlier string, position int")
    ids = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,), (1,)], "conv_id bigint")
    got = {r.conv_id: tuple(r)[1:8] for r in repair_report(turns, ids).collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (2, 0, 1, 1, 2, 4, "KDDK"),
        3: (0, 2, 0, 0, 1, 4, "DD"),
        4: (0, 0, 0, 0, 0, 0, ""),
        None: (0, 0, 0, 0, 0, 2, "D"),
    }
    assert repair_turns(turns.limit(0)).count() == 0


def test_other_id_columns_keep_their_type(spark):
    turns = spark.createDataFrame([("c", 1, "assistant", "Yes."), ("c", 0, "user", "No?")], "chat string, n int, who string, said string")
    edits = repair_turns(turns, "chat", "n", "who", "said").orderBy("position").collect()
    assert [(e.conv_id, e.edit, e.text) for e in edits] == [("c", "K", "No?"), ("c", "K", "Yes.")]
