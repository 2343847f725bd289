"""Repairs of conversations equal an exhaustive search.  All chat turns are made up for the tests."""

import hashlib
import random

from airtrack.llm.turn_repair import (
    BLANK, CUT, DUPLICATE, EMPTY, FOLLOWS, PAIR, ROLES, USER, Repair, repair_turns, summarise_repairs,
)


def _cheapest(rows):
    """Cost, letters and written turns of the best repair, from all repairs with up to two insertions in a row."""
    found = []

    def follow(row, state, cost, edits, written, inserted):
        if row == len(rows) and state in (EMPTY, PAIR):
            found.append((cost, edits, written))
        if inserted < 2:
            role = "a" if state == USER else "u"
            follow(row, FOLLOWS[state, role], cost + 5, edits + "I", written + ((ROLES[role], None),), inserted + 1)
        if row == len(rows):
            return
        role, fault = rows[row]
        follow(row + 1, state, cost + 2, edits + "D", written, 0)
        if fault in (BLANK, DUPLICATE):
            return
        cost += 5 if fault == CUT else 0
        if (state, role[:1]) in FOLLOWS:
            follow(row + 1, FOLLOWS[state, role[:1]], cost, edits + "K", written + ((role, row),), 0)
        for initial, name in ROLES.items():
            if (state, initial) in FOLLOWS:
                follow(row + 1, FOLLOWS[state, initial], cost + 1, edits + "R", written + ((name, row),), 0)

    follow(0, EMPTY, 0, "", (), 0)
    return min(found, key=lambda f: f[:2])


def test_repairs_are_the_cheapest_and_the_least_of_these():
    draw = random.Random(5)
    for _ in range(500):
        rows = [
            (draw.choice(["system", "user", "user", "assistant", "assistant", " "]), draw.choice([None] * 5 + [CUT, BLANK, DUPLICATE]))
            for _ in range(draw.randrange(6))
        ]
        repair, edits = Repair(), []
        for role, fault in rows:
            edits += repair.add(role[:1], fault)
        edits += repair.end()
        written = tuple((role or rows[row][0], row) for edit, role, row in edits if edit != "D")
        assert (repair.cost, "".join(e for e, _, _ in edits), written) == _cheapest(rows)


def test_edits_are_handed_on_while_a_long_conversation_streams():
    repair, done = Repair(), 0
    for row in range(5000):
        done += len(repair.add("ua"[row % 2], CUT if row % 7 == 0 else None))
        assert row - done < 100


TURNS = [
    (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"), (1, 4, "user", "Bye."), (1, 5, "assistant", "Bye."),
    (2, None, "user", "One?"), (2, 1, "user", "One?"), (2, 2, None, "Two."), (2, 2, None, "Two."),
    (3, 0, "assistant", None), (3, 1, "", "  \n"),
    (None, 0, "system", "Be kind."), (None, 1, "user", "So"), (None, 2, "assistant", "long. " * 50_000),
]


def test_summaries_of_odd_conversations(spark):
    rows = spark.createDataFrame([(*t, "x") for t in TURNS], "conv_id long, turn long, role string, text string, edit string")
    edits = repair_turns(rows.repartition(4))
    got = {r.conv_id: r for r in summarise_repairs(edits).collect()}
    counts = lambda r: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit)
    assert counts(got[1]) == (2, 0, 0, 0, 0, 0, "KKKK")
    assert counts(got[2]) == (0, 0, 2, 0, 3, 5, "KDRD")
    assert counts(got[3]) == (0, 2, 0, 0, 1, 4, "DD")
    assert counts(got[None]) == (0, 0, 0, 1, 0, 3, "RDK")
    assert got[1].repaired_sha256 == hashlib.sha256(b"user:Hi.\nassistant:Hello!\nuser:Bye.\nassistant:Bye.").hexdigest()
    assert got[3].repaired_sha256 == hashlib.sha256(b"").hexdigest()
    assert summarise_repairs(repair_turns(rows.limit(0))).count() == 0
