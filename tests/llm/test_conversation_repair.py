"""Repairing conversations.  All conversations here are made up for the test."""

import itertools
import random
import re
from hashlib import sha256

from marketlake.llm.conversation_repair import Conversation, Repair, repair_conversations, repair_reports

SOUND = re.compile(r"(s?(ua)+)?")


def cheapest(turns):
    """Every way to edit a few turns, tried one by one.  Turns are role, drop, truncated."""
    ways = [("", "", 0)]
    for role, drop, truncated in turns:
        here = [("D", "", 3)]
        if not drop:
            here += [("K", role[:1] or "?", truncated), ("R", "u", 2 + truncated), ("R", "a", 2 + truncated)]
        inserted = [("I" * k, "".join(w), 2 * k) for k in range(2) for w in itertools.product("ua", repeat=k)]
        ways = {(a + i + b, r + s + t, c + d + e) for a, r, c in ways for i, s, d in inserted for b, t, e in here}
    ends = [("I" * k, "".join(w), 2 * k) for k in range(3) for w in itertools.product("ua", repeat=k)]
    return min((c + e, a + i, r + s) for a, r, c in ways for i, s, e in ends if SOUND.fullmatch(r + s))


def test_repairs_are_the_cheapest():
    rng = random.Random(5)
    for _ in range(400):
        turns = [(rng.choice(["system", "user", "user", "assistant", "assistant", "x", ""]), rng.random() < 0.15, rng.random() < 0.3)
                 for _ in range(rng.randrange(5))]
        repair = Repair()
        for role, drop, truncated in turns:
            repair.turn(role, "t", drop, truncated)
        cost = repair.finish()
        assert (cost, "".join(e.letter for e in repair.done), "".join(e.role[0] for e in repair.done if e.role)) == cheapest(turns), turns


def test_open_edits_stay_few():
    talk, most = Conversation(), 0
    for i in range(20_000):
        talk.add(i, "user" if i % 2 == 0 else "assistant", f"Text {i}.", False)
        depths = [edit.depth for _, edit in talk.repair.survivors.values()]
        most = max(most, max(depths) - talk.repair.root.depth)
    assert most < 10 and talk.repair.finish() == 0


def test_tables(spark):
    rows = [(1, None, "user", "Hi."), (1, 2, "user", "Hi."), (1, 5, "assistant", "Yes"), (1, 5, "assistant", " \n"),
            (2, 1, "system", "Be kind."), (None, 1, None, None), (3, 1, "assistant", "So."), (3, 2, "user", "What?")]
    turns = spark.createDataFrame([(*r, "clash") for r in rows], "conv_id long, turn long, role string, text string, audit string")
    got = {r.conv_id: r[1:-1] for r in repair_reports(turns).collect()}
    assert got == {1: (2, 1, 1, 1, 2, 7, "KDDK"), 2: (0, 0, 0, 0, 0, 3, "D"), None: (0, 1, 0, 0, 0, 3, "D"), 3: (0, 0, 0, 0, 0, 4, "IKKI")}
    left = repair_conversations(turns)
    texts = {1: "user:Hi.\nassistant:Yes", 2: "", None: "", 3: "user:\nassistant:So.\nuser:What?\nassistant:"}
    assert {r.conv_id: r.repaired_sha256 for r in repair_reports(turns).collect()} == {k: sha256(t.encode()).hexdigest() for k, t in texts.items()}
    joined = {}
    for r in sorted(left.collect(), key=lambda r: (r.conv_id, r.place)):
        joined.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert {k: "\n".join(v) for k, v in joined.items()} == {k: t for k, t in texts.items() if t}
    assert repair_conversations(turns.limit(0)).count() == repair_reports(turns.limit(0)).count() == 0
