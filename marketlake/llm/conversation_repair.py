"""Repairing the turn structure of conversations with the fewest edits.

A sound conversation may start with a system turn, then user and assistant take turns, and the
assistant has the last word.  The cheapest way there is found by a Viterbi search whose states
are the role that wrote last.  The edits of the surviving paths form a tree; each edit counts
what refers to it, so edits that no survivor needs go at once.  As soon as all survivors share an
edit, it is final and leaves the tree.  So a conversation of any length is read as a stream, and
only edits still open stay in memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.session import ship_package

BLANKS = " \t\n\v\f\r"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED = 1  # for a truncated turn that stays

# State: who wrote last ("" before the first turn).  NEXT names who may follow a state, if not the system.
NEXT = {"": "user", "s": "user", "u": "assistant", "a": "user"}
# Two inserted turns lead from any state to any other, but for a system turn that only the first could keep.
# A path that costs more than this beyond the cheapest can therefore never win.
MARGIN = 2 * COST[INSERT] + COST[DELETE]
TO_END = {"": 0, "a": 0, "u": 1, "s": 2}  # turns to insert at the end


@dataclass(slots=True)
class Edit:
    """An edit on a surviving path; ``refs`` counts the edits behind it and the survivors that end here."""

    before: Edit | None
    letter: str
    role: str | None = None  # of the turn that the edit leaves
    text: str = ""
    depth: int = 0
    refs: int = 0


@dataclass
class Repair:
    """The search over one conversation.  Final edits are moved to ``done``."""

    root: Edit = field(default_factory=lambda: Edit(None, ""))
    done: list[Edit] = field(default_factory=list)

    def __post_init__(self) -> None:
        self.survivors = {"": (0, self.root)}
        self.root.refs = 1

    def turn(self, role: str, text: str, drop: bool, truncated: bool) -> None:
        """Go on by one turn; ``drop`` says that it has to be deleted."""
        found: dict[str, tuple[int, Edit, str, str | None]] = {}

        def offer(state: str, cost: int, edit: Edit, letters: str, new_role: str | None) -> None:
            old = found.get(state)
            if old is None or cost < old[0] or cost == old[0] and self.less(edit, letters, old[1], old[2]):
                found[state] = cost, edit, letters, new_role

        for state, (cost, edit) in self.survivors.items():
            # A turn inserted before a deleted one can as well come behind it.
            offer(state, cost + COST[DELETE], edit, DELETE, None)
            if drop:
                continue
            cost += TRUNCATED * truncated
            for inserted in ("", INSERT):
                if inserted:
                    state, cost = NEXT[state][0], cost + COST[INSERT]
                follows = NEXT[state]
                if role[:1] == follows[0] or state == "" and role[:1] == "s":
                    offer(role[0], cost, edit, inserted + KEEP, role)
                offer(follows[0], cost + COST[REROLE], edit, inserted + REROLE, follows)

        reached, most = {}, min(f[0] for f in found.values()) + MARGIN
        for state, (cost, edit, letters, new_role) in found.items():
            if cost > most:
                continue
            if letters[0] == INSERT:
                edit = self.append(edit, INSERT, "assistant" if new_role[0] == "u" else "user", "")
            reached[state] = cost, self.append(edit, letters[-1], new_role, text)
        self.move(reached)

    @staticmethod
    def append(before: Edit, letter: str, role: str | None, text: str) -> Edit:
        before.refs += 1
        return Edit(before, letter, role, text if role else "", before.depth + 1)

    def move(self, reached: dict[str, tuple[int, Edit]]) -> None:
        """Take new survivors, drop the edits that only old ones needed, and emit those that all share."""
        for _, edit in reached.values():
            edit.refs += 1
        for _, edit in self.survivors.values():
            edit.refs -= 1
            while edit.refs == 0 and edit.before is not None:
                edit = edit.before
                edit.refs -= 1
        self.survivors = reached
        if self.root.refs == 1:
            path, edit = [], next(iter(reached.values()))[1]
            while edit is not self.root:
                path.append(edit)
                edit = edit.before
            while path and self.root.refs == 1:
                self.root = path.pop()
                self.root.before = None
                self.done.append(self.root)

    @staticmethod
    def less(a: Edit, a_more: str, b: Edit, b_more: str) -> bool:
        """Whether the edits up to ``a`` and then ``a_more`` come first in order of their letters.

        Only what lies behind the last shared edit is compared, but all of that.
        """
        left, right = [a_more[::-1]], [b_more[::-1]]
        while a is not b:
            if a.depth >= b.depth:
                left.append(a.letter)
                a = a.before
            else:
                right.append(b.letter)
                b = b.before
        return "".join(left)[::-1] < "".join(right)[::-1]

    def finish(self) -> int:
        """Decide what is still open; returns the cost of all edits."""
        best = None
        for state, (cost, edit) in self.survivors.items():
            more = INSERT * TO_END[state]
            cost += COST[INSERT] * len(more)
            if best is None or cost < best[0] or cost == best[0] and self.less(edit, more, best[1], best[2]):
                best = cost, edit, more, state
        cost, edit, more, state = best
        for _ in more:
            edit = self.append(edit, INSERT, NEXT[state], "")
            state = NEXT[state][0]
        self.move({state: (cost, edit)})
        return cost


def ordered_turns(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """``conv_id, turn, role, text, repeated``, each conversation in one task and in order.

    One shuffle serves both the search for repeated turns and the order.
    """
    text = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((role_col, "role"), (text_col, "text"))]
    rows = turns.select(F.col(id_col).alias("conv_id"), F.col(turn_col).cast("long").alias("turn"), *text).repartition("conv_id")
    copies = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    return (rows.withColumn("repeated", F.row_number().over(copies) > 1)
            .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text"))


class Conversation:
    """One conversation on its way through a task: its faults, its repair and a digest of the result."""

    def __init__(self) -> None:
        self.repair, self.audit, self.digest, self.placed = Repair(), [], sha256(), 0
        self.turns, self.first, self.last = 0, None, None
        self.blank = self.duplicate = self.truncated = self.illegal = 0
        self.before: str | None = None

    def add(self, turn: int | None, role: str, text: str, repeated: bool) -> list[tuple[int, str, str, str]]:
        if turn is not None and turn != self.last:
            self.turns, self.last = self.turns + 1, turn
            self.first = turn if self.first is None else self.first
        said = text.strip(BLANKS)
        blank, duplicate = not said, bool(said) and repeated
        truncated = bool(said) and not repeated and said[-1] not in ".!?"
        self.blank, self.duplicate, self.truncated = self.blank + blank, self.duplicate + duplicate, self.truncated + truncated
        if self.before is not None:
            self.illegal += self.before + role[:1] not in ("su", "ua", "au")
        self.before = role[:1]
        self.repair.turn(role, text, blank or duplicate, truncated)
        return self.final()

    def final(self) -> list[tuple[int, str, str, str]]:
        """Turns that became final: place, edit, role and text."""
        found = []
        for edit in self.repair.done:
            self.audit.append(edit.letter)
            if edit.role is not None:
                self.digest.update(f"{chr(10) if self.placed else ''}{edit.role}:{edit.text}".encode())
                found.append((self.placed, edit.letter, edit.role, edit.text))
                self.placed += 1
        self.repair.done.clear()
        return found

    def report(self, cost: int) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.turns
        return (gaps, self.blank, self.duplicate, self.truncated, self.illegal, cost, "".join(self.audit), self.digest.hexdigest())


def _stream(turns: DataFrame, schema: str, reports: bool) -> DataFrame:
    """Run the repair over ordered turns, and return either the turns that result or a report of each conversation."""
    ship_package(turns.sparkSession)
    columns = turns.columns
    key = turns.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", *(c.split()[0] for c in schema.split(", "))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, conv_id, rows, kinds = None, None, [], None

        def close() -> None:
            cost = current.repair.finish()
            last = current.final()
            rows.extend([(conv_id, *current.report(cost))] if reports else ((conv_id, *t) for t in last))

        def batch_of() -> pa.RecordBatch:
            arrays = [pa.array(v, kinds if k == 0 else None) for k, v in enumerate(zip(*rows))]
            rows.clear()
            return pa.RecordBatch.from_arrays(arrays, names)

        for batch in batches:
            kinds = batch.column("conv_id").type
            for key_value, *turn in zip(*(batch.column(c).to_pylist() for c in columns)):
                if current is None or key_value != conv_id:
                    if current is not None:
                        close()
                    current, conv_id = Conversation(), key_value
                kept = current.add(*turn)
                if not reports:
                    rows.extend((conv_id, *t) for t in kept)
            if rows:
                yield batch_of()
        if current is not None:
            close()
            if rows:
                yield batch_of()
    return turns.mapInArrow(run, f"conv_id {key}, {schema}")


def repair_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """The turns of every conversation after its repair: ``conv_id, place, edit, role, text``.

    Blank turns and those that repeat an earlier role and text go.  Others are kept (``edit`` K),
    given to the other role (R) or deleted, and empty turns are inserted (I), whatever costs
    least; of equally cheap ways, the one whose letters come first.

    Turns are ordered by ``turn_col``, nulls first, then by role and text.  Null roles and texts
    count as empty, and rows with a null id as one conversation; other columns are ignored.  A
    conversation of which nothing is left has no row.  A long one is read by one task as a stream.
    """
    return _stream(ordered_turns(turns, id_col, turn_col, role_col, text_col),
                   "place long, edit string, role string, text string", reports=False)


def repair_reports(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                   text_col: str = "text") -> DataFrame:
    """What was wrong with each conversation and what ``repair_conversations`` does to it.

    Returns ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256``:
    missing turn numbers, turns by their first fault, neighbours whose roles may not follow each
    other, the cost and letters of all edits, and the SHA-256 of the repaired turns, written as
    ``role:text`` and joined by line breaks.
    """
    return _stream(ordered_turns(turns, id_col, turn_col, role_col, text_col),
                   "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string",
                   reports=True)
