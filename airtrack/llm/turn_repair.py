"""Repairing the turn structure of conversations with the cheapest edits.

A conversation should be an optional system turn and then pairs of a user's and an assistant's turn.  A Viterbi search
over what has been written so far (nothing, a system turn, a user's turn, a whole pair) finds the cheapest edits.  Its
survivors share a tree of backpointers with reference counts: once all survivors descend from one node, the edits up to
there can't change any more and are handed on, and branches that no survivor needs are freed.  So a conversation
of any length streams through, and only what is still open waits in memory.

Of equally cheap repairs the one whose edits spell the least string wins.  Each survivor keeps its rank by its complete
open string; no open string begins another, since each ends with the edit of the same row, so comparing ranks and then
the newest edits compares the whole strings.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtrack.llm.rows import stored

RELABEL, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5

# States: nothing yet, after a system turn, after a user's turn, after a whole pair.
EMPTY, SYSTEM, USER, PAIR = range(4)
FOLLOWS = {(EMPTY, "s"): SYSTEM, (EMPTY, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): PAIR, (PAIR, "u"): USER}
ROLES = {"u": "user", "a": "assistant"}
# Turns to insert after the last row to make the whole complete.
COMPLETING = {EMPTY: "", SYSTEM: "ua", USER: "a", PAIR: ""}

# Two inserted turns and a deletion let any survivor follow whatever another one does later, so one that costs more than
# that above the cheapest can't win.
MARGIN = 2 * INSERT + DELETE

BLANK, DUPLICATE, CUT = "blank", "duplicate", "truncated"
EDITS = "edit string, role string, text string, fault string, old_role string, turn long"
BATCH = 2048


@dataclass(slots=True)
class Node:
    """Edits of one row with the inserted turns before it; ``uses`` counts children and survivors."""

    parent: Node | None
    edits: str
    roles: tuple[str | None, ...]
    row: int
    uses: int = 0


@lru_cache(maxsize=1024)
def _moves(state: int, initial: str, deleted: bool, truncated: bool) -> tuple[tuple[int, int, str, tuple], ...]:
    """(cost, next state, edits, roles) of all ways to take one row, after up to two inserted turns."""
    out = []
    for inserts in range(3):
        at, roles = state, []
        for _ in range(inserts):
            role = "a" if at == USER else "u"
            at = FOLLOWS[at, role]
            roles.append(ROLES[role])
        spent, before = INSERT * inserts, "I" * inserts
        out.append((spent + DELETE, at, before + "D", (*roles, None)))
        if deleted:
            continue
        spent += TRUNCATED if truncated else 0
        if (at, initial) in FOLLOWS:
            out.append((spent, FOLLOWS[at, initial], before + "K", (*roles, None)))
        for role, name in ROLES.items():
            if role != initial and (at, role) in FOLLOWS:
                out.append((spent + RELABEL, FOLLOWS[at, role], before + "R", (*roles, name)))
    return tuple(out)


class Repair:
    """The search over one conversation; ``add`` and ``end`` return the edits that have become final.

    An edit is (letter, role, row): ``K``eep, ``R``elabel, ``D``elete or ``I``nsert, the role written if it isn't the
    row's own, and the row's number, None for an inserted turn.
    """

    def __init__(self):
        self.root = Node(None, "", (), -1, 1)
        # Of each state its cost and node, in the order of the survivors' open strings.
        self.survivors: dict[int, tuple[int, Node]] = {EMPTY: (0, self.root)}
        self.rows = 0
        self.cost = 0

    def add(self, initial: str, fault: str | None) -> list[tuple[str, str | None, int | None]]:
        best: dict[int, tuple] = {}
        for rank, (state, (cost, node)) in enumerate(self.survivors.items()):
            for more, to, edits, roles in _moves(state, initial, fault in (BLANK, DUPLICATE), fault == CUT):
                now = (cost + more, rank, edits, roles, node)
                if to not in best or now[:3] < best[to][:3]:
                    best[to] = now
        limit = min(found[0] for found in best.values()) + MARGIN
        left, self.survivors = self.survivors, {}
        for state, (cost, _, edits, roles, node) in sorted(best.items(), key=lambda found: found[1][1:3]):
            if cost <= limit:
                node.uses += 1
                self.survivors[state] = (cost, Node(node, edits, roles, self.rows, 1))
        for _, node in left.values():
            self._release(node)
        self.rows += 1
        return self._final()

    def _release(self, node: Node | None) -> None:
        while node is not None:
            node.uses -= 1
            if node.uses:
                return
            node.parent, node = None, node.parent

    def _final(self) -> list[tuple[str, str | None, int | None]]:
        """Edits between the root and the survivors' nearest common ancestor, which becomes the root."""
        if self.root.uses > 1:
            return []
        path, node = [], next(iter(self.survivors.values()))[1]
        while node is not self.root and node is not None:
            path.append(node)
            node = node.parent
        out = []
        for node in reversed(path):
            out += self._edits(node)
            self.root = node
            node.parent = None
            if node.uses > 1 or any(last is node for _, last in self.survivors.values()):
                break
        return out

    @staticmethod
    def _edits(node: Node) -> list[tuple[str, str | None, int | None]]:
        return [(edit, role, None if edit == "I" else node.row) for edit, role in zip(node.edits, node.roles)]

    def end(self) -> list[tuple[str, str | None, int | None]]:
        """The rest of the cheapest repair; ``cost`` then holds its whole cost."""
        ends = [
            (cost + INSERT * len(COMPLETING[state]), rank, state, node)
            for rank, (state, (cost, node)) in enumerate(self.survivors.items())
        ]
        self.cost, _, state, node = min(ends, key=lambda end: end[:2])
        path = []
        while node is not self.root:
            path.append(node)
            node = node.parent
        out = [edit for node in reversed(path) for edit in self._edits(node)]
        return out + [("I", ROLES[role], None) for role in COMPLETING[state]]


def _initial(role: str) -> str:
    return role[0] if role[:1] in ("s", "u", "a") else " "


def _columns(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns])


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    waiting = []
    for row in rows:
        waiting.append(row)
        if len(waiting) == BATCH:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*waiting), schema)], schema=schema)
            waiting = []
    if waiting:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*waiting), schema)], schema=schema)


def _edited(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Edits of sorted (conversation, turn, role, text, fault) rows."""
    repair, conversation, before, waiting = None, None, None, {}

    def written(edits):
        for edit, role, row in edits:
            if row is None:
                yield conversation, edit, role, "", None, None, None
                continue
            turn, old, text, fault = waiting.pop(row)
            yield conversation, edit, None if edit == "D" else role or old, None if edit == "D" else text, fault, old, turn

    for own, turn, role, text, fault in rows:
        if repair is None or own != conversation:
            if repair is not None:
                yield from written(repair.end())
            repair, conversation, before = Repair(), own, None
        if fault != BLANK and (turn, role, text) == before:
            fault = DUPLICATE
        before = turn, role, text
        waiting[repair.rows] = turn, role, text, fault
        yield from written(repair.add(_initial(role), fault))
    if repair is not None:
        yield from written(repair.end())


def repair_turns(rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text") -> DataFrame:
    """The edits that repair each conversation, in order: one row per turn kept, relabelled, deleted or inserted.

    Columns: the conversation, ``edit`` (``K``, ``R``, ``D`` or ``I``), the repaired turn's ``role`` and ``text`` (null
    if deleted, an empty text if inserted), and of the turn before repair its first ``fault``, ``old_role`` and
    ``turn``.  A turn is ``blank`` without any character but white space, ``duplicate`` if its role and text stood
    earlier in the conversation, ``truncated`` if it doesn't end in ``.``, ``!`` or ``?``.  Blank and duplicate turns
    are always deleted.  A null role or text counts as one space.  Turns go by number, nulls first, then by role and
    text; a null conversation is one of its own.  An empty table gives no edits.  Other columns are ignored.

    A conversation is streamed through one task, since each edit depends on all before it.  Turns wait in memory only
    while their edits are open: some dozens as a rule, but all turns of a conversation that has one role throughout.
    Rows of a conversation lie together in one partition of the result, in order.  Needs a shared checkpoint folder.
    """
    space = F.lit(" ")
    known = rows.select(
        F.col(conversation).alias("_of"), F.col(turn).cast("long").alias("_turn"),
        F.coalesce(F.col(role), space).alias("_role"), F.coalesce(F.col(text), space).alias("_text"),
    ).withColumn("_print", F.sha2(F.concat_ws(":", "_role", "_text"), 256))
    place = F.struct(F.col("_turn").isNotNull(), F.col("_turn"))
    repeated = stored(
        known.groupBy("_of", "_print").agg(F.min(place).alias("_first"), F.count("*").alias("_times"))
        .where("_times > 1").select(F.col("_of").alias("_of2"), F.col("_print").alias("_print2"), "_first"), "repeated-turns",
    )
    same = F.col("_of").eqNullSafe(F.col("_of2")) & (F.col("_print") == F.col("_print2"))
    last = F.right(F.rtrim("_text", F.lit(" \t\n\x0b\f\r")), F.lit(1))
    fault = (
        F.when(last == "", BLANK).when(place > F.col("_first"), DUPLICATE).when(~last.isin(".", "!", "?"), CUT)
    )
    ordered = (
        known.join(repeated, same, "left").select("_of", "_turn", "_role", "_text", fault.alias("_fault"))
        .repartition("_of").sortWithinPartitions(F.col("_of"), F.col("_turn").asc_nulls_first(), "_role", "_text")
    )
    kind = rows.schema[conversation].dataType.simpleString()

    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        schema = pa.schema([(conversation, first.schema.field(0).type), ("edit", pa.string()), ("role", pa.string()),
                            ("text", pa.string()), ("fault", pa.string()), ("old_role", pa.string()), ("turn", pa.int64())])

        def every():
            yield first
            yield from batches

        yield from _batches(_edited(_columns(every())), schema)

    return ordered.mapInArrow(edited, f"`{conversation}` {kind}, {EDITS}")


SUMMARY = (
    ("gaps", pa.int64()), ("blank", pa.int64()), ("duplicate", pa.int64()), ("truncated", pa.int64()),
    ("illegal", pa.int64()), ("cost", pa.int64()), ("audit", pa.string()), ("repaired_sha256", pa.string()),
)


class Summary:
    """Counts and digests of one conversation, taken from its edits as they pass."""

    def __init__(self):
        self.first = self.last = None
        self.turns = self.illegal = self.cost = 0
        self.faults = dict.fromkeys((BLANK, DUPLICATE, CUT), 0)
        self.before = None
        self.audit: list[str] = []
        self.text = hashlib.sha256()
        self.empty = True

    def add(self, edit, role, text, fault, old_role, turn) -> None:
        self.audit.append(edit)
        self.cost += {"K": 0, "R": RELABEL, "D": DELETE, "I": INSERT}[edit]
        if edit != "D":
            self.cost += TRUNCATED if fault == CUT else 0
            self.text.update(("" if self.empty else "\n").encode() + f"{role}:{text}".encode())
            self.empty = False
        if edit == "I":
            return
        if fault:
            self.faults[fault] += 1
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last = turn
            self.turns += 1
        pair, self.before = (self.before, old_role[:1]), old_role[:1]
        self.illegal += pair[0] is not None and pair not in (("s", "u"), ("u", "a"), ("a", "u"))

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return (gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.text.hexdigest())


def summarise_repairs(edits: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_turns``' result, which must come straight from there.

    ``gaps`` counts turn numbers missing between the first and the last, ``blank``, ``duplicate`` and ``truncated`` the
    faults, ``illegal`` neighbouring turns whose roles don't follow each other.  ``cost`` is the repair's cost,
    ``audit`` its edits' letters, and ``repaired_sha256`` the digest of its ``role:text`` lines.
    """
    name, kind = edits.schema[0].name, edits.schema[0].dataType.simpleString()

    def summarised(rows: Iterator[tuple]) -> Iterator[tuple]:
        current, of = None, None
        for conversation, *edit in rows:
            if current is None or conversation != of:
                if current is not None:
                    yield of, *current.row()
                current, of = Summary(), conversation
            current.add(*edit)
        if current is not None:
            yield of, *current.row()

    def folded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        schema = pa.schema([(name, first.schema.field(0).type), *SUMMARY])

        def every():
            yield first
            yield from batches

        yield from _batches(summarised(_columns(every())), schema)

    return edits.mapInArrow(
        folded, f"`{name}` {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
                "audit string, repaired_sha256 string"
    )
