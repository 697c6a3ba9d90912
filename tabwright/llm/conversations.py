"""Repair of damaged conversations with the fewest and cheapest edits.

A sound conversation is an optional system turn followed by pairs of a user's and
an assistant's turn.  Every turn can be kept, given to the other side (reroled)
or deleted, and empty turns can be inserted.  The cheapest edits are a shortest path through
the turns with four states (nothing yet, after system, after user, after assistant),
so a Viterbi search keeps one survivor per state.

Survivors share a tree of back pointers that count their references.  As soon as
all survivors descend from one node, the edits up to it are final and leave
the tree, so a conversation of any length needs memory only for its undecided end.
Among equally cheap repairs the one whose edit letters (D, I, K, R) come first in the
alphabet wins.  Survivors carry their alphabetical rank, which stands for the comparison of
their whole undecided edits: after the same turns no survivor's letters begin another's.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabwright.llm.common import limit_batches

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
#: Added for a turn that stays although its text is cut off.
TRUNCATED_COST = 5

NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: State after a turn of the given role follows a state; anything else is not allowed.
FOLLOWS = {
    (NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT,
}
#: The side whose turn it is, and the number of inserted turns that would complete the conversation.
NEXT_SIDE = {NOTHING: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
TO_COMPLETE = {NOTHING: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}
SIDES = {"u": "user", "a": "assistant"}
#: From any state, the edits planned from another one can be followed for at most this much more.
DETOUR = 10
#: Edits that wait in the tree before it is searched for a common ancestor.
PATIENCE = 64

NO_FAULT, BLANK, DUPLICATE, TRUNCATED = None, "blank", "duplicate", "truncated"


class Edit:
    """A node of the back pointer tree: one edit, the one before it, and how many edits and survivors refer to it."""

    __slots__ = ("before", "letter", "role", "row", "references")

    def __init__(self, before: Edit | None, letter: str, role: str | None, row: tuple | None):
        self.before, self.letter, self.role, self.row, self.references = before, letter, role, row, 0
        if before is not None:
            before.references += 1


def release(edit: Edit | None) -> None:
    """Drop a survivor's reference, and every edit that nothing refers to any more."""
    while edit is not None:
        edit.references -= 1
        if edit.references:
            return
        dropped, edit = edit, edit.before
        dropped.before = None


class Repair:
    """The search through one conversation; turns go in one by one, edits come out once they are final."""

    def __init__(self) -> None:
        self.root = Edit(None, "", None, None)
        self.root.references = 2  # its survivor, and itself, so that it is never dropped
        # Per state: cost, rank among the survivors, last edit.
        self.survivors: dict[int, tuple[int, int, Edit]] = {NOTHING: (0, 0, self.root)}
        self.waiting, self.patience = 0, PATIENCE

    def add(self, row: tuple, role: str, fault: str | None) -> list[Edit]:
        """Take in a turn and return the edits that this makes final."""
        best: dict[int, tuple] = {}

        def offer(state: int, cost: int, rank: int, letters: str, start: int) -> None:
            if state not in best or (cost, rank, letters) < best[state][:3]:
                best[state] = (cost, rank, letters, start)

        stay = TRUNCATED_COST if fault == TRUNCATED else 0
        for state, (cost, rank, _) in self.survivors.items():
            offer(state, cost + COST[DELETE], rank, DELETE, state)
            if fault in (BLANK, DUPLICATE):
                continue
            # Either the turn comes next, or one is inserted before it.  More than one never pays.
            for letters, at, paid in (("", state, 0), (INSERT, FOLLOWS[state, NEXT_SIDE[state]], COST[INSERT])):
                if (at, role[:1]) in FOLLOWS:
                    offer(FOLLOWS[at, role[:1]], cost + paid + stay, rank, letters + KEEP, state)
                offer(FOLLOWS[at, NEXT_SIDE[at]], cost + paid + stay + COST[REROLE], rank, letters + REROLE, state)

        limit = min(b[0] for b in best.values()) + DETOUR
        ranked = sorted((rank, letters, state) for state, (cost, rank, letters, _) in best.items() if cost <= limit)
        after = {}
        for place, (_, letters, state) in enumerate(ranked):
            cost, _, _, start = best[state]
            last = self.survivors[start][2]
            if letters[0] == INSERT:
                last = Edit(last, INSERT, SIDES[NEXT_SIDE[start]], None)
                start = FOLLOWS[start, NEXT_SIDE[start]]
            new_role = {KEEP: role, REROLE: SIDES[NEXT_SIDE[start]], DELETE: None}[letters[-1]]
            last = Edit(last, letters[-1], new_role, row)
            last.references += 1
            after[state] = (cost, place, last)
        for _, _, last in self.survivors.values():
            release(last)
        self.survivors = after
        self.waiting += 1
        return self._settled() if self.waiting >= self.patience else []

    def _settled(self) -> list[Edit]:
        """Take out the edits that all survivors share."""
        path, at = [], next(iter(self.survivors.values()))[2]
        while at is not self.root:
            path.append(at)
            at = at.before
        path.reverse()
        # The root also refers to itself; every later node has one reference as long as only one edit follows.
        shared = 0
        while shared < len(path) - 1 and (self.root.references == 2 if shared == 0 else path[shared - 1].references == 1):
            shared += 1
        if shared:
            self.root = path[shared - 1]
            self.root.references += 1
            self.root.before = None
        self.waiting = len(path) - shared
        # A tree that does not settle is searched again only when it has doubled.
        self.patience = max(PATIENCE, 2 * self.waiting)
        return path[:shared]

    def finish(self) -> list[Edit]:
        """The remaining edits of the cheapest complete conversation."""
        ends = [(cost + TO_COMPLETE[state] * COST[INSERT], rank, state) for state, (cost, rank, _) in self.survivors.items()]
        state = min(ends)[2]
        last = self.survivors[state][2]
        for _ in range(TO_COMPLETE[state]):
            last = Edit(last, INSERT, SIDES[NEXT_SIDE[state]], None)
            state = FOLLOWS[state, NEXT_SIDE[state]]
        path = []
        while last is not self.root:
            path.append(last)
            last = last.before
        return path[::-1]


def fault_of(text: Column, earlier: Column) -> Column:
    """First fault of a turn: no visible character, an equal turn earlier, or no closing mark at the end of its last word."""
    closed = text.rlike(r"[.!?][\x20\x09-\x0D]*\z")
    return F.when(~text.rlike(r"[^\x20\x09-\x0D]"), BLANK).when(earlier, DUPLICATE).when(~closed, TRUNCATED)


def repair_turns(turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text") -> DataFrame:
    """The cheapest edits of every conversation, one row per edit.

    Turns follow their number, null numbers first; turns that share one follow role and
    text.  Null roles and texts count as one blank.  Columns: ``conv_id``, ``position`` (from 0 in each
    conversation), ``edit`` (K, R, D or I), ``fault`` (blank, duplicate, truncated or null), ``turn``,
    ``old_role``, ``role`` (null if deleted) and ``text``.  Inserted turns are empty and have no turn and old role.
    Rows that share a null id form one conversation, other columns are ignored, and an
    empty table gives none.

    A conversation is read by one task as a stream, since its repair is a sequence; only the undecided end is in memory.
    That end is short unless every turn needs an edit and two equally cheap repairs stay open throughout.
    """
    limit_batches(turns.sparkSession)
    blank = F.lit(" ")
    rows = turns.select(
        F.col(id_column).alias("conv_id"), F.col(turn_column).cast("bigint").alias("turn"),
        F.coalesce(F.col(role_column), blank).alias("role"), F.coalesce(F.col(text_column), blank).alias("text"),
    )
    # One shuffle serves both the search for equal turns and the repair.
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    known = rows.repartition("conv_id").withColumn("earlier", F.row_number().over(same) > 1)
    ordered = known.withColumn("fault", fault_of(F.col("text"), F.col("earlier"))).drop("earlier").sortWithinPartitions("conv_id", "turn", "role", "text")

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, search, positions, out = object(), None, count(), []

        def put(edits: list[Edit]) -> None:
            for e in edits:
                turn, old, text, fault = e.row or (None, None, "", None)
                out.append((current, next(positions), e.letter, fault, turn, old, e.role, text))

        def packed() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), schema.types)], schema=schema)
            out.clear()
            return batch

        for batch in batches:
            schema = pa.schema([("conv_id", batch.schema.field("conv_id").type), ("position", pa.int64()), ("edit", pa.string()), ("fault", pa.string()),
                                ("turn", pa.int64()), ("old_role", pa.string()), ("role", pa.string()), ("text", pa.string())])
            for conv, turn, role, text, fault in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text", "fault"))):
                if conv != current:
                    if search:
                        put(search.finish())
                    current, search, positions = conv, Repair(), count()
                put(search.add((turn, role, text, fault), role, fault))
            if out:
                yield packed()
        if search:
            put(search.finish())
            yield packed()

    id_type = rows.schema["conv_id"].dataType.simpleString()
    return ordered.mapInArrow(repair, f"conv_id {id_type}, position bigint, edit string, fault string, turn bigint, old_role string, role string, text string")


def repair_report(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """Per conversation of ``ids``: missing turn numbers, faults, cost, edit letters and digest of the repaired conversation.

    ``illegal`` counts neighbouring turns whose roles cannot follow each other.  Conversations without turns have zeros.
    """
    edits = repair_turns(turns)
    was_there = F.col("edit") != INSERT
    stays = (F.col("edit") != DELETE) & was_there & F.col("fault").eqNullSafe(TRUNCATED)
    price = F.create_map(*[F.lit(x) for pair in COST.items() for x in pair])[F.col("edit")] + F.when(stays, TRUNCATED_COST).otherwise(0)
    faults = [F.count_if(F.col("fault").eqNullSafe(f)).alias(f) for f in (BLANK, DUPLICATE, TRUNCATED)]
    per_conversation = edits.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *faults,
        F.sum(price).alias("cost"),
        F.array_sort(F.collect_list(F.struct("position", "edit", F.when(was_there, F.substring("old_role", 1, 1)).alias("initial"),
                                             F.when(F.col("edit") != DELETE, F.concat("role", F.lit(":"), "text")).alias("line")))).alias("edits"),
    )
    initials = F.filter("edits.initial", lambda i: i.isNotNull())
    pairs = F.transform(initials, lambda i, at: F.when(at > 0, F.concat(F.get(F.col("initials"), at - 1), i)))
    illegal = F.size(F.filter(pairs, lambda p: p.isNotNull() & ~p.isin("su", "ua", "au")))
    reported = per_conversation.withColumn("initials", initials).select(
        F.col("conv_id").alias("_id"), "gaps", BLANK, DUPLICATE, TRUNCATED, illegal.alias("illegal"), "cost",
        F.array_join("edits.edit", "").alias("audit"), F.array_join("edits.line", "\n").alias("repaired"),
    )
    joined = ids.select("conv_id").distinct().join(reported, F.col("conv_id").eqNullSafe(F.col("_id")), "left")
    counts = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost")]
    return joined.select("conv_id", *counts, F.coalesce("audit", F.lit("")).alias("audit"), F.sha2(F.coalesce("repaired", F.lit("")), 256).alias("repaired_sha256"))
