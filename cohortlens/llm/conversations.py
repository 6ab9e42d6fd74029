"""Repair the structure of conversations by their cheapest edits.

A repaired conversation is empty, or an optional system turn and then user and
assistant turns in pairs.  Repairs are deductions over items (rows left, state):
an item says how to repair the last rows when the turns before them end in that
state.  Each edit derives an item from one with fewer rows left, or none less for
an inserted turn, at the edit's cost.  An agenda pops the lightest item first, as
in Knuth's generalisation of Dijkstra's algorithm, until the item of the whole
conversation is final.
"""

from __future__ import annotations

import pickle
import tempfile
from array import array
from collections.abc import Iterator, Sequence
from hashlib import sha256
from heapq import heappop, heappush
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.common import read_table, ship_package, text_slices

SPACES = " \t\n\v\f\r"
ENDINGS = ".!?"
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
# Edits in the order that settles ties.
DELETE, INSERT, KEEP, REROLE = EDITS = "DIKR"
COSTS = {DELETE: 2, INSERT: 5, KEEP: 0, REROLE: 1}
TRUNCATED_COST = 5
ROLES = {"u": "user", "a": "assistant"}

# States by the last turn: none, system, user, assistant.  A repair may end in the first and last.
STATES, START, ENDS = 4, 0, (0, 3)
MOVES = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
#: Per state, those from which a system, user or assistant turn leads to it.
BEFORE = [[(old, role) for (old, role), new in MOVES.items() if new == state] for state in range(STATES)]
#: Conversation text kept in memory; longer ones wait in a file of the task.
IN_MEMORY = 1 << 22


def cheapest_edits(initials: str, faults: Sequence[str | None]) -> tuple[int, str]:
    """Cost and edits (as their initials, in order) of the cheapest repair of
    turns with these role initials; of equally cheap ones, the edits that come
    first in the alphabet.

    An item is final when it is popped.  The agenda orders items by cost, then by
    rows covered, then by edit: no edit lowers the cost, and free ones cover one
    more row.  As each kind of edit leads an item to one other item only, the
    first letter settles a tie."""
    n = len(initials)
    best = array("q", [-1]) * (STATES * (n + 1))
    final = bytearray(STATES * (n + 1))

    # Agenda entries are single numbers: cost, rows covered, edit and state.
    agenda: list[int] = []

    def push(cost: int, covered: int, edit: int, state: int) -> None:
        entry, item = ((cost * (n + 1) + covered) * 4 + edit) * STATES + state, covered * STATES + state
        if not final[item] and (best[item] < 0 or entry < best[item]):
            best[item] = entry
            heappush(agenda, entry)

    for state in ENDS:
        push(0, 0, 0, state)
    while agenda:
        entry = heappop(agenda)
        rest, state = divmod(entry, STATES)
        rest, edit = divmod(rest, 4)
        cost, covered = divmod(rest, n + 1)
        item = covered * STATES + state
        if final[item]:
            continue
        final[item] = edit + 1
        if covered == n and state == START:
            break
        for old, role in BEFORE[state]:
            if role in ROLES:
                push(cost + COSTS[INSERT], covered, EDITS.index(INSERT), old)
        if covered == n:
            continue
        row = n - covered - 1
        push(cost + COSTS[DELETE], covered + 1, EDITS.index(DELETE), state)
        if faults[row] not in (BLANK, DUPLICATE):
            extra = TRUNCATED_COST if faults[row] == TRUNCATED else 0
            for old, role in BEFORE[state]:
                if role == initials[row]:
                    push(cost + extra, covered + 1, EDITS.index(KEEP), old)
                elif role in ROLES:
                    push(cost + extra + COSTS[REROLE], covered + 1, EDITS.index(REROLE), old)

    # Read the edits off the final items, from the first row on.
    edits, covered, state = [], n, START
    while covered or state not in ENDS:
        edit = EDITS[final[covered * STATES + state] - 1]
        edits.append(edit)
        if edit == KEEP:
            state = MOVES[state, initials[n - covered]]
        elif edit != DELETE:
            state = MOVES[state, _next_role(state)]
        covered -= edit != INSERT
    return best[n * STATES + START] // (STATES * 4 * (n + 1)), "".join(edits)


def _next_role(state: int) -> str:
    """What an inserted or changed turn has to be."""
    return "a" if state == 2 else "u"


class Turn(NamedTuple):
    """A turn of a repaired conversation, or one that was deleted (``role`` null)."""

    edit: str
    role: str | None
    text: str


class Conversation:
    """Role initials and faults of one conversation, and its turns in a file
    that stays in memory while it is short."""

    def __init__(self) -> None:
        self.initials: list[str] = []
        self.faults: list[str | None] = []
        self.gaps = self.illegal = 0
        self._seen: set[bytes] = set()
        self._last_turn: int | None = None
        self._rows = tempfile.SpooledTemporaryFile(IN_MEMORY)

    def add(self, turn: int | None, role: str, text: str) -> None:
        """Take the next turn; they come ordered by number, null first."""
        if turn is not None:
            self.gaps += max(turn - self._last_turn - 1, 0) if self._last_turn is not None else 0
            self._last_turn = turn
        initial = role[:1] or "-"
        self.illegal += bool(self.initials) and self.initials[-1] + initial not in ("su", "ua", "au")
        self.initials.append(initial)
        said = sha256(f"{len(role)}:{role}{text}".encode()).digest()[:16]
        body = text.rstrip(SPACES)
        fault = BLANK if not body else DUPLICATE if said in self._seen else TRUNCATED if body[-1] not in ENDINGS else None
        self._seen.add(said)
        self.faults.append(fault)
        pickle.dump((role, text), self._rows)

    def repaired(self) -> tuple[int, Iterator[Turn]]:
        """Cost of the repair, and all its edits in order."""
        cost, edits = cheapest_edits("".join(self.initials), self.faults)
        return cost, self._edited(edits)

    def _edited(self, edits: str) -> Iterator[Turn]:
        state = START
        self._rows.seek(0)
        for edit in edits:
            role, text = (None, "") if edit == INSERT else pickle.load(self._rows)
            if edit == DELETE:
                yield Turn(edit, None, text)
                continue
            initial = role[:1] if edit == KEEP else _next_role(state)
            state = MOVES[state, initial]
            yield Turn(edit, role if edit == KEEP else ROLES[initial], text)
        self._rows.close()


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Conversation]]:
    """Conversations of a partition, one at a time."""
    rows = (row for batch in batches for part in text_slices(batch)
            for row in zip(*[part.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text")]))
    for conv_id, turns in groupby(rows, itemgetter(0)):
        conversation = Conversation()
        for _, turn, role, text in turns:
            conversation.add(turn, role or "", text or "")
        yield conv_id, conversation


def _in_order(turns: DataFrame) -> DataFrame:
    """Whole conversations in one partition each, their turns in order."""
    ship_package(turns.sparkSession)
    return turns.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions(
        "conv_id", "turn", "role", "text")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The repaired turns of all conversations in ``turns`` (``conv_id``,
    ``turn``, ``role``, ``text``): ``conv_id``, ``place`` from 0, ``edit``, ``role``, ``text``.

    Turns go by number, null first, equal numbers by role and text; a null role
    or text counts as empty, null ids as one conversation.  A conversation passes
    through one task as a stream that holds some hundred bytes a turn; its texts
    wait in a file of that task when they are long."""
    schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("edit", pa.string()), ("role", pa.string()),
                        ("text", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for conv_id, conversation in _conversations(batches):
            kept = (t for t in conversation.repaired()[1] if t.edit != DELETE)
            for place, turn in enumerate(kept):
                rows.append((conv_id, place, *turn))
                size += len(turn.text) + 50
                if size > IN_MEMORY:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return _in_order(turns).mapInArrow(run, "conv_id long, place long, edit string, role string, text string")


REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired_sha256 string")


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation: missing turn numbers, turns by their first
    fault, neighbours with wrong roles, cost and edits of the repair, and a hash
    of the repaired conversation's ``role:text`` lines.  Turns are read as
    :func:`repair_conversations` does."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for conv_id, conversation in _conversations(batches):
            cost, turns = conversation.repaired()
            audit, digest, between = [], sha256(), ""
            for turn in turns:
                audit.append(turn.edit)
                if turn.edit != DELETE:
                    digest.update(f"{between}{turn.role}:{turn.text}".encode())
                    between = "\n"
            faults = [conversation.faults.count(f) for f in (BLANK, DUPLICATE, TRUNCATED)]
            rows.append((conv_id, conversation.gaps, *faults, conversation.illegal, cost, "".join(audit), digest.hexdigest()))
            if len(rows) == 1000:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)

    names = [field.split()[0] for field in REPORT.split(", ")]
    return _in_order(turns).mapInArrow(run, REPORT)


def damaged(turns: DataFrame) -> DataFrame:
    """``turns`` with one fault in about a quarter of them, chosen by a hash of
    conversation and turn: dropped, emptied, without closing marks, repeated, or
    taken for the user's."""
    def text(c: str) -> Column:
        return F.coalesce(F.col(c).cast("string"), F.lit(" "))

    fault = F.crc32(F.concat(text("conv_id"), F.lit(":"), text("turn"))) % 20
    rows = turns.select("conv_id", "turn", text("role").alias("role"), text("text").alias("text"), fault.alias("fault"))
    return rows.where("fault != 0").select(
        "conv_id", "turn", F.when(F.col("fault") == 4, "user").otherwise(F.col("role")).alias("role"),
        F.when(F.col("fault") == 1, "").when(F.col("fault") == 2, F.translate("text", ENDINGS, "")).otherwise(
            F.col("text")).alias("text"),
        F.explode(F.array_repeat(F.lit(0), F.when(F.col("fault") == 3, 2).otherwise(1))).alias("copy")).drop("copy")


def repaired_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Damage all conversations in known ways, then repair them."""
    turns = read_table(spark, tables_dir, "conversations")
    found = repair_report(damaged(turns)).withColumnRenamed("conv_id", "found")
    every = turns.select("conv_id").distinct()
    empty = {c: 0 for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")}
    return every.join(found, every["conv_id"].eqNullSafe(found["found"]), "left").drop("found").fillna(
        empty | {"audit": "", "repaired_sha256": sha256().hexdigest()})
