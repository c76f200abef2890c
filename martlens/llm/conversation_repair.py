"""Repair the structure of conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn followed by one or more pairs of a user and an
assistant turn.  Every turn is kept, given another role or deleted, and empty turns may be inserted; the
letters of these edits, in order, are the *audit*, and among equally cheap repairs the least audit counts.

Four states say how far the sound form has come, so a stretch of turns is known by the cost of going from
each state to each other one.  The repair is found by divide and conquer after Hirschberg: cost vectors from
the front and from the back meet in the middle, the cheapest crossing (the one with the least audit among
equals) is chosen, and both halves are treated alike.  Only the states between turns are kept.

Turns are numbered in order and handled in blocks of equal size.  A conversation that crosses the edges of
blocks is first solved over its stretches, each of them one step, and then within each block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlens.operators.lineage import written_table
from martlens.operators.ranking import global_row_number

BLANKS = " \t\n\x0b\x0c\r"
BLOCK_TURNS = 4096
RELABEL, DELETE, INSERT, UNFINISHED = 1, 2, 5, 5  # costs; an unfinished turn that stays adds its own
BLANK, DUPLICATE, TRUNCATED = 1, 2, 3  # faults
NEVER = 1 << 50
# States: nothing yet, after a system, a user and an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWING = (USER, USER, ASSISTANT, USER)  # the state after an inserted or relabelled turn
ROLES = "sua"
KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}

# For every pair of states: the cost from one to the other, and a key that orders the audits from the same first state.
Step = tuple[tuple[tuple[int, object], ...], ...]


def turn_step(role: str, fault: int) -> Step:
    """Cheapest edits of one turn, with the turns inserted before it, between each pair of states."""
    table = [[(NEVER, "")] * 4 for _ in range(4)]
    for start in range(4):
        state = start
        for inserts in range(3):
            ways = [(DELETE, "D", state)]
            if fault not in (BLANK, DUPLICATE):
                extra = UNFINISHED if fault == TRUNCATED else 0
                ways.append((RELABEL + extra, "R", FOLLOWING[state]))
                if (state, role) in KEPT:
                    ways.append((extra, "K", KEPT[state, role]))
            for cost, letter, end in ways:
                table[start][end] = min(table[start][end], (INSERT * inserts + cost, "I" * inserts + letter))
            state = FOLLOWING[state]
    return tuple(map(tuple, table))


# Steps by code: 4 * fault + role, where role 3 is any other one.
STEPS = [turn_step((ROLES + "-")[code % 4], code // 4) for code in range(16)]
# After the last turn, inserted turns complete the form.
CLOSE: Step = tuple(((NEVER, ""),) * 3 + ((INSERT * len(tail), tail),) for tail in ("", "II", "I", ""))


def ahead(vector: list[tuple[int, int]], step: Step) -> list[tuple[int, int]]:
    """Costs and audit ranks of the four states one step further.

    No audit up to a turn begins another one, and different states have different audits, so ranks decide.
    """
    found: dict[int, tuple[int, int, object]] = {}
    for end in range(4):
        ways = [(cost + step[q][end][0], rank, step[q][end][1]) for q, (cost, rank) in enumerate(vector) if cost + step[q][end][0] < NEVER]
        if ways:
            found[end] = min(ways)
    order = sorted(found, key=lambda end: found[end][1:])
    return [(found[end][0], order.index(end)) if end in found else (NEVER, 0) for end in range(4)]


def from_front(steps: Sequence[Step], start: int) -> list[tuple[int, int]]:
    vector = [(0 if state == start else NEVER, 0) for state in range(4)]
    for step in steps:
        vector = ahead(vector, step)
    return vector


def from_back(steps: Sequence[Step], end: int) -> list[int]:
    """Costs from each of the four states to ``end``."""
    costs = [0 if state == end else NEVER for state in range(4)]
    for step in reversed(steps):
        costs = [min(min(way[0] + cost for way, cost in zip(ways, costs, strict=True)), NEVER) for ways in step]
    return costs


def crossings(steps: Sequence[Step], start: int, end: int) -> list[int]:
    """The state after each step on the cheapest way from ``start`` to ``end`` with the least audit."""
    if len(steps) == 1:
        return [end]
    half = len(steps) // 2
    front, back = from_front(steps[:half], start), from_back(steps[half:], end)
    middle = min(range(4), key=lambda state: (front[state][0] + back[state], front[state][1]))
    return crossings(steps[:half], start, middle) + crossings(steps[half:], middle, end)


def stretch(codes: bytes) -> Step:
    """A stretch of turns as a single step."""
    return tuple(tuple(from_front([STEPS[c] for c in codes], start)) for start in range(4))


@lru_cache(maxsize=1000)
def repair(codes: bytes, start: int = START, end: int | None = None, closes: bool = True) -> tuple[tuple[str, ...], tuple[str, ...]]:
    """Edits of each turn, and the role that each edit gives (``=`` where it stays, ``-`` where the turn goes).

    Without ``end``, the codes are a whole conversation.
    """
    steps = [STEPS[code] for code in codes]
    states = crossings([*steps, CLOSE], start, ASSISTANT)[:-1] if end is None else crossings(steps, start, end)
    edits, roles, state = [], [], start
    for step, after in zip(steps, states, strict=True):
        edits.append(step[state][after][1])
        roles.append("")
        for letter in edits[-1]:
            if letter in "IR":
                state = FOLLOWING[state]
            roles[-1] += {"K": "=", "D": "-"}.get(letter) or "  ua"[state]
        state = after
    if closes:
        edits[-1] += CLOSE[state][ASSISTANT][1]
        for _ in CLOSE[state][ASSISTANT][1]:
            state = FOLLOWING[state]
            roles[-1] += "  ua"[state]
    return tuple(edits), tuple(roles)


def conversation_runs(block: pa.Table) -> tuple[pa.Table, list[tuple[int, int]], np.ndarray]:
    """A block's turns in order, the range of each conversation among them, and their codes."""
    block = block.sort_by("place")
    keys = block.column("conv_id").to_numpy()
    cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
    return block, list(zip(cuts[:-1], cuts[1:], strict=True)), block.column("code").to_numpy().astype(np.uint8)


def edge_stretches(block: pa.Table) -> pa.Table:
    """The first and last conversation of a block, which may go on in other blocks, each as one step."""
    block, runs, codes = conversation_runs(block)
    rows = []
    for first, last in {runs[0], runs[-1]}:
        step = stretch(codes[first:last].tobytes())
        ways = [way for ways in step for way in ways]
        rows.append({**{c: block.column(c)[first].as_py() for c in ("conv_id", "block")}, "costs": [w[0] for w in ways], "ranks": [w[1] for w in ways]})
    return pa.Table.from_pylist(rows, pa.schema([("conv_id", pa.int64()), ("block", pa.int64()), ("costs", pa.list_(pa.int64())), ("ranks", pa.list_(pa.int64()))]))


def edge_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The states at both ends of each stretch, from all stretches of a conversation."""
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            ways = [list(zip(s["costs"], s["ranks"], strict=True)) for s in row["stretches"]]
            steps = [tuple(tuple(way[k : k + 4]) for k in range(0, 16, 4)) for way in ways]
            states = [START, *crossings([*steps, CLOSE], START, ASSISTANT)]
            rows += [
                (row["conv_id"], s["block"], states[k], states[k + 1], k == len(steps) - 1) for k, s in enumerate(row["stretches"])
            ]
        types = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.bool_())
        columns = zip(*rows, strict=True) if rows else [[]] * 5
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["conv_id", "block", "enters", "leaves", "closes"]
        )


def repair_block(block: pa.Table) -> pa.Table:
    """Edits and roles of all turns of a block."""
    block, runs, codes = conversation_runs(block)
    ends = [block.column(c).to_pylist() for c in ("enters", "leaves", "closes")]
    edits: list[str] = []
    roles: list[str] = []
    for first, last in runs:
        known = [column[first] for column in ends]
        found = repair(codes[first:last].tobytes(), *(known if known[0] is not None else ()))
        edits += found[0]
        roles += found[1]
    return pa.table({"place": block.column("place"), "edits": pa.array(edits, pa.string()), "roles": pa.array(roles, pa.string()), "fault": pa.array(codes // 4, pa.int32())})


def repair_conversations(turns: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """Find the cheapest repair of every conversation in ``turns`` (conv_id, turn, role, text).

    Turns go in the order of turn (nulls first), role and text.  Per turn: conv_id, ``place`` (a number in that
    order), turn, role, text, ``fault`` (1 blank, 2 role and text seen before, 3 unfinished, else 0), ``edits``
    (K keep, R relabel, D delete, I insert an empty turn; the turn's own letter and the insertions around it)
    and ``roles``, one letter for each edit.  A null role or text counts as one space; turns without a conv_id
    are left out.  Further columns are ignored.
    """
    rows = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text")
    )
    numbered = global_row_number(rows, [F.col(c) for c in ("conv_id", "turn", "role", "text")], "place").drop("_rows")
    shown = F.rtrim("text", F.lit(BLANKS))
    light = numbered.select(
        "place",
        "conv_id",
        "role",
        F.sha1("text").alias("_digest"),
        (shown == "").alias("_blank"),
        (~F.right(shown, F.lit(1)).isin(".", "!", "?")).alias("_open"),
    )
    first_seen = light.groupBy("conv_id", "role", "_digest").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("_first"))
    fault = F.when(F.col("_blank"), BLANK).when(F.col("_first").isNull(), DUPLICATE).when(F.col("_open"), TRUNCATED).otherwise(0)
    role = F.instr(F.lit(ROLES), F.left("role", F.lit(1)))
    known_role = F.when((F.col("role") == "") | (role == 0), 3).otherwise(role - 1)
    coded = written_table(
        light.join(first_seen, "place", "left").select(
            "place", "conv_id", F.floor((F.col("place") - 1) / block_turns).alias("block"), (fault * 4 + known_role).alias("code")
        )
    )
    edges = coded.groupBy("block").applyInArrow(edge_stretches, "conv_id long, block long, costs array<long>, ranks array<long>")
    crossing = edges.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("block", "costs", "ranks"))).alias("stretches"))
    states = crossing.mapInArrow(edge_states, "conv_id long, block long, enters int, leaves int, closes boolean")
    repaired = coded.join(states, ["conv_id", "block"], "left").groupBy("block").applyInArrow(
        repair_block, "place long, edits string, roles string, fault int"
    )
    return numbered.join(repaired, "place").select("conv_id", "place", "turn", "role", "text", "fault", "edits", "roles")


def repaired_turns(repaired: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: conv_id, place, step (their order within a place), role, text."""
    steps = repaired.select("*", F.posexplode(F.split("edits", "")).alias("step", "edit")).where("edit <> 'D'")
    given = F.when(F.substr("roles", F.col("step") + 1, F.lit(1)) == "u", "user").otherwise("assistant")
    return steps.select(
        "conv_id",
        "place",
        "step",
        F.when(F.col("edit") == "K", F.col("role")).otherwise(given).alias("role"),
        F.when(F.col("edit") == "I", "").otherwise(F.col("text")).alias("text"),
    )


REPORT = {
    "conv_id": pa.int64(), "gaps": pa.int64(), "blank": pa.int64(), "duplicate": pa.int64(), "truncated": pa.int64(),
    "illegal": pa.int64(), "cost": pa.int64(), "audit": pa.string(), "repaired_sha256": pa.string(),
}


class Report:
    """What is reported of one conversation, from its turns in order; texts are hashed and not kept."""

    def __init__(self, key: int):
        self.key, self.faults, self.cost, self.illegal = key, [0, 0, 0, 0], 0, 0
        self.turns: list[int] = []  # first and last turn number
        self.distinct, self.before = 0, None
        self.audit: list[str] = []
        self.sum, self.lines = hashlib.sha256(), 0

    def add(self, turn: int | None, role: str, text: str, fault: int, edits: str, roles: str) -> None:
        if turn is not None:
            if not self.turns or self.turns[1] != turn:
                self.distinct += 1
            self.turns = [self.turns[0] if self.turns else turn, turn]
        if self.before is not None and self.before + role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.before = role[:1]
        self.faults[fault] += 1
        self.audit.append(edits)
        for edit, given in zip(edits, roles, strict=True):
            self.cost += {"K": 0, "R": RELABEL, "D": DELETE, "I": INSERT}[edit]
            if edit == "D":
                continue
            if edit != "I" and fault == TRUNCATED:
                self.cost += UNFINISHED
            name = role if edit == "K" else {"u": "user", "a": "assistant"}[given]
            self.sum.update(f"{chr(10) if self.lines else ''}{name}:{'' if edit == 'I' else text}".encode())
            self.lines += 1

    def row(self) -> tuple:
        gaps = self.turns[1] - self.turns[0] + 1 - self.distinct if self.turns else 0
        return (self.key, gaps, *self.faults[1:], self.illegal, self.cost, "".join(self.audit), self.sum.hexdigest())


def conversation_reports(repaired: DataFrame) -> DataFrame:
    """Per conversation: its gaps and faults, the cost and audit of its repair, and a digest of the repaired turns.

    ``gaps`` are turn numbers missing between the first and last; ``illegal`` counts neighbouring turns whose roles
    cannot follow each other.  A digest needs the turns one after another, so a conversation passes through one
    task, turn by turn; its texts are never held together.
    """

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            done = []
            for key, *turn in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text", "fault", "edits", "roles")), strict=True):
                if current is None or current.key != key:
                    done += [current.row()] if current else []
                    current = Report(key)
                current.add(*turn)
            yield report_rows(done)
        yield report_rows([current.row()] if current else [])

    ordered = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    types = {pa.int64(): "long", pa.string(): "string"}
    return ordered.mapInArrow(report, ", ".join(f"{name} {types[kind]}" for name, kind in REPORT.items()))


def report_rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(REPORT)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, REPORT.values(), strict=True)], list(REPORT))
