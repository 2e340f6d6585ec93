"""Cheapest repair of conversations whose turns are blank, repeated, cut short or out of order.

A repaired conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn. Keeping a turn is free, and giving it another role, deleting it or inserting an empty one
costs something, so the cheapest repair is a shortest path through four states: a Viterbi search.

The search runs on all parts of a conversation at once. Turns are sorted over a range exchange, so a
conversation of any length is a row of pieces, one per partition. Costs are worked out backwards. Each piece
starts from a guess of the costs behind its end, and pieces whose guess was wrong run again with what the next
piece found, until no cost vector changes by more than a constant, which no choice depends on. With the stitched
costs each piece is then traced forwards from whatever state the piece before it ends in.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.frames import stored, tasks
from paddock.session import ensure_checkpoint_dir

#: What a new role, a deletion, an inserted turn and a turn left cut short cost.
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
_WHITE = " \t\n\x0b\x0c\r"

# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
_NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
#: The one role that an inserted or renamed turn can have in each state.
_OWN = ("u", "u", "a", "u")
_FORCED = tuple(_NEXT[state, role] for state, role in enumerate(_OWN))
#: Costs behind the last turn: pairs are completed.
END = (0, 2 * INSERT, INSERT, 0)
_INITIALS = "sua?"
#: Faults of a turn, by number; turns with the last two have to go.
FAULTS = (None, "truncated", "blank", "duplicate")

Costs = tuple[int, int, int, int]


def _choices(state: int, behind: Costs, turn: int) -> list[tuple[int, str, int]]:
    """What can be done with a turn in a state: cost to the end, letter, next state. ``turn`` is its initial and fault in one."""
    role, fault = _INITIALS[turn // 4], turn % 4
    out = [(DELETE + behind[state], "D", state)]
    if fault < 2:
        out.append((REROLE + fault * TRUNCATED + behind[_FORCED[state]], "R", _FORCED[state]))
        if (state, role) in _NEXT:
            out.append((fault * TRUNCATED + behind[_NEXT[state, role]], "K", _NEXT[state, role]))
    return out


@lru_cache(maxsize=None)
def _before(behind: Costs, turn: int) -> Costs:
    """Costs to the end from before a turn, in each state."""
    costs = [min(_choices(state, behind, turn))[0] for state in range(4)]
    for _ in range(3):
        costs = [min(costs[state], INSERT + costs[_FORCED[state]]) for state in range(4)]
    return tuple(costs)


@lru_cache(maxsize=None)
def before(behind: Costs, turn: int) -> Costs:
    """The same less a constant that makes the smallest cost 0, so that equal vectors lead to equal choices."""
    costs = _before(behind, turn)
    return tuple(cost - min(costs) for cost in costs)


@lru_cache(maxsize=None)
def step(state: int, behind: Costs, turn: int) -> tuple[str, str, int]:
    """The cheapest edits of a turn, insertions before it included, the roles they give (``-``: none) and the state after.

    Of equally cheap edits the first letter is taken.
    """
    ahead, edits, roles = _before(behind, turn), "", ""
    while not edits or edits[-1] == "I":
        insertion = (INSERT + ahead[_FORCED[state]], "I", _FORCED[state])
        _, letter, after = min([insertion, *_choices(state, behind, turn)])
        edits, roles, state = edits + letter, roles + (_OWN[state] if letter in "IR" else "-"), after
    return edits, roles, state


#: The insertions that a conversation needs after its last turn, by state, and their roles.
_FINISH = (("", ""), ("II", "ua"), ("I", "a"), ("", ""))


def _costs_behind(turns: np.ndarray, end: Costs) -> tuple[list[Costs], Costs]:
    """The costs behind each turn of a piece, and those before the first one."""
    out, costs = [], end
    for turn in turns[::-1].tolist():
        out.append(costs)
        costs = before(costs, turn)
    return out[::-1], costs


def _walk(turns: np.ndarray, behind: list[Costs], state: int) -> tuple[list[tuple[str, str]], int]:
    """The edits and roles of each turn of a piece that begins in ``state``, and the state it ends in."""
    out = []
    for turn, costs in zip(turns.tolist(), behind):
        edits, roles, state = step(state, costs, turn)
        out.append((edits, roles))
    return out, state


def _pieces(batches: Iterator[pa.RecordBatch]) -> tuple[pa.Table | None, np.ndarray]:
    """A partition's turns, 20 bytes each, and where its conversations begin and end."""
    held = list(batches)
    if not sum(map(len, held)):
        return None, np.zeros(1, np.int64)
    table = pa.Table.from_batches(held)
    conv = table.column("conv")
    new = np.flatnonzero(conv.to_numpy()[1:] != conv.to_numpy()[:-1]) + 1
    return table, np.concatenate([[0], new, [len(table)]])


def _settle(turns: DataFrame) -> tuple[dict[int, Costs], dict[int, int]]:
    """Per partition, the costs behind its last piece and the state that its first piece begins in.

    What reaches the Spark driver is one row per partition.
    """
    def run(ends: dict[int, Costs], again: set[int] | None) -> Callable:
        def inner(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            part = TaskContext.get().partitionId()
            table, cuts = _pieces(batches)
            if table is None or again is not None and part not in again:
                return
            conv, own = table.column("conv"), table.column("turn").to_numpy()
            alone = len(cuts) == 2
            behind, costs = _costs_behind(own[cuts[-2] :], ends.get(part, END))
            exits = [_walk(own[cuts[-2] :], behind, state)[1] for state in (range(4) if alone else [START])]
            if not alone:
                costs = _costs_behind(own[: cuts[1]], END)[1]
            row = {"part": part, "first": conv[0].as_py(), "last": conv[-1].as_py(), "alone": alone, "costs": list(costs), "exits": exits}
            yield pa.RecordBatch.from_pylist([row])
        return inner

    schema = "part long, first long, last long, alone boolean, costs array<long>, exits array<long>"
    known: dict[int, dict] = {}
    ends: dict[int, Costs] = {}
    again: set[int] | None = None
    while again is None or again:
        known |= {r["part"]: r for r in turns.mapInArrow(run(ends, again), schema).collect()}
        parts = sorted(known)
        found = {a: tuple(known[b]["costs"]) for a, b in zip(parts, parts[1:]) if known[a]["last"] == known[b]["first"]}
        again = {part for part in parts if found.get(part, END) != ends.get(part, END)}
        ends = found
    states: dict[int, int] = {}
    for a, b in zip(parts, parts[1:]):
        if known[a]["last"] == known[b]["first"]:
            states[b] = known[a]["exits"][states.get(a, START) if known[a]["alone"] else 0]
    return ends, states


def _traced(turns: DataFrame) -> DataFrame:
    """``row, place, fault, edits, roles`` of every turn."""
    ends, states = _settle(turns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        table, cuts = _pieces(batches)
        if table is None:
            return
        own, out = table.column("turn").to_numpy(), []
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            goes_on = b == len(own) and part in ends
            behind, _ = _costs_behind(own[a:b], ends[part] if goes_on else END)
            found, state = _walk(own[a:b], behind, states.get(part, START) if a == 0 else START)
            if not goes_on:
                found[-1] = tuple(x + y for x, y in zip(found[-1], _FINISH[state]))
            out += found
        columns = {
            "row": table.column("row"),
            "place": (part << 40) + np.arange(len(own)),
            "fault": pa.array(FAULTS).take(pa.array(own % 4)),
            "edits": [edits for edits, _ in out],
            "roles": [roles for _, roles in out],
        }
        yield from pa.table(columns).to_batches(max_chunksize=100_000)

    return turns.mapInArrow(run, "row long, place long, fault string, edits string, roles string")


def repair(conversations: DataFrame) -> DataFrame:
    """Every turn with its first fault and the edits that repair its conversation most cheaply.

    Takes the columns ``conv_id, turn, role, text``; others are ignored. Returns ``conv_id, place, turn, role, text,
    fault, edits, roles``, where ``place`` orders a conversation's turns: by ``turn``, null first, then by role and a
    hash of the text. ``fault`` is ``blank`` (only white space), ``duplicate`` (role and text came before), ``truncated``
    (no ``.``, ``!`` or ``?`` at the end) or null. ``edits`` has ``K`` (keep), ``R`` (new role) or ``D`` (delete) for the
    turn and an ``I`` for each empty turn inserted before it or, at the end of the conversation, after it; ``roles`` has the
    initial of the role that each edit gives. Of equally cheap repairs the first by letters is taken. Turns without
    ``conv_id`` are one conversation (so is the smallest long). A null role or text counts as empty.
    """
    columns = ["turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")], F.monotonically_increasing_id().alias("row")]
    rows = stored(conversations.select("conv_id", *columns), "turns")
    initial, end = F.substring("role", 1, 1), F.substring(F.rtrim("text", F.lit(_WHITE)), -1, 1)
    light = rows.select(
        F.coalesce(F.col("conv_id").cast("long"), F.lit(-(2**63))).alias("conv"), "turn", "role", F.md5("text").alias("hash"), "row",
        F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3).alias("initial"),
        F.when(end == "", 2).when(end.isin(".", "!", "?"), 0).otherwise(1).alias("fault"),
    )
    same = ["conv", "role", "hash"]
    first = F.min(F.struct("turn", "row"))["row"].alias("first")
    repeated = light.groupBy(*same).agg(first, F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    # Read from a stored table, so that Spark can split a conversation of many equal turns in the join.
    marked = light.join(stored(repeated, "repeated-turns"), same, "left")
    fault = F.when((F.col("fault") < 2) & (F.col("first") != F.col("row")), 3).otherwise(F.col("fault"))
    order = [F.col("conv"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("hash"), F.col("row")]
    ensure_checkpoint_dir(rows.sparkSession)
    in_order = marked.repartitionByRange(tasks(rows.sparkSession), *order).sortWithinPartitions(*order)
    turns = in_order.select("conv", (F.col("initial") * 4 + fault).cast("tinyint").alias("turn"), "row").checkpoint()
    return rows.join(_traced(turns), "row").select("conv_id", "place", "turn", "role", "text", "fault", "edits", "roles")


def repaired_turns(found: DataFrame) -> DataFrame:
    """``conv_id, place, part, role, text``: the turns of the repaired conversations, in the order of ``place, part``."""
    part = F.explode(F.sequence(F.lit(1), F.length("edits"))).alias("part")
    edit, role = (F.substring(F.col(c), F.col("part"), F.lit(1)) for c in ("edits", "roles"))
    named = F.when(role == "u", "user").when(role == "a", "assistant").otherwise(F.col("role"))
    turns = found.select("*", part).where(edit != "D")
    return turns.select("conv_id", "place", "part", named.alias("role"), F.when(edit == "I", "").otherwise(F.col("text")).alias("text"))


class _Summary:
    """What a report says of one conversation, gathered turn by turn."""

    def __init__(self) -> None:
        self.turns: list[int] = []
        self.distinct, self.cost, self.illegal, self.initial = 0, 0, 0, None
        self.faults = dict.fromkeys(FAULTS, 0)
        self.audit: list[str] = []
        self.digest, self.begun = hashlib.sha256(), False

    def add(self, turn: int | None, role: str, text: str, fault: str | None, edits: str, roles: str) -> None:
        if turn is not None:
            self.distinct += not self.turns or turn != self.turns[1]
            self.turns = [self.turns[0] if self.turns else turn, turn]
        self.illegal += self.initial is not None and self.initial + role[:1] not in ("su", "ua", "au")
        self.initial = role[:1]
        self.faults[fault] += 1
        self.audit.append(edits)
        for edit, given in zip(edits, roles):
            self.cost += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit] + (fault == "truncated" and edit in "KR") * TRUNCATED
            if edit != "D":
                name = {"u": "user", "a": "assistant"}.get(given, role)
                line = f"{name}:{'' if edit == 'I' else text}"
                self.digest.update((b"\n" if self.begun else b"") + line.encode())
                self.begun = True

    def row(self, conv: int | None) -> dict:
        gaps = self.turns[1] - self.turns[0] + 1 - self.distinct if self.turns else 0
        counts = {name: self.faults[name] for name in ("blank", "duplicate", "truncated")}
        return {"conv_id": conv, "gaps": gaps, **counts, "illegal": self.illegal, "cost": self.cost,
                "audit": "".join(self.audit), "repaired_sha256": self.digest.hexdigest()}


REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
          "audit string, repaired_sha256 string")


def report(found: DataFrame) -> DataFrame:
    """One row per conversation of `repair`: missing turns, faults, role changes that can't be, cost, edits, and a digest of the repaired text.

    A conversation streams through one task in order, because a digest can't be put together from parts; the task
    holds one batch of turns and the conversation's edits.
    """
    names = ["turn", "role", "text", "fault", "edits", "roles"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, summary = None, None
        for batch in batches:
            done = []
            columns = [batch.column(name).to_pylist() for name in names]
            for conv, *turn in zip(batch.column("conv_id").to_pylist(), *columns):
                if summary is None or conv != current:
                    if summary:
                        done.append(summary.row(current))
                    current, summary = conv, _Summary()
                summary.add(*turn)
            if done:
                yield pa.RecordBatch.from_pylist(done, schema=kinds)
        if summary:
            yield pa.RecordBatch.from_pylist([summary.row(current)], schema=kinds)

    kinds = pa.schema([(part.split()[0], pa.string() if "string" in part else pa.int64()) for part in REPORT.split(", ")])
    dealt = found.repartition(tasks(found.sparkSession), "conv_id").sortWithinPartitions("conv_id", "place")
    return dealt.select("conv_id", *names).mapInArrow(run, REPORT)
