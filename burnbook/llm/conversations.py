"""Repairs conversations whose turns are out of order, missing, repeated, empty or cut off.

A sound conversation is an optional system turn and then pairs of a user and an assistant turn, or
nothing at all. An LR automaton reads the roles; where a turn doesn't fit, all repairs are followed at
once on a graph-structured stack: keep the turn, change its role, delete it, or insert an empty one
before it. Stacks with equal tops merge into the one with the least (cost, edits). At most four tops
are alive, so a conversation of any length is read as a stream.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROLES = {"u": "user", "a": "assistant"}
# LR states: nothing read, a system turn, whole pairs, an open pair. A turn that completes a pair is
# reduced at once, since no other rule applies there.
START, OPENED, PAIRS, PENDING = range(4)
SHIFT = {START: {"s": OPENED, "u": PENDING}, OPENED: {"u": PENDING}, PAIRS: {"u": PENDING}, PENDING: {"a": PAIRS}}
ACCEPTING = {START, PAIRS}
INSERT, REROLE, DELETE, CUT_OFF = 3, 3, 4, 3
# From any stack, one insertion and one deletion lead to where another one stands or beyond.
MARGIN = INSERT + DELETE
SPACE = " \t\n\x0b\f\r"
SOUND, UNUSABLE, TRUNCATED = range(3)


def _inserted(state: int) -> Iterator[tuple[int, int, str]]:
    """States within reach of up to two inserted turns: (state, cost, initials of the turns)."""
    added = ""
    for count in range(3):
        yield state, count * INSERT, added
        fitting = next(r for r in SHIFT[state] if r in ROLES)
        state, added = SHIFT[state][fitting], added + fitting


@lru_cache(maxsize=100_000)
def advance(tops: tuple[tuple[int, int], ...], initial: str, kind: int):
    """Reads one turn on all tops, given as (state, cost above the least) in order of their edits.

    Returns the new tops, how far the least cost rises, and per new top the edge it came by: the old
    top's place, the edits' initials, the inserted turns' initials, and the turn's role initial ("" if
    deleted, "=" if unchanged). Edits of different tops never begin with one another, as each ends
    with the same turn, so their order stays.
    """
    best: dict[int, tuple] = {}
    for place, (top, cost) in enumerate(tops):
        for state, price, added in _inserted(top):
            ways = [(state, DELETE, "D", "")]
            if kind != UNUSABLE:
                extra = CUT_OFF * (kind == TRUNCATED)
                ways += [(SHIFT[state][initial], extra, "K", "=")] if initial in SHIFT[state] else []
                ways += [(SHIFT[state][r], REROLE + extra, "R", r) for r in ROLES if r in SHIFT[state]]
            for after, own, letter, role in ways:
                way = (cost + price + own, place, "I" * len(added) + letter, added, role)
                best[after] = min(best.get(after, way), way)
    least = min(way[0] for way in best.values())
    kept = sorted(((way[1:], state, way[0] - least) for state, way in best.items() if way[0] - least <= MARGIN))
    return tuple((state, cost) for _, state, cost in kept), least, tuple(edge for edge, _, _ in kept)


class Conversation:
    """One conversation while its turns arrive in order."""

    def __init__(self):
        self.tops, self.cost, self.edges = ((START, 0),), 0, []
        self.digests = [hashlib.sha256()]
        self.turns = [None, None, 0]
        self.faults, self.illegal, self.last = [0, 0, 0], 0, None

    def read(self, turn: int | None, role: str, text: str, fault: int) -> None:
        """``fault``: 0 none, 1 blank, 2 duplicate, 3 truncated."""
        first, latest, distinct = self.turns
        if turn is not None and turn != latest:
            self.turns = [turn if first is None else first, turn, distinct + 1]
        if fault:
            self.faults[fault - 1] += 1
        initial = role[:1]
        self.illegal += self.last is not None and self.last + initial not in ("su", "ua", "au")
        self.last = initial
        kind = (SOUND, UNUSABLE, UNUSABLE, TRUNCATED)[fault]
        before = self.tops
        self.tops, rise, edges = advance(before, initial if initial in ("s", "u", "a") else "", kind)
        self.cost += rise
        self.edges.append(edges)
        # Each top carries the digest of its own repaired transcript.
        digests = []
        for place, _, added, new_role in edges:
            digest = self.digests[place].copy()
            lines = [f"{ROLES[r]}:" for r in added]
            if new_role:
                lines.append(f"{role if new_role == '=' else ROLES[new_role]}:{text}")
            if lines:
                digest.update((("\n" if before[place][0] != START else "") + "\n".join(lines)).encode())
            digests.append(digest)
        self.digests = digests

    def result(self) -> tuple:
        ends = []
        for place, (top, cost) in enumerate(self.tops):
            ends += [(cost + price, place, added) for state, price, added in _inserted(top) if state in ACCEPTING]
        cost, place, added = min(ends)
        digest = self.digests[place]
        if added:
            digest.update((("\n" if self.tops[place][0] != START else "") + "\n".join(f"{ROLES[r]}:" for r in added)).encode())
        letters = ["I" * len(added)]
        for edges in reversed(self.edges):
            place, own, _, _ = edges[place]
            letters.append(own)
        first, latest, distinct = self.turns
        gaps = 0 if first is None else latest - first + 1 - distinct
        return gaps, *self.faults, self.illegal, self.cost + cost, "".join(reversed(letters)), digest.hexdigest()


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
RESULT = ", ".join(f"{name} long" for name in COUNTS) + ", audit string, repaired_sha256 string"
BATCH_ROWS = 5000


def _in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns)) for batch in batches)


def _table(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _follower(key: pa.DataType):
    schema = pa.schema([("conv_id", key), *((n, pa.int64()) for n in COUNTS), ("audit", pa.string()), ("repaired_sha256", pa.string())])

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, current, at = [], None, None
        for conversation, *turn in _in_order(batches):
            if current is None or conversation != at:
                if current:
                    done.append((at, *current.result()))
                if len(done) >= BATCH_ROWS:
                    yield _table(done, schema)
                    done = []
                current, at = Conversation(), conversation
            current.read(*turn)
        if current:
            yield _table([*done, (at, *current.result())], schema)
    return follow


def turns_with_faults(rows: DataFrame) -> DataFrame:
    """The columns conv_id, turn, role and text, and each turn's first fault as a number.

    A turn is blank (1) without visible characters, a duplicate (2) if its role and text occurred earlier
    in the conversation, and truncated (3) if its last visible character ends no sentence.
    """
    rows = rows.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"),
                       F.coalesce("text", F.lit(" ")).alias("text"))
    # Split by text, so that a very long conversation is spread over many tasks here.
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    visible = F.rtrim("text", F.lit(SPACE))
    fault = (F.when(visible == "", 1).when(F.row_number().over(same) > 1, 2)
             .when(~F.right(visible, F.lit(1)).isin(".", "!", "?"), 3).otherwise(0))
    return rows.select("conv_id", "turn", "role", "text", fault.alias("fault"))


def repair_conversations(rows: DataFrame) -> DataFrame:
    """One row per conversation: its faults, and the cheapest repair with its cost and edits.

    ``rows`` has ``conv_id`` (a whole number or text), ``turn``, ``role`` and ``text``; other columns are
    not read. Turns are read in order of ``turn``, missing numbers first, ties by role and text; a null
    role or text is one space. ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles do
    not follow one another. ``audit`` has one letter per edit in order: Keep, Rerole, Delete, Insert; blank
    and repeated turns are deleted. ``repaired_sha256`` is the digest of the repaired transcript, see
    ``repaired_turns``. An empty table gives no rows.

    A conversation's digest needs its turns one after the other, so one task reads each conversation, as
    a stream from sorted rows; it keeps one reference per turn and no texts.
    """
    of, wide, key = _key_types(rows)
    ordered = (turns_with_faults(rows.withColumn("conv_id", F.col("conv_id").cast(wide))).repartition("conv_id")
               .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text", "fault"))
    return ordered.mapInArrow(_follower(key), f"conv_id {wide}, {RESULT}").withColumn("conv_id", F.col("conv_id").cast(of))


def _applier(key: pa.DataType):
    schema = pa.schema([("conv_id", key), ("position", pa.int64()), ("role", pa.string()), ("text", pa.string())])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, at, state, edits, position = [], None, START, iter(""), 0

        def fitting() -> str:
            return ROLES[next(r for r in SHIFT[state] if r in ROLES)]

        def put(role: str, text: str) -> None:
            nonlocal state, position
            rows.append((at, position, role, text))
            state, position = SHIFT[state][role[0]], position + 1

        def next_turn() -> str | None:
            """Adds the turns to insert, up to the letter of the next turn that was there."""
            for letter in edits:
                if letter != "I":
                    return letter
                put(fitting(), "")

        for conversation, audit, role, text in _in_order(batches):
            if audit is not None:
                next_turn()
                at, state, edits, position = conversation, START, iter(audit), 0
            elif (letter := next_turn()) != "D":
                put(fitting() if letter == "R" else role, text)
            if len(rows) >= BATCH_ROWS:
                yield _table(rows, schema)
                rows.clear()
        next_turn()
        if rows:
            yield _table(rows, schema)
    return apply


def _key_types(rows: DataFrame) -> tuple[str, str, pa.DataType]:
    """The conversation id's type, and the type it has in Python: text or 64-bit number."""
    of = rows.schema["conv_id"].dataType.simpleString()
    return (of, "string", pa.string()) if of == "string" else (of, "bigint", pa.int64())


def repaired_turns(rows: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns after the repairs that ``repair_conversations`` found for the same rows."""
    of, wide, key = _key_types(rows)
    none = F.lit(None)
    turns = rows.select("conv_id", F.lit(1).alias("part"), "turn", none.cast("string").alias("audit"),
                        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    heads = repairs.select("conv_id", F.lit(0).alias("part"), none.cast(rows.schema["turn"].dataType).alias("turn"), "audit",
                           none.cast("string").alias("role"), none.cast("string").alias("text"))
    ordered = (heads.union(turns).withColumn("conv_id", F.col("conv_id").cast(wide)).repartition("conv_id")
               .sortWithinPartitions("conv_id", "part", F.asc_nulls_first("turn"), "role", "text"))
    out = ordered.select("conv_id", "audit", "role", "text").mapInArrow(
        _applier(key), f"conv_id {wide}, position long, role string, text string")
    return out.withColumn("conv_id", F.col("conv_id").cast(of))
