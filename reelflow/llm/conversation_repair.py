"""Repairing the structure of conversations with the cheapest edits.

A sound conversation is an optional system turn followed by pairs of a user's and an
assistant's turn, or has no turn at all.  ``keep`` (K) costs nothing; giving a turn the
role of user or assistant (R) costs 3, deleting it (D) 4, inserting an empty turn (I) 3,
and every turn that stays although it breaks off costs 3 more.  Blank turns and
repetitions have to go.

The cheapest edits are found with tables of blocks: costs after each turn depend on the
costs before it only through their differences, which take few values.  So one lookup
leads across several turns at once, and blocks are opened up again only to trace edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: What the last turn kept was: none yet, a system, a user's, an assistant's turn.
NONE, SYSTEM, USER, ASSISTANT = STATES = range(4)
SOUND = (NONE, ASSISTANT)
#: A turn's symbol is the number of its initial (3 for any other), plus 4 if it breaks off,
#: or 8 if it has to go.
INITIALS = {"s": 0, "u": 1, "a": 2}
MUST_GO = 8
#: By state, the states that turns lead to which may follow, by their initials' numbers.
FOLLOWS = ({0: SYSTEM, 1: USER}, {1: USER}, {2: ASSISTANT}, {1: USER})
#: Symbols looked up at once.
BLOCK = 4
#: Whatever can still follow costs at most this much more from one state than from another
#: (an answer to add, and a system turn to delete).  Costs further above the least are out.
WIDEST = INSERT + DELETE
OUT = 99
WHITE = " \t\n\x0b\x0c\r"
#: Kinds of rows that tasks read of a conversation, in this order: its name, its turns without
#: their texts, and its turns with them.
NAME, TURN, TEXT = range(3)


class Edge(NamedTuple):
    letter: str
    state: int
    cost: int


def edges(state: int, symbol: int) -> list[Edge]:
    """Edits of a turn from a state, in the order of their letters."""
    found = [Edge("D", state, DELETE)]
    if symbol != MUST_GO:
        extra, initial = TRUNCATED * (symbol >= 4), symbol % 4
        if initial in FOLLOWS[state]:
            found.append(Edge("K", FOLLOWS[state][initial], extra))
        found.append(Edge("R", inserted(state), REROLE + extra))
    return found


def inserted(state: int) -> int:
    """The state after a user's or an assistant's turn, whichever may follow."""
    return ASSISTANT if state == USER else USER


class Tables:
    """Transitions between cost vectors, by symbol and by block of symbols.

    A vector has the cost of each state above the least one.  ``after[v, s]`` numbers the
    vector that symbol ``s`` leads to, and ``gain[v, s]`` is what the least cost rises by.
    """

    def __init__(self) -> None:
        start, _ = self._settled([0, OUT, OUT, OUT])
        self.vectors, after, gain = [start], [], []
        for vector in self.vectors:  # grows until no new vector turns up
            after.append([])
            gain.append([])
            for symbol in range(MUST_GO + 1):
                costs = [OUT] * 4
                for state in STATES:
                    for edge in edges(state, symbol):
                        costs[edge.state] = min(costs[edge.state], vector[state] + edge.cost)
                settled, least = self._settled(costs)
                if settled not in self.vectors:
                    self.vectors.append(settled)
                after[-1].append(self.vectors.index(settled))
                gain[-1].append(least)
        self.after, self.gain = after, gain
        one, cost = np.array(after), np.array(gain)
        block, total = one, cost
        for _ in range(BLOCK - 1):
            total = (total[:, :, None] + cost[block]).reshape(len(one), -1)
            block = one[block].reshape(len(one), -1)
        self.block_after, self.block_gain = block.tolist(), total.tolist()
        self.traced: dict[tuple[int, int, int], int] = {}
        self.chosen: dict[tuple[int, int, int, int, int], Edge] = {}

    @staticmethod
    def _settled(costs: list[int]) -> tuple[tuple[int, ...], int]:
        """Costs once turns may be inserted, above the least of them, and that one."""
        for _ in STATES:
            for state in STATES:
                costs[inserted(state)] = min(costs[inserted(state)], costs[state] + INSERT)
        least = min(costs)
        return tuple(c - least if c - least <= WIDEST else OUT for c in costs), least

    def _with_inserts(self, vector: tuple[int, ...], states: int) -> int:
        """States from which cheapest inserts lead to one of ``states`` (a bit each), and these."""
        for _ in STATES:
            for q in STATES:
                if vector[q] < OUT and vector[q] + INSERT == vector[inserted(q)] and states >> inserted(q) & 1:
                    states |= 1 << q
        return states

    def _fits(self, v: int, symbol: int, q: int, edge: Edge, behind: int) -> bool:
        """Whether an edge is part of cheapest edits that go on from the states ``behind``."""
        reached = self.vectors[self.after[v][symbol]][edge.state] + self.gain[v][symbol]
        return self.vectors[v][q] < OUT and self.vectors[v][q] + edge.cost == reached and behind >> edge.state & 1 == 1

    def _before(self, v: int, symbol: int, behind: int) -> int:
        if (found := self.traced.get((v, symbol, behind))) is None:
            states = sum(1 << q for q in STATES if any(self._fits(v, symbol, q, edge, behind) for edge in edges(q, symbol)))
            found = self.traced[v, symbol, behind] = self._with_inserts(self.vectors[v], states)
        return found

    def _choice(self, v: int, symbol: int, q: int, here: int, behind: int) -> Edge:
        """The edge of the least letter that cheapest edits may take from a state."""
        if (found := self.chosen.get((v, symbol, q, here, behind))) is None:
            options = [edge for edge in edges(q, symbol) if self._fits(v, symbol, q, edge, behind)]
            if self.vectors[v][q] + INSERT == self.vectors[v][inserted(q)] and here >> inserted(q) & 1:
                options.append(Edge("I", inserted(q), INSERT))
            found = self.chosen[v, symbol, q, here, behind] = min(options)
        return found

    def repair(self, symbols: bytes) -> tuple[int, str]:
        """The least cost, and the cheapest edits' letters; of several the ASCII-least.

        Needs a few bytes a turn: a vector for each block, and a set of states for each
        turn.
        """
        whole = len(symbols) - len(symbols) % BLOCK
        v, cost, starts = 0, 0, []
        for at in range(0, whole, BLOCK):
            starts.append(v)
            code = 0
            for symbol in symbols[at : at + BLOCK]:
                code = code * (MUST_GO + 1) + symbol
            cost += self.block_gain[v][code]
            v = self.block_after[v][code]
        starts.append(v)
        for symbol in symbols[whole:]:
            cost += self.gain[v][symbol]
            v = self.after[v][symbol]
        end = self.vectors[v]
        least = min(end[q] for q in SOUND)
        # Going back, all states that some cheapest edits pass are kept, so that ties are
        # left to the way forward.
        last = self._with_inserts(end, sum(1 << q for q in SOUND if end[q] == least))
        passed = bytearray(len(symbols) + 1)
        passed[-1] = last
        for n in range(len(starts) - 1, -1, -1):
            at, inner = n * BLOCK, [starts[n]]
            part = symbols[at : at + BLOCK]
            for symbol in part[:-1]:
                inner.append(self.after[inner[-1]][symbol])
            for k in range(len(part) - 1, -1, -1):
                passed[at + k] = self._before(inner[k], part[k], passed[at + k + 1])
        letters, v, q = bytearray(), 0, NONE
        for at, symbol in enumerate(symbols):
            letter = "I"
            while letter == "I":
                letter, q, _ = self._choice(v, symbol, q, passed[at], passed[at + 1])
                letters.append(ord(letter))
            v = self.after[v][symbol]
        while q not in SOUND or end[q] != least:
            letters.append(ord("I"))
            q = inserted(q)
        return cost + least, letters.decode()


@lru_cache(maxsize=1)
def tables() -> Tables:
    return Tables()


class Conversation(NamedTuple):
    """What is known of a conversation before its texts are read."""

    key: object
    gaps: int
    faults: list[int]  # turns without a fault, blank, repeated, broken off
    illegal: int
    cost: int
    letters: str


def _fault(text: Column, earlier: Column) -> Column:
    """1 for a blank text, 2 for one that came earlier, 3 for one that breaks off, else 0."""
    stripped = F.rtrim(text, F.lit(WHITE))
    return F.when(stripped == "", 1).when(earlier, 2).when(~F.right(stripped, F.lit(1)).isin(*".!?"), 3).otherwise(0)


def _laid_out(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Each conversation's rows together: first one without a text for every turn, then all texts.

    So a task knows all faults of a conversation before it reads the texts, and holds one
    text at a time.  Texts are dealt out once; the windows work within these partitions.
    """
    text, role = (F.coalesce(name, F.lit("")).alias(name) for name in ("text", "role"))
    rows = turns.select(F.col("conv_id").alias("_id"), "turn", role, text, F.array(F.lit(TURN), F.lit(TEXT)).alias("_parts"))
    if conversations is not None:
        names = conversations.select(F.col("conv_id").alias("_id"), F.array(F.lit(NAME)).alias("_parts")).distinct()
        rows = rows.unionByName(names, allowMissingColumns=True)
    earlier = F.row_number().over(Window.partitionBy("_id", "role", "text").orderBy("turn")) > 1
    place = F.row_number().over(Window.partitionBy("_id").orderBy("turn", "role", "text"))
    placed = rows.repartition("_id").withColumn("_fault", _fault(F.col("text"), earlier)).withColumn("_place", place)
    parts = placed.withColumn("_part", F.explode("_parts")).sortWithinPartitions("_id", "_part", "_place")
    return parts.select("_id", "_part", "turn", "role", F.when(F.col("_part") == TEXT, F.col("text")).alias("text"), "_fault")


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Conversation, Iterator[tuple[str, str, str]]]]:
    """Conversations, each with its edits, which have to be read before the next one."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
    for key, own in groupby(rows, itemgetter(0)):
        symbols, faults, illegal, before = bytearray(), [0] * 4, 0, None
        first = last = None
        distinct, texts = 0, own
        for row in own:
            _, part, turn, role, _, fault = row
            if part == TEXT:
                texts = chain([row], own)
                break
            if part == NAME:
                continue
            initial = role[:1]
            symbols.append(MUST_GO if fault in (1, 2) else INITIALS.get(initial, 3) + 4 * (fault == 3))
            faults[fault] += 1
            illegal += before is not None and before + initial not in ("su", "ua", "au")
            before = initial
            if turn is not None and turn != last:
                first, last, distinct = turn if first is None else first, turn, distinct + 1
        gaps = last - first + 1 - distinct if distinct else 0
        cost, letters = tables().repair(bytes(symbols))
        yield Conversation(key, gaps, faults, illegal, cost, letters), _edits(letters, texts)


def _edits(letters: str, rows: Iterator[tuple]) -> Iterator[tuple[str, str, str]]:
    """Letter, role and text of every edit, in order."""
    last = ""
    for letter in letters:
        role, text = ("", "") if letter == "I" else next(rows)[3:5]
        if letter in "IR":
            role = "assistant" if last == "u" else "user"
        if letter != "D":
            last = role[:1]
        yield letter, role, text


def _map(laid_out: DataFrame, rows: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]], schema: T.StructType) -> DataFrame:
    """Turn conversations into rows, some of which are gathered at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, kind = [], 0, to_arrow_schema(schema)
        for row in rows(batches):
            held.append(row)
            size += 50 + len(row[-1])
            if size > 4_000_000:
                yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*held, strict=True), kind, strict=True)], schema=kind)
                held, size = [], 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*held, strict=True), kind, strict=True)], schema=kind)

    return laid_out.mapInArrow(run, schema)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The cheapest edits that make each conversation sound, in order.

    Takes rows of ``conv_id, turn, role, text`` and returns ``conv_id``, ``step`` (from
    1), ``edit`` (K, R, D or I), ``role`` and ``text``.  Without the deleted turns (D)
    these are the repaired conversations.

    Turns follow each other by ``turn`` (null first), then role and text.  A turn is
    blank without anything but ASCII white space, repeated if the conversation has its
    role and text earlier, and otherwise breaks off if its last other character is none
    of ``.!?``.  Of equally cheap edits those whose letters come first in ASCII are
    taken.  A null text or role is an empty one, and a role that doesn't begin like
    system, user or assistant can't be kept.  Rows with a null ``conv_id`` are one
    conversation; an empty table gives no rows; other columns are ignored.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conversation, edits in _conversations(batches):
            for step, edit in enumerate(edits, 1):
                yield conversation.key, step, *edit

    schema = T.StructType([turns.schema["conv_id"]]).add("step", "long").add("edit", "string").add("role", "string").add("text", "string")
    return _map(_laid_out(turns, None), rows, schema)


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: what was wrong with it, and its repair.

    ``gaps`` counts the turn numbers missing between the first and the last one;
    ``blank``, ``duplicate`` and ``truncated`` the turns by their first fault;
    ``illegal`` the neighbours whose roles can't follow each other.  ``cost`` and
    ``audit`` are the cost and letters of the edits in ``repaired_turns``, and
    ``repaired_sha256`` is the digest of ``role:text`` lines of what they leave.
    ``conversations`` may name conversations (``conv_id``) to report on even if they have
    no turns.  Odd rows are treated as ``repaired_turns`` does.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for found, edits in _conversations(batches):
            digest, between = hashlib.sha256(), ""
            for letter, role, text in edits:
                if letter != "D":
                    digest.update(f"{between}{role}:{text}".encode())
                    between = "\n"
            yield found.key, found.gaps, *found.faults[1:], found.illegal, found.cost, digest.hexdigest(), found.letters

    schema = T.StructType([turns.schema["conv_id"]])
    for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"):
        schema.add(name, "long")
    return _map(_laid_out(turns, conversations), rows, schema.add("repaired_sha256", "string").add("audit", "string"))
