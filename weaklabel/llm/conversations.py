"""Repair of conversations: find faulty turns and the cheapest edits that restore the order of speakers.

A sound conversation is empty, or an optional system turn followed by pairs of a user's and an
assistant's turn.  A turn may be kept, given to the other speaker, or deleted, and an empty
turn may be inserted; each edit has a cost.  Which edits are cheapest is a dynamic program over
the turns whose state says who spoke last.

The Four-Russians method runs it: there are few kinds of turns, and few vectors of costs once
their smallest entry is taken off.  So the step from vector to vector is worked out beforehand
for every vector and every block of ``BLOCK`` turns, and a conversation is read by block, from
its end, with one lookup for each.  Then the edits are traced from its start: each block is
opened again, from its end backward, and of equally cheap edits the first in the alphabet is taken.

A conversation's edits are one value of the result, with a letter for each turn.  Working them
out takes two more bytes a turn; texts are never held, but stream past in order.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Costs: another speaker, a deleted turn, an inserted turn, and a truncated turn that stays.
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
BLOCK = 4

# Who spoke last: nobody, system, user, assistant.  What may follow, by the first letter of the role.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
FOLLOWS = {START: {"s": AFTER_SYSTEM, "u": AFTER_USER}, AFTER_SYSTEM: {"u": AFTER_USER}, AFTER_USER: {"a": AFTER_ASSISTANT},
           AFTER_ASSISTANT: {"u": AFTER_USER}}
ENDS = {START, AFTER_ASSISTANT}
ROLES = {"u": "user", "a": "assistant"}
INITIALS = "sua "  # a space stands for any other role

# Kinds of turns: sound turns by initial, truncated turns by initial, and turns that must go.
MUST_GO = 2 * len(INITIALS)
KINDS = MUST_GO + 1
SPACE = " \t\n\x0b\f\r"
FAULTS = ("blank", "duplicate", "truncated")
_KIND = np.array([[i, MUST_GO, MUST_GO, len(INITIALS) + i] for i in range(len(INITIALS))], np.uint8)
_ILLEGAL = np.array([[a + b not in ("su", "ua", "au") for b in INITIALS] for a in INITIALS])


def _edits(state: int, kind: int | None) -> Iterator[tuple[str, int, int, bool]]:
    """Possible next edits (letter, cost, state after it, whether the turn is done), in the order
    of their letters; without a turn only insertions are left."""
    if kind is not None:
        yield "D", DELETE, state, True
    for initial, after in FOLLOWS[state].items():
        if initial in ROLES:
            yield "I", INSERT, after, False
    if kind is not None and kind != MUST_GO:
        initial, stays = INITIALS[kind % len(INITIALS)], TRUNCATED * (kind >= len(INITIALS))
        if initial in FOLLOWS[state]:
            yield "K", stays, FOLLOWS[state][initial], True
        for other, after in FOLLOWS[state].items():
            if other in ROLES and other != initial:
                yield "R", REROLE + stays, after, True


def _before(after: tuple[int, ...] | None, kind: int | None) -> list[int]:
    """The least cost from each state on, given that from each state after the turn."""
    best = [0 if kind is None and s in ENDS else 1 << 30 for s in FOLLOWS]
    for _ in FOLLOWS:  # insertions lead from state to state, each at most once
        best = [min([best[s], *(cost + (after[to] if done else best[to]) for _, cost, to, done in _edits(s, kind))]) for s in FOLLOWS]
    return best


class Tables:
    """Steps between cost vectors, each less its smallest entry, for single turns and for blocks."""

    def __init__(self):
        self.vectors, self.place = [], {}
        self.end = self._number(_before(None, None))[0]
        step, cost = [], []
        for vector in self.vectors:  # grows while new vectors turn up
            found = [self._number(_before(vector, kind)) for kind in range(KINDS)]
            step.append([v for v, _ in found])
            cost.append([c for _, c in found])
        self.step = step
        one_step, one_cost = np.array(step), np.array(cost)
        # Of a block, the last turn comes first: column k0 * KINDS^3 + ... + k3 is reached through k3.
        block_step, block_cost = one_step, one_cost
        for _ in range(BLOCK - 1):
            block_cost = (one_cost[:, None, :] + block_cost[one_step].transpose(0, 2, 1)).reshape(len(step), -1)
            block_step = block_step[one_step].transpose(0, 2, 1).reshape(len(step), -1)
        self.block_step, self.block_cost = block_step.tolist(), block_cost.tolist()
        self.trace = [[[self._traced(s, kind, v) for s in FOLLOWS] for kind in range(KINDS)] for v in range(len(self.vectors))]
        self.closing = [self._traced(s, None, None)[0] for s in FOLLOWS]

    def _number(self, costs: list[int]) -> tuple[int, int]:
        least = min(costs)
        vector = tuple(c - least for c in costs)
        if vector not in self.place:
            self.place[vector] = len(self.vectors)
            self.vectors.append(vector)
        return self.place[vector], least

    def _traced(self, state: int, kind: int | None, after: int | None) -> tuple[str, int]:
        """The cheapest edits up to the end of the turn, the first in the alphabet, and the state then."""
        later = self.vectors[after] if after is not None else None
        costs, edits, done = _before(later, kind), "", kind is None and state in ENDS
        while not done:
            letter, state, done = next(
                (letter, to, done or kind is None and to in ENDS) for letter, cost, to, done in _edits(state, kind)
                if costs[state] == cost + (later[to] if done else costs[to]))
            edits += letter
        return edits, state

    def repair(self, kinds: bytes) -> tuple[int, str]:
        """The least cost of a conversation, and its edits."""
        head = len(kinds) % BLOCK
        digits = np.frombuffer(kinds, np.uint8)[head:].reshape(-1, BLOCK) @ KINDS ** np.arange(BLOCK - 1, -1, -1)
        vector, total, ends = self.end, 0, []
        for block in digits[::-1].tolist():
            ends.append(vector)
            total += self.block_cost[vector][block]
            vector = self.block_step[vector][block]
        ends.append(vector)
        state, edits, start = START, [], 0
        for size in [head] + [BLOCK] * len(digits):
            after = [ends.pop()]
            for kind in kinds[start + size - 1 : start : -1] if size else ():
                after.append(self.step[after[-1]][kind])
            for kind in kinds[start : start + size]:
                letters, state = self.trace[after.pop()][kind][state]
                edits.append(letters)
            start += size
        edits.append(self.closing[state])
        edits = "".join(edits)
        for kind in kinds[:head][::-1]:
            # The turns before the first whole block.
            least = min(_before(self.vectors[vector], kind))
            total, vector = total + least, self.step[vector][kind]
        return total + self.vectors[vector][START], edits


@lru_cache(1)
def tables() -> Tables:
    return Tables()


def _by_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bool, object, pa.RecordBatch]]:
    """The rows of each conversation (first column) in one or more pieces: whether it begins, its id, its rows."""
    last = ()
    for batch in batches:
        ids = batch.column(0).to_pylist()
        for name, run in groupby(range(len(ids)), ids.__getitem__):
            run = list(run)
            yield last != (name,), name, batch.slice(run[0], len(run))
            last = (name,)


class _Conversation:
    """What is kept of a conversation while its turns stream past."""

    def __init__(self, name):
        self.name, self.initials, self.faults = name, bytearray(), bytearray()
        self.first = self.last = None
        self.distinct = 0

    def add(self, rows: pa.RecordBatch) -> None:
        for turn in rows.column(1).drop_null().to_pylist():
            self.distinct += turn != self.last
            self.first, self.last = turn if self.first is None else self.first, turn
        self.initials += rows.column(2).to_numpy().astype(np.uint8).tobytes()
        self.faults += rows.column(3).to_numpy().astype(np.uint8).tobytes()

    def report(self) -> tuple:
        initials, faults = np.frombuffer(self.initials, np.uint8), np.frombuffer(self.faults, np.uint8)
        cost, edits = tables().repair(_KIND[initials, faults].tobytes())
        gaps = self.last - self.first + 1 - self.distinct if self.distinct else 0
        return (self.name, gaps, *(self.faults.count(i + 1) for i in range(len(FAULTS))),
                int(_ILLEGAL[initials[:-1], initials[1:]].sum()), cost, edits)


def _keyed(turns: DataFrame, conversation: str) -> DataFrame:
    """``conv, turn, role, text`` and ``key``, which is equal for equal texts and sorts nearly like them."""
    text = F.coalesce("text", F.lit(""))
    return turns.select(F.col(conversation).alias("conv"), F.col("turn").cast("bigint").alias("turn"), "role", "text",
                        F.concat(F.left(text, F.lit(32)), F.lit("\0"), F.md5(text)).alias("key"))


def repairs(turns: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """One row per conversation: its faults, and the cheapest edits that mend it.

    ``turns`` has ``turn``, ``role`` and ``text``; other columns are left aside.  Turns are taken in order,
    null first, and equal ones by role and text.  ``gaps`` counts the numbers missing between the first and last
    turn.  A turn is ``blank`` without visible characters (or null), else ``duplicate`` if role and text
    came before, else ``truncated`` if it does not end in a full stop, question or exclamation mark.
    ``illegal`` counts neighbours whose speakers may not follow each other; roles are known by their first
    letter, and a null or other role is illegal beside any.  ``edits`` has a letter for each edit in order: K keeps
    a turn, R gives it to the other speaker, D deletes it, I inserts an empty one.  Blank and repeated turns
    are always deleted.  Turns with a null id are one conversation.
    """
    ended = F.rtrim("text", F.lit(SPACE))
    role = F.when(F.col("role").startswith("s"), 0).when(F.col("role").startswith("u"), 1).when(F.col("role").startswith("a"), 2).otherwise(3)
    seen = F.row_number().over(Window.partitionBy("conv", "role", "key").orderBy(F.asc_nulls_first("turn")))
    rows = _keyed(turns, conversation).withColumns({"last": F.coalesce(F.right(ended, F.lit(1)), F.lit("")), "initial": role})
    fault = F.when(F.col("last") == "", 1).when(seen > 1, 2).when(~F.col("last").isin(".", "!", "?"), 3).otherwise(0)
    rows = rows.drop("text").repartition("conv").withColumn("fault", fault)
    rows = rows.sortWithinPartitions("conv", F.asc_nulls_first("turn"), "role", "key").select("conv", "turn", "initial", "fault")
    schema = T.StructType([T.StructField(conversation, rows.schema["conv"].dataType)] + [
        T.StructField(c, T.LongType()) for c in ("gaps", *FAULTS, "illegal", "cost")] + [T.StructField("edits", T.StringType())])

    def work_out(batches):
        def reports():
            held = None
            for begins, name, rows in _by_conversation(batches):
                if begins:
                    if held:
                        yield held.report()
                    held = _Conversation(name)
                held.add(rows)
            if held:
                yield held.report()

        yield from _batches(reports(), schema)

    return rows.mapInArrow(work_out, schema)


def _batches(rows: Iterator[tuple], schema: T.StructType, size: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Arrow batches of rows whose last column is text, each of about ``size`` characters at most."""
    from pyspark.sql.pandas.types import to_arrow_schema

    held, length, arrow = [], 0, to_arrow_schema(schema)
    for row in rows:
        held.append(row)
        length += 64 + len(row[-1])
        if length > size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), arrow)], schema=arrow)
            held, length = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), arrow)], schema=arrow)


def repaired_turns(turns: DataFrame, found: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """The turns of all conversations after the edits that ``repairs`` found: ``place`` from 1, ``edit``, ``role``
    and ``text``, which is empty in inserted turns.

    The turns of a conversation lie together in one partition, in order.
    """
    edits = found.select(F.col(conversation).alias("conv"), F.lit(0).alias("part"), "edits")
    rows = _keyed(turns, conversation).withColumn("part", F.lit(1)).unionByName(edits, allowMissingColumns=True)
    rows = rows.repartition("conv").sortWithinPartitions("conv", "part", F.asc_nulls_first("turn"), "role", "key")
    rows = rows.select("conv", "part", "role", "text", "edits")
    schema = T.StructType([T.StructField(conversation, rows.schema["conv"].dataType), T.StructField("place", T.LongType())] + [
        T.StructField(c, T.StringType()) for c in ("edit", "role", "text")])

    def edit(batches):
        def edited():
            name, letters, state, place = None, iter(""), START, 0

            def until_turn():
                """Insertions up to the next turn, or to the end, and the letter of that turn."""
                nonlocal state, place
                for letter in letters:
                    if letter != "I":
                        return letter
                    initial, state = next((i, to) for i, to in FOLLOWS[state].items() if i in ROLES)
                    place += 1
                    inserted.append((name, place, "I", ROLES[initial], ""))
                return ""

            inserted = []
            for begins, own, rows in _by_conversation(batches):
                if begins:
                    until_turn()
                    yield from inserted
                    name, state, place = own, START, 0
                    inserted.clear()
                for part, role, text, edits in zip(*(c.to_pylist() for c in rows.columns[1:])):
                    if part == 0:
                        letters = iter(edits)
                        continue
                    letter = until_turn()
                    yield from inserted
                    inserted.clear()
                    if letter == "D":
                        continue
                    if letter == "R":
                        role = next(ROLES[i] for i in FOLLOWS[state] if i in ROLES)
                    state = FOLLOWS[state][role[0]]
                    place += 1
                    yield name, place, letter, role, text
            until_turn()
            yield from inserted

        yield from _batches(edited(), schema)

    return rows.mapInArrow(edit, schema)
