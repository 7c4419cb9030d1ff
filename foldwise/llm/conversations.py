"""Repair of conversations whose turns are lost, blank, repeated, cut off or out of order.

The cheapest edits that restore the order of roles are a shortest path through four states. Long
conversations are cut into chunks, and all chunks are solved at once: each starts from a guessed
vector of costs for what follows it. Vectors that lead to the same choices differ only by a constant,
and after a few turns they mostly do, whatever the guess was. So a second pass from the last chunk to
the first only reruns each chunk until its vector is the guessed run's but for a constant. With the
costs known, every chunk is traced forwards, always by the edit that comes first in ASCII.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwise.storage import materialize

#: Turns in a chunk at most.
CHUNK = 1 << 16
_SPACE = " \t\n\v\f\r"
_LEGAL = ("su", "ua", "au")

#: States: nothing yet, after a system turn, after a user's, after an assistant's.
_INITIALS = "sua"
_KEPT = {(0, 0): 1, (0, 1): 2, (1, 1): 2, (3, 1): 2, (2, 2): 3}
_WANTED = (2, 2, 3, 2)
_ROLE = {2: "user", 3: "assistant"}
#: Costs and edits from each state if no turns follow.
_END = (0, 4, 2, 0)
_LAST_EDITS = ("", "II", "I", "")
_KEEP, _REROLE, _DELETE, _INSERT, _TRUNCATED = 0, 2, 3, 2, 1

#: A turn as one byte: 0 must be deleted; else 1 + 2 * (place of its initial) + whether it is cut off.
_DELETED = 0


@lru_cache(None)
def _step(after: tuple[int, ...], turn: int) -> tuple[tuple[int, ...], tuple[tuple[str, int, int], ...]]:
    """Costs before a turn, less a constant, and for each state: edits, next state and their cost."""
    initial, truncated = divmod(turn - 1, 2)
    ways = []
    for state in range(4):
        found = [(_DELETE + after[state], "D", state, _DELETE)]
        if turn != _DELETED:
            for edit, cost, to in (("K", _KEEP, _KEPT.get((state, initial))), ("R", _REROLE, _WANTED[state])):
                if to is not None:
                    cost += truncated * _TRUNCATED
                    found.append((cost + after[to], edit, to, cost))
        ways.append(found)
    before = [min(found)[0] for found in ways]
    for _ in range(4):
        before = [min(cost, _INSERT + before[_WANTED[state]]) for state, cost in enumerate(before)]
    moves = []
    for state in range(4):
        edits, spent = "", 0
        while True:
            insert = (_INSERT + before[_WANTED[state]], "I", _WANTED[state], _INSERT)
            edit, to, cost = min(w[1:] for w in [*ways[state], insert] if w[0] == before[state])
            edits, spent, state = edits + edit, spent + cost, to
            if edit != "I":
                break
        moves.append((edits, state, spent))
    least = min(before)
    return tuple(cost - least for cost in before), tuple(moves)


def _costs_before(turns: bytes, after: tuple[int, ...]) -> tuple[int, ...]:
    for turn in reversed(turns.replace(b"\0", b"")):  # a deletion costs the same in all states
        after = _step(after, turn)[0]
    return after


def _rerun(turns: bytes, after: tuple[int, ...], guessed: tuple[int, ...], before: tuple[int, ...]) -> tuple[int, ...]:
    """Costs before the chunk from the true costs after it, given the run from guessed ones."""
    for turn in reversed(turns.replace(b"\0", b"")):
        if after == guessed:
            return before
        after, guessed = _step(after, turn)[0], _step(guessed, turn)[0]
    return after


def _traced(turns: bytes, after: tuple[int, ...], starts: list[int]) -> list[tuple[str, int, int]]:
    """For each start: edits of the chunk, state after it and cost."""
    moves = []
    for turn in reversed(turns):
        after, found = _step(after, turn)
        moves.append(found)
    traces = []
    for state in starts:
        edits, total = [], 0
        for found in reversed(moves):
            edit, state, cost = found[state]
            edits.append(edit)
            total += cost
        traces.append(("".join(edits), state, total))
    return traces


_CHUNK_SCHEMA = (
    "conv_id long, part long, k long, turns binary, blank long, duplicate long, truncated long, illegal long, "
    "opening string, closing string, low long, high long, distinct_turns long"
)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks of the sorted turns (conv_id, turn, same, initial, fault) of one partition."""
    part, k = TaskContext.get().partitionId(), 0
    names = [c.split()[0] for c in _CHUNK_SCHEMA.split(", ")]
    types = [pa.binary() if " binary" in c else pa.string() if " string" in c else pa.int64() for c in _CHUNK_SCHEMA.split(", ")]
    done: list[dict] = []
    row: dict = {}
    before, turns = None, bytearray()
    for batch in batches:
        for conv, turn, same, initial, fault in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if not row or row["conv_id"] != conv or len(turns) == CHUNK:
                if row:
                    done.append(row | {"turns": bytes(turns)})
                k += 1
                row = dict.fromkeys(names, 0) | {"conv_id": conv, "part": part, "k": k, "opening": initial, "closing": None, "low": None, "high": None}
                turns = bytearray()
            if before == (conv, turn, same) and fault != "blank":
                fault = "duplicate"
            if fault:
                row[fault] += 1
            if row["closing"] is not None:
                row["illegal"] += row["closing"] + initial not in _LEGAL
            row["closing"] = initial
            if turn is not None and turn != row["high"]:
                row["low"], row["high"] = turn if row["low"] is None else row["low"], turn
                row["distinct_turns"] += 1
            place = _INITIALS.index(initial) if initial and initial in _INITIALS else 3
            turns.append(_DELETED if fault in ("blank", "duplicate") else 1 + 2 * place + (fault == "truncated"))
            before = conv, turn, same
        yield pa.RecordBatch.from_arrays([pa.array([r[n] for r in done], t) for n, t in zip(names, types, strict=True)], names=names)
        done = []
    if row:
        row["turns"] = bytes(turns)
        yield pa.RecordBatch.from_arrays([pa.array([row[n]], t) for n, t in zip(names, types, strict=True)], names=names)


def _guessed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Costs before each chunk as if its conversation ended with it."""
    for batch in batches:
        costs = [_costs_before(t, _END) for t in batch.column("turns").to_pylist()]
        yield batch.append_column("before", pa.array(costs, pa.list_(pa.int32())))


def _settled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The true costs after each chunk; conversations come from their last chunk to their first."""
    conv, after = None, _END
    for batch in batches:
        found = []
        for other, last, turns, before in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "last", "turns", "before")), strict=True):
            if last or other != conv:
                conv, after = other, _END
            found.append(after)
            after = _rerun(turns, after, _END, tuple(before))
        yield batch.drop_columns(["before"]).append_column("after", pa.array(found, pa.list_(pa.int32())))


def _exits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Where the trace of each chunk leads from each state."""
    for batch in batches:
        pairs = zip(batch.column("turns").to_pylist(), batch.column("after").to_pylist(), strict=True)
        exits = [[state for _, state, _ in _traced(t, tuple(a), [0, 1, 2, 3])] for t, a in pairs]
        yield batch.append_column("exits", pa.array(exits, pa.list_(pa.int32())))


def _entered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The state in which each chunk begins; conversations come from their first chunk to their last."""
    state = 0
    for batch in batches:
        found = []
        for last, exits in zip(batch.column("last").to_pylist(), batch.column("exits").to_pylist(), strict=True):
            found.append(state)
            state = 0 if last else exits[state]
        yield batch.drop_columns(["exits"]).append_column("start", pa.array(found, pa.int32()))


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edits and cost of each chunk."""
    for batch in batches:
        edits, costs = [], []
        for turns, after, start, last in zip(*(batch.column(c).to_pylist() for c in ("turns", "after", "start", "last")), strict=True):
            (found, state, cost), = _traced(turns, tuple(after), [start])
            edits.append(found + _LAST_EDITS[state] * last)
            costs.append(cost + _END[state] * last)
        yield batch.select(["conv_id", "part", "k"]).append_column("edits", pa.array(edits, pa.string())).append_column("cost", pa.array(costs, pa.int64()))


_COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Follow the audit in the row that begins each conversation and hash what it makes of the turns."""

    def rows() -> Iterator[dict]:
        for batch in batches:
            yield from batch.to_pylist()

    def repaired(audit: str, turns: Iterator[dict]) -> Iterator[str]:
        state = 0
        for edit in audit:
            turn = next(turns) if edit != "I" else {"text": ""}
            if edit == "K":
                state = _KEPT[state, _INITIALS.index(turn["role"][0])]
                yield f"{turn['role']}:{turn['text']}"
            elif edit != "D":
                state = _WANTED[state]
                yield f"{_ROLE[state]}:{turn['text']}"

    for _, turns in groupby(rows(), itemgetter("conv_id")):
        head = next(turns)
        digest, between = hashlib.sha256(), b""
        for line in repaired(head["audit"], turns):
            digest.update(between + line.encode())
            between = b"\n"
        values = [pa.array([head["conv_id"]], pa.int64()), *(pa.array([head[c]], pa.int64()) for c in _COUNTS), pa.array([head["audit"]]), pa.array([digest.hexdigest()])]
        yield pa.record_batch(values, names=["conv_id", *_COUNTS, "audit", "repaired_sha256"])


def _turn_order(turn: Column) -> Column:
    return F.struct(turn.isNotNull().alias("known"), turn.alias("turn"))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest edits that make every conversation an order of roles ``(system? (user assistant)+)?``.

    ``turns`` has conv_id, turn (long), role and text (string); other columns are ignored. A null
    role or text counts as one space. Turns go by number, null first; those of one number by role
    and text. The first fault of a turn counts: ``blank`` (nothing but spaces, tabs and line ends),
    ``duplicate`` (role and text came before), ``truncated`` (the last other character is not one of
    ``.!?``). Edits are Keep (cost 0), Rerole to user or assistant (2), Delete (3, needed for blank and
    duplicate turns) and Insert an empty turn of user or assistant (2); each truncated turn that stays
    costs 1. Roles go by their first letter. ``audit`` has the initials of the cheapest edits in order,
    the first in ASCII of equally cheap ones. ``illegal`` counts neighbours before the repair other than
    system-user, user-assistant and assistant-user; ``gaps`` the numbers missing between the least and
    largest turn. ``repaired_sha256`` is of the repaired turns as ``role:text``, joined by line ends. One
    row per conv_id, also for null; an empty table gives an empty result.

    A conversation's hash needs its texts one after the other, so one task reads them as a stream;
    all else about a long conversation is shared out.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(" "))
    role = F.coalesce(F.col("role").cast("string"), F.lit(" "))
    turns = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    bare = F.rtrim("text", F.lit(_SPACE))
    same = F.md5(F.concat(F.coalesce(F.col("conv_id").cast("string"), F.lit("")), F.lit(":"), F.length("role").cast("string"), F.lit(":"), "role", "text"))
    marked = turns.withColumn("same", same)
    first = marked.groupBy("same").agg(F.count("*").alias("n"), F.min(_turn_order(F.col("turn"))).alias("first")).filter("n > 1").select("same", "first")
    fault = (
        F.when(bare == "", "blank").when(F.col("first") < _turn_order(F.col("turn")), "duplicate").when(~F.right(bare, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    order = ["conv_id", "turn", "role", "text"]
    chunks = materialize(
        marked.join(first, "same", "left").select(*order, "same", F.substring("role", 1, 1).alias("initial"), fault.alias("fault"))
        .repartitionByRange(*order).sortWithinPartitions(*order)
        .select("conv_id", "turn", "same", "initial", "fault").mapInArrow(_chunks, _CHUNK_SCHEMA),
        "turn-chunks",
    )
    place = Window.partitionBy("conv_id").orderBy("part", "k")
    linked = chunks.withColumn("last", F.lead("k").over(place).isNull()).withColumn("alone", F.col("last") & F.lag("k").over(place).isNull())
    linked = linked.select("conv_id", "part", "k", "turns", "last", "alone")
    whole = linked.filter("alone").select("conv_id", "part", "k", "turns", "last", F.lit(list(_END)).cast("array<int>").alias("after"), F.lit(0).alias("start"))
    keys = "conv_id long, part long, k long, turns binary, last boolean"
    parts = materialize(linked.filter("not alone").select("conv_id", "part", "k", "turns", "last").mapInArrow(_guessed, f"{keys}, before array<int>"), "guessed-chunks")
    parts = parts.repartition("conv_id").sortWithinPartitions("conv_id", F.desc("part"), F.desc("k")).mapInArrow(_settled, f"{keys}, after array<int>")
    parts = materialize(parts, "settled-chunks").mapInArrow(_exits, f"{keys}, after array<int>, exits array<int>")
    parts = parts.repartition("conv_id").sortWithinPartitions("conv_id", "part", "k").mapInArrow(_entered, f"{keys}, after array<int>, start int")
    edits = whole.unionByName(parts).mapInArrow(_edited, "conv_id long, part long, k long, edits string, cost long")

    before = F.lag("closing").over(place)
    joint = F.when(before.isNotNull() & ~F.concat(before, "opening").isin(*_LEGAL), 1).otherwise(0)
    again = F.when(F.max("high").over(place.rowsBetween(Window.unboundedPreceding, -1)) == F.col("low"), 1).otherwise(0)
    counts = (
        chunks.withColumn("illegal", F.col("illegal") + joint).withColumn("distinct_turns", F.col("distinct_turns") - again)
        .groupBy("conv_id")
        .agg(
            F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("distinct_turns"), F.lit(0)).alias("gaps"),
            *(F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal")),
        )
    )
    audits = edits.groupBy("conv_id").agg(
        F.sum("cost").alias("cost"), F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("part", "k", "edits"))), lambda c: c["edits"]), "").alias("audit")
    )
    heads = counts.join(audits.withColumnRenamed("conv_id", "of"), F.col("conv_id").eqNullSafe(F.col("of"))).drop("of")
    stream = heads.withColumn("body", F.lit(0)).unionByName(turns.withColumn("body", F.lit(1)), allowMissingColumns=True)
    return (
        stream.repartition("conv_id").sortWithinPartitions("conv_id", "body", "turn", "role", "text")
        .mapInArrow(_hashed, f"conv_id long, {', '.join(f'{c} long' for c in _COUNTS)}, audit string, repaired_sha256 string")
    )
