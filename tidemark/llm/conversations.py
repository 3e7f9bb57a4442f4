"""Repair of conversations whose turns are lost, repeated, cut off or given to the wrong side.

A sound conversation is an optional system turn and pairs of a user's and an
assistant's turn, or nothing. A generalised LR parser reads the turns of a
conversation over that grammar. Before and at each turn it may edit: delete the turn,
give it to another role, or insert an empty one, each at a price. All stacks that this
makes are kept as one graph whose nodes share what lies below them; stacks with equal
tops are merged to the one of least cost, and of these to the one whose edits come
first in ASCII order. So the edits found are the cheapest of all.

Turns are put in order over all conversations at once and looked at in blocks, so one
endless conversation is spread over the tasks like many short ones. Only one letter for
each of its turns, of which its audit consists as well, comes together in one place.

Nulls in ``role`` and ``text`` count as one space, rows of a null ``conv_id`` are one
conversation, and turns without a number come first. Turns of equal number are ordered
by role and text. Repeated rows are duplicate turns. Other columns are left out. An
empty table gives empty results.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.storage import stored

# Turns looked at together, a power of two.
BLOCK = 4096

WHITE_SPACE = "\t\n\x0b\x0c\r "

ROLES = {"u": "user", "a": "assistant"}

# The LR automaton of the grammar
#     talk:  nothing | turns | system turns
#     turns: user assistant | turns user assistant
# Where a role leads from each state, how many parts a finished rule for "turns" takes
# off the stack, where "turns" then leads, and the states in which a talk may end.
SHIFTS = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 5}, 3: {"u": 6}, 4: {"u": 6}, 6: {"a": 7}}
FINISHED = {5: 2, 7: 3}
AFTER_TURNS = {0: 3, 1: 4}
ENDS = {0, 3, 4}


class Prices(NamedTuple):
    """What each edit costs, and what a truncated turn adds if it stays."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


class Stack(NamedTuple):
    """A top of the stack graph: the cheapest way to reach its state.

    ``rank`` orders the edits made up to the last turn, ``edits`` are those made since,
    ``roles`` the roles they give, and ``past`` links to all before.
    """

    cost: int
    rank: int
    edits: str
    roles: str
    state: int
    below: Stack | None
    past: tuple | None


def _after(stack: Stack, role: str, price: int, edit: str, given: str) -> Iterator[Stack]:
    """The stack with one more role on it, if the grammar allows that role here."""
    if state := SHIFTS.get(stack.state, {}).get(role):
        below = stack
        if parts := FINISHED.get(state):
            for _ in range(parts - 1):
                below = below.below
            state = AFTER_TURNS[below.state]
        yield Stack(stack.cost + price, stack.rank, stack.edits + edit, stack.roles + given, state, below, stack.past)


def _merged(stacks: Iterable[Stack]) -> dict[int, Stack]:
    """One stack per top: that of least cost, then of least edits."""
    best: dict[int, Stack] = {}
    for s in stacks:
        if s.state not in best or s[:3] < best[s.state][:3]:
            best[s.state] = s
    return best


def _with_inserts(tops: dict[int, Stack], price: int) -> dict[int, Stack]:
    """The tops and all that inserted turns lead to from them."""
    new = tops
    while new:
        found = _merged(n for s in new.values() for role in ROLES for n in _after(s, role, price, "I", role))
        new = {state: s for state, s in found.items() if state not in tops or s[:3] < tops[state][:3]}
        tops = tops | new
    return tops


@lru_cache(20_000)
def cheapest_edits(roles: str, faults: str, prices: Prices = Prices()) -> tuple[int, str, str]:
    """Cost, edits and given roles of the cheapest repair.

    ``roles`` has the initial of each turn's role and ``faults`` its fault: ``b`` blank,
    ``d`` duplicate, ``t`` truncated or ``-``. Blank and duplicate turns must go. Edits are
    K keep, R rerole, D delete and I insert; the role given is ``-`` for K and D.
    """
    tops = {0: Stack(0, 0, "", "", 0, None, None)}
    for role, fault in zip(roles, faults, strict=True):
        offers = []
        for s in _with_inserts(tops, prices.insert).values():
            offers.append(s._replace(cost=s.cost + prices.delete, edits=s.edits + "D", roles=s.roles + "-"))
            if fault not in "bd":
                extra = prices.truncated if fault == "t" else 0
                offers += _after(s, role, extra, "K", "-")
                for other in ROLES:
                    offers += _after(s, other, extra + prices.rerole, "R", other)
        # No edits are the beginning of others here, as all end with the same turn; so their order is settled for good.
        ranked = sorted(_merged(offers).values(), key=lambda s: (s.rank, s.edits))
        tops = {s.state: s._replace(rank=i, edits="", roles="", past=(s.past, s.edits, s.roles)) for i, s in enumerate(ranked)}
    best = min((s for s in _with_inserts(tops, prices.insert).values() if s.state in ENDS), key=lambda s: s[:3])
    parts, past = [(best.edits, best.roles)], best.past
    while past:
        past, edits, given = past
        parts.append((edits, given))
    return best.cost, "".join(e for e, _ in reversed(parts)), "".join(r for _, r in reversed(parts))


def number_turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``role`` and ``text`` of all turns, with their ``place`` in the order of all conversations."""
    clean = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    ranged = clean.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 16)).sortWithinPartitions("conv_id", "turn", "role", "text")
    return stored(ranged.withColumn("place", F.monotonically_increasing_id()), "turns")


def find_faults(numbered: DataFrame) -> DataFrame:
    """One row per turn of ``number_turns``: its place, the initial of its role, and its first fault, as ``cheapest_edits`` takes them."""
    last = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    kind = F.when(last == "", "b").when(last.isin(".", "!", "?"), "-").otherwise("t")
    initial = F.substring("role", 1, 1)
    # Two hashes stand for role and text.
    looks = [F.xxhash64("role", "text").alias("look"), F.xxhash64(F.lit(1), "text", "role").alias("other_look")]
    slim = numbered.select("conv_id", "turn", "place", F.when(initial.isin("s", "u", "a"), initial).otherwise("x").alias("role"), kind.alias("fault"), *looks)
    first = slim.groupBy("conv_id", "look", "other_look").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    seen = F.when(F.col("first").isNull() & (F.col("fault") != "b"), "d").otherwise(F.col("fault"))
    return slim.join(first, "place", "left").select("conv_id", "turn", "place", "role", seen.alias("fault"))


def _edits(roles: Column, faults: Column, prices: Prices) -> Column:
    kind = T.StructType([T.StructField("cost", T.LongType()), T.StructField("audit", T.StringType()), T.StructField("given", T.StringType())])

    @F.arrow_udf(kind)
    def edits(roles: pa.Array, faults: pa.Array) -> pa.Array:
        found = [cheapest_edits(*x, prices) for x in zip(roles.to_pylist(), faults.to_pylist())]
        cost, audit, given = zip(*found) if found else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(cost, pa.int64()), pa.array(audit, pa.string()), pa.array(given, pa.string())], ["cost", "audit", "given"])

    return edits(roles, faults)


def repair(numbered: DataFrame, prices: Prices = Prices()) -> DataFrame:
    """Faults and cheapest edits of each conversation of ``number_turns``.

    Columns: ``conv_id``; ``gaps``, the numbers missing between the least and the greatest
    turn; ``blank``, ``duplicate`` and ``truncated`` turns; ``illegal`` neighbours; ``cost``;
    ``audit``, the edits in order; ``given``, the roles they give; and ``blocks``, where the turns lie.
    """
    row = F.sort_array(F.collect_list(F.struct("place", "turn", "role", "fault"))).alias("rows")
    blocks = find_faults(numbered).groupBy("conv_id", F.shiftright("place", BLOCK.bit_length() - 1).alias("block")).agg(row)
    text = lambda field: F.array_join(F.transform("rows", lambda r: r[field]), "")
    numbers = F.array_compact(F.array_distinct(F.col("rows.turn")))
    block = F.struct(
        F.col("rows")[0]["place"].alias("place"), F.size("rows").alias("size"), text("role").alias("roles"), text("fault").alias("faults"),
        F.size(numbers).alias("numbers"), F.array_min(numbers).alias("low"), F.array_max(numbers).alias("high"),
    )
    whole = blocks.select("conv_id", block.alias("b")).groupBy("conv_id").agg(F.sort_array(F.collect_list("b")).alias("blocks"))
    whole = whole.select("conv_id", "blocks", F.array_join("blocks.roles", "").alias("roles"), F.array_join("blocks.faults", "").alias("faults"))
    # Turns of one number can lie on both sides of a border between blocks.
    shared = F.expr("size(filter(zip_with(blocks.high, slice(blocks.low, 2, size(blocks)), (a, b) -> a = b), x -> x))")
    distinct = F.aggregate("blocks.numbers", F.lit(0), lambda a, b: a + b) - shared
    gaps = F.coalesce(F.array_max("blocks.high") - F.array_min("blocks.low") + 1 - distinct, F.lit(0))
    illegal = F.length("roles") - 1 - F.regexp_count("roles", F.lit("(?=su|ua|au)"))
    count = lambda fault: F.regexp_count("faults", F.lit(fault)).cast("long")
    return whole.select(
        "conv_id", gaps.cast("long").alias("gaps"), count("b").alias("blank"), count("d").alias("duplicate"), count("t").alias("truncated"),
        illegal.cast("long").alias("illegal"), _edits(F.col("roles"), F.col("faults"), prices).alias("e"),
        F.transform("blocks", lambda b: F.struct(b["place"].alias("place"), b["size"].alias("size"))).alias("blocks"),
    ).select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "e.*", "blocks")


def _edit_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per edit, with the place of its turn; an inserted turn takes the place of the next one, or of the last."""
    letters = lambda rows: pa.array(np.frombuffer("".join(rows).encode(), "S1").astype(str), pa.string())

    def rows(places: list[np.ndarray], steps: list[np.ndarray], edits: list[str], given: list[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(places)), pa.array(np.concatenate(steps)), letters(edits), letters(given)], ["place", "step", "edit", "given"])

    for batch in batches:
        places, steps, audits, given = [], [], [], []
        for row in batch.to_pylist():
            turns = np.concatenate([b["place"] + np.arange(b["size"]) for b in row["blocks"]])
            inserted = np.frombuffer(row["audit"].encode(), "S1") == b"I"
            places.append(turns[np.minimum(np.cumsum(~inserted) - ~inserted, len(turns) - 1)])
            steps.append(np.arange(len(inserted)))
            audits.append(row["audit"])
            given.append(row["given"])
            if len(audits) == 1000 or len(row["audit"]) > 100_000:
                yield rows(places, steps, audits, given)
                places, steps, audits, given = [], [], [], []
        if audits:
            yield rows(places, steps, audits, given)


def repaired_turns(numbered: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns of all conversations after repair: ``conv_id``, ``step`` (ascending order), ``edit``, ``role`` and ``text``."""
    edits = repairs.select("audit", "given", "blocks").mapInArrow(_edit_rows, "place long, step long, edit string, given string").where("edit != 'D'")
    role = F.when(F.col("given") == "-", F.col("role")).when(F.col("given") == "u", ROLES["u"]).otherwise(ROLES["a"])
    text = F.when(F.col("edit") == "I", "").otherwise(F.col("text"))
    return numbered.join(edits, "place").select("conv_id", "step", "edit", role.alias("role"), text.alias("text"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's turns, written ``role:text`` and joined by new lines, in the order of ``step``.

    A hash can't be split, so the turns of a conversation pass one task in order; it holds only the state of the hash.
    """

    schema = T.StructType([turns.schema["conv_id"], T.StructField("sha256", T.StringType())])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for conv_id, line in zip(batch["conv_id"].to_pylist(), batch["line"].to_pylist()):
                if digest and conv_id == current:
                    digest.update(b"\n")
                else:
                    if digest:
                        done.append({"conv_id": current, "sha256": digest.hexdigest()})
                    current, digest = conv_id, hashlib.sha256()
                digest.update(line.encode())
            yield pa.RecordBatch.from_pylist(done, kind := pa.schema([batch.schema.field("conv_id"), ("sha256", pa.string())]))
        if digest:
            yield pa.RecordBatch.from_pylist([{"conv_id": current, "sha256": digest.hexdigest()}], kind)

    lines = turns.select("conv_id", "step", F.concat("role", F.lit(":"), "text").alias("line"))
    ordered = lines.repartition("conv_id").sortWithinPartitions("conv_id", "step").select("conv_id", "line")
    return ordered.mapInArrow(digests, schema)
