"""Repair of conversations whose turns are damaged or out of order, at the least cost.

A sound conversation is empty, or alternates user and assistant turns, ends with an
assistant's and may begin with one system turn. Its turns are parsed by the grammar in
``RULES`` while each may also be kept (K), dropped (D), given another role (R) or
preceded by an inserted one (I). Several parses run side by side on a graph of stacks;
parses whose stacks end alike go on as one, with the smaller cost, or with the edits that
come first in the alphabet if costs are equal. Of two such parses none has the other's
edits plus more, as an insertion costs something, so the choice stands whatever follows.

A long conversation is cut into blocks of turns. Each block is parsed on its own from
every stack that can precede it, and a conversation then only chains its blocks.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from wardstar.llm.storage import saved, text_key

#: What the last symbols of a stack become once they are complete. ``u``, ``a`` and ``s`` are turns by their role.
RULES = ((("s", "u"), "open"), (("closed", "u"), "open"), (("u",), "open"), (("open", "a"), "closed"))
EMPTY, SYSTEM, OPEN, CLOSED = "", "s", "open", "closed"
STACKS, COMPLETE = (EMPTY, SYSTEM, OPEN, CLOSED), (EMPTY, CLOSED)
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
ROLES = {"u": "user", "a": "assistant"}
#: Turns of a block, as a power of two.
BLOCK_BITS = 10
SOUND, BLANK, DUPLICATE, CUT_OFF = "-", "b", "d", "t"
_WHITE = r"\x20\x09-\x0D"
_TIED_CHARS = 200


def pushed(stack: str, role: str) -> str | None:
    """The stack after one more turn, or None if no conversation goes on like that.

    Every stack that a conversation can have reduces to a single symbol, or to none.
    """
    symbols = (stack, role) if stack else (role,)
    for ending, result in RULES:
        if symbols == ending:
            return result
    return SYSTEM if symbols == (SYSTEM,) else None


Parses = dict[str, tuple[int, str]]


def _merge(parses: Parses, stack: str | None, cost: int, edits: str) -> bool:
    """Add a parse unless one with the same stack is as good; tells whether it was added."""
    if stack is None or (stack in parses and parses[stack] <= (cost, edits)):
        return False
    parses[stack] = cost, edits
    return True


def _with_insertions(parses: Parses) -> Parses:
    waiting = list(parses)
    while waiting:
        stack = waiting.pop()
        cost, edits = parses[stack]
        for role in ROLES:
            if _merge(parses, following := pushed(stack, role), cost + INSERT, edits + "I"):
                waiting.append(following)
    return parses


@lru_cache(maxsize=50_000)
def parsed(before: str, roles: str, faults: str) -> Parses:
    """Best cost and edits for each stack that some turns can leave after the stack ``before``."""
    parses = _with_insertions({before: (0, "")})
    for role, fault in zip(roles, faults, strict=True):
        after: Parses = {}
        for stack, (cost, edits) in parses.items():
            _merge(after, stack, cost + DELETE, edits + "D")
            if fault in (SOUND, CUT_OFF):
                cost += TRUNCATED * (fault == CUT_OFF)
                _merge(after, pushed(stack, role), cost, edits + "K")
                for other in ROLES:
                    _merge(after, pushed(stack, other), cost + REROLE, edits + "R")
        parses = _with_insertions(after)
    return parses


def _chained(conv_id: object, blocks: Iterator[dict]) -> dict:
    """Report on one conversation and the edits of each of its blocks, which come in order."""
    parses, edits, roles, faults, ats, ends = {EMPTY: (0, "")}, [], [], [], [], [0]
    low = high = None
    distinct = 0
    for block in blocks:
        after: Parses = {}
        for p in block["parses"]:
            if p["before"] in parses:
                cost, so_far = parses[p["before"]]
                _merge(after, p["after"], cost + p["cost"], so_far + p["edits"])
        shared = os.path.commonprefix([e for _, e in after.values()])
        edits.append(shared)
        parses = {stack: (cost, e[len(shared) :]) for stack, (cost, e) in after.items()}
        if block["distinct_turns"]:
            distinct += block["distinct_turns"] - (block["first_turn"] == high)
            low, high = block["first_turn"] if low is None else low, block["last_turn"]
        roles.append(block["roles"])
        faults.append(block["faults"])
        ats.append(block["at"])
        ends.append(ends[-1] + len(block["roles"]))
    cost, last = min(parses[stack] for stack in COMPLETE if stack in parses)
    audit, roles, faults = "".join([*edits, last]), "".join(roles), "".join(faults)

    letters = np.frombuffer(audit.encode(), np.uint8)
    uses, stays = letters != ord("I"), np.append(0, np.cumsum(letters != ord("D")))
    cuts = np.append(0, np.flatnonzero(uses) + 1)[ends]
    cuts[-1] = len(audit)
    first = audit.lstrip("D")
    with_system = first[:1] == "K" and roles[len(audit) - len(first)] == SYSTEM
    pieces = [{"at": at, "edits": audit[a:b], "position": stays[a], "with_system": with_system} for at, (a, b) in zip(ats, pairwise(cuts), strict=True)]
    counts = {name: faults.count(fault) for name, fault in (("blank", BLANK), ("duplicate", DUPLICATE), ("truncated", CUT_OFF))}
    gaps = 0 if low is None else high - low + 1 - distinct
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in pairwise(roles))
    return {"conv_id": conv_id, "gaps": gaps, **counts, "illegal": illegal, "cost": cost, "audit": audit, "blocks": pieces}


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[dict]]]:
    """Rows of a sorted partition by ``conv_id``, without holding those of a whole conversation."""
    return groupby((row for batch in batches for k in range(0, len(batch), 100) for row in batch[k : k + 100].to_pylist()), itemgetter("conv_id"))


class Repair(NamedTuple):
    """``report`` has a row for each conversation, ``turns`` one for each turn of the repaired conversations."""

    report: DataFrame
    turns: DataFrame


def repaired(conversations: DataFrame) -> Repair:
    """Find the faults of every conversation and repair it at the least cost.

    ``conversations`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Rows with a null ``conv_id`` are one conversation. A null role fits nowhere and a
    null text is empty. Turns are read by number, nulls first, and those of one number by
    role and text.

    A turn is blank if its text has nothing but white space, a duplicate if an earlier turn
    has its role and text, and truncated if its text does not end with ``.``, ``!`` or ``?``.
    Blank and duplicate turns must be dropped, for 2; giving a turn another role costs 1,
    inserting an empty one 5, and leaving a truncated one 5.

    ``report``: ``conv_id``, ``gaps`` (turn numbers missing between the least and the
    greatest), ``blank``, ``duplicate``, ``truncated``, ``illegal`` (neighbours whose roles do
    not follow each other), ``cost`` and ``audit``, the edits in order. ``turns``: ``conv_id``,
    ``position`` from 0, ``turn`` (null for inserted ones), ``role`` and ``text``.
    """
    conv = StructField("conv_id", conversations.schema["conv_id"].dataType)
    numbered = conversations.select("conv_id", "turn", "role", F.coalesce("text", F.lit("")).alias("text"), text_key(F.col("text")).alias("key"), F.monotonically_increasing_id().alias("row"))
    rows = saved(numbered, "turns")
    first = rows.groupBy("conv_id", "role", "key").agg(F.min(F.struct("turn", "row")).alias("f")).select("f.row", F.lit(True).alias("is_first"))
    text = F.col("text")
    fault = (
        F.when(~text.rlike(f"[^{_WHITE}]"), BLANK).when(F.col("is_first").isNull(), DUPLICATE)
        .when(~text.rlike(rf"[.!?][{_WHITE}]*\z"), CUT_OFF).otherwise(SOUND)
    )
    initial = F.coalesce(F.regexp_extract("role", "^[sua]", 0), F.lit(""))
    marked = rows.join(first, "row", "left").select(
        "conv_id", "turn", F.substring("role", 1, _TIED_CHARS).alias("tied_role"), F.substring("text", 1, _TIED_CHARS).alias("tied_text"), "key", "row",
        F.when(initial == "", "?").otherwise(initial).alias("role"), fault.alias("fault"),
    )
    order = ["conv_id", "turn", "tied_role", "tied_text", "key", "row"]
    placed = marked.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = saved(placed.select("conv_id", "turn", "row", "role", "fault", F.monotonically_increasing_id().alias("place")), "turns-in-order")

    @F.arrow_udf("array<struct<before string, after string, cost long, edits string>>")
    def parse(roles: pa.Array, faults: pa.Array) -> pa.Array:
        every = []
        for r, f in zip(roles.to_pylist(), faults.to_pylist(), strict=True):
            every.append([{"before": b, "after": a, "cost": c, "edits": e} for b in STACKS for a, (c, e) in parsed(b, r, f).items()])
        return pa.array(every, pa.list_(pa.struct([("before", pa.string()), ("after", pa.string()), ("cost", pa.int64()), ("edits", pa.string())])))

    blocks = placed.groupBy("conv_id", F.shiftright("place", BLOCK_BITS)).agg(F.array_sort(F.collect_list(F.struct("place", "turn", "row", "role", "fault"))).alias("t"))
    given = F.filter("t.turn", lambda n: n.isNotNull())
    blocks = saved(blocks.select(
        "conv_id", F.col("t")[0].place.alias("at"), F.col("t.row").alias("rows"), F.array_join("t.role", "").alias("roles"), F.array_join("t.fault", "").alias("faults"),
        F.array_min(given).alias("first_turn"), F.array_max(given).alias("last_turn"), F.size(F.array_distinct(given)).alias("distinct_turns"),
    ), "blocks")

    numbers = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
    pieces = "blocks array<struct<at long, edits string, position long, with_system boolean>>"
    schema = StructType([conv, *StructType.fromDDL(f"{numbers}, {pieces}")])

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv_id, its_blocks in _conversations(batches):
            yield pa.RecordBatch.from_pylist([_chained(conv_id, its_blocks)], to_arrow_schema(schema))

    chained = blocks.drop("rows").withColumn("parses", parse("roles", "faults")).repartition("conv_id").sortWithinPartitions("conv_id", "at")
    report = saved(chained.mapInArrow(chain, schema), "repairs")

    @F.arrow_udf("array<struct<nth int, position long, role string>>")
    def apply(pieces: pa.Array) -> pa.Array:
        found = []
        for piece in pieces.to_pylist():
            nth, position, turns = 0, piece["position"], []
            for edit in piece["edits"]:
                if edit != "D":
                    role = None if edit == "K" else ("user", "assistant")[(position - piece["with_system"]) % 2]
                    turns.append({"nth": None if edit == "I" else nth, "position": position, "role": role})
                    position += 1
                nth += edit != "I"
            found.append(turns)
        return pa.array(found, pa.list_(pa.struct([("nth", pa.int32()), ("position", pa.int64()), ("role", pa.string())])))

    pieces = report.select(F.explode("blocks").alias("b")).select("b.at", F.explode(apply("b")).alias("e")).join(blocks.select("at", "conv_id", "rows"), "at")
    kept = pieces.select("conv_id", "e.position", F.col("e.role").alias("new_role"), F.get("rows", F.col("e.nth")).alias("row"))
    turns = kept.join(rows.select("row", "turn", "role", "text"), "row", "left")
    turns = turns.select("conv_id", "position", "turn", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return Repair(report.drop("blocks"), turns)


def fingerprints(turns: DataFrame) -> DataFrame:
    """SHA-256 in hex of every conversation's ``role:text`` lines by ``position``: ``conv_id`` and ``sha256``.

    A conversation streams through one task, as the digest must read it in order, but is never held whole.
    """
    schema = StructType([StructField("conv_id", turns.schema["conv_id"].dataType)]).add("sha256", "string")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv_id, its_turns in _conversations(batches):
            state = hashlib.sha256()
            for row in its_turns:
                state.update(f"{chr(10) if row['position'] else ''}{row['role']}:{row['text']}".encode())
            yield pa.RecordBatch.from_pylist([{"conv_id": conv_id, "sha256": state.hexdigest()}], to_arrow_schema(schema))

    ordered = turns.select("conv_id", "position", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "position")
    return ordered.mapInArrow(digest, schema)
