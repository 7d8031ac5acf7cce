"""A stored table that is updated by key and can be read as of any recent period.

The rows lie in hash partitions of the key. Changes are appended to a log, each with the
period (a day, an hour) it belongs to, so publishing a period writes its changes and not
the table. A read merges the log, up to the period asked for, into the rows. Periods that
need no longer be told apart are folded into the rows, which rewrites only the partitions
that hold a changed key.

Every step writes new folders and then one small state file that names all folders in
use. A step that stops half-way leaves the state before it in force; running it again is
safe, as a change that is already in does nothing. An earlier state can be restored as
long as its folders exist, without copying a row.

Periods are texts that sort in time order, such as ISO dates.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardstar.operators.merge import FIRST, upsert, with_bookkeeping, without_bookkeeping
from wardstar.session import delete_made, list_dirs, list_files, note_made, read_marker, write_marker

PERIOD, ADDED, PART = "_period", "_added", "_part"
_STATE = ".json"


@dataclass(frozen=True)
class State:
    """Folders in use and how far the log is folded into the rows."""

    number: int
    key: str
    seq: str
    update_cols: list[str]
    schema: str
    log_schema: str
    n_parts: int
    parts: dict[str, str]
    folded: str
    last_fold: int
    log: dict[str, str]
    seen: list[str]


def states(spark: SparkSession, root: str) -> list[int]:
    """Numbers of all recorded states, oldest first."""
    return [int(name[: -len(_STATE)]) for name in list_files(spark, f"{root}/states") if name.endswith(_STATE)]


def state(spark: SparkSession, root: str, number: int | None = None) -> State | None:
    """The current or an earlier state; None if the table does not exist."""
    found = states(spark, root)
    if not found:
        return None
    return State(**json.loads(read_marker(spark, f"{root}/states/{number if number is not None else found[-1]:020d}{_STATE}")))


def _commit(spark: SparkSession, root: str, new: State) -> State:
    write_marker(spark, f"{root}/states/{new.number:020d}{_STATE}", json.dumps(asdict(new)))
    return new


def _written(df: DataFrame, root: str, kind: str, by_part: bool = False) -> str:
    folder = f"{kind}-{uuid.uuid4().hex[:12]}"
    note_made(f"{root}/{folder}")
    (df.write.partitionBy(PART) if by_part else df.write).parquet(f"{root}/{folder}")
    return folder


def _part(key: str, n_parts: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_parts)).cast("int")


def _write_parts(df: DataFrame, root: str, key: str, n_parts: int) -> dict[str, str]:
    """Write rows by hash partition; a large partition gets several files."""
    folder = _written(df.withColumn(PART, _part(key, n_parts)).hint("rebalance", PART), root, "rows", by_part=True)
    names = [d for d in list_dirs(df.sparkSession, f"{root}/{folder}") if d.startswith(f"{PART}=")]
    return {name.split("=")[1]: f"{folder}/{name}" for name in names}


def _read(spark: SparkSession, root: str, folders: Sequence[str], schema: str) -> DataFrame:
    kind = StructType.fromJson(json.loads(schema))
    return spark.read.schema(kind).parquet(*(f"{root}/{f}" for f in folders)) if folders else spark.createDataFrame([], kind)


def create(table: DataFrame, root: str, key: str, update_cols: Sequence[str], period: str, seq: str = "change_id", n_parts: int = 32) -> State:
    """Store ``table`` as it stood at the end of ``period``.

    Changes will replace ``update_cols`` of the rows that have their ``key``; ``seq`` numbers the
    changes. Choose ``n_parts`` so that a partition is about a gigabyte.
    """
    rows = with_bookkeeping(table)
    log = table.withColumns({seq: F.lit(0).cast("long"), PERIOD: F.lit(""), ADDED: F.lit(0)})
    parts = _write_parts(rows, root, key, n_parts)
    return _commit(table.sparkSession, root, State(0, key, seq, list(update_cols), rows.schema.json(), log.schema.json(), n_parts, parts, period, 0, {}, []))


def _pending(spark: SparkSession, root: str, now: State, upto: str | None) -> DataFrame:
    """Logged changes that are not in the rows yet, up to a period."""
    log = _read(spark, root, list(now.log), now.log_schema)
    waiting = log.where((F.col(PERIOD) > now.folded) | (F.col(ADDED) > now.last_fold))
    return (waiting if upto is None else waiting.where(F.col(PERIOD) <= upto)).drop(PERIOD, ADDED)


def _ids(spark: SparkSession, root: str, now: State) -> DataFrame:
    """Number, key and period of every change ever added."""
    columns = [now.seq, now.key, PERIOD]
    thin = json.dumps({"type": "struct", "fields": [f for f in json.loads(now.log_schema)["fields"] if f["name"] in columns]})
    return _read(spark, root, [*now.log, *now.seen], thin).select(*columns)


def add(spark: SparkSession, root: str, changes: DataFrame, period: Column) -> bool:
    """Log new changes under their ``period``; tells whether there were any.

    ``changes`` has the columns of the table and ``seq``. Changes that were added before are
    recognised by number and period and left out. A change of a period that is already
    folded counts for every state that can still be read.
    """
    now = state(spark, root)
    given = changes.withColumn(PERIOD, F.coalesce(period.cast("string"), F.lit(""))).dropDuplicates([now.seq])
    low, high = given.agg(F.min(PERIOD), F.max(PERIOD)).first()
    if low is None:
        return False
    known = _ids(spark, root, now).where(F.col(PERIOD).between(low, high)).select(now.seq, PERIOD)
    columns = [f["name"] for f in json.loads(now.log_schema)["fields"]]
    new = given.join(known, [now.seq, PERIOD], "left_anti").withColumn(ADDED, F.lit(now.number + 1)).select(*columns)
    folder = _written(new, root, "log")
    last = _read(spark, root, [folder], now.log_schema).agg(F.max(PERIOD)).first()[0]
    if last is None:
        delete_made(spark, f"{root}/{folder}")
        return False
    _commit(spark, root, replace(now, number=now.number + 1, log={**now.log, folder: last}))
    return True


def read(spark: SparkSession, root: str, period: str | None = None, number: int | None = None) -> DataFrame:
    """The table now, at the end of an earlier ``period``, or in the earlier state ``number``.

    Raises ValueError for a period before the last folded one.
    """
    now = state(spark, root, number)
    if period is not None and period < now.folded:
        raise ValueError(f"the state at the end of {period} has expired; the earliest is {now.folded}")
    rows = _read(spark, root, list(now.parts.values()), now.schema)
    return without_bookkeeping(upsert(rows, _pending(spark, root, now, period), now.key, now.update_cols, now.seq) if now.log else rows)


def fold(spark: SparkSession, root: str, period: str | None = None) -> State:
    """Put the changes up to ``period`` (None: all) into the rows, rewriting only partitions with a changed key.

    States before ``period`` can no longer be read from the new state.
    """
    now = state(spark, root)
    upto = max([now.folded, *now.log.values()]) if period is None else max(period, now.folded)
    due = _pending(spark, root, now, upto)
    touched = {str(r[0]) for r in due.where(F.col(now.key).isNotNull()).select(_part(now.key, now.n_parts)).distinct().collect()}
    parts = {p: f for p, f in now.parts.items() if p not in touched}
    if touched:
        rows = _read(spark, root, [f for p, f in now.parts.items() if p in touched], now.schema)
        parts |= _write_parts(upsert(rows, due, now.key, now.update_cols, now.seq), root, now.key, now.n_parts)
    done = [f for f, last in now.log.items() if last <= upto]
    seen = list(now.seen)
    if done:
        seen.append(_written(_ids(spark, root, replace(now, log=dict.fromkeys(done, ""), seen=[])), root, "seen"))
    number = now.number + 1
    log = {f: last for f, last in now.log.items() if f not in done}
    return _commit(spark, root, replace(now, number=number, parts=parts, folded=upto, last_fold=number, log=log, seen=seen))


def delete(spark: SparkSession, root: str, condition: Column) -> State:
    """Delete the rows for which ``condition`` is true, rewriting only partitions that have any."""
    now = fold(spark, root)
    hit = F.coalesce(condition, F.lit(False))
    rows = _read(spark, root, list(now.parts.values()), now.schema)
    touched = {str(r[0]) for r in rows.where(hit).select(_part(now.key, now.n_parts)).distinct().collect()}
    parts = {p: f for p, f in now.parts.items() if p not in touched}
    if touched:
        left = _read(spark, root, [f for p, f in now.parts.items() if p in touched], now.schema).where(~hit)
        parts |= _write_parts(left, root, now.key, now.n_parts)
    return _commit(spark, root, replace(now, number=now.number + 1, parts=parts))


def restore(spark: SparkSession, root: str, number: int) -> State:
    """Make an earlier state the current one again. Nothing is copied."""
    return _commit(spark, root, replace(state(spark, root, number), number=state(spark, root).number + 1))


def last_period(spark: SparkSession, root: str) -> str:
    """The latest period with a change, or the one the table was created for."""
    now = state(spark, root)
    return max([now.folded, *now.log.values()])


def periods(spark: SparkSession, root: str) -> DataFrame:
    """What each period with a change did, and whether its state can still be read.

    The earliest period that can be read has a row even without a change.

    Columns ``period``, ``changes``, ``updated`` (keys that the table had before), ``inserted``,
    ``table_rows`` at its end and ``readable``. Computed from the numbers of all changes, so
    it does not depend on how they were delivered.
    """
    now = state(spark, root)
    ids = _ids(spark, root, now)
    rows = _read(spark, root, list(now.parts.values()), now.schema).select(now.key, FIRST).where(F.col(FIRST).isNull())
    by_key = ids.where(F.col(now.key).isNotNull()).groupBy(now.key, PERIOD).agg(F.lit(1).alias("n"))
    new = by_key.groupBy(now.key).agg(F.min(PERIOD).alias(PERIOD)).join(rows, now.key, "left_anti")
    parts = [
        ids.groupBy(PERIOD).agg(F.count(F.lit(1)).alias("changes"), F.lit(0).alias("touched"), F.lit(0).alias("inserted")),
        by_key.groupBy(PERIOD).agg(F.lit(0), F.count(F.lit(1)), F.lit(0)),
        new.groupBy(PERIOD).agg(F.lit(0), F.lit(0), F.count(F.lit(1))),
        spark.range(1).select(F.lit(now.folded), F.lit(0), F.lit(0), F.lit(0)),
    ]
    found = reduce(DataFrame.union, parts).groupBy(PERIOD).agg(*(F.sum(c).alias(c) for c in ("changes", "touched", "inserted")))
    so_far = F.sum("inserted").over(Window.orderBy(PERIOD))
    return found.select(
        F.col(PERIOD).alias("period"), "changes", (F.col("touched") - F.col("inserted")).alias("updated"), "inserted",
        (F.lit(rows.count()) + so_far).alias("table_rows"), (F.col(PERIOD) >= now.folded).alias("readable"),
    )


def retain(spark: SparkSession, root: str, after: str) -> State:
    """Keep every period later than ``after`` and the newest one up to it; fold the rest."""
    now = state(spark, root)
    older = _ids(spark, root, now).where((F.col(PERIOD) <= after) & (F.col(PERIOD) > now.folded)).agg(F.max(PERIOD)).first()[0]
    return fold(spark, root, older) if older else now


def remove_unused(spark: SparkSession, root: str, keep_states: int = 2) -> list[str]:
    """Delete folders that none of the last ``keep_states`` states uses; return those that are left.

    Only folders written by this process are deleted. The others are for the storage's own
    clean-up, as something else may rely on them.
    """
    used = set()
    for number in states(spark, root)[-keep_states:]:
        one = state(spark, root, number)
        used |= {f.split("/")[0] for f in [*one.parts.values(), *one.log, *one.seen]}
    unused = [d for d in list_dirs(spark, root) if d != "states" and d not in used]
    return [d for d in unused if not delete_made(spark, f"{root}/{d}")]
