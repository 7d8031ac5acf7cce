"""Upsert of a batch of changes into a keyed table, by change sequence number.

The table carries two bookkeeping columns per row: the sequence number of
the latest change applied to it (``_last_change``) and, for rows the changes
inserted, of the change that supplied their fixed columns
(``_first_change``). A batch updates a row only with changes newer than the
ones already applied, and replaces an inserted row's fixed columns only with
an older change. The result therefore equals applying all changes at once,
whatever the batch boundaries, replays or arrival order.

The batch is first reduced to one row per key with ``min``/``max`` over
structs, which Spark combines map-side, so a key changed millions of times
is cheap. The reduced batch is written to shared storage, so Spark knows its
size: rows are updated by a left join and new keys found by an anti join, and a
small batch is broadcast without shuffling the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstar.session import stored

FIRST = "_first_change"
LAST = "_last_change"


def with_bookkeeping(table: DataFrame) -> DataFrame:
    """Add empty bookkeeping columns to a table that has none."""
    if FIRST in table.columns:
        return table
    return table.withColumns({FIRST: F.lit(None).cast("bigint"), LAST: F.lit(None).cast("bigint")})


def without_bookkeeping(table: DataFrame) -> DataFrame:
    return table.drop(FIRST, LAST)


def upsert(
    table: DataFrame,
    changes: DataFrame,
    key: str,
    update_cols: Sequence[str],
    seq: str = "change_id",
) -> DataFrame:
    """Merge ``changes`` (table columns plus ``seq``) into ``table`` on ``key``.

    Matched rows take ``update_cols`` from the key's latest change, even when
    null; other columns stay. Unknown keys are inserted once: all columns from
    the first change, ``update_cols`` from the last. Changes with a null key
    are ignored.
    """
    table = with_bookkeeping(table)
    data_cols = [c for c in table.columns if c not in (FIRST, LAST)]
    fixed_cols = [c for c in data_cols if c not in update_cols]
    ch = changes.where(F.col(key).isNotNull())
    per_key = ch.groupBy(key).agg(
        F.min(F.struct(F.col(seq).alias("_s"), *[F.col(c) for c in fixed_cols])).alias("_first"),
        F.max(F.struct(F.col(seq).alias("_s"), *[F.col(c) for c in update_cols])).alias("_last"),
    )
    return _upserted(table, stored(per_key, "changes"), key, data_cols, update_cols)


def _updated_cols(key: str, data_cols: Sequence[str], update_cols: Sequence[str], in_t, newer, older_first) -> list:
    out = []
    for col in data_cols:
        if col == key:
            out.append(F.coalesce(F.col(f"t.{key}"), F.col(f"c.{key}")).alias(key))
        elif col in update_cols:
            out.append(
                F.when(~in_t, F.col(f"_last.{col}")).when(newer, F.col(f"_last.{col}")).otherwise(F.col(f"t.{col}")).alias(col)
            )
        else:
            out.append(
                F.when(~in_t, F.col(f"_first.{col}")).when(older_first, F.col(f"_first.{col}")).otherwise(F.col(f"t.{col}")).alias(col)
            )
    out.append(
        F.when(~in_t, F.col("_first._s")).when(older_first, F.col("_first._s")).otherwise(F.col(f"t.{FIRST}")).alias(FIRST)
    )
    out.append(F.when(~in_t | newer, F.col("_last._s")).otherwise(F.col(f"t.{LAST}")).alias(LAST))
    return out


def _conditions(in_t):
    has_c = F.col("_last").isNotNull()
    newer = has_c & (F.col(f"t.{LAST}").isNull() | (F.col("_last._s") > F.col(f"t.{LAST}")))
    inserted = F.col(f"t.{FIRST}").isNotNull()
    older_first = has_c & inserted & (F.col("_first._s") < F.col(f"t.{FIRST}"))
    return newer, older_first


def _upserted(table: DataFrame, per_key: DataFrame, key: str, data_cols, update_cols) -> DataFrame:
    t = table.alias("t")
    c = per_key.alias("c")
    joined = t.join(c, F.col(f"t.{key}") == F.col(f"c.{key}"), "left")
    in_t = F.lit(True)
    newer, older_first = _conditions(in_t)
    updated = joined.select(*_updated_cols(key, data_cols, update_cols, in_t, newer, older_first))
    keys = per_key.select(F.col(key).alias("_k"))
    present = table.select(F.col(key).alias("_k")).join(keys, "_k", "left_semi").distinct()
    new = per_key.join(present, per_key[key] == present["_k"], "left_anti")
    ins = [
        (F.col(key) if col == key else F.col(f"_last.{col}") if col in update_cols else F.col(f"_first.{col}")).alias(col)
        for col in data_cols
    ]
    inserted = new.select(*ins, F.col("_first._s").alias(FIRST), F.col("_last._s").alias(LAST))
    return updated.unionByName(inserted)
