"""Declarative data tests: not-null, unique and accepted-values checks.

A check returns its failing rows (empty when it passes). The suite runner reads every
table once: each row gives one (check, value) pair for every check that the value matters
to, and all pairs are counted together, combined before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is null."""
    return df.where(F.col(column).isNull())


def unique(df: DataFrame, column: str) -> DataFrame:
    """Non-null values found on more than one row, with their row counts ``n``."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Non-null values outside ``values`` (exact match), with row counts ``n``."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
    )


@dataclass(frozen=True)
class Check:
    kind: str  # not_null, unique or accepted_values
    relation: str
    column: str
    values: tuple = ()

    @property
    def name(self) -> str:
        return f"{self.kind}.{self.relation}.{self.column}"


def failure_counts(tables: Mapping[str, DataFrame], checks: Sequence[Check], weights: Sequence[str]) -> DataFrame:
    """Failures of each check, once for every weight column: ``check`` and the weights.

    A row counts for a weight as often as its value in that column says, so one pass over a
    table can count several versions of it. Failures: null rows (not_null); distinct
    non-null values on several rows (unique); distinct non-null values outside the list
    (accepted_values).
    """
    pairs = []
    for relation in dict.fromkeys(c.relation for c in checks):
        found = []
        for c in checks:
            if c.relation == relation:
                value = F.col(c.column)
                matters = {"not_null": value.isNull(), "unique": value.isNotNull(), "accepted_values": value.isNotNull() & ~value.isin(list(c.values))}[c.kind]
                found.append(F.when(matters, F.struct(F.lit(c.name).alias("check"), value.cast("string").alias("value"))))
        pairs.append(tables[relation].select(F.explode(F.array_compact(F.array(*found))).alias("_c"), *weights).select("_c.*", *weights))
    counts = reduce(DataFrame.union, pairs).groupBy("check", "value").agg(*(F.sum(w).alias(w) for w in weights))
    kind = F.substring_index("check", ".", 1)
    failed = [F.sum(F.when(kind == "not_null", F.col(w)).when(kind == "unique", (F.col(w) > 1).cast("long")).otherwise((F.col(w) > 0).cast("long"))).alias(w) for w in weights]
    declared = pairs[0].sparkSession.createDataFrame([(c.name,) for c in checks], "check string")
    return declared.join(counts.groupBy("check").agg(*failed), "check", "left").select("check", *(F.coalesce(w, F.lit(0)).cast("long").alias(w) for w in weights))


def run_checks(tables: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """One row per check: its name, kind, relation, column, failures and pass flag."""
    counted = {c.relation: tables[c.relation].withColumn("failures", F.lit(1)) for c in checks}
    part = F.split("check", r"\.")
    return failure_counts(counted, checks, ["failures"]).select(
        "check", part[0].alias("kind"), part[1].alias("relation"), part[2].alias("column_name"), "failures", (F.col("failures") == 0).alias("passed")
    )


def compare_checks(before: Mapping[str, DataFrame], after: Mapping[str, DataFrame], added: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Failures before and after a change of the tables: ``check``, ``failures_before``, ``failures_after``, ``passed``.

    A relation in ``added`` only gained those rows, so those that it had ``before`` are read once
    for both counts; any other is read as it was and as it is ``after``.
    """

    def weighed(df: DataFrame, old: int, new: int) -> DataFrame:
        return df.withColumns({"failures_before": F.lit(old), "failures_after": F.lit(new)})

    def both(relation: str) -> DataFrame:
        if relation in added:
            return weighed(before[relation], 1, 1).unionByName(weighed(added[relation], 0, 1))
        return weighed(before[relation], 1, 0).unionByName(weighed(after[relation], 0, 1))

    counted = {r: both(r) for r in dict.fromkeys(c.relation for c in checks)}
    return failure_counts(counted, checks, ["failures_before", "failures_after"]).withColumn("passed", F.col("failures_after") == 0)
