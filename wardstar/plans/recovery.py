"""Accidental-delete drill over table snapshots, and the clustered fact layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.operators import versioned
from wardstar.operators.layout import write_clustered


def delete_and_restore(spark: SparkSession, table: DataFrame, root: str) -> DataFrame:
    """Delete the visits of January 2021 from a stored table, restore the state before; counts.

    Returns one row: counts before the delete, after it and after recovery,
    and the rows recovered (restored rows not in the deleted state, as a
    multiset). Readers apply row policies and masks to whatever is current,
    so the restore keeps them.
    """
    before = versioned.create(table, root, "visit_id", (), "").number
    deleted = versioned.delete(spark, root, (F.col("visit_year") == 2021) & (F.col("visit_month") == 1)).number
    versioned.restore(spark, root, before)
    original, without, restored = versioned.read(spark, root, number=before), versioned.read(spark, root, number=deleted), versioned.read(spark, root)
    stages = [
        ("before_delete", original),
        ("after_delete", without),
        ("after_recovery", restored),
        ("recovered_rows", restored.exceptAll(without)),
    ]
    counts = None
    for name, df in stages:
        part = df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("stage"), "n")
        counts = part if counts is None else counts.unionByName(part)
    return counts.agg(*[F.max(F.when(F.col("stage") == name, F.col("n"))).alias(name) for name, _ in stages])


# Cluster keys of the facts, in sort order.
FACT_CLUSTER_KEYS = {
    "fact_visits": ["visit_year", "visit_month"],
    "fact_billing": ["billing_date"],
    "fact_lab_results": ["department", "test_date"],
}
# Leading keys with few values that also become a folder level.
FACT_FOLDER_KEYS = {"fact_visits": "visit_year", "fact_lab_results": "department"}


def write_fact_layout(spark: SparkSession, star: dict[str, DataFrame], root: str) -> DataFrame:
    """Write the three facts range-clustered by their keys; rows and files each."""
    stats = []
    for name, keys in FACT_CLUSTER_KEYS.items():
        rows, files = write_clustered(
            spark, star[name], f"{root.rstrip('/')}/{name}", keys, folder_key=FACT_FOLDER_KEYS.get(name)
        )
        stats.append((name, rows, files))
    return spark.createDataFrame(stats, "table_name string, rows bigint, files int")


# Reference SQL (DuckDB): expects fact_visits as a CTE.
RECOVERY_DRILL_SQL = """
SELECT count(*) AS before_delete,
       count(*) FILTER (WHERE NOT coalesce(visit_year = 2021 AND visit_month = 1, false)) AS after_delete,
       count(*) AS after_recovery,
       count(*) FILTER (WHERE coalesce(visit_year = 2021 AND visit_month = 1, false)) AS recovered_rows
FROM fact_visits"""
