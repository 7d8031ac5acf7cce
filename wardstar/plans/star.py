"""Compose staging, dimensions and facts from the six raw tables.

``relations`` gives the 13 relations as lazy DataFrames. ``build_star`` writes
them: staging first, then the dimensions and facts from the written staging
tables, so each staging plan runs once and the facts read columnar files.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.plans import marts, staging

STAGING = (
    "stg_patients",
    "stg_doctors",
    "stg_departments",
    "stg_appointments",
    "stg_lab_results",
    "stg_billing",
)
MARTS = (
    "dim_patient",
    "dim_doctor",
    "dim_department",
    "dim_date",
    "fact_visits",
    "fact_billing",
    "fact_lab_results",
)
RELATIONS = STAGING + MARTS


def stage_all(raw: dict[str, DataFrame], as_of: dt.date, profile: str = staging.MODEL) -> dict[str, DataFrame]:
    """The six staging relations of one profile."""
    return {
        "stg_patients": staging.stage_patients(raw["patients"], as_of, profile),
        "stg_doctors": staging.stage_doctors(raw["doctors"], profile),
        "stg_departments": staging.stage_departments(raw["departments"], profile),
        "stg_appointments": staging.stage_appointments(raw["appointments"], profile),
        "stg_lab_results": staging.stage_labs(raw["lab_results"], profile),
        "stg_billing": staging.stage_billing(raw["billing"], profile),
    }


def marts_from(spark: SparkSession, stg: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The seven star relations from the staging relations."""
    return {
        "dim_patient": marts.dim_patient(stg["stg_patients"]),
        "dim_doctor": marts.dim_doctor(stg["stg_doctors"]),
        "dim_department": marts.dim_department(stg["stg_departments"]),
        "dim_date": marts.dim_date(spark),
        "fact_visits": marts.fact_visits(
            stg["stg_appointments"], stg["stg_patients"], stg["stg_doctors"], stg["stg_departments"]
        ),
        "fact_billing": marts.fact_billing(stg["stg_billing"], stg["stg_patients"]),
        "fact_lab_results": marts.fact_lab_results(stg["stg_lab_results"], stg["stg_patients"]),
    }


class Relations(Mapping):
    """The 13 relations over the raw tables, each planned on first use.

    Building a DataFrame plan has a cost on the driver (every step is
    analysed), so a job that needs one fact does not plan the other twelve.
    """

    def __init__(self, spark: SparkSession, raw: dict[str, DataFrame], as_of: dt.date):
        self._spark, self._raw, self._as_of = spark, raw, as_of
        self._built: dict[str, DataFrame] = {}

    def _make(self, name: str) -> DataFrame:
        r, a, get = self._raw, self._as_of, self.__getitem__
        makers = {
            "stg_patients": lambda: staging.stage_patients(r["patients"], a),
            "stg_doctors": lambda: staging.stage_doctors(r["doctors"]),
            "stg_departments": lambda: staging.stage_departments(r["departments"]),
            "stg_appointments": lambda: staging.stage_appointments(r["appointments"]),
            "stg_lab_results": lambda: staging.stage_labs(r["lab_results"]),
            "stg_billing": lambda: staging.stage_billing(r["billing"]),
            "dim_patient": lambda: marts.dim_patient(get("stg_patients")),
            "dim_doctor": lambda: marts.dim_doctor(get("stg_doctors")),
            "dim_department": lambda: marts.dim_department(get("stg_departments")),
            "dim_date": lambda: marts.dim_date(self._spark),
            "fact_visits": lambda: marts.fact_visits(
                get("stg_appointments"), get("stg_patients"), get("stg_doctors"), get("stg_departments")
            ),
            "fact_billing": lambda: marts.fact_billing(get("stg_billing"), get("stg_patients")),
            "fact_lab_results": lambda: marts.fact_lab_results(
                get("stg_lab_results"), get("stg_patients")
            ),
        }
        return makers[name]()

    def __getitem__(self, name: str) -> DataFrame:
        if name not in RELATIONS:
            raise KeyError(name)
        if name not in self._built:
            self._built[name] = self._make(name)
        return self._built[name]

    def __iter__(self):
        return iter(RELATIONS)

    def __len__(self) -> int:
        return len(RELATIONS)


def relations(spark: SparkSession, raw: dict[str, DataFrame], as_of: dt.date) -> Relations:
    """All 13 relations over the raw tables, planned lazily on access."""
    return Relations(spark, raw, as_of)


def build_star(spark: SparkSession, raw: dict[str, DataFrame], as_of: dt.date, out_dir: str) -> DataFrame:
    """Write the 13 relations as Parquet under ``out_dir``; return their row counts.

    Dimensions and facts are built from the staging tables written in the same
    run. Counts come from the written files.
    """
    from wardstar.session import run_concurrently

    out_dir = out_dir.rstrip("/")

    def writer(name: str, df: DataFrame):
        return lambda: df.write.mode("overwrite").parquet(f"{out_dir}/{name}")

    run_concurrently({name: writer(name, df) for name, df in stage_all(raw, as_of).items()})
    stg = {name: spark.read.parquet(f"{out_dir}/{name}") for name in STAGING}
    run_concurrently({name: writer(name, df) for name, df in marts_from(spark, stg).items()})
    return relation_counts(spark, out_dir)


def relation_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per written relation with its row count."""
    parts = [
        spark.read.parquet(f"{out_dir}/{name}").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("relation"), "row_count"
        )
        for name in RELATIONS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_star(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """Read back the relations written by :func:`build_star`."""
    return {name: spark.read.parquet(f"{out_dir.rstrip('/')}/{name}") for name in RELATIONS}


def star_sql(
    select: str,
    as_of: dt.date,
    extra: dict[str, str] | None = None,
    sources: dict[str, str] | None = None,
) -> str:
    """Reference SQL: ``select`` preceded by the staging and star relations as CTEs.

    The raw tables are expected as views named after the feeds; ``extra``
    CTEs follow the star ones and may use them. ``sources`` maps a feed to
    a CTE (given as ``(name, sql)`` pairs placed first) that replaces its raw
    table.
    """
    from wardstar.plans import marts as m
    from wardstar.plans.staging import STAGING_SQL

    ctes = {}
    staged = {}
    for name, sql in STAGING_SQL.items():
        text = sql.replace("{as_of}", as_of.isoformat())
        for feed, (src, src_sql) in (sources or {}).items():
            ctes[src] = src_sql
            text = text.replace(f"FROM {feed}) ", f"FROM {src}) ")
        staged[name] = text
    ctes.update(staged)
    ctes.update(
        {
            "dim_patient": m.DIM_PATIENT_SQL,
            "dim_doctor": m.DIM_DOCTOR_SQL,
            "dim_department": m.DIM_DEPARTMENT_SQL,
            "fact_visits": m.FACT_VISITS_SQL,
            "fact_billing": m.FACT_BILLING_SQL,
            "fact_lab_results": m.FACT_LAB_RESULTS_SQL,
            "dim_date": m.DIM_DATE_SQL,
        }
    )
    ctes.update(extra or {})
    body = ",\n".join(f"{name} AS ({sql}\n)" for name, sql in ctes.items())
    text = select.strip()
    if text[:5].upper() == "WITH ":
        return f"WITH {body},\n{text[5:]}"
    return f"WITH {body}\n{text}"
