"""Row-level access and column masks, applied when data is read.

Policies are functions over DataFrames rather than properties of stored
files, so restoring or rebuilding a table can never drop them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstar.functions import mask_dob, mask_email, mask_phone

SEE_ALL = ("admin", "analyst")
MAPPED = "developer"
UNMASKED = ("admin",)


def access_map(fact_visits: DataFrame) -> DataFrame:
    """Every distinct (doctor, patient) pair seen in visits; nulls are values."""
    return fact_visits.select("doctor_id", "patient_id").distinct()


def filter_rows(visits: DataFrame, access: DataFrame, role: str | None, user: str | None) -> DataFrame:
    """Visits a role may see.

    ``admin`` and ``analyst`` see every row. ``developer`` sees every visit of
    the patients the access map pairs with ``user`` (a semi join, so each visit
    appears once). Any other role sees nothing.
    """
    if role in SEE_ALL:
        return visits
    if role == MAPPED and user is not None:
        mine = access.where((F.col("doctor_id") == F.lit(user)) & F.col("patient_id").isNotNull()).select(
            F.col("patient_id").alias("_pid")
        )
        return visits.join(mine, visits["patient_id"] == mine["_pid"], "left_semi")
    return visits.limit(0)


def apply_masks(patients: DataFrame, role: str | None) -> DataFrame:
    """Mask email, phone and birth date for every role but admin."""
    if role in UNMASKED:
        return patients
    return patients.withColumns(
        {"email": mask_email("email"), "phone": mask_phone("phone"), "dob": mask_dob("dob")}
    )


def preview(df: DataFrame, n: int, first: str, columns: list[str]) -> DataFrame:
    """First ``n`` rows by ``first`` then every other column as text, nulls last.

    ``orderBy(...).limit(n)`` runs as a distributed top-n: each task keeps its
    own best n rows and only those reach the final merge.
    """
    others = [c for c in df.columns if c != first]
    order = [F.asc_nulls_last(first)] + [F.asc_nulls_last(F.col(c).cast("string")) for c in others]
    return df.orderBy(*order).limit(n).select(*columns)
