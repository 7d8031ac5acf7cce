"""The six hospital feeds: names, keys, columns and raw-table readers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Feed:
    """One source feed: its table name, key and the columns the source writes."""

    name: str
    key: str
    columns: tuple[str, ...]
    has_source_file: bool = True

    @property
    def raw_columns(self) -> tuple[str, ...]:
        """Columns of the raw table: the feed columns plus load metadata."""
        extra = ("_source_file", "_load_timestamp") if self.has_source_file else ("_load_timestamp",)
        return self.columns + extra


PATIENTS = Feed(
    "patients",
    "patient_id",
    (
        "patient_id", "first_name", "last_name", "dob", "gender", "city", "state", "zip_code",
        "insurance_type", "blood_group", "phone", "email", "effective_date", "expiry_date",
        "is_current", "created_at",
    ),
)
DOCTORS = Feed(
    "doctors",
    "doctor_id",
    (
        "doctor_id", "first_name", "last_name", "specialization", "department", "qualification",
        "hire_date", "experience_years", "consultation_fee", "is_active", "created_at",
    ),
)
DEPARTMENTS = Feed(
    "departments",
    "department_id",
    ("department_id", "department_name", "floor", "building", "head_doctor_id", "created_at"),
    has_source_file=False,
)
APPOINTMENTS = Feed(
    "appointments",
    "visit_id",
    (
        "visit_id", "patient_id", "doctor_id", "department", "visit_date", "visit_type",
        "diagnosis_code", "diagnosis_desc", "status", "duration_minutes", "follow_up_needed",
        "created_at",
    ),
)
LAB_RESULTS = Feed(
    "lab_results",
    "lab_id",
    (
        "lab_id", "visit_id", "patient_id", "department", "test_name", "test_date", "result_value",
        "unit", "normal_range", "is_abnormal", "reviewed_by", "created_at",
    ),
)
BILLING = Feed(
    "billing",
    "billing_id",
    (
        "billing_id", "visit_id", "patient_id", "billing_date", "visit_type", "insurance_type",
        "total_amount", "insurance_covered", "patient_due", "payment_status", "payment_method",
        "created_at",
    ),
)

FEEDS: dict[str, Feed] = {f.name: f for f in (PATIENTS, DOCTORS, DEPARTMENTS, APPOINTMENTS, LAB_RESULTS, BILLING)}

# Raw appointment changes carry an arrival sequence number in front of the
# appointment columns.
CHANGE_ID = "change_id"


def table_path(base_dir: str, name: str) -> str:
    """Location of a Parquet table named ``name`` under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder."""
    return spark.read.parquet(table_path(base_dir, name))


def read_raw(spark: SparkSession, base_dir: str, feed: str | Feed) -> DataFrame:
    """Read a raw feed table, columns in the declared order."""
    f = FEEDS[feed] if isinstance(feed, str) else feed
    return read_table(spark, base_dir, f.name).select(*f.raw_columns)


class RawTables(dict):
    """The six raw tables by feed name, each read on first use."""

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__()
        self._spark, self._dir = spark, base_dir

    def __missing__(self, name: str) -> DataFrame:
        if name not in FEEDS:
            raise KeyError(name)
        df = read_raw(self._spark, self._dir, name)
        self[name] = df
        return df

    def __iter__(self):
        return iter(FEEDS)

    def __len__(self) -> int:
        return len(FEEDS)

    def keys(self):
        return list(FEEDS)

    def items(self):
        return [(name, self[name]) for name in FEEDS]

    def values(self):
        return [self[name] for name in FEEDS]


def read_all_raw(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """All six raw tables by feed name (each read when first used)."""
    return RawTables(spark, base_dir)
