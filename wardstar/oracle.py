"""Reference SQL statements (DuckDB dialect) of the jobs, by job name.

Each statement reads the raw tables as views named after them and states what
the job returns. Tests run them in DuckDB over the same Parquet tables and
compare with the Spark results. Jobs whose result is an estimate, a file
layout or depends on written folders have no statement here; their tests
check them against exact versions or round trips instead.
"""

from __future__ import annotations

from wardstar import jobs
from wardstar.jobs import AS_OF
from wardstar.plans import care, changes, export, history_scd, integrity, marts, recovery, refresh, reports
from wardstar.plans.staging import STAGING_VERIFICATION_SQL, STRICT_STAGING_SQL
from wardstar.plans.star import RELATIONS, star_sql


def _star(select: str, extra: dict[str, str] | None = None) -> str:
    return star_sql(select, AS_OF, extra)
