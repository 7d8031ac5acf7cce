"""Take in a delivery end to end: load it, rebuild the star, and compare the data checks with before."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from wardstar.operators.checks import compare_checks
from wardstar.plans import star
from wardstar.plans.integrity import CHECKS
from wardstar.plans.loading import bulk_load, read_loaded
from wardstar.session import path_exists
from wardstar.sources.feeds import FEEDS


def take_delivery(
    spark: SparkSession, raw: Mapping[str, DataFrame], lines: DataFrame, as_of: dt.date, loaded_at: dt.datetime, out_dir: str
) -> DataFrame:
    """Add delivered records to the raw tables, rebuild all relations and run the declared checks on both.

    ``lines`` are the lines of the delivered files. Their accepted records are written below
    ``<out_dir>/raw``, rejected ones below ``quarantine``, and the 13 relations of the enlarged
    tables below ``star``. Returns one row per check: ``check``, ``failures_before`` (without the
    delivery), ``failures_after`` and ``passed``, which tells whether it passes now.
    """
    bulk_load(spark, lines, loaded_at, out_dir)
    added = {
        feed: read_loaded(spark, out_dir, feed) if path_exists(spark, f"{out_dir}/raw/{feed}") else raw[feed].limit(0)
        for feed in FEEDS
    }
    enlarged = {feed: raw[feed].unionByName(added[feed]) for feed in FEEDS}
    star.build_star(spark, enlarged, as_of, f"{out_dir}/star")
    before, after = star.relations(spark, raw, as_of), star.read_star(spark, f"{out_dir}/star")
    return compare_checks({**raw, **before}, after, added, CHECKS)
