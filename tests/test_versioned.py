"""The versioned table: what a small batch rewrites, stops half-way, deletes and restores."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wardstar.operators import versioned
from wardstar.operators.merge import upsert, without_bookkeeping

CHANGE = "change_id bigint, k string, status string, note string, day string"


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture
def table(spark):
    return spark.range(500).select(F.when(F.col("id") % 50 > 0, F.concat(F.lit("k"), "id")).alias("k"), F.lit("new").alias("status"), F.col("id").cast("string").alias("note"))


def changes(spark, *items):
    return spark.createDataFrame([(n, k, f"s{n}", f"n{n}", day) for n, k, day in items], CHANGE)


def test_a_small_batch_leaves_most_partitions_untouched(spark, table, tmp_path):
    root = str(tmp_path / "t")
    before = versioned.create(table, root, "k", ["status"], "d0")
    batch = changes(spark, (1, "k7", "d1"), (2, "k8", "d1"), (3, "k999", "d2"), (4, None, "d2"))
    assert versioned.add(spark, root, batch.drop("day"), F.lit("d1"))
    assert not versioned.add(spark, root, batch.drop("day"), F.lit("d1"))
    after = versioned.fold(spark, root)
    same = [p for p, folder in before.parts.items() if after.parts[p] == folder]
    assert len(before.parts) == 32 and len(same) >= 29
    assert rows(versioned.read(spark, root)) == rows(without_bookkeeping(upsert(table, batch.drop("day"), "k", ["status"])))


def test_a_stop_half_way_leaves_the_state_before(spark, table, tmp_path, monkeypatch):
    root = str(tmp_path / "t")
    versioned.create(table, root, "k", ["status"], "d0")
    versioned.add(spark, root, changes(spark, (1, "k7", "d1")).drop("day"), F.lit("d1"))
    expected = rows(versioned.read(spark, root))

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as broken:
        broken.setattr(versioned, "write_marker", stop)
        for step in (lambda: versioned.fold(spark, root), lambda: versioned.delete(spark, root, F.lit(True))):
            with pytest.raises(RuntimeError, match="stopped"):
                step()
    assert rows(versioned.read(spark, root)) == expected
    versioned.fold(spark, root)
    assert rows(versioned.read(spark, root)) == expected


def test_delete_restore_and_clean_up(spark, table, tmp_path):
    root = str(tmp_path / "t")
    first = versioned.create(table, root, "k", ["status"], "d0").number
    versioned.delete(spark, root, F.col("k") == "k7")
    assert versioned.read(spark, root).count() == 499
    restored = versioned.restore(spark, root, first)
    assert restored.parts == versioned.state(spark, root, first).parts and versioned.read(spark, root).count() == 500
    assert versioned.remove_unused(spark, root, keep_states=1) == []
    assert rows(versioned.read(spark, root)) == rows(table)
    versioned.delete(spark, root, F.lit(True))
    assert versioned.read(spark, root).count() == 0


def test_folders_of_another_run_are_left_alone(spark, table, tmp_path, monkeypatch):
    root = str(tmp_path / "t")
    versioned.create(table, root, "k", ["status"], "d0")
    monkeypatch.setattr("wardstar.session._MADE", set())
    versioned.delete(spark, root, F.lit(True))
    (left,) = versioned.remove_unused(spark, root, keep_states=1)
    assert (tmp_path / "t" / left).exists()


def test_only_one_run_can_write_a_state(spark, table, tmp_path):
    root = str(tmp_path / "t")
    versioned.create(table, root, "k", ["status"], "d0")
    with pytest.raises(FileExistsError):
        versioned.create(table, root, "k", ["status"], "d0")
