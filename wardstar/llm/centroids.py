"""Clusters of integer vectors around centroids, exact to the last unit.

A vector is nearer to centroid b than to centroid a exactly if it lies beyond the plane
halfway between them: if 2(b - a) times the vector exceeds b·b - a·a. These normals and
thresholds are integers and are worked out once for every pair of centroids. Each vector
then passes a tournament: the winner so far meets the next centroid, one such test
removes one of the two, and a vector on the plane stays with the smaller number. Only
the distance to the last winner is computed.

All sums are 64-bit integers, so results do not depend on how the rows are spread.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from wardstar.llm.storage import saved

#: Largest size of a component, so that squared distances of up to 1,024 components fit 64 bits.
LARGEST = 1 << 25
_ROWS = 4096


def as_integers(embedding: Column, scale: int, length: int) -> Column:
    """Components times ``scale``, rounded down; null unless there are ``length`` finite ones.

    A finite component that is out of the range of ``LARGEST`` after scaling is an error.
    """
    numbers = embedding.cast("array<double>")
    finite = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    too_large = F.raise_error(F.lit(f"a component times {scale} is beyond {LARGEST}")).cast("long")
    floors = F.transform(numbers, lambda x: F.when(F.abs(x * scale) <= LARGEST, F.floor(x * scale)).otherwise(too_large))
    return F.when((F.size(numbers) == length) & finite, floors)


class Tournament:
    """Normals and thresholds of all pairs of centroids: 8 bytes times their number squared times their length."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        squares = (centroids**2).sum(axis=1)
        self.normals = 2 * (centroids[None, :, :] - centroids[:, None, :])
        self.thresholds = squares[None, :] - squares[:, None]

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid of each vector, the smaller one of equals, and the squared distance."""
        winner = np.zeros(len(vectors), np.int64)
        for rival in range(1, len(self.centroids)):
            side = np.einsum("ij,ij->i", vectors, self.normals[winner, rival]) - self.thresholds[winner, rival]
            winner[side > 0] = rival
        return winner, ((vectors - self.centroids[winner]) ** 2).sum(axis=1)


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _sums(vectors: DataFrame, centroids: np.ndarray) -> dict[int, tuple[int, np.ndarray]]:
    """Number of vectors and sum of their components, for every centroid that is nearest to any.

    Each task adds up its own vectors first, so at most one row per centroid and task is shuffled.
    """
    k, d = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tournament, sums = Tournament(centroids), np.zeros((k, d + 1), np.int64)
        for batch in batches:
            for at in range(0, len(batch), _ROWS):
                rows = _matrix(batch.column(0)[at : at + _ROWS])
                winner, _ = tournament.nearest(rows)
                order = np.argsort(winner, kind="stable")
                found, first = np.unique(winner[order], return_index=True)
                sums[found, :d] += np.add.reduceat(rows[order], first)
                sums[found, d] += np.diff(np.append(first, len(rows)))
        used = np.flatnonzero(sums[:, d])
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(c) for c in sums[used].T)], ["cluster", *(f"s{i}" for i in range(d + 1))])

    schema = StructType([StructField(c, LongType()) for c in ["cluster", *(f"s{i}" for i in range(d + 1))]])
    totals = vectors.select("vector").mapInArrow(add, schema).groupBy("cluster").agg(*(F.sum(f"s{i}") for i in range(d + 1)))
    return {row[0]: (row[-1], np.array(row[1:-1], np.int64)) for row in totals.collect()}


def clustered(vectors: DataFrame, k: int = 40, rounds: int = 5, seed: str = "2:", scale: int = 256, length: int = 64) -> DataFrame:
    """Assign every vector to one of ``k`` centroids that move to the mean of their vectors ``rounds`` times.

    ``vectors`` needs ``vec_id`` and ``embedding``. A row whose embedding does not have
    ``length`` components, all of them finite numbers, is left out; other columns are
    ignored. The first centroids are the vectors whose ``seed`` with the ``vec_id``
    behind it has the smallest SHA-256 in hex, a null ``vec_id`` counting as empty; rows
    that repeat a ``vec_id`` go by their components. With fewer than ``k`` vectors there
    are as many centroids as vectors, and with none there are no rows.

    Returns ``vec_id``, ``cluster``, ``distance`` (squared, to the centroid), ``cluster_inertia``
    and ``inertia`` (distances added up over the cluster and over all), and ``centroid``. Only
    the centroids and their sums pass through the driver.
    """
    whole = vectors.select("vec_id", as_integers(F.col("embedding"), scale, length).alias("vector")).where("vector is not null")
    whole = saved(whole, "integer-vectors")
    order = F.sha2(F.concat(F.lit(seed), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))).cast("binary"), 256)
    first = whole.orderBy(order, "vector").limit(k).select("vector").collect()
    centroids = np.array([row.vector for row in first], np.int64).reshape(-1, length)
    for _ in range(rounds if len(centroids) else 0):
        for number, (count, total) in _sums(whole, centroids).items():
            centroids[number] = total // count

    @F.arrow_udf("cluster int, distance long")
    def nearest(rows: pa.Array) -> pa.Array:
        tournament, parts = Tournament(centroids), [_matrix(rows[at : at + _ROWS]) for at in range(0, len(rows), _ROWS)]
        winner, distance = map(np.concatenate, zip(*map(tournament.nearest, parts), strict=True))
        return pa.StructArray.from_arrays([pa.array(winner, pa.int32()), pa.array(distance)], ["cluster", "distance"])

    found = saved(whole.select("vec_id", nearest("vector").alias("n")).select("vec_id", "n.*"), "clusters")
    inertia = {row.cluster: row.inertia for row in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    rows = [(c, total, sum(inertia.values()), centroids[c].tolist()) for c, total in inertia.items()]
    clusters = vectors.sparkSession.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return found.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
