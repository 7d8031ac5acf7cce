"""Near-duplicate embeddings by NN-descent.

Every vector keeps a short list of its nearest neighbours. The lists start from
vectors that fall next to each other under random projections and improve in rounds:
the neighbours of a vector, and the vectors that have it as a neighbour, are compared
with each other. Links above the threshold form components. In a dense group a list is
soon full of links within the group, so every vector also lists its nearest neighbours
in other components, one for each component. Each round adds new projections, and the
search ends when a round joins no components any more and an audit agrees: it compares
members of components with all vectors. Then every linked vector is compared with its
whole component, which finds all its links.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstar.llm.graph import components
from wardstar.llm.storage import saved

COSINE = 0.95
NEIGHBOURS = 8
PROJECTIONS, PROJECTION_BITS = 8, 24
#: Vectors compared with each other at once, in the descent and within components.
BLOCK, COMPONENT_BLOCK = 128, 512
#: Components, largest first, and linked vectors that an audit compares with all vectors.
AUDITED = 256


def _matrix(column: pa.Array) -> np.ndarray:
    """Unit vectors in double precision; shorter vectors are filled with zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), sizes.max(initial=1)))
    out[np.arange(out.shape[1]) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    out /= np.abs(out).max(axis=1, keepdims=True)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _cosines(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    width = min(left.shape[1], right.shape[1])
    return left[:, :width] @ right[:, :width].T


def _projected(seed: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The signs of each vector along random directions, once per projection, as a sortable number.

    Every other projection takes one vector of each component, as the copies in
    a large group would keep others from standing next to it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column("vector"))
            for k in range(PROJECTIONS):
                directions = np.random.default_rng((seed, k)).standard_normal((vectors.shape[1], PROJECTION_BITS))
                place = (vectors @ directions > 0) @ (1 << np.arange(PROJECTION_BITS)[::-1])
                placed = pa.RecordBatch.from_arrays([pa.array(place + (k << PROJECTION_BITS)), *(batch.column(c) for c in ("node", "root", "vector"))], ["place", "node", "root", "vector"])
                yield placed.filter(batch.column("speaks")) if k % 2 else placed

    return run


def _best(cosines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the highest few values of each row; -2 stands for none."""
    best = np.argsort(-cosines, axis=1)[:, :NEIGHBOURS]
    rows, best = np.repeat(np.arange(len(cosines)), best.shape[1]), best.ravel()
    use = cosines[rows, best] > -2
    return rows[use], best[use]


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Best neighbours of every vector among those that stand next to it, in all and in other components."""
    for batch in batches:
        nodes, roots, vectors = batch.column("node").to_numpy(), batch.column("root").to_numpy(), _matrix(batch.column("vector"))
        found = []
        for at in range(0, len(nodes), BLOCK):
            ids, use = np.unique(nodes[at : at + BLOCK], return_index=True)
            use = use[np.argsort(roots[at + use], kind="stable")] + at
            ids, teams, part = nodes[use], roots[use], vectors[use]
            cosines = _cosines(part, part)
            np.fill_diagonal(cosines, -2)
            rows, best = _best(cosines)
            first = np.flatnonzero(np.append(True, teams[1:] != teams[:-1]))
            if len(first) < len(teams):
                outside = np.where(teams[:, None] == teams, -2, cosines)
                top = np.repeat(np.maximum.reduceat(outside, first, axis=1), np.diff(np.append(first, len(teams))), axis=1)
                more = _best(np.where(outside == top, outside, -2))
                pairs = np.unique(np.concatenate([rows * BLOCK + best, more[0] * BLOCK + more[1]]))
                rows, best = pairs // BLOCK, pairs % BLOCK
            found.append((ids[rows], teams[rows], ids[best], teams[best], cosines[rows, best]))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)], ["node", "root", "other", "team", "cosine"])


def _grouped(batches: Iterator[pa.RecordBatch], keys: tuple[str, ...]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rows in whole groups of equal keys, which arrive in order, and where each group but the first begins."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch] if rest is None else [rest, batch]).combine_chunks()
        if not len(table):
            continue
        values = np.stack([table.column(c).to_numpy() for c in keys])
        cuts = np.flatnonzero((values[:, 1:] != values[:, :-1]).any(axis=0)) + 1
        if len(cuts):
            yield table.slice(0, cuts[-1]).combine_chunks().to_batches()[0], cuts[:-1]
            table = table.slice(cuts[-1]).combine_chunks()
        rest = table.to_batches()[0]
    if rest is not None:
        yield rest, np.zeros(0, np.int64)


def _places(*keys: np.ndarray) -> np.ndarray:
    """Place of each row among the neighbouring rows with equal keys."""
    new = np.append(True, np.any([k[1:] != k[:-1] for k in keys], axis=0))
    return np.arange(len(new)) - np.flatnonzero(new)[np.cumsum(new) - 1]


def _shortest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The best few neighbours of every vector, and the best one in each of the nearest other components."""
    for batch, _ in _grouped(batches, ("node",)):
        node, root, other, team, cosine = (batch.column(c).to_numpy() for c in ("node", "root", "other", "team", "cosine"))
        order = np.lexsort((other, node))
        order = order[_places(node[order], other[order]) == 0]
        order = order[np.lexsort((-cosine[order], node[order]))]
        near = order[_places(node[order]) < NEIGHBOURS]
        order = order[root[order] != team[order]]
        if len(order):
            order = order[np.lexsort((-cosine[order], team[order], node[order]))]
            order = order[_places(node[order], team[order]) == 0]
            order = order[np.lexsort((-cosine[order], node[order]))]
            near = np.union1d(near, order[_places(node[order]) < NEIGHBOURS])
        joins = (cosine[near] >= COSINE) & (root[near] != team[near])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (node[near], other[near], cosine[near], joins)], ["node", "other", "cosine", "joins"])


def _searched(vectors: DataFrame, teams: DataFrame, lists: DataFrame | None, seed: int) -> DataFrame:
    """One round: vectors next to each other in new projections, and those around each vector, are compared."""
    rows = vectors.join(teams, "node").select("node", "root", "speaks", "vector")
    beside = rows.mapInArrow(_projected(seed), "place long, node long, root long, vector array<double>")
    if lists is not None:
        ahead = lists.select(F.col("node").alias("place"), F.col("other").alias("node"))
        back = lists.select(F.col("other").alias("place"), "node")
        around = ahead.unionByName(back).unionByName(vectors.select(F.col("node").alias("place"), "node")).distinct()
        beside = beside.unionByName(around.join(rows.drop("speaks"), "node"))
    beside = beside.repartitionByRange("place", "node").sortWithinPartitions("place", "node").select("node", "root", "vector")
    found = beside.mapInArrow(_compared, "node long, root long, other long, team long, cosine double")
    if lists is not None:
        known = lists.drop("joins").join(teams.select("node", "root"), "node").join(teams.select(F.col("node").alias("other"), F.col("root").alias("team")), "other")
        found = found.unionByName(known)
    found = found.repartition("node").sortWithinPartitions("node")
    return saved(found.mapInArrow(_shortest, "node long, other long, cosine double, joins boolean"), "neighbours")


def _teams(vectors: DataFrame, links: DataFrame | None, seed: int) -> DataFrame:
    """Component of every vector, and whether it is the one that speaks for it in this round: ``node``, ``root``, ``speaks``."""
    teams = vectors.select("node", F.col("node").alias("root"))
    if links is None:
        return saved(teams.withColumn("speaks", F.lit(True)), "teams")
    teams = teams.drop("root").join(components(links), "node", "left").select("node", F.coalesce("root", "node").alias("root"))
    speakers = teams.groupBy("root").agg(F.min_by("node", F.xxhash64("node", F.lit(seed))).alias("speaker"))
    return saved(teams.join(speakers, "root").select("node", "root", (F.col("node") == F.col("speaker")).alias("speaks")), "teams")


def _links_within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Linked copies of each left vector among the right ones of its group; groups arrive in order."""
    for batch, cuts in _grouped(batches, ("root", "i", "j")):
        yield _counted(batch, cuts)


def _counted(batch: pa.RecordBatch, cuts: np.ndarray) -> pa.RecordBatch:
    vectors, nodes, copies, left = _matrix(batch.column("vector")), *(batch.column(c).to_numpy(zero_copy_only=False) for c in ("node", "copies", "is_left"))
    bounds, found = [0, *cuts, len(nodes)], []
    for a, b in zip(bounds, bounds[1:], strict=False):
        mine, others = a + np.flatnonzero(left[a:b]), a + np.flatnonzero(~left[a:b])
        near = (_cosines(vectors[mine], vectors[others]) >= COSINE) & (nodes[mine][:, None] != nodes[others])
        found.append((nodes[mine], near @ copies[others]))
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)], ["node", "links"])


def _linked(teams: DataFrame, vectors: DataFrame) -> DataFrame:
    """Number of linked copies of every vector that has a link: ``node``, ``links``."""
    blocks = teams.groupBy("root").agg(F.count("*").alias("n")).where("n > 1").select("root", F.ceil(F.col("n") / COMPONENT_BLOCK).cast("int").alias("blocks"))
    members = teams.join(blocks, "root").join(vectors, "node")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    members = members.select("root", "node", "copies", "vector", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("every"))
    left = members.select("root", F.col("own").alias("i"), F.col("every").alias("j"), "node", "copies", "vector", F.lit(True).alias("is_left"))
    right = members.select("root", F.col("every").alias("i"), F.col("own").alias("j"), "node", "copies", "vector", F.lit(False).alias("is_left"))
    pairs = left.unionByName(right).repartition("root", "i", "j").sortWithinPartitions("root", "i", "j")
    return pairs.mapInArrow(_links_within, "node long, links long").groupBy("node").agg(F.sum("links").alias("links"))


def _missed(vectors: DataFrame, teams: DataFrame, seed: int) -> DataFrame:
    """Links that lead out of their component, from a sample compared with all vectors: ``a`` and ``b``.

    The sample has one vector of each of the largest components, and linked vectors
    picked anew for each ``seed``; only where these are too few, it has others.
    """
    sizes = teams.groupBy("root").agg(F.count("*").alias("n"))
    sized = teams.join(sizes, "root")
    largest = sized.where("speaks and n > 1").orderBy(F.desc("n"), "root").limit(AUDITED)
    linked = sized.orderBy(F.col("n") == 1, F.xxhash64("node", F.lit(seed)), "node").limit(AUDITED)
    sample = largest.union(linked).select("node", "root").distinct().join(vectors, "node").select("node", "root", "vector").toArrow().combine_chunks()
    if not len(sample):
        return teams.select(F.col("node").alias("a"), F.col("root").alias("b")).limit(0)
    nodes, roots, wanted = sample.column("node").to_numpy(), sample.column("root").to_numpy(), _matrix(sample.column("vector").combine_chunks())

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            others = batch.column("root").to_numpy()
            near = (_cosines(wanted, _matrix(batch.column("vector"))) >= COSINE) & (roots[:, None] != others)
            i, j = np.nonzero(near)
            yield pa.RecordBatch.from_arrays([pa.array(nodes[i]), pa.array(others[j])], ["a", "b"])

    return saved(vectors.join(teams, "node").select("root", "vector").mapInArrow(compare, "a long, b long").distinct(), "missed")


def near_vectors(embeddings: DataFrame) -> DataFrame:
    """Link vectors with a cosine of at least 0.95, in double precision.

    ``embeddings`` needs ``vec_id`` and ``embedding``; other columns are ignored. A vector that is null,
    empty or zero, or holds a null or non-finite component, has no links. Vectors of
    different lengths compare as if the shorter one ended in zeros. Returns one row per
    input row: ``vec_id``, ``n_links`` (other rows linked directly), ``component_id``
    (smallest vec_id reachable by links) and ``kept`` (whether that is its own).

    Equal vectors are compared once and counted as often as they occur. No pair below
    the threshold is ever linked. A link can only be missed between components
    that no round joined; rounds go on until one joins none and the audit finds
    no link between components either.
    """
    fine = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    fine = F.coalesce(fine & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = embeddings.select("vec_id", F.when(fine, F.col("embedding").cast("array<double>")).alias("vector"))
    vectors = rows.where("vector is not null").groupBy("vector").agg(F.count("*").alias("copies"))
    vectors = saved(vectors.select(F.xxhash64("vector").alias("node"), "copies", "vector"), "vectors")

    teams, lists, seed = _teams(vectors, None, 0), None, 0
    while True:
        lists = _searched(vectors, teams, lists, seed)
        joins = lists.where("joins").select(F.col("node").alias("a"), F.col("other").alias("b"))
        if seed and joins.isEmpty():
            joins = _missed(vectors, teams, seed)
            if joins.isEmpty():
                break
        seed += 1
        teams = _teams(vectors, joins.unionByName(teams.where("node != root").select(F.col("node").alias("a"), F.col("root").alias("b"))), seed)

    nodes = vectors.select("node", "copies").join(teams, "node").join(_linked(teams, vectors), "node", "left")
    nodes = nodes.select("node", "root", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    members = rows.select("vec_id", F.when(F.col("vector").isNotNull(), F.xxhash64("vector")).alias("node")).join(nodes, "node", "left")
    first = members.where("root is not null").groupBy("root").agg(F.min("vec_id").alias("first"))
    component = F.coalesce("first", "vec_id")
    return members.join(first, "root", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept")
    )
