"""Nearest neighbours from a navigable small-world graph per shard.

Equal vectors are one node, so copies can't crowd out other links. Nodes are dealt into
shards of bounded size, and each shard gets a hierarchy of graphs, stored as flat arrays:
the higher a level, the fewer of its nodes. A search descends from the top, each time to
the nearest node found, and widens to a beam on the lowest level. Queries visit all shards,
and the shards' results are merged.

Distances are Euclidean, in double precision. Vectors that are null, zero or hold null or
non-finite components, and rows without id, take no part. Vectors of different length are
never compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import stored
from tidemark.llm.words import mix

SHARD_ROWS = 4096
QUERY_BLOCK = 128
LINKS = 16
CANDIDATES = 48
BEAM = 96
# Nearest open nodes of each query that one step expands together.
STEP = 4


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T, 0)


def _diverse(vectors: np.ndarray, rows: np.ndarray, near: np.ndarray, distances: np.ndarray) -> np.ndarray:
    """For each row, whether a candidate is closer to it than to every nearer candidate chosen before, up to ``LINKS``."""
    points = vectors[near]
    norms = (points**2).sum(2)
    between = norms[:, :, None] + norms[:, None, :] - 2 * points @ points.transpose(0, 2, 1)
    chosen = np.zeros(near.shape, bool)
    for c in range(near.shape[1]):
        hidden = (chosen & (between[:, c] < distances[:, c, None])).any(1)
        chosen[:, c] = ~hidden & (chosen.sum(1) < LINKS)
    return chosen


def link(vectors: np.ndarray) -> np.ndarray:
    """Neighbours of each node on one level, as rows padded with -1; every node can be reached from the first."""
    n = len(vectors)
    ends = []
    for at in range(0, n, 512):
        rows = np.arange(at, min(n, at + 512))
        distances = _squares(vectors[rows], vectors)
        distances[np.arange(len(rows)), rows] = np.inf
        count = min(CANDIDATES, n - 1)
        near = np.argpartition(distances, count - 1, 1)[:, :count] if count else np.zeros((len(rows), 0), int)
        near = np.take_along_axis(near, np.argsort(np.take_along_axis(distances, near, 1), 1), 1)
        i, c = np.nonzero(_diverse(vectors, rows, near, np.take_along_axis(distances, near, 1)))
        ends.append(np.stack([rows[i], near[i, c]], 1))
    ends = np.concatenate(ends)
    ends = np.unique(np.concatenate([ends, ends[:, ::-1]]), axis=0)
    lengths = ((vectors[ends[:, 0]] - vectors[ends[:, 1]]) ** 2).sum(1)
    ends = ends[np.lexsort((lengths, ends[:, 0]))]
    place = np.arange(len(ends)) - np.searchsorted(ends[:, 0], ends[:, 0])
    ends = ends[place < 2 * LINKS]

    reached, front = np.zeros(n, bool), np.array([0])
    first = np.searchsorted(ends[:, 0], np.arange(n + 1))
    extra = []
    while True:
        reached[front] = True
        while len(front):
            found = np.unique(np.concatenate([ends[first[i] : first[i + 1], 1] for i in front]))
            front = found[~reached[found]]
            reached[front] = True
        if reached.all():
            break
        inside, lost = np.flatnonzero(reached), np.flatnonzero(~reached)[0]
        extra.append((inside[np.argmin(((vectors[inside] - vectors[lost]) ** 2).sum(1))], lost))
        front = np.array([lost])
    ends = np.concatenate([ends, np.array(extra, ends.dtype).reshape(-1, 2)])
    ends = ends[np.argsort(ends[:, 0], kind="stable")]
    place = np.arange(len(ends)) - np.searchsorted(ends[:, 0], ends[:, 0])
    out = np.full((n, max(1, int(place.max(initial=0)) + 1)), -1, np.int32)
    out[ends[:, 0], place] = ends[:, 1]
    return out


def build(nodes: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Order nodes by falling level and link each level; the nodes of a level are a prefix of the order."""
    chance = (mix(nodes.view(np.uint64)) >> np.uint64(11)).astype(float) / 2**53
    levels = np.floor(-np.log(np.maximum(chance, 1e-300)) / np.log(LINKS)).astype(int)
    order = np.lexsort((nodes, -levels))
    nodes, vectors, levels = nodes[order], vectors[order], levels[order]
    sizes = sorted({int((levels >= level).sum()) for level in range(levels.max() + 1)})
    return nodes, vectors, [link(vectors[:n]) for n in sizes]


def search(vectors: np.ndarray, graphs: list[np.ndarray], queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Nodes (queries x k, padded with -1) and distances of the nearest nodes found, nearest first."""
    count = np.arange(len(queries))[:, None]
    pool = np.zeros((len(queries), 1), np.int64)
    for graph in graphs:
        beam = max(BEAM, k) if graph is graphs[-1] else 1
        seen = np.zeros((len(queries), len(graph) + 1), bool)  # the last column stands for padding
        seen[:, -1] = True
        seen[count, pool] = True
        far = np.sqrt(((vectors[pool] - queries[:, None]) ** 2).sum(2))
        opened = np.ones(pool.shape, bool)
        while opened.any():
            turn = np.argsort(np.where(opened, far, np.inf), 1, kind="stable")[:, :STEP]
            active = np.take_along_axis(opened, turn, 1)
            np.put_along_axis(opened, turn, False, 1)
            new = np.where(active[:, :, None], graph[np.take_along_axis(pool, turn, 1)], -1).reshape(len(queries), -1)
            new = np.sort(new, 1)
            new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
            fresh = ~seen[count, new]
            seen[count, new] = True
            distances = np.full(new.shape, np.inf)
            i, j = np.nonzero(fresh)
            distances[i, j] = np.sqrt(((vectors[new[i, j]] - queries[i]) ** 2).sum(1))
            pool, far, opened = np.concatenate([pool, new], 1), np.concatenate([far, distances], 1), np.concatenate([opened, fresh], 1)
            best = np.argsort(far, 1, kind="stable")[:, :beam]
            pool, far, opened = (np.take_along_axis(x, best, 1) for x in (pool, far, opened))
            pool = np.where(np.isfinite(far), pool, 0)
    pool = np.where(np.isfinite(far), pool, -1)
    return pool[:, :k], far[:, :k]


def usable(vectors: DataFrame) -> DataFrame:
    """The rows (vec_id, embedding) that take part."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where("vec_id is not null and embedding is not null")
    return rows.where(~F.exists("embedding", bad)).where(F.exists("embedding", lambda x: x != 0))


def _matrix(column: pa.ChunkedArray | pa.Array, dims: int) -> np.ndarray:
    flat = pa.concat_arrays([c.flatten() for c in (column.chunks if isinstance(column, pa.ChunkedArray) else [column])])
    return flat.to_numpy(zero_copy_only=False).reshape(-1, dims)


def build_index(nodes: DataFrame, shards: int) -> DataFrame:
    """One row per shard of ``nodes`` (node, embedding): dims, shard and the flat arrays of its graphs."""

    def built(table: pa.Table) -> pa.Table:
        dims = table["dims"][0].as_py()
        nodes, vectors, graphs = build(table["node"].to_numpy(), _matrix(table["embedding"], dims))
        row = {"dims": dims, "shard": table["shard"][0].as_py(), "nodes": nodes.tobytes(), "vectors": vectors.tobytes()}
        row |= {"sizes": [len(g) for g in graphs], "links": [g.tobytes() for g in graphs]}
        return pa.Table.from_pylist([row], pa.schema([("dims", pa.int32()), ("shard", pa.int32()), ("nodes", pa.binary()), ("vectors", pa.binary()), ("sizes", pa.list_(pa.int32())), ("links", pa.list_(pa.binary()))]))

    dealt = nodes.select(F.size("embedding").alias("dims"), F.pmod("node", F.lit(shards)).cast("int").alias("shard"), "node", "embedding")
    return dealt.groupBy("dims", "shard").applyInArrow(built, "dims int, shard int, nodes binary, vectors binary, sizes array<int>, links array<binary>")


def search_index(index: DataFrame, shards: int, queries: DataFrame, k: int) -> DataFrame:
    """(query_id, node, score) of the ``k`` nearest nodes that each shard finds for ``queries`` (vec_id, embedding).

    A task reads one shard and then streams the queries past it, so its memory does not
    depend on the number of shards or queries, and a shard is sent only once.
    """
    asked = queries.withColumn("dims", F.size("embedding")).withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    rows = index.unionByName(asked, allowMissingColumns=True).repartitionById(shards, F.col("shard"))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened = None
        for batch in batches:
            dims, is_shard = batch["dims"].to_numpy(), batch["nodes"].is_valid().to_numpy(zero_copy_only=False)
            # A run is a shard, or the queries between two shards.
            starts = np.flatnonzero(is_shard | np.append(True, is_shard[:-1] | (dims[1:] != dims[:-1])))
            for start, end in zip(starts, np.append(starts[1:], len(dims))):
                if is_shard[start]:
                    nodes, vectors = (np.frombuffer(batch[c][start].as_buffer(), t) for c, t in (("nodes", np.int64), ("vectors", float)))
                    graphs = [np.frombuffer(x.as_buffer(), np.int32).reshape(n.as_py(), -1) for n, x in zip(batch["sizes"][start], batch["links"][start])]
                    opened = dims[start], nodes, vectors.reshape(len(nodes), -1), graphs
                elif opened and opened[0] == dims[start]:
                    run = batch.slice(start, end - start)
                    ids, points = run["vec_id"].to_numpy(), _matrix(run["embedding"], dims[start])
                    for at in range(0, len(ids), QUERY_BLOCK):
                        found, far = search(opened[2], opened[3], points[at : at + QUERY_BLOCK], k)
                        row, place = np.nonzero(found >= 0)
                        yield pa.record_batch([pa.array(ids[at + row]), pa.array(opened[1][found[row, place]]), pa.array(far[row, place])], ["query_id", "node", "score"])

    ordered = rows.sortWithinPartitions("shard", "dims", F.col("nodes").isNull())
    return ordered.select("dims", "nodes", "vectors", "sizes", "links", "vec_id", "embedding").mapInArrow(searched, "query_id long, node long, score double")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest other rows of ``vectors`` found for each row of ``queries``.

    Ties go to the smaller id. Of equal vectors, the k + 1 smallest ids can be results.
    Repeated rows count once, and so do queries that repeat an id.
    """
    rows = usable(vectors).dropDuplicates(["vec_id", "embedding"]).withColumn("node", F.xxhash64("embedding"))
    # The hash comes first because long keys sort much faster than arrays.
    ranked = rows.withColumn("place", F.row_number().over(Window.partitionBy("node", "embedding").orderBy("vec_id"))).where(F.col("place") <= k + 1)
    members = stored(ranked, "vector-nodes")
    nodes = members.where("place = 1")
    shards = nodes.count() // SHARD_ROWS + 1
    index = stored(build_index(nodes, shards), "vector-index")
    found = search_index(index, shards, usable(queries).dropDuplicates(["vec_id"]), k + 1)
    best = found.withColumn("place", F.row_number().over(Window.partitionBy("query_id").orderBy("score", "node"))).where(F.col("place") <= k + 1)
    other = best.select("query_id", "node", "score").join(members.select("node", "vec_id"), "node").where("vec_id != query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return other.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
