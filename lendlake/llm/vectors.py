"""Near-duplicate vectors by hierarchical navigable small-world graphs.

Vectors are compared within their label. Each label is cut into shards of bounded
size; every shard gets a graph of its own, and every vector of the label queries every
shard. A query's beam widens while all it holds are links, and all beams
widen until an audit against a full scan of the shard finds no link missing.
Links are verified by cosine in double precision. A task returns link counts and
a spanning forest of the links it found, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.llm.components import connected_components
from lendlake.sources.store import materialize

SHARD_ROWS = 8_192
BLOCK_SHARDS = 16  # queries per copy of a graph, in shards
QUERY_ROWS = 1_024
AUDIT_ROWS = 256
FIRST_BEAM = 48


class SmallWorld:
    """A layered neighbour graph over unit vectors; each layer holds the first 1/16 of the one below."""

    def __init__(self, points: np.ndarray, degree: int = 16, beam: int = FIRST_BEAM) -> None:
        self.points, self.degree, self.layers = points, degree, []
        sizes = [len(points)]
        while sizes[-1] > 64:
            sizes.append(sizes[-1] // 16 + 1)
        self.top = sizes.pop()
        for size in reversed(sizes):
            self.layers.append(np.full((size, 2 * degree), -1, dtype=np.int32))
            start = 0
            while start < size:  # each batch is as large as the graph it is added to
                end = min(size, max(2 * start, 256), start + 2 * QUERY_ROWS)
                self._insert(np.arange(start, end), beam)
                start = end

    def _insert(self, new: np.ndarray, beam: int) -> None:
        graph, points = self.layers[-1], self.points
        near = points[new] @ points[new].T  # neighbours within the batch
        np.fill_diagonal(near, -2)
        width = min(beam, len(new) - 1)
        ids = np.argpartition(-near, width - 1, axis=1)[:, :width] if width else np.empty((len(new), 0), int)
        sims, ids = np.take_along_axis(near, ids, axis=1), new[ids] if width else ids
        if new[0]:
            older, older_sims = self.search(points[new], beam, exclude=new)
            ids, sims = np.hstack([ids, older]), np.hstack([sims, older_sims])
        graph[new, : self.degree] = self._diverse(ids, sims, self.degree)
        # The chosen neighbours link back; full lists are chosen anew.
        source, target = np.repeat(new, self.degree), graph[new, : self.degree].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        touched, first, count = np.unique(target, return_index=True, return_counts=True)
        place = np.arange(len(target)) - np.repeat(first, count)
        back = np.full((len(touched), min(int(count.max(initial=0)), 4 * self.degree)), -1)
        fits = place < back.shape[1]
        back[np.repeat(np.arange(len(touched)), count)[fits], place[fits]] = source[fits]
        for at in range(0, len(touched), 512):
            part = touched[at : at + 512]
            ids = np.hstack([graph[part], back[at : at + 512]])
            sims = np.einsum("bkd,bd->bk", points[ids], points[part])
            graph[part] = self._diverse(ids, np.where(ids < 0, -2, sims), 2 * self.degree)

    def _diverse(self, ids: np.ndarray, sims: np.ndarray, most: int) -> np.ndarray:
        """Per row the nearest candidates that are nearer to the row than to one another, then the nearest others."""
        chosen = np.full((len(ids), most), -1, dtype=np.int32)
        for at in range(0, len(ids), 256):
            order = np.argsort(-sims[at : at + 256], axis=1)[:, : 4 * self.degree]
            near = np.take_along_axis(ids[at : at + 256], order, axis=1)
            own = np.take_along_axis(sims[at : at + 256], order, axis=1)
            own[:, 1:][near[:, 1:] == near[:, :-1]] = -2
            between = np.einsum("bid,bjd->bij", self.points[near], self.points[near])
            keep = np.zeros(near.shape, dtype=bool)
            for k in range(near.shape[1]):
                blocked = (keep[:, :k] & (between[:, k, :k] > own[:, k, None])).any(axis=1)
                keep[:, k] = ~blocked & (own[:, k] > -2)
            rank = np.argsort(np.where(own > -2, ~keep, 2), axis=1, kind="stable")[:, :most]
            best = np.where(np.take_along_axis(own, rank, axis=1) > -2, np.take_along_axis(near, rank, axis=1), -1)
            chosen[at : at + 256, : best.shape[1]] = best
        return chosen

    def search(self, queries: np.ndarray, beam: int, exclude: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids and similarities of the ``beam`` nearest points found for each query; -1 and -2 where there are fewer."""
        top = min(self.top, len(self.points)) if exclude is None else min(self.top, int(exclude[0]))
        sims = queries @ self.points[:top].T
        ids = np.tile(np.arange(top), (len(queries), 1))
        for depth, graph in enumerate(self.layers):
            width = beam if depth == len(self.layers) - 1 else min(beam, 16)
            ids, sims = self._walk(graph, queries, ids, sims, width, exclude if graph is self.layers[-1] else None)
        if not self.layers:
            order = np.argsort(-sims, axis=1)[:, :beam]
            ids, sims = np.take_along_axis(ids, order, axis=1), np.take_along_axis(sims, order, axis=1)
        return ids, sims

    def _walk(self, graph, queries, ids, sims, beam, exclude) -> tuple[np.ndarray, np.ndarray]:
        rows, step = len(queries), 4
        seen = np.zeros((rows, len(graph) + 1), dtype=bool)  # the last column stands for no neighbour
        seen[:, -1] = True
        if exclude is not None:
            seen[:, exclude] = True
        np.put_along_axis(seen, ids, True, axis=1)
        pad = max(0, beam - ids.shape[1])
        order = np.argsort(-sims, axis=1)[:, :beam]
        ids = np.pad(np.take_along_axis(ids, order, axis=1), ((0, 0), (0, pad)), constant_values=-1)
        sims = np.pad(np.take_along_axis(sims, order, axis=1), ((0, 0), (0, pad)), constant_values=-2)
        fresh = ids >= 0
        active = np.arange(rows)
        while len(active):
            waiting = np.where(fresh[active], sims[active], -2)
            nxt = np.argpartition(-waiting, min(step, beam) - 1, axis=1)[:, :step]
            useful = np.take_along_axis(waiting, nxt, axis=1) > -2
            alive = useful.any(axis=1)
            active, nxt, useful = active[alive], nxt[alive], useful[alive]
            if not len(active):
                break
            fresh[active[:, None], nxt] = False
            near = np.where(useful[:, :, None], graph[ids[active[:, None], nxt]], -1).reshape(len(active), -1)
            near = np.sort(near, axis=1)
            near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
            near[seen[active[:, None], near]] = -1
            seen[active[:, None], near] = True
            found = np.einsum("bkd,bd->bk", self.points[near], queries[active])
            found[near < 0] = -2
            all_ids, all_sims = np.hstack([ids[active], near]), np.hstack([sims[active], found])
            all_fresh = np.hstack([fresh[active], near >= 0])
            best = np.argpartition(-all_sims, beam - 1, axis=1)[:, :beam]
            ids[active], sims[active], fresh[active] = (
                np.take_along_axis(x, best, axis=1) for x in (all_ids, all_sims, all_fresh)
            )
        return ids, sims


class Shard:
    """The vectors of one shard with their graph, and the beam that its audits have asked for."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, weights: np.ndarray, threshold: float) -> None:
        order = np.random.default_rng(len(ids)).permutation(len(ids))
        self.ids, self.weights, self.threshold = ids[order], weights[order], threshold
        self.units = vectors[order] / np.linalg.norm(vectors[order], axis=1, keepdims=True)
        self.graph = SmallWorld(self.units.astype(np.float32))
        self.beam, self.group = FIRST_BEAM, np.arange(len(ids))

    def _candidates(self, queries: np.ndarray, beam: int) -> list[np.ndarray]:
        """Points that may be linked with each query; a beam full of links is widened, in the end to a full scan."""
        near = self.threshold - 1e-4
        if 4 * beam >= len(self.ids):
            return [np.flatnonzero(row >= near) for row in queries @ self.graph.points.T]
        ids, sims = self.graph.search(queries, beam)
        found = [i[s >= near] for i, s in zip(ids, sims)]
        full = np.flatnonzero(sims.min(axis=1) >= near)
        for row, wider in zip(full, self._candidates(queries[full], 4 * beam) if len(full) else ()):
            found[row] = wider
        return found

    def links(self, ids: np.ndarray, vectors: np.ndarray) -> Iterator[tuple[int, int | None, int]]:
        """For each query ``(id, None, number of linked vectors)``, and links that connect all that is linked."""
        units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        queries = units.astype(np.float32)
        audit = np.linspace(0, len(ids) - 1, min(AUDIT_ROWS, len(ids))).astype(int)
        wanted = sum(len(x) for x in self._candidates(queries[audit], len(self.ids)))
        while sum(len(x) for x in self._candidates(queries[audit], self.beam)) < wanted:
            self.beam *= 2
        for own, unit, near in zip(ids.tolist(), units, self._candidates(queries, self.beam)):
            near = near[(self.units[near] @ unit >= self.threshold) & (self.ids[near] != own)]
            if not len(near):
                continue
            yield own, None, int(self.weights[near].sum())
            yield own, int(self.ids[near[0]]), 0
            groups = np.unique(self.group[near])
            for other in groups[1:].tolist():
                yield int(self.ids[groups[0]]), int(self.ids[other]), 0
            if len(groups) > 1:
                self.group[np.isin(self.group, groups)] = groups[0]


def link_vectors(vectors: DataFrame, threshold: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding",
                 label_col: str = "label", shard_rows: int = SHARD_ROWS) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row.

    Vectors of one label and length link from a cosine of ``threshold`` on. Equal
    vectors are searched once and counted as often as they occur. Rows whose label
    is null, or whose vector is null, empty, zero or not finite throughout, link
    with nothing, and so do rows without an identifier. ``component_id`` is the smallest identifier that
    links lead to, and ``kept`` marks the row that bears it.
    """
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(label_col).alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = finite & F.exists("vector", lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    rows = rows.withColumn("usable", F.coalesce(usable, F.lit(False)))
    classes = materialize(
        rows.where("usable").groupBy("label", "vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("weight"))
    )
    grouped = classes.withColumn("size", F.size("vector"))
    totals = grouped.groupBy("label", "size").agg(F.count("*").alias("total"))
    placed = grouped.join(totals, ["label", "size"]).select(
        "label", "size", "id", "vector", "weight",
        F.ceil(F.col("total") / shard_rows).cast("int").alias("shards"),
        F.ceil(F.col("total") / (shard_rows * BLOCK_SHARDS)).cast("int").alias("blocks"),
    )
    at = lambda n, seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    points = placed.select("*", at("shards", 1).alias("shard"), every("blocks").alias("block"), F.lit(0).alias("asks"))
    queries = placed.select("*", every("shards").alias("shard"), at("blocks", 2).alias("block"), F.lit(1).alias("asks"))
    key = ["label", "size", "shard", "block"]

    def search(batches):
        shard, current, held = None, None, []
        schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("n", pa.int64())])

        def joined():
            return [np.concatenate(x) for x in zip(*held)]

        def answers():
            nonlocal shard, held
            ids, vectors, weights = joined()
            if shard is None:
                shard = Shard(ids, vectors, weights, threshold)
                result = []
            else:
                result = list(shard.links(ids, vectors))
            held = []
            return pa.RecordBatch.from_arrays(
                [pa.array([r[k] for r in result], pa.int64()) for k in range(3)], schema=schema
            )

        for batch in batches:
            table = batch.select([*key, "asks"]).to_pandas()
            changes = np.flatnonzero((table != table.shift()).any(axis=1).to_numpy())
            for start, end in zip(changes, [*changes[1:], len(table)]):
                *group, asks = table.iloc[start].tolist()
                if (group, asks) != current:
                    if held:
                        yield answers()
                    if current is None or group != current[0]:
                        shard = None
                    current = (group, asks)
                for a in range(start, end, QUERY_ROWS):
                    part = batch.slice(a, min(QUERY_ROWS, end - a))
                    lists = part.column("vector")
                    held.append((
                        part.column("id").to_numpy(), lists.flatten().to_numpy().reshape(len(part), -1),
                        part.column("weight").to_numpy(),
                    ))
                    if asks and sum(len(x[0]) for x in held) >= QUERY_ROWS:
                        yield answers()
        if held:
            yield answers()

    work = points.unionByName(queries).select(*key, "asks", "id", "vector", "weight")
    found = materialize(
        work.repartition(*key).sortWithinPartitions(*key, "asks", "id").mapInArrow(search, "a long, b long, n long")
    )
    counts = found.where("b is null").groupBy("a").agg(F.sum("n").alias("n"))
    components = connected_components(found.where("b is not null").select("a", "b"))
    result = (
        classes.join(counts, F.col("id") == F.col("a"), "left")
        .join(components, F.col("id") == F.col("node"), "left")
        .select("label", "vector", (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("n"),
                F.coalesce("component", "id").alias("component"))
    )
    linked = rows.where("usable").join(result, ["label", "vector"]).select("vec_id", "n", "component")
    alone = rows.where("not usable").select("vec_id", F.lit(0).alias("n"), F.col("vec_id").alias("component"))
    return linked.unionByName(alone).select(
        "vec_id", F.col("n").cast("long").alias("n_links"), F.col("component").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.col("component"), F.lit(True)).alias("kept"),
    )


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicates among all embeddings of equal label, from a cosine of 0.93 on."""
    return link_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
