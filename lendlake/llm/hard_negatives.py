"""Hard negatives: vectors of another label that are nearly as similar to an anchor as one of its own label.

Similarity is the inner product. Vectors lie in buckets of similar length, each of
which holds its directions sorted by every coordinate. A score that is still worth
finding, divided by the lengths, gives an angle to the anchor. That angle leaves a
range of values for each coordinate; the ranges of the anchor's largest
coordinates are looked up in the sorted lists and intersected, and only what is
left is scored exactly. Anchors visit the buckets in blocks, so a task holds one
bucket and one block of anchors, whatever the size of the table.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendlake.sources.store import materialize

BUCKET_ROWS = 16_384
BLOCK_ANCHORS = 8_192
LENGTH_CLASSES = 4  # per doubling of the length
FOCUS = 3
SEEDS = 64


class Bucket:
    """Vectors of similar length, with the values of every coordinate in order."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids = ids
        lengths = np.linalg.norm(vectors.astype(np.float64), axis=1)
        self.longest = float(lengths.max())
        # Products stay exact as doubles below 2**53; larger ones are computed as integers.
        self.exact = np.float64 if self.longest < 2**26 else np.int64
        self.vectors = vectors.astype(self.exact)
        self.units = vectors / np.maximum(lengths, 1e-300)[:, None]
        self.order = np.argsort(self.units, axis=0)
        self.values = np.take_along_axis(self.units, self.order, axis=0)

    def scores(self, anchor: np.ndarray, rows: np.ndarray) -> np.ndarray:
        exact = self.exact if np.abs(anchor).max(initial=0) < 2**20 else np.int64
        return (self.vectors[rows].astype(exact, copy=False) @ anchor.astype(exact)).astype(np.int64)

    def seeds(self, anchor: np.ndarray) -> np.ndarray:
        """Rows that agree with the anchor in its largest coordinate."""
        focus = int(np.argmax(np.abs(anchor)))
        return self.order[-SEEDS:, focus] if anchor[focus] > 0 else self.order[:SEEDS, focus]

    def candidates(self, anchor: np.ndarray, least: int) -> np.ndarray:
        """All rows whose product with ``anchor`` can reach ``least``."""
        length = float(np.linalg.norm(anchor.astype(np.float64)))
        reach = length * self.longest * (1 + 1e-9)
        if least <= 0:  # any direction will do
            return np.arange(len(self.ids))
        if least > reach:
            return np.arange(0)
        angle, unit = math.acos(least / reach), anchor / length
        ranges = []
        for f in np.argsort(-np.abs(unit))[:FOCUS].tolist():
            own = math.acos(max(-1.0, min(1.0, unit[f])))
            low, high = math.cos(min(math.pi, own + angle)) - 1e-9, math.cos(max(0.0, own - angle)) + 1e-9
            start, end = np.searchsorted(self.values[:, f], [low, high], side="left")
            ranges.append((end - start, start, end, f, low, high))
        size, start, end, first, *_ = min(ranges)
        rows = self.order[start:end, first]
        for _, _, _, f, low, high in ranges:
            if f != first:
                rows = rows[(self.units[rows, f] >= low) & (self.units[rows, f] <= high)]
        return rows

    def best(self, scores: np.ndarray, rows: np.ndarray, most: int) -> np.ndarray:
        """Places of the ``most`` highest scores, ties by smaller identifier."""
        if len(rows) > most:
            near = np.flatnonzero(scores >= np.partition(scores, -most)[-most])
        else:
            near = np.arange(len(rows))
        return near[np.lexsort((self.ids[rows[near]], -scores[near]))][:most]


def _matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def nearest_positives(bucket: Bucket, ids: list, anchors: np.ndarray, most: int) -> list[tuple]:
    """For each anchor its ``most`` best other rows of the bucket: anchor, row, score."""
    found = []
    for own, anchor in zip(ids, anchors):
        seeds = bucket.seeds(anchor)
        known = np.sort(bucket.scores(anchor, seeds[bucket.ids[seeds] != own]))
        least = int(known[-most]) if len(known) >= most else -(2**62)
        rows = bucket.candidates(anchor, least)
        rows = rows[bucket.ids[rows] != own]
        scores = bucket.scores(anchor, rows)
        found += [(own, int(bucket.ids[rows[i]]), int(scores[i])) for i in bucket.best(scores, rows, most)]
    return found


def nearest_negatives(bucket: Bucket, ids: list, anchors: np.ndarray, positives: list[list[dict]], most: int,
                      low: int, high: int) -> list[tuple]:
    """For each anchor and positive the ``most`` best rows with ``low`` to ``high`` percent of the positive's score."""
    found = []
    for own, anchor, known in zip(ids, anchors, positives):
        bounds = [(-(-low * p["score"] // 100), high * p["score"] // 100, p) for p in known]
        bounds = [b for b in bounds if b[0] <= b[1]]
        if not bounds:
            continue
        seeds = np.sort(bucket.scores(anchor, bucket.seeds(anchor)))
        least = []
        for lowest, highest, _ in bounds:
            within = seeds[(seeds >= lowest) & (seeds <= highest)]
            least.append(int(within[-most]) if len(within) >= most else lowest)
        rows = bucket.candidates(anchor, min(least))
        scores = bucket.scores(anchor, rows)
        for lowest, highest, positive in bounds:
            fits = np.flatnonzero((scores >= lowest) & (scores <= highest))
            for i in fits[bucket.best(scores[fits], rows[fits], most)]:
                found.append((own, positive["id"], int(bucket.ids[rows[i]]), positive["score"], int(scores[i])))
    return found


def mine_hard_negatives(vectors: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 3, low: int = 50,
                        high: int = 95, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding",
                        label_col: str = "label", bucket_rows: int = BUCKET_ROWS,
                        block_anchors: int = BLOCK_ANCHORS) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    Anchors are the rows for which the SQL condition ``is_anchor`` holds. Their positives are the ``positives`` best
    other rows of their label. For each of these, the ``negatives`` best rows of other labels whose score is ``low`` to
    ``high`` percent of the positive's are returned, ranked from 1. Scores are inner products of the components times
    ``scale``, rounded down; ties go to the smaller identifier. Rows without identifier or label take no part, nor do
    vectors that are null or empty or have null or non-finite components. Vectors of different lengths are not compared.
    Rounded components are taken to be below 2**28 in size. An empty table gives an empty result.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.expr(is_anchor).alias("asks"),
        F.col(vector_col).cast("array<double>").alias("vector"),
    ).where(finite & (F.size("vector") > 0) & F.col("id").isNotNull() & F.col("label").isNotNull())
    rows = rows.select("id", "label", "asks", F.size("vector").alias("size"),
                       F.transform("vector", lambda x: F.floor(x * scale)).alias("vector"))
    # Of equal vectors of one label, none but those with the smallest identifiers can be returned.
    equal = Window.partitionBy("label", "vector").orderBy("id")
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    points = materialize(
        rows.withColumn("copy", F.row_number().over(equal)).where(F.col("copy") <= max(positives + 1, negatives))
        .select("id", "label", "size", "vector", F.floor(F.log2(norm + 1) * LENGTH_CLASSES).alias("length"))
    )
    anchors = materialize(rows.where("asks").drop("asks"))
    blocks = max(1, math.ceil(anchors.count() / block_anchors))
    group = ["size", "label", "length"]
    # One row for each bucket, that is for up to bucket_rows vectors.
    shards = points.groupBy(*group).agg(F.ceil(F.count("*") / bucket_rows).cast("int").alias("shards"))
    buckets = F.broadcast(shards.select(*group, F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard")))
    key = [*group, "shard", "block"]
    placed = points.join(F.broadcast(shards), group).select(
        *group, F.pmod(F.xxhash64("id"), F.col("shards")).cast("int").alias("shard"),
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "id", "vector",
    )
    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block")

    def visit(asked: DataFrame, answers, schema: str) -> DataFrame:
        """``answers`` of every bucket to the anchors that are sent to it."""
        names = [field.split()[0] for field in schema.split(", ")]

        def task(here: pa.Table, queries: pa.Table) -> pa.Table:
            found = []
            if len(here) and len(queries):
                bucket = Bucket(here["id"].to_numpy(), _matrix(here["vector"], len(here)))
                found = answers(bucket, queries)
            columns = zip(*found) if found else [[]] * len(names)
            return pa.table([pa.array(c, pa.int64()) for c in columns], names=names)

        # New attributes: both sides have their keys from the same table, which Spark would not tell apart.
        asked = asked.select(*[F.col(c).alias(c) for c in asked.columns])
        return placed.groupBy(*key).cogroup(asked.groupBy(*key)).applyInArrow(task, schema)

    own_label = anchors.join(buckets, ["size", "label"]).select(*key[:-1], block, "id", "vector")
    local = visit(
        own_label,
        lambda bucket, q: nearest_positives(bucket, q["id"].to_pylist(), _matrix(q["vector"], len(q)), positives),
        "anchor_id long, id long, score long",
    )
    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    known = materialize(
        local.distinct().withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives)
        .groupBy("anchor_id").agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    )
    others = buckets.withColumnRenamed("label", "other")
    other_labels = (
        anchors.join(known, F.col("id") == F.col("anchor_id"))
        .join(others, "size").where("label <> other")
        .select("size", F.col("other").alias("label"), "length", "shard", block, "id", "vector", "positives")
    )
    mined = visit(
        other_labels,
        lambda bucket, q: nearest_negatives(bucket, q["id"].to_pylist(), _matrix(q["vector"], len(q)),
                                            q["positives"].to_pylist(), negatives, low, high),
        "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long",
    )
    ranked = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return mined.distinct().withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
