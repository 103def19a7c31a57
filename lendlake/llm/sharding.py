"""A uniform random shuffle of rows into shards of exact size.

Rows lie in many small blocks. A communication matrix says how many rows each
block sends to each shard; it is drawn from the multivariate hypergeometric
law, which is the law these counts have in a uniform shuffle of all rows. Each
block then permutes its rows and deals them out by its line of the matrix, and
each shard permutes what it gets. Only the counts of the blocks reach the
driver, never rows.
"""

from __future__ import annotations

import json
import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ROWS_PER_BLOCK = 50_000


def draw_hypergeometric(rng: np.random.Generator, good: int, bad: int, sample: int) -> int:
    """How many of ``sample`` balls are good, drawn without replacement from ``good + bad``.

    Inverts the distribution over its whole range up to terms below double
    precision, so populations of any size can be drawn.
    """
    low, high = max(0, sample - bad), min(sample, good)
    total = good + bad
    if low == high:
        return low
    mean = sample * good / total
    spread = math.sqrt(mean * (bad / total) * max(total - sample, 1) / max(total - 1, 1))
    first = max(low, math.floor(mean - 12 * spread - 12))
    last = min(high, math.ceil(mean + 12 * spread + 12))
    k = np.arange(first, last, dtype=np.float64)
    steps = np.log(good - k) + np.log(sample - k) - np.log(k + 1) - np.log(bad - sample + k + 1)
    logs = np.concatenate([[0.0], np.cumsum(steps)])
    weights = np.cumsum(np.exp(logs - logs.max()))
    return first + int(np.searchsorted(weights, rng.random() * weights[-1], side="right"))


def communication_matrix(block_sizes: list[int], shards: int, seed: int) -> list[list[int]]:
    """Rows that each block sends to each shard; shard sums differ by one at most."""
    rng = np.random.default_rng(seed)
    total = sum(block_sizes)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = []
    for size in block_sizes:
        left, free, line = size, sum(room), []
        for s in range(shards):
            free -= room[s]
            sent = draw_hypergeometric(rng, room[s], free, left)
            line.append(sent)
            left -= sent
            room[s] -= sent
        matrix.append(line)
    return matrix


def shuffle_into_shards(rows: DataFrame, keys: list[str], shards: int, seed: int = 20240229,
                        rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """``rows`` with the columns ``shard`` (from 0) and ``slot``, a gapless place from 0 in the shard.

    ``keys`` name the columns that tell rows apart; together with ``seed`` they
    decide the shuffle, whatever the partitions of ``rows`` are. Columns of
    ``rows`` called ``shard`` or ``slot`` are replaced. Rows with equal or null
    keys are dealt out like all others. An empty table stays empty.
    """
    spark = rows.sparkSession
    names = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    keyed = rows.select(F.struct(*names).alias("row"), F.struct(*keys).alias("key"))
    blocks = max(1, math.ceil(keyed.count() / rows_per_block))
    keyed = keyed.select("row", "key", F.pmod(F.xxhash64(F.lit(seed), "key"), F.lit(blocks)).alias("block"))
    sizes = {r["block"]: r["count"] for r in keyed.groupBy("block").count().collect()}
    order = sorted(sizes)
    matrix = communication_matrix([sizes[b] for b in order], shards, seed)

    # For each block: the ranks at which the rows for each shard end.
    ends = [{"block": b, "ends": np.cumsum(line).tolist()} for b, line in zip(order, matrix)]
    plan = spark.range(1).select(
        F.inline(F.from_json(F.lit(json.dumps(ends)), "array<struct<block: long, ends: array<long>>>"))
    )

    local = Window.partitionBy("block").orderBy(F.xxhash64(F.lit(seed + 1), "key"), "key")
    dealt = (
        keyed.withColumn("rank", F.row_number().over(local) - 1)
        .join(plan, "block")
        .select("row", "key", F.expr("size(filter(ends, e -> e <= rank))").alias("shard"))
    )

    # The second permutation: a random cell within the shard, then a random order within the cell.
    cell = F.pmod(F.xxhash64(F.lit(seed + 2), "key"), F.lit(blocks))
    dealt = dealt.withColumn("cell", cell)
    counts = dealt.groupBy("shard", "cell").count()
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("shard", "cell").orderBy(F.xxhash64(F.lit(seed + 3), "key"), "key")
    return (
        dealt.withColumn("place", F.row_number().over(within) - 1)
        .join(starts, ["shard", "cell"])
        .select("row.*", "shard", (F.col("start") + F.col("place")).cast("long").alias("slot"))
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt uniformly into eight shards whose row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    sizes = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return shuffle_into_shards(sizes, ["doc_id", "text_crc32"], shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
