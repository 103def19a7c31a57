"""Exact deduplication by sorting whole texts.

Texts are range-partitioned by splitters that Spark samples from their first
characters and digests, then sorted within each partition on disk if need be,
so that equal texts lie side by side; Spark's window then compares each whole
text with its neighbour to find where a run of equal texts ends. A text that
makes up much of the corpus is cut into ``pieces`` runs, which land in different
partitions; the runs of one text are put together afterwards by the digest of
the text, one row for each run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendlake.llm.components import small_side
from lendlake.sources.store import materialize

HEAD_CHARS = 24
SPLIT = 4


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest",
                pieces: int = 32) -> DataFrame:
    """For every row of ``docs``: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when their bytes are; a null text counts as empty. Of equal
    texts the row with the smallest identifier stays, or the largest with
    ``keep="largest"``. A null identifier loses to any other. Should the kept
    identifier occur on several equal rows, one of them has ``kept``. An empty
    table gives an empty result.
    """
    best, order = (F.max, F.desc_nulls_last) if keep == "largest" else (F.min, F.asc_nulls_last)
    rows = docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    ).withColumns({
        "head": F.substring("text", 1, HEAD_CHARS),
        "digest": F.xxhash64("text"),
        "piece": F.pmod(F.xxhash64("doc_id"), F.lit(pieces)),
    })
    equal = Window.partitionBy("head", "digest", "piece", "text")
    # Whole texts are large rows: small partitions keep few of them in memory at a time.
    partitions = SPLIT * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = rows.repartitionByRange(partitions, "head", "digest", "piece").select(
        "doc_id",
        F.sha2("text", 256).alias("text_sha256"),
        F.row_number().over(equal.orderBy(order("doc_id"))).alias("place"),
        F.count("*").over(equal).alias("run_size"),
    )
    runs = materialize(runs)
    groups = runs.where("place = 1").groupBy("text_sha256").agg(
        best("doc_id").alias("keep_id"),
        F.sum("run_size").alias("group_size"),
    )
    first = F.col("place") == 1
    return runs.join(groups, "text_sha256").select(
        "doc_id",
        "keep_id",
        "group_size",
        (first & F.coalesce(F.col("doc_id") == F.col("keep_id"), F.col("keep_id").isNull())).alias("kept"),
        "text_sha256",
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text no row with a smaller identifier has, with all their columns.

    Of rows that agree in identifier and text, one stays.
    """
    found = find_copies(docs, id_col, text_col).groupBy("doc_id", "text_sha256").agg(
        F.max("kept").alias("kept"), F.count("*").alias("copies")
    )
    changes = materialize(found.where("not kept or copies > 1"))
    digest = F.sha2(F.coalesce(docs[text_col], F.lit("")), 256)
    same = docs[id_col].eqNullSafe(changes["doc_id"]) & (digest == changes["text_sha256"])
    once = docs.join(small_side(changes), same, "left_anti")
    repeated = changes.where("kept")
    if repeated.isEmpty():
        return once
    again = docs.join(small_side(repeated), same, "left_semi")
    return once.unionByName(again.dropDuplicates([id_col, text_col]))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays for its text: the one with the largest identifier."""
    return find_copies(spark.read.parquet(f"{folder}/documents.parquet"), keep="largest")
