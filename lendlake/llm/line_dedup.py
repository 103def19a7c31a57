"""Lines that earlier documents hold already, found with sorted runs of line hashes.

Documents go through in batches of rising identifiers. Each batch brings the
hashes of its lines, anti-joins them with the runs that earlier batches left and
leaves what is new as a run of its own, with the first document of each line. Runs
are tables bucketed and sorted by hash, so a join moves only the batch. When a
level has filled up, its runs are merged into one run of the next level. A line
stays where the run of its batch names its document. That join goes by line and
document, so a line that very many documents share is spread over all tasks.
"""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.sources.store import checkpoint_dir, materialize

BLANKS = " \t\n\v\f\r"
BATCHES = 4
RUNS_PER_LEVEL = 2
SAMPLED_IDS = 1000
HASH = ["h1", "h2"]


class LineRuns:
    """The line hashes seen so far, as levels of tables sorted by hash."""

    def __init__(self, spark: SparkSession, runs_per_level: int = RUNS_PER_LEVEL) -> None:
        self.spark, self.runs_per_level, self.levels = spark, runs_per_level, []
        self.name = f"line_runs_{uuid.uuid4().hex}"
        self.written = 0

    def unseen(self, lines: DataFrame) -> DataFrame:
        """The rows of ``lines`` whose hash no run holds."""
        for run in (run for level in self.levels for run in level):
            lines = lines.join(self.spark.table(run).select(*HASH), HASH, "left_anti")
        return lines

    def add(self, lines: DataFrame) -> DataFrame:
        """Write ``lines``, which no run holds, as a run; merge the runs of every level that is full."""
        run, level = self._write(lines), 0
        added = self.spark.table(run)
        while True:
            if level == len(self.levels):
                self.levels.append([])
            self.levels[level].append(run)
            if len(self.levels[level]) <= self.runs_per_level:
                return added
            merged = self.spark.table(self.levels[level][0]).select(*HASH)
            for other in self.levels[level][1:]:
                merged = merged.unionByName(self.spark.table(other).select(*HASH))
            run, self.levels[level] = self._write(merged), []
            level += 1

    def _write(self, lines: DataFrame) -> str:
        self.written += 1
        name = f"{self.name}_{self.written}"
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        lines.repartition(buckets, *HASH).write.bucketBy(buckets, *HASH).sortBy(*HASH).option(
            "path", f"{checkpoint_dir(self.spark).rstrip('/')}/{name}"
        ).saveAsTable(name)
        return name

    def forget(self) -> None:
        """Take the runs out of the catalogue."""
        for i in range(1, self.written + 1):
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name}_{i}")


def line_key(line: Column) -> Column:
    """The line without blanks at its ends, A to Z in lower case."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), string.ascii_uppercase, string.ascii_lowercase)


def _batch(ids: DataFrame, batches: int) -> Column:
    """The number of the batch for ``doc_id``: equal shares of the rows by rising identifier, null last."""
    rows = ids.count()
    share = min(1.0, SAMPLED_IDS / max(rows, 1))
    sample = ids.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30))).where("doc_id is not null")
    found = sorted(r["doc_id"] for r in sample.distinct().collect())
    cuts = sorted({found[len(found) * i // batches] for i in range(1, batches)}) if found else []
    number = F.lit(0)
    for cut in cuts:
        number = number + F.when(F.col("doc_id") < F.lit(cut), 0).otherwise(1)
    return number


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_chars: int = 10,
                        batches: int = BATCHES) -> DataFrame:
    """``doc_id``, the ``text`` that is left, ``n_lines`` before and ``n_dropped`` for every row of ``docs``.

    Lines end at ``\\n``; a null or empty text is one empty line. Lines are equal if their keys (see :func:`line_key`)
    are. Of a line whose key has at least ``least_chars`` characters, only the document with the smallest identifier
    keeps its occurrences, all of them. A null identifier is larger than any other, and rows that share an identifier
    count as one document. Lines are compared by 128 bits of hashes. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    lines = rows.select(
        "doc_id", F.xxhash64("text").alias("digest"), F.posexplode(F.split("text", "\n")).alias("place", "line")
    ).withColumn("key", line_key(F.col("line"))).where(F.char_length("key") >= least_chars)
    lines = materialize(lines.select(
        "doc_id", "digest", "place", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"),
        _batch(rows.select("doc_id"), batches).alias("batch"),
    ), partition_by=["batch"])
    runs, repeated = LineRuns(spark), []
    for number in sorted(r["batch"] for r in lines.select("batch").distinct().collect()):
        mine = lines.where(F.col("batch") == number)
        first = runs.add(runs.unseen(mine.groupBy(*HASH).agg(F.min("doc_id").alias("doc_id"))))
        here = [mine[c] == first[c] for c in HASH] + [mine["doc_id"].eqNullSafe(first["doc_id"])]
        repeated.append(materialize(mine.join(first, here, "left_anti").select("doc_id", "digest", "place")))
    runs.forget()
    if not repeated:
        return rows.select("doc_id", "text", F.size(F.split("text", "\n")).cast("long").alias("n_lines"),
                           F.lit(0).cast("long").alias("n_dropped"))

    # The places of a document's repeated lines, as bits of an array of longs.
    places = repeated[0]
    for more in repeated[1:]:
        places = places.unionByName(more)
    words = places.groupBy("doc_id", "digest", F.expr("place div 64").alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, place % 64))").alias("bits")
    )
    marks = words.groupBy("doc_id", "digest").agg(
        F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("words"), F.max("word").alias("last")
    ).select(
        F.col("doc_id").alias("marked_id"), "digest",
        F.expr("transform(sequence(0L, last), w -> coalesce(try_element_at(words, w), 0L))").alias("marks"),
    )
    same = F.col("doc_id").eqNullSafe(F.col("marked_id")) & (F.xxhash64("text") == F.col("digest"))
    parts = rows.join(marks, same, "left").select("doc_id", F.split("text", "\n").alias("lines"), "marks")
    kept = F.expr("""if(marks is null, lines,
        filter(lines, (line, i) -> coalesce(getbit(get(marks, cast(i div 64 as int)), i % 64), 0) = 0))""")
    return parts.select("doc_id", F.size("lines").alias("n_lines"), kept.alias("kept")).select(
        "doc_id", F.array_join("kept", "\n").alias("text"), F.col("n_lines").cast("long").alias("n_lines"),
        (F.col("n_lines") - F.size("kept")).cast("long").alias("n_dropped"),
    )


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines of ten or more characters that a document before them holds."""
    found = drop_repeated_lines(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
