"""What each text filter removes, in every order in which the filters could run.

Every document is reduced to a mask of the filters it fails; all figures follow
from the counts of these masks. One filter fails copies: documents whose whole
text occurs under a smaller identifier. Copies are found by compressed tries,
which hold the smallest identifier of each text at its terminal node. A first
trie takes the texts of one task, so that a text with very many copies leaves
each task once. The rest is range-partitioned by text prefixes, which are as long
as it takes to tell neighbouring texts of a sample apart, and each range is read
into a trie of its own.
"""

from __future__ import annotations

import json
import math
import re
import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import accumulate, permutations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.sources.store import materialize

UPPER = bytes(range(65, 91))
LATER_BYTES = bytes(range(128, 192))  # UTF-8 bytes that do not begin a character
MARKUP = re.compile(rb"[#$%&*|]")

SHELF_BYTES = 64 << 20  # text in one trie
SAMPLES_PER_SHELF = 16
HEAD_CHARS = 500
BATCH_BYTES = 8 << 20


def short(text: bytes) -> bool:
    """Fewer than 50 words."""
    return len(text.split()) < 50


def repetitive(text: bytes) -> bool:
    """Fewer than 65 distinct words in 100."""
    words = text.split()
    return 100 * len(set(words)) < 65 * len(words)


def shouting(text: bytes) -> bool:
    """More than 5 capitals from A to Z in 100 characters."""
    characters = len(text.translate(None, LATER_BYTES))
    return 100 * (len(text) - len(text.translate(None, UPPER))) > 5 * characters


def marked_up(text: bytes) -> bool:
    """Any of the characters #$%&*|."""
    return MARKUP.search(text) is not None


FILTERS = {"A": short, "B": repetitive, "C": shouting, "D": marked_up}


def shared_length(a: bytes, b: bytes) -> int:
    """How many bytes ``a`` and ``b`` have in common at their start."""
    same, most = 0, min(len(a), len(b))
    while same < most:
        middle = (same + most + 1) // 2
        if a[same:middle] == b[same:middle]:
            same = middle
        else:
            most = middle - 1
    return same


class Node:
    """A node of a compressed trie: ``source[:end]`` leads to it, ``source[start:end]`` is its edge."""

    __slots__ = ("source", "start", "end", "children", "failed", "least", "parts")

    def __init__(self, source: bytes, start: int, end: int) -> None:
        self.source, self.start, self.end, self.children = source, start, end, {}
        self.parts = None  # rows of the smallest identifier, by part; None where no text ends


class TextTrie:
    """Whole texts with the smallest identifier of each; null is larger than any other."""

    def __init__(self) -> None:
        self.root = Node(b"", 0, 0)

    def terminal(self, text: bytes) -> Node:
        """The node at which ``text`` ends."""
        node, at = self.root, 0
        while at < len(text):
            child = node.children.get(text[at])
            if child is None:
                child = node.children[text[at]] = Node(text, at, len(text))
                return child
            edge = child.source[child.start : child.end]
            if not text.startswith(edge, at):
                fork = Node(text, at, at + shared_length(edge, text[at : at + len(edge)]))
                node.children[text[at]] = fork
                child.start += fork.end - fork.start
                fork.children[child.source[child.start]] = child
                child = fork
            node, at = child, at + child.end - child.start
        return node

    def add(self, node: Node, failed: int, key, part: str, rows: int) -> Iterator[tuple]:
        """Count ``rows`` of a text under its smallest identifier; those that are now known to be copies come back."""
        rank = (key is None, key)
        if node.parts is None:
            node.failed, node.least, node.parts = failed, rank, Counter()
        if rank > node.least:
            yield key, part, rows
            return
        if rank < node.least:
            for other, count in node.parts.items():
                yield node.least[1], other, count
            node.least, node.parts = rank, Counter()
        node.parts[part] += rows

    def texts(self) -> Iterator[tuple]:
        """Text, failed filters, smallest identifier, part and number of rows, for all that is left."""
        waiting = [self.root]
        while waiting:
            node = waiting.pop()
            for part, rows in (node.parts or {}).items():
                yield node.source[: node.end], node.failed, node.least[1], part, rows
            waiting += node.children.values()


def plan_shelves(heads: list[bytes], shelves: int) -> tuple[list[bytes], list[int]]:
    """Prefixes at which ranges of texts begin, and how many shelves each range fills.

    ``heads`` are the openings of sampled texts. A prefix is as short as its
    neighbours allow. A range whose texts all open alike is split by their digests.
    """
    heads, cuts, ways = sorted(heads), [], [1]
    step = max(1, len(heads) // shelves)
    for i in range(step, len(heads), step):
        if heads[i] == heads[i - 1]:
            ways[-1] += 1
        else:
            cuts.append(heads[i][: shared_length(heads[i - 1], heads[i]) + 1])
            ways.append(1)
    return cuts, ways


def _sampled_heads(texts: DataFrame, shelves: int, rows: int) -> list[bytes]:
    """Openings of about ``SAMPLES_PER_SHELF`` different texts for each shelf."""
    wanted = shelves * SAMPLES_PER_SHELF
    chosen = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < int((1 << 30) * min(1.0, wanted / max(rows, 1)))
    heads = texts.where(chosen).select(
        F.substring("text", 1, HEAD_CHARS).cast("binary").alias("head"), F.xxhash64("text").alias("digest")
    )
    return [bytes(r["head"]) for r in heads.distinct().collect()]


def failed_filters(docs: DataFrame, filters: dict[str, Callable[[bytes], bool]] = FILTERS, id_col: str = "doc_id",
                   text_col: str = "text", part_col: str = "source", shelf_bytes: int = SHELF_BYTES) -> DataFrame:
    """``doc_id``, ``part``, ``failed`` and ``n`` for all rows of ``docs``.

    Bit i of ``failed`` says that filter i fails the UTF-8 text; the bit after those of ``filters`` says that a smaller
    identifier has the same text. ``n`` counts equal rows. A null text is empty, a null part is the empty string, and
    a null identifier is larger than any other. Rows with one identifier are no copies of each other.
    """
    texts = docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    size = texts.agg(F.count("*").alias("rows"), F.sum(F.octet_length("text")).alias("bytes")).first()
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shelves = max(partitions, math.ceil((size["bytes"] or 0) / shelf_bytes))
    cuts, ways = plan_shelves(_sampled_heads(texts, shelves, size["rows"]), shelves)
    firsts = list(accumulate(ways[:-1], initial=0))
    total, checks, copy = sum(ways), list(filters.values()), 1 << len(filters)
    id_type = "string" if texts.schema["doc_id"].dataType.simpleString() == "string" else "long"
    schema = f"shelf int, text binary, doc_id {id_type}, part string, failed int, n long"
    arrow = pa.schema([
        ("shelf", pa.int32()), ("text", pa.binary()), ("doc_id", pa.string() if id_type == "string" else pa.int64()),
        ("part", pa.string()), ("failed", pa.int32()), ("n", pa.int64()),
    ])

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [[]] * len(arrow)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

    def shelf_of(text: bytes) -> int:
        at = bisect_right(cuts, text)
        return firsts[at] + (zlib.crc32(text) % ways[at] if ways[at] > 1 else 0)

    def open_rows(trie: TextTrie) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for text, failed, key, part, n in trie.texts():
            rows.append((shelf_of(text), text, key, part, failed, n))
            held += len(text)
            if held > BATCH_BYTES:
                yield batch_of(rows)
                rows, held = [], 0
        yield batch_of(rows)

    def first_pass(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, held = TextTrie(), 0
        for batch in batches:
            copies = []
            for key, part, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
                node = trie.terminal(text)
                if node.parts is None:
                    held += len(text)
                    failed = sum(1 << i for i, fails in enumerate(checks) if fails(text))
                else:
                    failed = node.failed
                for lost, where, n in trie.add(node, failed, key, part, 1):
                    copies.append((zlib.crc32(str(lost).encode()) % total, None, lost, where, failed | copy, n))
            yield batch_of(copies)
            if held > shelf_bytes:
                yield from open_rows(trie)
                trie, held = TextTrie(), 0
        yield from open_rows(trie)

    def second_pass(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def left() -> pa.RecordBatch:
            return batch_of([(None, None, key, part, failed, n) for _, failed, key, part, n in trie.texts()])

        trie, current = TextTrie(), None
        for batch in batches:
            known = []
            for shelf, text, key, part, failed, n in zip(*(batch.column(i).to_pylist() for i in range(len(arrow)))):
                if shelf != current:
                    yield left()
                    trie, current = TextTrie(), shelf
                if text is None:
                    known.append((None, None, key, part, failed, n))
                    continue
                for lost, where, count in trie.add(trie.terminal(text), failed, key, part, n):
                    known.append((None, None, lost, where, failed | copy, count))
            yield batch_of(known)
        yield left()

    opened = texts.select(F.col("doc_id").cast(id_type), "part", F.col("text").cast("binary")).mapInArrow(first_pass, schema)
    shelved = opened.repartition(partitions, "shelf").sortWithinPartitions("shelf")
    return shelved.mapInArrow(second_pass, schema).select("doc_id", "part", "failed", "n")


def filter_orders(names: str) -> dict[str, list[dict]]:
    """For a filter's bit and the bits of those before it, as ``"bit-bits"``: the orders and steps where it so stands."""
    places: dict[str, list[dict]] = {}
    for order in permutations(range(len(names))):
        before = 0
        for step, i in enumerate(order):
            place = {"filter_order": "".join(names[j] for j in order), "step": step + 1}
            places.setdefault(f"{1 << i}-{before}", []).append(place)
            before |= 1 << i
    return places


def audit_filters(docs: DataFrame, labels: DataFrame, filters: dict[str, Callable[[bytes], bool]] = FILTERS,
                  copies: str = "E", **columns: str) -> DataFrame:
    """For each part, order of the filters and step: what the filter at that step does there.

    ``filters`` map one-letter names to functions that tell whether a text fails; ``copies`` names the filter for
    copies. ``labels`` (``doc_id``, ``quality``, ``toxic``) may cover some documents; of several labels of one document
    any 1 counts. Columns: ``part``, ``filter_order``, ``step``, and documents ``kept`` after the step, ``removed`` by
    it, ``redundant`` (failed, but removed before), ``unique_fails`` (failing this filter alone), ``good_lost`` and
    ``toxic_lost`` among the removed, and ``shapley``, the filter's removed documents summed over all orders. An empty
    table gives no rows.
    """
    names = "".join(filters) + copies
    failed = materialize(failed_filters(docs, filters, **columns))
    labelled = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic")
    ).where("good = 1 or toxic = 1")
    zero = F.lit(0).cast("long")
    counts = failed.select("part", "failed", "n", zero.alias("good"), zero.alias("toxic")).unionByName(
        failed.join(labelled, "doc_id").select(
            "part", "failed", zero.alias("n"),
            (F.col("n") * F.coalesce("good", zero)).alias("good"), (F.col("n") * F.coalesce("toxic", zero)).alias("toxic"),
        )
    ).groupBy("part", "failed").agg(*[F.sum(c).alias(c) for c in ("n", "good", "toxic")])

    places = filter_orders(names)
    settings = F.array(*[F.struct(*[F.lit(int(x)).alias(c) for x, c in zip(key.split("-"), ("bit", "before"))])
                         for key in places])
    own, earlier = F.col("failed").bitwiseAND(F.col("bit")) != 0, F.col("failed").bitwiseAND(F.col("before")) != 0
    removed = own & ~earlier

    def total(rows, value="n"):
        return F.sum(F.when(rows, F.col(value)).otherwise(zero))

    orders = math.factorial(len(names))
    by_setting = counts.select("*", F.inline(settings)).groupBy("part", "bit", "before").agg(
        total(~own & ~earlier).alias("kept"),
        total(removed).alias("removed"),
        total(own & earlier).alias("redundant"),
        total(F.col("failed") == F.col("bit")).alias("unique_fails"),
        total(removed, "good").alias("good_lost"),
        total(removed, "toxic").alias("toxic_lost"),
        # Of the filters that a document fails, each comes first in the same number of orders.
        F.sum(F.when(own, F.expr(f"n * ({orders} div bit_count(failed))")).otherwise(zero)).alias("shapley"),
    )
    known = F.from_json(F.lit(json.dumps(places)), "map<string, array<struct<filter_order: string, step: int>>>")
    figures = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    return by_setting.select(
        "part", F.inline(F.element_at(known, F.concat_ws("-", "bit", "before"))), *figures
    ).select("part", "filter_order", "step", *figures)


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Five filters over all documents, by source, with the labels of those that have any."""
    return audit_filters(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
