"""Packing tokenised documents into sequences of fixed length with little padding.

Documents longer than a sequence are first cut into full windows. What remains
is packed best-fit decreasing: the longest piece goes first, each into the open
sequence with the least room that still holds it. A segment tree over the
remaining capacities finds that sequence. Every task packs its own documents
in groups of bounded size, so nothing is shuffled.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
GROUP_TOKENS = 16_000_000
PIECES = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
)


class OpenSequences:
    """Open sequences by remaining capacity, in a segment tree that finds the tightest fit."""

    def __init__(self, capacity: int) -> None:
        self.leaves = 1 << capacity.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.open: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]

    def _count(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.counts[node] += change
            node >>= 1

    def add(self, room: int, sequence: int, used: int) -> None:
        if room:
            self.open[room].append((sequence, used))
            self._count(room, 1)

    def take(self, length: int) -> tuple[int, int, int] | None:
        """Remove the sequence with the least room of at least ``length``: room, sequence, tokens used."""
        node = length + self.leaves
        if not self.counts[node]:
            while node > 1 and (node & 1 or not self.counts[node + 1]):
                node >>= 1
            if node == 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.counts[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._count(room, -1)
        return room, *self.open[room].pop()


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> tuple[list[int], list[int], int]:
    """Sequence and offset for each length (at most ``capacity``), and the number of sequences."""
    lengths = np.asarray(list(lengths), dtype=np.int64)
    sequence, offset = [0] * len(lengths), [0] * len(lengths)
    tree, opened = OpenSequences(capacity), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        if fit := tree.take(length):
            room, sequence[i], offset[i] = fit
        else:
            room, sequence[i] = capacity, opened
            opened += 1
        tree.add(room - length, sequence[i], offset[i] + length)
    return sequence, offset, opened


def load_encoding(ranks: bytes) -> tiktoken.Encoding:
    """The byte-level encoding of a file of base64 tokens with their ranks."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding(
        "bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={END_OF_TEXT: len(table)}
    )


def encode_text(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """Token ids of a whole text.

    The library refuses white space beyond some hundred thousand characters, so
    such runs are then encoded by themselves, as the split pattern has it: the
    last character of a run belongs to what follows.
    """
    try:
        return encoding.encode_to_numpy(text, allowed_special="all")
    except ValueError:
        parts = re.split(r"([^\S\x1c-\x1f]{1000,}(?=[^\S\x1c-\x1f][\S\x1c-\x1f])|[^\S\x1c-\x1f]{1000,}\Z)", text)
        ids = [
            encoding._encode_single_piece(part) if k % 2 else encoding.encode(part, allowed_special="all")
            for k, part in enumerate(parts)
        ]
        return np.concatenate([np.asarray(x, dtype=np.uint32) for x in ids])


def pack_documents(docs: DataFrame, ranks_file: str, capacity: int = 1024, end_id: int = 0,
                   id_col: str = "doc_id", text_col: str = "text", group_tokens: int = GROUP_TOKENS) -> DataFrame:
    """Cut and pack all rows of ``docs``; one row for each piece of a document.

    ``ids`` holds the piece's token ids as little-endian 32-bit numbers. Every
    document ends with ``end_id``, so a null or empty text is one token long.
    ``start`` counts the document's tokens before the piece and ``doc_tokens``
    all of them; ``offset`` is the piece's place in the sequence
    ``sequence_id``. ``ranks_file`` is read here and sent to the tasks. A task
    holds up to ``group_tokens`` tokens, or one document, at a time.
    """
    with open(ranks_file, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def packed(held: list, first: int) -> tuple[pa.RecordBatch, int]:
        rows, rest = [], []
        for doc_id, ids in held:
            for start in range(0, len(ids), capacity):
                piece = ids[start : start + capacity]
                rows.append([doc_id, start, len(piece), piece.tobytes(), len(ids), first, 0])
                if len(piece) == capacity:
                    first += 1
                else:
                    rest.append(rows[-1])
        sequences, offsets, opened = best_fit_decreasing((r[2] for r in rest), capacity)
        for row, sequence, offset in zip(rest, sequences, offsets):
            row[5:] = first + sequence, offset
        types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
        names = [c.split()[0] for c in PIECES.split(", ")]
        return pa.RecordBatch.from_arrays(columns, names), first + opened

    def pack(batches):
        encoding = load_encoding(ranks.value)
        held, tokens, sequence = [], 0, TaskContext.get().partitionId() << 36
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encode_text(encoding, text.as_py() or ""), end_id)
                held.append((doc_id, ids.astype("<u4")))
                tokens += len(ids)
                if tokens >= group_tokens:
                    out, sequence = packed(held, sequence)
                    yield out
                    held, tokens = [], 0
        if held:
            yield packed(held, sequence)[0]

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(pack, PIECES)


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens, with a checksum of each piece."""
    pieces = pack_documents(
        spark.read.parquet(f"{folder}/documents.parquet"),
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"),
    )
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
