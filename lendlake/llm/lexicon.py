"""Word-level BPE with a lexicon of frequent words.

The most frequent words of the corpus are encoded once and compiled into a
minimal acyclic transducer: words share prefixes and suffixes, and the numbers on
the arcs of a word's path add up to its line in a table of token ids. The
transducer is one file of integers, which every task maps into memory. Words that
it lacks are merged exactly by the tokenizer's rules, many at a time.
"""

from __future__ import annotations

import json
import os
import unicodedata
import uuid
from collections import Counter
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.sources.store import checkpoint_dir, materialize

LEXICON_WORDS = 65_536
LEXICON_BYTES = 48  # longest word in the lexicon
CACHED_WORDS = 250_000  # words that a task remembers before it starts anew
LONG_WORD = 64
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
NO_RANK = np.iinfo(np.int32).max


def byte_characters() -> dict[int, str]:
    """The printable character by which the vocabulary writes each byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(others)}


def pieces(word: str) -> list[str]:
    """What the tokenizer encodes separately of a text without white space."""
    if not word.isascii():
        word = unicodedata.normalize("NFC", word).replace("Σ", "σ")
    word = word.lower()
    return [word] if word.isalpha() else PIECE.findall(word)


class WordMerges:
    """The vocabulary and merge rules of a tokenizer file whose words end in a marked token."""

    def __init__(self, content: str) -> None:
        spec = json.loads(content)
        vocab = spec["model"]["vocab"]
        end = spec["model"]["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = np.empty(max([*vocab.values(), *self.special.values()]) + 1, dtype=object)
        for token, i in (vocab | self.special).items():
            self.tokens[i] = token
        characters = byte_characters()
        self.inner = np.array([vocab[characters[b]] for b in range(256)], dtype=np.int64)
        self.final = np.array([vocab[characters[b] + end] for b in range(256)], dtype=np.int64)
        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in spec["model"]["merges"]]
        keys = np.array([(vocab[a] << 20) + vocab[b] for a, b in pairs], dtype=np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], dtype=np.int64)
        self.order = np.argsort(keys)
        self.keys = keys[self.order]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of neighbours, ``NO_RANK`` where they never merge."""
        wanted = (left << 20) + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.order[at], NO_RANK)

    def encode_long(self, word: bytes) -> np.ndarray:
        """Token ids of one word of any length: all places of the best pair merge in one step."""
        ids = self.inner[np.frombuffer(word, dtype=np.uint8)]
        ids[-1] = self.final[word[-1]]
        while len(ids) > 1:
            ranks = self.ranks(ids[:-1], ids[1:])
            best = ranks.min()
            if best == NO_RANK:
                break
            at = np.flatnonzero(ranks == best)
            run = np.concatenate([[0], np.cumsum(np.diff(at) > 1)])
            at = at[(np.arange(len(at)) - np.searchsorted(run, run)) % 2 == 0]  # places must not overlap
            ids[at] = self.merged[best]
            ids = np.delete(ids, at + 1)
        return ids

    def encode_words(self, words: list[bytes]) -> list[np.ndarray]:
        """Token ids of each word, by merging the best pair of every word at the same time."""
        found: list = [None] * len(words)
        lengths = np.array([len(w) for w in words], dtype=np.int64)
        for i in np.flatnonzero(lengths > LONG_WORD):
            found[i] = self.encode_long(words[i])
        for low, high in ((0, 8), (8, 16), (16, 32), (32, LONG_WORD)):
            chosen = np.flatnonzero((lengths > low) & (lengths <= high))
            if not len(chosen):
                continue
            raw = np.array([words[i] for i in chosen], dtype=f"S{high}").view(np.uint8).reshape(-1, high)
            size, line = lengths[chosen], np.arange(len(chosen))
            ids = self.inner[raw]
            ids[line, size - 1] = self.final[raw[line, size - 1]]
            ids[np.arange(high) >= size[:, None]] = 1 << 19  # beyond the end: merges with nothing
            ranks = np.full((len(chosen), high), NO_RANK, dtype=np.int64)
            ranks[:, :-1] = self.ranks(ids[:, :-1], ids[:, 1:])
            active = line
            while True:
                best = ranks[active].argmin(axis=1)
                rank = ranks[active, best]
                active, best, rank = (x[rank < NO_RANK] for x in (active, best, rank))
                if not len(active):
                    break
                ids[active, best] = self.merged[rank]
                places = np.arange(high)
                moved = np.minimum(places + (places > best[:, None]), high - 1)
                ids[active] = np.take_along_axis(ids[active], moved, axis=1)
                ranks[active] = np.take_along_axis(ranks[active], moved, axis=1)
                ids[active, -1], ranks[active, -1] = 1 << 19, NO_RANK
                size[active] -= 1
                ranks[active, best] = self.ranks(ids[active, best], ids[active, np.minimum(best + 1, high - 1)])
                later = best > 0
                a, b = active[later], best[later]
                ranks[a, b - 1] = self.ranks(ids[a, b - 1], ids[a, b])
            for i, row, n in zip(chosen, ids, size):
                found[i] = row[:n]
        return found


def compile_transducer(entries: dict[bytes, np.ndarray]) -> np.ndarray:
    """The minimal acyclic transducer of ``entries`` (word to token ids) as one array of integers."""
    words = sorted(entries)
    states: dict[tuple, int] = {}

    def state(low: int, high: int, depth: int) -> int:
        first, arcs = low, []
        ends = low < high and len(words[low]) == depth
        low += ends
        while low < high:
            nxt = low + 1
            while nxt < high and words[nxt][depth] == words[low][depth]:
                nxt += 1
            arcs.append((words[low][depth], state(low, nxt, depth + 1), low - first))
            low = nxt
        return states.setdefault((ends, tuple(arcs)), len(states))

    root = state(0, len(words), 0)
    arcs = sorted((s * 256 + byte, target, skip) for (_, out), s in states.items() for byte, target, skip in out)
    ends = np.zeros(len(states), dtype=np.int64)
    ends[[s for (final, _), s in states.items() if final]] = 1
    ids = [entries[w] for w in words]
    starts = np.cumsum([0, *map(len, ids)])
    parts = [*np.array(arcs, dtype=np.int64).reshape(-1, 3).T, ends, starts, np.concatenate([[], *ids])]
    return np.concatenate([[root, *map(len, parts)], *parts]).astype(np.int64)


class Transducer:
    """Looks many words up at once in the array of :func:`compile_transducer`."""

    def __init__(self, numbers: np.ndarray) -> None:
        self.root = int(numbers[0])
        bounds = np.cumsum([7, *numbers[1:7]])
        self.arcs, self.targets, self.skips, self.ends, self.starts, self.ids = (
            numbers[a:b] for a, b in zip(bounds, bounds[1:])
        )

    def lines(self, words: list[bytes]) -> np.ndarray:
        """The line of each word in the id table, -1 for words that are not in the lexicon."""
        lengths = np.array([len(w) for w in words], dtype=np.int64)
        lines = np.where((lengths <= LEXICON_BYTES) & (len(self.arcs) > 0), 0, -1)
        raw = np.array([w[:LEXICON_BYTES] for w in words], dtype=f"S{LEXICON_BYTES}")
        raw = raw.view(np.uint8).reshape(-1, LEXICON_BYTES)
        at = np.full(len(words), self.root)
        for depth in range(LEXICON_BYTES):
            active = np.flatnonzero((lines >= 0) & (lengths > depth))
            if not len(active):
                break
            wanted = at[active] * 256 + raw[active, depth]
            arc = np.minimum(np.searchsorted(self.arcs, wanted), len(self.arcs) - 1)
            known = self.arcs[arc] == wanted
            at[active] = self.targets[arc]
            lines[active] = np.where(known, lines[active] + self.skips[arc], -1)
        return np.where((lines >= 0) & (self.ends[at] == 1), lines, -1)


class IdTable:
    """Lists of token ids in one array, taken by their numbers many at a time."""

    def __init__(self) -> None:
        self.ids, self.starts, self.lengths = (np.empty(0, t) for t in (np.int32, np.int64, np.int64))

    def add(self, ids: np.ndarray, lengths: np.ndarray) -> None:
        """Append lists of the given ``lengths``, which lie one after the other in ``ids``."""
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.ids = np.concatenate([self.ids, ids.astype(np.int32)])

    def take(self, lists: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of ``lists`` one after the other, and the length of each list."""
        lengths = self.lengths[lists]
        ends = np.cumsum(lengths)
        places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.starts[lists] - ends + lengths, lengths)
        return self.ids[places], lengths


def frequent_words(texts: DataFrame, words: int = LEXICON_WORDS) -> list[str]:
    """The ``words`` most frequent pieces in the single column of ``texts``, counted over all rows."""

    def count(batches):
        seen: Counter = Counter()

        def counted():
            total: Counter = Counter()
            for word, n in seen.items():
                for piece in pieces(word):
                    total[piece] += n
            seen.clear()
            return pa.RecordBatch.from_pydict({"word": list(total), "n": list(total.values())})

        for batch in batches:
            for text in batch.column(0):
                seen.update((text.as_py() or "").split())
                if len(seen) > CACHED_WORDS:
                    yield counted()
        if seen:
            yield counted()

    counts = texts.mapInArrow(count, "word string, n long").where(F.octet_length("word") <= LEXICON_BYTES)
    top = counts.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(words)
    # Written first: executors merge the lists of all tasks, and only the final one comes here.
    return [r["word"] for r in materialize(top.select("word")).collect()]


def share_file(spark: SparkSession, content: np.ndarray) -> str:
    """Hand an array to all executors as a file; returns the name that ``SparkFiles.get`` takes."""
    name = f"lexicon-{uuid.uuid4().hex}.i64"
    context = spark.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path(f"{checkpoint_dir(spark)}/{name}")
    out = path.getFileSystem(context._jsc.hadoopConfiguration()).create(path)
    out.write(bytearray(content.tobytes()))
    out.close()
    context.addFile(path.toString())
    return name


def encode(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
           lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of every row; a null text counts as empty.

    The ids are those of the tokenizer in ``tokenizer_file`` without added
    special tokens; the names of special tokens in a text become their ids.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        content = spark.sparkContext.broadcast(file.read())
    merges = WordMerges(content.value)
    frequent = [w.encode() for w in frequent_words(docs.select(text_col), lexicon_words)]
    name = share_file(spark, compile_transducer(dict(zip(frequent, merges.encode_words(frequent)))))

    def encode_batches(batches):
        merges = WordMerges(content.value)
        lexicon = Transducer(np.asarray(np.memmap(SparkFiles.get(name), dtype=np.int64, mode="r")))
        special = regex.compile("(" + "|".join(map(regex.escape, merges.special)) + ")")
        codes: dict[str, int] = {}
        table = IdTable()

        def learn(words: list[str]) -> None:
            split = [pieces(w) for w in words]
            index = {p: i for i, p in enumerate(dict.fromkeys(chain.from_iterable(split)))}
            raw = [p.encode() for p in index]
            lines = lexicon.lines(raw)
            known = IdTable()
            known.add(lexicon.ids, np.diff(lexicon.starts))
            unseen = merges.encode_words([r for r, line in zip(raw, lines) if line < 0])
            known.add(np.concatenate([np.empty(0, np.int64), *unseen]), np.array([len(u) for u in unseen], np.int64))
            lines[lines < 0] = len(lexicon.starts) - 1 + np.arange(len(unseen))
            parts = np.fromiter((index[p] for s in split for p in s), np.int64)
            ids, lengths = known.take(lines[parts])
            of_word = np.repeat(np.arange(len(words)), [len(s) for s in split])
            codes.update(zip(words, range(len(table.starts), len(table.starts) + len(words))))
            table.add(ids, np.bincount(of_word, lengths, minlength=len(words)).astype(np.int64))

        def words_of(text: str) -> list[str]:
            if "<|" in text and special.search(text):
                parts = special.split(text)
                return [w for k, part in enumerate(parts) for w in ([part] if k % 2 else words_of(part))]
            if any(c in text for c in "\x1c\x1d\x1e\x1f"):  # white space to Python alone
                return [w for w in regex.split(r"[\s--[\x1c-\x1f]]+", text, flags=regex.V1) if w]
            return text.split()

        for batch in batches:
            for at in range(0, len(batch), 250):
                part = batch.slice(at, 250)
                texts = [words_of(t.as_py() or "") for t in part.column(1)]
                words = list(chain.from_iterable(texts))
                if len(codes) > CACHED_WORDS:
                    codes.clear()
                    table = IdTable()
                if not codes:
                    codes.update(zip(merges.special, range(len(merges.special))))
                    table.add(np.array(list(merges.special.values()), np.int64), np.ones(len(merges.special), np.int64))
                new = set(words) - codes.keys()
                if new:
                    learn(list(new))
                flat, lengths = table.take(np.fromiter(map(codes.__getitem__, words), np.int64, len(words)))
                ends = np.cumsum(np.r_[0, lengths])[np.cumsum([0, *map(len, texts)])]
                values = pa.array(flat)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), values)],
                    ["doc_id", "ids"],
                )

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(
        encode_batches, "doc_id long, ids array<int>"
    )


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``text``: the tokens of each row joined by spaces, word ends still marked."""
    with open(tokenizer_file, encoding="utf-8") as file:
        content = encoded.sparkSession.sparkContext.broadcast(file.read())

    def decode_batches(batches):
        tokens = WordMerges(content.value).tokens
        for batch in batches:
            texts = [" ".join(tokens[ids.values.to_numpy()]) if len(ids) else "" for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode_batches, "doc_id long, ids array<int>, text string")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode all documents; token counts and digests of the ids and of the decoded text."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = encode(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer)
    return decode(encoded, tokenizer).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
