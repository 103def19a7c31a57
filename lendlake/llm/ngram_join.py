"""Near-duplicate texts by the Jaccard similarity of their word shingles.

The shingles of each text are put in one order, rare ones first. Two similar
texts then share at least one shingle among the first few of each, their
prefixes; with a prefix that is longer by l - 1 they share at least l. Each text
chooses its l by what its prefix is estimated to cost: texts that begin with
common shingles take a longer prefix and must share more of it.

Texts with equal shingle sets are one class throughout. Pairs are never listed:
tasks return spanning forests of the candidates they find, the candidates' families
are verified shingle by shingle, and large groups are cut into blocks that meet
pairwise.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.llm.components import connected_components, small_side
from lendlake.sources.store import materialize

SKETCH_BITS = 20  # counters for how many texts hold a shingle, shared by all shingles of a bucket
SKETCH_PARTS = 64
HISTOGRAM = 128
PREFIX_HISTOGRAM = 64
LONGEST_EXTRA = 4
VERIFY_COST = 8.0  # of a candidate, in looked-up shingles
SEARCH_BLOCK = 4_096
VERIFY_BLOCK = 1_024
VERIFY_SHINGLES = 2_048  # of a text; longer ones take the room of several
COMPARED_AT_ONCE = 256

_RNG = np.random.default_rng(7)
BYTE_CODES = _RNG.integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BYTE_CODES[65:91] = BYTE_CODES[97:123]  # A-Z as a-z
PLACE_CODES = _RNG.integers(0, 2**63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Shingler:
    """64-bit codes of the distinct word shingles of a text, A-Z taken as a-z."""

    def __init__(self, words: int) -> None:
        self.words, self.powers, self.inverses = words, np.ones(1, np.uint64), np.ones(1, np.uint64)

    def __call__(self, text: str) -> np.ndarray:
        raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)
        if len(raw) >= len(self.powers):
            size = 2 * len(raw) + 1024
            self.powers = np.cumprod(np.r_[np.uint64(1), np.full(size, BASE, np.uint64)])
            self.inverses = np.cumprod(np.r_[np.uint64(1), np.full(size, INVERSE, np.uint64)])
        inside = (raw != 32) & ((raw < 9) | (raw > 13))
        bounds = np.zeros(len(raw) + 2, dtype=bool)
        bounds[1:-1] = inside
        edges = np.flatnonzero(bounds[1:] != bounds[:-1])
        starts, ends = edges[::2], edges[1::2]
        if not len(starts):
            return np.empty(0, np.uint64)
        sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(BYTE_CODES[raw] * self.powers[: len(raw)], out=sums[1:])
        words = _mixed((sums[ends] - sums[starts]) * self.inverses[starts])
        size = min(self.words, len(words))
        shingles = np.full(len(words) - size + 1, size, np.uint64)
        for k in range(size):
            shingles = _mixed(shingles + words[k : len(words) - size + 1 + k] * PLACE_CODES[k % 16])
        shingles.sort()
        first = np.ones(len(shingles), dtype=bool)
        np.not_equal(shingles[1:], shingles[:-1], out=first[1:])
        return shingles[first]


def _name(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def _histogram(shingles: np.ndarray) -> bytes:
    counts = np.bincount((shingles % np.uint64(HISTOGRAM)).astype(np.int64), minlength=HISTOGRAM)
    return np.minimum(counts, 255).astype(np.uint8).tobytes()


def _similar(sizes: np.ndarray, histograms: np.ndarray, i: int, percent: int) -> np.ndarray:
    """Places after ``i`` whose histogram does not rule out the similarity.

    Sets differ in at least as many shingles as their histograms do, and similar
    sets of n and m shingles in at most (n + m) (100 - percent) / (100 + percent).
    """
    apart = np.abs(histograms[i + 1 :] - histograms[i]).sum(axis=1, dtype=np.int64)
    return i + 1 + np.flatnonzero(apart * (100 + percent) <= (sizes[i + 1 :] + sizes[i]) * (100 - percent))


class _Links:
    """The links of a task between classes that it had not yet connected."""

    def __init__(self) -> None:
        self.parent: dict[bytes, bytes] = {}
        self.new: list[tuple[bytes, bytes]] = []

    def root(self, x: bytes) -> bytes:
        while (up := self.parent.get(x, x)) != x:
            self.parent[x] = x = self.parent.get(up, up)
        return x

    def add(self, x: bytes, y: bytes) -> None:
        a, b = self.root(x), self.root(y)
        if a != b:
            self.parent[a] = b
            self.new.append((x, y))

    def add_all(self, pairs: Iterable[tuple[bytes, bytes]]) -> None:
        for x, y in pairs:
            self.add(x, y)

    def take(self) -> pa.RecordBatch:
        new, self.new = self.new, []
        return pa.RecordBatch.from_arrays([pa.array([p[k] for p in new], pa.binary()) for k in (0, 1)], ["a", "b"])


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches that hold whole cells, and where each cell starts and the last one ends; rows come sorted by ``cell``."""
    rest = None
    for batch in batches:
        batch = pa.concat_batches([rest, batch]) if rest is not None else batch
        cells = batch.column("cell").to_numpy()
        starts = np.flatnonzero(np.r_[len(cells) > 0, cells[1:] != cells[:-1]])
        if len(starts):
            rest = batch.slice(starts[-1])
            if len(starts) > 1:
                yield batch.slice(0, starts[-1]), starts
    if rest is not None:
        yield rest, np.array([0, len(rest)])


def _in_cells(rows: DataFrame, key: str, block: Column, first: Column, last: Column) -> DataFrame:
    """Send each row of a group of ``key``, which is in ``block``, to the cells where it meets blocks ``first`` to ``last``."""
    cells = F.transform(F.sequence(first, last), lambda j: F.struct(
        F.col(key), F.least(block, j).alias("low"), F.greatest(block, j).alias("high")))
    return rows.select("*", F.explode(cells).alias("of")).withColumn("cell", F.xxhash64("of")).repartition("cell").sortWithinPartitions("cell")


def _profiles(docs: DataFrame, words: int) -> tuple[DataFrame, np.ndarray]:
    """Text digest, class, set size and histogram of every row, and estimated numbers of texts for all buckets of shingles."""

    def profile(batches):
        shingler, counts, seen = Shingler(words), np.zeros(1 << SKETCH_BITS, np.int64), set()
        names = ["doc_id", "digest", "class", "n", "histogram", "part", "counts"]
        types = [pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.binary(), pa.int32(), pa.binary()]
        for batch in batches:
            found = []
            for text in batch.column(1):
                text = text.as_py() or ""
                shingles = shingler(text)
                found.append((hashlib.sha256(text.encode()).digest(), _name(shingles), len(shingles),
                              _histogram(shingles)))
                if hash(found[-1][1]) not in seen:
                    seen.add(hash(found[-1][1]))
                    np.add.at(counts, (shingles >> np.uint64(64 - SKETCH_BITS)).astype(np.int64), 1)
            none = [None] * len(found)
            columns = [batch.column(0), *zip(*found), none, none] if found else [[]] * 7
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)
        parts = [(None, None, None, None, None, k, c.astype("<i4").tobytes())
                 for k, c in enumerate(np.split(counts, SKETCH_PARTS))]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*parts), types)], names)

    def add_up(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts, "<i4").astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())],
            ["part", "counts"],
        )

    rows = materialize(docs.mapInArrow(
        profile, "doc_id long, digest binary, class binary, n long, histogram binary, part int, counts binary"))
    sums = rows.where("part is not null").select("part", "counts").repartition("part").mapInArrow(
        add_up, "part int, counts binary").collect()
    counts = np.zeros((SKETCH_PARTS, (1 << SKETCH_BITS) // SKETCH_PARTS), np.int64)
    for row in sums:
        counts[row["part"]] = np.frombuffer(row["counts"], np.int64)
    return rows.where("part is null").drop("part", "counts"), counts.ravel()


def choose_prefix(shingles: np.ndarray, counts: np.ndarray, usual: float, percent: int) -> tuple[np.ndarray, int]:
    """The prefix of a set in the common order, and how many of its shingles a partner must share.

    ``counts`` estimates the number of texts by bucket of shingles, and
    ``usual`` is what chance alone puts into a bucket.
    """
    texts = counts[(shingles >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)]
    level = np.log2(np.maximum(texts - usual, 1)).astype(np.uint64)
    ordered = np.argsort(keys := (level << np.uint64(58)) | (shingles >> np.uint64(6)), kind="stable")
    needed = (len(shingles) * percent + 99) // 100
    shortest = len(shingles) - needed + 1
    most = min(LONGEST_EXTRA, needed)
    others = np.cumsum(np.maximum(texts[ordered[: shortest + most - 1]] - usual, 0))
    cost = [others[shortest + extra - 1] * (1 + VERIFY_COST / (extra + 1) ** 2) for extra in range(most)]
    extra = int(np.argmin(cost))
    return keys[ordered[: shortest + extra]].astype(np.int64), extra + 1


def _candidates(docs: DataFrame, profiles: DataFrame, counts: np.ndarray, words: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` between classes that connect all that may be similar."""
    shared = docs.sparkSession.sparkContext.broadcast(counts.astype(np.int32))
    usual = counts.mean() + 4 * np.sqrt(counts.mean())

    def prefixes(batches):
        shingler, seen = Shingler(words), set()
        for batch in batches:
            found = []
            for text in batch.column(0):
                shingles = shingler(text.as_py() or "")
                name = _name(shingles)
                if len(shingles) and hash(name) not in seen:
                    seen.add(hash(name))
                    found.append((name, *choose_prefix(shingles, shared.value, usual, percent), len(shingles)))
            sizes = [len(f[1]) for f in found]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([np.empty(0, np.int64), *(f[1] for f in found)])),
                pa.array([f[0] for f in found], pa.binary()).take(pa.array(np.repeat(np.arange(len(found)), sizes))),
                pa.array(np.repeat(np.array([f[2] for f in found], np.int32), sizes)),
                pa.array(np.repeat(np.array([f[3] for f in found], np.int64), sizes)),
            ], ["shingle", "class", "least", "n"])

    postings = docs.select("text").mapInArrow(prefixes, "shingle long, class binary, least int, n long")
    # A posting leads somewhere only if another class with the shingle has a similar number of them.
    by_size = "over (partition by shingle order by n, class)"
    several = postings.repartition("shingle").dropDuplicates(["shingle", "class"]).selectExpr(
        "*", f"lag(n) {by_size} as smaller", f"lead(n) {by_size} as larger"
    ).where(f"n * {percent} <= smaller * 100 or larger * {percent} <= n * 100").drop("smaller", "larger")
    postings = materialize(several.selectExpr("*", "count(*) over (partition by shingle) as total"))

    def count_prefixes(batches):
        # At most LONGEST_EXTRA shared shingles are ever asked for, so counts stop there. Two such
        # histograms have at least as much in common as the prefixes, and one size for any length.
        for batch in batches:
            counted = [np.bincount(p.values.to_numpy() % PREFIX_HISTOGRAM, minlength=PREFIX_HISTOGRAM)
                       for p in batch.column(1)]
            counted = [np.minimum(c, LONGEST_EXTRA).astype(np.uint8).tobytes() for c in counted]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counted, pa.binary())], ["class", "prefix"])

    classes = postings.groupBy("class").agg(F.collect_list("shingle").alias("prefix")).mapInArrow(
        count_prefixes, "class binary, prefix binary"
    ).join(profiles.groupBy("class").agg(F.first("histogram").alias("histogram")), "class")

    def search(batches):
        links = _Links()
        for batch, starts in _groups(batches):
            names = batch.column("class").to_pylist()
            sizes, needed = (batch.column(c).to_numpy() for c in ("n", "least"))
            all_histograms, all_prefixes = (
                np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(len(names), -1)
                for c in ("histogram", "prefix")
            )
            for start, end in zip(starts.tolist(), starts[1:].tolist()):
                rows = start + np.argsort(sizes[start:end], kind="stable")
                n, least, prefixes = sizes[rows], needed[rows], all_prefixes[rows]
                histograms = all_histograms[rows].astype(np.int16)
                for i, row in enumerate(rows[:-1].tolist()):
                    within = np.searchsorted(n, n[i] * 100 // percent, side="right")
                    others = _similar(n[:within], histograms[:within], i, percent)
                    shared = np.minimum(prefixes[others], prefixes[i]).sum(axis=1)
                    for other in rows[others[shared >= np.minimum(least[others], least[i])]].tolist():
                        links.add(names[row], names[other])
            if len(links.new) > 10_000:
                yield links.take()
        yield links.take()

    blocks = F.ceil(F.col("total") / SEARCH_BLOCK).cast("int")
    own = F.pmod(F.xxhash64("class"), blocks).cast("int")
    cells = _in_cells(postings.join(classes, "class"), "shingle", own, F.lit(0), blocks - 1)
    return cells.select("cell", "class", "n", "least", "prefix", "histogram").mapInArrow(search, "a binary, b binary")


def _numbered(sets: list[np.ndarray]) -> tuple[list[np.ndarray], int]:
    """The members that at least two of ``sets`` hold, as numbers from 0, and how many numbers there are."""
    every = np.concatenate(sets)
    every.sort()
    several = np.unique(every[1:][every[1:] == every[:-1]])
    del every
    numbers = []
    for members in sets:
        places = np.searchsorted(several, members).astype(np.int32)
        inside = places < len(several)
        inside[inside] = several[places[inside]] == members[inside]
        numbers.append(places[inside])
    return numbers, len(several)


def similar_sets(sets: dict[bytes, np.ndarray], percent: int,
                 root: Callable[[bytes], bytes] = lambda name: name) -> Iterator[tuple[bytes, bytes]]:
    """Pairs of similar ``sets`` that connect all which such pairs connect; those with one ``root`` are connected already.

    Each set is compared with all others of similar size at once.
    """
    names = sorted(sets, key=lambda c: len(sets[c]))
    if len(names) < 2:
        return
    sizes = np.array([len(sets[c]) for c in names])
    histograms = np.frombuffer(b"".join(_histogram(sets[c]) for c in names), np.uint8)
    histograms = histograms.reshape(len(names), -1).astype(np.int16)
    _, group = np.unique([root(c) for c in names], return_inverse=True)
    members, most = _numbered([sets[c] for c in names])
    own = np.zeros(most, dtype=bool)
    for i, name in enumerate(names[:-1]):
        end = np.searchsorted(sizes, sizes[i] * 100 // percent, side="right")
        if (group[i + 1 : end] == group[i]).all():
            continue
        others = _similar(sizes[:end], histograms[:end], i, percent)
        others = others[group[others] != group[i]]
        own[members[i]] = True
        for start in range(0, len(others), COMPARED_AT_ONCE):
            some = others[start : start + COMPARED_AT_ONCE]
            shared = np.cumsum(np.r_[0, own[np.concatenate([members[j] for j in some])]])
            both = np.diff(shared[np.cumsum([0, *(len(members[j]) for j in some)])])
            for j in some[100 * both >= percent * (sizes[i] + sizes[some] - both)].tolist():
                if group[j] != group[i]:
                    group[group == group[j]] = group[i]
                    yield name, names[j]
        own[members[i]] = False


def _in_blocks(members: DataFrame, percent: int) -> DataFrame:
    """Cut each family into blocks by set size; ``first`` to ``last`` hold all sets similar in size to a row's.

    Long texts count for more, so a block has at most VERIFY_BLOCK texts, and fewer long ones.
    """
    reach = math.log(100 / percent) + 1e-6
    room = f"greatest(n, {VERIFY_SHINGLES})"
    up_to = f"sum({room}) over (partition by family order by ln(n) range between unbounded preceding and {reach:.9f}D"
    before = f"sum({room}) over (partition by family order by n, class rows between unbounded preceding and current row)"
    places = {"block": before, "first": f"coalesce({up_to} preceding), 0)", "last": f"{up_to} following)"}
    return members.selectExpr(
        "*", *[f"cast({place} div {VERIFY_BLOCK * VERIFY_SHINGLES} as int) as {name}" for name, place in places.items()])


def _verified(docs: DataFrame, profiles: DataFrame, families: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that connect just the classes which links of full similarity connect."""
    # One row speaks for each class; its digest tells it from others without an identifier.
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "digest", "n")).alias("first")
    members = (
        profiles.groupBy("class").agg(first).select("class", "first.doc_id", "first.digest", "first.n")
        .join(families.select(F.col("node").alias("class"), F.col("component").alias("family")), "class")
    )
    members = materialize(_in_blocks(members, percent))
    digest = F.unhex(F.sha2(F.coalesce(docs["text"], F.lit("")), 256))
    same = docs["doc_id"].eqNullSafe(members["doc_id"]) & (digest == members["digest"])
    texts = docs.join(small_side(members), same)

    def verify(batches):
        shingler, links, cell, sets = Shingler(words), _Links(), None, {}
        for batch in batches:
            columns = batch.column("cell").to_pylist(), batch.column("class").to_pylist(), batch.column("text")
            for of, name, text in zip(*columns):
                if of != cell:
                    links.add_all(similar_sets(sets, percent, links.root))
                    yield links.take()
                    cell, sets = of, {}
                shingles = shingler(text.as_py() or "")
                if _name(shingles) == name:  # an identifier may occur on other texts too
                    sets[name] = shingles
        links.add_all(similar_sets(sets, percent, links.root))
        yield links.take()

    cells = _in_cells(texts.select("family", "class", "block", "first", "last", "text"), "family",
                      *map(F.col, ("block", "first", "last")))
    return cells.select("cell", "class", "text").mapInArrow(verify, "a binary, b binary")


def join_similar(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row.

    Two rows link when their sets of ``words``-word shingles share at least
    ``percent`` hundredths of their union. A text with fewer words is one shingle.
    ``component_id`` is the smallest identifier that links lead to; null and blank
    texts have no shingles and link with nothing. Null identifiers give way to others.
    """
    return _grouped(docs, words, percent, id_col, text_col).drop("digest")


def _grouped(docs: DataFrame, words: int, percent: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What :func:`join_similar` returns, and the SHA-256 ``digest`` of each text."""
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    profiles, counts = _profiles(docs, words)
    families = connected_components(_candidates(docs, profiles, counts, words, percent))
    links = _verified(docs, profiles, families, words, percent)
    classes = profiles.groupBy("class").agg(F.min("doc_id").alias("first")).join(
        connected_components(links).withColumnRenamed("node", "class"), "class", "left"
    ).select("class", "first", F.coalesce("component", "class").alias("component"))
    smallest = classes.groupBy("component").agg(F.min("first").alias("component_id"))
    named = classes.join(smallest, "component").select("class", "component_id")
    return profiles.join(named, "class").select(
        "doc_id", "digest", F.col("n").alias("n_shingles"),
        F.when(F.col("n") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
    )


def drop_similar(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` with the smallest ``doc_id`` of their group; rows without an identifier stay.

    Rows are told by identifier and text, as an identifier may occur on other texts too.
    """
    found = _grouped(docs, words, percent)
    dropped = materialize(found.where("doc_id <> component_id").select("doc_id", "digest").distinct())
    digest = F.unhex(F.sha2(F.coalesce(docs["text"], F.lit("")), 256))
    same = (docs["doc_id"] == dropped["doc_id"]) & (digest == dropped["digest"])
    return docs.join(small_side(dropped), same, "left_anti")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return join_similar(spark.read.parquet(f"{folder}/documents.parquet"), words=3, percent=90)
