"""Toxic spans in texts by a linear-chain conditional random field.

Documents are labelled, words are not. So words and word beginnings are first
weighed by how much more often they occur in toxic documents; in toxic documents,
words with strong evidence are the labelled toxic tokens. A two-state field
learns from them how evidence and neighbours decide about a word. Its
forward-backward marginals give each word's probability of being toxic; a
document is toxic if any of its words is.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Collection
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.llm.components import small_side
from lendlake.sources.store import materialize

TOXIC_ROWS = 20_000  # toxic documents to learn from
CLEAN_ROWS = 20_000  # other labelled documents to learn from
EVIDENCE_KEYS = 5_000
CACHED_WORDS = 100_000
BEGINNINGS = (4, 5, 6)
LEVELS = 8  # evidence in steps of LEVEL_STEP; 0 is none
LEVEL_STEP = 0.75
LEAST_LEVEL = 2  # weaker evidence is ignored
TOXIC_LEVEL = 3  # words from this level on are labelled toxic in toxic documents
SEGMENT = 16
SCORES = "score double, spans array<struct<start: int, end: int>>"
EDGES = string.punctuation + "¿¡«»„“”’…"


def keys(word: str) -> list[str]:
    """What may speak for a word being toxic: the word, and its beginnings."""
    word = word.strip(EDGES).lower()
    return [word, *(f"{word[:n]}*" for n in BEGINNINGS if len(word) > n)] if word else []


def chance_of_toxic(k: int, n: int, toxic: int, total: int) -> float:
    """How likely more than ``k`` of ``n`` documents, drawn from ``total``, are among the ``toxic`` ones; ``k`` counts half."""
    log = lambda a, b: math.lgamma(a + 1) - math.lgamma(b + 1) - math.lgamma(a - b + 1)
    exactly = lambda i: math.exp(log(toxic, i) + log(total - toxic, n - i) - log(total, n))
    return exactly(k) / 2 + sum(exactly(i) for i in range(k + 1, min(n, toxic) + 1))


class ChainMarginals:
    """P(state 1) at each word of a text, from positive weights (levels, 2) and (2, 2).

    Nearly all words have level 0. Runs of them are crossed by powers of one matrix, so
    only the words with evidence are visited in turn.
    """

    def __init__(self, emissions: np.ndarray, transitions: np.ndarray) -> None:
        self.emissions, self.transitions = emissions, transitions
        self.powers = np.eye(2)[None]

    def __call__(self, levels: np.ndarray) -> np.ndarray:
        self._reach(len(levels))
        powers, moves = self.powers, self.transitions
        places = np.flatnonzero(levels)
        starts, ends = np.r_[0, places], np.r_[places - 1, len(levels) - 1]
        # Run i begins with its evidence word; the first one, which may be empty, has none.
        forward, backward = np.ones((len(starts), 2)), np.ones((len(starts), 2))
        forward[0] = self.emissions[0]
        weights = self.emissions[levels[places]]
        for i, weight in enumerate(weights):
            step = weight if ends[i] < 0 else forward[i] @ powers[ends[i] - starts[i]] @ moves * weight
            forward[i + 1] = step / step.sum()
        for i in range(len(weights), 0, -1):
            step = moves @ (weights[i - 1] * (powers[ends[i] - starts[i]] @ backward[i]))
            backward[i - 1] = step / step.sum()
        run, t = np.cumsum(levels > 0), np.arange(len(levels))
        joint = np.einsum("ta,tab->tb", forward[run], powers[t - starts[run]])
        joint *= np.einsum("tab,tb->ta", powers[ends[run] - t], backward[run])
        return joint[:, 1] / joint.sum(axis=1)

    def _reach(self, longest: int) -> None:
        """Powers 0 to ``longest`` of a step to a word without evidence, each scaled to sum to 1."""
        step = self.transitions * self.emissions[0]
        while len(self.powers) <= longest:
            more = self.powers @ (self.powers[-1] @ step)
            self.powers = np.concatenate([self.powers, more / more.sum(axis=(1, 2), keepdims=True)])


@dataclass
class ToxicityModel:
    """Evidence level of each key, and the weights of the field."""

    levels: dict[str, int]
    emissions: np.ndarray  # (LEVELS, 2)
    transitions: np.ndarray  # (2, 2)

    def __post_init__(self) -> None:
        # No key is a beginning of fewer letters, so these tell most words without evidence.
        self.openings = {key[: BEGINNINGS[0]] for key in self.levels}

    def word_levels(self, text: str) -> np.ndarray:
        """The evidence level of each word of ``text``."""
        words, openings = text.lower().split(), self.openings
        levels = np.zeros(len(words), dtype=np.int64)
        for i in [i for i, word in enumerate(words) if word.strip(EDGES)[: BEGINNINGS[0]] in openings]:
            levels[i] = max(self.levels.get(key, 0) for key in keys(words[i]))
        return levels


def train_field(rows: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Emission and transition weights from segments of evidence levels and word labels, by gradient ascent."""
    emission, transition = np.zeros(LEVELS), np.zeros((2, 2))
    total = weights.sum() * rows.shape[1]
    hot = np.eye(LEVELS)[rows]
    seen = np.einsum("s,stl,st->l", weights, hot, labels)
    pairs = np.einsum("s,sta,stb->ab", weights, np.eye(2)[labels[:, :-1]], np.eye(2)[labels[:, 1:]])
    speed_e, speed_t = np.full(LEVELS, 1e-8), np.full((2, 2), 1e-8)
    for _ in range(150):
        weight = np.exp(np.stack([np.zeros(LEVELS), emission], axis=1))[rows]
        moves = np.exp(transition)
        forward, backward = np.ones_like(weight), np.ones_like(weight)
        forward[:, 0] = weight[:, 0] / weight[:, 0].sum(axis=1, keepdims=True)
        for t in range(1, rows.shape[1]):
            step = (forward[:, t - 1] @ moves) * weight[:, t]
            forward[:, t] = step / step.sum(axis=1, keepdims=True)
        for t in range(rows.shape[1] - 2, -1, -1):
            step = (weight[:, t + 1] * backward[:, t + 1]) @ moves.T
            backward[:, t] = step / step.sum(axis=1, keepdims=True)
        single = forward * backward
        single /= single.sum(axis=2, keepdims=True)
        double = forward[:, :-1, :, None] * moves * (weight * backward)[:, 1:, None, :]
        double /= double.sum(axis=(2, 3), keepdims=True)
        grad_e = (seen - np.einsum("s,stl,st->l", weights, hot, single[..., 1])) / total - 1e-5 * emission
        grad_t = (pairs - np.einsum("s,stab->ab", weights, double)) / total - 1e-5 * transition
        speed_e, speed_t = speed_e + grad_e**2, speed_t + grad_t**2
        emission = emission + 0.5 * grad_e / np.sqrt(speed_e)
        transition = transition + 0.5 * grad_t / np.sqrt(speed_t)
    return np.exp(np.stack([np.zeros(LEVELS), emission], axis=1)), np.exp(transition)


def _sampled(rows: DataFrame, key: str, toxic_rows: int, clean_rows: int) -> DataFrame:
    """About ``toxic_rows`` toxic and ``clean_rows`` other rows, chosen by a hash of ``key``."""
    is_toxic = F.col("toxic") == 1
    # Only labels are counted, so no text is read.
    counts = {r["toxic"]: r["count"] for r in rows.groupBy(is_toxic.alias("toxic")).count().collect()}
    toxic, clean = (
        int(min(1.0, wanted / counts.get(label, 1)) * 1_000_000) for label, wanted in ((True, toxic_rows), (False, clean_rows))
    )
    return rows.where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < F.when(is_toxic, toxic).otherwise(clean))


def train_toxicity(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic",
                   toxic_rows: int = TOXIC_ROWS, clean_rows: int = CLEAN_ROWS) -> ToxicityModel:
    """Learn from about ``toxic_rows`` toxic and ``clean_rows`` other rows of ``labelled``, chosen by a hash of their text.

    Each kind is sampled by itself, so rare toxic rows all count. Rows without a
    text or a label are left out. Evidence is counted once for each group of
    similar texts, told by the smallest hash of their words, so that a text with
    many copies does not make all its words suspicious. A key is evidence if it
    is so much more frequent in toxic documents that, by chance, less than one
    of all keys would be. Without toxic rows the model finds nothing toxic.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("toxic"))
    rows = rows.where(F.col("toxic").isNotNull())
    rows = _sampled(rows, "text", toxic_rows, clean_rows).where(F.col("text").isNotNull())
    sample = materialize(rows.dropDuplicates(["text"]))
    classes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    n_toxic, n_clean = classes.get(1, 0), classes.get(0, 0)

    def documents_with(label: int, wanted: Collection[str] | None = None) -> DataFrame:
        """For each key (of ``wanted``), how many different documents with the label hold it."""
        openings = wanted and {key[: BEGINNINGS[0]] for key in wanted}

        def evidence(batches):
            keys_of = lru_cache(CACHED_WORDS)(keys)
            for batch in batches:
                found, twins = [], []
                for text in batch.column(0):
                    words = sorted(set(text.as_py().split()))
                    if not words:
                        continue
                    twins.append(int(pd.util.hash_array(np.array(words, dtype=object), categorize=False).min() >> 1))
                    if wanted is not None:
                        words = [w for w in words if w.strip(EDGES).lower()[: BEGINNINGS[0]] in openings]
                    distinct = {k for w in words for k in keys_of(w)}
                    found.append(list(distinct if wanted is None else distinct & wanted))
                sizes = np.array([len(f) for f in found], dtype=np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([k for f in found for k in f], pa.string()),
                     pa.array(np.repeat(np.array(twins, dtype=np.int64), sizes))], ["key", "twin"],
                )

        found = sample.where(F.col("toxic") == label).select("text").mapInArrow(evidence, "key string, twin long")
        return found.distinct().groupBy("key").agg(F.count("*").alias("documents"))

    # Only keys that would be evidence if no clean document held them are looked for in clean ones.
    in_toxic = materialize(documents_with(1))
    by_chance = 1 / max(1, in_toxic.count())
    enough = (k for k in range(1, n_toxic + 1) if chance_of_toxic(k, k, n_toxic, n_toxic + n_clean) <= by_chance)
    least = next(enough, n_toxic + 1)
    with_toxic = {r["key"]: r["documents"] for r in in_toxic.where(f"documents >= {least}").collect()}
    with_clean = {r["key"]: r["documents"] for r in documents_with(0, set(with_toxic)).collect()} if with_toxic else {}

    def level(key: str) -> int:
        toxic, clean = with_toxic[key], with_clean.get(key, 0)
        odds = math.log((toxic + 0.5) / (n_toxic + 1)) - math.log((clean + 0.5) / (n_clean + 1))
        found = min(math.floor(odds / LEVEL_STEP), LEVELS - 1)
        if found < LEAST_LEVEL or chance_of_toxic(toxic, toxic + clean, n_toxic, n_toxic + n_clean) > by_chance:
            return 0
        return found

    levels = {key: found for key in with_toxic if (found := level(key))}
    top = sorted(levels, key=lambda key: (-with_toxic[key] * levels[key], key))[:EVIDENCE_KEYS]
    model = ToxicityModel({key: levels[key] for key in top}, np.array([[1.0, 0.0]] * LEVELS), np.ones((2, 2)))
    if not model.levels:
        return model

    def segments(batches):
        for batch in batches:
            found = []
            for text, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
                levels = model.word_levels(text.as_py()).astype(np.uint8).tobytes()
                found += [(levels[i : i + SEGMENT].ljust(SEGMENT, b"\0"), toxic) for i in range(0, len(levels), SEGMENT)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[0] for x in found], pa.binary()), pa.array([x[1] for x in found], pa.int32())],
                ["levels", "toxic"],
            )

    distinct = sample.mapInArrow(segments, "levels binary, toxic int").groupBy("levels", "toxic").count().collect()
    segment_levels = np.array([list(r["levels"]) for r in distinct])
    toxic = np.array([r["toxic"] for r in distinct])[:, None]
    word_labels = ((segment_levels >= TOXIC_LEVEL) & (toxic == 1)).astype(int)
    weights = np.array([float(r["count"]) for r in distinct])
    model.emissions, model.transitions = train_field(segment_levels, word_labels, weights)
    return model


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """A struct of ``score``, from 0 to 1, and ``spans``, the words that are more likely toxic than not.

    Positions count code points, the end is exclusive. The score is the probability
    that some word with evidence is toxic. A text without any, and a null or
    empty one, scores as its likeliest word.
    """

    @F.pandas_udf(SCORES)
    def score(texts: pd.Series) -> pd.DataFrame:
        marginals = ChainMarginals(model.emissions, model.transitions)

        @lru_cache
        def quiet(words: int) -> float:
            return float(marginals(np.zeros(words, int)).max())

        scores, spans = [], []
        for text in texts:
            levels = model.word_levels(text or "")
            if not levels.any():
                scores.append(quiet(max(1, min(len(levels), 64))))  # beyond that it does not change
                spans.append([])
                continue
            chances = marginals(levels)
            scores.append(1 - float(np.prod(1 - chances[levels > 0])))
            found = set(np.flatnonzero(chances > 0.5).tolist())
            places = re.finditer(r"\S+", text) if found else ()
            spans.append([{"start": m.start(), "end": m.end()} for i, m in enumerate(places) if i in found])
        return pd.DataFrame({"score": scores, "spans": spans})

    return score(text)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training, to measure the model on: a quarter, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train_on_documents(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """The model of the labelled documents that are not held out.

    Labels are sampled before they meet the documents, so only the texts to learn from are moved.
    """
    labels = labels.where(~held_out()).select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropna()
    labels = materialize(_sampled(labels, "doc_id", TOXIC_ROWS, CLEAN_ROWS))
    return train_toxicity(docs.select("doc_id", "text").join(small_side(labels), "doc_id"))


def document_toxicity(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """The toxicity of all documents, learnt from the labelled ones outside the held-out quarter."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = train_on_documents(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.select("doc_id", held_out().alias("held_out"), toxicity(F.col("text"), model).alias("t")).select(
        "doc_id", "held_out", F.col("t.score").alias("score"),
        (F.col("t.score") >= threshold).cast("int").alias("predicted"), F.col("t.spans").alias("spans"),
    )
