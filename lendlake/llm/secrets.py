"""Secrets in texts: known forms, and strings too random to be words.

Assignments to names such as ``password``, access keys and long hexadecimal
numbers are found by their form. Any other long string is put through a battery
of tests of randomness over the smallest alphabet that its characters fit:
uniform use of the alphabet (chi-squared), runs above and below the median, and
serial correlation. What fails them is no secret, such as alphabets and repeated
patterns. What passes is a secret if ordinary writing would hardly look so random:
its letters repeat, and it seldom changes between small letters, capitals and
digits (the separators of paths and slugs do not count). Over the whole corpus the
share of false discoveries is held at a set level, where longer strings get more
of it since the tests tell more about them.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "random")
SPANS = "array<struct<kind: string, start: int, end: int>>"
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I
)
ASSIGN_NAMES = ("password", "passwd", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
LONG = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
REPEATS = 0.065  # chance that two letters of ordinary writing are equal
CHANGES = 0.15  # share of neighbours in ordinary names that change between the kinds of characters
STANDARD_LENGTH = 32
FILLER = re.compile(r"(.)\1{7,}")  # padding and drawn lines, part of neither words nor keys
WINDOW = 128  # in longer stretches the counts of ordinary writing stray too far from their means
NOT_RANDOM = 1e-5  # a random string fails the battery this seldom
STRETCH = 48  # characters that the battery judges at once; over more, a key that is repeated looks like a pattern
LEAST_CHANCE = 1e-40  # smaller ones are not told apart
ALPHABETS = (  # encodings by size of alphabet
    (16, re.compile(r"[0-9a-f]+|[0-9A-F]+")),
    (32, re.compile(r"[A-Z2-7]+=*")),
    (36, re.compile(r"[0-9a-z]+|[0-9A-Z]+")),
    (64, re.compile(r"[A-Za-z0-9+/_=-]+")),
)


def _poisson_at_most(k: int, mean: float) -> float:
    log = lambda i: i * math.log(mean) - mean - math.lgamma(i + 1)
    return min(1.0, sum(math.exp(log(i)) for i in range(k + 1)))


def _binomial_at_least(k: int, n: int, chance: float) -> float:
    log = lambda i: (math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1)
                     + i * math.log(chance) + (n - i) * math.log(1 - chance))
    return min(1.0, sum(math.exp(log(i)) for i in range(k, n + 1)))


def chance_of_writing(found: str) -> float:
    """How likely ordinary writing of this length looks as random as ``found``; small for secrets.

    Windows that overlap by half cover all of the string but its filler. The
    most random one decides, weighed by their number.
    """
    parts = FILLER.sub(" ", found.rstrip("=")).split()
    windows = [
        part[at : at + WINDOW]
        for part in parts for at in [*range(0, len(part) - WINDOW, WINDOW // 2), max(0, len(part) - WINDOW)]
    ]
    least = 1.0
    for window in windows:
        least = min(least, len(windows) * _chance_of_window(window))
        if least < LEAST_CHANCE:
            break
    return least


def _joined(chances: list[float]) -> float:
    """Fisher's method: the chance that independent tests together give so small ``chances``."""
    total = -sum(math.log(max(chance, 1e-300)) for chance in chances)
    return min(1.0, math.exp(-total) * sum(total**i / math.factorial(i) for i in range(len(chances))))


def chance_of_random(codes: np.ndarray, size: int) -> float:
    """How likely characters drawn at random from an alphabet of ``size`` are as uneven or as ordered as ``codes``."""
    n, free = len(codes), size - 1
    counts = np.bincount(codes)
    squared = size / n * float((counts * counts).sum()) - n
    # Wilson and Hilferty's normal form of chi-squared
    uneven = ((squared / free) ** (1 / 3) - 1 + 2 / (9 * free)) / math.sqrt(2 / (9 * free))
    above = codes > np.median(codes)
    high = int(above.sum())
    expected = 1 + 2 * high * (n - high) / n
    spread = math.sqrt(max((expected - 1) * (expected - 2) / (n - 1), 1e-9))
    runs = (1 + int((above[1:] != above[:-1]).sum()) - expected) / spread
    with np.errstate(invalid="ignore", divide="ignore"):
        serial = float(np.corrcoef(codes[1:], codes[:-1])[0, 1]) * math.sqrt(n)
    if math.isnan(serial):
        return 0.0  # all characters but the first or last are equal
    two_sided = [math.erfc(abs(z) / math.sqrt(2)) for z in (runs, serial)]
    return _joined([math.erfc(uneven / math.sqrt(2)) / 2, *two_sided])


def _chance_of_window(found: str) -> float:
    n = len(found)
    size = next(size for size, form in ALPHABETS if form.fullmatch(found))
    codes = np.frombuffer(found.encode(), dtype=np.uint8).astype(int)
    if n < 8:
        return 1.0
    counts = np.bincount(codes)
    repeats = int((counts * (counts - 1)).sum() // 2)
    repeated = _poisson_at_most(repeats, max(REPEATS, 1.5 / size) * n * (n - 1) / 2)
    kinds = ["a" if c.islower() else "A" if c.isupper() else "0" for c in found if c.isalnum()]
    changed = _binomial_at_least(sum(a != b for a, b in zip(kinds, kinds[1:])), max(0, len(kinds) - 1), CHANGES)
    chance = _joined([repeated, changed])
    if chance > 0.01:
        return chance
    starts = [*range(0, n - STRETCH, STRETCH), max(0, n - STRETCH)]
    passed = any(chance_of_random(codes[at : at + STRETCH], size) >= NOT_RANDOM for at in starts)
    return chance if passed else 1.0


def scan(text: str) -> list[tuple[str, int, int, float]]:
    """Kind, start, end and length-weighted chance of ordinary writing (0 for known forms) in one text."""
    spans = []
    lowered = text.lower()
    if any(name in lowered for name in ASSIGN_NAMES):
        spans += [("assign", *m.span(), 0.0) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [("access", *m.span(), 0.0) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    long = [m.span() for m in LONG.finditer(text)]
    spans += [("hex", *m.span(), 0.0) for a, b in long for m in HEX.finditer(text, a, b)]
    known = sorted((start, end) for _, start, end, _ in spans)
    at = 0
    for start, end in long:
        while at < len(known) and known[at][1] <= start:
            at += 1
        if at == len(known) or known[at][0] >= end:
            weight = min(4.0, (end - start) / STANDARD_LENGTH)
            spans.append(("random", start, end, min(1.0, chance_of_writing(text[start:end]) / weight)))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def discovery_cutoff(texts: DataFrame, false_share: float = 0.001) -> float:
    """The largest chance at which random strings in the single column of ``texts`` count as secrets.

    Benjamini and Hochberg's rule over all strings of the corpus. Their chances
    are counted in steps of a hundredth of a power of ten, so the driver gets a
    short table whatever the corpus.
    """

    @F.pandas_udf("array<int>")
    def steps(column: pd.Series) -> pd.Series:
        return column.map(
            lambda text: [math.ceil(100 * math.log10(max(s[3], LEAST_CHANCE))) for s in scan(text or "") if s[0] == "random"]
        )

    found = texts.select(F.explode(steps(texts.columns[0])).alias("step")).groupBy("step").count().collect()
    total, rank, cutoff = sum(r["count"] for r in found), 0, 0.0
    for row in sorted(found):
        rank += row["count"]
        chance = 10 ** (row["step"] / 100)
        if chance <= false_share * rank / total:
            cutoff = chance
    return cutoff


def secret_spans(text: Column, cutoff: float) -> Column:
    """All secrets of a text by start, then in the order of ``KINDS``; positions count code points."""

    @F.pandas_udf(SPANS)
    def spans(column: pd.Series) -> pd.Series:
        return column.map(lambda text: [
            {"kind": kind, "start": start, "end": end}
            for kind, start, end, chance in scan(text or "") if chance <= cutoff
        ])

    return spans(text)


def without_secrets(text: Column, cutoff: float, mask: str = "[secret]") -> Column:
    """The text with each secret replaced by ``mask``; a null text stays null."""

    @F.pandas_udf("string")
    def masked(column: pd.Series) -> pd.Series:
        def clean(text: str | None) -> str | None:
            if text is None:
                return None
            parts, at = [], 0
            for _, start, end, chance in scan(text):
                if chance <= cutoff and end > at:
                    if start >= at:
                        parts += [text[at:start], mask]
                    at = end
            return "".join([*parts, text[at:]])

        return column.map(clean)

    return masked(text)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``spans`` of every row; a null or empty text has none."""
    cutoff = discovery_cutoff(docs.select(text_col))
    return docs.select(F.col(id_col).alias("doc_id"), secret_spans(F.col(text_col), cutoff).alias("spans"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents: counts by kind, all spans, and a digest of those found by their form."""
    found = find_secrets(spark.read.parquet(f"{folder}/documents.parquet"))
    joined = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    return found.select(
        "doc_id",
        *[F.expr(f"cast(size(filter(spans, s -> s.kind = '{k}')) as long)").alias(f"n_{k}") for k in KINDS[:3]],
        F.sha2(F.expr(joined.format("filter(spans, s -> s.kind <> 'random')")), 256).alias("base_sha256"),
        F.expr(joined.format("spans")).alias("spans"),
    )
