"""Filter audit, line deduplication and hard negatives against plain versions of what they compute."""

from __future__ import annotations

import itertools
import re

import numpy as np
import pytest

from lendlake.llm import filter_audit, hard_negatives, line_dedup

BLANKS = " \t\n\v\f\r"
BODY = " ".join(f"word{i}" for i in range(60))
# Texts made up for these tests: copies, blanks, nulls, markup, shouting, shared openings, a very long one.
TEXTS = [
    BODY, BODY, BODY + " & more", BODY.upper(), "", None, "same " * 80, BODY, "a b", BODY + "x", "é" * 5, "É# " * 30_000,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, f"s{i % 2}" if i % 5 else None, -1) for i, t in enumerate(TEXTS)]
    rows += [(None, BODY, "s1", -1), (3, BODY.upper(), "s1", -1), (3, BODY, "s1", -1)]  # no identifier, a repeated one
    return spark.createDataFrame(rows, "doc_id long, text string, source string, failed int")


def failures(rows) -> list[str]:
    """The letters of the filters that each row fails."""
    rank = lambda r: (r.doc_id is None, r.doc_id or 0)
    least: dict = {}
    for r in rows:
        least[r.text or ""] = min(least.get(r.text or "", rank(r)), rank(r))
    out = []
    for r in rows:
        text, words = r.text or "", re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        fails = [
            len(words) < 50, 100 * len(set(words)) < 65 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 5 * len(text), re.search("[#$%&*|]", text), rank(r) > least[text],
        ]
        out.append("".join(name for name, failed in zip("ABCDE", fails) if failed))
    return out


@pytest.mark.parametrize("shelf_bytes", [100, 1 << 26])
def test_failed_filters(docs, shelf_bytes):
    got = sorted(
        (str(r.doc_id), r.part, "".join(c for i, c in enumerate("ABCDE") if r.failed >> i & 1))
        for r in filter_audit.failed_filters(docs, shelf_bytes=shelf_bytes).collect() for _ in range(r.n)
    )
    rows = docs.collect()
    assert got == sorted((str(r.doc_id), r.source or "", f) for r, f in zip(rows, failures(rows)))


def test_audit_of_every_order(spark, docs):
    labels = spark.createDataFrame([(0, 1, 0), (1, 1, 1), (3, None, 1), (99, 1, 1), (7, 0, 0)],
                                   "doc_id long, quality int, toxic int")
    good, toxic = {0, 1}, {1, 3}
    rows = docs.collect()
    failed = failures(rows)
    want = {}
    for part in {r.source or "" for r in rows}:
        here = [(r.doc_id, f) for r, f in zip(rows, failed) if (r.source or "") == part]
        for order in map("".join, itertools.permutations("ABCDE")):
            for step, name in enumerate(order):
                reached = [(i, f) for i, f in here if not set(f) & set(order[:step])]
                removed = [i for i, f in reached if name in f]
                want[part, order, step + 1] = [
                    len(reached) - len(removed), len(removed), sum(name in f for _, f in here) - len(removed),
                    sum(f == name for _, f in here), sum(i in good for i in removed), sum(i in toxic for i in removed),
                    sum(120 // len(f) for _, f in here if name in f),
                ]
    got = {(r.part, r.filter_order, r.step): list(r)[3:] for r in filter_audit.audit_filters(docs, labels).collect()}
    assert got == want
    assert filter_audit.audit_filters(docs.limit(0), labels).count() == 0


def test_ranges_with_one_opening_are_split():
    cuts, ways = filter_audit.plan_shelves([b"aa", b"ab", *[b"licence"] * 12, b"lz", b"m"], 8)
    assert cuts == sorted(cuts) and max(ways) > 4
    assert filter_audit.plan_shelves([], 8) == ([], [1])


LINES = [
    "a shared line\n  A Shared LINE \nshort\nonly here, twice\nonly here, twice", "short\na shared line\nunique of one",
    None, "", "\n\n", "a shared line", "Ünique line of É\nünique line of É", "ünique line of É\n\nlast one stays",
    "\n".join(f"line number {i % 700}" for i in range(3000)), "line number 699\nline number 700",
]


@pytest.mark.parametrize("batches", [1, 4, 7])
def test_repeated_lines(spark, batches):
    rows = [(i, t, 5) for i, t in enumerate(LINES)] + [(None, "a shared line\nof nobody, really", 5), (5, "unique of one", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_lines int").repartition(3)
    rank = lambda i: (i is None, i or 0)
    key = lambda line: re.sub("[A-Z]", lambda c: c[0].lower(), line.strip(BLANKS))
    first: dict = {}
    for i, text, _ in rows:
        for line in (text or "").split("\n"):
            first[key(line)] = min(first.get(key(line), rank(i)), rank(i))
    want = []
    for i, text, _ in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(key(line)) < 10 or first[key(line)] == rank(i)]
        want.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    got = line_dedup.drop_repeated_lines(docs, batches=batches).collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_no_lines_to_drop(spark):
    docs = spark.createDataFrame([(1, None), (2, "a\nb")], "doc_id long, text string")
    assert sorted(map(tuple, line_dedup.drop_repeated_lines(docs).collect())) == [(1, "", 1, 0), (2, "a\nb", 2, 0)]
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0


@pytest.mark.parametrize("bucket_rows, block_anchors, spread", [(16_384, 8_192, 0.3), (40, 7, 2.0)])
def test_hard_negatives(spark, bucket_rows, block_anchors, spread):
    rng = np.random.default_rng(5)
    points = rng.normal(size=(4, 8))[rng.integers(0, 4, 300)] + spread * rng.normal(size=(300, 8))
    points[50:90] = points[50]  # copies
    points[120], points[130] = 0, -points[131]
    points *= rng.lognormal(sigma=0.5, size=(300, 1))
    rows = [(i, p.tolist(), int(k), 0) for i, (p, k) in enumerate(zip(points, rng.integers(0, 4, 300)))]
    odd = [(300, None, 1, 0), (310, [1.0] * 7 + [None], 1, 0), (320, [1.0] * 7 + [float("nan")], 1, 0),
           (330, [1.0] * 8, None, 0), (340, [], 1, 0), (350, [1.0, 2.0], 2, 0), rows[10], rows[11]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int, rank int")
    grid, labels, ids = np.floor(points * 256).astype(int), np.array([r[2] for r in rows]), np.arange(300)
    want = []
    for a in range(0, 300, 10):
        scores = grid @ grid[a]
        order = np.lexsort((ids, -scores))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            fits = [i for i in order if labels[i] != labels[a] and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]]
            want += [(a, p, k + 1, i, scores[p], scores[i]) for k, i in enumerate(fits[:3])]
    found = hard_negatives.mine_hard_negatives(table, "vec_id % 10 = 0", bucket_rows=bucket_rows,
                                               block_anchors=block_anchors)
    assert sorted(map(tuple, found.collect())) == sorted(want)
    assert hard_negatives.mine_hard_negatives(table.limit(0), "vec_id % 10 = 0").count() == 0


def test_coordinate_ranges_lose_no_row():
    rng = np.random.default_rng(1)
    points = rng.integers(-300, 300, size=(2000, 6))
    bucket = hard_negatives.Bucket(np.arange(2000), points)
    for anchor in points[:50]:
        least = int(np.sort(points @ anchor)[-20])
        rows = bucket.candidates(anchor, least)
        assert set(np.flatnonzero(points @ anchor >= least)) <= set(rows.tolist())
        assert len(rows) < 1500
