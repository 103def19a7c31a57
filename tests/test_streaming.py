"""Streaming runs: caught-up results equal the batch forms, also across a restart.

Each test splits a table into two files. The stream runs to completion on the
first, stops, and is restarted from its checkpoint after the second file
arrives; the second file holds late or repeated rows where that matters.
"""

from __future__ import annotations

import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lendlake.sources.store import read_current
from lendlake.sources.tables import load_db, table_path
from lendlake.streaming import  counters, summaries

from conftest import data_dir


def _split(src: str, name: str, dest_root: str, first_mask) -> str:
    """Write the rows of table ``name`` as two files; returns the folder and the second file's path."""
    table = pq.read_table(table_path(src, name))
    df = table.to_pandas()
    folder = os.path.join(dest_root, name)
    os.makedirs(folder, exist_ok=True)
    mask = first_mask(df)
    pq.write_table(table.filter(mask.to_numpy()), os.path.join(folder, "part-1.parquet"))
    return folder, lambda: pq.write_table(table.filter((~mask).to_numpy()), os.path.join(folder, "part-2.parquet"))


def _keys(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_daily_summary_stream_with_late_loans(spark, scratch_dir):
    src = data_dir("sf0.01")
    # The second file holds the oldest loans: they arrive after newer days were summarised.
    _, second = _split(src, "loans", scratch_dir, lambda d: d["loan_date"] >= d["loan_date"].quantile(0.3))
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    summaries.run_daily_summary_stream(spark, scratch_dir, src, out, ck)
    second()
    summaries.run_daily_summary_stream(spark, scratch_dir, src, out, ck)
    got = summaries.current_summary(spark, out)
    db = load_db(spark, src)
    want = summaries.daily_loan_summary_all(db.loans, db.products)
    cols = ["summary_date", "category", "loan_count", "unique_users"]
    assert _keys(got, cols) == _keys(want, cols)


def test_daily_summary_approx_stream(spark, scratch_dir):
    src = data_dir("sf0.01")
    _, second = _split(src, "loans", scratch_dir, lambda d: d["id"] % 2 == 0)
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    summaries.run_daily_summary_approx_stream(spark, scratch_dir, src, out, ck)
    second()
    summaries.run_daily_summary_approx_stream(spark, scratch_dir, src, out, ck)
    got = read_current(spark, out, "summary_daily_loans_approx")
    db = load_db(spark, src)
    exact = summaries.daily_loan_summary_all(db.loans, db.products).withColumnRenamed("loan_count", "exact_loans")
    joined = got.join(exact, ["summary_date", "category"], "full").collect()
    assert len(joined) == exact.count()
    for r in joined:
        assert r.loan_count == r.exact_loans
        if r.unique_users < 20:
            assert r.unique_users_est == r.unique_users
        else:
            assert abs(r.unique_users_est - r.unique_users) <= 0.05 * r.unique_users


def test_reading_counters_stream_with_late_events(spark, scratch_dir):
    src = data_dir("odd")
    # Events with small seq numbers arrive in the second file, after later ones were applied.
    _, second = _split(src, "reading_events", scratch_dir, lambda d: d["seq"] % 4 != 1)
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    counters.run_reading_counters_stream(spark, scratch_dir, out, ck)
    second()
    counters.run_reading_counters_stream(spark, scratch_dir, out, ck)
    got = read_current(spark, out, "reading_counters")
    want = counters.reading_counters(load_db(spark, src).reading_events)
    cols = ["device", "uploaded", "pending", "read"]
    assert _keys(got, cols) == _keys(want, cols)


def test_counters_history_across_ranges(spark):
    """Most events belong to one device, so its walk runs through several ranges."""
    rng = random.Random(3)
    rows = []
    for device, events in (("busy", 900), ("calm", 60), ("éven", 40)):
        for seq in range(1, events + 1):
            kind = rng.choices(["upload", "read", "reset", "other"], [10, 14, 0.1 if device == "busy" else 1, 1])[0]
            path = rng.choice([None, *(f"/p{i}" for i in range(300))])
            rows.append((device, seq, kind, path, rng.choice(["pdf", "PDF", "jpg", None])))
    want, state = [], {}
    for device, seq, kind, path, extension in rows:
        up, pending, read, paths = state.get(device, (0, 0, 0, frozenset()))
        if kind == "reset":
            up, pending, read, paths = 0, 0, 0, frozenset()
        elif kind == "upload" and (extension or "").lower() == "pdf":
            up, pending = up + 1, pending + 1
        elif kind == "read" and path is not None and path not in paths:
            pending, read, paths = max(pending - 1, 0), read + 1, paths | {path}
        state[device] = up, pending, read, paths
        want.append((device, seq, kind, up, pending, read))
    events = spark.createDataFrame(rows + rows[:50], "device string, seq long, kind string, path string, extension string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = counters.reading_counters_history(events.withColumn("ts", F.lit("2026-01-01").cast("timestamp"))).drop("ts")
        assert sorted(map(tuple, got.collect())) == sorted(want)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def _sold_out(spark, n: int):
    """``n`` products that sell out, 50 admins and a student, each table in one partition; all made up for the test."""
    changes = spark.range(n, numPartitions=1).selectExpr(
        "id as change_id", "'Mesa' as name", "3L as old_stock", "0L as new_stock", "timestamp'2026-01-01' as changed_at")
    users = spark.range(51, numPartitions=1).selectExpr("id", "if(id = 7, 'student', 'admin') as role")
    settings = spark.createDataFrame([("low_stock_threshold", "5", "integer")],
                                     "setting_key string, setting_value string, setting_type string")
    return changes, settings, users
