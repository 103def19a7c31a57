"""The lending week against a plain fold, its restarts, and what the committed tables then hold."""

from __future__ import annotations

import json
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F
from lendlake.sources.store import Commit, append_rows, last_id, read_current
from lendlake.sources.tables import Db
from desk_fold import CHANGE_COLUMNS

WEEK_TABLES = ("counter_requests", "users", "products", "loans", "settings", "loan_history", "notifications",
               "incremental_backup")


UNTIL = "2026-01-04"


def _changes(df) -> list[tuple]:
    rows = df.select(*CHANGE_COLUMNS[:-1], F.unix_micros("changed_at").alias("at")).collect()
    return sorted((tuple(r)[:-1] + (pd.Timestamp(r["at"], unit="us", tz="UTC"),) for r in rows), key=str)


def _sold_out_updates(spark, n: int):
    """Made-up updates in one partition: ``n`` requests that each take a product's last unit."""
    return spark.range(n, numPartitions=1).selectExpr(
        "id as request_id", "id + 1000 as product_id", "timestamp'2026-01-01' as changed_at", "1 as old_stock",
        "0 as new_stock", "'Mesa' as name", "true as is_active")


def _many_admins(spark, n: int) -> Db:
    settings = spark.createDataFrame([("low_stock_threshold", "5", "integer")],
                                     "setting_key string, setting_value string, setting_type string")
    return Db(users=spark.range(n, numPartitions=1).selectExpr("id", "'admin' as role"), settings=settings)


def test_last_id_reads_only_rows_added_last(spark, scratch_dir):
    base = spark.range(1, 5)
    assert last_id(spark, scratch_dir, "notes", None) == 0
    assert last_id(spark, scratch_dir, "notes", base) == 4
    append_rows(spark.range(5, 9), scratch_dir, "notes")
    append_rows(spark.range(9, 12), scratch_dir, "notes", commit=Commit(scratch_dir, "unfinished"))
    assert last_id(spark, scratch_dir, "notes", None) == 8
