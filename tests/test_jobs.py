"""Job runs write consistent after-images; composite runs and resumable replays behave."""

from __future__ import annotations

import json
from collections import Counter

from pyspark.sql import functions as F
from lendlake.operators.clean_load import REFERENCES
from lendlake.plans import jobs
from lendlake.sources.store import read_current
from lendlake.sources.tables import LOANS, load_current_db, load_db

from conftest import data_dir

AS_OF = "2025-12-31 18:00:00"


def test_desk_after_images(spark, scratch_dir):
    db = load_db(spark, data_dir("sf0.01"))
    decisions = jobs.run_desk_requests(db, scratch_dir)
    loans = read_current(spark, scratch_dir, "loans", LOANS)
    products = read_current(spark, scratch_dir, "products")
    accepted = decisions.where((F.col("kind") == "borrow") & (F.col("decision") == "accepted"))
    assert loans.count() == db.loans.count() + accepted.count()
    assert loans.select("id").distinct().count() == loans.count()
    # Final stock per product equals the stock after the product's last request.
    last = decisions.where(F.col("stock_product_id").isNotNull()).groupBy("stock_product_id").agg(
        F.max_by("stock_after", F.struct("ts", "request_id")).alias("s")
    )
    joined = last.join(products, last.stock_product_id == products.id)
    assert joined.where(F.col("s") != F.col("stock")).count() == 0
    returned = decisions.where((F.col("kind") == "return") & (F.col("decision") == "accepted")).select("loan_id")
    statuses = loans.join(returned.withColumnRenamed("loan_id", "id"), "id").select("status").distinct().collect()
    assert [r[0] for r in statuses] == ["returned"]


def test_backfill_equals_daily_upserts(spark, scratch_dir):
    db = load_db(spark, data_dir("sf0.01"))
    back = jobs.run_daily_loan_summary_backfill(db, "2025-12-01", "2025-12-10", scratch_dir + "/a")
    for d in range(1, 11):
        jobs.run_daily_loan_summary(db, f"2025-12-{d:02d}", scratch_dir + "/b")
    b = read_current(spark, scratch_dir + "/b", "summary_daily_loans")
    cols = ["summary_date", "category", "loan_count", "unique_users"]
    assert sorted(map(tuple, back.select(*cols).collect())) == sorted(map(tuple, b.select(*cols).collect()))


def test_full_snapshot_and_rotation(spark, scratch_dir):
    db = load_db(spark, data_dir("sf0.01"))
    report = jobs.create_full_snapshot(db, AS_OF, scratch_dir)
    census = read_current(spark, scratch_dir, "backup_data")
    assert census.count() == 10
    assert report.where(F.col("step") == "census").count() == 10
    history = read_current(spark, scratch_dir, "backup_history")
    assert history.count() == db.backup_history.count() + 1
    removed = jobs.run_rotate_daily_snapshots(db, "2025-12-26 18:00:00", scratch_dir)
    after = read_current(spark, scratch_dir, "backup_history")
    assert after.count() == db.backup_history.count() - removed.count() + 1
    assert after.where(F.col("backup_name") == "AUTO_DAILY_20251226").count() == 1


def test_desk_days_build_on_each_other(spark, scratch_dir):
    folder = data_dir("sf0.01")
    start = load_db(spark, folder)
    written = Counter()
    for day in ("2026-01-01", "2026-01-02"):
        report = jobs.desk_day_close(load_current_db(spark, folder, scratch_dir), day, scratch_dir)
        for r in report.collect():
            written[r.item if r.step == "decisions" else r.step] += r.value
    end = load_current_db(spark, folder, scratch_dir)
    overdue = F.lit("2026-01-03").cast("timestamp")
    assert end.loans.where((F.col("status") == "active") & (F.col("return_date") < overdue)).count() == 0
    assert end.loans.count() == start.loans.count() + written["borrow:accepted"]
    moves = written["borrow:accepted"] + written["return:accepted"]
    assert moves and written["overdue_sweep"]
    for table, rows in (
        ("loan_history", moves + written["overdue_sweep"]),
        ("notifications", written["alerts"] + written["overdue_sweep"]),
    ):
        top = getattr(start, table).agg(F.max("id")).first()[0]
        ids = sorted(r.id for r in getattr(end, table).where(F.col("id") > top).select("id").collect())
        assert ids == list(range(top + 1, top + 1 + rows))
    assert end.incremental_backup.count() > start.incremental_backup.count()


def test_a_repeated_run_replaces_the_rows_it_added(spark, scratch_dir):
    db = load_db(spark, data_dir("sf0.001"))
    for _ in range(2):
        swept = jobs.run_overdue_sweep(db, AS_OF, scratch_dir).count()
    history = load_current_db(spark, data_dir("sf0.001"), scratch_dir).loan_history
    assert swept and history.count() == db.loan_history.count() + swept


def test_registered_users_are_appended(spark, scratch_dir):
    db = load_db(spark, data_dir("sf0.001"))
    batch = db.users.limit(3).select("full_name", "email", "role", "student_code", "created_at")
    added = jobs.run_register_users(db, batch, AS_OF, scratch_dir)
    users = load_current_db(spark, data_dir("sf0.001"), scratch_dir).users
    assert users.count() == db.users.count() + 3
    assert users.join(added, users.id == added.new_id).count() == 3


def test_settings_hold_any_long(spark):
    from lendlake.functions.calc import blank, whole_number

    rows = spark.createDataFrame([("9223372036854775807",), ("9223372036854775808",), ("\t",)], "v string")
    got = rows.select(whole_number(rows.v).alias("n"), blank(rows.v).alias("b")).collect()
    assert [(r.n, r.b) for r in got] == [(9223372036854775807, False), (None, False), (None, True)]


def test_clean_load_leaves_no_dangling_reference(spark, scratch_dir):
    db = load_db(spark, data_dir("odd"))
    rejected = jobs.run_load_clean_database(db, scratch_dir)
    assert {r.cause for r in rejected.select("cause").distinct().collect()} == {"own", "parent"}
    clean = {t: read_current(spark, scratch_dir, t) for t in REFERENCES}
    for table, references in REFERENCES.items():
        ids = clean[table].select("id").distinct().count()
        assert ids == clean[table].count()
        gone = rejected.where(F.col("table_name") == table).count()
        assert ids + gone == getattr(db, table).select("id").distinct().count()
        assert read_current(spark, scratch_dir, f"{table}_quarantine").select("id").distinct().count() == gone
        for column, parent in references.items():
            known = clean[parent].select(F.col("id").alias(column))
            assert clean[table].where(F.col(column).isNotNull()).join(known, column, "left_anti").count() == 0
