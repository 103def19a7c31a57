"""Every query over the tables of one folder, with its standard parameters.

Each function takes ``(spark, path)``: it scans ``<path>/<table>.parquet``
lazily and returns the query's DataFrame without running it. The standard
as-of time is the moment the tables were captured; callers with other dates
use the operator functions directly.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.calc import to_date
from lendlake.operators import (
    accounts, clean_load, desk, desk_changes, lateness, loan_book, lookups, maintenance, pickups, quality, records, reports,
    restore, snapshots, timelines,
)
from lendlake.plans import jobs, lending_days
from lendlake.sources.store import checkpoint_dir
from lendlake.sources.tables import load_db
from lendlake.streaming import alerts, counters, summaries

# Standard parameters of the queries.
AS_OF = "2025-12-31 18:00:00"
USER_ID = 42
PRODUCT_TERM = "portatil"
USER_TERM = "gadu"
STUDENT_CODE = "20000001"
RANGE_LO = "2025-06-01"
RANGE_HI = "2025-06-30"
TREND_CATEGORY = "Computo"
SUMMARY_DAY = (to_date(AS_OF) - dt.timedelta(days=1)).isoformat()
BACKFILL_LO = "2025-12-01"
BACKFILL_HI = "2025-12-31"

PARAMS = {
    "as_of": AS_OF,
    "as_of_date": to_date(AS_OF).isoformat(),
    "user_id": USER_ID,
    "product_term": PRODUCT_TERM,
    "user_term": USER_TERM,
    "student_code": STUDENT_CODE,
    "lo": RANGE_LO,
    "hi": RANGE_HI,
    "category": TREND_CATEGORY,
    "day": SUMMARY_DAY,
    "backfill_lo": BACKFILL_LO,
    "backfill_hi": BACKFILL_HI,
    "snapshot_id": 1000,
    "snapshot_days": 90,
    "rotate_as_of": "2025-12-26 18:00:00",
    "restore_before": "2025-12-01 00:00:00",
}
LEARN_BEFORE = "2025-10-01 00:00:00"


def _db(spark: SparkSession, path: str, *names: str):
    return load_db(spark, path, names or None)


# ---- Lookups, feeds and views -------------------------------------------------------


def user_listing(spark: SparkSession, path: str) -> DataFrame:
    return lookups.user_listing(_db(spark, path, "users"))


def users_with_active_loans(spark: SparkSession, path: str) -> DataFrame:
    return lookups.users_with_active_loans(_db(spark, path, "users", "loans"))


def low_stock_products(spark: SparkSession, path: str) -> DataFrame:
    return lookups.low_stock_products(_db(spark, path, "products", "settings"))


def active_loans_due(spark: SparkSession, path: str) -> DataFrame:
    return lookups.active_loans_due(_db(spark, path, "loans", "users", "products"), AS_OF)


def overdue_loans(spark: SparkSession, path: str) -> DataFrame:
    return lookups.overdue_loans(_db(spark, path, "loans", "users", "products"), AS_OF)


def user_loan_history(spark: SparkSession, path: str) -> DataFrame:
    return lookups.user_loan_history(_db(spark, path, "loans", "users", "products"), USER_ID)


def orphan_loan_checks(spark: SparkSession, path: str) -> DataFrame:
    return lookups.orphan_loan_checks(_db(spark, path, "loans", "users", "products"))


def product_feed(spark: SparkSession, path: str) -> DataFrame:
    return lookups.product_feed(_db(spark, path, "products", "settings"))


def loan_feed(spark: SparkSession, path: str) -> DataFrame:
    return lookups.loan_feed(_db(spark, path, "loans", "users", "products"))


def product_search(spark: SparkSession, path: str) -> DataFrame:
    return lookups.product_search(_db(spark, path, "products"), PRODUCT_TERM)


def user_search(spark: SparkSession, path: str) -> DataFrame:
    return lookups.user_search(_db(spark, path, "users"), USER_TERM, STUDENT_CODE)


def loans_between(spark: SparkSession, path: str) -> DataFrame:
    return lookups.loans_between(_db(spark, path, "loans"), RANGE_LO, RANGE_HI)


def critical_extract_users(spark: SparkSession, path: str) -> DataFrame:
    return lookups.critical_extract_users(_db(spark, path, "users"))


def critical_extract_products(spark: SparkSession, path: str) -> DataFrame:
    return lookups.critical_extract_products(_db(spark, path, "products"))


def critical_extract_loans(spark: SparkSession, path: str) -> DataFrame:
    return lookups.critical_extract_loans(_db(spark, path, "loans", "users", "products"))


def active_product_status(spark: SparkSession, path: str) -> DataFrame:
    return lookups.active_product_status(_db(spark, path, "products"))


def student_basics(spark: SparkSession, path: str) -> DataFrame:
    return lookups.student_basics(_db(spark, path, "users"))


def loans_detailed(spark: SparkSession, path: str) -> DataFrame:
    return lookups.loans_detailed(_db(spark, path, "loans", "users", "products"), AS_OF)


def product_loan_stats(spark: SparkSession, path: str) -> DataFrame:
    return lookups.product_loan_stats(_db(spark, path, "loans", "products"))


def student_loan_stats(spark: SparkSession, path: str) -> DataFrame:
    return lookups.student_loan_stats(_db(spark, path, "loans", "users"))


# ---- Aggregates and reports ---------------------------------------------------------


def role_share(spark: SparkSession, path: str) -> DataFrame:
    return reports.role_share(_db(spark, path, "users"))


def category_stock_stats(spark: SparkSession, path: str) -> DataFrame:
    return reports.category_stock_stats(_db(spark, path, "products"))


def top_borrowed_products(spark: SparkSession, path: str) -> DataFrame:
    return reports.top_borrowed_products(_db(spark, path, "products", "loans"))


def dashboard_kpis(spark: SparkSession, path: str) -> DataFrame:
    return reports.dashboard_kpis(_db(spark, path, "users", "products", "loans"))


def monthly_activity(spark: SparkSession, path: str) -> DataFrame:
    return reports.monthly_activity(_db(spark, path, "loans"))


def top_categories(spark: SparkSession, path: str) -> DataFrame:
    return reports.top_categories(_db(spark, path, "loans", "products"))


def top_categories_approx(spark: SparkSession, path: str) -> DataFrame:
    return reports.top_categories_approx(_db(spark, path, "loans", "products"))


def integrity_checks(spark: SparkSession, path: str) -> DataFrame:
    return reports.integrity_checks(_db(spark, path, "users", "products", "loans"))


def load_summary(spark: SparkSession, path: str) -> DataFrame:
    return reports.load_summary(_db(spark, path, "users", "products", "loans"))


def top_products_month(spark: SparkSession, path: str) -> DataFrame:
    return reports.top_products_month(_db(spark, path, "products", "loans"), AS_OF)


def user_segments(spark: SparkSession, path: str) -> DataFrame:
    return reports.user_segments(_db(spark, path, "users", "loans", "products"))


def usage_calendar(spark: SparkSession, path: str) -> DataFrame:
    return reports.usage_calendar(_db(spark, path, "loans"))


def return_times_by_category(spark: SparkSession, path: str) -> DataFrame:
    return reports.return_times_by_category(_db(spark, path, "loans", "products"))


def stock_forecast(spark: SparkSession, path: str) -> DataFrame:
    return reports.stock_forecast(_db(spark, path, "products", "loans"), AS_OF)


def abc_categories(spark: SparkSession, path: str) -> DataFrame:
    return reports.abc_categories(_db(spark, path, "products", "loans"))


def abc_categories_corrected(spark: SparkSession, path: str) -> DataFrame:
    return reports.abc_categories(_db(spark, path, "products", "loans"), dedup_stock=True)


def user_risk(spark: SparkSession, path: str) -> DataFrame:
    return reports.user_risk(_db(spark, path, "users", "loans"), AS_OF)


def efficiency_kpis(spark: SparkSession, path: str) -> DataFrame:
    return reports.efficiency_kpis(_db(spark, path, "loans", "products"), AS_OF)


def monthly_trend(spark: SparkSession, path: str) -> DataFrame:
    return reports.monthly_trend(_db(spark, path, "loans", "products", "users"), AS_OF, TREND_CATEGORY)


def daily_loan_summary_upsert(spark: SparkSession, path: str) -> DataFrame:
    return reports.daily_loan_summary_for_day(_db(spark, path, "loans", "products"), SUMMARY_DAY)


def daily_loan_summary_backfill(spark: SparkSession, path: str) -> DataFrame:
    return reports.daily_loan_summary(_db(spark, path, "loans", "products"), BACKFILL_LO, BACKFILL_HI)


def daily_status_snapshot(spark: SparkSession, path: str) -> DataFrame:
    return reports.daily_status_snapshot(_db(spark, path, "users", "products", "loans", "settings"), to_date(AS_OF))


def peak_loans_out(spark: SparkSession, path: str) -> DataFrame:
    return loan_book.peak_loans_out(_db(spark, path, "products", "loans"))


def loan_book_by_day(spark: SparkSession, path: str) -> DataFrame:
    return loan_book.loan_book_by_day(_db(spark, path, "products", "loans"))


# ---- Maintenance jobs (their result rows; the run_* functions write after-images) ----

RETENTION_AS_OF = AS_OF
SNAPSHOT_ID = 1000
SNAPSHOT_RETENTION_DAYS = 90
# A day on which the automatic snapshot run did not happen, so the rotation has work.
ROTATE_AS_OF = "2025-12-26 18:00:00"
# The mishap after which products and users are restored.
RESTORE_BEFORE = "2025-12-01 00:00:00"


def decrement_lent_stock(spark: SparkSession, path: str) -> DataFrame:
    return maintenance.decrement_lent_stock(_db(spark, path, "products", "loans"))


def expire_reservations(spark: SparkSession, path: str) -> DataFrame:
    return maintenance.expire_reservations(_db(spark, path, "reservations"), AS_OF)


def overdue_sweep(spark: SparkSession, path: str) -> DataFrame:
    return maintenance.overdue_sweep(_db(spark, path, "loans"), AS_OF)


def retention_purge(spark: SparkSession, path: str) -> DataFrame:
    return maintenance.retention_purge(
        _db(spark, path, "audit_log", "loan_history", "notifications", "reservations"), RETENTION_AS_OF
    )


def recent_rows_snapshot(spark: SparkSession, path: str) -> DataFrame:
    return maintenance.recent_rows_snapshot(_db(spark, path, "loans"), AS_OF)


def table_census(spark: SparkSession, path: str) -> DataFrame:
    return maintenance.table_census(_db(spark, path), SNAPSHOT_ID)


def export_pending_changes(spark: SparkSession, path: str) -> DataFrame:
    return maintenance.export_pending_changes(_db(spark, path, "incremental_backup").incremental_backup)


def snapshot_age_report(spark: SparkSession, path: str) -> DataFrame:
    return snapshots.snapshot_age_report(_db(spark, path, "backup_history").backup_history, AS_OF)


def snapshot_size_metrics(spark: SparkSession, path: str) -> DataFrame:
    return snapshots.snapshot_size_metrics(_db(spark, path, "backup_history").backup_history)


def snapshot_retention(spark: SparkSession, path: str) -> DataFrame:
    db = _db(spark, path, "backup_history", "incremental_backup")
    return snapshots.snapshot_retention(db.backup_history, db.incremental_backup, AS_OF, SNAPSHOT_RETENTION_DAYS)


def rotate_daily_snapshots(spark: SparkSession, path: str) -> DataFrame:
    return snapshots.rotate_daily_snapshots(_db(spark, path, "backup_history").backup_history, ROTATE_AS_OF)


def restore_last_snapshot(spark: SparkSession, path: str) -> DataFrame:
    db = _db(spark, path, "backup_history", "incremental_backup", "products", "users")
    snapshot = restore.restore_last_snapshot(db, RESTORE_BEFORE)
    if snapshot is None:
        return spark.createDataFrame([], "table_name string, record_id long, source string, fields string")
    return snapshot.records


# ---- Constraint gates ----------------------------------------------------------------


def validate_users(spark: SparkSession, path: str) -> DataFrame:
    return quality.validate_users(_db(spark, path, "users").users).results


def validate_products(spark: SparkSession, path: str) -> DataFrame:
    return quality.validate_products(_db(spark, path, "products").products).results


def validate_loans(spark: SparkSession, path: str) -> DataFrame:
    db = _db(spark, path, "loans", "users", "products")
    return quality.validate_loans(db.loans, db.users, db.products).results


def validate_reservations(spark: SparkSession, path: str) -> DataFrame:
    db = _db(spark, path, "reservations", "users", "products")
    return quality.validate_reservations(db.reservations, db.users, db.products).results


def typed_settings(spark: SparkSession, path: str) -> DataFrame:
    return quality.typed_settings(_db(spark, path, "settings").settings)


def ingest_loan_history(spark: SparkSession, path: str) -> DataFrame:
    db = _db(spark, path, "loan_history", "loans")
    return quality.ingest_loan_history(db.loan_history, db.loans)


def load_clean_database(spark: SparkSession, path: str) -> DataFrame:
    return clean_load.load_clean_database(_db(spark, path, *clean_load.REFERENCES)).rejected


# ---- Record images -------------------------------------------------------------------


def decode_product_images(spark: SparkSession, path: str) -> DataFrame:
    return records.decode_product_images(_db(spark, path, "audit_log").audit_log)


def decode_user_images(spark: SparkSession, path: str) -> DataFrame:
    return records.decode_user_images(_db(spark, path, "audit_log").audit_log)


def decode_loan_images(spark: SparkSession, path: str) -> DataFrame:
    return records.decode_loan_images(_db(spark, path, "audit_log").audit_log)


def encode_app_records(spark: SparkSession, path: str) -> DataFrame:
    db = _db(spark, path, "products", "users", "loans")
    return records.encode_app_records(db.products, db.users, db.loans)


def capture_product_changes(spark: SparkSession, path: str) -> DataFrame:
    return records.capture_product_changes(_db(spark, path, "audit_log").audit_log)


def capture_user_changes(spark: SparkSession, path: str) -> DataFrame:
    return records.capture_user_changes(_db(spark, path, "audit_log").audit_log)


# ---- Front-desk requests ---------------------------------------------------------------

DESK_TABLES = ("desk_requests", "users", "products", "loans", "settings")


def admit_loan_requests(spark: SparkSession, path: str) -> DataFrame:
    return desk.admit_loan_requests(_db(spark, path, *DESK_TABLES))


def process_loan_returns(spark: SparkSession, path: str) -> DataFrame:
    return desk.process_loan_returns(_db(spark, path, *DESK_TABLES))


def apply_stock_adjustments(spark: SparkSession, path: str) -> DataFrame:
    return desk.apply_stock_adjustments(_db(spark, path, *DESK_TABLES))


def replay_desk_requests(spark: SparkSession, path: str) -> DataFrame:
    return desk.replay_desk_requests(_db(spark, path, *DESK_TABLES))


def capture_desk_changes(spark: SparkSession, path: str) -> DataFrame:
    return desk_changes.capture_desk_changes(_db(spark, path, *DESK_TABLES))


def stock_alerts_from_desk(spark: SparkSession, path: str) -> DataFrame:
    return desk_changes.stock_alerts_from_desk(_db(spark, path, *DESK_TABLES))


# The next two commit every day to a folder of their own, as a run on real tables does.
COUNTER_TABLES = ("counter_requests", "users", "products", "loans", "settings")


def _fresh_folder(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def replay_desk_requests_by_day(spark: SparkSession, path: str) -> DataFrame:
    db, folder = _db(spark, path, *COUNTER_TABLES), _fresh_folder(spark, "replay")
    requests = db.counter_requests.where(F.col("kind").isin("borrow", "return", "adjust"))
    lending_days.run_lending_days(db, requests, folder, sweep=False)
    return lending_days.decisions_by_day(db, folder)


def run_lending_week(spark: SparkSession, path: str) -> DataFrame:
    db, folder = _db(spark, path, *COUNTER_TABLES), _fresh_folder(spark, "week")
    lending_days.run_lending_days(db, db.counter_requests, folder)
    return lending_days.loan_changes_so_far(db, folder)


# ---- Timelines, reservations and accounts ---------------------------------------------


def check_loan_histories(spark: SparkSession, path: str) -> DataFrame:
    return timelines.check_loan_histories(_db(spark, path, "loan_history", "loans"))


def sold_out_periods(spark: SparkSession, path: str) -> DataFrame:
    return timelines.sold_out_periods(_db(spark, path, "incremental_backup", "reservations"))


def penalty_periods(spark: SparkSession, path: str) -> DataFrame:
    return timelines.penalty_periods(_db(spark, path, "loans", "settings"))


def confirm_reservations(spark: SparkSession, path: str) -> DataFrame:
    return pickups.confirm_reservations(_db(spark, path, "reservations", "products", "users"), AS_OF)


def merge_duplicate_users(spark: SparkSession, path: str) -> DataFrame:
    return accounts.merge_duplicate_users(_db(spark, path, "users", "loans"))


def predict_late_returns(spark: SparkSession, path: str) -> DataFrame:
    return lateness.predict_late_returns(_db(spark, path, "loans", "users", "products"), AS_OF, LEARN_BEFORE)


# ---- Stream jobs, evaluated over the tables as they are now ---------------------------
# The streaming runs (lendlake.streaming) give the same rows once caught up.


def stock_alerts_stream(spark: SparkSession, path: str) -> DataFrame:
    db = _db(spark, path, "incremental_backup", "settings", "users")
    return alerts.stock_alerts(db.incremental_backup, db.settings, db.users)


def daily_loan_summary_stream(spark: SparkSession, path: str) -> DataFrame:
    db = _db(spark, path, "loans", "products")
    return summaries.daily_loan_summary_all(db.loans, db.products)


def daily_loan_summary_approx(spark: SparkSession, path: str) -> DataFrame:
    db = _db(spark, path, "loans", "products")
    return summaries.daily_loan_summary_approx(db.loans, db.products)


def reading_counters_stream(spark: SparkSession, path: str) -> DataFrame:
    return counters.reading_counters(_db(spark, path, "reading_events").reading_events)


def reading_counters_history(spark: SparkSession, path: str) -> DataFrame:
    return counters.reading_counters_history(_db(spark, path, "reading_events").reading_events)


# ---- Composite runs (their reports; lendlake.plans.jobs performs the writes) ---------------

DESK_DAY = "2026-01-01"


def nightly_maintenance(spark: SparkSession, path: str) -> DataFrame:
    db = _db(spark, path, "audit_log", "loan_history", "notifications", "reservations", "users", "products",
             "loans", "settings")
    return jobs.nightly_maintenance_report(db, AS_OF)


def create_full_snapshot(spark: SparkSession, path: str) -> DataFrame:
    return jobs.create_full_snapshot_report(_db(spark, path), AS_OF)


def desk_day_close(spark: SparkSession, path: str) -> DataFrame:
    return jobs.desk_day_close_report(_db(spark, path, *DESK_TABLES, "notifications", "loan_history"), DESK_DAY)
