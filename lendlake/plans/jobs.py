"""Job runs that write their results: after-images, appends, upserts and reports.

Every run reads the current tables (a :class:`~lendlake.sources.tables.Db`),
computes its result with the operator functions, and writes under ``out_root``
as new table versions (copy-on-write, see :mod:`lendlake.sources.store`), so a
failed run leaves the previous versions untouched and can simply be rerun with
the tables it started from. The next run builds on it with the tables that
:func:`lendlake.sources.tables.load_current_db` reads.
The composite runs (nightly maintenance, full snapshot, desk day close) chain
the single jobs in the documented order and return a small report DataFrame.
"""

from __future__ import annotations

import datetime as dt
import os
from typing import Optional

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.functions.calc import TimeLike, to_date, to_datetime
from lendlake.operators import (
    accounts, clean_load, desk, lookups, maintenance, pickups, quality, records, registration, reports, restore, snapshots,
)
from lendlake.operators.desk_changes import product_updates, update_alerts
from lendlake.plans.lending_days import run_day, run_lending_days
from lendlake.sources.store import (
    Commit,
    append_rows,
    materialize,
    read_current,
    replace_rows,
    upsert,
    write_once,
    write_version,
)
from lendlake.sources.tables import BACKUP_DATA, Db


def _report(spark, rows: list[DataFrame]) -> DataFrame:
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def _step(df: DataFrame, step: str, item: Column, value: Column) -> DataFrame:
    return df.select(F.lit(step).alias("step"), item.cast("string").alias("item"), value.cast("long").alias("value"))


# ---- Single jobs -------------------------------------------------------------------------


def run_decrement_lent_stock(db: Db, as_of: TimeLike, out_root: str) -> str:
    return write_version(maintenance.decrement_lent_products(db, as_of), out_root, "products")


def run_register_users(db: Db, batch: DataFrame, as_of: TimeLike, out_root: str) -> DataFrame:
    """Append a batch of new users to the users table; return them with their ids."""
    result = registration.register_user_batch(db.users, batch, as_of)
    append_rows(result.added, out_root, "users")
    return result.registered


def run_expire_reservations(db: Db, as_of: TimeLike, out_root: str, hours: int = 24) -> str:
    return write_version(maintenance.expired_reservations_image(db, as_of, hours), out_root, "reservations")


def run_confirm_reservations(db: Db, as_of: TimeLike, out_root: str, hours: int = 24) -> DataFrame:
    """Decide the pending reservations and tell the users of confirmed ones; both tables change in one commit."""
    result = pickups.confirmation_outputs(db, as_of, hours)
    commit = Commit(out_root, f"reservations-{to_datetime(as_of):%Y%m%dT%H%M%S}")
    replace_rows(result.reservations, out_root, "reservations", ["id"], db.reservations, commit)
    append_rows(result.notifications, out_root, "notifications", commit=commit)
    commit.finish(db.users.sparkSession)
    return result.decisions


def run_merge_duplicate_users(db: Db, out_root: str) -> DataFrame:
    """Merge the accounts of each person and move their records to the one that stays, all in one commit."""
    people = materialize(accounts.merge_duplicate_users(db))
    merged = people.where("user_id <> kept_id").select("user_id", "kept_id")
    commit = Commit(out_root, "merged-users")
    gone = merged.select(F.col("user_id").alias("id"))
    write_version(db.users.join(gone, "id", "left_anti").select(*db.users.columns), out_root, "users", commit=commit)
    for table, columns in accounts.USER_REFERENCES.items():
        rows = getattr(db, table)
        replace_rows(accounts.moved_rows(rows, columns, merged), out_root, table, ["id"], rows, commit)
    commit.finish(db.users.sparkSession)
    return people


def run_overdue_sweep(db: Db, as_of: TimeLike, out_root: str) -> DataFrame:
    """Mark past-due active loans overdue; append a notification and a history row for each."""
    result = maintenance.overdue_sweep_outputs(db, as_of)
    write_version(result.loans, out_root, "loans")
    append_rows(result.notifications, out_root, "notifications")
    append_rows(result.history, out_root, "loan_history")
    return result.changed


def run_daily_loan_summary(db: Db, day: TimeLike, out_root: str) -> DataFrame:
    """Upsert one day's per-category loan summary, keyed by (summary_date, category).

    Only the files that hold that day are rewritten; rerunning the day leaves the table unchanged.
    """
    delta = reports.daily_loan_summary_for_day(db, day)
    replace_rows(delta, out_root, "summary_daily_loans", ["summary_date", "category"])
    return delta


def run_daily_loan_summary_backfill(db: Db, lo: TimeLike, hi: TimeLike, out_root: str) -> DataFrame:
    """First load of the summary for days lo..hi: each day of the range is replaced whole."""
    spark = db.loans.sparkSession
    delta = materialize(reports.daily_loan_summary(db, lo, hi))
    current = read_current(spark, out_root, "summary_daily_loans")
    lo_d, hi_d = to_date(lo), to_date(hi)
    if current is not None:
        outside = current.where((F.col("summary_date") < F.lit(lo_d)) | (F.col("summary_date") > F.lit(hi_d)))
        delta = outside.select(*delta.columns).unionByName(delta)
    write_version(delta.repartitionByRange("summary_date"), out_root, "summary_daily_loans")
    return delta


def run_daily_status_snapshot(db: Db, day: TimeLike, out_root: str) -> DataFrame:
    """Upsert the day's system counts into the daily stats table, keyed by stat_date."""
    row = materialize(reports.daily_status_snapshot(db, day))
    current = read_current(db.users.sparkSession, out_root, "daily_stats")
    write_version(upsert(current, row, ["stat_date"]), out_root, "daily_stats")
    return row


def run_table_census(db: Db, snapshot_id: int, out_root: str) -> DataFrame:
    """Append the census of all base tables under ``snapshot_id``."""
    census = materialize(maintenance.table_census(db, snapshot_id))
    current = read_current(db.users.sparkSession, out_root, "backup_data", BACKUP_DATA)
    write_version(census if current is None else current.unionByName(census), out_root, "backup_data")
    return census


def run_snapshot_retention(db: Db, as_of: TimeLike, days: int, out_root: str) -> DataFrame:
    spark = db.backup_history.sparkSession
    census = read_current(spark, out_root, "backup_data", BACKUP_DATA)
    images = snapshots.snapshot_retention_images(db.backup_history, db.incremental_backup, census, as_of, days)
    removed = materialize(images.removed)
    write_version(images.history, out_root, "backup_history")
    write_version(images.feed, out_root, "incremental_backup")
    if images.census is not None:
        write_version(images.census, out_root, "backup_data")
    return removed


def run_rotate_daily_snapshots(db: Db, as_of: TimeLike, out_root: str) -> DataFrame:
    spark = db.backup_history.sparkSession
    census = read_current(spark, out_root, "backup_data", BACKUP_DATA)
    removed, history, census_after = snapshots.rotation_images(db, census, as_of)
    removed = materialize(removed)
    write_version(history, out_root, "backup_history")
    if census_after is not None:
        write_version(census_after, out_root, "backup_data")
    return removed


def run_gate(gate: quality.Gate, table: str, out_root: str) -> DataFrame:
    """Write a constraint gate: accepted rows as the clean table, the rest with reasons."""
    write_version(gate.accepted, out_root, table)
    write_version(gate.rejected, out_root, f"{table}_quarantine")
    return gate.results


def run_load_clean_database(db: Db, out_root: str) -> DataFrame:
    """Write the rows of each table that may stay as its clean table, the others with their cause to its quarantine.

    All tables appear in one commit. Returns the rejected rows (table_name, id, cause).
    """
    load, commit = clean_load.load_clean_database(db), Commit(out_root, "clean-load")
    for table, accepted in load.accepted.items():
        causes = load.rejected.where(F.col("table_name") == table).select("id", "cause")
        write_version(accepted, out_root, table, commit=commit)
        write_version(getattr(db, table).join(causes, "id"), out_root, f"{table}_quarantine", commit=commit)
    commit.finish(db.users.sparkSession)
    return load.rejected


def run_restore_last_snapshot(db: Db, before: TimeLike, as_of: TimeLike, out_root: str) -> Optional[int]:
    """Put products and users back to the last good snapshot before ``before`` and log that in the audit table.

    Returns the snapshot's identifier, or None where there is no such snapshot and nothing is written.
    """
    snapshot = restore.restore_last_snapshot(db, before)
    if snapshot is None:
        return None
    commit = Commit(out_root, "restore")
    for table in restore.TRACKED:
        write_version(restore.restored_table(db, snapshot, table, as_of), out_root, table, commit=commit)
    append_rows(restore.restore_entry(db, snapshot, as_of), out_root, "audit_log", commit=commit)
    commit.finish(db.users.sparkSession)
    return snapshot.id


def run_critical_extract(db: Db, out_root: str) -> dict[str, str]:
    """Emergency extract: unlocked users, shelf stock, active loans, each as its own file set."""
    return {
        name: write_version(fn(db), out_root, f"critical_{name}")
        for name, fn in (
            ("users", lookups.critical_extract_users),
            ("products", lookups.critical_extract_products),
            ("loans", lookups.critical_extract_loans),
        )
    }


def run_decode_images(db: Db, kind: str, out_root: str) -> DataFrame:
    """Decode record images; write typed valid rows and quarantine invalid ones with their audit id."""
    decode = {
        "products": records.decode_product_images,
        "users": records.decode_user_images,
        "loans": records.decode_loan_images,
    }[kind]
    out = materialize(decode(db.audit_log))
    write_version(out.where(F.col("valid")).drop("valid"), out_root, f"decoded_{kind}")
    write_version(out.where(~F.col("valid")).select("audit_id"), out_root, f"decoded_{kind}_quarantine")
    return out


# ---- Desk requests -------------------------------------------------------------------------


def run_desk_requests(db: Db, out_root: str, kinds: Optional[tuple[str, ...]] = None,
                      requests: Optional[DataFrame] = None) -> DataFrame:
    """Decide desk requests; write decisions, loans and products, and append history rows."""
    return _write_desk_requests(db, out_root, kinds, requests)[0]


def _write_desk_requests(db: Db, out_root: str, kinds: Optional[tuple[str, ...]],
                         requests: Optional[DataFrame]) -> tuple[DataFrame, desk.DeskImages]:
    outcome = desk.decide_requests(db, db.desk_requests if requests is None else requests, kinds)
    decisions = materialize(outcome.decisions)
    images = desk.desk_after_images(db, decisions)
    write_version(decisions, out_root, "desk_decisions")
    write_version(images.loans, out_root, "loans")
    write_version(images.products, out_root, "products")
    append_rows(images.history, out_root, "loan_history")
    return decisions, images


def run_replay_by_day(db: Db, out_root: str, max_days: Optional[int] = None) -> list[dt.date]:
    """Replay all desk requests in time order, committing one day at a time; returns the days run now.

    A restart goes on with the first day not committed, so no request is decided twice. ``max_days`` stops after that
    many days (a planned stop).
    """
    return run_lending_days(db, db.desk_requests, out_root, sweep=False, max_days=max_days)


# ---- Composite runs ----------------------------------------------------------------------


def nightly_maintenance_report(db: Db, as_of: TimeLike) -> DataFrame:
    """What the nightly run does, as rows (step, item, value): retention counts per table,
    the day's status counts, and the previous day's summary per category."""
    day = to_date(as_of)
    retention = maintenance.retention_purge(db, as_of)
    status = reports.daily_status_snapshot(db, day)
    summary = reports.daily_loan_summary_for_day(db, day - dt.timedelta(days=1))
    status_rows = status.select(
        F.explode(
            F.array(*[
                F.struct(F.lit(c).alias("item"), F.col(c).alias("value"))
                for c in ("total_users", "total_products", "active_loans", "overdue_loans", "low_stock_items")
            ])
        ).alias("r")
    ).select("r.item", "r.value")
    return _report(db.users.sparkSession, [
        _step(retention, "retention_kept", F.col("table_name"), F.col("kept")),
        _step(retention, "retention_deleted", F.col("table_name"), F.col("deleted")),
        _step(status_rows, "daily_status", F.col("item"), F.col("value")),
        _step(summary, "daily_summary_loans", F.col("category"), F.col("loan_count")),
        _step(summary, "daily_summary_users", F.col("category"), F.col("unique_users")),
    ])


def nightly_maintenance(db: Db, as_of: TimeLike, out_root: str) -> DataFrame:
    """Retention purge, then the daily status snapshot, then yesterday's loan summary upsert."""
    report = materialize(nightly_maintenance_report(db, as_of))
    maintenance.run_retention(db, as_of, out_root)
    day = to_date(as_of)
    run_daily_status_snapshot(db, day, out_root)
    run_daily_loan_summary(db, day - dt.timedelta(days=1), out_root)
    return report


def snapshot_name(as_of: TimeLike) -> str:
    return "lending_backup_" + to_datetime(as_of).strftime("%Y%m%d_%H%M%S")


def create_full_snapshot_report(db: Db, as_of: TimeLike) -> DataFrame:
    """The census a full snapshot records under its new id, plus the rows of the two copies."""
    new_id = db.backup_history.agg((F.coalesce(F.max("id"), F.lit(0)) + 1).alias("backup_id"))
    census = maintenance.table_census(db, 0).drop("backup_id").crossJoin(F.broadcast(new_id))
    loans_copy = maintenance.recent_rows(db.loans, "loan_date", as_of).agg(F.count(F.lit(1)).alias("n"))
    audit_copy = maintenance.recent_rows(db.audit_log, "created_at", as_of).agg(F.count(F.lit(1)).alias("n"))
    return _report(db.users.sparkSession, [
        _step(census, "census", F.col("table_name"), F.col("record_count")),
        _step(loans_copy, "snapshot_copy", F.lit("loans_snapshot"), F.col("n")),
        _step(audit_copy, "snapshot_copy", F.lit("audit_log_snapshot"), F.col("n")),
    ])


def create_full_snapshot(db: Db, as_of: TimeLike, out_root: str) -> DataFrame:
    """Register a snapshot record, take the census of every table, copy the last 30 days."""
    spark = db.users.sparkSession
    new_id = int(db.backup_history.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]) + 1
    name = snapshot_name(as_of)
    record = spark.createDataFrame(
        [(new_id, name, f"./backups/{name}.parquet", "Copia completa", None, "success")],
        "id long, backup_name string, file_path string, description string, size_mb decimal(10,2), status string",
    ).withColumn("created_at", F.lit(to_datetime(as_of)).cast("timestamp")).select(*db.backup_history.columns)
    write_version(db.backup_history.unionByName(record), out_root, "backup_history")
    run_table_census(db, new_id, out_root)
    snap_root = os.path.join(out_root, "snapshots", name)
    write_once(maintenance.recent_rows(db.loans, "loan_date", as_of), os.path.join(snap_root, "loans_snapshot"))
    write_once(maintenance.recent_rows(db.audit_log, "created_at", as_of), os.path.join(snap_root, "audit_log_snapshot"))
    return create_full_snapshot_report(db, as_of)


def _day_requests(db: Db, day: TimeLike) -> DataFrame:
    return db.desk_requests.where(F.to_date("ts") == F.lit(to_date(day)))


def _day_close_rows(decisions: DataFrame, alerts: DataFrame, swept: DataFrame) -> DataFrame:
    by_decision = decisions.groupBy(F.concat_ws(":", "kind", "decision").alias("item")).agg(F.count(F.lit(1)).alias("n"))
    by_alert = alerts.groupBy("type").agg(F.count(F.lit(1)).alias("n"))
    return _report(decisions.sparkSession, [
        _step(by_decision, "decisions", F.col("item"), F.col("n")),
        _step(by_alert, "alerts", F.col("type"), F.col("n")),
        _step(swept.agg(F.count(F.lit(1)).alias("n")), "overdue_sweep", F.lit("loans"), F.col("n")),
    ])


def _end_of_day(day: TimeLike) -> dt.datetime:
    return dt.datetime.combine(to_date(day) + dt.timedelta(days=1), dt.time(0), dt.timezone.utc)


def desk_day_close_report(db: Db, day: TimeLike) -> DataFrame:
    """A desk day's close as rows (step, item, value): decisions by kind and outcome, alerts
    raised by the day's stock changes, and loans the end-of-day sweep turns overdue."""
    decisions = materialize(desk.decide_requests(db, _day_requests(db, day)).decisions)
    images = desk.desk_after_images(db, decisions)
    alerts = update_alerts(db, product_updates(db, decisions))
    return _day_close_rows(decisions, alerts, maintenance.overdue_sweep(db.replace(loans=images.loans), _end_of_day(day)))


def desk_day_close(db: Db, day: TimeLike, out_root: str) -> DataFrame:
    """Replay the day's requests, log their stock changes and alert admins on them, then sweep overdue loans.

    All of it appears in one commit. Returns the rows of :func:`desk_day_close_report`, taken from what was written.
    """
    return _day_close_rows(*run_day(db, db.desk_requests, out_root, to_date(day), f"close-{to_date(day)}", sweep=True))
