"""Declared schemas of the lending tables and a lazy loader.

Every table is read with its declared ``StructType`` instead of an inferred one,
so a file that drifts from the schema fails at read time rather than deep inside
a report, and Catalyst can prune columns and push filters into each Parquet scan
from the first operator on. Timestamps are instants (``TimestampType``); all
calendar logic in the library is done in UTC (see :func:`use_utc`).
"""

from __future__ import annotations

from dataclasses import dataclass, fields
from typing import Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lendlake.sources.store import read_current

L, S, I, B, TS = T.LongType(), T.StringType(), T.IntegerType(), T.BooleanType(), T.TimestampType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


USERS = _schema(
    ("id", L), ("full_name", S), ("email", S), ("role", S), ("student_code", S),
    ("created_at", TS), ("updated_at", TS), ("login_attempts", I), ("last_login", TS),
    ("is_locked", B), ("locked_until", TS),
)
PRODUCTS = _schema(
    ("id", L), ("name", S), ("description", S), ("category", S), ("stock", I),
    ("qr_code", S), ("image_url", S), ("is_active", B), ("created_at", TS),
    ("updated_at", TS), ("last_movement_date", TS), ("last_movement_type", S),
)
LOANS = _schema(
    ("id", L), ("user_id", L), ("product_id", L), ("loan_date", TS), ("return_date", TS),
    ("status", S), ("created_at", TS), ("updated_at", TS), ("actual_return_date", TS),
    ("condition_before", S), ("condition_after", S), ("notes", S), ("approved_by", L),
)
LOAN_HISTORY = _schema(
    ("id", L), ("loan_id", L), ("user_id", L), ("product_id", L), ("action", S),
    ("old_status", S), ("new_status", S), ("details", S), ("changed_by", L), ("changed_at", TS),
)
RESERVATIONS = _schema(
    ("id", L), ("user_id", L), ("product_id", L), ("reservation_date", TS),
    ("pickup_date", TS), ("status", S), ("notes", S), ("created_at", TS),
)
NOTIFICATIONS = _schema(
    ("id", L), ("user_id", L), ("title", S), ("message", S), ("type", S), ("is_read", B),
    ("related_table", S), ("related_id", L), ("created_at", TS),
)
AUDIT_LOG = _schema(
    ("id", L), ("table_name", S), ("record_id", L), ("action", S), ("old_data", S),
    ("new_data", S), ("user_id", L), ("ip_address", S), ("created_at", TS),
)
INCREMENTAL_BACKUP = _schema(
    ("id", L), ("table_name", S), ("record_id", L), ("action", S), ("old_data", S),
    ("new_data", S), ("changed_at", TS), ("backed_up", B),
)
DESK_REQUESTS = _schema(
    ("request_id", L), ("ts", TS), ("kind", S), ("user_id", L), ("product_id", L),
    ("loan_id", L), ("days", I), ("quantity", I), ("condition", S), ("staff_id", L),
)
READING_EVENTS = _schema(
    ("device", S), ("ts", TS), ("seq", L), ("kind", S), ("path", S), ("extension", S),
)
SETTINGS = _schema(
    ("id", L), ("setting_key", S), ("setting_value", S), ("setting_type", S),
    ("category", S), ("description", S), ("updated_at", TS),
)
BACKUP_HISTORY = _schema(
    ("id", L), ("backup_name", S), ("file_path", S), ("description", S),
    ("size_mb", T.DecimalType(10, 2)), ("created_at", TS), ("status", S),
)
# Tables the jobs write (summaries, census, snapshot statistics).
SUMMARY_DAILY_LOANS = _schema(
    ("summary_date", T.DateType()), ("category", S), ("loan_count", L), ("unique_users", L),
)
DAILY_STATS = _schema(
    ("stat_date", T.DateType()), ("total_users", L), ("total_products", L),
    ("active_loans", L), ("overdue_loans", L), ("low_stock_items", L),
)
BACKUP_DATA = _schema(("backup_id", L), ("table_name", S), ("record_count", L))

SCHEMAS: dict[str, T.StructType] = {
    "users": USERS,
    "products": PRODUCTS,
    "loans": LOANS,
    "loan_history": LOAN_HISTORY,
    "reservations": RESERVATIONS,
    "notifications": NOTIFICATIONS,
    "audit_log": AUDIT_LOG,
    "incremental_backup": INCREMENTAL_BACKUP,
    "desk_requests": DESK_REQUESTS,
    "counter_requests": DESK_REQUESTS,
    "reading_events": READING_EVENTS,
    "settings": SETTINGS,
    "backup_history": BACKUP_HISTORY,
}

# The ten base tables a snapshot census counts, in the order it reports them.
BASE_TABLES = (
    "users", "products", "loans", "loan_history", "reservations",
    "notifications", "audit_log", "incremental_backup", "settings", "backup_history",
)


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Calendar fields (dates, months, weekdays, hours) of the lending data are
    defined in UTC; Spark derives them from the session time zone.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def table_path(path: str, name: str) -> str:
    return f"{path.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Lazily scan one table of the folder ``path`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(path, name))


@dataclass
class Db:
    """The lending tables as lazy DataFrames; a field is None when not loaded."""

    users: Optional[DataFrame] = None
    products: Optional[DataFrame] = None
    loans: Optional[DataFrame] = None
    loan_history: Optional[DataFrame] = None
    reservations: Optional[DataFrame] = None
    notifications: Optional[DataFrame] = None
    audit_log: Optional[DataFrame] = None
    incremental_backup: Optional[DataFrame] = None
    desk_requests: Optional[DataFrame] = None
    counter_requests: Optional[DataFrame] = None
    reading_events: Optional[DataFrame] = None
    settings: Optional[DataFrame] = None
    backup_history: Optional[DataFrame] = None

    def replace(self, **changes: DataFrame) -> "Db":
        """A copy of this Db with some tables swapped (after-images of a job)."""
        current = {f.name: getattr(self, f.name) for f in fields(self)}
        current.update(changes)
        return Db(**current)


def load_current_db(spark: SparkSession, path: str, out_root: str) -> Db:
    """The tables of ``path`` as the job runs that wrote under ``out_root`` left them."""
    db = load_db(spark, path)
    return db.replace(**{n: read_current(spark, out_root, n, s, getattr(db, n)) for n, s in SCHEMAS.items()})


def load_db(spark: SparkSession, path: str, names: Optional[tuple[str, ...]] = None) -> Db:
    """Scan the lending tables stored as ``<path>/<table>.parquet``.

    Nothing is read until an action runs; only the columns and row groups a
    query needs are then read.
    """
    use_utc(spark)
    wanted = names or tuple(SCHEMAS)
    return Db(**{n: read_table(spark, path, n) for n in wanted})
