"""Loading delivered tables so that all constraints and references hold.

A row is set aside for a fault of its own, or because a row it refers to is set
aside. References lead from notifications, histories, reservations and loans up
to users and products and never back, so one pass from the top down carries every
rejection as far as it goes. Only the identifiers of rejected rows move between
tables; rows without a reference take no part in these joins.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.operators import quality
from lendlake.sources.store import materialize
from lendlake.sources.tables import Db

# Which column of a table refers to which table; every table comes after those it refers to.
REFERENCES: dict[str, dict[str, str]] = {
    "users": {},
    "products": {},
    "loans": {"user_id": "users", "product_id": "products", "approved_by": "users"},
    "reservations": {"user_id": "users", "product_id": "products"},
    "loan_history": {"loan_id": "loans", "user_id": "users", "product_id": "products", "changed_by": "users"},
    "notifications": {"user_id": "users"},
}
NOTIFICATION_TYPES = ("info", "warning", "success", "error")


@dataclass
class CleanLoad:
    """``rejected`` rows of all tables (table_name, id, cause), and the rows that stay, by table."""

    rejected: DataFrame
    accepted: dict[str, DataFrame]


def _unmatched(rows: DataFrame, column: str, parent: DataFrame) -> DataFrame:
    """Identifiers of the rows whose ``column`` is set but matches no row of ``parent``."""
    known = parent.select(F.col("id").alias(column))
    return rows.where(F.col(column).isNotNull()).join(known, column, "left_anti").select("id")


def own_faults(db: Db, table: str) -> DataFrame:
    """Identifiers of the rows of ``table`` that fail against the tables as delivered."""
    if table == "users":
        return quality.validate_users(db.users).rejected.select("id")
    if table == "products":
        return quality.validate_products(db.products).rejected.select("id")
    if table == "loans":
        return quality.validate_loans(db.loans, db.users, db.products).rejected.select("id")
    if table == "reservations":
        return quality.validate_reservations(db.reservations, db.users, db.products).rejected.select("id")
    if table == "loan_history":
        events = db.loan_history.dropDuplicates(["id"])
        faulty = quality.loan_history_reasons(events, db.loans).where(~F.col("accepted")).select("id")
        for column, parent in (("user_id", db.users), ("product_id", db.products), ("changed_by", db.users)):
            faulty = faulty.unionByName(_unmatched(events, column, parent))
        return faulty.unionByName(events.where("user_id is null or product_id is null").select("id"))
    notes = db.notifications
    bad_type = F.col("type").isNotNull() & ~F.col("type").isin(*NOTIFICATION_TYPES)
    return _unmatched(notes, "user_id", db.users).unionByName(notes.where(bad_type | F.col("user_id").isNull()).select("id"))


def load_clean_database(db: Db) -> CleanLoad:
    """Split the six tables into rows that may stay and rows set aside, with the cause ``own`` or ``parent``.

    A row with a fault of its own has the cause ``own``, whatever else holds. A null reference rejects nothing. Copies
    of one history event count once, and one of them stays.
    """
    rejected: dict[str, DataFrame] = {}
    accepted: dict[str, DataFrame] = {}
    for table, references in REFERENCES.items():
        rows = getattr(db, table)
        found = own_faults(db, table).select("id", F.lit("own").alias("cause"))
        for column, parent in references.items():
            gone = rejected[parent].select(F.col("id").alias(column))
            orphans = rows.join(gone, column, "left_semi").select("id", F.lit("parent").alias("cause"))
            found = found.unionByName(orphans)
        # "own" comes before "parent".
        rejected[table] = materialize(found.groupBy("id").agg(F.min("cause").alias("cause")))
        if table == "loan_history":
            rows = rows.dropDuplicates(["id"])
        accepted[table] = rows.join(rejected[table], "id", "left_anti").select(*rows.columns)
    named = [rows.select(F.lit(table).alias("table_name"), "id", "cause") for table, rows in rejected.items()]
    union = named[0]
    for rows in named[1:]:
        union = union.unionByName(rows)
    return CleanLoad(union, accepted)
