"""Accounts that belong to one person, and moving their records to the account that stays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.functions.calc import blank, spread_key, unique_text_key
from lendlake.functions.components import connected_components
from lendlake.sources.tables import Db

# The columns that name a user, by table.
USER_REFERENCES = {
    "loans": ("user_id", "approved_by"),
    "loan_history": ("user_id", "changed_by"),
    "reservations": ("user_id",),
    "notifications": ("user_id",),
}


def merge_duplicate_users(db: Db) -> DataFrame:
    """Users who share an e-mail or student code with another, directly or through others, with the account that stays.

    Case, accents and trailing spaces do not matter; blank values are shared with nobody. The smallest id stays.
    """
    marks = [
        F.struct(F.lit(kind).alias("kind"), F.when(~blank(F.col(kind)), unique_text_key(F.col(kind))).alias("mark"))
        for kind in ("email", "student_code")
    ]
    held = db.users.select("id", F.inline(F.array(*marks))).where("mark is not null")
    shared = held.groupBy("kind", "mark").agg(F.min("id").alias("b"), F.max("id").alias("last")).where("last > b")
    people = connected_components(held.join(shared, ["kind", "mark"]).select(F.col("id").alias("a"), "b"))
    accounts = people.groupBy("component").agg(F.count(F.lit(1)).alias("accounts"))
    loans = db.loans.groupBy(F.col("user_id").alias("node")).agg(F.count(F.lit(1)).alias("loans"))
    return people.join(accounts, "component").join(loans, "node", "left").select(
        F.col("node").alias("user_id"), F.col("component").alias("kept_id"), "accounts",
        F.coalesce("loans", F.lit(0)).cast("long").alias("loans"),
    )


def moved_rows(rows: DataFrame, columns: tuple[str, ...], merged: DataFrame) -> DataFrame:
    """The rows of a table that name an account merged away, pointed at the one that stays.

    ``merged`` has the columns ``user_id`` and ``kept_id``. Rows that share their ``id`` with such a row come along.
    """
    found, moved = rows, F.lit(False)
    for column in columns:
        to = merged.select(F.col("user_id").alias(f"_from_{column}"), F.col("kept_id").alias(f"_to_{column}"))
        found = found.withColumn(f"_from_{column}", spread_key(column)).join(to, f"_from_{column}", "left")
        hit = F.col(column).isNotNull() & F.col(f"_to_{column}").isNotNull()
        moved = moved | hit
        found = found.withColumn(f"_new_{column}", F.when(hit, F.col(f"_to_{column}")).otherwise(F.col(column)))
    ids = found.where(moved).select("id").distinct()
    return found.join(ids, "id", "left_semi").select(
        *[F.col(f"_new_{c}").alias(c) if c in columns else F.col(c) for c in rows.columns]
    )
