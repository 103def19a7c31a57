"""Batch user registration: append new users with dense ids above the current maximum.

Registration is a single-row operation at the desk; here it is generalised to a
batch. New ids are consecutive (m+1, m+2, ... with m the largest existing id)
in a fixed order of the batch, assigned without a global window (see
:mod:`lendlake.functions.keys`), and unset fields take the table's defaults.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.functions.calc import TimeLike, ts_lit
from lendlake.functions.keys import dense_ids
from lendlake.sources.tables import USERS

# Order in which a batch receives its ids: nulls first, binary text order.
BATCH_ORDER = ("created_at", "email", "full_name", "student_code", "role")
DEFAULT_ROLE = "student"


@dataclass
class Registration:
    registered: DataFrame
    added: DataFrame
    users: DataFrame


def register_user_batch(users: DataFrame, batch: DataFrame, as_of: TimeLike) -> Registration:
    """Give every batch row a new dense id and fill defaults; return it and the appended table.

    ``batch`` carries full_name, email, role, student_code and created_at.
    """
    top = users.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m"))
    order = [F.col(c).asc_nulls_first() for c in BATCH_ORDER]
    registered = dense_ids(
        batch.select("full_name", "email", "role", "student_code", "created_at"), order, top, "new_id"
    ).select(
        "new_id", "full_name", "email",
        F.coalesce(F.col("role"), F.lit(DEFAULT_ROLE)).alias("role"),
        "student_code",
        F.coalesce(F.col("created_at"), ts_lit(as_of)).alias("created_at"),
    )
    appended = registered.select(
        F.col("new_id").alias("id"), "full_name", "email", "role", "student_code", "created_at",
        F.col("created_at").alias("updated_at"),
        F.lit(0).alias("login_attempts"),
        F.lit(None).cast("timestamp").alias("last_login"),
        F.lit(False).alias("is_locked"),
        F.lit(None).cast("timestamp").alias("locked_until"),
    )
    added = appended.select(*[f.name for f in USERS.fields])
    return Registration(registered, added, users.unionByName(added))
