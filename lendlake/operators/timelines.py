"""What held when: checks of loan histories, sold-out periods of products, penalty periods of users.

Each follows the events of one loan, product or user in time. An event looks back at
the last one that matters with :func:`lendlake.functions.keys.last_before`, which
spreads a product or user with most of the events over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.functions.calc import setting_int
from lendlake.functions.keys import last_before
from lendlake.operators.records import is_integer, is_object
from lendlake.sources.tables import Db


def check_loan_histories(db: Db) -> DataFrame:
    """Per loan with events: how often an event's old status is not the one before it, and how the last one compares.

    Events without a time are left out, and rows that repeat an id count once. Events without a new status leave the
    status as it is.
    """
    events = db.loan_history.where("changed_at is not null and loan_id is not null").select(
        "id", "loan_id", "changed_at", "old_status", "new_status"
    ).dropDuplicates(["id"])
    time = F.struct("changed_at", "id")
    followed = last_before(events, "loan_id", [F.col("changed_at"), F.col("id")], F.col("new_status"), "status_before")
    broken = ~F.col("old_status").eqNullSafe(F.col("status_before"))
    histories = followed.groupBy("loan_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(broken).alias("breaks"),
        F.min_by("id", F.when(broken, time)).alias("first_break"),
        F.max_by("new_status", F.when(F.col("new_status").isNotNull(), time)).alias("history_status"),
    )
    loans = db.loans.select(F.col("id").alias("loan_id"), F.col("status").alias("loan_status"))
    return histories.join(loans, "loan_id", "left").select(
        "loan_id", "events", "breaks", "first_break", "history_status", "loan_status",
        F.coalesce(F.col("history_status") == F.col("loan_status"), F.lit(False)).alias("agrees"),
    )


def sold_out_periods(db: Db) -> DataFrame:
    """The periods in which a product had no stock, by the change feed, with the reservations made meanwhile.

    A period lasts from a change to a stock of zero or less until the product is deleted or has stock again.
    """
    new = F.try_parse_json("new_data")
    deleted = F.col("action") == "DELETE"
    stock = F.try_variant_get(new, "$.stock", "long")
    changes = db.incremental_backup.where("table_name = 'products' and changed_at is not null").where(
        deleted | (is_object(new) & is_integer(new, "stock"))
    ).select(
        F.col("record_id").alias("product_id"), "changed_at", "id", F.when(deleted, False).otherwise(stock <= 0).alias("sold_out"),
    )
    # Looking from the latest change back, the last one with stock ends the period.
    backwards = [-F.unix_micros("changed_at"), -F.col("id")]
    ended = last_before(changes, "product_id", backwards, F.when(~F.col("sold_out"), F.col("changed_at")), "back_at")
    periods = (
        ended.where("sold_out").groupBy("product_id", "back_at").agg(F.min("changed_at").alias("sold_out_at"))
        .where("back_at is null or back_at > sold_out_at")
    )
    # Periods and reservations in one time line: a reservation belongs to the last period begun, if that has not ended.
    period = F.struct("sold_out_at", "back_at")
    line = periods.select("product_id", F.col("sold_out_at").alias("at"), F.lit(0).alias("id"), period.alias("period"))
    line = line.unionByName(
        db.reservations.select("product_id", F.col("reservation_date").alias("at"), "id").where("at is not null"),
        allowMissingColumns=True,
    ).where("product_id is not null")
    is_period = F.col("period").isNotNull()
    order = [F.col("at"), F.when(is_period, 0).otherwise(1), F.col("id")]
    placed = last_before(line, "product_id", order, F.col("period"), "begun")
    return (
        placed.withColumn("of", F.coalesce("period", "begun"))
        .where(F.col("of").isNotNull() & (F.col("of.back_at").isNull() | (F.col("at") < F.col("of.back_at"))))
        .groupBy("product_id", "of.sold_out_at", "of.back_at")
        .agg(F.count_if(F.col("period").isNull()).alias("reservations"))
    )


def penalty_periods(db: Db) -> DataFrame:
    """The periods in which late returns bar a user from borrowing, and the loans lent to them all the same.

    Each late return bars for the days that the setting ``overdue_penalty_days`` names; bars that overlap or touch are
    one period. Without a setting of at least 1 there are none.
    """
    setting = F.broadcast(setting_int(db.settings, "overdue_penalty_days").where("value >= 1"))  # one row at most
    late = F.when(F.col("actual_return_date") > F.col("return_date"), F.col("actual_return_date"))
    events = (
        db.loans.where("user_id is not null").crossJoin(setting)
        .select("user_id", "id", F.make_dt_interval(F.col("value").cast("int")).alias("bar"), F.explode(F.array(
            F.struct(late.alias("at"), F.lit(0).alias("lent")), F.struct(F.col("loan_date").alias("at"), F.lit(1).alias("lent")),
        )).alias("event"))
        .select("user_id", "id", "bar", "event.*").where("at is not null")
    )
    order = [F.col("at"), F.col("lent"), F.col("id")]
    events = last_before(events, "user_id", order, F.when(F.col("lent") == 0, F.col("at")), "late_before")
    # Bars are equally long, so the latest return decides whether a user is still barred.
    begins = (F.col("lent") == 0) & F.coalesce(F.col("at") > F.col("late_before") + F.col("bar"), F.lit(True))
    barred = (F.col("lent") == 0) | (F.col("at") < F.col("late_before") + F.col("bar"))
    begun = F.when(begins, F.col("at"))
    events = last_before(events.where(barred).withColumn("begun", begun), "user_id", order, F.col("begun"), "begun_before")
    return events.groupBy("user_id", F.coalesce("begun", "begun_before").alias("barred_from")).agg(
        F.max(F.when(F.col("lent") == 0, F.col("at") + F.col("bar"))).alias("barred_until"),
        F.count_if(F.col("lent") == 0).alias("late_returns"),
        F.sum("lent").alias("loans_meanwhile"),
    )
