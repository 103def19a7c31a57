"""Deciding pending reservations, first come, first served."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.functions.calc import TimeLike, ts_lit
from lendlake.functions.keys import dense_ids, global_prefix_sums
from lendlake.sources.store import materialize
from lendlake.sources.tables import NOTIFICATIONS, Db

CONFIRMED_TITLE = "Reserva Confirmada"


def confirm_reservations(db: Db, as_of: TimeLike, hours: int = 24) -> DataFrame:
    """Every pending reservation with its decision, and its place in the queue if it has to wait.

    Those made more than ``hours`` ago or to be picked up before ``as_of`` are expired; those of unknown users or
    products are unknown. The others get the product's free units in the order in which they were made. A confirmed
    reservation still to be picked up holds one unit.
    """
    now = ts_lit(as_of)
    too_old = (F.col("reservation_date") < now - F.expr(f"INTERVAL {int(hours)} HOURS")) | (F.col("pickup_date") < now)
    held = (
        db.reservations.where((F.col("status") == "confirmed") & (F.col("pickup_date") >= now))
        .groupBy("product_id").agg(F.count(F.lit(1)).alias("held"))
    )
    free = db.products.select(F.col("id").alias("product_id"), "stock").join(held, "product_id", "left").select(
        "product_id", (F.col("stock") - F.coalesce("held", F.lit(0))).alias("free")
    )
    users = db.users.select(F.col("id").alias("user_id"), F.lit(True).alias("known"))
    pending = (
        db.reservations.where("status = 'pending'")
        .select("id", "user_id", "product_id", "reservation_date", F.coalesce(too_old, F.lit(False)).alias("too_old"))
        .join(users, "user_id", "left").join(free, "product_id", "left")
        .withColumn("served", ~F.col("too_old") & F.col("known").isNotNull() & F.col("free").isNotNull())
    )
    # Counted over all products at once, so a much wanted product is spread over tasks; ``first`` is taken off again.
    order = [F.col("product_id"), F.col("reservation_date"), F.col("id")]
    counted = global_prefix_sums(pending, order, {"before": F.col("served").cast("int")})
    first = counted.where("served").groupBy("product_id").agg(F.min("before").alias("first"))
    place = F.col("before") - F.col("first")
    confirmed = F.col("served") & (place < F.col("free"))
    return counted.join(first, "product_id", "left").select(
        "id", "product_id",
        F.when(F.col("too_old"), "expired").when(~F.col("served"), "unknown").when(confirmed, "confirmed")
        .otherwise("waiting").alias("decision"),
        F.when(F.col("served") & ~confirmed, place - F.greatest("free", F.lit(0)) + 1).cast("int").alias("queue_place"),
    )


@dataclass
class Confirmation:
    decisions: DataFrame
    reservations: DataFrame  # those with a new status
    notifications: DataFrame


def confirmation_outputs(db: Db, as_of: TimeLike, hours: int = 24) -> Confirmation:
    """The decisions with the reservations they change and a notification for each confirmed one."""
    decisions = materialize(confirm_reservations(db, as_of, hours))
    settled = decisions.where("decision in ('confirmed', 'expired')").select("id", "decision")
    changed = db.reservations.join(settled, "id").withColumn("status", F.col("decision")).select(*db.reservations.columns)
    told = changed.where("status = 'confirmed'").select("user_id", "product_id", F.col("id").alias("related_id"))
    notes = dense_ids(told, [F.col("related_id")], db.notifications.agg(F.max("id")), "id").select(
        "id", "user_id", F.lit(CONFIRMED_TITLE).alias("title"),
        F.format_string("Tu reserva del producto ID %d está confirmada", "product_id").alias("message"),
        F.lit("success").alias("type"), F.lit(False).alias("is_read"), F.lit("reservations").alias("related_table"),
        "related_id", ts_lit(as_of).alias("created_at"),
    )
    return Confirmation(decisions, changed, notes.select(*NOTIFICATIONS.names))
