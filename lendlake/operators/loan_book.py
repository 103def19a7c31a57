"""How many units are out on loan: the peak per product, and the book of every day.

Both are running sums of signed events, one where a loan starts and one where it
ends. The peak sweeps over the instants of all products at once, split into ranges
of instants, so a product with most of the loans is spread over many tasks. The
book first adds its events up by day and category, which leaves few rows to run
the balances over.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlake.functions.keys import global_prefix_sums
from lendlake.sources.tables import Db

OUT_STATUSES = ("active", "overdue")


def _known_end() -> Column:
    """Whether it is known when the loan ended, or that it has not."""
    return F.col("actual_return_date").isNotNull() | F.coalesce(F.col("status").isin(*OUT_STATUSES), F.lit(False))


def peak_loans_out(db: Db) -> DataFrame:
    """For every product the most units out at one instant, the first such instant, and the units out now.

    A unit is out from ``loan_date`` up to, but not at, ``actual_return_date``; without that date it is out for good if
    the loan is active or overdue. Other loans, and those that end no later than they start, do not count.
    """
    start, end = F.col("loan_date"), F.col("actual_return_date")
    counted = db.loans.where(_known_end() & start.isNotNull() & (end.isNull() | (end > start)))
    instants = (
        counted.select("product_id", F.inline(F.array(
            F.struct(start.alias("at"), F.lit(1).alias("change")), F.struct(end.alias("at"), F.lit(-1).alias("change")),
        )))
        .where(F.col("at").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("product_id", "at").agg(F.sum("change").alias("change"))
    )
    swept = global_prefix_sums(instants, [F.col("product_id"), F.col("at")], {"before": F.col("change")})
    # ``before`` runs over all products; what it is at a product's first instant is taken off.
    out = F.col("before") + F.col("change")
    peaks = swept.groupBy("product_id").agg(
        F.min_by("before", "at").alias("base"),
        F.max(F.struct(out.alias("out"), (-F.unix_micros("at")).alias("earliest"))).alias("peak"),
        F.sum("change").alias("out_now"),
    )
    products = db.products.select(F.col("id").alias("product_id"))
    return products.join(peaks, "product_id", "left").select(
        "product_id",
        F.coalesce(F.col("peak.out") - F.col("base"), F.lit(0)).cast("long").alias("peak_out"),
        F.timestamp_micros(-F.col("peak.earliest")).alias("peak_at"),
        F.coalesce("out_now", F.lit(0)).cast("long").alias("out_now"),
    )


def loan_book_by_day(db: Db) -> DataFrame:
    """Per day and category: loans lent and returned that day, and those out and overdue at its close.

    Every day from the first to the last loan has a row for every category. Loans of unknown products, loans whose end
    is unknown and loans that end before they start do not count.
    """
    end = F.col("actual_return_date")
    counted = db.loans.where(_known_end() & (end.isNull() | (end >= F.col("loan_date")))).join(
        db.products.select(F.col("id").alias("product_id"), "category"), "product_id"
    )
    lent, ended = F.to_date("loan_date"), F.to_date(end)
    late = F.greatest(lent, F.to_date("return_date"))  # the first day at whose close the loan is overdue
    was_late = F.col("return_date").isNotNull() & (ended.isNull() | (late < ended))

    def event(day, lent=0, returned=0, overdue=0):
        names = {"lent": lent, "returned": returned, "overdue": overdue}
        return F.struct(day.alias("day"), *[F.lit(n).alias(c) for c, n in names.items()])

    changes = (
        counted.select("category", F.inline(F.array(
            event(lent, lent=1), event(ended, returned=1),
            event(F.when(was_late, late), overdue=1), event(F.when(was_late, ended), overdue=-1),
        )))
        .where(F.col("day").isNotNull())
        .groupBy("category", "day").agg(*[F.sum(c).alias(c) for c in ("lent", "returned", "overdue")])
    )
    span = changes.where("lent > 0").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    grid = changes.where("lent > 0").select("category").distinct().crossJoin(F.broadcast(span)).select(  # span: one row
        "category", F.explode(F.sequence("first", "last")).alias("day")
    )
    so_far = Window.partitionBy("category").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    book = grid.join(changes, ["category", "day"], "left").fillna(0, subset=["lent", "returned", "overdue"])
    return book.select(
        "day", "category", F.col("lent").cast("long").alias("lent"), F.col("returned").cast("long").alias("returned"),
        F.sum(F.col("lent") - F.col("returned")).over(so_far).cast("long").alias("out_at_close"),
        F.sum("overdue").over(so_far).cast("long").alias("overdue_at_close"),
    )
