"""Aggregates, dashboards and composite reports over the lending tables.

Shape of every plan: filter and prune at the Parquet scan (date windows are
written as ranges on the raw timestamp so min/max statistics skip row groups),
aggregate the loan fact table by its join key with partial aggregation, and only
then join the small dimension side. Windows without a partition (running
shares, month-over-month lag, grand totals) run only on already aggregated rows
(categories, months, rollup cells), never on raw loans.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlake.functions.calc import (
    TimeLike,
    add_months,
    day_start,
    pct,
    pct_text,
    ratio,
    setting_int,
    share_tenths_text,
    to_date,
)
from lendlake.sources.tables import Db


def _is(col: str, value: str) -> Column:
    return F.col(col) == value


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, 1))


def _rows(df: DataFrame, key: str, value: str, items: list[tuple[str, str]]) -> DataFrame:
    """Turn the columns of a one-row frame into labelled rows (metric, value)."""
    return df.select(
        F.explode(
            F.array(*[F.struct(F.lit(label).alias(key), F.col(c).alias(value)) for label, c in items])
        ).alias("r")
    ).select(f"r.{key}", f"r.{value}")


def _range(lo: dt.date, hi_exclusive: dt.date) -> Column:
    return (F.col("loan_date") >= F.lit(lo).cast("timestamp")) & (
        F.col("loan_date") < F.lit(hi_exclusive).cast("timestamp")
    )


# ---- Simple aggregates --------------------------------------------------------------


def role_share(db: Db) -> DataFrame:
    """Users per role with each role's share of all users as text with one decimal."""
    total = db.users.agg(F.count(F.lit(1)).alias("total"))
    return (
        db.users.groupBy("role")
        .agg(F.count(F.lit(1)).alias("user_count"))
        .crossJoin(F.broadcast(total))
        .select("role", "user_count", share_tenths_text(F.col("user_count"), F.col("total")).alias("share"))
    )


def category_stock_stats(db: Db) -> DataFrame:
    """Per category of active products: product count and total, mean, min and max stock."""
    return (
        db.products.where(F.col("is_active"))
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("product_count"),
            F.sum("stock").cast("long").alias("total_stock"),
            F.avg("stock").alias("avg_stock"),
            F.min("stock").alias("min_stock"),
            F.max("stock").alias("max_stock"),
        )
    )


def loans_per_product(loans: DataFrame) -> DataFrame:
    """Loan count per product id, aggregated map-side before any join."""
    return loans.where(F.col("product_id").isNotNull()).groupBy(F.col("product_id").alias("id")).agg(
        F.count(F.lit(1)).alias("loan_count")
    )


def top_borrowed_products(db: Db, n: int = 10) -> DataFrame:
    """The n active products lent most often (never lent counts as 0), ties by smaller id."""
    counts = loans_per_product(db.loans)
    return (
        db.products.where(F.col("is_active"))
        .select("id", "name", "category", "stock")
        .join(counts, "id", "left")
        .fillna(0, subset=["loan_count"])
        .orderBy(F.col("loan_count").desc(), F.col("id").asc())
        .limit(n)
    )


def dashboard_kpis(db: Db) -> DataFrame:
    """Five headline counts: students, active products, active and overdue loans, active stock."""
    u = db.users.agg(_count_if(_is("role", "student")).alias("students"))
    p = db.products.agg(
        _count_if(F.col("is_active")).alias("active_products"),
        F.sum(F.when(F.col("is_active"), F.col("stock"))).cast("long").alias("total_active_stock"),
    )
    lo = db.loans.agg(
        _count_if(_is("status", "active")).alias("active_loans"),
        _count_if(_is("status", "overdue")).alias("overdue_loans"),
    )
    return _rows(
        u.crossJoin(p).crossJoin(lo),
        "metric",
        "value",
        [(m, m) for m in ("students", "active_products", "active_loans", "overdue_loans", "total_active_stock")],
    )


def monthly_activity(db: Db, n: int = 6) -> DataFrame:
    """Loans per 'yyyy-MM' month with returned and overdue counts, newest n months having loans."""
    return (
        db.loans.groupBy(F.date_format("loan_date", "yyyy-MM").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("total_loans"),
            _count_if(_is("status", "returned")).alias("returned"),
            _count_if(_is("status", "overdue")).alias("overdue"),
        )
        .where(F.col("month").isNotNull())
        .orderBy(F.col("month").desc())
        .limit(n)
    )


def _category_loans(db: Db) -> DataFrame:
    products = db.products.select(F.col("id").alias("product_id"), "category")
    return db.loans.select("product_id", "user_id").join(products, "product_id")


def top_categories(db: Db, n: int = 5) -> DataFrame:
    """Top n categories by loans with the exact number of distinct borrowers."""
    return (
        _category_loans(db)
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("loan_count"), F.countDistinct("user_id").alias("unique_users"))
        .orderBy(F.col("loan_count").desc(), F.col("category").asc())
        .limit(n)
    )


def top_categories_approx(db: Db, n: int = 5, lg_k: int = 14) -> DataFrame:
    """Top n categories by loans with an HLL sketch estimate of distinct borrowers.

    The sketch (DataSketches HLL, 2^lg_k buckets) keeps at most a few kilobytes
    per category instead of the set of users, so its memory does not grow with
    the data; sketches from partial aggregates merge exactly.
    """
    return (
        _category_loans(db)
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("loan_count"),
            F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("double").alias("unique_users_est"),
        )
        .orderBy(F.col("loan_count").desc(), F.col("category").asc())
        .limit(n)
    )


def integrity_checks(db: Db) -> DataFrame:
    """Counts of users without e-mail, products with negative stock and loans without due date."""
    u = db.users.agg(_count_if(F.col("email").isNull() | (F.trim("email") == "")).alias("a"))
    p = db.products.agg(_count_if(F.col("stock") < 0).alias("b"))
    lo = db.loans.agg(_count_if(F.col("return_date").isNull()).alias("c"))
    return _rows(
        u.crossJoin(p).crossJoin(lo),
        "check_type",
        "problems",
        [("users_without_email", "a"), ("negative_stock", "b"), ("loans_without_due_date", "c")],
    )


def load_summary(db: Db) -> DataFrame:
    """Row counts of users, products and loans, and counts of active and overdue loans."""
    u = db.users.agg(F.count(F.lit(1)).alias("users"))
    p = db.products.agg(F.count(F.lit(1)).alias("products"))
    lo = db.loans.agg(
        F.count(F.lit(1)).alias("loans"),
        _count_if(_is("status", "active")).alias("active_loans"),
        _count_if(_is("status", "overdue")).alias("overdue_loans"),
    )
    return _rows(
        u.crossJoin(p).crossJoin(lo),
        "metric",
        "value",
        [(m, m) for m in ("users", "products", "loans", "active_loans", "overdue_loans")],
    )


# ---- Composite reports --------------------------------------------------------------


def top_products_month(db: Db, as_of: TimeLike, n: int = 10) -> DataFrame:
    """Active products most lent in as_of's month, with last month's count and a usage rate.

    One pass over the two months: the scan reads only loans from the first day
    of the previous month to the end of the current month.
    """
    day = to_date(as_of)
    m_start = day.replace(day=1)
    p_start = add_months(m_start, -1)
    m_end = add_months(m_start, 1)
    counts = (
        db.loans.where(_range(p_start, m_end) & F.col("product_id").isNotNull())
        .groupBy(F.col("product_id").alias("id"))
        .agg(
            _count_if(F.col("loan_date") >= F.lit(m_start).cast("timestamp")).alias("loans_this_month"),
            _count_if(F.col("loan_date") < F.lit(m_start).cast("timestamp")).alias("loans_prev_month"),
        )
        .where(F.col("loans_this_month") > 0)
    )
    return (
        db.products.where(F.col("is_active"))
        .select("id", "name", "category", "stock")
        .join(counts, "id")
        .withColumn(
            "usage_rate",
            F.when(F.col("stock").isNotNull(), pct(F.col("loans_this_month"), F.greatest(F.col("stock"), F.lit(1)))),
        )
        .orderBy(F.col("loans_this_month").desc(), F.col("id").asc())
        .limit(n)
    )


def user_segments(db: Db) -> DataFrame:
    """Segment every student by lending history (never / occasional / regular / frequent)."""
    products = db.products.select(F.col("id").alias("product_id"), "category")
    stats = (
        db.loans.where(F.col("user_id").isNotNull())
        .select("user_id", "product_id", "loan_date", "status")
        .join(products, "product_id", "left")
        .groupBy(F.col("user_id").alias("id"))
        .agg(
            F.count(F.lit(1)).alias("total_loans"),
            F.countDistinct("category").alias("distinct_categories"),
            F.min("loan_date").alias("first_loan"),
            F.max("loan_date").alias("last_loan"),
            _count_if(_is("status", "overdue")).alias("overdue_loans"),
        )
    )
    students = db.users.where(_is("role", "student")).select("id", "full_name", "email", "student_code")
    joined = students.join(stats, "id", "left").fillna(
        0, subset=["total_loans", "distinct_categories", "overdue_loans"]
    )
    span = F.datediff(F.to_date("last_loan"), F.to_date("first_loan"))
    total = F.col("total_loans")
    return joined.select(
        "id", "full_name", "email", "student_code", "total_loans", "distinct_categories",
        "first_loan", "last_loan", span.alias("span_days"), "overdue_loans",
        F.when(total == 0, "never").when(total >= 10, "frequent").when(total >= 5, "regular")
        .otherwise("occasional").alias("segment"),
    ).withColumn(
        "monthly_rate",
        F.when(F.col("span_days") == 0, F.lit(0.0)).otherwise(ratio(total * 30, F.col("span_days"), 2)),
    )


WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def usage_calendar(db: Db) -> DataFrame:
    """Loans by weekday x hour with weekday subtotals and a grand total (a ROLLUP), and shares.

    The detail and subtotal cells come from one rollup; the grand total comes
    from a plain count, which also gives a row (0 loans) on an empty table. The
    total is one row and is joined to the at most 7 * 25 cells by broadcast.
    """
    dated = db.loans.where(F.col("loan_date").isNotNull()).select(
        F.date_format("loan_date", "EEEE").alias("weekday"), F.hour("loan_date").alias("hour")
    )
    cells = (
        dated.rollup("weekday", "hour")
        .agg(F.count(F.lit(1)).alias("loans"), F.grouping_id().alias("level"))
        .where(F.col("level") < 3)
    )
    total = dated.agg(F.count(F.lit(1)).alias("loans"))
    grand = total.select(
        F.lit(None).cast("string").alias("weekday"), F.lit(None).cast("int").alias("hour"), "loans",
        F.lit(3).alias("level"),
    )
    order = F.array_position(F.array(*[F.lit(d) for d in WEEKDAYS]), F.col("weekday"))
    return (
        cells.select("weekday", F.col("hour").cast("int").alias("hour"), "loans", "level")
        .unionByName(grand)
        .crossJoin(F.broadcast(total.withColumnRenamed("loans", "_total")))
        .withColumn("share", pct(F.col("loans"), F.col("_total")))
        .withColumn("_day", F.when(F.col("level") == 3, 0).otherwise(order))
        .orderBy("_day", F.col("hour").asc_nulls_first())
        .select("weekday", "hour", "loans", "share")
    )


def return_times_by_category(db: Db) -> DataFrame:
    """Per category: returned loans, mean days held and late, late count and late share."""
    products = db.products.select(F.col("id").alias("product_id"), "category")
    returned = db.loans.where(_is("status", "returned") & F.col("actual_return_date").isNotNull())
    return (
        returned.select("product_id", "loan_date", "return_date", "actual_return_date")
        .join(products, "product_id")
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("total_loans"),
            F.avg(F.datediff(F.to_date("actual_return_date"), F.to_date("loan_date"))).alias("avg_days_held"),
            F.avg(F.datediff(F.to_date("actual_return_date"), F.to_date("return_date"))).alias("avg_days_late"),
            _count_if(F.col("actual_return_date") > F.col("return_date")).alias("late_loans"),
        )
        .withColumn("late_pct", pct(F.col("late_loans"), F.col("total_loans")))
    )


def stock_forecast(db: Db, as_of: TimeLike, months: int = 6, min_months: int = 3) -> DataFrame:
    """Next month's demand per product from monthly loan counts, and the risk of running short."""
    day = to_date(as_of)
    window = _range(add_months(day, -months), day + dt.timedelta(days=1))
    monthly = (
        db.loans.where(window & F.col("product_id").isNotNull())
        .groupBy(F.col("product_id").alias("id"), F.date_format("loan_date", "yyyy-MM").alias("month"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_product = (
        monthly.groupBy("id")
        .agg(
            F.avg("n").alias("avg_monthly"),
            F.max("n").alias("max_monthly"),
            F.stddev_pop("n").alias("std_monthly"),
            F.count(F.lit(1)).alias("months_with_data"),
            F.sum("n").alias("_sum"),
        )
        .where(F.col("months_with_data") >= min_months)
    )
    stock, mx = F.col("stock"), F.col("max_monthly")
    return (
        db.products.select("id", "name", "category", "stock")
        .join(per_product, "id")
        .select(
            "id", "name", "category", "stock", "avg_monthly", "max_monthly", "std_monthly", "months_with_data",
            ratio(F.col("_sum") * 11, F.col("months_with_data") * 10, 0).cast("long").alias("forecast"),
            F.coalesce(F.greatest(mx - stock, F.lit(0)), F.lit(0)).cast("long").alias("shortfall"),
            F.when(stock == 0, "critical").when(mx > stock * 2, "high").when(mx > stock, "medium")
            .otherwise("low").alias("risk"),
        )
    )


def abc_categories(db: Db, dedup_stock: bool = False) -> DataFrame:
    """ABC classes of categories by cumulative share of loans, with stock and estimated value.

    With ``dedup_stock=False`` stock and value are summed the way a join of
    products with their loans sums them: each product once per loan, or once
    when it has none. ``dedup_stock=True`` sums each product once. Loans are
    counted per product first, so the fan-out is a multiplication, not a join.
    """
    counts = loans_per_product(db.loans)
    per_product = (
        db.products.where(F.col("is_active"))
        .select("id", "category", "stock")
        .join(counts, "id", "left")
        .fillna(0, subset=["loan_count"])
    )
    weight = F.lit(1) if dedup_stock else F.greatest(F.col("loan_count"), F.lit(1))
    stats = per_product.groupBy("category").agg(
        F.countDistinct("id").alias("product_count"),
        F.sum(F.col("stock").cast("long") * weight).cast("long").alias("total_stock"),
        F.sum("loan_count").cast("long").alias("loan_count"),
        F.sum(F.col("stock").cast("long") * 100 * weight).cast("long").alias("est_value"),
    )
    by_loans = Window.orderBy(F.col("loan_count").desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    by_value = Window.orderBy(F.col("est_value").desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    cum_loans = F.sum("loan_count").over(by_loans)
    all_loans = F.sum("loan_count").over(everything)
    return (
        stats.withColumn("_cl", cum_loans)
        .withColumn("_tl", all_loans)
        .withColumn("_cv", F.sum("est_value").over(by_value))
        .withColumn("_tv", F.sum("est_value").over(everything))
        .select(
            "category", "product_count", "total_stock", "loan_count", "est_value",
            pct(F.col("_cl"), F.col("_tl")).alias("cum_loan_pct"),
            pct(F.col("_cv"), F.col("_tv")).alias("cum_value_pct"),
            F.when((F.col("_tl") != 0) & (F.col("_cl") * 5 <= F.col("_tl") * 4), "A")
            .when((F.col("_tl") != 0) & (F.col("_cl") * 20 <= F.col("_tl") * 19), "B")
            .otherwise("C")
            .alias("abc_class"),
        )
    )


def user_risk(db: Db, as_of: TimeLike) -> DataFrame:
    """Lateness risk of each student with at least one loan."""
    d = F.datediff(F.to_date("actual_return_date"), F.to_date("return_date"))
    late = F.when(F.col("actual_return_date") > F.col("return_date"), d).otherwise(0)
    stats = (
        db.loans.where(F.col("user_id").isNotNull())
        .groupBy(F.col("user_id").alias("id"))
        .agg(
            F.count(F.lit(1)).alias("total_loans"),
            _count_if(_is("status", "overdue")).alias("overdue_loans"),
            _count_if(_is("status", "active") & (F.col("return_date") < day_start(as_of))).alias("currently_late"),
            F.max(d).alias("max_days_late"),
            F.avg(late).alias("avg_days_late"),
            F.datediff(F.to_date(F.max("loan_date")), F.to_date(F.min("loan_date"))).alias("_span"),
        )
    )
    students = db.users.where(_is("role", "student")).select("id", "full_name", "email", "student_code")
    o = F.col("overdue_loans")
    return students.join(stats, "id").select(
        "id", "full_name", "email", "student_code", "total_loans", "overdue_loans", "currently_late",
        "max_days_late", "avg_days_late",
        (F.col("_span") / F.col("total_loans")).cast("double").alias("days_between_loans"),
        F.when(o >= 3, "high").when(o >= 1, "moderate").otherwise("low").alias("risk"),
    )


def efficiency_kpis(db: Db, as_of: TimeLike) -> DataFrame:
    """Five efficiency figures as text: utilisation, on-time returns, idle products,
    recent borrowers and active stock share."""
    d0 = day_start(as_of)
    since = d0 - F.expr("INTERVAL 30 DAYS")
    lo = db.loans.agg(
        _count_if(_is("status", "active")).alias("active"),
        _count_if(_is("status", "returned") & (F.col("actual_return_date") <= F.col("return_date"))).alias("on_time"),
        _count_if(_is("status", "returned")).alias("returned"),
        F.countDistinct(
            F.when((F.col("loan_date") >= since) & (F.col("loan_date") < d0 + F.expr("INTERVAL 1 DAY")), F.col("user_id"))
        ).alias("borrowers"),
    )
    p = db.products.agg(
        _count_if(F.col("is_active") & (F.col("stock") > 0)).alias("in_stock"),
        _count_if((F.col("is_active") & (F.col("last_movement_date") < since)) | F.col("last_movement_date").isNull())
        .alias("idle"),
        F.sum(F.when(F.col("is_active"), F.col("stock"))).alias("active_stock"),
        F.sum("stock").alias("all_stock"),
    )
    both = lo.crossJoin(p).select(
        pct_text(F.col("active"), F.col("in_stock")).alias("utilization"),
        pct_text(F.col("on_time"), F.col("returned")).alias("on_time_return_rate"),
        F.col("idle").cast("string").alias("idle_products_30d"),
        F.col("borrowers").cast("string").alias("active_borrowers_30d"),
        pct_text(F.col("active_stock"), F.col("all_stock")).alias("active_stock_share"),
    )
    names = ["utilization", "on_time_return_rate", "idle_products_30d", "active_borrowers_30d", "active_stock_share"]
    return _rows(both, "metric", "value", [(m, m) for m in names])


def monthly_trend(db: Db, as_of: TimeLike, category: str = "Computo", months: int = 12) -> DataFrame:
    """Per month of the last year: totals by status, one category's loans, new students,
    the previous present month's total and the growth against it."""
    day = to_date(as_of)
    products = db.products.select(F.col("id").alias("product_id"), "category")
    per_month = (
        db.loans.where(_range(add_months(day, -months), day + dt.timedelta(days=1)))
        .select("product_id", "loan_date", "status")
        .join(products, "product_id")
        .groupBy(F.date_format("loan_date", "yyyy-MM").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("total_loans"),
            _count_if(_is("status", "active")).alias("active"),
            _count_if(_is("status", "returned")).alias("returned"),
            _count_if(_is("status", "overdue")).alias("overdue"),
            _count_if(F.col("category") == F.lit(category)).alias("category_loans"),
        )
    )
    new_students = (
        db.users.where(_is("role", "student") & F.col("created_at").isNotNull())
        .groupBy(F.date_format("created_at", "yyyy-MM").alias("month"))
        .agg(F.count(F.lit(1)).alias("new_students"))
    )
    by_month = Window.orderBy("month")
    return (
        per_month.join(new_students, "month", "left")
        .fillna(0, subset=["new_students"])
        .withColumn("prev_total", F.lag("total_loans").over(by_month))
        .withColumn("growth_pct", pct(F.col("total_loans") - F.col("prev_total"), F.col("prev_total")))
        .select(
            "month", "total_loans", "active", "returned", "overdue", "category_loans", "new_students",
            "prev_total", "growth_pct",
        )
    )


# ---- Daily summaries ----------------------------------------------------------------


def daily_loan_summary(db: Db, lo: TimeLike, hi: TimeLike) -> DataFrame:
    """Loans and distinct borrowers per (UTC day, category) for days lo..hi inclusive."""
    lo_d, hi_d = to_date(lo), to_date(hi)
    products = db.products.select(F.col("id").alias("product_id"), "category")
    return (
        db.loans.where(_range(lo_d, hi_d + dt.timedelta(days=1)))
        .select("product_id", "user_id", "loan_date")
        .join(products, "product_id")
        .groupBy(F.to_date("loan_date").alias("summary_date"), "category")
        .agg(F.count(F.lit(1)).alias("loan_count"), F.countDistinct("user_id").alias("unique_users"))
    )


def daily_loan_summary_for_day(db: Db, day: TimeLike) -> DataFrame:
    """The daily summary rows of one day (the day before as_of in the nightly run)."""
    return daily_loan_summary(db, day, day)


def daily_status_snapshot(db: Db, day: TimeLike, setting_key: str = "low_stock_threshold") -> DataFrame:
    """One row of system-wide counts for ``day``: students, active products, active and
    overdue loans, and active products at or below the low-stock setting."""
    limit = setting_int(db.settings, setting_key).agg(F.max("value").alias("limit"))
    u = db.users.agg(_count_if(_is("role", "student")).alias("total_users"))
    lo = db.loans.agg(
        _count_if(_is("status", "active")).alias("active_loans"),
        _count_if(_is("status", "overdue")).alias("overdue_loans"),
    )
    p = db.products.crossJoin(F.broadcast(limit)).agg(
        _count_if(F.col("is_active")).alias("total_products"),
        _count_if(F.col("is_active") & (F.col("stock") <= F.col("limit"))).alias("low_stock_items"),
    )
    return u.crossJoin(p).crossJoin(lo).select(
        F.lit(to_date(day)).alias("stat_date"), "total_users", "total_products", "active_loans",
        "overdue_loans", "low_stock_items",
    )
