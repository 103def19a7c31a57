"""Listings, searches and joined feeds over users, products and loans.

Joins of the loan fact table with the user and product dimensions are plain
equi-joins on the 64-bit ids. No side is forced into a broadcast: adaptive
execution measures both sides at run time and broadcasts a dimension only when
it is under ``spark.sql.autoBroadcastJoinThreshold``; otherwise it plans a
sort-merge join and splits skewed partitions (a popular product) itself.
Aggregations over loans run before the dimension join, with partial
(map-side) aggregation, so one hot product never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.functions.calc import TimeLike, ci_contains, date_lit, setting_int, spread_key, ts_lit
from lendlake.sources.tables import LOANS, PRODUCTS, USERS, Db

USER_COLUMNS = [f.name for f in USERS.fields]
PRODUCT_COLUMNS = [f.name for f in PRODUCTS.fields]
LOAN_COLUMNS = [f.name for f in LOANS.fields]


def _status(value: str) -> Column:
    return F.col("status") == value


def user_listing(db: Db) -> DataFrame:
    """All users with their main fields, presented by role then name."""
    return db.users.select("id", "full_name", "email", "role", "student_code", "created_at").orderBy(
        "role", "full_name"
    )


def users_with_active_loans(db: Db) -> DataFrame:
    """Each user holding at least one loan with status 'active', once (a semi join)."""
    active = db.loans.where(_status("active")).select(F.col("user_id").alias("id"))
    return db.users.join(active, "id", "left_semi").select(*USER_COLUMNS)


def low_stock_products(db: Db, setting_key: str = "low_stock_threshold") -> DataFrame:
    """Active products with stock at or below the configured threshold, with the setting text.

    The setting table holds one row per key, so the threshold side is one row
    and is broadcast without risk; the join is a cheap nested-loop filter.
    """
    raw = db.settings.where(F.col("setting_key") == setting_key).select(
        F.col("setting_value").alias("threshold")
    )
    limit = setting_int(db.settings, setting_key).withColumnRenamed("value", "limit")
    one_row = F.broadcast(raw.crossJoin(limit))
    return (
        db.products.where(F.col("is_active"))
        .join(one_row, F.col("stock") <= F.col("limit"), "inner")
        .select(*PRODUCT_COLUMNS, "threshold")
    )


def active_loans_due(db: Db, as_of: TimeLike) -> DataFrame:
    """Active loans with borrower and product names, days left until due and a due state."""
    days_left = F.datediff(F.to_date("return_date"), date_lit(as_of))
    return (
        db.loans.where(_status("active"))
        .join(db.users.select(F.col("id").alias("user_id"), F.col("full_name").alias("user_name")), "user_id")
        .join(db.products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name")), "product_id")
        .select("id", "user_name", "product_name", "loan_date", "return_date", days_left.alias("days_left"))
        .withColumn(
            "due_state",
            F.when(F.col("days_left") < 0, "expired").when(F.col("days_left") <= 2, "due_soon").otherwise("ok"),
        )
        .orderBy("return_date")
    )


def overdue_loans(db: Db, as_of: TimeLike) -> DataFrame:
    """Loans marked overdue with borrower contact, product name and days late."""
    return (
        db.loans.where(_status("overdue"))
        .join(db.users.select(F.col("id").alias("user_id"), "full_name", "email"), "user_id")
        .join(db.products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name")), "product_id")
        .select(
            "id", "full_name", "email", "product_name", "loan_date", "return_date",
            F.datediff(date_lit(as_of), F.to_date("return_date")).alias("days_late"),
        )
    )


def _with_approver(loans: DataFrame, db: Db) -> DataFrame:
    """``loans`` with the name of the approving admin, null where there is none."""
    names = db.users.select(F.col("id").alias("_approver"), F.col("full_name").alias("_name"))
    keyed = loans.withColumn("_approver", spread_key("approved_by"))
    return keyed.join(names, "_approver", "left").withColumn(
        "approved_by_name", F.when(F.col("approved_by").isNotNull(), F.col("_name"))
    )


def user_loan_history(db: Db, user_id: int) -> DataFrame:
    """One user's loans, newest first, with product, category and approving admin's name."""
    loans = db.loans.where(F.col("user_id") == F.lit(user_id)).join(
        db.products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"), "category"),
        "product_id",
    )
    return (
        _with_approver(loans, db)
        .select(
            "id", "loan_date", "return_date", "actual_return_date", "status",
            "product_name", "category", "approved_by_name",
        )
        .orderBy(F.col("loan_date").desc())
    )


def orphan_loan_checks(db: Db) -> DataFrame:
    """Counts of loans whose user or product does not exist (null ids count as unmatched)."""
    no_user = (
        db.loans.select("user_id")
        .join(db.users.select(F.col("id").alias("user_id")), "user_id", "left_anti")
        .agg(F.count(F.lit(1)).alias("loans_without_user"))
    )
    no_product = (
        db.loans.select("product_id")
        .join(db.products.select(F.col("id").alias("product_id")), "product_id", "left_anti")
        .agg(F.count(F.lit(1)).alias("loans_without_product"))
    )
    return no_user.crossJoin(no_product).select(
        F.explode(
            F.array(
                F.struct(F.lit("loans_without_user").alias("problem"), F.col("loans_without_user").alias("count")),
                F.struct(F.lit("loans_without_product").alias("problem"), F.col("loans_without_product").alias("count")),
            )
        ).alias("r")
    ).select("r.problem", "r.count")


def _availability(stock: Column, low: int = 3) -> Column:
    return F.when(stock == 0, "out_of_stock").when(stock <= low, "low_stock").otherwise("available")


def product_feed(db: Db, base_url: str | None = None) -> DataFrame:
    """Active products for the app catalogue with full image URL and an availability label.

    ``base_url`` defaults to the setting image_base_url.
    """
    products = db.products.where(F.col("is_active"))
    if base_url is None:
        base = db.settings.where(F.col("setting_key") == "image_base_url").select(
            F.col("setting_value").alias("base_url")
        )
        products = products.join(F.broadcast(base), how="left")
        url = F.col("base_url")
    else:
        url = F.lit(base_url)
    return products.select(
        "id", "name", "description", "category", "stock", "qr_code",
        F.concat(url, F.col("image_url")).alias("image_url_full"),
        _availability(F.col("stock")).alias("availability"),
    ).orderBy("category", "name")


def loan_feed(db: Db) -> DataFrame:
    """Active loans for the app with borrower and product details, by due date."""
    return (
        db.loans.where(_status("active"))
        .join(
            db.users.select(F.col("id").alias("user_id"), F.col("full_name").alias("user_name"), F.col("email").alias("user_email")),
            "user_id",
        )
        .join(
            db.products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"), "qr_code"),
            "product_id",
        )
        .select("id", "loan_date", "return_date", "status", "user_name", "user_email", "product_name", "qr_code")
        .orderBy("return_date")
    )


def product_search(db: Db, term: str) -> DataFrame:
    """Active products whose name or description contains ``term`` ignoring case and accents."""
    hit = ci_contains(F.col("name"), term) | ci_contains(F.col("description"), term)
    return db.products.where(F.col("is_active") & hit).select(*PRODUCT_COLUMNS)


def user_search(db: Db, term: str, code: str) -> DataFrame:
    """Users whose name or e-mail contains ``term`` or whose student code contains ``code``."""
    hit = (
        ci_contains(F.col("full_name"), term)
        | ci_contains(F.col("email"), term)
        | ci_contains(F.col("student_code"), code)
    )
    return db.users.where(hit).select(*USER_COLUMNS)


def loans_between(db: Db, lo: TimeLike, hi: TimeLike) -> DataFrame:
    """Loans with lo 00:00 <= loan_date <= hi 00:00, newest first (pushed into the scan)."""
    lo_ts, hi_ts = date_lit(lo).cast("timestamp"), date_lit(hi).cast("timestamp")
    return (
        db.loans.where((F.col("loan_date") >= lo_ts) & (F.col("loan_date") <= hi_ts))
        .select(*LOAN_COLUMNS)
        .orderBy(F.col("loan_date").desc())
    )


# ---- Emergency extracts -------------------------------------------------------------


def critical_extract_users(db: Db) -> DataFrame:
    """Users whose is_locked is false (null and true are left out)."""
    return db.users.where(F.col("is_locked") == F.lit(False)).select(*USER_COLUMNS)


def critical_extract_products(db: Db) -> DataFrame:
    """Active products with stock on the shelf."""
    return db.products.where(F.col("is_active") & (F.col("stock") > 0)).select("id", "name", "stock", "qr_code")


def critical_extract_loans(db: Db) -> DataFrame:
    """Active loans of existing users and products with the borrower's e-mail and the product name."""
    return (
        db.loans.where(_status("active"))
        .join(db.users.select(F.col("id").alias("user_id"), "email"), "user_id")
        .join(db.products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name")), "product_id")
        .select(
            "id", "user_id", "product_id", "loan_date", "return_date", "status",
            "actual_return_date", "approved_by", "email", "product_name",
        )
    )


# ---- Reusable views -----------------------------------------------------------------


def active_product_status(db: Db) -> DataFrame:
    """Active products with a fixed-limit stock label (sold out, low at <= 3, available)."""
    return db.products.where(F.col("is_active")).select(
        "id", "name", "description", "category", "stock", "qr_code", "image_url",
        _availability(F.col("stock")).alias("stock_status"),
    )


def student_basics(db: Db) -> DataFrame:
    """Basic fields of users with role 'student'."""
    return db.users.where(F.col("role") == "student").select(
        "id", "full_name", "email", "role", "student_code", "created_at"
    )


def loans_detailed(db: Db, as_of: TimeLike) -> DataFrame:
    """Every loan of an existing user and product with details, planned duration and real status."""
    loans = db.loans.join(
        db.users.select(
            F.col("id").alias("user_id"), F.col("full_name").alias("user_name"),
            F.col("email").alias("user_email"), "student_code",
        ),
        "user_id",
    ).join(
        db.products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"), "category", "qr_code"),
        "product_id",
    )
    return _with_approver(loans, db).select(
        "id", "loan_date", "return_date", "actual_return_date", "status", "user_name", "user_email",
        "student_code", "product_name", "category", "qr_code", "approved_by_name",
        F.datediff(F.to_date("return_date"), F.to_date("loan_date")).alias("loan_duration"),
        F.when(_status("active") & (F.col("return_date") < ts_lit(as_of)), F.lit("overdue"))
        .otherwise(F.col("status"))
        .alias("real_status"),
    )


def loan_counts_by(loans: DataFrame, key: str) -> DataFrame:
    """Per key: total, active and overdue loans and the latest loan time (partial aggregation)."""
    return loans.groupBy(F.col(key).alias("id")).agg(
        F.count(F.lit(1)).alias("total_loans"),
        F.count(F.when(_status("active"), 1)).alias("active_loans"),
        F.count(F.when(_status("overdue"), 1)).alias("overdue_loans"),
        F.max("loan_date").alias("last_loan_date"),
    )


def _with_zero_counts(df: DataFrame) -> DataFrame:
    return df.fillna(0, subset=["total_loans", "active_loans", "overdue_loans"])


def product_loan_stats(db: Db) -> DataFrame:
    """Loan statistics of every product, active or not; zeros when never lent."""
    stats = loan_counts_by(db.loans.where(F.col("product_id").isNotNull()), "product_id")
    return _with_zero_counts(
        db.products.select("id", "name", "category", "stock", "qr_code").join(stats, "id", "left")
    ).select(
        "id", "name", "category", "stock", "qr_code", "total_loans", "active_loans", "overdue_loans", "last_loan_date"
    )


def student_loan_stats(db: Db) -> DataFrame:
    """Loan statistics of every student; zeros when they never borrowed."""
    stats = loan_counts_by(db.loans.where(F.col("user_id").isNotNull()), "user_id")
    return _with_zero_counts(
        db.users.where(F.col("role") == "student")
        .select("id", "full_name", "email", "role", "student_code")
        .join(stats, "id", "left")
    ).select(
        "id", "full_name", "email", "role", "student_code", "total_loans", "active_loans", "overdue_loans",
        "last_loan_date",
    )
