"""The daily loans-per-category summary kept up to date from loans read as a stream.

Exact form: every loan counts however late it arrives, and distinct borrowers
are exact. The state this needs is the set of distinct (day, category, user)
triples, kept as a table partitioned by day; each micro-batch appends its new
triples and loan counts, then recomputes only the (day, category) keys it
touched and upserts them into the summary, rewriting only those days.

Approximate form: a streaming aggregation keeps per (day, category) a loan
count and an HLL sketch of the borrowers, a bounded amount of state per key
however many borrowers there are, and each micro-batch upserts the updated
keys.
"""

from __future__ import annotations

from typing import Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.sources.store import materialize, read_current, replace_rows
from lendlake.sources.tables import load_db
from lendlake.streaming.feeds import read_epochs, run_stream, stream_table, write_epoch

KEYS = ["summary_date", "category"]


def loans_by_day_and_category(loans: DataFrame, products: DataFrame) -> DataFrame:
    """Loans with a loan date and an existing product, as (summary_date, category, user_id)."""
    cats = products.select(F.col("id").alias("product_id"), "category")
    return (
        loans.where(F.col("loan_date").isNotNull())
        .select("product_id", "user_id", F.to_date("loan_date").alias("summary_date"))
        .join(cats, "product_id")
        .select("summary_date", "category", "user_id")
    )


def daily_loan_summary_all(loans: DataFrame, products: DataFrame) -> DataFrame:
    """The full summary in batch: loans and exact distinct borrowers per (day, category)."""
    return (
        loans_by_day_and_category(loans, products)
        .groupBy(*KEYS)
        .agg(F.count(F.lit(1)).alias("loan_count"), F.countDistinct("user_id").alias("unique_users"))
    )


def daily_loan_summary_approx(loans: DataFrame, products: DataFrame, lg_k: int = 14) -> DataFrame:
    """Loans and estimated distinct borrowers per (day, category); works on a stream too.

    The borrower sketch is a DataSketches HLL with 2^lg_k buckets: it counts
    small groups exactly (it keeps their hashed ids until it has to switch to
    buckets) and stays within about 0.8% (one standard error at lg_k=14) for
    large ones, in a few kilobytes per group.
    """
    return (
        loans_by_day_and_category(loans, products)
        .groupBy(*KEYS)
        .agg(
            F.count(F.lit(1)).alias("loan_count"),
            F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("double").alias("unique_users_est"),
        )
    )


def run_daily_summary_stream(spark: SparkSession, loans_path: str, tables_path: str, out_root: str,
                             checkpoint: str, available_now: bool = True,
                             max_files_per_trigger: Optional[int] = None):
    """Keep ``<out_root>/summary_daily_loans`` exact from loans streamed from ``loans_path``."""
    products = load_db(spark, tables_path, ("products",)).products
    rows = loans_by_day_and_category(stream_table(spark, loans_path, "loans", max_files_per_trigger), products)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        counts = batch.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("loan_count"))
        triples = batch.where(F.col("user_id").isNotNull()).select(*KEYS, "user_id").distinct()
        write_epoch(counts, out_root, "summary_counts", epoch_id, ["summary_date"])
        write_epoch(triples, out_root, "summary_triples", epoch_id, ["summary_date"])
        touched = materialize(counts.select(*KEYS))
        days = touched.select("summary_date").distinct()
        all_counts = read_epochs(spark, out_root, "summary_counts", before=epoch_id + 1)
        all_triples = read_epochs(spark, out_root, "summary_triples", before=epoch_id + 1)
        loan_count = (
            all_counts.join(days, "summary_date", "left_semi").join(touched, KEYS, "left_semi")
            .groupBy(*KEYS).agg(F.sum("loan_count").alias("loan_count"))
        )
        users = (
            all_triples.join(days, "summary_date", "left_semi").join(touched, KEYS, "left_semi")
            .dropDuplicates([*KEYS, "user_id"])
            .groupBy(*KEYS).agg(F.count(F.lit(1)).alias("unique_users"))
        )
        delta = loan_count.join(users, KEYS, "left").fillna(0, subset=["unique_users"]).select(
            *KEYS, F.col("loan_count").cast("long"), F.col("unique_users").cast("long")
        )
        replace_rows(delta, out_root, "summary_daily_loans", KEYS)
        batch.unpersist()

    return run_stream(rows, handle, checkpoint, available_now, "daily_loan_summary")


def run_daily_summary_approx_stream(spark: SparkSession, loans_path: str, tables_path: str, out_root: str,
                                    checkpoint: str, available_now: bool = True,
                                    max_files_per_trigger: Optional[int] = None):
    """Keep ``<out_root>/summary_daily_loans_approx`` from a streaming aggregation with sketches."""
    products = load_db(spark, tables_path, ("products",)).products
    loans = stream_table(spark, loans_path, "loans", max_files_per_trigger)
    agg = daily_loan_summary_approx(loans, products)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        replace_rows(batch, out_root, "summary_daily_loans_approx", KEYS)

    query = (
        agg.writeStream.outputMode("update")
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .queryName("daily_loan_summary_approx")
    )
    query = query.trigger(availableNow=True) if available_now else query.trigger(processingTime="1 minute")
    started = query.start()
    if available_now:
        started.awaitTermination()
    return started


def current_summary(spark: SparkSession, out_root: str, table: str = "summary_daily_loans") -> Optional[DataFrame]:
    return read_current(spark, out_root, table)
