"""Snapshot bookkeeping: age report, size metrics, retention and the daily rotation.

The snapshot history is small metadata (one row per snapshot run), but the jobs
are written as ordinary DataFrame plans so they run next to the data jobs and
write their after-images the same way.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.functions.calc import TimeLike, ratio, to_date, ts_lit
from lendlake.sources.tables import Db

# Age labels of the snapshot report.
AGE_RECENT = "RECIENTE"
AGE_WEEK = "RECIENTE (7 días)"
AGE_OLD = "ANTIGUO"
# Name prefix of automatic daily snapshots; compared ignoring case, '_' matches any character.
AUTO_PREFIX = "AUTO_DAILY_"


def snapshot_age_report(hist: DataFrame, as_of: TimeLike) -> DataFrame:
    """Every snapshot with an age bucket relative to ``as_of``."""
    now = ts_lit(as_of)
    age = (
        F.when(F.col("created_at") >= now - F.expr("INTERVAL 1 DAY"), AGE_RECENT)
        .when(F.col("created_at") >= now - F.expr("INTERVAL 7 DAYS"), AGE_WEEK)
        .otherwise(AGE_OLD)
    )
    return hist.select("id", "backup_name", "file_path", "size_mb", "created_at", "status", age.alias("age_category"))


def snapshot_size_metrics(hist: DataFrame) -> DataFrame:
    """Number of snapshots, total MB and mean MB (exact decimals rounded half away from zero)."""
    cents = (F.col("size_mb") * 100).cast("long")
    agg = hist.agg(
        F.count(F.lit(1)).cast("double").alias("n"),
        F.sum(cents).alias("cents"),
        F.count("size_mb").alias("known"),
    )
    return agg.select(
        F.explode(
            F.array(
                F.struct(F.lit("Total Backups").alias("metric"), F.col("n").alias("value")),
                F.struct(
                    F.lit("Total Space Used (MB)").alias("metric"),
                    F.when(F.col("known") > 0, ratio(F.col("cents"), F.lit(100), 2)).alias("value"),
                ),
                F.struct(
                    F.lit("Average Backup Size (MB)").alias("metric"),
                    ratio(F.col("cents"), F.col("known") * 100, 2).alias("value"),
                ),
            )
        ).alias("r")
    ).select("r.metric", "r.value")


def _automatic(name_col: str = "backup_name"):
    return F.col(name_col).ilike(AUTO_PREFIX + "%")


def snapshot_retention(hist: DataFrame, feed: DataFrame, as_of: TimeLike, days: int) -> DataFrame:
    """Snapshot records and delivered change rows older than ``days`` days (source, id)."""
    cutoff = ts_lit(as_of) - F.expr(f"INTERVAL {int(days)} DAYS")
    old_hist = hist.where(F.col("created_at") < cutoff).select(F.lit("backup_history").alias("source"), "id")
    old_feed = feed.where(F.col("backed_up") & (F.col("changed_at") < cutoff)).select(
        F.lit("incremental_backup").alias("source"), "id"
    )
    return old_hist.unionByName(old_feed)


@dataclass
class RetentionImages:
    removed: DataFrame
    history: DataFrame
    feed: DataFrame
    census: DataFrame | None


def snapshot_retention_images(hist: DataFrame, feed: DataFrame, census: DataFrame | None, as_of: TimeLike,
                              days: int) -> RetentionImages:
    """After-images of the retention: both tables without removed rows, census without
    the counts of removed snapshots."""
    removed = snapshot_retention(hist, feed, as_of, days)
    gone_hist = removed.where(F.col("source") == "backup_history").select("id")
    gone_feed = removed.where(F.col("source") == "incremental_backup").select("id")
    census_after = None
    if census is not None:
        census_after = census.join(gone_hist.withColumnRenamed("id", "backup_id"), "backup_id", "left_anti")
    return RetentionImages(
        removed,
        hist.join(gone_hist, "id", "left_anti"),
        feed.join(gone_feed, "id", "left_anti"),
        census_after,
    )


def rotate_daily_snapshots(hist: DataFrame, as_of: TimeLike) -> DataFrame:
    """Automatic snapshots the daily rotation removes (none when today's automatic one exists)."""
    today = F.lit(to_date(as_of))
    exists_today = hist.where(_automatic() & (F.to_date("created_at") == today)).agg(
        (F.count(F.lit(1)) > 0).alias("_done")
    )
    old = hist.where(_automatic() & (F.col("created_at") < ts_lit(as_of) - F.expr("INTERVAL 7 DAYS")))
    return (
        old.crossJoin(F.broadcast(exists_today))
        .where(~F.col("_done"))
        .select("id", "backup_name", "created_at")
    )


def daily_snapshot_name(as_of: TimeLike) -> str:
    return AUTO_PREFIX + to_date(as_of).strftime("%Y%m%d")


def rotation_images(db: Db, census: DataFrame | None, as_of: TimeLike, snapshot_id: int | None = None):
    """After-images of the rotation: the history (today's record appended when missing, old
    automatic ones removed), and the census without removed snapshots plus today's counts."""
    from lendlake.operators.maintenance import table_census

    hist = db.backup_history
    removed = rotate_daily_snapshots(hist, as_of)
    exists_today = hist.where(_automatic() & (F.to_date("created_at") == F.lit(to_date(as_of)))).limit(1).count() > 0
    if exists_today:
        return removed, hist, census
    new_id = snapshot_id if snapshot_id is not None else int(hist.agg(F.max("id")).first()[0] or 0) + 1
    name = daily_snapshot_name(as_of)
    record = hist.sparkSession.createDataFrame(
        [(new_id, name, f"./backups/{name.lower()}.parquet", "Copia automática diaria", None, "success")],
        "id long, backup_name string, file_path string, description string, size_mb decimal(10,2), status string",
    ).withColumn("created_at", ts_lit(as_of)).select(*hist.columns)
    kept = hist.join(removed.select("id"), "id", "left_anti").unionByName(record)
    today_census = table_census(db, new_id)
    census_after = today_census
    if census is not None:
        census_after = (
            census.join(removed.select(F.col("id").alias("backup_id")), "backup_id", "left_anti")
            .select(*today_census.columns)
            .unionByName(today_census)
        )
    return removed, kept, census_after
