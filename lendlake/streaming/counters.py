"""Per-device reading counters (uploaded, pending, read) folded from document events.

The app applies events in its own order (``seq``): an uploaded PDF adds one to
uploaded and pending; the first read of a path adds one to read and takes one
from pending unless pending is 0; a reset zeroes everything and forgets the
read paths. Only the events after a device's last reset matter, and pending is
a walk of +1/-1 steps held at 0 from below, whose end value is
``S - min(0, lowest prefix sum)`` with S the plain sum of the steps.

The prefix minimum is associative over consecutive blocks of steps (a block is
summarised by its sum and its lowest prefix sum), so a device's steps are cut
into blocks of consecutive seq numbers, each block is summarised in parallel,
and only the small block summaries are combined in order. No device's events
ever need to sit in one task, however many it has.
"""

from __future__ import annotations

from typing import Optional

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendlake.functions.keys import global_prefix_sums
from lendlake.sources.store import materialize, replace_rows
from lendlake.streaming.feeds import DEVICE_BUCKET, read_buckets, run_stream, stream_table, write_buckets

BLOCK = 1 << 16


def reading_counters(events: DataFrame, block: int = BLOCK) -> DataFrame:
    """Final uploaded, pending and read counters per device that has events."""
    ev = events.dropDuplicates(["device", "seq"])
    devices = ev.select("device").distinct()
    last_reset = ev.where(F.col("kind") == "reset").groupBy("device").agg(F.max("seq").alias("_reset"))
    live = ev.join(last_reset, "device", "left").where(F.col("_reset").isNull() | (F.col("seq") > F.col("_reset")))
    uploads = live.where((F.col("kind") == "upload") & (F.lower(F.col("extension")) == "pdf")).select(
        "device", "seq", F.lit(1).alias("step")
    )
    first_reads = (
        live.where((F.col("kind") == "read") & F.col("path").isNotNull())
        .groupBy("device", "path")
        .agg(F.min("seq").alias("seq"))
        .select("device", "seq", F.lit(-1).alias("step"))
    )
    steps = uploads.unionByName(first_reads).withColumn("_block", F.floor(F.col("seq") / F.lit(block)))
    in_block = Window.partitionBy("device", "_block").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    blocks = (
        steps.withColumn("_run", F.sum("step").over(in_block))
        .groupBy("device", "_block")
        .agg(
            F.sum("step").alias("_sum"),
            F.min("_run").alias("_low"),
            F.count(F.when(F.col("step") > 0, 1)).alias("_up"),
            F.count(F.when(F.col("step") < 0, 1)).alias("_read"),
        )
    )
    before = Window.partitionBy("device").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    per_device = (
        blocks.withColumn("_offset", F.coalesce(F.sum("_sum").over(before), F.lit(0)))
        .groupBy("device")
        .agg(
            F.sum("_sum").alias("_total"),
            F.min(F.col("_offset") + F.col("_low")).alias("_lowest"),
            F.sum("_up").alias("uploaded"),
            F.sum("_read").alias("read"),
        )
        .select(
            "device",
            F.col("uploaded").cast("long"),
            (F.col("_total") - F.least(F.lit(0), F.col("_lowest"))).cast("long").alias("pending"),
            F.col("read").cast("long"),
        )
    )
    return devices.join(per_device, "device", "left").fillna(0, subset=["uploaded", "pending", "read"])


def reading_counters_history(events: DataFrame) -> DataFrame:
    """The counters of each device right after every distinct event, also after those that change nothing.

    Events are cut into ranges of (device, seq), so a device with very many of them is spread over many tasks. Within a
    range, running sums start anew with every reset. What a range that begins between two resets takes over from those
    before it is worked out from one summary per range. From a value ``p`` on, the clamped walk stands at
    ``max(p + S, S - lowest S so far)``, with S the plain sum of the steps since.
    """
    spark = events.sparkSession
    order = [F.col("device"), F.col("seq")]
    reset = (F.col("kind") == "reset").cast("long")
    ev = global_prefix_sums(events.dropDuplicates(["device", "seq"]), order, {"resets": reset})
    ev = ev.withColumn("span", F.col("resets") + reset)  # all events from one reset to the next
    firsts = (
        ev.where((F.col("kind") == "read") & F.col("path").isNotNull())
        .groupBy("device", "span", "path").agg(F.min("seq").alias("seq"))
        .select("device", "seq", F.lit(1).alias("first_read"))
    )
    upload = (F.col("kind") == "upload") & (F.lower("extension") == "pdf")
    steps = ev.join(firsts, ["device", "seq"], "left").select(
        "device", "seq", "ts", "kind", "span",
        F.when(upload, 1).otherwise(0).alias("up"), F.coalesce("first_read", F.lit(0)).alias("down"),
    )
    ranges = materialize(steps.repartitionByRange(*order).withColumn("range", F.spark_partition_id()))
    so_far = Window.partitionBy("range", "device", "span").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    walked = ranges.select(
        "*", F.sum("up").over(so_far).alias("uploaded"), F.sum("down").over(so_far).alias("done")
    ).withColumn("total", F.col("uploaded") - F.col("done")).withColumn("lowest", F.min("total").over(so_far))

    # The first and the last span of every range, in order: one row per range reaches this process.
    key = F.struct("device", "start")
    figures = F.struct("device", "span", "end.*")
    ends = (
        walked.groupBy("range", "device", "span")
        .agg(F.min("seq").alias("start"), F.max_by(F.struct("uploaded", "done", "total", "lowest"), "seq").alias("end"))
        .groupBy("range").agg(F.min_by(figures, key).alias("first"), F.max_by(figures, key).alias("last"))
    )
    carried, before = [], None
    for r in ends.orderBy("range").collect():
        first, last = r["first"], r["last"]
        same = before is not None and (first["device"], first["span"]) == before[:2]
        if same:
            carried.append((r["range"], *before))
        goes_on = same and last == first
        up, read, pending = before[2:] if goes_on else (0, 0, 0)
        pending = max(pending + last["total"], last["total"] - last["lowest"])
        before = (last["device"], last["span"], up + last["uploaded"], read + last["done"], pending)
    taken = spark.createDataFrame(carried, "range int, device string, span long, up0 long, read0 long, pending0 long")
    counted = walked.join(F.broadcast(taken), ["range", "device", "span"], "left").fillna(0, ["up0", "read0", "pending0"])
    return counted.select(
        "device", "seq", "ts", "kind", (F.col("uploaded") + F.col("up0")).alias("uploaded"),
        F.greatest(F.col("pending0") + F.col("total"), F.col("total") - F.col("lowest")).alias("pending"),
        (F.col("done") + F.col("read0")).alias("read"),
    )


def run_reading_counters_stream(spark: SparkSession, events_path: str, out_root: str, checkpoint: str,
                                available_now: bool = True, max_files_per_trigger: Optional[int] = None):
    """Stream reading events and keep ``<out_root>/reading_counters`` current.

    Each micro-batch stores its events, then recomputes the counters of the
    devices it touched from their stored events, which lie in buckets by device, so
    an event that arrives late is still applied in seq order; the counters table is upserted by device.
    """
    events = stream_table(spark, events_path, "reading_events", max_files_per_trigger)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        write_buckets(batch.dropDuplicates(["device", "seq"]), out_root, "reading_event_store", DEVICE_BUCKET, epoch_id)
        stored = read_buckets(spark, out_root, "reading_event_store", batch, DEVICE_BUCKET, before=epoch_id + 1)
        touched = batch.select("device").distinct()
        fresh = materialize(reading_counters(stored.join(touched, "device", "left_semi")))
        replace_rows(fresh, out_root, "reading_counters", ["device"])

    return run_stream(events, handle, checkpoint, available_now, "reading_counters")
