"""Late data: what a 60-minute lateness bound drops, and files that arrive out of name order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import hour_start, unix_hours
from ledgerline.operators.ranking import global_row_number



def _minutes(n: int) -> Column:
    return F.make_dt_interval(mins=F.lit(n))


def arrival_watermarks(timed: DataFrame) -> DataFrame:
    """For every arrival time, the latest event time among rows that arrived strictly earlier.

    ``timed`` holds rows with ``landed_at`` and a non-null ``event_time``.
    This is a running maximum in arrival order, computed in two levels so
    that no task sees every arrival: a per-hour maximum (one row per hour of
    the time span) gives the maximum of all earlier hours, and a window inside
    each arrival hour adds the earlier arrivals of the same hour.
    """
    per_arrival = timed.groupBy("landed_at").agg(F.max("event_time").alias("_max"))
    per_arrival = per_arrival.withColumn("_bucket", unix_hours("landed_at"))
    per_bucket = per_arrival.groupBy("_bucket").agg(F.max("_max").alias("_bmax"))
    earlier_buckets = per_bucket.select(
        "_bucket",
        F.max("_bmax").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)).alias("_prev"),
    )
    same_bucket = Window.partitionBy("_bucket").orderBy(F.unix_micros("landed_at")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    return (
        per_arrival.withColumn("_inside", F.max("_max").over(same_bucket))
        .join(earlier_buckets, "_bucket")
        .select("landed_at", F.greatest("_inside", "_prev").alias("latest_before"))
    )


def _late_flag(timed: DataFrame) -> DataFrame:
    marks = arrival_watermarks(timed)
    window_end = hour_start("event_time") + _minutes(60)
    return (
        timed.join(marks, "landed_at", "left")
        .withColumn("watermark", F.col("latest_before") - _minutes(60))
        .withColumn("late", F.coalesce(window_end <= F.col("watermark"), F.lit(False)))
    )


def watermark_late_rows(timed: DataFrame) -> DataFrame:
    """Rows that a 60-minute lateness bound would drop: their window had already closed
    because files that landed earlier carried event time past it."""
    return _late_flag(timed).where("late").select("source_file", "id", "customer_id", "event_time", "watermark")


def window_live_reconcile(timed: DataFrame) -> DataFrame:
    """Closed customer-hours where the live count (all rows) and the window count
    (rows not dropped as late) differ."""
    flagged = _late_flag(timed)
    counts = flagged.groupBy("customer_id", hour_start("event_time").alias("start_time")).agg(
        F.count(F.lit(1)).alias("live_count"),
        F.count_if(~F.col("late")).alias("window_count"),
    )
    latest = timed.agg(F.max("event_time")).scalar()
    closed = (F.col("start_time") + _minutes(60)) <= (latest - _minutes(60))
    return counts.where(closed & (F.col("live_count") != F.col("window_count")))


def _levels_needed(n: Column) -> Column:
    return F.greatest(F.lit(1), F.ceil(F.log2(F.greatest(n, F.lit(2)))).cast("int"))


def landing_files_out_of_order(landing: DataFrame) -> DataFrame:
    """Files for which some other file has a greater name but landed strictly earlier.

    ``overtaken_by`` counts those files. This is an inversion count, computed
    without pairing files: files are numbered by name, and for each bit level
    the names above a file split into one aligned block of numbers; each
    (level, block) partition counts its members that landed earlier than the
    asking file with a running sum in arrival order. Work is
    O(files x log files) narrow rows, and no row pair is ever built.
    """
    files = landing.groupBy("source_file").agg(
        F.min("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("rows")
    )
    numbered = global_row_number(
        files, F.substring("source_file", 1, 13), [F.col("source_file")], out="_r"
    ).withColumn("_r", F.col("_r") - 1)
    levels = _levels_needed(files.agg(F.count(F.lit(1))).scalar())
    exploded = numbered.withColumn("_lvl", F.explode(F.sequence(F.lit(0), levels - 1)))
    t = F.unix_micros("landed_at")
    members = exploded.select(
        "_lvl", F.expr("shiftright(_r, _lvl)").alias("_block"), t.alias("_t"),
        F.lit(1).alias("_member"), F.lit(None).cast("string").alias("source_file"),
    )
    askers = exploded.where((F.expr("shiftright(_r, _lvl)") % 2) == 0).select(
        "_lvl", (F.expr("shiftright(_r, _lvl)") + 1).alias("_block"), t.alias("_t"),
        F.lit(0).alias("_member"), "source_file",
    )
    before = Window.partitionBy("_lvl", "_block").orderBy("_t").rangeBetween(Window.unboundedPreceding, -1)
    counted = (
        members.unionByName(askers)
        .withColumn("_earlier", F.coalesce(F.sum("_member").over(before), F.lit(0)))
        .where(F.col("_member") == 0)
        .groupBy("source_file")
        .agg(F.sum("_earlier").alias("overtaken_by"))
    )
    return (
        files.join(counted, "source_file")
        .where(F.col("overtaken_by") > 0)
        .select("source_file", "landed_at", F.col("overtaken_by").cast("long"), "rows")
    )
