"""Reporting jobs over segment rows and clock offsets: what the dashboards show."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoptrace.functions.timefns import MICROS_PER_HOUR, hour_bucket_us, us_to_ts
from hoptrace.operators import segments as seg
from hoptrace.operators import stats
from hoptrace.operators.common import bounded_broadcast
from hoptrace.operators.quantiles import exact_quantiles
from hoptrace.plans.context import context
from hoptrace.plans.segmentation import segments_of

# Radio legs corrected by the device clock offset, as the histogram panel shows them.
RADIO_ADJUSTED_LEGS = ["ue_xran_adjust", "xran_ue_adjust"]
DIRECTIONAL_LEGS = ["ue_xran", "xran_epc", "epc_cloudlet"]
MIN_TRACES_FOR_RANKING = 20


def _segments(spark: SparkSession, data_dir: str):
    ctx = context(spark, data_dir)
    return ctx, segments_of(ctx)


def latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary panel: per leg, median and deviation in ms and the number of measurements."""
    ctx, segs = _segments(spark, data_dir)
    return stats.leg_report(segs, ctx.topology.report_legs())


def leg_median_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly median of every raw and adjusted leg and the round trip, in ms."""
    ctx, segs = _segments(spark, data_dir)
    return stats.leg_median_series(segs, ctx.topology.report_legs())


def filled_leg_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly leg medians with empty hours as NULL rows between the first and last hour."""
    ctx, segs = _segments(spark, data_dir)
    legs = ctx.topology.report_legs()
    return stats.fill_buckets(stats.leg_median_series(segs, legs), segs, legs)


def latest_leg_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each leg's most recent hourly median."""
    ctx, segs = _segments(spark, data_dir)
    return stats.latest_values(stats.leg_median_series(segs, ctx.topology.report_legs()))


def directional_bucket_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour, direction and legacy leg: median, min, max, mean and deviation in µs."""
    ctx, segs = _segments(spark, data_dir)
    directional = seg.segment_by_direction(segs, ctx.topology).withColumn("_b", hour_bucket_us("start"))
    long = stats.leg_values(directional, DIRECTIONAL_LEGS, ids=["_b", "direction"])
    return stats.bucket_stats(long, ["_b", "direction", "leg"]).select(
        us_to_ts("_b").alias("bucket_start"), "direction", "leg", "median", "min", "max", "mean", "stddev"
    )


def radio_leg_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the adjusted radio legs in 0.5 ms buckets."""
    _, segs = _segments(spark, data_dir)
    return stats.fixed_width_histogram(stats.leg_values(segs, RADIO_ADJUSTED_LEGS, scale=1000.0), 0.5)


def leg_histogram_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten equal-width bins per leg between its minimum and maximum (µs)."""
    ctx, segs = _segments(spark, data_dir)
    return stats.equal_width_bins(stats.leg_values(segs, ctx.topology.report_legs()), 10)


def leg_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptive statistics per leg in ms, rounded to two places."""
    ctx, segs = _segments(spark, data_dir)
    legs = ctx.topology.report_legs()
    return stats.describe(stats.leg_values(segs, legs, scale=1000.0), legs)


def approx_leg_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50, p90, p99 of every leg (µs), with an exact count; for very large groups."""
    ctx, segs = _segments(spark, data_dir)
    return stats.approx_quantiles(stats.leg_values(segs, ctx.topology.report_legs()))


def daily_site_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day and device site: traces and median round trip and adjusted radio legs (ms)."""
    ctx, segs = _segments(spark, data_dir)
    return stats.site_day_report(segs, ctx.tables.devices)


def device_latency_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten devices with the highest median round trip among those with enough complete traces."""
    ctx, segs = _segments(spark, data_dir)
    devices = ctx.tables.devices
    # One device (a monitor) may hold a large share of all traces: exact median without one task per device.
    rtt_ms = segs.select("ue_addr", (F.col("rtt") / F.lit(1000.0)).alias("rtt_ms"))
    per_addr = exact_quantiles(rtt_ms, ["ue_addr"], "rtt_ms", {"median_rtt_ms": 0.5}).withColumnRenamed(
        "_n", "traces").where(F.col("traces") >= MIN_TRACES_FOR_RANKING)
    dev = devices.where(F.col("ue_addr").isNotNull()).select("ue_addr", "device_id", "host")
    ranked = per_addr.join(bounded_broadcast(dev, bound=devices), "ue_addr")
    top = stats.top_n(ranked, 10, [F.col("median_rtt_ms").desc(), F.col("device_id").asc()])
    return top.select("rank", "device_id", "host", "traces", "median_rtt_ms")


def latest_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most recent segmented traces, newest first, with their rank."""
    ctx, segs = _segments(spark, data_dir)
    order = [F.col("start").desc(), F.col("flow").asc(), F.col("sequence").asc()]
    return stats.top_n(segs, 10, order).select(*seg.segment_columns(ctx.topology), "rank")


def leg_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The adjusted uplink radio delay of every segmented trace over time, in ms."""
    _, segs = _segments(spark, data_dir)
    return segs.select(
        "flow", "sequence", us_to_ts("start").alias("start_ts"),
        (F.col("ue_xran_adjust") / F.lit(1000.0)).alias("ue_xran_adjust_ms"),
    )


def parse_clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed clock offsets of every host, one row per host and second."""
    return context(spark, data_dir).offsets


def offset_median_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly median clock offset per host (µs) and the number of samples."""
    offsets = context(spark, data_dir).offsets.where(F.col("offset_us").isNotNull())
    bucket = hour_bucket_us(F.unix_micros("ts"), MICROS_PER_HOUR)
    return offsets.groupBy("host", bucket.alias("_b")).agg(
        F.median("offset_us").alias("median_offset_us"), F.count(F.lit(1)).alias("samples")
    ).select("host", us_to_ts("_b").alias("bucket_start"), "median_offset_us", "samples")


def approx_distinct_traces(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct pings (flow, sequence) captured per UTC day (HyperLogLog, relative error ``rsd``)."""
    recs = context(spark, data_dir).records
    day = F.to_date(us_to_ts(F.round(F.col("epoch") * 1_000_000).cast("long")))
    return recs.groupBy(day.alias("day")).agg(
        F.approx_count_distinct(F.struct("flow", "sequence"), rsd).cast("double").alias("approx_pings")
    )
