"""Statistics over segment rows: per-leg summaries, time buckets, histograms.

Leg columns are unpivoted to (leg, value) so one aggregation covers every leg.
Medians and quartiles are exact (Spark's ``percentile``: linear interpolation
between order statistics, like a dashboard store's median); deviations are
sample deviations. Buckets are half-open and aligned to the epoch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoptrace.functions.timefns import MICROS_PER_HOUR, hour_bucket_us, us_to_ts
from hoptrace.operators.common import bounded_broadcast, unpivot_columns
from hoptrace.operators.quantiles import exact_quantiles


def leg_values(segments: DataFrame, legs: Sequence[str], ids: Sequence[str] = (), scale: float = 1.0) -> DataFrame:
    """(ids..., leg, value) for the non-NULL values of each leg column, divided by ``scale``."""
    long = unpivot_columns(segments, list(ids), list(legs), "leg", "value").where(F.col("value").isNotNull())
    return long.withColumn("value", F.col("value") / F.lit(scale)) if scale != 1.0 else long


def _legs_frame(spark, legs: Sequence[str]) -> DataFrame:
    """A fixed, tiny list of leg names (one row each), so empty legs still get a row."""
    return spark.createDataFrame([(i, leg) for i, leg in enumerate(legs)], "leg_order int, leg string")


def leg_report(segments: DataFrame, legs: Sequence[str], scale: float = 1000.0) -> DataFrame:
    """Per leg: exact median, sample deviation and count of non-NULL values (÷ ``scale``).

    Each leg is a whole-table group, so its median comes from the distributed
    exact quantile rather than one task per leg.
    """
    long = leg_values(segments, legs, scale=scale)
    spread = long.groupBy("leg").agg(F.stddev_samp("value").alias("stddev_ms"), F.count("value").alias("count"))
    medians = exact_quantiles(long, ["leg"], "value", {"median_ms": 0.5}).drop("_n")
    return (
        F.broadcast(_legs_frame(segments.sparkSession, legs)).join(spread, "leg", "left").join(medians, "leg", "left")
        .select("leg", "median_ms", "stddev_ms", F.coalesce("count", F.lit(0)).cast("long").alias("count"))
    )


def leg_median_series(segments: DataFrame, legs: Sequence[str], width_us: int = MICROS_PER_HOUR,
                      scale: float = 1000.0) -> DataFrame:
    """Per (bucket of start, leg) with values: exact median (÷ ``scale``) and count."""
    long = leg_values(segments.withColumn("_b", hour_bucket_us("start", width_us)), legs, ids=["_b"], scale=scale)
    return long.groupBy("_b", "leg").agg(
        F.median("value").alias("median_ms"), F.count("value").alias("values")
    ).select(us_to_ts("_b").alias("bucket_start"), "leg", "median_ms", "values")


def fill_buckets(series: DataFrame, segments: DataFrame, legs: Sequence[str],
                 width_us: int = MICROS_PER_HOUR) -> DataFrame:
    """Every (bucket, leg) from the first to the last bucket of start; empty ones have NULL median, 0 values.

    The spine is generated from the two bounds with ``sequence`` (no driver
    round trip); legs come from a fixed array, so no join multiplies rows.
    """
    bounds = segments.agg(F.min(hour_bucket_us("start", width_us)).alias("lo"),
                          F.max(hour_bucket_us("start", width_us)).alias("hi"))
    spine = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.lit(width_us))).alias("_b")
    ).select(us_to_ts("_b").alias("bucket_start"), F.explode(F.array(*[F.lit(x) for x in legs])).alias("leg"))
    return spine.join(series, ["bucket_start", "leg"], "left").select(
        "bucket_start", "leg", "median_ms", F.coalesce("values", F.lit(0)).cast("long").alias("values")
    )


def latest_values(series: DataFrame) -> DataFrame:
    """Per leg, the latest bucket and its median (a single-stat panel)."""
    return series.groupBy("leg").agg(
        F.max_by(F.struct("bucket_start", "median_ms"), "bucket_start").alias("_l")
    ).select("leg", "_l.bucket_start", "_l.median_ms")


def bucket_stats(long: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Median, min, max, mean and sample deviation of ``value`` per ``keys``."""
    return long.groupBy(*keys).agg(
        F.median("value").alias("median"), F.min("value").alias("min"), F.max("value").alias("max"),
        F.avg("value").alias("mean"), F.stddev_samp("value").alias("stddev"),
    )


def fixed_width_histogram(long: DataFrame, width: float, offset: float = 0.0) -> DataFrame:
    """(leg, bucket_low, count): half-open buckets of ``width`` starting at ``offset`` (negatives included)."""
    low = F.floor((F.col("value") - F.lit(offset)) / F.lit(width)) * F.lit(width) + F.lit(offset)
    return long.groupBy("leg", low.cast("double").alias("bucket_low_ms")).agg(F.count(F.lit(1)).alias("count"))


def equal_width_bins(long: DataFrame, bins: int = 10) -> DataFrame:
    """Per leg, ``bins`` equal-width bins between min and max (max in the last bin; one bin if constant).

    Counts come from one aggregation; the empty bins are produced by exploding
    the bin numbers per leg, not by a join that multiplies rows.
    """
    bounds = long.groupBy("leg").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / F.lit(bins)
    binned = long.join(F.broadcast(bounds), "leg").select(
        "leg",
        F.when(F.col("hi") == F.col("lo"), F.lit(1))
        .otherwise(F.least(F.floor((F.col("value") - F.col("lo")) / width) + 1, F.lit(bins))).cast("int").alias("bin"),
    )
    counts = binned.groupBy("leg", "bin").agg(F.count(F.lit(1)).alias("count"))
    spine = bounds.select(
        "leg", "lo", "hi",
        F.explode(F.when(F.col("hi") == F.col("lo"), F.array(F.lit(1))).otherwise(F.sequence(F.lit(1), F.lit(bins)))).alias("bin"),
    )
    return spine.join(counts, ["leg", "bin"], "left").select(
        "leg", "bin",
        (F.col("lo") + (F.col("bin") - 1) * ((F.col("hi") - F.col("lo")) / F.lit(bins))).alias("bin_low"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
    )


def describe(long: DataFrame, legs: Sequence[str], digits: int = 2) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles (interpolated) and max per leg, rounded half-even."""
    def r(c: str) -> Column:
        return F.bround(F.col(c), digits).alias(c)

    moments = long.groupBy("leg").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"),
    )
    quartiles = exact_quantiles(long, ["leg"], "value", {"q1": 0.25, "median": 0.5, "q3": 0.75}).drop("_n")
    return (
        F.broadcast(_legs_frame(long.sparkSession, legs)).join(moments, "leg", "left").join(quartiles, "leg", "left")
        .select("leg", F.coalesce("count", F.lit(0)).cast("long").alias("count"),
                r("mean"), r("std"), r("min"), r("q1"), r("median"), r("q3"), r("max"))
    )


def approx_quantiles(long: DataFrame, probs: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate quantiles per leg (rank error at most n / accuracy)."""
    q = F.percentile_approx("value", list(probs), accuracy)
    names = [f"p{round(p * 100)}" for p in probs]
    return long.groupBy("leg").agg(F.count("value").alias("n"), q.alias("_q")).select(
        "leg", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)]
    )


def top_n(df: DataFrame, n: int, order: Sequence[Column], rank: str = "rank") -> DataFrame:
    """The first ``n`` rows by ``order`` with a 1-based rank.

    ``orderBy().limit()`` plans as a distributed top-k (each partition keeps
    its best ``n``); the rank window then runs over those ``n`` rows only.
    """
    best = df.orderBy(*order).limit(n)
    return best.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def site_day_report(segments: DataFrame, devices: DataFrame) -> DataFrame:
    """Per (UTC day of start, device site): traces and medians of rtt and adjusted radio legs in ms."""
    sites = devices.where(F.col("ue_addr").isNotNull()).groupBy("ue_addr").agg(F.min_by("site", "device_id").alias("site"))
    joined = segments.join(bounded_broadcast(sites, bound=devices), "ue_addr", "left").withColumn(
        "day", F.to_date(us_to_ts("start"))
    )
    keys = ["day", "site"]
    counts = joined.groupBy(*keys).agg(F.count(F.lit(1)).alias("traces"))
    out = counts
    for column, name in (("rtt", "median_rtt_ms"), ("ue_xran_adjust", "median_up_ms"), ("xran_ue_adjust", "median_down_ms")):
        ms = joined.select(*keys, (F.col(column) / F.lit(1000.0)).alias("_ms"))
        out = out.join(exact_quantiles(ms, keys, "_ms", {name: 0.5}).drop("_n"), keys, "left")
    return out.select("day", "site", "traces", "median_rtt_ms", "median_up_ms", "median_down_ms")
