"""Device clock offset scopes for segment rows.

* ``range``: per device, the median of its host's samples over the span of
  its traces (the segmentation default, ``segments.range_offsets``);
* ``bucket``: per device and UTC hour of start, deterministic when a stream
  is replayed;
* ``global``: one median for all rows over the span of all their starts, as
  a polling job computing one offset per batch would.

A host without any samples gets 0; a host (or batch) with samples but none
in scope gets NULL, and its adjusted legs stay NULL while the row is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoptrace.functions.timefns import MICROS_PER_HOUR, hour_bucket_us
from hoptrace.operators.common import bounded_broadcast
from hoptrace.operators.quantiles import exact_quantiles
from hoptrace.operators.segments import adjust_legs, apply_offsets, range_offsets
from hoptrace.operators.topology import Topology


def hourly_offsets(offsets: DataFrame, devices: DataFrame) -> DataFrame:
    """(ue_addr, hour, offset): median offset of the device host's samples in each UTC hour.

    Devices whose host has no samples at all get offset 0 for every hour; that
    is expressed by a NULL hour, matched separately.
    """
    dev = devices.where(F.col("ue_addr").isNotNull()).groupBy("ue_addr").agg(F.min_by("host", "device_id").alias("host"))
    samples = offsets.where(F.col("offset_us").isNotNull()).select(
        "host", hour_bucket_us(F.unix_micros("ts"), MICROS_PER_HOUR).alias("hour"), "offset_us"
    )
    medians = samples.groupBy("host", "hour").agg(F.median("offset_us").alias("offset"))
    hosts = offsets.select("host").distinct()
    without = dev.join(hosts, "host", "left_anti").select("ue_addr", F.lit(None).cast("long").alias("hour"),
                                                          F.lit(0.0).alias("offset"))
    return dev.join(medians, "host").select("ue_addr", "hour", "offset").unionByName(without)


def with_hourly_offset(rows: DataFrame, hours: DataFrame) -> DataFrame:
    """Rows with ``offset`` of their device and UTC hour of start, from an ``hourly_offsets`` table."""
    rows = rows.withColumn("_hour", hour_bucket_us("start", MICROS_PER_HOUR))
    o = bounded_broadcast(hours)
    in_hour = o.where(F.col("hour").isNotNull()).select("ue_addr", F.col("hour").alias("_hour"), F.col("offset").alias("_h"))
    none = o.where(F.col("hour").isNull()).select("ue_addr", F.col("offset").alias("_z"))
    joined = rows.join(in_hour, ["ue_addr", "_hour"], "left").join(none, "ue_addr", "left")
    return joined.withColumn("offset", F.coalesce("_z", "_h")).drop("_hour", "_h", "_z")


def with_known_offset(rows: DataFrame, log: DataFrame, devices: DataFrame) -> DataFrame:
    """Rows with the ``offset`` of their device's hour of start as it was known at ``emit_us``.

    ``log`` holds every clock sample with its arrival; of two samples for the
    same second, the one received last counts from its arrival on. A host
    without any sample by then gives 0, an hour without one NULL. Rows that see
    the same state of an hour share one median.
    """
    dev = devices.where(F.col("ue_addr").isNotNull()).groupBy("ue_addr").agg(F.min_by("host", "device_id").alias("host"))
    rows = rows.join(bounded_broadcast(dev, bound=devices), "ue_addr", "left").withColumn("_hour", hour_bucket_us("start", MICROS_PER_HOUR))
    arrival = F.struct(F.unix_micros("received_at").alias("us"), "line_no")
    replaced = F.lead(F.unix_micros("received_at")).over(Window.partitionBy("host", "ts").orderBy(arrival))
    samples = log.select("host", hour_bucket_us(F.unix_micros("ts"), MICROS_PER_HOUR).alias("_hour"), "offset_us",
                         F.unix_micros("received_at").alias("_from"), replaced.alias("_until"))

    # The state of an hour is named by the last arrival in it; a host's hour is a small group.
    hour = ["host", "_hour"]
    asked = rows.select(*hour, F.col("emit_us").alias("_at"), F.lit(None).cast("long").alias("_from")).distinct()
    changes = samples.select(*hour, F.col("_from").alias("_at"), "_from").distinct()
    so_far = Window.partitionBy(*hour).orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    states = asked.unionByName(changes).withColumn("_state", F.max("_from").over(so_far)).where("_from IS NULL AND _state IS NOT NULL").drop("_from")
    valid = (F.col("_from") <= F.col("_state")) & (F.col("_until").isNull() | (F.col("_until") > F.col("_state")))
    medians = states.select(*hour, "_state").distinct().join(samples, hour).where(valid).groupBy(*hour, "_state").agg(F.median("offset_us").alias("_median"))
    known = states.join(medians, [*hour, "_state"]).select(*hour, F.col("_at").alias("emit_us"), "_median")
    first = samples.groupBy("host").agg(F.min("_from").alias("_first"))
    found = rows.join(known, [*hour, "emit_us"], "left").join(first, "host", "left")
    unseen = F.col("_first").isNull() | (F.col("_first") > F.col("emit_us"))
    return found.withColumn("offset", F.when(unseen, 0.0).otherwise(F.col("_median"))).drop("host", "_hour", "_median", "_first")


def global_offset(segments: DataFrame, offsets: DataFrame) -> DataFrame:
    """One row (_g, offset): median of all samples within [earliest, latest] start of ``segments``."""
    span = segments.agg(F.min("start").alias("lo"), F.max("start").alias("hi")).withColumn("_g", F.lit(1))
    samples = offsets.select(F.lit(1).alias("_g"), F.unix_micros("ts").alias("ts_us"), "offset_us")
    in_span = samples.join(span, "_g").where(F.col("ts_us").between(F.col("lo"), F.col("hi")))
    median = exact_quantiles(in_span, ["_g"], "offset_us", {"_median": 0.5}).drop("_n")
    count = samples.groupBy("_g").agg(F.count(F.lit(1)).alias("_samples"))
    return span.join(count, "_g", "left").join(median, "_g", "left").select(
        "_g", F.when(F.col("_samples").isNull(), F.lit(0.0)).otherwise(F.col("_median")).alias("offset")
    )


def attach_offset(segments: DataFrame, devices: DataFrame, offsets: DataFrame, topo: Topology,
                  scope: str = "range") -> DataFrame:
    """Segment rows without offset, with ``offset`` and adjusted legs for the chosen scope."""
    if scope == "range":
        return apply_offsets(segments, range_offsets(segments, devices, offsets), ["ue_addr"], topo, bound=devices)
    if scope == "bucket":
        return adjust_legs(with_hourly_offset(segments, hourly_offsets(offsets, devices)), topo)
    if scope == "global":
        one = global_offset(segments, offsets)
        return apply_offsets(segments.withColumn("_g", F.lit(1)), one, ["_g"], topo).drop("_g")
    raise ValueError(f"unknown offset scope {scope!r}")
