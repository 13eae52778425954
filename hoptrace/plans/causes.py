"""What makes round trips slow: the leg at fault, and the modem settings of slow devices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoptrace.operators.common import bounded_broadcast, materialize, unpivot_columns
from hoptrace.operators.quantiles import exact_quantiles
from hoptrace.plans.context import context
from hoptrace.plans.diagnostics import device_attributes
from hoptrace.plans.segmentation import segments_of

SLOW_FACTOR = 2
BUSY_DEVICE = 100_000  # traces
COMPARED = {"rtt": "median_rtt_ms", "ue_xran_adjust": "median_up_ms", "xran_ue_adjust": "median_down_ms"}


def device_medians(segments: DataFrame, columns: list[str], most: int = BUSY_DEVICE) -> DataFrame:
    """Per device address, the exact median of each column as ``m_<column>``.

    A device with over ``most`` traces, such as a monitor, is no group of one
    task; there are few of these. All others take one aggregation.
    """
    busy = F.broadcast(segments.groupBy("ue_addr").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > most).select("ue_addr"))
    usual = segments.join(busy, "ue_addr", "left_anti").groupBy("ue_addr").agg(*[F.median(F.col(c).cast("double")).alias(f"m_{c}") for c in columns])
    long = unpivot_columns(segments.join(busy, "ue_addr", "left_semi"), ["ue_addr"], columns)
    medians = exact_quantiles(long, ["ue_addr", "leg"], "value", {"median": 0.5})
    return usual.unionByName(medians.groupBy("ue_addr").agg(*[F.max(F.when(F.col("leg") == c, F.col("median"))).alias(f"m_{c}") for c in columns]))


def slow_trace_causes(spark: SparkSession, data_dir: str, factor: float = SLOW_FACTOR) -> DataFrame:
    """Per site and leg: the site's traces, the slow ones that the leg is to blame for, and their median excess in ms.

    A trace is slow if its round trip takes over ``factor`` times its device's
    median. The leg furthest above the device's own median is to blame, the
    earlier one on a tie. Comparing a device with itself cancels its clock error.
    """
    ctx = context(spark, data_dir)
    legs, devices = ctx.topology.legs, ctx.tables.devices
    segments = segments_of(ctx)
    usual = bounded_broadcast(device_medians(segments, [*legs, "rtt"]), bound=devices)
    sites = devices.where("ue_addr IS NOT NULL").groupBy("ue_addr").agg(F.min_by("site", "device_id").alias("site"))
    excess = [F.struct((F.col(leg) - F.col(f"m_{leg}")).alias("excess"), F.lit(-i).alias("order"), F.lit(leg).alias("leg")) for i, leg in enumerate(legs)]
    # A null site is a site of its own; the marked name keeps it apart from an empty one.
    named = F.coalesce(F.concat(F.lit("="), "site"), F.lit("")).alias("place")
    judged = materialize(segments.join(usual, "ue_addr").join(bounded_broadcast(sites, bound=devices), "ue_addr", "left").select(
        named, "site", F.when(F.col("rtt") > factor * F.col("m_rtt"), F.array_max(F.array(*excess))).alias("cause")))

    slow = judged.where("cause IS NOT NULL").select("place", "cause.leg", (F.col("cause.excess") / 1000.0).alias("excess"))
    medians = exact_quantiles(slow, ["place", "leg"], "excess", {"median_excess_ms": 0.5}).withColumnRenamed("_n", "slow")
    every = judged.groupBy("place", "site").agg(F.count(F.lit(1)).alias("traces")).withColumn("leg", F.explode(F.array(*map(F.lit, legs))))
    return every.join(medians, ["place", "leg"], "left").select("site", "leg", "traces", F.coalesce("slow", F.lit(0)).cast("long").alias("slow"), "median_excess_ms")


def latency_by_setting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round trip and adjusted radio delays by modem setting, as medians over the devices' own medians (ms).

    Each device weighs the same, however often it pings, and counts under each
    of its settings.
    """
    ctx = context(spark, data_dir)
    segments = segments_of(ctx)
    per_device = device_medians(segments, list(COMPARED)).join(segments.groupBy("ue_addr").agg(F.count(F.lit(1)).alias("traces")), "ue_addr")
    held = device_attributes(spark, data_dir).distinct().join(ctx.tables.devices.select("device_id", "ue_addr").distinct(), "device_id")
    settings = materialize(held.join(per_device, "ue_addr"))
    keys = ["key", "value"]
    long = unpivot_columns(settings.withColumnRenamed("value", "setting"), ["key", "setting"], [f"m_{c}" for c in COMPARED], "measure", "us").withColumnRenamed("setting", "value")
    medians = exact_quantiles(long.withColumn("ms", F.col("us") / 1000.0), [*keys, "measure"], "ms", {"median": 0.5})

    def median_of(column: str, name: str) -> Column:
        return F.max(F.when(F.col("measure") == f"m_{column}", F.col("median"))).alias(name)

    wide = medians.groupBy(*keys).agg(*[median_of(c, name) for c, name in COMPARED.items()])
    counts = settings.groupBy(*keys).agg(F.count(F.lit(1)).alias("devices"), F.sum("traces").alias("traces"))
    return counts.join(wide, keys, "left").select(*keys, "devices", "traces", *COMPARED.values())
