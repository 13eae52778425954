"""Experiment jobs: nested round-trip times from the device, radio-side, core and edge vantages.

During an experiment the device pings the edge server while probes at the
radio side, the core and the edge record reply times of the same pings. The
vantages nest (device ⊃ radio ⊃ core ⊃ edge), so differences of neighbouring
RTTs give each segment's share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hoptrace.operators.common import materialize, unpivot_columns
from hoptrace.operators.quantiles import exact_quantiles
from hoptrace.operators.ranking import group_positions
from hoptrace.plans.context import context
from hoptrace.sources import captures as cap

# The radio-side vantage inside the core probe's captures.
XRAN_VANTAGE_ADDR = "172.16.5.40"
CORE_PROBE = "waterspout"
EDGE_PROBE = "cloudlet"
SHARES = ["device_share", "xran_share", "epc_share", "cloudlet_rtt"]
PING_TIME_PATTERN = r"time=([0-9.]+) ms"


def device_rtts(ping_lines: DataFrame) -> DataFrame:
    """Reply lines of device ping logs with their RTT in ms; other lines and unparsable numbers are dropped."""
    rtt = F.regexp_extract("line", PING_TIME_PATTERN, 1).try_cast("double")
    return ping_lines.where(F.col("line").rlike(PING_TIME_PATTERN)).select(
        "experiment", "host", "file_name", "line_no", rtt.alias("rtt_ms")
    ).where(F.col("rtt_ms").isNotNull())


def vantage(probe_rtts: DataFrame, xran_addr: str = XRAN_VANTAGE_ADDR) -> DataFrame:
    """Probe RTT rows with their vantage: xran, epc or cloudlet (other probes dropped)."""
    v = (
        F.when((F.col("probe") == CORE_PROBE) & (F.col("src") == xran_addr), "xran")
        .when(F.col("probe") == CORE_PROBE, "epc")
        .when(F.col("probe") == EDGE_PROBE, "cloudlet")
    )
    return probe_rtts.withColumn("vantage", v).where(F.col("vantage").isNotNull())


def breakdown(probe_rtts: DataFrame, device: DataFrame) -> DataFrame:
    """Shares per experiment and position: device−xran, xran−epc, epc−cloudlet and the edge RTT.

    Probe vantages meet on (experiment, payload timestamp); repeated replies
    multiply, as an inner join does. Device replies carry no timestamp, so
    both sides are numbered per experiment and meet by position.
    """
    v = vantage(probe_rtts).select("experiment", "timestamp", "vantage", "rtt")

    def side(name: str) -> DataFrame:
        return v.where(F.col("vantage") == name).select("experiment", "timestamp", F.col("rtt").alias(name))

    probes = side("xran").join(side("epc"), ["experiment", "timestamp"]).join(side("cloudlet"), ["experiment", "timestamp"])
    # Positions per experiment without sorting a whole experiment in one task.
    probes = group_positions(probes, ["experiment"], ["timestamp", "xran", "epc", "cloudlet"])
    dev = group_positions(device, ["experiment"], ["file_name", "line_no"]).select(
        "experiment", "position", F.col("rtt_ms").alias("device")
    )
    both = dev.join(probes, ["experiment", "position"], "full")
    return both.select(
        "experiment", "position",
        (F.col("device") - F.col("xran")).alias("device_share"),
        (F.col("xran") - F.col("epc")).alias("xran_share"),
        (F.col("epc") - F.col("cloudlet")).alias("epc_share"),
        F.col("cloudlet").alias("cloudlet_rtt"),
    )


def device_ping_rtts(spark: SparkSession, data_dir: str) -> DataFrame:
    """RTTs (ms) of the reply lines of device ping logs."""
    return device_rtts(context(spark, data_dir).tables.ping_lines)


def experiment_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment and position: device, radio, core and edge shares of the round trip (ms)."""
    t = context(spark, data_dir).tables
    return breakdown(t.probe_rtts, device_rtts(t.ping_lines))


def experiment_vantage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment: number of device, xran, epc and cloudlet RTTs, to check that logs and probes line up."""
    t = context(spark, data_dir).tables
    dev = device_rtts(t.ping_lines).select("experiment", F.lit("device").alias("vantage"))
    probes = vantage(t.probe_rtts).select("experiment", "vantage")
    both = dev.unionByName(probes)
    counts = both.groupBy("experiment").agg(
        *[F.count(F.when(F.col("vantage") == v, 1)).alias(v) for v in ["device", "xran", "epc", "cloudlet"]]
    )
    return counts


def capture_vantages(sightings: DataFrame) -> DataFrame:
    """Reply time (ms) of every experiment ping at each vantage that saw request and reply.

    A ping is told by its identifier, sequence and the send time in its
    payload, which all captures share, so devices that use the same identifier
    stay apart and clocks need no correction. The core's tunnelled side is the
    radio vantage.
    """
    core = F.when(F.col("tunnelled"), "xran").otherwise("epc")
    named = sightings.where(F.col("payload_us").isNotNull()).withColumn(
        "vantage", F.when(F.col("probe") == "ue", "device").when(F.col("probe") == "magma", core).when(F.col("probe") == EDGE_PROBE, "cloudlet"))

    def first(icmp_type: int):
        return F.min(F.when(F.col("icmp_type") == icmp_type, F.col("ts_us")))

    times = named.where("vantage IS NOT NULL").groupBy("experiment", "icmp_id", "sequence", "payload_us", "vantage").agg(
        ((first(cap.ICMP_ECHO_REPLY) - first(cap.ICMP_ECHO_REQUEST)) / F.lit(1000.0)).alias("rtt_ms"))
    return times.where("rtt_ms IS NOT NULL")


def nested_shares(times: DataFrame) -> DataFrame:
    """One row per ping with radio, core and edge times: what each vantage adds to the next one inside it (ms)."""
    def at(vantage: str):
        return F.max(F.when(F.col("vantage") == vantage, F.col("rtt_ms"))).alias(vantage)

    nested = times.groupBy("experiment", "icmp_id", "sequence", "payload_us").agg(at("device"), at("xran"), at("epc"), at("cloudlet"))
    return nested.where("xran IS NOT NULL AND epc IS NOT NULL AND cloudlet IS NOT NULL").select(
        "experiment", "icmp_id", "sequence", "payload_us", (F.col("device") - F.col("xran")).alias("device_share"),
        (F.col("xran") - F.col("epc")).alias("xran_share"), (F.col("epc") - F.col("cloudlet")).alias("epc_share"), F.col("cloudlet").alias("cloudlet_rtt"))


def experiment_capture_breakdown(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Split each experiment ping's round trip into device, radio, core and edge shares, straight from the captures.

    Pings without a device capture keep their other shares. With ``table``,
    the vantages' reply times are stored there by experiment.
    """
    t = context(spark, data_dir).tables
    sightings = cap.keep_allowed(cap.icmp_sightings(t.path_frames, "experiment"), cap.allowed_addresses(t.endpoints, t.devices), t.devices)
    times = capture_vantages(sightings)
    if table:
        times.write.partitionBy("experiment").parquet(table)
        times = spark.read.schema(times.schema).parquet(table)
    return nested_shares(times)


def share_effects(shares: DataFrame) -> DataFrame:
    """Per experiment and share of ``shares`` (ms): its values, their median, and how often they exceed other experiments' values.

    ``higher`` is the fraction of pairs, of a value here and a value elsewhere,
    in which the one here is larger; equal ones (in whole µs) count half. It
    follows from ranks, so no pair is ever formed.
    """
    key = ["experiment", "share"]
    values = materialize(unpivot_columns(shares, ["experiment"], SHARES, "share", "ms"))
    counts = values.where("ms IS NOT NULL").groupBy(*key, F.round(F.col("ms") * 1000).cast("long").alias("us")).agg(F.count(F.lit(1)).alias("n"))

    # Values below each value, counted inside its millisecond first, so that no task sorts all values of a share.
    same = counts.groupBy("share", F.floor(F.col("us") / 1000).alias("block"), "us").agg(F.sum("n").alias("same"))
    blocks = same.groupBy("share", "block").agg(F.sum("same").alias("size"))
    by_share, below = Window.partitionBy("share"), (Window.unboundedPreceding, -1)
    blocks = blocks.select("share", "block", F.coalesce(F.sum("size").over(by_share.orderBy("block").rowsBetween(*below)), F.lit(0)).alias("before"),
                           F.sum("size").over(by_share).alias("total"))
    inside = F.coalesce(F.sum("same").over(Window.partitionBy("share", "block").orderBy("us").rowsBetween(*below)), F.lit(0))
    ranks = same.withColumn("inside", inside).join(blocks, ["share", "block"]).select(
        "share", "us", "total", (2 * (F.col("before") + F.col("inside")) + F.col("same")).cast("decimal(19,0)").alias("rank2"))

    n = F.col("n").cast("decimal(18,0)")
    sums = counts.join(ranks, ["share", "us"]).groupBy(*key).agg(F.sum(n * F.col("rank2")).alias("ranks"), F.sum("n").alias("n"), F.max("total").alias("total"))
    # Pairs within the experiment take n * n of twice the wins.
    wins, pairs = (F.col("ranks") - n * n).cast("double"), F.col("n").cast("double") * (F.col("total") - F.col("n"))
    higher = sums.select(*key, F.when(pairs > 0, wins / (2 * F.when(pairs > 0, pairs))).alias("higher"))
    medians = exact_quantiles(values, key, "ms", {"median_ms": 0.5}).drop("_n")
    return values.groupBy(*key).agg(F.count("ms").alias("pings")).join(medians, key, "left").join(higher, key, "left").select(*key, "pings", "median_ms", "higher")


def experiment_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which experiments changed which part of the path: every share of an experiment's round trips against all other experiments."""
    return share_effects(experiment_capture_breakdown(spark, data_dir))
