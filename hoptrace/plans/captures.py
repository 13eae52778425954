"""Capture jobs: frames to sighting records, reply times and segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoptrace.operators import segments as seg
from hoptrace.operators.common import materialize
from hoptrace.operators.labeling import labelled_sightings
from hoptrace.plans.context import context
from hoptrace.sources import captures as cap

WATCHED_ADDRESS = "172.18.0.10"


def capture_icmp_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """ICMP echo sightings decoded from every probe's captured frames."""
    t = context(spark, data_dir).tables
    return cap.icmp_records(t.frames, t.endpoints, t.devices)


def capture_tcp_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """TCP segments between allowed hosts: raw sequence, acknowledgement and timestamp option."""
    t = context(spark, data_dir).tables
    return cap.tcp_records(t.frames, t.endpoints, t.devices)


def capture_reply_rtts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reply time of every captured echo reply that has its request at the same probe."""
    t = context(spark, data_dir).tables
    sightings = cap.keep_allowed(cap.icmp_sightings(t.frames), cap.allowed_addresses(t.endpoints, t.devices), t.devices)
    # Requests and replies are two reads of the same decoded sightings: decode once.
    return cap.reply_rtts(materialize(sightings))


def frames_involving_address(spark: SparkSession, data_dir: str, address: str = WATCHED_ADDRESS) -> DataFrame:
    """Frames to or from one address, looking inside tunnels too."""
    return cap.frames_involving(context(spark, data_dir).tables.frames, address)


def capture_to_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments straight from capture frames of all probes, skipping the record store.

    The ping's flow is its ICMP identifier (the pinger's id, the same at
    every probe). Devices may share an identifier, so traces are told apart by
    the send time in the payload too. Sightings are labelled and segmented
    exactly like stored records.
    """
    ctx = context(spark, data_dir)
    t = ctx.tables
    # The identifier takes the low 16 bits; 46 bits of the send time repeat after two years only.
    sent = F.coalesce("payload_us", F.lit(0)).cast("long").bitwiseAND(F.lit(2**46 - 1))
    records = cap.icmp_records(t.frames, t.endpoints, t.devices).select(
        "probe", "src", "dst", F.shiftleft(sent, 16).bitwiseOR(F.col("icmp_id").cast("long")).alias("flow"), "sequence", "epoch"
    )
    sightings = labelled_sightings(records, t.path_steps, ctx.roles)
    segments = seg.segment_latency(sightings, ctx.topology, t.devices, ctx.offsets)
    return segments.withColumn("flow", F.col("flow").bitwiseAND(F.lit(2**16 - 1)))
