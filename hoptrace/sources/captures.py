"""Captured frames to packet records.

Frames are read from the capture table (one row per frame, bytes possibly cut
at the snap length). Layers are decoded with numpy over Arrow batches, in
parallel over the frame table (see ``framing``):

* link: Ethernet (type at bytes 12-13, 14-byte header) or Linux cooked
  capture (type at 14-15, 16-byte header); type 0x0800 is IPv4;
* IPv4 (version 4, header 4 × IHL bytes), and inside UDP port 2152 an 8-byte
  GTP-U header followed by the tunnelled IPv4 packet;
* ICMP echo (type 8 request, 0 reply) with identifier, sequence and a payload
  starting with the send time (seconds, microseconds, little-endian);
* TCP with sequence, acknowledgement and the timestamp option.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoptrace.operators.common import bounded_broadcast
from hoptrace.sources.framing import decode_frames, ipv4_text

ICMP_COLUMNS = ["probe", "capture_file", "frame_no", "src", "dst", "gtp_src", "gtp_dst", "icmp_type", "icmp_id",
                "identifier", "sequence", "epoch", "payload_us"]
TCP_COLUMNS = ["probe", "capture_file", "frame_no", "src", "dst", "seqnum", "acknum", "timestamp", "epoch"]
ICMP_ECHO_REQUEST, ICMP_ECHO_REPLY = 8, 0


def decoded(frames: DataFrame, *carried: str) -> DataFrame:
    """Decoded frames with dotted outer and tunnelled addresses."""
    return decode_frames(frames, *carried).withColumns({
        "src": ipv4_text("src_ip"), "dst": ipv4_text("dst_ip"),
        "inner_src": ipv4_text("inner_src_ip"), "inner_dst": ipv4_text("inner_dst_ip"),
    })


def allowed_addresses(endpoints: DataFrame, devices: DataFrame) -> DataFrame:
    """Infrastructure and device addresses a capture record may use."""
    return (
        endpoints.select(F.col("addr").alias("address"))
        .unionByName(devices.select(F.col("ue_addr").alias("address")))
        .where(F.col("address").isNotNull()).distinct()
    )


def keep_allowed(records: DataFrame, allowed: DataFrame, bound: DataFrame) -> DataFrame:
    """Rows whose outer source and destination are both allowed."""
    a = bounded_broadcast(allowed, bound=bound)
    return (
        records.join(a.select(F.col("address").alias("src")), "src", "left_semi")
        .join(a.select(F.col("address").alias("dst")), "dst", "left_semi")
    )


def icmp_sightings(frames: DataFrame, *carried: str) -> DataFrame:
    """ICMP echo frames (any addresses) with record fields plus the innermost addresses and the ``carried`` columns."""
    d = decoded(frames, *carried).where(F.col("icmp_ok"))
    seq = F.col("seq")
    swapped = (seq % 256) * 256 + F.shiftright(seq, 8)
    differs = F.col("inner_src") != F.col("src")
    tunnelled = F.col("tunnelled")
    return d.select(
        "probe", "capture_file", "frame_no", "src", "dst",
        F.when(tunnelled, F.when(differs, F.col("inner_src")).otherwise("NA")).alias("gtp_src"),
        F.when(tunnelled, F.when(differs, F.col("inner_dst")).otherwise("NA")).alias("gtp_dst"),
        "icmp_type", "icmp_id",
        swapped.cast("int").alias("identifier"),
        F.concat_ws("/", seq.cast("string"), swapped.cast("string")).alias("sequence"),
        (F.col("ts_us") / F.lit(1_000_000.0)).alias("epoch"),
        "payload_us", "seq", "tunnelled",
        F.when(tunnelled, F.col("inner_src")).otherwise(F.col("src")).alias("in_src"),
        F.when(tunnelled, F.col("inner_dst")).otherwise(F.col("dst")).alias("in_dst"),
        "ts_us", *carried,
    )


def icmp_records(frames: DataFrame, endpoints: DataFrame, devices: DataFrame) -> DataFrame:
    """ICMP echo sighting records between allowed hosts."""
    return keep_allowed(icmp_sightings(frames), allowed_addresses(endpoints, devices), devices).select(*ICMP_COLUMNS)


def tcp_records(frames: DataFrame, endpoints: DataFrame, devices: DataFrame) -> DataFrame:
    """Untunnelled TCP segments between allowed hosts: sequence, acknowledgement, timestamp option."""
    d = decoded(frames).where(F.col("tcp_ok"))
    rows = d.select(
        "probe", "capture_file", "frame_no", "src", "dst", "seqnum",
        F.when(F.col("ack_set"), F.col("acknum").cast("double")).otherwise(F.lit(0.0)).alias("acknum"),
        F.col("tsval").alias("timestamp"),
        (F.col("ts_us") / F.lit(1_000_000.0)).alias("epoch"),
    )
    return keep_allowed(rows, allowed_addresses(endpoints, devices), devices).select(*TCP_COLUMNS)


def frames_involving(frames: DataFrame, address: str) -> DataFrame:
    """Frames with ``address`` as outer or tunnelled source or destination; ``tunnelled`` when only the inner header matches."""
    d = decoded(frames)
    outer = F.coalesce((F.col("src") == address) | (F.col("dst") == address), F.lit(False))
    inner = F.coalesce((F.col("inner_src") == address) | (F.col("inner_dst") == address), F.lit(False))
    return d.where(outer | inner).select("capture_file", "frame_no", "probe", "ts_us", (~outer).alias("tunnelled"))


REPLY_WINDOW_US = 10_000_000


def reply_rtts(sightings: DataFrame, window_us: int = REPLY_WINDOW_US) -> DataFrame:
    """Pair each echo reply with its request at the same probe and report the reply time.

    The request has the same identifier and sequence, swapped innermost
    addresses and a capture time not later than the reply and at most
    ``window_us`` earlier; the latest such request wins. Requests are placed
    in the reply-time bucket they can answer (own and next bucket of
    ``window_us``), so the equi-join never pairs a reply with requests far
    away in time, however often a sequence number recurs.
    """
    bucket = F.floor(F.col("ts_us") / F.lit(window_us)).cast("long")
    req = sightings.where(F.col("icmp_type") == ICMP_ECHO_REQUEST).select(
        "probe", "icmp_id", "seq", F.col("in_src").alias("r_src"), F.col("in_dst").alias("r_dst"),
        F.col("ts_us").alias("req_us"), F.explode(F.array(bucket, bucket + 1)).alias("_b"),
    )
    rep = sightings.where((F.col("icmp_type") == ICMP_ECHO_REPLY) & F.col("payload_us").isNotNull()).select(
        "probe", "capture_file", "frame_no", "payload_us", "icmp_id", "seq",
        F.col("in_src").alias("r_dst"), F.col("in_dst").alias("r_src"), "ts_us", bucket.alias("_b"),
    )
    pairs = rep.join(req, ["probe", "icmp_id", "seq", "r_src", "r_dst", "_b"]).where(
        (F.col("req_us") <= F.col("ts_us")) & (F.col("ts_us") - F.col("req_us") <= window_us)
    )
    best = pairs.groupBy("probe", "capture_file", "frame_no", "payload_us", "ts_us").agg(F.max("req_us").alias("req_us"))
    return best.select(
        "probe", "capture_file", "frame_no", "payload_us",
        ((F.col("ts_us") - F.col("req_us")) / F.lit(1000.0)).alias("rtt_ms"),
    )


def decode_summary(frames: DataFrame) -> DataFrame:
    """Per capture file: frames, frames with no decodable IPv4 packet, ICMP echo and TCP frames."""
    d = decode_frames(frames)
    return d.groupBy("probe", "capture_file").agg(
        F.count(F.lit(1)).alias("frames"),
        F.count(F.when(~F.col("ip_ok"), 1)).alias("undecodable"),
        F.count(F.when(F.col("icmp_ok"), 1)).alias("icmp_echo"),
        F.count(F.when(F.col("tcp_ok"), 1)).alias("tcp"),
    )
