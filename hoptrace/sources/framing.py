"""Vectorized decoding of captured frame bytes, one Arrow batch at a time.

Header offsets depend on earlier headers (link type, IP header length, a GTP
tunnel), which as column expressions nest into very large generated code. So
the byte work runs in ``mapInArrow``: each batch's binary column is viewed as
one byte buffer plus offsets, and every field is a numpy gather over all
frames of the batch at once (no Python loop per frame). Spark partitions the
frame table; everything after decoding (filters, joins) is plain DataFrame
work.

Addresses come out as unsigned 32-bit integers; ``ipv4_text`` formats them.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ETHERNET, LINUX_COOKED = 1, 113
ETHERTYPE_IPV4 = 0x0800
PROTO_ICMP, PROTO_TCP, PROTO_UDP = 1, 6, 17
GTP_U_PORT = 2152
TCP_OPTION_TIMESTAMP = 8
TCP_OPTIONS_MAX = 40

KEEP = ["probe", "capture_file", "frame_no", "ts_us", "link_type", "orig_len"]
DECODED = [
    ("ip_ok", "boolean"), ("proto", "int"), ("src_ip", "long"), ("dst_ip", "long"),
    ("tunnelled", "boolean"), ("inner_src_ip", "long"), ("inner_dst_ip", "long"),
    ("in_proto", "int"), ("icmp_ok", "boolean"), ("icmp_type", "int"), ("icmp_id", "int"), ("seq", "int"),
    ("payload_us", "long"),
    ("tcp_ok", "boolean"), ("seqnum", "long"), ("ack_set", "boolean"), ("acknum", "long"), ("tsval", "long"),
]
DECODED_SCHEMA = (
    "probe string, capture_file string, frame_no bigint, ts_us bigint, link_type int, orig_len int, "
    + ", ".join(f"{n} {t}" for n, t in DECODED)
)


class _Bytes:
    """All frames of a batch as one buffer; reads return (value, valid) arrays."""

    def __init__(self, arr: pa.Array):
        arr = arr.cast(pa.large_binary()) if not pa.types.is_large_binary(arr.type) else arr
        offsets = np.frombuffer(arr.buffers()[1], dtype=np.int64)[arr.offset: arr.offset + len(arr) + 1]
        data = arr.buffers()[2]
        self.data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
        self.start = offsets[:-1]
        self.length = offsets[1:] - offsets[:-1]
        if arr.null_count:
            self.length = np.where(arr.is_null().to_numpy(zero_copy_only=False), 0, self.length)

    def has(self, pos: np.ndarray, n: int, valid: np.ndarray) -> np.ndarray:
        return valid & (pos >= 0) & (pos + n <= self.length)

    def byte(self, pos: np.ndarray, valid: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ok = self.has(pos, 1, valid)
        if self.data.size == 0:
            return np.zeros(len(pos), np.int64), ok
        idx = np.where(ok, self.start + pos, 0)
        return np.where(ok, self.data[idx].astype(np.int64), 0), ok

    def be(self, pos: np.ndarray, n: int, valid: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ok = self.has(pos, n, valid)
        v = np.zeros(len(pos), np.int64)
        for i in range(n):
            b, _ = self.byte(pos + i, ok)
            v = (v << 8) | b
        return v, ok

    def le(self, pos: np.ndarray, n: int, valid: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ok = self.has(pos, n, valid)
        v = np.zeros(len(pos), np.uint64)
        for i in range(n):
            b, _ = self.byte(pos + i, ok)
            v = v | (b.astype(np.uint64) << np.uint64(8 * i))
        return v.astype(np.int64), ok


def _tcp_tsval(b: _Bytes, opt_start: np.ndarray, opt_end: np.ndarray, valid: np.ndarray) -> np.ndarray:
    """TSval of the first timestamp option within the captured options, else 0."""
    limit = np.minimum(opt_end, b.length)
    pos = opt_start.copy()
    ts = np.zeros(len(pos), np.int64)
    active = valid.copy()
    for _ in range(TCP_OPTIONS_MAX):
        active &= pos < limit
        if not active.any():
            break
        kind, k_ok = b.byte(pos, active)
        end = active & (~k_ok | (kind == 0))
        nop = active & k_ok & (kind == 1)
        is_ts = active & k_ok & (kind == TCP_OPTION_TIMESTAMP) & (pos + 10 <= limit)
        val, v_ok = b.be(pos + 2, 4, is_ts)
        ts = np.where(is_ts & v_ok, val, ts)
        length, l_ok = b.byte(pos + 1, active & ~end & ~nop & ~is_ts)
        bad_len = active & ~end & ~nop & ~is_ts & (~l_ok | (length < 2))
        pos = np.where(nop, pos + 1, np.where(active & ~end & ~is_ts & ~bad_len, pos + length, pos))
        active &= ~(end | is_ts | bad_len)
    return ts


def decode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Decode link, IPv4, GTP-U, ICMP and TCP headers of every frame in ``batch``."""
    n = batch.num_rows
    b = _Bytes(batch.column("frame"))
    link = batch.column("link_type").to_numpy(zero_copy_only=False)
    link = np.where(np.isnan(link.astype(float)), -1, link).astype(np.int64) if n else np.zeros(0, np.int64)
    every = np.ones(n, bool)

    ip = np.where(link == ETHERNET, 14, np.where(link == LINUX_COOKED, 16, -1)).astype(np.int64)
    etype, e_ok = b.be(ip - 2, 2, ip >= 0)
    vhl, v_ok = b.byte(ip, e_ok & (etype == ETHERTYPE_IPV4))
    ip_ok = v_ok & ((vhl >> 4) == 4)
    ihl = (vhl & 15) * 4
    proto, p_ok = b.byte(ip + 9, ip_ok)
    src, s_ok = b.be(ip + 12, 4, ip_ok)
    dst, d_ok = b.be(ip + 16, 4, ip_ok)
    l4 = ip + ihl

    dport, u_ok = b.be(l4 + 2, 2, ip_ok & p_ok & (proto == PROTO_UDP))
    inner = l4 + 16
    ivhl, iv_ok = b.byte(inner, u_ok & (dport == GTP_U_PORT))
    tunnelled = iv_ok & ((ivhl >> 4) == 4)
    isrc, is_ok = b.be(inner + 12, 4, tunnelled)
    idst, id_ok = b.be(inner + 16, 4, tunnelled)

    in_ip = np.where(tunnelled, inner, ip)
    in_vhl, _ = b.byte(in_ip, ip_ok)
    in_proto, ip_p_ok = b.byte(in_ip + 9, ip_ok)
    icmp = in_ip + (in_vhl & 15) * 4
    icmp_hdr = b.has(icmp, 8, ip_p_ok & (in_proto == PROTO_ICMP))
    itype, _ = b.byte(icmp, icmp_hdr)
    icmp_ok = icmp_hdr & ((itype == 8) | (itype == 0))
    icmp_id, _ = b.be(icmp + 4, 2, icmp_ok)
    seq, _ = b.be(icmp + 6, 2, icmp_ok)
    secs, pay_ok = b.le(icmp + 8, 8, icmp_ok)
    usec, _ = b.le(icmp + 16, 8, pay_ok)
    pay_ok = b.has(icmp + 8, 16, icmp_ok)

    tcp_ok = b.has(l4, 20, ip_ok & p_ok & (proto == PROTO_TCP) & ~tunnelled)
    seqnum, _ = b.be(l4 + 4, 4, tcp_ok)
    acknum, _ = b.be(l4 + 8, 4, tcp_ok)
    flags, _ = b.byte(l4 + 13, tcp_ok)
    doff, _ = b.byte(l4 + 12, tcp_ok)
    tsval = _tcp_tsval(b, l4 + 20, l4 + (doff >> 4) * 4, tcp_ok)

    def col(values, valid, typ):
        return pa.array(values, type=typ, mask=~valid)

    out = {name: batch.column(name) for name in KEEP}
    out.update({
        "ip_ok": pa.array(ip_ok), "proto": col(proto, p_ok, pa.int32()),
        "src_ip": col(src, s_ok, pa.int64()), "dst_ip": col(dst, d_ok, pa.int64()),
        "tunnelled": pa.array(tunnelled & every),
        "inner_src_ip": col(isrc, is_ok, pa.int64()), "inner_dst_ip": col(idst, id_ok, pa.int64()),
        "in_proto": col(in_proto, ip_p_ok, pa.int32()), "icmp_ok": pa.array(icmp_ok),
        "icmp_type": col(itype, icmp_ok, pa.int32()), "icmp_id": col(icmp_id, icmp_ok, pa.int32()),
        "seq": col(seq, icmp_ok, pa.int32()),
        "payload_us": col(secs * 1_000_000 + usec, pay_ok, pa.int64()),
        "tcp_ok": pa.array(tcp_ok), "seqnum": col(seqnum, tcp_ok, pa.int64()),
        "ack_set": col((flags & 0x10) != 0, tcp_ok, pa.bool_()), "acknum": col(acknum, tcp_ok, pa.int64()),
        "tsval": col(tsval, tcp_ok, pa.int64()),
    })
    return pa.RecordBatch.from_pydict(out)


def _ship_by_value() -> None:
    """Send this module's code with the task, so Python workers need not have hoptrace installed."""
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


def decode_frames(frames: DataFrame, *carried: str) -> DataFrame:
    """One row per frame with its decoded header fields (NULL where a layer is absent or cut off) and the ``carried`` columns."""
    _ship_by_value()

    def run(batches):
        for batch in batches:
            decoded = decode_batch(batch)
            for name in carried:
                decoded = decoded.append_column(name, batch.column(name))
            yield decoded

    schema = ", ".join([DECODED_SCHEMA, *(f"{name} {frames.schema[name].dataType.simpleString()}" for name in carried)])
    return frames.select(*KEEP, "frame", *carried).mapInArrow(run, schema)


def ipv4_text(addr: Column | str) -> Column:
    """Dotted text of an IPv4 address held as an unsigned 32-bit integer."""
    a = F.col(addr) if isinstance(addr, str) else addr
    parts = [F.shiftright(a, s).bitwiseAND(F.lit(255)).cast("string") for s in (24, 16, 8, 0)]
    return F.when(a.isNotNull(), F.concat_ws(".", *parts))
