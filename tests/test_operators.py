"""Operator tests on small rows built here, checked against brute force or hand-computed values."""

from __future__ import annotations

import datetime as dt
import random
import struct
from collections import Counter

import builders as b
from pyspark.sql import functions as F
from hoptrace.functions.timefns import parse_capture_text_us
from hoptrace.operators.sessions import aggregate_traces, assign_traces
from hoptrace.plans import captures, diagnostics
from hoptrace.plans.experiments import device_rtts
from hoptrace.sources.captures import icmp_sightings, tcp_records
from hoptrace.sources.clocklogs import parse_clock_offsets


def _brute_force_sessions(rows, gap):
    out = {}
    by_key = {}
    for k, t in rows:
        by_key.setdefault(k, []).append(t)
    for k, ts in by_key.items():
        ts = sorted(ts)
        start = ts[0]
        for prev, t in zip([None] + ts[:-1], ts):
            if prev is not None and t - prev > gap:
                start = t
            out.setdefault((k, t), start)
    return out


def test_sessions_match_brute_force_across_bucket_borders(spark):
    rng = random.Random(7)
    rows = []
    for k in range(6):
        t = rng.randint(0, 50)
        for _ in range(rng.randint(1, 60)):
            t += rng.choice([0, 1, 3, 5, 6, 9, 15, 40])
            rows.append((k, t))
    rows.append((1, 10_000))  # one key with a single far-away sighting
    df = spark.createDataFrame(rows, "k long, t long")
    # A small bucket (10) against a gap of 5 forces traces across many bucket borders.
    got = {(r["k"], r["t"]): r["trace_start"] for r in assign_traces(df, ["k"], "t", 5, 10).collect()}
    assert got == _brute_force_sessions(rows, 5)
    grouped = aggregate_traces(df, [F.count("*").alias("n")], ["k"], "t", 5).collect()
    assert {(r["k"], r["trace_start"]): r["n"] for r in grouped} == Counter((k, got[k, t]) for k, t in rows)


def test_sessions_long_chain_spanning_many_buckets(spark):
    rows = [(1, t) for t in range(0, 200, 4)] + [(1, 300), (1, 304)]
    got = {r["t"]: r["trace_start"] for r in assign_traces(spark.createDataFrame(rows, "k long, t long"),
                                                            ["k"], "t", 5, 10).collect()}
    assert all(got[t] == 0 for t in range(0, 200, 4)) and got[300] == 300 and got[304] == 300


def test_capture_time_text(spark):
    df = spark.createDataFrame([("Mar 02, 2026 09:14:19.123456789 EST",), ("Mar 02, 2026 14:14:19 UTC",),
                                ("Mar 02, 2026 14:14:19 PST",), ("junk",)], "h string")
    got = [r[0] for r in df.select(parse_capture_text_us("h")).collect()]
    base = int(dt.datetime(2026, 3, 2, 14, 14, 19, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    assert got == [base + 123456, base, None, None]


def test_clock_lines_both_dialects_and_later_line_wins(spark):
    rows = [
        # Made-up clock-tool lines for the test.
        ("h1", "LINUX", "ntp", "f", dt.date(2023, 3, 2), 1, b.chrony_line("2023-03-02T09:14:19-05:00", "+2000us"),
         dt.datetime(2023, 3, 2, 14, 14, 20)),
        ("h1", "LINUX", "ntp", "f", dt.date(2023, 3, 2), 2, b.chrony_line("2023-03-02T09:14:19-05:00", "+3ms"),
         dt.datetime(2023, 3, 2, 14, 14, 21)),
        ("h1", "LINUX", "ntp", "f", dt.date(2023, 3, 2), 3, "MS Name/IP address Stratum Poll Reach LastRx Last sample a b",
         dt.datetime(2023, 3, 2, 14, 14, 22)),
        ("h2", "WINDOWS", "ntp", "g", dt.date(2023, 3, 2), 1, "09:14:19, d:+00.0010000s o:+00.0020000s",
         dt.datetime(2023, 3, 2, 14, 14, 20)),
        ("h2", "WINDOWS", "ntp", "g", dt.date(2023, 3, 2), 2, "09:14:20, error: 0x800705B4",
         dt.datetime(2023, 3, 2, 14, 14, 21)),
        ("h2", "WINDOWS", "ntp", "g", dt.date(2023, 3, 2), 3, "09:14:2", dt.datetime(2023, 3, 2, 14, 14, 22)),
    ]
    lines = spark.createDataFrame(rows, "host string, ostype string, ntpserver string, file_name string, "
                                        "log_date date, line_no long, line string, received_at timestamp")
    got = {r["host"]: r for r in parse_clock_offsets(lines).collect()}
    assert len(got) == 2
    assert got["h1"]["offset_us"] == 3000.0 and got["h1"]["offset2_us"] == 15.0 and got["h1"]["error_us"] == 30000.0
    assert got["h2"]["offset_us"] == 2000.0 and got["h2"]["offset2_us"] is None
    assert got["h1"]["ts"] == got["h2"]["ts"] == dt.datetime(2023, 3, 2, 14, 14, 19)


def test_ping_lines(spark):
    rows = [("e", "h", "f", 1, "64 bytes from 10.0.3.1: icmp_seq=7 ttl=62 time=33.0 ms"),
            ("e", "h", "f", 2, "64 bytes from 10.0.3.1: icmp_seq=7 ttl=62 time=34.1 ms (DUP!)"),
            ("e", "h", "f", 3, "rtt min/avg/max/mdev = 1.0/2.0/3.0/0.5 ms"),
            ("e", "h", "f", 4, "64 bytes from 10.0.3.1: icmp_seq=8 ttl=62 time=1.2.3 ms"),
            ("e", "h", "f", 5, "Request timeout for icmp_seq 9")]
    df = spark.createDataFrame(rows, "experiment string, host string, file_name string, line_no long, line string")
    assert [r["rtt_ms"] for r in device_rtts(df).orderBy("line_no").collect()] == [33.0, 34.1]


def _ipv4(src: str, dst: str, proto: int, payload: bytes) -> bytes:
    a = bytes(int(x) for x in src.split("."))
    d = bytes(int(x) for x in dst.split("."))
    return struct.pack("!BBHHHBBH", 0x45, 0, 20 + len(payload), 1, 0, 64, proto, 0) + a + d + payload


def _icmp(kind: int, ident: int, seq: int, sec: int, usec: int) -> bytes:
    return struct.pack("!BBHHH", kind, 0, 0, ident, seq) + struct.pack("<QQ", sec, usec) + bytes(8)


def test_capture_decoding_plain_tunnelled_truncated_and_tcp(spark):
    eth = bytes(12) + b"\x08\x00"
    cooked = bytes(14) + b"\x08\x00"
    echo = _icmp(8, 0x4B80, 725, 1677766459, 123456)
    inner = _ipv4("10.0.0.2", "10.0.3.1", 1, echo)
    udp = struct.pack("!HHHH", 2152, 2152, 8 + 8 + len(inner), 0)
    gtp = bytes(8)
    tcp = struct.pack("!HHIIBBHHH", 40000, 80, 4000000000, 7, 0x80, 0x10, 100, 0, 0) + \
        b"\x01\x01\x08\x0a" + struct.pack("!II", 3030957797, 0) + bytes(0)
    frames = [
        ("ue", "a.pcap", 1, 1677766459000000, 1, eth + _ipv4("10.0.0.2", "10.0.3.1", 1, echo)),
        ("magma", "b.pcap", 1, 1677766459020000, 113,
         cooked + _ipv4("10.0.1.1", "10.0.1.2", 17, udp + gtp + inner)),
        ("ue", "a.pcap", 2, 1677766459000001, 1, (eth + _ipv4("10.0.0.2", "10.0.3.1", 1, echo))[:50]),
        ("cloudlet", "c.pcap", 1, 1677766459000002, 1, eth + _ipv4("10.0.2.2", "10.0.3.1", 6, tcp)),
        ("cloudlet", "c.pcap", 2, 1677766459000003, 1, b"\x00\x01junk"),
    ]
    df = spark.createDataFrame([(p, f, n, t, lt, len(fr), fr) for p, f, n, t, lt, fr in frames],
                               "probe string, capture_file string, frame_no long, ts_us long, link_type int, "
                               "orig_len int, frame binary")
    got = {(r["capture_file"], r["frame_no"]): r for r in icmp_sightings(df).collect()}
    plain, tunnelled = got[("a.pcap", 1)], got[("b.pcap", 1)]
    assert plain["sequence"] == "725/54530" and plain["identifier"] == 54530 and plain["icmp_id"] == 0x4B80
    assert plain["payload_us"] == 1677766459123456 and plain["gtp_src"] is None
    assert (tunnelled["src"], tunnelled["gtp_src"], tunnelled["gtp_dst"]) == ("10.0.1.1", "10.0.0.2", "10.0.3.1")
    assert got[("a.pcap", 2)]["payload_us"] is None
    endpoints = spark.createDataFrame([("10.0.2.2", "EPC", "n"), ("10.0.3.1", "CLOUDLET", "n")], "addr string, role string, node string")
    devices = spark.createDataFrame([(1, "10.0.0.2")], "device_id long, ue_addr string")
    (t,) = tcp_records(df, endpoints, devices).collect()
    assert (t["seqnum"], t["acknum"], t["timestamp"]) == (4000000000, 7.0, 3030957797)


def test_devices_that_share_an_identifier_get_their_own_traces_from_captures(spark):
    # Made-up captures: two devices ping with the same identifier and sequence, one second apart.
    frames = []
    for device, start in ((b.UE, b.BASE_US), ("10.0.0.3", b.BASE_US + 1_000_000)):
        for step, after in enumerate(b.GOLDEN_OFFSETS_US):
            src, dst = (device if a == b.UE else a for a in b.LINKS[step])
            packet = bytes(12) + b"\x08\x00" + _ipv4(src, dst, 1, _icmp(8 if step < 4 else 0, 77, 725, *divmod(start, 1_000_000)))
            frames.append((b.PROBE_OF[step], "made-up.pcap", len(frames), start + after, 1, len(packet), packet))
    second = (2, "002", "other.invalid", "10.0.0.3", "LINUX", "lab", '{"a": null, "b": {"c": 1}, "d": "x"}', None)
    folder = b.write_tables(spark, [], more_devices=(second,), frames=frames)
    rows = captures.capture_to_segments(spark, folder).collect()
    assert sorted((r["flow"], r["ue_addr"], r["start"], r["rtt"]) for r in rows) == [
        (77, b.UE, b.BASE_US, 33000), (77, "10.0.0.3", b.BASE_US + 1_000_000, 33000)]
    attributes = {r["key"]: r["value"] for r in diagnostics.device_attributes(spark, folder).collect()}
    assert attributes == {"a": "null", "b": '{"c":1}', "d": "x"}


def test_hours_that_are_no_number_give_no_stamp(spark):
    from hoptrace.functions.timefns import from_date_hour

    hours = spark.createDataFrame([("NaN",), ("x",), ("2",)], "h string")
    stamps = [r[0] for r in hours.select(from_date_hour(F.lit("2023-03-02").cast("date"), "h")).collect()]
    assert stamps == [None, None, dt.datetime(2023, 3, 2, 1)]


def test_unknown_links_are_leg_unknown(spark):
    folder = b.write_tables(spark, b.trace(b.BASE_US) + [
        ("magma", "10.9.9.9", b.CLOUDLET, "0", b.BASE_US / 1e6, 0, "1/256", "", None, None, 7, dt.datetime(2023, 3, 2))
    ])
    from hoptrace.plans import segmentation

    rows = segmentation.label_steps(spark, folder).where(F.col("leg") == "unknown").collect()
    assert [(r["src"], r["step"]) for r in rows] == [("10.9.9.9", None)]


def test_exact_quantiles_match_interpolated_percentiles(spark):
    import numpy as np

    from hoptrace.operators.quantiles import exact_quantiles

    rng = random.Random(3)
    rows = [("hot", float(rng.randint(0, 400))) for _ in range(3000)]  # one large group with many ties
    rows += [("small", float(v)) for v in (5, 1, 9, 9)] + [("one", 7.0), ("one", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = {"p25": 0.25, "p50": 0.5, "p99": 0.99}
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", probs, buckets=8).collect()}
    for group in ("hot", "small", "one"):
        vals = np.array([v for g, v in rows if g == group and v is not None])
        assert got[group]["_n"] == len(vals)
        for name, p in probs.items():
            assert abs(got[group][name] - float(np.percentile(vals, p * 100))) < 1e-9


def test_exact_quantiles_join_no_large_group_in_one_task(spark):
    import re

    from hoptrace.operators.quantiles import exact_quantiles

    df = spark.range(1000).selectExpr("id % 2 AS g", "id AS v")
    plan = exact_quantiles(df, ["g"], "v", {"p50": 0.5})._jdf.queryExecution().optimizedPlan().toString()
    joins = re.findall(r"Join .*", plan)
    assert joins and all("_b#" in j or "_share#" in j for j in joins)


def test_row_shift_operators_agree_with_the_segment_legs(spark):
    from hoptrace.operators import windows

    cols = ", ".join(f"s{k} long" for k in range(8))
    times = [b.BASE_US + off for off in b.GOLDEN_OFFSETS_US]
    df = spark.createDataFrame([(7, "725/54530", b.BASE_US, *times)], f"flow long, sequence string, trace_start long, {cols}")
    rows = windows.step_rows(df, list(range(8)))
    rows = rows.withColumn("delta", F.col("t") - F.lag("t").over(windows.trace_window(windows.TRACE_KEY)))
    rows = windows.round_trip(rows, 8)
    rows = windows.step_sum(rows, 7)
    rows = windows.with_trace_size(rows)
    rows = windows.backfill(rows, "rtt")
    got = rows.orderBy("step").collect()
    assert [r["delta"] for r in got][1:] == [20000, 500, 300, 100, 400, 600, 11100]
    assert all(r["rtt"] == 33000 for r in got) and got[-1]["stepsum"] == 33000
    assert all(r["trace_size"] == 8 for r in got)
    filled = windows.forward_fill(rows.withColumn("first_t", F.when(F.col("step") == 0, F.col("t"))), "first_t")
    assert {r["first_t"] for r in filled.collect()} == {b.BASE_US}


def test_group_positions_number_rows_like_row_number(spark):
    from hoptrace.operators.ranking import group_positions

    rng = random.Random(11)
    rows = [("hot", rng.randint(0, 50), rng.randint(0, 3)) for _ in range(500)]
    rows += [("cold", 5, 1), ("cold", 2, 9), ("cold", 2, 9)]
    df = spark.createDataFrame(rows, "g string, a long, b long")
    got = group_positions(df, ["g"], ["a", "b"], partitions=7).collect()
    for group in ("hot", "cold"):
        mine = sorted((r["position"], r["a"], r["b"]) for r in got if r["g"] == group)
        expected = sorted((a, b) for g, a, b in rows if g == group)
        assert [p for p, _, _ in mine] == list(range(1, len(expected) + 1))
        assert [(a, b) for _, a, b in mine] == expected


def test_short_gaps_are_found_across_buckets(spark):
    from hoptrace.operators.sightings import near_predecessor

    # Made-up times of two links around the turn of a second; a null link is one of its own.
    times = {"a": [0, 950_000, 1_040_000, 1_040_000, 2_500_000], "b": [999_999, 1_000_000, 3_000_000], None: [1_999_990, 2_000_010]}
    rows = spark.createDataFrame([(link, t) for link, ts in times.items() for t in ts], "link string, t long")
    found = {(r.link, r.t, r._gap) for r in near_predecessor(rows, ["link"], "t", 100_000).where("_gap < 100000").collect()}
    assert found == {("a", 1_040_000, 90_000), ("a", 1_040_000, 0), ("b", 1_000_000, 1), (None, 2_000_010, 20)}
    assert near_predecessor(rows, ["link"], "t", 100_000).count() == 10
