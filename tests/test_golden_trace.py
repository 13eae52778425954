"""Hand-computed traces through the segmentation jobs."""

from __future__ import annotations

import datetime as dt

import builders as b

from hoptrace.plans import segmentation
from hoptrace.sources.tables import SCHEMAS


def _clock_rows(start_us: int, offsets: list[tuple[int, str]]) -> list:
    rows = []
    for i, (delta_s, off) in enumerate(offsets, start=1):
        ts = dt.datetime.fromtimestamp(start_us / 1e6 + delta_s, dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S+00:00")
        rows.append(("ue-test.invalid", "LINUX", "ntp.invalid", "f.log", dt.date(2023, 3, 2), i,
                     b.chrony_line(ts, off), dt.datetime(2023, 3, 2, 15, 0, i)))
    return rows


def test_golden_trace_legs_offset_and_adjusted_legs(spark):
    second = b.BASE_US + 10_000_000
    records = b.trace(b.BASE_US) + b.trace(second, seq=726)
    clock = _clock_rows(b.BASE_US, [(0, "+1000us"), (5, "+2.0ms"), (10, "+0.006s")])
    folder = b.write_tables(spark, records, clock)
    rows = {r["sequence"]: r for r in segmentation.segment_latency(spark, folder).collect()}
    r = rows["725/54530"]
    assert (r["ue_xran"], r["xran_epc"], r["epc_cloudlet"], r["cloudlet_proc"]) == (20000, 500, 300, 100)
    assert (r["cloudlet_epc"], r["epc_xran"], r["xran_ue"], r["rtt"]) == (400, 600, 11100, 33000)
    assert r["start"] == b.BASE_US and r["ue_addr"] == b.UE
    assert r["offset"] == 2000.0
    assert (r["ue_xran_adjust"], r["xran_ue_adjust"]) == (18000.0, 13100.0)
    legs = ["ue_xran", "xran_epc", "epc_cloudlet", "cloudlet_proc", "cloudlet_epc", "epc_xran", "xran_ue"]
    for row in rows.values():
        assert sum(row[leg] for leg in legs) == row["rtt"]


def test_repeats_loss_reuse_and_missing_offsets(spark):
    late_dup = [b.record(1, b.BASE_US + 20050)]
    reused = b.trace(b.BASE_US + 19 * 3600 * 1_000_000)
    other_flow = b.trace(b.BASE_US, flow=8)
    lost = b.trace(b.BASE_US + 100_000_000, seq=900, skip=(5,))
    unknown_hop = b.trace(b.BASE_US + 200_000_000, seq=901, skip=(5,),
                          extra=[("magma", "10.9.9.9", b.CLOUDLET, "0", (b.BASE_US + 200_021_300) / 1e6, 0,
                                  "901/33795", "", None, None, 7, dt.datetime(2023, 3, 2))])
    no_edge = b.trace(b.BASE_US + 300_000_000, seq=902, skip=(3, 4))
    folder = b.write_tables(spark, b.trace(b.BASE_US) + late_dup + reused + other_flow + lost + unknown_hop + no_edge)
    segs = segmentation.segment_latency(spark, folder).collect()
    key = sorted((r["flow"], r["sequence"], r["start"]) for r in segs)
    assert key == sorted([(7, "725/54530", b.BASE_US), (7, "725/54530", b.BASE_US + 19 * 3600 * 1_000_000),
                          (8, "725/54530", b.BASE_US)])
    first = next(r for r in segs if r["flow"] == 7 and r["start"] == b.BASE_US)
    assert first["ue_xran"] == 20000
    assert all(r["offset"] == 0.0 for r in segs)
    rejected = {r["sequence"]: (r["missing_steps"], r["reason"]) for r in segmentation.rejected_traces(spark, folder).collect()}
    assert rejected == {"900/33795": ([5], "missing_step"), "901/34051": ([5], "missing_step"),
                        "902/34307": ([3, 4], "missing_probe")}


def test_no_offset_sample_in_range_keeps_row_with_null_adjustment(spark):
    clock = _clock_rows(b.BASE_US, [(3600, "+1000us")])
    folder = b.write_tables(spark, b.trace(b.BASE_US), clock)
    (row,) = segmentation.segment_latency(spark, folder).collect()
    assert row["offset"] is None and row["ue_xran_adjust"] is None and row["ue_xran"] == 20000


def test_device_clock_ahead_gives_negative_leg_and_same_rtt(spark):
    ahead = 25_000
    rows = [b.record(k, b.BASE_US + off + (ahead if k in (0, 7) else 0))
            for k, off in enumerate(b.GOLDEN_OFFSETS_US)]
    folder = b.write_tables(spark, rows)
    (row,) = segmentation.segment_latency(spark, folder).collect()
    assert row["ue_xran"] == -5000 and row["rtt"] == 33000


def test_offset_scopes(spark):
    from hoptrace.operators import offsets, segments
    from hoptrace.plans.context import context

    second = b.BASE_US + 10_000_000
    clock = _clock_rows(b.BASE_US, [(0, "+1000us"), (5, "+2.0ms"), (10, "+0.006s"), (7200, "+9ms")])
    folder = b.write_tables(spark, b.trace(b.BASE_US) + b.trace(second, seq=726), clock)
    ctx = context(spark, folder)
    rows = segments.segment_rows(segments.trace_step_times(ctx.sightings(), ctx.topology), ctx.topology)
    by_scope = {}
    for scope in ("range", "bucket", "global"):
        got = offsets.attach_offset(rows, ctx.tables.devices, ctx.offsets, ctx.topology, scope).collect()
        by_scope[scope] = sorted((r["offset"], r["ue_xran_adjust"]) for r in got)
    assert by_scope["range"] == [(2000.0, 18000.0), (2000.0, 18000.0)]
    assert by_scope["global"] == by_scope["range"]
    assert by_scope["bucket"] == [(2000.0, 18000.0), (2000.0, 18000.0)]


def test_new_records_count_at_once_and_a_bad_capture_time_spoils_only_its_row(spark):
    folder = b.write_tables(spark, b.trace(b.BASE_US))
    url = f"file://{folder}"
    assert segmentation.segment_latency(spark, url).count() == 1
    bad = list(b.record(1, b.BASE_US, seq=727))
    bad[4] = float("nan")
    more = spark.createDataFrame([*b.trace(b.BASE_US + 10_000_000, seq=726), tuple(bad)], SCHEMAS["probe_records"])
    more.write.mode("append").parquet(f"{url}/probe_records.parquet")
    assert segmentation.segment_latency(spark, url).count() == 2
