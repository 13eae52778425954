"""Reports on lost records, slow traces, modem settings and experiment pings, against values worked out by hand."""

from __future__ import annotations

import datetime as dt

import builders as b

from hoptrace.plans import causes
from hoptrace.plans.experiments import capture_vantages, nested_shares

DAY = dt.date(2023, 3, 2)


def slower(start_us: int, seq: int, step: int, by_us: int, src: str = b.UE) -> list:
    """A complete trace in which everything from ``step`` on comes ``by_us`` later."""
    rows = []
    for k, after in enumerate(b.GOLDEN_OFFSETS_US):
        row = list(b.record(k, start_us + after + (by_us if k >= step else 0), seq=seq))
        row[1:3] = [src if a == b.UE else a for a in row[1:3]]
        rows.append(tuple(row))
    return rows


def test_slow_traces_are_blamed_on_one_leg(spark):
    minute = 60_000_000
    rows = [r for i in range(4) for r in b.trace(b.BASE_US + i * minute, seq=i)]
    rows += slower(b.BASE_US + 5 * minute, 5, 3, 50_000) + slower(b.BASE_US + 6 * minute, 6, 3, 40_000) + slower(b.BASE_US + 7 * minute, 7, 1, 20_000)
    found = {r.leg: (r.site, r.traces, r.slow, r.median_excess_ms) for r in causes.slow_trace_causes(spark, b.write_tables(spark, rows)).collect()}
    assert found.pop("epc_cloudlet") == ("lab", 7, 2, 45.0)
    # 53 ms is under twice the usual 33 ms, so the third one isn't slow.
    assert len(found) == 6 and set(found.values()) == {("lab", 7, 0, None)}


def test_each_device_weighs_the_same_under_its_settings(spark):
    second = (2, "002", "b.invalid", "10.0.0.3", "LINUX", "lab", '{"band": "3", "mode": "x"}', None)
    third = (3, "003", "c.invalid", "10.0.0.4", "LINUX", "lab", '{"band": "3"}', None)
    silent = (4, "004", "d.invalid", "10.0.0.5", "LINUX", "lab", '{"band": "7"}', None)
    minute = 60_000_000
    rows = [r for i in range(3) for r in slower(b.BASE_US + i * minute, i, 7, 0, "10.0.0.3")] + slower(b.BASE_US, 50, 7, 10_000, "10.0.0.4")
    folder = b.write_tables(spark, rows, more_devices=(second, third, silent))
    found = {(r.key, r.value): tuple(r)[2:] for r in causes.latency_by_setting(spark, folder).collect()}
    assert found == {("band", "3"): (2, 4, 38.0, 20.0, 16.1), ("mode", "x"): (1, 3, 33.0, 20.0, 11.1)}


def test_captures_split_pings_of_devices_that_share_an_identifier(spark):
    # Made-up sightings: requests at time 0 of each probe's own clock, replies 40, 12, 9 and 1 ms later; the second device's ping lacks its own capture.
    vantages = [("ue", False, 40_000), ("magma", True, 12_000), ("magma", False, 9_000), ("cloudlet", False, 1_000)]
    rows = [("e", probe, tunnelled, kind, 77, "5/1280", sent, clock * 1_000_000 + (0 if kind == 8 else after + extra) + again)
            for sent, extra in ((100, 0), (200, 1_000)) for clock, (probe, tunnelled, after) in enumerate(vantages) for kind in (8, 0)
            for again in (0, 50) if not (sent == 200 and probe == "ue")]
    sightings = spark.createDataFrame(rows, "experiment string, probe string, tunnelled boolean, icmp_type int, icmp_id int, sequence string, payload_us long, ts_us long")
    found = {r.payload_us: tuple(r)[4:] for r in nested_shares(capture_vantages(sightings)).collect()}
    assert found == {100: (28.0, 3.0, 8.0, 1.0), 200: (None, 3.0, 8.0, 2.0)}


def test_busy_and_other_devices_have_exact_medians(spark):
    rows = [("busy", v, 2 * v) for v in (1, 2, 4, 9, 10, 30)] + [("quiet", v, None) for v in (3, 8)]
    segments = spark.createDataFrame(rows, "ue_addr string, rtt long, leg long")
    for most in (1, 3, 100):
        found = {r["ue_addr"]: (r["m_rtt"], r["m_leg"]) for r in causes.device_medians(segments, ["rtt", "leg"], most).collect()}
        assert found == {"busy": (6.5, 13.0), "quiet": (5.5, None)}
