"""Ping sessions, clock errors, the discovered path, experiment effects and exported points, against values worked out by hand."""

from __future__ import annotations

import datetime as dt
import tempfile

import builders as b
import pytest

from hoptrace.plans import pings
from hoptrace.plans.experiments import share_effects
from hoptrace.plans.points import export_dashboard_points
from hoptrace.sources.points import latest_export, read_points, write_points

MINUTE = 60_000_000


def test_an_outage_may_cross_hours(spark):
    # Made-up pings every 20 minutes, three to an hour: answered in 10 and 16 ms, five lost in a row, answered in 12 ms; then a new session.
    rtts = [10_000, None, 16_000, None, None, None, None, None, 12_000]
    rows = [(1, f"{i}/0", 20 * MINUTE * i, rtt) for i, rtt in enumerate(rtts)] + [(1, "9/0", 20 * MINUTE * 8 + 30 * MINUTE + 1, None), (2, "1/0", 5, 7_000)]
    found = {tuple(r) for r in pings.judge_sessions(spark.createDataFrame(rows, "flow long, sequence string, t long, rtt long")).collect()}
    assert found == {(1, 0, 9, 3, 5, 12.0, 5.0), (1, 190 * MINUTE + 1, 1, 0, 1, None, None), (2, 5, 1, 1, 0, 7.0, None)}


def test_a_ping_counts_as_answered_without_the_core(spark):
    rows = b.trace(b.BASE_US) + b.trace(b.BASE_US + MINUTE, seq=2, skip=(2, 3, 4)) + b.trace(b.BASE_US + 2 * MINUTE, seq=3, skip=(7,)) + b.trace(b.BASE_US + 3 * MINUTE, seq=4, skip=(0,))
    found = [tuple(r) for r in pings.session_quality(spark, b.write_tables(spark, rows + rows[:3])).collect()]
    assert found == [(7, b.BASE_US, 3, 2, 1, 33.0, 0.0)]


def test_fastest_legs_show_the_clock_error(spark):
    hour = b.BASE_US - b.BASE_US % (60 * MINUTE)
    start = dt.datetime.fromtimestamp(hour / 1e6, dt.timezone.utc)
    lines = [("ue-test.invalid", "LINUX", "ntp", "f", start.date(), i, b.chrony_line(f"{start:%Y-%m-%dT%H}:10:0{i}+00:00", o), start) for i, o in enumerate(("4000us", "5000us"))]
    rows = b.trace(b.BASE_US) + b.trace(hour + 61 * MINUTE, seq=2)
    found = {r.hour.replace(tzinfo=dt.timezone.utc): tuple(r)[2:] for r in pings.ping_clock_offsets(spark, b.write_tables(spark, rows, lines)).collect()}
    # Up 20 ms, down 11.1 ms.
    assert found == {start: (1, 4450.0, 4500.0), start + dt.timedelta(hours=1): (1, 4450.0, None)}


def test_the_path_is_found_without_its_description(spark):
    off_path = ("ue", b.UE, "10.9.9.9", *b.record(0, b.BASE_US + 100)[3:])
    rows = [r for i in range(4) for r in b.trace(b.BASE_US + i * MINUTE, seq=i, skip=(3,) if i == 2 else ())] + [b.record(0, b.BASE_US + 50, seq=0)]
    found = {tuple(r)[:3]: (r.traces, r.position) for r in pings.discover_path(spark, b.write_tables(spark, [*rows, off_path])).collect()}
    assert found.pop(("ue", "UE", "OTHER")) == (1, 0)
    assert found == {step[:3]: (3 if step[3] == 3 else 4, step[3]) for step in b.PATH}


def test_effects_equal_a_comparison_of_all_pairs(spark):
    # Made-up shares; the third experiment lacks device times.
    values = {"a": [1.0, 2.0, 2.0, 9.5], "b": [2.0, 3.0, -1.0], "c": [None, None]}
    rows = [(e, v, v, 5.0, None) for e, vs in values.items() for v in vs]
    found = {(r.experiment, r.share): tuple(r)[2:] for r in share_effects(
        spark.createDataFrame(rows, "experiment string, device_share double, xran_share double, epc_share double, cloudlet_rtt double")).collect()}
    wins = sum((x > y) + 0.5 * (x == y) for x in values["a"] for y in values["b"]) / 12
    assert found["a", "device_share"] == (4, 2.0, pytest.approx(wins)) and found["b", "xran_share"] == (3, 2.0, pytest.approx(1 - wins))
    assert found["c", "device_share"] == (0, None, None) and found["c", "epc_share"] == (2, 5.0, 0.5) and found["a", "cloudlet_rtt"] == (0, None, None)
    assert len(found) == 12


def test_points_survive_the_text_format(spark):
    # Made-up tags with every sign that the format escapes, and numbers that are easily written with an exponent.
    rows = [(1, "a, b=c", 5, 1e-9, 1677766459.123457), (2, "x\\y", -6, 0.0, None), (3, "725/54530", 7, -0.1 / 3, 100.0), (None, None, 8, None, 2e-5)]
    points = spark.createDataFrame(rows, "flow long, sequence string, time long, a double, b double")
    folder = tempfile.mkdtemp(prefix="hoptrace-test-", dir="/tmp")
    first = write_points(points, folder, "m", ["flow", "sequence"], ["a", "b"], "time")
    again = write_points(points.where("flow = 3"), folder, "m", ["flow", "sequence"], ["a", "b"], "time")
    tags = {"flow": "long", "sequence": "string"}
    assert {tuple(r) for r in read_points(spark, first, tags, ["a", "b"], "time").collect()} == set(rows)
    assert latest_export(spark, folder).endswith(again) and latest_export(spark, tempfile.mkdtemp(dir="/tmp")) is None
    assert {r.value for r in spark.read.text(again).collect()} == {"m,flow=3,sequence=725/54530 a=-0.03333333333333333,b=100 7"}


def test_segments_are_exported_in_seconds(spark):
    point = export_dashboard_points(spark, b.write_tables(spark, b.trace(b.BASE_US))).collect()[0]
    assert (point.flow, point.sequence, point.time, point.start) == (7, b.trace(b.BASE_US)[0][6], b.BASE_US, b.BASE_US / 1e6)
    assert (point.rtt, point.ue_xran, point.offset, point.xran_ue_adjust) == (0.033, 0.02, 0.0, 0.0111)
