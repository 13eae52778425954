"""The running segmentation streams on folders of arriving files."""

from __future__ import annotations

import datetime as dt
import glob
import tempfile
import time

import builders as b

from hoptrace.functions.timefns import epoch_to_us
from hoptrace.operators.labeling import address_roles, label_steps
from hoptrace.operators.offsets import with_known_offset
from hoptrace.operators.sessions import TRACE_GAP_US
from hoptrace.operators.topology import Topology
from hoptrace.sources.tables import SCHEMAS, as_instants, read_table
from hoptrace.streaming import jobs
from hoptrace.streaming.partial_traces import partial_traces

START = dt.datetime(2023, 3, 2, 14, 14, 19)


def arriving(rows: list, after_s: float = 1) -> list:
    """The records, stored ``after_s`` seconds after their capture."""
    return [(*r[:-1], dt.datetime.fromtimestamp(r[4] + after_s, dt.timezone.utc).replace(tzinfo=None)) for r in rows]


def sample(offset: str, received: dt.datetime, line_no: int = 1) -> tuple:
    """A clock line (made up for the test) for 14:14:20."""
    return ("ue-test.invalid", "LINUX", "ntp.invalid", "f.log", dt.date(2023, 3, 2), line_no,
            b.chrony_line("2023-03-02T14:14:20+00:00", offset), received)


def add(spark, name: str, rows: list, folder: str) -> None:
    spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("append").parquet(folder)


def wait_for_segments(spark, root: str, queries: list, n: int) -> list:
    segments, until = [], time.monotonic() + 150
    while len(segments) < n and time.monotonic() < until and all(q.isActive for q in queries):
        time.sleep(2)
        if glob.glob(f"{root}/segments/batch_id=*/_SUCCESS"):
            segments = spark.read.parquet(f"{root}/segments").orderBy("start").collect()
    return segments


def test_clock_samples_that_arrive_after_the_start_are_used(spark):
    folder = b.write_tables(spark, [])
    records, root = (tempfile.mkdtemp(prefix="hoptrace-live-", dir="/tmp") for _ in range(2))
    queries = jobs.start_segmentation_streams(spark, records, folder, root, trigger="1 second")
    try:
        add(spark, "clock_lines", [sample("+2.0ms", START)], f"{folder}/clock_lines.parquet")
        # The second trace, an hour later, lets the first one end.
        for start in (b.BASE_US, b.BASE_US + 3_600_000_000):
            add(spark, "probe_records", arriving(b.trace(start)), records)
        segments = wait_for_segments(spark, root, queries, 1)
        assert [(r["start"], r["offset"], r["ue_xran_adjust"]) for r in segments] == [(b.BASE_US, 2000.0, 18000.0)]
    finally:
        for q in queries:
            q.stop()


def test_a_broken_capture_time_ends_no_trace_and_offsets_are_those_of_emission(spark):
    folder = b.write_tables(spark, [])
    records, clock, root = (tempfile.mkdtemp(prefix="hoptrace-live-", dir="/tmp") for _ in range(3))
    queries = jobs.start_segmentation_streams(spark, records, folder, root, trigger="1 second", clock_dir=clock)
    try:
        first, second = b.trace(b.BASE_US), b.trace(b.BASE_US + 60_000_000, seq=726)
        tomorrow = arriving([b.record(0, b.BASE_US + 86_400_000_000, seq=9)], after_s=-86_400)
        late = arriving([b.record(0, b.BASE_US, seq=10)], after_s=700)
        add(spark, "probe_records", arriving(first) + tomorrow, records)
        add(spark, "probe_records", arriving(second) + late, records)
        # The second reading replaces the first one after both traces were settled.
        add(spark, "clock_lines", [sample("+2.0ms", START), sample("+9.0ms", START + dt.timedelta(minutes=20), 2)], clock)
        add(spark, "probe_records", arriving(b.trace(b.BASE_US + 3_600_000_000, seq=727)), records)
        segments = wait_for_segments(spark, root, queries, 2)
        assert [(r["start"], r["offset"]) for r in segments] == [(b.BASE_US, 2000.0), (b.BASE_US + 60_000_000, 2000.0)]
        assert {(r["sequence"].split("/")[0], r["reason"]) for r in spark.read.parquet(f"{root}/quarantine_late").collect()} == {("9", "future"), ("10", "late")}
    finally:
        for q in queries:
            q.stop()


def test_repeated_sightings_take_no_room_in_the_state(spark):
    data = b.write_tables(spark, [])
    records, root = (tempfile.mkdtemp(prefix="hoptrace-live-", dir="/tmp") for _ in range(2))
    devices, path_steps = read_table(spark, data, "devices"), read_table(spark, data, "path_steps")
    stream = as_instants(spark.readStream.schema(SCHEMAS["probe_records"]).option("maxFilesPerTrigger", 1).parquet(records), ["written_at"])
    roles = address_roles(read_table(spark, data, "endpoints"), devices)
    traces = jobs.trace_stream(stream, path_steps, roles, Topology.from_table(path_steps))
    whole = arriving(b.trace(b.BASE_US))
    for rows in (whole + whole[2:5], whole, arriving(b.trace(b.BASE_US + 3_600_000_000, seq=9))):
        add(spark, "probe_records", rows, records)
    query = jobs.run(traces, f"{root}/traces", f"{root}/checkpoint")
    query.awaitTermination()
    held = [sum(o["numRowsTotal"] for o in p["stateOperators"]) for p in query.recentProgress]
    assert max(held) <= 2  # one row for each open trace, whatever was reported twice
    found = spark.read.parquet(f"{root}/traces").collect()
    assert [(r.trace_start, r.ue_addr, r.s3 - r.s0, r.probes_seen) for r in found] == [(b.BASE_US, b.UE, 20800, ["cloudlet", "magma", "ue"])]


def test_sightings_of_a_trace_leave_their_task_as_one_row(spark):
    data = b.write_tables(spark, [])
    devices, path_steps = read_table(spark, data, "devices"), read_table(spark, data, "path_steps")
    roles, topo = address_roles(read_table(spark, data, "endpoints"), devices), Topology.from_table(path_steps)
    # The second trace has the same key and runs across a limit of the spans by which sightings are summed up.
    limit = (b.BASE_US // TRACE_GAP_US + 12) * TRACE_GAP_US
    first, second = b.trace(b.BASE_US), b.trace(limit - 20_000)
    add(spark, "probe_records", arriving(first + first[2:5] + second), f"{data}/more")
    records = as_instants(spark.read.parquet(f"{data}/more"), ["written_at"])
    rows = partial_traces(label_steps(records.withColumn("t", epoch_to_us("epoch")), path_steps, roles), topo, TRACE_GAP_US).orderBy("on_path", "t").collect()
    assert [r.on_path for r in rows] == [False, True, True, True]
    assert rows[0].t == max(r.last_t for r in rows[1:])
    assert (rows[1].t, rows[1].ue_addr, rows[1].s3 - rows[1].s0) == (b.BASE_US, b.UE, 20800)
    traces = jobs.trace_stream(records, path_steps, roles, topo).orderBy("trace_start").collect()
    assert [(r.trace_start, r.ue_addr, r.s7 - r.s0) for r in traces] == [(t, b.UE, rows[1].s7 - rows[1].s0) for t in (b.BASE_US, limit - 20_000)]


def test_offsets_follow_the_log_as_it_stood(spark):
    log = spark.createDataFrame([
        # host, second, offset, arrival, line: the reading of 14:14:20 is replaced at minute 20.
        ("ue-test.invalid", START, 1000.0, START + dt.timedelta(minutes=1), 1),
        ("ue-test.invalid", START + dt.timedelta(seconds=1), 3000.0, START + dt.timedelta(minutes=10), 2),
        ("ue-test.invalid", START, 7000.0, START + dt.timedelta(minutes=20), 3),
    ], "host string, ts timestamp, offset_us double, received_at timestamp, line_no long")
    devices = spark.createDataFrame([(1, "ue-test.invalid", b.UE), (2, "silent.invalid", "10.9.9.9")], "device_id long, host string, ue_addr string")
    minutes = [(b.UE, 0, 0), (b.UE, 0, 5), (b.UE, 0, 10), (b.UE, 0, 25), (b.UE, 60, 70), ("10.9.9.9", 0, 25)]
    rows = spark.createDataFrame([(a, b.BASE_US + s * 60_000_000, b.BASE_US + e * 60_000_000) for a, s, e in minutes], "ue_addr string, start long, emit_us long")
    found = {(r.ue_addr, (r.start - b.BASE_US) // 60_000_000, (r.emit_us - b.BASE_US) // 60_000_000): r.offset for r in with_known_offset(rows, log, devices).collect()}
    assert found == dict(zip(minutes, [0.0, 1000.0, 2000.0, 5000.0, None, 0.0], strict=True))
