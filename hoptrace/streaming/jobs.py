"""Structured Streaming versions of the ingest, segmentation and dashboard jobs.

Every query writes through a file sink with a checkpoint, so a stopped or
failed query resumes where it left off with each output row written exactly
once. Stateful steps are bounded by event-time watermarks.

Segmentation runs as a chain of queries:

1. ``late records``: rows stored more than ``late_after`` after capture never
   count, nor do rows captured well after they were stored (a broken clock) or
   without a capture time; they go to a quarantine table with the reason. They
   are taken out before the watermark, so one of them can't end other traces.
2. ``traces``: the other rows are labelled with the path, summed up in the task
   that reads them (see ``partial_traces``) and grouped per (flow, sequence) into session windows (gap 5 s, the same rule as the batch
   job). An open trace holds one time for each step, so repeats are dropped
   on arrival and need no state of their own. A trace is emitted once the
   watermark passes its end, so it can no longer change.
3. ``segments``: complete traces get the device clock offset of their hour
   and are appended to the segments table; incomplete ones go to quarantine
   with their missing steps.

With a stream of clock lines, offsets are those known when a trace is emitted:
``SETTLED_US`` after its last sighting, when it can no longer change. The log of
samples keeps every reading with its arrival, and the trace stream waits for
the log to pass that time. So neither batches nor restarts change a segment.

The watermark delay exceeds ``late_after`` plus the largest device clock
lead, so no on-time row is ever dropped as late by the watermark.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hoptrace.functions.timefns import epoch_to_us
from hoptrace.operators import segments as seg
from hoptrace.operators.offsets import with_hourly_offset, with_known_offset
from hoptrace.operators.labeling import label_steps
from hoptrace.operators.sessions import TRACE_GAP_US
from hoptrace.operators.topology import Topology
from hoptrace.sources import captures as cap
from hoptrace.sources.clocklogs import latest_per_second, parse_clock_lines
from hoptrace.sources.tables import PROBE_RECORD_COLUMNS
from hoptrace.streaming.partial_traces import partial_traces

LATE_AFTER_US = 10 * 60 * 1_000_000
EARLY_BY_US = 30 * 1_000_000  # device clocks may be this far ahead of the store's
SETTLED_US = 605 * 1_000_000  # the lateness bound and the gap that ends a trace
CLOCK_DELAY = "10 minutes"
WATERMARK = "11 minutes"
DEDUP_WATERMARK = "1 minute"
LIVE_WINDOW = "5 minutes"


def run(df: DataFrame, path: str, checkpoint: str, partition_by: list[str] | None = None,
        available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start ``df`` into a Parquet file sink (exactly-once) with its checkpoint."""
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start(path)


def with_event_time(records: DataFrame) -> DataFrame:
    """Add an event-time column of ``t`` (µs), bounded by the segmentation watermark."""
    return records.withColumn("event_ts", F.timestamp_micros("t")).withWatermark("event_ts", WATERMARK)


def time_fault(late_after_us: int = LATE_AFTER_US) -> Column:
    """Why a record with capture time ``t`` never counts: ``no_time``, ``late`` or ``future``; NULL if it does."""
    delay = F.unix_micros("written_at") - F.col("t")
    return (F.when(F.col("t").isNull() | F.col("written_at").isNull(), "no_time")
            .when(delay > late_after_us, "late").when(delay < -EARLY_BY_US, "future"))


def late_records(records: DataFrame, late_after_us: int = LATE_AFTER_US) -> DataFrame:
    """Quarantine rows: records whose capture time rules them out, with the reason."""
    reason = records.withColumn("t", epoch_to_us("epoch")).withColumn("reason", time_fault(late_after_us))
    return reason.where(F.col("reason").isNotNull()).select(*PROBE_RECORD_COLUMNS, "reason")


def trace_stream(records: DataFrame, path_steps: DataFrame, roles: DataFrame, topo: Topology,
                 late_after_us: int = LATE_AFTER_US, clock_log: DataFrame | None = None) -> DataFrame:
    """On-time, de-duplicated, labelled sightings grouped into gap-separated traces (one row per trace).

    ``emit_us`` is the time from which the trace can't change. With the stream
    of ``clock_log``, a trace also waits until the log has passed that time.
    """
    on_time = records.withColumn("t", epoch_to_us("epoch")).where(time_fault(late_after_us).isNull())
    labelled = label_steps(on_time.select("probe", "src", "dst", "flow", "sequence", "t"), path_steps, roles)
    parts = with_event_time(partial_traces(labelled, topo, TRACE_GAP_US))
    # The condition is also on the event time, so rows are dropped after they moved the watermark, not before.
    parts = parts.where(F.col("on_path") | (F.unix_micros("event_ts") < F.lit(-2**62)))
    if clock_log is not None:
        parts = parts.unionByName(clock_progress(clock_log, parts))
    first = topo.step_column(topo.first.step)
    # Each of these is a smallest, largest or any value, so a repeated sighting is dropped where it meets its trace.
    aggs = [F.min(topo.step_column(s)).alias(topo.step_column(s)) for s in topo.step_ids]
    aggs.append(F.min(F.when(F.col(first).isNotNull(), F.struct(first, "ue_addr"))).alias("_first"))
    aggs += [F.min("t").alias("trace_start"), (F.max("last_t") + SETTLED_US).alias("emit_us")]
    aggs += [F.bool_or(f"_seen{i}").alias(f"_seen{i}") for i, _ in enumerate(topo.probes)]
    # A part lasts from its first sighting until a gap after its last one. Without the default, Spark sees that rows
    # of the clock log can't have a session and leaves out their watermark with them.
    open_us = F.coalesce(F.col("last_t") - F.col("t"), F.lit(0)) + TRACE_GAP_US
    session = F.session_window("event_ts", F.make_interval(secs=(open_us / F.lit(1_000_000)).cast("decimal(18,6)")))
    grouped = parts.groupBy("flow", "sequence", session.alias("session")).agg(*aggs)
    seen = F.array_compact(F.array(*[F.when(F.col(f"_seen{i}"), F.lit(p)) for i, p in enumerate(topo.probes)]))
    return grouped.select(
        "flow", "sequence", "trace_start", *[topo.step_column(s) for s in topo.step_ids],
        F.col("_first.ue_addr").alias("ue_addr"), seen.alias("probes_seen"), "emit_us",
    )


def clock_progress(clock_log: DataFrame, sightings: DataFrame) -> DataFrame:
    """No rows of the form of ``sightings``, but a watermark that follows the arrival of clock samples.

    A stream closes a trace only once the slowest of its watermarks has passed.
    """
    arrived = clock_log.select(F.col("received_at").alias("event_ts")).withWatermark("event_ts", CLOCK_DELAY)
    # The condition is on the event time, so rows are dropped after they moved the watermark, not before.
    none = arrived.where(F.unix_micros("event_ts") < F.lit(-2**62))
    return none.select(*[("event_ts" if f.name == "event_ts" else F.lit(None).cast(f.dataType).alias(f.name)) for f in sightings.schema])


def settled_segments(traces: DataFrame, clock_log: DataFrame, devices: DataFrame, topo: Topology) -> DataFrame:
    """Complete traces as segment rows, each with its device's offset as known at ``emit_us``."""
    rows = with_known_offset(seg.segment_rows(traces, topo, "emit_us"), clock_log, devices)
    return seg.adjust_legs(rows, topo).select(*seg.segment_columns(topo))


def segments_from_traces(traces: DataFrame, hour_offsets: DataFrame, devices: DataFrame, topo: Topology) -> DataFrame:
    """Complete traces as segment rows with the offset of their start hour (0 without samples, NULL without one that hour)."""
    rows = with_hourly_offset(seg.segment_rows(traces, topo), hour_offsets)
    return seg.adjust_legs(rows, topo).select(*seg.segment_columns(topo))


def incomplete_traces(traces: DataFrame, topo: Topology) -> DataFrame:
    """Quarantine rows for traces that closed without every step."""
    return seg.rejected_traces(traces, topo)


def dedup_records(records: DataFrame, delay: str = DEDUP_WATERMARK) -> DataFrame:
    """Each distinct record once; state is kept only for ``delay`` behind the newest store time."""
    return records.withWatermark("written_at", delay).dropDuplicatesWithinWatermark(PROBE_RECORD_COLUMNS)


def capture_records(frames: DataFrame, endpoints: DataFrame, devices: DataFrame) -> DataFrame:
    """ICMP sighting records of newly arriving frames (stateless, so restarts neither lose nor repeat)."""
    return cap.icmp_records(frames, endpoints, devices)


def offset_samples(lines: DataFrame) -> DataFrame:
    """Parsed clock samples of arriving lines, with their date for partitioning the offset log."""
    return parse_clock_lines(lines).withColumn("date", F.to_date("ts"))


def current_offsets(log: DataFrame) -> DataFrame:
    """The offset table as of now: per (host, second) the sample received last (upsert by key)."""
    return latest_per_second(log).select("host", "ts", "ostype", "ntpserver", "offset_us", "offset2_us", "error_us")


def run_upserts(df: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                processing_time: str = "5 seconds", finish: Callable[[DataFrame], DataFrame] | None = None) -> StreamingQuery:
    """Start a query whose new or changed rows land in ``path/batch_id=<n>`` per micro-batch.

    A replayed batch rewrites its own folder, so the log holds each batch
    once; ``latest_rows`` reads the current value of every key from it.
    ``finish`` is applied to each micro-batch before it is written; tables that
    it reads are read anew each time.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        (finish(batch) if finish else batch).write.mode("overwrite").parquet(os.path.join(path, f"batch_id={batch_id}"))

    writer = df.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def latest_rows(log: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the row of the highest batch id in an upsert log."""
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    return log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v")).select(*keys, "_v.*")


def live_stats(segments: DataFrame, window: str = LIVE_WINDOW, watermark: str = "2 hours") -> DataFrame:
    """Per window of start: trace count and medians of round trip and adjusted radio legs (ms)."""
    s = segments.withColumn("start_ts", F.timestamp_micros("start")).withWatermark("start_ts", watermark)

    def ms(c: str) -> Column:
        return F.col(c) / F.lit(1000.0)

    return s.groupBy(F.window("start_ts", window).alias("w")).agg(
        F.count(F.lit(1)).alias("traces"),
        F.median(ms("rtt")).alias("median_rtt_ms"),
        F.median(ms("ue_xran_adjust")).alias("median_up_ms"),
        F.median(ms("xran_ue_adjust")).alias("median_down_ms"),
    ).select(F.col("w.start").alias("window_start"), "traces", "median_rtt_ms", "median_up_ms", "median_down_ms")


def paths(root: str) -> dict[str, str]:
    """Table and checkpoint folders of one streaming deployment below ``root``."""
    names = ["traces", "segments", "quarantine_late", "quarantine_incomplete", "records", "offset_log", "live"]
    out = {n: os.path.join(root, n) for n in names}
    out.update({f"{n}_checkpoint": os.path.join(root, "_checkpoints", n) for n in names})
    return out


def start_segmentation_streams(spark, records_dir: str, data_dir: str, root: str,
                               trigger: str = "5 seconds", clock_dir: str | None = None) -> list[StreamingQuery]:
    """Start the segmentation chain on a folder of arriving probe-record files.

    ``records_dir`` receives Parquet files of probe records; the path,
    endpoints and devices are read from ``data_dir``. With ``clock_dir``, clock
    lines arrive there in the same way, the offset log is kept current from
    them, and each trace takes the offset known when it is emitted. Without it,
    the clock lines of ``data_dir`` are read anew for every batch of traces.
    Tables and checkpoints go below ``root`` (see ``paths``). Returns the
    running queries, each of which can be stopped and restarted from its
    checkpoint: quarantine by capture time, traces, segments, incomplete
    traces, live statistics, and the offset log.
    """
    from hoptrace.operators.labeling import address_roles
    from hoptrace.operators.offsets import hourly_offsets
    from hoptrace.sources.clocklogs import parse_clock_offsets
    from hoptrace.sources.tables import as_instants, read_table, SCHEMAS

    p = paths(root)

    def table(reader, name: str, folder: str, stored: str) -> DataFrame:
        return as_instants(reader.schema(SCHEMAS[name]).parquet(folder), [stored])

    def start(df: DataFrame, name: str, *partition_by: str) -> StreamingQuery:
        return run(df, p[name], p[f"{name}_checkpoint"], list(partition_by), available_now=False, processing_time=trigger)

    path_steps, devices = read_table(spark, data_dir, "path_steps"), read_table(spark, data_dir, "devices")
    roles = address_roles(read_table(spark, data_dir, "endpoints"), devices)
    topo = Topology.from_table(path_steps)
    records = table(spark.readStream, "probe_records", records_dir, "written_at")
    queries, log_stream, log_schema = [start(late_records(records), "quarantine_late")], None, None
    if clock_dir:
        samples = offset_samples(table(spark.readStream, "clock_lines", clock_dir, "received_at"))
        queries.append(start(samples, "offset_log", "date"))
        log_schema = samples.schema
        log_stream = spark.readStream.schema(log_schema).parquet(p["offset_log"])
    traces = trace_stream(records, path_steps, roles, topo, clock_log=log_stream)
    queries.append(start(traces, "traces"))

    def finished(batch: DataFrame) -> DataFrame:
        session = batch.sparkSession
        if clock_dir:
            return settled_segments(batch, session.read.schema(log_schema).parquet(p["offset_log"]), devices, topo)
        lines = read_table(session, data_dir, "clock_lines")
        return segments_from_traces(batch, hourly_offsets(parse_clock_offsets(lines), devices), devices, topo)

    closed = spark.readStream.schema(traces.schema).parquet(p["traces"])
    queries.append(run_upserts(closed, p["segments"], p["segments_checkpoint"], available_now=False, processing_time=trigger, finish=finished))
    queries.append(start(incomplete_traces(closed, topo), "quarantine_incomplete"))
    segment_schema = segments_from_traces(spark.createDataFrame([], traces.schema), spark.createDataFrame([], "ue_addr string, hour long, offset double"), devices, topo).schema
    segments = spark.readStream.schema(segment_schema).parquet(os.path.join(p["segments"], "batch_id=*"))
    queries.append(run_upserts(live_stats(segments), p["live"], p["live_checkpoint"], available_now=False, processing_time=trigger))
    return queries
