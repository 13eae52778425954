"""Segmentation jobs: from probe records to per-hop delays.

Each function takes a session and a folder of tables and returns a lazy
DataFrame; nothing is collected. The plan is: scan probe records (only the
columns needed), label with a broadcast role and step table, then one
aggregation per key and session window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoptrace.operators import segments as seg
from hoptrace.operators.common import materialize
from hoptrace.operators.labeling import label_steps as _label_steps
from hoptrace.operators.labeling import labelled_sightings
from hoptrace.operators.sessions import aggregate_traces
from hoptrace.plans.context import context, written_before, written_once

STORED_CUTOFF = "2026-03-09 00:00:00"


def label_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every probe record with its address roles and path step (leg 'unknown' when off the path)."""
    ctx = context(spark, data_dir)
    recs = ctx.records.select("probe", "src", "dst", "flow", "sequence", "epoch")
    return _label_steps(recs, ctx.tables.path_steps, ctx.roles).select(
        "probe", "src", "dst", "flow", "sequence", "epoch", "src_role", "dst_role", "step", "direction", "leg"
    )


def trace_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace identity of every labelled sighting: (flow, sequence, trace_start)."""
    return context(spark, data_dir).traced_sightings().select("flow", "sequence", "step", "t", "trace_start")


SEGMENT_INPUTS = ["probe_records", "path_steps", "endpoints", "devices", "clock_lines"]


def _once(ctx, what: str, build) -> DataFrame:
    return written_once(ctx, what, SEGMENT_INPUTS, build)


def step_times_of(ctx) -> DataFrame:
    """Per trace of all stored records: earliest time per step, device address, probes seen."""
    return _once(ctx, "step_times", lambda: seg.trace_step_times(ctx.sightings(), ctx.topology))


def segments_of(ctx, records: DataFrame | None = None) -> DataFrame:
    """Segment rows of ``records`` (default: all stored records, computed once per session and input version)."""
    if records is not None:
        return seg.segment_latency(ctx.sightings(records), ctx.topology, ctx.tables.devices, ctx.offsets)
    return _once(ctx, "segments", lambda: seg.segments_from_step_times(
        step_times_of(ctx), ctx.topology, ctx.tables.devices, ctx.offsets, written=True))


def segment_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per complete trace: seven legs, round trip, clock offset and adjusted radio legs (µs)."""
    return segments_of(context(spark, data_dir))


def segment_by_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Older layout: uplink and downlink rows per complete trace with legacy leg names and step sum."""
    ctx = context(spark, data_dir)
    return seg.segment_by_direction(segments_of(ctx), ctx.topology)


def trace_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trace (from all rows of a key): records, distinct labelled steps, probes, completeness."""
    ctx = context(spark, data_dir)
    labelled = _label_steps(ctx.timed_records("probe", "src", "dst"), ctx.tables.path_steps, ctx.roles)
    n_steps = len(ctx.topology.step_ids)
    return (
        aggregate_traces(labelled, [
            F.count(F.lit(1)).alias("records"),
            # Step and probe sets are bounded by the path, so one aggregation suffices.
            F.size(F.collect_set("step")).cast("int").alias("steps"),
            F.size(F.collect_set("probe")).cast("int").alias("probes"),
        ])
        .withColumn("complete", F.col("steps") == n_steps)
    )


def rejected_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incomplete traces with their missing steps and a reason."""
    ctx = context(spark, data_dir)
    return seg.rejected_traces(step_times_of(ctx), ctx.topology)


def step_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trace and present step: time since the nearest lower present step."""
    ctx = context(spark, data_dir)
    return seg.step_deltas(step_times_of(ctx), ctx.topology)


def step_time_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace × step table of mean sighting times, repeats included."""
    ctx = context(spark, data_dir)
    return seg.step_time_matrix(ctx.sightings(), ctx.topology)


def unstored_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment rows computed now but absent from the stored segments (multiset difference)."""
    ctx = context(spark, data_dir)
    new = segments_of(ctx)
    stored = segments_of(ctx, written_before(ctx.records, STORED_CUTOFF))
    return new.exceptAll(stored)


def paired_directions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directional rows of traces present in both the uplink and the downlink table.

    The downlink table holds every complete trace; the uplink table only
    traces whose records were all stored before the cutoff. A trace is in both
    exactly when it is complete and fully stored, so one semi-join suffices.
    """
    ctx = context(spark, data_dir)
    topo = ctx.topology
    sightings = labelled_sightings(ctx.records, ctx.tables.path_steps, ctx.roles, extra=["written_at"])
    step_times = materialize(seg.trace_step_times(sightings, topo, F.max("written_at").alias("last_written")))
    stored = step_times.where(F.col("last_written") < F.lit(STORED_CUTOFF).cast("timestamp")).select(
        "flow", "sequence", F.col(topo.step_column(topo.first.step)).alias("start"))
    segments = seg.segments_from_step_times(step_times, topo, ctx.tables.devices, ctx.offsets, written=True)
    return seg.segment_by_direction(segments, topo).join(stored, ["flow", "sequence", "start"], "left_semi")
