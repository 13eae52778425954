"""Split round trips into per-hop delays.

A trace's step times are the earliest sighting of each step (so repeated and
doubled reports change nothing). A trace is complete when every step of the
path is present; each leg is its step's time minus the previous step's time.
All times are integer microseconds, so legs are exact and always sum to the
round-trip time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoptrace.operators.common import bounded_broadcast, materialize
from hoptrace.operators.quantiles import exact_quantiles
from hoptrace.operators.sessions import aggregate_traces
from hoptrace.operators.topology import Topology

TRACE_KEY = ["flow", "sequence", "trace_start"]


def trace_step_times(sightings: DataFrame, topo: Topology, *more: Column) -> DataFrame:
    """One row per trace of labelled ``sightings``: earliest time of each step (``s<k>``), device address, probes seen.

    The device address is the source of the earliest first-step sighting;
    ``more`` are further aggregates.
    """
    first = topo.first.step
    aggs = [F.min(F.when(F.col("step") == s, F.col("t"))).alias(topo.step_column(s)) for s in topo.step_ids]
    aggs.append(F.min(F.when(F.col("step") == first, F.struct("t", "src"))).getField("src").alias("ue_addr"))
    aggs.append(F.array_sort(F.collect_set("probe")).alias("probes_seen"))
    return aggregate_traces(sightings, [*aggs, *more])


def is_complete(topo: Topology) -> Column:
    cond = F.lit(True)
    for s in topo.step_ids:
        cond = cond & F.col(topo.step_column(s)).isNotNull()
    return cond


def leg_columns(topo: Topology) -> dict[str, Column]:
    """Leg name -> step time minus the previous step's time."""
    out = {}
    prev = topo.first
    for s in topo.leg_steps:
        out[s.leg] = F.col(topo.step_column(s.step)) - F.col(topo.step_column(prev.step))
        prev = s
    return out


def segment_rows(step_times: DataFrame, topo: Topology, *more: str) -> DataFrame:
    """Complete traces as wide rows: flow, sequence, ue_addr, start, end, legs..., rtt and the columns ``more``."""
    start = F.col(topo.step_column(topo.first.step))
    end = F.col(topo.step_column(topo.last.step))
    legs = leg_columns(topo)
    return step_times.where(is_complete(topo)).select(
        "flow", "sequence", "ue_addr",
        start.alias("start"), end.alias("end"),
        *[c.alias(name) for name, c in legs.items()],
        (end - start).alias("rtt"), *more,
    )


def device_offset_ranges(segments: DataFrame, devices: DataFrame) -> DataFrame:
    """Per device address: host and the [earliest, latest] start of its complete traces."""
    dev = devices.where(F.col("ue_addr").isNotNull()).groupBy("ue_addr").agg(F.min_by("host", "device_id").alias("host"))
    ranges = segments.groupBy("ue_addr").agg(F.min("start").alias("lo"), F.max("start").alias("hi"))
    return ranges.join(bounded_broadcast(dev, bound=devices), "ue_addr", "left")


def range_offsets(segments: DataFrame, devices: DataFrame, offsets: DataFrame) -> DataFrame:
    """(ue_addr, offset): median device clock offset over the span of its traces.

    The median is over the host's samples with time inside [earliest, latest]
    start of the device's complete traces. A host without any samples gets 0;
    a host with samples but none in range gets NULL. The samples meet the
    (broadcast, per-device) ranges on the host; a host that samples all year
    is a large group, so the median is the distributed exact quantile.
    """
    ranges = device_offset_ranges(segments, devices)
    # Device addresses are step-0 sources, so there is at most one range per device.
    r = bounded_broadcast(ranges, bound=devices)
    samples = offsets.select("host", F.unix_micros("ts").alias("ts_us"), "offset_us")
    joined = samples.join(r, "host")
    in_range = joined.where(F.col("ts_us").between(F.col("lo"), F.col("hi"))).select("ue_addr", "offset_us")
    medians = exact_quantiles(in_range, ["ue_addr"], "offset_us", {"_median": 0.5}).drop("_n")
    sampled = joined.groupBy("ue_addr").agg(F.count(F.lit(1)).alias("_samples"))
    return ranges.join(sampled, "ue_addr", "left").join(medians, "ue_addr", "left").select(
        "ue_addr", F.when(F.col("_samples").isNull(), F.lit(0.0)).otherwise(F.col("_median")).alias("offset")
    )


def apply_offsets(segments: DataFrame, per_key_offsets: DataFrame, keys: list[str], topo: Topology,
                  bound: DataFrame | None = None) -> DataFrame:
    """Join offsets on ``keys`` and add ``<leg>_adjust = leg + offset_sign × offset`` for clock-crossing legs.

    ``bound`` is a stored table at least as large as ``per_key_offsets``, used
    to decide on broadcasting without executing it.
    """
    joined = segments.join(bounded_broadcast(per_key_offsets, bound=bound), keys, "left")
    return adjust_legs(joined, topo)


def adjust_legs(df: DataFrame, topo: Topology) -> DataFrame:
    """Add ``<leg>_adjust = leg + offset_sign × offset`` for the legs that cross the device clock."""
    return df.withColumns({
        f"{s.leg}_adjust": F.col(s.leg).cast("double") + F.lit(float(s.offset_sign)) * F.col("offset")
        for s in topo.adjusted
    })


def segment_columns(topo: Topology) -> list[str]:
    return (["flow", "sequence", "ue_addr", "start", "end"] + topo.legs + ["rtt", "offset"]
            + [f"{s.leg}_adjust" for s in topo.adjusted])


def segment_latency(sightings: DataFrame, topo: Topology, devices: DataFrame, offsets: DataFrame) -> DataFrame:
    """Wide segment rows with range-scoped clock offset and adjusted legs."""
    return segments_from_step_times(trace_step_times(sightings, topo), topo, devices, offsets)


def segments_from_step_times(step_times: DataFrame, topo: Topology, devices: DataFrame, offsets: DataFrame,
                             written: bool = False) -> DataFrame:
    """Complete traces of ``step_times`` with range-scoped clock offset and adjusted legs.

    Complete traces feed both the per-device offset ranges and the final
    join; unless ``step_times`` is already a written table, they are written
    once (they are far fewer than the sightings).
    """
    rows = segment_rows(step_times, topo)
    if not written:
        rows = materialize(rows)
    per_device = range_offsets(rows, devices, offsets)
    return apply_offsets(rows, per_device, ["ue_addr"], topo, bound=devices).select(*segment_columns(topo))


def segment_by_direction(segments: DataFrame, topo: Topology) -> DataFrame:
    """An uplink and a downlink row per trace, in the older per-direction layout.

    Each direction's legs are named by their legacy names; a legacy leg a
    direction lacks is 0. The adjusted radio leg, start, offset, rtt and the
    step sum (sum of all legs) are carried on both rows.
    """
    legacy = []
    for s in topo.leg_steps:
        if s.legacy_leg and s.legacy_leg not in legacy:
            legacy.append(s.legacy_leg)
    directions = []
    for s in topo.leg_steps:
        if s.direction not in directions:
            directions.append(s.direction)
    stepsum = sum((F.col(leg) for leg in topo.legs), F.lit(0).cast("long"))
    rows = []
    for d in directions:
        fields = [F.lit(d).alias("direction")]
        for name in legacy:
            step = next((s for s in topo.leg_steps if s.direction == d and s.legacy_leg == name), None)
            fields.append((F.col(step.leg) if step else F.lit(0).cast("long")).alias(name))
            if any(s.legacy_leg == name and s.offset_sign != 0 for s in topo.leg_steps):
                adj = (F.col(step.leg).cast("double") + F.lit(float(step.offset_sign)) * F.col("offset")) if step and step.offset_sign else F.lit(None).cast("double")
                fields.append(adj.alias(f"{name}_adjust"))
        rows.append(F.struct(*fields))
    out = segments.select("flow", "sequence", "start", "offset", "rtt", stepsum.alias("stepsum"),
                          F.inline(F.array(*rows)))
    value_cols = [c for c in out.columns if c not in ("flow", "sequence", "start", "direction", "offset", "rtt", "stepsum")]
    return out.select("flow", "sequence", "start", "direction", *value_cols, "offset", "rtt", "stepsum")


def missing_steps(topo: Topology) -> Column:
    """Sorted array of the path steps a trace lacks."""
    arr = F.array(*[F.when(F.col(topo.step_column(s)).isNull(), F.lit(s)) for s in topo.step_ids])
    return F.filter(arr, lambda x: x.isNotNull())


def rejected_traces(step_times: DataFrame, topo: Topology) -> DataFrame:
    """Incomplete traces with the steps they lack and why: a probe never saw them, or steps were lost."""
    path_probes = F.array(*[F.lit(p) for p in topo.probes])
    reason = F.when(F.size(F.array_except(path_probes, F.col("probes_seen"))) > 0, "missing_probe").otherwise("missing_step")
    return step_times.where(~is_complete(topo)).select(
        *TRACE_KEY, missing_steps(topo).alias("missing_steps"), reason.alias("reason")
    )


def step_deltas(step_times: DataFrame, topo: Topology) -> DataFrame:
    """One row per present step of every trace: its time, the nearest lower present step's time, the delta."""
    structs = []
    ids = topo.step_ids
    for i, s in enumerate(ids):
        lower = [F.col(topo.step_column(p)) for p in reversed(ids[:i])]
        prev = F.coalesce(*lower) if len(lower) > 1 else (lower[0] if lower else F.lit(None).cast("long"))
        t = F.col(topo.step_column(s))
        structs.append(F.when(t.isNotNull(), F.struct(F.lit(s).alias("step"), t.alias("t"), prev.alias("prev_t"))))
    present = F.filter(F.array(*structs), lambda x: x.isNotNull())
    return step_times.select(*TRACE_KEY, F.inline(present)).withColumn("delta", F.col("t") - F.col("prev_t"))


def step_time_matrix(sightings: DataFrame, topo: Topology) -> DataFrame:
    """Trace × step table of the mean sighting time (repeats included), as DOUBLE µs."""
    aggs = [F.avg(F.when(F.col("step") == s, F.col("t"))).alias(topo.step_column(s)) for s in topo.step_ids]
    return aggregate_traces(sightings, aggs)

