"""Incremental upkeep of stored traces: the nightly run.

The store keeps one row per trace: its earliest time at each step, and which
probes saw it. That is enough to merge newly written sightings into it, so old
records are never read again, and a run reads and writes only the days that the
new sightings can touch. Segments and rejected traces are two readings of the
same rows, so a trace that becomes complete leaves the rejects by itself.

Clock offsets are kept per device. They depend on the span of all its traces;
the store keeps that span by day, so the span too needs no old traces.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hoptrace.functions.timefns import us_to_ts
from hoptrace.operators import segments as seg
from hoptrace.operators import stats
from hoptrace.operators.common import materialize
from hoptrace.operators.labeling import labelled_sightings
from hoptrace.operators.quantiles import exact_quantiles
from hoptrace.operators.sessions import TRACE_GAP_US
from hoptrace.operators.topology import Topology
from hoptrace.plans.context import Context, context
from hoptrace.plans.segmentation import SEGMENT_INPUTS
from hoptrace.session import work_folder
from hoptrace.sources.daystore import DayStore, StoredDay

UPDATE_CUT = "2026-03-09 00:00:00"
LOOKBACK_MINUTES = (5, 60, 1440)
DAY_US = 86_400_000_000
SPANS = T.StructType().add("ue_addr", "string").add("lo", "long").add("hi", "long")
ANY_DAY = dt.date(1970, 1, 1)  # the offsets are one small table, replaced as a whole
OFFSETS = T.StructType().add("ue_addr", "string").add("offset", "double")


def trace_schema(topo: Topology) -> T.StructType:
    schema = T.StructType().add("flow", "long").add("sequence", "string").add("trace_start", "long").add("trace_end", "long")
    for step in topo.step_ids:
        schema = schema.add(topo.step_column(step), "long")
    return schema.add("ue_addr", "string").add("probes_seen", T.ArrayType(T.StringType()))


def day_of(us: int) -> dt.date:
    return dt.date(1970, 1, 1) + dt.timedelta(days=us // DAY_US)


def days_reaching(days: dict[dt.date, StoredDay], lo_us: int, hi_us: int) -> dict[dt.date, StoredDay]:
    """The stored days with traces that may overlap [lo_us, hi_us]; a trace lies in the day in which it starts."""
    return {day: e for day, e in days.items() if day <= day_of(hi_us) and e.last_us >= lo_us}


def merge_traces(stored: DataFrame, new: DataFrame, topo: Topology, gap_us: int = TRACE_GAP_US) -> DataFrame:
    """Traces of ``stored`` and ``new`` together, as if built from all their sightings at once.

    Adds ``new_records``, ``stored_pieces`` (stored traces that went into it)
    and ``was_complete``, whether these covered every step.
    """
    steps = [topo.step_column(s) for s in topo.step_ids]
    both = stored.withColumn("new_records", F.lit(0).cast("long")).withColumn("old", F.lit(True)).unionByName(new.withColumn("old", F.lit(False)))
    reach = F.concat((F.col("trace_end") - F.col("trace_start") + gap_us).cast("string"), F.lit(" microseconds"))
    session = F.session_window(F.timestamp_micros("trace_start"), reach)
    covered = F.lit(True)
    for s in steps:
        covered = covered & F.bool_or(F.col("old") & F.col(s).isNotNull())
    first = steps[0]
    return both.groupBy("flow", "sequence", session).agg(
        F.min("trace_start").alias("first_us"), F.max("trace_end").alias("trace_end"), *[F.min(s).alias(s) for s in steps],
        F.min(F.when(F.col(first).isNotNull(), F.struct(first, "ue_addr"))).getField("ue_addr").alias("ue_addr"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("probes_seen")))).alias("probes_seen"),
        F.sum("new_records").alias("new_records"), F.count_if("old").alias("stored_pieces"), covered.alias("was_complete"),
    ).withColumnRenamed("first_us", "trace_start").drop("session_window")


def changed_days(merged: DataFrame, stored: DataFrame, columns: list[str]) -> dict[dt.date, int]:
    """Days whose traces differ between the two tables, with the latest time of each in ``merged``."""
    def prints(df: DataFrame, side: str) -> DataFrame:
        return df.select(F.to_date(us_to_ts("trace_start")).alias("day"), F.xxhash64(*columns).alias("h"), "trace_end", F.lit(side).alias("side"))

    def fingerprint(side: str) -> Column:
        mine = F.col("side") == side
        return F.struct(F.count_if(mine), F.bit_xor(F.when(mine, F.col("h"))))

    both = prints(merged, "new").unionByName(prints(stored, "old")).groupBy("day").agg(
        fingerprint("new").alias("a"), fingerprint("old").alias("b"), F.max(F.when(F.col("side") == "new", F.col("trace_end"))).alias("last_us"))
    # A day whose last trace moved to an earlier day stays listed, without rows.
    return {r.day: r.last_us if r.last_us is not None else 0 for r in both.where(~F.col("a").eqNullSafe(F.col("b"))).select("day", "last_us").collect()}


def update_traces(ctx: Context, root: str, records: DataFrame) -> DataFrame:
    """Merge the newly written ``records`` into the store at ``root``; returns the traces they belong to.

    One row per touched trace: flow, sequence, trace_start, new_records, and
    whether it was absent, incomplete or complete ``before`` and ``after``.
    Records given a second time change nothing in the store.
    """
    topo, store = ctx.topology, DayStore(ctx.spark, root)
    schema = trace_schema(topo)
    sightings = labelled_sightings(records, ctx.tables.path_steps, ctx.roles)
    new = materialize(seg.trace_step_times(sightings, topo, F.max("t").alias("trace_end"), F.count(F.lit(1)).alias("new_records")))
    days = store.days()
    reached: dict[dt.date, StoredDay] = {}
    # One row a day comes to the driver: the span of the day's new sightings, a gap wider.
    for r in new.groupBy(F.to_date(us_to_ts("trace_start"))).agg(F.min("trace_start").alias("lo"), F.max("trace_end").alias("hi")).collect():
        reached |= days_reaching(days, r.lo - TRACE_GAP_US, r.hi + TRACE_GAP_US)
    old = store.read("traces", schema, reached)
    merged = materialize(merge_traces(old, new, topo))

    last_us = changed_days(merged, old, schema.names)
    if last_us:
        rows = merged.withColumn("day", F.to_date(us_to_ts("trace_start"))).where(F.col("day").isin(list(last_us))).select(*schema.names, "day")
        start = topo.step_column(topo.first.step)
        spans = materialize(rows.where(seg.is_complete(topo)).groupBy("day", "ue_addr").agg(F.min(start).alias("lo"), F.max(start).alias("hi")))
        store.replace({"traces": rows, "device_spans": spans}, last_us)
        starts = store.read("device_spans", SPANS, store.days()).select("ue_addr", F.explode(F.array("lo", "hi")).alias("start"))
        offsets = seg.range_offsets(materialize(starts), ctx.tables.devices, ctx.offsets)
        DayStore(ctx.spark, f"{root}/offsets").replace({"device_offsets": offsets.withColumn("day", F.lit(ANY_DAY))}, {ANY_DAY: 0})
    state = F.when(seg.is_complete(topo), "complete").otherwise("incomplete")
    before = F.when(F.col("stored_pieces") == 0, "absent").when(F.col("was_complete"), "complete").otherwise("incomplete")
    return merged.where("new_records > 0").select("flow", "sequence", "trace_start", "new_records", before.alias("before"), state.alias("after"))


def stored_traces(ctx: Context, root: str, lo_us: int | None = None, hi_us: int | None = None) -> DataFrame:
    """The stored traces; with bounds, of the days only whose traces may overlap them."""
    store = DayStore(ctx.spark, root)
    days = store.days()
    return store.read("traces", trace_schema(ctx.topology), days if lo_us is None else days_reaching(days, lo_us, hi_us))


def stored_segments(ctx: Context, root: str, lo_us: int | None = None, hi_us: int | None = None) -> DataFrame:
    """Complete traces of the store as segment rows with their stored offsets; with bounds, those that start within them."""
    topo, offsets = ctx.topology, DayStore(ctx.spark, f"{root}/offsets")
    rows = seg.segment_rows(stored_traces(ctx, root, lo_us, hi_us), topo)
    if lo_us is not None:
        rows = rows.where(F.col("start").between(lo_us, hi_us))
    per_device = offsets.read("device_offsets", OFFSETS, offsets.days())
    return seg.apply_offsets(rows, per_device, ["ue_addr"], topo, bound=ctx.tables.devices).select(*seg.segment_columns(topo))


def stored_rejects(ctx: Context, root: str) -> DataFrame:
    """Incomplete traces of the store with the steps they lack and the reason."""
    return seg.rejected_traces(stored_traces(ctx, root), ctx.topology)


def update_stored_segments(spark: SparkSession, data_dir: str, root: str | None = None, cut: str = UPDATE_CUT) -> DataFrame:
    """Bring stored segments and rejects up to date with the records written since ``cut``; returns the traces these touch.

    A store without any entry is first filled from the records written before.
    Without ``root``, the store is a new folder below the checkpoint folder.
    """
    ctx = context(spark, data_dir)
    root = root or work_folder(spark, "segment-store")
    older = F.coalesce(F.col("written_at") < F.lit(cut).cast("timestamp"), F.lit(False))
    if not DayStore(spark, root).days():
        update_traces(ctx, root, ctx.records.where(older))
    return update_traces(ctx, root, ctx.records.where(~older))


def lookback_report(spark: SparkSession, data_dir: str, root: str | None = None, minutes: tuple[int, ...] = LOOKBACK_MINUTES) -> DataFrame:
    """Summary figures of every leg for several look-back times from the latest stored start, in ms.

    ``root`` is a store that ``update_stored_segments`` keeps; without it, one
    is filled from the records. Only the days of the longest look-back are read,
    once for all of them.
    """
    ctx = context(spark, data_dir)
    root = root or filled_store(ctx)
    store, legs = DayStore(spark, root), ctx.topology.report_legs()
    as_of = store.read("device_spans", SPANS, store.days()).agg(F.max("hi")).first()[0] or 0
    recent = stored_segments(ctx, root, as_of - max(minutes) * 60_000_000, as_of)
    covering = F.filter(F.array(*map(F.lit, minutes)), lambda m: F.col("start") >= as_of - m.cast("long") * 60_000_000)
    long = stats.leg_values(recent.withColumn("lookback_minutes", F.explode(covering)), legs, ids=["lookback_minutes"], scale=1000.0)
    keys = ["lookback_minutes", "leg"]
    spread = long.groupBy(*keys).agg(F.stddev_samp("value").alias("stddev_ms"), F.count("value").alias("count"))
    medians = exact_quantiles(long, keys, "value", {"median_ms": 0.5}).drop("_n")
    every = spark.createDataFrame([(m, leg) for m in minutes for leg in legs], "lookback_minutes int, leg string")
    return every.join(spread, keys, "left").join(medians, keys, "left").select(
        *keys, "median_ms", "stddev_ms", F.coalesce("count", F.lit(0)).cast("long").alias("count"))


_FILLED: dict[tuple, str] = {}


def filled_store(ctx: Context) -> str:
    """A store of all records of the data folder, filled once per session and input version."""
    key = (ctx.spark.sparkContext.applicationId, *ctx.versions(SEGMENT_INPUTS))
    if key not in _FILLED:
        root = work_folder(ctx.spark, "segment-store")
        update_traces(ctx, root, ctx.records)
        _FILLED[key] = root
    return _FILLED[key]
