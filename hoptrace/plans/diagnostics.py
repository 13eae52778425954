"""Inspection jobs over probe records: coverage, duplicates, lateness, addresses, time checks."""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hoptrace.functions.timefns import epoch_to_us, format_local, local_hour, parse_capture_text_us, us_to_ts
from hoptrace.operators.quantiles import exact_quantiles
from hoptrace.operators.labeling import address_names, label_steps, name_endpoints
from hoptrace.operators.labeling import label_by_rules as _label_by_rules
from hoptrace.operators.sessions import aggregate_traces, assign_traces
from hoptrace.operators.sightings import near_predecessor
from hoptrace.plans.context import context
from hoptrace.sources.tables import PROBE_RECORD_COLUMNS

LOCAL_ZONE = "America/New_York"
SHORT_GAP_US = 100_000
TRACE_KEY = ["flow", "sequence", "trace_start"]


def _instant_seconds(local: str, zone: str) -> float:
    """Seconds since 1970 of a local wall time ('yyyy-mm-dd hh:mm') in ``zone``."""
    return dt.datetime.fromisoformat(local).replace(tzinfo=ZoneInfo(zone)).timestamp()


def _epoch_range(records: DataFrame, lo: float | None, hi: float | None) -> DataFrame:
    """Rows with lo <= epoch < hi, as literal bounds so the filter reaches the Parquet scan."""
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col("epoch") >= F.lit(lo))
    if hi is not None:
        cond = cond & (F.col("epoch") < F.lit(hi))
    return records.where(cond).select(*PROBE_RECORD_COLUMNS)


def since_midnight_records(spark: SparkSession, data_dir: str, as_of: str = "2026-03-10 12:00",
                           zone: str = LOCAL_ZONE) -> DataFrame:
    """Records captured at or after local midnight of the reporting day."""
    midnight = dt.datetime.fromisoformat(as_of).date().isoformat() + " 00:00"
    return _epoch_range(context(spark, data_dir).records, _instant_seconds(midnight, zone), None)


def records_in_range(spark: SparkSession, data_dir: str, lo: str = "2026-03-09 00:00",
                     hi: str = "2026-03-10 00:00") -> DataFrame:
    """Records captured in the half-open UTC range [lo, hi)."""
    return _epoch_range(context(spark, data_dir).records, _instant_seconds(lo, "UTC"), _instant_seconds(hi, "UTC"))


def calendar_day_records(spark: SparkSession, data_dir: str, day: str = "2026-03-08",
                         zone: str = LOCAL_ZONE) -> DataFrame:
    """Records captured on one local calendar day (23 or 25 hours across a clock change)."""
    start = dt.date.fromisoformat(day)
    nxt = (start + dt.timedelta(days=1)).isoformat()
    return _epoch_range(context(spark, data_dir).records,
                        _instant_seconds(f"{day} 00:00", zone), _instant_seconds(f"{nxt} 00:00", zone))


def named_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records with addresses replaced by role or device host names (the address when unknown)."""
    ctx = context(spark, data_dir)
    recs = ctx.records.select("probe", "flow", "sequence", "epoch", "src", "dst")
    names = address_names(ctx.tables.endpoints, ctx.tables.devices)
    return name_endpoints(recs, names).select("probe", "flow", "sequence", "epoch", "src", "dst", "src_name", "dst_name")


def probe_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trace: the sorted set of probes that saw it and their number."""
    records = context(spark, data_dir).timed_records("probe")
    return aggregate_traces(records, [F.array_sort(F.collect_set("probe")).alias("probes")]).withColumn(
        "n_probes", F.size("probes").cast("int")
    )


def probe_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trace: first core sighting minus first device sighting, and minus first radio-side sighting."""
    records = context(spark, data_dir).timed_records("probe")

    def first_at(p: str):
        return F.min(F.when(F.col("probe") == p, F.col("t")))

    return aggregate_traces(records, [
        (first_at("magma") - first_at("ue")).alias("magma_minus_ue_us"),
        (first_at("magma") - first_at("xran")).alias("magma_minus_xran_us"),
    ])


PROBES = ["ue", "magma", "cloudlet", "xran"]


def probe_sightings_side_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trace: first sighting time at each probe, side by side."""
    records = context(spark, data_dir).timed_records("probe")
    return aggregate_traces(records, [F.min(F.when(F.col("probe") == p, F.col("t"))).alias(f"{p}_t") for p in PROBES])


def trace_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time-ordered sightings of every trace seen by both the device and the edge probe."""
    traced = context(spark, data_dir).traced_records("probe", "src", "dst")
    both = traced.groupBy(*TRACE_KEY).agg(
        F.max(F.col("probe") == "ue").alias("_ue"), F.max(F.col("probe") == "cloudlet").alias("_edge")
    ).where(F.col("_ue") & F.col("_edge")).select(*TRACE_KEY)
    kept = traced.join(both, TRACE_KEY, "left_semi")
    w = Window.partitionBy(*TRACE_KEY).orderBy("t", "probe", "src", "dst")
    return kept.select(*TRACE_KEY, F.row_number().over(w).cast("int").alias("position"), "probe", "src", "dst", "t")


def trace_detail(spark: SparkSession, data_dir: str, flow: int = 4611686018427387921,
                 sequence: str = "1/256") -> DataFrame:
    """Every sighting of one (flow, sequence), across its reuses, with trace and step."""
    ctx = context(spark, data_dir)
    recs = ctx.records.where((F.col("flow") == F.lit(flow)) & (F.col("sequence") == F.lit(sequence)))
    labelled = label_steps(recs.select("probe", "src", "dst", "flow", "sequence", "epoch"),
                           ctx.tables.path_steps, ctx.roles).withColumn("t", epoch_to_us("epoch"))
    return assign_traces(labelled).select("trace_start", "probe", "src", "dst", "t", "step", "leg")


def link_duplicate_gaps(spark: SparkSession, data_dir: str, short_us: int = SHORT_GAP_US) -> DataFrame:
    """Per probe link: count and median of inter-arrival gaps shorter than ``short_us``."""
    recs = context(spark, data_dir).records.select("probe", "src", "dst", epoch_to_us("epoch").alias("t"))
    gaps = near_predecessor(recs, ["probe", "src", "dst"], "t", short_us)
    short = gaps.where(F.col("_gap") < F.lit(short_us))
    return short.groupBy("probe", "src", "dst").agg(
        F.count(F.lit(1)).alias("short_gaps"), F.median("_gap").alias("median_gap_us")
    )


def late_record_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per probe: how many records reach the store over a minute or an hour late, the max and p99 delay."""
    recs = context(spark, data_dir).records
    delay = (F.unix_micros("written_at") - epoch_to_us("epoch")).alias("delay_us")
    d = recs.select("probe", delay)
    counts = d.groupBy("probe").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("delay_us") > 60_000_000, 1)).alias("late_1min"),
        F.count(F.when(F.col("delay_us") > 3_600_000_000, 1)).alias("late_1h"),
        F.max("delay_us").alias("max_delay_us"),
    )
    # A probe is a whole-table share of rows: exact p99 without one task per probe.
    p99 = exact_quantiles(d, ["probe"], "delay_us", {"p99_delay_us": 0.99}).drop("_n")
    return counts.join(p99, "probe", "left").select(
        "probe", "records", "late_1min", "late_1h", "max_delay_us", "p99_delay_us")


def distinct_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every address seen as source or destination, with how often in each role."""
    recs = context(spark, data_dir).records
    both = recs.select(
        F.explode(F.array(
            F.struct(F.col("src").alias("address"), F.lit(1).alias("s"), F.lit(0).alias("d")),
            F.struct(F.col("dst").alias("address"), F.lit(0).alias("s"), F.lit(1).alias("d")),
        )).alias("x")
    ).select("x.*").where(F.col("address").isNotNull())
    return both.groupBy("address").agg(F.sum("s").cast("long").alias("as_src"), F.sum("d").cast("long").alias("as_dst"))


def record_times(spark: SparkSession, data_dir: str, zone: str = LOCAL_ZONE) -> DataFrame:
    """Capture instant, local text with microseconds and the whole second of every record."""
    recs = context(spark, data_dir).records
    ts = us_to_ts(epoch_to_us("epoch"))
    return recs.select("probe", "flow", "sequence", "epoch", ts.alias("ts")).select(
        "probe", "flow", "sequence", "epoch", "ts", format_local("ts", zone).alias("local_text"),
        F.date_trunc("second", "ts").alias("ts_second"),
    )


def capture_time_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per probe: rows, unparsable capture-time texts and the largest |text − epoch| in µs."""
    recs = context(spark, data_dir).records
    parsed = parse_capture_text_us("htime")
    d = recs.select("probe", parsed.alias("_p"), (parsed - epoch_to_us("epoch")).alias("_diff"))
    return d.groupBy("probe").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("_p").isNull(), 1)).alias("unparsable"),
        F.max(F.abs("_diff")).alias("max_abs_diff_us"),
    )


def hourly_record_counts(spark: SparkSession, data_dir: str, zone: str = LOCAL_ZONE) -> DataFrame:
    """Records per probe and local hour of day."""
    recs = context(spark, data_dir).records
    return recs.groupBy("probe", local_hour(epoch_to_us("epoch"), zone).alias("hour")).agg(
        F.count(F.lit(1)).alias("rows")
    ).withColumn("hour", F.col("hour").cast("int"))


def device_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device's settings object as (key, value) rows; values as text, a JSON null as ``null``."""
    devices = context(spark, data_dir).tables.devices
    parsed = F.from_json("attrs", T.MapType(T.StringType(), T.StringType()))
    members = devices.select("device_id", F.explode(parsed).alias("key", "value"))
    return members.withColumn("value", F.coalesce("value", F.lit("null")))


def label_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direction and step of device, core and edge sightings from fixed address rules."""
    return _label_by_rules(context(spark, data_dir).records)


def records_seen_everywhere(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of path probes whose (flow, sequence) was seen by every probe of the path."""
    ctx = context(spark, data_dir)
    probes = ctx.topology.probes
    recs = ctx.records.where(F.col("probe").isin(*probes))
    keys = recs.groupBy("flow", "sequence").agg(F.size(F.collect_set("probe")).alias("_n")).where(
        F.col("_n") == len(probes)
    ).select("flow", "sequence")
    return recs.join(keys, ["flow", "sequence"], "left_semi").select(*PROBE_RECORD_COLUMNS)


LINK_TRACE = ["probe", "src", "dst", "flow", "sequence", "trace_start"]


def first_sighting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per packet and probe link, the report stored first (later repeats dropped)."""
    others = [c for c in PROBE_RECORD_COLUMNS if c not in ("flow", "sequence")]
    traced = context(spark, data_dir).traced_records(*others)
    row = F.struct(*PROBE_RECORD_COLUMNS)
    order = F.struct("written_at", "epoch", "htime", "data_time")
    return traced.groupBy(*LINK_TRACE).agg(F.min_by(row, order).alias("_r")).select(
        *[F.col(f"_r.{c}").alias(c) for c in PROBE_RECORD_COLUMNS], "trace_start"
    )


def latest_sighting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per packet and probe link: latest capture and store time and the number of reports."""
    traced = context(spark, data_dir).traced_records("probe", "src", "dst", "epoch", "written_at")
    return traced.groupBy(*LINK_TRACE).agg(
        F.max("epoch").alias("max_epoch"), F.max("written_at").alias("max_written_at"),
        F.count(F.lit(1)).alias("reports"),
    )


def drop_repeat_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per (flow, sequence, probe, epoch): the one stored first (then by src, dst, htime)."""
    recs = context(spark, data_dir).records
    row = F.struct(*PROBE_RECORD_COLUMNS)
    order = F.struct("written_at", "src", "dst", "htime")
    return recs.groupBy("flow", "sequence", "probe", "epoch").agg(F.min_by(row, order).alias("_r")).select(
        *[F.col(f"_r.{c}").alias(c) for c in PROBE_RECORD_COLUMNS]
    )


def unknown_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probe links matching no step of the path, with row and flow counts."""
    ctx = context(spark, data_dir)
    recs = ctx.records.select("probe", "src", "dst", "flow")
    labelled = label_steps(recs, ctx.tables.path_steps, ctx.roles)
    return labelled.where(F.col("leg") == "unknown").groupBy("probe", "src", "dst").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("flow").alias("flows")
    )


def sequence_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per probe: rows and rows whose sequence key or identifier breaks the byte-swap rule."""
    recs = context(spark, data_dir).records
    s = F.regexp_extract("sequence", r"^(\d+)/", 1).try_cast("long")
    swapped = (F.pmod(s, F.lit(256)) * 256 + F.floor(s / 256)).cast("long")
    good = (
        F.col("sequence").rlike(r"^\d+/") & s.isNotNull()
        & (F.col("sequence") == F.concat(s.cast("string"), F.lit("/"), swapped.cast("string")))
        & (F.col("identifier").cast("long") == swapped)
    )
    return recs.groupBy("probe").agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(~F.coalesce(good, F.lit(False)), 1)).alias("bad")
    )


def table_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of every stored table, and per probe for the probe tables."""
    t = context(spark, data_dir).tables
    names = ["probe_records", "probe_rtts", "clock_lines", "ping_lines", "frames", "devices", "path_steps", "endpoints"]
    parts = []
    for name in names:
        df = getattr(t, name)
        parts.append(df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), F.lit(None).cast("string").alias("probe"), "rows"))
        if name in ("probe_records", "probe_rtts", "frames"):
            parts.append(df.groupBy("probe").agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("table_name"), "probe", "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
