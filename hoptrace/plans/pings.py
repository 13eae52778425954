"""What the pings themselves tell: sessions as a device saw them, clock errors, and the path that packets take."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hoptrace.functions.timefns import MICROS_PER_HOUR, hour_bucket_us, us_to_ts
from hoptrace.operators.labeling import with_roles
from hoptrace.operators.offsets import hourly_offsets
from hoptrace.operators.quantiles import exact_quantiles
from hoptrace.operators.sessions import assign_traces
from hoptrace.plans.context import context
from hoptrace.plans.segmentation import segments_of, step_times_of

SESSION_GAP_US = MICROS_PER_HOUR // 2
OTHER_ROLE = "OTHER"


def judge_sessions(pings: DataFrame, gap_us: int = SESSION_GAP_US) -> DataFrame:
    """One row per session of ``pings`` (flow, sequence, t, rtt; a lost ping has no rtt): losses, longest outage, round trip, jitter.

    A monitor may ping for months without a break, so a session is summed up
    hour by hour. Only the hours' summaries are put in order in one place, where
    outages and differences that cross an hour are completed.
    """
    session = ["flow", "session_start"]
    pings = assign_traces(pings, ["flow"], gap_us=gap_us, out="session_start").withColumn("hour", hour_bucket_us("t", MICROS_PER_HOUR))
    before = Window.partitionBy(*session, "hour").orderBy("t", "sequence").rowsBetween(Window.unboundedPreceding, -1)
    # A stretch is a run of lost pings and the answered one that ends it.
    stretches = pings.withColumns({"stretch": F.count("rtt").over(before), "change": F.abs(F.col("rtt") - F.last("rtt", True).over(before))}).groupBy(
        *session, "hour", "stretch").agg(F.count(F.lit(1)).alias("sent"), F.count_if(F.col("rtt").isNull()).alias("lost"), F.max("rtt").alias("rtt"), F.max("change").alias("change"))
    answered = F.when(F.col("rtt").isNotNull(), F.col("stretch"))
    hours = stretches.groupBy(*session, "hour").agg(
        F.sum("sent").alias("sent"), F.count("rtt").alias("answered"), F.sum("change").alias("change"),
        F.min_by("rtt", answered).alias("first"), F.max_by("rtt", answered).alias("last"),
        F.sum(F.when(F.col("stretch") == 0, F.col("lost")).otherwise(0)).alias("head"),
        F.sum(F.when((F.col("stretch") > 0) & F.col("rtt").isNull(), F.col("lost")).otherwise(0)).alias("tail"),
        F.max(F.when(F.col("stretch") > 0, F.col("lost")).otherwise(0)).alias("inner"))

    earlier = Window.partitionBy(*session).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    change = F.coalesce("change", F.lit(0)) + F.coalesce(F.abs(F.col("first") - F.last("last", True).over(earlier)), F.lit(0))
    hours = hours.withColumns({"outage": F.count("last").over(earlier), "change": change})
    # An hour's head belongs to the outage open before it, its tail to the one open after it.
    parts = hours.select(*session, "inner", F.expr("""inline(array(
        struct(outage, head AS lost, sent, answered, change), struct(outage + 1 AS outage, tail AS lost, 0L AS sent, 0L AS answered, 0L AS change)))"""))
    outages = parts.groupBy(*session, "outage").agg(F.max("inner").alias("inner"), *[F.sum(c).alias(c) for c in ("lost", "sent", "answered", "change")])
    summary = outages.groupBy(*session).agg(
        F.sum("sent").alias("sent"), F.sum("answered").alias("answered"), F.greatest(F.max("lost"), F.max("inner")).alias("longest_loss"), F.sum("change").alias("change"))
    medians = exact_quantiles(pings.withColumn("ms", F.col("rtt") / 1000.0), session, "ms", {"median_rtt_ms": 0.5})
    jitter = F.when(F.col("answered") > 1, F.col("change") / 1000.0 / (F.col("answered") - 1))
    return summary.join(medians, session, "left").select(*session, "sent", "answered", "longest_loss", "median_rtt_ms", jitter.alias("jitter_ms"))


def session_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ping session as its device saw it: pings sent and answered, longest outage, median round trip and jitter (ms).

    A ping counts as answered once its reply reached the device, whatever the
    other probes missed. Over half an hour of silence begins a new session.
    """
    ctx = context(spark, data_dir)
    sent, back = (F.col(ctx.topology.step_column(s.step)) for s in (ctx.topology.first, ctx.topology.last))
    return judge_sessions(step_times_of(ctx).where(sent.isNotNull()).select("flow", "sequence", sent.alias("t"), (back - sent).alias("rtt")))


def ping_clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clock offset of every device and hour (µs) by its fastest pings, beside the one in its clock logs.

    The fastest radio legs of an hour should last equally long both ways, so
    half of their difference is the clock's error. This needs no clock log.
    """
    ctx = context(spark, data_dir)
    key = ["ue_addr", "hour"]
    pings = segments_of(ctx).groupBy("ue_addr", hour_bucket_us("start", MICROS_PER_HOUR).alias("hour")).agg(
        F.count(F.lit(1)).alias("traces"), ((F.min("ue_xran") - F.min("xran_ue")) / 2.0).alias("ping_offset_us"))
    logged = hourly_offsets(ctx.offsets, ctx.tables.devices).where("hour IS NOT NULL").withColumnRenamed("offset", "log_offset_us")
    return pings.join(logged, key, "left").select("ue_addr", us_to_ts("hour").alias("hour"), "traces", "ping_offset_us", "log_offset_us")


def order_links(sightings: DataFrame) -> DataFrame:
    """Per link of ``sightings`` (flow, sequence, t, link): the traces with it and its position on the path.

    The position is the number of links that most of its traces have, and have
    earlier. Traces with the same links in the same order are counted first;
    links are compared once for each such order, not for each trace.
    """
    trace = ["flow", "sequence", "trace_start"]
    first = assign_traces(sightings).groupBy(*trace, "link").agg(F.min("t").alias("t"))
    seen = first.groupBy(*trace).agg(F.collect_list(F.struct("t", "link")).alias("seen"))
    times = seen.withColumn("times", F.array_sort(F.array_distinct("seen.t")))
    orders = times.groupBy(F.expr("array_sort(transform(seen, s -> struct(array_position(times, s.t) AS place, s.link AS link)))").alias("links")).agg(F.count(F.lit(1)).alias("n"))
    pairs = orders.select("n", "links", F.explode("links").alias("a")).select("n", "a", F.explode("links").alias("b")).groupBy(
        F.col("a.link").alias("link"), F.col("b.link").alias("other")).agg(
        F.sum("n").alias("both"), F.sum(F.when(F.col("b.place") < F.col("a.place"), F.col("n")).otherwise(0)).alias("earlier"))
    # Paired with itself, a link has all of its traces.
    links = pairs.groupBy("link").agg(F.max("both").alias("traces"), F.collect_list(F.struct("both", "earlier")).alias("others"))
    return links.select("link.*", "traces", F.expr("size(filter(others, o -> 2 * o.both > traces AND 2 * o.earlier > o.both))").alias("position"))


def discover_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """The links that pings take and their order, from the records alone; sorted by position, the busiest links are the path."""
    ctx = context(spark, data_dir)
    roles = [F.coalesce(c, F.lit(OTHER_ROLE)).alias(c) for c in ("src_role", "dst_role")]
    records = with_roles(ctx.timed_records("probe", "src", "dst"), ctx.roles)
    return order_links(records.select("flow", "sequence", "t", F.struct("probe", *roles).alias("link")))
