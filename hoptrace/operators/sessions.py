"""Trace identity: split reused packet keys into sessions by a time gap.

16-bit ICMP sequences wrap and pingers restart them, so one (flow, sequence)
recurs. The sightings of one key form one trace as long as consecutive
sighting times (sorted) are at most ``gap_us`` apart; ``trace_start`` is the
smallest time of the trace and (keys..., trace_start) identifies it.

The computation never puts all sightings of one key into one task: rows are
partitioned by (key, time bucket), with bucket width at least the gap, so a key
that recurs all day is spread over many tasks. Only one summary row per
(key, bucket) crosses bucket borders:

1. Inside a bucket (one window pass): a row after the bucket's first row
   starts a trace when the previous row is more than the gap earlier; the
   running latest such start gives the trace of every later row.
2. Per (key, bucket) summary: first and last time and the latest inner start.
   Over the summary of one key (one row per bucket, ordered), the bucket's
   first row starts a trace unless the previous bucket is adjacent and ends
   within the gap; otherwise it continues the latest start of earlier buckets.
3. Rows before the first inner start of their bucket take that head start.

The result depends only on the times, never on arrival order; equal times
always share a trace.

Jobs that need one row per trace, not a trace per row, group by session window
instead (``aggregate_traces``): one shuffle and no written copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoptrace.functions.timefns import MICROS_PER_HOUR
from hoptrace.operators.common import materialize

TRACE_GAP_US = 5_000_000
BUCKET_US = MICROS_PER_HOUR


def aggregate_traces(
    df: DataFrame,
    aggs: Sequence[Column],
    keys: Sequence[str] = ("flow", "sequence"),
    t: str = "t",
    gap_us: int = TRACE_GAP_US,
    out: str = "trace_start",
) -> DataFrame:
    """One row per trace of ``df``: ``keys``, ``out`` and ``aggs``; the traces are those of ``assign_traces``."""
    session = F.session_window(F.timestamp_micros(t), f"{gap_us} microseconds")
    return df.where(F.col(t).isNotNull()).groupBy(*keys, session).agg(F.min(t).alias(out), *aggs).drop("session_window")


def assign_traces(
    df: DataFrame,
    keys: Sequence[str] = ("flow", "sequence"),
    t: str = "t",
    gap_us: int = TRACE_GAP_US,
    bucket_us: int = BUCKET_US,
    out: str = "trace_start",
) -> DataFrame:
    """Add ``out`` = start time of the gap-separated session holding each row (rows with NULL time dropped)."""
    if bucket_us < gap_us:
        raise ValueError("bucket_us must be at least gap_us")
    keys = list(keys)
    kb = keys + ["_bucket"]
    tc = F.col(t)
    gap = F.lit(gap_us)

    by_bucket = Window.partitionBy(*kb).orderBy(t)
    rows = df.where(tc.isNotNull()).withColumn("_bucket", F.floor(tc / F.lit(bucket_us)).cast("long"))
    prev = F.lag(t).over(by_bucket)
    rows = rows.withColumn("_inner_start", F.when(prev.isNotNull() & (tc - prev > gap), tc))
    rows = rows.withColumn("_local", F.max("_inner_start").over(by_bucket.rowsBetween(Window.unboundedPreceding, 0)))
    # The windowed rows feed both the per-bucket summary and the final join:
    # write them once (keeping their (key, bucket) partitioning) instead of
    # scanning, labelling and shuffling the input twice.
    rows = materialize(rows)

    by_key = Window.partitionBy(*keys).orderBy("_bucket")
    summary = rows.groupBy(*kb).agg(
        F.min(t).alias("_first"), F.max(t).alias("_last"), F.max("_inner_start").alias("_last_inner")
    )
    continues = (F.lag("_bucket").over(by_key) == F.col("_bucket") - 1) & (
        F.col("_first") - F.lag("_last").over(by_key) <= gap
    )
    summary = summary.withColumn("_head_is_start", ~F.coalesce(continues, F.lit(False)))
    summary = summary.withColumn(
        "_bucket_last_start", F.coalesce(F.col("_last_inner"), F.when(F.col("_head_is_start"), F.col("_first")))
    )
    carried = F.last("_bucket_last_start", ignorenulls=True).over(by_key.rowsBetween(Window.unboundedPreceding, -1))
    heads = summary.select(*kb, F.when(F.col("_head_is_start"), F.col("_first")).otherwise(carried).alias("_head"))

    return (
        rows.join(heads, kb, "left")
        .withColumn(out, F.coalesce("_local", "_head"))
        .drop("_bucket", "_inner_start", "_local", "_head")
    )
