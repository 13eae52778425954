"""Window operators over the sightings of one trace, in step order.

These express the older row-shift formulation of segmentation: per trace,
deltas between consecutive steps, the round trip as the time ``n − 1`` steps
back, a rolling step sum, and values spread over the trace. Every window is
partitioned by the trace key, so no window spans traces and a trace is small.
Order is by step, never by time: clocks of different probes disagree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TRACE_KEY = ["flow", "sequence", "trace_start"]


def trace_window(keys: Sequence[str], order: str = "step") -> Window:
    return Window.partitionBy(*keys).orderBy(order)


def step_rows(step_times: DataFrame, step_ids: Sequence[int], keys: Sequence[str] = TRACE_KEY) -> DataFrame:
    """Long form of per-trace step times: one row per present step with its time ``t``."""
    cols = [F.struct(F.lit(s).alias("step"), F.col(f"s{s}").alias("t")) for s in step_ids]
    return step_times.select(*keys, F.inline(F.filter(F.array(*cols), lambda x: x["t"].isNotNull())))


def with_trace_size(rows: DataFrame, keys: Sequence[str] = TRACE_KEY, out: str = "trace_size") -> DataFrame:
    """Each row with the number of rows of its trace."""
    return rows.withColumn(out, F.count(F.lit(1)).over(Window.partitionBy(*keys)))


def round_trip(rows: DataFrame, n_steps: int, keys: Sequence[str] = TRACE_KEY, out: str = "rtt") -> DataFrame:
    """On the row ``n_steps − 1`` rows after a trace's first, its time minus that first time."""
    w = trace_window(keys)
    return rows.withColumn(out, F.col("t") - F.lag("t", n_steps - 1).over(w))


def step_sum(rows: DataFrame, n_legs: int, keys: Sequence[str] = TRACE_KEY, delta: str = "delta",
             out: str = "stepsum") -> DataFrame:
    """Rolling sum of the last ``n_legs`` deltas (equal to the round trip on the last step of a complete trace)."""
    w = trace_window(keys).rowsBetween(-(n_legs - 1), 0)
    return rows.withColumn(out, F.sum(delta).over(w))


def backfill(rows: DataFrame, column: str, keys: Sequence[str] = TRACE_KEY) -> DataFrame:
    """Spread the next non-NULL value of ``column`` back over earlier rows of the trace."""
    w = trace_window(keys).rowsBetween(0, Window.unboundedFollowing)
    return rows.withColumn(column, F.first(column, ignorenulls=True).over(w))


def forward_fill(rows: DataFrame, column: str, keys: Sequence[str] = TRACE_KEY) -> DataFrame:
    """Carry the last non-NULL value of ``column`` forward over later rows of the trace."""
    w = trace_window(keys).rowsBetween(Window.unboundedPreceding, 0)
    return rows.withColumn(column, F.last(column, ignorenulls=True).over(w))


def complete_by_count(sizes: DataFrame, n: int, mode: str = "exact", records: str = "records") -> DataFrame:
    """Traces whose record count is exactly ``n`` (``mode='exact'``) or at least ``n`` (``'at_least'``).

    The older completeness rules count rows, repeats included; the default
    rule of the segmentation jobs is instead that every step is present.
    """
    cond = F.col(records) == n if mode == "exact" else F.col(records) >= n
    return sizes.where(cond)
