"""Exact quantiles (linear interpolation between order statistics) without holding a group in one task.

Spark's ``percentile`` merges every distinct value of a group into one map in
one task. For groups as large as a whole table (a leg over all traces, the
delay of every record of a probe) this computes the same interpolated
quantile from distributed pieces:

1. value counts per (group, value) (partial aggregation, spread by value);
2. per group about ``buckets`` bucket edges from ``percentile_approx`` over the
   distinct values (a mergeable sketch), so every bucket holds a similar
   share of the distinct values;
3. per (group, bucket) totals and, over those few rows, the rank at which
   each bucket starts;
4. inside each (group, bucket), a running count over the sorted values gives
   every distinct value its rank range;
5. for each requested quantile, position p·(n−1) lies between two order
   statistics; the values whose rank range holds one of them are picked out.

The result equals ``percentile`` / ``median`` exactly; only the work layout
differs. The per-group side tables (edges, bucket starts) grow with the number
of groups, so they carry no broadcast hint: adaptive execution broadcasts them
when their measured size is small and shuffles otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoptrace.operators.common import materialize

BUCKETS = 64
SHARES = 8


def exact_quantiles(df: DataFrame, groups: Sequence[str], value: str, probs: dict[str, float],
                    buckets: int = BUCKETS) -> DataFrame:
    """One row per group with a column per entry of ``probs`` (name -> probability) and ``_n``, the count."""
    g = list(groups)
    values = df.where(F.col(value).isNotNull()).select(*g, F.col(value).cast("double").alias("_v"))
    counts = materialize(values.groupBy(*g, "_v").agg(F.count(F.lit(1)).alias("_c")))

    step = 1.0 / buckets
    edges = counts.groupBy(*g).agg(
        F.percentile_approx("_v", [step * i for i in range(1, buckets)], 10 * buckets).alias("_edges")
    )
    # Each group's edges come once per share of its values, so a large group doesn't meet them in one task.
    edges = edges.withColumn("_share", F.explode(F.array(*map(F.lit, range(SHARES)))))
    bucketed = counts.withColumn("_share", F.pmod(F.hash("_v"), F.lit(SHARES))).join(edges, g + ["_share"], "left").withColumn(
        "_b", F.size(F.filter("_edges", lambda e: e < F.col("_v")))
    ).drop("_edges", "_share")

    totals = bucketed.groupBy(*g, "_b").agg(F.sum("_c").alias("_t"))
    by_group = Window.partitionBy(*g)
    starts = totals.select(
        *g, "_b",
        F.coalesce(F.sum("_t").over(by_group.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_before"),
        F.sum("_t").over(by_group).alias("_n"),
    )
    inside = Window.partitionBy(*g, "_b").orderBy("_v")
    ranked = bucketed.withColumn("_end_in", F.sum("_c").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
    ranked = ranked.join(starts, g + ["_b"]).select(
        *g, "_v", "_n", (F.col("_before") + F.col("_end_in") - F.col("_c")).alias("_lo_rank"),
        (F.col("_before") + F.col("_end_in")).alias("_hi_rank"),
    )

    def holds(rank: Column) -> Column:
        return (rank >= F.col("_lo_rank")) & (rank < F.col("_hi_rank"))

    places = {name: F.lit(p) * (F.col("_n") - 1) for name, p in probs.items()}
    hits = ranked.where(reduce(or_, [holds(side(pos)) for pos in places.values() for side in (F.floor, F.ceil)]))
    aggs = [F.first("_n").alias("_n")]
    for name, p in probs.items():
        lo = F.max(F.when(holds(F.floor(places[name])), F.col("_v")))
        hi = F.max(F.when(holds(F.ceil(places[name])), F.col("_v")))
        pos = F.lit(p) * (F.first("_n") - 1)
        # The same arithmetic as Spark's percentile, so results are identical.
        blend = (F.ceil(pos) - pos) * lo + (pos - F.floor(pos)) * hi
        aggs.append(F.when(F.floor(pos) == F.ceil(pos), lo).otherwise(blend).alias(name))
    return hits.groupBy(*g).agg(*aggs)
