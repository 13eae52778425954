"""Approximate reports stay within their stated error against exact counts and ranks."""

from __future__ import annotations

import bisect

from pyspark.sql import functions as F

from hoptrace.plans import reports
from hoptrace.plans.context import context
from hoptrace.plans.segmentation import segments_of


def test_approx_quantiles_are_values_of_the_right_rank(spark, sf001):
    segs = segments_of(context(spark, sf001))
    for row in reports.approx_leg_quantiles(spark, sf001).collect():
        values = sorted(r[0] for r in segs.select(F.col(row["leg"]).cast("double")).collect() if r[0] is not None)
        n = len(values)
        assert row["n"] == n
        for p, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = row[name]
            lo, hi = bisect.bisect_left(values, v) + 1, bisect.bisect_right(values, v)
            assert lo <= hi, f"{row['leg']} {name} is not a value of the leg"
            assert lo <= p * n + 0.01 * n and hi >= p * n - 0.01 * n


def test_approx_distinct_pings_within_five_percent(spark, sf001):
    recs = context(spark, sf001).records
    day = F.to_date(F.timestamp_micros(F.round(F.col("epoch") * 1_000_000).cast("long")))
    exact = {r["day"]: r["n"] for r in recs.groupBy(day.alias("day")).agg(
        F.count_distinct("flow", "sequence").alias("n")).collect()}
    got = {r["day"]: r["approx_pings"] for r in reports.approx_distinct_traces(spark, sf001).collect()}
    assert set(got) == set(exact)
    for d, n in exact.items():
        assert abs(got[d] - n) <= 0.05 * n
