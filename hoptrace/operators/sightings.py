"""Operators on ordered sightings of one link or key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SECOND_US = 1_000_000


def near_predecessor(df: DataFrame, keys: Sequence[str], t: str, within_us: int,
                     bucket_us: int = SECOND_US, out: str = "_gap") -> DataFrame:
    """Add ``out`` = t minus the previous row's t (same keys, sorted by t) whenever that gap can be below ``within_us``.

    Rows are partitioned by (keys, time bucket) so a busy link spreads over
    many tasks (a one-second bucket of one link bounds a task by the link's
    packet rate). The last ``within_us`` of each bucket are also sent to the next
    one, whose first rows may follow them closely. A longer gap across buckets
    may come out NULL.
    """
    width = max(bucket_us, within_us)
    bucket = F.floor(F.col(t) / F.lit(width)).cast("long")
    at_end = (bucket + 1) * width - F.col(t) <= within_us
    buckets = F.when(at_end, F.array(bucket, bucket + 1)).otherwise(F.array(bucket))
    rows = df.where(F.col(t).isNotNull()).select("*", F.posexplode(buckets).alias("_copy", "_bucket"))
    previous = F.lag(t).over(Window.partitionBy(*keys, "_bucket").orderBy(t))
    return rows.withColumn(out, F.col(t) - previous).where("_copy = 0").drop("_copy", "_bucket")
