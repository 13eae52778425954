"""Row positions within a group without putting the whole group into one task.

``row_number() over (partition by g order by k)`` sorts a group in one task.
Here Spark's range partitioning sorts by (g, k) across many tasks instead;
the sorted rows are written once, so each row keeps its partition. Each
partition numbers its slice of every group locally, and a small prefix sum
over the per-(group, partition) counts gives every slice its starting
position. Rows equal in (g, k) get consecutive positions in an arbitrary
order, as with ``row_number``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoptrace.operators.common import materialize


def group_positions(df: DataFrame, groups: Sequence[str], order: Sequence[str], out: str = "position",
                    partitions: int | None = None) -> DataFrame:
    """``df`` with ``out`` = 1-based position of each row within its group in ``order``."""
    g, k = list(groups), list(order)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(
        df.repartitionByRange(n, *g, *k).sortWithinPartitions(*g, *k).withColumn("_pid", F.spark_partition_id())
    )
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_pid", *g).orderBy(*k)))
    slices = ranged.groupBy(*g, "_pid").agg(F.count(F.lit(1)).alias("_rows"))
    starts = slices.select(
        *g, "_pid",
        F.coalesce(F.sum("_rows").over(Window.partitionBy(*g).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_before"),
    )
    return local.join(starts, g + ["_pid"]).withColumn(out, (F.col("_before") + F.col("_local")).cast("long")).drop(
        "_pid", "_local", "_before"
    )
