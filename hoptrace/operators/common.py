"""Small shared helpers for building plans."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoptrace.session import checkpoint_root

# Dimension tables (addresses, devices, per-device or per-hour summaries) are
# broadcast only when the planner's size estimate of the table bounding them
# is at most this many bytes; beyond it Spark shuffles both sides.
BROADCAST_MAX_BYTES = 256 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of ``df`` (file sizes for scans, propagated upward); no job is run."""
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(size if isinstance(size, int) else size.toString())


def fits_broadcast(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    """True when the planner's size estimate of ``df`` is at most ``max_bytes``."""
    return estimated_bytes(df) <= max_bytes


def bounded_broadcast(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES, bound: DataFrame | None = None) -> DataFrame:
    """Mark ``df`` for broadcast only if its size is shown to be at most ``max_bytes``.

    The check is the planner's size estimate of ``bound`` (a stored table at
    least as large as ``df`` can be, e.g. the device table for a per-device
    summary) or of ``df`` itself. Estimates for scans are file sizes, so the
    check costs no Spark job and grows with the stored table. A large side is
    returned unmarked and joins by shuffle.
    """
    return F.broadcast(df) if fits_broadcast(df if bound is None else bound, max_bytes) else df


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's checkpoint folder and continue from the written copy.

    Used where a result feeds several later steps (for example per-trace
    rows that are both aggregated per device and joined back): the work
    before it runs once, and the written copy survives lost executors. The
    folder is the shared one named by ``spark.checkpoint.dir``. The rows are
    held (memory, spilling to disk) only while the copy is written, so the
    write does not compute them a second time.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(df.sparkSession))
    held = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return held.checkpoint(eager=True)
    finally:
        held.unpersist()


def collect_bounded(df: DataFrame, max_rows: int, what: str) -> list:
    """Collect a small configuration table, refusing one that is not small."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"{what} has more than {max_rows} rows; it is expected to be a small configuration table")
    return rows


def unpivot_columns(df: DataFrame, ids: list[str], columns: list[str], name: str = "leg",
                    value: str = "value") -> DataFrame:
    """Long form of ``columns`` (as DOUBLE) next to ``ids``."""
    cast = df.select(*ids, *[F.col(c).cast("double").alias(c) for c in columns])
    return cast.unpivot(ids, columns, name, value)
