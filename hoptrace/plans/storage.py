"""Backup, snapshot and retention jobs over the stored tables.

Outputs go below the session's shared checkpoint folder (``spark.checkpoint.dir``)
unless a folder is given; sources are only read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoptrace.operators.common import collect_bounded
from hoptrace.plans.context import context
from hoptrace.session import work_folder
from hoptrace.sources import storage
from hoptrace.sources.tables import PROBE_RECORD_COLUMNS, table_path

STORED_TABLES = ["probe_records", "probe_rtts", "clock_lines", "ping_lines", "frames", "devices", "path_steps",
                 "endpoints"]
RETENTION_DAYS = 30
MOST_PROBES = 10_000  # probes are machines of the network, not data


def export_measurements_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            export_date: str | None = None) -> DataFrame:
    """Back up every measurement as CSV under ``<out>/<export date>/``; returns rows per written measurement.

    Probe records and probe RTTs are split by probe (folders ``records_<probe>``
    and ``rtts_<probe>``); clock lines are one measurement. Empty measurements
    write nothing.
    """
    t = context(spark, data_dir).tables
    day = export_date or dt.date.today().isoformat()
    root = f"{(out_dir or work_folder(spark, 'export')).rstrip('/')}/{day}"
    counts = []
    for prefix, table in (("records", t.probe_records), ("rtts", t.probe_rtts)):
        for row in collect_bounded(table.select("probe").distinct(), MOST_PROBES, "the list of probes"):
            storage.export_csv(table.where(F.col("probe").eqNullSafe(row["probe"])), f"{root}/{prefix}_{row['probe']}")
        counts.append(table.groupBy(F.concat(F.lit(f"{prefix}_"), "probe").alias("measurement")).agg(F.count(F.lit(1)).alias("rows")))
    if not t.clock_lines.isEmpty():
        storage.export_csv(t.clock_lines, f"{root}/clock_lines")
    counts.append(t.clock_lines.groupBy(F.lit("clock_lines").alias("measurement")).agg(F.count(F.lit(1)).alias("rows")))
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


def snapshot_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    snapshot_date: str | None = None) -> DataFrame:
    """Copy every stored table, column types included, into ``<out>/<date>/<table>``; returns each copy's row count."""
    day = snapshot_date or dt.date.today().isoformat()
    folder = f"{(out_dir or work_folder(spark, 'snapshot')).rstrip('/')}/{day}"
    paths = storage.snapshot({name: spark.read.parquet(table_path(data_dir, name)) for name in STORED_TABLES}, folder)
    counts = [
        spark.read.parquet(p).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name, p in paths.items()
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def apply_retention(spark: SparkSession, data_dir: str, as_of: str = "2026-04-05", days: int = RETENTION_DAYS,
                    out_dir: str | None = None) -> DataFrame:
    """Keep records captured within ``days`` before ``as_of`` (UTC), written to a new location by capture date.

    Returns the kept rows read back from the new location; the source is never changed.
    """
    cutoff = dt.datetime.fromisoformat(as_of).replace(tzinfo=dt.timezone.utc) - dt.timedelta(days=days)
    kept = storage.retain_since(context(spark, data_dir).records, cutoff.timestamp())
    path = out_dir or work_folder(spark, "retained")
    out = kept.withColumn("capture_date", storage.capture_day())
    storage.write_partitioned(out, path, ["capture_date"], "errorifexists")
    # Read back with the written schema: a window that keeps nothing writes no data files.
    return spark.read.schema(out.schema).parquet(path).select(*PROBE_RECORD_COLUMNS)
