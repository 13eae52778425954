"""Writers and readers of stored tables: partitioned Parquet, CSV exports, snapshots, retention.

Every writer takes its destination as an argument; nothing here deletes or
rewrites a source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoptrace.functions.timefns import epoch_to_us, us_to_ts


def capture_day(epoch: str = "epoch"):
    """UTC date of a capture time in epoch seconds."""
    return F.to_date(us_to_ts(epoch_to_us(epoch)))


MOST_OPEN_FILES = 100


def write_partitioned(df: DataFrame, path: str, partition_by: Sequence[str], mode: str = "append") -> None:
    """Append (or overwrite) ``df`` as Parquet partitioned by ``partition_by``.

    A task keeps the files of up to ``MOST_OPEN_FILES`` partitions open and
    writes rows as they come; only beyond that does it hold and sort them.
    """
    conf, setting = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(setting)
    conf.set(setting, MOST_OPEN_FILES)
    try:
        df.write.mode(mode).partitionBy(*partition_by).parquet(path)
    finally:
        conf.set(setting, before)


# Store times in CSV keep their microseconds and zone.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def export_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """CSV with a header row; one sub-folder per value of ``partition_by`` (so empty groups write nothing)."""
    writer = df.write.mode("errorifexists").option("header", True).option("timestampFormat", CSV_TIMESTAMP_FORMAT)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_csv_table(spark: SparkSession, path: str, schema: str | None = None,
                   timestamp_columns: Sequence[str] = ()) -> DataFrame:
    """Read a CSV export with its header; typed by ``schema`` or by inference, store times parsed.

    Empty fields read as NULL. Inference costs one extra pass; give a schema
    for large exports.
    """
    reader = spark.read.option("header", True).option("timestampFormat", CSV_TIMESTAMP_FORMAT)
    reader = reader.schema(schema) if schema else reader.option("inferSchema", True)
    df = reader.csv(path)
    parse = {
        c: F.to_timestamp(F.col(c), CSV_TIMESTAMP_FORMAT)
        for c in timestamp_columns if c in df.columns and dict(df.dtypes)[c] == "string"
    }
    return df.withColumns(parse)


def snapshot(tables: dict[str, DataFrame], folder: str) -> dict[str, str]:
    """Copy every table unchanged into ``folder/<name>``; returns the written paths."""
    paths = {}
    for name, df in tables.items():
        path = f"{folder.rstrip('/')}/{name}"
        df.write.mode("errorifexists").parquet(path)
        paths[name] = path
    return paths


def retain_since(records: DataFrame, cutoff_seconds: float) -> DataFrame:
    """Records captured at or after ``cutoff_seconds`` (a literal bound, pushed to the scan)."""
    return records.where(F.col("epoch") >= F.lit(cutoff_seconds))
