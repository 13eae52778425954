"""Fixed-schema readers for the stored measurement tables.

Every table is read with a declared schema (no inference), so a drifting writer
fails at the boundary instead of deep inside a job. Zone-less store times are
turned into UTC instants here.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, L, I, D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()
NTZ = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "probe_records": _schema(
        ("probe", S), ("src", S), ("dst", S), ("data_time", S), ("epoch", D), ("identifier", I),
        ("sequence", S), ("htime", S), ("gtp_src", S), ("gtp_dst", S), ("flow", L), ("written_at", NTZ),
    ),
    "devices": _schema(
        ("device_id", L), ("imsi", S), ("host", S), ("ue_addr", S), ("ostype", S), ("site", S),
        ("attrs", S), ("registered_at", NTZ),
    ),
    "path_steps": _schema(
        ("probe", S), ("src_role", S), ("dst_role", S), ("step", I), ("direction", S), ("leg", S),
        ("legacy_leg", S), ("offset_sign", I),
    ),
    "endpoints": _schema(("addr", S), ("role", S), ("node", S)),
    "clock_lines": _schema(
        ("host", S), ("ostype", S), ("ntpserver", S), ("file_name", S), ("log_date", T.DateType()),
        ("line_no", L), ("line", S), ("received_at", NTZ),
    ),
    "probe_rtts": _schema(
        ("probe", S), ("src", S), ("dst", S), ("experiment", S), ("timestamp", S), ("rtt", D),
        ("written_at", NTZ),
    ),
    "ping_lines": _schema(("experiment", S), ("host", S), ("file_name", S), ("line_no", L), ("line", S)),
    "frames": _schema(
        ("probe", S), ("capture_file", S), ("frame_no", L), ("ts_us", L), ("link_type", I),
        ("orig_len", I), ("frame", T.BinaryType()),
    ),
    "path_frames": _schema(
        ("probe", S), ("capture_file", S), ("frame_no", L), ("ts_us", L), ("link_type", I),
        ("orig_len", I), ("frame", T.BinaryType()), ("experiment", S),
    ),
}

# Store times are written without a zone; they are UTC.
_STORE_TIMES = {
    "probe_records": ["written_at"],
    "devices": ["registered_at"],
    "clock_lines": ["received_at"],
    "probe_rtts": ["written_at"],
}

# Stored records take some thirty times their size in memory. A task that sorts
# them or drops repeats holds all that it reads, so it must not read much.
SCAN_BYTES = 16 * 1024 * 1024

PROBE_RECORD_COLUMNS = [f.name for f in SCHEMAS["probe_records"].fields]


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def pin_utc(spark: SparkSession) -> None:
    """hoptrace computes in UTC; zone-less times are read as UTC wall times."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def bound_scans(spark: SparkSession) -> None:
    """Let a task read at most ``SCAN_BYTES`` of a stored table; a smaller setting of the session stays."""
    if spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes() > SCAN_BYTES:
        spark.conf.set("spark.sql.files.maxPartitionBytes", SCAN_BYTES)


def as_instants(df: DataFrame, columns: list[str]) -> DataFrame:
    """Read zone-less UTC wall times as instants (TIMESTAMP); the session zone is UTC."""
    return df.withColumns({c: F.col(c).cast("timestamp") for c in columns})


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored table with its declared schema; store times as UTC instants."""
    pin_utc(spark)
    bound_scans(spark)
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    return as_instants(df, _STORE_TIMES.get(name, []))


@dataclass(frozen=True)
class Tables:
    """Lazy handles on the tables of one data folder."""

    spark: SparkSession
    data_dir: str

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)


def open_tables(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)
