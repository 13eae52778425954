"""Stored tables that are kept up to date a day at a time.

A run writes the days it changed to folders of its own, and then one entry that
lists them. Readers take each day from the last run listed for it, so they see
a run as a whole or not at all, and a run that fails changes nothing. Nothing
is overwritten or removed; old copies of a day go with the table's retention.
Runs on one store must not overlap.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ENTRY = "number long, run string, day date, last_us long"


@dataclass(frozen=True)
class StoredDay:
    number: int
    run: str
    last_us: int


@dataclass(frozen=True)
class DayStore:
    """Tables below ``root``, partitioned by ``day``."""

    spark: SparkSession
    root: str

    def exists(self, name: str) -> bool:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(path)

    def days(self) -> dict[dt.date, StoredDay]:
        """The run that holds each day, with the day's latest time (µs); a row a day is all that comes to the driver."""
        if not self.exists("entries"):
            return {}
        entries = self.spark.read.schema(ENTRY).parquet(f"{self.root}/entries")
        latest = entries.groupBy("day").agg(F.max(F.struct("number", "run", "last_us")).alias("e")).select("day", "e.*")
        return {r.day: StoredDay(r.number, r.run, r.last_us) for r in latest.collect()}

    def read(self, name: str, schema: T.StructType, days: dict[dt.date, StoredDay]) -> DataFrame:
        """The rows of ``days``; only their folders are read."""
        if not days:
            return self.spark.createDataFrame([], schema)
        stored = T.StructType([*schema.fields, T.StructField("run", T.StringType()), T.StructField("day", T.DateType())])
        wanted = F.concat_ws("/", "day", "run").isin([f"{day}/{entry.run}" for day, entry in days.items()])
        return self.spark.read.schema(stored).parquet(f"{self.root}/{name}").where(F.col("day").isin(list(days)) & wanted).select(*schema.names)

    def replace(self, tables: dict[str, DataFrame], last_us: dict[dt.date, int]) -> None:
        """Write ``tables`` (each with ``day``) as the new content of the days of ``last_us``."""
        run, number = uuid.uuid4().hex, 1 + max((e.number for e in self.days().values()), default=0)
        for name, rows in tables.items():
            rows.write.partitionBy("day").parquet(f"{self.root}/{name}/run={run}")
        entry = self.spark.createDataFrame([(number, run, day, last) for day, last in last_us.items()], ENTRY)
        entry.coalesce(1).write.mode("append").parquet(f"{self.root}/entries")
