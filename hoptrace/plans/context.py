"""Shared inputs of the jobs: tables of a data folder, the path and derived sightings."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoptrace.functions.timefns import epoch_to_us
from hoptrace.operators.common import materialize
from hoptrace.operators.labeling import address_roles, labelled_sightings
from hoptrace.operators.sessions import assign_traces
from hoptrace.operators.topology import Topology
from hoptrace.sources.clocklogs import parse_clock_offsets
from hoptrace.sources.tables import Tables, open_tables, table_path


@dataclass
class Context:
    spark: SparkSession
    data_dir: str

    @cached_property
    def tables(self) -> Tables:
        return open_tables(self.spark, self.data_dir)

    @property
    def topology(self) -> Topology:
        return _topology(self.spark, self.data_dir, _stamp(self.spark, self.data_dir, "path_steps"))

    @property
    def records(self) -> DataFrame:
        return self.tables.probe_records

    @property
    def roles(self) -> DataFrame:
        """Address roles, written once per session and table version (every labelling job joins them twice)."""
        stamp = (_stamp(self.spark, self.data_dir, "endpoints"), _stamp(self.spark, self.data_dir, "devices"))
        return _roles(self.spark, self.data_dir, stamp)

    @property
    def offsets(self) -> DataFrame:
        """Parsed clock offsets, written once per session and input version (segments and reports share them)."""
        return written_once(self, "offsets", ["clock_lines"], lambda: parse_clock_offsets(self.tables.clock_lines))

    def versions(self, names: list[str]) -> tuple:
        """Paths, modification times and sizes of the files of the named tables."""
        return tuple(_stamp(self.spark, self.data_dir, name) for name in names)

    def sightings(self, records: DataFrame | None = None) -> DataFrame:
        """Labelled sightings (unmatched dropped) of ``records`` (default: all probe records)."""
        recs = self.records if records is None else records
        return labelled_sightings(recs, self.tables.path_steps, self.roles)

    def traced_sightings(self, records: DataFrame | None = None) -> DataFrame:
        """Labelled sightings with their trace_start (traces formed from labelled rows only)."""
        return assign_traces(self.sightings(records))

    def timed_records(self, *columns: str) -> DataFrame:
        """Flow, sequence, capture time t (µs) and ``columns`` of every stored record."""
        return self.records.select("flow", "sequence", epoch_to_us("epoch").alias("t"), *columns)

    def traced_records(self, *columns: str) -> DataFrame:
        """``timed_records`` with their trace_start, traces formed from all rows of a key."""
        return assign_traces(self.timed_records(*columns))


def _stamp(spark: SparkSession, data_dir: str, name: str) -> tuple:
    """Path, modification time and size of a stored table's files, so a cached reading notices a rewrite.

    Files are listed by the file system that Spark reads them from, whatever
    store that is; a folder that can't be listed is an error, not a version.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(path, True)
    found = []
    while files.hasNext():
        file = files.next()
        found.append((file.getPath().toString(), file.getModificationTime(), file.getLen()))
    return tuple(sorted(found))


@lru_cache(maxsize=64)
def _topology(spark: SparkSession, data_dir: str, stamp: tuple) -> Topology:
    """The path of a data folder, read once per session and table version (it is a small configuration table)."""
    return Topology.from_table(open_tables(spark, data_dir).path_steps)


@lru_cache(maxsize=16)
def _roles(spark: SparkSession, data_dir: str, stamp: tuple) -> DataFrame:
    t = open_tables(spark, data_dir)
    return materialize(address_roles(t.endpoints, t.devices))


_WRITTEN: dict[tuple, DataFrame] = {}


def written_once(ctx: Context, what: str, inputs: list[str], build) -> DataFrame:
    """``build()`` written once to the checkpoint folder per session, data folder and input version.

    Like the tables a segmentation job writes for its reports, shared
    intermediate tables are computed once and re-read. A change to any input
    file gives a new key, so the table is recomputed.
    """
    key = (what, ctx.spark.sparkContext.applicationId, ctx.data_dir,
           tuple(_stamp(ctx.spark, ctx.data_dir, name) for name in inputs))
    if key not in _WRITTEN:
        for old in [k for k in _WRITTEN if k[0] == what]:
            del _WRITTEN[old]
        _WRITTEN[key] = materialize(build())
    return _WRITTEN[key]


def context(spark: SparkSession, data_dir: str) -> Context:
    return Context(spark, data_dir)


def written_before(records: DataFrame, cutoff: str) -> DataFrame:
    """Records stored before a UTC time ('yyyy-MM-dd HH:mm:ss')."""
    return records.where(F.col("written_at") < F.lit(cutoff).cast("timestamp"))
