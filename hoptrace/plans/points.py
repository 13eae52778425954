"""Export of the segments to the dashboards' time-series store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoptrace.plans.context import context
from hoptrace.plans.segmentation import segments_of
from hoptrace.session import work_folder
from hoptrace.sources.points import read_points, write_points

TAGS = {"flow": "long", "sequence": "string"}


def export_dashboard_points(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every complete trace as a point, times and legs in seconds, and return the points read back from the files.

    The flow tag keeps apart pings of two devices that start at once. A later
    export to the same folder takes the place of the earlier one.
    """
    segments = segments_of(context(spark, data_dir))
    fields = [c for c in segments.columns if c not in ("flow", "sequence", "ue_addr")]
    fields = ["start", "end", "rtt", "offset", *[f for f in fields if f not in ("start", "end", "rtt", "offset")]]
    points = segments.select(*TAGS, F.col("start").alias("time"), *[(F.col(f) / 1_000_000.0).alias(f) for f in fields])
    path = write_points(points, out_dir or work_folder(spark, "points"), "segments", list(TAGS), fields, "time")
    return read_points(spark, path, TAGS, fields, "time")
